"""Site and server health: errors, outages and missing resources."""
