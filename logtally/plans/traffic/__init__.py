"""Traffic metrics over time, by client, by content and by origin."""
