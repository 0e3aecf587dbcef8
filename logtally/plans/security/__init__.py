"""Abuse detection: request floods, brute-force logins, scans and related IP addresses."""
