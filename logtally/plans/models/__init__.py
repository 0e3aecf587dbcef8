"""Models trained on the log: bot and probe detection, path anomalies, client clustering and traffic prediction."""
