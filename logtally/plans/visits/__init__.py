"""Clickstream analysis: sessions, navigation paths, funnels and the graph of followed links."""
