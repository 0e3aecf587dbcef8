"""Structured Streaming jobs that incrementally update stored tables as lines arrive.

Lines can arrive weeks late and must still be counted, so no watermark drops them. State that grows over time
is kept in a store's calendar partitions instead, and each micro-batch touches only the partitions of its lines.
"""
