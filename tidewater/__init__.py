"""Micro-batch stream analytics on Spark DataFrames and Structured Streaming.

Keyed counts over streams of text lines, message records and queued numbers,
per micro-batch, since the start and over sliding windows; stored replays of
the same jobs give results that can be checked against SQL.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
