"""Structured Streaming loads: the poll feed and raw responses as streams."""
