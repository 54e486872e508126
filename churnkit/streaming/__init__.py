"""Structured Streaming versions of the usage, billing and daily-listening rollups."""
