"""Structured Streaming jobs for the message feed and incoming CSV files."""
