"""Structured Streaming jobs over the message feed and CSV folders."""
