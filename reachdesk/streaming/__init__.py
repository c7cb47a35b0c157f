"""Structured Streaming jobs over call-log exports as they land."""
