"""Structured Streaming jobs over raw extracts landing as files."""
