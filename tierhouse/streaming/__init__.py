"""Structured Streaming jobs over arriving sales lines and extract files."""
