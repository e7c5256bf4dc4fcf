"""Structured Streaming jobs over ride messages and landing folders of trip files."""
