"""Structured Streaming jobs that process newly landed rows exactly once."""
