"""Structured Streaming jobs. Each resumes from its checkpoint and processes rows exactly once."""
