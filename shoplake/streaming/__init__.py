"""Structured Streaming jobs. Each resumes from its checkpoint and applies every batch exactly once."""
