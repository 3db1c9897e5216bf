"""Structured Streaming jobs. Each resumes from its checkpoint after a shutdown or crash."""
