"""Structured Streaming versions of the archive and payload jobs."""
