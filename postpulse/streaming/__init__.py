"""Structured Streaming queries over message topics and the stored-post table."""
