"""Structured Streaming: committed progress, exactly-once batch writers and the stream jobs' building blocks."""
