"""Structured Streaming sinks that incrementally update persisted tables."""
