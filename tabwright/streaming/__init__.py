"""Incremental jobs with Structured Streaming: scoring requests and counting failed checks as they arrive."""
