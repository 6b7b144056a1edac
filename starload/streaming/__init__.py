"""Structured Streaming versions of the load: landing rows arrive continuously."""
