"""Structured Streaming versions of the crash grid and the ride quotes."""
