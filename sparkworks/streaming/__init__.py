"""Streaming sources with declared schemas and restart-safe sinks."""
