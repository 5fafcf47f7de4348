"""Structured Streaming forms of the monitor: file streams, windowed state and sinks."""
