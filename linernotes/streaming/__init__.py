"""Structured Streaming jobs that update stored results with exactly-once semantics across restarts.

Each ``*_writer`` takes a stream and an output directory and returns a writer with no trigger set.
Each ``stream_*`` job replays a stored table through such a writer and returns the result.
"""
