"""Structured Streaming jobs: generate, relay, monitor and live checks.

Every job is a function that builds a streaming DataFrame from topic or
table streams and a ``start_*`` function that writes it with a checkpoint,
so a restart resumes from committed offsets and state.
"""
