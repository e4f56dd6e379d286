"""Structured Streaming jobs.

Each job takes a streaming DataFrame from a broker, a folder or a replayed log, and returns a writer for
`runner` to start. Jobs hold no in-memory state between micro-batches, so they can be stopped at any time.
"""
