"""Batch jobs that update a workspace's tables. Each is safe to rerun, including after a crash."""
