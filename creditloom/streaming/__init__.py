"""Structured Streaming jobs.

Each ``start_*`` function takes a streaming DataFrame and an output directory, and returns the running
query. When restarted on the same directory, it resumes from its checkpoint with exactly-once semantics.
By default a query stops after processing all available data; with ``interval`` it keeps running.
"""
