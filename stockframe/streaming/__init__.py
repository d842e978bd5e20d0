"""Structured Streaming jobs that incrementally update stored tables as files arrive.

Rows may arrive days late or be duplicated, and none may be lost. A watermark would drop late rows, and state
would grow unbounded without one. Each job therefore stores its state in its own tables, reads only the
part that a batch affects, and produces the same result regardless of input order, batching or replay.
"""
