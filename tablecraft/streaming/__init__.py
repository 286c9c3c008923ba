"""Structured Streaming jobs that incrementally update tables as new files arrive.

The jobs do not use watermarks, so late data is never dropped. Results are independent of
micro-batch boundaries and arrival order. State is kept per key, never per row.
"""
