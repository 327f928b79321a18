"""Structured Streaming jobs that update tables incrementally as captures and run outputs arrive.

Rows are counted exactly once, however late or often they arrive. This rules out watermarks, and
without them Spark's state store would grow without bound. Each job therefore keeps its state in the
tables it writes, and every write is idempotent so it can be retried after a failure.
"""
