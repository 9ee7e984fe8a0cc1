"""Structured Streaming jobs that incrementally update tables as files arrive.

Rows can arrive arbitrarily late, so these jobs do not set a watermark. Their results do not
depend on arrival order, batch sizes or restarts.
"""
