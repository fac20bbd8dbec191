"""Structured Streaming jobs.

These jobs accept arbitrarily late messages, so they cannot evict state with a watermark. To avoid
an unbounded state store, they keep their state in Parquet tables alongside the target, and each
micro-batch reads and writes only the affected day partitions.

By default, a job processes all available data and returns. With a trigger interval ``every``, such
as "1 minute", it keeps running.
"""
