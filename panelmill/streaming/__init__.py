"""Structured Streaming jobs that update stored tables as files land.

Records can arrive arbitrarily late, so no watermark could expire them and Spark's state store would grow
without bound on the executors. These jobs keep their state in stored tables instead. Every micro-batch
step is idempotent, so replaying a batch after a restart neither loses nor duplicates data.

Each ``start_*`` function returns a running query. Each ``stream_*`` job processes all available input, stops,
and returns the stored table; when called again with the same ``output_dir``, it resumes from its checkpoint.
"""
