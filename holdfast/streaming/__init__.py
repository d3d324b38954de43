"""Structured Streaming jobs that update tables incrementally as raw files arrive.

Spells can arrive years late and none may be dropped, so no job sets a watermark. Each job streams
``<source>/<table>.parquet``, stores its tables and checkpoint under ``target``, and returns the
stored result once all available data is processed. When restarted with the same target, it resumes
from its checkpoint.
"""
