"""Multi-step jobs that build, validate, refresh, update and query the warehouse.

Jobs read an extract directory from ``source`` and write their tables under ``target``. If no target
is given, they use a new directory under ``spark.checkpoint.dir``.
"""
