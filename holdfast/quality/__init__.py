"""Data quality checks, raw table profiling, and reconciliation between layers."""
