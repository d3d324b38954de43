"""Reusable DataFrame operators with no subscription-specific logic.

An *interval DataFrame* has inclusive ``start`` and ``end`` columns, with ``start <= end``. They
hold dates or integers such as month numbers; a single date or integer is called a *step*.

Any key may be heavily skewed. Before shuffling a hot key's rows into one task, operators
pre-aggregate them by key and step, so the task receives at most one row per calendar step for
that key. If hot keys are provided, only those are pre-aggregated; otherwise all keys are.
"""
