"""Helpers for the three row frames that the operators apply to ordered windows."""

from __future__ import annotations

from pyspark.sql import Window, WindowSpec


def preceding_frame(ordered_window: WindowSpec) -> WindowSpec:
    """Return a frame over all preceding rows, excluding the current row."""
    return ordered_window.rowsBetween(Window.unboundedPreceding, -1)


def cumulative_frame(ordered_window: WindowSpec) -> WindowSpec:
    """Return a frame over all preceding rows and the current row."""
    return ordered_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def full_partition_frame(ordered_window: WindowSpec) -> WindowSpec:
    """Return a frame over the entire partition.

    Keeping the ordering lets Spark evaluate it in the same pass as the other frames.
    """
    return ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
