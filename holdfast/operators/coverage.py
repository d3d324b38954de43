"""Bitmask representation of the steps covered by each key's intervals.

At a coarse grain such as months, one 64-bit integer holds five years of a key's history. The union
of intervals is then a single ``bit_or`` aggregation. It needs no sort, and partial aggregation
reduces a hot key to one or two rows per map task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.operators.intervals import truncate_intervals

# Leave two bits unused so that mask arithmetic cannot overflow.
BLOCK_STEPS = 62


def build_coverage_masks(
    intervals: DataFrame, keys: Sequence[str], last_step: int
) -> DataFrame:
    """Return one ``mask`` per key and ``block``, with bit i set if step block + i is covered.

    Steps after ``last_step`` are ignored. Blocks are aligned to end at ``last_step``, which keeps
    recent history in one block.
    """

    def get_block_start(step_column: str) -> Column:
        return F.col(step_column) - F.pmod(
            F.col(step_column) - (last_step + 1), BLOCK_STEPS
        )

    blocks = F.explode(
        F.sequence(get_block_start("start"), get_block_start("end"), F.lit(BLOCK_STEPS))
    )
    start_bit = F.greatest(F.col("start") - F.col("block"), F.lit(0))
    end_bit_exclusive = F.least(F.col("end") - F.col("block") + 1, F.lit(BLOCK_STEPS))
    return (
        truncate_intervals(intervals, last_step)
        .withColumn("block", blocks)
        .groupBy(*keys, "block")
        .agg(
            F.bit_or(
                single_bit_mask(end_bit_exclusive) - single_bit_mask(start_bit)
            ).alias("mask")
        )
    )


def masks_to_intervals(masks: DataFrame) -> DataFrame:
    """Decode each non-zero mask into one interval per run of set bits, keeping other columns."""
    mask, bit = F.col("mask"), F.col("bit")
    run_starts = mask.bitwiseAND(F.bitwise_not(F.shiftleft(mask, 1)))
    candidate_bits = F.sequence(
        _count_trailing_ones(run_starts - 1), F.ceil(F.log2(run_starts)).cast("int")
    )
    start = F.col("block") + bit
    run_length = _count_trailing_ones(F.call_function("shiftright", mask, bit))
    return (
        masks.withColumn("bit", F.explode(candidate_bits))
        .filter(F.getbit(run_starts, bit) == 1)
        .withColumns({"start": start, "end": start + run_length - 1})
        .drop("block", "mask", "bit")
    )


def get_covered_intervals(
    intervals: DataFrame, keys: Sequence[str], last_step: int
) -> DataFrame:
    """Return each key's coverage through ``last_step`` as disjoint intervals, split by block."""
    return masks_to_intervals(build_coverage_masks(intervals, keys, last_step))


def single_bit_mask(position: Column) -> Column:
    """Return a 64-bit mask with only the bit at ``position`` set."""
    return F.call_function("shiftleft", F.lit(1).cast("long"), position)


def _count_trailing_ones(bits: Column) -> Column:
    return F.bit_count(bits.bitwiseXOR(bits + 1)) - 1
