"""Row-based sliding frames over long ordered sequences, without one task per sequence.

A sequence (a group ordered by a slot column, then by columns within a slot)
may be very long when one group holds a large share of the rows. Each slot
(group and slot value) is windowed on its own; the values a frame needs from
earlier slots come from a small per-slot table of each slot's last values,
carried forward along the group's slots. Every slot holds at least one row, so
the ``preceding`` slots before a slot carry enough values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def preceding_values(
    df: DataFrame,
    group_cols: Sequence[str],
    slot_col: str,
    within_slot: Sequence[str],
    value_col: str,
    preceding: int,
) -> DataFrame:
    """Add ``_prev_vals``: the non-NULL values among the ``preceding`` rows before each row, oldest first.

    Rows of a group are ordered by ``slot_col`` (NULL first), then ``within_slot``
    (NULL first).
    """
    keys = [*group_cols, slot_col]
    in_slot = Window.partitionBy(*keys).orderBy(*[F.col(c).asc_nulls_first() for c in within_slot])
    rows = df.select(
        *df.columns,
        F.row_number().over(in_slot).alias("_pos"),
        F.collect_list(F.col(value_col)).over(in_slot.rowsBetween(-preceding, -1)).alias("_in_prev"),
        F.count(F.lit(1)).over(Window.partitionBy(*keys)).alias("_cnt"),
    )
    tails = (
        rows.filter(F.col("_pos") > F.col("_cnt") - preceding)
        .groupBy(*keys)
        .agg(F.array_sort(F.collect_list(F.struct("_pos", F.col(value_col).alias("v")))).alias("_tail"))
        .withColumn("_tail", F.transform("_tail", lambda x: x["v"]))
    )
    slots = Window.partitionBy(*group_cols).orderBy(F.col(slot_col).asc_nulls_first()).rowsBetween(-preceding, -1)
    carried = F.flatten(F.collect_list("_tail").over(slots))
    tails = tails.withColumn("_carried", F.slice(carried, F.greatest(F.size(carried) - (preceding - 1), F.lit(1)), preceding))
    joined = rows.join(
        tails.select(*[F.col(k).alias(f"_k_{k}") for k in keys], "_carried"),
        on=[rows[k].eqNullSafe(F.col(f"_k_{k}")) for k in keys],
        how="left",
    )
    value_type = df.schema[value_col].dataType.simpleString()
    empty = F.array().cast(f"array<{value_type}>")
    need = F.greatest(F.lit(preceding) - (F.col("_pos") - 1), F.lit(0))
    carried_vals = F.coalesce(F.col("_carried"), empty)
    from_before = F.slice(carried_vals, F.greatest(F.size(carried_vals) - need + 1, F.lit(1)), F.greatest(need, F.lit(1)))
    from_before = F.when(need > 0, from_before).otherwise(empty)
    prev = F.concat(F.filter(from_before, lambda x: x.isNotNull()), F.col("_in_prev"))
    return joined.withColumn("_prev_vals", prev).select(*df.columns, "_prev_vals")


def mean_of(values: Column) -> Column:
    """Mean of an array of non-NULL doubles, summed oldest first; NULL when empty."""
    return F.when(F.size(values) > 0, F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x) / F.size(values))


def moving_mean(
    df: DataFrame,
    group_cols: Sequence[str],
    slot_col: str,
    within_slot: Sequence[str],
    value_col: str,
    rows: int,
    name: str,
) -> DataFrame:
    """Mean of ``value_col`` over the current row and up to ``rows - 1`` rows before it (NULLs skipped)."""
    out = preceding_values(df, group_cols, slot_col, within_slot, value_col, rows - 1)
    current = F.filter(F.array(F.col(value_col)), lambda x: x.isNotNull())
    return out.withColumn(name, mean_of(F.concat(F.col("_prev_vals"), current))).drop("_prev_vals")
