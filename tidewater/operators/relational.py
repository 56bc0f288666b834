"""Relational building blocks shared by the jobs.

All are compositions of DataFrame operators, so Catalyst plans them: keyed
"latest" and "first" picks are ``max_by``/``min_by`` aggregates that combine
map-side before the shuffle (a hot key never lands whole in one task), and
whether a lookup is broadcast is left to Spark's size threshold.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _names(cols: str | Sequence[str]) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


def latest_by_key(df: DataFrame, keys: str | Sequence[str], order_by: str | Sequence[str],
                  values: Sequence[str] | None = None, keep_order: bool = False) -> DataFrame:
    """One row per key: the values of the row last by ``order_by``.

    ``order_by`` must be a total order within a key.  With ``keep_order`` the
    winning order columns are returned too (for later merges).
    """
    keys, order_by = _names(keys), _names(order_by)
    if values is None:
        values = [c for c in df.columns if c not in keys and c not in order_by]
    values = list(values)
    carried = values + [c for c in order_by if keep_order and c not in values]
    picked = F.max_by(F.struct(*carried), F.struct(*order_by)).alias("_pick")
    return df.groupBy(*keys).agg(picked).select(*keys, *[F.col(f"_pick.{c}").alias(c) for c in carried])


def first_by_key(df: DataFrame, keys: str | Sequence[str], order_by: str | Sequence[str],
                 values: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the values of the row first by ``order_by``."""
    keys, order_by = _names(keys), _names(order_by)
    if values is None:
        values = [c for c in df.columns if c not in keys and c not in order_by]
    values = list(values)
    picked = F.min_by(F.struct(*values), F.struct(*order_by)).alias("_pick")
    return df.groupBy(*keys).agg(picked).select(*keys, *[F.col(f"_pick.{c}").alias(c) for c in values])


def lookup_join(df: DataFrame, dim: DataFrame, on: str | Sequence[str] | Column,
                how: str = "inner") -> DataFrame:
    """Join a fact DataFrame (batch or streaming) to a static lookup, which Spark broadcasts if it is small."""
    return df.join(dim, on, how)


def known_keys(df: DataFrame, dim: DataFrame, on: Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose key occurs in ``dim``."""
    return lookup_join(df, dim.select(*on).distinct(), list(on), "left_semi")


def unknown_keys(df: DataFrame, dim: DataFrame, on: Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose key does not occur in ``dim``; the rows
    ``known_keys`` drops.  A row with a null key is unknown."""
    return lookup_join(df, dim.select(*on).distinct(), list(on), "left_anti")


def preceding_max(df: DataFrame, group_cols: Sequence[str], order_col: str, value_col: str,
                  out_col: str, block: int = 1 << 16) -> DataFrame:
    """Add ``out_col``: the max of ``value_col`` over the rows before each row
    of its group in ``order_col`` order (null for the first row).

    ``order_col`` is a non-negative integer, unique within a group (an
    offset, a batch number).  Rather than one window over a whole group,
    which would put a hot topic-partition in a single task, the scan runs in
    two levels: a running max inside blocks of ``block`` consecutive order
    values, and a running max over the block maxima, joined back.
    """
    group_cols = list(group_cols)
    blk = F.floor(F.col(order_col) / F.lit(block)).cast("long")
    tagged = df.withColumn("_blk", blk)
    inner = Window.partitionBy(*group_cols, "_blk").orderBy(order_col).rowsBetween(
        Window.unboundedPreceding, -1)
    tagged = tagged.withColumn("_within", F.max(value_col).over(inner))
    blocks = tagged.groupBy(*group_cols, "_blk").agg(F.max(value_col).alias("_bmax"))
    outer = Window.partitionBy(*group_cols).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_before", F.max("_bmax").over(outer)).drop("_bmax")
    joined = tagged.join(blocks, [*group_cols, "_blk"], "inner")
    return joined.withColumn(out_col, F.greatest("_within", "_before")).drop("_blk", "_within", "_before")


def previous_in_order(df: DataFrame, keys: Sequence[str], order_by: Sequence[str], value: str,
                      bucket: Column, out_col: str) -> DataFrame:
    """Add ``out_col``: ``value`` of the row before each row of its key in
    ``order_by`` order (null for the first).

    ``bucket`` must rise with the order (a day of the time column).  The
    lag runs in windows per (key, bucket), so a busy key is split over
    buckets; each bucket's first row takes the last row of the nearest
    earlier bucket, found from one row per (key, bucket).
    """
    keys, order_by = list(keys), list(order_by)
    tagged = df.withColumn("_bucket", bucket)
    w = Window.partitionBy(*keys, "_bucket").orderBy(*order_by)
    tagged = tagged.withColumn(out_col, F.lag(value).over(w)).withColumn("_first", F.row_number().over(w) == 1)
    lasts = tagged.groupBy(*keys, "_bucket").agg(F.max_by(F.col(value), F.struct(*order_by)).alias("_last"))
    carry = Window.partitionBy(*keys).orderBy("_bucket")
    lasts = lasts.withColumn("_carried", F.lag("_last").over(carry)).drop("_last")
    joined = tagged.join(lasts, [*keys, "_bucket"], "left")
    fixed = F.when(F.col("_first"), F.col("_carried")).otherwise(F.col(out_col))
    return joined.withColumn(out_col, fixed).drop("_bucket", "_first", "_carried")


def latest_before(points: DataFrame, events: DataFrame, time_col: str, value: str, out_col: str, span: int,
                  keys: Sequence[str] = (), order_by: Sequence[str] = ()) -> DataFrame:
    """``points`` with ``out_col``: ``value`` of the last event of the same
    ``keys`` at or before each point's time; null if there is none.

    ``time_col`` is a number in both; with negated times the same lookup finds
    the next event.  ``order_by`` settles events of one time.  Keys are not null.

    Points and events are merged in windows of ``span`` time units, so a busy
    key is split over time; a point without an event before it in its own
    window takes the last one of earlier windows.
    """
    keys, order_by = list(keys), list(order_by)
    asked = points.select(*keys, F.col(time_col).alias("_at"), F.struct(*points.columns).alias("_point"))
    seen = events.select(*keys, F.col(time_col).alias("_at"), F.struct(F.col(value).alias("value"), *order_by).alias("_event"))
    both = asked.unionByName(seen, allowMissingColumns=True).withColumn("_window", F.floor(F.col("_at") / F.lit(span)))
    ties = [F.col(f"_event.{c}") for c in order_by]
    so_far = Window.partitionBy(*keys, "_window").orderBy("_at", F.col("_point").isNotNull(), *ties).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    within = both.withColumn("_within", F.last("_event", ignorenulls=True).over(so_far)).filter(F.col("_point").isNotNull())

    last = F.max_by("_event", F.when(F.col("_event").isNotNull(), F.struct("_at", *ties)))
    earlier = Window.partitionBy(*keys).orderBy("_window").rowsBetween(Window.unboundedPreceding, -1)
    ends = both.groupBy(*keys, "_window").agg(last.alias("_last")).withColumn("_carried", F.last("_last", ignorenulls=True).over(earlier))
    joined = within.join(ends, [*keys, "_window"], "left")
    return joined.select("_point.*", F.coalesce("_within", "_carried")["value"].alias(out_col))
