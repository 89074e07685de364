"""Skew-safe ordered scans.

A running aggregate "per key, in log order" is naturally a window
``partitionBy(key).orderBy(...)``. When one key holds a large share of the log,
that window sorts the whole share inside one task. The scans here split every key
into buckets of consecutive order positions (for example ``offset div 65536`` of a
partition, or an hour of time) and work in two levels:

1. Per ``(key, bucket)``: the bucket's own totals (a partially aggregated shuffle),
   then an exclusive prefix over the buckets of each key. That table has one row per
   non-empty bucket, so even a hot key contributes only ``rows / bucket size`` rows.
2. Per ``(key, bucket)`` again: a window over the bucket's rows, offset by the
   prefix. No window partition is larger than one bucket.

The buckets must be non-decreasing in the row order inside each key. Where no column
bounds how many rows share a bucket (times can pile up in one minute),
:func:`even_buckets` cuts the rows themselves into buckets of a stated size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logtide.session import stored

#: Rows per bucket where buckets are cut by row count.
BUCKET_ROWS = 1 << 16


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def running_aggregates(df: DataFrame, keys: Sequence[str], order: Sequence, buckets: Sequence,
                       sums: dict | None = None, maxes: dict | None = None,
                       count: str | None = None, inclusive: bool = True) -> DataFrame:
    """Add running sums, maxima and a row count per key in ``order``.

    ``sums``/``maxes`` map output names to columns. With ``inclusive`` the current
    row is part of its own total; otherwise only strictly earlier rows are (and the
    first row of a key gets 0 for sums and counts and null for maxima).
    Rows with a null key are scanned as one key of their own.

    The key travels as one struct column (struct equality treats nulls as equal),
    so the join back to the bucket prefixes and the per-bucket window hash on the
    same columns and share one exchange of the full data.
    """
    sums = dict(sums or {})
    maxes = dict(maxes or {})
    bucket_names = [f"_bk{i}" for i in range(len(buckets))]
    base_cols = df.columns
    staged = df.select("*", F.struct(*[F.col(k) for k in keys]).alias("_rk"),
                       *[_col(b).alias(n) for b, n in zip(buckets, bucket_names)],
                       *[_col(c).alias(f"_vs_{n}") for n, c in sums.items()],
                       *[_col(c).alias(f"_vm_{n}") for n, c in maxes.items()])

    per_bucket = staged.groupBy("_rk", *bucket_names).agg(
        F.count(F.lit(1)).alias("_pc"),
        *[F.sum(f"_vs_{n}").alias(f"_ps_{n}") for n in sums],
        *[F.max(f"_vm_{n}").alias(f"_pm_{n}") for n in maxes],
    )
    before = Window.partitionBy("_rk").orderBy(*bucket_names).rowsBetween(Window.unboundedPreceding, -1)
    prefix = per_bucket.select(
        "_rk", *bucket_names,
        F.coalesce(F.sum("_pc").over(before), F.lit(0)).alias("_bc"),
        *[F.coalesce(F.sum(f"_ps_{n}").over(before), F.lit(0)).alias(f"_bs_{n}") for n in sums],
        *[F.max(f"_pm_{n}").over(before).alias(f"_bm_{n}") for n in maxes],
    )
    joined = staged.join(prefix, ["_rk", *bucket_names], "inner")

    frame_end = Window.currentRow if inclusive else -1
    within = Window.partitionBy("_rk", *bucket_names).orderBy(*[_col(o) for o in order]) \
        .rowsBetween(Window.unboundedPreceding, frame_end)
    out = [F.col(c) for c in base_cols]
    if count:
        out.append((F.col("_bc") + F.count(F.lit(1)).over(within)).alias(count))
    for n in sums:
        out.append((F.col(f"_bs_{n}") + F.coalesce(F.sum(f"_vs_{n}").over(within), F.lit(0))).alias(n))
    for n in maxes:
        out.append(F.greatest(F.max(f"_vm_{n}").over(within), F.col(f"_bm_{n}")).alias(n))
    return joined.select(*out)


def _placed(df: DataFrame, order: Sequence, partitions: int | None = None) -> DataFrame:
    """``df`` in ``order``, with ``_part`` (a range of the order) and ``_pos`` (place in it, from 0).

    Spark samples the rows to choose ranges of about equal size. The places come from task partition ids, which
    a later read need not repeat, so the rows are stored with them once."""
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cols = [_col(o) for o in order]
    numbered = df.repartitionByRange(n, *cols).sortWithinPartitions(*cols).withColumn("_rid", F.monotonically_increasing_id())
    return stored(numbered.withColumn("_part", F.shiftright("_rid", 33))
                  .withColumn("_pos", F.col("_rid").bitwiseAND(F.lit((1 << 33) - 1))).drop("_rid"), "ordered-rows")


def even_buckets(df: DataFrame, keys: Sequence[str], order: Sequence, rows: int = BUCKET_ROWS, name: str = "bucket") -> DataFrame:
    """Add a bucket number that never falls in ``order`` within a key, with at most ``rows`` rows in each bucket.

    The bound holds however many rows share a key or a time. ``(*keys, *order)`` should be a total order; rows equal in
    all of it may land on either side of a boundary. The result is a stored table, so that every reader sees the same buckets."""
    placed = _placed(df, [*keys, *order])
    return placed.withColumn(name, F.shiftleft("_part", 33) + F.floor(F.col("_pos") / F.lit(rows))).drop("_part", "_pos")


def global_rank(df: DataFrame, order: Sequence, name: str = "rank",
                partitions: int | None = None) -> DataFrame:
    """Number all rows 1..n in ``order`` (which must be a total order) without a
    single-task window.

    Rows are range-partitioned and sorted; each partition's row count is
    prefix-summed over the (few) partitions and broadcast back, so the rank is
    ``rows in earlier partitions + position in the partition``.
    """
    ordered = _placed(df, order, partitions)
    sizes = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    starts = sizes.select("_part", F.coalesce(F.sum("_n").over(
        Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_start"))
    # One row per range partition: a bounded broadcast.
    ranked = ordered.join(F.broadcast(starts), "_part")
    return ranked.withColumn(name, F.col("_start") + F.col("_pos") + 1).drop("_part", "_pos", "_start")
