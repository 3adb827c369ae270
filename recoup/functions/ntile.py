"""Exact ``ntile`` without a single-partition window.

``ntile(k) OVER (ORDER BY ...)`` over all rows runs in one task in Spark. Here the
rows are range-partitioned and sorted by the full key (Spark's ``orderBy``), each
row takes its index inside its partition from ``monotonically_increasing_id``
(partition id in the upper 31 bits, row number in the lower 33), and the result
is checkpointed so the partition boundaries stay fixed. Counting rows per
partition gives running offsets, a table with one row per partition, so every
row learns its global position. With a grouping key the key leads the sort, and
a group's first position and size come from a grouped aggregate; a hot group is
therefore spread over as many partitions as its rows need.

Bucket of zero-based position i among N rows in k buckets, with q = N div k and
m = N mod k (the first m buckets hold q + 1 rows):
i div (q + 1) + 1 if i < m (q + 1), else m + (i - m (q + 1)) div q + 1.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recoup.functions.numeric import int_div
from recoup.session import ensure_checkpoint_dir

#: Up to about this many groups, every task gets a copy of their sizes.
MANY_GROUPS = 100_000

_ROW_ID = "__ntile_row_id"
_PART = "__ntile_part"
_POS = "__ntile_pos"
_START = "__ntile_start"
_SIZE = "__ntile_size"


def bucket_of(pos: Column, size: Column, k: int) -> Column:
    """1-based ntile bucket of zero-based position ``pos`` in a group of ``size`` rows."""
    q = int_div(size, F.lit(k))
    m = size - q * k
    big = m * (q + 1)
    return F.when(pos < big, int_div(pos, q + 1) + 1).otherwise(
        m + int_div(pos - big, F.greatest(q, F.lit(1))) + 1
    ).cast("int")


def ntile(
    df: DataFrame,
    k: int,
    order_by: Sequence[Column],
    out: str,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Add column ``out`` holding ``ntile(k)`` over ``order_by`` within ``partition_by``.

    ``order_by`` must be a total order (ties broken by a unique key) for the answer
    to be unique. NULL group keys form a group of their own.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    keys = [F.col(c).asc_nulls_first() for c in partition_by] + list(order_by)
    ranked = (
        df.orderBy(*keys)
        .withColumn(_ROW_ID, F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    part = F.shiftright(F.col(_ROW_ID), 33)
    n_groups = F.approx_count_distinct(F.struct(*partition_by)) if partition_by else F.lit(1)
    counts = sorted(tuple(r) for r in ranked.groupBy(part.alias(_PART)).agg(F.count(F.lit(1)), n_groups).collect())
    offsets, running = [], 0
    for _, n, _ in counts:
        offsets.append(running)
        running += n
    # An Arrow table is read without starting Python workers.
    offset_df = spark.createDataFrame(
        pa.table({_PART: pa.array([c[0] for c in counts], pa.int64()), "__ntile_offset": pa.array(offsets, pa.int64())})
    )
    with_pos = (
        ranked.withColumn(_PART, part)
        .join(F.broadcast(offset_df), _PART)
        .withColumn(
            _POS,
            F.col("__ntile_offset") + F.col(_ROW_ID) - F.shiftleft(F.col(_PART), 33),
        )
        .drop("__ntile_offset", _PART, _ROW_ID)
    )
    if not partition_by:
        return with_pos.withColumn(
            out, bucket_of(F.col(_POS), F.lit(running).cast("long"), k)
        ).drop(_POS)

    groups = with_pos.groupBy(*partition_by).agg(
        F.min(_POS).alias(_START), F.count(F.lit(1)).alias(_SIZE)
    )
    if sum(c[2] for c in counts) < MANY_GROUPS:
        groups = F.broadcast(groups)  # saves a shuffle of all rows
    cond = [with_pos[c].eqNullSafe(groups[c]) for c in partition_by]
    joined = with_pos.join(groups, cond).drop(*[groups[c] for c in partition_by])
    return joined.withColumn(
        out, bucket_of(F.col(_POS) - F.col(_START), F.col(_SIZE), k)
    ).drop(_POS, _START, _SIZE)
