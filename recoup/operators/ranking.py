"""Quintile ranks of locations and pairs, with the total orders that make them unique.

All ranks use ``recoup.functions.ntile``: 5 is the highest revenue, growth,
order count, recency or cadence. NULL measures sort as largest and ties are
broken by location_id ascending, NULL last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recoup.functions.ntile import ntile


def _loc():
    return F.col("location_id").asc_nulls_last()


def location_quintiles(sales: DataFrame, k: int = 5) -> DataFrame:
    """Global quintiles of lookback revenue and of current minus prior revenue."""
    base = sales.select(
        "location_id",
        "rev",
        (F.col("current_rev") - F.col("prior_rev")).alias("_growth"),
    )
    ranked = ntile(base, k, [F.col("rev").asc_nulls_last(), _loc()], "revenue_rank")
    ranked = ntile(
        ranked, k, [F.col("_growth").asc_nulls_last(), _loc()], "growth_rank"
    )
    return ranked.select("location_id", "revenue_rank", "growth_rank")


def pair_quintiles(activity: DataFrame, k: int = 5) -> DataFrame:
    """Quintiles within each pack: frequency by orders, recency by days since (recent is 5)."""
    base = activity.select("location_id", "pack_id", "orders", "days_since")
    ranked = ntile(
        base, k, [F.col("orders").asc_nulls_last(), _loc()], "frequency_rank",
        partition_by=["pack_id"],
    )
    ranked = ntile(
        ranked, k, [F.col("days_since").desc_nulls_first(), _loc()], "recency_rank",
        partition_by=["pack_id"],
    )
    return ranked.select("location_id", "pack_id", "frequency_rank", "recency_rank")


def cadence_quintile(gaps: DataFrame, k: int = 5) -> DataFrame:
    """Quintile within each pack of the mean gap, longest first, so the shortest gap gets 5."""
    base = gaps.select("location_id", "pack_id", "avg_gap_days")
    ranked = ntile(
        base, k, [F.col("avg_gap_days").desc_nulls_first(), _loc()], "cadence_rank",
        partition_by=["pack_id"],
    )
    return ranked.select("location_id", "pack_id", "cadence_rank")
