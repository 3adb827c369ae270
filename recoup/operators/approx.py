"""Approximate versions of counts and quintile cut-offs for very large inputs.

Distinct counts use theta sketches (``theta_sketch_agg``): a sketch keeps every
distinct hash until it holds 2^lg entries, so counts below that are exact, and
beyond it the estimate's relative standard error is about 2^(-lg/2) while the
memory per group stays bounded. Sketches aggregate map-side and merge, so the
distinct values themselves are never exchanged. Quintile cut-offs use
``percentile_approx`` (Greenwald-Khanna), also fixed memory per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Sketch sizes (log2 of entries): exact up to 65,536 distinct values for the
# one-row lead counts, up to 16,384 orders per pair (0.8% error beyond).
LEAD_COUNT_LG = 16
PAIR_ORDER_LG = 14
# percentile_approx accuracy: rank error at most 1 / accuracy of the rows.
QUANTILE_ACCURACY = 10000


def _distinct(col: str, lg: int):
    return F.theta_sketch_estimate(F.theta_sketch_agg(col, lg)).cast("double")


def approx_lead_counts(leads: DataFrame) -> DataFrame:
    return leads.agg(
        _distinct("account_id", LEAD_COUNT_LG).alias("n_accounts"),
        _distinct("location_id", LEAD_COUNT_LG).alias("n_locations"),
        _distinct("sku", LEAD_COUNT_LG).alias("n_skus"),
    )


def approx_quintile_cutoffs(location_sales: DataFrame, k: int = 5) -> DataFrame:
    """Values separating the k location buckets of revenue and of growth, q = 1 .. k-1."""
    probs = F.array(*[F.lit(q / k) for q in range(1, k)])
    wide = location_sales.agg(
        F.percentile_approx("rev", probs, QUANTILE_ACCURACY).alias("rev"),
        F.percentile_approx("growth", probs, QUANTILE_ACCURACY).alias("growth"),
    )
    return wide.select(
        F.posexplode(F.arrays_zip(F.col("rev").alias("r"), F.col("growth").alias("g")))
    ).select(
        (F.col("pos") + 1).cast("int").alias("q"),
        F.col("col.r").cast("decimal(23,2)").alias("rev_cutoff"),
        F.col("col.g").cast("decimal(23,2)").alias("growth_cutoff"),
    )


def approx_pair_order_counts(lines: DataFrame, window_start, as_of) -> DataFrame:
    """Estimated distinct orders per pair over [window_start, as_of], one row per pair."""
    inside = F.col("ship_date").between(F.lit(window_start), F.lit(as_of))
    return lines.withColumn("_order", F.when(inside, F.col("order_id"))).groupBy(
        "location_id", "pack_id"
    ).agg(_distinct("_order", PAIR_ORDER_LG).alias("orders_15m"))
