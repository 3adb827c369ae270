"""The root-mean-square score of a loss pair's five quintile ranks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recoup.functions.numeric import half_away_cents, int_div

RANKS = ["revenue_rank", "growth_rank", "frequency_rank", "recency_rank", "cadence_rank"]


def score_column(exact: bool = False):
    """sqrt(sum of squared ranks div 5), or with the exact fraction; to cents.

    The divisor is the number of ranks, 5, even when cadence is 0 (missing).
    """
    s = sum(F.col(r).cast("long") * F.col(r).cast("long") for r in RANKS)
    mean = s.cast("double") / 5.0 if exact else int_div(s, F.lit(5)).cast("double")
    return half_away_cents(F.sqrt(mean))


def attach_ranks(
    losses: DataFrame,
    location_ranks: DataFrame,
    pair_ranks: DataFrame,
    cadence: DataFrame,
) -> DataFrame:
    """Add the five ranks: locations inner (NULL location never matches), pairs left, cadence left as 0.

    A null pack matches no rank either, so such a pair has null frequency and recency and no score.
    """
    pair = ["location_id", "pack_id"]
    return (
        losses.join(location_ranks, "location_id")
        .join(pair_ranks, pair, "left")
        .join(cadence, pair, "left")
        .withColumn("cadence_rank", F.coalesce(F.col("cadence_rank"), F.lit(0)).cast("int"))
    )


def rms_score(
    losses: DataFrame,
    location_ranks: DataFrame,
    pair_ranks: DataFrame,
    cadence: DataFrame,
    exact: bool = False,
) -> DataFrame:
    ranked = attach_ranks(losses, location_ranks, pair_ranks, cadence)
    return ranked.select("location_id", "pack_id", *RANKS, score_column(exact).alias("score"))
