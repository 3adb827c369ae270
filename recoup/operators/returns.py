"""Which lost customers buy again by themselves, learned from what became of earlier losses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recoup.config import WinbackConfig, months_back
from recoup.functions.logistic import learned_probability
from recoup.functions.numeric import to_money
from recoup.operators import sales
from recoup.operators.losses import loss_rows
from recoup.session import ensure_checkpoint_dir

PAIR = ["location_id", "pack_id"]
FEATURES = ["purchases", "recent_purchases", "expected", "silent", "overdue"]


def _dated_losses(days: DataFrame, configs: list[WinbackConfig]) -> DataFrame:
    """The losses at each date, with their purchases up to then and whether they bought in the months after.

    ``days`` has a row for each pair and day. It meets all dates at once, so that one
    grouping serves them all.
    """
    dates = [
        F.struct(
            F.lit(c.as_of).alias("at"), F.lit(c.lookback_start).alias("since"), F.lit(c.recent_start).alias("recent"),
            F.lit(months_back(c.as_of, -c.recent_months)).alias("until"),
        )
        for c in configs
    ]
    day, zero = F.col("ship_date"), F.lit(0).cast("decimal(23,2)")
    seen = days.withColumn("d", F.explode(F.array(*dates))).select("*", "d.*").where((day > F.col("since")) & (day <= F.col("until")))
    before = day <= F.col("at")
    recent = before & (day >= F.col("recent"))
    bought = F.col("bought") & before
    metrics = seen.groupBy("at", "since", *PAIR).agg(
        to_money(F.sum(F.when(before, F.col("net_sales")).otherwise(zero))).alias("rev_15m"),
        to_money(F.sum(F.when(recent, F.col("net_sales")).otherwise(zero))).alias("rev_3m"),
        F.count_if(bought).alias("n"), F.count_if(bought & recent).alias("n_recent"),
        F.min(F.when(bought, day)).alias("first"), F.max(F.when(bought, day)).alias("last"),
        F.max((F.col("bought") & ~before).cast("double")).alias("returned"),
    )
    return loss_rows(metrics, configs[0])


def _features() -> dict[str, Column]:
    """A loss can consist of returned goods alone; it counts as one purchase at the start of the lookback."""
    first, last = F.coalesce("first", "since"), F.coalesce("last", "since")
    silent = F.datediff("at", last) + 1.0
    gap = (F.datediff(last, first) + 30.0) / F.greatest("n", F.lit(1))  # a single purchase counts as a monthly one
    return {
        "purchases": F.log1p("n"), "recent_purchases": F.log1p("n_recent"), "expected": F.log(gap),
        "silent": F.log(silent), "overdue": F.log1p(silent / gap),
    }


def lead_return_chances(transaction_lines: DataFrame, deliveries: DataFrame, sku_packs: DataFrame, cfg: WinbackConfig, dates: int = 4) -> DataFrame:
    """The probability of each loss at the as-of date to buy again within three months.

    A logistic regression learns from the losses at ``dates`` earlier dates, a month apart, and from what
    they bought in the three months after; lines dated after the as-of date are not read. Without
    earlier losses of both kinds, every loss gets the same chance.
    """
    ensure_checkpoint_dir(transaction_lines.sparkSession)
    earlier = [cfg.with_(as_of=months_back(cfg.as_of, cfg.recent_months + k)) for k in range(dates)]
    known = transaction_lines.where(F.col("ship_date") <= F.lit(cfg.as_of))
    lines = sales.lookback_sales_lines(known, deliveries, sku_packs, earlier[-1], ["delivery_id", "sku", "ship_date", "net_sales"])
    # All lines of a pair in one place, so that both groupings need this shuffle only and tasks hold few pairs.
    days = lines.repartition(*PAIR).groupBy(*PAIR, "ship_date").agg(F.sum("net_sales").alias("net_sales"), F.coalesce(F.max(F.col("net_sales") > 0), F.lit(False)).alias("bought"))
    found = _dated_losses(days, [cfg, *earlier]).withColumns(_features()).checkpoint()

    now = found.where(F.col("at") == F.lit(cfg.as_of))
    past = found.where(F.col("at") < F.lit(cfg.as_of)).select("returned", *FEATURES)
    n, returned = past.agg(F.count("*"), F.coalesce(F.sum("returned"), F.lit(0.0))).first()
    chance = F.lit((returned + 0.5) / (n + 1))
    if 0 < returned < n:
        chance = learned_probability(past, FEATURES, "returned")
    return now.select(*PAIR, "opportunity", chance.alias("return_chance"))
