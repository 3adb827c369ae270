"""Early and hidden signs of customers leaving: long silences and changes of brand."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from recoup.config import WinbackConfig

PAIR = ["location_id", "pack_id"]


def silent_buyers(dates: DataFrame, losses: DataFrame, metrics: DataFrame, cfg: WinbackConfig) -> DataFrame:
    """Pairs without a purchase for longer than ever before that are no losses yet.

    ``dates`` holds each pair's distinct purchase dates; those after the as-of date don't
    end a silence. Pairs need two dates, a location and a pack.
    """
    known = dates.where((F.col("ship_date") <= F.lit(cfg.as_of)) & F.col("location_id").isNotNull() & F.col("pack_id").isNotNull())
    before = F.lag("ship_date").over(Window.partitionBy(*PAIR).orderBy("ship_date"))  # a row a day at most
    silences = (
        known.withColumn("gap", F.datediff("ship_date", before))
        .groupBy(*PAIR)
        .agg(F.max("ship_date").alias("last_purchase"), F.max("gap").alias("longest_gap_days"), F.count(F.lit(1)).alias("n_dates"))
        .withColumn("days_silent", F.datediff(F.lit(cfg.as_of), "last_purchase"))
        .where(F.col("days_silent") > F.col("longest_gap_days"))
    )
    found = silences.join(losses.select(*PAIR), PAIR, "left_anti").join(metrics.select(*PAIR, "rev_15m"), PAIR)
    return found.select(*PAIR, "last_purchase", "days_silent", "longest_gap_days", "n_dates", "rev_15m")


def brand_switches(lines: DataFrame, brand_catalog: DataFrame, cfg: WinbackConfig) -> DataFrame:
    """Which brand led a pair's purchases before the recent months, and which leads them now.

    A brand leads with the greatest revenue above 0, on ties the first by name. A null
    ``from_brand`` is a new buyer, a null ``to_brand`` a lost one.
    """
    name = F.lower(F.trim("brand"))
    brands = brand_catalog.where(name != "").groupBy("sku").agg(F.min(name).alias("brand"))
    recent = F.col("ship_date") >= F.lit(cfg.recent_start)
    revenue = (
        lines.where(F.col("ship_date") <= F.lit(cfg.as_of))
        .join(brands, "sku")
        .groupBy(*PAIR, "brand")
        .agg(F.sum(F.when(~recent, F.col("net_sales"))).alias("earlier"), F.sum(F.when(recent, F.col("net_sales"))).alias("recent"))
    )

    def leader(period: str):
        return F.min(F.when(F.col(period) > 0, F.struct((-F.col(period)).alias("loss"), "brand")))

    led = revenue.groupBy(*PAIR).agg(leader("earlier").alias("a"), leader("recent").alias("b"))
    led = led.where(F.col("a").isNotNull() | F.col("b").isNotNull())
    money = lambda c: F.coalesce(-F.sum(c), F.lit(0)).cast("decimal(23,2)")
    return led.groupBy(F.col("a.brand").alias("from_brand"), F.col("b.brand").alias("to_brand")).agg(
        F.count(F.lit(1)).alias("n_pairs"), F.count_distinct("location_id").alias("n_locations"),
        money("a.loss").alias("earlier_rev"), money("b.loss").alias("recent_rev"),
    )
