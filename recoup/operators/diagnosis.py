"""Why a pair buys less: a seasonal dip, fewer units, lower prices or other packs instead."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recoup.config import WinbackConfig, months_back
from recoup.functions.numeric import MONEY, cents
from recoup.operators.losses import loss_rows

PAIR = ["location_id", "pack_id"]


def _quotient_cents(amount: Column, divisor: Column) -> Column:
    """``amount / divisor`` rounded once, half away from zero, to cents; NULL when the divisor is 0.

    Worked out in whole cents, since a decimal quotient would be rounded twice.
    """
    top, bottom = F.abs(amount * 100).cast("decimal(38,0)"), F.abs(divisor)
    whole = F.call_function("div", top * 2 + bottom, F.when(bottom != 0, bottom * 2))
    sign = F.when((amount < 0) == (divisor < 0), F.lit(1)).otherwise(F.lit(-1))
    return (whole * sign * F.lit(Decimal("0.01"))).cast(MONEY)


def loss_diagnosis(lines: DataFrame, pairs: DataFrame, products: DataFrame, cfg: WinbackConfig) -> DataFrame:
    """One row per loss with the likely reasons for its shortfall.

    ``pairs`` is the table of all pairs. ``same_quarter_rev`` is the revenue of the same
    months a year earlier; a dip that was there already is seasonal. ``volume_effect`` and
    ``price_effect`` split the shortfall into fewer units and lower prices; both are null
    without units. ``moved_rev`` is what the location spends above its average on other
    packs of the same product line.
    """
    year_ago = F.lit(months_back(cfg.as_of, 12))
    earlier = (
        lines.where(F.col("ship_date") <= year_ago)
        .groupBy(F.col("location_id").alias("l"), F.col("pack_id").alias("p"))
        .agg(F.sum("net_sales").alias("earlier"))
    )
    line_of = products.select("sku", "product_line_code")
    coded = pairs.withColumn("sku", F.col(cfg.anchor)["sku"]).join(line_of, "sku", "left")

    # In units of one period's share, to stay exact; a loss itself is below average and adds nothing.
    above = F.col("rev_3m") * cfg.periods - F.col("rev_15m")
    moved = (
        coded.where((above > 0) & F.col("location_id").isNotNull() & F.col("product_line_code").isNotNull())
        .groupBy("location_id", "product_line_code")
        .agg(F.sum(above).alias("moved"))
    )
    same_pair = F.col("location_id").eqNullSafe(F.col("l")) & F.col("pack_id").eqNullSafe(F.col("p"))
    found = loss_rows(coded, cfg).join(earlier, same_pair, "left").join(moved, ["location_id", "product_line_code"], "left")

    rev, recent = F.col("rev_15m"), F.col("rev_3m")
    units, recent_units = (F.col(c).cast("decimal(14,0)") for c in ("qty_15m", "qty_3m"))
    same_quarter = F.coalesce("earlier", F.lit(0)).cast(MONEY)
    return found.select(
        *PAIR,
        "opportunity",
        same_quarter.alias("same_quarter_rev"),
        (same_quarter - recent <= cfg.min_loss).alias("is_seasonal"),
        _quotient_cents((units - recent_units * cfg.periods) * rev, units * cfg.periods).alias("volume_effect"),
        _quotient_cents(recent_units * rev - recent * units, units).alias("price_effect"),
        cents(F.coalesce("moved", F.lit(0)) / cfg.periods).alias("moved_rev"),
    )
