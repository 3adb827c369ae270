"""Loss detection and recurrence on the trailing pair metrics."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recoup.config import WinbackConfig
from recoup.functions.numeric import cents, int_div

LOSS_COLUMNS = [
    "location_id", "pack_id", "span_days", "rev_15m", "rev_3m", "rev_1m",
    "qty_15m", "orders_15m", "opportunity",
]


def shortfall(rev15: Column, rev3: Column, cfg: WinbackConfig) -> Column:
    """The opportunity of a loss, as ``loss_rows`` explains it; NULL for revenue that is none."""
    p = cfg.periods
    return F.when(rev15 - rev3 * p > F.lit(cfg.min_loss * p), cents(rev15 / F.lit(p) - rev3))


def loss_rows(metrics: DataFrame, cfg: WinbackConfig) -> DataFrame:
    """Rows of ``metrics`` that are losses, with their ``opportunity``; other columns kept.

    With p periods (15 / 3 = 5) the test ``rev_15m / p - rev_3m > min_loss`` is
    evaluated exactly as ``rev_15m - p * rev_3m > p * min_loss``; it also implies
    the source's first test ``rev_15m / p > rev_3m``. A NULL sum never passes. The
    opportunity is the shortfall ``rev_15m / p - rev_3m`` rounded half away from
    zero to cents.
    """
    opportunity = shortfall(F.col("rev_15m"), F.col("rev_3m"), cfg)
    return metrics.withColumn("opportunity", opportunity).where(F.col("opportunity").isNotNull())


def detect_losses(metrics: DataFrame, cfg: WinbackConfig) -> DataFrame:
    """Pairs whose recent revenue falls more than ``min_loss`` below the lookback's per-period average."""
    return loss_rows(metrics, cfg).select(*LOSS_COLUMNS)


def recurrence_column():
    """Days per order: span_days / orders_15m to cents, half away from zero; NULL without orders.

    Computed in integers, (200 * span + n) div (2 * n) hundredths, so it is exact.
    """
    span = F.col("span_days").cast("long")
    n = F.col("orders_15m").cast("long")
    hundredths = int_div(span * 200 + n, n * 2)
    return F.when(n == 0, F.lit(None)).otherwise(
        (hundredths.cast("decimal(23,0)") * F.lit(Decimal("0.01"))).cast("decimal(23,2)")
    )


def recurrence(metrics: DataFrame) -> DataFrame:
    return metrics.select("location_id", "pack_id", recurrence_column().alias("recurrence"))
