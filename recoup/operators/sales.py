"""Sales populations and the per-location and per-pair measures built on them.

Three populations exist, as in the analysis this library reproduces:

* location measures read lines joined to their delivery point only;
* pair measures read lines joined to delivery point and pack;
* prices read lines joined to the sold-to account's address (see ``pricing``).

A *pair* is one (location_id, pack_id). Every lookback starts after D minus 15
months and, unless ``cap_at_as_of`` is set, has no upper bound; the trailing
windows inside it end at D. Repeated dimension keys multiply lines, as an inner
join does.

The pair measures are fused: the lines of a pair are brought together once, and
one aggregation gives trailing sums, distinct orders and dates, and both anchor lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from recoup.config import WinbackConfig
from recoup.functions.numeric import int_div, to_money

PAIR = ["location_id", "pack_id"]
LINE_COLUMNS = [
    "line_id", "delivery_id", "account_id", "sku", "order_id",
    "ship_date", "net_sales", "quantity", "loaded_at",
]
ANCHOR_FIELDS = ["ship_date", "order_id", "sku", "net_sales", "quantity"]


def lookback_filter(lines: DataFrame, cfg: WinbackConfig) -> DataFrame:
    """Lines shipped after D minus the lookback; capped at D when asked."""
    cond = F.col("ship_date") > F.lit(cfg.lookback_start)
    if cfg.cap_at_as_of:
        cond = cond & (F.col("ship_date") <= F.lit(cfg.as_of))
    return lines.where(cond)


def lookback_sales_lines(
    transaction_lines: DataFrame,
    deliveries: DataFrame,
    sku_packs: DataFrame,
    cfg: WinbackConfig,
    columns: list[str] | None = None,
) -> DataFrame:
    """Lookback lines with their location and pack (inner joins, exact keys)."""
    cols = columns or LINE_COLUMNS
    lines = lookback_filter(transaction_lines, cfg).select(*cols)
    return (
        lines.join(deliveries.select("delivery_id", "location_id"), "delivery_id")
        .join(sku_packs.select("sku", "pack_id"), "sku")
        .select(*cols, "location_id", "pack_id")
    )


def _between(lo, hi) -> Column:
    return F.col("ship_date").between(F.lit(lo), F.lit(hi))


def location_sales(
    transaction_lines: DataFrame, deliveries: DataFrame, cfg: WinbackConfig
) -> DataFrame:
    """Lookback revenue per location with the prior and current 60-day periods.

    Lines are summed per delivery point first (map-side combine collapses a hot
    delivery point), then joined to locations and summed again; sums commute with
    the join's row multiplication, so the result equals joining every line.
    """
    prior = _between(cfg.prior_start, cfg.current_start)
    current = _between(cfg.current_start, cfg.as_of)
    net = F.col("net_sales")
    zero = F.lit(0).cast("decimal(23,2)")
    per_point = (
        lookback_filter(transaction_lines, cfg)
        .select("delivery_id", "ship_date", "net_sales")
        .groupBy("delivery_id")
        .agg(
            F.sum(net).alias("rev"),
            F.sum(F.when(prior, net).otherwise(zero)).alias("prior_rev"),
            F.sum(F.when(current, net).otherwise(zero)).alias("current_rev"),
        )
    )
    return (
        per_point.join(deliveries.select("delivery_id", "location_id"), "delivery_id")
        .groupBy("location_id")
        .agg(
            to_money(F.sum("rev")).alias("rev"),
            to_money(F.sum("prior_rev")).alias("prior_rev"),
            to_money(F.sum("current_rev")).alias("current_rev"),
        )
        .withColumn("growth", to_money(F.col("current_rev") - F.col("prior_rev")))
    )


def pair_sequence(lines: DataFrame) -> DataFrame:
    """Lines with location and pack, each with its neighbours among the lines of its pair.

    ``day_before`` and ``day_after`` are the ship dates of the lines before and after it in the order of
    ``ANCHOR_FIELDS``; ``order_before`` and ``order_day_before`` belong to the line before it by order and date.
    The lines of a pair lie together afterwards, so one shuffle serves all pair measures, at any date.
    """
    by_day = Window.partitionBy(*PAIR).orderBy(*ANCHOR_FIELDS)
    by_order = Window.partitionBy(*PAIR).orderBy("order_id", "ship_date")
    day = F.col("ship_date")
    found = lines.select(*PAIR, *ANCHOR_FIELDS).withColumns({"day_before": F.lag(day).over(by_day), "day_after": F.lead(day).over(by_day)})
    return found.withColumns({"order_before": F.lag("order_id").over(by_order), "order_day_before": F.lag(day).over(by_order)})


def _total(value: Column, inside: Column, zero: Column) -> Column:
    """The sum of ``value`` over the rows ``inside``, where every other row counts as 0 rather than NULL."""
    return F.coalesce(F.sum(F.when(inside, value)), F.when(~F.every(inside), zero))


def pair_revenue(lines: DataFrame, cfg: WinbackConfig, marks: list[str]) -> DataFrame:
    """The revenue of ``pair_facts`` over 15 and 3 months, for several populations of lines at once.

    Each of ``marks`` is a boolean column that tells the lines of one population. Its sums, ``rev_15m_<mark>``
    and ``rev_3m_<mark>``, are NULL for pairs without a line in it.
    """
    zero = F.lit(0).cast("decimal(23,2)")
    within = {"15m": _between(cfg.lookback_start, cfg.as_of), "3m": _between(cfg.recent_start, cfg.as_of)}
    # NULL for lines of other populations, which no aggregate counts then.
    sums = [
        to_money(_total(F.col("net_sales"), F.when(F.col(mark), w), zero)).alias(f"rev_{name}_{mark}")
        for mark in marks for name, w in within.items()
    ]
    return lines.groupBy(*PAIR).agg(*sums)


def pair_facts(lines: DataFrame, cfg: WinbackConfig) -> DataFrame:
    """All per-pair line measures in one aggregation.

    ``lines`` are lookback lines with location and pack, or such lines of a ``pair_sequence``. Output, one row per pair
    (NULL location or pack being values): first_sale, last_sale, span_days,
    rev/qty/orders over 15 months, 3 months and 30 days up to D, orders (all
    distinct orders), days_since, the earliest and latest anchor lines as
    structs of (ship_date, order_id, sku, net_sales, quantity), and avg_gap_days.

    An order counts in a period at its first line there, a date at its first line. ``avg_gap_days`` is the mean of the days
    between consecutive dates, truncated: (last - first) div (dates - 1), as the gaps telescope.
    It is NULL for pairs with one date, or a NULL location or pack.
    """
    seq = lines if "day_before" in lines.columns else pair_sequence(lines)
    starts = {"15m": cfg.lookback_start, "3m": cfg.recent_start, "1m": cfg.short_start}
    day, start, end = F.col("ship_date"), F.lit(cfg.lookback_start), F.lit(cfg.as_of)
    within = {name: _between(since, cfg.as_of) for name, since in starts.items()}
    line = F.struct(*ANCHOR_FIELDS)
    first = F.col("day_before").isNull() | (F.col("day_before") <= start)
    last = F.col("day_after").isNull() | ((F.col("day_after") > end) & F.lit(cfg.cap_at_as_of))

    has_order = F.col("order_id").isNotNull()
    day_before = F.when((F.col("order_before") == F.col("order_id")) & (F.col("order_day_before") > start), F.col("order_day_before"))
    begins = lambda since: has_order & (day_before.isNull() | (day_before < F.lit(since)))
    zero = F.lit(0).cast("decimal(23,2)")
    facts = seq.groupBy(*PAIR).agg(
        F.min("ship_date").alias("first_sale"),
        F.max("ship_date").alias("last_sale"),
        *[to_money(_total(F.col("net_sales"), w, zero)).alias(f"rev_{name}") for name, w in within.items()],
        *[_total(F.col("quantity").cast("bigint"), w, F.lit(0).cast("bigint")).alias(f"qty_{name}") for name, w in within.items()],
        *[F.count_if(within[name] & begins(since)).alias(f"orders_{name}") for name, since in starts.items()],
        F.count_if(has_order & day_before.isNull()).alias("orders"),
        F.max(F.when(first, line)).alias("earliest"),
        F.max(F.when(last, line)).alias("latest"),
        F.count_if(first | (F.col("day_before") != day)).alias("n_dates"),
    )
    span = F.datediff("last_sale", "first_sale")
    known = F.col("location_id").isNotNull() & F.col("pack_id").isNotNull()
    return facts.select(
        *[c for c in facts.columns if c != "n_dates"],
        span.cast("int").alias("span_days"),
        F.datediff(end, F.col("last_sale")).cast("int").alias("days_since"),
        F.when(known, int_div(span, F.col("n_dates") - 1)).alias("avg_gap_days"),
    )


TRAILING_COLUMNS = [
    "location_id", "pack_id", "first_sale", "last_sale", "span_days",
    "rev_15m", "rev_3m", "rev_1m", "qty_15m", "qty_3m", "qty_1m",
    "orders_15m", "orders_3m", "orders_1m",
]


def trailing_metrics(facts: DataFrame) -> DataFrame:
    return facts.select(*TRAILING_COLUMNS)


def pair_activity(facts: DataFrame) -> DataFrame:
    return facts.select(*PAIR, "orders", "days_since")


def anchor_purchase(facts: DataFrame, which: str = "earliest") -> DataFrame:
    """One anchor line per pair: the earliest (as the source does) or the latest."""
    if which not in ("earliest", "latest"):
        raise ValueError(f"anchor must be 'earliest' or 'latest', not {which!r}")
    a = F.col(which)
    return facts.select(
        *PAIR,
        a["sku"].alias("sku"),
        a["net_sales"].alias("last_revenue"),
        a["quantity"].alias("last_quantity"),
        a["ship_date"].alias("last_order"),
    )


def pair_dates(lines: DataFrame) -> DataFrame:
    """Distinct (pair, ship_date) of the lookback lines."""
    return lines.select(*PAIR, "ship_date").distinct()


def purchase_sequence(dates: DataFrame) -> DataFrame:
    """Number each pair's distinct dates 1, 2, 3, ... in date order.

    The window is partitioned by pair; a pair holds at most one row per calendar
    day of the lookback, so no partition grows with the data.
    """
    w = Window.partitionBy(*PAIR).orderBy("ship_date")
    return dates.withColumn("seq", F.row_number().over(w).cast("int"))


def monthly_pair_revenue(
    transaction_lines: DataFrame, deliveries: DataFrame, sku_packs: DataFrame
) -> DataFrame:
    """Revenue, units, orders and lines per (pair, calendar month) over the whole history."""
    lines = (
        transaction_lines.where(F.col("ship_date").isNotNull())
        .select("delivery_id", "sku", "order_id", "ship_date", "net_sales", "quantity")
        .join(deliveries.select("delivery_id", "location_id"), "delivery_id")
        .join(sku_packs.select("sku", "pack_id"), "sku")
        .withColumn("month", F.trunc("ship_date", "month"))
    )
    per_order = lines.groupBy(*PAIR, "month", "order_id").agg(
        F.sum("net_sales").alias("revenue"),
        F.sum(F.col("quantity").cast("bigint")).alias("quantity"),
        F.count(F.lit(1)).alias("n_lines"),
    )
    return per_order.groupBy(*PAIR, "month").agg(
        to_money(F.sum("revenue")).alias("revenue"),
        F.sum("quantity").cast("bigint").alias("quantity"),
        F.count("order_id").alias("n_orders"),
        F.sum("n_lines").cast("bigint").alias("n_lines"),
    )
