"""How revenue moved: by customer, by single order, and from discontinued products to others."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recoup.config import WinbackConfig, months_back
from recoup.functions.numeric import cents, to_money
from recoup.operators.losses import loss_rows

PAIR = ["location_id", "pack_id"]


def revenue_bridge(lines: DataFrame, products: DataFrame, as_of: date, base: date, months: int = 3) -> DataFrame:
    """Revenue of the months up to ``base`` against that up to ``as_of``: accounts lost, shrunk, grown and new.

    In total, by product line and by SKU. An account's change counts whole in one of the four,
    so they bridge the two revenues exactly. ``lines`` hold the current version of each line.
    """
    amount = F.coalesce("net_sales", F.lit(0))
    periods = {name: F.col("ship_date").between(F.lit(months_back(day, months)), F.lit(day)) for name, day in (("base", base), ("current", as_of))}
    sums = [F.sum(F.when(inside, amount).otherwise(0)).alias(name) for name, inside in periods.items()]
    by_sku = lines.where(periods["base"] | periods["current"]).groupBy("account_id", "sku").agg(*sums)
    coded = by_sku.join(products.select("sku", "product_line_code"), "sku", "left")
    segments = F.explode(F.array(*[
        F.struct(F.lit(level).alias("level"), F.col(c).cast("string").alias("segment") if c else F.lit(None).cast("string").alias("segment"))
        for level, c in (("all", None), ("product_line", "product_line_code"), ("sku", "sku"))
    ]))
    accounts = coded.select("account_id", "base", "current", segments.alias("x")).groupBy("x.level", "x.segment", "account_id")
    accounts = accounts.agg(F.sum("base").alias("b"), F.sum("current").alias("c"))
    b, c = F.col("b"), F.col("c")
    lost, new = (b > 0) & (c <= 0), (b <= 0) & (c > 0)
    stayed = ~lost & ~new
    moved = {"lost_rev": lost, "shrunk_rev": stayed & (c < b), "grown_rev": stayed & (c > b), "new_rev": new}
    return accounts.groupBy("level", "segment").agg(
        to_money(F.sum("b")).alias("base_rev"), *[to_money(F.sum(F.when(which, c - b).otherwise(0))).alias(k) for k, which in moved.items()],
        to_money(F.sum("c")).alias("current_rev"), F.count_if(lost).alias("n_lost"), F.count_if(new).alias("n_new"),
    )


def one_off_losses(lines: DataFrame, cfg: WinbackConfig) -> DataFrame:
    """Losses with the order without which they would be smallest, and whether they would then be losses at all.

    ``lines`` are lookback lines with location and pack. Each pair's orders are summed first;
    leaving one out is then a subtraction, not another pass.
    """
    p = cfg.periods
    zero = F.lit(0).cast("decimal(23,2)")
    inside = lambda start: F.sum(F.when(F.col("ship_date").between(F.lit(start), F.lit(cfg.as_of)), F.coalesce("net_sales", zero)).otherwise(zero))
    orders = lines.where(F.col("ship_date") <= F.lit(cfg.as_of)).groupBy(*PAIR, "order_id").agg(
        to_money(inside(cfg.lookback_start)).alias("order_rev"), to_money(inside(cfg.recent_start)).alias("order_recent")
    )
    pairs = orders.groupBy(*PAIR).agg(to_money(F.sum("order_rev")).alias("rev_15m"), to_money(F.sum("order_recent")).alias("rev_3m"))
    lost = loss_rows(pairs, cfg)
    same = [lost[k].eqNullSafe(orders[k]) for k in PAIR]
    # The shortfall times the number of periods, which is exact.
    without = (F.col("rev_15m") - F.col("order_rev")) - (F.col("rev_3m") - F.col("order_recent")) * p
    each = lost.join(orders, same).select(*[lost[k] for k in PAIR], "opportunity", F.when(F.col("order_id").isNotNull(), F.struct(without.alias("without"), "order_id", "order_rev")).alias("x"))
    best = each.groupBy(*PAIR, "opportunity").agg(F.min("x").alias("x"))
    return best.select(
        *PAIR, "opportunity", "x.order_id", "x.order_rev", cents(F.col("x.without") / F.lit(p)).alias("shortfall_without"),
        F.coalesce(F.col("x.without") <= F.lit(cfg.min_loss * p), F.lit(False)).alias("is_one_off"),
    )


def discontinued_sku_successors(
    transaction_lines: DataFrame, deliveries: DataFrame, sku_packs: DataFrame, products: DataFrame, losses: DataFrame, as_of: date
) -> DataFrame:
    """For each SKU no longer on sale, the active SKU of its pack that most of its buyers moved to.

    A buyer is a location; it moved if it last bought the other SKU after this one.
    ``losses`` has the anchor ``sku`` and ``opportunity`` of every loss.
    """
    bought = transaction_lines.where(F.col("ship_date") <= F.lit(as_of)).groupBy("delivery_id", "sku").agg(F.max("ship_date").alias("last"))
    places = deliveries.where("location_id is not null").select("delivery_id", "location_id").distinct()
    bought = bought.join(places, "delivery_id").groupBy("location_id", "sku").agg(F.max("last").alias("last"))
    packs = sku_packs.where("pack_id is not null").select("sku", "pack_id").distinct()
    active = products.select("sku", "sku_name")
    gone = bought.join(packs, "sku").join(active, "sku", "left_anti")
    now = bought.join(packs, "sku").join(active, "sku").select("location_id", "pack_id", F.col("sku").alias("successor"), F.col("last").alias("since"))
    moves = gone.join(now, ["location_id", "pack_id"]).where("since > last").select("sku", "location_id", "successor").distinct()
    best = moves.groupBy("sku", "successor").count().groupBy("sku").agg(F.min(F.struct((-F.col("count")).alias("less"), "successor")).alias("x"))
    best = best.select("sku", "x.successor", (-F.col("x.less")).alias("n_moved"))
    lost = losses.groupBy("sku").agg(F.count("*").alias("n_losses"), F.sum("opportunity").alias("lost_opportunity"))
    buyers = gone.groupBy("sku").agg(F.count_distinct("location_id").alias("n_buyers"))
    names = active.select(F.col("sku").alias("successor"), F.col("sku_name").alias("successor_name"))
    found = buyers.join(best, "sku", "left").join(lost, "sku", "left").join(names, "successor", "left")
    return found.select(
        "sku", "n_buyers", "successor", "successor_name", F.coalesce("n_moved", F.lit(0)).alias("n_moved"),
        F.coalesce("n_losses", F.lit(0)).alias("n_losses"), to_money(F.coalesce("lost_opportunity", F.lit(0))).alias("lost_opportunity"),
    )
