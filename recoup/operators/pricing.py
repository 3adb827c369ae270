"""Country average selling prices and the price realization of loss pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recoup.config import WinbackConfig
from recoup.functions.numeric import half_away_cents


def average_selling_price(
    transaction_lines: DataFrame, addresses: DataFrame, cfg: WinbackConfig
) -> DataFrame:
    """Per (sku, country): sum of net sales over sum of quantity in [D - 15 months, D].

    The country is the sold-to account's. Lines are first summed per (account,
    sku), which collapses hot accounts before the join; sums commute with the
    join's multiplication. Groups whose quantity sum is 0 or NULL are dropped.
    """
    window = F.col("ship_date").between(F.lit(cfg.lookback_start), F.lit(cfg.as_of))
    per_account = (
        transaction_lines.where(window)
        .select("account_id", "sku", "net_sales", "quantity")
        .groupBy("account_id", "sku")
        .agg(
            F.sum("net_sales").alias("net"),
            F.sum(F.col("quantity").cast("bigint")).alias("qty"),
        )
    )
    return (
        per_account.join(addresses.select("account_id", "country"), "account_id")
        .groupBy("sku", "country")
        .agg(F.sum("net").alias("net"), F.sum("qty").alias("qty"))
        .where(F.col("qty") != 0)
        .select(
            "sku",
            "country",
            (F.col("net").cast("double") / F.col("qty").cast("double")).alias("asp"),
        )
    )


def location_country(locations: DataFrame, addresses: DataFrame) -> DataFrame:
    """Distinct (location, country) through the addresses of the owning accounts."""
    return (
        locations.select("location_id", "account_id")
        .join(addresses.select("account_id", "country"), "account_id")
        .select("location_id", "country")
        .distinct()
    )


def realization(rev_15m, qty_15m, asp):
    """100 * (rev_15m / qty_15m - asp) / asp in doubles; 0 when asp is 0, NULL without asp."""
    unit = rev_15m.cast("double") / qty_15m.cast("double")
    return F.when(asp == 0, F.lit(0.0)).otherwise(100.0 * (unit - asp) / asp)


def price_realization(
    losses: DataFrame, anchors: DataFrame, countries: DataFrame, asp: DataFrame
) -> DataFrame:
    """One row per loss pair and country of its location (NULL country when it has none)."""
    pair = [losses[c].eqNullSafe(F.col(f"anchor_{c}")) for c in ("location_id", "pack_id")]
    keys = anchors.select(F.col("location_id").alias("anchor_location_id"), F.col("pack_id").alias("anchor_pack_id"), "sku")
    base = (
        losses.where(F.col("qty_15m") != 0)
        .join(keys, pair)
        .select(losses["location_id"], losses["pack_id"], losses["rev_15m"], losses["qty_15m"], "sku")
    )
    return (
        base.join(countries, "location_id", "left")
        .join(asp, ["country", "sku"], "left")
        .select(
            "location_id",
            "pack_id",
            "sku",
            "country",
            half_away_cents(realization(F.col("rev_15m"), F.col("qty_15m"), F.col("asp"))).alias(
                "price_realization"
            ),
        )
    )


def country_price_dispersion(
    transaction_lines: DataFrame, addresses: DataFrame, cfg: WinbackConfig, k: int = 1000
) -> DataFrame:
    """Spread of unit prices per (sku, country) over [D - 15 months, D], beside the average.

    Unit price is net sales over quantity of each line with a positive quantity;
    returns and price credits move the average selling price but are not prices
    paid. Quartiles come from KLL quantile sketches (``k`` sets their size): lines
    are sketched per (account, sku) first, so a hot account reaches the address
    join as one row per SKU, and the sketches merge per (sku, country). A sketch
    is exact while it has seen at most ``k`` values; beyond that its rank error is
    a small fraction of the group's lines and its memory stays bounded. ``asp`` is
    the same average as ``average_selling_price`` (NULL when units sum to 0). The
    country is the sold-to account's; an account with two countries counts in both.
    """
    window = F.col("ship_date").between(F.lit(cfg.lookback_start), F.lit(cfg.as_of))
    qty = F.col("quantity").cast("bigint")
    unit = F.when(qty > 0, F.col("net_sales").cast("double") / qty.cast("double"))
    per_account = (
        transaction_lines.where(window)
        .groupBy("account_id", "sku")
        .agg(
            F.sum("net_sales").alias("net"),
            F.sum(qty).alias("qty"),
            F.count(unit).alias("n"),
            F.min(unit).alias("lo"),
            F.max(unit).alias("hi"),
            F.kll_sketch_agg_double(unit, k).alias("sketch"),
        )
    )
    grouped = (
        per_account.join(addresses.select("account_id", "country"), "account_id")
        .groupBy("sku", "country")
        .agg(
            F.sum("net").alias("net"),
            F.sum("qty").alias("qty"),
            F.sum("n").alias("n_priced_lines"),
            F.min("lo").alias("min_price"),
            F.max("hi").alias("max_price"),
            F.kll_merge_agg_double("sketch", k).alias("sketch"),
        )
    )
    quartiles = F.when(
        F.col("n_priced_lines") > 0,
        F.kll_sketch_get_quantile_double("sketch", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))),
    )
    return grouped.select(
        "sku",
        "country",
        F.col("n_priced_lines").cast("bigint").alias("n_priced_lines"),
        F.when(F.col("qty") != 0, F.col("net").cast("double") / F.col("qty").cast("double")).alias("asp"),
        "min_price",
        quartiles.alias("_q"),
        "max_price",
    ).select(
        "sku", "country", "n_priced_lines", "asp", "min_price",
        F.col("_q")[0].alias("p25_price"),
        F.col("_q")[1].alias("median_price"),
        F.col("_q")[2].alias("p75_price"),
        "max_price",
        (F.col("_q")[2] - F.col("_q")[0]).alias("iqr_price"),
    )
