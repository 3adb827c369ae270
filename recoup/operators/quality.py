"""Data checks on the inputs: rule counts, key audits, unplaceable revenue and lateness.

Groups of identical rows may be very large, so repeats are counted with grouped
aggregates (combined map-side) rather than windows over the copies.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recoup.config import WinbackConfig

NULL_RULES = [
    ("null_delivery_id", "delivery_id"),
    ("null_account_id", "account_id"),
    ("null_sku", "sku"),
    ("null_order_id", "order_id"),
    ("null_ship_date", "ship_date"),
    ("null_net_sales", "net_sales"),
    ("null_quantity", "quantity"),
]
RULES = [r for r, _ in NULL_RULES] + [
    "ship_after_as_of", "exact_repeat", "superseded", "unmapped_delivery", "unmapped_sku",
]
LINE_COLUMNS = [
    "line_id", "delivery_id", "account_id", "sku", "order_id",
    "ship_date", "net_sales", "quantity", "loaded_at",
]


def with_known(rows: DataFrame, key: str, table: DataFrame, out: str, spread_by: str) -> DataFrame:
    """Add ``out``: ``key`` where ``table`` has it, else null.

    Rows without a key match nothing. A second join key, taken from ``spread_by``, deals them over all
    tasks instead of sending every null to one.
    """
    spread = F.when(F.col(key).isNull(), F.pmod(F.xxhash64(spread_by), F.lit(10_000))).otherwise(F.lit(0)).cast("bigint")
    known = table.select(F.col(key).alias(out)).distinct().withColumn("_none", F.lit(0).cast("bigint"))
    found = rows.withColumn("_spread", spread)
    return found.join(known, (F.col(key) == F.col(out)) & (F.col("_spread") == F.col("_none")), "left").drop("_spread", "_none")


def flag_lines(
    transaction_lines: DataFrame, deliveries: DataFrame, sku_packs: DataFrame, as_of
) -> DataFrame:
    """Every distinct line row with its copy count and one boolean per row-level rule."""
    copies = transaction_lines.groupBy(*LINE_COLUMNS).agg(F.count(F.lit(1)).alias("n_copies"))
    latest = transaction_lines.groupBy("line_id").agg(F.max("loaded_at").alias("_latest"))
    flagged = with_known(copies.join(latest, "line_id", "left"), "delivery_id", deliveries, "_dp", "line_id")
    flagged = with_known(flagged, "sku", sku_packs, "_sk", "line_id")
    flags = {rule: F.col(c).isNull() for rule, c in NULL_RULES}
    flags["ship_after_as_of"] = F.coalesce(F.col("ship_date") > F.lit(as_of), F.lit(False))
    flags["superseded"] = F.coalesce(F.col("loaded_at") < F.col("_latest"), F.lit(False))
    flags["unmapped_delivery"] = F.col("delivery_id").isNotNull() & F.col("_dp").isNull()
    flags["unmapped_sku"] = F.col("sku").isNotNull() & F.col("_sk").isNull()
    return flagged.select(*LINE_COLUMNS, "n_copies", *[v.alias(k) for k, v in flags.items()])


def rule_counts(quarantined: DataFrame) -> DataFrame:
    """One row per rule, also without a breach: the lines that ``quarantine_rows`` has for it."""
    rules = quarantined.sparkSession.createDataFrame([(r,) for r in RULES], "rule string")
    counts = quarantined.groupBy("rule").agg(F.sum("n_rows").alias("n_rows"))
    return rules.join(counts, "rule", "left").select("rule", F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"))


def quarantine_rows(flagged: DataFrame) -> DataFrame:
    """Rows breaking a rule, one per (row, rule), with how many copies of the row it stands for.

    For ``exact_repeat`` the count is the number of copies beyond the first.
    """
    rules = F.array(*[F.when(F.col(r), F.lit(r)) for r in RULES if r != "exact_repeat"],
                    F.when(F.col("n_copies") > 1, F.lit("exact_repeat")))
    return (
        flagged.withColumn("rule", F.explode(F.array_compact(rules)))
        .withColumn(
            "n_rows",
            F.when(F.col("rule") == "exact_repeat", F.col("n_copies") - 1).otherwise(F.col("n_copies")),
        )
        .select(*LINE_COLUMNS, "rule", "n_rows")
    )


AUDITED_KEYS = [
    ("deliveries", "delivery_id"),
    ("locations", "location_id"),
    ("addresses", "account_id"),
    ("products", "sku"),
    ("sku_packs", "sku"),
    ("product_lines", "product_line_code"),
    ("brand_catalog", "sku"),
    ("workflows", "keycode"),
]


def key_audit(table: DataFrame, table_name: str, key: str) -> DataFrame:
    """Rows, NULL keys, keys, repeated keys and keys whose rows disagree, for one key."""
    cols = table.columns
    distinct_rows = table.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    per_key = (
        distinct_rows.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("versions"))
    )
    keyed = per_key.agg(
        F.count(F.lit(1)).alias("n_keys"),
        F.count(F.when(F.col("rows") > 1, 1)).alias("n_repeated_keys"),
        F.count(F.when(F.col("versions") > 1, 1)).alias("n_conflicting_keys"),
    ).withColumn("_k", F.lit(1))
    totals = table.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col(key).isNull(), 1)).alias("n_null_keys"),
    ).withColumn("_k", F.lit(1))
    return totals.join(keyed, "_k").select(
        F.lit(table_name).alias("table_name"),
        F.lit(key).alias("key_column"),
        "n_rows", "n_null_keys", "n_keys", "n_repeated_keys", "n_conflicting_keys",
    )


def unmapped_sales(
    transaction_lines: DataFrame,
    deliveries: DataFrame,
    sku_packs: DataFrame,
    addresses: DataFrame,
    cfg: WinbackConfig,
) -> DataFrame:
    """Revenue of [D - 15 months, D] that lacks a delivery mapping, a pack or an address."""
    window = F.col("ship_date").between(F.lit(cfg.lookback_start), F.lit(cfg.as_of))
    lines = transaction_lines.where(window)
    found = []
    for reason, key, table in (("no_delivery", "delivery_id", deliveries), ("no_pack", "sku", sku_packs), ("no_address", "account_id", addresses)):
        # Summed by key first, so a join meets each key once, and null only once.
        sums = lines.groupBy(key).agg(F.count(F.lit(1)).alias("n"), F.sum("net_sales").alias("net"))
        missing = sums.join(table.select(key), key, "left_anti")
        found.append(missing.agg(
            F.lit(reason).alias("reason"), F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_lines"),
            F.coalesce(F.sum("net"), F.lit(0)).cast("decimal(23,2)").alias("net_sales"),
        ))
    return found[0].unionByName(found[1]).unionByName(found[2])


def late_line_summary(transaction_lines: DataFrame, lag_days: int = 7) -> DataFrame:
    """Per load day: lines, lines shipped more than ``lag_days`` earlier, corrections, largest lag."""
    first = transaction_lines.groupBy("line_id").agg(F.min("loaded_at").alias("_first"))
    lines = transaction_lines.select("line_id", "ship_date", "loaded_at").join(first, "line_id", "left")
    day = F.to_date("loaded_at")
    lag = F.datediff(day, F.col("ship_date"))
    return (
        lines.withColumn("load_day", day)
        .groupBy("load_day")
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.count(F.when(lag > lag_days, 1)).alias("n_late"),
            F.count(F.when(F.col("loaded_at") > F.col("_first"), 1)).alias("n_corrections"),
            F.max(lag).cast("int").alias("max_lag_days"),
        )
    )


def line_versions(transaction_lines: DataFrame, known_before: datetime, columns: list[str]) -> DataFrame:
    """``columns`` of each line as known before a time and as known now, marked by ``then`` and ``now``.

    A line that no later load changed is one row with both marks, so one grouping serves both times.
    """
    loaded = F.col("loaded_at")
    early = loaded < F.lit(known_before).cast("timestamp_ntz")
    latest = lambda inside: F.max_by(F.when(inside, F.struct(*columns)), F.when(inside, loaded))
    found = transaction_lines.groupBy("line_id").agg(latest(early).alias("old"), latest(~early).alias("new"))
    versions = F.array(
        F.struct(F.col("old").alias("line"), F.lit(True).alias("then"), F.col("new").isNull().alias("now")),
        F.struct(F.col("new").alias("line"), F.lit(False).alias("then"), F.lit(True).alias("now")),
    )
    return found.select(F.inline(versions)).where(F.col("line").isNotNull()).select("line.*", "then", "now")


def current_lines(transaction_lines: DataFrame) -> DataFrame:
    """One row per line_id: its version with the greatest loaded_at (copies are identical)."""
    latest = F.max_by(F.struct(*LINE_COLUMNS), F.col("loaded_at"))
    return (
        transaction_lines.groupBy("line_id")
        .agg(latest.alias("_row"))
        .select(*[F.col("_row")[c].alias(c) for c in LINE_COLUMNS])
    )
