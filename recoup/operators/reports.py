"""Summaries of loss tables and lead lists.

Opportunity belongs to a (location, pack) pair and repeats on every row of it, so
totals first reduce to one row per pair within each group and then sum.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recoup.functions.components import connected_components
from recoup.operators.leads import lead_order

PAIR = ["location_id", "pack_id"]


def _pair_opportunity(df: DataFrame, keys: list[str]) -> DataFrame:
    """Sum of each distinct pair's opportunity per group of ``keys``."""
    per_pair = df.groupBy(*keys, *PAIR).agg(F.max("opportunity").alias("opportunity"))
    return per_pair.groupBy(*keys).agg(
        F.coalesce(F.sum("opportunity"), F.lit(0)).cast("decimal(23,2)").alias("total_opportunity")
    )


def _null_safe_join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    cond = [left[k].eqNullSafe(right[k]) for k in keys]
    return left.join(right, cond).drop(*[right[k] for k in keys])


def count_distinct_row(leads: DataFrame, column: str, out: str) -> DataFrame:
    """One row: distinct non-NULL values of ``column`` (0 for an empty list)."""
    return leads.agg(F.count_distinct(column).alias(out))


def sku_lead_counts(leads: DataFrame) -> DataFrame:
    return (
        leads.groupBy("sku")
        .agg(F.count(F.lit(1)).alias("n_leads"))
        .orderBy(F.col("n_leads").desc(), F.col("sku").asc_nulls_last())
    )


def preview(leads: DataFrame, n: int = 500) -> DataFrame:
    """Up to ``n`` lead rows, taken in the lead list's storage order (a top-k)."""
    return leads.orderBy(*lead_order()).limit(n)


def opportunity_by_product_line(stage: DataFrame) -> DataFrame:
    keys = ["portfolio", "product_line_code"]
    counts = stage.groupBy(*keys).agg(
        F.count_distinct(F.struct(*PAIR)).alias("n_pairs"),
        F.count_distinct("location_id").alias("n_locations"),
    )
    out = _null_safe_join(counts, _pair_opportunity(stage, keys), keys)
    return out.select(*keys, "n_pairs", "n_locations", "total_opportunity")


def opportunity_by_parent_account(leads: DataFrame) -> DataFrame:
    keys = ["parent_id"]
    counts = leads.groupBy(*keys).agg(
        F.count_distinct("account_id").alias("n_accounts"),
        F.count_distinct("location_id").alias("n_locations"),
        F.count(F.lit(1)).alias("n_leads"),
        F.count(F.when(F.col("grade") == "A", 1)).alias("n_grade_a"),
    )
    out = _null_safe_join(counts, _pair_opportunity(leads, keys), keys)
    return out.select("parent_id", "n_accounts", "n_locations", "n_leads", "n_grade_a", "total_opportunity")


def account_lead_summary(leads: DataFrame) -> DataFrame:
    keys = ["account_id"]
    counts = leads.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_leads"),
        F.count_distinct("location_id").alias("n_locations"),
        F.min("grade").alias("best_grade"),
    )
    out = _null_safe_join(counts, _pair_opportunity(leads, keys), keys)
    return out.select("account_id", "n_leads", "n_locations", "total_opportunity", "best_grade")


def grade_distribution(leads: DataFrame) -> DataFrame:
    keys = ["grade"]
    counts = leads.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_leads"),
        F.count_distinct(F.struct(*PAIR)).alias("n_pairs"),
    )
    out = _null_safe_join(counts, _pair_opportunity(leads, keys), keys)
    return out.select("grade", "n_leads", "n_pairs", "total_opportunity")


def pack_loss_summary(activity: DataFrame, losses: DataFrame) -> DataFrame:
    """Per pack: buying pairs, loss pairs (NULL-safe pair match), loss share and opportunity."""
    l = losses.select(
        F.col("location_id").alias("_l"), F.col("pack_id").alias("_p"), "opportunity",
        F.lit(1).alias("_matched"),
    )
    a = activity.select(*PAIR)
    joined = a.join(
        l, a["location_id"].eqNullSafe(l["_l"]) & a["pack_id"].eqNullSafe(l["_p"]), "left"
    )
    return joined.groupBy("pack_id").agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.count(F.col("_matched")).alias("n_losses"),
        F.coalesce(F.sum("opportunity"), F.lit(0)).cast("decimal(23,2)").alias("total_opportunity"),
    ).select(
        "pack_id", "n_pairs", "n_losses",
        (F.col("n_losses").cast("double") / F.col("n_pairs").cast("double")).alias("loss_share"),
        "total_opportunity",
    )


def price_realization_summary(realization: DataFrame) -> DataFrame:
    pr = F.col("price_realization")
    return realization.groupBy("country").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(pr).alias("n_priced"),
        F.count(F.when(pr < 0, 1)).alias("n_below"),
        F.count(F.when(pr > 0, 1)).alias("n_above"),
        F.avg(pr.cast("double")).alias("mean_realization"),
    )


def loss_changes(first: DataFrame, second: DataFrame) -> DataFrame:
    """Pairs lost at either date: new (second only), recovered (first only) or continuing."""
    a = first.select(F.col("location_id").alias("l1"), F.col("pack_id").alias("p1"),
                     F.col("opportunity").alias("opportunity_d1"), F.lit(True).alias("in1"))
    b = second.select(F.col("location_id").alias("l2"), F.col("pack_id").alias("p2"),
                      F.col("opportunity").alias("opportunity_d2"), F.lit(True).alias("in2"))
    j = a.join(b, a["l1"].eqNullSafe(b["l2"]) & a["p1"].eqNullSafe(b["p2"]), "full_outer")
    status = (
        F.when(F.col("in1").isNotNull() & F.col("in2").isNotNull(), "continuing")
        .when(F.col("in2").isNotNull(), "new")
        .otherwise("recovered")
    )
    return j.select(
        F.when(F.col("in1").isNotNull(), F.col("l1")).otherwise(F.col("l2")).alias("location_id"),
        F.when(F.col("in1").isNotNull(), F.col("p1")).otherwise(F.col("p2")).alias("pack_id"),
        status.alias("status"),
        "opportunity_d1",
        "opportunity_d2",
    )


def lead_fanout_audit(
    leads: DataFrame, locations: DataFrame, countries: DataFrame, brand_rows: DataFrame
) -> DataFrame:
    """How repeated dimension keys multiply a lead list, as one row of counts."""
    lead_locs = leads.select("location_id").distinct()
    lead_skus = leads.select("sku").distinct()
    multi_account = (
        locations.join(lead_locs, "location_id", "left_semi")
        .groupBy("location_id").agg(F.count_distinct("account_id").alias("n"))
        .where(F.col("n") > 1).agg(F.count(F.lit(1)).alias("multi_account_locations"))
    )
    multi_country = (
        countries.join(lead_locs, "location_id", "left_semi")
        .groupBy("location_id").agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1).agg(F.count(F.lit(1)).alias("multi_country_locations"))
    )
    multi_name = (
        brand_rows.join(lead_skus, "sku", "left_semi")
        .groupBy("sku").agg(F.count_distinct("product_name").alias("n"))
        .where(F.col("n") > 1).agg(F.count(F.lit(1)).alias("multi_name_skus"))
    )
    per_pair = leads.groupBy(*PAIR).agg(F.count_distinct("grade").alias("n_grades"))
    pairs = per_pair.agg(
        F.count(F.lit(1)).alias("n_lead_pairs"),
        F.count(F.when(F.col("n_grades") > 1, 1)).alias("multi_grade_pairs"),
    )
    rows = leads.agg(F.count(F.lit(1)).alias("n_lead_rows"))
    one_row = [rows, pairs, multi_account, multi_country, multi_name]
    out = one_row[0].withColumn("_k", F.lit(1))
    for part in one_row[1:]:
        out = out.join(part.withColumn("_k", F.lit(1)), "_k")
    return out.select(
        "n_lead_rows", "n_lead_pairs", "multi_account_locations",
        "multi_country_locations", "multi_name_skus", "multi_grade_pairs",
    )


LEAD_KEY = ["location_id", "pack_id", "account_id", "sku"]


def lead_grade_migration(first: DataFrame, second: DataFrame) -> DataFrame:
    """How each lead's grade moved between two lead lists of one brand.

    A lead is identified by (location, pack, account, anchor SKU); its several rows
    (one per product name or country copy) reduce to the best grade and the pair's
    opportunity before the lists are matched, NULL keys equal. ``movement`` is
    'upgraded' or 'downgraded' when the letter improved or worsened (A is best),
    'unchanged', 'new' for a lead only in the second list and 'dropped' for one
    only in the first.
    """

    def best(df: DataFrame, tag: str) -> DataFrame:
        return df.groupBy(*LEAD_KEY).agg(
            F.min("grade").alias(f"grade_{tag}"),
            F.max("opportunity").alias(f"opportunity_{tag}"),
            F.lit(True).alias(f"in_{tag}"),
        )

    a = best(first, "d1")
    b = best(second, "d2").select(
        *[F.col(k).alias(f"_r_{k}") for k in LEAD_KEY], "grade_d2", "opportunity_d2", "in_d2"
    )
    j = a.join(b, [a[k].eqNullSafe(b[f"_r_{k}"]) for k in LEAD_KEY], "full_outer")
    g1, g2 = F.col("grade_d1"), F.col("grade_d2")
    movement = (
        F.when(F.col("in_d1").isNull(), "new")
        .when(F.col("in_d2").isNull(), "dropped")
        .when(g2 < g1, "upgraded")
        .when(g2 > g1, "downgraded")
        .otherwise("unchanged")
    )
    keys = [
        F.when(F.col("in_d1").isNotNull(), F.col(k)).otherwise(F.col(f"_r_{k}")).alias(k)
        for k in LEAD_KEY
    ]
    return j.select(*keys, "grade_d1", "grade_d2", "opportunity_d1", "opportunity_d2",
                    movement.alias("movement"))


def account_loss_trend(losses: DataFrame, locations: DataFrame) -> DataFrame:
    """Per owning account and as-of date: loss pairs, their locations and opportunity.

    ``losses`` holds as_of, location_id, pack_id and opportunity, in any number of
    rows per pair and date (a stored loss table repeats a pair per country and
    line-name copy); they reduce to one row per pair first. A location owned by two
    accounts counts for both; losses at locations without an owner fall in the
    NULL account. Dates without losses for an account have no row.
    """
    per_pair = losses.groupBy("as_of", *PAIR).agg(F.max("opportunity").alias("opportunity"))
    owners = locations.select("location_id", "account_id").distinct()
    return (
        per_pair.join(owners, "location_id", "left")
        .groupBy("account_id", "as_of")
        .agg(
            F.count(F.lit(1)).alias("n_losses"),
            F.count_distinct("location_id").alias("n_locations"),
            F.coalesce(F.sum("opportunity"), F.lit(0)).cast("decimal(23,2)").alias("total_opportunity"),
        )
    )


BACKTEST_COLUMNS = [
    "grade", "n_pairs", "n_recovered", "n_still_lost", "n_lapsed", "recovery_rate",
    "opportunity_d1", "recovered_rev_3m",
]


def grade_backtest(leads_d1: DataFrame, losses_d2: DataFrame, trailing_d2: DataFrame) -> DataFrame:
    """Per grade of an earlier lead list: what became of its pairs by a later date.

    Each (location, pack) of ``leads_d1`` takes its best grade and largest
    opportunity there. At the later date a pair is 'still_lost' when it is in
    ``losses_d2``; otherwise 'recovered' when it has revenue in the 3 months up to
    that date (``trailing_d2.rev_3m`` > 0), else 'lapsed'. Pairs match with NULL
    equal to NULL. ``recovered_rev_3m`` sums the recovered pairs' 3-month revenue,
    0 when none; ``recovery_rate`` is n_recovered / n_pairs. A grade whose pairs
    recover more often than the next grade's ranks leads usefully.
    """
    pairs = leads_d1.groupBy("location_id", "pack_id").agg(
        F.min("grade").alias("grade"), F.max("opportunity").alias("opportunity_d1")
    )
    lost = losses_d2.select(
        F.col("location_id").alias("_l_loc"), F.col("pack_id").alias("_l_pack")
    ).distinct().withColumn("_lost", F.lit(True))
    recent = trailing_d2.select(
        F.col("location_id").alias("_t_loc"), F.col("pack_id").alias("_t_pack"), "rev_3m"
    )
    joined = (
        pairs.join(lost, pairs["location_id"].eqNullSafe(lost["_l_loc"])
                   & pairs["pack_id"].eqNullSafe(lost["_l_pack"]), "left")
        .join(recent, pairs["location_id"].eqNullSafe(recent["_t_loc"])
              & pairs["pack_id"].eqNullSafe(recent["_t_pack"]), "left")
    )
    is_lost = F.coalesce(F.col("_lost"), F.lit(False))
    recovered = ~is_lost & F.coalesce(F.col("rev_3m") > 0, F.lit(False))
    zero = F.lit(0).cast("decimal(23,2)")
    return (
        joined.groupBy("grade")
        .agg(
            F.count(F.lit(1)).alias("n_pairs"),
            F.count(F.when(recovered, 1)).alias("n_recovered"),
            F.count(F.when(is_lost, 1)).alias("n_still_lost"),
            F.count(F.when(~is_lost & ~recovered, 1)).alias("n_lapsed"),
            F.sum(F.col("opportunity_d1")).alias("opportunity_d1"),
            F.sum(F.when(recovered, F.col("rev_3m"))).alias("recovered_rev_3m"),
        )
        .select(
            "grade", "n_pairs", "n_recovered", "n_still_lost", "n_lapsed",
            (F.col("n_recovered") / F.col("n_pairs")).cast("double").alias("recovery_rate"),
            F.coalesce(F.col("opportunity_d1"), zero).cast("decimal(23,2)").alias("opportunity_d1"),
            F.coalesce(F.col("recovered_rev_3m"), zero).cast("decimal(23,2)").alias("recovered_rev_3m"),
        )
    )


def territory_lead_coverage(leads: DataFrame, territories: DataFrame, product_bags: DataFrame) -> DataFrame:
    """Per territory code, the lead pairs whose product line its positions carry.

    The row with a null code has the pairs that no territory covers. A pair has one anchor
    SKU and so one product line: pairs are counted by line first, and only those few
    counts meet the codes.
    """
    codes = F.array("territory_code", "flex_code", "manager_code", "rep_code")
    held = territories.select("position_type", F.explode(codes).alias("code")).where("code is not null").distinct()
    carried = held.join(product_bags, "position_type").select("code", "product_line_code").distinct()
    by_line = (
        leads.groupBy("product_line_code", "location_id", "pack_id")
        .agg(F.max("opportunity").alias("opportunity"), F.max((F.col("grade") == "A").cast("int")).alias("is_a"))
        .groupBy("product_line_code")
        .agg(F.count(F.lit(1)).alias("pairs"), F.sum("is_a").alias("a"), F.sum("opportunity").alias("total"))
    )
    totals = [
        F.count("product_line_code").alias("n_product_lines"),
        F.coalesce(F.sum("pairs"), F.lit(0)).alias("n_pairs"),
        F.coalesce(F.sum("a"), F.lit(0)).alias("n_grade_a"),
        F.coalesce(F.sum("total"), F.lit(0)).cast("decimal(23,2)").alias("total_opportunity"),
    ]
    covered = held.select("code").distinct().join(carried, "code", "left").join(by_line, "product_line_code", "left")
    missed = by_line.join(carried, "product_line_code", "left_anti").agg(*totals)
    return covered.groupBy("code").agg(*totals).unionByName(missed.withColumn("code", F.lit(None).cast("string")))


def lead_call_groups(leads: DataFrame, locations: DataFrame) -> DataFrame:
    """Lead totals per group of accounts that share locations, directly or through others.

    ``group_id`` is the group's smallest account, null for leads at locations without one.
    Every lead pair counts in one group, so no two salespeople call about the same lead.
    """
    owned = locations.where("location_id is not null and account_id is not null").select("location_id", "account_id").distinct()
    first = owned.groupBy("location_id").agg(F.min("account_id").alias("first"))
    roots = connected_components(owned.join(first, "location_id").select(F.col("account_id").alias("a"), F.col("first").alias("b")))
    group = F.coalesce("root", "first").alias("group_id")
    groups = first.join(roots, F.col("first") == F.col("id"), "left").select("location_id", group)
    grouped = leads.select("location_id", "pack_id", "account_id", "opportunity", "grade").join(groups, "location_id", "left")
    pairs = grouped.groupBy("group_id", "location_id", "pack_id").agg(
        F.lit(1).alias("pair"), F.max("opportunity").alias("opportunity"), F.min("grade").alias("grade")
    )
    accounts = grouped.select("group_id", "account_id").distinct()
    return pairs.unionByName(accounts, allowMissingColumns=True).groupBy("group_id").agg(
        F.count_distinct("account_id").alias("n_accounts"),
        F.count_distinct("location_id").alias("n_locations"),
        F.count("pair").alias("n_pairs"),
        F.sum("opportunity").cast("decimal(23,2)").alias("total_opportunity"),
        F.min("grade").alias("best_grade"),
    )
