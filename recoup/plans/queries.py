"""Read-only queries over a folder of input tables, one function per named result.

Every function takes ``(spark, data_dir)`` plus keyword parameters with the
defaults of the analysis (as-of date 2025-12-31, brand pattern '%tessaline%') and
returns a DataFrame; nothing here writes. Jobs that write are in ``jobs``.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recoup.config import DEFAULT_AS_OF, DEFAULT_BRAND_PATTERN, WinbackConfig, month_ends, months_back
from recoup.operators import catalog, diagnosis, losses, pricing, quality, reports, retention, returns, revenue, sales
from recoup.operators.leads import lead_order
from recoup.plans.analysis import PAIR, Analysis, dated_analyses
from recoup.sources.tables import Sources

DEFAULT_TERRITORY = "T6593"
DEFAULT_LATE_DAYS = 7


def analysis(spark: SparkSession, data_dir: str, **cfg) -> Analysis:
    return Analysis(Sources(spark, data_dir), WinbackConfig(**cfg))


def _cfg(as_of, load_time=None, **extra) -> dict:
    return dict(as_of=as_of, load_time=load_time, **extra)


# catalog -------------------------------------------------------------------------------
def hierarchy_label(spark, data_dir) -> DataFrame:
    return catalog.hierarchy_label(Sources(spark, data_dir).workflows, "source")


def hierarchy_label_deepest(spark, data_dir) -> DataFrame:
    return catalog.hierarchy_label(Sources(spark, data_dir).workflows, "deepest")


def workflow_rollup(spark, data_dir) -> DataFrame:
    s = Sources(spark, data_dir)
    return catalog.workflow_rollup(s.workflows, s.workflow_skus, "source")


def brand_skus(spark, data_dir, pattern: str = DEFAULT_BRAND_PATTERN) -> DataFrame:
    return catalog.brand_skus(Sources(spark, data_dir).brand_catalog, pattern)


def territory_product_lines(spark, data_dir, code: str = DEFAULT_TERRITORY) -> DataFrame:
    s = Sources(spark, data_dir)
    return catalog.territory_product_lines(s.territories, s.product_bags, code)


# sales and pair measures -------------------------------------------------------------------
def lookback_sales_lines(spark, data_dir, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    return analysis(spark, data_dir, as_of=as_of).lines


def location_sales(spark, data_dir, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    return analysis(spark, data_dir, as_of=as_of).location_sales


def location_quintiles(spark, data_dir, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    return analysis(spark, data_dir, as_of=as_of).location_ranks


def pair_activity(spark, data_dir, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    return analysis(spark, data_dir, as_of=as_of).activity


def pair_quintiles(spark, data_dir, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    return analysis(spark, data_dir, as_of=as_of).pair_ranks


def purchase_sequence(spark, data_dir, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    return sales.purchase_sequence(analysis(spark, data_dir, as_of=as_of).pair_dates)


def purchase_gaps(spark, data_dir, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    return analysis(spark, data_dir, as_of=as_of).gaps


def cadence_quintile(spark, data_dir, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    return analysis(spark, data_dir, as_of=as_of).cadence_ranks


def trailing_metrics(spark, data_dir, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    return analysis(spark, data_dir, as_of=as_of).trailing


def anchor_purchase(spark, data_dir, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    return analysis(spark, data_dir, as_of=as_of).anchors("earliest")


def anchor_purchase_latest(spark, data_dir, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    return analysis(spark, data_dir, as_of=as_of).anchors("latest")


def detect_losses(spark, data_dir, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    return analysis(spark, data_dir, as_of=as_of).losses


def recurrence(spark, data_dir, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    return analysis(spark, data_dir, as_of=as_of).recurrence


def rms_score(spark, data_dir, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    return analysis(spark, data_dir, as_of=as_of).rms(exact=False)


def rms_score_exact(spark, data_dir, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    return analysis(spark, data_dir, as_of=as_of).rms(exact=True).select(*PAIR, "score")


def monthly_pair_revenue(spark, data_dir) -> DataFrame:
    s = Sources(spark, data_dir)
    return sales.monthly_pair_revenue(s.transaction_lines, s.deliveries, s.sku_packs)


def pair_feature_table(spark, data_dir, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """One row per buying pair with every measure, rank and a loss flag (pairs match NULL-safely)."""
    a = analysis(spark, data_dir, as_of=as_of)
    t = a.pair_table
    flags = a.losses.select(*PAIR).withColumn("is_loss", F.lit(True))
    out = _match(t, a.pair_ranks, PAIR)
    out = _match(out, a.cadence_ranks, PAIR)
    out = _match(out, flags, PAIR)
    out = out.join(a.location_ranks, "location_id", "left")
    return out.select(
        *PAIR, "first_sale", "last_sale", "span_days", "rev_15m", "rev_3m", "rev_1m",
        "qty_15m", "orders_15m", "orders", "days_since", "avg_gap_days",
        "frequency_rank", "recency_rank", "cadence_rank", "revenue_rank", "growth_rank",
        losses.recurrence_column().alias("recurrence"),
        F.coalesce(F.col("is_loss"), F.lit(False)).alias("is_loss"),
    )


def _match(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Left join on ``keys`` with NULL equal to NULL."""
    renamed = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                           *[c for c in right.columns if c not in keys])
    cond = [left[k].eqNullSafe(renamed[f"_r_{k}"]) for k in keys]
    return left.join(renamed, cond, "left").drop(*[f"_r_{k}" for k in keys])


def loss_changes_between_dates(
    spark, data_dir, first: date = date(2025, 9, 30), second: date = DEFAULT_AS_OF
) -> DataFrame:
    one = analysis(spark, data_dir, as_of=first).losses
    two = analysis(spark, data_dir, as_of=second).losses
    return reports.loss_changes(one, two)


def loss_restatement(
    spark, data_dir, as_of: date = DEFAULT_AS_OF, known_before: datetime | None = None
) -> DataFrame:
    """Losses as first reported against those of today's lines: confirmed, withdrawn or missed.

    The first report knew the lines loaded before ``known_before``, by default the start
    of the second day after the as-of date.
    """
    s = Sources(spark, data_dir)
    known_before = known_before or datetime.combine(as_of + timedelta(days=2), datetime.min.time())
    cfg, columns = WinbackConfig(as_of=as_of), ["delivery_id", "sku", "ship_date", "net_sales"]
    versions = quality.line_versions(s.transaction_lines, known_before, columns)
    lines = sales.lookback_sales_lines(versions, s.deliveries, s.sku_packs, cfg, [*columns, "then", "now"])
    then, now = F.col("opportunity_then"), F.col("opportunity_now")
    found = sales.pair_revenue(lines, cfg, ["then", "now"]).select(*PAIR, *[
        losses.shortfall(F.col(f"rev_15m_{v}"), F.col(f"rev_3m_{v}"), cfg).alias(f"opportunity_{v}") for v in ("then", "now")
    ])
    status = F.when(now.isNull(), "withdrawn").when(then.isNull(), "missed").otherwise("confirmed")
    return found.where(then.isNotNull() | now.isNotNull()).select(*PAIR, status.alias("status"), then, now)


def silent_buyers(spark, data_dir, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Pairs that have been silent for longer than ever before but are no losses yet."""
    a = analysis(spark, data_dir, as_of=as_of)
    return retention.silent_buyers(a.pair_dates, a.losses, a.trailing, a.cfg)


def brand_switches(spark, data_dir, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Pairs by the brand that led their earlier purchases and the one that leads them now."""
    a = analysis(spark, data_dir, as_of=as_of)
    return retention.brand_switches(a.lines, a.src.brand_catalog, a.cfg)


def loss_diagnosis(spark, data_dir, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Each loss with its seasonal, volume and price parts and what moved to other packs."""
    a = analysis(spark, data_dir, as_of=as_of)
    return diagnosis.loss_diagnosis(a.lines, a.pair_table, a.src.products, a.cfg)


def account_loss_trend(
    spark, data_dir, first_month: str = "2025-07", last_month: str = "2025-12"
) -> DataFrame:
    """Per account, its loss pairs and their opportunity at each month end of a range.

    The pairs are those of the loss table at each month end (both keys present,
    units in the lookback), each month computed from the whole tables.
    """
    s = Sources(spark, data_dir)
    monthly = []
    for a in dated_analyses(s, [WinbackConfig(as_of=d) for d in month_ends(first_month, last_month)]):
        # Straight from the lines, as only a few sums are needed of each pair.
        found = losses.detect_losses(sales.pair_facts(a.lines, a.cfg), a.cfg).where(
            F.col("location_id").isNotNull() & F.col("pack_id").isNotNull() & (F.col("qty_15m") != 0)
        )
        monthly.append(found.select(F.lit(a.cfg.as_of).alias("as_of"), *PAIR, "opportunity"))
    losses_by_date = monthly[0]
    for part in monthly[1:]:
        losses_by_date = losses_by_date.unionByName(part)
    return reports.account_loss_trend(losses_by_date, s.locations)


def pack_loss_summary(spark, data_dir, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    a = analysis(spark, data_dir, as_of=as_of)
    return reports.pack_loss_summary(a.activity, a.losses)


# prices -------------------------------------------------------------------------------------
def average_selling_price(spark, data_dir, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    return analysis(spark, data_dir, as_of=as_of).asp


def location_country(spark, data_dir) -> DataFrame:
    return analysis(spark, data_dir).countries


def price_realization(spark, data_dir, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    return analysis(spark, data_dir, as_of=as_of).price_realization()


def country_price_dispersion(spark, data_dir, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    s = Sources(spark, data_dir)
    return pricing.country_price_dispersion(s.transaction_lines, s.addresses, WinbackConfig(as_of=as_of))


def price_realization_summary(spark, data_dir, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    return reports.price_realization_summary(analysis(spark, data_dir, as_of=as_of).price_realization())


def enrich_products(spark, data_dir, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    return analysis(spark, data_dir, as_of=as_of).enriched_anchors("earliest")


# loss table and leads (computed, not written) ---------------------------------------------------
def stage_losses(spark, data_dir, as_of: date = DEFAULT_AS_OF, load_time: datetime | None = None,
                 **options) -> DataFrame:
    return analysis(spark, data_dir, **_cfg(as_of, load_time, **options)).stage_table


def stage_losses_capped(spark, data_dir, as_of: date = DEFAULT_AS_OF,
                        load_time: datetime | None = None) -> DataFrame:
    return stage_losses(spark, data_dir, as_of, load_time, cap_at_as_of=True)


def opportunity_by_product_line(spark, data_dir, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    return reports.opportunity_by_product_line(stage_losses(spark, data_dir, as_of))


def winback_leads(spark, data_dir, pattern: str = DEFAULT_BRAND_PATTERN, as_of: date = DEFAULT_AS_OF,
                  load_time: datetime | None = None, **options) -> DataFrame:
    a = analysis(spark, data_dir, **_cfg(as_of, load_time, **options))
    return a.leads(pattern).orderBy(*lead_order())


def winback_leads_deduped(spark, data_dir, pattern: str = DEFAULT_BRAND_PATTERN,
                          as_of: date = DEFAULT_AS_OF, load_time: datetime | None = None) -> DataFrame:
    return winback_leads(spark, data_dir, pattern, as_of, load_time, dedupe_before_grading=True)


def winback_leads_latest_anchor(spark, data_dir, pattern: str = DEFAULT_BRAND_PATTERN,
                                as_of: date = DEFAULT_AS_OF, load_time: datetime | None = None) -> DataFrame:
    return winback_leads(spark, data_dir, pattern, as_of, load_time, anchor="latest")


def territory_winback_leads(spark, data_dir, code: str = DEFAULT_TERRITORY,
                            pattern: str = DEFAULT_BRAND_PATTERN, as_of: date = DEFAULT_AS_OF,
                            load_time: datetime | None = None) -> DataFrame:
    """Brand leads whose product line is carried by the territory's positions; grades unchanged."""
    s = Sources(spark, data_dir)
    bag = catalog.territory_product_lines(s.territories, s.product_bags, code)
    leads = winback_leads(spark, data_dir, pattern, as_of, load_time)
    return leads.join(bag, "product_line_code", "left_semi").select(*leads.columns).orderBy(*lead_order())


def territory_lead_coverage(spark, data_dir, pattern: str = DEFAULT_BRAND_PATTERN, as_of: date = DEFAULT_AS_OF,
                            load_time: datetime | None = None) -> DataFrame:
    """Lead pairs that each territory code can sell to, and those that none can."""
    a = analysis(spark, data_dir, as_of=as_of, load_time=load_time)
    return reports.territory_lead_coverage(a.leads(pattern), a.src.territories, a.src.product_bags)


def lead_call_groups(spark, data_dir, pattern: str = DEFAULT_BRAND_PATTERN, as_of: date = DEFAULT_AS_OF,
                     load_time: datetime | None = None) -> DataFrame:
    """Leads by group of accounts that share locations: one salesperson for each group."""
    a = analysis(spark, data_dir, as_of=as_of, load_time=load_time)
    return reports.lead_call_groups(a.leads(pattern), a.src.locations)


def lead_preview(spark, data_dir, pattern: str = DEFAULT_BRAND_PATTERN, as_of: date = DEFAULT_AS_OF,
                 load_time: datetime | None = None, n: int = 500) -> DataFrame:
    return reports.preview(winback_leads(spark, data_dir, pattern, as_of, load_time), n)


def count_lead_accounts(spark, data_dir, pattern: str = DEFAULT_BRAND_PATTERN,
                        as_of: date = DEFAULT_AS_OF) -> DataFrame:
    return reports.count_distinct_row(winback_leads(spark, data_dir, pattern, as_of), "account_id", "n_accounts")


def count_lead_locations(spark, data_dir, pattern: str = DEFAULT_BRAND_PATTERN,
                         as_of: date = DEFAULT_AS_OF) -> DataFrame:
    return reports.count_distinct_row(winback_leads(spark, data_dir, pattern, as_of), "location_id", "n_locations")


def count_lead_skus(spark, data_dir, pattern: str = DEFAULT_BRAND_PATTERN,
                    as_of: date = DEFAULT_AS_OF) -> DataFrame:
    return reports.count_distinct_row(winback_leads(spark, data_dir, pattern, as_of), "sku", "n_skus")


def sku_lead_counts(spark, data_dir, pattern: str = DEFAULT_BRAND_PATTERN,
                    as_of: date = DEFAULT_AS_OF) -> DataFrame:
    return reports.sku_lead_counts(winback_leads(spark, data_dir, pattern, as_of))


def lead_grade_migration(spark, data_dir, pattern: str = DEFAULT_BRAND_PATTERN,
                         first: date = date(2025, 9, 30), second: date = DEFAULT_AS_OF) -> DataFrame:
    dated = dated_analyses(Sources(spark, data_dir), [WinbackConfig(as_of=d) for d in (first, second)])
    return reports.lead_grade_migration(*[a.leads(pattern) for a in dated])


def grade_backtest(spark, data_dir, pattern: str = DEFAULT_BRAND_PATTERN,
                   first: date = date(2025, 9, 30), second: date = DEFAULT_AS_OF) -> DataFrame:
    """Leads graded at ``first`` against their pairs' state at ``second``, per grade."""
    s = Sources(spark, data_dir)
    earlier = Analysis(s, WinbackConfig(as_of=first)).leads(pattern)
    later = Analysis(s, WinbackConfig(as_of=second))
    return reports.grade_backtest(earlier, later.losses, later.trailing)


def lead_fanout_audit(spark, data_dir, pattern: str = DEFAULT_BRAND_PATTERN,
                      as_of: date = DEFAULT_AS_OF) -> DataFrame:
    a = analysis(spark, data_dir, as_of=as_of)
    return reports.lead_fanout_audit(a.leads(pattern), a.src.locations, a.countries, a.brand_rows(pattern))


def opportunity_by_parent_account(spark, data_dir, pattern: str = DEFAULT_BRAND_PATTERN,
                                  as_of: date = DEFAULT_AS_OF) -> DataFrame:
    return reports.opportunity_by_parent_account(winback_leads(spark, data_dir, pattern, as_of))


def account_lead_summary(spark, data_dir, pattern: str = DEFAULT_BRAND_PATTERN,
                         as_of: date = DEFAULT_AS_OF) -> DataFrame:
    return reports.account_lead_summary(winback_leads(spark, data_dir, pattern, as_of))


def grade_distribution(spark, data_dir, pattern: str = DEFAULT_BRAND_PATTERN,
                       as_of: date = DEFAULT_AS_OF) -> DataFrame:
    return reports.grade_distribution(winback_leads(spark, data_dir, pattern, as_of))


# input checks -------------------------------------------------------------------------------
def transaction_line_flags(spark, data_dir, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    s = Sources(spark, data_dir)
    return quality.flag_lines(s.transaction_lines, s.deliveries, s.sku_packs, as_of)


def dimension_key_audit(spark, data_dir) -> DataFrame:
    s = Sources(spark, data_dir)
    parts = [quality.key_audit(s.table(t), t, k) for t, k in quality.AUDITED_KEYS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def unmapped_sales_report(spark, data_dir, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    s = Sources(spark, data_dir)
    return quality.unmapped_sales(s.transaction_lines, s.deliveries, s.sku_packs, s.addresses,
                                  WinbackConfig(as_of=as_of))


def late_line_summary(spark, data_dir, lag_days: int = DEFAULT_LATE_DAYS) -> DataFrame:
    return quality.late_line_summary(Sources(spark, data_dir).transaction_lines, lag_days)


# approximate ---------------------------------------------------------------------------------
def approx_lead_counts(spark, data_dir, pattern: str = DEFAULT_BRAND_PATTERN,
                       as_of: date = DEFAULT_AS_OF) -> DataFrame:
    from recoup.operators import approx

    return approx.approx_lead_counts(analysis(spark, data_dir, as_of=as_of).leads(pattern))


def approx_location_quintile_cutoffs(spark, data_dir, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    from recoup.operators import approx

    return approx.approx_quintile_cutoffs(analysis(spark, data_dir, as_of=as_of).location_sales)


def approx_pair_order_counts(spark, data_dir, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    from recoup.operators import approx

    a = analysis(spark, data_dir, as_of=as_of)
    return approx.approx_pair_order_counts(a.lines, a.cfg.lookback_start, a.cfg.as_of)


# how revenue moves, and what may come ----------------------------------------------------------
def revenue_bridge(spark, data_dir, as_of: date = DEFAULT_AS_OF, base: date | None = None) -> DataFrame:
    s = Sources(spark, data_dir)
    lines = quality.current_lines(s.transaction_lines)
    return revenue.revenue_bridge(lines, s.products, as_of, base or months_back(as_of, 12))


def one_off_losses(spark, data_dir, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    a = analysis(spark, data_dir, as_of=as_of)
    return revenue.one_off_losses(a.lines, a.cfg)


def discontinued_sku_successors(spark, data_dir, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    a = analysis(spark, data_dir, as_of=as_of)
    s, lost = a.src, losses.loss_rows(a.pair_table, a.cfg).select(F.col("earliest.sku").alias("sku"), "opportunity")
    return revenue.discontinued_sku_successors(s.transaction_lines, s.deliveries, s.sku_packs, s.products, lost, as_of)


def lead_return_chances(spark, data_dir, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    s = Sources(spark, data_dir)
    return returns.lead_return_chances(s.transaction_lines, s.deliveries, s.sku_packs, WinbackConfig(as_of=as_of))
