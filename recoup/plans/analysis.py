"""The analysis as one object whose intermediate tables are built once and shared.

``Analysis(sources, cfg)`` exposes every intermediate of the loss table and the
lead lists as a lazily built DataFrame. The per-pair table (trailing metrics,
activity, anchors and cadence gap, one row per pair) is checkpointed when first
needed, because five consumers read it: without the cut every consumer would
repeat the join and aggregation of the line-level data.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recoup.config import WinbackConfig
from recoup.operators import catalog, leads, losses, pricing, ranking, sales, scoring
from recoup.session import ensure_checkpoint_dir
from recoup.sources.tables import Sources

STAGE_COLUMNS = [
    "location_id", "pack_id", "sku", "sku_name", "sku_size", "product_line_code",
    "product_line_name", "portfolio", "keycodes", "workflow_family", "keycode_names",
    "last_revenue", "last_quantity", "last_order", "recurrence", "rev_15m", "rev_3m",
    "rev_1m", "opportunity", "revenue_rank", "growth_rank", "frequency_rank",
    "recency_rank", "cadence_rank", "score", "price_realization", "created_at",
]
STAGE_TYPES = {
    "pack_id": "int", "last_revenue": "decimal(23,2)", "last_quantity": "int",
    "last_order": "date", "recurrence": "decimal(23,2)", "rev_15m": "decimal(23,2)",
    "rev_3m": "decimal(23,2)", "rev_1m": "decimal(23,2)", "opportunity": "decimal(23,2)",
    "revenue_rank": "int", "growth_rank": "int", "frequency_rank": "int",
    "recency_rank": "int", "cadence_rank": "int", "score": "decimal(23,2)",
    "price_realization": "decimal(23,2)", "created_at": "timestamp_ntz",
}
PAIR = ["location_id", "pack_id"]


class Analysis:
    """Shared intermediates of one run (one set of inputs and parameters)."""

    def __init__(self, sources: Sources, cfg: WinbackConfig | None = None):
        self.src = sources
        self.cfg = cfg or WinbackConfig()

    # sales populations -------------------------------------------------------------
    @cached_property
    def lines(self) -> DataFrame:
        s = self.src
        return sales.lookback_sales_lines(s.transaction_lines, s.deliveries, s.sku_packs, self.cfg)

    @cached_property
    def pair_dates(self) -> DataFrame:
        return sales.pair_dates(self.lines)

    @cached_property
    def pair_table(self) -> DataFrame:
        """One row per pair: fused metrics plus the mean purchase gap, checkpointed."""
        ensure_checkpoint_dir(self.src.spark)
        return sales.pair_facts(self.lines, self.cfg).checkpoint(eager=True)

    @cached_property
    def location_sales(self) -> DataFrame:
        """Per-location sales, checkpointed: both location rankings and their count read it."""
        s = self.src
        ensure_checkpoint_dir(s.spark)
        return sales.location_sales(s.transaction_lines, s.deliveries, self.cfg).checkpoint(eager=True)

    # ranks -------------------------------------------------------------------------
    @cached_property
    def location_ranks(self) -> DataFrame:
        return ranking.location_quintiles(self.location_sales, self.cfg.rank_buckets)

    @cached_property
    def pair_ranks(self) -> DataFrame:
        return ranking.pair_quintiles(self.activity, self.cfg.rank_buckets)

    @cached_property
    def cadence_ranks(self) -> DataFrame:
        return ranking.cadence_quintile(self.gaps, self.cfg.rank_buckets)

    # pair measures -----------------------------------------------------------------
    @property
    def trailing(self) -> DataFrame:
        return sales.trailing_metrics(self.pair_table)

    @property
    def activity(self) -> DataFrame:
        return sales.pair_activity(self.pair_table)

    @property
    def gaps(self) -> DataFrame:
        return self.pair_table.where(F.col("avg_gap_days").isNotNull()).select(*PAIR, "avg_gap_days")

    def anchors(self, which: str | None = None) -> DataFrame:
        return sales.anchor_purchase(self.pair_table, which or self.cfg.anchor)

    @property
    def losses(self) -> DataFrame:
        return losses.detect_losses(self.pair_table, self.cfg)

    @property
    def recurrence(self) -> DataFrame:
        return losses.recurrence(self.trailing)

    # catalog and prices ----------------------------------------------------------------
    @cached_property
    def rollup(self) -> DataFrame:
        return catalog.workflow_rollup(self.src.workflows, self.src.workflow_skus, self.cfg.label)

    @property
    def asp(self) -> DataFrame:
        s = self.src
        return pricing.average_selling_price(s.transaction_lines, s.addresses, self.cfg)

    @property
    def countries(self) -> DataFrame:
        return pricing.location_country(self.src.locations, self.src.addresses)

    def enriched_anchors(self, which: str | None = None) -> DataFrame:
        s = self.src
        return catalog.enrich_products(self.anchors(which), s.products, s.product_lines, self.rollup).select(
            *PAIR, "sku", *catalog.ENRICH_COLUMNS
        )

    def rms(self, exact: bool | None = None) -> DataFrame:
        exact = self.cfg.exact_math if exact is None else exact
        return scoring.rms_score(
            self.losses, self.location_ranks, self.pair_ranks, self.cadence_ranks, exact
        )

    def price_realization(self) -> DataFrame:
        return pricing.price_realization(self.losses, self.anchors(), self.countries, self.asp)

    # loss table --------------------------------------------------------------------------
    @cached_property
    def stage_table(self) -> DataFrame:
        """The loss table, checkpointed: lead lists and their grading read it several times."""
        ensure_checkpoint_dir(self.src.spark)
        return self.stage().checkpoint(eager=True)

    def stage(self) -> DataFrame:
        """The 27-column loss table at D: one row per loss pair, country and line-name copy."""
        cfg, s = self.cfg, self.src
        a = F.col(cfg.anchor)
        base = (
            self.pair_table.where(
                F.col("location_id").isNotNull()
                & F.col("pack_id").isNotNull()
                & (F.col("qty_15m") != 0)
            )
        )
        found = losses.loss_rows(base, cfg).select(
            *PAIR, "rev_15m", "rev_3m", "rev_1m", "qty_15m",
            losses.recurrence_column().alias("recurrence"), "opportunity",
            a["sku"].alias("sku"),
            a["net_sales"].alias("last_revenue"),
            a["quantity"].alias("last_quantity"),
            a["ship_date"].alias("last_order"),
        )
        ranked = scoring.attach_ranks(found, self.location_ranks, self.pair_ranks, self.cadence_ranks)
        scored = ranked.withColumn("score", scoring.score_column(cfg.exact_math))
        enriched = catalog.enrich_products(scored, s.products, s.product_lines, self.rollup)
        priced = (
            enriched.join(self.countries, "location_id", "left")
            .join(self.asp, ["country", "sku"], "left")
            .withColumn(
                "price_realization",
                pricing.half_away_cents(
                    pricing.realization(F.col("rev_15m"), F.col("qty_15m"), F.col("asp"))
                ),
            )
        )
        projected = priced.select(*[c for c in STAGE_COLUMNS if c != "created_at"]).distinct()
        return projected.select(
            *[F.col(c).cast(STAGE_TYPES[c]).alias(c) if c in STAGE_TYPES else F.col(c) for c in STAGE_COLUMNS[:-1]],
            F.lit(cfg.stamp).cast("timestamp_ntz").alias("created_at"),
        )

    # leads --------------------------------------------------------------------------------
    def brand_rows(self, pattern: str) -> DataFrame:
        return catalog.brand_skus(self.src.brand_catalog, pattern)

    def leads(self, pattern: str, stage: DataFrame | None = None) -> DataFrame:
        stage = self.stage_table if stage is None else stage
        cand = leads.lead_candidates(stage, self.src.locations, self.brand_rows(pattern))
        return leads.leads_from_candidates(
            cand, dedupe_first=self.cfg.dedupe_before_grading
        )

    def leads_all_brands(self, stage: DataFrame | None = None) -> DataFrame:
        """Lead lists for every brand (brands equal ignoring case), each graded on its own."""
        stage = self.stage_table if stage is None else stage
        brand_rows = (
            self.src.brand_catalog.where(F.col("brand").isNotNull())
            .select("sku", "product_name", F.lower("brand").alias("brand"))
            .distinct()
        )
        cand = leads.lead_candidates(stage, self.src.locations, brand_rows)
        return leads.leads_from_candidates(
            cand, dedupe_first=self.cfg.dedupe_before_grading, keep=("brand",)
        )


def dated_analyses(sources: Sources, configs: Sequence[WinbackConfig]) -> list[Analysis]:
    """Analyses at several as-of dates that bring the lines of each pair together once.

    The lines of all lookbacks meet their locations and packs and are stored by pair, so that
    each date only sums its own lines, without another shuffle of them.
    """
    ensure_checkpoint_dir(sources.spark)
    # No upper bound, as lines after one date belong to others.
    whole = min(configs, key=lambda c: c.lookback_start).with_(cap_at_as_of=False)
    placed = sales.pair_sequence(Analysis(sources, whole).lines).checkpoint()
    found = []
    for cfg in configs:
        one = Analysis(sources, cfg)
        one.__dict__["lines"] = sales.lookback_filter(placed, cfg)
        found.append(one)
    return found
