"""Single-rule cases of the analysis, each on a few rows built here."""

from datetime import date
from decimal import Decimal

from pyspark.sql import functions as F

from recoup.config import WinbackConfig
from recoup.functions.numeric import int_div
from recoup.operators import catalog
from recoup.plans.analysis import Analysis
from tests.frames import frame, sources

D = date(2001, 11, 4)
BASE = dict(deliveries=[(1, "L1"), (2, "L2")], sku_packs=[("S1", 1), ("S2", 1)])


def _analysis(spark, rows, **tables):
    merged = dict(BASE)
    merged.update(tables)
    return Analysis(sources(spark, rows, **merged), WinbackConfig(as_of=D))


def test_label_rule_and_lists(spark):
    wf = frame(spark, "workflows", [
        ("K1", "F1", "a/2", "a/3", "a/4", None, None),
        ("K2", "F2", "b/2", None, None, None, None),
        ("K3", "F3", "c/2", None, "c/4", None, None),
    ])
    bridge = frame(spark, "workflow_skus", [("K1", "S1"), ("K2", "S2"), ("K2", "S2"), ("K9", "S2")])
    labels = {r["keycode"]: r["label"] for r in catalog.hierarchy_label(wf).collect()}
    assert labels == {"K1": None, "K2": "b/2", "K3": None}
    deepest = {r["keycode"]: r["label"] for r in catalog.hierarchy_label(wf, "deepest").collect()}
    assert deepest == {"K1": "a/4", "K2": "b/2", "K3": "c/4"}
    rollup = {r["sku"]: tuple(r)[1:] for r in catalog.workflow_rollup(wf, bridge).collect()}
    assert rollup == {"S1": ("K1", "F1", None), "S2": ("K2|K2", "F2|F2", "b/2|b/2")}


def test_future_line_changes_days_since_not_period_sums(spark):
    a = _analysis(spark, [(1, 1, "S1", 1, "2001-10-01", 100, 1), (1, 1, "S1", 2, "2001-12-01", 50, 1)])
    act = a.activity.first()
    assert act["days_since"] == -27 and act["orders"] == 2
    tm = a.trailing.first()
    assert tm["rev_15m"] == Decimal("100.00") and tm["orders_15m"] == 1 and tm["span_days"] == 61


def test_two_orders_one_day_and_truncated_gap(spark):
    a = _analysis(spark, [
        (1, 1, "S1", 1, "2001-01-01", 10, 1), (1, 1, "S1", 2, "2001-01-01", 10, 1),
        (1, 1, "S1", 3, "2001-01-11", 10, 1), (1, 1, "S1", 4, "2001-01-22", 10, 1),
    ])
    assert a.activity.first()["orders"] == 4
    assert a.gaps.first()["avg_gap_days"] == 10


def test_loss_thresholds(spark):
    a = _analysis(spark, [
        (1, 1, "S1", 1, "2001-01-01", 5000.01, 1),
        (2, 1, "S1", 2, "2001-01-01", 5000.00, 1),
    ])
    found = {r["location_id"]: r["opportunity"] for r in a.losses.collect()}
    assert found == {"L1": Decimal("1000.00")}


def test_recent_refund_alone_is_a_loss(spark):
    a = _analysis(spark, [(1, 1, "S1", 1, "2001-10-01", -2000, -1)])
    assert a.losses.first()["opportunity"] == Decimal("1600.00")


def test_cancelled_quantity_leaves_the_stage(spark):
    a = _analysis(
        spark,
        [(1, 1, "S1", 1, "2001-01-01", 9000, 5), (1, 1, "S1", 2, "2001-02-01", 100, -5)],
        locations=[("L1", 1, "A", None, None)],
    )
    assert a.losses.count() == 1
    assert a.stage_table.count() == 0


def test_null_orders_give_null_recurrence_and_null_anchor_sales(spark):
    a = _analysis(spark, [(1, 1, "S1", None, "2001-01-01", None, 1), (1, 1, "S1", None, "2001-02-01", 9000, 1)])
    assert a.recurrence.first()["recurrence"] is None
    assert a.anchors().first()["last_revenue"] is None


def test_free_sku_prices_at_zero_and_cancelled_country_has_none(spark):
    a = _analysis(
        spark,
        [(1, 1, "S1", 1, "2001-01-01", 9000, 5), (2, 2, "S1", 2, "2001-01-01", 0, 3)],
        addresses=[(2, "US"), (1, "DE")],
        locations=[("L1", 2, "A", None, None)],
    )
    pr = a.price_realization().first()
    assert pr["country"] == "US" and pr["price_realization"] == Decimal("0.00")


def test_null_location_is_ranked_but_gives_no_lead(spark):
    a = _analysis(
        spark,
        [(1, 1, "S1", 1, "2001-01-01", 9000, 5), (3, 1, "S1", 2, "2001-01-01", 9000, 5)],
        deliveries=[(1, "L1"), (3, None)],
        locations=[("L1", 1, "A", None, None)],
        brand_catalog=[("S1", "P", "Brand")],
    )
    assert {r["location_id"] for r in a.location_ranks.collect()} == {"L1", None}
    assert [r["location_id"] for r in a.stage_table.collect()] == ["L1"]


def test_two_names_make_two_graded_leads(spark):
    a = _analysis(
        spark,
        [(1, 1, "S1", 1, "2001-01-01", 9000, 5)],
        locations=[("L1", 1, "A", None, None)],
        brand_catalog=[("S1", "Name one", "Brand"), ("S1", "Name two", "brand")],
    )
    assert sorted(r["grade"] for r in a.leads("brand").collect()) == ["A", "B"]
    dedup = Analysis(a.src, a.cfg.with_(dedupe_before_grading=True))
    assert [r["grade"] for r in dedup.leads("brand").collect()] == ["A"]


def test_brand_pattern_ignores_case_but_not_spaces(spark):
    bc = frame(spark, "brand_catalog", [
        ("S1", "a", "TESSALINE"), ("S2", "b", "tessaline "), ("S3", "c", "Tessaline™ Select"),
        ("S4", "d", None),
    ])
    assert {r["sku"] for r in catalog.brand_skus(bc, "%tessaline%").collect()} == {"S1", "S2", "S3"}
    assert {r["sku"] for r in catalog.brand_skus(bc, "tessaline").collect()} == {"S1"}


def test_backslash_in_a_brand_pattern_is_itself(spark):
    bc = frame(spark, "brand_catalog", [("S1", "a", "a\\b"), ("S2", "b", "ab"), ("S3", "c", "a%b")])
    assert {r["sku"] for r in catalog.brand_skus(bc, "A\\b").collect()} == {"S1"}
    assert {r["sku"] for r in catalog.brand_skus(bc, "a\\%").collect()} == {"S1"}


def test_integer_division_is_exact_for_large_numbers(spark):
    rows = spark.createDataFrame([(2**62 + 3, 2), (-7, 2), (7, 0), (None, 1)], "a long, b long").select(int_div(F.col("a"), F.col("b")))
    assert [r[0] for r in rows.collect()] == [2**61 + 1, -3, None, None]


def test_territory_code_in_any_column(spark):
    terr = frame(spark, "territories", [
        ("P1", "Z3", None, "M1", "R1"), ("P2", "Z1", "Z3", "M1", "R2"), ("P3", "Z2", None, "M2", None),
    ])
    bags = frame(spark, "product_bags", [("P1", "A"), ("P2", "B"), ("P3", "C"), ("P9", "D")])
    got = {r["product_line_code"] for r in catalog.territory_product_lines(terr, bags, "Z3").collect()}
    assert got == {"A", "B"}
    assert catalog.territory_product_lines(terr, bags, "nope").count() == 0


def test_capped_run_ignores_future_lines(spark):
    rows = [(1, 1, "S1", 1, "2001-01-01", 9000, 5), (1, 1, "S1", 2, "2001-12-01", 50, 1)]
    a = _analysis(spark, rows)
    capped = Analysis(a.src, a.cfg.with_(cap_at_as_of=True))
    assert a.trailing.first()["span_days"] == 334
    assert capped.trailing.first()["span_days"] == 0
