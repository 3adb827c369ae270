from datetime import date
from decimal import Decimal

from pyspark.sql import functions as F

from recoup.config import WinbackConfig
from recoup.plans.analysis import Analysis
from tests.frames import example_sources

D = date(2001, 11, 4)


def _leads(spark, **options):
    a = Analysis(example_sources(spark), WinbackConfig(as_of=D, **options))
    rows = a.leads("%tessaline%").orderBy("location_id").collect()
    return {r["location_id"]: r for r in rows}, a


def test_leads_match_hand_computation(spark):
    leads, a = _leads(spark)
    assert sorted(leads) == ["L1", "L2", "L5"]
    l1, l2, l5 = leads["L1"], leads["L2"], leads["L5"]
    assert (l1["sku"], l1["last_order"]) == ("S1", date(2000, 9, 1))
    assert (l5["sku"], l5["last_order"]) == ("S2", date(2001, 3, 1))
    assert (l2["sku"], l2["last_order"]) == ("S1", date(2001, 1, 15))
    assert [l1["rev_3m"], l5["rev_3m"], l2["rev_3m"]] == [Decimal("500.00"), Decimal("0.00"), Decimal("0.00")]
    assert [l1["opportunity"], l5["opportunity"], l2["opportunity"]] == [
        Decimal("1600.00"), Decimal("1800.00"), Decimal("1600.00")]
    assert [l1["recurrence"], l5["recurrence"], l2["recurrence"]] == [
        Decimal("138.00"), Decimal("65.50"), Decimal("0.00")]
    assert [l1["price_realization"], l5["price_realization"], l2["price_realization"]] == [
        Decimal("54.41"), None, Decimal("0.00")]
    assert [l1["grade"], l5["grade"], l2["grade"]] == ["A", "B", "C"]
    stage = {r["location_id"]: r["score"] for r in a.stage_table.collect()}
    assert stage == {"L1": Decimal("4.00"), "L5": Decimal("3.00"), "L2": Decimal("1.73")}


def test_feature_ranks(spark):
    a = Analysis(example_sources(spark), WinbackConfig(as_of=D))
    loc = {r["location_id"]: (r["revenue_rank"], r["growth_rank"]) for r in a.location_ranks.collect()}
    assert loc == {"L1": (5, 4), "L2": (3, 2), "L3": (2, 3), "L4": (1, 5), "L5": (4, 1)}
    pair = {r["location_id"]: (r["frequency_rank"], r["recency_rank"]) for r in a.pair_ranks.collect()}
    assert pair == {"L1": (5, 4), "L2": (1, 1), "L3": (2, 2), "L4": (3, 5), "L5": (4, 3)}
    gaps = {r["location_id"]: r["avg_gap_days"] for r in a.gaps.collect()}
    assert gaps == {"L1": 207, "L4": 60, "L5": 131}
    cadence = {r["location_id"]: r["cadence_rank"] for r in a.cadence_ranks.collect()}
    assert cadence == {"L1": 1, "L4": 3, "L5": 2}


def test_exact_score_option(spark):
    a = Analysis(example_sources(spark), WinbackConfig(as_of=D, exact_math=True))
    stage = {r["location_id"]: r["score"] for r in a.stage_table.collect()}
    assert stage == {"L1": Decimal("4.07"), "L5": Decimal("3.03"), "L2": Decimal("1.73")}


def test_latest_anchor_option(spark):
    leads, _ = _leads(spark, anchor="latest")
    l1 = leads["L1"]
    assert (l1["sku"], l1["last_order"], l1["price_realization"]) == ("S2", date(2001, 10, 20), Decimal("-5.54"))


def test_reports_on_example(spark):
    from recoup.operators import reports

    leads, a = _leads(spark)
    df = a.leads("%tessaline%")
    assert reports.count_distinct_row(df, "account_id", "n").first()["n"] == 2
    assert reports.count_distinct_row(df, "location_id", "n").first()["n"] == 3
    assert [tuple(r) for r in reports.sku_lead_counts(df).collect()] == [("S1", 2), ("S2", 1)]
    assert a.leads("%nothing%").count() == 0
    assert reports.count_distinct_row(a.leads("%nothing%"), "sku", "n").first()["n"] == 0


def test_no_python_in_lead_plan(spark):
    _, a = _leads(spark)
    plan = a.leads("%tessaline%")._jdf.queryExecution().executedPlan().toString()
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan
    assert F is not None
