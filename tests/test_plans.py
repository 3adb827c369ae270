"""Physical plans: filters reach the scan, only needed columns are read, no Python, no cartesian."""

from recoup.config import WinbackConfig
from recoup.operators import sales
from recoup.plans.analysis import Analysis
from recoup.sources.tables import Sources


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_date_filter_and_pruning_reach_the_scan(spark, data_root):
    src = Sources(spark, f"{data_root}/sf0.001")
    plan = _plan(sales.location_sales(src.transaction_lines, src.deliveries, WinbackConfig()))
    assert "PushedFilters: [IsNotNull(ship_date), GreaterThan(ship_date,2024-09-30)" in plan
    scan = [line for line in plan.splitlines() if "transaction_lines" in line and "ReadSchema" in line]
    assert scan and all("loaded_at" not in line and "quantity" not in line for line in scan)


def test_no_python_or_cartesian_in_stage(spark, data_root):
    a = Analysis(Sources(spark, f"{data_root}/sf0.001"), WinbackConfig())
    plan = _plan(a.stage())
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan
    assert "Window" not in plan or "WindowGroupLimit" in plan


def test_sketch_counts_combine_map_side(spark, data_root):
    from recoup.plans import queries

    plan = _plan(queries.approx_pair_order_counts(spark, f"{data_root}/sf0.001"))
    # Exact distinct counts plan an Expand or a second aggregation keyed by the value;
    # sketches aggregate partially before the exchange and merge after it.
    assert "Expand" not in plan
    assert "theta_sketch_agg" in plan and "partial" in plan.lower()


def test_pair_measures_shuffle_the_lines_once(spark, data_root):
    a = Analysis(Sources(spark, f"{data_root}/sf0.001"), WinbackConfig())
    assert _plan(sales.pair_facts(a.lines, a.cfg)).count("Exchange hashpartitioning") == 1
