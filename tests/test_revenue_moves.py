"""Revenue movements against SQL, loss risks on later data, and several dates in one pass."""

import math
from collections import Counter
from datetime import date
from pathlib import Path

import duckdb
import pytest

from recoup.config import WinbackConfig
from recoup.operators import revenue
from recoup.plans import queries
from recoup.plans.analysis import Analysis, dated_analyses
from recoup.sources.tables import SCHEMAS, Sources
from tests.frames import sources
from tests.sql_check import _norm, spark_rows

D = date(2025, 12, 31)


def sql_rows(folder, name, **values) -> Counter:
    con = duckdb.connect()
    for table in SCHEMAS:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM '{folder}/{table}.parquet'")
    query = Path(revenue.__file__).with_name(f"{name}.sql").read_text()
    return Counter(tuple(_norm(v) for v in row) for row in con.execute(query, values).fetchall())


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_revenue_moves_equal_sql(spark, data_root, folder):
    data = f"{data_root}/{folder}"
    bridge = spark_rows(queries.revenue_bridge(spark, data))
    assert bridge == sql_rows(data, "revenue_bridge", as_of=D, base=date(2024, 12, 31)) and len(bridge) > 1
    for b in bridge:
        assert sum(b[2:7]) == b[7]
    assert spark_rows(queries.one_off_losses(spark, data)) == sql_rows(data, "one_off_losses", as_of=D)
    found = queries.discontinued_sku_successors(spark, data)
    assert spark_rows(found.drop("n_losses", "lost_opportunity")) == sql_rows(data, "discontinued_sku_successors", as_of=D)


def test_losses_of_one_order(spark):
    rows = [
        (1, 1, "S1", 7, "2025-01-05", 9000, 1), (1, 1, "S1", 7, "2025-01-06", 1000, 1), (1, 1, "S1", 8, "2025-02-01", 50, 1),  # one bulk order
        (2, 1, "S1", 9, "2025-01-05", 6000, 1), (2, 1, "S1", 10, "2025-02-05", 6000, 1),  # two equal ones
        (3, 1, "S1", None, "2025-01-05", 8000, 1),  # no order number
    ]
    s = sources(spark, rows, deliveries=[(1, "A"), (2, "B"), (3, None)], sku_packs=[("S1", 1)])
    a = Analysis(s, WinbackConfig(as_of=D))
    got = {r["location_id"]: (r["order_id"], r["order_rev"], r["shortfall_without"], r["is_one_off"]) for r in revenue.one_off_losses(a.lines, a.cfg).collect()}
    assert got == {"A": (7, 10000, 10, True), "B": (9, 6000, 1200, False), None: (None, None, None, False)}


def test_several_dates_equal_single_analyses(spark, data_root):
    s = Sources(spark, f"{data_root}/odd")
    configs = [WinbackConfig(as_of=date(2025, 6, 30)), WinbackConfig(as_of=D, anchor="latest", cap_at_as_of=True)]
    for one in dated_analyses(s, configs):
        alone = Analysis(s, one.cfg)
        for rows in ("pair_table", "location_sales", "asp"):
            assert spark_rows(getattr(one, rows)) == spark_rows(getattr(alone, rows)), rows
