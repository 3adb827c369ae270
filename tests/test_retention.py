"""Silences, brand switches and restated losses on small built tables with known answers."""

from datetime import date, datetime
from decimal import Decimal

from recoup.config import WinbackConfig
from recoup.operators import retention
from recoup.plans import queries
from recoup.plans.analysis import Analysis
from recoup.sources.tables import SCHEMAS
from tests.frames import frame, sources

D = date(2001, 11, 4)


def test_silence_must_exceed_every_gap_before(spark):
    rows = [
        (1, 1, "S", 1, "2001-08-01", 10, 1), (1, 1, "S", 2, "2001-09-01", 10, 1), (1, 1, "S", 3, "2001-12-01", 10, 1),  # 64 > 31
        (2, 1, "S", 4, "2001-07-03", 10, 1), (2, 1, "S", 5, "2001-09-03", 10, 1),  # 62 = 62
        (3, 1, "S", 6, "2001-01-01", 10, 1),  # one date
        (4, 1, "S", 7, "2001-01-01", 9000, 1), (4, 1, "S", 8, "2001-01-02", 9000, 1),  # a loss already
    ]
    a = Analysis(sources(spark, rows, deliveries=[(n, f"L{n}") for n in range(1, 5)], sku_packs=[("S", 1)]), WinbackConfig(as_of=D))
    found = [tuple(r) for r in retention.silent_buyers(a.pair_dates, a.losses, a.trailing, a.cfg).collect()]
    assert found == [("L1", 1, date(2001, 9, 1), 64, 31, 2, Decimal("20.00"))]


def test_brands_that_lead_before_and_after(spark):
    rows = [
        (1, 1, "X", 1, "2001-02-01", 50, 1), (1, 1, "Y", 2, "2001-02-01", 20, 1), (1, 1, "Y", 3, "2001-10-01", 30, 1),  # x to y
        (2, 1, "X", 4, "2001-02-01", 5, 1), (2, 1, "X", 5, "2001-10-01", -5, 1),  # lost: no revenue above 0
        (3, 1, "Y", 6, "2001-10-01", 7, 1), (3, 1, "X", 7, "2001-10-01", 7, 1),  # new, a tie
        (4, 1, "Z", 8, "2001-10-01", 7, 1),  # no brand
    ]
    brands = [("X", "p", " X "), ("X", "q", "xx"), ("Y", "p", "y"), ("Z", "p", "  "), ("Z", "p", None)]
    s = sources(spark, rows, deliveries=[(n, f"L{n}") for n in range(1, 5)], sku_packs=[(x, 1) for x in "XYZ"], brand_catalog=brands)
    a = Analysis(s, WinbackConfig(as_of=D))
    found = {(r[0], r[1]): tuple(r)[2:] for r in retention.brand_switches(a.lines, s.brand_catalog, a.cfg).collect()}
    assert found == {("x", "y"): (1, 1, 50, 30), ("x", None): (1, 1, 5, 0), (None, "x"): (1, 1, 0, 7)}


def test_losses_restated_after_late_lines(spark, out_dir):
    early, late = datetime(2001, 11, 5), datetime(2001, 12, 1)
    line = lambda i, point, day, net, loaded: (i, point, 1, "S", i, date.fromisoformat(day), Decimal(net), 1, loaded)
    rows = [
        line(1, 1, "2001-01-01", 10000, early),  # a loss both times
        line(2, 2, "2001-01-01", 10000, early), line(3, 2, "2001-11-01", 5000, late),  # a late order
        line(4, 3, "2001-01-01", 100, early), line(4, 3, "2001-01-01", 20000, late),  # a correction
    ]
    for name in SCHEMAS:
        made = {"transaction_lines": rows, "deliveries": [(n, f"L{n}") for n in (1, 2, 3)], "sku_packs": [("S", 1)]}.get(name, [])
        frame(spark, name, made).write.parquet(f"{out_dir}/{name}.parquet")
    found = {r["location_id"]: tuple(r)[2:] for r in queries.loss_restatement(spark, out_dir, D).collect()}
    assert found == {"L1": ("confirmed", 2000, 2000), "L2": ("withdrawn", 2000, None), "L3": ("missed", None, 4000)}
    after = queries.loss_restatement(spark, out_dir, D, known_before=datetime(2002, 1, 1)).collect()
    assert {r["status"] for r in after} == {"confirmed"}
