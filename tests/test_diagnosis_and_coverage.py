"""Reasons for losses, territory coverage and call groups on small built tables with known answers."""

from datetime import date
from decimal import Decimal

from recoup.config import WinbackConfig
from recoup.operators import diagnosis, reports
from recoup.plans.analysis import Analysis
from tests.frames import frame, sources


def test_reasons_for_losses(spark):
    rows = [
        # Pair (L1, 1): 10,000 for 100 units, of which 500 for 10 units in the recent months.
        (1, 1, "S", 1, "2000-10-01", 2500, 45), (1, 1, "S", 2, "2001-03-01", 7000, 45), (1, 1, "S", 3, "2001-10-01", 500, 10),
        # Pair (L1, 2), same product line: 1,000.01 now, 200.002 on average.
        (1, 1, "T", 4, "2001-10-01", "1000.01", 3),
        # Pair (L1, 3), another line, adds nothing.
        (1, 1, "U", 5, "2001-10-01", 700, 3),
        # A null location, no units at all.
        (2, 1, "S", 6, "2001-01-01", 9000, 0),
        # A null pack; three units, so that the price does not divide evenly.
        (3, 1, "V", 7, "2001-01-01", 10000, 2), (3, 1, "V", 8, "2001-10-01", 100, 1),
    ]
    s = sources(
        spark, rows, deliveries=[(1, "L1"), (2, None), (3, "L3")], sku_packs=[("S", 1), ("T", 2), ("U", 3), ("V", None)],
        products=[("S", "s", "1", "P"), ("T", "t", "1", "P"), ("U", "u", "1", "Q")],
    )
    a = Analysis(s, WinbackConfig(as_of=date(2001, 11, 4)))
    found = {tuple(r)[:2]: tuple(r)[2:] for r in diagnosis.loss_diagnosis(a.lines, a.pair_table, s.products, a.cfg).collect()}
    assert found == {
        ("L1", 1): (1500, 2500, False, 1000, 500, Decimal("800.01")),
        (None, 1): (1800, 0, True, None, None, 0),
        ("L3", None): (1920, 0, True, Decimal("-1346.67"), Decimal("3266.67"), 0),
    }


def test_leads_of_each_territory_and_of_none(spark):
    leads = spark.createDataFrame(
        [("L1", 1, "P", Decimal(10), "B"), ("L1", 1, "P", Decimal(10), "A"), ("L2", 1, "Q", Decimal(5), "A"),
         ("L3", 1, "R", Decimal(7), "D"), ("L4", 1, None, Decimal(1), "A")],
        "location_id string, pack_id int, product_line_code string, opportunity decimal(23,2), grade string",
    )
    territories = frame(spark, "territories", [("x", "T1", None, "M", "T1"), ("x", "T1", None, "M", "T1"), ("y", "T2", "T1", "M", None), ("z", "T3", None, "N", None)])
    bags = frame(spark, "product_bags", [("x", "P"), ("x", "P"), ("y", "P"), ("y", "Q"), ("w", "R")])
    found = {r["code"]: tuple(r)[1:] for r in reports.territory_lead_coverage(leads, territories, bags).collect()}
    both, none = (2, 2, 2, 15), (0, 0, 0, 0)
    assert found == {"T1": both, "M": both, "T2": both, "T3": none, "N": none, None: (1, 2, 1, 8)}


def test_accounts_that_share_locations_form_one_group(spark):
    shared = [("L1", 5), ("L1", 4), ("L2", 4), ("L2", 3), ("L2", 3), ("L3", 3), ("L3", 9), ("L4", 7), ("L5", None), ("L4", None)]
    locations = frame(spark, "locations", [(place, account, None, None, None) for place, account in shared])
    leads = spark.createDataFrame(
        [("L1", 1, 5, Decimal(10), "B"), ("L1", 1, 4, Decimal(10), "C"), ("L3", 1, 9, Decimal(3), "D"), ("L3", 2, 9, Decimal(4), "D"),
         ("L4", 1, 7, Decimal(5), "A"), ("L4", 1, None, Decimal(5), "A"), ("L5", 1, None, Decimal(6), "C")],
        "location_id string, pack_id int, account_id bigint, opportunity decimal(23,2), grade string",
    )
    found = {tuple(r) for r in reports.lead_call_groups(leads, locations).collect()}
    assert found == {(3, 3, 2, 3, Decimal(17), "B"), (7, 1, 1, 1, Decimal(5), "A"), (None, 0, 1, 1, Decimal(6), "C")}
