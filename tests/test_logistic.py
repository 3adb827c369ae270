"""Learned probabilities, also in a session that has observed a result before."""

import math
from datetime import date

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from recoup.config import WinbackConfig
from recoup.operators import returns
from tests.frames import sources


@pytest.fixture()
def observed(spark):
    seen = Observation()
    spark.range(3).observe(seen, F.count("*").alias("n")).collect()
    assert seen.get["n"] == 3
    return spark


def sold(spark):
    """Sales of four customers: L1 buys all the time, L2 stops in October, L3 and L4 bought once and only L4 returns."""
    months = [f"{y}-{m:02d}-10" for y in (2024, 2025) for m in range(1, 13)]
    rows = [(1, 1, "S", n, day, 5000, 1) for n, day in enumerate(months)] + [(2, 1, "S", n, day, 5000, 1) for n, day in enumerate(months[:21])]
    rows += [(3, 1, "S", 1, "2025-01-10", 20000, 1), (4, 1, "S", 1, "2025-01-10", 20000, 1), (4, 1, "S", 2, "2025-11-10", 100, 1)]
    s = sources(spark, rows, deliveries=[(n, f"L{n}") for n in range(1, 5)], sku_packs=[("S", 1)])
    return s.transaction_lines, s.deliveries, s.sku_packs, WinbackConfig(as_of=date(2025, 12, 31))


def test_return_chances_after_an_observation(observed):
    chances = {r["location_id"]: r["return_chance"] for r in returns.lead_return_chances(*sold(observed)).collect()}
    assert set(chances) == {"L2", "L3", "L4"} and len(set(chances.values())) > 1 and all(0 < p < 1 for p in chances.values())
