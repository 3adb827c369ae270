"""Stored results follow their inputs and parameters, whatever ran before."""

import shutil
import tempfile

import pyarrow.parquet as pq

from recoup.operators import pricing
from recoup.plans.store import TableStore


def test_earlier_run_becomes_current_again(spark, out_dir):
    store = TableStore(spark, out_dir)
    for run, value in (("a", 1), ("b", 2), ("b", 9), ("a", 3)):
        store.write_once(lambda: spark.range(value, value + 1), "t", run, version="current")
    assert [r["id"] for r in store.read("t").collect()] == [3]


def test_price_realization_keeps_pairs_with_null_keys(spark):
    losses = spark.createDataFrame(
        [(None, 1, 10.0, 5), ("L1", None, 20.0, 5), ("L1", 2, 30.0, 5)], "location_id string, pack_id int, rev_15m double, qty_15m int"
    )
    anchors = spark.createDataFrame([(None, 1, "s"), ("L1", None, "s"), ("L1", 2, "s")], "location_id string, pack_id int, sku string")
    countries = spark.createDataFrame([("L1", "DE")], "location_id string, country string")
    asp = spark.createDataFrame([("DE", "s", 4.0)], "country string, sku string, asp double")
    rows = pricing.price_realization(losses, anchors, countries, asp).collect()
    got = {(r["location_id"], r["pack_id"]): r["price_realization"] for r in rows}
    assert {k: v if v is None else float(v) for k, v in got.items()} == {(None, 1): None, ("L1", None): 0.0, ("L1", 2): 50.0}
