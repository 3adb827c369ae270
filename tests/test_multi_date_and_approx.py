"""Queries without a SQL restatement, checked against exact or brute-force versions."""

from collections import Counter
from datetime import date

import pandas as pd

from recoup.plans import queries
from tests.sql_check import spark_rows


def _within(estimate, exact, rel):
    if exact == 0:
        return estimate == 0
    return abs(estimate - exact) <= rel * exact


def test_approx_lead_counts_within_five_percent(spark, data_root):
    data = f"{data_root}/sf0.01"
    got = queries.approx_lead_counts(spark, data).first()
    exact = {
        "n_accounts": queries.count_lead_accounts(spark, data).first()[0],
        "n_locations": queries.count_lead_locations(spark, data).first()[0],
        "n_skus": queries.count_lead_skus(spark, data).first()[0],
    }
    for name, value in exact.items():
        assert _within(got[name], value, 0.05), (name, got[name], value)


def test_approx_pair_order_counts_within_five_percent(spark, data_root):
    data = f"{data_root}/sf0.01"
    exact = {
        (r["location_id"], r["pack_id"]): r["orders_15m"]
        for r in queries.trailing_metrics(spark, data).collect()
    }
    got = {
        (r["location_id"], r["pack_id"]): r["orders_15m"]
        for r in queries.approx_pair_order_counts(spark, data).collect()
    }
    assert got.keys() == exact.keys()
    bad = [k for k in exact if not _within(got[k], exact[k], 0.05)]
    assert not bad, bad[:5]


def test_approx_quintile_cutoffs_rank_error(spark, data_root):
    data = f"{data_root}/sf0.01"
    sales = queries.location_sales(spark, data).toPandas()
    cutoffs = queries.approx_location_quintile_cutoffs(spark, data).orderBy("q").collect()
    assert [r["q"] for r in cutoffs] == [1, 2, 3, 4]
    for column, out in (("rev", "rev_cutoff"), ("growth", "growth_cutoff")):
        values = sorted(v for v in sales[column] if v is not None)
        n = len(values)
        for r in cutoffs:
            v = r[out]
            assert v in values
            first = values.index(v) + 1
            last = n - values[::-1].index(v)
            target = r["q"] * n / 5
            # Some position of the value (ties span a range) lies within 1% of N of the target.
            assert first - 0.01 * n <= target <= last + 0.01 * n, (column, r["q"], first, last, target)


def test_loss_changes_match_brute_force(spark, data_root):
    data = f"{data_root}/sf0.001"
    d1, d2 = date(2025, 9, 30), date(2025, 12, 31)
    one = queries.detect_losses(spark, data, as_of=d1).toPandas()[["location_id", "pack_id", "opportunity"]]
    two = queries.detect_losses(spark, data, as_of=d2).toPandas()[["location_id", "pack_id", "opportunity"]]
    merged = one.merge(two, on=["location_id", "pack_id"], how="outer", suffixes=("_d1", "_d2"), indicator="side")
    status = {"both": "continuing", "right_only": "new", "left_only": "recovered"}
    expected = Counter(
        (r.location_id, int(r.pack_id), status[r.side],
         None if pd.isna(r.opportunity_d1) else r.opportunity_d1.normalize(),
         None if pd.isna(r.opportunity_d2) else r.opportunity_d2.normalize())
        for r in merged.itertuples()
    )
    got = spark_rows(queries.loss_changes_between_dates(spark, data, first=d1, second=d2))
    assert got == expected
    assert {k[2] for k in got} == {"continuing", "new", "recovered"}
