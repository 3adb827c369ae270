"""Reports, audits and exports against plain Python over the same rows."""

from collections import Counter, defaultdict
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from recoup.operators import quality, scoring
from recoup.plans import queries
from recoup.sources.tables import Sources
from tests.sql_check import spark_rows

D, START = date(2025, 12, 31), date(2024, 9, 30)
BRAND = "%"


@pytest.fixture(scope="module")
def data(data_root):
    return f"{data_root}/odd"


@pytest.fixture(scope="module")
def tables(spark, data):
    s = Sources(spark, data)
    names = ["transaction_lines", "deliveries", "sku_packs", "addresses", "locations", "brand_catalog"]
    return {n: s.table(n).collect() for n in names}


@pytest.fixture(scope="module")
def leads(spark, data):
    rows = queries.winback_leads(spark, data, BRAND).collect()
    assert len(rows) > 20
    return rows


def grouped(rows, *keys):
    found = defaultdict(list)
    for r in rows:
        found[tuple(r[k] for k in keys)].append(r)
    return found.items()


def known(rows, key):
    return len({r[key] for r in rows} - {None})


def once_each_pair(rows):
    return sum({(r["location_id"], r["pack_id"]): r["opportunity"] for r in rows}.values(), Decimal(0))


def expect(df, rows):
    assert rows and spark_rows(df) == spark_rows(df.sparkSession.createDataFrame(rows, df.schema))


def test_lead_summaries(spark, data, leads):
    expect(queries.opportunity_by_parent_account(spark, data, BRAND), [
        (*k, known(g, "account_id"), known(g, "location_id"), len(g), sum(r["grade"] == "A" for r in g), once_each_pair(g)) for k, g in grouped(leads, "parent_id")])
    expect(queries.account_lead_summary(spark, data, BRAND), [
        (*k, len(g), known(g, "location_id"), once_each_pair(g), min(r["grade"] for r in g)) for k, g in grouped(leads, "account_id")])
    expect(queries.grade_distribution(spark, data, BRAND), [
        (*k, len(g), len({(r["location_id"], r["pack_id"]) for r in g}), once_each_pair(g)) for k, g in grouped(leads, "grade")])


def test_preview_and_territory_are_lead_rows(spark, data, leads):
    every = Counter(map(tuple, leads))
    preview = Counter(map(tuple, queries.lead_preview(spark, data, BRAND).collect()))
    assert preview.total() == min(500, len(leads)) and preview <= every
    code = Counter(r["territory_code"] for r in Sources(spark, data).territories.collect()).most_common(1)[0][0]
    lines = {r[0] for r in queries.territory_product_lines(spark, data, code).collect()}
    found = Counter(map(tuple, queries.territory_winback_leads(spark, data, code, BRAND).collect()))
    assert found == Counter(tuple(r) for r in leads if r["product_line_code"] in lines)


def test_fanout_audit(spark, data, leads, tables):
    def several(rows, key, value, among):
        found = defaultdict(set)
        for r in rows:
            found[r[key]].add(r[value])
        return sum(len(found[k] - {None}) > 1 for k in among)

    places, skus = {r["location_id"] for r in leads}, {r["sku"] for r in leads}
    countries = defaultdict(set)
    for r in queries.location_country(spark, data).collect():
        countries[r["location_id"]].add(r["country"])
    pairs = grouped(leads, "location_id", "pack_id")
    brands = [r for r in tables["brand_catalog"] if r["brand"] is not None]
    expect(queries.lead_fanout_audit(spark, data, BRAND), [(
        len(leads), len(pairs), several(tables["locations"], "location_id", "account_id", places), sum(len(countries[p]) > 1 for p in places),
        several(brands, "sku", "product_name", skus), sum(len({r["grade"] for r in g}) > 1 for _, g in pairs))])


def test_loss_summaries(spark, data):
    stage = queries.stage_losses(spark, data).collect()
    expect(queries.opportunity_by_product_line(spark, data), [
        (*k, len({(r["location_id"], r["pack_id"]) for r in g}), known(g, "location_id"), once_each_pair(g)) for k, g in grouped(stage, "portfolio", "product_line_code")])
    lost = {(r["location_id"], r["pack_id"]): r["opportunity"] for r in queries.detect_losses(spark, data).collect()}
    packs = []
    for (pack,), g in grouped(queries.pair_activity(spark, data).collect(), "pack_id"):
        own = [lost[r["location_id"], pack] for r in g if (r["location_id"], pack) in lost]
        packs.append((pack, len(g), len(own), len(own) / len(g), sum(own, Decimal(0))))
    expect(queries.pack_loss_summary(spark, data), packs)
    prices = []
    for k, g in grouped(queries.price_realization(spark, data).collect(), "country"):
        own = [float(r["price_realization"]) for r in g if r["price_realization"] is not None]
        prices.append((*k, len(g), len(own), sum(v < 0 for v in own), sum(v > 0 for v in own), sum(own) / len(own) if own else None))
    expect(queries.price_realization_summary(spark, data), prices)


def test_monthly_revenue(spark, data, tables):
    points, packs = grouped(tables["deliveries"], "delivery_id"), grouped(tables["sku_packs"], "sku")
    points, packs = {k[0]: g for k, g in points}, {k[0]: g for k, g in packs}
    found = defaultdict(list)
    for r in tables["transaction_lines"]:
        if r["ship_date"] and r["delivery_id"] is not None and r["sku"] is not None:
            for p in points.get(r["delivery_id"], []):
                for q in packs.get(r["sku"], []):
                    found[p["location_id"], q["pack_id"], r["ship_date"].replace(day=1)].append(r)
    total = lambda g, c: sum(v) if (v := [r[c] for r in g if r[c] is not None]) else None
    expect(queries.monthly_pair_revenue(spark, data), [(*k, total(g, "net_sales"), total(g, "quantity"), known(g, "order_id"), len(g)) for k, g in found.items()])


def test_key_audit(spark, data):
    s, expected = Sources(spark, data), []
    for table, key in quality.AUDITED_KEYS:
        rows = s.table(table).collect()
        own = [set(map(tuple, g)) for (k,), g in grouped(rows, key) if k is not None]
        counts = Counter(r[key] for r in rows if r[key] is not None)
        expected.append((table, key, len(rows), sum(r[key] is None for r in rows), len(own), sum(n > 1 for n in counts.values()), sum(len(g) > 1 for g in own)))
    expect(queries.dimension_key_audit(spark, data), expected)


def test_rows_without_a_key_are_spread(spark):
    rows = spark.range(2000).select("id", F.when(F.col("id") % 10 == 0, F.col("id") % 3).alias("k"))
    found = quality.with_known(rows.repartition(4), "k", spark.createDataFrame([(0,), (1,), (None,)], "k long"), "has", "id")
    assert found.where("has is not null").count() == found.where("k in (0, 1)").count() > 0 and found.count() == 2000
    spread = quality.with_known(rows.hint("merge"), "k", spark.range(3).select(F.col("id").alias("k")), "has", "id")
    sizes = [r["count"] for r in spread.groupBy(F.spark_partition_id()).count().collect()]
    assert max(sizes) < 1000


def test_score_of_a_loss_without_a_pack(spark):
    pair = "location_id string, pack_id int"
    losses = spark.createDataFrame([("L", None), ("L", 1)], pair)
    places = spark.createDataFrame([("L", 5, 5)], "location_id string, revenue_rank int, growth_rank int")
    pairs = spark.createDataFrame([("L", None, 5, 5), ("L", 1, 5, 5)], f"{pair}, frequency_rank int, recency_rank int")
    cadence = spark.createDataFrame([("L", 1, 5)], f"{pair}, cadence_rank int")
    got = {r["pack_id"]: r["score"] for r in scoring.rms_score(losses, places, pairs, cadence).collect()}
    assert got == {None: None, 1: 5}
