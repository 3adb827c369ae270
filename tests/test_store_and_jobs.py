"""Written outputs: whole replacement, resumption, and the merge laws of the persistent tables."""

import random
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from recoup.operators import quality
from recoup.plans.store import TableStore
from recoup.sources.tables import SCHEMAS, SchemaMismatch, check_schema
from tests.frames import frame


def test_runs_replace_partitions_and_resume(spark, out_dir):
    store = TableStore(spark, out_dir)
    assert store.read("t") is None
    calls = []

    def write(run, values, **part):
        def build():
            calls.append(run)
            return spark.createDataFrame([(v,) for v in values], "x int")

        return sorted(r["x"] for r in store.write_once(build, "t", run, **part).collect())

    assert write("a", [1, 2], month="m1") == [1, 2] and write("b", [3], month="m2") == [3]
    assert write("a", [9], month="m1") == [1, 2] and calls == ["a", "b"]
    assert write("c", [], month="m1") == []
    # Any reader sees the current rows.
    assert [tuple(r) for r in spark.read.parquet(f"{out_dir}/t").collect()] == [(3, "m2")]


def test_merge_interrupted_while_replacing_is_completed_by_the_next(spark, out_dir, monkeypatch):
    store = TableStore(spark, out_dir)
    merge = lambda *rows: store.merge(spark.createDataFrame(list(rows), "k int, v string"), "t", lambda d: d.distinct(), "part", F.col("k") % 4)
    merge((1, "a"), (2, "b"))
    with monkeypatch.context() as m:
        m.setattr(TableStore, "_put", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            merge((1, "c"))
    merge((3, "d"), (3, "d"))
    assert sorted((r["k"], r["v"]) for r in store.read("t").collect()) == [(1, "a"), (1, "c"), (2, "b"), (3, "d")]


def test_schema_check_rejects_bad_inputs():
    good = SCHEMAS["deliveries"]
    check_schema("deliveries", good, good)
    from pyspark.sql import types as T

    with pytest.raises(SchemaMismatch):
        check_schema("deliveries", T.StructType([T.StructField("delivery_id", T.LongType())]), good)
    with pytest.raises(SchemaMismatch):
        bad = T.StructType([T.StructField("delivery_id", T.StringType()), T.StructField("location_id", T.StringType())])
        check_schema("deliveries", bad, good)


def _line(i, loaded, amount):
    return (i, 1, 1, "S1", 10 + i, date(2025, 1, 1), None if amount is None else __import__("decimal").Decimal(amount), 1,
            datetime(2025, 1, loaded))


def test_current_lines_laws(spark):
    # Made-up versions of three lines, with a correction and an exact resend.
    rows = [_line(1, 1, "5.00"), _line(1, 3, "7.00"), _line(2, 2, "1.00"), _line(2, 2, "1.00"), _line(3, 1, None)]
    whole = sorted(tuple(r) for r in quality.current_lines(frame(spark, "transaction_lines", rows)).collect())
    assert [r[0] for r in whole] == [1, 2, 3] and whole[0][6] == __import__("decimal").Decimal("7.00")
    rng = random.Random(4)
    for _ in range(3):
        shuffled = rows[:]
        rng.shuffle(shuffled)
        cut = rng.randrange(1, len(rows))
        first = quality.current_lines(frame(spark, "transaction_lines", shuffled[:cut]))
        again = quality.current_lines(first.unionByName(frame(spark, "transaction_lines", shuffled[cut:])))
        assert sorted(tuple(r) for r in again.collect()) == whole
        twice = quality.current_lines(again.unionByName(again))
        assert sorted(tuple(r) for r in twice.collect()) == whole
