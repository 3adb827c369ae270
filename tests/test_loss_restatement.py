"""Losses before and after late lines, from one pass over the lines."""

from __future__ import annotations

from datetime import datetime

from recoup.operators import quality
from recoup.plans import queries
from tests.frames import frame

COLUMNS = "line_id bigint, net_sales int, loaded_at timestamp_ntz"


def test_versions_mark_what_was_known_then_and_now(spark):
    early, later, cut, late = (datetime(2025, 1, d) for d in (1, 2, 3, 4))
    rows = [(1, 10, early), (1, 10, early), (2, 20, early), (2, 21, later), (2, 22, late), (3, 30, cut), (4, None, early)]
    found = quality.line_versions(spark.createDataFrame(rows, COLUMNS), cut, ["line_id", "net_sales"])
    assert sorted(map(tuple, found.collect()), key=lambda r: (r[0], r[1] or 0)) == [
        (1, 10, True, True), (2, 21, True, False), (2, 22, False, True), (3, 30, False, True), (4, None, True, True),
    ]


def test_one_grouping_of_lines_serves_both_times(spark, out_dir, capsys):
    for name in ("transaction_lines", "deliveries", "sku_packs"):
        frame(spark, name, []).write.parquet(f"{out_dir}/{name}.parquet")
    queries.loss_restatement(spark, out_dir).explain("simple")
    assert capsys.readouterr().out.count("hashpartitioning(line_id") == 1
