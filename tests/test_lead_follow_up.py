"""Who calls which lead, who comes back alone, and who is back already."""

import math
import os
import random
import shutil
import tempfile
from datetime import date, datetime, timedelta
from decimal import Decimal

import pyarrow.parquet as pq

from recoup.config import WinbackConfig
from recoup.operators import returns, sales
from recoup.plans import queries
from recoup.sources.tables import Sources
from recoup.streaming import jobs as streams
from tests.frames import sources
from tests.sql_check import spark_rows

D = date(2025, 9, 30)
LEADS = "location_id string, pack_id int, product_line_code string, opportunity decimal(23,2)"


def check_balance(rows, sells):
    """``sells``: product line -> reps. Every lead pair has a rep who can sell it, and no rep is far above another."""
    load = {rep: Decimal(0) for reps in sells.values() for rep in reps}
    for r in rows:
        able = sells.get(r["product_line_code"])
        assert (r["rep_code"] in able) if able else r["rep_code"] is None
        if able:
            load[r["rep_code"]] += r["opportunity"]
    for r in rows:
        if r["rep_code"]:
            least = min(load[rep] for rep in sells[r["product_line_code"]])
            assert load[r["rep_code"]] <= r["opportunity"] + Decimal("1.01") * least


def test_return_chances_beat_the_flat_share_and_ignore_later_lines(spark, data_root):
    s = Sources(spark, f"{data_root}/sf0.01")
    cfg = WinbackConfig(as_of=D)
    rows = queries.lead_return_chances(spark, f"{data_root}/sf0.01", D).collect()
    lost = queries.detect_losses(spark, f"{data_root}/sf0.01", D).select("location_id", "pack_id", "opportunity")
    assert spark_rows(lost) == spark_rows(spark.createDataFrame([tuple(r)[:3] for r in rows], lost.schema))
    lines = sales.lookback_sales_lines(s.transaction_lines, s.deliveries, s.sku_packs, cfg)
    bought = lines.where("net_sales > 0 and ship_date > date'2025-09-30' and ship_date <= date'2025-12-30'")
    back = {tuple(r) for r in bought.select("location_id", "pack_id").distinct().collect()}
    hit = [(r["location_id"], r["pack_id"]) in back for r in rows]
    loss = lambda chances: -sum(math.log(p if y else 1 - p) for p, y in zip(chances, hit)) / len(hit)
    assert 20 <= sum(hit) <= len(hit) - 20 and loss([r["return_chance"] for r in rows]) < 0.8 * loss([sum(hit) / len(hit)] * len(hit))
    early = s.transaction_lines.where("ship_date <= date'2025-09-30'")
    again = {tuple(r)[:2]: r["return_chance"] for r in returns.lead_return_chances(early, s.deliveries, s.sku_packs, cfg).collect()}
    assert len(again) == len(rows) and all(math.isclose(r["return_chance"], again[tuple(r)[:2]], rel_tol=1e-6) for r in rows)


def test_return_chances_without_history_and_of_returned_goods(spark):
    """One loss from a cancelled order alone, one from a single purchase, no earlier losses to learn from."""
    s = sources(spark, [(1, 1, "S", 1, "2025-09-01", -3000, -3), (2, 1, "S", 2, "2025-06-01", 9000, 3)], deliveries=[(1, "L1"), (2, None)], sku_packs=[("S", 1)])
    rows = returns.lead_return_chances(s.transaction_lines, s.deliveries, s.sku_packs, WinbackConfig(as_of=D)).collect()
    assert {tuple(r)[:3] for r in rows} == {("L1", 1, Decimal(2400)), (None, 1, Decimal(1800))} and all(0 < r["return_chance"] < 1 for r in rows)


def recovered(spark, data):
    """The same result from plain Python over all lines."""
    s = Sources(spark, data)
    latest, known = {}, datetime.combine(D + timedelta(days=2), datetime.min.time())
    for r in s.transaction_lines.collect():
        if r["line_id"] not in latest or latest[r["line_id"]]["loaded_at"] < r["loaded_at"]:
            latest[r["line_id"]] = r
    places, packs = s.deliveries.collect(), s.sku_packs.collect()
    called = {tuple(r)[:2]: r["opportunity_then"] for r in queries.loss_restatement(spark, data, D, known).where("opportunity_then is not null").collect()}
    found = {}
    for r in latest.values():
        if r["ship_date"] and r["ship_date"] > D:
            for place in (p["location_id"] for p in places if p["delivery_id"] == r["delivery_id"]):
                for pack in (p["pack_id"] for p in packs if p["sku"] == r["sku"]):
                    if (place, pack) in called:
                        found.setdefault((place, pack), []).append((r["ship_date"], r["net_sales"]))
    bought = {pair: [d for d, n in rows if n and n > 0] for pair, rows in found.items()}
    return {(*pair, min(bought[pair]), sum(n for _, n in rows if n is not None), called[pair]) for pair, rows in found.items() if bought[pair]}


def test_recoveries_follow_corrections_and_restarts(spark, data_root, out_dir):
    """Files arrive newest first, and the last one, after a restart, cancels a reported purchase."""
    src, folder = f"{data_root}/sf0.001", tempfile.mkdtemp(prefix="recoup-stream-back-")
    for name in ("deliveries", "sku_packs"):
        shutil.copyfile(f"{src}/{name}.parquet", f"{folder}/{name}.parquet")
    table = pq.read_table(f"{src}/transaction_lines.parquet").sort_by([("loaded_at", "descending")])
    os.mkdir(f"{folder}/transaction_lines.parquet")
    for i in range(2):
        pq.write_table(table.slice(i * (table.num_rows // 2 + 1), table.num_rows // 2 + 1), f"{folder}/transaction_lines.parquet/{i}.parquet")
    run = lambda: {tuple(r) for r in streams.stream_lead_recoveries(spark, folder, D, output_dir=out_dir, files_per_batch=1, lines_per_part=2000).collect()}
    first = run()
    assert first == recovered(spark, folder) and first

    gone = min(first, key=str)[:2]
    s = Sources(spark, folder)
    lines = sales.lookback_sales_lines(s.transaction_lines, s.deliveries, s.sku_packs, WinbackConfig(as_of=D)).where("ship_date > date'2025-09-30'")
    ids = {r["line_id"] for r in lines.collect() if (r["location_id"], r["pack_id"]) == gone}
    rows = [r | {"net_sales": Decimal("0.00"), "loaded_at": datetime(2026, 6, 1)} for r in table.to_pylist() if r["line_id"] in ids]
    pq.write_table(type(table).from_pylist(rows, schema=table.schema), f"{folder}/transaction_lines.parquet/2.parquet")
    second = run()
    assert second == recovered(spark, folder) and gone not in {r[:2] for r in second}
    assert run() == second
