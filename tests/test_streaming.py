"""Streaming jobs reach the batch answer, whatever the batching, and survive a restart."""

import os
import shutil
import tempfile
from datetime import date

import pyarrow.parquet as pq

from recoup.plans import queries
from recoup.sources.tables import Sources
from recoup.streaming import jobs as streams
from tests.sql_check import spark_rows


def _split_input(data_root, parts=3):
    """A folder holding the small tables, with transaction_lines split into several load files."""
    src = f"{data_root}/sf0.001"
    folder = tempfile.mkdtemp(prefix="recoup-stream-in-")
    for name in ("deliveries", "sku_packs"):
        shutil.copy(f"{src}/{name}.parquet", f"{folder}/{name}.parquet")
    table = pq.read_table(f"{src}/transaction_lines.parquet").sort_by("loaded_at")
    size = -(-table.num_rows // parts)
    os.mkdir(f"{folder}/transaction_lines.parquet")
    for i in range(parts):
        pq.write_table(table.slice(i * size, size), f"{folder}/transaction_lines.parquet/{i}.parquet")
    pq.write_table(table.slice(0, 5), f"{folder}/transaction_lines_old.parquet")  # a neighbour that is no part of the table
    return folder


def test_streams_equal_batch_results_across_restarts(spark, data_root, out_dir):
    folder = _split_input(data_root)
    batch_lines = Sources(spark, f"{data_root}/sf0.001").transaction_lines
    want_ingest = spark_rows(batch_lines.where("delivery_id IS NOT NULL AND sku IS NOT NULL AND ship_date IS NOT NULL").distinct())
    got = streams.stream_transaction_ingest(spark, folder, output_dir=out_dir, files_per_batch=1)
    assert spark_rows(got) == want_ingest
    again = streams.stream_transaction_ingest(spark, folder, output_dir=out_dir, files_per_batch=1)
    assert spark_rows(again) == want_ingest

    want_loc = spark_rows(queries.location_sales(spark, f"{data_root}/sf0.001"))
    assert spark_rows(streams.stream_location_sales(spark, folder, output_dir=out_dir, files_per_batch=1)) == want_loc
    want_pair = spark_rows(queries.trailing_metrics(spark, f"{data_root}/sf0.001"))
    assert spark_rows(streams.stream_pair_trailing_metrics(spark, folder, output_dir=out_dir, files_per_batch=1)) == want_pair


def test_pair_metrics_combine_orders_split_across_files(spark, data_root, out_dir):
    """Lines of one order land in different load files, and a file arrives between two runs."""
    src = f"{data_root}/sf0.001"
    folder = tempfile.mkdtemp(prefix="recoup-stream-split-")
    for name in ("deliveries", "sku_packs"):
        shutil.copy(f"{src}/{name}.parquet", f"{folder}/{name}.parquet")
    table = pq.read_table(f"{src}/transaction_lines.parquet")
    # Round-robin by row position, so most multi-line orders are spread over all files.
    files = [table.take(list(range(i, table.num_rows, 3))) for i in range(3)]
    os.mkdir(f"{folder}/transaction_lines.parquet")
    for i in range(2):
        pq.write_table(files[i], f"{folder}/transaction_lines.parquet/{i}.parquet")
    streams.stream_pair_trailing_metrics(spark, folder, output_dir=out_dir, files_per_batch=1)
    pq.write_table(files[2], f"{folder}/transaction_lines.parquet/2.parquet")
    got = streams.stream_pair_trailing_metrics(spark, folder, output_dir=out_dir, files_per_batch=1)
    want = spark_rows(queries.trailing_metrics(spark, src))
    assert spark_rows(got) == want


def test_folder_table_with_newest_lines_first(spark, data_root, out_dir):
    """The table is a folder, as Spark writes it, and its load files arrive newest first."""
    src = f"{data_root}/sf0.001"
    folder = tempfile.mkdtemp(prefix="recoup-stream-folder-")
    for name in ("deliveries", "sku_packs"):
        shutil.copy(f"{src}/{name}.parquet", f"{folder}/{name}.parquet")
    table = pq.read_table(f"{src}/transaction_lines.parquet").sort_by([("loaded_at", "descending")])
    os.mkdir(f"{folder}/transaction_lines.parquet")
    for i in range(3):
        pq.write_table(table.slice(i * (table.num_rows // 3 + 1), table.num_rows // 3 + 1), f"{folder}/transaction_lines.parquet/part-{i}.parquet")
    lines = Sources(spark, src).transaction_lines
    want = spark_rows(lines.where("delivery_id IS NOT NULL AND sku IS NOT NULL AND ship_date IS NOT NULL").distinct())
    assert spark_rows(streams.stream_transaction_ingest(spark, folder, output_dir=out_dir, files_per_batch=1)) == want


def test_streams_without_lookback_lines_are_empty(spark, data_root, out_dir):
    src = f"{data_root}/sf0.001"
    late = date(2040, 1, 1)
    assert streams.stream_location_sales(spark, src, late, output_dir=out_dir).count() == 0
    assert streams.stream_pair_trailing_metrics(spark, src, late, output_dir=out_dir).count() == 0
