"""Streaming jobs over ``transaction_lines`` arriving as files.

Sources read the table folder as a file stream with the declared schema, so
each new load file becomes input of a micro-batch. Every job keeps a checkpoint
under its output folder and runs with ``availableNow`` by default: it processes
what has arrived and stops; started again it continues where it stopped.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, datetime, timedelta
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from recoup.config import DEFAULT_AS_OF, WinbackConfig
from recoup.operators import quality, sales
from recoup.plans.analysis import Analysis
from recoup.plans.store import TableStore, run_id
from recoup.session import output_root
from recoup.sources.tables import SCHEMAS, Sources

PAIR = ["location_id", "pack_id"]


def _folder(spark: SparkSession, output_dir: str | None, job: str, data_dir: str) -> str:
    root = (output_dir or output_root(spark)).rstrip("/")
    return f"{root}/streams/{job}-{run_id(job, data_dir)}"


def line_stream(spark: SparkSession, data_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """``transaction_lines`` of a folder, one file or a folder of load files, as an unbounded stream."""
    reader = spark.readStream.schema(SCHEMAS["transaction_lines"])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A pattern, as a stream reads no single file by its plain name; it matches nothing else.
    return reader.parquet(f"{data_dir.rstrip('/')}/transaction_lines.parque[t]")


def _into(store: TableStore, table: str, combine: Callable[[DataFrame], DataFrame], by: str, value) -> Callable[[DataFrame, int], None]:
    """A sink that merges each micro-batch into a stored table; one that comes again changes nothing."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.withColumn("batch", F.lit(batch_id).cast("bigint")).persist()
        store.merge(batch, table, combine, by, value)
        batch.unpersist()

    return write


def _latest(keys: list[str]) -> Callable[[DataFrame], DataFrame]:
    """Of each key (nulls equal) the row of its latest micro-batch."""

    def combine(rows: DataFrame) -> DataFrame:
        rest = [c for c in rows.columns if c not in keys]
        return rows.groupBy(*keys).agg(F.max_by(F.struct(*rest), "batch").alias("row")).select(*keys, "row.*")

    return combine


def _spread(keys: list[str], parts: int = 32):
    """Partition of a row by its key."""
    return F.pmod(F.xxhash64(*keys), F.lit(parts)).cast("int")


def _run(writer, once: bool):
    writer = writer.trigger(availableNow=True) if once else writer
    query = writer.start()
    if once:
        query.awaitTermination()
    return query


def stream_transaction_ingest(
    spark, data_dir, output_dir: str | None = None, once: bool = True,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Accept lines with delivery point, SKU and ship date; drop exact resends; quarantine the rest.

    Copies of a row share (line_id, loaded_at). Accepted lines are stored by load day, and
    a micro-batch is compared with the stored lines of the days it touches, so files may
    arrive in any order and no state grows with the history. The quarantine is a file
    sink. Both commit each micro-batch exactly once.
    """
    folder = _folder(spark, output_dir, "ingest", data_dir)
    lines = line_stream(spark, data_dir, files_per_batch)
    valid = F.col("delivery_id").isNotNull() & F.col("sku").isNotNull() & F.col("ship_date").isNotNull()
    store = TableStore(spark, folder)
    load_day = F.datediff("loaded_at", F.lit("1970-01-01").cast("date"))
    once_each = lambda rows: rows.dropDuplicates(["line_id", "loaded_at"])
    rejected = lines.where(~valid).withColumn(
        "reason",
        F.concat_ws(",",
                    F.when(F.col("delivery_id").isNull(), F.lit("null_delivery_id")),
                    F.when(F.col("sku").isNull(), F.lit("null_sku")),
                    F.when(F.col("ship_date").isNull(), F.lit("null_ship_date"))),
    )
    _run(rejected.writeStream.format("parquet").option("checkpointLocation", f"{folder}/_checkpoint_quarantine")
         .option("path", f"{folder}/quarantine"), once)
    _run(lines.where(valid).writeStream.option("checkpointLocation", f"{folder}/_checkpoint_accepted")
         .foreachBatch(_into(store, "accepted", once_each, "load_day", load_day)), once)
    return _stored(store, "accepted", SCHEMAS["transaction_lines"])


def _stored(store: TableStore, table: str, schema: StructType) -> DataFrame:
    """The sink's table, empty if no micro-batch has written a row."""
    found = store.read(table)
    return store.spark.createDataFrame([], schema) if found is None else found.select(*schema.names)


def stream_location_sales(
    spark, data_dir, as_of: date = DEFAULT_AS_OF, output_dir: str | None = None, once: bool = True,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Running lookback revenue and 60-day periods per location, upserted per micro-batch."""
    cfg = WinbackConfig(as_of=as_of)
    folder = _folder(spark, output_dir, f"location_sales-{as_of}", data_dir)
    store = TableStore(spark, folder)
    deliveries = Sources(spark, data_dir).deliveries.select("delivery_id", "location_id")
    lines = sales.lookback_filter(line_stream(spark, data_dir, files_per_batch), cfg).join(deliveries, "delivery_id")
    prior = F.col("ship_date").between(F.lit(cfg.prior_start), F.lit(cfg.current_start))
    current = F.col("ship_date").between(F.lit(cfg.current_start), F.lit(cfg.as_of))
    zero = F.lit(0).cast("decimal(23,2)")
    agg = lines.groupBy("location_id").agg(
        F.sum("net_sales").cast("decimal(23,2)").alias("rev"),
        F.sum(F.when(prior, F.col("net_sales")).otherwise(zero)).cast("decimal(23,2)").alias("prior_rev"),
        F.sum(F.when(current, F.col("net_sales")).otherwise(zero)).cast("decimal(23,2)").alias("current_rev"),
    ).withColumn("growth", (F.col("current_rev") - F.col("prior_rev")).cast("decimal(23,2)"))
    _run(
        agg.writeStream.outputMode("update")
        .option("checkpointLocation", f"{folder}/_checkpoint")
        .foreachBatch(_into(store, "location_sales", _latest(["location_id"]), "part", _spread(["location_id"]))),
        once,
    )
    return _stored(store, "location_sales", agg.schema)


def stream_pair_trailing_metrics(
    spark, data_dir, as_of: date = DEFAULT_AS_OF, output_dir: str | None = None, once: bool = True,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Running trailing metrics per pair, kept as state of two streams.

    One keeps each pair's sums and dates. The other remembers which orders were seen in
    which window and counts each once, however its lines are spread over files. Spark's
    state store holds both and saves only what a micro-batch changes; the stored tables have a
    row for each pair, not for each order.
    """
    cfg = WinbackConfig(as_of=as_of)
    folder = _folder(spark, output_dir, f"pair_metrics-{as_of}", data_dir)
    store = TableStore(spark, folder)
    s = Sources(spark, data_dir)
    lines = lambda: sales.lookback_sales_lines(line_stream(spark, data_dir, files_per_batch), s.deliveries, s.sku_packs, cfg)
    starts = {"15m": cfg.lookback_start, "3m": cfg.recent_start, "1m": cfg.short_start}
    inside = {w: F.col("ship_date").between(F.lit(start), F.lit(cfg.as_of)) for w, start in starts.items()}
    zero_money, zero_qty = F.lit(0).cast("decimal(23,2)"), F.lit(0).cast("bigint")
    money = {f"rev_{w}": F.sum(F.when(c, F.col("net_sales")).otherwise(zero_money)).cast("decimal(23,2)") for w, c in inside.items()}
    units = {f"qty_{w}": F.sum(F.when(c, F.col("quantity").cast("bigint")).otherwise(zero_qty)) for w, c in inside.items()}
    sums = lines().groupBy(*PAIR).agg(
        F.min("ship_date").alias("first_sale"), F.max("ship_date").alias("last_sale"), *[v.alias(k) for k, v in (money | units).items()]
    )
    windows = F.explode(F.array_compact(F.array(*[F.when(c, F.lit(w)) for w, c in inside.items()])))
    orders = lines().where("order_id is not null").select(*PAIR, "order_id", windows.alias("window"))
    counts = orders.dropDuplicates().groupBy(*PAIR, "window").agg(F.count("*").alias("orders"))
    for name, found, keys in (("pair_sums", sums, PAIR), ("pair_orders", counts, [*PAIR, "window"])):
        sink = _into(store, name, _latest(keys), "part", _spread(PAIR))
        _run(found.writeStream.outputMode("update").option("checkpointLocation", f"{folder}/_checkpoint_{name}").foreachBatch(sink), once)

    found = _stored(store, "pair_sums", sums.schema)
    counted = _stored(store, "pair_orders", counts.schema).groupBy(*PAIR).agg(
        *[F.coalesce(F.max(F.when(F.col("window") == w, F.col("orders"))), F.lit(0)).alias(f"orders_{w}") for w in starts]
    )
    same = [found[k].eqNullSafe(counted[k]) for k in PAIR]
    whole = found.join(counted, same, "left").select(*[found[c] for c in found.columns], *[F.coalesce(f"orders_{w}", F.lit(0)).alias(f"orders_{w}") for w in starts])
    return whole.withColumn("span_days", F.datediff("last_sale", "first_sale")).select(*sales.TRAILING_COLUMNS)


def stream_lead_recoveries(
    spark, data_dir, as_of: date = date(2025, 9, 30), known_before: datetime | None = None, output_dir: str | None = None,
    once: bool = True, files_per_batch: int | None = None, lines_per_part: int = 10_000_000,
) -> DataFrame:
    """Lost pairs that have bought again since the as-of date, renewed with every micro-batch.

    The call list holds the losses as the lines loaded before ``known_before`` showed them, by default the
    start of the second day after the as-of date; these lines must have arrived when a run starts. The stream keeps
    the latest version of each line, by ranges of ids, so that a correction replaces what it
    corrects in any order of arrival. Of lines dated up to the as-of date it keeps id and load time only.
    The table ``recoveries`` in the output folder can be read while the stream runs.
    """
    cfg = WinbackConfig(as_of=as_of)
    known_before = known_before or datetime.combine(as_of + timedelta(days=2), datetime.min.time())
    folder = _folder(spark, output_dir, f"recoveries-{as_of}-{known_before:%Y%m%dT%H%M%S}", data_dir)
    store, s = TableStore(spark, folder), Sources(spark, data_dir)
    columns = ["delivery_id", "sku", "ship_date", "net_sales"]
    later = F.col("ship_date") > F.lit(as_of)
    lines = line_stream(spark, data_dir, files_per_batch).select("line_id", "loaded_at", *[F.when(later, F.col(c)).alias(c) for c in columns])

    def latest(rows: DataFrame) -> DataFrame:
        rest = [c for c in rows.columns if c != "line_id"]
        return rows.groupBy("line_id").agg(F.max_by(F.struct(*rest), "loaded_at").alias("row")).select("line_id", "row.*")

    @cache
    def call_list() -> DataFrame:
        known = s.transaction_lines.where(F.col("loaded_at") < F.lit(known_before).cast("timestamp_ntz"))
        found = Analysis(s.replace(transaction_lines=quality.current_lines(known)), cfg).losses
        return found.select(*[F.col(k).alias(f"_{k}") for k in PAIR], "opportunity").checkpoint()

    def recoveries() -> DataFrame:
        bought = store.read("lines").where("ship_date is not null").select(*columns)
        since = sales.lookback_sales_lines(bought, s.deliveries, s.sku_packs, cfg, columns).groupBy(*PAIR).agg(
            F.min(F.when(F.col("net_sales") > 0, F.col("ship_date"))).alias("first_return"),
            F.sum("net_sales").cast("decimal(23,2)").alias("revenue_since"),
        ).where("first_return is not null")
        called = call_list()
        return since.join(called, [since[k].eqNullSafe(called[f"_{k}"]) for k in PAIR]).select(*since.columns, "opportunity")

    keep = _into(store, "lines", latest, "line_range", F.floor(F.col("line_id") / lines_per_part))

    def write(batch: DataFrame, batch_id: int) -> None:
        keep(batch, batch_id)
        store.write_once(recoveries, "recoveries", str(batch_id))

    _run(lines.writeStream.option("checkpointLocation", f"{folder}/_checkpoint").foreachBatch(write), once)
    schema = StructType.fromDDL("location_id string, pack_id int, first_return date, revenue_since decimal(23,2), opportunity decimal(23,2)")
    return _stored(store, "recoveries", schema)
