"""Output tables: ordinary partitioned Parquet tables that any Spark reader can use.

A table is a folder ``<root>/<table>/<column>=<value>/...``. Writes replace whole partitions
with Spark's dynamic partition overwrite: new files are written beside the table and take
the old ones' place once all are complete. What no run has touched stays as it is.

Next to the tables, ``_runs`` holds one small mark for each finished result, so that a job
started again resumes after the last one.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def run_id(*parts) -> str:
    """A stable id from the job's parameters and inputs; equal arguments give equal ids."""
    text = json.dumps([str(p) for p in parts], sort_keys=True)
    return hashlib.sha256(text.encode()).hexdigest()[:20]


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, table: str, **part: str) -> str:
        return "/".join([self.root, table, *[f"{k}={v}" for k, v in part.items()]])

    def read(self, table: str, **part: str) -> DataFrame | None:
        """A table, or one partition of it without the partition's columns; None if never written."""
        return self._found(lambda: self.spark.read.parquet(self.path(table, **part)))

    def _found(self, read: Callable[[], DataFrame]) -> DataFrame | None:
        try:
            return read()
        except AnalysisException as e:
            # A folder without a data file is what Spark leaves of a table without rows.
            if e.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                return None
            raise

    def finished(self, table: str, **part: str) -> str | None:
        """The run whose result a partition holds; None if it is being replaced or was never written."""
        mark = f"{self.root}/_runs/{table}/{'/'.join(part.values()) or 'all'}"
        found = self._found(lambda: self.spark.read.schema("run string, params string").json(mark))
        rows = found.collect() if found is not None else []
        return rows[0]["run"] if rows else None

    def _mark(self, table: str, part: dict[str, str], run: str | None, params: dict | None = None) -> None:
        row = {"run": F.lit(run).cast("string"), "params": F.lit(json.dumps(params or {}, sort_keys=True, default=str))}
        mark = f"{self.root}/_runs/{table}/{'/'.join(part.values()) or 'all'}"
        self.spark.range(0, 1, 1, 1).select(*[v.alias(k) for k, v in row.items()]).write.mode("overwrite").json(mark)

    def _overwrite(self, rows: DataFrame, table: str, by: Sequence[str]) -> None:
        writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(*by).parquet(self.path(table))

    def write_once(
        self, build: Callable[[], DataFrame], table: str, run: str, by: Sequence[str] = (), params: dict | None = None, **part: str
    ) -> DataFrame:
        """The partition ``part`` as ``run`` computes it, and built only if it isn't there yet.

        ``by`` partitions it further. Values of ``part`` are plain words or dates.
        """
        self.fill_once(build, table, run, by, params, **part)
        return self.read(table, **part)

    def fill_once(
        self, build: Callable[[], DataFrame], table: str, run: str, by: Sequence[str] = (), params: dict | None = None, **part: str
    ) -> None:
        """``write_once`` without reading the result back, which lists every folder of it."""
        if self.finished(table, **part) != run:
            self._mark(table, part, None)
            seen = Observation()
            rows = build().observe(seen, F.count(F.lit(1)).alias("n"))
            if by:
                # Inner partitions of the earlier result may have no successor, so all go at once.
                rows.write.mode("overwrite").partitionBy(*by).parquet(self.path(table, **part))
            else:
                self._overwrite(rows.withColumns({k: F.lit(v) for k, v in part.items()}), table, list(part))
            if not seen.get["n"]:  # an overwrite without rows replaces nothing
                rows.limit(0).write.mode("overwrite").parquet(self.path(table, **part))
            self._mark(table, part, run, params)

    def merge(self, rows: DataFrame, table: str, combine: Callable[[DataFrame], DataFrame], by: str, value: Column) -> None:
        """Combine ``rows`` with the stored ones of the partitions that they fall in, and replace only those.

        ``value`` computes the partition column ``by``. Merging the same rows again must change
        nothing. The combined rows are staged first: if the run stops while partitions are
        being replaced, the next merge of the table puts the staged ones in place before its own.
        """
        staged = f"{self.root}/_staged/{table}"
        if self.finished(table) == "staged":
            self._put(table, staged, by)
        new = rows.withColumn(by, value)
        touched = [r[0] for r in new.select(by).distinct().collect()]  # one row for each partition
        if not touched:
            return
        stored = self.read(table)
        if stored is not None:
            new = new.unionByName(stored.where(F.col(by).isin(touched)).select(*new.columns))
        combine(new.drop(by)).withColumn(by, value).write.mode("overwrite").parquet(staged)
        self._mark(table, {}, "staged")
        self._put(table, staged, by)

    def _put(self, table: str, staged: str, by: str) -> None:
        # Rows of a partition meet first, so that it gets few files; a large one is still written by many tasks.
        self._overwrite(self.spark.read.parquet(staged).hint("rebalance", by), table, [by])
        self._mark(table, {}, "done")

    def publish(self, name: str, table: str, **part: str) -> None:
        """Let the catalog name ``name`` stand for a partition; what it stood for stays on disk."""
        path = self.path(table, **part)
        if self.spark.catalog.tableExists(name):
            self.spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
            self.spark.catalog.refreshTable(name)
        else:
            self.spark.catalog.createTable(name, path=path, source="parquet")


def stamp_params(**params) -> dict:
    return {k: (v.isoformat() if hasattr(v, "isoformat") else v) for k, v in params.items()}
