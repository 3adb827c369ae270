"""Declared schemas of the ten inputs (plus the two territory tables) and checked reads.

Each table lives at ``<folder>/<name>.parquet``. ``read_checked`` compares the file's
own schema with the declared one before any job runs: a missing column, or a type
that cannot be widened to the declared one without loss, fails the read.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.fs
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import from_arrow_schema


_TYPES = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "string": T.StringType(),
    "date": T.DateType(),
    "decimal(23,2)": T.DecimalType(23, 2),
    "timestamp_ntz": T.TimestampNTZType(),
}


def _schema(spec: str) -> T.StructType:
    """A schema from "name type, ..." with the few types the inputs use."""
    fields = []
    for item in spec.split(", "):
        name, kind = item.split(" ")
        fields.append(T.StructField(name, _TYPES[kind], True))
    return T.StructType(fields)


SCHEMAS: dict[str, T.StructType] = {
    "transaction_lines": _schema(
        "line_id bigint, delivery_id bigint, account_id bigint, sku string, order_id bigint, "
        "ship_date date, net_sales decimal(23,2), quantity int, loaded_at timestamp_ntz"
    ),
    "deliveries": _schema("delivery_id bigint, location_id string"),
    "locations": _schema(
        "location_id string, account_id bigint, account_name string, parent_id bigint, parent_name string"
    ),
    "addresses": _schema("account_id bigint, country string"),
    "products": _schema("sku string, sku_name string, sku_size string, product_line_code string"),
    "sku_packs": _schema("sku string, pack_id int"),
    "product_lines": _schema("product_line_code string, product_line_name string, portfolio string"),
    "brand_catalog": _schema("sku string, product_name string, brand string"),
    "workflows": _schema(
        "keycode string, workflow_family string, level02_name string, level03_name string, "
        "level04_name string, level05_name string, level06_name string"
    ),
    "workflow_skus": _schema("keycode string, sku string"),
    "territories": _schema(
        "position_type string, territory_code string, flex_code string, manager_code string, rep_code string"
    ),
    "product_bags": _schema("position_type string, product_line_code string"),
}

# Widenings that read every stored value exactly as the declared type.
_WIDENS = {
    ("int", "bigint"),
    ("smallint", "int"),
    ("smallint", "bigint"),
    ("tinyint", "int"),
    ("tinyint", "bigint"),
    ("date", "date"),
}


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or holds a type that cannot be read as declared."""


def check_schema(name: str, actual: T.StructType, declared: T.StructType) -> None:
    found = {f.name: f.dataType for f in actual.fields}
    problems = []
    for f in declared.fields:
        if f.name not in found:
            problems.append(f"missing column {f.name}")
            continue
        have, want = found[f.name].simpleString(), f.dataType.simpleString()
        if have != want and (have, want) not in _WIDENS:
            problems.append(f"{f.name} is {have}, declared {want}")
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


def read_checked(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one table, checked against its declared schema, with declared types."""
    declared = SCHEMAS[name]
    raw = spark.read.parquet(path)
    check_schema(name, raw.schema, declared)
    return raw.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in declared.fields])


def check_files(spark: SparkSession, paths: dict[str, str]) -> None:
    """Check the schema of every single file of some tables, where Spark looks at one file of each only.

    Tasks read the files' footers with pyarrow, which must be able to open the storage;
    one row for each distinct schema comes back.
    """

    def footers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for uri in batch.column(1).to_pylist():
                uri = re.sub("^file:/+", "file:///", re.sub("^s3[an]:", "s3:", uri))
                system, place = pa.fs.FileSystem.from_uri(uri)
                with system.open_input_file(unquote(place)) as file:
                    schema = pq.read_metadata(file).schema.to_arrow_schema()
                found.append(from_arrow_schema(schema, prefer_timestamp_ntz=True).json())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.string())], ["name", "path", "found"])

    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    listed = [files.load(path).select(F.lit(name).alias("name"), "path") for name, path in paths.items()]
    schemas = reduce(DataFrame.unionByName, listed).mapInArrow(footers, "name string, path string, found string")
    for row in schemas.groupBy("name", "found").agg(F.min("path").alias("path")).collect():
        check_schema(f"{row['name']} ({row['path']})", T.StructType.fromJson(json.loads(row["found"])), SCHEMAS[row["name"]])


@dataclass
class Sources:
    """The analysis inputs, read lazily from one folder or given as DataFrames."""

    spark: SparkSession
    folder: str | None = None
    frames: dict[str, DataFrame] = field(default_factory=dict)

    def __post_init__(self) -> None:
        #: Tables that were given as DataFrames rather than read from the folder.
        self.given = set(self.frames)

    @classmethod
    def from_frames(cls, spark: SparkSession, **frames: DataFrame) -> "Sources":
        return cls(spark=spark, frames=dict(frames))

    @classmethod
    def from_catalog(cls, spark: SparkSession, names: dict[str, str]) -> "Sources":
        """Inputs by catalog name, checked against the declared schemas; files changed since are seen."""
        frames = {}
        for name, stored in names.items():
            spark.catalog.refreshTable(stored)
            check_schema(name, spark.table(stored).schema, SCHEMAS[name])
            frames[name] = spark.table(stored).select([F.col(f.name).cast(f.dataType) for f in SCHEMAS[name]])
        return cls.from_frames(spark, **frames)

    def path(self, name: str) -> str:
        if self.folder is None:
            raise KeyError(f"no table {name!r} given and no folder to read it from")
        return f"{self.folder.rstrip('/')}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        if name not in self.frames:
            self.frames[name] = read_checked(self.spark, self.path(name), name)
        return self.frames[name]

    def check_all(self, names=None) -> None:
        """Read every table's schema so a bad input fails before anything is written."""
        for name in names or [n for n in SCHEMAS if n not in ("territories", "product_bags")]:
            self.table(name)

    def replace(self, **frames: DataFrame) -> "Sources":
        merged = dict(self.frames)
        merged.update(frames)
        return Sources(spark=self.spark, folder=self.folder, frames=merged)

    transaction_lines = property(lambda self: self.table("transaction_lines"))
    deliveries = property(lambda self: self.table("deliveries"))
    locations = property(lambda self: self.table("locations"))
    addresses = property(lambda self: self.table("addresses"))
    products = property(lambda self: self.table("products"))
    sku_packs = property(lambda self: self.table("sku_packs"))
    product_lines = property(lambda self: self.table("product_lines"))
    brand_catalog = property(lambda self: self.table("brand_catalog"))
    workflows = property(lambda self: self.table("workflows"))
    workflow_skus = property(lambda self: self.table("workflow_skus"))
    territories = property(lambda self: self.table("territories"))
    product_bags = property(lambda self: self.table("product_bags"))
