"""Mixing sources to target weights along a curriculum that changes over time.

Each source gets a number of words to train on, its target, from its weight and the words
that it has. Its documents are laid end to end in a fixed random order, and the mix reads
that line, more than once if need be, until the target is met.

A source's share may rise or fall during training. Integrated over time, its schedule says
how many of its words are due by any moment; the inverse of that gives each document the
moment at which it is due. Sorting all documents by it yields the training order.

A large source is cut into cells by a hash of the document. Words are summed by cell first,
so no task ever holds a source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

CELLS = 4096
_ALL = (Window.unboundedPreceding, Window.unboundedFollowing)


def word_count(text: str = "text") -> Column:
    """Words between white space of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weight: Column, budget_percent: int, max_repeats: int) -> DataFrame:
    """Add ``target`` to rows of ``source`` and ``source_size``: the words to take of each source.

    ``weight`` may use ``place``, the source's place by name from 0, null last. The
    budget is shared by weight; no target exceeds ``max_repeats`` times the source's
    size, and what is over goes to the others by weight. There is one row a source.
    """
    named = sizes.withColumn("place", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
    named = named.withColumn("weight", weight.cast("double")).withColumn("cap", (F.col("source_size") * max_repeats).cast("double"))
    # Sources fill up in the order of cap by weight. The first that doesn't sets the level for the rest.
    order = Window.orderBy(F.col("cap") / F.col("weight"), "place")
    budget = F.sum("source_size").over(Window.orderBy(F.lit(0)).rowsBetween(*_ALL)) * budget_percent / 100
    full = F.coalesce(F.sum("cap").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    level = (budget - full) / rest
    leveled = named.withColumn("level", F.when(level * F.col("weight") < F.col("cap"), level))
    first = F.first("level", ignorenulls=True).over(order.rowsBetween(*_ALL))
    target = F.least("cap", F.coalesce(first * F.col("weight"), F.col("cap")))
    return leveled.withColumn("target", target).select("source", "source_size", "place", "weight", "target")


def due(share: Column, ramp: Column) -> Column:
    """The moment from 0 to 1 at which a part of a source's words is due.

    The source's share at moment t is ``1 + ramp * (2 t - 1)`` times its mean, with
    ``ramp`` from -1 (only early) to 1 (only late), so ``ramp t² + (1 - ramp) t`` of its
    words are due by then.
    """
    early = 1 - ramp
    root = F.sqrt(F.greatest(early * early + 4 * ramp * share, F.lit(0.0)))
    return F.when(F.abs(ramp) < 1e-9, share).otherwise((root - early) / (2 * ramp))


def mix_sources(
    docs: DataFrame,
    weight: Column,
    ramp: Column | None = None,
    budget_percent: int = 150,
    max_repeats: int = 2,
    key: str = "doc_id",
    source: str = "source",
    size: Column | None = None,
) -> DataFrame:
    """Add a struct ``mix`` to every document: what the mix takes of it, and when.

    ``mix`` has the document's ``size`` and its source's ``source_size`` and ``target`` in words;
    ``taken``, the words that the mix takes, repeats counted; and ``moments``, when each
    copy is due, from 0 to 1. The last copy of the document at the target's edge may
    count in part. ``weight`` and ``ramp`` may use ``source`` and ``place``, see
    ``source_targets`` and ``due``. Documents without words are taken 0 times. A null
    source is a source; rows that repeat a key count one by one.
    """
    names = {n: f"__mix_{n}" for n in ("key", "cell", "size", "order", "source")}
    size = word_count() if size is None else size
    group = F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit(""))
    rows = docs.withColumns({
        names["source"]: F.col(source).cast("string"), names["key"]: group, names["size"]: size, names["order"]: F.xxhash64(key),
    }).withColumn(names["cell"], F.pmod(names["order"], F.lit(CELLS)))
    cells = rows.groupBy(names["key"], names["cell"]).agg(F.sum(names["size"]).alias("words"), F.first(names["source"]).alias("source"))
    sizes = cells.groupBy(names["key"]).agg(F.sum("words").alias("source_size"), F.first("source").alias("source"))
    targets = source_targets(sizes.drop(names["key"]), weight, budget_percent, max_repeats)
    targets = targets.withColumn("ramp", (F.lit(0.0) if ramp is None else ramp).cast("double"))
    targets = targets.withColumn(names["key"], F.coalesce(F.concat(F.lit("="), "source"), F.lit("")))
    before = Window.partitionBy(names["key"]).orderBy(names["cell"]).rowsBetween(Window.unboundedPreceding, -1)
    cells = cells.withColumn("before", F.coalesce(F.sum("words").over(before), F.lit(0))).drop("source", "words")
    plan = cells.join(targets.drop("source", "place", "weight"), names["key"])
    plan = plan.select(names["key"], names["cell"], F.struct("before", "source_size", "target", "ramp").alias("__mix_plan"))

    own = Window.partitionBy(names["key"], names["cell"]).orderBy(names["order"], key, names["size"])
    line = F.sum(names["size"]).over(own.rowsBetween(Window.unboundedPreceding, 0)) - F.col(names["size"])
    placed = rows.withColumn("__mix_line", line).join(plan, [names["key"], names["cell"]])

    n, total, target = F.col(names["size"]), F.col("__mix_plan.source_size"), F.col("__mix_plan.target")
    at = F.col("__mix_plan.before") + F.col("__mix_line")
    whole = F.when(total > 0, F.floor(target / total)).otherwise(0).cast("bigint")
    part = F.greatest(F.lit(0), F.least(n, F.round(target - whole * total).cast("bigint") - at))
    copies = F.when(n > 0, whole + F.when(part > 0, 1).otherwise(0)).otherwise(0).cast("int")
    moment = lambda k: due(F.least((at + n / 2 + k * total) / target, F.lit(1.0)), F.col("__mix_plan.ramp"))
    moments = F.when(copies > 0, F.transform(F.sequence(F.lit(0), copies - 1), moment)).otherwise(F.array().cast("array<double>"))
    mix = F.struct(
        n.alias("size"), total.alias("source_size"), target.alias("target"), (whole * n + part).alias("taken"), moments.alias("moments")
    )
    return placed.select(*[F.col(f"`{c}`") for c in docs.columns if c != "mix"], mix.alias("mix"))


def training_order(mixed: DataFrame) -> DataFrame:
    """A row for each copy that the mix takes, sorted by the moment at which it is due."""
    copies = mixed.withColumn("__moment", F.explode("mix.moments")).drop("mix")
    return copies.orderBy("__moment").drop("__moment")
