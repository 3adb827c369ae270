"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recoup.session import ensure_checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``root``, the smallest id it is linked with, for links ``a``, ``b``; roots are left out.

    Every round links the larger neighbours of a node to its smallest neighbour, and then
    the smaller ones (Kiveris et al., 2014), until only stars are left. Neighbours are
    never gathered: a node with very many only meets its minimum in a join.
    """
    ensure_checkpoint_dir(links.sparkSession)
    larger, smaller = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    links = links.where("a != b").select(larger, smaller).distinct().checkpoint()
    state = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("hub"), F.least("a", "m").alias("m"))
        far = both.join(least, both["a"] == least["hub"]).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        far = far.where("a != b").distinct()
        least = far.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("hub"), "m")
        near = far.join(least, far["a"] == least["hub"])
        near = near.select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("x"))
        links = near.select("x.*").where("a != b").distinct().checkpoint()
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state:
            return links.select(F.col("a").alias("id"), F.col("b").alias("root"))
        state = now
