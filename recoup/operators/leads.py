"""Brand lead lists: candidates, sextile grades, projection and order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recoup.config import GRADES
from recoup.functions.ntile import ntile

LEAD_COLUMNS = [
    "parent_id", "parent_name", "account_id", "account_name", "location_id", "pack_id",
    "sku", "sku_name", "sku_size", "product_line_code", "product_line_name", "portfolio",
    "keycodes", "workflow_family", "keycode_names", "last_revenue", "last_quantity",
    "last_order", "recurrence", "rev_15m", "rev_3m", "rev_1m", "opportunity", "rank",
    "grade", "price_realization", "created_at",
]
_FIRST_TIES = ["location_id", "pack_id", "account_id", "price_realization"]
GRADE_TIES = _FIRST_TIES + [c for c in LEAD_COLUMNS if c not in _FIRST_TIES + ["rank", "grade"]]


def grade_of(rank: Column) -> Column:
    """Letter of a sextile: 1 is A, 2 is B, 3 is C, 4 to 6 are D."""
    expr = F.when(rank == 1, F.lit(GRADES[0]))
    for i, g in enumerate(GRADES[1:], start=2):
        expr = expr.when(rank == i, F.lit(g))
    return expr


def lead_candidates(stage: DataFrame, locations: DataFrame, brand_rows: DataFrame) -> DataFrame:
    """Every stage row with each matching locations row and brand (sku, product_name) row."""
    owners = locations.select("location_id", "parent_id", "parent_name", "account_id", "account_name")
    return stage.join(owners, "location_id").join(brand_rows, "sku")


def grade(
    candidates: DataFrame,
    partition_by: tuple[str, ...] = (),
) -> DataFrame:
    """Sextile of score descending (ties by the lead columns), and its letter grade."""
    order = [F.col("score").desc_nulls_first()] + [F.col(c).asc_nulls_last() for c in GRADE_TIES]
    ranked = ntile(candidates, len(GRADES), order, "rank", partition_by=list(partition_by))
    return ranked.withColumn("grade", grade_of(F.col("rank")))


def leads_from_candidates(
    candidates: DataFrame,
    dedupe_first: bool = False,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Grade candidates, project the lead columns and drop exact duplicate rows.

    By default candidates are graded before duplicates are removed, so copies use
    up bucket places and two copies graded differently both remain. With
    ``dedupe_first`` the distinct rows are graded instead.
    """
    columns = list(keep) + LEAD_COLUMNS
    if dedupe_first:
        plain = [c for c in columns if c not in ("rank", "grade")]
        distinct = candidates.select(*plain, "score").distinct()
        graded = grade(distinct, partition_by=keep)
    else:
        graded = grade(candidates, partition_by=keep)
    return graded.select(*columns).distinct()


def lead_order(prefix: tuple[str, ...] = ()) -> list[Column]:
    """Storage order of a lead list: grade, then price realization descending, NULLs first."""
    rest = [F.col(c).asc_nulls_last() for c in GRADE_TIES if c != "price_realization"]
    return (
        [F.col(c).asc_nulls_last() for c in prefix]
        + [F.col("grade").asc_nulls_last(), F.col("price_realization").desc_nulls_first()]
        + [F.col("rank").asc_nulls_last()]
        + rest
    )
