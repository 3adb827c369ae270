"""Product-side lookups: workflow labels and lists, product details, brands, territories."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def hierarchy_label(workflows: DataFrame, rule: str = "source") -> DataFrame:
    """Label of each keycode.

    ``rule="source"``: level 6 if present; otherwise NULL when any of levels 3 to 5
    is present; otherwise level 2. Paths that stop at level 3, 4 or 5 therefore get
    no label, which is what the analysis being reproduced does.
    ``rule="deepest"``: the deepest present level name.
    """
    return workflows.select("keycode", label_column(rule).alias("label"))


def label_column(rule: str = "source") -> Column:
    l2, l3, l4, l5, l6 = (F.col(f"level0{i}_name") for i in range(2, 7))
    if rule == "deepest":
        return F.coalesce(l6, l5, l4, l3, l2)
    if rule != "source":
        raise ValueError(f"unknown label rule {rule!r}")
    return (
        F.when(l6.isNotNull(), l6)
        .when(l5.isNotNull() | l4.isNotNull() | l3.isNotNull(), F.lit(None).cast("string"))
        .otherwise(l2)
    )


def workflow_rollup(workflows: DataFrame, workflow_skus: DataFrame, rule: str = "source") -> DataFrame:
    """Per SKU, the pipe-joined keycodes, families and labels in keycode order.

    Every joined bridge row counts (a repeated row lists its keycode twice); NULL
    elements are skipped and an all-NULL list is NULL.
    """
    tagged = workflow_skus.select("keycode", "sku").join(
        workflows.select("keycode", "workflow_family", label_column(rule).alias("label")),
        "keycode",
    )
    return tagged.groupBy("sku").agg(
        F.expr("listagg(keycode, '|') WITHIN GROUP (ORDER BY keycode, workflow_family, label)").alias("keycodes"),
        F.expr("listagg(workflow_family, '|') WITHIN GROUP (ORDER BY keycode, workflow_family, label)").alias("workflow_family"),
        F.expr("listagg(label, '|') WITHIN GROUP (ORDER BY keycode, workflow_family, label)").alias("keycode_names"),
    )


ENRICH_COLUMNS = [
    "sku_name", "sku_size", "product_line_code", "product_line_name", "portfolio",
    "keycodes", "workflow_family", "keycode_names",
]


def enrich_products(
    df: DataFrame, products: DataFrame, product_lines: DataFrame, rollup: DataFrame
) -> DataFrame:
    """Attach the anchor SKU's name, size, line, portfolio and workflow lists.

    The line code shown is the product_lines one, so it is NULL when the line is
    missing; a code listed twice in product_lines gives two rows.
    """
    p = products.select(
        "sku", "sku_name", "sku_size", F.col("product_line_code").alias("_product_line")
    )
    h = product_lines.select(
        F.col("product_line_code").alias("_line_code"), "product_line_name", "portfolio"
    )
    out = (
        df.join(p, "sku", "left")
        .join(h, F.col("_product_line") == F.col("_line_code"), "left")
        .withColumn("product_line_code", F.col("_line_code"))
        .drop("_product_line", "_line_code")
        .join(rollup.select("sku", "keycodes", "workflow_family", "keycode_names"), "sku", "left")
    )
    return out


def brand_skus(brand_catalog: DataFrame, pattern: str) -> DataFrame:
    """Distinct (sku, product_name) of brands matching a pattern, ignoring case.

    ``%`` stands for any text and ``_`` for one character; all others, a backslash too, for themselves.
    """
    return (
        brand_catalog.where(F.col("brand").ilike(pattern.replace("\\", "\\\\")))
        .select("sku", "product_name")
        .distinct()
    )


def territory_product_lines(territories: DataFrame, product_bags: DataFrame, code: str) -> DataFrame:
    """Lines sold by positions having ``code`` as territory, flex, manager or rep code."""
    c = F.lit(code)
    positions = territories.where(
        (F.col("territory_code") == c)
        | (F.col("flex_code") == c)
        | (F.col("manager_code") == c)
        | (F.col("rep_code") == c)
    ).select("position_type").distinct()
    return (
        product_bags.select("position_type", "product_line_code")
        .join(positions, "position_type", "left_semi")
        .select("product_line_code")
        .distinct()
    )
