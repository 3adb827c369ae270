"""Small input tables built in tests, with the declared schemas."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

from recoup.sources.tables import SCHEMAS, Sources

LOAD = datetime(2001, 11, 5, 6, 0, 0)


def frame(spark, name, rows):
    return spark.createDataFrame(rows, SCHEMAS[name])


def lines(spark, rows):
    """Rows of (delivery_id, account_id, sku, order_id, ship_date, net_sales, quantity)."""
    full = [
        (i + 1, d, a, s, o, sd if sd is None else date.fromisoformat(sd),
         None if n is None else Decimal(str(n)).quantize(Decimal("0.01")), q, LOAD)
        for i, (d, a, s, o, sd, n, q) in enumerate(rows)
    ]
    return frame(spark, "transaction_lines", full)


def sources(spark, line_rows, **tables) -> Sources:
    frames = {name: frame(spark, name, []) for name in SCHEMAS}
    frames["transaction_lines"] = lines(spark, line_rows)
    for name, rows in tables.items():
        frames[name] = frame(spark, name, rows)
    return Sources.from_frames(spark, **frames)


# The worked example: five locations, one pack of two SKUs, as-of date 2001-11-04.
EXAMPLE_LINES = [
    (1, 10, "S1", 101, "2000-09-01", 6000, 60),
    (1, 10, "S2", 102, "2000-12-10", 4000, 20),
    (1, 10, "S2", 103, "2001-10-20", 500, 5),
    (2, 10, "S1", 201, "2001-01-15", 8000, 100),
    (3, 20, "S1", 300, "2000-08-04", 1000, 40),
    (3, 20, "S1", 301, "2001-02-01", 5000, 50),
    (4, 20, "S2", 401, "2001-09-05", 3000, 30),
    (4, 20, "S2", 402, "2001-11-04", 1000, 10),
    (5, 30, "S2", 501, "2001-03-01", 7000, 70),
    (5, 30, "S2", 502, "2001-07-10", 2000, 20),
]


def example_sources(spark) -> Sources:
    return sources(
        spark,
        EXAMPLE_LINES,
        deliveries=[(n, f"L{n}") for n in range(1, 6)],
        sku_packs=[("S1", 1), ("S2", 1)],
        locations=[
            ("L1", 10, "Account 10", 1, "Parent 1"),
            ("L2", 10, "Account 10", 1, "Parent 1"),
            ("L3", 20, "Account 20", 1, "Parent 1"),
            ("L4", 20, "Account 20", 1, "Parent 1"),
            ("L5", 30, "Account 30", None, None),
        ],
        addresses=[(10, "US"), (20, "US")],
        products=[("S1", "Medium A", "500 mL", "PL1"), ("S2", "Medium B", "1 L", "PL1")],
        product_lines=[("PL1", "Media", "Cell culture")],
        brand_catalog=[("S1", "Medium A", "Tessaline"), ("S2", "Medium B", "TESSALINE")],
    )
