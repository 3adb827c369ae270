"""Compare results as multisets of rows."""

from __future__ import annotations

import math
from collections import Counter
from decimal import Decimal


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else float(f"{v:.10g}")
    if isinstance(v, Decimal):
        return v.normalize()
    return v


def spark_rows(df) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in df.collect())
