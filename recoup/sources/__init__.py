"""Input tables: declared schemas, checked reads and the curated sales table."""

from recoup.sources.tables import SCHEMAS, Sources, read_checked

__all__ = ["SCHEMAS", "Sources", "read_checked"]
