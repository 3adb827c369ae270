"""Documents that are a known licence text, found by the digest of a canonical form.

Copies of one licence differ in case, punctuation, line breaks, titles, copyright lines,
the holder's name in their clauses and some spellings. All of that is evened out, and the digest of what is left is joined to the
digests of the known texts. A text must match as a whole: a document that only names or
quotes a licence is no licence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Spellings that mean the same in licences, by the form that stands for both.
EQUIVALENT = {
    "licence": "license", "sub license": "sublicense", "non commercial": "noncommercial", "copyright holder": "copyright owner",
    "per cent": "percent", "favour": "favor", "organisation": "organization", "judgement": "judgment", "merchantibility": "merchantability",
    "whilst": "while", "acknowledgement": "acknowledgment", "fulfil ": "fulfill ", "https ": "http ",
}
#: Where clauses name the holder or are numbered, and what stands for all such forms.
CLAUSES = {
    r"\b\d (redistributions (?:of|in) |neither the name |the name )": "$1",
    r"\bneither the names? of .{1,200}? nor the names of (?:its|any|other|their) contributors": "neither the name of the holder nor the names of its contributors",
    r"\bis provided by .{1,200}? as is ": "is provided by the holder as is ",
    r"\bin no event shall .{1,200}? be liable": "in no event shall the holder be liable",
}
#: Known texts whose digests and names, about 100 bytes each, are sent to every executor; more are joined by a shuffle.
BROADCAST_ROWS = 100_000
#: Lines that name who holds the rights, and since when.
COPYRIGHT_LINE = r"(?m)^[^\p{L}\n]*(?:copyright\s*(?:\(c\)|©|[\d<\[{])|\(c\)\s|©|all rights reserved)[^\n]*$"

#: Lines before a licence's own words: empty ones, its title, and copyright lines of any form. Further
#: down, a line may begin with "copyright" just because the text wraps there.
HEAD_LINE = (
    r"\G[^\p{L}\p{N}\n]*+(?:copyright\b[^\n]*+|(?!licensed|permission|redistribution|this )[\p{L}\p{N} .,'\"-]{0,60}?\blicen[cs]e"
    r"(?: *\([^\n)]*\))?(?:,? *(?:version|v)? *\d[\d.]*)?[^\p{L}\p{N}\n]*+)?(?:\n|\z)"
)


def canonical(text: Column) -> Column:
    """Lower-case words with single spaces, without title, copyright lines and holders' names; null stays null."""
    even = F.regexp_replace(F.regexp_replace(F.lower(text), COPYRIGHT_LINE, " "), HEAD_LINE, "")
    even = F.trim(F.regexp_replace(even, r"[^\p{L}\p{N}]+", " "))
    for spelling, common in EQUIVALENT.items():
        even = F.replace(even, F.lit(spelling), F.lit(common))
    for form, common in CLAUSES.items():
        even = F.regexp_replace(even, form, common)
    return even


def find_licences(docs: DataFrame, known: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``licence``, the name of the licence whose text a document is, or null.

    ``known`` has ``name`` and ``text``. Of names with equal canonical texts the first by
    name counts. A null text, or one with no letter or digit left, is no licence.
    """
    digest = lambda column: F.sha2(F.nullif(canonical(column), F.lit("")), 256)
    names = known.select(digest(F.col("text")).alias("__digest"), "name").where("__digest is not null")
    names = names.groupBy("__digest").agg(F.min("name").alias("__licence"))
    if known.count() <= BROADCAST_ROWS:
        names = F.broadcast(names)
    kept = [F.col(f"`{c}`") for c in docs.columns if c != "licence"]
    # Texts without a digest would otherwise all meet in one task.
    key = F.coalesce(digest(F.col(text_col)), F.concat(F.lit("none "), F.monotonically_increasing_id().cast("string")))
    return docs.withColumn("__digest", key).join(names, "__digest", "left").select(*kept, F.col("__licence").alias("licence"))
