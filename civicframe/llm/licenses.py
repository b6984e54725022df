"""Finds documents that are a known licence, by the digest of their canonical text.

Two copies of a licence differ in case, punctuation, line breaks, British or
American spelling and the copyright line. All of that is normalised away, so
that equal licences have equal digests and one hash join recognises them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicframe.llm.license_texts import LICENSES

#: Words after "copyright" in licence wording. A line that begins so is no copyright line, but a wrapped sentence.
#: Nor is one with the blanks of a notice that a licence tells its users to fill in.
_WORDING = (
    "and|are|as|by|disclaimers?|doctrines?|for|holders?|if|in|interests?|is|laws?|licen[cs]es?|notices?|of|on|or|owners?|ownership"
    "|permissions?|protection|resulting|statements?|that|the (software|library|program|work)|to|treaty"
)
#: Applied in this order to lower-case text. Spelling rules hit other words too, but on both sides alike.
CANONICAL_RULES = (
    (rf"(?m)^\W*(copyright\b[ \t:]*(?!({_WORDING})\b|\(c\)\s*(_|year\b))[\p{{L}}\p{{N}}(\[<{{_©]|\(c\)\W*\d{{4}}|©).*$", " "),  # copyright lines
    (r"all\s+rights\s+reserved\.?", " "),
    (r"https?://(www\.)?", " "),
    (r"[^\p{L}\p{N}]+", " "),  # punctuation and white space
    (r"\b(sub|non) (?=licen|commercial)", "$1"),
    (r"licenc", "licens"),
    (r"is(e|ed|es|ing|ation|ations)\b", "iz$1"),
    (r"our(s|ed|able|ite)?\b", "or$1"),
    (r"\bcopyright owner", "copyright holder"),
)


def canonical(text: Column) -> Column:
    """Canonical form of a licence text; NULL counts as empty."""
    out = F.lower(F.coalesce(text, F.lit("")))
    for pattern, replacement in CANONICAL_RULES:
        out = F.regexp_replace(out, pattern, replacement)
    return F.trim(out)


def known_licenses(spark: SparkSession) -> DataFrame:
    """``license_id, text`` of the licences and licence notices that this package knows."""
    return spark.createDataFrame(list(LICENSES), "license_id string, text string")


def license_scan(documents: DataFrame, licenses: DataFrame) -> DataFrame:
    """``doc_id, text_digest, license_id, notices`` for every row of ``documents``.

    ``license_id`` names the licence that the whole text is, or is NULL.
    ``notices`` lists, in alphabetical order, the licences that a whole line of
    the text is: how a document states its licence without containing it.
    Empty texts match nothing. Of known texts with one canonical form, the
    first id in alphabetical order counts. ``licenses`` must be small enough to
    broadcast, as any list of licences is.
    """
    known = licenses.select("license_id", canonical(F.col("text")).alias("form")).where("form != ''")
    known = known.groupBy(F.sha2("form", 256).alias("digest")).agg(F.min("license_id").alias("license_id"))
    rows = documents.select("doc_id", F.monotonically_increasing_id().alias("row"), "text")
    # A text of one line is looked up once as a whole and once as a line.
    units = F.concat(F.array("text"), F.split(F.coalesce("text", F.lit("")), r"\R"))
    units = rows.select("doc_id", "row", F.posexplode(units).alias("place", "unit"))
    units = units.select("doc_id", "row", F.col("place").alias("place"), F.sha2(canonical(F.col("unit")), 256).alias("digest"))
    whole = F.col("place") == 0
    return (
        units.join(F.broadcast(known), "digest", "left")
        .groupBy("row")
        .agg(
            F.max("doc_id").alias("doc_id"),
            F.max(F.when(whole, F.col("digest"))).alias("text_digest"),
            F.max(F.when(whole, F.col("license_id"))).alias("license_id"),
            F.array_sort(F.collect_set(F.when(~whole, F.col("license_id")))).alias("notices"),
        )
        .drop("row")
    )
