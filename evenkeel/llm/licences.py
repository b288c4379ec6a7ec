"""Licence detection by hashing canonicalized text, using only built-in Spark functions.

Canonicalization removes the differences that the SPDX matching guidelines ignore: case,
punctuation, whitespace, list numbers, copyright lines and variant spellings. The full text and each
of its paragraphs and lines are hashed in that form and joined to the digests of known licences.
Changing one word changes the digest, so a modified licence never matches the original.

Detecting list numbers and copyright lines depends on line breaks, so the full text is also looked
up without removing them. This matches a licence regardless of line wrapping.
"""

from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from evenkeel.functions.text import lower_case
from evenkeel.llm.expressions import let, text_or_empty
from evenkeel.llm.licence_texts import NAMES, NOTICE_PHRASES, full_texts, long_texts
from evenkeel.operators.skew import lookup_join
from evenkeel.settings import get_parallelism
from evenkeel.sources.scratch import Snapshot

# Maps each variant spelling to its canonical form.
EQUIVALENT_SPELLINGS = {
    "&": "and",
    "acknowledgement": "acknowledgment",
    "analys": "analyz",
    "authoris": "authoriz",
    "behaviour": "behavior",
    "cancelled": "canceled",
    "catalogue": "catalog",
    "centre": "center",
    "favour": "favor",
    "fulfill": "fulfil",
    "https:": "http:",
    "judgement": "judgment",
    "labour": "labor",
    "licenc": "licens",
    "offence": "offense",
    "organis": "organiz",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
    "wilful": "willful",
}

_LINE_START = r"\n[^\p{L}\p{N}©\n]*+"
# Does not match a line that only starts with the word, such as a wrapped "copyright notice".
_COPYRIGHT = r"(?:©|c\)\h*+\d{4}|copyright\h*+:?\h*+(?:©|\(c\)|\d{4}|[\[<{]))[^\n]*+"
_LIST_NUMBER = r"(?:\d{1,2}[.)]|[a-z]\))(?=\h)"
_ALL_RIGHTS_RESERVED_TEXT = "allrightsreserved"
# A digest and an identifier take about 100 bytes, which caps the broadcast at about 10 MB.
_BROADCAST_DIGESTS = 100_000
_COPIES_AT_ONCE = 100_000


def _canonical_lines(text: Column) -> Column:
    """Reduce each line to a newline followed by its letters and digits, normalizing spelling."""
    normalized = F.concat(F.lit("\n"), lower_case(text))
    normalized = F.regexp_replace(
        normalized, f"{_LINE_START}(?:{_COPYRIGHT}|{_LIST_NUMBER})", "\n"
    )
    return _normalize_spelling(normalized)


def _normalize_spelling(text: Column) -> Column:
    """Normalize the spelling of lower-case text, keeping only letters, digits and newlines."""
    text = F.regexp_replace(text, r"copyright([^\p{L}]++)owner", "copyright$1holder")
    for variant, canonical in EQUIVALENT_SPELLINGS.items():
        text = F.replace(text, F.lit(variant), F.lit(canonical))
    return F.regexp_replace(text, r"[^\p{L}\p{N}\n]++", "")


def _digest(lines: Column) -> Column:
    """Hash the lines, ignoring newlines and any "all rights reserved" followed by more lines."""
    stripped = F.regexp_replace(lines, f"{_ALL_RIGHTS_RESERVED_TEXT}\n++(?=.)", "")
    return F.sha2(F.replace(stripped, F.lit("\n")), 256)


def canonical_digest(text: Column) -> Column:
    """Return the hex SHA-256 digest of the text's canonical form."""
    return _digest(_canonical_lines(text))


def _unwrapped_digest(text: Column) -> Column:
    """Hash all letters and digits of the text, so the digest is independent of line wrapping."""
    return F.sha2(F.replace(_normalize_spelling(lower_case(text)), F.lit("\n")), 256)


def known_licences(spark: SparkSession) -> DataFrame:
    """Return the built-in catalogue: ``licence`` and ``text`` per licence or notice variant."""

    def to_df(pairs) -> DataFrame:
        rows = (
            F.struct(F.lit(key).alias("licence"), F.lit(t).alias("text"))
            for key, t in pairs
        )
        return spark.range(1, numPartitions=1).select(F.inline(F.array(*rows)))

    prefixes = [
        *map(" ".join, product(*NOTICE_PHRASES)),
        "License:",
        "SPDX-License-Identifier:",
    ]
    notices = (
        to_df(
            (licence, name)
            for licence, names in NAMES.items()
            for name in (licence, *names)
        )
        .withColumn("opening", F.explode(F.lit(prefixes)))
        .withColumn("ending", F.explode(F.lit(["", "License"])))
        .select("licence", F.concat_ws(" ", "opening", "text", "ending").alias("text"))
    )
    return to_df([*full_texts(), *long_texts()]).union(notices)


def read_licences(spark: SparkSession, directory: str) -> DataFrame:
    """Read a catalogue from a directory, naming each licence after its file minus any ``.txt``."""
    files = spark.read.text(directory, wholetext=True)
    licence = F.regexp_replace("_metadata.file_name", r"\.txt$", "")
    return files.select(licence.alias("licence"), F.col("value").alias("text"))


def scan_licences(docs: DataFrame, catalogue: DataFrame | None = None) -> DataFrame:
    """Detect licences, returning ``doc_id``, ``digest``, ``licence`` and ``licences`` per row.

    ``licence`` is the licence matching the full text, or null; ties go to the first by name.
    ``licences`` is the sorted list of licences matching the full text or any paragraph or line.
    Null or blank text gets the digest of the empty string and matches nothing. Duplicate rows are
    preserved and other columns are ignored. Only digests of full texts and matches are shuffled.
    """
    catalogue = known_licences(docs.sparkSession) if catalogue is None else catalogue
    text = text_or_empty("text")
    lookup_digest = F.explode(F.array(canonical_digest(text), _unwrapped_digest(text)))
    by_digest = catalogue.select("licence", lookup_digest.alias("part")).groupBy("part")
    deduplicated = by_digest.agg(F.min("licence").alias("licence"))
    lookup = Snapshot(deduplicated.filter(F.col("part") != F.sha2(F.lit(""), 256)))

    def compute_digests(lines: Column) -> Column:
        parts = F.array_union(F.split(lines, "\n\n+"), F.split(lines, "\n"))
        return F.transform(F.array_union(F.array(lines), parts), _digest)

    canonical_digests = let(_canonical_lines(text), compute_digests)
    all_digests = F.concat(F.array(_unwrapped_digest(text)), canonical_digests)
    hashed = docs.select("doc_id", all_digests.alias("digests"))
    # Texts with the same digest can differ in line breaks, and so match different notices.
    group_keys = F.col("digests")[1].alias("digest"), F.xxhash64("digests").alias(
        "lining"
    )
    parts = hashed.select("doc_id", *group_keys, "digests").select(
        "doc_id",
        "digest",
        "lining",
        F.posexplode_outer("digests").alias("place", "part"),
    )
    if lookup.count <= _BROADCAST_DIGESTS:
        joined = parts.join(F.broadcast(lookup.rows), "part", "left")
    else:
        joined = lookup_join(parts, lookup.rows, ["part"], "left")
    is_full_text = F.col("place") <= 1
    is_canonical = F.col("place") == 1
    doc_licences = (
        joined.filter(is_canonical | F.col("licence").isNotNull())
        .groupBy("doc_id", "digest", "lining")
        .agg(
            F.collect_set(F.when(is_full_text, F.col("licence"))).alias("whole"),
            F.sort_array(F.collect_set("licence")).alias("licences"),
            F.count_if(is_canonical).alias("rows"),
        )
    )
    licence = F.array_min("whole").alias("licence")
    return _replicate_rows(doc_licences).select("doc_id", "digest", licence, "licences")


def _replicate_rows(df: DataFrame) -> DataFrame:
    """Repeat each row ``rows`` times, splitting large counts across tasks to avoid skew."""
    count = F.col("rows")
    chunk_size = F.lit(_COPIES_AT_ONCE)
    remaining = F.explode(F.sequence(count, F.lit(1), -chunk_size))
    chunks = df.filter(count > chunk_size).withColumn("rows", remaining)
    repartitioned = chunks.repartition(
        get_parallelism(df.sparkSession), "doc_id", "digest", "rows"
    )
    copies = F.explode(F.sequence(F.lit(1), F.least(count, chunk_size)))
    return (
        df.filter(count <= chunk_size).union(repartitioned).withColumn("copy", copies)
    )
