"""Exact self-join of documents on the Jaccard similarity of their word shingles.

The join uses relations between sets to avoid redundant work (Wang, Qin, Lin, Zhang and Chang,
"Leveraging set relations in exact set similarity join", 2017). It has four steps:

1. `shingles` sorts each set rarest first and prunes sets that cannot have a match.
2. Identical sets are deduplicated, and `families` groups highly similar sets around a pivot.
3. `prefix_index` generates candidate family pairs, pruning blocks with a positional filter.
4. `families` derives member overlaps from pivot overlaps, and the resulting links are resolved
   into connected components.

Document pairs are never materialized as rows. Shingles are compared by their 64-bit hashes.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evenkeel.frames import union_all, unique_column_name
from evenkeel.llm.families import compare_families, group_into_families
from evenkeel.llm.prefix_index import candidate_pairs
from evenkeel.llm.shingles import Similarity, ranked_sets
from evenkeel.operators.graphs import connected_components
from evenkeel.operators.skew import lookup_join
from evenkeel.settings import get_parallelism
from evenkeel.sources.scratch import Snapshot

NEAR_DUPLICATE_SIMILARITY = Similarity(width=5, percent=80)
# Sets per family and entries per posting list segment. Task memory is bounded by its square.
BLOCK_SIZE = 1024

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def jaccard_join(
    docs: DataFrame,
    similarity: Similarity = NEAR_DUPLICATE_SIMILARITY,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each input row.

    ``component_id`` is the minimum ID in the row's connected component, including its own, and
    ``n_links`` is the number of other rows it is linked to. Text is tokenized on ASCII whitespace.
    Text shorter than the shingle width yields one shingle; null or blank text has no shingles or
    links. Duplicate rows are linked like any other identical texts. Rows with a null ID are linked
    normally but never supply the component ID. Other columns are ignored, and ``block_size`` does
    not affect the result.
    """
    return _similarity_self_join(docs, similarity, block_size).select(
        _id_from_key("key").alias("doc_id"),
        F.col("size").alias("n_shingles"),
        _id_from_key("component").alias("component_id"),
        F.col("links").alias("n_links"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = NEAR_DUPLICATE_SIMILARITY,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Keep the row with the minimum ID in each connected component, preserving all columns.

    Rows with the same ID and text count as one document, even if the text is blank.
    """
    key_col = unique_column_name("key", docs)
    duplicates_df = _similarity_self_join(docs, similarity, block_size).filter(
        "key != component"
    )
    df = docs.withColumn(key_col, _document_key()).dropDuplicates([key_col])
    return df.join(
        duplicates_df.select(F.col("key").alias(key_col)), key_col, "anti"
    ).drop(key_col)


def _document_key() -> Column:
    """Build a key that sorts by ID, nulls last, and distinguishes texts that share an ID."""
    doc_id = F.col("doc_id").cast("long")
    key = F.struct(doc_id.isNull(), F.coalesce(doc_id, F.lit(0)), F.xxhash64("text"))
    # Match the materialized key's type. Mismatched join key types would cause an extra shuffle.
    return key.cast("struct<unnamed: boolean, id: long, text_hash: long>")


def _id_from_key(key_col: str) -> Column:
    return F.when(~F.col(key_col)["unnamed"], F.col(key_col)["id"])


def _similarity_self_join(
    docs: DataFrame, similarity: Similarity, block_size: int
) -> DataFrame:
    """Return each row's ``key``, set ``size``, ``links`` count and ``component`` (minimum key)."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    texts_df = docs.select(_document_key().alias("key"), text.alias("text"))
    sets_df = _materialize_with_shuffle_cleanup(ranked_sets(texts_df, similarity))
    isolated_df = sets_df.filter("digest IS NULL")
    linkable_df = sets_df.filter("digest IS NOT NULL")
    distinct_sets_df = linkable_df.groupBy("digest").agg(
        F.min("key").alias("key"),
        F.count("*").alias("copies"),
        *(F.first(name).alias(name) for name in ("size", "shared", "anchor")),
    )
    # Materializing the components discards their partitioning, so Spark can split a skewed digest.
    with Snapshot(
        group_into_families(distinct_sets_df, similarity, block_size)
    ) as families:
        components = Snapshot(
            _resolve_components(families.rows, similarity, block_size)
        )
    members_df = linkable_df.select("digest", "key", "size")
    return union_all(
        [
            lookup_join(members_df, components.rows, ["digest"]).drop("digest"),
            isolated_df.select(
                "key", "size", F.col("key").alias("component"), F.lit(0).alias("links")
            ),
        ]
    )


def _materialize_with_shuffle_cleanup(df: DataFrame) -> DataFrame:
    """Snapshot ``df`` and delete its shuffle files without waiting for garbage collection."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP)
    conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        return Snapshot(df).rows
    finally:
        conf.set(_SHUFFLE_CLEANUP, previous_value)


def _resolve_components(
    families_df: DataFrame, similarity: Similarity, block_size: int
) -> DataFrame:
    """Compute ``component`` and ``links`` per ``digest`` from links within and across families."""
    postings_df = families_df.select("family", "postings.*").select(
        "family", F.inline(F.arrays_zip("shingle", "size", "position"))
    )
    candidates_df = pairs_df = Snapshot(
        candidate_pairs(postings_df, similarity, block_size)
    ).rows
    for id_col, content_col in (("low", "first"), ("high", "second")):
        contents_df = families_df.select("family", "content").toDF(id_col, content_col)
        pairs_df = lookup_join(pairs_df, contents_df, [id_col], probe=candidates_df)
    # Cost scales with the pair count, so partitioning by bytes or one family would not balance it.
    balanced_df = pairs_df.repartition(
        get_parallelism(families_df.sparkSession), "low", "high"
    )
    links_df = Snapshot(compare_families(balanced_df, similarity)).rows
    cross_family_counts_df = (
        links_df.select("family", F.posexplode("links").alias("place", "links"))
        .groupBy("family", "place")
        .agg(F.sum("links").alias("further"))
    )
    roots_df = connected_components(links_df.select(F.inline("edges"))).toDF(
        "group_key", "smaller_key"
    )
    return (
        families_df.select("family", F.posexplode("members").alias("place", "member"))
        .select("family", "place", "member.*")
        .join(cross_family_counts_df, ["family", "place"], "left")
        .join(roots_df, "group_key", "left")
        .select(
            "digest",
            F.coalesce("smaller_key", "group_key").alias("component"),
            (F.col("links") + F.coalesce("further", F.lit(0))).alias("links"),
        )
    )
