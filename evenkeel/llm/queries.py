"""Queries that run the operators on a corpus directory, as functions of ``(spark, data_dir)``.

The directory contains ``documents``, ``labels`` and ``embeddings`` as ``<name>.parquet``. Tokenizer
files are read from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evenkeel.llm import bpe, packing, quality_classifier, quality_rules, toxicity
from evenkeel.llm.jaccard_join import jaccard_join
from evenkeel.llm.licences import scan_licences
from evenkeel.llm.nearest import nearest_neighbours
from evenkeel.llm.token_counts import count_tokens
from evenkeel.llm.tokenizing import tokenizer_file
from evenkeel.llm.training import is_held_out
from evenkeel.queries.workspace import read_table, read_tables

CONTEXT_TOKENS = 4096
SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2
QUERY_STRIDE = 100

NEAR_COPY_GROUPS_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM worded
), shingles AS (
    SELECT DISTINCT doc_id, shingle FROM (
        SELECT *, string_agg(word, ' ') OVER (
            PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS shingle
        FROM placed)
    WHERE place <= greatest(n - 4, 1)
), sizes AS (
    SELECT doc_id, count(shingle) AS n FROM worded LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), links AS (
    SELECT source, target FROM (
        SELECT a.doc_id AS source, b.doc_id AS target, count(*) AS common
        FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
        GROUP BY ALL)
    JOIN sizes a ON a.doc_id = source JOIN sizes b ON b.doc_id = target
    WHERE 100 * common >= 80 * (a.n + b.n - common)
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM worded
    UNION SELECT doc_id, target FROM reached JOIN links ON source = other
)
SELECT doc_id, n AS n_shingles, min(other) AS component_id,
       (SELECT count(*) FROM links WHERE source = doc_id) AS n_links
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n
"""


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents: at least 80% Jaccard similarity on five-word shingles."""
    return jaccard_join(read_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and flag whether its label was held out from training."""
    docs, labels = read_tables(spark, data_dir, "documents", "labels")
    return _select_predictions(
        toxicity.score(docs.select("doc_id", "text"), toxicity.fit(docs, labels))
    )


def quality_model(
    spark: SparkSession, data_dir: str
) -> quality_classifier.QualityModel:
    """Fit the quality classifier on the labelled documents in ``data_dir``."""
    return quality_classifier.fit(*read_tables(spark, data_dir, "documents", "labels"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality and flag whether its label was held out from training."""
    model = quality_model(spark, data_dir)
    return _select_predictions(
        quality_classifier.score(_read_texts(spark, data_dir), model)
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's tokens and how many of its characters fit in the context window."""
    model_file = tokenizer_file("piece_bpe_32k.model", tokenizer_dir)
    return count_tokens(_read_texts(spark, data_dir), model_file, CONTEXT_TOKENS).drop(
        "text"
    )


def licence_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect known licences and licence notices that match all or part of each document."""
    return scan_licences(read_table(spark, data_dir, "documents"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of every hundredth embedding, excluding self-matches."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        vectors, vectors.filter(F.col("vec_id") % QUERY_STRIDE == 0)
    )


def packing_list(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents into training sequences and return each piece's position and checksum."""
    tokenizer_path = tokenizer_file("byte_bpe_50k.json", tokenizer_dir)
    pieces = packing.tokenize_and_split(
        docs, tokenizer_path, SEQUENCE_TOKENS, END_OF_DOCUMENT
    )
    with_checksums = pieces.withColumn("ids_crc32", F.crc32("token_ids")).drop(
        "token_ids"
    )
    return packing.pack(with_checksums, SEQUENCE_TOKENS)


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the `packing_list` for all documents."""
    return packing_list(read_table(spark, data_dir, "documents"), tokenizer_dir)


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    tokenizer_path = tokenizer_file("word_bpe_49k.json", tokenizer_dir)
    return bpe.round_trip(_read_texts(spark, data_dir), tokenizer_path).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


BASE_MEASURES_SQL = r"""
WITH parts AS (
    SELECT doc_id, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(body, chr(10))
                 IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars
    FROM (SELECT doc_id, coalesce(text, '') AS body FROM documents)
), windows AS (
    SELECT doc_id, place, CASE WHEN place + 7 <= n THEN string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING) END AS run
    FROM (SELECT doc_id, len(words) AS n, unnest(words) AS word,
                 generate_subscripts(words, 1) AS place FROM parts)
), covered AS (
    SELECT doc_id, count(DISTINCT place + step) AS n_covered
    FROM (SELECT * FROM windows QUALIFY count(run) OVER (PARTITION BY doc_id, run) > 1),
         range(8) steps(step)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, word_chars, n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n_covered, 0) AS n_repeat_words,
       n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM parts LEFT JOIN covered USING (doc_id)
"""


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality measures, failed rules and ``kept`` flag."""
    report = quality_rules.assess(_read_texts(spark, data_dir)).drop("text")
    base_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    return report.select(
        *dict.fromkeys(["doc_id", *base_cols, "kept", *report.columns])
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _select_predictions(scored_df: DataFrame) -> DataFrame:
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )
