import zlib

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from evenkeel.frames import create_small_df
from tests.llm.corpus import documents, prose
from tests.llm.test_classifiers import junk
from tests.llm.test_packing import reference_pieces, validate_and_count_sequences
from tests.support import bag
from tests.test_lost_executors import losing_executors

GOOD_DOCS = {n: prose(n, 60 + 30 * n) for n in range(40)}
JUNK_DOCS = {n: junk(n) for n in range(100, 130)}
SHORT_DOCS = {200: None, 201: "", 202: prose(202, 12)}
DUPLICATE_DOCS = {
    300: GOOD_DOCS[3],
    301: GOOD_DOCS[30] + " and more",
    302: GOOD_DOCS[30],
}


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    directory = tmp_path_factory.mktemp("corpus")
    texts = GOOD_DOCS | JUNK_DOCS | SHORT_DOCS | DUPLICATE_DOCS
    documents(spark, list(texts.values()), texts).write.parquet(
        f"{directory}/documents.parquet"
    )
    labels = [(doc_id, int(doc_id in GOOD_DOCS)) for doc_id in GOOD_DOCS | JUNK_DOCS]
    create_small_df(spark, labels, "doc_id long, quality int").write.parquet(
        f"{directory}/labels.parquet"
    )
    return str(directory)


def test_packs_only_good_deduplicated_docs_despite_executor_loss(spark, corpus_dir):
    with losing_executors(spark) as injected_failures:
        rows = corpus_pipeline.run(spark, corpus_dir).collect()
    expected = [
        (*row[:4], zlib.crc32(row[4]))
        for row in reference_pieces(GOOD_DOCS.items(), 1024)
    ]
    assert injected_failures and bag(row[:5] for row in rows) == bag(expected)
    assert validate_and_count_sequences(rows, 1024) < len(rows)


def test_each_stage_drops_expected_docs_and_preserves_columns(spark, corpus_dir):
    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    docs = docs.withColumns(
        dict.fromkeys(["score", "kept", "component_id"], F.lit("theirs"))
    )
    remaining_ids = set(GOOD_DOCS | JUNK_DOCS | SHORT_DOCS | DUPLICATE_DOCS)
    for (_, stage), dropped in zip(
        corpus_pipeline.STAGES, (JUNK_DOCS, SHORT_DOCS, DUPLICATE_DOCS)
    ):
        remaining_ids -= dropped.keys()
        expected = docs.filter(F.col("doc_id").isin(remaining_ids))
        assert bag(stage(spark, docs, corpus_dir)) == bag(expected)
        docs = expected


def test_empty_corpus_returns_no_pieces(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    create_small_df(spark, [], "doc_id long, quality int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
