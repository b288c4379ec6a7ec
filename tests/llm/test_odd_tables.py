"""Test that every document operator handles empty input and column name collisions."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from evenkeel.llm import (
    bpe,
    quality_classifier,
    quality_rules,
    queries,
    token_counts,
    toxicity,
)
from evenkeel.llm.jaccard_join import jaccard_join
from evenkeel.llm.licences import scan_licences
from evenkeel.llm.tokenizing import tokenizer_file
from evenkeel.llm.training import Examples
from tests.llm.corpus import documents, prose
from tests.support import bag

EXAMPLES = Examples(pa.array([prose(1), "### ###"]), np.array([1, 0]))
OPERATORS = {
    "jaccard_join": jaccard_join,
    "toxicity": lambda docs: toxicity.score(docs, toxicity.train(EXAMPLES)),
    "counts": lambda docs: token_counts.count_tokens(
        docs, tokenizer_file("piece_bpe_32k.model")
    ),
    "licences": scan_licences,
    "packing": queries.packing_list,
    "classifier": lambda docs: quality_classifier.score(
        docs, quality_classifier.train(EXAMPLES)
    ),
    "bpe": lambda docs: bpe.encode(docs, tokenizer_file("word_bpe_49k.json")),
    "rules": quality_rules.assess,
}
INTERNAL_COLUMN_NAMES = [
    "key",
    "size",
    "shard",
    "report",
    "pieces",
    "row",
    "part",
    "c0",
    "a.b c",
]


@pytest.mark.parametrize("operator", OPERATORS.values(), ids=OPERATORS)
def test_handles_empty_input_and_column_name_collisions(spark, operator):
    empty_result = operator(documents(spark, []))
    assert empty_result.collect() == []

    docs = documents(spark, [prose(1), prose(1), None, "x"], [1, 1, None, 2])
    added_cols = [name for name in empty_result.columns if name not in docs.columns]
    colliding_cols = dict.fromkeys(
        [*map(str.upper, added_cols), *INTERNAL_COLUMN_NAMES], F.lit("theirs")
    )
    # Deliberately corrupt one document with invalid UTF-8.
    corrupted_text = F.when(
        F.col("doc_id") == 2, F.lit(b"a\xff b").cast("string")
    ).otherwise(F.col("text"))
    result = operator(docs.withColumns({**colliding_cols, "text": corrupted_text}))
    assert result.select(*added_cols).dtypes == empty_result.select(*added_cols).dtypes
    rows = [row.asDict() for row in result.drop("text").collect()]
    assert bag([row["doc_id"]] for row in rows) == bag([[1], [1], [None], [2]])
    assert {
        row.get(name, "theirs") for row in rows for name in INTERNAL_COLUMN_NAMES
    } == {"theirs"}
