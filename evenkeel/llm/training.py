"""Holdout splitting and bounded sampling of labelled training examples for the classifiers."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evenkeel.functions.rows import column
from evenkeel.llm.expressions import text_or_empty
from evenkeel.sources.scratch import Snapshot

_NUM_FOLDS = 5


class Examples(NamedTuple):
    """Texts and their binary labels (0 or 1)."""

    texts: pa.Array
    labels: np.ndarray


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 20% excluded from all training. False for a null id."""
    return (F.crc32(F.col("doc_id").cast("string")) % _NUM_FOLDS).eqNullSafe(0)


def sample_examples(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int, max_bytes: int
) -> Examples:
    """Collect a reproducible random sample of full, labelled texts, excluding the holdout set.

    The sample has at most ``max_rows`` texts and ``max_bytes`` of text. Labels other than 0 and 1
    are ignored, and conflicting labels for an id resolve to the higher one. Examples are
    deduplicated by text and label, and texts over a tenth of ``max_bytes`` are skipped, so that
    neither a heavily duplicated document nor a very large one can dominate the sample.
    """
    train_labels = labels.filter(column(label_col).isin(0, 1) & ~is_held_out())
    doc_labels = train_labels.groupBy("doc_id").agg(
        F.max(column(label_col)).cast("int").alias("label")
    )
    sampled_labels = F.broadcast(
        doc_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    )
    labelled = docs.select("doc_id", "text").join(sampled_labels, "doc_id")
    texts = labelled.select(
        F.make_valid_utf8(text_or_empty("text")).alias("text"), "label"
    )
    candidates = texts.filter(F.octet_length("text") <= max_bytes // 10).distinct()
    with Snapshot(candidates.withColumn("lot", F.xxhash64("text", "label"))) as sample:
        sizes = sample.rows.select(
            "lot", F.octet_length("text").alias("bytes")
        ).toArrow()
        sizes = sizes.sort_by("lot")
        excess_hashes = sizes["lot"].to_numpy()[
            np.cumsum(sizes["bytes"].to_numpy()) > max_bytes
        ]
        within_budget = (
            sample.rows.filter(F.col("lot") < int(excess_hashes[0]))
            if len(excess_hashes)
            else sample.rows
        )
        table = within_budget.toArrow().sort_by("lot")
    return Examples(table["text"].combine_chunks(), table["label"].to_numpy())
