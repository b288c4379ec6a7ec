"""Turn raw documents into packed training sequences: two quality filters, deduplication, packing.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory. Every stage
except the last filters rows and preserves the input schema. Empty input produces empty output.
Run with ``spark-submit corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from evenkeel.llm.jaccard_join import drop_near_duplicates
from evenkeel.llm.quality_classifier import filter_by_score
from evenkeel.llm.quality_rules import filter_passing
from evenkeel.llm.queries import packing_list, quality_model
from evenkeel.queries.workspace import read_table
from evenkeel.sources.scratch import Snapshot


def filter_by_classifier(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Filter with a classifier trained on the corpus labels. The rule stage handles blank texts."""
    return filter_by_score(docs, quality_model(spark, sf_dir))


def filter_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including null, blank and very short ones."""
    return filter_passing(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping a single row with the smallest id per group."""
    return drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split rows into segments and pack them into sequences. Null text yields just an EOS token."""
    return packing_list(docs)


STAGES = [
    ("quality_classifier", filter_by_classifier),
    ("quality_rules", filter_by_rules),
    ("near_duplicates", deduplicate),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus's ``documents`` table and return the packed segments.

    Each stage's output is materialized as Parquet in the shared scratch directory and read by the
    next, so losing an executor recomputes at most part of one stage.
    """
    docs = read_table(spark, sf_dir, "documents")
    previous_snapshot = None
    for _, stage in STAGES:
        snapshot = Snapshot(stage(spark, docs, sf_dir))
        if previous_snapshot:
            previous_snapshot.discard()
        docs, previous_snapshot = snapshot.rows, snapshot
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate and pack a corpus."
    )
    parser.add_argument(
        "corpus", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the list of packed pieces")
    args = parser.parse_args()
    spark = SparkSession.builder.appName("corpus pipeline").getOrCreate()
    run(spark, args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
