"""Preprocess raw documents into packed training sequences.

Each stage consumes the output of the previous one. Its result is checkpointed to Parquet and read back,
so losing an executor only recomputes part of one stage. All stages except the last preserve their input columns.
The ``tripflow.llm`` conventions for nulls, empty and long texts, duplicate rows, extra columns and empty tables apply.

Usage: spark-submit corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm.decontamination import compute_contamination
from tripflow.llm.documents import unnest_documents, exclude_documents
from tripflow.llm.inverted_index import PositionalIndex
from tripflow.llm.line_dedup import remove_repeated_lines
from tripflow.llm.quality import classify_quality
from tripflow.llm.queries import (
    MAX_BIT_DISTANCE,
    SHINGLE_WORDS,
    WINDOW_WORDS,
    build_packing_plan,
)
from tripflow.llm.simhash import drop_near_duplicates
from tripflow.llm.tables import read_corpus_table
from tripflow.session import build_session
from tripflow.sources.scratch import release_staged, staged, working_storage


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality or toxic documents using a classifier trained on ``labels``. Keep all rows if it is empty."""
    classified_df = classify_quality(docs, read_corpus_table(spark, sf_dir, "labels"))
    return exclude_documents(docs, classified_df.filter(~F.col("keep")))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines within one character or word edit of an earlier line and recompute ``n_chars`` for changed texts.

    Documents that become blank are dropped. Documents that were already null or blank pass through unchanged.
    """
    deduped_df = remove_repeated_lines(
        docs.select("doc_id", "text", F.struct("*").alias("document"))
    )
    is_unchanged = F.col("n_removed") == 0
    n_chars = F.when(is_unchanged, F.col("document.n_chars")).otherwise(
        F.length("text")
    )
    return unnest_documents(
        deduped_df.filter(is_unchanged | F.col("text").rlike(r"\S")),
        text=F.col("text"),
        n_chars=n_chars,
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per SimHash cluster, choosing the smallest id. All texts with no words form a single cluster."""
    return drop_near_duplicates(docs, SHINGLE_WORDS, MAX_BIT_DISTANCE)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a ``benchmark`` item. Documents with no words are kept."""
    report_df = compute_contamination(
        PositionalIndex.build(docs),
        read_corpus_table(spark, sf_dir, "benchmark"),
        WINDOW_WORDS,
    )
    return exclude_documents(docs, report_df.filter("contaminated"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every chunk of every row to a sequence. A null or empty text yields only an end-of-document token."""
    return build_packing_plan(docs)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", drop_repeated_lines),
    ("SimHash near-dedup", drop_near_copies),
    ("benchmark decontamination", drop_contaminated),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` and return the packing plan for the remaining rows."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        with working_storage() as retain:
            input_df, docs = docs, retain(staged(stage(spark, docs, sf_dir), "corpus"))
        release_staged(input_df)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="From raw documents to packed training sequences."
    )
    parser.add_argument(
        "data",
        help="the folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="a new folder for the packing")
    arguments = parser.parse_args()
    run(build_session("corpus pipeline"), arguments.data).write.parquet(
        arguments.output
    )
