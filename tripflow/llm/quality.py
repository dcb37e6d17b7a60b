"""Classify which documents are suitable for training, based on their text and their source site."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.functions import ColumnOrName, as_column
from tripflow.llm.documents import select_keyed_texts
from tripflow.llm.site_priors import with_posteriors
from tripflow.llm.tasks import (
    Batches,
    map_batches,
    release_free_memory,
    iter_text_chunks,
)
from tripflow.llm.text_classifier import TextClassifier, fit_classifier, sigmoid
from tripflow.llm.text_features import Features, extract_text_features
from tripflow.sources.scratch import release_staged, staged

# The labelled traits, each mapped to the default log odds used when there is no training data.
TRAITS = {"quality": 2.0, "toxic": -2.0}

# Features take about ten times as much memory as the text, so they are extracted in chunks of this size.
_CHUNK_BYTES = 2**20


def classify_quality(
    documents: DataFrame,
    labels: DataFrame,
    host: ColumnOrName = "source",
    path: ColumnOrName = "lang",
    threshold: float = 0.5,
    max_examples: int = 10_000,
    sample_bytes: int = 2**23,
) -> DataFrame:
    """Return each row's key, ``host``, ``path``, three probabilities each for ``quality`` and ``toxic``, and ``keep``.

    ``TRAIT_evidence`` is the classifier's score for the whole text, ``TRAIT_prior`` a shrinkage estimate of the rate
    among the other documents of the host and path, and ``TRAIT`` the posterior from both. A document is kept if its
    quality is at least ``threshold`` and its toxicity is below 0.5. By default ``source`` is used as the host and
    ``lang`` as the path; ``parse_url_site`` extracts both from a URL.

    ``labels`` has ``doc_id``, ``quality`` and ``toxic``; see ``sample_labelled_documents``. Every document is scored
    and contributes to its site's prior, whether labelled or not. A null text is scored as empty, a null host or path
    is treated as a regular site, and duplicate rows get identical results. With no labels every document is kept;
    with no documents the result is empty. Other columns are ignored.
    """
    classifiers = train_classifiers(documents, labels, max_examples, sample_bytes)
    release_free_memory()

    def score_batches(batches: Batches) -> Batches:
        for chunk in iter_text_chunks(batches, _CHUNK_BYTES):
            features = extract_text_features(chunk["text"])
            scored_batch = chunk.drop_columns("text")
            for trait, classifier in classifiers.items():
                scored_batch = scored_batch.append_column(
                    f"{trait}_evidence",
                    pa.array(sigmoid(classifier.log_odds(features))),
                )
            yield scored_batch

    site_columns = [
        as_column(column).cast("string").alias(name)
        for name, column in (("host", host), ("path", path))
    ]
    schema = "doc_id long, text_hash long, host string, path string, quality_evidence double, toxic_evidence double"
    scored = staged(
        map_batches(
            select_keyed_texts(documents, *site_columns), score_batches, schema
        ),
        "quality",
    )
    keep_condition = (F.col("quality") >= threshold) & (F.col("toxic") < 0.5)
    return with_posteriors(scored, list(TRAITS)).withColumn("keep", keep_condition)


def train_classifiers(
    documents: DataFrame, labels: DataFrame, max_examples: int, sample_bytes: int
) -> dict[str, TextClassifier]:
    """Train one classifier per trait on the output of ``sample_labelled_documents``."""
    examples = sample_labelled_documents(documents, labels, max_examples, sample_bytes)
    chunks = [
        chunk["text"] for chunk in iter_text_chunks(examples.to_batches(), _CHUNK_BYTES)
    ]
    features = Features.stacked([extract_text_features(texts) for texts in chunks])
    return {
        trait: fit_classifier(features, np.asarray(examples[trait]), default_log_odds)
        for trait, default_log_odds in TRAITS.items()
    }


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, max_examples: int, sample_bytes: int
) -> pa.Table:
    """Randomly sample up to ``max_examples`` whole texts with their labels, totalling at most ``sample_bytes``.

    Texts larger than 1% of the byte budget are excluded, so that a few cannot dominate the sample. Identical texts
    are deduplicated. A null label is ignored for its trait, and multiple labels for the same id are averaged.
    """
    sample_order = [F.xxhash64("doc_id"), "doc_id"]
    text_bytes = F.octet_length("text")
    label_means = [F.avg(F.col(trait).cast("double")).alias(trait) for trait in TRAITS]
    sampled_labels = (
        labels.groupBy(F.col("doc_id").cast("long").alias("doc_id"))
        .agg(*label_means)
        .orderBy(*sample_order)
        .limit(max_examples)
    )
    labelled = (
        select_keyed_texts(documents)
        .join(F.broadcast(sampled_labels), "doc_id")
        .filter(text_bytes <= sample_bytes // 100)
    )
    deduplicated = staged(
        labelled.groupBy("text_hash", "text")
        .agg(*label_means)
        .withColumn("size", text_bytes),
        "examples",
    )
    sizes = (
        deduplicated.select("text_hash", "size")
        .orderBy("text_hash")
        .limit(max_examples)
    )
    within_budget = sizes.withColumn(
        "so_far", F.sum("size").over(Window.orderBy("text_hash"))
    )
    within_budget = within_budget.filter(F.col("so_far") <= sample_bytes)
    examples = (
        deduplicated.join(F.broadcast(within_budget), "text_hash", "left_semi")
        .toArrow()
        .sort_by("text_hash")
    )
    release_staged(deduplicated)
    return examples


def parse_url_site(url: ColumnOrName) -> tuple[Column, Column]:
    """Extract a URL's host, without ``www.``, and top-level directory. Both are null if it cannot be parsed."""
    host, path = (F.try_parse_url(url, F.lit(part)) for part in ("HOST", "PATH"))
    return F.regexp_replace(F.lower(host), r"^www\.", ""), F.regexp_extract(
        path, "^/([^/]*)/", 1
    )
