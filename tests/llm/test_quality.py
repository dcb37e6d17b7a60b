import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import edge_case_documents, table, with_conflicting_columns
from tripflow.llm.quality import (
    classify_quality,
    sample_labelled_documents,
    parse_url_site,
)
from tripflow.llm.site_priors import with_posteriors
from tripflow.llm.tables import SCHEMAS, read_corpus_table
from tripflow.llm.text_classifier import fit_classifier
from tripflow.llm.text_features import Features, extract_text_features

SCORED_SCHEMA = "name string, host string, path string, good_evidence double"


def test_classifies_held_out_documents_accurately(spark, data_root):
    documents_df, labels_df = (
        read_corpus_table(spark, str(data_root / "sf0.1"), name)
        for name in ("documents", "labels")
    )
    is_held_out = F.col("doc_id") % 3 == 0
    ground_truth_df = labels_df.filter(is_held_out).selectExpr(
        "doc_id", "quality = 1 AS is_good", "toxic = 1 AS is_toxic"
    )
    classified_df = classify_quality(
        documents_df, labels_df.filter(~is_held_out), max_examples=2000
    ).join(ground_truth_df, "doc_id")
    keep_rates_df = classified_df.groupBy("is_good", "is_toxic").agg(
        F.avg(F.col("keep").cast("int"))
    )
    keep_rates = {
        (is_good, is_toxic): rate for is_good, is_toxic, rate in keep_rates_df.collect()
    }
    assert keep_rates[True, False] > 0.99
    assert keep_rates[False, False] < 0.06
    assert keep_rates[True, True] < 0.15


def test_word_features_are_binary_and_stem_features_are_frequency_weighted():
    texts = [
        "",
        "größe größer grün " + "a " * 400,
        "ab abc abcdefghij abcdefghxy " * 3,
        "слово слова " + "x " * 998,
    ]
    features = Features.stacked(
        [extract_text_features(pa.array(batch)) for batch in (texts[:1], texts[1:])]
    )
    for doc_index, text in enumerate(texts):
        words = text.encode().split() or [b""]
        stem_counts = Counter(
            word[:size] for word in words for size in range(3, min(len(word), 8) + 1)
        )
        doc_mask = features.holders == doc_index
        term_weights = dict(
            zip(
                features.terms[doc_mask].tolist(), features.strengths[doc_mask].tolist()
            )
        )
        for stem, count in stem_counts.items():
            term = int.from_bytes(stem.rjust(8, b"\0"), "big", signed=True)
            assert term_weights.pop(term) == pytest.approx(
                min(100 * count / len(words), 1)
            )
        assert list(term_weights.values()) == [1] * len(set(words))


def test_stem_features_generalize_to_unseen_words_except_at_low_frequency():
    # Synthetic data: words starting with "zorg" are placeholders for toxic terms.
    rng = random.Random(3)

    def make_text(n_words: int, *toxic_words: str) -> str:
        return " ".join(
            [
                *(
                    "".join(rng.choices("aeimnrst", k=7))
                    for _ in range(n_words - len(toxic_words))
                ),
                *toxic_words,
            ]
        )

    train_texts = [make_text(100, f"zorg{chr(ord('a') + n)}en") for n in range(25)] + [
        make_text(100) for _ in range(200)
    ]
    classifier = fit_classifier(
        extract_text_features(pa.array(train_texts)),
        np.repeat([1.0, 0.0], [25, 200]),
        -2.0,
    )
    unseen_texts = [
        make_text(100, "zorgish"),
        make_text(100),
        make_text(5_000, "zorgish"),
    ]
    assert (
        classifier.log_odds(extract_text_features(pa.array(unseen_texts))) > 0
    ).tolist() == [True, False, False]


def test_sample_respects_row_and_size_limits_and_oversized_text_does_not_displace_others(
    spark,
):
    documents_df = table(
        spark,
        [(n, f"text {n:05}") for n in range(300)]
        + [(300, "huge " * 1000), (301, "text 00000")],
    )
    labels_df = table(spark, [(n, 1, 0) for n in range(302)], SCHEMAS["labels"])
    texts = sample_labelled_documents(documents_df, labels_df, 1000, 2000)[
        "text"
    ].to_pylist()
    assert len(texts) == len(set(texts)) == 200
    assert 48 <= len(sample_labelled_documents(documents_df, labels_df, 50, 2000)) <= 50


def test_priors_match_observed_rate_for_large_sites_and_shrink_to_parent_for_sparse_sites(
    spark,
):
    rng = random.Random(5)
    rates = {
        ("good", "a"): 0.9,
        ("good", "b"): 0.5,
        ("good", "c"): 0.95,
        ("spam", "a"): 0.05,
        (None, None): 0.6,
    }
    rows = [
        ("", *site, 0.99 if rng.random() < rate else 0.01)
        for site, rate in rates.items()
        for _ in range(300)
    ]
    sites = [*rates, ("good", "new"), ("spam", "new"), ("unknown", "new")]
    rows += [(f"{host}/{path}", host, path, 0.6) for host, path in sites]
    results_by_site = {
        row.name: row
        for row in with_posteriors(
            table(spark, rows, SCORED_SCHEMA), ["good"]
        ).collect()
    }
    for (host, path), rate in rates.items():
        assert results_by_site[f"{host}/{path}"].good_prior == pytest.approx(
            rate, abs=0.07
        )
    assert results_by_site["good/new"].good_prior == pytest.approx(0.78, abs=0.04)
    assert results_by_site["unknown/new"].good_prior == pytest.approx(
        sum(row[3] for row in rows) / len(rows)
    )
    assert (
        results_by_site["spam/new"].good < 0.2
        and results_by_site["good/new"].good > 0.7
    )
    assert results_by_site["unknown/new"].good == pytest.approx(0.6)


def test_identical_site_distributions_leave_scores_unchanged(spark):
    rows = [
        ("", f"host{n % 5}", f"path{n % 3}", evidence)
        for n in range(15)
        for evidence in (0.1, 0.9, 0.8)
    ]
    for row in with_posteriors(table(spark, rows, SCORED_SCHEMA), ["good"]).collect():
        assert row.good == pytest.approx(row.good_evidence)


@pytest.mark.parametrize(
    "labels",
    [[], [(10_000, 1, None), (10_000, 1, 0), (10_002, 0, 0), (None, 1, 1), (5, 0, 1)]],
)
def test_scores_every_row_with_edge_case_documents_and_labels(spark, labels):
    documents_df = table(spark, edge_case_documents()).selectExpr(
        "*", "string(nullif(doc_id % 2, 0)) AS source", "null AS lang"
    )
    rows = classify_quality(
        with_conflicting_columns(documents_df), table(spark, labels, SCHEMAS["labels"])
    ).collect()
    assert len(rows) == len(edge_case_documents()) == len(set(rows)) + 1
    assert all(0 < row.quality < 1 and 0 < row.toxic < 1 for row in rows)
    assert all(row.keep for row in rows if row.doc_id == 10_000 or not labels)


def test_parses_host_and_top_level_directory_from_url(spark):
    urls_df = table(
        spark,
        zip(
            ["https://WWW.Example.org/en/a/1?x=2", "http://example.org/page", "no url"]
        ),
        "url string",
    )
    assert urls_df.select(*parse_url_site("url")).collect() == [
        ("example.org", "en"),
        ("example.org", ""),
        (None, None),
    ]
