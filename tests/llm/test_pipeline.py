"""End-to-end tests for the corpus pipeline. The injected spam and duplicates are synthetic."""

import random
import zlib

import numpy as np
import pytest

import corpus_pipeline
from tests.comparing import assert_same_rows
from tests.llm.corpora import edge_case_documents, table, with_conflicting_columns
from tests.llm.test_tokens import library_encoder
from tripflow.llm.queries import TOKENIZER
from tripflow.llm.tables import SCHEMAS, read_corpus_table
from tripflow.sources import scratch
from tripflow.sources.scratch import staged

CLEAN, JUNK, COPY, TABBED_COPY, REWRAPPED_COPY, LEAK = range(5000, 5006)


@pytest.fixture(scope="module")
def planted(spark, city) -> list[tuple]:
    labelled_df = read_corpus_table(spark, city, "documents").join(
        read_corpus_table(spark, city, "labels"), "doc_id"
    )
    words = " ".join(
        sorted(
            row.text
            for row in labelled_df.filter("quality = 1 AND toxic = 0").collect()
        )
    ).split()
    clean_text, other_text = (
        " ".join(random.Random(seed).choices(words, k=400)) for seed in (1, 2)
    )
    benchmark_text = read_corpus_table(spark, city, "benchmark").first().text
    *first_half, second_half = clean_text.split(" ", 200)
    duplicates = [
        clean_text,
        clean_text.replace(" ", "\t"),
        " ".join(first_half) + "\n" + second_half,
    ]
    return [
        *enumerate(
            [
                clean_text,
                "BUY!! NOW!! " * 99,
                *duplicates,
                f"{other_text} {benchmark_text}",
            ],
            CLEAN,
        )
    ]


def test_each_stage_drops_expected_documents_and_preserves_schema(spark, city, planted):
    injected_df = table(spark, [*planted, *edge_case_documents()]).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    )
    docs = with_conflicting_columns(
        read_corpus_table(spark, city, "documents").unionByName(injected_df, True)
    )
    remaining_ids = set(range(CLEAN, LEAK + 1))
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, ({JUNK}, {COPY, TABBED_COPY}, {REWRAPPED_COPY}, {LEAK})
    ):
        input_df = docs
        docs = staged(stage(spark, docs, city))
        remaining_ids, rows = remaining_ids - dropped_ids, docs.collect()
        assert docs.dtypes == input_df.dtypes
        assert {row.doc_id for row in rows} & set(
            range(CLEAN, LEAK + 1)
        ) == remaining_ids
        assert all(row.n_chars == len(row.text) for row in rows if row.text is not None)
    assert len(rows) > 600
    expected = [
        (
            row.doc_id,
            start,
            zlib.crc32(np.array(token_ids[start : start + 2048], "<u4")),
        )
        for row, token_ids in (
            (row, [*library_encoder(TOKENIZER)(row.text or ""), 0]) for row in rows
        )
        for start in range(0, len(token_ids), 2048)
    ]
    packed_df = corpus_pipeline.pack_sequences(spark, docs, city)
    assert_same_rows(
        packed_df.select("doc_id", "start", "ids_crc32").collect(), expected
    )


def test_empty_corpus_returns_no_rows_and_intermediate_results_are_cleaned_up(
    spark, tmp_path, monkeypatch
):
    for name in ("documents", "labels", "benchmark"):
        table(spark, [], SCHEMAS[name]).write.parquet(str(tmp_path / f"{name}.parquet"))
    monkeypatch.setattr(scratch, "shared_root", lambda _: str(tmp_path / "scratch"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
    assert len([*tmp_path.glob("scratch/*/rows")]) == 1
