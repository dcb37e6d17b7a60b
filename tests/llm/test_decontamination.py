import random
import re

import pytest

from tests.comparing import assert_same_rows
from tests.llm.corpora import edge_case_documents, table, with_conflicting_columns
from tripflow.llm.decontamination import compute_contamination, find_matches
from tripflow.llm.inverted_index import PositionalIndex
from tripflow.llm.tables import SCHEMAS


def reference_tokenize(text: str | None) -> tuple[str, ...]:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased))


def brute_force_contamination(
    documents: list[tuple], items: list[tuple], width: int
) -> list[tuple]:
    """Compute the contamination report by looking up every document n-gram in the benchmark."""
    ngram_index = {}
    for item_id, words in (
        (item_id, reference_tokenize(text)) for item_id, text in items
    ):
        for start in range(max(len(words) - width + 1, bool(words))):
            ngram_index.setdefault(words[start : start + width], set()).add(item_id)
    report = []
    for doc_id, words in (
        (doc_id, reference_tokenize(text)) for doc_id, text in documents
    ):
        candidate_spans = (
            (start, start + n)
            for n in set(map(len, ngram_index))
            for start in range(len(words) - n + 1)
        )
        matched_spans = [
            (start, end)
            for start, end in candidate_spans
            if words[start:end] in ngram_index
        ]
        matched_positions = {
            position for span in matched_spans for position in range(*span)
        }
        item_ids = {
            item_id
            for start, end in matched_spans
            for item_id in ngram_index[words[start:end]]
        } - {None}
        report.append(
            (
                doc_id,
                len(words),
                len(matched_positions),
                sorted(map(str, item_ids)),
                bool(matched_positions),
            )
        )
    return report


def random_small_vocab_text(rng: random.Random, n_words: int) -> str:
    return "".join(
        rng.choice(["a", "B", "b", "é", "É", "7", "cd"]) + rng.choice(" ,_\n-")
        for _ in range(n_words)
    )[:-1]


@pytest.mark.parametrize(("width", "block_bytes"), [(4, 10**6), (10, 400)])
def test_report_matches_brute_force(spark, width, block_bytes):
    rng = random.Random(width)
    documents = [
        *((n, random_small_vocab_text(rng, rng.randint(0, 60))) for n in range(150)),
        *edge_case_documents(),
    ]
    suffix = max((text or "" for _, text in documents), key=len)[-200:]
    items = [(n, random_small_vocab_text(rng, rng.randint(3, 14))) for n in range(12)]
    items += [
        (20, None),
        (21, "..."),
        (22, suffix),
        (22, documents[3][1]),
        (None, documents[4][1]),
        items[0],
    ]
    index = PositionalIndex.build(
        with_conflicting_columns(table(spark, documents)), segment_bytes=1000
    )
    report_df = compute_contamination(
        index, table(spark, items, SCHEMAS["benchmark"]), width, block_bytes=block_bytes
    )
    assert_same_rows(
        report_df.drop("text_hash").collect(),
        brute_force_contamination(documents, items, width),
    )


def test_persisted_index_finds_phrase_and_proximity_matches_within_documents(
    spark, tmp_path
):
    texts = [
        "x one two three four x",
        "x one two x three x four",
        "one x two x three x four",
        "two one three four",
        "one one two",
        "three four",
    ]
    PositionalIndex.build(
        table(spark, enumerate(texts)).coalesce(1), str(tmp_path / "index")
    )
    index = PositionalIndex.open(spark, str(tmp_path / "index"))
    matches_df = find_matches(
        index,
        table(spark, [(9, "One, two, three, four!")], SCHEMAS["benchmark"]),
        slop=2,
    )
    assert_same_rows(
        matches_df.drop("segment", "doc_no").collect(),
        [(0, "9", 1, 5, True), (1, "9", 1, 7, False)],
    )


def test_empty_benchmark_flags_nothing_and_empty_corpus_returns_no_rows(spark):
    empty_benchmark_df, benchmark_df = (
        table(spark, rows, SCHEMAS["benchmark"]) for rows in ([], [(1, "a")])
    )
    report_df = compute_contamination(
        PositionalIndex.build(table(spark, [(1, "a b")])), empty_benchmark_df
    )
    assert report_df.drop("text_hash").collect() == [(1, 2, 0, [], False)]
    assert (
        compute_contamination(
            PositionalIndex.build(table(spark, [])), benchmark_df
        ).collect()
        == []
    )
