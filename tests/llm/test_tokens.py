"""Test token counts against the tokenizer libraries and sequence packing against exhaustive search."""

import random
from collections import Counter
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    edge_case_documents,
    random_text,
    table,
    with_conflicting_columns,
)
from tripflow.llm import token_lookup
from tripflow.llm.bin_completion import BinCompletion, best_fit_decreasing, lower_bound
from tripflow.llm.packing import assemble_sequences, chunk_documents, pack_chunks
from tripflow.llm.queries import TOKENIZER
from tripflow.llm.token_counts import count_tokens
from tripflow.llm.token_lookup import (
    IDS,
    CompactHashTable,
    TierSizes,
    TwoTierLookup,
    broadcast_lookup,
)
from tripflow.llm.vocabulary import Vocabulary, resolve_tokenizer_path

FRAGMENTS = [
    *"a J S t ' 's 'll . , ! | < > 1 23 é ß í ÷ É Σ İ 😀 <|endoftext|> <|startoftext|> <|ENDOFTEXT|> endoftext".split(),
    *" \t\n\r\x0b\x1c\x00\x85\xa0\u2003\u3000\u0301\u030c\u0338",
]


@cache
def library_encoder(name: str):
    if name.endswith(".model"):
        return SentencePieceProcessor(model_file=resolve_tokenizer_path(name)).encode
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@cache
def small_lookup(name: str) -> TwoTierLookup:
    return TwoTierLookup(
        Vocabulary(name),
        pa.array([b" a", b".", b"t"], pa.large_binary()),
        IDS,
        cache_entries=20,
    )


@pytest.mark.parametrize(
    "name", [TOKENIZER, "byte_bpe_50k.json", "piece_bpe_32k.model"]
)
@settings(deadline=None, max_examples=400)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join), max_size=6
    )
)
def test_pre_token_ids_match_full_text_encoding(name, texts):
    entries, offsets = small_lookup(name)(pa.array(["skipped", *texts])[1:])
    for text, start, end in zip(texts, offsets[:-1], offsets[1:], strict=True):
        assert np.frombuffer(
            b"".join(entries[start:end].to_pylist()), "<u4"
        ).tolist() == library_encoder(name)(text)


def test_pre_tokenization_splits_on_words_and_punctuation():
    pre_tokens, _ = Vocabulary(TOKENIZER).pre_tokens(pa.array(["Un café, bitte.\nJa"]))
    assert [token.decode() for token in pre_tokens.to_pylist()] == [
        "un",
        " café",
        ",",
        " bitte",
        ".",
        " ja",
    ]


def test_compact_hash_table_finds_all_keys_without_false_positives():
    keys = pa.array([str(number).encode() for number in range(6000)], pa.large_binary())
    assert CompactHashTable(keys[:4000]).find(keys).tolist() == [
        *range(4000),
        *[-1] * 2000,
    ]


def test_lookup_includes_frequent_pre_tokens_from_last_rows_and_text_ends(spark):
    texts = [
        *["early"] * 5000,
        random_text(random.Random(3), 2000) + " tail" * 6000,
        *[" late" * 70] * 100,
    ]
    lookup = broadcast_lookup(
        table(spark, enumerate(texts)), TOKENIZER, IDS, TierSizes(table_entries=3)
    )
    assert sorted(lookup.value._table._keys.to_pylist()) == [
        b" late",
        b" tail",
        b"early",
    ]


def test_pre_token_counts_are_bounded_and_retain_heavy_hitters_across_batches():
    texts = [" a b c" * 10, *(f" steady w{n}" for n in range(200))]
    batches = (pa.record_batch({"text": [text]}) for text in texts)
    (counts,) = token_lookup._count_top_pretokens(Vocabulary(TOKENIZER), 3, batches)
    assert len(counts) <= 3
    assert 200 - 430 / 4 <= dict(zip(*counts.to_pydict().values()))[b" steady"] <= 200


@pytest.mark.parametrize(
    "tiers", [TierSizes(), TierSizes(table_entries=0, cache_entries=5)]
)
def test_token_counts_match_library_regardless_of_tier_sizes(spark, capsys, tiers):
    documents = [
        *edge_case_documents(),
        (1, "a " * 30),
        (2, "a " * 31),
        (3, "x<|endoftext|>y"),
    ]
    counts_df = count_tokens(
        with_conflicting_columns(table(spark, documents)),
        TOKENIZER,
        limit=30,
        tiers=tiers,
    )
    lengths = [len(library_encoder(TOKENIZER)(text or "")) for _, text in documents]
    expected = [
        (doc_id, len((text or "").encode()), n, n > 30)
        for (doc_id, text), n in zip(documents, lengths)
    ]
    assert_same_rows(counts_df.collect(), expected)
    counts_df.explain()
    assert "Exchange" not in capsys.readouterr().out


def optimal_bin_count(sizes: list[int], capacity: int) -> int:
    """Return the minimum bin count by dynamic programming over subsets, breaking ties by the lowest last-bin load."""
    best = [(1, 0)]
    for subset in range(1, 1 << len(sizes)):
        transitions = [
            (best[subset ^ 1 << n], size)
            for n, size in enumerate(sizes)
            if subset >> n & 1
        ]
        best.append(
            min(
                (bins, load + s) if load + s <= capacity else (bins + 1, s)
                for (bins, load), s in transitions
            )
        )
    return best[-1][0]


def test_bin_completion_is_optimal_even_when_best_fit_is_not():
    rng, improved_count = random.Random(1), 0
    for _ in range(400):
        sizes = [
            rng.randint(*rng.choice([(4, 13), (4, 13), (1, 25)]))
            for _ in range(rng.randint(6, 10))
        ]
        bins, counts = (
            BinCompletion(np.array(sizes), 25, 10**6).solve(),
            np.bincount(sizes, minlength=26).tolist(),
        )
        assert Counter(size for items in bins for size in items) == Counter(sizes)
        assert max(map(sum, bins)) <= 25
        assert lower_bound(counts, 25) <= len(bins) == optimal_bin_count(sizes, 25)
        improved_count += len(bins) < len(best_fit_decreasing(counts, 25))
    assert improved_count > 5


def test_zero_search_budget_falls_back_to_best_fit():
    sizes = np.array([6, 5, 4, 3, 3, 3])
    assert len(BinCompletion(sizes, 12, 0).solve()) == 3
    assert len(BinCompletion(sizes, 12, 100).solve()) == 2


def test_packing_preserves_all_tokens_and_is_near_optimal(spark):
    rng, capacity = random.Random(2), 128
    boundary_docs = [(1000, "a " * (capacity - 1)), (1001, "a " * capacity)]
    documents = [
        *edge_case_documents(),
        *boundary_docs,
        *((n, random_text(rng, rng.randint(1, 70))) for n in range(900)),
    ]
    chunks_df = chunk_documents(
        with_conflicting_columns(table(spark, documents)), TOKENIZER, capacity
    )
    packed_df = pack_chunks(chunks_df, capacity, pieces_per_task=1000)
    sequences = {
        s.sequence_id: np.frombuffer(s.ids, "<u4").tolist()
        for s in assemble_sequences(packed_df).collect()
    }
    actual = [
        (p.doc_id, p.piece, p.start, sequences[p.sequence_id][p.offset :][: p.length])
        for p in packed_df.collect()
    ]
    expected = [
        (doc_id, start // capacity, start, ids[start : start + capacity])
        for doc_id, ids in (
            (doc_id, [*library_encoder(TOKENIZER)(text or ""), 0])
            for doc_id, text in documents
        )
        for start in range(0, len(ids), capacity)
    ]
    assert_same_rows(actual, expected)
    assert max(map(len, sequences.values())) == capacity
    assert len(sequences) <= 1.01 * lower_bound(
        np.bincount([len(ids) for *_, ids in expected]).tolist(), capacity
    )


def test_empty_input_returns_no_counts_or_sequences(spark):
    assert count_tokens(table(spark, []), TOKENIZER).collect() == []
    assert (
        assemble_sequences(
            pack_chunks(chunk_documents(table(spark, []), TOKENIZER))
        ).collect()
        == []
    )
