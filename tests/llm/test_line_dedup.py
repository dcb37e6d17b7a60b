import random
import re
from itertools import product

import numpy as np
import pytest

from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    edge_case_documents,
    random_text,
    table,
    with_conflicting_columns,
)
from tripflow.llm.line_dedup import (
    remove_repeated_lines,
    find_repeated_lines,
    variant_hashes,
    is_within_edit_distance,
)
from tripflow.operators import keyed


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b):
            row.append(min(prev_row[j + 1] + 1, row[j] + 1, prev_row[j] + (x != y)))
    return row[-1]


def apply_random_edits(rng: random.Random, line: str) -> str:
    for _ in range(rng.randint(0, 3)):
        position = rng.randint(0, len(line))
        line = (
            line[:position]
            + rng.choice(["", "a", "é", "😀"])
            + line[position + rng.randint(0, 1) :]
        )
    return line


@pytest.mark.parametrize("edits", [1, 2])
def test_lines_share_variant_hash_iff_within_edit_distance(edits):
    lines = [
        "".join(letters)
        for length in range(6)
        for letters in product("aé", repeat=length)
    ]
    hashes = {
        line: set(np.concatenate([*variant_hashes(line, edits)])) for line in lines
    }
    for a, b in product(lines, repeat=2):
        assert (
            bool(hashes[a] & hashes[b])
            == is_within_edit_distance(a, b, edits)
            == (edit_distance(a, b) <= edits)
        ), (a, b)


@pytest.mark.parametrize(
    ("edits", "broadcast_limit"), [(0, 10**6), (1, -1), (2, 10**6)]
)
def test_character_level_dedup_matches_brute_force(
    spark, monkeypatch, edits, broadcast_limit
):
    monkeypatch.setattr(keyed, "BROADCAST_LIMIT_BYTES", broadcast_limit)
    rng = random.Random(edits)
    base_lines = ["", " ", *(random_text(rng, rng.randint(1, 4)) for _ in range(40))]
    documents = [
        (
            n,
            "\n".join(
                apply_random_edits(rng, rng.choice(base_lines)) for _ in range(5)
            ),
        )
        for n in range(50)
    ]
    expected, seen = [], []
    for doc_id, text in documents:
        retained_lines = []
        for line in text.split("\n"):
            near_duplicate_flags = (
                min(len(line), len(other)) >= 6 and edit_distance(line, other) <= edits
                for other in seen
            )
            retained_lines += (
                []
                if line.strip() and (line in seen or any(near_duplicate_flags))
                else [line]
            )
            seen.append(line)
        expected.append((doc_id, "\n".join(retained_lines), 5, 5 - len(retained_lines)))
    rng.shuffle(documents)
    assert_same_rows(
        remove_repeated_lines(table(spark, documents), edits, min_chars=6).collect(),
        expected,
    )


def test_defaults_remove_lines_of_ten_or_more_words_within_one_word_edit(spark):
    # The sentences and their edited variants are synthetic.
    line = "the night ferry leaves the old harbour at nine every single evening"
    short_line = "the morning train stops at every little village here"
    near_duplicates = [
        line.replace("old", "northern"),
        line.replace("night ", ""),
        f"{line} sharp",
        line.replace(" ", " \t"),
    ]
    distinct_lines = [
        line.replace("leaves", "reaches").replace("nine", "eleven"),
        short_line.replace("little", "sleepy"),
    ]
    documents = [
        (1, f"{line}\n{short_line}"),
        (2, "\n".join(near_duplicates + distinct_lines)),
    ]
    expected = [(*documents[0], 2, 0), (2, "\n".join(distinct_lines), 6, 4)]
    assert_same_rows(remove_repeated_lines(table(spark, documents)).collect(), expected)


@pytest.mark.parametrize(
    ("word_edits", "min_words", "broadcast_limit"), [(1, 4, -1), (2, 3, 10**6)]
)
def test_word_level_dedup_matches_brute_force(
    spark, monkeypatch, word_edits, min_words, broadcast_limit
):
    # The lines and their edits are synthetic.
    monkeypatch.setattr(keyed, "BROADCAST_LIMIT_BYTES", broadcast_limit)
    rng = random.Random(word_edits)

    def apply_random_word_edits(words: list[str]) -> str:
        for _ in range(rng.randint(0, 3)):
            position = rng.randint(0, len(words))
            words[position : position + rng.randint(0, 1)] = rng.choice(
                [[], ["é😀"], ["x\u00a0y"], [random_text(rng, 1)]]
            )
        return rng.choice(["", " "]) + rng.choice([" ", " ", "\t", " \x0b\f\r"]).join(
            words
        )

    def is_duplicate(a: str, b: str) -> bool:
        words_a, words_b = (re.findall(r"\S+", line, re.ASCII) for line in (a, b))
        is_word_match = (
            min(len(words_a), len(words_b)) >= min_words
            and edit_distance(words_a, words_b) <= word_edits
        )
        return (
            a == b
            or is_word_match
            or (
                min(len(a), len(b)) >= 6
                and abs(len(a) - len(b)) <= 1
                and edit_distance(a, b) <= 1
            )
        )

    base_lines = [random_text(rng, rng.randint(2, 12)) for _ in range(30)]
    lines = [
        apply_random_word_edits(rng.choice(base_lines).split()) for _ in range(200)
    ]
    documents = [(n, "\n".join(lines[5 * n : 5 * n + 5])) for n in range(40)]
    expected = {
        divmod(n, 5)
        for n, a in enumerate(lines)
        if a.strip() and any(is_duplicate(a, b) for b in lines[:n])
    }
    rng.shuffle(documents)
    duplicates_df = find_repeated_lines(
        table(spark, documents),
        min_chars=6,
        max_word_edits=word_edits,
        min_words=min_words,
    )
    assert {(row.doc_id, row.line_no) for row in duplicates_df.collect()} == expected


def test_removes_long_near_duplicate_and_preserves_edge_case_rows_and_extra_columns(
    spark,
):
    documents = edge_case_documents()
    longest_text = max((text or "" for _, text in documents), key=len)
    input_df = with_conflicting_columns(
        table(
            spark,
            [*documents, (20_000, f"new\n{longest_text[:999]}#{longest_text[999:]}")],
        )
    )
    result_df = remove_repeated_lines(input_df)
    assert result_df.columns == [*input_df.columns, "n_lines"]
    expected = [*((*row, 0, "stray") for row in documents), (20_000, "new", 1, "stray")]
    assert_same_rows(
        result_df.select("doc_id", "text", "n_removed", "lines").collect(), expected
    )


def test_document_with_many_lines_can_be_filtered_after_dedup(spark):
    text = "\n".join(map(str, range(50_000)))
    deduped_df = remove_repeated_lines(table(spark, [(1, f"{text}\n7")])).filter(
        "text RLIKE '9'"
    )
    assert deduped_df.collect() == [(1, text, 50_001, 1)]


def test_empty_input_returns_no_rows_and_invalid_edit_limits_raise(spark):
    assert remove_repeated_lines(table(spark, [])).collect() == []
    with pytest.raises(ValueError, match="max_edits"):
        remove_repeated_lines(table(spark, []), max_edits=-1)
    with pytest.raises(ValueError, match="max_word_edits"):
        remove_repeated_lines(table(spark, []), max_word_edits=10)
