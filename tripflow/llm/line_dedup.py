"""Remove exact and near-duplicate lines across a corpus, using character-level or word-level edit distance.

Near duplicates are found by a deletion-neighbourhood join. A *variant* of a line has ``max_edits`` gaps, each of
which deletes one character or none, and its hash includes the gap positions. Two lines are within the maximum edit
distance if and only if they share a variant. All lines that share a variant are therefore near duplicates of each
other, and each only needs to be verified against the earliest one rather than pairwise.

A line has far more variants than characters, so two lossless pruning steps run first. Exact duplicates are reduced
to their first occurrence. Then, because ``max_edits`` edits leave one of ``max_edits + 1`` segments intact, a line
that shares no segment with another cannot have a near duplicate and needs no variants.

Word-level edits use the same join: each line is included a second time, as a sequence of words instead of
characters.
"""

from collections.abc import Callable, Iterator
from functools import partial
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tripflow.llm.documents import (
    DOCUMENT_KEY,
    DOCUMENT_KEY_BYTES,
    select_keyed_texts,
    unnest_documents,
    nest_documents,
)
from tripflow.llm.tasks import Batches, map_batches, splitmix64
from tripflow.operators.id_filter import prefilter_by_ids
from tripflow.operators.keyed import BYTES_PER_ID, null_safe_join, stage_lookup_table
from tripflow.sources.scratch import release_staged, staged

# The units of edit distance: a line's characters, or its UTF-8 encoded words.
Units = str | tuple[bytes, ...]

# Identifies a line's position, and defines the sort order that determines the first occurrence.
_LINE_KEY = [*DOCUMENT_KEY, "line_no"]
# Two independent 64-bit hashes, used as the key instead of the line's text.
_HASH_COLUMNS = ["line_hash", "check_hash"]

_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)
_VARIANTS_PER_BATCH = 2**18
# Size of an array element that is a struct of two small fields.
_LINE_LOOKUP_BYTES = 32


def remove_repeated_lines(
    documents: DataFrame,
    max_edits: int = 1,
    min_chars: int = 16,
    max_word_edits: int = 1,
    min_words: int = 10,
) -> DataFrame:
    """Remove the lines found by ``find_repeated_lines`` from each ``text``, and add ``n_lines`` and ``n_removed``.

    The remaining lines keep their order and a null text stays null. ``n_lines`` is the count before removal, and is
    0 for a null or empty text. The package's rules on duplicate rows, other columns and empty tables apply.
    """
    duplicates = find_repeated_lines(
        documents, max_edits, min_chars, max_word_edits, min_words
    )
    removals = duplicates.groupBy(*DOCUMENT_KEY).agg(
        F.collect_set("line_no").alias("gone")
    )
    joined = null_safe_join(
        nest_documents(documents),
        stage_lookup_table(removals, DOCUMENT_KEY_BYTES + 4 * F.size("gone")),
        DOCUMENT_KEY,
        "left",
    )
    text = F.col("document.text").cast("string")

    def rebuild_text(lines: Column) -> Column:
        retained_line_nos = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), "gone"
        )
        return F.array_join(
            F.transform(retained_line_nos, lambda line_no: lines[line_no]), "\n"
        )

    # Bind the split as a lambda argument so it runs once. A later filter would inline a column and split per line.
    deduplicated_text = F.transform(F.array(F.split(text, "\n")), rebuild_text)[0]
    return unnest_documents(
        joined,
        text=F.when(F.isnull("gone"), text).otherwise(deduplicated_text),
        n_lines=F.when(text != "", F.size(F.split(text, "\n"))).otherwise(0),
        n_removed=F.zeroifnull(F.array_size("gone")),
    )


def find_repeated_lines(
    documents: DataFrame,
    max_edits: int = 1,
    min_chars: int = 16,
    max_word_edits: int = 1,
    min_words: int = 10,
) -> DataFrame:
    """Return the document key and zero-based ``line_no`` of each line that duplicates an earlier one.

    Lines are split on line feeds and ordered by ``doc_id`` (nulls first, ties broken by text hash), then by line
    number. Two lines are duplicates if they are equal, or if both have at least ``min_chars`` characters and their
    Levenshtein distance is at most ``max_edits``; for shorter lines, even one edit is significant. They are also
    duplicates if both have at least ``min_words`` words and at most ``max_word_edits`` words are inserted, deleted
    or replaced. Words are separated by any run of ASCII whitespace. The earlier line may itself be a duplicate.
    Blank lines are treated as formatting and ignored. A line may appear more than once in the result.

    With k edits, a line of n characters or words has about ``(2n) ** k`` variants, so limits above 1 are expensive.
    """
    if not 0 <= max_edits < min_chars:
        raise ValueError("max_edits must be at least 0 and less than min_chars")
    if not 0 <= max_word_edits < min_words:
        raise ValueError("max_word_edits must be at least 0 and less than min_words")
    texts = select_keyed_texts(documents)
    lines = texts.select(
        *DOCUMENT_KEY, F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    )
    hashes = dict(
        zip(_HASH_COLUMNS, [F.xxhash64("line"), F.xxhash64(F.lit(1), "line")])
    )
    lines = (
        lines.filter(F.col("line").rlike(r"\S"))
        .withColumns(hashes)
        .withColumn("chars", F.length("line"))
    )

    words = F.array_remove(F.split("line", r"\s+"), "")
    segments = F.struct(
        _segment_keys(
            F.col("chars"), partial(F.substring, "line"), max_edits, min_chars
        ).alias("of_chars"),
        _segment_keys(
            F.size("words"), partial(F.slice, "words"), max_word_edits, min_words
        ).alias("of_words"),
    )
    distinct_lines = staged(
        lines.withColumn("words", words)
        .select(
            *_HASH_COLUMNS,
            F.struct(*_LINE_KEY).alias("first"),
            segments.alias("segments"),
        )
        .groupBy(*_HASH_COLUMNS)
        .agg(
            F.min("first").alias("first"),
            F.count("*").alias("copies"),
            F.first("segments").alias("segments"),
        )
    )
    candidates = staged(_fetch_lines(_filter_by_shared_segment(distinct_lines), texts))
    near_duplicates = _find_near_duplicates(candidates, max_edits, max_word_edits)

    first_occurrences = stage_lookup_table(
        distinct_lines.filter(F.col("copies") > 1).select(*_HASH_COLUMNS, "first"),
        2 * DOCUMENT_KEY_BYTES,
    )
    exact_duplicates = (
        lines.join(first_occurrences, _HASH_COLUMNS)
        .filter(F.struct(*_LINE_KEY) != F.col("first"))
        .select(*_LINE_KEY)
    )
    duplicates = staged(exact_duplicates.union(near_duplicates), "repeated-lines")
    release_staged(distinct_lines, candidates)
    return duplicates


def _segment_keys(
    length: Column,
    slice_fn: Callable[[Column, Column], Column],
    max_edits: int,
    min_length: int,
) -> Column:
    """Build blocking keys: segment hashes such that any two lines within ``max_edits`` share at least one.

    ``slice_fn`` takes a one-based start and a width. The shorter line's length determines the segment width. Some
    intact segment i is preceded by i edits, so it has shifted by at most i. The last segment is aligned to the end.
    """
    keys = []
    for length_diff in range(max_edits + 1):
        shorter_length = length - length_diff
        width = F.floor(shorter_length / (max_edits + 1)).cast("int")
        starts = [
            (i, i * width + shift + 1)
            for i in range(max_edits)
            for shift in range(-i, i + 1)
        ]
        for segment_no, start in [*starts, (max_edits, length - width + 1)]:
            # Clamp the start: only an empty segment can start before the line, but slice still rejects it.
            keys.append(
                F.xxhash64(
                    shorter_length,
                    F.lit(segment_no),
                    slice_fn(F.greatest(start, F.lit(1)), width),
                )
            )
    return F.when((length >= min_length) & F.lit(max_edits > 0), F.array(*keys))


def _filter_by_shared_segment(distinct_lines: DataFrame) -> DataFrame:
    def explode_segments(field: str, by_words: bool) -> DataFrame:
        return distinct_lines.select(
            "first.*",
            F.lit(by_words).alias("by_words"),
            F.explode(field).alias("segment"),
        )

    segments = explode_segments("segments.of_chars", False).union(
        explode_segments("segments.of_words", True)
    )
    shared_segments = (
        segments.groupBy("segment").count().filter(F.col("count") > 1).select("segment")
    )
    return segments.join(
        stage_lookup_table(shared_segments, BYTES_PER_ID), "segment", "left_semi"
    )


def _fetch_lines(line_keys: DataFrame, texts: DataFrame) -> DataFrame:
    """Fetch the lines identified by ``line_keys``. Documents that contain none of them are not shuffled.

    A line requested at both word and character level produces two rows, each with its own ``line_hash``.
    """
    lookup = line_keys.groupBy(*DOCUMENT_KEY).agg(
        F.collect_set(F.struct("line_no", "by_words")).alias("wanted")
    )
    lookup = stage_lookup_table(
        lookup, DOCUMENT_KEY_BYTES + _LINE_LOOKUP_BYTES * F.size("wanted")
    )
    non_null_id = F.zeroifnull("doc_id").alias("some_id")
    matched_documents = null_safe_join(
        prefilter_by_ids(texts.select("*", non_null_id), lookup.select(non_null_id)),
        lookup,
        DOCUMENT_KEY,
    )
    line_structs = F.transform(
        "wanted",
        lambda entry: entry.withField("line", F.col("lines")[entry["line_no"]]),
    )
    matched_lines = matched_documents.withColumn("lines", F.split("text", "\n")).select(
        *DOCUMENT_KEY, F.inline(line_structs)
    )
    line_hash = F.xxhash64("line", "by_words").alias("line_hash")
    return matched_lines.select(
        line_hash, F.struct(*_LINE_KEY).alias("first"), "line", "by_words"
    ).distinct()


def _find_near_duplicates(
    candidates: DataFrame, max_edits: int, max_word_edits: int
) -> DataFrame:
    """Match candidates on variant hash, and verify each line against the earliest line with the same variant."""
    bounds = {False: max_edits, True: max_word_edits}
    repartitioned = candidates.repartition(
        int(candidates.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        "line_hash",
    )
    variants = map_batches(
        repartitioned.drop("first"),
        partial(_generate_variant_rows, bounds),
        "variant long, line_hash long",
    )
    variant_window = Window.partitionBy("variant")
    shared_variants = variants.withColumn(
        "lines", F.count("*").over(variant_window)
    ).filter(F.col("lines") > 1)
    matches = shared_variants.join(candidates.select("line_hash", "first"), "line_hash")
    matches = matches.withColumn(
        "earliest",
        F.min(F.struct("first", "line_hash")).over(variant_window)["line_hash"],
    )
    hash_pairs = (
        matches.filter(F.col("line_hash") != F.col("earliest"))
        .select("line_hash", "earliest")
        .distinct()
    )
    earlier_lines = candidates.selectExpr(
        "line_hash AS earliest", "first AS earlier_place", "line AS earlier_line"
    )
    line_pairs = (
        hash_pairs.join(candidates, "line_hash")
        .join(earlier_lines, "earliest")
        .filter("earlier_place < first")
    )

    def verify_pairs(batches: Batches) -> Batches:
        for batch in batches:
            rows = zip(
                *(
                    batch[name].to_pylist()
                    for name in ("line", "earlier_line", "by_words")
                )
            )
            is_match = [
                is_within_edit_distance(
                    _to_edit_units(a, by_words),
                    _to_edit_units(b, by_words),
                    bounds[by_words],
                )
                for a, b, by_words in rows
            ]
            yield batch.select(_LINE_KEY).filter(pa.array(is_match, pa.bool_()))

    schema = "doc_id long, text_hash long, line_no int"
    return map_batches(
        line_pairs.select("first.*", "line", "earlier_line", "by_words"),
        verify_pairs,
        schema,
    )


def _to_edit_units(line: str, by_words: bool) -> Units:
    # Unlike str.split, bytes.split uses exactly the same whitespace characters as Spark's regular expressions.
    return tuple(line.encode().split()) if by_words else line


def is_within_edit_distance(a: Units, b: Units, max_edits: int) -> bool:
    """Check that the Levenshtein distance is at most ``max_edits``. Runs in linear time, unlike Spark's function."""
    if a == b or not max_edits:
        return a == b
    prefix_length = len(commonprefix([a, b]))
    return any(
        is_within_edit_distance(
            a[prefix_length + i :], b[prefix_length + j :], max_edits - 1
        )
        for i, j in ((1, 1), (0, 1), (1, 0))
    )


def _generate_variant_rows(bounds: dict[bool, int], batches: Batches) -> Batches:
    key_arrays, line_hashes, row_count = [], [], 0

    def build_batch() -> pa.RecordBatch:
        return pa.record_batch(
            {
                "variant": np.concatenate(key_arrays),
                "line_hash": np.repeat(line_hashes, [*map(len, key_arrays)]),
            }
        )

    for batch in batches:
        for line_hash, line, by_words in zip(
            *(batch[name].to_pylist() for name in ("line_hash", "line", "by_words"))
        ):
            for variant_keys in variant_hashes(
                _to_edit_units(line, by_words), bounds[by_words]
            ):
                key_arrays.append(variant_keys)
                line_hashes.append(line_hash)
                if (row_count := row_count + len(variant_keys)) >= _VARIANTS_PER_BATCH:
                    yield build_batch()
                    key_arrays, line_hashes, row_count = [], [], 0
    if row_count:
        yield build_batch()


def variant_hashes(line: Units, n_gaps: int) -> Iterator[np.ndarray]:
    """Yield the polynomial hashes of all variants of a line, treating a gap as a character or word of value 0.

    Prefix sums give each hash in constant time. A gap that deletes nothing shifts the suffix one position to the
    right, which multiplies its contribution by the base.
    """
    if isinstance(line, str):
        unit_hashes = splitmix64(np.frombuffer(line.encode("utf-32-le"), np.uint32))
    else:
        unit_hashes = np.fromiter(map(xxh3_64_intdigest, line), np.uint64, len(line))
    prefix_sums = np.zeros(len(line) + 1, np.uint64)
    np.cumsum(
        unit_hashes * np.cumprod(np.full(len(line), _HASH_BASE)), out=prefix_sums[1:]
    )

    def insert_gaps(
        prefix_hash: np.ndarray, remaining_sums: np.ndarray, remaining_gaps: int
    ) -> Iterator[np.ndarray]:
        prefix_hashes = prefix_hash + (remaining_sums - remaining_sums[:1])
        suffix_hashes = remaining_sums[-1:] - remaining_sums
        if remaining_gaps == 1:
            yield np.concatenate(
                [
                    prefix_hashes[:-1] + suffix_hashes[1:],
                    prefix_hashes + suffix_hashes * _HASH_BASE,
                ]
            ).view(np.int64)
            return
        for i in range(len(remaining_sums)):
            yield from insert_gaps(
                prefix_hashes[i : i + 1],
                remaining_sums[i:] * _HASH_BASE,
                remaining_gaps - 1,
            )
            if i + 1 < len(remaining_sums):
                yield from insert_gaps(
                    prefix_hashes[i : i + 1],
                    remaining_sums[i + 1 :],
                    remaining_gaps - 1,
                )

    return insert_gaps(prefix_sums[:1], prefix_sums, n_gaps)
