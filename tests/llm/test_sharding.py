import random
from itertools import groupby

from tests.comparing import assert_same_rows
from tests.llm.corpora import edge_case_documents, table, with_conflicting_columns
from tripflow.llm.sharding import assign_shards, write_shards


def assert_balanced_shards(rows: list, n_shards: int) -> None:
    rows = sorted(rows, key=lambda row: (row.shard, row.slot))
    sort_keys = [(row.doc_id is not None, row.doc_id) for row in rows]
    assert sort_keys == sorted(sort_keys)
    sizes = [len((row.text or "").encode()) + 16 for row in rows]
    byte_offset = 0
    for row, size in zip(rows, sizes):
        assert row.shard == (2 * byte_offset + size) * n_shards // (2 * sum(sizes))
        byte_offset += size
    for _, shard_rows in groupby(rows, lambda row: row.shard):
        assert all(row.slot == slot for slot, row in enumerate(shard_rows))


def test_written_shards_are_contiguous_balanced_and_complete(spark, tmp_path):
    rng = random.Random(8)
    documents = [
        (rng.randrange(-(2**63), 2**63), "é" * int(rng.expovariate(0.01)))
        for _ in range(1000)
    ]
    rows = write_shards(table(spark, documents), str(tmp_path / "shards"), 7).collect()
    assert_same_rows([(row.doc_id, row.text) for row in rows], documents)
    assert_balanced_shards(rows, 7)
    assert sorted(path.name for path in (tmp_path / "shards").glob("shard=*")) == [
        f"shard={n}" for n in range(7)
    ]


def test_sharding_of_edge_case_rows_and_hot_key_is_independent_of_partitioning(spark):
    documents = [*edge_case_documents(), *((5, str(n % 90)) for n in range(200))]
    input_df = with_conflicting_columns(table(spark, documents))
    rows = assign_shards(input_df, 300).collect()
    assert_balanced_shards(rows, 300)
    assert_same_rows(
        [(row.doc_id, row.text, row.size) for row in rows],
        [(*row, "stray") for row in documents],
    )
    assert_same_rows(
        assign_shards(input_df.repartition(3), 300, partition_bytes=20_000).collect(),
        rows,
    )


def test_empty_input_produces_no_shards(spark, tmp_path):
    assert write_shards(table(spark, []), str(tmp_path / "shards"), 4).collect() == []
