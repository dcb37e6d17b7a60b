"""Small corpora for tests. All text is synthetic."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripflow.sources.tables import create_local_df

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "text_hash document line lines gone first node component kept fingerprint parts names gaps kind value size shard "
    "slot partition rank segment term quality toxic keep host path length offset n_tokens n_removed item_id a.b"
).split()


def table(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "doc_id long, text string",
) -> DataFrame:
    return create_local_df(spark, rows, StructType.fromDDL(schema))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *(
            F.lit("stray").alias(name)
            for name in CONFLICTING_COLUMNS
            if name not in df.columns
        ),
    )


def random_text(rng: random.Random, n_words: int) -> str:
    syllables = "an ber co dé el fo ga hi is ju ka lo mü ne or pa qui ra su to".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def edge_case_documents(first_id: int = 10_000) -> list[tuple]:
    """Return documents covering null, empty, blank and very long texts, duplicate rows, duplicate ids and null ids."""
    rng = random.Random(0)
    duplicate_row = (first_id, random_text(rng, 30))
    texts = [
        None,
        "",
        " \n\t ",
        "İ ẞ ǅ 😀\u00a0x\u2003y e\u0301",
        random_text(rng, 70_000),
        "z" * 5000,
    ]
    duplicate_id_rows = [
        (first_id + 1, random_text(rng, 20)),
        (first_id + 1, random_text(rng, 20)),
        (None, random_text(rng, 20)),
        (None, None),
    ]
    return [
        duplicate_row,
        duplicate_row,
        *duplicate_id_rows,
        *enumerate(texts, first_id + 2),
    ]


def reference_components(
    n_nodes: int, edges: Iterable[tuple[int, int]]
) -> list[set[int]]:
    """Return the connected component of each node in ``range(n_nodes)``."""
    components = [{node} for node in range(n_nodes)]
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            for member in merged:
                components[member] = merged
    return components
