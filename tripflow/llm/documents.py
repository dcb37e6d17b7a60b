"""Document keys that let operators work on narrow rows without shuffling the text."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.operators.keyed import null_safe_join, stage_lookup_table

DOCUMENT_KEY = ["doc_id", "text_hash"]
# Size of one key in a broadcast hash table.
DOCUMENT_KEY_BYTES = 96


def text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def key_columns() -> list[Column]:
    return [
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
    ]


def select_keyed_texts(documents: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select the document key, a non-null ``text`` and any extra columns."""
    return documents.select(
        *key_columns(), text_or_empty().alias("text"), *extra_columns
    )


def nest_documents(documents: DataFrame) -> DataFrame:
    """Select the key and nest all input columns in a ``document`` struct to avoid collisions with working columns."""
    return documents.select(*key_columns(), F.struct("*").alias("document"))


def unnest_documents(nested: DataFrame, **result_columns: Column) -> DataFrame:
    """Flatten the ``document`` struct, adding ``result_columns`` or overwriting columns of the same name."""
    document = F.col("document")
    for name, value in result_columns.items():
        document = document.withField(name, value)
    return nested.select(document.alias("document")).select("document.*")


def exclude_documents(documents: DataFrame, rejected: DataFrame) -> DataFrame:
    """Return the documents whose key is not in ``rejected``."""
    return unnest_documents(
        null_safe_join(
            nest_documents(documents),
            stage_lookup_table(rejected.select(*DOCUMENT_KEY), DOCUMENT_KEY_BYTES),
            DOCUMENT_KEY,
            "left_anti",
        )
    )
