"""Queries that run each operator with production parameters on its full input table in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm.chats import format_chats
from tripflow.llm.decontamination import compute_contamination
from tripflow.llm.documents import text_or_empty
from tripflow.llm.embedding_dedup import cluster_embeddings
from tripflow.llm.inverted_index import PositionalIndex
from tripflow.llm.line_dedup import remove_repeated_lines
from tripflow.llm.packing import chunk_documents, pack_chunks
from tripflow.llm.quality import classify_quality
from tripflow.llm.sharding import document_size, write_shards
from tripflow.llm.simhash import cluster_by_simhash
from tripflow.llm.surrogates import derive_corpus_key, pseudonymise
from tripflow.llm.tables import read_corpus_table
from tripflow.llm.token_counts import count_tokens
from tripflow.sources.scratch import create_scratch_folder

TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048
SHINGLE_WORDS, MAX_BIT_DISTANCE = 3, 3
WINDOW_WORDS = 10
SHARDS = 40
# Spark redacts a config value from its logs if the key contains "secret".
SURROGATE_KEY_SETTING = "spark.tripflow.surrogates.secret"


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text without the lines within one character or word edit of an earlier line."""
    deduplicated = remove_repeated_lines(
        read_corpus_table(spark, data_dir, "documents")
    )
    return deduplicated.select("doc_id", "text", "n_lines", "n_removed")


def build_packing_plan(documents: DataFrame) -> DataFrame:
    """Assign each document chunk a position in a 2,048-token sequence, replacing its token ids with a checksum."""
    chunks = chunk_documents(documents, TOKENIZER, SEQUENCE_TOKENS)
    return pack_chunks(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``build_packing_plan`` on all documents."""
    return build_packing_plan(read_corpus_table(spark, data_dir, "documents"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the sequence length."""
    return count_tokens(
        read_corpus_table(spark, data_dir, "documents"), TOKENIZER, SEQUENCE_TOKENS
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate cluster."""
    clusters = cluster_by_simhash(
        read_corpus_table(spark, data_dir, "documents"), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return clusters.drop("text_hash")


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with personal data (PII) replaced by surrogates.

    The key is read from the ``spark.tripflow.surrogates.secret`` config, falling back to ``derive_corpus_key``.
    """
    documents = read_corpus_table(spark, data_dir, "documents")
    key = spark.conf.get(SURROGATE_KEY_SETTING, None) or derive_corpus_key(documents)
    return pseudonymise(documents, key).select(
        "doc_id", "text", "n_entities", "entities"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's ``keep`` flag with its quality and toxicity probabilities."""
    scored = classify_quality(
        *(read_corpus_table(spark, data_dir, name) for name in ("documents", "labels"))
    )
    leading_columns = ["doc_id", "keep", "quality", "toxic"]
    return scored.select(
        *leading_columns, *scored.drop(*leading_columns, "text_hash").columns
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by ten-word windows of benchmark items, and hash the matched item ids."""
    index = PositionalIndex.build(read_corpus_table(spark, data_dir, "documents"))
    return compute_contamination(
        index, read_corpus_table(spark, data_dir, "benchmark"), WINDOW_WORDS
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to 40 shards of roughly equal byte size, and return a manifest of their contents.

    ``grown_shard`` is null because shards are balanced by bytes, so adding a shard moves every boundary.
    """
    path = f"{create_scratch_folder(spark, 'shards')}/documents"
    return write_shards(
        read_corpus_table(spark, data_dir, "documents"), path, SHARDS
    ).select(
        "doc_id",
        document_size().alias("size"),
        F.crc32(text_or_empty().cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format conversations as text with training spans, dropping duplicates and prefixes of other conversations."""
    return format_chats(read_corpus_table(spark, data_dir, "conversations"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's links at a cosine similarity of at least 0.95, and the smallest id in its cluster."""
    return cluster_embeddings(read_corpus_table(spark, data_dir, "embeddings"))
