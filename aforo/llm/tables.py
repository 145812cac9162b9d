"""Helpers for reading corpus tables, identifying documents and assigning holdout folds."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aforo.llm.batches import quoted_col, text_of


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``embeddings`` or ``conversations``."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, equals ``fold``.

    A null ``doc_id`` belongs to no fold.
    """
    checksum = F.crc32(F.col("doc_id").cast("string").cast("binary"))
    return (checksum % num_folds).eqNullSafe(fold)


def document_identity(text_col: str, key_col: str) -> list[Column]:
    """Return the integer key and a text hash that distinguishes rows with the same key."""
    return [
        quoted_col(key_col).cast("long").alias("id"),
        F.xxhash64(text_of(text_col)).alias("version"),
    ]


def select_keyed_texts(docs: DataFrame, text_col: str, key_col: str) -> DataFrame:
    """Select ``id``, ``version`` and a non-null ``text`` column."""
    return docs.select(
        *document_identity(text_col, key_col), text_of(text_col).alias("text")
    )
