"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
stages except the last preserve the columns of ``documents``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aforo.llm.batches import unique_column_name
from aforo.llm.chosen_path import ChosenPathConfig, drop_near_duplicates
from aforo.llm.language import fit_language_model, filter_by_language
from aforo.llm.line_templates import drop_recurring_lines
from aforo.llm.packing import pack_documents
from aforo.llm.quality import fit_quality_model, filter_by_quality
from aforo.llm.tables import read_corpus_table
from aforo.llm.tokenization import load_codec
from aforo.sinks.scratch import discard, materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents classified as mostly high quality by a model trained on the ``labels`` table.

    Null and blank texts are dropped. If there are no usable labels, all other documents are kept.
    """
    return filter_by_quality(
        docs, fit_quality_model(docs, read_corpus_table(spark, sf_dir, "labels"))
    )


def filter_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents written mostly in one of the languages present in the ``lang`` column.

    Texts with no letters are dropped. If ``lang`` is null in every row, all documents are kept.
    """
    return filter_by_language(docs, fit_language_model(docs))


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove recurring template lines and drop documents that become blank as a result.

    Each template is kept in the first text containing it, so a large near-duplicate cluster retains
    one complete document. A passage counts as recurring once it appears in two texts, but small
    near-duplicate clusters are left intact so the next stage can drop whole documents. ``n_chars``
    is recomputed for modified texts. Other rows, including null texts, pass through unchanged.
    """
    count_col = unique_column_name(docs, "lines_dropped")
    is_unchanged = F.col(count_col) == 0
    n_chars = F.when(is_unchanged, F.col("n_chars")).otherwise(F.length("text"))
    return (
        drop_recurring_lines(
            docs, keep_first=True, count_as=count_col, leave_to=ChosenPathConfig()
        )
        .filter(is_unchanged | F.col("text").rlike(r"\S"))
        .withColumn("n_chars", n_chars)
        .drop(count_col)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster of exact and near duplicates.

    Identical rows are deduplicated. Rows with a null id or no words are all kept.
    """
    return drop_near_duplicates(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into segments of 2,048-token sequences. A null text emits only a separator."""
    return pack_documents(docs, load_codec()).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality_classifier", filter_quality),
    ("language_id", filter_language),
    ("line_dedup", remove_boilerplate),
    ("ngram_jaccard_join", remove_near_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, materializing each result as Parquet in shared storage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous_docs = docs
        docs = materialize(stage(spark, docs, sf_dir))
        discard(previous_docs)
    return docs
