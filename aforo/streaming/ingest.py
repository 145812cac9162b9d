"""Streaming ingestion and deduplication of pages and records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aforo.functions.columns import fingerprint
from aforo.functions.json_text import parse_records, quote_numbers
from aforo.operators.dedup import last_per_key
from aforo.schemas import CAPACITY, CAPACITY_DATASET, RESPONSES
from aforo.sinks.restartable import BATCH, BatchTable
from aforo.sources.pages import HTTP_OK, PAGE_KEY, is_page
from aforo.sources.tables import stream_table
from aforo.streaming.job import StreamJob, cached, with_running_totals

# The salt is part of the state key, so changing this requires a new checkpoint.
_DEDUP_SALT_BUCKETS = 1024


class PageIngest(StreamJob):
    """Stores each page with the records of its earliest valid response.

    The state store tracks each page's minimum request id, so duplicate fetches are skipped. A late
    response is written only if its request id is lower, and then supersedes the stored one.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, location: str | None = None):
        super().__init__(spark, location)
        self._pages = BatchTable(
            spark,
            f"{self.location}/pages",
            "dataset string, download_id bigint, page_offset bigint, request_id bigint, "
            "fetched_at timestamp_ntz, records array<map<string,string>>, registros bigint",
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        successful_df = stream_df.filter(is_page() & (F.col("http_status") == HTTP_OK))
        # Use explode to drop malformed bodies; a filter would parse the valid ones twice.
        valid_records = F.explode(
            F.array_compact(F.array(parse_records(quote_numbers("response_body"))))
        )
        responses_df = successful_df.select(
            *PAGE_KEY, "request_id", "fetched_at", valid_records.alias("records")
        )
        return with_running_totals(responses_df, PAGE_KEY, earliest=F.min("request_id"))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as cached_df:
            earliest_ids_df = cached_df.selectExpr("earliest AS request_id").dropna()
            new_pages_df = cached_df.drop("earliest").join(
                earliest_ids_df, "request_id", "left_semi"
            )
            output_df = new_pages_df.withColumn(
                "registros", F.size("records").cast("bigint")
            )
            self._pages.write(output_df, batch_id)

    def result(self) -> DataFrame:
        return last_per_key(self._pages.read().drop("records"), PAGE_KEY, BATCH).drop(
            BATCH
        )

    def records(self) -> DataFrame:
        """Return one row per stored ``record`` (a string map) with its ``position`` in the page."""
        current_pages_df = self._pages.read().join(
            self.result(), [*PAGE_KEY, "request_id"], "left_semi"
        )
        return current_pages_df.select(
            *PAGE_KEY, F.posexplode("records").alias("position", "record")
        )


class RecordDeduplication(StreamJob):
    """Deduplicates capacity records by value, storing each the first time it is seen.

    The state store holds fingerprints rather than full records. Spark's streaming deduplication
    shuffles all duplicates of a record to one task, so a salted pass runs first to limit skew.
    """

    def __init__(self, spark: SparkSession, location: str | None = None):
        super().__init__(spark, location)
        columns_ddl = ", ".join(f"{name} string" for name in CAPACITY_DATASET.columns)
        schema = f"{CAPACITY.key} bigint, {columns_ddl}"
        self._records = BatchTable(spark, f"{self.location}/records", schema)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        fingerprint_cols = fingerprint(CAPACITY_DATASET.columns)
        return (
            stream_df.drop("fecha_carga")
            .withColumns(
                {
                    **fingerprint_cols,
                    "salt": F.pmod(F.hash(CAPACITY.key), _DEDUP_SALT_BUCKETS),
                }
            )
            .dropDuplicates([*fingerprint_cols, "salt"])
            .dropDuplicates(list(fingerprint_cols))
            .drop(*fingerprint_cols, "salt")
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._records.write(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self._records.read().drop(BATCH)


def stream_page_ingest(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Incrementally ingest fetched source pages and return the stored pages.

    Pages from incomplete downloads are included. The result has one row per page, with the id of
    the retained request and its record count.
    """
    return PageIngest(spark, location).catch_up(
        stream_table(spark, data_dir, RESPONSES)
    )


def stream_dedup_capacity(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Ingest capacity records, deduplicating against the stream's full history.

    Records are duplicates if all their source columns match. Which duplicate's id is kept is
    nondeterministic.
    """
    return RecordDeduplication(spark, location).catch_up(
        stream_table(spark, data_dir, CAPACITY)
    )
