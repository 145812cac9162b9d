"""Reconstruct datasets from the landed responses of a paginated source.

The landing table has one row per request, including retries, duplicate fetches and interrupted
downloads. Each body is parsed once and the result is materialized. Page selection then runs on a
narrow index with one row per page. The records, which make up nearly all of the data volume, are
only joined to that index on their unique request id. Responses that were parsed at landing time
are read in place.
"""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, StructField, StructType

from aforo.functions.columns import total
from aforo.functions.json_text import parse_records, quote_numbers
from aforo.operators.joins import lookup_join
from aforo.operators.ordering import add_exclusive_prefix_sum
from aforo.operators.sizing import materialize_if_large, spread
from aforo.schemas import DATASETS, INT, RESPONSES, TEXT
from aforo.sinks.scratch import materialize, materialize_with_metrics
from aforo.sources.tables import read_table, table_path

COUNT, PAGE = "count", "page"
HTTP_OK = 200
DOWNLOAD_KEY = ["dataset", "download_id"]
PAGE_KEY = [*DOWNLOAD_KEY, "page_offset"]
PLAIN_FIELDS = "plain_fields"

_IS_PARSED = "is_parsed"


def is_page() -> Column:
    return (F.col("request_kind") == PAGE) & F.col("page_offset").isNotNull()


def _parse_successful_response() -> Column:
    return F.when(
        F.col("http_status") == HTTP_OK, parse_records(quote_numbers("response_body"))
    )


def _distinct_record_keys(records_col: str) -> Column:
    return F.array_distinct(F.flatten(F.transform(records_col, F.map_keys)))


def _records_type(columns: Iterable[str]) -> ArrayType:
    return ArrayType(StructType([StructField(name, TEXT) for name in columns]))


def parse_for_landing(attempts_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add the parsed columns that staging needs, so it does not have to reread response bodies.

    The ``parsed`` records contain only ``columns``, while ``fields`` lists every key received.
    Bodies with ``plain_fields`` set are parsed directly into structs. All others fall back to the
    slower, strict parser used by ``parse_responses``.
    """

    def to_struct(record: Column) -> Column:
        return F.struct(*(record[name].alias(name) for name in columns))

    is_plain = F.isnotnull(PLAIN_FIELDS)
    plain_records = F.from_json("response_body", _records_type(columns))
    return (
        attempts_df.withColumn("_maps", F.when(~is_plain, _parse_successful_response()))
        .withColumn(
            "parsed",
            F.when(is_plain, plain_records).otherwise(F.transform("_maps", to_struct)),
        )
        .withColumn("parsed_records", F.array_size("parsed"))
        .withColumn("fields", F.coalesce(PLAIN_FIELDS, _distinct_record_keys("_maps")))
        .withColumn(_IS_PARSED, F.lit(True))
        .drop("_maps")
    )


def read_for_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landing table, with the ``parse_for_landing`` columns if every row has them."""
    raw_df = read_table(spark, data_dir, RESPONSES)
    column_names = dict.fromkeys(
        name for dataset in DATASETS for name in dataset.columns
    )
    schema = (
        StructType(list(RESPONSES.schema))
        .add("parsed", _records_type(column_names))
        .add("parsed_records", INT)
        .add("fields", ArrayType(TEXT))
        .add(_IS_PARSED, BooleanType())
    )
    parsed_df = spark.read.schema(schema).parquet(table_path(data_dir, RESPONSES))
    return parsed_df if parsed_df.filter(F.isnull(_IS_PARSED)).isEmpty() else raw_df


def _select_response_metadata(parsed_df: DataFrame, count_text: Column) -> DataFrame:
    return parsed_df.select(
        *DOWNLOAD_KEY,
        "request_id",
        "request_kind",
        "parsed",
        F.when(is_page(), F.col("page_offset")).alias("page_offset"),
        F.col("parsed_records").alias("records"),
        "fields",
        count_text.alias("count_text"),
    )


def parse_responses(responses: DataFrame) -> DataFrame:
    """Return each response with its ``parsed`` records, their count (``records``) and ``fields``.

    These are null unless the response is valid: HTTP 200 with a JSON array of objects.
    """
    parsed_df = spread(responses, "request_id").withColumn(
        "parsed", _parse_successful_response()
    )
    metadata_cols = {
        "parsed_records": F.array_size("parsed"),
        "fields": _distinct_record_keys("parsed"),
    }
    return _select_response_metadata(
        parsed_df.withColumns(metadata_cols), F.get("parsed", 0)[COUNT]
    )


def _materialize_pages(responses: DataFrame) -> DataFrame:
    """Parse and materialize page responses for reuse, unless they were parsed at landing time."""
    pages_df = responses.filter(is_page())
    if _IS_PARSED in pages_df.columns:
        return _select_response_metadata(pages_df, F.lit(None).cast(TEXT))
    return materialize(parse_responses(pages_df))


def build_page_index(responses: DataFrame) -> DataFrame:
    """Aggregate ``parse_responses`` output to one row per page, using its earliest valid response.

    ``request_id``, ``records`` and ``fields`` are null for pages with no valid response. Each
    download's non-page requests are grouped into one extra row with a null ``page_offset``, whose
    ``announced`` column holds the record count reported by the source.
    """
    is_valid = F.col("records").isNotNull()
    page_request_id = F.when(
        is_valid & F.col("page_offset").isNotNull(), F.col("request_id")
    )
    count_request_id = F.when(
        is_valid & (F.col("request_kind") == COUNT), F.col("request_id")
    )
    count_text = F.col("count_text")
    reported_count = F.when(
        count_text.rlike(r"\A[0-9]{1,12}\z"), count_text.try_cast("bigint")
    )
    return responses.groupBy(*PAGE_KEY).agg(
        F.count("*").alias("requests"),
        F.count_if(~is_valid).alias("failures"),
        F.min(page_request_id).alias("request_id"),
        F.min_by("records", page_request_id).alias("records"),
        F.min_by("fields", page_request_id).alias("fields"),
        F.min_by(reported_count, count_request_id).alias("announced"),
    )


def summarize_downloads(index_df: DataFrame) -> DataFrame:
    """Return one row per download, ``complete`` if all pages succeeded and one is empty."""
    offset = F.col("page_offset")
    summary_df = index_df.groupBy(*DOWNLOAD_KEY).agg(
        F.count(offset).alias("pages"),
        total("requests", offset.isNotNull()).alias("requests"),
        total("failures", offset.isNotNull()).alias("failures"),
        total("records").alias("records"),
        F.max("announced").alias("announced"),
        F.min(F.when(F.col("records").isNull(), offset)).alias("failed_offset"),
        F.max_by(F.try_add(offset, "records"), offset).alias("next_offset"),
        (F.count_if(F.col("records") == 0) > 0).alias("ended"),
    )
    return summary_df.withColumn(
        "complete", F.col("ended") & F.col("failed_offset").isNull()
    )


class CompletePages(NamedTuple):
    """The non-empty pages of complete downloads: their ``index`` and the stored ``responses``."""

    index: DataFrame
    responses: DataFrame
    totals: dict

    @classmethod
    def of(cls, responses: DataFrame, **aggregates: Column) -> "CompletePages":
        """Build the index, computing ``aggregates`` while it is written to avoid an extra scan."""
        parsed_df = _materialize_pages(responses)
        index_df = build_page_index(parsed_df)
        complete_downloads_df = materialize_if_large(
            summarize_downloads(index_df).filter("complete").select(*DOWNLOAD_KEY)
        )
        pages_df = index_df.filter("records > 0").select(
            *PAGE_KEY, "request_id", "records", "fields"
        )
        complete_pages_df = lookup_join(
            pages_df, complete_downloads_df, DOWNLOAD_KEY, ["request_id"], "left_semi"
        )
        materialized_df, metrics = materialize_with_metrics(
            complete_pages_df, pages=F.count("*"), **aggregates
        )
        return cls(materialized_df, parsed_df, metrics)

    def of_dataset(self, name: str) -> "CompletePages":
        in_dataset = F.col("dataset") == name
        return self._replace(
            index=self.index.filter(in_dataset),
            responses=self.responses.filter(in_dataset),
        )

    def records(self, *columns: str) -> DataFrame:
        """Return one row per ``record``, with its ``ordinal`` in the dataset and page ``columns``.

        A record is a map, or a struct if it was parsed at landing time. ``position`` is its 0-based
        index within the page. ``ordinal`` is 1-based.
        """
        order_by = ["download_id", "page_offset"]
        cumulative_df = add_exclusive_prefix_sum(
            self.index, "records", order_by, "records_before", ["dataset"]
        )
        pages_df = materialize_if_large(
            cumulative_df.select("request_id", "records_before", *columns)
        )
        return (
            self.responses.select("request_id", "parsed")
            .join(pages_df, "request_id")
            .selectExpr(
                "records_before", *columns, "posexplode(parsed) AS (position, record)"
            )
            .selectExpr(
                "records_before + position + 1 AS ordinal",
                *columns,
                "position",
                "record",
            )
        )


def record_columns(names: Sequence[str]) -> list[str]:
    """Return SQL expressions that extract these exact keys from ``record``, or null if missing."""
    return [f"record['{name}'] AS `{name}`" for name in names]
