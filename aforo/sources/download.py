"""Download a paginated dataset on the executors, in bounded offset ranges.

Ranges are fetched in batches, one range per connection, and each batch is written to the landing
table, including failed attempts. A failed or interrupted download resumes with the missing offsets.

The count reported by the source is only used to partition the work. The last range reads until it
gets an empty page, so a dataset that has grown or shrunk since the count is still fully downloaded.
Raw responses are stored, so downstream steps never call the source again. For deliveries, Spark
also parses responses as they land, during each connection's rate-limit delay.
"""

import json
import math
from collections.abc import Iterator, Mapping, Sequence
from itertools import batched, pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructField, StructType

from aforo.errors import DownloadFailed, EmptyExtract
from aforo.functions.json_text import quote_numbers
from aforo.operators.conform import union_batches
from aforo.schemas import INT, RESPONSES, TEXT, Dataset
from aforo.shipping import ship_library
from aforo.sinks.files import Location
from aforo.sinks.scratch import scratch_path
from aforo.sources.endpoint import (
    Attempt,
    Endpoint,
    PagingConfig,
    prefetch_attempts,
    read_range,
    request_with_retries,
)
from aforo.sources.pages import COUNT, PAGE, PLAIN_FIELDS, parse_for_landing
from aforo.sources.tables import FULL, SAMPLE, SAMPLE_RECORDS, check_mode, table_path

DEFAULT_PAGING = PagingConfig()

# The declared columns, plus the validation results for each attempt.
_LANDING_SCHEMA = (
    StructType(list(RESPONSES.schema))
    .add("records", INT)
    .add(PLAIN_FIELDS, ArrayType(TEXT))
)
_ATTEMPT_SCHEMA = StructType([_LANDING_SCHEMA[name] for name in Attempt._fields])
# Each row is a full page. Small row groups keep Parquet reads and writes from buffering a range.
_SMALL_ROW_GROUP_OPTIONS = {"parquet.block.row.count.limit": "4"}

OffsetRange = tuple[int, int | None]


class _Download:
    """Downloads one dataset into a landing table, which may already hold a partial download.

    If ``columns`` is given, records are parsed into those columns as the responses are written.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        dataset: str,
        endpoint: Endpoint,
        paging: PagingConfig,
        columns: Sequence[str] = (),
    ):
        self._spark = spark
        self._path = path
        self._dataset = dataset
        self._endpoint = endpoint
        self._paging = paging
        self._columns = columns
        self._download_id, self._first_request = 1, 0
        self._unanswered: list[int] = []

    def landed(self) -> DataFrame:
        return self._all_landed().where(F.col("download_id") == self._download_id)

    def landed_by_range(self) -> DataFrame:
        """Return the rows of ``landed`` with about one range per partition, at any dataset size.

        A single scan would size partitions by compressed bytes, which can expand to millions of
        records. Each range is one file and Spark splits each scan across all cores, so every scan
        here reads one file per core.
        """
        # Use only the file names: these URIs are URL-encoded, but the reader expects plain paths.
        file_names = sorted(
            uri.rpartition("/")[2] for uri in self._all_landed().inputFiles()
        )
        paths = (f"{self._path}/{name}" for name in file_names)
        path_groups = batched(paths, self._spark.sparkContext.defaultParallelism)
        scans = (
            self._spark.read.schema(_LANDING_SCHEMA).parquet(*group)
            for group in path_groups
        )
        return union_batches(scans).where(F.col("download_id") == self._download_id)

    def fetch_all(self) -> None:
        """Fetch the full dataset, resuming the last download if the source count is unchanged."""
        count_attempts = request_with_retries(
            self._endpoint.count, None, 1, self._paging
        )
        if not count_attempts[-1].records:
            raise DownloadFailed(
                f"The source gave no record count in {len(count_attempts)} attempts"
            )
        if missing_ranges := self._resume(count_attempts[-1].response_body):
            self._land_json(
                [
                    json.dumps(
                        [attempt._asdict() for attempt in count_attempts], default=str
                    )
                ]
            )
            self.fetch(
                missing_ranges,
                int(json.loads(count_attempts[-1].response_body)[0][COUNT]),
            )

    def fetch(self, missing_ranges: Sequence[OffsetRange], expected_count: int) -> None:
        """Fetch and write ``missing_ranges``. Raise on a failed page, a gap or an empty dataset.

        An empty page marks a download as complete, so empty pages are written last.
        """
        end_offset = missing_ranges[-1][0]
        first_empty_offset = math.inf
        empty_pages = []
        for ranges in batched(
            self._ranges(missing_ranges, expected_count), self._paging.connections
        ):
            metrics = self._land_ranges(ranges)
            if metrics["failed_at"] is not None:
                offset = metrics["failed_at"]
                max_attempts = self._paging.attempts
                raise DownloadFailed(
                    f"{self._dataset}: offset {offset} failed {max_attempts} times"
                )
            end_offset = max(end_offset, metrics["reached"] or 0)
            if metrics["empty_at"] is not None:
                first_empty_offset = min(first_empty_offset, metrics["empty_at"])
                empty_pages.append(metrics["empty_pages"])
            if first_empty_offset < end_offset:
                raise DownloadFailed(
                    f"{self._dataset}: offset {first_empty_offset} was empty before the end"
                )
        if not end_offset:
            raise EmptyExtract(f"The source has no records of {self._dataset}")
        self._land_json(empty_pages)

    def _all_landed(self) -> DataFrame:
        return self._spark.read.schema(_LANDING_SCHEMA).parquet(self._path)

    def _resume(self, count_body: str) -> list[OffsetRange]:
        """Resume the dataset's last download or start a new one, and return the missing ranges."""
        if not Location(self._spark, self._path).exists():
            return [(0, None)]
        count_filter = (
            f"dataset = '{self._dataset}' AND request_kind = '{COUNT}' AND records = 1"
        )
        last_request_id, last_download_id, last_count_id = (
            self._all_landed()
            .selectExpr(
                "coalesce(max(request_id), 0)",
                "coalesce(max(download_id), 0)",
                f"max(request_id) FILTER (WHERE {count_filter})",
            )
            .first()
        )
        self._first_request, self._download_id = last_request_id, last_download_id + 1
        last_count_row = (
            last_count_id
            and self._all_landed().where(F.col("request_id") == last_count_id).first()
        )
        if not last_count_row or last_count_row.response_body != count_body:
            return [(0, None)]
        self._download_id = last_count_row.download_id
        success_counts_df = (
            self.landed().groupBy("page_offset").agg(F.count("records").alias("good"))
        )
        self._unanswered = [
            offset for offset, _ in success_counts_df.where("good = 0").collect()
        ]
        return self._gaps() if self.landed().where("records = 0").isEmpty() else []

    def _gaps(self) -> list[OffsetRange]:
        """Find gaps from unshared page boundaries. An abort leaves at most one per connection."""
        pages_df = self.landed().where("records > 0")
        boundaries_df = pages_df.selectExpr(
            "explode(array(page_offset, page_offset + records)) AS edge"
        )
        unshared_offsets = {
            offset
            for offset, _ in boundaries_df.groupBy("edge")
            .count()
            .where("count = 1")
            .collect()
        }
        return list(batched([*sorted(unshared_offsets ^ {0}), None], 2))

    def _ranges(
        self, missing_ranges: Sequence[OffsetRange], expected_count: int
    ) -> Iterator[OffsetRange]:
        """Split ranges by size and at failed offsets, since every requested page must succeed."""
        paging = self._paging
        records_per_connection = math.ceil(expected_count / paging.connections)
        range_size = min(
            max(records_per_connection, paging.page_size),
            paging.page_size * paging.range_pages,
        )
        for start, stop in missing_ranges:
            split_offsets = range(
                start + range_size, expected_count if stop is None else stop, range_size
            )
            retry_offsets = (
                offset
                for offset in self._unanswered
                if start < offset < (stop or math.inf)
            )
            yield from pairwise(
                [*sorted({start, *split_offsets, *retry_offsets}), stop]
            )

    def _land_ranges(self, ranges: Sequence[OffsetRange]) -> dict:
        endpoint = self._endpoint
        paging = self._paging
        arrow_schema = to_arrow_schema(_ATTEMPT_SCHEMA)

        def fetch_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for range_index in (
                index for batch in batches for index in batch["id"].to_pylist()
            ):
                for attempt in prefetch_attempts(
                    read_range(endpoint, *ranges[range_index], paging)
                ):
                    yield pa.RecordBatch.from_pylist([attempt._asdict()], arrow_schema)

        ship_library(self._spark)
        observation = Observation()
        retries_exhausted = f"records IS NULL AND attempt = {paging.attempts}"
        empty_page = F.when(F.col("records") == 0, F.struct(*Attempt._fields))
        tasks_df = self._spark.range(len(ranges), numPartitions=len(ranges))
        attempts_df = tasks_df.mapInArrow(fetch_partition, _ATTEMPT_SCHEMA).observe(
            observation,
            F.expr(f"min(if({retries_exhausted}, page_offset, NULL)) AS failed_at"),
            F.expr("max(if(records > 0, page_offset + records, NULL)) AS reached"),
            F.expr("min(if(records = 0, page_offset, NULL)) AS empty_at"),
            F.to_json(F.collect_list(empty_page)).alias("empty_pages"),
        )
        self._land(attempts_df.where("records IS DISTINCT FROM 0"))
        return observation.get

    def _land_json(self, json_arrays: list[str]) -> None:
        if json_arrays:
            json_df = self._spark.range(1, numPartitions=1).select(
                F.explode(F.lit(json_arrays))
            )
            self._land(
                json_df.select(F.inline(F.from_json("col", ArrayType(_ATTEMPT_SCHEMA))))
            )

    def _land(self, attempts_df: DataFrame) -> None:
        sequence_expr = (
            f"coalesce(page_offset + 1, 0) * {self._paging.attempts} + attempt"
        )
        responses_df = attempts_df.selectExpr(
            f"{self._first_request} + {sequence_expr} AS request_id",
            f"{self._download_id}L AS download_id",
            f"'{self._dataset}' AS dataset",
            f"if(page_offset IS NULL, '{COUNT}', '{PAGE}') AS request_kind",
            "*",
        )
        if self._columns:
            responses_df = parse_for_landing(responses_df, self._columns)
        responses_df.write.options(**_SMALL_ROW_GROUP_OPTIONS).parquet(
            self._path, "append"
        )


def download(
    spark: SparkSession,
    endpoint: Endpoint,
    columns: tuple[str, ...],
    mode: str = FULL,
    limit: int = SAMPLE_RECORDS,
    paging: PagingConfig = DEFAULT_PAGING,
) -> DataFrame:
    """Download all records, or the first ``limit`` in sample mode, as string ``columns``.

    ``ordinal`` is each record's 1-based position in the source. Missing keys become null. Extra
    keys, including those that differ only in case, are not parsed. Each partition holds about one
    range, so the input of a sort or shuffle task does not grow with the dataset.
    """
    check_mode(mode)
    downloader = _Download(
        spark, scratch_path(spark, "pages"), "the dataset", endpoint, paging
    )
    if mode == SAMPLE:
        downloader.fetch([(0, limit)], limit)
    else:
        downloader.fetch_all()
    page_schema = ArrayType(StructType([StructField(name, TEXT) for name in columns]))
    records = F.posexplode(F.from_json(quote_numbers("response_body"), page_schema))
    return (
        downloader.landed_by_range()
        .where(f"request_kind = '{PAGE}' AND records > 0")
        .select("page_offset", records.alias("position", "record"))
        .selectExpr("page_offset + position + 1 AS ordinal", "record.*")
    )


def land_delivery(
    spark: SparkSession,
    endpoints: Mapping[Dataset, Endpoint],
    data_dir: str,
    paging: PagingConfig = DEFAULT_PAGING,
) -> None:
    """Download datasets sequentially into a delivery's landing table, ready for a refresh.

    Responses are kept even if the download later fails. Rerunning on the same directory fetches
    only the missing ranges.
    """
    path = table_path(data_dir, RESPONSES)
    for dataset, endpoint in endpoints.items():
        _Download(
            spark, path, dataset.name, endpoint, paging, dataset.columns
        ).fetch_all()
