"""Test each stream with three out-of-order batches and one failure before a batch commits.

Each batch's file modification times are a year before the previous batch's, as in a backfill.
"""

import os
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from aforo.plans.model.dimensions import providers
from aforo.schemas import AUDIT_LOG, CAPACITY, REGISTRY, RESPONSES
from aforo.sinks.restartable import BatchTable, SnapshotTable
from aforo.sources.tables import read_table, stream_table, table_path
from aforo.streaming.ingest import (
    RecordDeduplication,
    PageIngest,
    stream_dedup_capacity,
)
from aforo.streaming.model import (
    FactRouting,
    LateProviderMatch,
    MunicipalitySummary,
    ProviderDimension,
    stream_provider_dimension,
)
from aforo.streaming.monitors import (
    FailureIncidents,
    RejectRate,
    stream_failure_incidents,
)
from tests import golden
from tests.support import (
    add_file,
    add_rows,
    assert_same_rows,
    expected_rows,
    collect_rows,
    settings,
    collect_sorted_tuples,
)

YEAR_IN_SECONDS = 365 * 24 * 3600


@pytest.fixture
def registry(spark, awkward_dir):
    return read_table(spark, awkward_dir, REGISTRY)


@pytest.fixture
def feed(spark, awkward_dir, tmp_path):
    """Run a new job instance after each of three input batches and return the three results."""

    def inject_failure_after_store(job):
        def store_then_fail(batch_df, batch_id, original_store=job.store):
            original_store(batch_df, batch_id)
            raise InterruptedError("planned stop")

        job.store = store_then_fail
        return job

    def run_batches(make_job, *tables, combine=lambda stream: stream):
        results = []
        input_dir = tmp_path / "inbox"
        location = str(tmp_path / "job")
        for batch_index in range(3):
            for table in tables:
                arrow_table = pq.read_table(table_path(awkward_dir, table))
                file = add_file(
                    input_dir,
                    table,
                    arrow_table.take(list(range(batch_index, len(arrow_table), 3))),
                )
                os.utime(
                    file, (file.stat().st_mtime - batch_index * YEAR_IN_SECONDS,) * 2
                )
            input_stream = combine(
                *(stream_table(spark, input_dir, table) for table in tables)
            )
            if batch_index == 1:
                with pytest.raises(StreamingQueryException, match="planned stop"):
                    inject_failure_after_store(make_job(location)).catch_up(
                        input_stream
                    )
            results.append(collect_rows(make_job(location).catch_up(input_stream)))
        return results

    return run_batches


def without(column: str, rows: list[dict]) -> list[dict]:
    return [
        {name: value for name, value in row.items() if name != column} for row in rows
    ]


def test_page_ingest_keeps_only_earliest_response_per_page(
    spark, feed, awkward_dir, tmp_path
):
    pages = feed(lambda location: PageIngest(spark, location), RESPONSES)[-1]
    assert_same_rows(pages, expected_rows("stream_page_ingest", awkward_dir))
    stored_df = PageIngest(spark, str(tmp_path / "job")).records()
    assert stored_df.count() == sum(page["registros"] for page in pages)


def test_records_are_deduplicated_across_batches(spark, feed, awkward_dir):
    records = feed(lambda location: RecordDeduplication(spark, location), CAPACITY)[-1]
    expected = expected_rows("distinct_capacity_records", awkward_dir)
    assert_same_rows(without(CAPACITY.key, records), expected)


def test_records_are_routed_exactly_once(feed, registry, awkward_dir):
    routed_records = feed(
        lambda location: FactRouting(providers(registry), location), CAPACITY
    )[-1]
    assert_same_rows(routed_records, expected_rows("stream_fact_routing", awkward_dir))


def test_provider_surrogate_keys_are_stable_across_batches(spark, feed, awkward_dir):
    results = feed(lambda location: ProviderDimension(spark, location), REGISTRY)
    expected = expected_rows("providers_with_record_counts", awkward_dir)
    assert_same_rows(without("prestador_id", results[-1]), expected)
    first_keys, second_keys, final_keys = (
        {(r["nit_prestador"], r["prestador_id"]) for r in rows} for rows in results
    )
    assert first_keys < second_keys < final_keys
    assert len({key for _, key in final_keys} - {None}) == len(final_keys)


def test_late_records_are_counted_in_their_event_time_week(feed, registry, awkward_dir):
    weekly_rates = feed(lambda location: RejectRate(registry, location), CAPACITY)[-1]
    assert_same_rows(weekly_rates, expected_rows("stream_reject_rate", awkward_dir))


def test_late_arriving_provider_updates_match_outcomes(spark, feed, awkward_dir):
    outcomes = feed(
        lambda location: LateProviderMatch(spark, location),
        REGISTRY,
        CAPACITY,
        combine=LateProviderMatch.arrivals,
    )
    assert_same_rows(
        outcomes[-1], expected_rows("stream_late_provider_match", awkward_dir)
    )
    assert any(outcome not in outcomes[-1] for outcome in outcomes[0])


def test_incidents_do_not_depend_on_batch_boundaries(spark, feed, awkward_dir):
    incidents = feed(lambda location: FailureIncidents(spark, location), AUDIT_LOG)[-1]
    assert_same_rows(incidents, expected_rows("stream_failure_incidents", awkward_dir))


def test_late_failure_merges_two_incidents(spark, tmp_path):
    def ingest_failures_at(*hours):
        rows = [
            {
                "log_id": hour,
                "fecha_ejecucion": datetime(2025, 1, 1, hour),
                "estado": "FALLIDO",
            }
            for hour in hours
        ]
        add_rows(tmp_path, AUDIT_LOG, rows)
        incidents_df = stream_failure_incidents(
            spark, str(tmp_path), str(tmp_path / "job")
        )
        return collect_sorted_tuples(incidents_df, "primer_log_id", "fallos")

    assert ingest_failures_at(1, 3) == [(1, 1), (3, 1)]
    assert ingest_failures_at(2) == [(1, 3)]


@pytest.mark.parametrize(
    ("job", "open_column", "statement"),
    [
        (stream_dedup_capacity, "stg_ciips_id", "distinct_capacity_records"),
        (stream_provider_dimension, "prestador_id", "providers_with_record_counts"),
    ],
)
def test_stream_matches_expected_rows_on_sample_tables(
    spark, sample_dir, job, open_column, statement
):
    actual = without(open_column, collect_rows(job(spark, sample_dir)))
    assert_same_rows(actual, expected_rows(statement, sample_dir))


def test_state_rows_read_per_batch_stay_bounded_as_history_grows(
    spark, tmp_path, monkeypatch
):
    for n in range(20):
        site = {
            **golden.REGISTRY_RECORDS[0],
            REGISTRY.key: n,
            "numeroidentificacion": str(n),
        }
        add_rows(tmp_path, REGISTRY, [site])
        add_rows(tmp_path, CAPACITY, [{CAPACITY.key: n, "nit_ips": str(n)}])
        page = {
            "request_kind": "page",
            "page_offset": n,
            "http_status": 200,
            "response_body": "[]",
        }
        add_rows(tmp_path, RESPONSES, [{"request_id": n, **page}])
    registry_stream, capacity_stream, responses_stream = (
        stream_table(spark, tmp_path, table, 1)
        for table in (REGISTRY, CAPACITY, RESPONSES)
    )
    single_batch_registry_stream = stream_table(spark, tmp_path, REGISTRY)
    streams_by_job = {
        PageIngest(spark): responses_stream,
        ProviderDimension(spark): registry_stream,
        MunicipalitySummary(read_table(spark, tmp_path, REGISTRY)): capacity_stream,
        LateProviderMatch(spark): LateProviderMatch.arrivals(
            single_batch_registry_stream, capacity_stream
        ),
    }
    row_counts = []

    def track_row_counts(read):
        def read_and_count(*args, **kwargs):
            df = read(*args, **kwargs)
            row_counts.append(df.count())
            return df

        return read_and_count

    with monkeypatch.context() as patch, settings(
        spark, {"spark.sql.shuffle.partitions": "1"}
    ):
        for table_cls in (BatchTable, SnapshotTable):
            patch.setattr(table_cls, "read", track_row_counts(table_cls.read))
        queries = [
            job.start(input_stream) for job, input_stream in streams_by_job.items()
        ]
        for query in queries:
            query.awaitTermination()
            assert query.lastProgress["batchId"] == 19
    assert max(row_counts) == 1
    assert [job.result().count() for job in streams_by_job] == [20, 20, 1, 20]
