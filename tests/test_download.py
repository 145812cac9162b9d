import io
import json
import sys
import time
import urllib.error
from threading import Event, get_ident
from urllib.parse import parse_qs, urlsplit

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from aforo.cli import main
from aforo.errors import DownloadFailed, EmptyExtract
from aforo.plans.ingest.landing import (
    download_audit,
    paged_scan,
    sample_scan,
    source_count,
)
from aforo.plans.ingest.staging import Delivery
from aforo.plans.warehouse.runs import refresh_from_source
from aforo.schemas import (
    AUDIT_LOG,
    CAPACITY,
    CAPACITY_DATASET,
    DATASETS,
    FACTS,
    REGISTRY_DATASET,
    RESPONSES,
)
from aforo.sinks.warehouse import Warehouse
from aforo.sources.download import download, land_delivery
from aforo.sources.endpoint import (
    Endpoint,
    HttpEndpoint,
    PagingConfig,
    prefetch_attempts,
    read_range,
)
from aforo.sources.pages import read_for_staging
from aforo.sources.tables import read_table
from tests import golden
from tests.support import LANDED_AT, add_rows, collect_sorted_tuples

cloudpickle.register_pickle_by_value(sys.modules[__name__])

NO_DELAY_PAGING = PagingConfig(
    page_size=5, failure_pause=0, page_pause=0, connections=3
)
RECORDS = [
    {"nit_ips": str(n // 2)} | ({"email": ""} if n % 3 else {"Email": "x"})
    for n in range(23)
]
EXPECTED = [
    (n, record["nit_ips"], record.get("email")) for n, record in enumerate(RECORDS, 1)
]


class FakeEndpoint(Endpoint):
    """Serves at most four records per page, after the given number of simulated failures."""

    def __init__(self, records, announced=None, failures=None):
        self.records = records
        self.failures = dict(failures or {})
        self.announced = len(records) if announced is None else announced

    def count(self):
        return 200, json.dumps([{"count": str(self.announced)}])

    def page(self, limit, offset):
        remaining_failures = self.failures[offset] = self.failures.get(offset, 0) - 1
        if remaining_failures == 2:
            raise TimeoutError
        if remaining_failures >= 0:
            return [(503, "[]"), (200, '[{"cut')][remaining_failures]
        return 200, json.dumps(self.records[offset : offset + min(limit, 4)])


class RawJsonEndpoint(FakeEndpoint):
    """Serves records supplied as raw JSON strings, one per page."""

    def page(self, limit, offset):
        return 200, f"[{''.join(self.records[offset : offset + 1])}]"


def fetch(spark, endpoint, **options):
    return collect_sorted_tuples(
        download(
            spark, endpoint, ("nit_ips", "email"), paging=NO_DELAY_PAGING, **options
        )
    )


@pytest.mark.parametrize("announced", [23, 0, 12, 60])
def test_downloads_each_record_once_regardless_of_reported_count(spark, announced):
    assert fetch(spark, FakeEndpoint(RECORDS, announced, failures={0: 2})) == EXPECTED


def test_large_download_partitions_do_not_exceed_range_size(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        "aforo.sources.download.scratch_path", lambda *_: f"{tmp_path}/all pages"
    )
    cores = spark.sparkContext.defaultParallelism
    paging = NO_DELAY_PAGING._replace(connections=cores, range_pages=2)
    range_size = paging.page_size * paging.range_pages
    expected = [(n, str(n)) for n in range(1, 3 * cores * range_size + 2)]
    endpoint = FakeEndpoint([{"nit_ips": nit} for _, nit in expected])
    records_df = download(spark, endpoint, ("nit_ips",), paging=paging)
    assert collect_sorted_tuples(records_df) == expected
    partition_sizes = records_df.groupBy(F.spark_partition_id()).count().collect()
    assert max(size for _, size in partition_sizes) <= range_size


def test_error_reports_page_offset_after_three_failures(spark):
    with pytest.raises(DownloadFailed, match="offset 4 "):
        fetch(spark, FakeEndpoint(RECORDS, failures={4: 3}))


def test_empty_intermediate_page_fails_download(spark):
    class EmptyPageEndpoint(FakeEndpoint):
        def page(self, limit, offset):
            return (200, "[]") if offset == 4 else super().page(limit, offset)

    with pytest.raises(DownloadFailed, match="offset 4 was empty"):
        fetch(spark, EmptyPageEndpoint(RECORDS))


@pytest.mark.parametrize("limit", [7, 99])
def test_sample_mode_returns_first_records(spark, limit):
    assert (
        fetch(spark, FakeEndpoint(RECORDS), mode="sample", limit=limit)
        == EXPECTED[:limit]
    )


def test_rejects_empty_extracts_and_unknown_modes(spark, tmp_path):
    with pytest.raises(EmptyExtract):
        fetch(spark, FakeEndpoint([]))
    with pytest.raises(ValueError, match="random"):
        fetch(spark, FakeEndpoint(RECORDS), mode="random")
    empty_extract_dir = golden.staged(tmp_path, capacity=[])
    with pytest.raises(EmptyExtract):
        sample_scan(spark, empty_extract_dir)
    with pytest.raises(ValueError, match="random"):
        sample_scan(spark, empty_extract_dir, mode="random")


def test_applies_default_retry_and_page_delays(monkeypatch):
    delays = []
    monkeypatch.setattr("time.sleep", delays.append)
    list(
        read_range(FakeEndpoint(RECORDS[:6], failures={0: 2}), 0, None, PagingConfig())
    )
    assert delays == [1.0, 1.0, 0.2, 0.2]


def test_response_validation_overlaps_page_delay_without_shortening_it(monkeypatch):
    body = json.dumps(RECORDS * 2000)
    request_times = []
    first_sleep_by_thread = {}
    real_sleep = time.sleep

    class LargePageEndpoint(Endpoint):
        def page(self, limit, offset):
            request_times.append(time.monotonic())
            return 200, "[]" if offset else body

    def sleep_spy(seconds):
        first_sleep_by_thread.setdefault(get_ident(), seconds)
        real_sleep(seconds)

    monkeypatch.setattr("time.sleep", sleep_spy)
    list(read_range(LargePageEndpoint(), 0, None, PagingConfig(page_size=50_000)))
    assert (
        first_sleep_by_thread[get_ident()] < 0.2 <= request_times[1] - request_times[0]
    )


def test_prefetches_next_page_while_current_page_is_processed():
    next_page_requested = Event()

    class SpyEndpoint(FakeEndpoint):
        def page(self, limit, offset):
            if offset:
                next_page_requested.set()
            return super().page(limit, offset)

    attempts = prefetch_attempts(
        read_range(SpyEndpoint(RECORDS), 0, None, NO_DELAY_PAGING)
    )
    assert next(attempts).page_offset == 0 and next_page_requested.wait(30)
    assert [attempt.page_offset for attempt in attempts] == [4, 8, 12, 16, 20, 23]


def test_refresh_stages_download_without_reparsing_responses(spark, monkeypatch):
    monkeypatch.delattr("aforo.sources.pages.parse_responses")
    endpoints = {
        dataset: FakeEndpoint([dict.fromkeys(dataset.columns) | row for row in rows])
        for dataset, rows in zip(
            DATASETS, (golden.REGISTRY_RECORDS, golden.CAPACITY_RECORDS)
        )
    }
    warehouse = Warehouse.open(spark)
    assert (
        collect_sorted_tuples(
            refresh_from_source(warehouse, endpoints, NO_DELAY_PAGING), "estado"
        )
        == [("EXITOSO",)] * 5
    )
    assert (warehouse.read(CAPACITY).count(), warehouse.read(FACTS).count()) == (9, 5)


def test_eager_and_deferred_page_parsing_return_same_rows(spark, tmp_path):
    # These edge-case records are synthetic.
    cases = {
        json.dumps(dict.fromkeys(CAPACITY_DATASET.columns)): (None, None),
        '{"nit_ips":" \\u00f1\\"","email":"","Email":"x"}': (' ñ"', ""),
        '{"nit_ips":1.50,"email":true}': ("1.50", "true"),
        '{"nit_ips":"1","nit_ips":"2"}': ("1", None),
        '{"nit_ips":{"a":["b"]}}': ('{"a":["b"]}', None),
        '{"nit_ips":"3","año":"x"}': ("3", None),
        "{}": (None, None),
    }

    def collect_staged_rows() -> list[tuple]:
        delivery = Delivery(read_for_staging(spark, str(tmp_path)), [CAPACITY_DATASET])
        return collect_sorted_tuples(
            delivery.rows(CAPACITY_DATASET, LANDED_AT), CAPACITY.key, "nit_ips", "email"
        )

    land_delivery(
        spark,
        {CAPACITY_DATASET: RawJsonEndpoint(list(cases))},
        str(tmp_path),
        NO_DELAY_PAGING,
    )
    expected = [(n, *values) for n, values in enumerate(cases.values(), 1)]
    assert collect_staged_rows() == expected

    page = {
        "dataset": "ciips",
        "download_id": 1,
        "request_kind": "page",
        "page_offset": 9,
    }
    unparsed = {
        "request_id": 99,
        "http_status": 200,
        "response_body": '[{"nit_ips":"4"}]',
    }
    add_rows(tmp_path, RESPONSES, [page | unparsed])
    assert collect_staged_rows() == [*expected, (8, "4", None)]


def test_ingest_jobs_read_landed_delivery(spark, tmp_path):
    endpoints = {
        REGISTRY_DATASET: FakeEndpoint([{"numeroidentificacion": "1"}]),
        CAPACITY_DATASET: FakeEndpoint(RECORDS, announced=20, failures={0: 2}),
    }
    land_delivery(spark, endpoints, str(tmp_path), NO_DELAY_PAGING)
    scanned_df = paged_scan(spark, str(tmp_path)).filter("dataset = 'ciips'")
    assert collect_sorted_tuples(scanned_df, "ordinal", "nit") == [
        row[:2] for row in EXPECTED
    ]
    audit_rows = collect_sorted_tuples(
        download_audit(spark, str(tmp_path)), "dataset", "fallidas", "estado"
    )
    assert audit_rows == [("ciips", 2, "COMPLETA"), ("reps", 0, "COMPLETA")]
    assert collect_sorted_tuples(source_count(spark, str(tmp_path))) == [
        ("ciips", 1, 20, 23, 1),
        ("reps", 1, 1, 1, 0),
    ]


def test_failed_download_is_persisted_and_resumes_from_missing_pages(spark, tmp_path):
    def run_download(**endpoint_options):
        endpoints = {CAPACITY_DATASET: FakeEndpoint(RECORDS, **endpoint_options)}
        land_delivery(
            spark, endpoints, str(tmp_path), NO_DELAY_PAGING._replace(range_pages=1)
        )

    with pytest.raises(DownloadFailed, match="offset 0 "):
        run_download(failures={0: 3, 9: 3})
    assert collect_sorted_tuples(
        download_audit(spark, str(tmp_path)), "estado", "reanudar_en"
    ) == [("FALLIDA", 0)]
    assert paged_scan(spark, str(tmp_path)).isEmpty()

    run_download(failures=dict.fromkeys([5, 10, 14], 3))
    run_download(failures=dict.fromkeys(range(24), 3))
    assert collect_sorted_tuples(
        paged_scan(spark, str(tmp_path)), "ordinal", "nit"
    ) == [r[:2] for r in EXPECTED]
    request_ids = collect_sorted_tuples(
        read_table(spark, str(tmp_path), RESPONSES), "request_id"
    )
    assert len(set(request_ids)) == len(request_ids)


def test_resume_recovers_adjacent_failed_ranges(spark, tmp_path):
    failing_endpoint = FakeEndpoint(RECORDS, failures={4: 3, 8: 3, 16: 3})
    with pytest.raises(DownloadFailed):
        land_delivery(
            spark, {CAPACITY_DATASET: failing_endpoint}, str(tmp_path), NO_DELAY_PAGING
        )
    small_page_config = NO_DELAY_PAGING._replace(page_size=3)
    land_delivery(
        spark,
        {CAPACITY_DATASET: FakeEndpoint(RECORDS)},
        str(tmp_path),
        small_page_config,
    )
    assert collect_sorted_tuples(
        paged_scan(spark, str(tmp_path)), "ordinal", "nit"
    ) == [r[:2] for r in EXPECTED]


def test_download_restarts_if_source_changed_after_failure(spark, tmp_path):
    failing_endpoint = FakeEndpoint(RECORDS[3:], failures={4: 3})
    changed_endpoint = FakeEndpoint(RECORDS)
    with pytest.raises(DownloadFailed):
        land_delivery(
            spark, {CAPACITY_DATASET: failing_endpoint}, str(tmp_path), NO_DELAY_PAGING
        )
    land_delivery(
        spark, {CAPACITY_DATASET: changed_endpoint}, str(tmp_path), NO_DELAY_PAGING
    )
    assert collect_sorted_tuples(
        paged_scan(spark, str(tmp_path)), "ordinal", "nit"
    ) == [r[:2] for r in EXPECTED]


def test_sync_logs_failed_download_and_resumes_on_next_run(
    spark, location, monkeypatch
):
    def run_sync(
        capacity_records, registry_failures=None, capacity_failures=None
    ) -> int:
        endpoint_specs = (golden.REGISTRY_RECORDS, registry_failures), (
            capacity_records,
            capacity_failures,
        )
        endpoints = {
            dataset: FakeEndpoint(
                [dict.fromkeys(dataset.columns) | row for row in rows],
                failures=failures,
            )
            for dataset, (rows, failures) in zip(DATASETS, endpoint_specs)
        }
        monkeypatch.setattr("aforo.cli._endpoints", lambda *_: endpoints)
        options = "--registry-url - --capacity-url - --failure-pause 0 --page-pause 0"
        return main(["sync", "--warehouse", location, *options.split()])

    monkeypatch.setattr("aforo.cli.open_session", lambda: spark)
    warehouse = Warehouse(spark, location)
    assert run_sync(golden.CAPACITY_RECORDS[:2]) == 0
    assert run_sync(golden.CAPACITY_RECORDS, capacity_failures={8: 3}) == 1
    assert warehouse.read(CAPACITY).count() == warehouse.read(FACTS).count() == 2
    status, message = collect_sorted_tuples(warehouse.read(AUDIT_LOG))[5][-2:]
    assert status == "FALLIDO" and "offset 8" in message

    assert run_sync(golden.CAPACITY_RECORDS, {0: 3}, {0: 3, 4: 3}) == 0
    assert (warehouse.read(CAPACITY).count(), warehouse.read(FACTS).count()) == (9, 5)
    assert warehouse.read(AUDIT_LOG).count() == 11


def test_http_requests_include_sort_order_and_headers(monkeypatch):
    requests = []

    def fake_urlopen(request, timeout):
        requests.append(request)
        if "count" in request.full_url:
            raise urllib.error.HTTPError(
                request.full_url, 429, "", None, io.BytesIO(b"slow down")
            )
        response = io.BytesIO('[{"a":"ñ"}]'.encode())
        response.status = 200
        return response

    monkeypatch.setattr("urllib.request.urlopen", fake_urlopen)
    # The URL and token are dummy values.
    endpoint = HttpEndpoint(
        "https://data.example/resource/a.json", {"X-App-Token": "made-up"}
    )
    assert endpoint.page(5, 10) == (200, '[{"a":"ñ"}]')
    assert endpoint.count() == (429, "slow down")
    query_params = parse_qs(urlsplit(requests[0].full_url).query)
    assert query_params == {"$limit": ["5"], "$offset": ["10"], "$order": [":id"]}
    assert requests[0].get_header("X-app-token") == "made-up"
