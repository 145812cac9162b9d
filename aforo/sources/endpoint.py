"""Client for sources that serve JSON records with limit/offset pagination.

This module runs on executors. It imports nothing from the rest of the package,
so that it can be shipped with the tasks.
"""

import json
import math
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone
from http.client import HTTPException
from types import NoneType
from typing import NamedTuple


class Endpoint:
    """A paginated dataset. Both methods return the HTTP status and body, or raise ``OSError``."""

    def count(self) -> tuple[int, str]:
        """Request the record count, in the form ``[{"count": "250"}]``."""
        raise NotImplementedError

    def page(self, limit: int, offset: int) -> tuple[int, str]:
        """Request up to ``limit`` records starting at ``offset``, in a deterministic order."""
        raise NotImplementedError


class HttpEndpoint(Endpoint):
    """An open-data resource that accepts ``$limit``, ``$offset``, ``$order`` and ``$select``."""

    def __init__(
        self,
        url: str,
        headers: Mapping[str, str] | None = None,
        order: str = ":id",
        timeout: float = 60.0,
    ):
        self.url = url
        self.headers = dict(headers or {})
        self.order = order
        self.timeout = timeout

    def count(self) -> tuple[int, str]:
        return self._get({"$select": "count(*)"})

    def page(self, limit: int, offset: int) -> tuple[int, str]:
        return self._get({"$limit": limit, "$offset": offset, "$order": self.order})

    def _get(self, params: dict) -> tuple[int, str]:
        url = f"{self.url}{'&' if '?' in self.url else '?'}{urllib.parse.urlencode(params)}"
        request = urllib.request.Request(url, headers=self.headers)
        try:
            with urllib.request.urlopen(request, timeout=self.timeout) as response:
                return response.status, response.read().decode()
        except urllib.error.HTTPError as error:
            return error.code, error.read().decode(errors="replace")


class PagingConfig(NamedTuple):
    """Pagination, retry and rate-limit settings. Pauses are in seconds, per connection.

    A pause is measured from a response to the next request. A task fetches at most ``range_pages``
    full pages, which limits the cost of rerunning a lost task.
    """

    page_size: int = 5000
    attempts: int = 3
    failure_pause: float = 1.0
    page_pause: float = 0.2
    connections: int = 8
    range_pages: int = 50


class Attempt(NamedTuple):
    """One request and its response. ``records`` is the record count, or None on failure.

    ``plain_fields`` lists the keys across all records. It is set only if every record has unique
    ASCII keys and only string or null values, so that the response parses unambiguously.
    """

    page_offset: int | None
    attempt: int
    http_status: int | None
    response_body: str | None
    fetched_at: datetime
    records: int | None
    plain_fields: list[str] | None = None


def _get_object_shape(members: list[tuple]) -> tuple[tuple, frozenset]:
    """Reduce a JSON object to its keys and the set of its value types."""
    keys, values = zip(*members) if members else ((), ())
    return keys, frozenset(map(type, values))


def _get_plain_fields(shapes: list[tuple]) -> list[str] | None:
    fields = set()
    for keys, types in set(shapes):
        if len(set(keys)) < len(keys) or not types <= {str, NoneType}:
            return None
        fields.update(keys)
    return sorted(fields) if all(map(str.isascii, fields)) else None


def request_with_retries(
    send_request: Callable[[], tuple[int, str]],
    offset: int | None,
    limit: int,
    paging: PagingConfig,
) -> list[Attempt]:
    """Retry until the response is an array of at most ``limit`` objects, or attempts run out."""
    attempts = []
    for attempt_number in range(1, paging.attempts + 1):
        if attempts:
            time.sleep(paging.failure_pause)
        status = body = parsed = None
        try:
            status, body = send_request()
            parsed = (
                json.loads(body, object_pairs_hook=_get_object_shape)
                if status == 200
                else None
            )
        except (OSError, HTTPException, ValueError) as error:
            body = repr(error) if body is None else body
        is_valid = isinstance(parsed, list) and all(
            isinstance(record, tuple) for record in parsed
        )
        record_count = len(parsed) if is_valid and len(parsed) <= limit else None
        fields = None if record_count is None else _get_plain_fields(parsed)
        now = datetime.now(timezone.utc).replace(tzinfo=None)
        attempts.append(
            Attempt(offset, attempt_number, status, body, now, record_count, fields)
        )
        if record_count is not None:
            break
    return attempts


def read_range(
    endpoint: Endpoint, start: int, stop: int | None, paging: PagingConfig
) -> Iterator[Attempt]:
    """Request the records from ``start`` up to ``stop``, or to the end if ``stop`` is None.

    Pagination continues after a partial page, and stops on an empty page or when retries are
    exhausted. Time spent validating a response counts toward the pause between pages, since no
    request is in flight then.
    """

    def request_page() -> tuple[int, str]:
        nonlocal received_at
        response = endpoint.page(limit, offset)
        received_at = time.thread_time()
        return response

    offset, received_at, elapsed = start, 0.0, 0.0
    while stop is None or offset < stop:
        if offset > start:
            time.sleep(max(paging.page_pause - elapsed, 0))
        limit = (
            paging.page_size if stop is None else min(paging.page_size, stop - offset)
        )
        attempts = request_with_retries(request_page, offset, limit, paging)
        elapsed = math.floor((time.thread_time() - received_at) * 1000) / 1000
        yield from attempts
        if not attempts[-1].records:
            return
        offset += attempts[-1].records


def prefetch_attempts(attempts: Iterator[Attempt]) -> Iterator[Attempt]:
    """Prefetch the next attempt in a background thread while the caller writes the current one.

    Requests remain sequential, and the pauses between them are not shortened.
    """
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(next, attempts, None)
        while (attempt := future.result()) is not None:
            future = pool.submit(next, attempts, None)
            yield attempt
