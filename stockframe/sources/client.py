"""HTTP client and retry policy for the ERP's paginated JSON API. Runs inside Spark tasks."""

from __future__ import annotations

import base64
import gzip
import hashlib
import http.client
import json
import os
import re
import sys
import urllib.error
import urllib.parse
import urllib.request
import zlib
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field, replace
from datetime import datetime
from time import monotonic, sleep

from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_PAGE_SIZE = 1000
MAX_IN_FLIGHT = 5
MAX_ATTEMPTS = 5
DEFAULT_WAIT_SECONDS = 1
TIMEOUT_SECONDS = 120
PAGE_OVERLAP_ROWS = 8

USERNAME_VARIABLE = "STOCKFRAME_API_USERNAME"
PASSWORD_VARIABLE = "STOCKFRAME_API_PASSWORD"

_NETWORK_ERRORS = (OSError, EOFError, http.client.HTTPException, zlib.error)
_JSON_SEPARATOR_PATTERN = re.compile(r"[ \t\r\n,:]*")


class ScanError(RuntimeError):
    """Raised when a page cannot be read, so that a partial scan is not treated as complete."""


@dataclass(frozen=True)
class ApiResponse:
    """The response to a single request. ``status`` is ``None`` if no response was received."""

    status: int | None
    body: str | None = None
    retry_after: int | None = None


Transport = Callable[[str, Mapping[str, str], float], ApiResponse]


def http_get(url: str, headers: Mapping[str, str], timeout: float) -> ApiResponse:
    """Send a GET request (the default transport). ``headers`` are not forwarded on redirects.

    URLs can come from source data, so any scheme other than HTTP(S) returns a 404.
    """
    if not url.lower().startswith(("http://", "https://")):
        return ApiResponse(404)
    request = urllib.request.Request(url, headers={"Accept-Encoding": "gzip"})
    for name, value in headers.items():
        request.add_unredirected_header(name, value)
    try:
        with urllib.request.urlopen(request, timeout=timeout) as response:
            body = response.read()
            if response.headers.get("Content-Encoding") == "gzip":
                body = gzip.decompress(body)
            return ApiResponse(response.status, body.decode(errors="replace"))
    except urllib.error.HTTPError as error:
        retry_after = error.headers.get("Retry-After", "")
        return ApiResponse(
            error.code,
            retry_after=int(retry_after) if retry_after.isdecimal() else None,
        )


def split_raw_json(text: str) -> list[str]:
    """Split a valid JSON array into its elements, or an object into alternating keys and values, verbatim."""
    parts = []
    pos = _JSON_SEPARATOR_PATTERN.match(text).end() + 1
    decoder = json.JSONDecoder()
    while text[start := _JSON_SEPARATOR_PATTERN.match(text, pos).end()] not in "]}":
        pos = decoder.raw_decode(text, start)[1]
        parts.append(text[start:pos])
    return parts


def extract_raw_rows(body: str) -> list[str]:
    """Return the unmodified JSON text of each row in a complete page."""
    parts = split_raw_json(body)
    rows_json = dict(zip(map(json.loads, parts[::2]), parts[1::2])).get("rows", "null")
    return [] if rows_json == "null" else split_raw_json(rows_json)


def row_key(row: object) -> int:
    """Return a 64-bit hash of a parsed row's id or href, which are stable across updates, or else of its content."""
    if isinstance(row, dict):
        meta = row.get("meta")
        row = row.get("id") or (isinstance(meta, dict) and meta.get("href")) or row
    digest = hashlib.blake2b(
        json.dumps(row, sort_keys=True).encode(), digest_size=8
    ).digest()
    return int.from_bytes(digest, signed=True)


def _parse_origin(url: str) -> list[str]:
    return re.split("[/?#]", url.lower())[:3]


@dataclass(frozen=True)
class Fetch:
    """A request attempt and its response. The last three fields are set only for a complete page."""

    attempt: int
    requested_at: datetime
    elapsed_ms: int
    status: int | None
    retry_after: int | None
    body: str | None
    row_keys: list[int] | None = None
    declared_size: int | None = None
    at_end: bool | None = None


@dataclass(frozen=True)
class Endpoint:
    """An API collection and its request settings.

    Credentials default to environment variables of the requesting process, so they need not appear
    in job arguments. ``parameters`` are sent unchanged with every request, and ``backoff`` multiplies
    the retry delay after each network failure. For collections where an update can reorder rows,
    ``look_backs`` is the maximum number of times a scan rereads earlier pages for moved rows after detecting a change.
    """

    url: str
    username: str | None = field(default=None, repr=False)
    password: str | None = field(default=None, repr=False)
    filters: tuple[str, ...] = ()
    page_size: int = MAX_PAGE_SIZE
    timeout: float = TIMEOUT_SECONDS
    max_in_flight: int = MAX_IN_FLIGHT
    max_attempts: int = MAX_ATTEMPTS
    wait_seconds: float = DEFAULT_WAIT_SECONDS
    backoff: float = 1.0
    parameters: Mapping[str, str] = field(default_factory=dict)
    transport: Transport = field(default=http_get, repr=False)
    look_backs: int = 0

    def __post_init__(self) -> None:
        if "@" in urllib.parse.urlsplit(self.url).netloc:
            raise ValueError(
                "Pass credentials as username and password, not inside the address."
            )
        if not 1 <= self.page_size <= MAX_PAGE_SIZE:
            raise ValueError(f"page_size must be between 1 and {MAX_PAGE_SIZE}.")
        if self.max_in_flight < 1 or self.max_attempts < 1:
            raise ValueError("max_in_flight and max_attempts must be at least 1.")
        if self.parameters.keys() & {"limit", "offset"}:
            raise ValueError("The scan sets limit and offset itself.")

    def below(self, name: str) -> Endpoint:
        """Return a copy of this endpoint with ``name`` appended to the URL path."""
        url_parts = urllib.parse.urlsplit(self.url)
        return replace(
            self,
            url=url_parts._replace(
                path=f"{url_parts.path.rstrip('/')}/{name}"
            ).geturl(),
        )

    def where(self, *filters: str) -> Endpoint:
        return replace(self, filters=(*self.filters, *filters))

    @property
    def name(self) -> str:
        """The display name for messages and logs. Omits query parameters, which may contain a token."""
        return " ".join([self.url.partition("?")[0], *self.filters])

    @property
    def border_rows(self) -> int:
        """The number of rows compared on each side of a page boundary to detect pagination drift."""
        return max(1, min(PAGE_OVERLAP_ROWS, self.page_size // 2))

    def fetch_page(self, offset: int, limit: int | None = None) -> list[Fetch]:
        """Fetch a page with retries and return all attempts. The last one contains the page."""
        limit, fetches = limit or self.page_size, []
        attempts = self._attempts(
            self._page_url(offset, limit), f"{self.name} at offset {offset}", "page"
        )
        while not fetches or fetches[-1].row_keys is None:
            fetches.append(_with_row_keys(next(attempts), offset, limit))
        return fetches

    def fetch_document(self, url: str) -> str | None:
        """Fetch the JSON object at ``url``, or return ``None`` if it is not found."""
        for fetch in self._attempts(url, url.partition("?")[0], "document"):
            if fetch.status == 404 or _parse_body(fetch) is not None:
                break
        return fetch.body if fetch.status == 200 else None

    def _attempts(self, url: str, name: str, resource_type: str) -> Iterator[Fetch]:
        """Yield request attempts until the caller stops iterating. Credentials are sent only to the endpoint's origin.

        Rate limiting, network errors and malformed responses are retried; other HTTP errors are not.
        """
        headers = (
            self._headers() if _parse_origin(url) == _parse_origin(self.url) else {}
        )
        for attempt in range(1, self.max_attempts + 1):
            requested_at = datetime.now()
            start_time = monotonic()
            try:
                response = self.transport(url, headers, self.timeout)
            except _NETWORK_ERRORS:
                response = ApiResponse(None)
            elapsed_ms = round((monotonic() - start_time) * 1000)
            yield Fetch(
                attempt,
                requested_at,
                elapsed_ms,
                response.status,
                response.retry_after,
                response.body,
            )
            if response.status not in (None, 200, 429):
                raise ScanError(f"{name} was refused with status {response.status}.")
            if attempt < self.max_attempts:
                backoff_seconds = self.wait_seconds * self.backoff ** (attempt - 1)
                sleep(
                    backoff_seconds
                    if response.retry_after is None
                    else response.retry_after
                )
        raise ScanError(
            f"{name} gave no whole {resource_type} in {self.max_attempts} attempts."
        )

    def _page_url(self, offset: int, limit: int) -> str:
        parameters = {"limit": limit, "offset": offset, **self.parameters}
        if self.filters:
            parameters["filter"] = ";".join(
                filter(None, [parameters.get("filter"), *self.filters])
            )
        return f"{self.url}{'&' if '?' in self.url else '?'}{urllib.parse.urlencode(parameters)}"

    def _headers(self) -> dict[str, str]:
        username = self.username or os.environ.get(USERNAME_VARIABLE)
        password = self.password or os.environ.get(PASSWORD_VARIABLE, "")
        if not username:
            return {}
        token = base64.b64encode(f"{username}:{password}".encode()).decode()
        return {"Authorization": f"Basic {token}"}


def _parse_body(fetch: Fetch) -> dict | None:
    """Return the parsed body if the status is 200 and it is a valid JSON object, otherwise ``None``."""
    try:
        # Python accepts NaN and Infinity by default; parse_constant=int rejects them to match Spark.
        parsed = (
            json.loads(fetch.body, parse_constant=int) if fetch.status == 200 else None
        )
    except (ValueError, TypeError):
        return None
    return parsed if isinstance(parsed, dict) else None


def _with_row_keys(fetch: Fetch, offset: int, limit: int) -> Fetch:
    """Return the fetch with ``row_keys`` set if its body is a page with the expected row count.

    A response without a list of rows, such as an error payload, counts as a page only past the declared size.
    """
    if (envelope := _parse_body(fetch)) is None:
        return fetch
    rows = envelope.get("rows")
    meta = envelope.get("meta")
    declared_size = (
        meta["size"]
        if isinstance(meta, dict) and isinstance(meta.get("size"), int)
        else None
    )
    expected_count = 0 if declared_size is None else min(limit, declared_size - offset)
    if rows is None and declared_size is not None:
        rows = []
    if isinstance(rows, list) and expected_count <= len(rows) <= limit:
        at_end = len(rows) < limit or offset + len(rows) == declared_size
        return replace(
            fetch,
            row_keys=list(map(row_key, rows)),
            declared_size=declared_size,
            at_end=at_end,
        )
    # Drop the body: it is well-formed, so log consumers would mistake it for a complete page.
    return replace(fetch, body=None)
