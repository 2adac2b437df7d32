"""Executor-side Python I/O: HTTP requests, spool files and Parquet footers."""

import base64
import hashlib
import http.client
import json
import re
import socket
import threading
import time
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future
from contextlib import AbstractContextManager, contextmanager, nullcontext, suppress
from dataclasses import dataclass, field, replace
from itertools import groupby
from typing import NamedTuple
from urllib.parse import quote, urlsplit

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark import TaskContext

from querytrail.settings import DEFAULT_DATABASE, DEFAULT_TABLE, IDENTIFIER_PATTERN

# Flush a request body early at this size to bound task memory usage.
MAX_BODY_BYTES = 64 * 2**20
# Responses longer than this are truncated and marked as such.
MAX_REPLY_BYTES = 2_048
TRUNCATION_MARKER = " [cut]"
# A flush stops sending to an endpoint after this many consecutive timeouts.
MAX_TIMEOUTS = 2
# A spool rolls over to a new file once it has buffered this many bytes of request bodies.
SPOOL_FILE_BYTES = 16 * 2**20

# Passing records to Spark costs more than a small request, so batch them up to this size.
_RECORD_BATCH_BYTES = 4 * 2**20
# Estimated size of a record, excluding its error and line.
_RECORD_BYTES = 512

# The only Parquet codec pyarrow reports as unknown is Hadoop-framed LZ4, which Spark writes.
_CODEC_NAMES = {"uncompressed": "none", "unknown": "lz4"}

RECEIPT = "receipt"
UNSENT = "unsent"

# One RECEIPT record per request, and one UNSENT record per line of a failed request.
RECORD_SCHEMA = pa.schema(
    [
        ("batch_key", pa.string()),
        ("request_key", pa.string()),
        ("url", pa.string()),
        ("lines", pa.int64()),
        ("body_bytes", pa.int64()),
        ("ok", pa.bool_()),
        ("error", pa.string()),
        ("route", pa.string()),
        ("line", pa.string()),
        ("record", pa.string()),
    ]
)

SPOOL_SCHEMA = pa.schema(
    {"request_key": pa.string(), "attempt": pa.int32(), "body": pa.binary()}
)


@dataclass(frozen=True)
class Request:
    """A POST request. Task retries reuse its idempotency ``key`` so the endpoint can deduplicate.

    ``attempt`` counts deliberate delivery attempts, excluding task retries.
    """

    key: str
    url: str
    body: bytes = field(repr=False)
    credentials: tuple[str, str] | None = field(repr=False)
    timeout_secs: float
    attempt: int = 1


class Response(NamedTuple):
    """An HTTP status code and the response body, which may be truncated."""

    status: int
    text: str = ""


Sender = Callable[[Request], Response]


def open_sender_session(sender: Sender) -> AbstractContextManager[Sender]:
    """Open a sender for all requests of one task, using its ``session()`` if it has one."""
    return sender.session() if hasattr(sender, "session") else nullcontext(sender)


def build_insert_url(address: str, database: str, table: str) -> str:
    """Build the INSERT URL, quoting identifiers as needed. Return '' if the address is empty."""

    def quote_identifier(name: str) -> str:
        escaped = re.sub(r"[\\`]", r"\\\g<0>", name)
        return name if IDENTIFIER_PATTERN.fullmatch(name) else f"`{escaped}`"

    target = f"{quote_identifier(database or DEFAULT_DATABASE)}.{quote_identifier(table or DEFAULT_TABLE)}"
    statement = quote(f"INSERT INTO {target} FORMAT JSONEachRow", safe="")
    return address and f"{address.rstrip('/')}/?query={statement}"


def send_over_http(request: Request) -> Response:
    """POST a request with basic authentication. Redirects are not followed.

    The timeout is a single deadline covering everything from DNS lookup to the last response byte.
    """
    parsed_url = urlsplit(request.url)
    if parsed_url.scheme not in ("http", "https"):
        raise ValueError("the URL must begin with http:// or https://")
    headers = {"Content-Type": "application/x-ndjson", "Idempotency-Key": request.key}
    if request.credentials:
        token = base64.b64encode(":".join(request.credentials).encode()).decode()
        headers["Authorization"] = f"Basic {token}"
    is_https = parsed_url.scheme == "https"
    connection_cls = (
        http.client.HTTPSConnection if is_https else http.client.HTTPConnection
    )
    connection = connection_cls(
        parsed_url.netloc.rpartition("@")[2], timeout=request.timeout_secs
    )
    future, cancelled = Future(), threading.Event()

    def send_request() -> None:
        try:
            connection.connect()
            if not cancelled.is_set():
                connection.request(
                    "POST",
                    f"{parsed_url.path}?{parsed_url.query}",
                    request.body,
                    headers,
                )
                future.set_result(_parse_response(connection.getresponse()))
        except Exception as exc:
            future.set_exception(exc)
        finally:
            connection.close()

    worker = threading.Thread(target=send_request, daemon=True)
    worker.start()
    worker.join(request.timeout_secs)
    if future.done():
        return future.result()
    cancelled.set()
    if open_socket := connection.sock:
        with suppress(OSError):
            open_socket.shutdown(socket.SHUT_RDWR)
    raise TimeoutError(f"no complete answer within {request.timeout_secs} s")


def _parse_response(response: http.client.HTTPResponse) -> Response:
    body = response.read(MAX_REPLY_BYTES + 1)
    text = body[:MAX_REPLY_BYTES].decode(errors="replace")
    return Response(
        response.status,
        text + TRUNCATION_MARKER if len(body) > MAX_REPLY_BYTES else text,
    )


def open_file_system(uri: str) -> tuple[FileSystem, str]:
    """Resolve a URI to a pyarrow file system and a path within it."""
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


@dataclass(frozen=True)
class SpoolSender:
    """A stub endpoint that writes each request body to a folder as a ``SPOOL_SCHEMA`` row."""

    folder: str

    def __call__(self, request: Request) -> Response:
        with self.session() as send:
            return send(request)

    @contextmanager
    def session(self) -> Iterator[Sender]:
        """Buffer requests into shared Parquet files, flushed before the task's receipts commit."""
        writer = _SpoolWriter(self.folder)
        yield writer
        writer.flush()


class _SpoolWriter:
    def __init__(self, folder: str):
        self._folder = folder
        self._lock = threading.Lock()
        self._held, self._size = [], 0

    def __call__(self, request: Request) -> Response:
        with self._lock:
            # If this flush fails, only the new request is rejected; earlier ones stay buffered.
            if self._size >= SPOOL_FILE_BYTES:
                self.flush()
            self._held.append((request.key, request.attempt, request.body))
            self._size += len(request.body)
        return Response(200)

    def flush(self) -> None:
        if not self._held:
            return
        file_system, folder = open_file_system(self._folder)
        file_system.create_dir(folder)
        arrow_table = pa.table(
            [list(column) for column in zip(*self._held)], schema=SPOOL_SCHEMA
        )
        file_name = f"{uuid.uuid4().hex}.parquet"
        options = {
            "compression": "zstd",
            "use_dictionary": False,
            "write_statistics": False,
        }
        with file_system.open_output_stream(f"{folder}/.{file_name}") as output:
            pq.write_table(arrow_table, output, **options)
        file_system.move(f"{folder}/.{file_name}", f"{folder}/{file_name}")
        self._held, self._size = [], 0


class Fault(NamedTuple):
    """A status code, or a timeout if ``None``, to inject on a request's first ``attempts``."""

    status: int | None
    attempts: float = float("inf")


@dataclass(frozen=True)
class FaultInjectingSender:
    """A sender that simulates a partial outage by failing requests with given key suffixes."""

    working: Sender
    faults: Mapping[str, Fault]

    def __call__(self, request: Request) -> Response:
        for suffix, fault in self.faults.items():
            if request.key.endswith(suffix) and request.attempt <= fault.attempts:
                if fault.status is None:
                    raise TimeoutError("the endpoint does not answer")
                return Response(fault.status)
        return self.working(request)

    @contextmanager
    def session(self) -> Iterator[Sender]:
        """Open a session of the wrapped sender and inject the same faults into it."""
        with open_sender_session(self.working) as delegate:
            yield replace(self, working=delegate)


class RequestDispatcher:
    """Sends requests, with a circuit breaker for endpoints that keep timing out.

    This bounds the duration of a live flush. The endpoint's remaining requests are reported as
    not sent, and their events wait for redelivery.
    """

    def __init__(self, sender: Sender):
        self._sender = sender
        self._timeouts_waited: Counter[str] = Counter()

    def attempt(self, request: Request) -> str:
        """Send a request and return its error with the password redacted, or '' on success."""
        error = self._error_of(request)
        password = request.credentials and request.credentials[1]
        return error.replace(password, "***") if password else error

    def _error_of(self, request: Request) -> str:
        endpoint = request.url.partition("?")[0]
        start_time = time.monotonic()
        if not endpoint:
            return "no URL is set"
        if self._timeouts_waited[endpoint] >= MAX_TIMEOUTS:
            return "not sent, because the endpoint hangs"
        try:
            response = self._sender(request)
        except Exception as exc:
            self._timeouts_waited[endpoint] += (
                time.monotonic() - start_time >= request.timeout_secs
            )
            return f"{type(exc).__name__}: {exc}"
        del self._timeouts_waited[endpoint]
        return (
            ""
            if 200 <= response.status <= 299
            else f"status {response.status} {response.text}".strip()
        )


@dataclass(frozen=True)
class PartitionPoster:
    """Posts one partition's lines. Input rows are (route, password, line), sorted by the first two.

    A route is a JSON object. A null password falls back to ``common_password``.
    """

    sender: Sender
    common_password: str = field(repr=False)

    def __call__(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with open_sender_session(self.sender) as sender:
            yield from _to_record_batches(
                self._post_all(RequestDispatcher(sender), batches)
            )

    def _post_all(
        self, dispatcher: RequestDispatcher, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[dict]:
        partition_id = TaskContext.get().partitionId()
        rows = (
            row
            for batch in batches
            for row in zip(
                *[column.to_numpy(zero_copy_only=False) for column in batch.columns]
            )
        )
        for group_index, ((route, password), group_rows) in enumerate(
            groupby(rows, key=lambda row: row[:2])
        ):
            password = self.common_password if password is None else password
            yield from _post_route(
                dispatcher,
                route,
                password,
                f"{partition_id}/{group_index}",
                (row[2] for row in group_rows),
            )


def _to_record_batches(records: Iterable[dict]) -> Iterator[pa.RecordBatch]:
    buffer, size = [], 0
    for record in records:
        buffer.append(record)
        size += _RECORD_BYTES + len(record["error"]) + len(record.get("line", b""))
        if size >= _RECORD_BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, RECORD_SCHEMA)
            buffer, size = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, RECORD_SCHEMA)


def _chunk_lines(lines: Iterable[bytes], max_lines: int) -> Iterator[list[bytes]]:
    chunk, size = [], 0
    for line in lines:
        chunk.append(line)
        size += len(line) + 1
        if len(chunk) == max_lines or size >= MAX_BODY_BYTES:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


def _post_route(
    dispatcher: RequestDispatcher,
    route: str,
    password: str,
    place: str,
    all_lines: Iterable[bytes],
) -> Iterator[dict]:
    """Post one route's lines and yield the resulting receipt and unsent records."""
    route_config = json.loads(route)
    url = build_insert_url(
        route_config["address"],
        route_config["sink_database"],
        route_config["sink_table"],
    )
    credentials = (
        (route_config["sink_user"], password) if route_config["sink_user"] else None
    )
    for chunk_index, lines in enumerate(
        _chunk_lines(all_lines, route_config["batch_max"])
    ):
        body = b"\n".join(lines) + b"\n"
        hash_prefix = f"{route_config['batch_key']}/{place}/{chunk_index} {url}\n"
        key = hashlib.sha256(hash_prefix.encode() + body).hexdigest()[:32]
        error = dispatcher.attempt(
            Request(key, url, body, credentials, route_config["http_timeout_secs"])
        )

        common_fields = {
            "batch_key": route_config["batch_key"],
            "request_key": key,
            "route": route,
            "error": error,
        }
        receipt = {
            "url": url,
            "lines": len(lines),
            "body_bytes": len(body),
            "ok": not error,
        }
        yield common_fields | receipt | {"record": RECEIPT}
        if error:
            yield from (
                common_fields | {"line": line, "record": UNSENT} for line in lines
            )


def read_footer(path: str) -> tuple[list[str], int, int]:
    """Return a Parquet file's column chunk codecs, row count and size in bytes."""
    file_system, location = open_file_system(path)
    with file_system.open_input_file(location) as file:
        footer = pq.read_metadata(file)
        codecs = {
            footer.row_group(group).column(column).compression.lower()
            for group in range(footer.num_row_groups)
            for column in range(footer.num_columns)
        }
        codec_names = sorted(_CODEC_NAMES.get(codec, codec) for codec in codecs)
        return codec_names, footer.num_rows, file.size()
