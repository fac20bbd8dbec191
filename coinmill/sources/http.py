"""Making web requests from the cluster at a bounded rate."""

import http.client
import io
import time
import urllib.error
import urllib.parse
import urllib.request
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import datetime, timezone
from typing import BinaryIO

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from coinmill.operators.python_rows import Record, map_records

# Gives the status and body of a URL, whole or as a stream, or raises OSError if no answer arrives.
Transport = Callable[[str], tuple[int, bytes | BinaryIO]]

MAX_CONNECTIONS = 1000
# The longest that a host can make a task wait with a Retry-After header.
MAX_WAIT_SECONDS = 300

_OUTCOME_SCHEMA = "fetched_at timestamp, status int, content binary, error string"


@dataclass(frozen=True)
class HttpTransport:
    """Sends one HTTP or HTTPS request. ``headers`` can carry an API key or a user agent."""

    method: str = "GET"
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    timeout_seconds: float = 60

    def __call__(self, url: str) -> tuple[int, BinaryIO]:
        if not url.startswith(("http://", "https://")):
            raise OSError(f"not a web address: {url}")
        escaped = urllib.parse.quote(url, safe="%/:?=&,+@[]")
        try:
            request = urllib.request.Request(
                escaped, headers=self.headers, method=self.method
            )
            response = urllib.request.urlopen(request, timeout=self.timeout_seconds)
            return response.status, response
        except urllib.error.HTTPError as refusal:
            return refusal.code, refusal
        except (http.client.HTTPException, ValueError) as error:
            raise OSError(repr(error)) from error


@dataclass(frozen=True)
class Fetcher:
    """Requests URLs over ``connections`` tasks, which share each host's ``requests_per_second``."""

    transport: Transport = HttpTransport()
    connections: int = 4
    requests_per_second: float = 5.0

    def __post_init__(self) -> None:
        if (
            not 1 <= self.connections <= MAX_CONNECTIONS
            or self.requests_per_second <= 0
        ):
            raise ValueError(
                f"give 1 to {MAX_CONNECTIONS} connections and a rate above 0"
            )

    def fetch(self, requests: DataFrame) -> DataFrame:
        """Add ``fetched_at``, ``status``, ``content`` and ``error`` to rows that have a ``url``.

        A request without an answer gets a null status. Every action on the result requests again,
        so store it before using it.
        """

        def step(records: Iterator[Record]) -> Iterator[Record]:
            connection = Connection(self)
            for request in records:
                connection.await_turn(request["url"])
                outcome = {"fetched_at": datetime.now(timezone.utc)}
                try:
                    with connection.open(request["url"]) as (status, body):
                        outcome |= {"status": status, "content": body.read()}
                except OSError as error:
                    outcome["error"] = str(error)
                yield request | outcome

        schema = StructType([*requests.schema, *StructType.fromDDL(_OUTCOME_SCHEMA)])
        return map_records(
            requests.repartition(self.connections, *requests.columns), step, schema
        )


class Connection:
    """One task's share of a `Fetcher`, which keeps to every host's rate and its Retry-After."""

    def __init__(self, fetcher: Fetcher):
        self._transport = fetcher.transport
        self._pause = fetcher.connections / fetcher.requests_per_second
        self._next_turns: dict[str, float] = defaultdict(float)

    def await_turn(self, url: str) -> None:
        """Return once the URL's host may be asked again."""
        time.sleep(max(0.0, self._next_turns[_host(url)] - time.monotonic()))

    @contextmanager
    def open(self, url: str) -> Iterator[tuple[int, BinaryIO]]:
        """The status and the body as a stream. No answer, or a broken one, raises OSError."""
        self.await_turn(url)
        self._next_turns[_host(url)] = time.monotonic() + self._pause
        status, body = self._transport(url)
        if (wait := getattr(body, "headers", {}).get("Retry-After", "")).isdecimal():
            self._next_turns[_host(url)] += min(int(wait), MAX_WAIT_SECONDS)
        try:
            with io.BytesIO(body) if isinstance(body, bytes) else body as stream:
                yield status, stream
        except http.client.HTTPException as error:
            raise OSError(repr(error)) from error
        # Read piece by piece, a body that ends before its announced length raises nothing itself.
        if status == 200 and getattr(body, "length", 0):
            raise OSError(f"the answer was cut off {body.length} bytes before its end")


def _host(url: str) -> str:
    return url.partition("//")[2].partition("/")[0]
