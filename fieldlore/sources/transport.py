"""How tasks talk to remote services. Any picklable object of the same shape can stand in."""

import json
import time
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from http.client import HTTPException
from typing import Any, NamedTuple, Protocol
from urllib import request
from urllib.error import HTTPError
from urllib.parse import quote, urlencode, urlsplit

from fieldlore.sources.tasks import pickle_module_by_value

# A row that is posted with this cell true is deleted from the remote table.
DELETE_CELL = ":deleted"


class Transport(Protocol):
    """One request: the answer to a GET, or to a POST of a JSON ``body``. A failure raises."""

    def __call__(self, url: str, body: bytes | None = None) -> bytes: ...


@dataclass(frozen=True)
class HttpTransport:
    """HTTP with redirects, and retries at doubling intervals for faults that may pass.

    ``headers`` maps a host name to the headers, such as credentials, that it is sent. Addresses
    come from the data, so no other host gets them, nor plain HTTP, nor the target of a redirect.
    """

    headers: Mapping[str, Mapping[str, str]] = field(default_factory=dict, repr=False)
    timeout_seconds: float = 60
    attempts: int = 5
    first_wait_seconds: float = 1

    def __call__(self, url: str, body: bytes | None = None) -> bytes:
        address = urlsplit(url)
        if address.scheme not in ("http", "https"):
            raise ValueError(f"not an HTTP address: {url}")
        asked = request.Request(quote(url, safe="%/:=&?+$,;@"), body)
        sent = {"Content-Type": "application/json"} if body is not None else {}
        if address.scheme == "https":
            sent |= self.headers.get(address.hostname, {})
        for name, value in sent.items():
            asked.add_unredirected_header(name, value)
        for attempt in range(self.attempts - 1):
            try:
                return self._send(asked)
            except (OSError, HTTPException) as error:
                if (
                    isinstance(error, HTTPError)
                    and error.code < 500
                    and error.code != 429
                ):
                    raise
            time.sleep(self.first_wait_seconds * 2**attempt)
        return self._send(asked)

    def _send(self, asked: request.Request) -> bytes:
        with request.urlopen(asked, timeout=self.timeout_seconds) as answer:
            return answer.read()


class BatchResult(NamedTuple):
    """A service's answer to a batch: how many rows created a key, changed one, or had an error."""

    created: int
    updated: int
    errors: int = 0


class TableService(Protocol):
    """A remote keyed table. ``where`` maps columns to the values that they must equal."""

    def count(self, where: Mapping[str, Any]) -> int:
        """The number of matching rows."""

    def page(
        self,
        columns: Sequence[str],
        where: Mapping[str, Any],
        order: str,
        limit: int,
        offset: int,
    ) -> str:
        """A slice of the matching rows as a JSON list of objects."""

    def upsert(self, batch: str) -> BatchResult:
        """Apply a JSON list of rows in order."""


@dataclass(frozen=True)
class HttpTableService:
    """A table of the portal, such as ``https://<host>/resource/<id>.json``."""

    url: str
    transport: Transport = field(default_factory=HttpTransport)

    def _ask(self, where: Mapping[str, Any], **clauses: Any) -> str:
        equal = {
            name: v if isinstance(v, str) else json.dumps(v)
            for name, v in where.items()
        }
        query = urlencode(
            {f"${name}": value for name, value in clauses.items()} | equal
        )
        return self.transport(f"{self.url}?{query}").decode()

    def count(self, where: Mapping[str, Any]) -> int:
        """The number of matching rows."""
        return int(json.loads(self._ask(where, select="count(*)"))[0]["count"])

    def page(
        self,
        columns: Sequence[str],
        where: Mapping[str, Any],
        order: str,
        limit: int,
        offset: int,
    ) -> str:
        """A slice of the matching rows as a JSON list of objects."""
        return self._ask(
            where, select=",".join(columns), order=order, limit=limit, offset=offset
        )

    def upsert(self, batch: str) -> BatchResult:
        """Post a JSON list of rows. A deleted row counts as updated."""
        receipt = json.loads(self.transport(self.url, batch.encode()))
        changed = int(receipt["Rows Updated"]) + int(receipt.get("Rows Deleted", 0))
        return BatchResult(
            int(receipt["Rows Created"]), changed, int(receipt.get("Errors", 0))
        )


pickle_module_by_value(__name__)
