"""A graph store backed by the transactional Cypher endpoint of a graph database."""

from __future__ import annotations

import base64
import json
import sys
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from http import HTTPStatus
from typing import ClassVar

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from ringtrace.sinks.batch_writer import Destination, write_in_batches

# Pickle this module by value, so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MERGE_STATEMENT = """UNWIND $rows AS row
MERGE (holder:User {name: row.user_name, ringId: row.user_ring})
MERGE (held:Property {name: row.attr_name, ringId: row.attr_ring})
MERGE (holder)-[edge:has]->(held) ON CREATE SET edge.firstLoad = $load"""
DELETE_STATEMENT = """UNWIND $rows AS row
OPTIONAL MATCH (holder:User {name: row.user_name, ringId: row.user_ring})
OPTIONAL MATCH (held:Property {name: row.attr_name, ringId: row.attr_ring})
OPTIONAL MATCH (holder)-[edge:has]->(held)
WITH edge, CASE row.kind WHEN 'User' THEN holder WHEN 'Property' THEN held END AS node
DELETE edge, node"""

# Without a uniqueness constraint, two writers that merge the same node concurrently would both create it.
_CONSTRAINT_TEMPLATE = "CREATE CONSTRAINT IF NOT EXISTS FOR (node:{}) REQUIRE (node.name, node.ringId) IS UNIQUE"


class GraphStoreError(RuntimeError):
    """Raised when the store rejects a statement or all retries are exhausted."""


def http_post(request: urllib.request.Request, timeout: float) -> dict:
    with urllib.request.urlopen(request, timeout=timeout) as response:
        return json.load(response)


@dataclass(frozen=True)
class CypherGraphStore:
    """Posts each batch to ``url``, such as ``https://host/db/<name>/tx/commit``, as one transaction."""

    locks_nodes: ClassVar[bool] = True

    url: str
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    statement: str = MERGE_STATEMENT
    timeout_seconds: float = 30.0
    attempts: int = 5
    backoff_seconds: float = 0.5
    transport: Callable[[urllib.request.Request, float], dict] = http_post

    def merge(self, edges: DataFrame, load_id: int, batch_size: int) -> None:
        for label in ("User", "Property"):
            self.run(_CONSTRAINT_TEMPLATE.format(label))
        write_in_batches(
            edges,
            _BatchTransactionWriter(self, self.statement, {"load": load_id}),
            batch_size,
        )

    def delete(self, elements: DataFrame, batch_size: int) -> None:
        write_in_batches(
            elements, _BatchTransactionWriter(self, DELETE_STATEMENT, {}), batch_size
        )

    def run(self, statement: str, **parameters) -> None:
        """Run one statement, retrying with backoff on deadlocks, rate limits, server errors and network failures."""
        body = json.dumps(
            {"statements": [{"statement": statement, "parameters": parameters}]}
        )
        request = urllib.request.Request(
            self.url, body.encode(), {"Content-Type": "application/json"}
        )
        if self.user is not None:
            token = base64.b64encode(
                f"{self.user}:{self.password or ''}".encode()
            ).decode()
            request.add_unredirected_header("Authorization", f"Basic {token}")
        for attempt in range(self.attempts):
            time.sleep(self.backoff_seconds * (2**attempt - 1))
            transient_error = self._passing_trouble(request)
            if transient_error is None:
                return
        raise GraphStoreError(
            f"gave up after {self.attempts} attempts: {transient_error}"
        )

    def _passing_trouble(self, request: urllib.request.Request) -> str | None:
        try:
            errors = self.transport(request, self.timeout_seconds).get("errors", [])
        except urllib.error.HTTPError as error:
            if error.code < 500 and error.code not in (
                HTTPStatus.REQUEST_TIMEOUT,
                HTTPStatus.TOO_MANY_REQUESTS,
            ):
                raise GraphStoreError(str(error)) from None
            return str(error)
        except OSError as error:
            return str(error)
        if not all("TransientError" in error.get("code", "") for error in errors):
            raise GraphStoreError(str(errors))
        return str(errors) if errors else None


@dataclass(frozen=True)
class _BatchTransactionWriter(Destination):
    """Runs a statement on each batch. A retried task resends its batches, so the statement must be idempotent."""

    store: CypherGraphStore
    statement: str
    parameters: dict

    def take(self, batches: Iterator[pa.Table]) -> None:
        for batch in batches:
            self.store.run(self.statement, rows=batch.to_pylist(), **self.parameters)
