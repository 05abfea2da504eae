"""Durable checkpoints that let another process resume a long-running job."""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession

from ringtrace.plans.files import Folder, TemporaryFolder
from ringtrace.plans.scratch import SavedTable, write_with_metrics

# Lambda variable, expression and JVM object ids vary between runs. String literals are captured to preserve them.
_GENERATED_NAME_PATTERN = re.compile(
    r"(?P<text>'(?:[^'\\]|\\.)*')|\b[xyz]_\d+\b|#\d+|@[0-9a-f]+\b"
)


class Stopped(Exception):
    """The job was stopped on request. Its progress is checkpointed, and no output has been published."""


class CheckpointMismatchError(ValueError):
    """The checkpoint folder belongs to a run with different inputs, rules or settings."""


def checksum(rows: DataFrame) -> str:
    """Return an order-independent checksum of the rows."""
    hash_sum = "coalesce(sum(CAST(xxhash64(to_json(struct(*))) AS decimal(28, 0))), 0)"
    return rows.selectExpr(f"md5(concat_ws(' ', count(1), {hash_sum}))").first()[0]


def signature(*rules: Column) -> str:
    """Return a fingerprint of the column expressions that is stable across processes.

    Python functions are identified by name only.
    """
    canonical_ids: dict[str, int] = {}
    serialized = "\n".join(
        repr(rule).removeprefix("Column<'").removesuffix("'>") for rule in rules
    )
    normalized = _GENERATED_NAME_PATTERN.sub(
        lambda match: match["text"]
        or f"#{canonical_ids.setdefault(match[0], len(canonical_ids))}",
        serialized,
    )
    return hashlib.sha256(normalized.encode()).hexdigest()


class Progress:
    """Numbered steps and their tables. A table is committed once a manifest lists it, so partial writes are never read.

    ``should_stop(step)`` is called after every new step, for example to enforce a time limit. After a stop
    or a crash, a run with the same ``path`` resumes after the last committed step.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        should_stop: Callable[[int], bool] | None = None,
    ):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._should_stop = should_stop

    def claim(self, *inputs: DataFrame, **settings: object) -> None:
        """Record the run's input checksums and settings, or raise if they differ from those already stored."""
        fingerprint = json.loads(
            json.dumps({"inputs": list(map(checksum, inputs)), **settings})
        )
        if not self._folder.has("input.json"):
            self._folder.publish_json("input.json", fingerprint)
        elif self._folder.read_json("input.json") != fingerprint:
            raise CheckpointMismatchError(
                f"{self._folder.path} holds the progress of another run"
            )

    def part(self, name: str) -> Progress:
        """Return a nested store for a preprocessing job with its own inputs and steps."""
        return Progress(self._spark, f"{self._folder.path}/{name}")

    @property
    def last_step(self) -> int | None:
        manifests = (
            name
            for name in self._folder.names()
            if name.startswith("step-") and name.endswith(".json")
        )
        return max(
            (
                int(name.removeprefix("step-").removesuffix(".json"))
                for name in manifests
            ),
            default=None,
        )

    def save(self, rows: DataFrame, **totals: Column) -> SavedTable:
        """Write a table that persists after the application ends."""
        folder = TemporaryFolder(self._spark, self._folder.path, "table")
        metrics = write_with_metrics(rows, folder.path, **totals)
        return SavedTable(
            rows.sparkSession.read.schema(rows.schema).parquet(folder.path),
            metrics,
            folder,
        )

    def record(self, step: int, tables: dict[str, SavedTable]) -> None:
        manifest = {
            role: {"folder": table.folder.name, "totals": table.totals}
            for role, table in tables.items()
        }
        self._folder.publish_json(f"step-{step}.json", manifest)

    def recall(self, step: int, *roles: str) -> dict[str, SavedTable]:
        """Load the tables of a committed step, optionally limited to the given ``roles``.

        They may belong to an earlier run, so discarding them does not delete any files.
        """
        tables = {}
        manifest = self._folder.read_json(f"step-{step}.json")
        for role in roles or manifest:
            folder = Folder(
                self._spark, f"{self._folder.path}/{manifest[role]['folder']}"
            )
            tables[role] = SavedTable(
                self._spark.read.parquet(folder.path), manifest[role]["totals"], folder
            )
        return tables

    def stop_if_asked(self, step: int) -> None:
        if self._should_stop is not None and self._should_stop(step):
            raise Stopped(f"stopped after step {step}")
