"""Convert legacy ARC files to deduplicated WARC files, and read WARC files.

Payloads are never shuffled. The first pass extracts record metadata, which Spark uses to find duplicate payloads.
The second pass rewrites each file in the task that reads it.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from collections import Counter
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ringtrace.llm.archive_files import list_files, reading, writing
from ringtrace.llm.archive_records import (
    ArcReader,
    ArcRecord,
    header_fields,
    labelled_digest,
    split_http,
    warc_record,
    warc_records,
)
from ringtrace.llm.batches import rows_to_batches, map_arrow_partitions, batches_to_rows
from ringtrace.plans.scratch import materialize
from ringtrace.plans.skew import with_group_totals
from ringtrace.plans.task_files import create_output_folder

_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
# Placeholders that ARC writers use for missing values.
_UNKNOWN_VALUES = ("-", "0", "0.0.0.0", "no-type", "unk", "unknown")

_RESPONSE_SCHEMA = """file string, offset bigint, record_id string, url string, date string,
    http_headers map<string, string>, payload_bytes bigint, payload_sha256 binary"""
_REPORT_SCHEMA = """arc_file string, warc_file string, responses bigint, revisits bigint, resources bigint,
    truncated bigint, skipped_bytes bigint"""
_RECORD_SCHEMA = "file string, headers map<string, string>, http_headers map<string, string>, payload binary, intact boolean"


def convert_arc_to_warc(
    spark: SparkSession,
    arc_path: str,
    warc_folder: str,
    revisit_from_bytes: int | None = 1000,
    prefer: Column | None = None,
    gzip_level: int = 3,
) -> DataFrame:
    """Convert each ARC file at ``arc_path`` to a WARC file in a new ``warc_folder``; return one report row per file.

    Version blocks become ``warcinfo`` records, HTTP and DNS responses become ``response`` records, and everything else
    becomes a ``resource``. Blocks are preserved byte for byte. Record ids are derived from the file URI and record
    offset, so retries are idempotent. Records truncated at end of file are kept and flagged, and corrupt lines are
    skipped and counted. A non-ARC file fails the job.

    Complete HTTP responses with identical payloads of at least ``revisit_from_bytes`` bytes are deduplicated: one keeps
    its payload and the rest become ``revisit`` records that refer to it. Pass None to disable deduplication. The
    original is chosen by the smallest ``prefer`` value (nulls last), then the earliest date, then file and offset.
    ``prefer`` may reference ``url``, ``date`` and ``http_headers``.
    """
    files = list_files(spark, arc_path)
    target = create_output_folder(spark, warc_folder)
    # Add a trailing sentinel row per file so that files without revisits are still converted.
    work_items = files.selectExpr(
        "file", "bigint(NULL) AS offset", "CAST(NULL AS array<string>) AS original"
    )
    if revisit_from_bytes is not None:
        responses = map_arrow_partitions(
            files,
            lambda batches: rows_to_batches(_read_arc_responses(batches)),
            _RESPONSE_SCHEMA,
        )
        revisits = _find_revisits(
            responses.filter(F.col("payload_bytes") >= revisit_from_bytes), prefer
        )
        work_items = work_items.union(revisits).repartition(
            max(files.count(), 1), "file"
        )
        work_items = work_items.sortWithinPartitions("file", F.asc_nulls_last("offset"))
    return materialize(
        map_arrow_partitions(
            work_items,
            partial(_convert_files, target=target, level=gzip_level),
            _REPORT_SCHEMA,
        )
    )


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files from a path, folder or glob, returning one row per record.

    ``payload`` is the block without its HTTP headers, so it is empty for a revisit. ``intact`` indicates whether the
    block matches its declared SHA-1 digest, and is null if none is declared. A malformed file fails the job.
    """
    records = map_arrow_partitions(
        list_files(spark, path),
        lambda batches: rows_to_batches(_read_warc_records(batches)),
        _RECORD_SCHEMA,
    )
    return records.selectExpr(
        "headers['warc-record-id'] AS record_id",
        "headers['warc-type'] AS record_type",
        "headers['warc-target-uri'] AS url",
        "try_to_timestamp(headers['warc-date']) AS date",
        "headers['warc-refers-to'] AS refers_to",
        "*",
    )


def _make_record_id(file: str, offset: int) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{file}#{offset}').urn}>"


def _split_http_record(record: ArcRecord) -> tuple[bytes, bytes]:
    is_http = record.fields["url"].lower().startswith(("http:", "https:"))
    return split_http(record.block) if is_http else (b"", record.block)


def _read_arc_responses(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for (file,) in batches_to_rows(batches):
        with reading(file) as stream:
            for record in ArcReader(stream):
                http_header, payload = _split_http_record(record)
                if http_header and not record.is_truncated:
                    yield {
                        "file": file,
                        "offset": record.offset,
                        "record_id": _make_record_id(file, record.offset),
                        "url": record.fields["url"],
                        "date": record.fields["date"],
                        "http_headers": header_fields(http_header),
                        "payload_bytes": len(payload),
                        # SHA-1 collisions exist on the web, so deduplicate on SHA-256.
                        "payload_sha256": hashlib.sha256(payload).digest(),
                    }


def _find_revisits(responses: DataFrame, prefer: Column | None) -> DataFrame:
    """Return ``(file, offset, original)`` per duplicate payload; ``original`` has the original's id, URL and date."""
    prefer = F.lit(0) if prefer is None else prefer
    sort_keys = (
        prefer.isNull().alias("last"),
        prefer.alias("value"),
        "date",
        "file",
        "offset",
    )
    record = F.struct(*sort_keys, "record_id", "url")
    payload_index = materialize(
        responses.select("payload_sha256", record.alias("record"))
    )
    duplicates = with_group_totals(
        payload_index, "payload_sha256", first=F.min("record")
    ).filter("record.record_id <> first.record_id")
    return duplicates.selectExpr(
        "record.file", "record.offset", "array(first.record_id, first.url, first.date)"
    )


def _convert_files(
    batches: Iterator[pa.RecordBatch], target: str, level: int
) -> Iterator[dict]:
    by_file = groupby(batches_to_rows(batches), itemgetter(0))
    return rows_to_batches(
        _convert_file(file, revisits, target, level) for file, revisits in by_file
    )


def _convert_file(
    file: str, revisits: Iterator[tuple], target: str, level: int
) -> dict:
    """Convert one ARC file to WARC, merging in ``revisits``, which must be sorted by offset."""
    stem = re.sub(r"(\.arc)?(\.gz)?$", "", file.rpartition("/")[2])
    filename = f"{stem}-{hashlib.sha256(file.encode()).hexdigest()[:16]}.warc.gz"
    type_counts, truncated_count = Counter(), 0
    _, next_revisit_offset, original = next(revisits)
    with reading(file) as stream, writing(f"{target}/{filename}", level) as write:
        for record in (reader := ArcReader(stream)):
            record_id = _make_record_id(file, record.offset)
            if record.describes_file:
                warcinfo_id = record_id
                fields, block = _build_warcinfo_record(record, filename)
            else:
                fields, block = _build_capture_record(
                    record,
                    warcinfo_id,
                    original if record.offset == next_revisit_offset else None,
                )
            if record.offset == next_revisit_offset:
                _, next_revisit_offset, original = next(revisits)
            write(
                warc_record(
                    {"WARC-Record-ID": record_id, "WARC-Date": record.fields["date"]}
                    | fields,
                    block,
                )
            )
            type_counts[fields["WARC-Type"]] += 1
            truncated_count += record.is_truncated
    counts = {
        f"{record_type}s": type_counts[record_type]
        for record_type in ("response", "revisit", "resource")
    }
    corruption_stats = {
        "truncated": truncated_count,
        "skipped_bytes": reader.skipped_bytes,
    }
    return (
        {"arc_file": file, "warc_file": f"{target}/{filename}"}
        | counts
        | corruption_stats
    )


def _build_warcinfo_record(record: ArcRecord, filename: str) -> tuple[dict, bytes]:
    arc_version = record.block.strip().splitlines()[0].decode(errors="replace")
    block = f"format: WARC File Format 1.1\r\nconverted-from: {record.fields['url']}\r\narc-version: {arc_version}\r\n"
    return {
        "WARC-Type": "warcinfo",
        "WARC-Filename": filename,
        "Content-Type": "application/warc-fields",
    }, block.encode()


def _build_capture_record(
    record: ArcRecord, warcinfo_id: str, original: list[str] | None
) -> tuple[dict, bytes]:
    arc_fields = {
        name: value
        for name, value in record.fields.items()
        if value not in _UNKNOWN_VALUES
    }
    http_header, payload = _split_http_record(record)
    media_type = arc_fields.get("content_type", "application/octet-stream")
    fields = {
        "WARC-Type": (
            "response"
            if http_header or arc_fields["url"].startswith("dns:")
            else "resource"
        ),
        "WARC-Target-URI": arc_fields["url"],
        "WARC-IP-Address": arc_fields.get("ip_address"),
        "WARC-Warcinfo-ID": warcinfo_id,
        "WARC-Payload-Digest": labelled_digest(payload),
        "WARC-Truncated": "unspecified" if record.is_truncated else None,
        "ARC-Result-Code": arc_fields.get("result"),
        "ARC-Checksum": arc_fields.get("checksum"),
        "ARC-Location": arc_fields.get("location"),
        "Content-Type": (
            "application/http; msgtype=response" if http_header else media_type
        ),
    }
    if original is None:
        return fields, record.block
    reference_fields = dict(
        zip(
            ("WARC-Refers-To", "WARC-Refers-To-Target-URI", "WARC-Refers-To-Date"),
            original,
        )
    )
    return (
        fields
        | {"WARC-Type": "revisit", "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE}
        | reference_fields,
        http_header,
    )


def _read_warc_records(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for (file,) in batches_to_rows(batches):
        with reading(file) as stream:
            for fields, block in warc_records(stream):
                is_http = fields.get("content-type", "").startswith("application/http")
                http_header, payload = split_http(block) if is_http else (b"", block)
                declared_digest = fields.get("warc-block-digest", "")
                is_intact = (
                    declared_digest == labelled_digest(block)
                    if re.fullmatch("sha1:[A-Z2-7]{32}", declared_digest)
                    else None
                )
                content = {
                    "http_headers": header_fields(http_header),
                    "payload": payload,
                    "intact": is_intact,
                }
                yield {"file": file, "headers": fields} | content
