"""All captures, addresses and damage in these archives are made up for the tests."""

import base64
import gzip
import hashlib
import zlib
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from ringtrace.llm.warc import convert_arc_to_warc, read_warc
from tests.support import keyed, collect_tuples

HTTP_RESPONSE_HEADER = b"HTTP/1.0 200 OK\r\nServer: old\r\n\r\n"


def record(
    url: str,
    block: bytes,
    date: str = "19961104142103",
    version: int = 1,
    kind: str = "text/html",
) -> bytes:
    v2_fields = (
        " 200 fac069150613fe55599cc7fa88aa089d - 0 old.arc" if version == 2 else ""
    )
    return (
        f"{url} 192.0.2.7 {date} {kind}{v2_fields} {len(block)}\n".encode()
        + block
        + b"\n"
    )


def make_version_block(version: int = 1) -> bytes:
    return record(
        "filedesc://old.arc",
        f"{version} 0 Somebody\nURL and so on\n".encode(),
        version=version,
    )


@pytest.fixture
def convert(spark, tmp_path):
    def run_conversion(files: dict[str, bytes], target: str = "warc", **options):
        (source := tmp_path / "old crawl").mkdir(exist_ok=True)
        for name, content in files.items():
            (source / name).write_bytes(
                gzip.compress(content) if name.endswith(".gz") else content
            )
        report = convert_arc_to_warc(
            spark, str(source), str(tmp_path / target), **options
        )
        return report, read_warc(spark, str(tmp_path / target))

    return run_conversion


@pytest.mark.parametrize(("version", "name"), [(1, "a.arc"), (2, "a.arc.gz")])
def test_maps_arc_capture_to_warc_fields(convert, version, name):
    _, records = convert(
        {
            name: make_version_block(version)
            + record(
                "http://a.example/x y", HTTP_RESPONSE_HEADER + b"hi", version=version
            )
        }
    )
    info, response = records.toArrow().to_pylist()
    assert (info["record_type"], response["record_type"]) == ("warcinfo", "response")
    assert f"arc-version: {version} 0 Somebody".encode() in info["payload"]
    assert (response["url"], response["payload"], response["intact"]) == (
        "http://a.example/x%20y",
        b"hi",
        True,
    )
    assert response["date"] == datetime(1996, 11, 4, 14, 21, 3, tzinfo=UTC)
    assert response["http_headers"] == [("server", "old")]
    headers = dict(response["headers"])
    assert (
        headers["warc-payload-digest"]
        == f"sha1:{base64.b32encode(hashlib.sha1(b'hi').digest()).decode()}"
    )
    assert (headers["warc-ip-address"], headers["warc-warcinfo-id"]) == (
        "192.0.2.7",
        info["record_id"],
    )
    assert headers.get("arc-result-code") == ("200" if version == 2 else None)


def test_length_delimited_payloads_round_trip_arbitrary_bytes(convert):
    embedded_record = record("http://inner.example/", b"x") + b"WARC/1.1\r\n\r\n"
    payloads = [b"", b"\n\n", bytes(range(256)), embedded_record, b"long " * 4_000_000]
    captures = [
        record(f"http://a.example/{i}", HTTP_RESPONSE_HEADER + payload)
        for i, payload in enumerate(payloads)
    ]
    _, records = convert({"a.arc": make_version_block() + b"".join(captures)})
    assert [
        row[0]
        for row in collect_tuples(
            records.filter("record_type = 'response'").select("payload")
        )
    ] == payloads


def test_infers_record_type_from_protocol_in_mixed_version_file(convert):
    v1_records = record(
        "dns:a.example", b"a.example. 60 IN A 192.0.2.7", kind="text/dns"
    ) + record("ftp://a.example/", b"x")
    v2_records = record("http://a.example/", b"<p>no head", "199611", 2) + record(
        "https://a.example/", HTTP_RESPONSE_HEADER, version=2
    )
    _, records = convert(
        {
            "a.arc": make_version_block(1)
            + v1_records
            + make_version_block(2)
            + v2_records
        }
    )
    assert keyed(
        records.filter("url IS NOT NULL").selectExpr(
            "url", "record_type", "headers['warc-date']"
        )
    ) == {
        "dns:a.example": ("response", "1996-11-04T14:21:03Z"),
        "ftp://a.example/": ("resource", "1996-11-04T14:21:03Z"),
        "http://a.example/": ("resource", "1996-11-01T00:00:00Z"),
        "https://a.example/": ("response", "1996-11-04T14:21:03Z"),
    }


def test_large_duplicate_payloads_become_revisits_of_preferred_capture_across_files(
    convert,
):
    def make_crawl(year: int) -> bytes:
        captures = (
            record(
                f"http://{year}.example/{size}",
                HTTP_RESPONSE_HEADER + b"x" * size,
                f"{year}",
            )
            for size in (999, 1000)
        )
        return make_version_block() + b"".join(captures)

    files = {
        f"{name}.arc": make_crawl(year) for name, year in zip("abc", (2002, 2001, 2003))
    }
    for target, prefer, year in (
        ("earliest", None, 2001),
        ("latest", -F.left("date", F.lit(4)).cast("int"), 2003),
    ):
        report, records = convert(files, target, prefer=prefer)
        original = records.filter(f"url = 'http://{year}.example/1000'").first()
        revisits = records.filter("record_type = 'revisit'").collect()
        assert [(row.refers_to, row.payload) for row in revisits] == [
            (original.record_id, b"")
        ] * 2
        assert {row.headers["warc-payload-digest"] for row in revisits} == {
            original.headers["warc-payload-digest"]
        }
        assert collect_tuples(report.agg(F.sum("responses"), F.sum("revisits"))) == [
            (4, 2)
        ]
    assert (
        convert(files, "whole", revisit_from_bytes=None)[1]
        .filter("record_type = 'revisit'")
        .isEmpty()
    )


def test_duplicate_records_get_unique_ids_and_first_keeps_payload(convert):
    _, records = convert(
        {
            "a.arc": make_version_block()
            + 3 * record("http://a.example/", HTTP_RESPONSE_HEADER + b"x" * 1000)
        }
    )
    record_types = keyed(records.select("record_id", "record_type"))
    assert list(record_types.values()) == ["warcinfo", "response", "revisit", "revisit"]


def test_reports_skipped_bytes_and_flags_truncated_records(convert):
    truncated_record = record(
        "http://b.example/", HTTP_RESPONSE_HEADER + b"0123456789"
    )[:-6]
    corrupt_arc = (
        make_version_block()
        + b"stray line\n"
        + record("http://a.example/", HTTP_RESPONSE_HEADER)
        + truncated_record
    )
    report, records = convert({"a.arc": corrupt_arc})
    assert collect_tuples(report.select("responses", "truncated", "skipped_bytes")) == [
        (2, 1, 11)
    ]
    assert collect_tuples(
        records.filter("headers['warc-truncated'] IS NOT NULL").select("payload")
    ) == [(b"01234",)]


def test_output_is_deterministic_with_one_gzip_member_per_record(convert, tmp_path):
    files = {
        "a.arc": make_version_block()
        + record("http://a.example/", HTTP_RESPONSE_HEADER)
    }
    outputs = [
        Path(
            convert(files, target)[0].first().warc_file.removeprefix("file:")
        ).read_bytes()
        for target in "xy"
    ]
    assert outputs[0] == outputs[1]
    first_member = zlib.decompressobj(31)
    assert first_member.decompress(outputs[0]).startswith(
        b"WARC/1.1\r\nWARC-Record-ID: <urn:uuid:"
    )
    assert gzip.decompress(first_member.unused_data).endswith(
        b"\r\n\r\n" + HTTP_RESPONSE_HEADER + b"\r\n\r\n"
    )
    with pytest.raises(FileExistsError):
        convert(files, "x")


def test_empty_source_directory_returns_no_records(convert):
    report, records = convert({})
    assert report.isEmpty() and records.isEmpty()


@pytest.mark.parametrize(
    "content",
    [b"just text\n", make_version_block().replace(b"1 0 Somebody", b"3 0 Somebody")],
)
def test_unsupported_format_raises_error_with_file_name(convert, content):
    with pytest.raises(Exception, match=r"wrong\.arc: .*ARC version"):
        convert({"wrong.arc": content})


def test_reader_detects_modified_block(spark, convert, tmp_path):
    convert(
        {
            "a.arc": make_version_block()
            + record("http://a.example/", HTTP_RESPONSE_HEADER + b"true")
        }
    )
    content = gzip.decompress(next((tmp_path / "warc").glob("*.warc.gz")).read_bytes())
    (tmp_path / "changed.warc").write_bytes(content.replace(b"true", b"fake"))
    assert collect_tuples(
        read_warc(spark, str(tmp_path / "changed.warc")).select("intact")
    ) == [(True,), (False,)]
