"""Tests for WARC I/O. Pages and archives are synthetic, and some are deliberately corrupted."""

import gzip
import hashlib
import io
import random
import tracemalloc

import pytest

from edgewright.llm import warc
from edgewright.llm.tables import PAGE_SCHEMA
from edgewright.llm.warc_records import encode_record, labelled_digest, read_records
from edgewright.runtime.jobs import JobError
from tests.llm.corpus import generate_text, with_conflicting_columns
from tests.support import to_multiset, table

SHARED_CONTENT = "é" * 500
PAGES = [
    *[(n, f"http://a.example/{n}", SHARED_CONTENT) for n in range(30)],
    (29, "http://a.example/29", SHARED_CONTENT),
    (3, "http://a.example/3", SHARED_CONTENT),
    (None, None, SHARED_CONTENT),
    (40, "http://a.example/x\r\nWARC-Type: fake", SHARED_CONTENT[:-1] + "e"),
    (41, "", SHARED_CONTENT[:-1] + "e"),
    (42, "http://é.example/", None),
    (43, None, ""),
    (
        44,
        "http://a.example/",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\x00\U0001f9ec",
    ),
    (45, "http://a.example/long", generate_text(400_000, 0)),
]


def make_resource_record(block: bytes, **headers: str) -> bytes:
    return encode_record({"WARC-Type": "resource", **headers}, block)


def read_bytes(archive: bytes, with_payload: bool = True) -> list:
    return list(read_records(io.BufferedReader(io.BytesIO(archive)), with_payload))


def test_round_trip_deduplicates_identical_payloads(spark, as_at_scale, tmp_path):
    output_dir = str(tmp_path / "crawl 100%")
    warc.write_archives(
        with_conflicting_columns(table(spark, PAGE_SCHEMA, PAGES)), output_dir
    )
    expected_index, expected_payloads = [], []
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        is_revisit = html == SHARED_CONTENT and page_id not in (29, None)
        type_and_ref = ("revisit", 29) if is_revisit else ("response", None)
        expected_index.append(
            (
                page_id,
                len(payload),
                hashlib.sha1(payload).hexdigest(),
                *type_and_ref,
                "ok",
            )
        )
        expected_payloads.append((None if is_revisit else payload,))
    records = warc.read_archives(spark, output_dir)
    assert to_multiset(warc.build_page_index(records)) == to_multiset(expected_index)
    assert to_multiset(records.select("payload")) == to_multiset(expected_payloads)
    with pytest.raises(JobError, match="not empty"):
        warc.write_archives(table(spark, PAGE_SCHEMA, PAGES), output_dir)


def test_each_record_is_a_separate_gzip_member():
    members = [
        make_resource_record(b""),
        make_resource_record(random.Random(0).randbytes(100_000)),
        make_resource_record(b"last"),
    ]
    archive = b"".join(members)
    for member, record in zip(members, read_bytes(archive), strict=True):
        decompressed = gzip.decompress(
            archive[record.offset : record.offset + len(member)]
        )
        assert decompressed.startswith(b"WARC/1.1\r\n")
        assert decompressed.endswith(b"\r\n\r\n" + record.payload + b"\r\n\r\n")


def make_altered_record(old: bytes, new: bytes) -> bytes:
    return gzip.compress(
        gzip.decompress(make_resource_record(b"twelve bytes")).replace(old, new)
    )


@pytest.mark.parametrize(
    ("member", "status"),
    [
        (make_altered_record(b"twelve", b"eleven"), "bad_block_digest"),
        (make_altered_record(b"Length: 12", b"Length: 11"), "bad_length"),
        (make_altered_record(b"Length: 12", b"Length: 99"), "bad_length"),
        (make_altered_record(b"Length: 12", b"Length: -1"), "bad_header"),
        (make_altered_record(b"WARC/1.1", b"JUNK"), "bad_header"),
        (
            make_resource_record(
                b"a", **{"WARC-Payload-Digest": labelled_digest(b"b")}
            ),
            "bad_payload_digest",
        ),
        (make_resource_record(b"a")[:-8] + bytes(8), "bad_gzip"),
        (b"junk \x1f\x8b\x08 more junk" * 3000, "bad_gzip"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_corrupt_record_does_not_affect_adjacent_records(member, status):
    records = read_bytes(
        make_resource_record(b"before") + member + make_resource_record(b"after")
    )
    assert [(record.status, record.payload) for record in records] == [
        ("ok", b"before"),
        (status, None),
        ("ok", b"after"),
    ]


def test_truncated_archive_is_reported():
    records = read_bytes(
        make_resource_record(b"whole") + make_resource_record(b"cut off")[:-20]
    )
    assert [record.status for record in records] == ["ok", "truncated"]


def test_parses_hex_digests_and_folded_headers():
    digest = hashlib.sha256(b"a").hexdigest()
    member = make_resource_record(
        b"a", **{"WARC-Payload-Digest": f"SHA-256:{digest}", "Note": "one\r\n two"}
    )
    (record,) = read_bytes(member)
    assert (record.status, record.payload_digest) == ("ok", digest)
    assert record.headers["note"] == "one two"


def test_large_record_is_verified_in_bounded_memory():
    archive = make_resource_record(bytes(30_000_000))
    tracemalloc.start()
    (record,) = read_bytes(archive, with_payload=False)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert (record.status, record.payload_bytes) == ("ok", 30_000_000)
    assert peak_bytes < 1_000_000


def test_revisit_without_original_is_flagged(spark, tmp_path):
    warc.write_archives(table(spark, PAGE_SCHEMA, PAGES[:2]), str(tmp_path))
    revisits = warc.read_archives(spark, str(tmp_path)).filter("payload IS NULL")
    assert to_multiset(
        warc.build_page_index(revisits).select("page_id", "refers_to", "status")
    ) == to_multiset([(0, None, "missing_original")])


def test_empty_input_produces_no_records(spark, tmp_path):
    warc.write_archives(table(spark, PAGE_SCHEMA, []), str(tmp_path))
    assert (
        warc.build_page_index(warc.read_archives(spark, str(tmp_path))).collect() == []
    )
