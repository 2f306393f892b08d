"""Tests for WARC round trips and record boundary detection in synthetic files with nested WARC payloads."""

from __future__ import annotations

import base64
import gzip
import hashlib
from itertools import accumulate

import pytest

from assayer.llm import queries, warc, warc_records
from assayer.sources.scratch import literal_table
from tests.llm.support import generate_text, stored, with_conflicting_columns

PAGE_SCHEMA = "page_id bigint, url string, html string"


def record(record_id: str, block: bytes, compress: bool) -> bytes:
    """Serialize a WARC record, optionally gzipped at level 0 so magic bytes in the payload stay visible."""
    serialized = warc_records.serialize_record(
        {"WARC-Type": "resource", "WARC-Record-ID": record_id}, block, compress=False
    )
    return gzip.compress(serialized, 0, mtime=0) if compress else serialized


def reference_report(pages: list[tuple]) -> list[tuple]:
    first_id_by_payload, report = {}, []
    for page_id, _, html in sorted(pages, key=lambda page: (page[0] is None, page[0])):
        payload = (html or "").encode()
        dedup_fields = (
            ("response", None)
            if first_id_by_payload.setdefault(payload, page_id) == page_id
            else ("revisit", first_id_by_payload[payload])
        )
        report.append(
            (
                page_id,
                len(payload),
                base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                *dedup_fields,
            )
        )
    return sorted(report, key=repr)


@pytest.mark.parametrize("compress", [False, True])
@pytest.mark.parametrize("range_bytes", [97, 1500, 1 << 22])
def test_ignores_records_nested_in_payloads(spark, tmp_path, compress, range_bytes):
    inner = b"".join(record(f"inner-{i}", b"x" * i, compress) for i in range(12))
    # The third payload's last nested record ends where the outer record does, so both have the same next record.
    payloads = [
        b"",
        inner,
        b"lead" + inner[:-4],
        b"WARC/1.1\r\n" * 50,
        b"\x1f\x8b\x08" * 50,
        *[b"plain"] * 20,
        inner,
    ]
    records = [
        record(f"outer-{i}", payload, compress) for i, payload in enumerate(payloads)
    ]
    for name in ("one.warc", "tw o%41é.warc"):
        (tmp_path / name).write_bytes(b"".join(records))
    (tmp_path / "empty.warc").touch()
    rows = warc.read_records(spark, str(tmp_path), range_bytes).collect()
    offsets = accumulate(map(len, records), initial=0)
    expected = [
        (next(offsets), f"outer-{i}", payload) for i, payload in enumerate(payloads)
    ]
    assert sorted(
        (row.offset, row.fields["warc-record-id"], row.payload) for row in rows
    ) == sorted(expected * 2)


@pytest.mark.parametrize("compress", [False, True])
def test_reports_unparsed_remainder_of_corrupt_file(spark, tmp_path, compress):
    valid_record = record("a", b"payload" * 40, compress)
    (tmp_path / "cut.warc").write_bytes(valid_record * 2 + valid_record[:-9])
    (tmp_path / "junk.warc").write_bytes(b"junk" + valid_record)
    rows = (
        warc.read_records(spark, str(tmp_path), 300)
        .selectExpr("offset", "length", "fields IS NULL")
        .collect()
    )
    size = len(valid_record)
    assert sorted(rows) == [
        (0, size, False),
        (0, size + 4, True),
        (size, size, False),
        (2 * size, size - 9, True),
    ]


def test_edge_case_pages_round_trip(spark, tmp_path):
    forged_record = record("forged", b"x", compress=False).decode()
    long_text = generate_text(1, 400_000)
    pages = [
        (5, None, None),
        (3, "", ""),
        (-1, "http://a.example/\r\nWARC-Type: x", forged_record),
        (9, "é" * 999_999, long_text),
    ]
    pages += [
        *((page_id, "u", "🙂\r\n\r\n") for page_id in (7, 7, 8)),
        (None, "u", long_text),
        (None, "u", "own"),
    ]
    with_conflicting_columns(literal_table(spark, pages, PAGE_SCHEMA)).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    assert sorted(
        map(tuple, queries.archived_pages(spark, str(tmp_path)).collect()), key=repr
    ) == reference_report(pages)


def test_stored_pages_round_trip_through_standard_gzip_files(
    spark, medium_dir, store, tmp_path
):
    pages = [tuple(page.values()) for page in stored(medium_dir, "pages")]
    report = queries.archived_pages(spark, medium_dir, store).collect()
    assert sorted(map(tuple, report), key=repr) == reference_report(pages)
    content = b"".join(
        gzip.decompress(path.read_bytes()) for path in (tmp_path / "store").iterdir()
    )
    assert content.count(b"WARC/1.1\r\nWARC-Type: ") == len(pages)


def test_write_pages_skips_dedup_for_small_payloads_and_rejects_existing_output(
    spark, store
):
    pages = literal_table(
        spark,
        [
            (page_id, "u", html)
            for page_id, html in enumerate(["ab", "ab", "abc", "abc"])
        ],
        PAGE_SCHEMA,
    )
    warc.write_pages(pages, store, "2025-01-02", revisit_bytes=3, compress=False)
    rows = sorted(
        warc.read_records(spark, store).collect(),
        key=lambda row: row.fields["warc-record-id"],
    )
    assert [row.fields["warc-type"] for row in rows] == [
        "response",
        "response",
        "response",
        "revisit",
    ]
    assert (rows[3].fields["warc-refers-to"], rows[3].payload) == (
        rows[2].fields["warc-record-id"],
        b"",
    )
    assert rows[0].fields["warc-date"] == "2025-01-02T00:00:00Z"
    with pytest.raises(FileExistsError):
        warc.write_pages(pages, store, "2025-01-02")
