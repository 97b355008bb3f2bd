"""Test writing WARC archives and reading them in splits. Forged and corrupt records are synthetic test data."""

from __future__ import annotations

import gzip
import random

import pytest

from blocktally import LedgerError
from blocktally.llm.queries import warc_round_trip
from blocktally.llm.warc_reader import read_warc, resolve_revisits
from blocktally.llm.warc_writer import write_warc
from tests.llm.support import assert_matches_sql, with_conflicting_columns
from tests.support import assert_same_rows, create_df, collect_tuples

PAGES_SCHEMA = "page_id long, url string, html string"


def make_warc_record(payload: bytes, length: int | None = None) -> bytes:
    header = f"WARC/1.0\r\nwarc-type: resource\r\nNote: a\r\n  b\r\nContent-Length: {length or len(payload)}\r\n\r\n"
    return header.encode() + payload + b"\r\n\r\n"


def stored(content: bytes) -> bytes:
    """Return an uncompressed gzip member, so the content appears verbatim, including any magic bytes."""
    return gzip.compress(content, compresslevel=0)


def test_query_matches_reference_sql(any_strategy, corpus):
    assert_matches_sql(any_strategy, warc_round_trip, corpus)


@pytest.mark.parametrize("split_bytes", [37, 700, 10**6])
def test_ignores_records_embedded_in_payloads(spark, tmp_path, split_bytes):
    embedded_records = [make_warc_record(b"forged %d" % n) for n in range(9)]
    # The last embedded record ends where its enclosing record does, so parsing from it continues into the real records.
    payloads = [
        b"",
        b"".join(embedded_records),
        b"WARC/1.1\r\n" * 30,
        b"".join(map(stored, embedded_records)),
        make_warc_record(b"x", 10**17),
        b"\x1f\x8b\x08",
    ]
    payloads = [*payloads, embedded_records[0][:-4], b"plain"] * 2
    expected = []
    for name, wrap in (("a b%20.warc", bytes), ("c.warc.gz", stored)):
        members = [wrap(make_warc_record(payload)) for payload in payloads]
        (tmp_path / name).write_bytes(b"".join(members))
        expected += [
            (name, sum(map(len, members[:n])), "a b", payload)
            for n, payload in enumerate(payloads)
        ]
    records_df = read_warc(spark, str(tmp_path), split_bytes=split_bytes)
    actual_df = records_df.selectExpr(
        "substring_index(path, '/', -1)", "offset", "fields.note", "payload"
    )
    assert_same_rows(collect_tuples(actual_df), expected)


@pytest.mark.parametrize(
    ("name", "wrap"), [("cut.warc", bytes), ("cut.warc.gz", gzip.compress)]
)
def test_truncated_record_raises_if_strict_and_stops_reading_otherwise(
    spark, tmp_path, name, wrap
):
    valid_record = wrap(make_warc_record(b"whole"))
    (tmp_path / name).write_bytes(
        valid_record
        + wrap(make_warc_record(b"cut short" + make_warc_record(b"inner")))[:-3]
    )
    with pytest.raises(ValueError, match=f"offset {len(valid_record)}"):
        read_warc(spark, str(tmp_path))
    assert collect_tuples(
        read_warc(spark, str(tmp_path), strict=False).select("payload")
    ) == [(b"whole",)]


@pytest.mark.parametrize("compressed", [True, False])
def test_edge_case_pages_round_trip(small_batches, tmp_path, compressed):
    large_html = "é" * 50
    small_html = "e" * 99
    huge_html = random.Random(6).randbytes(1_500_000).hex()
    pages = [
        (2, "u", large_html),
        (1, "u", large_html),
        (1, "u", large_html),
        (None, "u", large_html),
        (3, "u", small_html),
        (4, "u", small_html),
    ]
    pages += [
        (5, None, None),
        (6, "http://a/\r\nWARC-Type: forged", "\r\n\r\n"),
        (7, "u" * 400_000, huge_html),
    ]
    output_dir = str(tmp_path / "archives")
    assert write_warc(
        with_conflicting_columns(create_df(small_batches, pages, PAGES_SCHEMA)),
        output_dir,
        compressed=compressed,
    ) == len(pages)
    records_df = read_warc(small_batches, output_dir, split_bytes=2**20).selectExpr(
        "*", "int(fields['warc-page-id']) AS id"
    )
    actual_df = resolve_revisits(records_df, "id").selectExpr(
        "id", "target_uri", "string(payload)", "original.id"
    )
    expected_overrides = {
        2: ("u", "", 1),
        5: ("about:blank", "", None),
        6: ("http://a/%0D%0AWARC-Type: forged", "\r\n\r\n", None),
    }
    assert_same_rows(
        collect_tuples(actual_df),
        [
            (page_id, *expected_overrides.get(page_id, (url, html, None)))
            for page_id, url, html in pages
        ],
    )


def test_archives_are_standard_gzip_and_never_overwritten(spark, tmp_path):
    pages_df = create_df(spark, [(1, "http://example.com/", "<p>")], PAGES_SCHEMA)
    output_dir = tmp_path / "archives"
    write_warc(pages_df, str(output_dir))
    (archive,) = output_dir.glob("*.warc.gz")
    content = gzip.decompress(archive.read_bytes())
    assert content.startswith(
        b"WARC/1.1\r\nWARC-Type: response\r\n"
    ) and content.endswith(b"\r\n\r\n<p>\r\n\r\n")
    with pytest.raises(LedgerError, match="earlier run"):
        write_warc(pages_df, str(output_dir))


def test_handles_empty_input(spark, tmp_path):
    assert write_warc(create_df(spark, [], PAGES_SCHEMA), str(tmp_path / "none")) == 0
    assert collect_tuples(read_warc(spark, str(tmp_path / "none"))) == []
