"""Test WARC archives by reading them with the library and frame by frame with plain Zstandard."""

import hashlib
import io
import struct
from datetime import UTC, datetime
from pathlib import Path

import pytest
import zstandard

from tests.llm.samples import generate_text, make_dirty_docs
from tests.support import assert_rows, create_df
from wordtide.llm.warc import WarcOptions, describe_payloads, read_warc, write_warc
from wordtide.llm.warc_format import read_records

SCHEMA = "page_id long, url string, html string"
OPTIONS = WarcOptions(
    archive_bytes=20_000, captured_at=datetime(2024, 3, 1, tzinfo=UTC)
)


def page(seed, n_words=60):
    return f"<html><head><title>Invented</title></head><body><p>{generate_text(seed, n_words)}</p></html>"


PAGES = [
    *[(n, f"https://site{n % 7}.example/{n}", page(n)) for n in range(200)],
    *[(n, f"https://mirror.example/{n}", page(5)) for n in range(300, 400)],
    (-4, None, page(9)),
    (500, "", None),
    (501, "https://a.example/\r\nWARC-Type: é x", ""),
    (502, "u", "x" * 99),
    (503, "u", "x" * 99),
    (504, "u", "é" * 50),
    (505, "u", "é" * 50),
    (506, "u", "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"),
    (507, "u", page("long", 200_000)),
]


def expected_descriptions():
    first_id_by_payload = {}
    for page_id, _, html in sorted(PAGES):
        payload = (html or "").encode()
        original_id = (
            first_id_by_payload.setdefault(payload, page_id)
            if len(payload) >= 100
            else page_id
        )
        type_and_ref = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        yield page_id, len(payload), hashlib.sha256(payload).hexdigest(), *type_and_ref


@pytest.fixture(scope="module")
def archived(spark, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("warc") / "a crawl"
    pages_df = make_dirty_docs(
        create_df(spark, SCHEMA, PAGES), "digest", "payload", key="page_id"
    )
    return output_dir, write_warc(pages_df, str(output_dir), OPTIONS).collect()


def test_payloads_round_trip_and_duplicates_become_revisits(spark, archived):
    records_df = read_warc(spark, str(archived[0]))
    assert_rows(describe_payloads(records_df), expected_descriptions())
    rows_by_id = {row.page_id: row for row in records_df.collect()}
    for page_id, _, html in PAGES:
        assert rows_by_id[page_id].payload in (None, (html or "").encode())
    assert rows_by_id[501].url == "https://a.example/%0D%0AWARC-Type:%20%C3%A9%20x"
    assert (
        rows_by_id[-4].url == "urn:page:-4"
        and rows_by_id[-4].date == "2024-03-01T00:00:00Z"
    )


def test_skewed_payloads_round_trip_without_broadcast(
    spark, tmp_path, nothing_is_small
):
    write_warc(create_df(spark, SCHEMA, PAGES), str(tmp_path))
    assert_rows(
        describe_payloads(read_warc(spark, str(tmp_path))), expected_descriptions()
    )


def test_each_record_decompresses_independently_with_header_dictionary(archived):
    output_dir, index = archived
    assert any(not row.file_name.endswith("-0000.warc.zst") for row in index)
    bytes_with_dict = bytes_without_dict = 0
    for row in index:
        content = (output_dir / "archives" / row.file_name).read_bytes()
        magic, dict_size = struct.unpack_from("<II", content)
        assert magic == 0x184D2A5D
        dictionary = zstandard.ZstdCompressionDict(
            zstandard.decompress(content[8 : 8 + dict_size])
        )
        frame = content[row.offset : row.offset + row.length]
        assert zstandard.get_frame_parameters(frame).dict_id == dictionary.dict_id() > 0
        record = zstandard.ZstdDecompressor(dictionary).decompress(frame)
        assert record.startswith(
            f"WARC/1.1\r\nWARC-Type: {row.record_type}\r\n".encode()
        )
        assert f"\r\nPage-ID: {row.page_id}\r\n".encode() in record
        if row.page_id != 507:
            bytes_with_dict += len(frame)
            bytes_without_dict += len(zstandard.compress(record, OPTIONS.level))
    assert bytes_with_dict < 0.6 * bytes_without_dict


def test_truncated_archive_raises(archived):
    output_dir, index = archived
    # Simulate corruption by truncating the archive.
    truncated = (output_dir / "archives" / index[0].file_name).read_bytes()[:-9]
    with pytest.raises(ValueError, match="ends inside"):
        list(read_records(io.BytesIO(truncated)))


@pytest.mark.parametrize("n_pages", [0, 1])
def test_handles_too_few_pages_to_train_dictionary(spark, tmp_path: Path, n_pages):
    pages_df = create_df(spark, SCHEMA, PAGES[:n_pages])
    write_warc(pages_df, str(tmp_path))
    assert describe_payloads(read_warc(spark, str(tmp_path))).count() == n_pages
    with pytest.raises(FileExistsError):
        write_warc(pages_df, str(tmp_path))
