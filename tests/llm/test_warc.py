"""Test that WARC archives round-trip losslessly and can be read without this library."""

import hashlib
import struct
from pathlib import Path

import pytest
import zstandard

from changelake.llm import queries
from changelake.llm.warc import read_archives, write_archives
from changelake.session import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_text,
    read_rows,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import assert_matches_definition, rows

PAGE_SCHEMA = "page_id long, url string, html string"


def read_zstd_frames(file: Path) -> tuple[zstandard.ZstdDecompressor, list[bytes]]:
    content = file.read_bytes()
    magic, size = struct.unpack_from("<II", content)
    assert magic == 0x184D2A5D
    dictionary = zstandard.ZstdCompressionDict(
        zstandard.decompress(content[8 : 8 + size])
    )
    decompressor = zstandard.ZstdDecompressor(dictionary)
    remaining = content[8 + size :]
    frames = []
    while remaining:
        assert (
            zstandard.get_frame_parameters(remaining).dict_id
            == dictionary.dict_id()
            != 0
        )
        frame_decoder = decompressor.decompressobj()
        frame_decoder.decompress(remaining)
        frames.append(remaining[: len(remaining) - len(frame_decoder.unused_data)])
        remaining = frame_decoder.unused_data
    return decompressor, frames


def test_sample_and_edge_case_pages_match_sql_definition(spark, shop_dir, tmp_path):
    payloads = [
        *EDGE_CASE_TEXTS,
        *["é" * 500] * 3,
        *["a" * 999] * 2,
        "WARC/1.1\r\n\r\nx\r\n\r\n",
        *[generate_text(1, 600_000)] * 2,
    ]
    edge_case_dir = write_corpus(
        tmp_path, pages=[(i - 2, None, html) for i, html in enumerate(payloads)]
    )
    for data_dir in (shop_dir, edge_case_dir):
        assert_matches_definition(
            queries.archived_pages(spark, data_dir), data_dir, "archived_pages"
        )


def test_duplicate_rows_and_nulls_round_trip(spark, tmp_path):
    large_payload = "x" * 1000
    archive_dir = str(tmp_path / "with blank")
    pages = [
        (1, "http://a/é\r\nb: c", large_payload),
        *[(2, None, large_payload)] * 2,
        (None, "http://c", large_payload),
        (1, "http://d", None),
    ]
    assert (
        write_archives(
            with_conflicting_columns(create_local_df(spark, pages, PAGE_SCHEMA)),
            archive_dir,
        )
        .groupBy()
        .sum()
        .first()[0]
        == 5
    )
    records_df = read_archives(spark, archive_dir)
    assert rows(
        records_df,
        "page_id",
        "url",
        "record_type",
        "refers_to",
        "payload_bytes",
        "payload",
    ) == [
        (None, "http://c", "response", None, 1000, large_payload.encode()),
        (1, "http://a/%C3%A9%0D%0Ab:%20c", "revisit", 2, 1000, None),
        (1, "http://d", "response", None, 0, b""),
        *[(2, "about:blank", "response", None, 1000, large_payload.encode())] * 2,
    ]
    assert (
        records_df.filter("refers_to = 2").first().payload_digest
        == hashlib.sha1(large_payload.encode()).hexdigest()
    )
    with pytest.raises(FileExistsError):
        write_archives(create_local_df(spark, pages, PAGE_SCHEMA), archive_dir)


def test_each_record_is_a_dictionary_compressed_frame(spark, shop_dir, tmp_path):
    write_archives(queries.read_corpus_table(spark, shop_dir, "pages"), str(tmp_path))
    archives = [read_zstd_frames(file) for file in tmp_path.glob("*.warc.zst")]
    records = [
        decompressor.decompress(frame)
        for decompressor, frames in archives
        for frame in reversed(frames)
    ]
    pages = [html.encode() for (html,) in read_rows(shop_dir, "pages", "html")]
    assert sorted(record.split(b"\r\n\r\n", 2)[2][:-4] for record in records) == sorted(
        pages
    )
    size_without_dictionary = sum(
        len(zstandard.compress(record, 6)) for record in records
    )
    assert (
        sum(len(frame) for _, frames in archives for frame in frames)
        < 0.8 * size_without_dictionary
    )


def test_reading_truncated_file_raises(spark, tmp_path):
    write_archives(
        create_local_df(spark, [(1, "http://a", generate_text(1, 50))], PAGE_SCHEMA),
        str(tmp_path),
    )
    (file,) = tmp_path.glob("*.warc.zst")
    # Deliberately truncate the file to simulate corruption.
    file.write_bytes(file.read_bytes()[:-9])
    with pytest.raises(Exception, match="ends inside"):
        read_archives(spark, str(tmp_path)).collect()
