"""Read and write web archives in the dictionary-compressed ``.warc.zst`` format.

A file starts with a skippable frame that holds a Zstandard dictionary. Each WARC record follows in its own frame,
so it can be decompressed independently, while the dictionary supplies the headers and boilerplate that all
records share.
"""

import base64
import hashlib
import io
import itertools
import struct
import uuid
from collections.abc import Iterable, Iterator, Mapping
from datetime import UTC, datetime
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    octet_length,
    sha1,
    sha2,
    substring,
    unhex,
)

from changelake.llm.sampling import sample_by_hash
from changelake.llm.tasks import (
    BATCH_BYTES,
    resolve_filesystem,
    map_batches,
    get_shuffle_partitions,
    to_valid_utf8,
)
from changelake.operators.lookup import lookup_join, filter_by_keys
from changelake.session import materialize
from changelake.sources.files import Folder

MIN_REVISIT_BYTES = 1000
COMPRESSION_LEVEL = 6
DICTIONARY_BYTES = 110 << 10
# Limits for the dictionary training sample: number of records and payload bytes per record.
SAMPLE_RECORDS = 1000
SAMPLE_RECORD_BYTES = 16 << 10

# Constants defined by WARC 1.1 and its Zstandard extension.
DICTIONARY_MAGIC = 0x184D2A5D
FRAME_HEADER = struct.Struct("<II")
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
URI_SAFE_CHARS = "%/:?#[]@!$&'()*+,;="
BLANK_LINE = b"\r\n\r\n"

RECORD_SCHEMA = (
    "page_id long, url string, record_type string, refers_to long, "
    "payload_bytes long, payload_digest string, payload binary, archive string"
)


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    level: int = COMPRESSION_LEVEL,
) -> DataFrame:
    """Write a WARC record for each (``page_id``, ``url``, ``html``) row to a new directory, one file per task.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id becomes a response and
    the others become revisit records that refer to it. Duplicate payloads are neither stored nor shuffled together.

    Null html becomes an empty payload, a null url becomes ``about:blank``, and a page without an id is always a
    response. Duplicate rows each get a record, other columns are ignored, and empty input produces no archives.
    Files are written atomically, and a retried task overwrites its own file. Returns each file's ``path``,
    ``n_records`` and ``n_bytes``.
    """
    spark = pages.sparkSession
    target = Folder(spark, output_dir)
    if target.glob("*"):
        raise FileExistsError(f"{output_dir} is not empty")
    warc_date = (
        f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    )
    payload = coalesce(col("html").cast("binary"), lit(b""))
    pages = pages.select(
        col("page_id").cast("long"),
        to_valid_utf8("url").alias("url"),
        payload.alias("payload"),
    )
    dictionary = _train_dictionary(pages, warc_date)
    location = target.path

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        records = (
            _serialize_record(row, warc_date)
            for batch in batches
            for row in batch.to_pylist()
        )
        if first_record := next(records, None):
            path = f"{location}/part-{TaskContext.get().partitionId():05d}.warc.zst"
            n_records, n_bytes = _write_file(
                path, dictionary, level, itertools.chain([first_record], records)
            )
            yield [path], [n_records], [n_bytes]

    write_results = map_batches(
        _deduplicate_payloads(pages, min_revisit_bytes),
        write_partition,
        "path string, n_records long, n_bytes long",
    )
    file_stats = materialize(write_results)
    target.create("_SUCCESS", b"")
    return file_stats


def read_archives(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the response and revisit records from a directory of ``.warc.zst`` files, using ``RECORD_SCHEMA``.

    Files are streamed record by record. A response's size and SHA-1 are computed from the bytes read and validated
    against its header. A revisit has no payload, but reports the size and digest of the payload it refers to.
    A corrupt file fails the job.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        rows, buffered_bytes = [], 0
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            for fields, block in _read_file(path):
                if fields["warc-type"] in ("response", "revisit"):
                    rows.append((*_parse_record(fields, block), path))
                    buffered_bytes += len(block)
                if buffered_bytes >= BATCH_BYTES:
                    yield tuple(zip(*rows, strict=True))
                    rows, buffered_bytes = [], 0
        if rows:
            yield tuple(zip(*rows, strict=True))

    paths = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.warc.zst")
        .load(input_dir)
        .select("path")
    )
    return map_batches(
        paths.repartition(get_shuffle_partitions(spark)), read_partition, RECORD_SCHEMA
    )


def _deduplicate_payloads(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return responses with their payload, and revisits with the payload's size, digest and original page id."""
    hashed = pages.withColumns(
        {
            "size": octet_length("payload"),
            "sha1": sha1("payload"),
            "content": unhex(sha2("payload", 256)),
        }
    )
    eligible = hashed.filter(
        col("page_id").isNotNull() & (col("size") >= min_revisit_bytes)
    )
    eligible = materialize(eligible.drop("payload"))
    id_bounds = eligible.groupBy("content").agg(
        F.max("page_id").alias("refers_to"), F.min("page_id").alias("oldest")
    )
    duplicate_hashes = id_bounds.filter("oldest < refers_to").drop("oldest")
    revisits = materialize(
        lookup_join(eligible, duplicate_hashes, "content").filter("page_id < refers_to")
    )
    responses = filter_by_keys(
        hashed, revisits.select("page_id", "content"), "left_anti"
    ).select(*pages.columns)
    return responses.unionByName(revisits.drop("content"), allowMissingColumns=True)


def _train_dictionary(pages: DataFrame, warc_date: str) -> bytes:
    """Train a Zstandard dictionary on a hash-based sample. Small samples are repeated to meet the trainer's minimum."""
    truncated = pages.withColumn(
        "payload", substring("payload", 1, SAMPLE_RECORD_BYTES)
    )
    sampled_pages = sample_by_hash(truncated, ["page_id", "url"], SAMPLE_RECORDS)
    samples = [
        _serialize_record(row.asDict(), warc_date) for row in sampled_pages.collect()
    ]
    if not samples:
        return b""
    samples *= 1 + 32 // len(samples)
    return zstandard.train_dictionary(
        DICTIONARY_BYTES, samples, k=1024, d=8, level=COMPRESSION_LEVEL
    ).as_bytes()


def _serialize_record(page: Mapping, warc_date: str) -> bytes:
    refers_to = page.get("refers_to")
    payload = page["payload"] if refers_to is None else b""
    size = len(payload) if refers_to is None else page["size"]
    digest = (
        hashlib.sha1(payload).digest()
        if refers_to is None
        else bytes.fromhex(page["sha1"])
    )
    http_header = (
        f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}".encode()
        + BLANK_LINE
    )
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _record_id(page["page_id"], digest, warc_date),
        "WARC-Date": warc_date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", URI_SAFE_CHARS),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(digest).decode()}",
        "WARC-Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(http_header) + len(payload),
    }
    if refers_to is not None:
        fields["WARC-Profile"] = REVISIT_PROFILE
        fields["WARC-Refers-To"] = _record_id(refers_to, digest, warc_date)
        fields["WARC-Refers-To-Date"] = warc_date
        fields["WARC-Refers-To-Page-ID"] = refers_to
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return b"".join(
        ["\r\n".join(lines).encode(), BLANK_LINE, http_header, payload, BLANK_LINE]
    )


def _record_id(page_id: int | None, digest: bytes, warc_date: str) -> str:
    """Derive the record id from the page, so that a revisit can reference its response without a join."""
    name = f"page:{page_id}:{digest.hex()}:{warc_date}"
    return f"<{(uuid.uuid4() if page_id is None else uuid.uuid5(uuid.NAMESPACE_URL, name)).urn}>"


def _write_file(
    location: str, dictionary: bytes, level: int, records: Iterable[bytes]
) -> tuple[int, int]:
    fs, path = resolve_filesystem(location)
    parent_dir = path.rpartition("/")[0]
    temp_path = f"{parent_dir}/.draft-{uuid.uuid4().hex}"
    compressor = zstandard.ZstdCompressor(
        level, zstandard.ZstdCompressionDict(dictionary), write_checksum=True
    )
    compressed_dict = zstandard.ZstdCompressor(level, write_checksum=True).compress(
        dictionary
    )
    fs.create_dir(parent_dir)
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=BATCH_BYTES
    ) as file:
        n_records, n_bytes = 0, file.write(
            FRAME_HEADER.pack(DICTIONARY_MAGIC, len(compressed_dict)) + compressed_dict
        )
        for record in records:
            n_records, n_bytes = n_records + 1, n_bytes + file.write(
                compressor.compress(record)
            )
    fs.move(temp_path, path)
    return n_records, n_bytes


def _read_file(location: str) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield the header fields and content block of each record."""
    fs, path = resolve_filesystem(location)
    with fs.open_input_file(path) as file:
        magic, size = FRAME_HEADER.unpack(file.read(FRAME_HEADER.size))
        dictionary = None
        if magic == DICTIONARY_MAGIC:
            dict_data = file.read(size)
            is_compressed = dict_data.startswith(zstandard.FRAME_HEADER)
            dictionary = zstandard.ZstdCompressionDict(
                zstandard.decompress(dict_data) if is_compressed else dict_data
            )
        else:
            file.seek(0)
        record = b""
        for frame in _decompress_frames(file, zstandard.ZstdDecompressor(dictionary)):
            record += frame
            header, separator, body = record.partition(BLANK_LINE)
            if separator and len(body) == int(
                (fields := _parse_header_fields(header))["content-length"]
            ) + len(BLANK_LINE):
                yield fields, body[: -len(BLANK_LINE)]
                record = b""
        if record:
            raise ValueError(f"{location} ends inside a record")


def _decompress_frames(
    file: BinaryIO, decompressor: zstandard.ZstdDecompressor
) -> Iterator[bytes]:
    buffer = b""
    while buffer := buffer or file.read(io.DEFAULT_BUFFER_SIZE):
        frame_decoder = decompressor.decompressobj()
        content = [frame_decoder.decompress(buffer)]
        while not frame_decoder.eof:
            if not (chunk := file.read(io.DEFAULT_BUFFER_SIZE)):
                raise ValueError("the archive ends inside a frame")
            content.append(frame_decoder.decompress(chunk))
        yield b"".join(content)
        buffer = frame_decoder.unused_data


def _parse_header_fields(header: bytes) -> dict[str, str]:
    lines = (
        line.partition(":")
        for line in header.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip() for name, _, value in lines}


def _parse_record(fields: Mapping[str, str], block: bytes) -> tuple:
    http_header, _, payload = block.partition(BLANK_LINE)
    algorithm, _, encoded_digest = fields.get("warc-payload-digest", "").partition(":")
    digest = (
        base64.b32decode(encoded_digest).hex()
        if algorithm == "sha1" and len(encoded_digest) == 32
        else None
    )
    if fields["warc-type"] == "revisit":
        size = _parse_optional_int(
            _parse_header_fields(http_header).get("content-length")
        )
        payload = None
    else:
        size = len(payload)
        computed_digest = hashlib.sha1(payload).hexdigest()
        if digest not in (None, computed_digest):
            raise ValueError(
                f"the payload of {fields['warc-record-id']} does not match its digest"
            )
        digest = computed_digest
    page_id = _parse_optional_int(fields.get("warc-page-id"))
    refers_to = _parse_optional_int(fields.get("warc-refers-to-page-id"))
    return (
        page_id,
        fields.get("warc-target-uri"),
        fields["warc-type"],
        refers_to,
        size,
        digest,
        payload,
    )


def _parse_optional_int(text: str | None) -> int | None:
    return None if text is None else int(text)
