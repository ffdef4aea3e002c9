"""Write pages to WARC archives and read archives back, recovering from corruption.

All I/O uses Spark's built-in file sources and sinks, so any file system that Spark supports works,
and a failed or retried task leaves no partial archive behind.
"""

import re
import uuid
from codecs import BOM_UTF8
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import groupby
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kerbside.llm.rows import materialise_for_join
from kerbside.llm.warc_format import (
    MAX_RECORD_BYTES,
    ArchiveSegment,
    compute_digest,
    gzip_member,
    serialize_record,
    scan_archive,
)
from kerbside.llm.words import or_empty
from kerbside.shipping import register_module_by_value
from kerbside.sources.paths import list_folder, rename

register_module_by_value(__name__)

RECORDS_PER_ARCHIVE = 5_000

ENTRIES_SCHEMA = """
    archive string, start bigint, end bigint, fault string, record_type string, record_id string,
    page_id bigint, url string, date string, refers_to_record string, payload_digest string,
    payload binary"""

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_ROWS_PER_BATCH = 500
_BYTES_PER_BATCH = 4 << 20

# Magic bytes that start a record, keyed by file suffix. Spark uses them as the line separator.
_SPLIT_MARKERS = {".gz": b"\x1f\x8b", ".warc": b"WARC/"}
_PASS_THROUGH_CODEC = "org.apache.hadoop.io.compress.PassthroughCodec"


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id} {digest}').urn}>"


def _page_record(page: dict, date: str) -> bytes:
    payload = page["payload"]
    original_id = page["original"]
    digest = compute_digest(payload)
    is_revisit = original_id not in (None, page["page_id"])
    url = re.sub(
        r"[\x00-\x20\x7f]", lambda match: quote(match[0]), page["url"] or "about:blank"
    )
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page["page_id"], digest),
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Page-ID": page["page_id"],
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": _record_id(original_id, digest) if is_revisit else None,
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
    }
    return serialize_record(
        fields, _HTTP_HEAD % len(payload) + (b"" if is_revisit else payload)
    )


def _as_line(record: bytes, compress: bool) -> bytes:
    """Return the record without its last byte, which Spark's text sink adds as the line separator.

    An uncompressed record ends in a line feed. A gzip member ends in the most significant byte of
    its size, which is zero below 16 MB; otherwise an empty member is appended.
    """
    if compress:
        record = gzip_member(record)
        if record[-1]:
            record += gzip_member(b"")
    return record[:-1]


def write_archives(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    compress: bool = True,
    captured_at: datetime | None = None,
    records_per_archive: int = RECORDS_PER_ARCHIVE,
) -> None:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html`` to a new ``output_dir``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest
    id is written as a response record, and the others as revisit records that refer to it and have
    no payload. Records are timestamped with ``captured_at``, which defaults to the current time.

    Null html becomes an empty payload. A null or empty URL is written as ``about:blank``, and
    spaces and control characters in URLs are percent-encoded. A null id is treated as the smallest.
    Rows tied for the largest id, including duplicate rows, are all written as responses. Other
    columns are ignored, and empty input produces a directory with no records.
    """
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payloads = pages.select(
        "page_id", "url", or_empty("html").cast("binary").alias("payload")
    )
    payloads = payloads.withColumn("content", F.unhex(F.sha2("payload", 256)))
    originals = (
        payloads.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.max("page_id").alias("original"), F.count("*").alias("copies"))
        .where(F.col("copies") > 1)
    )

    def serialize_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _ROWS_PER_BATCH):
                page_rows = batch.slice(start, _ROWS_PER_BATCH).to_pylist()
                lines = [
                    _as_line(_page_record(page, date), compress) for page in page_rows
                ]
                yield pa.record_batch({"line": pa.array(lines, pa.binary())})

    (
        payloads.join(materialise_for_join(originals), "content", "left")
        .select("page_id", "url", "payload", "original")
        .mapInArrow(serialize_pages, "line binary")
        .select(F.col("line").cast("string"))
        .write.option("maxRecordsPerFile", records_per_archive)
        .text(output_dir, compression="none", lineSep="\0" if compress else "\n")
    )
    suffix = ".warc.gz" if compress else ".warc"
    for file_name in list_folder(pages.sparkSession, output_dir):
        if file_name.endswith(".txt"):
            path = f"{output_dir}/{file_name}"
            rename(pages.sparkSession, path, path.removesuffix(".txt") + suffix)


def _pieces(spark: SparkSession, path: str) -> DataFrame:
    """Read archives as rows of file path, file size, split marker and content fragment.

    Hadoop's pass-through codec stops the text source from decompressing a file, which would fail on
    corrupt data, and from splitting it across tasks, so one task reads all its fragments in order.
    """
    file_name = F.col("_metadata.file_name")
    metadata_cols = ("_metadata.file_path", "_metadata.file_size")
    other_files = spark.read.format("binaryFile").load(path)
    for suffix in _SPLIT_MARKERS:
        other_files = other_files.where(~file_name.endswith(suffix))
    fragments = other_files.select(*metadata_cols, F.lit(b"").alias("mark"), "content")
    # The name of this config key differs between Hadoop builds.
    suffix_config_key = getattr(spark._jvm, _PASS_THROUGH_CODEC).OPT_EXTENSION
    for suffix, marker in _SPLIT_MARKERS.items():
        lines = (
            spark.read.option("io.compression.codecs", _PASS_THROUGH_CODEC)
            .option(suffix_config_key, suffix)
            .option("encoding", "ISO-8859-1")
            .text(
                path, lineSep=marker.decode("ISO-8859-1"), pathGlobFilter=f"*{suffix}"
            )
        )
        fragments = fragments.union(
            lines.select(*metadata_cols, F.lit(marker), F.col("value").cast("binary"))
        )
    return fragments


def _reassemble_chunks(
    fragments: Iterable[bytes], marker: bytes, size: int
) -> Iterator[bytes]:
    """Yield a file's bytes from its fragments, using its ``size`` to detect a trailing marker."""
    for index, fragment in enumerate(fragments):
        chunk = marker + fragment if index else fragment
        size -= len(chunk)
        yield chunk
    if size in (len(marker), len(BOM_UTF8 + marker)):
        yield marker


def _segment_to_entry(archive: str, segment: ArchiveSegment) -> dict:
    entry = {"archive": archive, "start": segment.start, "end": segment.end}
    if segment.record is None:
        return entry | {"fault": segment.fault, "payload": segment.skipped}
    fields = segment.record.fields
    id_match = re.fullmatch("-?[0-9]{1,19}", fields.get("warc-page-id", ""))
    return entry | {
        "record_type": fields["warc-type"],
        "record_id": fields["warc-record-id"],
        "page_id": (
            int(id_match[0])
            if id_match and -(2**63) <= int(id_match[0]) < 2**63
            else None
        ),
        "url": fields.get("warc-target-uri"),
        "date": fields.get("warc-date"),
        "refers_to_record": fields.get("warc-refers-to"),
        "payload_digest": fields.get("warc-payload-digest"),
        "payload": segment.record.payload,
    }


def read_archives(
    spark: SparkSession, path: str, max_record_bytes: int = MAX_RECORD_BYTES
) -> DataFrame:
    """Read the archives at ``path``, returning one entry per valid record or unreadable gap.

    Checksums, headers, lengths and digests are validated. After a failure, the reader resumes at
    the next valid gzip member or WARC version line. The skipped bytes form a gap: an entry with a
    ``fault``, its ``start`` and ``end`` offsets in the archive, and those bytes as its ``payload``.
    An empty archive has no entries, and a non-archive file is a single gap. A complete record
    embedded in the payload of a corrupt uncompressed record is recovered as a top-level record.

    Archives named ``*.gz`` or ``*.warc`` are streamed, so they can be any size; a leading byte
    order mark is dropped and excluded from offsets. Other files are loaded into memory, up to 2 GB.
    A long gap is split into adjacent entries, and a record or gzip member larger than
    ``max_record_bytes`` is quarantined as a gap.
    """
    schema = to_arrow_schema(StructType.fromDDL(ENTRIES_SCHEMA))

    def iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            *metadata_cols, fragments = batch.columns
            yield from zip(
                zip(*[column.to_pylist() for column in metadata_cols]), fragments
            )

    def parse_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries, buffered_bytes = [], 0
        for (archive, size, marker), rows in groupby(
            iter_rows(batches), lambda row: row[0]
        ):
            chunks = _reassemble_chunks(
                (fragment.as_py() for _, fragment in rows), marker, size
            )
            for segment in scan_archive(chunks, max_record_bytes):
                entries.append(_segment_to_entry(archive, segment))
                buffered_bytes += len(entries[-1]["payload"])
                if (
                    buffered_bytes >= _BYTES_PER_BATCH
                    or len(entries) >= _ROWS_PER_BATCH
                ):
                    yield pa.RecordBatch.from_pylist(entries, schema)
                    entries, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(entries, schema)

    return _pieces(spark, path).mapInArrow(parse_entries, ENTRIES_SCHEMA)


def filter_valid_records(entries: DataFrame) -> DataFrame:
    """Return the valid records, excluding gaps."""
    return entries.where(F.col("fault").isNull()).drop("fault")


def get_quarantined_gaps(entries: DataFrame) -> DataFrame:
    """Return the ``archive``, ``start``, ``end`` and ``fault`` of each unreadable byte range."""
    return entries.where(F.col("fault").isNotNull()).select(
        "archive", "start", "end", "fault"
    )
