"""Write pages to WARC archives and read archives that may be corrupt.

Executors stream the archives through Arrow's file systems, so a folder may be on a shared mount, HDFS, S3, GCS or
Azure, and each task holds only a small batch of records in memory.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain
from string import punctuation
from urllib.parse import quote, unquote

import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    nullif,
    octet_length,
    sha2,
    struct,
    unhex,
)
from pyspark.sql.pandas.types import from_arrow_schema

from quotemill.functions.columns import as_column
from quotemill.llm.texts import iter_batch_slices, prepare_workers, sanitize_text
from quotemill.llm.warc_format import (
    CHUNK_BYTES,
    CorruptRange,
    Record,
    encode_record,
    salvage_records,
    sha1_base32,
)
from quotemill.operators.joins import broadcast_if_small, join_lookup, salted_join
from quotemill.session import stage
from quotemill.sources.files import HadoopFiles

ARCHIVE_BYTES = 1 << 30
MAX_RECORD_BYTES = 256 << 20
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_MANIFEST_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "records": pa.int64(),
        "bytes": pa.int64(),
        "draft": pa.string(),
    }
)
_SCAN_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "url": pa.string(),
        "date": pa.string(),
        "page_id": pa.string(),
        "refers_to": pa.string(),
        "refers_to_page_id": pa.string(),
        "http_head": pa.string(),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "gap_bytes": pa.int64(),
        "gap_reason": pa.string(),
    }
)
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_HTTP_CONTENT_LENGTH = re.compile(rb"(?im)^content-length: *([0-9]{1,18})\b")


@dataclass(frozen=True)
class WarcWriter:
    """Writes pages to WARC archives, one gzip member per page.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id (nulls last)
    becomes a response record, and the others become revisit records that refer to it. Null HTML is written as an
    empty payload and a null URL as ``about:blank``. Duplicate rows are all written, each with its own record id.
    """

    min_revisit_bytes: int = 0
    archive_bytes: int = ARCHIVE_BYTES
    id_column: str = "page_id"
    url_column: str = "url"
    html_column: str = "html"

    def write(
        self, pages: DataFrame, folder: str, captured_at: dt.datetime | None = None
    ) -> DataFrame:
        """Write archives and a ``_SUCCESS`` marker to an empty ``folder``, and return the manifest.

        The manifest lists each archive's name, record count and size in bytes.

        Tasks write hidden temporary files, and only files from the attempts that Spark accepted are committed by
        renaming. A failed or retried task therefore never duplicates or drops pages, even if its rows arrive in a
        different order on retry.
        """
        spark = pages.sparkSession
        fs = HadoopFiles(pages.sparkSession)
        if fs.names_in(folder):
            raise FileExistsError(f"{folder} is not empty")
        fs.make_folder(folder)
        payload = coalesce(as_column(self.html_column).cast("binary"), lit(b""))
        url = coalesce(
            nullif(sanitize_text(self.url_column), lit("")), lit("about:blank")
        )
        key = struct(
            as_column(self.id_column).alias("id"),
            unhex(sha2(payload, 256)).alias("digest"),
        )
        keyed_pages = pages.select(
            key.alias("key"), url.alias("url"), payload.alias("payload")
        )
        date = (
            (captured_at or dt.datetime.now(dt.UTC))
            .astimezone(dt.UTC)
            .strftime("%Y-%m-%dT%H:%M:%SZ")
        )
        prepare_workers(spark)
        write_task = partial(_write_archives, fs.uri(folder), date, self.archive_bytes)
        with_originals = keyed_pages.join(
            broadcast_if_small(self._copies(keyed_pages)), "key", "left"
        )
        manifest = stage(
            with_originals.mapInArrow(write_task, from_arrow_schema(_MANIFEST_SCHEMA))
        )
        published = stage(
            manifest.mapInArrow(
                partial(_publish, fs.uri(folder)), manifest.drop("draft").schema
            )
        )
        fs.write(f"{folder}/_SUCCESS", b"")
        return published

    def _copies(self, keyed_pages: DataFrame) -> DataFrame:
        """Return the key and ``original`` of each page to write as a revisit. Shuffles digests, never payloads."""
        eligible_pages = keyed_pages.where(
            octet_length("payload") >= self.min_revisit_bytes
        )
        digests = stage(eligible_pages.select("key", "key.digest", "url"))
        first_page = expr(
            "min(struct(key.id IS NULL AS unnamed, key.id AS id, url)) AS original"
        )
        originals = stage(
            digests.groupBy("digest")
            .agg(first_page, count("*").alias("pages"))
            .where("pages > 1")
        )
        duplicates = join_lookup(digests, originals, ["digest"], "key").where(
            "NOT key.id <=> original.id"
        )
        return stage(duplicates.select("key", "original").distinct())


def scan_archives(
    spark: SparkSession, path: str, max_record_bytes: int = MAX_RECORD_BYTES
) -> DataFrame:
    """Scan an archive or a folder of archives, returning one row per valid record and per gap (corrupt byte range).

    Gzip members are validated by CRC, and records by their version line, mandatory fields, length and digest. A gap
    row has only ``archive``, ``offset``, ``gap_bytes`` and ``gap_reason``. It covers the entire corrupt gzip member,
    even if records were recovered from it. A record larger than ``max_record_bytes`` is also reported as a gap. A
    revisit record has a null ``payload``, but carries the length and digest of the original payload.
    """
    prepare_workers(spark)
    archives = (
        spark.read.format("binaryFile")
        .load(path)
        .select(col("_metadata.file_path").alias("uri"))
    )
    return archives.mapInArrow(
        partial(_scan_archives, max_record_bytes), from_arrow_schema(_SCAN_SCHEMA)
    )


def salvage_archives(
    spark: SparkSession, path: str, output_path: str
) -> tuple[DataFrame, DataFrame]:
    """Scan archives once and return the valid records and the log of quarantined gaps.

    The scan is persisted as Parquet at ``output_path``, which must not already exist.
    """
    scan = scan_archives(spark, path).withColumn(
        "status", expr("if(gap_reason IS NULL, 'sound', 'quarantined')")
    )
    scan.write.partitionBy("status").parquet(output_path)
    persisted = spark.read.schema(scan.schema).parquet(output_path)
    records = persisted.where("status = 'sound'").drop(
        "status", "gap_bytes", "gap_reason"
    )
    return records, persisted.where("status = 'quarantined'").select(
        "archive", "offset", "gap_bytes", "gap_reason"
    )


def restore_payloads(records: DataFrame) -> DataFrame:
    """Fill in revisit payloads by joining on payload digest. A payload stays null if no match was recovered."""
    is_revisit = col("record_type") == "revisit"
    revisits = records.where(is_revisit).drop("payload")
    non_revisits = records.where(~is_revisit)
    referenced = non_revisits.join(
        revisits.select("payload_digest").distinct(), "payload_digest", "left_semi"
    )
    payloads = referenced.groupBy("payload_digest").agg(
        F.min("payload").alias("payload")
    )
    return non_revisits.unionByName(
        salted_join(revisits, payloads, ["payload_digest"], "record_id", "left")
    )


def _resolve_file_system(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    return pyarrow.fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def _escape_id(identifier: object) -> str | None:
    return None if identifier is None else quote(str(identifier))


def _encode_page(page: dict, record_id: uuid.UUID, date: str) -> bytes:
    payload = page["payload"]
    original = page["original"]
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": f"<{record_id.urn}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"], safe=punctuation),
        "WARC-Payload-Digest": f"sha1:{sha1_base32(payload)}",
        "Page-ID": _escape_id(page["key"]["id"]),
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To-Target-URI": quote(original["url"], safe=punctuation),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": _escape_id(original["id"]),
        }
    return zlib.compress(
        encode_record(
            fields,
            _HTTP_HEADER_TEMPLATE % len(payload) + (b"" if original else payload),
        ),
        wbits=31,
    )


def _write_archives(
    uri: str, date: str, limit: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    task_context, (fs, folder) = TaskContext.get(), _resolve_file_system(uri)
    prefix = f"part-{task_context.partitionId():06d}"
    pages = (
        page
        for batch in batches
        for rows in iter_batch_slices(batch["payload"])
        for page in batch[rows].to_pylist()
    )
    members = (
        _encode_page(
            page,
            uuid.uuid5(uuid.NAMESPACE_URL, f"{uri}/{prefix}/{date}/{page_index}"),
            date,
        )
        for page_index, page in enumerate(pages)
    )
    for archive_index, first_member in enumerate(members):
        archive_name = f"{prefix}-{archive_index:04d}.warc.gz"
        record_count = 0
        bytes_written = 0
        temp_name = f"_{task_context.taskAttemptId()}-{archive_name}"
        with fs.open_output_stream(
            f"{folder}/{temp_name}", compression=None, buffer_size=CHUNK_BYTES
        ) as archive:
            for member in chain([first_member], members):
                record_count, bytes_written = (
                    record_count + 1,
                    bytes_written + archive.write(member),
                )
                if bytes_written >= limit:
                    break
        yield pa.record_batch(
            [[archive_name], [record_count], [bytes_written], [temp_name]],
            _MANIFEST_SCHEMA,
        )


def _publish(uri: str, manifests: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rename temporary files to their final names, skipping any committed by an earlier attempt of this task."""
    fs, folder = _resolve_file_system(uri)
    for manifest in manifests:
        for temp_name, archive_name in zip(
            manifest["draft"].to_pylist(), manifest["archive"].to_pylist()
        ):
            if not fs.get_file_info(f"{folder}/{archive_name}").is_file:
                fs.move(f"{folder}/{temp_name}", f"{folder}/{archive_name}")
        yield manifest.drop_columns("draft")


def _read_chunks(archive: pa.NativeFile, offset: int) -> Iterator[bytes]:
    for start in range(offset, archive.size(), CHUNK_BYTES):
        yield archive.read_at(CHUNK_BYTES, start)


def _scan_archives(
    max_record_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for uri in (uri for batch in batches for uri in batch["uri"].to_pylist()):
        fs, path = _resolve_file_system(uri)
        with fs.open_input_file(path) as archive:
            for entry in salvage_records(
                partial(_read_chunks, archive), max_record_bytes
            ):
                rows.append(
                    {"archive": uri, "offset": entry.offset, **_to_scan_row(entry)}
                )
                buffered_bytes += len(rows[-1].get("payload") or b"")
                if buffered_bytes >= 4 * CHUNK_BYTES or len(rows) >= 4096:
                    yield pa.RecordBatch.from_pylist(rows, _SCAN_SCHEMA)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _SCAN_SCHEMA)


def _to_scan_row(entry: Record | CorruptRange) -> dict[str, object]:
    if isinstance(entry, CorruptRange):
        return {"gap_bytes": entry.length, "gap_reason": entry.reason}
    fields = entry.fields
    if fields["warc-type"] == "revisit":
        length_match = _HTTP_CONTENT_LENGTH.search(entry.http_head)
        payload = None
        length = int(length_match[1]) if length_match else None
        digest = fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
    else:
        payload = entry.payload
        length = len(entry.payload)
        digest = sha1_base32(entry.payload)
    page_id = fields.get("page-id")
    original_id = fields.get("refers-to-page-id")
    return {
        "record_type": fields["warc-type"],
        "record_id": fields["warc-record-id"],
        "url": fields.get("warc-target-uri"),
        "date": fields["warc-date"],
        "page_id": page_id and unquote(page_id),
        "refers_to": fields.get("warc-refers-to")
        or fields.get("warc-refers-to-target-uri"),
        "refers_to_page_id": original_id and unquote(original_id),
        "http_head": entry.http_head.decode("latin-1"),
        "payload": payload,
        "payload_bytes": length,
        "payload_digest": digest,
    }
