"""Read and write pages as WARC archives. Output is byte-identical regardless of input partitioning.

Records are range-partitioned by page id into sorted shards of roughly equal size. Each shard is written by one
task, which rolls over to a new file at a compressed size limit. Files are renamed to their final path only when
complete, and the archive is committed by its manifest, so failed or duplicate task attempts are safe.

Tasks access the folder through PyArrow file systems, so it must be on storage shared by all executors.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import batched, count, groupby
from operator import itemgetter
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    lit,
    lpad,
    octet_length,
    pmod,
    sha1,
    struct,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tierlake.llm.warc_records import (
    compress_record,
    parse_records,
    make_record_id,
    sha1_base32,
)
from tierlake.operators.joins import broadcast_if_small
from tierlake.session import materialize, get_shuffle_partitions
from tierlake.sources.files import Folder, escape_glob

MANIFEST = "manifest"
MAX_SHARDS = 20_000

_MANIFEST_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "records": pa.int64(),
        "bytes": pa.int64(),
        "sha256": pa.string(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
        "file": pa.string(),
    }
)
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_HEADER_BYTES = 500
_SAMPLES_PER_SHARD = 32
_BATCH_ROWS = 256


def _resolve_file_system(folder: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(folder, safe=":/@"))


def _sanitize_header_url(url: str | None) -> str | None:
    """Percent-encode the spaces and control characters that would break a header line."""
    return url and re.sub(r"[\x00-\x20\x7F]", lambda match: quote(match[0]), url)


@dataclass(frozen=True)
class _ShardWriter:
    folder: str
    date: str
    file_bytes: int

    def write(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Write sorted pages to WARC files and yield their manifest entries."""
        chunks = (
            batch[i : i + _BATCH_ROWS]
            for batch in batches
            for i in range(0, len(batch), _BATCH_ROWS)
        )
        for shard_id, pages in groupby(
            (page for chunk in chunks for page in chunk.to_pylist()),
            itemgetter("shard"),
        ):
            yield pa.RecordBatch.from_pylist(
                list(self._roll_files(shard_id, self._records(pages))), _MANIFEST_SCHEMA
            )

    def _records(self, pages: Iterator[dict]) -> Iterator[bytes]:
        for key, group in groupby(pages, itemgetter("key")):
            for duplicate_index, page in enumerate(group):
                original = page["original"]
                is_revisit = original is not None and (
                    duplicate_index > 0 or original["key"] != key
                )
                headers = {
                    "WARC-Type": "revisit" if is_revisit else "response",
                    "WARC-Record-ID": make_record_id(
                        f"{self.date}/{key}/{duplicate_index}"
                    ),
                    "WARC-Date": self.date,
                    "WARC-Target-URI": _sanitize_header_url(page["url"]),
                    "WARC-Page-ID": page["id"],
                    "WARC-Payload-Digest": f"sha1:{base64.b32encode(page['digest']['sha1']).decode()}",
                    "Content-Type": "application/http; msgtype=response",
                }
                if is_revisit:
                    headers |= {
                        "WARC-Profile": _REVISIT_PROFILE,
                        "WARC-Refers-To": make_record_id(
                            f"{self.date}/{original['key']}/0"
                        ),
                        "WARC-Refers-To-Date": self.date,
                        "WARC-Refers-To-Target-URI": _sanitize_header_url(
                            original["url"]
                        ),
                        "WARC-Refers-To-Page-ID": original["id"],
                    }
                yield compress_record(
                    headers,
                    _HTTP_HEADER_TEMPLATE % page["size"]
                    + (b"" if is_revisit else page["payload"]),
                )

    def _file_header(self, file_name: str, first_record: bytes) -> bytes:
        headers = {
            "WARC-Type": "warcinfo",
            "WARC-Record-ID": make_record_id(
                f"{file_name}/{sha1_base32(first_record)}"
            ),
            "WARC-Date": self.date,
            "WARC-Filename": file_name,
            "Content-Type": "application/warc-fields",
        }
        return compress_record(
            headers, b"software: tierlake\r\nformat: WARC File Format 1.1\r\n"
        )

    def _roll_files(self, shard_id: int, records: Iterator[bytes]) -> Iterator[dict]:
        fs, folder = _resolve_file_system(self.folder)
        record, file_numbers = next(records), count()
        while record:
            file_name = f"pages-{shard_id:05d}-{next(file_numbers):05d}.warc.gz"
            temp_path = f"{folder}/.draft-{uuid.uuid4().hex}"
            record = self._file_header(file_name, record) + record
            checksum = hashlib.sha256()
            size = 0
            record_count = 0
            with fs.open_output_stream(
                temp_path, compression=None, buffer_size=1 << 20
            ) as stream:
                while record and (
                    not record_count or size + len(record) <= self.file_bytes
                ):
                    stream.write(record)
                    checksum.update(record)
                    record, size, record_count = (
                        next(records, None),
                        size + len(record),
                        record_count + 1,
                    )
            fs.move(temp_path, f"{folder}/{file_name}")
            yield {
                "file": file_name,
                "records": record_count,
                "bytes": size,
                "sha256": checksum.hexdigest(),
            }


def _join_original_records(pages: DataFrame, originals: DataFrame) -> DataFrame:
    """Add the ``original`` record for duplicate payloads, and flag payloads that may need writing as ``stored``."""
    needs_payload = coalesce(col("original.key") == col("key"), lit(True))
    return pages.join(originals, "digest", "left").withColumn("stored", needs_payload)


def _build_range_partitioner(
    index: DataFrame, min_shards: int, shard_bytes: int
) -> tuple[Column, int]:
    """Return an expression that maps each record key to its shard id, and the number of shards.

    Spark's range partitioning samples randomly. This samples keys by hash, with probability proportional
    to record size, so shard boundaries depend only on the data.
    """
    weight = when(col("stored"), col("size")).otherwise(0).cast("long") + _HEADER_BYTES
    total_bytes = index.agg(F.sum(weight)).first()[0] or 0
    num_shards = min(max(min_shards, -(-total_bytes // shard_bytes)), MAX_SHARDS)
    sample_interval = total_bytes // (num_shards * _SAMPLES_PER_SHARD) + 1
    sample = (
        index.where(pmod(xxhash64("key"), lit(sample_interval)) < weight)
        .select("key")
        .distinct()
        .toArrow()
    )
    keys = np.sort(np.asarray(sample["key"]).astype(bytes))
    boundaries = (
        np.unique(keys[np.arange(1, num_shards) * len(keys) // num_shards])
        if len(keys)
        else keys
    )

    @arrow_udf("int")
    def get_shard_id(key: pa.Array) -> pa.Array:
        return pa.array(
            np.searchsorted(boundaries, np.asarray(key).astype(bytes), "right"),
            pa.int32(),
        )

    return get_shard_id("key"), len(boundaries) + 1


def write_warc(
    pages: DataFrame,
    folder: str,
    captured_at: datetime = datetime.fromtimestamp(0, UTC),
    min_revisit_bytes: int = 0,
    file_bytes: int = 10**9,
    shard_bytes: int = 4 * 10**9,
    min_shards: int = 48,
) -> DataFrame:
    """Write pages (integer page_id, url, html) to a WARC archive and return its manifest (file, records, bytes, sha256).

    Each row becomes one record dated ``captured_at``. Identical payloads of at least ``min_revisit_bytes`` are
    deduplicated: the lowest id gets a response record and the rest get revisit records. A file exceeds
    ``file_bytes`` only if it contains a single record. Up to ``min_shards`` shards are used, or more if each would
    exceed ``shard_bytes`` uncompressed.

    Null html is written as an empty payload, and payloads are never truncated. Null ids sort last, and headers for
    null ids and URLs are omitted. Spaces and control characters in URLs are percent-encoded. Rows with the same id
    are ordered by hash, and duplicate rows become revisits of the first. Empty input produces an empty manifest.
    Other columns are ignored. Raises ``FileExistsError`` if the folder already contains a committed archive;
    an archive left incomplete by an interrupted run is completed.
    """
    spark = pages.sparkSession
    target = Folder(spark, folder)
    if target.has(MANIFEST):
        raise FileExistsError(f"{target.path} already holds an archive")
    target.make("")

    page_id = col("page_id").cast("long")
    payload = coalesce(col("html").cast("binary"), lit(b""))
    sortable_id = coalesce(
        lpad(F.hex(page_id.bitwiseXOR(-(2**63))), 16, "0"), lit("none")
    )
    records = pages.select(
        concat(sortable_id, F.hex(xxhash64("url", payload))).alias("key"),
        page_id.alias("id"),
        "url",
        # SHA-1 is vulnerable to collision attacks, so deduplication also compares a second hash.
        struct(
            unhex(sha1(payload)).alias("sha1"), xxhash64(payload).alias("check")
        ).alias("digest"),
        octet_length(payload).alias("size"),
        payload.alias("payload"),
    )
    index = materialize(records.drop("payload"), "warc_index")
    by_digest = index.where(col("size") >= min_revisit_bytes).groupBy("digest")
    originals = by_digest.agg(
        F.min(struct("key", "id", "url")).alias("original"),
        F.count("*").alias("copies"),
    )
    originals = broadcast_if_small(
        materialize(originals.where("copies > 1").drop("copies"), "warc_originals")
    )

    shard_id, num_shards = _build_range_partitioner(
        _join_original_records(index, originals), min_shards, shard_bytes
    )
    records = _join_original_records(records, originals)
    records = records.withColumns(
        {"shard": shard_id, "payload": when(col("stored"), col("payload"))}
    )
    writer = _ShardWriter(
        target.path, f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}", file_bytes
    )
    sorted_records = records.repartitionById(num_shards, "shard").sortWithinPartitions(
        "shard", "key"
    )
    manifest = sorted_records.mapInArrow(
        lambda batches: writer.write(batches), from_arrow_schema(_MANIFEST_SCHEMA)
    )

    staging_dir = f"_draft-{uuid.uuid4().hex}"
    manifest.repartition(1).sortWithinPartitions("file").write.json(
        f"{target.path}/{staging_dir}"
    )
    target.move(staging_dir, MANIFEST)
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the file manifest of a committed archive."""
    return spark.read.schema(from_arrow_schema(_MANIFEST_SCHEMA)).json(
        escape_glob(f"{folder}/{MANIFEST}")
    )


def _parse_page_record(headers: dict[str, str], block: bytes, payloads: bool) -> dict:
    http_headers, _, payload = block.partition(b"\r\n\r\n")
    digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
    is_response = headers["WARC-Type"] == "response"
    if is_response and sha1_base32(payload) != digest:
        raise ValueError(
            f"the payload of {headers['WARC-Record-ID']} does not have its digest"
        )
    page_id, refers_to = (
        headers.get(name) for name in ("WARC-Page-ID", "WARC-Refers-To-Page-ID")
    )
    return {
        "page_id": page_id and int(page_id),
        "url": headers.get("WARC-Target-URI"),
        "record_type": headers["WARC-Type"],
        "refers_to": refers_to and int(refers_to),
        "payload_bytes": (
            len(payload)
            if is_response
            else int(re.search(rb"Content-Length: (\d+)", http_headers)[1])
        ),
        "payload_digest": digest,
        "payload": payload if payloads and is_response else None,
    }


def read_warc(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Stream records from the files in an archive's manifest, validating digests and record counts.

    The columns are page_id, url, record_type, refers_to (a revisit's original page id), payload_bytes and
    payload_digest (both of the full payload), payload (null for revisits, or if ``payloads`` is false) and file.
    """
    archive_uri = Folder(spark, folder).path

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = _resolve_file_system(archive_uri)
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            file_name, remaining_records = entry["file"], entry["records"]
            with fs.open_input_stream(
                f"{path}/{file_name}", compression=None
            ) as raw, gzip.open(raw) as stream:
                records = (
                    record
                    for record in parse_records(stream)
                    if record[0]["WARC-Type"] != "warcinfo"
                )
                for pages in batched(
                    (
                        _parse_page_record(*record, payloads) | {"file": file_name}
                        for record in records
                    ),
                    _BATCH_ROWS,
                ):
                    remaining_records -= len(pages)
                    yield pa.RecordBatch.from_pylist(list(pages), _RECORD_SCHEMA)
            if remaining_records:
                raise ValueError(
                    f"{file_name} does not have the {entry['records']} records that the manifest lists"
                )

    manifest = read_manifest(spark, folder).repartition(get_shuffle_partitions(spark))
    return manifest.mapInArrow(read_files, from_arrow_schema(_RECORD_SCHEMA))
