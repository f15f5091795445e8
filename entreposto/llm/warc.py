"""Indexed storage for WARC web archives.

Writing builds an index of each record's file, offset, length, URL and digest. Readers filter the
index with Spark and fetch only the matching byte ranges, coalescing nearby ones into one request.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    make_valid_utf8,
    sha1,
    struct,
    unhex,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from entreposto.filesystem import Folder
from entreposto.llm.batches import rows_to_batches, batches_to_rows
from entreposto.llm.columns import null_to_empty
from entreposto.llm.warc_records import (
    RESPONSE,
    REVISIT,
    decode_page,
    encode_page,
    payload_digest,
)
from entreposto.operators.joins import lookup
from entreposto.scratch import materialize

_RECORD_FIELDS = {
    "page_id": pa.int64(),
    "url": pa.string(),
    "record_type": pa.string(),
    "refers_to": pa.int64(),
    "payload_digest": pa.string(),
}
_INDEX_SCHEMA = pa.schema(
    _RECORD_FIELDS | {"file": pa.string(), "offset": pa.int64(), "length": pa.int64()}
)
_PAGES_SCHEMA = pa.schema(
    _RECORD_FIELDS | {"payload_bytes": pa.int64(), "payload": pa.binary()}
)

_RECORDS_PER_FILE = 100_000


class WarcCollection:
    """A directory of ``archives`` and their ``index``, on storage accessible to every executor.

    Tasks open the archives with Arrow, which supports shared disks, HDFS and common object stores.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        folder = Folder(spark, path)
        self._spark = spark
        self._archives = folder / "archives"
        self._index = folder / "index"

    def index(self) -> DataFrame:
        """Return one row per record, with its metadata, ``file``, ``offset`` and ``length``."""
        return self._spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(
            self._index
        )

    def write(
        self,
        pages: DataFrame,
        *,
        min_revisit_bytes: int = 0,
        captured: datetime | None = None,
        file_bytes: int = 1 << 30,
        compression_level: int = 3,
    ) -> None:
        """Write ``pages`` (``page_id``, ``url``, ``html``) to a new collection.

        Payloads of at least ``min_revisit_bytes`` are deduplicated: the lowest ``page_id`` is stored
        as a response record and the rest as revisit records. Completed archives are named by content
        hash and are only visible through the index, so failed and retried tasks are safe.

        HTML is never truncated, and null becomes an empty payload. In record headers, a null URL
        becomes ``about:blank``, and whitespace and non-ASCII characters are percent-encoded; the
        index keeps the original URLs, with invalid UTF-8 replaced by U+FFFD. A null id is never
        chosen as the lowest. Duplicate rows produce identical records, extra columns are ignored,
        and empty input produces an empty index.
        """
        payload = null_to_empty("html").cast("binary").alias("payload")
        url = make_valid_utf8("url").alias("url")
        hashed_pages = pages.select(
            col("page_id").cast("long"), url, payload
        ).withColumn("sha1", unhex(sha1("payload")))
        duplicate_hashes = materialize(
            hashed_pages.where(F.length("payload") >= min_revisit_bytes)
            .groupBy("sha1")
            .agg(F.min("page_id").alias("first_id"), count("*").alias("pages"))
            .where("pages > 1")
        )
        refers_to = when(~col("page_id").eqNullSafe(col("first_id")), col("first_id"))
        records = lookup(hashed_pages, duplicate_hashes, "sha1").select(
            "page_id", "url", "payload", refers_to.alias("refers_to")
        )
        date = f"{(captured or datetime.now()).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
        write_partition = partial(
            _write_archives, self._archives, date, file_bytes, compression_level
        )
        records.mapInArrow(
            write_partition, from_arrow_schema(_INDEX_SCHEMA)
        ).write.parquet(self._index)

    def read(
        self, index_df: DataFrame, *, max_gap: int = 1 << 16, max_range: int = 1 << 20
    ) -> DataFrame:
        """Read the records for the given index rows as stored, including their ``payload``.

        Records at most ``max_gap`` bytes apart are fetched together, in ranges of about
        ``max_range`` bytes. Revisit records have a null payload. A corrupt record raises an error.
        """
        return (
            index_df.select("file", "offset", "length")
            .repartition("file", floor(col("offset") / max_range))
            .sortWithinPartitions("file", "offset")
            .mapInArrow(
                partial(_read_ranges, self._archives, max_gap, max_range),
                from_arrow_schema(_PAGES_SCHEMA),
            )
        )

    def pages(self, index_df: DataFrame) -> DataFrame:
        """Return ``page_id``, ``url`` and ``html`` for the given index rows, resolving revisits."""
        responses = (
            self.index()
            .where(col("record_type") == RESPONSE)
            .groupBy("payload_digest")
            .agg(F.min(struct("file", "offset", "length")).alias("place"))
            .join(
                index_df.select("payload_digest").distinct(),
                "payload_digest",
                "left_semi",
            )
        )
        html = col("payload").cast("string").alias("html")
        payloads = self.read(responses.select("place.*")).select("payload_digest", html)
        requested_pages = index_df.select("page_id", "url", "payload_digest")
        return lookup(requested_pages, payloads, "payload_digest").drop(
            "payload_digest"
        )


def coalesce_ranges(
    byte_ranges: Iterable[tuple[int, int]], max_gap: int, max_range: int
) -> Iterator[list[tuple[int, int]]]:
    """Group sorted ``(offset, length)`` ranges so that each group can be fetched in one read."""
    range_group: list[tuple[int, int]] = []
    for offset, length in byte_ranges:
        if range_group and (
            offset - sum(range_group[-1]) > max_gap
            or offset - range_group[0][0] >= max_range
        ):
            yield range_group
            range_group = []
        range_group.append((offset, length))
    if range_group:
        yield range_group


def _open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), uri.removeprefix("file:")
    return fs.FileSystem.from_uri(uri)


def _write_archives(
    uri: str, date: str, file_bytes: int, level: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, folder = _open_folder(uri)
    pages = batches_to_rows(batches)
    for first_page in pages:
        filesystem.create_dir(folder)
        temp_path, content_hash, entries = (
            f"{folder}/{uuid.uuid4().hex}.open",
            hashlib.sha1(),
            [],
        )
        with filesystem.open_output_stream(temp_path) as archive:
            for page in chain([first_page], pages):
                digest = payload_digest(page["payload"])
                member = encode_page(page, digest, date, level)
                record_type = RESPONSE if page["refers_to"] is None else REVISIT
                entry = page | {
                    "payload": None,
                    "payload_digest": digest,
                    "record_type": record_type,
                }
                entries.append(
                    entry | {"offset": archive.tell(), "length": len(member)}
                )
                archive.write(member)
                content_hash.update(member)
                if archive.tell() >= file_bytes or len(entries) == _RECORDS_PER_FILE:
                    break
        file_name = f"{content_hash.hexdigest()}.warc.gz"
        filesystem.move(temp_path, f"{folder}/{file_name}")
        yield from rows_to_batches(
            (entry | {"file": file_name} for entry in entries), _INDEX_SCHEMA
        )


def _read_ranges(
    uri: str, max_gap: int, max_range: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, folder = _open_folder(uri)
    for file_name, entries in groupby(batches_to_rows(batches), itemgetter("file")):
        with filesystem.open_input_file(f"{folder}/{file_name}") as archive:
            byte_ranges = map(itemgetter("offset", "length"), entries)
            for range_group in coalesce_ranges(byte_ranges, max_gap, max_range):
                start = range_group[0][0]
                buffer = memoryview(
                    archive.read_at(sum(range_group[-1]) - start, start)
                )
                members = (
                    buffer[offset - start :][:length] for offset, length in range_group
                )
                yield from rows_to_batches(map(decode_page, members), _PAGES_SCHEMA)
