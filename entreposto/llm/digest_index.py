"""Incremental exact deduplication against all previously ingested documents."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, sha2, unhex

from entreposto.filesystem import Folder
from entreposto.llm.columns import ascii_lower, null_to_empty
from entreposto.operators.joins import lookup
from entreposto.scratch import materialize

_LAYOUT_PREFIX = "buckets-"


def text_digest(text: Column | str) -> Column:
    """Return the SHA-256 digest of the normalised text, used as the index key."""
    return unhex(sha2(ascii_lower(null_to_empty(text)), 256))


class DigestIndex:
    """Persistent index from the SHA-256 of each distinct text to its canonical document id.

    The index is stored as Parquet under ``path``, bucketed and sorted by digest, so a sort-merge
    join shuffles only the incoming batch's digests. ``buckets`` applies only at creation and
    defaults to ``spark.sql.shuffle.partitions``. Only one application may write at a time.
    """

    def __init__(
        self, spark: SparkSession, path: str, buckets: int | None = None
    ) -> None:
        self._spark = spark
        folder = Folder(spark, path)
        if not folder.glob(f"{_LAYOUT_PREFIX}*"):
            num_buckets = buckets or spark.conf.get("spark.sql.shuffle.partitions")
            folder.make(f"{_LAYOUT_PREFIX}{num_buckets}")
        (layout_dir,) = folder.glob(f"{_LAYOUT_PREFIX}*")
        self.buckets = int(layout_dir.removeprefix(_LAYOUT_PREFIX))
        self._location = folder / layout_dir

    def entries(self) -> DataFrame:
        """Return the current ``(digest, keep_id)`` rows of the index."""
        with self._as_table() as table:
            return self._spark.table(table)

    def unseen(self, digests: DataFrame) -> DataFrame:
        """Return the rows whose ``digest`` is not in the index."""
        return digests.join(self.entries().hint("merge"), "digest", "left_anti")

    def add(self, docs: DataFrame) -> DataFrame:
        """Index the new texts in ``docs`` (``doc_id``, ``text``) and flag the rows to keep.

        Texts of any length are duplicates if identical after ASCII lowercasing. Null is treated as
        empty, and invalid UTF-8 bytes as U+FFFD. An indexed text keeps its existing document id;
        for a new text, the largest ``doc_id`` is kept. The operation is idempotent: retrying a
        batch, e.g. after a crash, returns the same result and adds no duplicate entries.

        Returns ``doc_id``, ``keep_id``, ``group_size`` (rows in the batch with that text), ``kept``
        and ``text_sha256`` for every input row; other columns are ignored. Duplicate rows are each
        counted and get the same result. Null ids rank last. Empty input produces empty output.
        """
        digest = text_digest("text")
        digests = materialize(
            docs.select(col("doc_id").cast("long"), digest.alias("digest"))
        )
        # Materialize to avoid skew: Spark may join before aggregating, with all copies in one task.
        digest_groups = materialize(
            digests.groupBy("digest").agg(
                F.max("doc_id").alias("keep_id"), count("*").alias("group_size")
            )
        )
        self._append(digest_groups.drop("group_size"))

        canonical_ids = digest_groups.drop("keep_id").join(
            self.entries().hint("merge"), "digest"
        )
        return lookup(digests, canonical_ids, "digest").select(
            "doc_id",
            "keep_id",
            "group_size",
            col("doc_id").eqNullSafe(col("keep_id")).alias("kept"),
            ascii_lower(F.hex("digest")).alias("text_sha256"),
        )

    def compacted(self, path: str, buckets: int | None = None) -> DigestIndex:
        """Write a compacted copy to the new folder ``path``, with one sorted file per bucket.

        Every batch adds a file to each bucket, and buckets grow with the corpus, so a long-lived
        index needs periodic compaction. The source index is unchanged, and the call is idempotent.
        """
        compacted_index = DigestIndex(self._spark, path, buckets or self.buckets)
        compacted_index._append(self.entries())
        return compacted_index

    def _append(self, entries: DataFrame) -> None:
        with self._as_table() as table:
            self.unseen(entries).repartition(self.buckets, "digest").write.insertInto(
                table
            )

    @contextmanager
    def _as_table(self) -> Iterator[str]:
        """Temporarily register the index as an external table and yield its name.

        Spark reads bucketing metadata from the catalog. Dropping the table leaves the files intact.
        """
        name = f"digest_index_{uuid.uuid4().hex}"
        location = self._location.replace("\\", "\\\\").replace("'", "\\'")
        self._spark.sql(
            f"CREATE TABLE {name} (digest BINARY, keep_id BIGINT) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS "
            f"LOCATION '{location}'"
        )
        try:
            yield name
        finally:
            self._spark.sql(f"DROP TABLE {name}")
