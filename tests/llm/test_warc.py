import gzip
import random
import re
from datetime import UTC, datetime

import pytest
from pyspark.sql.functions import col

from entreposto.llm import jobs, statements
from entreposto.llm.warc import WarcCollection, coalesce_ranges
from entreposto.llm.warc_records import decode_page, encode_page, payload_digest
from tests.llm.corpus import (
    PAGES_SCHEMA,
    generate_random_text,
    run_duckdb_query,
    with_conflicting_columns,
)
from tests.support import create_df, sort_rows, rows

# Synthetic pages, including a URL and a payload that attempt WARC header injection.
EDGE_CASE_PAGES = [
    (1, "http://example.org/ü ber\r\nWARC-Type: revisit", "é\r\n\r\nWARC/1.1\r\n\r\n"),
    (2, None, None),
    (3, "http://example.org/", ""),
    (5, "http://example.org/copy", "<p>the same page</p>"),
    (4, "http://example.org/first", "<p>the same page</p>"),
    (4, "http://example.org/first", "<p>the same page</p>"),
    (None, "http://example.org/anonymous", "<p>the same page</p>"),
    (6, "http://example.org/long", generate_random_text(random.Random(0), 400_000)),
]


def test_job_matches_reference_sql(spark, data_dir):
    dataset_dir = data_dir / "sf0.01"
    expected = run_duckdb_query(dataset_dir, "pages", statements.ARCHIVED_RECORDS)
    assert rows(jobs.archive_round_trip(spark, str(dataset_dir))) == expected


@pytest.mark.parametrize(("min_revisit_bytes", "empty_refers_to"), [(0, 2), (1, None)])
def test_edge_case_pages_round_trip(
    spark, tmp_path, min_revisit_bytes, empty_refers_to
):
    path = str(tmp_path / "a crawl")
    pages = with_conflicting_columns(
        create_df(spark, PAGES_SCHEMA, EDGE_CASE_PAGES), "payload", "sha1", "refers_to"
    )
    WarcCollection(spark, path).write(pages, min_revisit_bytes=min_revisit_bytes)

    collection = WarcCollection(spark, path)
    expected = sort_rows(
        (page_id, url, html or "") for page_id, url, html in EDGE_CASE_PAGES
    )
    assert rows(collection.pages(collection.index())) == expected
    revisits = {None: 4, 3: empty_refers_to, 5: 4}
    assert rows(
        collection.read(collection.index()), "page_id", "refers_to"
    ) == sort_rows(
        (page_id, revisits.get(page_id)) for page_id, _, _ in EDGE_CASE_PAGES
    )


def test_archives_are_valid_warc_and_only_selected_ranges_are_read(spark, tmp_path):
    values = [(i, f"http://example.org/{i}", f"page {i}") for i in range(300)]
    collection = WarcCollection(spark, str(tmp_path))
    captured_at = datetime(2024, 5, 6, tzinfo=UTC)
    collection.write(
        create_df(spark, PAGES_SCHEMA, values).coalesce(1),
        captured=captured_at,
        file_bytes=20_000,
    )

    archives = list((tmp_path / "archives").iterdir())
    content = b"".join(gzip.decompress(archive.read_bytes()) for archive in archives)
    for _ in values:
        header, _, rest = content.partition(b"\r\n\r\n")
        length = int(re.search(rb"Content-Length: (\d+)", header)[1])
        assert header.startswith(b"WARC/1.1\r\n") and b"2024-05-06T00:00:00Z" in header
        assert rest[length:].startswith(b"\r\n\r\n")
        content = rest[length + 4 :]
    assert len(archives) > 2 and not content

    is_selected = col("url").endswith("7")
    unselected_df = collection.index().filter(~is_selected)
    for name, offset, length in rows(unselected_df, "file", "offset", "length"):
        with (tmp_path / "archives" / name).open("r+b") as archive:
            archive.seek(offset)
            archive.write(bytes(length))
    actual = rows(
        collection.read(collection.index().filter(is_selected)), "page_id", "payload"
    )
    assert actual == [(page_id, html.encode()) for page_id, _, html in values[7::10]]


def test_handles_empty_input(spark, tmp_path):
    collection = WarcCollection(spark, str(tmp_path))
    collection.write(create_df(spark, PAGES_SCHEMA, []))
    assert collection.read(collection.index()).count() == 0


def test_nearby_ranges_are_coalesced():
    byte_ranges = [(0, 10), (12, 10), (40, 500), (540, 10), (550, 10)]
    coalesced = list(coalesce_ranges(byte_ranges, max_gap=5, max_range=100))
    assert coalesced == [byte_ranges[:2], byte_ranges[2:3], byte_ranges[3:]]


def test_payload_digest_mismatch_raises():
    page = {"page_id": 1, "url": None, "payload": b"changed", "refers_to": None}
    with pytest.raises(ValueError, match="damaged"):
        decode_page(
            encode_page(page, payload_digest(b"written"), "2024-05-06T00:00:00Z", 1)
        )


def test_invalid_utf8_payload_bytes_are_preserved(spark, tmp_path):
    # Synthetic page with deliberately invalid UTF-8.
    pages = spark.sql(
        "SELECT 1 AS page_id, string(x'ff') AS url, string(x'61ff62') AS html"
    )
    collection = WarcCollection(spark, str(tmp_path / "crawl"))
    collection.write(pages)
    assert rows(collection.read(collection.index()), "url", "payload") == [
        ("%EF%BF%BD", b"a\xffb")
    ]
