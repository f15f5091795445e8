from hashlib import sha256

import pyarrow.parquet as pq

from entreposto.llm import jobs, statements
from entreposto.llm.digest_index import DigestIndex
from tests.llm.corpus import assert_native_plan, run_duckdb_query, texts
from tests.support import create_df, get_query_plan, rows

DEDUP_RESULT_COLUMNS = "doc_id", "keep_id", "group_size", "kept"


def test_job_matches_reference_sql(spark, data_dir):
    corpus_dir = data_dir / "sf0.01"
    result_df = jobs.exact_duplicates(spark, str(corpus_dir))
    assert rows(result_df) == run_duckdb_query(
        corpus_dir, "documents", statements.EXACT_DUPLICATES
    )
    assert_native_plan(result_df)


def test_merges_later_batches_into_stored_index(spark, tmp_path):
    path = tmp_path / "it's an index"
    DigestIndex(spark, str(path), buckets=3).add(
        texts(spark, [(n, f"t{n}") for n in range(50)])
    )
    batch_df = texts(spark, [(100, "T7"), (101, "new"), (102, "NEW")])

    for _ in range(2):
        index = DigestIndex(spark, str(path), buckets=5)
        results = rows(index.add(batch_df), *DEDUP_RESULT_COLUMNS)
        assert results == [
            (100, 7, 1, False),
            (101, 102, 2, False),
            (102, 102, 2, True),
        ]
        assert (index.buckets, index.entries().count()) == (3, 51)

    for file in path.rglob("*.parquet"):
        digests = pq.read_table(file)["digest"].to_pylist()
        assert digests == sorted(digests)
    plan = get_query_plan(index.unseen(create_df(spark, "digest binary", [(b"x",)])))
    assert "SortMergeJoin LeftAnti" in plan and "Bucketed: true" in plan
    assert plan.count(") Exchange") == 1


def test_compaction_writes_one_file_per_bucket_and_preserves_results(spark, tmp_path):
    index = DigestIndex(spark, str(tmp_path / "grown"), buckets=2)
    for start in (0, 30, 60):
        index.add(texts(spark, [(n, f"t{n}") for n in range(start, start + 40)]))

    for _ in range(2):
        compacted_index = index.compacted(str(tmp_path / "compact"), buckets=3)
        assert len(list((tmp_path / "compact").rglob("*.parquet"))) == 3
        assert rows(compacted_index.entries()) == rows(index.entries())

    result_df = compacted_index.add(texts(spark, [(200, "T35"), (201, "new")]))
    assert rows(result_df, *DEDUP_RESULT_COLUMNS) == [
        (200, 35, 1, False),
        (201, 201, 1, True),
    ]


def test_handles_edge_case_rows(spark, tmp_path):
    long_text = "Ab " * 400_000
    records = [
        (1, None),
        (2, ""),
        (3, "É"),
        (4, "é"),
        (5, "x"),
        (5, "x"),
        (None, "X"),
        (None, "z"),
    ]
    records += [(6, long_text), (7, long_text.upper()), (8, long_text + "!")]
    docs_df = texts(spark, records, "digest", "keep_id", "kept")
    index = DigestIndex(spark, str(tmp_path))

    assert index.add(docs_df.limit(0)).count() == 0
    result_df = index.add(docs_df)

    assert rows(result_df, *DEDUP_RESULT_COLUMNS) == [
        (None, None, 1, True),
        (None, 5, 3, False),
        (1, 2, 2, False),
        (2, 2, 2, True),
        (3, 3, 1, True),
        (4, 4, 1, True),
        (5, 5, 3, True),
        (5, 5, 3, True),
        (6, 7, 2, False),
        (7, 7, 2, True),
        (8, 8, 1, True),
    ]
    assert (1, sha256(b"").hexdigest()) in rows(result_df, "doc_id", "text_sha256")
