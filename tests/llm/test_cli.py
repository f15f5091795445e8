import pytest

from entreposto.llm.cli import JOBS, main
from tests.llm.corpus import texts
from tests.support import rows


def test_deduplicates_batches_against_persistent_index(spark, tmp_path):
    batches = {
        "monday": [(1, "One"), (2, "two")],
        "tuesday": [(3, "ONE"), (4, "three")],
    }
    for day, records in batches.items():
        texts(spark, records).write.parquet(f"{tmp_path}/{day}/documents.parquet")
        paths = {"corpus": day, "index": "index", "output": f"{day}/verdicts"}
        main(
            [
                "exact_duplicates",
                *(f"--{name}={tmp_path / path}" for name, path in paths.items()),
            ]
        )

    result_df = spark.read.parquet(f"{tmp_path}/tuesday/verdicts")
    assert rows(result_df, "doc_id", "keep_id", "kept") == [(3, 1, False), (4, 4, True)]


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(job.__name__ in help_text for job in JOBS)
