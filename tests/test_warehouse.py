"""Tests for warehouse commits, upserts and quarantined rows."""

import json
from datetime import date, datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error, when

from entreposto.operators.screening import validate_rows
from entreposto.warehouse import model, store
from entreposto.warehouse.model import Table
from entreposto.warehouse.quarantine import QUARANTINE, export_csv, quarantine_rejects
from tests.support import create_df, rows

NOTES_TABLE = Table("notes", "id int, note string", key=("id",))
EVENTS_TABLE = Table(
    "events", "kind int, day date", partition_by=("kind",), dated_by="day"
)


@pytest.fixture
def notes(spark):
    return lambda *values: create_df(spark, NOTES_TABLE.schema, values)


def test_missing_table_reads_as_empty_with_schema(warehouse):
    assert rows(warehouse.read(NOTES_TABLE)) == []
    assert warehouse.read(NOTES_TABLE).schema == NOTES_TABLE.fields
    assert warehouse.last_key(NOTES_TABLE, "id") == 0


def test_created_tables_are_readable_as_plain_parquet(spark, warehouse):
    warehouse.create(model.SALES)
    assert set(spark.read.parquet(warehouse.folder / "tfvendas").columns) > set(
        model.SALES.columns
    )
    assert warehouse.latest_date(model.SALES, date.max, fonte_id=0) is None


def test_named_batch_append_is_idempotent(warehouse, notes):
    for note in ("first", "again"):
        warehouse.append(NOTES_TABLE, notes((1, note)), "monday")
    assert rows(warehouse.read(NOTES_TABLE)) == [(1, "first")]
    with pytest.raises(ValueError, match="batch name"):
        warehouse.append(NOTES_TABLE, notes(), "../elsewhere")


def test_rows_are_visible_only_after_commit(warehouse, notes):
    pending = warehouse.prepare(NOTES_TABLE, notes((1, "a")), "monday")
    assert (rows(pending.rows), rows(warehouse.read(NOTES_TABLE))) == ([(1, "a")], [])
    pending.commit()
    assert rows(warehouse.read(NOTES_TABLE)) == [(1, "a")]


def test_failed_write_raises_commits_nothing_and_can_be_retried(
    spark, warehouse, notes
):
    note = when(col("id") == 7, raise_error("disk full")).otherwise("partial")
    failing_df = spark.range(8).select(col("id").cast("int"), note.alias("note"))
    with pytest.raises(PySparkException, match="disk full"):
        warehouse.append(NOTES_TABLE, failing_df, "monday")
    warehouse.append(NOTES_TABLE, notes((1, "whole")), "monday")
    assert rows(warehouse.read(NOTES_TABLE)) == [(1, "whole")]


def test_insert_new_does_not_update_existing_rows(warehouse, notes):
    warehouse.insert_new(NOTES_TABLE, notes((1, "a")))
    warehouse.insert_new(NOTES_TABLE, notes((1, "changed"), (2, "b")))
    assert rows(warehouse.read(NOTES_TABLE)) == [(1, "a"), (2, "b")]


def test_upserts_apply_in_order_across_compaction(warehouse, notes, monkeypatch):
    monkeypatch.setattr(store, "MAX_OPEN_UPSERTS", 2)
    warehouse.upsert(NOTES_TABLE, notes((1, "a"), (2, "b"), (None, "c")))
    initial_versions = warehouse.versions(NOTES_TABLE)
    warehouse.upsert(
        NOTES_TABLE, notes((1, "a2"), (None, "c2")), remove=notes((2, None))
    )
    warehouse.upsert(NOTES_TABLE, notes((3, "d")), remove=notes((1, None)))
    warehouse.upsert(NOTES_TABLE, notes((2, "back")))

    assert rows(warehouse.read(NOTES_TABLE)) == [(None, "c2"), (2, "back"), (3, "d")]
    assert (
        len(
            {
                path.split("versao=")[1][0]
                for path in warehouse.read(NOTES_TABLE).inputFiles()
            }
        )
        == 2
    )
    changes_df = warehouse.read_changes(
        NOTES_TABLE, warehouse.versions(NOTES_TABLE) - initial_versions
    )
    assert rows(changes_df, "id", "removido") == [
        (None, False),
        (1, True),
        (2, False),
        (3, False),
    ]


def test_latest_date_uses_committed_rows_before_cutoff_per_partition(spark, warehouse):
    events = [(0, date(2023, 12, 31)), (0, date(2024, 2, 1)), (1, date(2025, 1, 1))]
    warehouse.append(EVENTS_TABLE, create_df(spark, EVENTS_TABLE.schema, events))
    warehouse.prepare(
        EVENTS_TABLE, create_df(spark, EVENTS_TABLE.schema, [(0, date(2030, 1, 1))])
    )
    latest_dates = [
        warehouse.latest_date(EVENTS_TABLE, date.max, kind=kind) for kind in range(3)
    ]
    assert latest_dates == [date(2024, 2, 1), date(2025, 1, 1), None]
    assert warehouse.latest_date(EVENTS_TABLE, date(2024, 2, 1), kind=0) == date(
        2023, 12, 31
    )


def test_rejected_row_is_quarantined_once_with_original_columns(warehouse, notes):
    validated = validate_rows(
        notes((1, "ok"), (2, "bad")), {"Nota má": col("note") == "bad"}
    )
    for hour in (1, 2):
        quarantine_rejects(
            warehouse, validated.rejects("notas", "id"), at=datetime(2024, 1, 1, hour)
        )
    [(*metadata, payload)] = rows(warehouse.read(QUARANTINE))
    assert metadata == ["notas", "Nota má", "2", datetime(2024, 1, 1, 1)]
    assert json.loads(payload) == {"id": 2, "note": "bad"}


def test_exported_rejects_round_trip_through_csv(spark, tmp_path):
    # Synthetic values that commonly break CSV parsing.
    cells = ['a,"b";c', " pad ", "two\nlines\r\nmore\r", "back\\", "", None, "#é🙂"]
    data = [(row_id, cell, [row_id]) for row_id, cell in enumerate(cells)]
    df = create_df(spark, "id int, cell string, list array<int>", data)
    validated = validate_rows(
        df, {"CSV: Nunca": lit(False), "CSV: Sempre Mal": lit(True)}
    )
    exported_df = export_csv(spark, [validated.rejects("notas", "id")], str(tmp_path))[
        "notas"
    ]
    assert rows(exported_df, "id", "cell", "list") == [
        (n, cell, f"[{n}]") for n, cell, _ in data
    ]
    assert [path.name for path in tmp_path.glob("notas/pasta=*")] == [
        "pasta=csv_sempre_mal"
    ]
