"""Quarantine for rejected rows, stored with a rejection reason and timestamp for manual review."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    lower,
    struct,
    to_json,
    to_timestamp_ntz,
    translate,
)
from pyspark.sql.types import AtomicType

from entreposto.concurrency import run_concurrently
from entreposto.filesystem import Folder
from entreposto.operators.frames import create_empty_df, union_by_name
from entreposto.operators.joins import get_new_rows, within_range_of
from entreposto.operators.screening import REASON, ROW_LABEL, Rejects
from entreposto.scratch import materialize
from entreposto.warehouse.model import Table
from entreposto.warehouse.store import Warehouse

QUARANTINE = Table(
    "quarentena",
    f"entidade string, {REASON} string, {ROW_LABEL} string, data_rejeicao timestamp_ntz, "
    "registo string",
    key=("entidade", REASON, ROW_LABEL),
    partition_by=("entidade",),
)

# Use standard CSV quoting and preserve surrounding whitespace and line breaks.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def _timestamp(rejected_at: datetime | None) -> Column:
    return lit((rejected_at or datetime.now()).isoformat()).cast("timestamp_ntz")


def to_quarantine_records(*rejects: Rejects, at: datetime | None = None) -> DataFrame:
    """Convert rejects to quarantine records, with the original columns as JSON in ``registo``."""
    return union_by_name(
        reject.rows.select(
            lit(reject.entity).alias("entidade"),
            REASON,
            ROW_LABEL,
            to_json(struct(*reject.rows.drop(REASON, ROW_LABEL).columns)).alias(
                "registo"
            ),
        )
        for reject in rejects
    ).withColumn("data_rejeicao", _timestamp(at))


def quarantine_rejects(
    warehouse: Warehouse, *rejects: Rejects, at: datetime | None = None
) -> None:
    """Append rejects to the quarantine table, timestamped with ``at`` or the current time.

    Rows already quarantined for the same reason are skipped. The duplicate check reads only the
    stored rejects whose labels fall within the range of the incoming labels.
    """
    rejected_df = to_quarantine_records(*rejects, at=at)
    entities = {reject.entity for reject in rejects}
    if any(warehouse.has_partition(QUARANTINE, entidade=entity) for entity in entities):
        rejected_df = materialize(rejected_df)
        key_filter = col("entidade").isin(entities) & within_range_of(
            rejected_df, ROW_LABEL
        )
        rejected_df = get_new_rows(
            rejected_df, warehouse.read(QUARANTINE).filter(key_filter), QUARANTINE.key
        )
    warehouse.append(QUARANTINE, rejected_df)


def export_csv(
    spark: SparkSession,
    rejects: Iterable[Rejects],
    export_dir: str,
    at: datetime | None = None,
) -> dict[str, DataFrame]:
    """Write CSVs to ``<export_dir>/<entity>/pasta=<reason>`` and return a DataFrame per entity.

    Arrays and other nested values are serialized as JSON. Reasons with no rejects get no directory.
    """
    dfs_by_entity = defaultdict(list)
    for reject in rejects:
        dfs_by_entity[reject.entity].append(reject.rows)

    def export_entity(entity: str) -> DataFrame:
        df = union_by_name(dfs_by_entity[entity])
        nested_cols = [
            field.name
            for field in df.schema
            if not isinstance(field.dataType, AtomicType)
        ]
        df = df.withColumns(
            {
                **{name: to_json(name) for name in nested_cols},
                "data_rejeicao": _timestamp(at),
                "pasta": translate(lower(REASON), " :", "_"),
            }
        )
        path = f"{export_dir}/{entity}"
        df.write.options(**_CSV_OPTIONS).partitionBy("pasta").csv(path)
        # Override nullValue so that quoted empty strings are not read back as null.
        return spark.read.options(**_CSV_OPTIONS).csv(
            path, schema=df.schema, multiLine=True, mode="FAILFAST", nullValue="\0"
        )

    return dict(
        zip(
            dfs_by_entity,
            run_concurrently(
                spark, *(partial(export_entity, name) for name in dfs_by_entity)
            ),
        )
    )


def read_exported_rejects(spark: SparkSession, export_dir: str) -> DataFrame:
    """Read the entity, reason, label and timestamp of every row written by :func:`export_csv`."""
    entities = {
        path.split("/")[0] for path in Folder(spark, export_dir).glob("*/pasta=*")
    }
    entity_dfs = (
        spark.read.options(**_CSV_OPTIONS)
        .csv(f"{export_dir}/{entity}", multiLine=True, mode="FAILFAST", nullValue="\0")
        .withColumns(
            {
                "entidade": lit(entity),
                "data_rejeicao": to_timestamp_ntz("data_rejeicao"),
            }
        )
        for entity in sorted(entities)
    )
    dfs = create_empty_df(spark, QUARANTINE.schema), *entity_dfs
    return union_by_name(df.select(*QUARANTINE.key, "data_rejeicao") for df in dfs)
