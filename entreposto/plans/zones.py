"""Load the zone dimension, with one zone per district that has customers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    concat,
    lit,
    posexplode,
    sort_array,
    struct,
)

from entreposto.operators.frames import union_by_name
from entreposto.operators.joins import get_new_rows
from entreposto.warehouse.model import ZONES
from entreposto.warehouse.store import Warehouse


def load_zones(warehouse: Warehouse, *customer_dfs: DataFrame) -> None:
    """Append a zone for each new district, continuing the key sequence in first-seen order.

    ``customer_dfs`` are the cleaned customer records of each channel, in order of precedence.
    """
    districts = union_by_name(
        channel_df.dropna(subset=["distrito"])
        .groupBy("distrito")
        .agg(lit(rank).alias("channel"), F.min("origem_id").alias("row"))
        for rank, channel_df in enumerate(customer_dfs)
    )
    # Repaired districts come from the geography table, whose size bounds this list.
    sorted_districts = sort_array(collect_list(struct("channel", "row", "distrito")))
    next_id = lit(warehouse.last_key(ZONES, "zona_id") + 1).cast("bigint")
    zones = (
        get_new_rows(districts, warehouse.read(ZONES), "distrito")
        .agg(array_distinct(sorted_districts["distrito"]).alias("in_order"))
        .select(posexplode("in_order").alias("index", "distrito"))
        .withColumns(
            {
                "zona_id": next_id + col("index"),
                "nome": concat(lit("Zona "), "distrito"),
            }
        )
    )
    warehouse.append(ZONES, zones)


def with_zone(df: DataFrame, zones: DataFrame) -> DataFrame:
    """Look up ``zona_id`` by ``distrito``, leaving it null for unmatched rows."""
    return df.join(zones.select("distrito", "zona_id"), "distrito", "left")
