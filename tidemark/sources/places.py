"""The place gazetteer: a base layer and a learned overlay."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LAYER_RANK = {"base": 0, "learned": 1}


def load_gazetteer(places: DataFrame, spelled: bool = False) -> DataFrame:
    """One lookup row per lower-cased name.

    The learned layer beats the base layer; within a layer the highest
    ``pos`` wins.  Columns: key, lat, lon, country_code, layer, and with
    ``spelled`` also name, as the winning entry spells it.
    """
    name = ["name"] if spelled else []
    rank = F.when(F.col("layer") == "learned", 1).when(F.col("layer") == "base", 0)
    ranked = places.filter(rank.isNotNull()).select(
        F.lower("name").alias("key"),
        F.struct(rank.alias("rank"), F.col("pos")).alias("_order"),
        F.struct("lat", "lon", "country_code", "layer", *name).alias("_entry"),
    )
    return (
        ranked.groupBy("key")
        .agg(F.max_by("_entry", "_order").alias("_e"))
        .select("key", "_e.*")
    )


def learned_layer(places: DataFrame) -> DataFrame:
    """The learned overlay as it stands: per stripped, lower-cased name the
    entry with the highest ``pos``."""
    from tidemark.functions import strip_lower

    learned = places.filter(F.col("layer") == "learned").select(
        strip_lower(F.col("name")).alias("key"), "pos", "lat", "lon"
    )
    return (
        learned.groupBy("key")
        .agg(F.max_by(F.struct("lat", "lon"), "pos").alias("_e"))
        .select("key", "_e.lat", "_e.lon")
    )
