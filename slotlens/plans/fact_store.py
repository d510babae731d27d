"""A fact table of which an ingest rewrites only the days it touches.

Facts lie by version and day under ``facts``.  A manifest names, for every day, the
version that holds it.  Merging writes the touched days under a new version and
then a new manifest; files of other days are neither read nor written.  Until the
manifest is complete, readers see the state before, so a failed run leaves nothing
half done and can simply be repeated.  One writer at a time is assumed.

Each row keeps the arrival of its first and its newest version.  Later merges
compare arrivals, not the order of runs, and items merged before change nothing.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotlens.functions import parsing as P
from slotlens.operators import merge as M
from slotlens.operators.facts import TEXT_COLUMNS
from slotlens.operators.ordering import DEFAULT_SPAN, neighbour_value
from slotlens.plans.versions import latest_version, new_version

ARRIVAL = "struct<source:int,first:bigint,second:bigint>"
STATE_SCHEMA = (
    "ds string, pid string, " + ", ".join(f"{c} string" for c in TEXT_COLUMNS)
    + f", first_seen timestamp, last_seen timestamp, first_arrival {ARRIVAL}, last_arrival {ARRIVAL}"
)
STORED_SCHEMA = f"{STATE_SCHEMA}, version string, day date"
MANIFEST_SCHEMA = "day date, version string"
CHANGE_SCHEMA = "run_no bigint, day date, items bigint, inserted bigint, changed bigint, unchanged bigint"


def as_states(versions: DataFrame) -> DataFrame:
    """Versions with a real day as facts that have been seen once."""
    return versions.withColumn("day", P.slot_day("ds")).filter(F.col("day").isNotNull()).select(
        "ds", "pid", *TEXT_COLUMNS, F.col("seen_at").alias("first_seen"), F.col("seen_at").alias("last_seen"),
        F.col("arrival").alias("first_arrival"), F.col("arrival").alias("last_arrival"), "day")


def merge_states(states: DataFrame) -> DataFrame:
    """One row per ``(ds, pid)``: texts of the newest arrival, nulls included."""
    newest = F.max_by(F.struct(*TEXT_COLUMNS, "last_seen"), "last_arrival")
    merged = states.groupBy("ds", "pid", "day").agg(
        newest.alias("_v"), F.min_by("first_seen", "first_arrival").alias("first_seen"),
        F.min("first_arrival").alias("first_arrival"), F.max("last_arrival").alias("last_arrival"))
    return merged.select(
        "ds", "pid", *[F.col("_v")[c].alias(c) for c in TEXT_COLUMNS], "first_seen",
        F.col("_v.last_seen").alias("last_seen"), "first_arrival", "last_arrival", "day")


@dataclass
class FactStore:
    """The fact table under ``root``."""

    spark: SparkSession
    root: str

    def manifest(self) -> dict[dt.date, str]:
        """The version that holds each day; its size is the number of days."""
        newest = latest_version(self.spark, f"{self.root}/manifest")
        if newest is None:
            return {}
        return {r.day: r.version for r in self.spark.read.schema(MANIFEST_SCHEMA).parquet(newest).collect()}

    def states(self, days=None) -> DataFrame:
        """Stored rows with their arrivals, of all days or of ``days``; other files are not opened."""
        held = self.manifest()
        chosen = sorted(held) if days is None else sorted(set(days) & held.keys())
        if not chosen:
            return self.spark.createDataFrame([], STORED_SCHEMA).drop("version")
        paths = [f"{self.root}/facts/version={held[d]}/day={d}" for d in chosen]
        reader = self.spark.read.schema(STORED_SCHEMA).option("basePath", f"{self.root}/facts")
        return reader.parquet(*paths).drop("version")

    def facts(self) -> DataFrame:
        """The current fact table."""
        return self.states().select(*M.FACT_COLUMNS)

    def merge(self, versions: DataFrame) -> list[dt.date]:
        """Fold versions into the days they belong to and return these days.

        ``versions`` is read twice, so callers pass a stored table.
        """
        states = as_states(versions)
        touched = [r.day for r in states.select("day").distinct().collect()]
        if not touched:
            return []
        version = new_version()
        merged = merge_states(self.states(touched).unionByName(states))
        merged.hint("rebalance", "day").write.partitionBy("day").parquet(f"{self.root}/facts/version={version}")
        held = self.manifest() | dict.fromkeys(touched, version)
        self.spark.createDataFrame(sorted(held.items()), MANIFEST_SCHEMA).coalesce(1).write.parquet(
            f"{self.root}/manifest/{version}")
        return sorted(touched)


def item_changes(stored: DataFrame, items: DataFrame) -> DataFrame:
    """What each run's items do to ``stored`` facts, per run and day.

    An item is compared with the version of its key directly before it, stored or
    itself new.  ``inserted`` items have none, ``changed`` ones differ in a text.
    Items that arrived before the stored version, among them all that were
    merged already, change nothing.
    """
    texts = F.struct(*TEXT_COLUMNS)
    arrival = M.incoming_arrival()
    known = stored.select("ds", "pid", texts.alias("_stored"), "last_arrival")
    joined = items.select("run_no", "day", "ds", "pid", texts.alias("_texts"), arrival.alias("arrival")).join(
        known, ["ds", "pid"], "left")
    late = F.coalesce(F.col("arrival") <= F.col("last_arrival"), F.lit(False))
    fresh = neighbour_value(joined.filter(~late), ["ds", "pid"], "arrival", ["_texts"],
                            range_by=F.floor(F.col("arrival.first") / DEFAULT_SPAN))
    before = F.when(F.col("prev_exists"), F.col("prev__texts")).otherwise(F.col("_stored"))
    effect = F.when(before.isNull(), "inserted").when(~before.eqNullSafe(F.col("_texts")), "changed").otherwise("unchanged")
    judged = fresh.select("run_no", "day", effect.alias("effect")).unionByName(
        joined.filter(late).select("run_no", "day", F.lit("unchanged").alias("effect")))
    return judged.groupBy("run_no", "day").agg(
        F.count("*").alias("items"),
        *[F.count_if(F.col("effect") == e).alias(e) for e in ("inserted", "changed", "unchanged")])
