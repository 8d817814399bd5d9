"""Putting published tables right after the fact.

``refresh_stale_races``  publish again the races whose driver, team, circuit or race
                         details changed since they were published.
``withdraw_delivery``    take a wrong delivery out of all tables.

Both compare the published race results with what they should be, result by result,
and replace only the races that differ.  Other seasons keep their files, and a second
run finds nothing to do.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.operators.tables import FEW_KEYS, read_table, replace_groups, withdraw_rows
from paddock.operators.versions import latest_versions
from paddock.plans.batches import REFERENCED, SEASON, completed_steps, record_step, refresh_standings
from paddock.plans.ingest import processed_rows
from paddock.plans.marts import RACE_RESULTS_COLUMNS, join_race_results, race_results_as_of
from paddock.plans.warehouse import Warehouse
from paddock.sources.deliveries import RawSource, WithoutDeliveries
from paddock.sources.entities import ENTITIES, RESULTS, Entity

_COMPARED = [c for c in RACE_RESULTS_COLUMNS if c != "created_date"]


def race_differences(published: DataFrame, fresh: DataFrame) -> DataFrame:
    """Races whose published results differ from ``fresh`` ones.

    ``changed`` counts results in both with another value in any column but the publish
    time, ``added`` those only in ``fresh``, ``removed`` those only published.  A result
    that is in another race now counts as removed from one and added to the other.
    """
    key = ["result_id", "race_id"]
    values = [c for c in _COMPARED if c != "race_id"]
    old = published.select(*key, F.struct(*values).alias("old"))
    new = fresh.select(*key, F.struct(*values).alias("new"))
    return (old.join(new, key, "full").where(~F.col("old").eqNullSafe(F.col("new")))
            .groupBy("race_id").agg(
                F.count_if(F.col("old").isNotNull() & F.col("new").isNotNull()).alias("changed"),
                F.count_if(F.col("old").isNull()).alias("added"),
                F.count_if(F.col("new").isNull()).alias("removed")))


def _publish_again(warehouse: Warehouse, fresh: DataFrame, label: str) -> DataFrame:
    """Replace the races that differ from ``fresh`` and re-rank the seasons they were or
    are in.  Returns the differences."""
    spark = warehouse.spark
    path, report = warehouse.presentation_path("race_results"), warehouse.state_path(label)
    published = read_table(spark, path)
    # Written first: the comparison would find nothing once the races are replaced.
    race_differences(published, fresh).write.mode("overwrite").parquet(report)
    races = read_table(spark, report)
    wanted = fresh.join(races, "race_id", "left_semi")
    seasons = published.join(races, "race_id", "left_semi").select(SEASON).union(wanted.select(SEASON))
    seasons = [r[0] for r in seasons.distinct().collect()]
    if seasons:
        replace_groups(wanted, path, ["race_id"], SEASON, groups=races.select("race_id"), partitions=seasons)
        refresh_standings(warehouse, seasons)
    return races


def refresh_stale_races(source: RawSource, warehouse: Warehouse) -> DataFrame:
    """Publish races again whose details changed after publishing.

    One row per such race: ``published_on``, the last delivery with one of its results,
    and the number of results ``changed``, ``added`` and ``removed``.
    """
    fresh = join_race_results(warehouse.processed("results"), *(warehouse.processed(e.name) for e in REFERENCED))
    stale = _publish_again(warehouse, fresh, "stale_races")
    published = source.all(RESULTS).groupBy(F.col("raceId").alias("race_id")).agg(F.max("file_date").alias("published_on"))
    return stale.join(published, "race_id").select("race_id", "published_on", "changed", "added", "removed")


def withdraw_entity(source: RawSource, entity: Entity, warehouse: Warehouse, file_date: str) -> None:
    """Take one entity of a delivery out of its processed table.

    Rows that the delivery brought go back to the version of their latest other
    delivery, or disappear if there is none.  ``source`` lacks the delivery.
    """
    table = warehouse.processed(entity.name)
    gone = table.where(F.col("file_date") == file_date).select(*entity.key)
    names = dict(zip(entity.key, entity.raw_key))
    raw = source.all(entity)
    first = gone.select(F.col(entity.key[0]).alias(entity.raw_key[0])).distinct()
    if first.count() <= FEW_KEYS:
        # Most rows share no race or result with the delivery, so they need no shuffle.
        raw = raw.join(F.broadcast(first), entity.raw_key[0], "left_semi")
    same = reduce(lambda a, b: a & b, [raw[r] == gone[k] for k, r in names.items()])
    before = latest_versions(raw.join(gone, same, "left_semi"), entity.raw_key)
    withdraw_rows(processed_rows(before, entity), warehouse.processed_path(entity.name), file_date,
                  partition_col=entity.partition_column)


def withdraw_delivery(source: RawSource, warehouse: Warehouse, file_date: str) -> None:
    """Leave all processed and published tables as if ``file_date`` had never been delivered.

    Corrections from later deliveries stay.  A date that was never delivered, or is
    withdrawn already, changes nothing.  A run that stops midway is finished by running
    it again.  The progress log keeps the date, so that later withdrawals leave it out too.
    """
    if (file_date, "withdraw") not in completed_steps(warehouse):
        record_step(warehouse, file_date, "withdraw")
    others = WithoutDeliveries(source, *(d for d, step in completed_steps(warehouse) if step == "withdraw"))
    for entity in ENTITIES:
        withdraw_entity(others, entity, warehouse, file_date)
    _publish_again(warehouse, race_results_as_of(others), "withdrawn_races")
