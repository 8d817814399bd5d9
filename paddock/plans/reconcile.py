"""Accounting for delivered results: where did every row go?

Each raw result row is either a repeat within its delivery, replaced by a later
delivery, published in race results, or left out as its race, circuit, driver or team
was unknown when the race was last published.  The totals are worked out from the
deliveries alone and compared with the written tables.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.operators.tables import read_table
from paddock.plans.marts import RACE_RESULTS_SQL, race_results_as_of
from paddock.plans.warehouse import Warehouse
from paddock.sources.deliveries import RawSource
from paddock.sources.entities import RESULTS


class ReconciliationError(RuntimeError):
    """A published table does not add up to the delivered results."""


def result_accounts(source: RawSource) -> DataFrame:
    """Rows received per delivery, by what became of them, and the points published.

    Rows with one ``resultId`` and delivery are copies, as loads reject any others.
    """
    rows = source.all(RESULTS).groupBy("resultId", "file_date").agg(F.count("*").alias("copies"))
    last = F.max("file_date").over(Window.partitionBy("resultId")) == F.col("file_date")
    kept = race_results_as_of(source).select(F.col("result_id").alias("resultId"), "points", F.lit(True).alias("kept"))
    rows = rows.withColumn("last", last).join(kept, "resultId", "left")
    published = F.col("last") & F.col("kept").isNotNull()
    return rows.groupBy("file_date").agg(
        F.sum("copies").alias("received"), F.sum(F.col("copies") - 1).alias("repeated"),
        F.count_if(~F.col("last")).alias("replaced"), F.count_if(F.col("last") & F.col("kept").isNull()).alias("left_out"),
        F.count_if(published).alias("published"),
        F.coalesce(F.sum(F.when(published, F.col("points"))), F.lit(0.0)).alias("points"))


def check_published(accounts: DataFrame, warehouse: Warehouse) -> None:
    """Fail, naming the table, where a written table has other totals than ``accounts``."""
    rows, points = accounts.agg(F.coalesce(F.sum("published"), F.lit(0)), F.coalesce(F.sum("points"), F.lit(0.0))).first()
    wanted = {"race_results": (F.count("*"), rows),
              "driver_standings": (F.coalesce(F.sum("total_points"), F.lit(0.0)), points),
              "constructor_standings": (F.coalesce(F.sum("total_points"), F.lit(0.0)), points)}
    for name, (total, want) in wanted.items():
        found = read_table(warehouse.spark, warehouse.presentation_path(name)).agg(total).first()[0]
        if not math.isclose(found, want, rel_tol=1e-9, abs_tol=1e-6):
            raise ReconciliationError(f"{name} adds up to {found}, the deliveries to {want}")


def reconcile_results(source: RawSource, warehouse: Warehouse) -> DataFrame:
    """Write the accounts of all deliveries to the warehouse, check the published tables
    against them and return them."""
    path = warehouse.state_path("result_accounts")
    result_accounts(source).write.mode("overwrite").parquet(path)
    accounts = read_table(warehouse.spark, path)
    check_published(accounts, warehouse)
    return accounts


# Reference SQL (DuckDB over the landing tables).
RECONCILE_RESULTS_SQL = f"""
WITH kept AS ({RACE_RESULTS_SQL.replace("SELECT raceId AS race_id,", "SELECT resultId, raceId AS race_id,")}),
received AS (SELECT file_date, count(*) AS received FROM raw_results GROUP BY file_date),
x AS (SELECT d.resultId, d.file_date, d.points, k.resultId IS NOT NULL AS kept,
             EXISTS (SELECT 1 FROM raw_results n WHERE n.resultId = d.resultId AND n.file_date > d.file_date) AS replaced
      FROM (SELECT DISTINCT * FROM raw_results) d LEFT JOIN kept k ON k.resultId = d.resultId)
SELECT file_date, any_value(received) AS received, any_value(received) - count(*) AS repeated,
       count(*) FILTER (WHERE replaced) AS replaced, count(*) FILTER (WHERE NOT replaced AND NOT kept) AS left_out,
       count(*) FILTER (WHERE NOT replaced AND kept) AS published,
       coalesce(sum(points) FILTER (WHERE NOT replaced AND kept), 0) AS points
FROM x JOIN received USING (file_date) GROUP BY file_date"""
