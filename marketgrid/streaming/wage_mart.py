"""The wage mart maintained from a stream of pension rows, late months included.

Pension rows may arrive for any month, however old. A streaming aggregation
per (ym, district_code) keeps running sums of salaries, salary counts and
members in Spark's checkpointed state (bounded by months x districts, not by
rows), and emits the groups a batch changed. Each batch then replaces those
groups in the stored mart, month partitions rewritten whole. Because the
emitted values are totals rather than increments, replaying a batch after a
restart writes the same values, and the checkpointed source offsets make every
input file count exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketgrid import schemas
from marketgrid.functions.months import Period
from marketgrid.operators.registers import active_workplaces, implied_salary
from marketgrid.sources.store import Store, checkpointed

KEYS = ["ym", "district_code"]


def merge_wage_groups(store: Store, groups: DataFrame) -> None:
    """Replace the given (ym, district_code) groups of the stored wage mart."""
    updates = checkpointed(groups.select(
        "ym", "district_code",
        F.when(F.col("_n") > 0, F.col("_sum") / F.col("_n")).alias("mean_salary"),
        F.col("workers").cast("long").alias("workers")))
    months = sorted(r[0] for r in updates.select("ym").distinct().collect())
    if not months:
        return
    current = store.read_mart_months("wage", months)
    kept = current.join(updates.select(*KEYS), [current[k].eqNullSafe(updates[k]) for k in KEYS], "left_anti")
    merged = kept.unionByName(updates.select(*[f.name for f in schemas.WAGE_MART.fields]))
    store.replace_mart_months("wage", merged, months)


def run_wage_mart_stream(spark: SparkSession, source: str, store: Store, checkpoint: str, period: Period,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Fold every pension row available under ``source`` into the stored wage mart."""
    reader = spark.readStream.schema(schemas.PENSION_WORKPLACES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    rows = implied_salary(active_workplaces(reader.parquet(source), period))
    groups = rows.groupBy(*KEYS).agg(F.sum("salary").alias("_sum"), F.count("salary").alias("_n"),
                                     F.sum("members").alias("workers"))
    query = (groups.writeStream.outputMode("update")
             .foreachBatch(lambda batch, _epoch: merge_wage_groups(store, batch))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return store.read_mart("wage", period)
