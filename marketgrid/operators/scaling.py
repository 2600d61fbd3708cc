"""Stored baselines and the percent-of-baseline form of every index."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketgrid.functions.numbers import percent_of

# Result tables of the six indices; each name also keys the index's baseline.
DENSITY = "TB_TS_RBDI"
CATCHMENT = "TB_TS_RBBPI"
PURCHASING_POWER = "TB_TS_PPI"
ACTIVITY = "TB_TS_RBAI"
CHANGE = "TB_TS_RBCRI"
BALANCE = "TB_TS_RBBI"
INDEX_TABLES = [DENSITY, CATCHMENT, PURCHASING_POWER, ACTIVITY, CHANGE, BALANCE]


class BaselineError(ValueError):
    """Raised when an index does not have exactly one stored baseline."""


def baseline_lookup(baselines: DataFrame, index_name: str) -> DataFrame:
    """The baseline of every row stored for ``index_name`` (exact name)."""
    return baselines.where(F.col("index_name") == F.lit(index_name)).select("baseline")


def require_baselines(baselines: DataFrame, index_names: list[str]) -> None:
    """Refuse to go on unless each index has exactly one baseline row."""
    found = {row.index_name: row["count"] for row in
             baselines.where(F.col("index_name").isin(index_names)).groupBy("index_name").count().collect()}
    if wrong := [name for name in index_names if found.get(name) != 1]:
        raise BaselineError("exactly one baseline row is needed for each index; "
                            + ", ".join(f"{name} has {found.get(name, 0)}" for name in wrong))


def scale_to_baseline(df: DataFrame, baselines: DataFrame, index_name: str, raw: str, scaled: str) -> DataFrame:
    """Add ``scaled`` = raw / baseline * 100 rounded half-up to 2 places.

    Rows meet every baseline row stored under the index name: no row gives no
    output, two rows give two copies; a zero baseline gives null.
    """
    base = baselines.where(F.col("index_name") == F.lit(index_name)).select(F.col("index_name").alias("_index"), "baseline")
    return (df.withColumn("_index", F.lit(index_name))
            .join(base, "_index", "inner")
            .withColumn(scaled, percent_of(F.col(raw), F.col("baseline")))
            .drop("_index", "baseline"))
