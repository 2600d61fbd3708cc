"""Storage of marts, published scores and the address cache.

A store is one folder on shared storage:

    <root>/marts/<name>/...     count, resident, wage and detail marts
    <root>/scores/<table>/...   the six published result tables
    <root>/address_cache/...    address -> district memo
    <root>/baselines/...        the largest value of each index
    <root>/quarantine/<name>/.. register rows and values that the jobs cannot use
    <root>/ledger/<run>/...     completed writes of each run

Tables change in one step (see ``tables``), marts and scores by month. ``replace_*``
replaces exactly the months of a run's period, including months for which the run has no
rows, and leaves every other month untouched. Re-running a write gives the same stored
table. ``append_scores`` adds rows to what is stored.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketgrid import schemas
from marketgrid.functions.months import Period
from marketgrid.sources.tables import StoredTable

# Marks a run that completed all its writes.
FINISHED = "finished"

MART_SCHEMAS = {"count": schemas.COUNT_MART, "resident": schemas.RESIDENT_MART, "wage": schemas.WAGE_MART,
                "detail": schemas.DETAIL_MART}


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the session's checkpoint folder and cut its lineage."""
    return df.checkpoint(eager=True)


class Store:
    """Marts, scores and the address cache under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.run: str | None = None

    # -- paths -------------------------------------------------------------
    def mart_path(self, name: str) -> str:
        return f"{self.root}/marts/{name}"

    def score_path(self, table: str) -> str:
        return f"{self.root}/scores/{table}"

    @property
    def cache_path(self) -> str:
        return f"{self.root}/address_cache"

    @property
    def ledger_path(self) -> str:
        return f"{self.root}/ledger"

    def _exists(self, path: str) -> bool:
        hpath, fs = self._fs(path)
        return fs.exists(hpath)

    # -- tables by month -----------------------------------------------------
    def _table(self, path: str, schema: StructType, month_col: str) -> StoredTable:
        return StoredTable(self.spark, path, schema, month_col)

    def _read(self, path: str, schema: StructType, month_col: str, period: Period | None) -> DataFrame:
        df = self._table(path, schema, month_col).read(None if period is None else period.months())
        return df if period is None else df.where(F.col(month_col).between(period.start, period.end))

    def _replace(self, df: DataFrame, path: str, schema: StructType, month_col: str, period: Period) -> None:
        self._table(path, schema, month_col).replace(df, period.months())

    # -- marts ---------------------------------------------------------------
    def read_mart(self, name: str, period: Period | None = None) -> DataFrame:
        """A stored mart, only the partitions of ``period`` scanned."""
        return self._read(self.mart_path(name), MART_SCHEMAS[name], "ym", period)

    def replace_mart(self, name: str, df: DataFrame, period: Period) -> None:
        self._replace(df, self.mart_path(name), MART_SCHEMAS[name], "ym", period)

    def read_mart_months(self, name: str, months: list[int]) -> DataFrame:
        return self._table(self.mart_path(name), MART_SCHEMAS[name], "ym").read(months)

    def replace_mart_months(self, name: str, df: DataFrame, months: list[int], notes: dict[int, str] | None = None) -> None:
        """Replace the given months, which need not follow each other, in one step.

        ``notes`` says something about months, those replaced or others; see ``mart_notes``.
        """
        self._table(self.mart_path(name), MART_SCHEMAS[name], "ym").replace(df, months, notes)

    def mart_notes(self, name: str) -> dict[int, str]:
        """The note of each month that has one; replacing a month without a note removes its note."""
        return self._table(self.mart_path(name), MART_SCHEMAS[name], "ym").notes()

    # -- scores --------------------------------------------------------------
    def read_scores(self, table: str, period: Period | None = None) -> DataFrame:
        return self._read(self.score_path(table), schemas.SCORE_TABLES[table], "BASE_YM", period)

    def replace_scores(self, table: str, df: DataFrame, period: Period) -> None:
        self._replace(df, self.score_path(table), schemas.SCORE_TABLES[table], "BASE_YM", period)

    def append_scores(self, table: str, df: DataFrame) -> None:
        self._table(self.score_path(table), schemas.SCORE_TABLES[table], "BASE_YM").append(df)

    # -- baselines and quarantine ----------------------------------------------
    def _replaced(self, path: str, schema: StructType, rows: DataFrame) -> DataFrame:
        table = StoredTable(self.spark, f"{self.root}/{path}", schema)
        table.replace(rows)
        return table.read()

    def replace_baselines(self, rows: DataFrame) -> DataFrame:
        """Store new baselines in place of the old ones and return them as stored."""
        return self._replaced("baselines", schemas.INDEX_BASELINES, rows)

    def replace_quarantine(self, name: str, rows: DataFrame) -> DataFrame:
        """Store a quarantine table in place of the last one and return it as stored."""
        return self._replaced(f"quarantine/{name}", schemas.QUARANTINE[name], rows)

    # -- address cache -------------------------------------------------------
    @property
    def _cache(self) -> StoredTable:
        return StoredTable(self.spark, self.cache_path, schemas.ADDRESS_CACHE)

    def has_cache(self) -> bool:
        return self._cache.exists()

    def init_cache(self, initial: DataFrame) -> None:
        """Seed the stored cache once; later calls leave it as it is."""
        if not self.has_cache():
            self._cache.replace(initial)

    def read_cache(self) -> DataFrame:
        return self._cache.read()

    def append_cache(self, rows: DataFrame) -> None:
        self._cache.append(rows)

    def replace_cache(self, rows: DataFrame) -> None:
        """Store ``rows``, which may be computed from the cache itself, in its place."""
        self._cache.replace(rows)

    # -- ledger of completed writes --------------------------------------------
    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        return hpath, hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def begin_run(self, period: Period, resume: bool = False) -> None:
        """Start a new record of completed writes, or go on with that of the latest run if it
        covered the same period and did not finish."""
        name = f"{time.time_ns():020d}.{period.start}-{period.end}"
        hpath, fs = self._fs(self.ledger_path)
        runs = sorted(status.getPath().getName() for status in fs.listStatus(hpath)) if fs.exists(hpath) else []
        latest = runs[-1] if runs else ""
        if resume and latest.endswith(name.partition(".")[2]) and not self._exists(f"{self.ledger_path}/{latest}/{FINISHED}"):
            name = latest
        self.run = name
        fs.mkdirs(self._fs(f"{self.ledger_path}/{name}")[0])

    def record(self, step: str) -> None:
        """Mark a write of the current run as complete with an empty marker file named after it."""
        if self.run:
            hpath, fs = self._fs(f"{self.ledger_path}/{self.run}/{step}")
            fs.create(hpath, True).close()

    def finish_run(self) -> None:
        self.record(FINISHED)
        self.run = None

    def completed(self) -> set[str]:
        """The writes that the current run marked complete, before a stop included."""
        if not self.run:
            return set()
        hpath, fs = self._fs(f"{self.ledger_path}/{self.run}")
        return {status.getPath().getName() for status in fs.listStatus(hpath)}
