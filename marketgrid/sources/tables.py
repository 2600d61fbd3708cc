"""Stored tables whose rows, or partitions, are replaced in one step.

    <path>/rows/write=<id>/<column>=<value>/...   rows, in folders that never change
    <path>/current/<number>                       the highest number names the folders in use

Spark writes a new folder, then a small file that names the folders in use appears by one
rename. A write cut short leaves the table as it was, and whoever reads goes on with the folders it
began with. One run at a time writes a table. A table without a partition column is one
partition, number 0.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

WHOLE = 0


class StoredTable:
    """One table under ``path``, whole or partitioned by an integer column."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType, column: str | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.column = column

    def _file(self, path: str):
        hpath = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        return hpath, hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _names(self, path: str) -> list[str]:
        hpath, fs = self._file(path)
        return sorted(status.getPath().getName() for status in fs.listStatus(hpath)) if fs.exists(hpath) else []

    def _current(self) -> dict[str, dict]:
        """The folders in use and the notes, both by partition."""
        names = [name for name in self._names(f"{self.path}/current") if name.isdigit()]
        if not names:
            return {"folders": {}, "notes": {}}
        hpath, fs = self._file(f"{self.path}/current/{names[-1]}")
        stream = fs.open(hpath)
        try:
            text = self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()
        return {key: {int(value): held for value, held in found.items()} for key, found in json.loads(text).items()}

    def _publish(self, current: dict[str, dict]) -> None:
        draft, fs = self._file(f"{self.path}/current/draft-{uuid.uuid4().hex}")
        out = fs.create(draft, False)
        out.write(bytearray(json.dumps(current).encode()))
        out.close()
        if not fs.rename(draft, self._file(f"{self.path}/current/{time.time_ns():020d}")[0]):
            raise OSError(f"{self.path} could not be switched to its new rows")

    def add_rows(self, df: DataFrame) -> dict[int, str]:
        """Store rows without putting them to use; returns the new folder of each partition.

        Spark splits large partitions over several tasks and puts small ones together.
        """
        name = f"write={uuid.uuid4().hex}"
        rows = df.select([F.col(f.name).cast(f.dataType) for f in self.schema.fields])
        if self.column is None:
            rows.write.parquet(f"{self.path}/rows/{name}")
            return {WHOLE: name}
        rows.hint("rebalance", F.col(self.column)).write.partitionBy(self.column).parquet(f"{self.path}/rows/{name}")
        found = {folder.partition("=")[2]: f"{name}/{folder}" for folder in self._names(f"{self.path}/rows/{name}")
                 if folder.startswith(f"{self.column}=")}
        unknown = [value for value in found if not value.lstrip("-").isdigit()]
        if unknown:
            raise ValueError(f"rows without a {self.column} cannot be stored in {self.path}")
        return {int(value): folder for value, folder in found.items()}

    def exists(self) -> bool:
        return bool(self._names(f"{self.path}/current"))

    def notes(self) -> dict[int, str]:
        """What was noted when each partition was last replaced."""
        return self._current()["notes"]

    def writes(self) -> int:
        """How many writes the table's rows come from."""
        return len({folder.partition("/")[0] for held in self._current()["folders"].values() for folder in held})

    def read(self, values: Iterable[int] | None = None) -> DataFrame:
        """The rows in use, or only those of the partitions ``values``."""
        folders = self._current()["folders"]
        wanted = folders if values is None else [value for value in values if value in folders]
        paths = [f"{self.path}/rows/{folder}" for value in wanted for folder in folders[value]]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return (self.spark.read.schema(self.schema).option("basePath", f"{self.path}/rows").parquet(*paths)
                .select([f.name for f in self.schema.fields]))

    def replace(self, df: DataFrame, values: Iterable[int] = (WHOLE,), notes: dict[int, str] | None = None) -> None:
        """Make ``df`` the rows of the partitions ``values``; those without rows become empty.

        ``notes`` are kept with the partitions they name, and appear in the same step.
        """
        values = set(values)
        added = self.add_rows(df) if values else {}
        if not values.issuperset(added):
            raise ValueError(f"rows outside the partitions to replace: {sorted(set(added) - values)}")
        current = self._current()
        folders = {value: held for value, held in current["folders"].items() if value not in values}
        kept = {value: note for value, note in current["notes"].items() if value not in values}
        self._publish({"folders": folders | {value: [folder] for value, folder in added.items()}, "notes": kept | (notes or {})})

    def append(self, df: DataFrame) -> None:
        added = self.add_rows(df)
        current = self._current()
        for value, folder in added.items():
            current["folders"].setdefault(value, []).append(folder)
        self._publish(current)
