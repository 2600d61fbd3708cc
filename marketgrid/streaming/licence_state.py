"""Current state of the licence register, maintained from a stream of versions.

Versions arrive in any order and batch split. Each micro-batch is merged into a
stored current-state table: per licence key the rows of rank 1 (newest update
time, then newest registration time, nulls last), identical rows kept once.
Taking the newest of the newest gives the same rows in any order and however often, so the
final table does not depend on arrival order or batch boundaries, and replaying a batch
after a restart changes nothing. The stream's checkpoint records which input files were
consumed.

A batch only adds its own newest versions to the table. Readers pick the newest of all
batches, and after some batches the table is rewritten as they see it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketgrid import schemas
from marketgrid.operators.licences import latest_versions
from marketgrid.sources.tables import StoredTable

# Batches that are added before the table is rewritten.
BATCHES = 16


class LicenceStateTable:
    """A stored current-state table of licences."""

    def __init__(self, spark: SparkSession, path: str, batches: int = BATCHES):
        self.batches = batches
        self.table = StoredTable(spark, path, schemas.LICENCE_VERSIONS)

    def read(self) -> DataFrame:
        return latest_versions(self.table.read()).dropDuplicates()

    def merge(self, versions: DataFrame) -> None:
        """Take in a batch of versions; a second time changes nothing."""
        self.table.append(latest_versions(versions.select(*schemas.LICENCE_VERSIONS.names)).dropDuplicates())
        if self.table.writes() > self.batches:
            self.table.replace(self.read())


def run_licence_state_stream(spark: SparkSession, source: str, table: LicenceStateTable,
                             checkpoint: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Merge every version available under ``source`` into ``table``; return the table.

    ``source`` is a folder of Parquet licence versions, or a pattern. The query runs until all available input is consumed (a restart resumes from ``checkpoint``).
    """
    reader = spark.readStream.schema(schemas.LICENCE_VERSIONS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    query = (reader.parquet(source).writeStream
             .foreachBatch(lambda batch, _epoch: table.merge(batch))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return table.read()
