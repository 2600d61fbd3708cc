"""The address cache kept current while licence versions arrive as a stream.

Every streamed version of a food-service licence contributes its trimmed road
and lot addresses. Each micro-batch resolves the addresses the stored cache
does not hold yet and appends them, failures as null. The check against the
stored cache happens inside the batch, so a batch replayed after a restart
finds its addresses already cached and appends nothing: each new address is
stored exactly once, whatever the arrival order or batch split.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from marketgrid import schemas
from marketgrid.operators.addresses import run_addresses, trim_addresses
from marketgrid.operators.licences import classify
from marketgrid.sources.store import Store, checkpointed


def append_new_addresses(store: Store, versions: DataFrame, categories: DataFrame,
                         resolve: Callable[[DataFrame], DataFrame]) -> None:
    """Resolve and append the batch's food-licence addresses missing from the cache."""
    food = trim_addresses(classify(versions.select("cat_mid", "cat_minor", "road_addr", "lot_addr"), categories))
    new = run_addresses(food).join(store.read_cache().select("addr"), "addr", "left_anti")
    rows = checkpointed(resolve(new))
    store.append_cache(rows)


def run_address_stream(spark: SparkSession, source: str, store: Store, categories: DataFrame,
                       resolve: Callable[[DataFrame], DataFrame], checkpoint: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream licence versions from ``source`` into the stored address cache; return the cache."""
    reader = spark.readStream.schema(schemas.LICENCE_VERSIONS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    query = (reader.parquet(source).writeStream
             .foreachBatch(lambda batch, _epoch: append_new_addresses(store, batch, categories, resolve))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return store.read_cache()
