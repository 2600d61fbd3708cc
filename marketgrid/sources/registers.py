"""Read registers and dimensions with their declared schemas.

Tables are Parquet files or folders named after the table inside one folder
(``<folder>/<name>.parquet``). Columns are selected by name and cast to the
declared type, so extra columns are pruned at the scan and type drift in the
files fails loudly instead of silently changing results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketgrid import schemas


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one register with its declared schema."""
    schema = schemas.REGISTERS[name]
    df = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def stream_source(folder: str, name: str) -> str:
    """The path under which a stream finds a register, whether it is one file or a folder of files.

    Streams take a single file only where the path is a pattern; this one matches just the register.
    """
    return f"{folder.rstrip('/')}/{name}.parque[t]"


class Registers:
    """The input tables of one data folder, read lazily with declared schemas.

    ``loaded_before`` (a timestamp as text) shows the licence register as it stood then.
    With ``use_gazetteer``, mart jobs resolve new addresses by the gazetteer instead of
    stored search responses.
    """

    def __init__(self, spark: SparkSession, folder: str, loaded_before: str | None = None, use_gazetteer: bool = False):
        self.spark = spark
        self.folder = folder
        self.loaded_before = loaded_before
        self.use_gazetteer = use_gazetteer

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    @property
    def licences(self) -> DataFrame:
        versions = self.table("licence_versions")
        if self.loaded_before is None:
            return versions
        registered_at = F.col("registered_at")
        return versions.where(registered_at.isNull() | (registered_at < F.lit(self.loaded_before).cast("timestamp_ntz")))

    def loaded_until(self) -> str:
        """The newest load time among the licence versions, as text; empty if none has one."""
        newest = self.licences.agg(F.max("registered_at").cast("string")).first()[0]
        return newest or ""

    @property
    def workplaces(self) -> DataFrame:
        return self.table("pension_workplaces")

    @property
    def residents(self) -> DataFrame:
        return self.table("resident_register")

    @property
    def potential(self) -> DataFrame:
        return self.table("potential_index")

    @property
    def categories(self) -> DataFrame:
        return self.table("service_categories")

    @property
    def districts(self) -> DataFrame:
        return self.table("district_codes")

    @property
    def areas(self) -> DataFrame:
        return self.table("district_areas")

    @property
    def baselines(self) -> DataFrame:
        return self.table("index_baselines")

    @property
    def gazetteer(self) -> DataFrame:
        return self.table("gazetteer")

    @property
    def address_cache(self) -> DataFrame:
        return self.table("address_cache")

    @property
    def lookup_hits(self) -> DataFrame:
        return self.table("lookup_hits")

    @property
    def search_responses(self) -> DataFrame:
        return self.table("search_responses")
