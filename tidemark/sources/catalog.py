"""Where the source and existing target tables come from.

A catalog maps a table name to a ``DataFrame``. The sync code only sees that
mapping, so the same pipelines run on Parquet folders, JDBC databases or
anything else Spark can read.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession


class Catalog:
    """Name -> DataFrame; subclasses decide how a table is read."""

    def table(self, name: str) -> DataFrame:
        raise NotImplementedError

    def __call__(self, name: str) -> DataFrame:
        return self.table(name)


class ParquetCatalog(Catalog):
    """Tables stored as ``<folder>/<name>.parquet`` (a file or a directory).

    Each table is resolved once per catalog: its file listing and schema are
    read the first time it is asked for, so every step of a run sees the same
    files and no step pays for schema discovery again.
    """

    def __init__(self, spark: SparkSession, folder: str, suffix: str = ".parquet"):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.suffix = suffix
        self._tables: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}{self.suffix}"

    def table(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = self.spark.read.parquet(self.path(name))
        return self._tables[name]

    def stream(self, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
        """The table read as a file stream: each new file under it arrives as new rows.

        The path is given as a glob, which lets the stream source accept a table
        stored as a single file as well as a directory.
        """
        path = self.path(name)
        pattern = f"{path[:-1]}[{path[-1]}]"
        reader = self.spark.readStream.schema(self.table(name).schema)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return reader.parquet(pattern)


class JdbcCatalog(Catalog):
    """Tables behind one JDBC URL; per-table read options (partitioning) may be given."""

    def __init__(self, spark: SparkSession, url: str, properties: Mapping[str, str] | None = None,
                 table_options: Mapping[str, Mapping[str, str]] | None = None):
        self.spark = spark
        self.url = url
        self.properties = dict(properties or {})
        self.table_options = {k: dict(v) for k, v in (table_options or {}).items()}

    def table(self, name: str) -> DataFrame:
        reader = (self.spark.read.format("jdbc")
                  .option("url", self.url)
                  .option("dbtable", name)
                  .option("preferTimestampNTZ", "true"))
        for k, v in {**self.properties, **self.table_options.get(name, {})}.items():
            reader = reader.option(k, v)
        return reader.load()


class MappingCatalog(Catalog):
    """Tables given directly, for example DataFrames built in a notebook or a test."""

    def __init__(self, tables: Mapping[str, DataFrame] | Callable[[str], DataFrame]):
        self.tables = tables

    def table(self, name: str) -> DataFrame:
        if callable(self.tables):
            return self.tables(name)
        return self.tables[name]
