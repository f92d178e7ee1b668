"""Staging a batch as headerless CSV, and reading it back unchanged.

The staged files freeze a batch: the load reads the files, not the source, so
a source that changes mid-run cannot make the delete and the insert of an
upsert see different rows, and a failed load can be replayed from them.

All CSV options are explicit in both directions, because Spark's defaults trim
spaces on write, read an empty field as NULL, split rows at embedded newlines
and cut timestamps to milliseconds. NULL is written as a configurable token
that must not occur as a value; the write checks this in the same pass (an
``Observation``), together with the row count, the key range and whether any
value holds a line break (which decides if the files can be split on read).
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from tidemark.sources import fs

# Written for NULL. A NUL character never occurs in ordinary text; the write
# still verifies that no value equals it.
DEFAULT_NULL_TOKEN = "\u0000"

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


class StagingError(RuntimeError):
    """A batch could not be staged faithfully."""


def csv_options(null_token: str) -> dict[str, str]:
    return {
        "header": "false",
        "encoding": "UTF-8",
        "quote": '"',
        "escape": '"',
        "nullValue": null_token,
        "timestampNTZFormat": TIMESTAMP_FORMAT,
        "timestampFormat": TIMESTAMP_FORMAT,
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "lineSep": "\n",
    }


@dataclass(frozen=True)
class StagedBatch:
    """A staged batch: where it is, its schema and what the write observed."""

    path: str
    schema: StructType
    null_token: str = DEFAULT_NULL_TOKEN
    rows: int = 0
    min_key: object = None
    max_key: object = None
    multiline: bool = True

    def read(self, spark: SparkSession) -> DataFrame:
        return read_staged(spark, self.path, self.schema, self.null_token, self.multiline)


def stage_path(root: str, table: str, run_id: str) -> str:
    """``<root>/<table>/<run id>``: one folder per source table and run."""
    return f"{root.rstrip('/')}/{table}/{run_id}"


def stage_csv(df: DataFrame, path: str, *, null_token: str = DEFAULT_NULL_TOKEN,
              key: str | None = None, max_records_per_file: int = 1_000_000) -> StagedBatch:
    """Write ``df`` as headerless UTF-8 CSV into ``path``, which must not exist yet.

    Returns the batch with its row count (and key range when ``key`` is given),
    measured during the write itself. Files are capped at
    ``max_records_per_file`` rows so that the multi-line reader, which cannot
    split a file, keeps its tasks small.
    """
    spark = df.sparkSession
    if fs.exists(spark, path):
        raise StagingError(f"staging folder already exists: {path}")
    strings = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    metrics = [F.count(F.lit(1)).alias("rows")]
    if strings:
        metrics.append(sum((F.count_if(F.col(c) == F.lit(null_token)) for c in strings),
                           F.lit(0)).alias("collisions"))
        breaks = [F.col(c).contains("\n") | F.col(c).contains("\r") for c in strings]
        metrics.append(sum((F.count_if(b) for b in breaks), F.lit(0)).alias("line_breaks"))
    else:
        metrics.append(F.lit(0).alias("collisions"))
        metrics.append(F.lit(0).alias("line_breaks"))
    if key:
        metrics += [F.min(key).alias("min_key"), F.max(key).alias("max_key")]
    obs = Observation(f"stage_{uuid.uuid4().hex}")
    (df.observe(obs, *metrics)
       .write.mode("errorifexists")
       .options(**csv_options(null_token))
       .option("maxRecordsPerFile", max_records_per_file)
       .csv(path))
    got = obs.get
    if got.get("collisions", 0):
        fs.remove_created(spark, path)
        raise StagingError(
            f"{got['collisions']} values equal the null token {null_token!r}; choose another token")
    return StagedBatch(path, df.schema, null_token, int(got["rows"]),
                       got.get("min_key"), got.get("max_key"),
                       multiline=bool(got.get("line_breaks", 1)))


def read_staged(spark: SparkSession, path: str | list[str], schema: StructType,
                null_token: str = DEFAULT_NULL_TOKEN, multiline: bool = True) -> DataFrame:
    """Read staged CSV with its declared schema, failing on any malformed line.

    ``multiline`` must be True when a value may hold a line break; a batch
    the staging write saw none in is read with ``multiline=False``, which lets
    Spark split large files across tasks.
    """
    return (spark.read.schema(schema)
            .options(**csv_options(null_token))
            .option("multiLine", "true" if multiline else "false")
            .option("mode", "FAILFAST")
            .csv(path))
