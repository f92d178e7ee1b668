"""A folder of target tables whose every load is published all or nothing.

Each table is a directory of numbered entries, each a Parquet directory::

    <root>/<table>/v00000001-<run id>/   a complete snapshot of the table
    <root>/<table>/a00000002-<run id>/   rows appended on top of it
    <root>/<table>/a00000003-<run id>/   more appended rows
    <root>/<table>/v00000004-<run id>/   a new snapshot (an upsert, a repair)

Spark's committer writes ``_SUCCESS`` into an entry only after every task's
files are in place, and readers ignore entries without it, so a failed or
half-written load leaves the table exactly as it was. The table's rows are the
newest committed snapshot plus every committed append after it. An upsert
writes a new snapshot into a new directory, so no Parquet path is ever
rewritten while it is being read; an append writes only its own rows, so an
insert-only table grows by the size of each batch, not by rewriting itself.
The run id in each name records which run made an entry, which lets a
restarted run skip loads it already made.

A load may also leave ``_stats.json`` in its entry: the entry's row count and
the maxima of some columns, observed while the entry was written. The
table's maxima (a sync's high-water mark) and row count then come from these
small files; only entries without one, and an existing table, are scanned.

A table without any snapshot can be backed by an existing warehouse table
(``existing``), which is then read in place as its starting state.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, TimestampNTZType, TimestampType

from tidemark.sources import fs

SNAPSHOT = "v"
APPENDED = "a"
STATS_FILE = "_stats.json"


@dataclass(frozen=True, order=True)
class Version:
    number: int
    run_id: str
    path: str
    kind: str = SNAPSHOT


def _parse(name: str) -> tuple[str, int, str] | None:
    if len(name) < 3 or name[0] not in (SNAPSHOT, APPENDED) or "-" not in name:
        return None
    num, _, run = name[1:].partition("-")
    return (name[0], int(num), run) if num.isdigit() else None


class TableStore:
    """Versioned Parquet targets under one root folder."""

    def __init__(self, spark: SparkSession, root: str,
                 existing: Mapping[str, DataFrame] | Callable[[str], DataFrame | None] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self._existing = existing

    def table_path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _entries(self, name: str) -> list[Version]:
        out = []
        base = self.table_path(name)
        for d in fs.list_names(self.spark, base):
            parsed = _parse(d)
            if parsed:
                kind, number, run = parsed
                out.append(Version(number, run, f"{base}/{d}", kind))
        return sorted(out)

    def _committed(self, v: Version) -> bool:
        return fs.exists(self.spark, f"{v.path}/_SUCCESS")

    def versions(self, name: str) -> list[Version]:
        """All committed entries, oldest first."""
        return [v for v in self._entries(name) if self._committed(v)]

    def latest(self, name: str) -> Version | None:
        for v in reversed(self._entries(name)):
            if self._committed(v):
                return v
        return None

    def layers(self, name: str) -> tuple[Version | None, list[Version]]:
        """The newest committed snapshot (None: the existing table) and the appends after it.

        Entries are checked newest first and only back to that snapshot, so
        the cost of a read does not grow with the table's history.
        """
        appends: list[Version] = []
        for v in reversed(self._entries(name)):
            if not self._committed(v):
                continue
            if v.kind == SNAPSHOT:
                return v, appends[::-1]
            appends.append(v)
        return None, appends[::-1]

    def committed_by(self, name: str, run_id: str) -> Version | None:
        """The committed entry a run made, if any."""
        for v in reversed(self._entries(name)):
            if v.run_id == run_id and self._committed(v):
                return v
        return None

    def superseded(self, name: str) -> list[Version]:
        """Entries older than the newest committed snapshot: no longer read, safe to remove."""
        snapshot, _ = self.layers(name)
        if snapshot is None:
            return []
        return [v for v in self._entries(name) if v.number < snapshot.number]

    def existing(self, name: str) -> DataFrame | None:
        if self._existing is None:
            return None
        if callable(self._existing):
            return self._existing(name)
        return self._existing.get(name)

    def _read_parquet(self, paths: list[str], schema: StructType | None) -> DataFrame:
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(*paths)

    def read(self, name: str, schema: StructType | None = None) -> DataFrame | None:
        """The table's current rows, or ``None`` when it is missing.

        That is the newest committed snapshot (else the existing table) plus
        every committed append after it.
        """
        snapshot, appends = self.layers(name)
        parts = []
        if snapshot is not None:
            parts.append(self._read_parquet([snapshot.path], schema))
        else:
            base = self.existing(name)
            if base is not None:
                parts.append(base if schema is None else base.select(*schema.names))
        if appends:
            parts.append(self._read_parquet([v.path for v in appends], schema))
        if not parts:
            return None
        return reduce(lambda a, b: a.unionByName(b), parts)

    def appends_since_snapshot(self, name: str) -> int:
        return len(self.layers(name)[1])

    def _next(self, name: str, kind: str, run_id: str) -> tuple[str, int]:
        taken = self._entries(name)
        number = (taken[-1].number + 1) if taken else 1
        return f"{self.table_path(name)}/{kind}{number:08d}-{run_id}", number

    def publish(self, name: str, df: DataFrame, run_id: str) -> Version:
        """Write ``df`` as the table's next snapshot; visible only once complete."""
        path, number = self._next(name, SNAPSHOT, run_id)
        df.write.mode("errorifexists").parquet(path)
        return Version(number, run_id, path, SNAPSHOT)

    def append(self, name: str, df: DataFrame, run_id: str) -> Version:
        """Add ``df``'s rows to the table as one entry; visible only once complete."""
        path, number = self._next(name, APPENDED, run_id)
        df.write.mode("errorifexists").parquet(path)
        return Version(number, run_id, path, APPENDED)

    def write_stats(self, version: Version, rows: int, maxima: Mapping[str, object]) -> None:
        """Record an entry's row count and column maxima, observed while it was written."""
        enc = {k: (v.isoformat() if isinstance(v, dt.datetime) else v) for k, v in maxima.items()}
        fs.write_text(self.spark, f"{version.path}/{STATS_FILE}",
                      json.dumps({"rows": rows, "max": enc}))

    def entry_stats(self, version: Version) -> dict | None:
        text = fs.read_text(self.spark, f"{version.path}/{STATS_FILE}")
        if not text:
            return None
        try:
            return json.loads(text)
        except ValueError:
            return None

    def maxima(self, name: str, columns: Sequence[str], schema: StructType | None = None
               ) -> tuple[int | None, dict] | None:
        """``(row count or None, {column: max})`` of the table, or ``None`` when it is missing.

        Maxima ignore NULLs, as ``max`` does. Entries with recorded stats are
        not read; the others (and an existing table) are aggregated in one job.
        """
        snapshot, appends = self.layers(name)
        base = self.existing(name) if snapshot is None else None
        if snapshot is None and base is None and not appends:
            return None
        types = {f.name: f.dataType for f in schema.fields} if schema is not None else {}
        found: dict = {c: [] for c in columns}
        rows: int | None = 0
        scan: list[str] = []
        for v in ([snapshot] if snapshot is not None else []) + appends:
            st = self.entry_stats(v)
            if st is None or any(c not in st.get("max", {}) for c in columns):
                scan.append(v.path)
                continue
            rows = None if rows is None else rows + int(st["rows"])
            for c in columns:
                val = st["max"][c]
                if val is not None and isinstance(types.get(c), (TimestampNTZType, TimestampType)):
                    val = dt.datetime.fromisoformat(val)
                found[c].append(val)
        parts = []
        if base is not None:
            parts.append(base.select(*columns))
        if scan:
            parts.append(self._read_parquet(scan, schema).select(*columns))
        if parts:
            row = reduce(lambda a, b: a.unionByName(b), parts).agg(
                F.count(F.lit(1)).alias("__rows"), *[F.max(c).alias(c) for c in columns]).first()
            rows = None if rows is None else rows + int(row["__rows"])
            for c in columns:
                found[c].append(row[c])
        out = {}
        for c in columns:
            vals = [v for v in found[c] if v is not None]
            out[c] = max(vals) if vals else None
        return rows, out

    def compact(self, name: str, run_id: str, schema: StructType | None = None,
                stats_columns: Sequence[str] = ()) -> Version | None:
        """Fold the snapshot (or the existing table) and its appends into one new snapshot.

        Run once on a table that starts as an existing warehouse table, this
        adopts it: later marks and counts then come from recorded stats
        (kept for ``stats_columns``) instead of scanning that table.
        """
        df = self.read(name, schema)
        if df is None:
            return None
        obs = Observation(f"compact_{uuid.uuid4().hex}")
        metrics = [F.count(F.lit(1)).alias("__rows")] + [F.max(c).alias(c) for c in stats_columns]
        version = self.publish(name, df.observe(obs, *metrics), run_id)
        got = obs.get
        self.write_stats(version, int(got["__rows"]), {c: got.get(c) for c in stats_columns})
        return version
