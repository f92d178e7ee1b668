"""Declaring a table to sync.

A ``TableSpec`` is everything a sync needs to know about one table: where it
comes from, its keys and change columns on both sides, the target schema and a
transform from the captured source rows to target rows. Adding a table to a
sync means writing one spec; the mark, capture, staging and load steps are
shared.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tidemark.operators.conform import SchemaMismatch

# A transform receives the captured source rows and a lookup of other source
# tables (for joins), and returns rows in the target schema's column order.
Transform = Callable[[DataFrame, Callable[[str], DataFrame]], DataFrame]

UPSERT = "upsert"
APPEND = "append"


@dataclass(frozen=True)
class TableSpec:
    """How one source table is copied into one target table."""

    name: str
    source: str
    source_key: str
    target_key: str
    schema: StructType
    transform: Transform
    source_change: str | None = None
    target_change: str | None = None
    load: str = UPSERT
    lookups: tuple[str, ...] = field(default=())

    def __post_init__(self):
        if self.load not in (UPSERT, APPEND):
            raise ValueError(f"load must be {UPSERT!r} or {APPEND!r}, not {self.load!r}")
        if self.target_key not in self.schema.names:
            raise ValueError(f"target key {self.target_key!r} is not in the schema")
        if self.target_change and self.target_change not in self.schema.names:
            raise ValueError(f"target change column {self.target_change!r} is not in the schema")

    def validate_source(self, source: DataFrame) -> None:
        """Check that the source has the key and change columns the spec names."""
        cols = set(source.columns)
        needed = [self.source_key] + ([self.source_change] if self.source_change else [])
        missing = [c for c in needed if c not in cols]
        if missing:
            raise SchemaMismatch(f"source {self.source!r} lacks columns {missing}")

    @property
    def insert_only(self) -> bool:
        return self.source_change is None
