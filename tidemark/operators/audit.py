"""Audits of a warehouse target against its source, and target repair.

Targets loaded by plain appends hold repeated keys and exact copies, and one
key may hold a large share of all rows. Every operator here therefore groups
by ``(key, whole row)`` first: Spark's partial aggregation collapses copies in
each task before the shuffle, so a hot key or a pile of copies never reaches
one task as raw rows. Nothing collects a group into a list.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

# Internal column names, chosen so they cannot clash with table columns.
_SRC = "__tidemark_source_rows"
_TGT = "__tidemark_target_rows"
_DIFFERS = "__tidemark_differs"
_ROWS = "__tidemark_rows"
_BEST = "__tidemark_best"

MISSING = "missing"
EXTRA = "extra"
STALE = "stale"


def _unlike(per_row: DataFrame, key: str, tolerance: float) -> DataFrame:
    """Keys whose rows still differ once floats within ``tolerance`` count as equal.

    Rows that match exactly are gone by now. The others of each key are put in order on
    both sides, the other columns first. A row with copies takes up as many places as it
    has surplus copies, so rows are compared where places begin and copies are never written out.
    """
    floats = [f.name for f in per_row.schema.fields if isinstance(f.dataType, (DoubleType, FloatType))]
    others = [c for c in per_row.columns if c not in (*floats, key, _SRC, _TGT)]
    surplus = F.col(_SRC) - F.col(_TGT)
    earlier = (Window.partitionBy(key).orderBy(*others, *floats)
               .rowsBetween(Window.unboundedPreceding, -1))
    place = F.coalesce(F.when(surplus > 0, F.sum(F.greatest(surplus, F.lit(0))).over(earlier))
                       .otherwise(F.sum(F.greatest(-surplus, F.lit(0))).over(earlier)), F.lit(0))
    row = F.struct(*others, *floats)
    until = Window.partitionBy(key).orderBy(_ROWS)  # with all rows that begin at the same place
    placed = per_row.select(key, place.alias(_ROWS), F.when(surplus > 0, row).alias(_SRC),
                            F.when(surplus < 0, row).alias(_TGT))
    pairs = placed.select(key, *(F.last(side, ignorenulls=True).over(until).alias(side) for side in (_SRC, _TGT)))

    def alike(c: str) -> Column:
        a, b = F.col(_SRC).getField(c), F.col(_TGT).getField(c)
        near = F.abs(a - b) <= tolerance * F.greatest(F.abs(a), F.abs(b))
        return a.eqNullSafe(b) | F.coalesce(near, F.lit(False)) if c in floats else a.eqNullSafe(b)

    same = F.col(_SRC).isNotNull() & F.col(_TGT).isNotNull()
    for c in (*others, *floats):
        same = same & alike(c)
    return pairs.where(~same).select(key).distinct()


def side_counts(source: DataFrame, target: DataFrame, key: str) -> DataFrame:
    """``(key, row..., src, tgt)``: how often each distinct row occurs on each side.

    Both sides must have the same columns. NULL equals NULL in the grouping.
    """
    cols = target.columns
    s = source.select(*cols,
                      F.lit(1).alias(_SRC), F.lit(0).alias(_TGT))
    t = target.select(*cols,
                      F.lit(0).alias(_SRC), F.lit(1).alias(_TGT))
    return (s.unionByName(t).where(F.col(key).isNotNull())
            .groupBy(*cols)
            .agg(F.sum(_SRC).alias(_SRC), F.sum(_TGT).alias(_TGT)))


def reconcile(source: DataFrame, target: DataFrame, key: str, *, bags: bool = False,
              tolerance: float | None = None) -> DataFrame:
    """Keys whose target rows disagree with the source rows: ``missing``, ``extra`` or ``stale``.

    With ``bags`` False the source holds one row per key, and a key is stale
    when some target row differs from it. With ``bags`` True each key's rows on
    both sides are compared as multisets (counts of each distinct row), which is
    what a fact table with repeated lines needs; floats may then differ by the
    relative ``tolerance``. Returns ``(key, status,
    source_rows, target_rows)``; keys in step and NULL keys are absent.
    """
    per_row = side_counts(source, target, key)
    if bags:
        differs = F.col(_SRC) != F.col(_TGT)
    else:
        differs = (F.col(_SRC) == 0) & (F.col(_TGT) > 0)
    per_key = per_row.groupBy(key).agg(
        F.sum(_SRC).cast("bigint").alias("source_rows"),
        F.sum(_TGT).cast("bigint").alias("target_rows"),
        F.max(differs.cast("int")).alias(_DIFFERS))
    if bags and tolerance is not None:
        unlike = _unlike(per_row.where(differs), key, tolerance).withColumn(_ROWS, F.lit(1))
        unequal = (F.col("source_rows") != F.col("target_rows")) | F.col(_ROWS).isNotNull()
        per_key = per_key.join(unlike, key, "left").withColumn(_DIFFERS, unequal.cast("int")).drop(_ROWS)
    status = (F.when(F.col("target_rows") == 0, F.lit(MISSING))
              .when(F.col("source_rows") == 0, F.lit(EXTRA))
              .when(F.col(_DIFFERS) == 1, F.lit(STALE)))
    return (per_key.select(key, status.alias("status"), "source_rows", "target_rows")
            .where(F.col("status").isNotNull()))


def duplicate_keys(target: DataFrame, key: str) -> DataFrame:
    """Keys stored more than once: ``(key, copies, versions)``; NULL keys ignored.

    ``versions`` counts distinct rows among the copies (NULL equals NULL).
    """
    per_row = (target.where(F.col(key).isNotNull())
               .groupBy(*target.columns).agg(F.count(F.lit(1)).alias(_ROWS)))
    return (per_row.groupBy(key)
            .agg(F.sum(_ROWS).cast("bigint").alias("copies"),
                 F.count(F.lit(1)).cast("bigint").alias("versions"))
            .where(F.col("copies") >= 2))


def latest_versions(target: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """One row per non-NULL key: the row greatest by ``order_by`` (NULL ranks lowest).

    Ties are broken by the remaining columns so the result is deterministic.
    Implemented as ``max`` of a struct, an aggregate with a map-side partial
    step, so a key with very many versions is reduced inside each task.
    """
    rest = [c for c in target.columns if c != key and c not in order_by]
    packed = F.struct(*[F.col(c) for c in list(order_by) + rest])
    best = (target.where(F.col(key).isNotNull())
            .groupBy(key).agg(F.max(packed).alias(_BEST)))
    return best.select(*[F.col(key) if c == key else F.col(_BEST).getField(c).alias(c)
                         for c in target.columns])


def vanished_keys(target: DataFrame, source: DataFrame, key: str,
                  source_key: str | None = None) -> DataFrame:
    """Target keys absent from the source: ``(key, target_rows)``.

    Target rows are counted per key before the anti join, so copies are
    collapsed map-side and the join sees one row per key.
    """
    counts = (target.where(F.col(key).isNotNull()).groupBy(key)
              .agg(F.count(F.lit(1)).cast("bigint").alias("target_rows")))
    sk = source_key or key
    keys = source.select(F.col(sk).alias(key))
    return counts.join(keys, key, "left_anti")


def dangling_references(rows: DataFrame, column: str, keys: DataFrame, source_keys: DataFrame) -> DataFrame:
    """Values of ``column`` that ``keys`` lacks: ``missing_id``, ``target_rows`` and ``in_source``.

    ``keys`` and ``source_keys`` have one column each. NULL and 0 refer to nothing.
    """
    def named(df: DataFrame) -> DataFrame:
        return df.toDF("missing_id").distinct()

    used = (rows.where(F.col(column) != 0).groupBy(F.col(column).alias("missing_id"))
            .agg(F.count(F.lit(1)).alias("target_rows")))
    return (used.join(named(keys), "missing_id", "left_anti")
            .join(named(source_keys).withColumn("in_source", F.lit(True)), "missing_id", "left")
            .withColumn("in_source", F.coalesce("in_source", F.lit(False))))
