"""Set-based loads: delete by key, bag union, upsert, append.

An upsert is an anti join of the target against the batch keys followed by a
bag union with the batch, the same effect as ``DELETE ... USING`` then
``INSERT``. When the batch's row count is known and bounded, its keys are
broadcast, so rewriting the target is a single map-only pass with no shuffle
of the (large) target; otherwise both sides are shuffled on the key and AQE
handles skewed keys.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.sources.fs import freeze

# Largest number of rows whose keys (or lookup rows) are broadcast to every task.
DEFAULT_BROADCAST_ROWS = 2_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS,
                      known_rows: int | None = None) -> DataFrame:
    """Mark ``df`` for broadcast only if it provably holds at most ``max_rows`` rows.

    ``known_rows`` is a count already measured (for example while staging);
    without it the rows are counted, each task sending only its count. Over the bound, ``df`` is returned as it is
    and the join shuffles.
    """
    rows = known_rows if known_rows is not None else df.count()
    return F.broadcast(df) if rows <= max_rows else df


def delete_matched(target: DataFrame, batch: DataFrame, key: str,
                   batch_rows: int | None = None,
                   max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Target rows whose key occurs in no batch row; repeats kept, NULL keys never match.

    Target rows with a NULL key bypass the join altogether: they cannot match,
    and in a shuffled anti join they would all hash to one task.
    """
    keys = batch.select(key).where(F.col(key).isNotNull())
    keys = bounded_broadcast(keys, max_broadcast_rows, batch_rows)
    k = F.col(key)
    matched = target.where(k.isNotNull()).join(keys, on=key, how="left_anti")
    return matched.unionByName(target.where(k.isNull()))


def insert_all(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Bag union by column name; every copy is kept."""
    return target.unionByName(batch)


def upsert(target: DataFrame | None, batch: DataFrame, key: str, *,
           batch_rows: int | None = None,
           max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Replace whole target rows by key: delete matched target rows, insert every batch row.

    The batch is not de-duplicated. ``batch_rows``, when known, is the proven
    bound that lets the batch keys be broadcast.
    """
    if target is None:
        return batch
    kept = delete_matched(target, batch, key, batch_rows, max_broadcast_rows)
    return insert_all(kept, batch.select(*target.columns))


def append(target: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Plain append with no key check, as a positional bulk load does."""
    return batch if target is None else insert_all(target, batch.select(*target.columns))


def sampled_hot_keys(df: DataFrame, keys: list[str], share: float = 0.01,
                     fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """Key combinations on at least ``share`` of a sample of ``df`` (NULL keys excluded).

    At most ``1 / share`` combinations can qualify, so the result is small by
    construction. The sample only chooses which keys get special treatment;
    no row is dropped because of it.
    """
    sample = df.select(*keys).sample(fraction=fraction, seed=seed)
    not_null = None
    for k in keys:
        cond = F.col(k).isNotNull()
        not_null = cond if not_null is None else not_null & cond
    counts = sample.where(not_null).groupBy(*keys).count()
    total = sample.count()
    return counts.where(F.col("count") >= F.lit(max(1.0, share * total))).select(*keys)


def split_hot_join(big: DataFrame, small: DataFrame, keys: list[str], hot: DataFrame,
                   max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS, how: str = "inner") -> DataFrame:
    """Join ``big`` with ``small`` on ``keys``, with hot keys joined map-side.

    Rows of ``big`` whose key is in ``hot`` join a broadcast of just the
    matching ``small`` rows; all other rows take an ordinary shuffled join.
    A hot key therefore never lands in one reduce task, and every row goes
    through exactly one of the two joins, so the result equals a plain join. In a left
    join, rows with a NULL key match nothing and bypass both.
    """
    hot_keys = F.broadcast(hot.select(*keys).distinct())
    hot_small = bounded_broadcast(small.join(hot_keys, keys, "left_semi"), max_broadcast_rows)
    hot_part = big.join(hot_keys, keys, "left_semi").join(hot_small, keys, how)
    cold = big.join(hot_keys, keys, "left_anti")
    if how != "left":
        return hot_part.unionByName(cold.join(small, keys, how))
    has_key = reduce(Column.__and__, [F.col(k).isNotNull() for k in keys])
    return (hot_part.unionByName(cold.where(has_key).join(small, keys, how))
            .unionByName(cold.where(~has_key), allowMissingColumns=True))


def join_lookup(rows: DataFrame, lookup: DataFrame, keys: list[str], how: str = "inner",
                max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Join ``rows`` with a lookup table so that a hot key never gathers in one task.

    A lookup of at most ``max_broadcast_rows`` rows is broadcast whole, of a larger one only
    what the hot keys need. A stream cannot be sampled for hot keys; its batches are small.
    """
    if lookup.count() <= max_broadcast_rows:
        return rows.join(F.broadcast(lookup), keys, how)
    if rows.isStreaming:
        return rows.join(lookup, keys, how)
    lookup = freeze(lookup)  # both parts of the split read it
    return split_hot_join(rows, lookup, keys, sampled_hot_keys(rows, keys), how=how)
