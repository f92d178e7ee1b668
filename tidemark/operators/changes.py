"""Reading a source's change log: what each change replaces, and what a sync by marks misses.

A change log has a row for each change of a source row: an increasing change number, the
time it was committed, whether it deleted the row, and the row's values afterwards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.audit import latest_versions
from tidemark.operators.capture import new_or_changed_predicate
from tidemark.operators.marks import Mark

# Changes of one key are put in order in blocks of so many change numbers.
BLOCK_CHANGES = 1_000_000

_BLOCK = "__tidemark_block"
_FIRST = "__tidemark_first"
_FOLLOWS = "__tidemark_follows"


def latest_changes(changes: DataFrame, key: str, order: str = "change_id") -> DataFrame:
    """The last change of each key, which alone decides its present state."""
    return latest_versions(changes, key, [order])


def missed_changes(source: DataFrame, changes: DataFrame, key: str, change: str, mark: Mark) -> DataFrame:
    """Present states that a sync from ``mark`` does not read: the last changes with a ``reason``.

    ``deleted``: the row was there and is gone; ``no_time`` and ``old_time``: it changed, but
    has no change time or one that is not after the mark.
    """
    latest = latest_changes(changes, key)
    gone = latest.where("deleted").join(source.select(key), key, "left_semi")
    is_read = F.coalesce(new_or_changed_predicate(key, change, mark), F.lit(False))
    unread = latest.where(~F.col("deleted") & ~is_read)
    reason = F.when(F.col(change).isNull(), "no_time").otherwise("old_time")
    return gone.withColumn("reason", F.lit("deleted")).unionByName(unread.withColumn("reason", reason))


def version_history(source: DataFrame, changes: DataFrame, key: str,
                    block_changes: int = BLOCK_CHANGES) -> DataFrame:
    """Every version of each row, with ``change_id``, ``valid_from`` and ``valid_to``.

    The ``source`` row is the first version, with neither number nor start; a version ends
    when the row's next change was committed. Deletes end a version and start none. The
    changes of a key are ordered in blocks of change numbers, so a key with very many
    changes is spread over tasks; the last change of a block ends with the next block.
    """
    values = source.columns
    first = source.withColumns({"change_id": F.lit(None).cast("long"), "deleted": F.lit(False),
                                "committed_at": F.lit(None).cast("timestamp_ntz")})
    block = F.coalesce(F.floor(F.col("change_id") / block_changes), F.lit(-1)).cast("long")
    log = first.unionByName(changes.select(*first.columns)).withColumn(_BLOCK, block)
    by_block = Window.partitionBy(key).orderBy(_BLOCK)
    follows = (log.groupBy(key, _BLOCK)
               .agg(F.min(F.struct("change_id", "committed_at")).alias(_FIRST))
               .select(key, _BLOCK, F.lead(F.col(_FIRST)["committed_at"]).over(by_block).alias(_FOLLOWS)))
    in_block = Window.partitionBy(key, _BLOCK).orderBy("change_id")
    ends = F.coalesce(F.lead("committed_at").over(in_block), F.col(_FOLLOWS))
    return (log.join(follows, [key, _BLOCK])
            .withColumn("valid_to", ends)
            .where(~F.col("deleted"))
            .select(*values, "change_id", F.col("committed_at").alias("valid_from"), "valid_to"))


def step_moves(source: DataFrame, changes: DataFrame, key: str, step: str) -> DataFrame:
    """Every stay at one step that started and ended within the log: ``from_step``, ``to_step``, ``micros``.

    The ``source`` row is a key's first state. Changes that keep the step prolong a stay, and a
    delete, which has no step, ends it.
    """
    steps = F.coalesce(F.col(step), F.lit(0))
    first = source.join(changes.select(key).distinct(), key, "left_semi").select(
        key, F.lit(None).cast("long").alias("change_id"), F.lit(None).cast("timestamp_ntz").alias("since"),
        steps.alias("from_step"))
    states = first.unionByName(changes.select(
        key, "change_id", F.col("committed_at").alias("since"), F.when(~F.col("deleted"), steps).alias("from_step")))
    in_order = Window.partitionBy(key).orderBy(F.asc_nulls_first("change_id"))
    begins = (F.row_number().over(in_order) == 1) | ~F.col("from_step").eqNullSafe(F.lag("from_step").over(in_order))
    stays = states.withColumn("begins", begins).where("begins").select(
        "from_step", "since", F.lead("from_step").over(in_order).alias("to_step"),
        F.lead("since").over(in_order).alias("until"))
    time = F.col("until") - F.col("since")
    seconds = sum(F.extract(F.lit(part), time) * size for part, size in
                  (("DAY", 86400), ("HOUR", 3600), ("MINUTE", 60), ("SECOND", 1)))
    return stays.where("from_step is not null and since is not null and until is not null").select(
        "from_step", "to_step", (seconds * 1_000_000).cast("long").alias("micros"))


def step_times(moves: DataFrame) -> DataFrame:
    """Number and median duration of the moves between two steps.

    The minute that holds a median is found from counts by minute, and only the durations
    in it are put in order, so that no task gathers all moves between two steps.
    """
    groups = ["from_step", "to_step"]
    moves = moves.withColumn("minute", F.floor(F.col("micros") / 60_000_000))

    def middle(counts: DataFrame, by: str, before: Column, total: Column) -> DataFrame:
        """The first value up to which at least half of all moves lie."""
        so_far = before + F.sum("n").over(Window.partitionBy(*groups).orderBy(by))
        return (counts.withColumns({"total": total, "so_far": so_far})
                .where("2 * so_far >= total and 2 * (so_far - n) < total"))

    minutes = middle(moves.groupBy(*groups, "minute").agg(F.count(F.lit(1)).alias("n")), "minute", F.lit(0),
                     F.sum("n").over(Window.partitionBy(*groups)))
    found = minutes.select(*(F.col(c).alias(f"m_{c}") for c in groups), F.col("minute").alias("m_minute"),
                           F.col("total").alias("moves"), (F.col("so_far") - F.col("n")).alias("before"))
    match = [F.col(c).eqNullSafe(F.col(f"m_{c}")) for c in (*groups, "minute")]
    inside = (moves.join(found, match).groupBy(*groups, "micros", "moves", "before")
              .agg(F.count(F.lit(1)).alias("n")))
    return middle(inside, "micros", F.col("before"), F.col("moves")).select(
        *groups, "moves", (F.col("micros") / 1_000_000).alias("median_seconds"))
