"""Find texts that are equal but for white space, with groups of any size.

Equal texts are combined in three steps: within each task, then among tasks that share a
salt, then among the salts. Every step groups by the text itself next to its digest, so
texts are only taken for equal if they are. All steps are SQL functions of Spark.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.repeats import saved

SALTS = 32
SPREADS = 32  # at most 64: each is a bit of a long

SAME_TEXTS_SQL = r"""
WITH normal AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS content
    FROM documents
)
SELECT doc_id,
       min(doc_id) OVER same AS keep_id,
       count(*) OVER same AS group_size,
       doc_id = min(doc_id) OVER same AS kept,
       sha256(content) AS text_sha256
FROM normal
WINDOW same AS (PARTITION BY content)
"""


def sha256(content: Column) -> Column:
    """The SHA-256 digest of a text, as 32 bytes."""
    return F.unhex(F.sha2(content, 256))


def same_texts(docs: DataFrame, *, key: str = "doc_id", text: str = "text",
               digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """One row for each row: ``key``, ``keep_id``, ``group_size``, ``kept`` and ``digest``.

    Texts are equal if they are identical once every run of white space is one space; a
    null text is empty. Of a group of equal texts the row with the smallest key stays: its
    key is ``keep_id``, and it alone is ``kept``, also if rows are repeated whole. Null keys
    come last: one is kept only where the group has no other key. Other columns are left
    out. ``digest`` only speeds up the search: texts of one digest are still compared.
    """
    content = F.regexp_replace(F.coalesce(F.col(f"`{text}`").cast("string"), F.lit("")), r"[\x20\x09-\x0D]+", " ")
    rows = docs.select(F.col(f"`{key}`").alias("key"), content.alias("content")).select(
        "*", digest(F.col("content")).alias("digest"),
        F.pmod(F.xxhash64("key"), F.lit(SPREADS)).cast("int").alias("spread"))
    groups = saved(_groups(rows), "same-texts")

    # a group has a row for each spread of its keys, so the rows of a large one are joined in many tasks
    bits = F.filter(F.sequence(F.lit(0), F.lit(SPREADS - 1)),
                    lambda i: F.getbit(F.col("spreads"), i) == 1)
    found = groups.select("keep_id", "group_size", F.col("digest").alias("same"), F.col("content").alias("whole"),
                          F.explode(bits).alias("at"))
    match = (F.col("digest") == F.col("same")) & (F.col("spread") == F.col("at"))
    if groups.where("content is not null").isEmpty():
        rows = rows.drop("content")
    else:  # different texts share a digest
        match &= F.col("whole").isNull() | (F.col("whole") == F.col("content"))
    first = F.row_number().over(Window.partitionBy("digest", "spread", "key").orderBy(F.lit(0))) == 1
    alone = F.col("same").isNull()
    return rows.join(found, match, "left").select(
        F.col("key").alias(key),
        F.when(alone, F.col("key")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
        (alone | (F.col("key").eqNullSafe(F.col("keep_id")) & first)).alias("kept"), "digest")


def _groups(rows: DataFrame) -> DataFrame:
    """Texts of several rows: ``digest``, ``keep_id``, ``group_size`` and the ``spreads`` of their keys as bits.

    ``content`` is null unless the digest has other texts, too.
    """
    spread = F.expr("shiftleft(1L, spread)")
    salted = (rows.withColumn("salt", F.spark_partition_id() % SALTS)
              .groupBy("digest", "salt", "content")
              .agg(F.min("key").alias("key"), F.count("*").alias("n"), F.bit_or(spread).alias("spreads")))
    whole = (salted.repartition("digest").groupBy("digest", "content")
             .agg(F.min("key").alias("keep_id"), F.sum("n").alias("group_size"), F.bit_or("spreads").alias("spreads")))
    texts = F.count("*").over(Window.partitionBy("digest"))
    return (whole.withColumn("texts", texts).where(F.col("group_size") > 1)
            .select("digest", "keep_id", "group_size", "spreads",
                    F.when(F.col("texts") > 1, F.col("content")).alias("content")))
