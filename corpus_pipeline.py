"""Turn a table of raw documents into packed training sequences.

``STAGES`` lists the steps in order. Each takes ``(spark, docs, data_dir)``, works on all
documents that the step before it kept, and returns the documents it keeps, with the
same columns; the last one returns token sequences. ``run`` writes the result of each
step under the shared folder in ``spark.checkpoint.dir`` and reads it again for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import decontamination, packing, shingles, suffixes, tokens, toxicity
from tidemark.llm.queries import held_out
from tidemark.llm.repeats import saved, without


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that a classifier trained on ``labels`` does not find toxic; null and empty ones are not."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out())
    scored = toxicity.score(docs, toxicity.fit(docs, labels), column="toxicity")
    return scored.where(F.col("toxicity") < toxicity.TOXIC).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group that is linked by similar sets of five-word runs.

    It is the one with the smallest id, null ids last. Rows get numbers that are stored with them, so of
    rows that share an id only one stays, too. Null and empty texts are like no others.
    """
    rows = saved(docs.withColumn("doc", F.monotonically_increasing_id()), "numbered")
    order = F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", "doc")
    found = shingles.similar_texts(rows.select(order.alias("row"), "text"), key="row")
    others = saved(found.where(~F.col("kept")).select("row.doc"), "copies")
    return without(rows, others).select(*docs.columns)


def cut_repeated_strings(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep all documents, without strings of 100 bytes that an earlier place has too; null texts become empty."""
    others = [c for c in docs.columns if c not in ("doc_id", "text", "n_chars")]
    cut = suffixes.without_earlier_strings(docs, carry=others, whole_characters=True)
    text = F.col("kept").cast("string")
    return cut.withColumns({"text": text, "n_chars": F.length(text).cast("long")}).select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents of which benchmark passages make up less than a twentieth, and those without words."""
    hits = decontamination.benchmark_hits(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return hits.where(~decontamination.is_contaminated()).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token sequences of a fixed length that hold all documents, with little padding; an empty text is its end id."""
    return packing.packed_sequences(docs, tokens.tokenizer_path("byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated strings", cut_repeated_strings),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``; returns the packed sequences."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
