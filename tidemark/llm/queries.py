"""Corpus jobs over a folder of tables: each takes ``(spark, data_dir)`` and returns its full result.

``documents``, ``labels``, ``embeddings``, ``pages`` and ``benchmark`` are read from
``<data_dir>/<name>.parquet``. Every job works on all rows and whole texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import decontamination, exact, licenses, packing, pages, passages, search, shingles, suffixes, token_files, tokens, toxicity, vectors


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _table(spark, data_dir, "documents").select("doc_id", "text")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items that occur in each document, and whether they make up a twentieth of its words."""
    hits = decontamination.benchmark_hits(_texts(spark, data_dir),
                                          _table(spark, data_dir, "benchmark"))
    return hits.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        decontamination.is_contaminated().alias("contaminated"))


def token_file_documents(spark: SparkSession, data_dir: str,
                         tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents to binary token files and read every document back from them."""
    tokenizer = tokens.tokenizer_path("word_bpe_49k.json", tokenizer_dir)
    return token_files.read_token_digests(
        token_files.write_token_files(_texts(spark, data_dir), tokenizer))


def packed_documents(spark: SparkSession, data_dir: str,
                     tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into sequences of 1024 tokens, with a checksum of each piece's ids."""
    tokenizer = tokens.tokenizer_path("byte_bpe_50k.json", tokenizer_dir)
    return packing.packed_sequences(_texts(spark, data_dir), tokenizer).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
        "doc_tokens", "sequence_id", "offset")


def held_out() -> Column:
    """Documents whose labels are kept for measuring: a quarter, by a checksum of the id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, by a model that learns from three quarters of the labels."""
    docs = _texts(spark, data_dir)
    model = toxicity.fit(docs, _table(spark, data_dir, "labels").where(~held_out()))
    return toxicity.score(docs, model).select(
        "doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= toxicity.TOXIC).cast("int").alias("predicted"))


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and notices of every document."""
    def labels(found) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(found)), ",")

    starts = F.col("phrases.start")
    return licenses.find_licences(_texts(spark, data_dir)).select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min(starts).cast("long").alias("first_word"),
        F.array_max(starts).cast("long").alias("last_word"),
        labels(F.col("phrases.label")).alias("base_labels"),
        labels(F.concat("phrases.label", "notices.label")).alias("labels"), "score")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    raw = _table(spark, data_dir, "pages").select("page_id", "url", "html")
    return pages.extract_main_text(raw).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links between all vectors of a cosine of 0.9 or more, and the groups they form."""
    return vectors.near_vectors(_table(spark, data_dir, "embeddings").select("vec_id", "embedding"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links between all documents that share four fifths of their five-word runs, and their groups."""
    return shingles.similar_texts(_texts(spark, data_dir)).withColumnRenamed("component_id", "class_id")


def documents_without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the words of passages of 35 words or more that occur twice."""
    return passages.without_repeated_passages(_texts(spark, data_dir)).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def documents_without_earlier_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the bytes of 100-byte strings that an earlier place has too."""
    return suffixes.without_earlier_strings(_texts(spark, data_dir)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def equal_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose texts are equal but for white space, and the one that stays."""
    return exact.same_texts(_texts(spark, data_dir)).select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def documents_for_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best, by the words they share."""
    index, documents = search.build_index(_texts(spark, data_dir))
    return search.search(index, documents, _table(spark, data_dir, "benchmark"))
