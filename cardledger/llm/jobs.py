"""The corpus operators applied to the stored tables of a data folder.

Each job takes ``(spark, root)`` and works on a whole table.  Models learn from
two thirds of the documents; ``held_out`` marks the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger.llm import (
    chat, collocations, decontaminate, languages, mixing, passages, quality, shards, simhash, topk, toxicity, url_rules)
from cardledger.llm.common import held_out, stored
from cardledger.sources.tables import read_table

# Words are runs of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
SHARDS = 16
TOXIC_FROM = 0.7
KEEP_QUALITY_FROM = 0.5
URL_RULES = (("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"), ("block", "com/de/"))
# Whole steps per unit of an embedding component, and every how many ids one asks.
VECTOR_STEPS, ASKING, BEST = 64, 20, 20


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations for training and read them back: turns, loss text and length of each."""
    return chat.read_back(chat.format_conversations(turns))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's fingerprint and the group of near copies it belongs to."""
    return simhash.near_duplicates(read_table(spark, root, "documents"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold a benchmark item, word for word or with other numbers and names."""
    return decontaminate.contaminated(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether to crawl each page, by written rules and by rules mined from rated pages.

    A page is rated by the label of the document taken from it, whose id its URL ends in.
    """
    labels = read_table(spark, root, "labels").select(
        "doc_id", ((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("bad"))
    pages = read_table(spark, root, "pages").withColumn("doc_id", url_rules.document_of(F.col("url")))
    return url_rules.judge_urls(pages, labels, URL_RULES, label_col="doc_id")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 rows with the greatest inner product for every 20th vector, in whole steps of 1/64."""
    vectors = read_table(spark, root, "embeddings").select(
        "vec_id", F.when(topk.usable(F.col("embedding")), topk.quantized(F.col("embedding"), VECTOR_STEPS)).alias("embedding"))
    return topk.top_products(vectors, F.col("vec_id") % ASKING == 0, BEST).select(
        "query_id", F.col("rank").cast("int").alias("rank"), "vec_id", F.col("score").cast("long").alias("score"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Every document's shard and place in it, the shards being near equal in bytes."""
    docs = stored(read_table(spark, root, "documents").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"), F.crc32("text").alias("text_crc32")), "shards")
    return shards.balanced_shards(docs, SHARDS, "size").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from labels outside the held-out third."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    grammar = toxicity.train(docs, read_table(spark, root, "labels").filter(~held_out()))
    return toxicity.with_toxicity(docs, grammar).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def word_counts(docs: DataFrame) -> DataFrame:
    """``(doc_id, source, size)`` with the number of words as size."""
    return docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words the mix takes from every document so that sources meet their weights."""
    sized = stored(word_counts(read_table(spark, root, "documents")), "mixing")
    return mixing.with_copies(sized, mixing.source_plan(sized)).select(
        "doc.doc_id", "doc.size", "source_size", "target", (F.col("doc.size") * F.col("copies")).alias("taken"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned outside the held-out third."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "lang")
    model = languages.train(docs.filter(~held_out()))
    return languages.identify(docs, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Expected quality grade of every document and whether to keep it, learned outside the held-out third."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    ratings = read_table(spark, root, "labels").filter(~held_out()).select("doc_id", F.col("quality").alias("grade"))
    return quality.grade(docs, quality.train(docs, ratings)).select(
        "doc_id", held_out().alias("held_out"), "expected_grade", "tail_probability",
        (F.col("tail_probability") >= KEEP_QUALITY_FROM).alias("keep"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document occur earlier in runs of 20, and a digest of what stays without them."""
    return passages.without_repeats(read_table(spark, root, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def phrase_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The phrases of each language whose words most often go together."""
    return collocations.collocations(read_table(spark, root, "documents"))
