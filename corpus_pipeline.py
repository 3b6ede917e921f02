"""From raw documents to balanced training shards, in five stages.

Each stage takes the documents its predecessor kept and the folder of the other
tables, and returns documents; the last one adds ``shard`` and ``slot``.  Every
stage's result is written before the next one starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger.llm import decontaminate, jobs, mixing, shards, simhash, toxicity
from cardledger.llm.common import held_out, stored, without
from cardledger.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity grammar does not reject.

    Null and empty texts stay; repeated rows are judged alike; an empty table stays empty.
    """
    grammar = toxicity.train(docs, read_table(spark, sf_dir, "labels").filter(~held_out()))
    scored = toxicity.with_toxicity(docs.select(F.struct(*docs.columns).alias("doc"), "text"), grammar)
    return scored.filter(F.col("score") < jobs.TOXIC_FROM).select("doc.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of near copies, the first as stored.

    Rows are told apart by their place, not by ``doc_id``, so null and repeated
    ids are handled like any other: of equal rows one stays, and a text never
    goes because another one shares its id.  Texts without words are copies of
    each other.
    """
    rows = stored(docs.select(F.struct(*docs.columns).alias("doc"), F.monotonically_increasing_id().alias("row")), "pipeline")
    groups = simhash.near_duplicates(rows.select("row", F.col("doc.text").alias("text")), id_col="row")
    copies = stored(groups.filter("doc_id != component_id").select(F.col("doc_id").alias("row")), "pipeline")
    return without(rows, copies, "row").select("doc.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item.

    Equal texts are judged alike whatever their ids, null ones included.  Null
    and empty texts stay.
    """
    keyed = docs.select(F.struct(*docs.columns).alias("doc"), F.xxhash64("doc_id", "text").alias("key"), "text")
    leaks = decontaminate.contaminated(keyed, read_table(spark, sf_dir, "benchmark"), id_col="key")
    return without(keyed.drop("text"), stored(leaks.select(F.col("doc_id").alias("key")).distinct(), "pipeline"), "key").select("doc.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix takes them: left out, once or repeated.

    A null source is a source of its own; rows with equal ids are taken alike; documents without words count as size 0.
    """
    taken = mixing.with_copies(docs, mixing.source_plan(jobs.word_counts(docs))).filter("copies > 0")
    return taken.select("doc", F.explode(F.sequence(F.lit(1), "copies"))).select("doc.*")


def cut_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with their shard and place in it, the shards near equal in bytes; columns of those names are replaced."""
    own = [c for c in docs.columns if c not in ("shard", "slot")]
    sized = docs.select(F.struct(*own).alias("doc"), "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).alias("size"))
    return shards.balanced_shards(sized, jobs.SHARDS, "size").select("doc.*", "shard", "slot")


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mix", mix_sources),
    ("shards", cut_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's documents, each written before the next reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
