"""Terminal jobs: flatten scrape batches, reconcile the stock list with the
portal, match merchant names by shared words, attach revenue to terminals.

Name matching is an inverted-index join: each left name's words (after the
first) are joined to candidate words under the same first word, and the
matches are counted per pair.  Only pairs that share a word are ever formed,
so there is no all-pairs comparison inside a first-word block.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger.functions.tax_ids import digits_only
from cardledger.functions.text import name_tokens, normalize_name
from cardledger.operators.filters import exclude_matching
from cardledger.operators.joins import materialize
from cardledger.operators.reshape import explode_parallel_arrays
from cardledger.operators.registry import registry_by_tax_id
from cardledger.plans.settlement import build_trailing_volume, lines_table, normalized_batch
from cardledger.schemas import TERMINAL_FIELDS
from cardledger.sources.tables import read_table

NO_MATCH = "N/A:"
TICKET_DIVISOR = "1.1"
# Names with one first word that may share another word before it counts as common.
COMMON_WORD = 100


def build_terminal_rows(batches: DataFrame) -> DataFrame:
    """One row per array position of each batch; empty strings become null."""
    rows = explode_parallel_arrays(batches, "batch_id", TERMINAL_FIELDS)
    return rows.select(
        F.col("batch_id").cast("bigint"), "position",
        *[F.nullif(F.col(f), F.lit("")).alias(f) for f in TERMINAL_FIELDS],
    )


def _pairs(df: DataFrame, tax_col: str, terminal_col: str) -> DataFrame:
    out = df.select(digits_only(tax_col).alias("tax_id_digits"),
                    F.trim(F.col(terminal_col)).alias("terminal_id"))
    return out.filter(F.col("tax_id_digits").isNotNull() & F.col("terminal_id").isNotNull()
                      & (F.col("terminal_id") != "")).distinct()


def build_terminal_reconciliation(stock: DataFrame, terminals: DataFrame) -> DataFrame:
    """(tax-id digits, terminal) pairs found on one side only, both ways.

    Stock notes containing ``Erro`` (case-sensitive) are left out; null notes
    are kept.  Ids are compared as bare digits, so an id that lost its
    leading zeros on one side shows as a mismatch.
    """
    clean = exclude_matching(stock, "note", "Erro") \
        .filter(F.col("terminal_id").isNotNull() & F.col("tax_id").isNotNull())
    # Both sides are distinct pairs with non-null keys, so one full join with
    # a marker per side finds the one-sided pairs in both directions; each
    # list is read once and the join reuses the partitioning of the distincts.
    s = _pairs(clean, "tax_id", "terminal_id").withColumn("_in_stock", F.lit(True))
    p = _pairs(terminals, "cpf_cnpj", "equipment_id").withColumn("_in_portal", F.lit(True))
    both = s.join(p, ["tax_id_digits", "terminal_id"], "full")
    one_sided = both.filter(F.col("_in_stock").isNull() | F.col("_in_portal").isNull())
    side = F.when(F.col("_in_portal").isNull(), F.lit("stock_only")).otherwise(F.lit("portal_only"))
    return one_sided.select(side.alias("side"), "tax_id_digits", "terminal_id")


def _tokenized(names: DataFrame, col: str) -> DataFrame:
    t = name_tokens(F.col(col))
    return names.select(F.col(col), F.element_at(t, 1).alias("_first"),
                        F.slice(t, 2, F.greatest(F.size(t) - 1, F.lit(0))).alias("_rest"))


def name_pairs(left: DataFrame, candidates: DataFrame, common: int = COMMON_WORD) -> DataFrame:
    """Pairs ``(left_name, candidate, score)`` that hold the best candidate of
    every left name; a pair may repeat.

    A word is common when more than ``common`` candidates with one first word
    share it ("ltda").  Joining on such words would pair most names.  Of the
    candidates with the same first word and the same common words only the
    least is paired through them: it scores at least as well as any other that
    shares no further word with the left name, and wins the tie.
    """
    lw = _tokenized(left.select("left_name"), "left_name").select("*", F.explode(F.array_distinct("_rest")).alias("_word"))
    ct = _tokenized(candidates.select("candidate"), "candidate").withColumnRenamed("_rest", "_has")
    cw = ct.select("*", F.explode(F.array_distinct("_has")).alias("_word"))
    frequent = cw.groupBy("_first", "_word").agg(F.count(F.lit(1)).alias("_names")).filter(F.col("_names") > common)
    marked = cw.join(frequent, ["_first", "_word"], "left")
    rare = marked.filter(F.col("_names").isNull())
    by_words = marked.filter(F.col("_names").isNotNull()).groupBy("_first", "candidate", "_has").agg(F.array_sort(F.collect_set("_word")).alias("_shared"))
    least = by_words.groupBy("_first", "_shared").agg(F.min(F.struct("candidate", "_has")).alias("_c"))
    through_common = least.select("_first", F.explode("_shared").alias("_word"), "_c.candidate", "_c._has")
    pool = rare.select("_first", "_word", "candidate", "_has").unionByName(through_common)
    score = F.size(F.filter("_rest", lambda word: F.array_contains(F.col("_has"), word)))
    return lw.join(pool, ["_first", "_word"]).select("left_name", "candidate", score.alias("score"))


def match_names(left: DataFrame, candidates: DataFrame) -> DataFrame:
    """Best candidate per left name (both already normalised and distinct).

    A candidate qualifies when its first word equals the left's; its score
    counts the left's other words, repeats included, found among the
    candidate's other words.  The top score wins, ties going to the least
    candidate; a top score of 0, or no candidate, gives ``N/A:<name>``.
    """
    best = name_pairs(left, candidates).groupBy("left_name").agg(F.min(F.struct((-F.col("score")).alias("neg"), "candidate")).alias("_b"))
    out = left.select("left_name").join(best, "left_name", "left")
    matched = F.col("_b").isNotNull()
    return out.select(
        "left_name",
        F.when(matched, F.col("_b.candidate")).otherwise(F.concat(F.lit(NO_MATCH), F.col("left_name"))).alias("match"),
        F.when(matched, -F.col("_b.neg")).otherwise(F.lit(0)).cast("int").alias("score"),
    )


def build_match_merchant_names(stock: DataFrame, merchants: DataFrame) -> DataFrame:
    left = stock.select(normalize_name("merchant_name").alias("left_name")).filter(
        F.col("left_name").isNotNull()).distinct()
    cands = merchants.select(normalize_name("name").alias("candidate")).filter(
        F.col("candidate").isNotNull()).distinct()
    return match_names(left, cands)


def build_terminal_revenue(stock: DataFrame, merchants: DataFrame, lines: DataFrame,
                           divisor: str = TICKET_DIVISOR) -> DataFrame:
    """Each stock terminal with its merchant's all-time settlement total,
    found through the fuzzy name match, and total / ``divisor``."""
    totals = build_trailing_volume(normalized_batch(lines)).select("tax_id", "tpv_historico")
    names = registry_by_tax_id(merchants).select("tax_id", normalize_name("name").alias("norm_name")) \
        .filter(F.col("norm_name").isNotNull())
    # Merchant grain; it feeds both the match and the final join, so it is
    # computed once (the settlement feed is read a single time).
    named = materialize(totals.join(names, "tax_id").select(F.col("norm_name").alias("candidate"),
                                                            F.col("tpv_historico").alias("total")))
    stock_named = stock.select("terminal_id", "merchant_name",
                               normalize_name("merchant_name").alias("left_name"))
    matches = match_names(stock_named.select("left_name").filter(F.col("left_name").isNotNull()).distinct(),
                          named.select("candidate").distinct())
    with_match = stock_named.join(matches, "left_name", "left")
    out = with_match.join(named, with_match["match"] == named["candidate"], "left")
    total = F.col("total").cast("decimal(28,2)")
    ticket = F.round(total / F.lit(divisor).cast("decimal(10,4)"), 2).cast("decimal(28,2)")
    return out.select("terminal_id", "merchant_name", "match", "score", total.alias("total"),
                      ticket.alias("avg_ticket"))


# Runnable jobs over a folder of tables.

def terminal_rows(spark: SparkSession, root: str) -> DataFrame:
    return build_terminal_rows(read_table(spark, root, "terminal_batches"))


def terminal_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    terminals = build_terminal_rows(read_table(spark, root, "terminal_batches"))
    return build_terminal_reconciliation(read_table(spark, root, "stock_list"), terminals)


def match_merchant_names(spark: SparkSession, root: str) -> DataFrame:
    return build_match_merchant_names(read_table(spark, root, "stock_list"), read_table(spark, root, "merchants"))


def terminal_revenue(spark: SparkSession, root: str) -> DataFrame:
    return build_terminal_revenue(read_table(spark, root, "stock_list"),
                                  read_table(spark, root, "merchants", stored_order=True),
                                  lines_table(spark, root))
