"""URL filtering by written rules and by token combinations mined from labels.

Written rules name a host and a path start.  Where none fits, association
rules decide: FP-growth finds combinations of URL tokens that occur mostly on
pages labelled bad.  Each mined rule is filed under its rarest token, so a URL
is compared only with the rules that one of its tokens points to.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardledger.llm.common import BROADCAST_BYTES, stored
from cardledger.operators.joins import join_measured

BAD = "label:bad"
# Deviations by which a rule's confidence is lowered for the pages it rests on (a 95% bound).
DEVIATIONS = 1.96


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lower-cased; empty without ``://``."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://[^/?#]*([^?#]*)", 1)


def document_of(url: Column) -> Column:
    """The number that ends the path, which is the id of the document taken from the page; null without one."""
    return F.regexp_extract(path_of(url), "/([0-9]+)/?$", 1).try_cast("long")


def url_tokens(url: Column) -> Column:
    """Distinct tokens of a URL: labels of the host, steps of the path and names
    in the query, each with its place; digits are written as ``0``."""
    def each(text: Column, cut: str, place: str) -> Column:
        parts = F.filter(F.split(F.regexp_replace(text, "[0-9]+", "0"), cut), lambda t: t != "")
        return F.transform(parts, lambda t: F.concat(F.lit(place), t))

    query = F.regexp_extract(F.coalesce(url, F.lit("")), r"\?([^#]*)", 1)
    return F.array_sort(F.array_distinct(F.concat(
        each(host_of(url), r"\.", "host:"), each(path_of(url), "[/.]", "path:"),
        each(F.regexp_replace(query, "=[^&]*", ""), "&", "query:"))))


def _surely(share: Column, pages: Column) -> Column:
    """The share that holds at least, having been seen on so many pages (Wilson's lower bound)."""
    z = DEVIATIONS ** 2 / pages
    return (share + z / 2 - F.sqrt(z * (share * (1 - share) + z / 4))) / (1 + z)


def mine_rules(tokens: DataFrame, min_support: float = 0.002, min_confidence: float = 0.6) -> DataFrame:
    """``(rule_id, rule_tokens, confidence, post)`` from rows ``(tokens, bad)``.

    ``post`` is the rule's rarest token.  Rows without a label are left out.
    A rule holds on ``min_support`` of the labelled pages.  Its ``confidence`` is
    the lower bound that its pages support, so a rule seen on few pages must be
    right on nearly all of them; the same law holds for tables of every size.
    """
    labelled = stored(tokens.filter("bad is not null").select(
        F.when(F.col("bad"), F.concat("tokens", F.array(F.lit(BAD)))).otherwise(F.col("tokens")).alias("tokens")), "url-rules")
    pages = labelled.count()
    model = FPGrowth(itemsCol="tokens", minSupport=min_support, minConfidence=min_confidence).fit(labelled)
    rules = model.associationRules.filter(F.col("consequent")[0] == BAD).select(
        F.array_sort("antecedent").alias("rule_tokens"), _surely(F.col("confidence"), F.col("support") * pages / F.col("confidence")).alias("confidence"),
    ).filter(F.col("confidence") >= min_confidence).withColumn("rule_id", F.xxhash64("rule_tokens"))
    counts = labelled.select(F.explode("tokens").alias("post")).groupBy("post").agg(F.count(F.lit(1)).alias("n"))
    rarest = rules.select("rule_id", F.explode("rule_tokens").alias("post")).join(counts, "post").groupBy("rule_id").agg(
        F.min_by("post", F.struct("n", "post")).alias("post"))
    return stored(rules.join(rarest, "rule_id"), "url-rules")


def written_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """``struct(rule, verdict)`` of the longest rule that fits, else null.

    A rule is a verdict and ``host/path-start``; it fits its host and all
    subdomains.  The list is short and written by hand: it becomes part of the
    expression.
    """
    fits = F.lit(None)
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        name, _, start = rule.partition("/")
        fits = F.when(((host == name) | host.endswith("." + name)) & path.startswith("/" + start),
                      F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(fits)
    return fits


def judge_urls(pages: DataFrame, labels: DataFrame, rules: Sequence[tuple[str, str]], id_col: str = "page_id",
               url_col: str = "url", min_support: float = 0.002, min_confidence: float = 0.6,
               label_col: str | None = None) -> DataFrame:
    """``(page_id, host, path, rule, verdict, confidence)`` for every page.

    ``labels`` has a boolean ``bad`` and belongs to the pages with the same
    ``label_col`` (``id_col`` unless given).  ``confidence`` is that of
    the strongest mined rule among the URL's tokens; it blocks a page that no
    written rule fits.  A null URL, or one without ``://``, has an empty host
    and path, no tokens of either and is allowed unless its query is telling.
    Pages keep one row each, also where ids or URLs repeat.
    """
    label_col = label_col or id_col
    own = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), F.col(label_col).alias("label_id")).withColumn("tokens", url_tokens(F.col("url")))
    own = own.withColumn("tokens_id", F.xxhash64("tokens"))
    bad = labels.select(F.col(label_col).alias("label_id"), "bad").groupBy("label_id").agg(F.max("bad").alias("bad"))
    mined = mine_rules(own.select("label_id", "tokens").join(bad, "label_id"), min_support, min_confidence)
    kinds = own.groupBy("tokens_id").agg(F.first("tokens").alias("tokens"))
    posted = kinds.select("tokens_id", "tokens", F.explode("tokens").alias("post"))
    matched = stored(join_measured(posted, mined, "post", "inner", BROADCAST_BYTES).filter(
        F.size(F.array_except("rule_tokens", "tokens")) == 0).groupBy("tokens_id").agg(
        F.max("confidence").alias("confidence")), "url-rules")
    judged = join_measured(own.drop("tokens", "label_id"), matched, "tokens_id", "left", BROADCAST_BYTES)
    judged = judged.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), "confidence")
    written = written_rule(F.col("host"), F.col("path"), rules) if rules else F.lit(None).cast("struct<rule:string,verdict:string>")
    return judged.withColumn("written", written).select(
        "page_id", "host", "path", F.col("written.rule").alias("rule"),
        F.coalesce("written.verdict", F.when(F.col("confidence").isNotNull(), "block").otherwise("allow")).alias("verdict"),
        "confidence")
