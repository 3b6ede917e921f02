"""Finding merchants by names that may be misspelt.

Two names at most ``most`` edits apart share a text once up to ``most``
characters are deleted from each.  Both sides list the hashes of those texts,
and an equi-join on them gives the candidates, whose distance is then measured.
So names are never compared all with all, and common endings such as "ltda"
bring nothing together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardledger.functions.tax_ids import normalize_tax_id
from cardledger.functions.text import normalize_name
from cardledger.operators.joins import materialize


def shortened(name: Column, most: int) -> Column:
    """Hashes of ``name`` and of every text that deleting up to ``most`` of its characters leaves."""
    def without_one(text: Column) -> Column:
        places = F.when(F.length(text) > 0, F.sequence(F.lit(1), F.length(text)))
        return F.coalesce(F.transform(places, lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text)))), F.array().cast("array<string>"))

    texts = latest = F.array(name)
    for _ in range(most):
        latest = F.array_distinct(F.flatten(F.transform(latest, without_one)))
        texts = F.concat(texts, latest)
    return F.array_distinct(F.transform(texts, lambda t: F.xxhash64(t)))


def nearest_names(names: DataFrame, candidates: DataFrame, most: int = 2) -> DataFrame:
    """``(client, merchant_name, distance)`` for each of ``names`` (column ``client``)
    with a candidate (column ``merchant_name``) at most ``most`` edits away.

    The nearest candidate wins, the least by code point on a tie.  Both columns
    hold distinct names without nulls.
    """
    exact = names.join(candidates, names["client"] == candidates["merchant_name"], "left")
    exact = materialize(exact.select("client", "merchant_name"))
    rest = exact.filter("merchant_name is null").select("client", F.explode(shortened(F.col("client"), most)).alias("_key"))
    pool = candidates.select("merchant_name", F.explode(shortened(F.col("merchant_name"), most)).alias("_key"))
    # A name has hundreds of keys, which size estimates do not foresee: neither side may be broadcast.
    pairs = rest.join(pool.hint("merge"), "_key").select("client", "merchant_name").distinct().withColumn(
        "distance", F.levenshtein("client", "merchant_name", most)).filter("distance >= 0")
    near = pairs.groupBy("client").agg(F.min(F.struct("distance", "merchant_name")).alias("_n"))
    return exact.filter("merchant_name is not null").withColumn("distance", F.lit(0)).unionByName(
        near.select("client", "_n.merchant_name", "_n.distance"))


def identify_clients(report: DataFrame, merchants: DataFrame, most: int = 2) -> DataFrame:
    """``(client, merchant_name, distance, tax_id, amount)`` per distinct client of a volume report.

    ``report`` has lines ``(client, amount)`` and names its clients only by
    name.  Names are compared normalised; those without a letter are left out.
    ``tax_id`` is given if all merchants of the name share one.  A client
    without a merchant keeps its row and amount.
    """
    clients = report.select(normalize_name("client").alias("client"), "amount").filter("client != ''").groupBy("client").agg(
        F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(28,2)").alias("amount"))
    clients = materialize(clients)
    named = merchants.select(normalize_name("name").alias("merchant_name"), normalize_tax_id("tax_id").alias("tax_id")).filter(
        "merchant_name != ''").distinct().groupBy("merchant_name").agg(F.min("tax_id").alias("_least"), F.max("tax_id").alias("_most"))
    named = materialize(named.select("merchant_name", F.when(F.col("_least") == F.col("_most"), F.col("_least")).alias("tax_id")))
    found = nearest_names(clients.select("client"), named.select("merchant_name"), most).join(named, "merchant_name")
    return clients.join(found, "client", "left").select("client", "merchant_name", F.col("distance").cast("int").alias("distance"), "tax_id", "amount")
