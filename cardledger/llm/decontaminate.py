"""Benchmark questions inside training documents, re-parameterised ones included.

Numbers, names and units become typed placeholders, so "Ann buys 3 kg" and
"Bob buys 5 lb" have the same template.  Windows of the benchmark's templates
are looked up among the template windows of every document by a hash join.
Names show by their capitals only, so windows with the names as plain words are
looked up too: they find copies in lower case or in capitals.  A capital that
begins a sentence may be a name or not, so it is looked up as both.
Each hit is then aligned word by word: enough of the item must be there, and
the placeholders must be filled consistently (one value always replaced by the
same other value).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardledger.llm.common import BROADCAST_BYTES, stored
from cardledger.operators.joins import join_measured

# Units that may follow a number.
UNITS = ("km", "m", "cm", "mm", "mi", "ft", "kg", "g", "mg", "lb", "oz", "l", "ml", "h", "min", "s", "ms",
         "hours?", "minutes?", "seconds?", "days?", "weeks?", "months?", "years?", "meters?", "miles?", "grams?",
         "liters?", "dollars?", "euros?", "cents?", "percent")
# Documents are looked up at every so many words.
STEP = 3
# Items of fewer words are looked up word for word only.
TEMPLATE_WORDS = 5


def marked_words(text: Column) -> Column:
    """The text's words, space-joined and lower-cased.  ``@`` marks a name (a
    capital inside a sentence), ``^`` any other capitalised word, ``%`` a unit;
    numbers start with their digit."""
    t = F.translate(F.coalesce(text, F.lit("")), "@^%", "   ")
    t = F.regexp_replace(t, r"[.,](?<=\p{N}.)(?=\p{N})", "")
    t = F.regexp_replace(t, r"(\p{N})\s?(?i:(" + "|".join(UNITS) + r"))(?![\p{L}\p{N}])", "$1 %$2")
    t = F.regexp_replace(t, r"\s(?=\p{Lu}\p{Ll})(?<=[\p{Ll}\p{N},;:]\s)", "$0@")
    t = F.regexp_replace(t, r"\p{Lu}(?=\p{Ll})(?<![\p{L}\p{M}\p{N}@%]\p{Lu})", "^$0")
    return F.trim(F.lower(F.regexp_replace(t, r"[^\p{L}\p{M}\p{N}@%^]+", " ")))


def _plain(words: Column) -> Column:
    """``words`` without the marks of capitals, as a text in one case would give them."""
    return F.translate(words, "@^", "")


def template_words(words: Column, inner: bool = True, other: bool = False) -> Column:
    """``words`` as an array with every name, unit and number replaced by ``@``, ``%`` and ``#``.

    Names are the capitalised words inside sentences (``inner``) and the ``other`` ones; the rest stay plain words.
    """
    def slot(w: Column) -> Column:
        plain = F.substring(w, 2, 1 << 30)
        number = (w < ":") | (~w.startswith("^") & w.rlike(r"^\p{N}"))
        return F.when((w >= "a") & (w < "{"), w).when(w.startswith("^"), "@" if other else plain).when(
            w.startswith("@"), "@" if inner else plain).when(w.startswith("%"), "%").when(number, "#").otherwise(w)

    return F.transform(F.split(words, " "), slot)


def once(value: Column) -> Column:
    """``value``, computed once however often later steps use it.

    Spark may copy an expression into each of its uses; it never does so with a generated row.
    """
    return F.explode(F.array(value))


def _shapes(words: Column) -> Column:
    """The templates a text is looked up by: with the names inside its sentences,
    no word and every capitalised word as placeholders."""
    return F.array(template_words(words), template_words(words, inner=False), template_words(words, other=True))


def _windows(shapes: Column, width: Column | int, step: int = 1) -> Column:
    """``(pos, hashes)`` for each run of ``width`` words that starts at a multiple
    of ``step``: its place and its distinct hashes over all ``shapes``."""
    width = F.lit(width) if isinstance(width, int) else width
    last = F.size(shapes[0]) - width
    starts = F.when(last >= 0, F.sequence(F.lit(0), F.greatest(last, F.lit(0)), F.lit(step)))
    return F.coalesce(F.transform(starts, lambda i: F.struct(i.alias("pos"), F.array_distinct(
        F.transform(shapes, lambda s: F.xxhash64(F.slice(s, i + 1, width)))).alias("hashes"))), F.array())


def _anchors(items: DataFrame, window: int) -> DataFrame:
    """``(hash, item_id, at, width, step, exact)``: the runs of words that each item is looked up by.

    Runs are ``window - STEP + 1`` words long, or as long as a shorter item.  A
    run counts if it lies in a window of which at least half are plain words.
    An item without such a window, or with too few words for a template, is
    looked up by its very words.
    """
    long = F.size("shape") >= window
    runs = items.withColumn("width", F.when(long, window - STEP + 1).otherwise(F.size("shape"))).withColumn("step", F.when(long, STEP).otherwise(1))
    shaped = runs.select("item_id", "width", "step", F.explode(_shapes(F.col("item"))).alias("shape")).select(
        "item_id", "width", "step", "shape", F.explode(_windows(F.array("shape"), F.col("width"))).alias("w"))

    def telling(start: Column) -> Column:
        words = F.slice("shape", start + 1, F.lit(window))
        plain = F.size(F.filter(words, lambda w: ~w.isin("@", "%", "#")))
        return (start >= 0) & ((F.size(words) == window) | (F.col("width") == F.size("shape"))) & (plain * 2 >= F.size(words))

    near = F.exists(F.array(*[F.lit(i) for i in range(STEP)]), lambda i: telling(F.col("w.pos") - i))
    shaped = shaped.filter(near & (F.size("shape") >= TEMPLATE_WORDS)).select(
        F.col("w.hashes")[0].alias("hash"), "item_id", F.col("w.pos").alias("at"), "width", "step", F.lit(False).alias("exact")).distinct()
    rest = runs.join(shaped.select("item_id").distinct(), "item_id", "left_anti").select(
        "item_id", "width", "step", F.explode(_windows(F.array(F.split(_plain(F.col("item")), " ")), F.col("width"))).alias("w"))
    return shaped.union(rest.select(F.col("w.hashes")[0], "item_id", "w.pos", "width", "step", F.lit(True)))


def contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 item_col: str = "item_id", item_text: str = "text", window: int = 8, min_words: int = 3,
                 coverage: float = 0.5) -> DataFrame:
    """``(doc_id, item_id, covered, verbatim)``: benchmark items that a document holds.

    ``covered`` is the share of the item's template found in the document and
    ``verbatim`` the share found word for word; a row needs ``coverage`` of the
    first with consistent placeholders, or of the second.  Any shared run of
    ``window`` words is found, wherever it begins: documents are read at every
    third word, items at every word, in runs two words shorter.  Items shorter
    than a window are looked up as a whole, and those without plain words enough
    for a template by their very words.  Items under ``min_words`` words cannot
    be told from chance and take no part.  Equal items are reported once, under
    the least id.  Null or empty texts match nothing; documents with a null id
    are left out.
    """
    items = benchmark.select(F.col(item_col).alias("item_id"), marked_words(F.col(item_text)).alias("item")).groupBy(
        "item").agg(F.min("item_id").alias("item_id")).withColumn("shape", template_words(F.col("item"))).filter(
        F.size("shape") >= min_words)
    items = stored(items.select("item_id", "item", "shape"), "decontaminate")
    anchors = stored(_anchors(items, window), "decontaminate")
    kinds = anchors.select("width", "step", "exact").distinct().collect()  # at most four rows for each width up to ``window``
    widths = {w: min(r["step"] for r in kinds if r["width"] == w) for w in {r["width"] for r in kinds}}

    own = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).filter("doc_id is not null")
    if not widths:
        return own.select("doc_id", F.lit(None).cast(items.schema["item_id"].dataType).alias("item_id"),
                          F.lit(0.0).alias("covered"), F.lit(0.0).alias("verbatim")).filter(F.lit(False))
    shapes = _shapes(F.col("words"))
    if any(r["exact"] for r in kinds):
        shapes = F.concat(shapes, F.array(F.split(_plain(F.col("words")), " ")))
    runs = own.select("doc_id", once(marked_words(F.col("text"))).alias("words")).select("doc_id", once(shapes).alias("shapes")).select("doc_id", F.explode(F.concat(
        *[_windows(F.col("shapes"), width, step) for width, step in widths.items()])).alias("w"))
    hits = join_measured(
        runs.select("doc_id", "w.pos", F.explode("w.hashes").alias("hash")), anchors.select("hash", "item_id", "at"), "hash", "inner",
        BROADCAST_BYTES).select("doc_id", "item_id", (F.col("pos") - F.col("at")).alias("shift"))
    hits = stored(hits.distinct(), "decontaminate")

    pairs = join_measured(own, hits, "doc_id", "inner", BROADCAST_BYTES)
    pairs = join_measured(pairs, items.select("item_id", "item"), "item_id", "inner", BROADCAST_BYTES)
    return _aligned(pairs, coverage)


def _aligned(pairs: DataFrame, coverage: float) -> DataFrame:
    """Lay each item over its document at ``shift`` and keep those that fit.

    A capitalised word that begins a sentence on either side may stand for
    another one, as a name does, if it does so wherever the two occur.
    """
    words = F.col("words")
    laid = pairs.select("doc_id", "item_id", "item", "shift", once(marked_words(F.col("text"))).alias("words")).select(
        "doc_id", "item_id", F.split("item", " ").alias("a"), template_words(F.col("item")).alias("a_shape"),
        F.split(words, " ").alias("b"), template_words(words).alias("b_shape"), "shift")
    first = F.greatest(F.col("shift"), F.lit(0)) + 1
    pad = F.array_repeat(F.lit(""), F.greatest(-F.col("shift"), F.lit(0)))
    laid = laid.select("doc_id", "item_id", "a", "a_shape", *[
        F.concat(pad, F.slice(c, first, F.size("a"))).alias(c) for c in ("b", "b_shape")])
    def pair(w: Column, i: Column) -> Column:
        a, b, alike = _plain(w["a"]), _plain(w["b"]), w["a_shape"] == w["b_shape"]
        names = w["a"].rlike("^[@^]") & w["b"].rlike("^[@^]")
        return F.when(alike | (a == b) | names, F.struct(
            i.alias("i"), a.alias("a"), b.alias("b"), (alike & w["a_shape"].isin("@", "%", "#")).alias("slot"),
            names.alias("names"), (~alike & (a != b)).alias("unsure")))

    laid = laid.select("doc_id", "item_id", F.size("a").alias("words"), F.filter(
        F.transform(F.arrays_zip("a", "a_shape", "b", "b_shape"), pair), lambda w: w.isNotNull()).alias("same"))
    fits = laid.groupBy("doc_id", "item_id").agg(F.max("words").alias("words"), F.array_distinct(F.flatten(F.collect_set("same"))).alias("same"))
    fits = fits.withColumn("names", F.array_distinct(F.transform(F.filter("same", lambda w: w["names"]), lambda w: F.struct(w["a"], w["b"]))))
    fits = fits.withColumn("same", F.filter("same", lambda w: ~w["unsure"] | ~F.exists(
        "names", lambda n: (n["a"] == w["a"]) != (n["b"] == w["b"]))))
    slots = F.array_distinct(F.transform(F.filter("same", lambda w: w["slot"]), lambda w: F.struct(w["a"], w["b"])))
    one_to_one = (F.size(F.array_distinct(F.transform("slots", lambda s: s["a"]))) == F.size("slots")) & (
        F.size(F.array_distinct(F.transform("slots", lambda s: s["b"]))) == F.size("slots"))

    def share(kept: Column) -> Column:
        return F.size(F.array_distinct(F.transform(kept, lambda w: w["i"]))) / F.col("words")

    return fits.select(
        "doc_id", "item_id", slots.alias("slots"), share(F.col("same")).alias("covered"),
        share(F.filter("same", lambda w: w["a"] == w["b"])).alias("verbatim"),
    ).filter((F.col("verbatim") >= coverage) | (one_to_one & (F.col("covered") >= coverage))).drop("slots")
