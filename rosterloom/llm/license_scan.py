"""Recognise licence notices in texts by their word bigrams."""

from __future__ import annotations

from collections import Counter
from functools import reduce
from math import ceil
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def words(text: Column | str) -> Column:
    """A text's words, lower-cased: letters and digits, with dots inside numbers; 2.0 is 2."""
    return F.array_remove(F.split(F.regexp_replace(
        F.lower(text), r"[^\p{L}\p{N}.]+|\.(?!\p{N})|(?<=\p{N})\.0(?!\p{N}|\.\p{N})", " "), " "), "")


def neighbours(of: Column) -> Column:
    """All pairs of neighbours in an array of words, in order."""
    # Bound once as a lambda's argument: an expression that is named twice is computed twice.
    return F.transform(F.array(of), lambda w: F.zip_with(
        F.slice(w, 1, F.greatest(F.size(w) - 1, F.lit(0))), F.slice(w, 2, F.size(w)), lambda a, b: F.concat_ws(" ", a, b)))[0]


def telling_words(templates: list[list[str]], least: float) -> list[str]:
    """A few words, one of which stands in every passage that is ``least`` like a template.

    Such a passage shares so many of the template's bigrams that it can't avoid
    all those that the chosen words stand in. Long words in many bigrams are taken first.
    """
    open_ = [(set(grams), ceil(len(grams) * least / (2 - least) - 1e-9)) for grams in templates if grams]
    chosen = []
    while open_:
        worth = Counter()
        for grams, _ in open_:
            for gram in grams:
                worth.update({word: len(word) ** 3 for word in gram.split(" ")})  # short words are common in any text
        word = max(worth, key=lambda w: (worth[w], w))
        chosen.append(word)
        open_ = [({g for g in grams if word not in g.split(" ")}, shared) for grams, shared in open_]
        open_ = [(grams, shared) for grams, shared in open_ if len(grams) >= shared]
    return chosen


def notices(texts: DataFrame, templates: DataFrame, telling: list[str], least: float) -> DataFrame:
    """Passages that are like a template, whatever stands around them.

    ``texts`` holds ``text`` and columns that tell rows apart; ``templates`` holds ``license``, its ``numbers``, the distinct bigrams
    ``grams`` and all of them in order, ``ordered``. A passage begins at a bigram of the template and is at least as
    long as the template, so that the beginning of another licence's notice isn't taken for a
    whole one; a shorter passage must end like the template or with the text. It holds the template's numbers, so
    that one version isn't taken for another.

    Columns: those of ``texts`` but ``text``, ``license``, ``at`` (the passage's first bigram), ``score``,
    ``shared`` (bigrams in common) and ``n`` (bigrams in the passage).
    """
    ids = [c for c in texts.columns if c != "text"]
    rows = templates.select("grams", "ordered").collect()
    known = sorted({g for r in rows for g in r["grams"]})
    reach = (2 - least) / least
    longest = int(max((len(r["ordered"]) for r in rows), default=0) * reach + 1e-9)
    marks = [g for g in known if not set(telling).isdisjoint(g.split(" "))]
    # Exploding an array of one keeps Spark from cutting the text into words again for every bigram.
    pairs = texts.select(*ids, F.explode(F.array(neighbours(words("text")))).alias("pairs"))
    hits = pairs.select(*ids, "pairs", F.explode(F.array(F.filter(
        F.transform("pairs", lambda g, i: F.struct(i.alias("at"), g.alias("gram"))), lambda h: h["gram"].isin(known)))).alias("hits")) \
        .select(*ids, "pairs", "hits", F.explode(F.array(F.filter("hits", lambda h: h["gram"].isin(marks)))).alias("told")) \
        .where(F.size("told") > 0)
    begins = F.filter("hits", lambda h: F.exists("told", lambda t: t["at"].between(h["at"], h["at"] + longest - 1)))
    passages = hits.select(*ids, F.explode(F.transform(begins, lambda h: F.struct(
        h["at"].alias("at"), h["gram"].alias("gram"), F.slice("pairs", h["at"] + 1, longest).alias("passage")))).alias("p")).select(*ids, "p.*")
    size = F.size("ordered")
    near = passages.join(F.broadcast(templates.select("license", "numbers", "grams", "ordered", F.explode("grams").alias("gram"))), "gram") \
        .withColumn("passage", F.slice("passage", 1, F.floor(size * reach + 1e-9).cast("int"))) \
        .where(F.size(F.array_intersect("passage", "grams")) >= F.size("grams") * least / (2 - least) - 1e-9) \
        .where(F.size(F.array_except("numbers", F.split(F.array_join("passage", " "), " "))) == 0)
    ends = F.filter(F.sequence(F.lit(1), F.size("passage")), lambda n: (n >= F.least(size, F.size("passage")))
                    | (F.element_at("passage", n) == F.element_at("ordered", -1)))

    def likeness(n: Column, passage: Column) -> Column:
        shared = F.size(F.array_intersect(passage, "grams"))
        return F.struct((2 * shared / (F.size(passage) + F.size("grams"))).alias("score"), shared.alias("shared"), n.alias("n"))

    best = F.array_max(F.transform(ends, lambda n: likeness(n, F.array_distinct(F.slice("passage", 1, n)))))
    return near.select(*ids, "license", "at", best.alias("best")).select(*ids, "license", "at", "best.*").where(F.col("score") >= least)


def best_of_overlapping(found: DataFrame) -> DataFrame:
    """Of notices that overlap only those with the most in common with their templates: ``id``, ``license``, ``score``.

    Licences that tie are all kept, unless one of them is also found by itself
    elsewhere in the text: the BSD licences begin alike, and a later clause tells them apart.
    """
    notice = ["id", "text_key", "at", "n", "shared", "score"]
    # A notice takes part at each of its bigrams, so a text of many notices is never paired with itself.
    here = Window.partitionBy("id", "text_key", "place")
    rank = F.struct("shared", "score")
    kept = found.withColumn("place", F.explode(F.expr("sequence(at, at + n - 1)"))).withColumn("beaten", F.max(rank).over(here) > rank) \
        .groupBy(*notice, "license").agg(F.max("beaten").alias("beaten")).where(~F.col("beaten"))
    ties = kept.groupBy(*notice).agg(F.array_sort(F.collect_set("license")).alias("tied")) \
        .groupBy("id", "text_key", "tied").agg(F.max("score").alias("score"))
    alone = F.flatten(F.transform(F.filter("all", lambda t: F.size(t["tied"]) == 1), lambda t: t["tied"]))
    # As many rows a text as there are sets of licences with equal wording.
    texts = ties.groupBy("id", "text_key").agg(F.collect_list(F.struct("tied", "score")).alias("all")).withColumn("alone", alone)
    return texts.select("id", "alone", F.inline("all")).select("id", "score", F.explode(
        F.when(F.arrays_overlap("tied", "alone"), F.array_intersect("tied", "alone")).otherwise(F.col("tied"))).alias("license"))


def find_licenses(documents: DataFrame, templates: DataFrame, least: float = 0.8, *, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """Licence notices in each document.

    Passages about as long as a template are compared with it by the Dice coefficient
    of their distinct word bigrams (see ``notices``). ``templates`` holds
    ``license`` and ``template``, one notice each. A passage of n bigrams can
    only reach ``least`` with a template of n * least / (2 - least) to
    n * (2 - least) / least, so no others are compared. For the
    same reason it shares at least m * least / (2 - least) of a template's m
    bigrams, hence one of the ``telling_words``: a text whose letters nowhere
    spell one of these is never cut into words.
    ``templates`` is small; the words become part of the plan.

    Columns: ``id_col`` and ``licenses``, an array of ``(license, score)`` with each
    licence's best score, sorted by licence. Of overlapping notices only the best
    counts (see ``best_of_overlapping``). One row per input row; rows of one
    id share what is found in any of them. A text that is null, empty or of one
    word has none.
    """
    cut = templates.select("license", words("template").alias("words")).select(
        "license", neighbours(F.col("words")).alias("ordered"), F.array_distinct(F.filter("words", lambda w: w.rlike(r"^\p{N}"))).alias("numbers"))
    known = cut.withColumn("grams", F.array_distinct("ordered"))
    telling = telling_words([r[0] for r in known.select("grams").collect()], least)
    spells_one = reduce(or_, (F.contains("text", F.lit(word)) for word in telling), F.lit(False))
    texts = documents.select(F.col(id_col).alias("id"), F.lower(text_col).alias("text")).where(spells_one) \
        .select("id", F.xxhash64("text").alias("text_key"), "text")
    found = best_of_overlapping(notices(texts, known, telling, least)) \
        .groupBy("id", "license").agg(F.max("score").alias("score")) \
        .groupBy("id").agg(F.array_sort(F.collect_list(F.struct("license", "score"))).alias("licenses"))
    ids = documents.select(F.col(id_col).alias("own"))
    return ids.join(found, ids["own"].eqNullSafe(found["id"]), "left").select(
        F.col("own").alias(id_col), F.coalesce("licenses", F.array().cast("array<struct<license:string,score:double>>")).alias("licenses"))
