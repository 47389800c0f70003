"""Finds licence texts and notices in documents by the word pairs they share with templates.

Texts are normalised to lower-case words, and their similarity is the Dice coefficient
of their sets of word pairs.  A text that is similar enough to a template lacks at most a
known number of its pairs.  So each template has marks, its most distinctive pairs and
somewhat more of them than that number, and only documents that hold the difference are looked at.  There
the words that line up with the whole template around its marks are compared with it, and so are
the sentence, line and paragraph around them and the whole text, so a notice is
found on its own and inside other text.  Where templates match at overlapping places, the
most similar one counts.  Everything is built from DataFrame functions.
"""

from __future__ import annotations

import math
import re
from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cuspide.llm.frames import written
from cuspide.llm.license_templates import TEMPLATES

_SPAN = "struct<dice: double, size: int, first: int, end: int, license: string>"


def word_pairs(words: Column) -> Column:
    """The pairs of neighbouring words."""
    n = F.greatest(F.size(words) - 1, F.lit(0))
    return F.zip_with(F.slice(words, F.lit(1), n), F.slice(words, F.lit(2), n), lambda a, b: F.concat(a, F.lit(" "), b))


def _templates(templates: list[tuple[str, str]], percent: int) -> tuple[list[tuple], list[tuple]]:
    """Templates (number, licence, words, pairs, least and most pairs of a similar text, marks it must hold) and marks.

    A mark is a pair with the number of its template and its place there.
    """
    split = [(name, re.sub(r"[^a-z0-9]+", " ", text.lower()).split()) for name, text in templates]
    common = Counter(word for _, words in split for word in words)
    rows, marks = [], []
    for number, (name, words) in enumerate(split):
        places = {}
        for k, pair in enumerate(zip(words, words[1:])):
            places.setdefault(pair, k)
        low, high = math.ceil(percent * len(places) / (200 - percent)), (200 - percent) * len(places) // percent
        rarest = sorted(places, key=lambda pair: (common[pair[0]] * common[pair[1]], -len("".join(pair)), pair))
        needed = 1 + len(places) // 6
        chosen = rarest[: len(places) - low + needed]
        marks += [(" ".join(pair), number, places[pair]) for pair in chosen]
        rows.append((number, name, len(words), [" ".join(p) for p in places], max(1, low), high, needed))
    return rows, marks


def _words(text: Column) -> Column:
    """Lower-case words between single spaces; a line break before the first of a sentence or line, two for a paragraph."""
    text = F.regexp_replace(F.lower(text), r"[.!?]+(?:[ \t\r]*\n|[ \t]+)", "\n")
    text = F.regexp_replace(text, r"[^\p{L}\p{N}\n]+", " ")
    text = F.regexp_replace(text, r"\n *\n[ \n]*+", "\n\n")
    return F.btrim(F.regexp_replace(text, r" ?(\n+) ?", " $1"), F.lit(" \n"))


def find_licenses(
    docs: DataFrame,
    templates: list[tuple[str, str]] = TEMPLATES,
    min_percent: int = 80,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Per document and licence found: the id, license, the best dice, and how many places reach ``min_percent``.

    Null and empty texts hold no licence.  Rows that repeat an id count as one document.
    """
    spark = docs.sparkSession
    rows, marks = _templates(templates, min_percent)
    schema = "number int, license string, n_words int, template array<string>, low int, high int, needed int"
    known = F.broadcast(spark.createDataFrame(rows, schema))
    marks_of = F.broadcast(spark.createDataFrame(marks, "pair string, number int, place int"))

    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("row"), _words(F.col(text_col)).alias("text"))
    starts = lambda mark: F.filter(F.transform(F.split("text", " "), lambda w, k: F.when(w.startswith(mark), k)), lambda k: k.isNotNull())
    words = F.split(F.translate("text", "\n", ""), " ")
    # An array of one, so that a text's words are split once and not for each use.
    met = F.transform(F.array(words), lambda w: _places_of(word_pairs(w), {mark[0] for mark in marks}))[0]
    texts = texts.withColumn("met", met).where(F.size("met") > 0)
    texts = texts.select("id", "row", words.alias("words"), starts("\n").alias("lines"), starts("\n\n").alias("paragraphs"), "met")
    texts = written(texts.dropDuplicates(["id", "row"]), "licence-candidates")

    # Marks that agree on where the template would start stand for one place.
    hits = texts.select("id", "row", F.explode("met").alias("m")).select("id", "row", "m.*").join(marks_of, "pair")
    hits = hits.groupBy("id", "row", "number", (F.col("at") - F.col("place")).alias("start"))
    hits = hits.agg(F.count("*").alias("votes"), F.min("at").alias("from"), F.max("at").alias("to")).join(known, "number")
    # Long templates can start at many slightly different places of an edited copy; the likeliest of each stretch does.
    stretch = F.floor(F.col("start") / F.greatest(F.floor(F.col("n_words") / 8), F.lit(1)))
    likeliest = F.max(F.struct("votes", "start", "from", "to")).alias("likeliest")
    hits = hits.groupBy("id", "row", "number", "needed", stretch.alias("stretch")).agg(F.sum("votes").alias("votes"), likeliest)
    hits = hits.groupBy("id", "row", "number", "needed").agg(F.sum("votes").alias("votes"), F.collect_list("likeliest").alias("starts"))
    hits = hits.where("votes >= needed").select(F.col("id").alias("hit_id"), F.col("row").alias("hit_row"), "number", "starts")

    both = texts.drop("met").join(hits, F.col("id").eqNullSafe(F.col("hit_id")) & (F.col("row") == F.col("hit_row"))).join(known, "number")
    found = both.select("id", "row", _similar_spans(min_percent).alias("spans")).where(F.size("spans") > 0)
    best = found.groupBy("id", "row").agg(F.flatten(F.collect_list("spans")).alias("spans"))
    places = best.select("id", F.explode(_apart(F.col("spans"))).alias("place")).select("id", "place.license", "place.dice")
    return places.groupBy("id", "license").agg(F.max("dice").alias("dice"), F.count("*").alias("places")).withColumnRenamed("id", id_col)


def _places_of(pairs: Column, wanted: set[str]) -> Column:
    """The wanted word pairs (ASCII letters and digits only) among ``pairs``, and where they stand."""
    placed = F.transform(pairs, lambda p, k: F.struct(p.alias("pair"), k.alias("at")))
    return F.filter(placed, lambda m: m["pair"].isin(sorted(wanted)))


def _similar_spans(min_percent: int) -> Column:
    """The parts of a document that are similar enough to a template."""
    n = F.size("words")

    def around(m: Column) -> Column:
        before = lambda breaks: F.coalesce(F.array_max(F.filter(breaks, lambda b: b <= m["from"])), F.lit(0))
        after = lambda breaks: F.coalesce(F.array_min(F.filter(breaks, lambda b: b > m["to"] + 1)), n)
        firsts = F.array_distinct(F.array(F.greatest(m["start"], F.lit(0)), before("lines"), before("paragraphs"), F.lit(0)))
        ends = F.array_distinct(F.array(F.least(m["start"] + F.col("n_words"), n), after("lines"), after("paragraphs"), n))
        spans = F.flatten(F.transform(firsts, lambda a: F.transform(ends, lambda b: F.struct(a.alias("first"), b.alias("end")))))
        # Without what was altered before the first mark and after the last, as another template might fit by chance.
        return F.array_append(spans, F.struct(m["from"].alias("first"), (m["to"] + 2).alias("end")))

    # Far longer parts only match if they repeat themselves, and then hold a shorter one that does.
    parts = F.array_distinct(F.flatten(F.transform("starts", around)))
    sized = F.filter(parts, lambda s: (s["end"] - s["first"]).between(F.col("low") + 1, 2 * F.col("high") + 1))

    def compared(s: Column) -> Column:
        pairs = F.array_distinct(word_pairs(F.slice("words", s["first"] + 1, s["end"] - s["first"])))
        dice = F.transform(F.array(pairs), lambda p: 2 * F.size(F.array_intersect(p, "template")) / (F.size(p) + F.size("template")))[0]
        return F.struct(dice.alias("dice"), (s["end"] - s["first"]).alias("size"), s["first"], s["end"], F.col("license")).cast(_SPAN)

    return F.filter(F.transform(sized, compared), lambda s: s["dice"] >= min_percent / 100)


def _apart(spans: Column) -> Column:
    """The most similar spans, of equals the longest, without those that overlap a better one."""
    def add(kept: Column, s: Column) -> Column:
        taken = F.exists(kept, lambda k: (k["first"] < s["end"]) & (s["first"] < k["end"]))
        return F.when(taken, kept).otherwise(F.concat(kept, F.array(s)))

    return F.aggregate(F.sort_array(spans, asc=False), F.array().cast(f"array<{_SPAN}>"), add)
