"""Groups near-duplicate documents by the Jaccard similarity of their word shingles.

Every document gets MinHash samples of its shingles.  Bands of them are bucket keys,
and all of them are folded into an odd sketch: a bitmap in which each sample flips one
bit.  The bits in which two sketches differ estimate high similarities closely, so
most chance meetings in a bucket are dropped before texts are compared.  A second
bitmap holds the parity of all shingles.  Two such bitmaps never differ in more bits
than the sets do in shingles, so it drops pairs just below the limit and loses none.
What is left is confirmed on the full shingle sets.

Documents with equal shingle sets are represented by one of them.  A bucket's
members are first compared with one member only, then with another chosen by chance,
and after each round those linked so far need no further comparison among each
other.  The last round meets all members that are still in different groups, and the
bitmaps decide there which of them become pairs.  So a large group of copies costs a few
comparisons for each copy and no link is given up.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cuspide.llm.frames import maybe_among, unused_name, written

SIGNATURE = "n long, s1 long, s2 long, bands array<long>, sketch array<long>, parity array<long>"
SKETCH_BITS = 512
PARITY_BITS = 1024
_MIX = np.uint64(0x9E3779B97F4A7C15)
SET = ["n", "s1", "s2"]
BITMAPS = ["n", "sketch", "parity"]
COLUMNS = [*SET, "bands", "sketch", "parity"]


@dataclass(frozen=True)
class Similarity:
    """Which documents are near duplicates, and how candidates are found.

    With 30 bands of 5 samples, two documents of similarity 0.8 share no band with a
    probability of 1 in 150,000, and more similar ones less often.
    """

    words: int = 5
    min_percent: int = 80
    bands: int = 30
    rows: int = 5

    def most_bits(self) -> int:
        """Differing sketch bits of two documents that are five standard deviations less similar than asked."""
        samples = self.bands * self.rows
        share = self.min_percent / 100
        flips = 2 * samples * (1 - share + 5 * (share * (1 - share) / samples) ** 0.5)
        return int(SKETCH_BITS / 2 * (1 - (1 - 2 / SKETCH_BITS) ** flips)) + 40


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _MIX
    return x ^ (x >> np.uint64(29))


def _parity(values: np.ndarray, bits: int) -> np.ndarray:
    """A bitmap in which each value flips one bit."""
    flips = np.bincount((values % np.uint64(bits)).astype(np.int64), minlength=bits)
    return np.packbits(flips & 1).view(np.int64)


def _sign(text: bytes | None, like: Similarity, factors: np.ndarray, shifts: np.ndarray) -> tuple:
    words = (text or b"").lower().split()
    if not words:
        return 0, 0, 0, [], [], []
    own = np.fromiter(map(xxhash.xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))
    width = min(like.words, len(own))
    hashes = np.zeros(len(own) - width + 1, dtype=np.uint64)
    for k in range(width):
        hashes = _mixed(hashes + own[k : k + len(hashes)])
    hashes = np.unique(hashes)
    samples = np.min([
        (hashes[k : k + 256, None] * factors + shifts).min(axis=0) for k in range(0, len(hashes), 256)
    ], axis=0)
    keys = np.arange(like.bands, dtype=np.uint64)
    for column in samples.reshape(like.bands, like.rows).T:
        keys = _mixed(keys + column)
    odd = _parity(_mixed(samples + np.arange(len(samples), dtype=np.uint64) * _MIX), SKETCH_BITS)
    sums = np.array([hashes.sum(dtype=np.uint64), _mixed(hashes).sum(dtype=np.uint64)]).view(np.int64)
    return len(hashes), int(sums[0]), int(sums[1]), keys.view(np.int64), odd, _parity(hashes, PARITY_BITS)


def signatures(docs: DataFrame, like: Similarity, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document (id) its number of shingles, a digest of their set, its bucket keys and odd sketch."""
    random = np.random.default_rng(7).integers(0, 2**64, (2, like.bands * like.rows), dtype=np.uint64)
    factors, shifts = random[0] | np.uint64(1), random[1]

    @F.pandas_udf(SIGNATURE)
    def sign(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([_sign(t, like, factors, shifts) for t in texts], columns=COLUMNS)

    signed = docs.select(F.col(id_col).alias("id"), sign.asNondeterministic()(F.col(text_col).cast("binary")).alias("x"))
    return signed.select("id", "x.*")


def _differing(one: str, other: str, bits: int) -> Column:
    return sum(F.bit_count(F.get(one, F.lit(k)).bitwiseXOR(F.get(other, F.lit(k)))) for k in range(bits // 64))


def _may_match(one: str, other: str, like: Similarity) -> Column:
    """Whether the bitmaps of two rows, columns starting with ``one`` and ``other``, allow them to be similar."""
    # Sets with a share p in common differ in at most (1 - p) / (1 + p) of their sizes' sum.
    most = (F.col(f"{one}n") + F.col(f"{other}n")) * (100 - like.min_percent)
    exact = _differing(f"{one}parity", f"{other}parity", PARITY_BITS) * (100 + like.min_percent) <= most
    return exact & (_differing(f"{one}sketch", f"{other}sketch", SKETCH_BITS) <= like.most_bits())


def similar(pairs: DataFrame, texts: DataFrame, sketches: DataFrame, like: Similarity) -> DataFrame:
    """Those of ``pairs`` (a, b) whose shingle sets are similar enough; a table of its own."""
    for side in "ab":
        pairs = pairs.join(sketches.select(F.col("id").alias(side), *(F.col(c).alias(f"{side}_{c}") for c in BITMAPS)), side)
    pairs = written(pairs.where(_may_match("a_", "b_", like)).select("a", "b"), "pairs")
    # Only texts that are in a pair travel.
    paired = pairs.select(F.explode(F.array("a", "b")).alias("id"))
    texts = maybe_among(texts, "id", paired, "paired").where("paired")
    for side in "ab":
        pairs = pairs.join(texts.select(F.col("id").alias(side), F.col("text").alias(f"text_{side}")), side)

    @F.pandas_udf("boolean")
    def confirmed(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        last, known = None, set()
        for batch in batches:
            found = []
            for a, b in zip(*batch):
                if b != last:  # rows of one b follow each other
                    last, known = b, _shingles(b, like.words)
                own = _shingles(a, like.words)
                both = len(own & known)
                found.append(100 * both >= like.min_percent * (len(own) + len(known) - both))
            yield pd.Series(found)

    return written(pairs.where(confirmed(F.col("text_a").cast("binary"), F.col("text_b").cast("binary"))).select("a", "b"), "links")


def _shingles(text: bytes, width: int) -> set[tuple[bytes, ...]]:
    words = text.lower().split()
    return set(zip(*(words[k:] for k in range(min(width, len(words))))))


def components(links: DataFrame) -> DataFrame:
    """Per linked node (id), the smallest node that can be reached from it (comp)."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).where("a IS NOT NULL AND b IS NOT NULL")
    label = written(both.groupBy(F.col("a").alias("id")).agg(F.least("a", F.min("b")).alias("comp")), "labels")
    while True:
        near = both.join(label, both["b"] == label["id"]).groupBy("a").agg(F.min("comp").alias("near"))
        step = label.join(near, label["id"] == near["a"]).select("id", "comp", F.least("comp", "near").alias("next"))
        # Then on to where the new label itself points.
        hop = label.select(F.col("id").alias("next"), F.col("comp").alias("far"))
        step = step.join(hop, "next").select("id", F.col("comp").alias("old"), F.least("next", "far").alias("comp"))
        step = written(step, "labels")
        label = step.select("id", "comp")
        if step.where("old != comp").isEmpty():
            return label


def near_duplicates(
    docs: DataFrame, like: Similarity = Similarity(), id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Per document: its id, n_shingles, component_id and whether it is the one to keep.

    The component is the smallest id that can be reached over similar documents.  A
    text shorter than a shingle is one shingle.  Null and empty texts are linked
    with nothing, nor are documents without an id, which are kept.
    """
    signed = written(signatures(docs, like, id_col, text_col), "signatures")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    sets = written(signed.where("n > 0 AND id IS NOT NULL").groupBy(*SET).agg(F.min("id").alias("first")), "shingle-sets")
    own = signed.join(sets.select(F.col("first").alias("id")), "id", "left_semi").dropDuplicates(["id"])
    sketches = own.select("id", *BITMAPS)
    members = own.select("id", "n", F.explode("bands").alias("bucket"))
    shared = members.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    members = written(members.join(shared, "bucket"), "buckets")

    links, label = None, None
    for find in (_with_first, _with_any, _with_rest):
        now = members.withColumn("comp", F.col("id"))
        if label is not None:
            now = members.join(label, "id", "left").withColumn("comp", F.coalesce("comp", "id"))
        pairs = find(now, sketches, like).where("a != b").distinct()
        found = similar(pairs, texts, sketches, like)
        links = found if links is None else links.unionByName(found)
        label = components(links)

    groups = sets.join(label, sets["first"] == label["id"], "left").select(*SET, F.coalesce("comp", "first").alias("comp"))
    result = signed.select("id", *SET).join(groups, SET, "left")
    component = F.when(F.col("id").isNotNull(), F.coalesce("comp", "id"))
    return result.select(
        F.col("id").alias(id_col),
        F.col("n").alias("n_shingles"),
        component.alias("component_id"),
        F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"),
    )


def _size_fits(n, m, like: Similarity):
    """Sets whose sizes differ more than this can't be similar enough."""
    return 100 * F.least(n, m) >= like.min_percent * F.greatest(n, m)


def _with_one(members: DataFrame, order, like: Similarity) -> DataFrame:
    one = members.groupBy("bucket").agg(F.min(F.struct(order, "id", "n", "comp")).alias("one"), F.count_distinct("comp").alias("comps"))
    met = members.join(one.where("comps > 1"), "bucket").where("comp != one.comp")
    return met.where(_size_fits(F.col("n"), F.col("one.n"), like)).select(F.col("id").alias("a"), F.col("one.id").alias("b"))


def _with_first(members: DataFrame, sketches: DataFrame, like: Similarity) -> DataFrame:
    """Each bucket's members with its smallest id."""
    return _with_one(members, F.col("id").alias("rank"), like)


def _with_any(members: DataFrame, sketches: DataFrame, like: Similarity) -> DataFrame:
    """Each bucket's members with one that differs from bucket to bucket."""
    return _with_one(members, F.xxhash64("id", "bucket").alias("rank"), like)


def _with_rest(members: DataFrame, sketches: DataFrame, like: Similarity) -> DataFrame:
    """All pairs of a bucket that are still in different components and that the bitmaps allow.

    Those in the bucket's largest component are only met by the others.
    """
    comps = members.groupBy("bucket", "comp").agg(F.count("*").alias("size"))
    comps = comps.groupBy("bucket").agg(F.max(F.struct("size", "comp")).alias("largest"), F.count("*").alias("comps"))
    split = members.select("bucket", "id", "comp").join(comps.where("comps > 1"), "bucket")
    split = split.select("bucket", "id", "comp", (F.col("comp") == F.col("largest.comp")).alias("main")).join(sketches, "id")
    one, other = split.where("NOT main").alias("one"), split.alias("other")
    met = F.expr("one.bucket = other.bucket AND one.comp != other.comp AND (other.main OR one.id < other.id)")
    fits = _size_fits(F.col("one.n"), F.col("other.n"), like) & _may_match("one.", "other.", like)
    pairs = one.join(other, met & fits)
    return pairs.select(F.col("one.id").alias("a"), F.col("other.id").alias("b"))


def drop_near_duplicates(
    docs: DataFrame, like: Similarity = Similarity(), id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``docs`` with one document of each component, the one with the smallest id.

    Of rows that repeat both id and text one stays, whatever their other columns
    hold.  Documents without an id, and empty ones under different ids, all stay.
    """
    found = written(near_duplicates(docs, like, id_col, text_col), "duplicates").where(F.col(id_col).isNotNull())
    ids = found.groupBy(F.col(id_col).alias("changed")).agg(F.every("kept").alias("stays"), F.count("*").alias("rows"))
    ids = written(ids.where("NOT stays OR rows > 1"), "changed")
    # Documents under other ids stay where they are; the rest meets the ids that go or are repeated.
    flag = unused_name(docs, "flag")
    split = maybe_among(docs, id_col, ids.select("changed"), flag)
    rest, docs = split.where(~F.col(flag)).drop(flag), split.where(flag).drop(flag)
    same = docs[id_col] == ids["changed"]
    once, again = docs.join(ids, same, "left_anti"), docs.join(ids.where("stays"), same, "left_semi")
    return rest.unionByName(once).unionByName(again.dropDuplicates([id_col, text_col]))
