"""Finds phrases whose words occur together more often than their parts do apart.

Counting works on sorted streams, as estimators of n-gram models do.  Each word that forms a
common pair with the next one gives a record: it and the words after it, as long as they
form common pairs, up to the longest phrase.  Tasks know the common pairs from a bitmap of fixed
size, which may pass a rare pair but stops no common one.  In the order
of their words (prefix order), the records of one phrase follow each other, and so do those
of every longer phrase that begins with it.  One pass over that order counts phrases of all
lengths.  The frequent ones are then merge-joined with their first parts in prefix order and
with their last parts in suffix order.  The same two orders give the most frequent extension
of each phrase to the right and to the left.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cuspide.llm.frames import slices, written

FILTER_BITS = 1 << 26


@dataclass(frozen=True)
class Phrases:
    """Which phrases are candidates: their most words, least count, and the share at which a longer one replaces them."""

    words: int = 4
    min_count: int = 30
    replaced_percent: int = 80


# Words are joined by tabs, which no word holds.  The bytes that sort before a tab trade places
# with bytes that UTF-8 never uses, so that a phrase sorts directly before its extensions.
_LOW, _UNUSED = bytes(range(9)), bytes(range(0xF5, 0xFE))
_ORIGINAL = bytes.maketrans(_UNUSED, _LOW)
_CLEAN = bytes.maketrans(
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\x0b\x0c\r" + _LOW, b"abcdefghijklmnopqrstuvwxyz " + b"\n" * 9 + _UNUSED
)


class _Words:
    """The words of some texts of a language in order, with an empty word after each piece."""

    def __init__(self, lang: str, texts: list[bytes]):
        pieces = (b"\t".join(piece.split()) for text in texts for piece in text.translate(_CLEAN).split(b"\n"))
        self.data = np.frombuffer(b"\t\t".join(pieces) + b"\t\t", dtype=np.uint8)
        self.ends = np.flatnonzero(self.data == 9)
        self.starts = np.concatenate([[0], self.ends[:-1] + 1])
        offsets = np.concatenate([[0], np.cumsum(self.ends - self.starts)]).astype(np.int32)
        letters = self.data[self.data != 9]
        words = pa.Array.from_buffers(pa.binary(), len(self.ends), [None, pa.py_buffer(offsets), pa.py_buffer(letters)])
        self.words, seed = words.dictionary_encode(), crc32(lang.encode())
        self.hashes = np.fromiter((crc32(w, seed) for w in self.words.dictionary.to_pylist()), dtype=np.uint64)

    def pairs(self) -> np.ndarray:
        """Per word, a 32-bit number for it and the next word of its piece, or -1 if there is none."""
        hashes, full = self.hashes[self.words.indices.to_numpy()], self.starts < self.ends
        mixed = (hashes[:-1] * np.uint64(0x9E3779B97F4A7C15)) ^ (hashes[1:] * np.uint64(0xC2B2AE3D27D4EB4F))
        return np.append(np.where(full[:-1] & full[1:], (mixed >> np.uint64(32)).astype(np.int64), -1), -1)

    def records(self, joined: np.ndarray, size: int, most: int = 25_000) -> Iterator[pa.Array]:
        """Per word ``joined`` to the next one, it and the words joined to it, as ``size`` tab-separated fields, some empty."""
        breaks = np.where(joined, len(joined), np.arange(len(joined)))
        until = np.minimum.accumulate(breaks[::-1])[::-1]
        joined = np.flatnonzero(joined)
        for k in range(0, len(joined), most):
            own = joined[k : k + most]
            count = np.minimum(until[own] - own + 1, size)
            length = self.ends[own + count - 1] - self.starts[own]
            full = length + size - count
            ends = np.cumsum(full)
            field = np.arange(ends[-1]) - np.repeat(ends - full, full)
            places = np.where(field < np.repeat(length, full), field + np.repeat(self.starts[own], full), self.ends[0])
            offsets = pa.py_buffer(np.concatenate([[0], ends]).astype(np.int32))
            yield pa.Array.from_buffers(pa.binary(), len(own), [None, offsets, pa.py_buffer(self.data[places])])


def _by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Scalar, _Words]]:
    for batch in batches:
        for lang in pc.unique(batch["lang"]):
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            for part in slices(t.as_py() for t in texts):
                yield lang, _Words(lang.as_py(), part)


def _words_and_pairs(docs: DataFrame, min_count: int) -> DataFrame:
    """Occurrences (n) of each language's words, and of the numbers of word pairs (pair) that are common enough."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, words in _by_language(batches):
            values, n = pc.value_counts(words.words).flatten()
            words_only = [pa.repeat(lang, len(n)), values.cast(pa.binary()), pa.nulls(len(n), pa.int64()), n]
            yield pa.RecordBatch.from_arrays(words_only, ["lang", "word", "pair", "n"])
            pairs, n = np.unique(words.pairs(), return_counts=True)
            pairs_only = [pa.nulls(len(n), pa.string()), pa.nulls(len(n), pa.binary()), pa.array(pairs), pa.array(n)]
            yield pa.RecordBatch.from_arrays(pairs_only, ["lang", "word", "pair", "n"])

    counts = docs.mapInArrow(count, "lang string, word binary, pair long, n long").where("octet_length(word) > 0 OR pair >= 0")
    counts = counts.groupBy("lang", "word", "pair").agg(F.sum("n").alias("n"))
    return counts.where(F.col("word").isNotNull() | (F.col("n") >= min_count))


def _bitmap(pairs: DataFrame) -> np.ndarray:
    """A bitmap of fixed size in which the bits of all ``pairs`` are set, and others only by chance."""
    bit = F.col("pair") % FILTER_BITS
    blocks = pairs.groupBy((bit / 32768).cast("int").alias("block")).agg(F.bitmap_construct_agg(bit % 32768))
    bitmap = np.zeros(FILTER_BITS // 8, dtype=np.uint8)
    for block, found in blocks.collect():
        bitmap[block * 4096 : block * 4096 + 4096] = np.frombuffer(found, dtype=np.uint8)
    return bitmap


def _counted_records(docs: DataFrame, pairs: DataFrame, size: int) -> DataFrame:
    """Per language, the different records that start with common pairs, with their number."""
    bitmap = docs.sparkSession.sparkContext.broadcast(_bitmap(pairs))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, words in _by_language(batches):
            pairs = words.pairs()
            bits = pairs % FILTER_BITS
            records = words.records((pairs >= 0) & (bitmap.value[bits // 8] >> (bits % 8) & 1).astype(bool), size)
            while run := list(islice(records, 8)):
                # Sorted records share their beginnings with their neighbours, so they take less space.
                table = pa.table({"words": pa.chunked_array(run)}).group_by("words").aggregate([([], "count_all")]).sort_by("words")
                table = table.select(["words", "count_all"]).rename_columns(["words", "n"])
                yield from table.add_column(0, "lang", pa.repeat(lang, len(table))).to_batches(max_chunksize=100_000)

    return docs.mapInArrow(count, "lang string, words binary, n long")


def _counted_prefixes(records: DataFrame, like: Phrases) -> DataFrame:
    """Counts of the phrases of two or more words that begin the sorted ``records``, as (lang, phrase, size, n).

    A batch leaves out the rare ones, except its first and last: those may go on in other batches.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            fields = pc.list_flatten(pc.split_pattern(batch["words"], b"\t"))
            n = batch["n"].to_numpy()
            new = np.ones(len(n), dtype=bool)
            new[1:] = pc.not_equal(batch["lang"][1:], batch["lang"][:-1])
            prefix = []
            for size in range(1, like.words + 1):
                word = fields.take(pa.array(np.arange(size - 1, len(fields), like.words)))
                new[1:] |= pc.not_equal(word[1:], word[:-1]).to_numpy(zero_copy_only=False)
                prefix.append(word)
                if size == 1:
                    continue
                starts = np.flatnonzero(new)
                total = np.add.reduceat(n, starts)
                kept = total >= like.min_count
                kept[[0, -1]] = True
                starts, total = starts[kept], total[kept]
                full = pc.greater(pc.binary_length(word.take(pa.array(starts))), 0).to_numpy(zero_copy_only=False)
                rows = pa.array(starts[full])
                phrase = pc.binary_join_element_wise(*(w.take(rows) for w in prefix), b" ")
                phrase = pa.array([p.translate(_ORIGINAL) for p in phrase.to_pylist()], pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [batch["lang"].take(rows), phrase, pa.repeat(pa.scalar(size, pa.int32()), len(rows)), pa.array(total[full])],
                    ["lang", "phrase", "size", "n"],
                )

    sorted_records = records.repartitionByRange("lang", "words").sortWithinPartitions("lang", "words")
    counts = sorted_records.mapInArrow(count, "lang string, phrase binary, size int, n long")
    counts = counts.groupBy("lang", F.col("phrase").cast("string").alias("phrase"), "size").agg(F.sum("n").alias("n"))
    return counts.where(F.col("n") >= like.min_count)


def _exact(n: Column | str) -> Column:
    """Wide enough for products that pass 64 bits."""
    return F.col(n).cast("decimal(20,0)") if isinstance(n, str) else n.cast("decimal(20,0)")


def collocations(
    docs: DataFrame, top: int = 2000, like: Phrases = Phrases(), text_col: str = "text", lang_col: str = "lang"
) -> DataFrame:
    """Each language's ``top`` phrases with lang, rank, phrase, a, l, r, n and score.

    Words are lower-cased (A-Z) and separated by spaces and tabs; phrases don't cross line ends or the
    marks ``.,;:!?``.  ``a`` counts the phrase, ``l`` and ``r`` its two parts where it is cut, and
    ``n`` all words of the language.  The score is 2,000,000 a / (l + r), rounded down, at the
    cut that makes it lowest, or the first such cut.  A phrase is left out if a longer
    candidate that holds it is nearly as frequent.  Ties in score go to the larger ``a``, then to the phrase in
    byte order.  Null texts have no words, and texts without a language are one language, ``und``.
    Repeated rows count each time.  Other columns are ignored.
    """
    texts = docs.select(F.coalesce(lang_col, F.lit("und")).alias("lang"), F.col(text_col).cast("binary").alias("text"))
    texts = texts.where("text IS NOT NULL")
    known = written(_words_and_pairs(texts, like.min_count), "words")
    words = known.where("word IS NOT NULL").groupBy("lang").agg(F.sum("n").alias("n"))
    records = written(_counted_records(texts, known.where("pair IS NOT NULL"), like.words), "records")
    original = F.udf(lambda word: word.translate(_ORIGINAL).decode(errors="replace"), "string", useArrow=True)
    single = known.where(F.col("word").isNotNull() & (F.col("n") >= like.min_count))
    single = single.select("lang", original("word").alias("phrase"), F.lit(1).alias("size"), "n")
    counts = written(_counted_prefixes(records, like).unionByName(single), "phrases")

    cut = F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut")
    cuts = counts.where("size > 1").select("lang", "phrase", "size", F.col("n").alias("a"), cut)
    cuts = cuts.select(
        "*",
        F.expr("substring_index(phrase, ' ', cut)").alias("head"),
        F.expr("substring_index(phrase, ' ', cut - size)").alias("tail"),
    )
    heads = counts.select("lang", F.col("phrase").alias("head"), F.col("n").alias("l")).hint("merge")
    tails = counts.select("lang", F.col("phrase").alias("tail"), F.col("n").alias("r")).hint("merge")
    score = F.expr("CAST(2000000 AS DECIMAL(7,0)) * CAST(a AS DECIMAL(20,0)) DIV (CAST(l AS DECIMAL(20,0)) + r)").alias("score")
    scored = cuts.join(heads, ["lang", "head"]).join(tails, ["lang", "tail"]).select("lang", "phrase", "a", F.struct(score, "cut", "l", "r").alias("cut"))
    scored = scored.groupBy("lang", "phrase").agg(F.first("a").alias("a"), F.min("cut").alias("cut"))

    # A longer phrase is at most as frequent as those inside it, so extensions by one word tell of all.
    longer = cuts.where("cut = size - 1").select("lang", F.col("head").alias("phrase"), "a")
    longer = longer.unionByName(cuts.where("cut = 1").select("lang", F.col("tail").alias("phrase"), "a"))
    longer = longer.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    replaced = 100 * _exact(F.coalesce("longer", F.lit(0))) >= like.replaced_percent * _exact("a")
    found = scored.join(longer, ["lang", "phrase"], "left").where(~replaced)

    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    best = found.select("lang", F.row_number().over(order).alias("rank"), "phrase", "a", "cut").where(F.col("rank") <= top)
    return best.join(F.broadcast(words), "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score"
    )
