"""Finds passages of evaluation sets in training documents and removes them.

The evaluation items are cut into windows of consecutive words, whose hashes
every task gets as a sorted set.  Each document's own windows are looked up there,
hits are verified word by word, and the words inside them are marked.  What
counts as a word: a run of digits, letters or non-ASCII characters, A-Z lower-cased.

The set a task holds is bounded by ``max_words``.  Larger evaluation sets are taken
in blocks of that size, one pass over the documents each, so no item is left out.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cuspide.llm.frames import slices, unused_name, written

#: Bytes of words stay, A-Z lower-cased; all others become spaces.
_FOLD = bytes(
    b + 32 if 0x41 <= b <= 0x5A else b if b >= 0x80 or 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A else 0x20
    for b in range(256)
)
_WORD = re.compile(rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_MIX = np.uint64(0x9E3779B97F4A7C15)

HITS = "n_words long, n_hit long, items array<string>, spans array<struct<start: int, stop: int>>"


class WindowSet:
    """The windows of some evaluation items, with a number for each word in them."""

    def __init__(self, items: list[tuple[str | None, bytes]], size: int):
        self.numbers: dict[bytes, int] = {}
        self.owners: dict[tuple[int, ...], set[str | None]] = defaultdict(set)
        for item, text in items:
            words = [self.numbers.setdefault(w, len(self.numbers) + 1) for w in text.translate(_FOLD).split()]
            width = min(size, len(words))
            for k in range(len(words) - width + 1 if words else 0):
                self.owners[tuple(words[k : k + width])].add(item)
        by_width = defaultdict(list)
        for window in self.owners:
            by_width[len(window)].append(window)
        self.hashes = {
            width: np.unique(_rolling(np.array(sorted(own), dtype=np.uint64).T, width))
            for width, own in sorted(by_width.items())
        }

    def find(self, words: np.ndarray) -> Iterator[tuple[int, int, set[str]]]:
        """Start, width and items of each window that occurs in ``words`` (0: not a word of any item)."""
        for width, known in self.hashes.items():
            n = len(words) - width + 1
            if n < 1:
                continue
            live = np.flatnonzero(words[:n])  # a window with an unknown word can't match
            for k in (width - 1, width // 2):
                live = live[words[live + k] != 0]
            hashes = _rolling([words[live + k] for k in range(width)], width)
            at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
            for start in live[known[at] == hashes].tolist():
                items = self.owners.get(tuple(words[start : start + width].tolist()))
                if items:
                    yield start, width, items


def _rolling(columns, width: int) -> np.ndarray:
    mixed = np.zeros(len(columns[0]), dtype=np.uint64)
    for k in range(width):
        mixed = (mixed ^ (mixed >> np.uint64(31)) ^ columns[k]) * _MIX
    return mixed


def _search(texts: list[bytes], known: WindowSet) -> pd.DataFrame:
    words = [t.translate(_FOLD).split() for t in texts]
    starts = np.cumsum([0] + [len(w) + 1 for w in words])  # an unknown word separates texts
    number = known.numbers.get
    flat = np.zeros(int(starts[-1]), dtype=np.uint64)
    for start, own in zip(starts.tolist(), words):
        flat[start : start + len(own)] = np.fromiter((number(w, 0) for w in own), dtype=np.uint64, count=len(own))
    hit = np.zeros(len(flat), dtype=bool)
    items: dict[int, set[str]] = defaultdict(set)
    for start, width, own in known.find(flat):
        hit[start : start + width] = True
        items[int(np.searchsorted(starts, start, side="right")) - 1] |= own
    rows = []
    for k, own in enumerate(words):
        marked = np.flatnonzero(hit[starts[k] : starts[k + 1]]) if k in items else ()
        rows.append((len(own), len(marked), sorted(items[k] - {None}) if k in items else [], _spans(texts[k], marked)))
    return pd.DataFrame(rows, columns=["n_words", "n_hit", "items", "spans"])


def _spans(text: bytes, marked) -> list[dict[str, int]]:
    """Byte ranges of runs of marked words."""
    if not len(marked):
        return []
    at = np.array([m.span() for m in _WORD.finditer(text)])[marked]
    cuts = np.flatnonzero(np.diff(marked) > 1)
    first, last = np.concatenate(([0], cuts + 1)), np.concatenate((cuts, [len(marked) - 1]))
    return [{"start": int(a), "stop": int(b)} for a, b in zip(at[first, 0], at[last, 1])]


def _blocks(items: DataFrame, id_col: str, text_col: str, max_words: int) -> Iterator[list[tuple[str | None, bytes]]]:
    """The items in blocks of about ``max_words`` words; the driver holds one block at a time."""
    block, size = [], 0
    rows = items.select(F.col(id_col).cast("string").alias("id"), F.col(text_col).cast("binary").alias("text"))
    for row in rows.where("text IS NOT NULL").toLocalIterator():
        n = len(row["text"]) // 2 + 1  # more words than this a text can't have
        if block and size + n > max_words:
            yield block
            block, size = [], 0
        block.append((row["id"], bytes(row["text"])))
        size += n
    yield block


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    into: str = "found",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    window: int = 13,
    max_words: int = 5_000_000,
) -> DataFrame:
    """``docs`` with a struct column ``into``: words, words hit, items found and the byte ranges hit.

    An item shorter than ``window`` words is one window; items and documents without
    words, or null, match nothing.  Items without an id mark words, but aren't listed.  With one block of items the documents are
    read once.  With more, each further block costs a pass over a written copy.
    """
    found = None
    for block in _blocks(items, item_id_col, item_text_col, max_words):
        if found is not None:
            docs = written(docs, "decontamination")
        now = _search_column(docs, text_col, docs.sparkSession.sparkContext.broadcast(WindowSet(block, window)))
        if found is None:
            found = into
            docs = docs.withColumn(into, now)
        else:
            new = unused_name(docs, "more")
            docs = docs.withColumn(new, now).withColumn(into, F.pandas_udf(_united, HITS)(text_col, into, new)).drop(new)
    return docs


def _search_column(docs: DataFrame, text_col: str, known) -> Column:
    @F.pandas_udf(HITS)
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.concat([_search(part, known.value) for part in slices(batch)], ignore_index=True)

    return search.asNondeterministic()(F.col(text_col).cast("binary"))


def _united(texts: pd.Series, one: pd.DataFrame, other: pd.DataFrame) -> pd.DataFrame:
    """What two blocks of items found in the same documents."""
    rows = []
    for text, a, b in zip(texts, one.to_dict("records"), other.to_dict("records")):
        raw = (text or "").encode()
        starts = [m.start() for m in _WORD.finditer(raw)]
        hit = np.zeros(len(starts), dtype=bool)
        for span in [*a["spans"], *b["spans"]]:
            hit[np.searchsorted(starts, span["start"]) : np.searchsorted(starts, span["stop"])] = True
        marked = np.flatnonzero(hit)
        rows.append((len(starts), len(marked), sorted({*a["items"], *b["items"]}), _spans(raw, marked)))
    return pd.DataFrame(rows, columns=["n_words", "n_hit", "items", "spans"])


def is_contaminated(found: Column, min_percent: int = 5) -> Column:
    """At least ``min_percent`` of the document's words, and at least one, lie in a window of an item."""
    return (found["n_hit"] > 0) & (100 * found["n_hit"] >= min_percent * found["n_words"])


def drop_contaminated(docs: DataFrame, items: DataFrame, **options) -> DataFrame:
    """``docs`` without the contaminated documents."""
    found = unused_name(docs, "found")
    return find_contamination(docs, items, into=found, **options).where(~is_contaminated(F.col(found))).drop(found)


def cut_contamination(docs: DataFrame, items: DataFrame, text_col: str = "text", **options) -> DataFrame:
    """``docs`` with every passage of an item cut out of its text."""
    found = unused_name(docs, "found")
    marked = find_contamination(docs, items, into=found, text_col=text_col, **options)
    raw, spans = F.col(text_col).cast("binary"), F.col(found)["spans"]
    stops = F.concat(F.array(F.lit(0)), spans["stop"])
    starts = F.concat(spans["start"], F.array(F.octet_length(F.col(text_col))))
    kept = F.zip_with(stops, starts, lambda a, b: F.substring(raw, a + 1, b - a).cast("string"))
    text = F.when(F.size(spans) > 0, F.array_join(kept, "")).otherwise(F.col(text_col))
    return marked.withColumn(text_col, text).drop(found)
