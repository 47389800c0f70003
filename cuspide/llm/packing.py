"""Packs documents into training sequences by vector best fit.

A sequence has three capacities: tokens, documents, and attention cost (the
square of each piece's length, as attention stays within a piece).  Sequences are
filled one after another.  Of the pieces that fit under every capacity, the next
one is chosen either by the smallest weighted norm of what would stay free, or
by the largest weighted dot product of its demand with what is free.

Pieces are dealt evenly to tasks of a bounded size, and each task fills
sequences of its own; at most the last one of a task is partly empty for want of pieces.
"""

from __future__ import annotations

import math
import os
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuspide.llm.frames import unused_name, written
from cuspide.llm.tokens import ByteTokens


@dataclass(frozen=True)
class Capacity:
    """What a sequence can hold; without a number, no limit beyond that of the tokens."""

    tokens: int = 2048
    documents: int | None = None
    attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 1.0, 1.0)
    by_dot_product: bool = False

    def limits(self) -> np.ndarray:
        return np.array([self.tokens, self.documents or self.tokens, self.attention or self.tokens**2], dtype=float)


def cut(
    docs: DataFrame,
    tokenizer_file: str,
    tokens: int = 2048,
    end_id: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    with_ids: bool = False,
) -> DataFrame:
    """The pieces of every document: its token ids and an end id, cut only if longer than ``tokens``.

    Of a longer document the first piece takes the remainder and the others are
    full.  Null and empty texts are the end id alone.  Columns: the id, piece, start,
    length, ids_crc32 and, if asked for, the token ids.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        model = docs.sparkSession.sparkContext.broadcast(f.read())
    end = np.array([end_id], dtype="<u4").tobytes()
    kind = "array<struct<piece: int, start: long, length: long, ids_crc32: long" + ", ids: array<int>" * with_ids + ">>"

    @F.pandas_udf(kind)
    def pieces(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known = ByteTokens(model.value)
        for texts in batches:
            # Token ids take more memory than their texts, so they leave in small runs.
            for k in range(0, len(texts), 500):
                run = texts.iloc[k : k + 500]
                yield pd.Series([_pieces(known.encode(text or "").tobytes() + end, tokens, with_ids) for text in run])

    cut = docs.select(id_col, F.explode(pieces(text_col)).alias("cut"))
    return cut.select(id_col, "cut.*")


def _pieces(ids: bytes, tokens: int, with_ids: bool) -> list[dict]:
    total = len(ids) // 4
    edges = [0, *range(total % tokens or tokens, total + 1, tokens)]
    return [
        {"piece": k, "start": a, "length": b - a, "ids_crc32": zlib.crc32(ids[4 * a : 4 * b])}
        | ({"ids": np.frombuffer(ids[4 * a : 4 * b], dtype="<i4")} if with_ids else {})
        for k, (a, b) in enumerate(zip(edges, edges[1:]))
    ]


def pack(pieces: DataFrame, capacity: Capacity = Capacity(), pieces_per_task: int = 50_000) -> DataFrame:
    """``pieces`` with the sequence each goes to and its offset there (sequence_id, offset).

    Needs a column ``length`` of 1 to ``capacity.tokens``; all others pass through.
    """
    count, longest = pieces.agg(F.count("*"), F.coalesce(F.max("length"), F.lit(0))).first()
    if (capacity.limits() < [longest, 1, longest**2]).any():
        raise ValueError("the longest piece must fit into an empty sequence")
    tasks = max(1, math.ceil(count / pieces_per_task))
    schema = pieces.schema.add("sequence_id", "long").add("offset", "long")

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = pa.Table.from_batches(batches) if (batches := list(batches)) else None
        if own is None or not own.num_rows:
            return
        order, sequence, offset = fill_sequences(own["length"].to_numpy(), capacity)
        sequence = sequence + (TaskContext.get().partitionId() << 32)
        own = own.take(pa.array(order))
        for name, values in (("sequence_id", sequence), ("offset", offset)):
            own = own.append_column(name, pa.array(values, type=pa.int64()))
        yield from own.to_batches(max_chunksize=10_000)

    return pieces.repartition(tasks).mapInArrow(fill, schema)


def fill_sequences(lengths: np.ndarray, capacity: Capacity) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The order in which pieces are placed, and the sequence and offset of each in that order."""
    order = np.argsort(lengths, kind="stable")
    sizes, first, left = np.unique(lengths[order], return_index=True, return_counts=True)
    limits = capacity.limits()
    demand = np.stack([sizes, np.ones_like(sizes), sizes.astype(float) ** 2], axis=1)
    share, weight = demand / limits, np.array(capacity.weights)
    placed, sequence, offset = np.empty_like(order), np.empty_like(order), np.empty_like(order)
    done, number = 0, 0
    while done < len(order):
        free, used = limits.copy(), 0
        while True:
            fits = (demand <= free).all(axis=1)
            if not fits.any():
                break
            rest = free / limits
            if capacity.by_dot_product:
                score = share @ (weight * rest)
            else:
                score = -(((rest - share) ** 2) @ weight)
            best = int(np.argmax(np.where(fits, score, -np.inf)))
            left[best] -= 1
            placed[done], sequence[done], offset[done] = order[first[best] + left[best]], number, used
            done, used, free = done + 1, used + int(sizes[best]), free - demand[best]
            if not left[best]:
                keep = np.arange(len(sizes)) != best
                sizes, first, left, demand, share = sizes[keep], first[keep], left[keep], demand[keep], share[keep]
        number += 1
    return placed, sequence, offset


def pack_documents(
    docs: DataFrame, tokenizer_file: str | None = None, capacity: Capacity = Capacity(), with_ids: bool = False, **options
) -> DataFrame:
    """Cut and pack whole documents; the tokenizer defaults to the 50k byte-level one in ``TOKENIZER_DIR``.

    Only lengths go through the packing; token ids, if asked for, are joined to their places afterwards.
    """
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = cut(docs, tokenizer_file, capacity.tokens, with_ids=with_ids, **options)
    if not with_ids:
        return pack(written(pieces, "pieces"), capacity)
    key = unused_name(pieces, "key")
    pieces = written(pieces.withColumn(key, F.monotonically_increasing_id()), "pieces")
    return pieces.join(pack(pieces.select(key, "length"), capacity).drop("length"), key).drop(key)
