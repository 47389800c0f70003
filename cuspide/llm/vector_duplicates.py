"""Finds near-duplicate vectors of one label by their cosine.

Vectors are turned by fast Hadamard rotations (a Hadamard transform of the vector with
random signs, three times).  Its largest component, with its sign, is the corner of the
cross-polytope nearest to the turned vector.  The corners of several rotations name a
bucket, and each vector also enters the buckets of its next best corners, so that two
close vectors share one almost surely.

A bucket's members are compared by the signs of their rotated components, 32 bytes each,
and only a few links that hold similar members together leave the task.  They give groups
that hold every true pair.  The full vectors then travel once, to their group, where every
pair is compared in double precision and counted.  Large groups are compared in blocks
over many tasks.  Equal vectors are compared as one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product
from math import acos, ceil, pi, prod, sqrt

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cuspide.llm.frames import whole_groups, wide_hash, written
from cuspide.llm.near_duplicates import components

SIGN_WORDS = 4
BLOCK = 2048


@dataclass(frozen=True)
class Closeness:
    """Which vectors are near duplicates, and how they are looked for.

    In 64 dimensions, 3 tables of 4 buckets for each vector miss fewer than one in 100,000
    pairs with a cosine of 0.98.  ``corners`` are joined into a bucket: one more makes
    buckets smaller by twice the number of dimensions, for tables with very many vectors
    of a label; it needs more tables.
    """

    min_cosine: float = 0.98
    tables: int = 3
    corners: int = 2
    probes: int = 4

    def most_bits(self) -> int:
        """Differing signs of two vectors that are six standard deviations farther apart than expected."""
        share, signs = acos(self.min_cosine) / pi, 64 * SIGN_WORDS
        return ceil(signs * share + 6 * sqrt(signs * share * (1 - share)))


def _rotated(x: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """``x``, whose width is a power of two, after one Hadamard transform for each row of ``signs``."""
    rows, width = x.shape
    for flips in signs:
        x, step = x * flips, 1
        while step < width:
            x = x.reshape(rows, -1, 2, step)
            x = np.stack([x[:, :, 0] + x[:, :, 1], x[:, :, 0] - x[:, :, 1]], axis=2)
            step *= 2
        x = x.reshape(rows, width)
    return x


def _unit(vectors: list[np.ndarray]) -> np.ndarray:
    x = np.array(vectors, dtype=np.float64)
    x /= np.abs(x).max(axis=1, keepdims=True)
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def _hashed(x: np.ndarray, like: Closeness) -> tuple[np.ndarray, np.ndarray]:
    """Bucket keys and sign bits of unit vectors of one length."""
    width = max(64, 1 << (x.shape[1] - 1).bit_length())
    x = np.pad(x, ((0, 0), (0, width - x.shape[1])))
    random = np.random.default_rng(11)
    # Only these combinations of better and worse corners can be among the best ones.
    ranks = [r for r in product(range(like.probes), repeat=like.corners) if prod(k + 1 for k in r) <= like.probes]
    keys, signs = [], []
    for table in range(like.tables):
        cost, key = np.zeros((len(ranks), len(x))), np.full((len(ranks), len(x)), table)
        for corner in range(like.corners):
            turned = _rotated(x, random.choice([-1.0, 1.0], (3, width)))
            signs.append(turned > 0)
            best = np.argsort(-np.abs(turned), axis=1)[:, : like.probes]
            size = np.take_along_axis(turned, best, axis=1)
            names, size = 2 * best + (size > 0), np.abs(size)
            for k, rank in enumerate(ranks):
                cost[k] += size[:, 0] - size[:, rank[corner]]
                key[k] = key[k] * 2 * width + names[:, rank[corner]]
        chosen = np.argsort(cost, axis=0, kind="stable")[: like.probes]
        keys.append(np.take_along_axis(key, chosen, axis=0))
    bits = np.packbits(np.hstack(signs)[:, : 64 * SIGN_WORDS], axis=1)
    bits = np.pad(bits, ((0, 0), (0, 8 * SIGN_WORDS - bits.shape[1])))
    return np.vstack(keys).T, bits.view(np.int64)


def _buckets(vector: Column, like: Closeness) -> Column:
    @F.pandas_udf("keys array<long>, signs array<long>")
    def hashed(vectors: pd.Series) -> pd.DataFrame:
        found = pd.DataFrame({"keys": None, "signs": None}, index=vectors.index, dtype=object)
        for _, same in vectors.groupby(vectors.map(len)):
            keys, signs = _hashed(_unit(list(same)), like)
            found.loc[same.index, "keys"] = pd.Series(list(keys), index=same.index)
            found.loc[same.index, "signs"] = pd.Series(list(signs), index=same.index)
        return found

    return hashed(vector)


def _joined(label: np.ndarray, one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Groups, named by their first row, after joining those of the rows ``one`` and ``other``."""
    while (label[one] != label[other]).any():
        low = np.minimum(label[one], label[other])
        np.minimum.at(label, label[one], low)
        np.minimum.at(label, label[other], low)
        while (label != label[label]).any():
            label = label[label]
    return label


def _similar_in_buckets(bucket: np.ndarray, signs: np.ndarray, most_bits: int) -> np.ndarray:
    """The first row of each row's group; rows are sorted by bucket and groups lie within buckets.

    Each row is compared with the next one, then with the one after it, and so on, but
    only while they belong to different groups.
    """
    label, rows, step = np.arange(len(bucket)), np.arange(len(bucket)), 1
    while True:
        rows = rows[rows + step < len(bucket)]
        rows = rows[bucket[rows] == bucket[rows + step]]
        if not len(rows):
            return label
        one = rows[label[rows] != label[rows + step]]
        one = one[np.bitwise_count(signs[one] ^ signs[one + step]).sum(axis=1) <= most_bits]
        label = _joined(label, one, one + step)
        step += 1


def _candidate_links(vectors: DataFrame, like: Closeness) -> DataFrame:
    """Links (a, b) that hold together all vectors with similar signs in a bucket."""
    most_bits = like.most_bits()

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["bucket"]):
            ids = table["id"].to_numpy()
            signs = np.stack([table[f"signs{k}"].to_numpy() for k in range(SIGN_WORDS)], axis=1).view(np.uint64)
            first = _similar_in_buckets(table["bucket"].to_numpy(), signs, most_bits)
            linked = first != np.arange(len(first))
            yield pa.RecordBatch.from_pydict({"a": ids[linked], "b": ids[first[linked]]})

    hashed = vectors.select("id", "label", F.size("vector").alias("width"), _buckets(F.col("vector"), like).alias("x"))
    signs = [F.col("x.signs")[k].alias(f"signs{k}") for k in range(SIGN_WORDS)]
    members = hashed.select("id", "label", "width", *signs, F.explode("x.keys").alias("key"))
    members = members.select(F.xxhash64("label", "width", "key").alias("bucket"), "id", *(f"signs{k}" for k in range(SIGN_WORDS)))
    return members.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(links, "a long, b long").distinct()


def _exact_links(vectors: DataFrame, groups: DataFrame, like: Closeness) -> DataFrame:
    """Per vector (id) and block of its group, the number of vectors linked there, and one (first) that links lead to."""
    block = ["label", "width", "comp", "low", "high"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, block):
            rows = table.to_pandas()
            found = []
            for _, own in rows.groupby(block, sort=False):
                ids, part, x = own["id"].to_numpy(), own["part"].to_numpy(), _unit(list(own["vector"]))
                near = x @ x.T >= like.min_cosine
                if own["low"].iat[0] == own["high"].iat[0]:
                    np.fill_diagonal(near, False)
                else:
                    near &= part[:, None] != part
                first = _joined(np.arange(len(ids)), *np.nonzero(near))
                found.append(pd.DataFrame({"id": ids, "n_links": near @ own["copies"].to_numpy(), "first": ids[first]}))
            if found:
                yield pa.RecordBatch.from_pandas(pd.concat(found), preserve_index=False)

    parts = groups.groupBy("comp").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("parts"))
    members = vectors.join(groups.join(parts, "comp"), "id").withColumn("part", F.pmod(F.xxhash64("id"), "parts").cast("int"))
    members = members.select("*", F.size("vector").alias("width"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
    members = members.select("*", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))
    members = members.select(*block, "part", "id", "copies", "vector")
    return members.repartition(*block).sortWithinPartitions(*block).mapInArrow(compare, "id long, n_links long, first long")


def near_duplicate_vectors(
    vectors: DataFrame,
    like: Closeness = Closeness(),
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """Per vector: its id, n_links (other vectors linked with it), component_id and whether it is the one to keep.

    Vectors are linked if their labels and lengths are equal and their cosine is high
    enough.  The component is the smallest id that links lead to, and the vector with that
    id is kept.  A vector that is null, empty or zero or holds a null, NaN or infinite
    component is linked with nothing and kept, and so is one without a label or an id.
    Ids are whole numbers.  A row that repeats an id counts as another vector.  Other
    columns are ignored.
    """
    usable = F.forall(vector_col, lambda v: v.isNotNull() & (F.abs(v) < float("inf"))) & F.exists(vector_col, lambda v: v != 0)
    one, other = wide_hash(F.col(vector_col))
    rows = vectors.select(
        F.col(id_col).cast("long").alias("id"),
        F.when(F.coalesce(usable, F.lit(False)), F.col(label_col)).alias("label"),
        F.col(vector_col).alias("vector"),
        one.alias("h1"),
        other.alias("h2"),
    )
    same = ["label", "h1", "h2"]
    distinct = rows.where("id IS NOT NULL AND label IS NOT NULL").groupBy(*same)
    distinct = written(distinct.agg(F.min("id").alias("id"), F.count("*").alias("copies"), F.any_value("vector").alias("vector")), "vectors")

    groups = components(written(_candidate_links(distinct, like), "candidates"))
    found = written(_exact_links(distinct, groups, like), "links")
    comps = components(found.where("id != first").select(F.col("id").alias("a"), F.col("first").alias("b")).distinct())

    linked = found.groupBy("id").agg(F.sum("n_links").alias("n_links"))
    linked = distinct.drop("vector").join(linked, "id", "left").join(comps, "id", "left").select(
        *same, (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("comp", "id").alias("comp")
    )
    result = rows.join(linked.where("n_links > 0"), [*same], "left")
    component = F.when(F.col("id").isNotNull(), F.coalesce("comp", "id"))
    return result.select(
        F.col("id").alias(id_col),
        F.coalesce(F.when(F.col("id").isNotNull(), F.col("n_links")), F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"),
    )
