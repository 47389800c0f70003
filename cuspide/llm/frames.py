"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cuspide.session import new_path

#: The six ASCII white-space characters.
WHITE_SPACE = " \t\n\x0b\x0c\r"

#: Size of the bitmap that tells which keys may be among others.
FILTER_BITS = 1 << 24

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def unused_name(df: DataFrame, stem: str) -> str:
    """``stem``, or a longer name where ``df`` already has a column called that."""
    taken = {c.lower() for c in df.columns}
    while stem.lower() in taken:
        stem += "_"
    return stem


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the session's shared folder and read it back.

    This cuts the lineage, so a lost executor never repeats the work behind it,
    and gives the planner the table's true size.
    """
    path = new_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def maybe_among(df: DataFrame, key: str, keys: DataFrame, flag: str) -> DataFrame:
    """``df`` with a boolean ``flag``: false only if ``key`` is certainly not in ``keys``, a table of one column.

    Every task gets a bitmap of fixed size, so rows that a join with few ``keys`` would not
    change need not travel to it.  With very many keys most bits are set and most rows travel.
    """

    def bit(column: str) -> Column:
        return F.pmod(F.xxhash64(column), F.lit(FILTER_BITS))

    word, held, at = (unused_name(df, stem) for stem in ("word", "held", "at"))
    bits = keys.select(bit(keys.columns[0]).alias(at))
    mask = F.expr(f"bit_or(shiftleft(1L, cast({at} % 64 AS int)))")
    words = bits.groupBy(F.floor(F.col(at) / 64).alias(word)).agg(mask.alias(held))
    marked = df.withColumn(at, bit(key)).withColumn(word, F.floor(F.col(at) / 64)).join(F.broadcast(words), word, "left")
    found = F.expr(f"coalesce(shiftright({held}, cast({at} % 64 AS int)) & 1L, 0L) = 1L")
    return marked.select(*df.columns, found.alias(flag))


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character left alone."""
    only_ascii = F.length(text) == F.octet_length(text)
    return F.when(only_ascii, F.lower(text)).otherwise(F.translate(text, _UPPER, _UPPER.lower()))


def wide_hash(value: Column) -> tuple[Column, Column]:
    """Two independent 64-bit hashes, which together tell any two values apart."""
    return F.xxhash64(value), F.xxhash64(F.lit("second"), value)


def slices(texts: Iterable[bytes | None], most: int = 1 << 20) -> Iterator[list[bytes]]:
    """Consecutive runs of ``texts`` (null: empty) of about ``most`` bytes, or one longer text."""
    batch, size = [], 0
    for text in texts:
        text = text or b""
        if batch and size + len(text) > most:
            yield batch
            batch, size = [], 0
        batch.append(text)
        size += len(text)
    if batch:
        yield batch


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """The rows of ``batches``, which are sorted by ``keys``, in tables that split no group of equal keys."""
    held: list[pa.Table] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        last = [table[k][-1] for k in keys]
        same = reduce(pc.and_, (pc.equal(table[k], value) for k, value in zip(keys, last)))
        start = table.num_rows - pc.sum(same).as_py()
        if start or (held and [held[0][k][0] for k in keys] != last):
            yield pa.concat_tables([*held, table[:start]])
            held = []
        held.append(table[start:])
    if held:
        yield pa.concat_tables(held)
