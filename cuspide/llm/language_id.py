"""Language identification by prediction by partial matching.

Each language has a context tree over bytes: how often each byte followed the two
before it, the one before it, and none.  A byte that a context hasn't seen costs an
escape to the next shorter one.  The statistics are counted over all training
documents and then frozen, so what a byte costs in bits after its context is a
table look-up, and a text's code length in a language is the exact sum over all
its bytes.  The language with the shortest code wins.

Bytes are folded first: letters to lower case, digits together, and so on.  The
folded alphabet bounds every table, however many documents there are.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cuspide.llm.frames import slices

UNKNOWN = "und"
# Besides letters, some number forms such as fractions.
_LETTER_LIKE = re.compile(r"[^\W\d_]")


def _has_letter(text: str) -> bool:
    return any(found.group().isalpha() for found in _LETTER_LIKE.finditer(text))


def _folding() -> tuple[np.ndarray, int]:
    """Byte to symbol: white space, digits, other ASCII, a-z, continuation bytes, lead bytes."""
    symbol = np.full(256, 2, dtype=np.int32)
    symbol[[9, 10, 11, 12, 13, 32]] = 0
    symbol[0x30:0x3A] = 1
    symbol[0x41:0x5B] = symbol[0x61:0x7B] = np.arange(3, 29)
    symbol[0x80:0xC0] = np.arange(29, 93)
    symbol[0xC0:0xE0] = np.arange(93, 125)
    symbol[0xE0:0xF0] = np.arange(125, 141)
    symbol[0xF0:] = 141
    return symbol, 142


SYMBOL, SIZE = _folding()


@dataclass(frozen=True)
class CodeLengths:
    """Bits of each symbol after any two symbols, one column for each language."""

    languages: list[str]
    bits: np.ndarray  # (SIZE ** 3, languages)


def _codes(texts: list[bytes]) -> np.ndarray:
    """Each byte of the texts with the two before it, as one number; two spaces stand before each text."""
    symbols = SYMBOL[np.frombuffer(b"  " + b"  ".join(texts), dtype=np.uint8)]
    return (symbols[:-2] * SIZE + symbols[1:-1]) * SIZE + symbols[2:]


def _starts(texts: list[bytes]) -> np.ndarray:
    return np.cumsum([0] + [len(t) + 2 for t in texts[:-1]])


def learn(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> CodeLengths:
    """Count the contexts of every document with a text and a language, and freeze their code lengths."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                total = totals.setdefault(lang, np.zeros(SIZE**3, dtype=np.int64))
                for part in slices(texts):
                    found, times = np.unique(_codes(part), return_counts=True)
                    total[found] += times
        for lang, total in totals.items():
            found = np.flatnonzero(total)
            yield pd.DataFrame({"lang": lang, "code": found, "times": total[found]})

    known = docs.select(F.col(lang_col).alias("lang"), F.col(text_col).cast("binary").alias("text"))
    known = known.where("lang IS NOT NULL AND text IS NOT NULL")
    counts = known.mapInPandas(count, "lang string, code int, times long").groupBy("lang", "code")
    # At most one row for each language and three symbols, whatever the input's size.
    rows = counts.agg(F.sum("times").alias("times")).toPandas()
    languages = sorted(rows["lang"].unique())
    bits = np.empty((SIZE**3, len(languages)), dtype=np.float32)
    for k, lang in enumerate(languages):
        own, total = rows[rows["lang"] == lang], np.zeros(SIZE**3)
        total[own["code"].to_numpy()] = own["times"].to_numpy()
        bits[:, k] = code_lengths(total.reshape(SIZE, SIZE, SIZE)).ravel()
    return CodeLengths(languages, bits)


def code_lengths(times: np.ndarray) -> np.ndarray:
    """Bits of the last symbol after the first two, from how often the three stood together.

    A context gives its escape as many counts as it has different followers.
    """
    chance = np.full(SIZE, 1 / SIZE)
    for seen in (times.sum(axis=(0, 1)), times.sum(axis=0), times):
        kinds = (seen > 0).sum(axis=-1, keepdims=True)
        total = np.maximum(seen.sum(axis=-1, keepdims=True) + kinds, 1)
        escape = np.where(kinds > 0, kinds / total, 1)
        chance = seen / total + escape * chance
    return -np.log2(chance)


def language(text: Column, model: CodeLengths) -> Column:
    """A struct of the most probable language of each whole text and that probability.

    ``und`` with score 0 for a text that is null or has no letter, or if no language
    was learned; of equal code lengths the first language in order wins.
    """
    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.concat([_predict(part, model) for part in slices(batch)], ignore_index=True)

    return predict.asNondeterministic()(text.cast("binary"))


def _predict(texts: list[bytes], model: CodeLengths) -> pd.DataFrame:
    if not model.languages:
        return pd.DataFrame({"lang_pred": [UNKNOWN] * len(texts), "score": 0.0})
    bits = np.add.reduceat(model.bits[_codes(texts + [b""])], _starts(texts), axis=0, dtype=np.float64)
    best = bits.argmin(axis=1)
    score = 1 / np.exp2(np.maximum(bits.min(axis=1, keepdims=True) - bits, -1000)).sum(axis=1)
    known = np.array([_has_letter(t.decode("utf-8", "replace")) for t in texts])
    return pd.DataFrame({
        "lang_pred": np.where(known, np.array(model.languages, dtype=object)[best], UNKNOWN),
        "score": np.where(known, score, 0.0),
    })
