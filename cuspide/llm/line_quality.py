"""Quality filter that labels every line as content or boilerplate.

A linear-chain conditional random field scores the lines of a document.
Viterbi decoding finds its most probable labelling, and the document is kept if
enough of its characters stand in content lines.  The field is fitted on
documents labelled good or bad, whose lines take the document's label.

Plain counts of words, symbols and repetition are returned as well.  Documents
with fewer than ten words, or mostly made of repeated passages, are rejected
whatever the field says.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cuspide.llm.frames import slices

_WHITE = b" \t\n\x0b\x0c\r"
_SYMBOLS = b"#*$%&|<>"
#: Bytes that don't begin a character of a word: white space and UTF-8 continuation bytes.
_NOT_WORD_START = _WHITE + bytes(range(0x80, 0xC0))

#: Kinds of bytes whose shares describe a line.
_KINDS = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    _SYMBOLS,
    b"!?",
    b".,;:'\"()-",
    _WHITE,
)
_MASKS = np.array([[b in kind for b in range(256)] for kind in _KINDS], dtype=np.uint8)
N_FEATURES = len(_KINDS) + 3

RESULT = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "content_share double, base_failed boolean, kept boolean"
)


@dataclass(frozen=True)
class LineField:
    """A two-label chain: the content score of a line is its features times ``weights``."""

    weights: np.ndarray
    moves: np.ndarray  # score of label j after label i; 1 is content


#: Takes every line for content; used where there are no labelled documents to learn from.
ALL_CONTENT = LineField(np.eye(N_FEATURES)[0], np.zeros((2, 2)))


def line_features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of all lines of ``texts``: features, characters other than white space, and lines in each text."""
    raw = np.frombuffer(b"\n".join(texts) + b"\n", dtype=np.uint8)
    ends = np.flatnonzero(raw == 10)
    starts = np.concatenate(([0], ends[:-1] + 1))
    size = ends - starts
    counts = np.stack([np.add.reduceat(mask[raw], starts, dtype=np.int32) for mask in _MASKS])
    counts[-1] -= 1  # the line feed itself
    length = np.maximum(size, 1)
    features = np.empty((len(size), N_FEATURES))
    features[:, 0] = 1
    features[:, 1] = np.log1p(size) / 8
    features[:, 2] = size == 0
    features[:, 3:] = np.minimum(counts / length, 1).T * 4
    return features, size - counts[-1], np.array([t.count(b"\n") + 1 for t in texts])


def decode(field: LineField, scores: np.ndarray) -> np.ndarray:
    """The most probable labels (1: content) of one document's lines."""
    (bb, bc), (cb, cc) = field.moves.tolist()
    back, b, c = [], 0.0, 0.0
    for k, s in enumerate(scores.tolist()):
        if k:
            from_b, from_c = b + bc > c + cc, b + bb >= c + cb
            b, c = max(b + bb, c + cb), max(b + bc, c + cc)
            back.append((0 if from_c else 1, 0 if from_b else 1))
        c += s
    label = int(c >= b)
    labels = [label]
    for step in reversed(back):
        label = step[label]
        labels.append(label)
    return np.array(labels[::-1])


def repeated_words(words: list[list[bytes]], window: int = 5) -> np.ndarray:
    """For each text, its words inside a window that occurs at least twice in that text."""
    sizes = np.array([len(w) for w in words], dtype=np.int64)
    total = int(sizes.sum())
    if total < window:
        return np.zeros(len(words), dtype=np.int64)
    flat = np.fromiter((hash(x) for w in words for x in w), dtype=np.int64, count=total).view(np.uint64)
    owner = np.repeat(np.arange(len(words)), sizes)
    n = total - window + 1
    mixed = owner[:n].astype(np.uint64)
    for k in range(window):
        mixed = (mixed ^ (mixed >> np.uint64(29)) ^ flat[k : k + n]) * np.uint64(0x9E3779B97F4A7C15)
    inside = np.flatnonzero(owner[:n] == owner[window - 1 :])
    mixed = mixed[inside]
    order = np.sort(mixed)
    twice = np.unique(order[1:][order[1:] == order[:-1]])
    if not twice.size:
        return np.zeros(len(words), dtype=np.int64)
    at = np.minimum(np.searchsorted(twice, mixed), twice.size - 1)
    first = inside[twice[at] == mixed]
    marked = np.zeros(total, dtype=bool)
    for k in range(window):
        marked[first + k] = True
    return np.bincount(owner[marked], minlength=len(words))


def rejected_by_counts(n_words: np.ndarray, n_repeat_words: np.ndarray) -> np.ndarray:
    """Texts of fewer than ten words, or with over a fifth of their words in repeated passages."""
    return (n_words < 10) | (100 * n_repeat_words > 20 * n_words)


def assess(texts: list[bytes], field: LineField, min_share: float) -> pd.DataFrame:
    """Counts and verdict of each text."""
    words = [t.split() for t in texts]
    filled = [[line for line in t.split(b"\n") if line.strip()] for t in texts]
    n_words = np.array([len(w) for w in words])
    repeats = repeated_words(words)
    features, weight, lines = line_features(texts)
    scores, ends = features @ field.weights, np.cumsum(lines)
    shares = []
    for end, count in zip(ends, lines):
        own = weight[end - count : end]
        shares.append(float(decode(field, scores[end - count : end]) @ own) / max(1, int(own.sum())))
    failed = rejected_by_counts(n_words, repeats)
    return pd.DataFrame({
        "n_words": n_words,
        "word_chars": [len(t.translate(None, _NOT_WORD_START)) for t in texts],
        "n_symbols": [len(t) - len(t.translate(None, _SYMBOLS)) for t in texts],
        "n_dup_lines": [len(x) - len(set(x)) for x in filled],
        "n_repeat_words": repeats,
        "content_share": shares,
        "base_failed": failed,
        "kept": ~failed & (np.array(shares) >= min_share),
    })


def quality(text: Column, field: LineField, min_share: float = 0.5) -> Column:
    """A struct of the counts, the content share and the verdict of each whole text.

    Null and empty texts have no words, so they are rejected.
    """

    @F.pandas_udf(RESULT)
    def verdicts(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.concat([assess(part, field, min_share) for part in slices(batch)], ignore_index=True)

    # Called non-deterministic so that a filter on the verdict doesn't run it a second time.
    return verdicts.asNondeterministic()(text.cast("binary"))


def fit(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    max_documents: int = 2000,
    max_lines: int = 200,
) -> LineField:
    """Fit the field on a sample of the documents labelled 1 (good) or 0 (bad).

    The sample holds at most ``max_documents`` documents of each label, those with
    the smallest hashed ids, and none of more than ``max_lines`` lines.  Documents
    that the plain counts reject anyway teach nothing about lines and are left out.
    Without documents of both labels every line counts as content.
    """
    features = F.pandas_udf(_features, "binary")
    marked = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
    first = lambda label: marked.where(F.col("label") == label).orderBy(F.xxhash64("id"), "id").limit(max_documents)
    text = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    text = text.where(F.length(F.regexp_replace("text", "[^\n]", "")) < max_lines)
    rows = text.join(F.broadcast(first(0).unionByName(first(1))), "id")
    rows = rows.select("label", "id", features(F.col("text").cast("binary")).alias("x"))
    sample = sorted((r for r in rows.collect() if r["x"]), key=lambda r: (r["label"], r["id"], r["x"]))
    sample = [(np.frombuffer(r["x"], dtype=np.float32).reshape(-1, N_FEATURES), r["label"]) for r in sample]
    if len({label for _, label in sample}) < 2:
        return ALL_CONTENT
    return _train(sample)


def _features(texts: pd.Series) -> pd.Series:
    return texts.map(lambda t: b"" if _is_rejected(t) else line_features([t])[0].astype(np.float32).tobytes())


def _is_rejected(text: bytes) -> bool:
    words = text.split()
    return bool(rejected_by_counts(np.array([len(words)]), repeated_words([words]))[0])


def _train(sample: list[tuple[np.ndarray, int]], steps: int = 200, rate: float = 0.1) -> LineField:
    """Maximise the labels' likelihood by Adam; both labels weigh the same in total."""
    # All first lines come first, then all second lines, and so on, the longest documents ahead.
    # So the documents that have a next line are always the first of their block.
    sample = sorted(sample, key=lambda own: -len(own[0]))
    lengths = np.array([len(x) for x, _ in sample])
    blocks = np.array([(lengths > t).sum() for t in range(lengths[0])])
    x = np.concatenate([[own[t] for own, _ in sample[:n]] for t, n in enumerate(blocks)]).astype(float)
    doc = np.concatenate([np.arange(n) for n in blocks])
    y = np.array([label for _, label in sample])
    share = np.where(y == 1, 0.5 / max(1, (y == 1).sum()), 0.5 / max(1, (y == 0).sum())) / lengths
    seen = np.diag([((lengths - 1) * share)[y == label].sum() for label in (0, 1)])
    theta, m, v = np.zeros(N_FEATURES + 4), 0.0, 0.0
    for step in range(1, steps + 1):
        weights, moves = theta[:N_FEATURES], theta[N_FEATURES:].reshape(2, 2)
        content, pairs = _marginals(x @ weights, moves, blocks, doc, share)
        slope = np.concatenate([(share[doc] * (y[doc] - content)) @ x, (seen - pairs).ravel()]) - 1e-3 * theta
        m, v = 0.9 * m + 0.1 * slope, 0.99 * v + 0.01 * slope**2
        theta = theta + rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return LineField(theta[:N_FEATURES], theta[N_FEATURES:].reshape(2, 2))


def _marginals(
    scores: np.ndarray, moves: np.ndarray, blocks: np.ndarray, doc: np.ndarray, share: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """By forward and backward passes: the probability of content per line, and the expected label pairs by share."""
    node = np.stack([np.zeros_like(scores), scores])
    ahead, behind = node.copy(), np.zeros_like(node)
    starts = np.cumsum(blocks) - blocks
    steps = [(slice(a, a + n), slice(b, b + n)) for a, b, n in zip(starts, starts[1:], blocks[1:])]
    for last, now in steps:
        for j in (0, 1):
            ahead[j, now] += np.logaddexp(ahead[0, last] + moves[0, j], ahead[1, last] + moves[1, j])
    for now, following in reversed(steps):
        onward = node[:, following] + behind[:, following]
        for i in (0, 1):
            behind[i, now] = np.logaddexp(onward[0] + moves[i, 0], onward[1] + moves[i, 1])
    total = np.logaddexp(*(ahead + behind)[:, : blocks[0]])[doc]
    content = np.exp(ahead[1] + behind[1] - total)
    later = np.arange(blocks[0], len(doc))
    before = later - np.repeat(blocks[:-1], blocks[1:])
    onward = (node + behind)[:, later] - total[later]
    pairs = [[np.exp(ahead[i, before] + moves[i, j] + onward[j]) @ share[doc[later]] for j in (0, 1)] for i in (0, 1)]
    return content, np.array(pairs)
