"""All texts here are made up for the tests."""

import random
import re
from collections import Counter

from cuspide.llm.collocations import Phrases, collocations

UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def brute_force(rows, top, like):
    counts, words = {}, Counter()
    for text, lang in rows:
        count = counts.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(UPPER)):
            found = re.findall(r"[^\x20\x09]+", piece)
            words[lang or "und"] += len(found)
            for k in range(len(found)):
                count.update(tuple(found[k : k + size]) for size in range(1, 5) if k + size <= len(found))
    result = set()
    for lang, count in counts.items():
        candidates = {p: a for p, a in count.items() if len(p) > 1 and a >= like.min_count}
        rows = []
        for phrase, a in candidates.items():
            inside = lambda longer: any(longer[k : k + len(phrase)] == phrase for k in range(len(longer) - len(phrase) + 1))
            if any(len(q) > len(phrase) and 100 * b >= 80 * a and inside(q) for q, b in candidates.items()):
                continue
            cuts = [(2000000 * a // (count[phrase[:k]] + count[phrase[k:]]), k) for k in range(1, len(phrase))]
            score, k = min(cuts)
            rows.append((-score, -a, " ".join(phrase).encode(), count[phrase[:k]], count[phrase[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(rows)[:top], 1):
            result.add((lang, rank, phrase.decode(), -a, l, r, words[lang], -score))
    return result


def found(spark, rows, top=2000, like=Phrases()):
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "text string, lang string, words string, n int")
    rows = [tuple(r) for r in collocations(docs.repartition(3), top, like).collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def test_equals_brute_force(spark):
    draw = random.Random(1)
    vocabulary = ["The", "of", "the", "a", "house", "é", "\x01", "x\x01", "x", "ß\x00", "-", "\xa0"]
    rows = []
    for k in range(300):
        text = "".join(
            draw.choice(vocabulary[: draw.choice([4, 12])]) + draw.choice([" ", " ", " ", "\t", "  ", ". ", "\n", "!?"])
            for _ in range(draw.choice([0, 1, 5, 60]))
        )
        rows.append((text + draw.choice(["", "new york city hall"]), draw.choice(["en", "de", None, "und"])))
    rows += [(None, "en"), ("", "fr"), ("...", "es")]
    assert found(spark, rows) == brute_force(rows, 2000, Phrases())
    assert found(spark, rows, 7, Phrases(min_count=3)) == brute_force(rows, 7, Phrases(min_count=3))


def test_one_very_long_text(spark):
    rows = [("one two three. " * 500_000, "en"), ("one two", "en")]
    assert found(spark, rows) == {("en", 1, "one two three", 500000, 500001, 500000, 1500002, 999999)}


def test_empty_table(spark):
    assert found(spark, []) == set()
