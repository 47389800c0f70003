"""Small cases of every corpus operator; all texts, numbers and addresses are made up."""

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from cuspide.llm import chat_roles, decontamination, language_id, licenses, line_dedup, line_quality
from cuspide.llm import near_duplicates, packing, pseudonyms, warc
from cuspide.llm.license_texts import FULL_TEXTS

ODD = [None, "", " \n\t\n", "word " * 20_000, "same text", "same text"]


def words(seed, n):
    pick = random.Random(seed)
    return [f"w{pick.randrange(10**6)}" for _ in range(n)]


def test_common_lines_go_from_every_document(documents):
    texts = [f"own {k}\n Shared LINE \nlast {k}" for k in range(3)] + [None, "", "shared line", "É\né\n\n"]
    got = {r.doc_id: r for r in line_dedup.drop_common_lines(documents(texts), min_docs=4).collect()}
    assert [got[k].text for k in range(7)] == ["own 0\nlast 0", "own 1\nlast 1", "own 2\nlast 2", "", "", "", "É\né\n\n"]
    assert [got[k].n_dropped for k in range(7)] == [1, 1, 1, 0, 0, 1, 0]
    assert [got[k].n_lines for k in range(7)] == [3, 3, 3, 1, 1, 1, 4]
    assert got[0].found == "x"


def test_runs_keep_counts_over_many_batches(spark):
    runs = line_dedup.LineRuns(spark, min_docs=5, fanout=2)
    for batch in range(5):
        runs.add(spark.createDataFrame([(1, 1, 1), (2, batch, 1)], "h1 long, h2 long, docs long"))
    assert [tuple(r) for r in runs.common().collect()] == [(1, 1)]


def test_lines_known_to_be_common_are_left_out_of_later_runs(documents, monkeypatch):
    """By default, batches fill levels, levels are compacted, and what that finds is not stored again."""
    added, compacted = [], []
    add, compact = line_dedup.LineRuns.add, line_dedup.LineRuns._compact

    def watched_add(runs, batch):
        known = {tuple(r) for r in runs.known.collect()}
        add(runs, batch)
        if runs.levels[0]:
            added.append((known, {(r.h1, r.h2) for r in runs.levels[0][-1].collect()}))

    monkeypatch.setattr(line_dedup.LineRuns, "add", watched_add)
    monkeypatch.setattr(line_dedup.LineRuns, "_compact", lambda runs, *levels: (compacted.append(levels), compact(runs, *levels)))
    texts = [f"own {k}\nshared" for k in range(200)]
    got = line_dedup.drop_common_lines(documents(texts)).collect()
    assert {r.text for r in got} == {f"own {k}" for k in range(200)}
    assert compacted.count((0, 1)) > 1
    later = [(known, run) for known, run in added if known]
    assert later and not any(known & run for known, run in later)


def test_one_of_repeated_rows_stays(documents):
    text = " ".join(words(1, 40))
    docs = documents([text, "other text", None, ""])
    kept = near_duplicates.drop_near_duplicates(docs.unionByName(docs)).collect()
    assert sorted((r.doc_id, r.text) for r in kept if r.text) == [(0, text), (1, "other text")]
    assert {r.doc_id for r in kept} == {0, 1, 2, 3}


def test_contamination_is_found_and_cut(spark, documents):
    item, short = words(1, 20), words(2, 3)
    items = spark.createDataFrame([(7, " ".join(item)), (8, " ".join(short)), (9, None), (10, "?!")], "item_id long, text string")
    texts = [f"before {'; '.join(item).upper()} after", " ".join(item[:12]), " ".join(short), *ODD]
    found = decontamination.find_contamination(documents(texts), items, into="found").collect()
    assert [(r.found.n_words, r.found.n_hit, r.found["items"]) for r in found[:4]] == [
        (22, 20, ["7"]), (12, 0, []), (3, 3, ["8"]), (0, 0, []),
    ]
    in_blocks = decontamination.find_contamination(documents(texts), items, max_words=1).collect()
    assert {r.doc_id: r.found for r in in_blocks} == {r.doc_id: r.found for r in found}
    assert decontamination.cut_contamination(documents(texts), items).first().text == "before  after"
    assert decontamination.drop_contaminated(documents(texts), items).count() == len(texts) - 2


def test_items_without_an_id_contaminate(spark, documents):
    item = " ".join(words(1, 20))
    items = spark.createDataFrame([(None, item), (7, " ".join(words(2, 20)))], "item_id long, text string")
    for max_words in (5_000_000, 1):
        found = decontamination.find_contamination(documents([item, "clean"]), items, max_words=max_words).collect()
        assert [(r.found.n_hit, r.found["items"]) for r in found] == [(20, []), (0, [])]


def test_packing_keeps_every_token_and_every_capacity(documents):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = [*ODD, " " * 9000, *(" ".join(words(k, 5 * k)) for k in range(20))]
    capacity = packing.Capacity(tokens=256, documents=3)
    pieces = packing.cut(documents(texts), path, tokens=256, with_ids=True)
    rows = packing.pack(pieces, capacity).collect()
    tokenizer = Tokenizer.from_file(path)
    sequences = {}
    for k, text in enumerate(texts):
        own = sorted((r for r in rows if r.doc_id == k), key=lambda r: r.piece)
        assert [i for r in own for i in r.ids] == tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        assert all(r.length == 256 for r in own[1:])
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for own in sequences.values():
        ends = [0]
        for offset, length in sorted(own):
            assert offset == ends[-1]
            ends.append(offset + length)
        assert ends[-1] <= 256 and len(own) <= 3


def test_attention_cost_closes_sequences(spark):
    pieces = spark.createDataFrame([(10,)] * 6, "length long")
    rows = packing.pack(pieces, packing.Capacity(tokens=100, attention=200)).collect()
    assert sorted(r.offset for r in rows) == [0, 0, 0, 10, 10, 10] and len({r.sequence_id for r in rows}) == 3
    with pytest.raises(ValueError):
        packing.pack(pieces, packing.Capacity(tokens=100, attention=99))


def test_packed_documents_hold_their_token_ids(spark, documents):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = [*ODD, *(" ".join(words(k, 300 * k)) for k in range(4))]
    docs = documents(texts)
    rows = corpus_pipeline.sequence_packing(spark, docs.union(docs.where("doc_id = 6")), "").collect()
    for k, text in enumerate(texts):
        own = sorted((r for r in rows if r.doc_id == k), key=lambda r: r.piece)
        ids = [i for r in own[:: 2 if k == 6 else 1] for i in r.ids]
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
    assert len({(r.sequence_id, r.offset) for r in rows}) == len(rows)


def test_line_labels_separate_symbols_from_prose(spark, documents):
    good = [". ".join(" ".join(words(k + n, 9)) for n in (0, 1000, 2000)) + "\n" + " ".join(words(5000 + k, 12)) for k in range(30)]
    bad = [" ".join(w + "###" for w in words(100 + k, 15)) + "\n" + " ".join(w + "$$$" for w in words(-100 - k, 15)) for k in range(30)]
    docs = documents([*good, *bad, *ODD])
    labels = spark.createDataFrame([(k, int(k < 30)) for k in (*range(20), *range(30, 50))], "doc_id long, quality int")
    field = line_quality.fit(docs, labels)
    verdicts = [r.v for r in docs.select(line_quality.quality(F.col("text"), field).alias("v")).collect()]
    assert [v.kept for v in verdicts] == [True] * 30 + [False] * (30 + len(ODD))
    assert (verdicts[63].n_words, verdicts[63].n_repeat_words) == (20_000, 20_000)
    assert line_quality.fit(docs, labels.limit(0)) is line_quality.ALL_CONTENT


def test_near_duplicates_match_brute_force(documents):
    base = words(3, 120)
    texts = [" ".join(base[:k] + ["new"] + base[k + 1 :]) for k in range(0, 120, 4)]
    texts += [" ".join(words(k, 60)) for k in range(20)] + [*ODD, "one", "ONE"]
    sets = []
    for text in texts:
        w = re.findall(r"[^ \t-\r]+", (text or "").lower())
        sets.append(set(zip(*(w[k:] for k in range(min(5, len(w)))))))
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    got = {r.doc_id: r for r in near_duplicates.near_duplicates(documents(texts)).collect()}
    assert [got[k].component_id for k in range(len(texts))] == group
    assert [got[k].n_shingles for k in range(len(texts))] == [len(s) for s in sets]
    assert near_duplicates.near_duplicates(documents(texts[:1]).limit(0)).count() == 0


def test_parity_bitmaps_differ_in_no_more_bits_than_sets_do():
    random_sets = np.random.default_rng(5)
    for size, changed in ((1, 1), (50, 10), (900, 200), (5000, 1200)):
        one = random_sets.integers(0, 2**64, size, dtype=np.uint64)
        other = np.concatenate([one[changed:], random_sets.integers(0, 2**64, changed, dtype=np.uint64)])
        bits = [near_duplicates._parity(x, near_duplicates.PARITY_BITS).view(np.uint64) for x in (one, other)]
        assert 0 <= np.bitwise_count(bits[0] ^ bits[1]).sum() <= 2 * changed


def test_languages_are_told_apart(spark):
    rows = [("the thing with the other", "en")] * 5 + [("der und die das nicht", "de")] * 5 + [(None, "en"), ("x", None)]
    model = language_id.learn(spark.createDataFrame(rows, "text string, lang string"))
    texts = spark.createDataFrame([(t,) for t in ("the other", "und nicht das", None, "", "12 !")], "text string")
    got = [r.x for r in texts.select(language_id.language(F.col("text"), model).alias("x")).collect()]
    assert [x.lang_pred for x in got] == ["en", "de", "und", "und", "und"]
    assert all(0 <= x.score <= 1 for x in got)


@pytest.mark.parametrize("per_task", [50_000, 3])
def test_roles_are_repaired_at_the_least_cost(spark, per_task):
    roles = ["user", "user", "assistant", "system", None, "assistant", "user"]
    rows = [(c, k, r, f"t{k}") for c in (1, 2) for k, r in enumerate(roles)]
    got = chat_roles.repair_roles(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"), turns_per_task=per_task)
    own = [r for r in got.collect() if r.conv_id == 2]
    price = {"keep": 0, "merge": chat_roles.MERGE, "relabel": chat_roles.RELABEL}
    merged = sum(r.action == "merge" and r.role != r.new_role for r in own) * chat_roles.RELABEL
    assert sum(price[r.action] + chat_roles.INSERT * (r.inserted_role is not None) for r in own) + merged == 6
    text = "".join(r.rendered for r in own)
    order = re.findall(r"<\|im_start\|>(\w+)\n", text)
    assert order[0] == "user" and all(a != b for a, b in zip(order, order[1:])) and text.endswith("<|im_end|>\n")


def test_licences_are_found_by_similarity(documents):
    texts = ["prose\nReleased under the MIT license", "All rights reserved.", "nothing of that kind here", *ODD]
    got = {(r.doc_id, r.license) for r in licenses.find_licenses(documents(texts)).collect()}
    assert got == {(0, "MIT"), (1, "LicenseRef-Proprietary")}


def test_every_licence_is_found_under_its_own_name(documents):
    names, texts = zip(*licenses.TEMPLATES)
    got = {}
    for r in licenses.find_licenses(documents([f"Some words before. {text} Some words after." for text in texts])).collect():
        got.setdefault(r.doc_id, set()).add(r.license)
    assert [got.get(k) for k in range(len(texts))] == [{name} for name in names]


def test_notices_are_found_inside_other_text(documents):
    texts = [
        "This small tool is released under the MIT License. See the file for details.",
        "word " * 500 + "and it is released under the MIT license while " + "more " * 500,
        "licensed under the terms of the MIT license",
        "before\nThis work is licensed under the GNU General\nPublic License, version 2. All rights reserved.",
    ]
    got = {(r.doc_id, r.license, r.places) for r in licenses.find_licenses(documents(texts)).collect()}
    assert got == {(0, "MIT", 1), (1, "MIT", 1), (2, "MIT", 1), (3, "GPL-2.0", 1), (3, "LicenseRef-Proprietary", 1)}


def test_pseudonyms_keep_format_and_links(documents):
    texts = ["card 4111 1111 1111 1111", "4111111111111111.", "4111111111111112", "+1 (212) 555-0100 on 1987-05-23", "a.b7@example.com 10.0.0.1", *ODD]
    got = [r.t for r in documents(texts).select(pseudonyms.pseudonymised(F.col("text"), "k").alias("t")).collect()]
    shape = lambda t: re.sub("[a-z]", "a", re.sub("[0-9]", "9", t))
    assert re.sub(r"\D", "", got[0]) == re.sub(r"\D", "", got[1]) != "4111111111111111"
    assert got[2] == texts[2] and got[5:] == ODD
    assert shape(got[3]) == shape(texts[3]) and got[3][:4] == "+1 (" and got[3] != texts[3]
    assert got[4].endswith(tuple("0123456789")) and "a.b7" not in got[4] and "10.0.0.1" not in got[4]


def test_personal_values_are_found_among_other_numbers(documents):
    # All cards, telephone numbers and dates here are made up for the test.
    card = "4111 1111 1111 1111"
    texts = [f"{card} 12/27", "4111111111111111 123", f"no 12 {card}", f"2027 {card} 3.5", f"{card} {card}", f"{card} 05/23/1987", f"{card} 212 555 0100"]
    cards = len(texts)
    texts += ["212 555 0100", "020 7946 0958", "01 23 45 67 89", "05/23/1987", "23.05.1987", "23/05/1987", "1987-05-23", "41 11 11 11 11 11 11 11"]
    docs = documents(texts)
    rows = docs.select(pseudonyms.pseudonymised(F.col("text"), "k").alias("t"), pseudonyms.count_personal(F.col("text")).alias("n")).collect()
    got = [r.t for r in rows]
    new = got[0][:19]
    assert new != card and got[0] == f"{new} 12/27" and got[1] == new.replace(" ", "") + " 123"
    assert got[2] == f"no 12 {new}" and got[3] == f"2027 {new} 3.5" and got[4] == f"{new} {new}"
    assert got[5] == f"{new} {got[10]}" and got[6] == f"{new} {got[7]}"
    assert re.sub(" ", "", got[14]) == new.replace(" ", "")
    assert all(a != b and re.sub(r"\d", "9", a) == re.sub(r"\d", "9", b) for a, b in zip(got[cards:], texts[cards:]))
    year, month, day = got[13].split("-")
    assert got[10] == f"{month}/{day}/{year}" and got[11] == f"{day}.{month}.{year}" and int(got[12][:2]) > 12
    assert [r.n for r in rows] == [1, 1, 1, 1, 2, 2, 2] + [1] * 8


def test_archives_read_back_by_index(spark):
    rows = [(1, "http://a.example/", "same"), (2, None, "same"), (3, "http://b.example/", "é\r\n\r\nx" * 9), (4, "u", None), (5, "v", "")]
    pages = warc.find_revisits(spark.createDataFrame(rows, "id long, url string, payload string"))
    index = warc.normalise(spark, warc.write_archives(pages))
    got = {r.record_id: r for r in warc.read_records(index, with_payload=True).collect()}
    assert {k[10:-1]: (r.record_type, r.refers_to, r.payload_bytes) for k, r in got.items()} == {
        "1": ("revisit", "<urn:page:2>", 4), "2": ("response", None, 4), "3": ("response", None, 63),
        "4": ("revisit", "<urn:page:5>", 0), "5": ("response", None, 0),
    }
    assert got["<urn:page:3>"].payload.decode() == rows[2][2]


@pytest.mark.parametrize("changed", ["rarest", "spread", "first"])
def test_full_texts_changed_anywhere_are_found_under_their_own_name(documents, changed):
    """Compares every altered full text with all templates; the replaced words are made up for the test."""
    def pairs(text):
        words = re.sub(r"[^a-z0-9]+", " ", text.lower()).split()
        return set(zip(words, words[1:]))

    def dice(a, b):
        return 2 * len(a & b) / (len(a) + len(b))

    known = [(name, pairs(text)) for name, text in licenses.TEMPLATES]
    count = Counter(word for _, text in licenses.TEMPLATES for word in re.findall("[a-z0-9]+", text.lower()))
    texts, expected = [], []
    for name, text in FULL_TEXTS.items():
        words = re.findall("[a-z0-9]+", text.lower())
        changes = len(pairs(text)) // 12
        order = {"rarest": sorted(range(len(words)), key=lambda k: count[words[k]]), "spread": range(0, len(words), len(words) // changes), "first": range(len(words))}
        for k in list(order[changed])[:changes]:
            words[k] = f"changed{k}"
        altered = pairs(" ".join(words))
        best = max(dice(altered, template) for _, template in known)
        if best >= 0.8:
            texts.append(" ".join(words))
            expected.append({n for n, template in known if dice(altered, template) == best})
    assert len(texts) > 12
    got = {}
    for r in licenses.find_licenses(documents(texts)).collect():
        got.setdefault(r.doc_id, set()).add(r.license)
    missed = {k: (names, got.get(k)) for k, names in enumerate(expected) if not names & got.get(k, set())}
    assert not missed


def test_only_rows_that_may_match_travel(spark):
    from cuspide.llm.frames import maybe_among

    rows = spark.range(20_000).selectExpr("id AS doc_id", "'x' AS word")
    marked = maybe_among(rows, "doc_id", spark.range(0, 20_000, 100), "flag").where("flag")
    found = {r.doc_id for r in marked.collect()}
    assert marked.columns == ["doc_id", "word", "flag"]
    assert found >= set(range(0, 20_000, 100)) and len(found) < 220


def test_documents_without_copies_are_not_sent_to_a_join(spark, documents):
    docs = documents([" ".join(words(k, 40)) for k in range(50)] + [" ".join(words(1, 40))])
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        kept = near_duplicates.drop_near_duplicates(docs)
        assert {r.doc_id for r in kept.collect()} == set(range(50))
        plan = kept._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    # Without the bitmap, all joins of the documents are merge joins, to which every text travels.
    assert "BroadcastHashJoin" in plan
