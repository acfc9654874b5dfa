"""Corpus operators against brute force, exact round trips and held-out accuracy.

All texts, addresses and numbers here are made up for the tests.
"""

import base64
import hashlib
import os
import random
import re
import time
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from quarry.llm import (decontaminate, jaccard_join, licenses, personal_data, quality_model, quality_rules, sharding,
                        source_mix, token_counts, warc)

SCHEMA = "doc_id long, text string, lang string, source string, size string, row string"
VOCABULARY = [f"{a}{b}{c}" for a in "bdfgklmnprst" for b in "aeiou" for c in ("", "n", "rt")]


def sentence(rng, n):
    return " ".join(rng.choice(VOCABULARY) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Texts with copies, near-copies, repeated rows, nulls, empty, short and long ones, and columns
    named like those that the operators make."""
    rng = random.Random(3)
    texts = [sentence(rng, rng.randint(1, 120)) for _ in range(60)]
    long = sentence(rng, 3000)
    near = sentence(rng, 150).split()
    family = [" ".join(near[:k] + ["changed"] + near[k + 1:]) for k in range(0, 150, 10)]
    passage = sentence(rng, 30)
    mixed = [f"{sentence(rng, 20)} {passage}. {sentence(rng, 25)}" for _ in range(5)]
    odd = [None, "", "  \n\t", "Éa\nÉa\nb b b b b b b b b b", "one two", "one two", long, long + " end", passage]
    found = [(i, t, "xy"[i % 2], f"s{i % 4}", "1", "2") for i, t in enumerate(texts + family + mixed + odd + texts[:9])]
    return [*found, found[0], (None, "no id at all", None, None, None, None), (None, None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def same_rows(got, expected):
    key = lambda r: str(tuple(r))
    assert sorted(map(tuple, got), key=key) == sorted(map(tuple, expected), key=key)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_quality_counts_match_brute_force(docs, rows, empty):
    def counts(text):
        w, text = words(text), text or ""
        runs = Counter(tuple(w[i:i + 5]) for i in range(len(w) - 4))
        repeated = {i + k for i in range(len(w) - 4) if runs[tuple(w[i:i + 5])] > 1 for k in range(5)}
        lines = [line for line in text.split("\n") if words(line)]
        return (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
                len(repeated), len(w) < 10 or 100 * len(repeated) > 20 * len(w))

    judged = quality_rules.judge(docs)
    same_rows(judged.select("id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                            "base_failed").collect(), [(r[0], *counts(r[1])) for r in rows])
    assert quality_rules.drop_low_quality(empty).count() == 0
    kept = quality_rules.drop_low_quality(docs)
    assert kept.columns == docs.columns
    same_rows(kept.collect(), [r for r in rows if not counts(r[1])[-1]])


def test_text_unlike_its_language_is_rejected(spark):
    rng = random.Random(1)
    clean = [(i, sentence(rng, 100), "xy") for i in range(100)]
    cut_up = [(100, " | ".join(sentence(rng, 60).split()), "xy"), (101, sentence(rng, 60).upper(), "xy")]
    judged = quality_rules.judge(spark.createDataFrame(clean + cut_up, "doc_id long, text string, lang string"))
    assert {r.id for r in judged.collect() if not r.kept} == {100, 101}


@pytest.mark.parametrize("broadcast", [decontaminate.MAX_BROADCAST_WINDOWS, -1])
def test_contamination_matches_brute_force(spark, docs, rows, empty, monkeypatch, broadcast):
    monkeypatch.setattr(decontaminate, "MAX_BROADCAST_WINDOWS", broadcast)
    passage = rows[60 + 15 + 5 + 8][1]
    items = [(1, passage.upper()), (2, "one two"), (3, None), (4, "--"), (5, passage + " more"), (None, "no id")]
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    windows = {}
    for item, text in items:
        w = split(text)
        for i in range(max(1, len(w) - 12) if w else 0):
            windows.setdefault(tuple(w[i:i + 13]), set()).update([str(item)] if item else [])

    def expected(text):
        w, hit, found = split(text), set(), set()
        for window, names in windows.items():
            for i in range(len(w) - len(window) + 1):
                if tuple(w[i:i + len(window)]) == window:
                    hit.update(range(i, i + len(window)))
                    found |= names
        return len(w), len(hit), sorted(found), len(hit) > 0 and 20 * len(hit) >= len(w)

    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontaminate.contamination(docs, benchmark)
    same_rows(found.select("id", "n_words", "n_hit", "items", "contaminated", "copies").collect(),
              [(i, *expected(t), n) for (i, t), n in Counter((r[0], r[1] or "") for r in rows).items()])
    same_rows(decontaminate.remove_contaminated(docs, benchmark).collect(), [r for r in rows if not expected(r[1])[-1]])
    cut = decontaminate.remove_contaminated(docs, benchmark, spans_only=True)
    assert cut.count() == len(rows) and cut.columns == docs.columns
    assert decontaminate.contamination(cut, benchmark).filter("contaminated").count() == 0
    assert decontaminate.remove_contaminated(empty, benchmark).count() == 0
    assert decontaminate.remove_contaminated(docs, benchmark.limit(0)).count() == len(rows)


@pytest.mark.parametrize("size, percent", [(4, 85), (5, 80)])
def test_similarity_groups_match_brute_force(docs, rows, size, percent):
    def shingles(text):
        w = words(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return frozenset(tuple(w[i:i + size]) for i in range(max(1, len(w) - size + 1))) if w else frozenset()

    sets, root = [shingles(r[1]) for r in rows], list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                root = [root[b] if r == root[a] else r for r in root]
    groups = {k: [r[0] for r, g in zip(rows, root) if g == k and r[0] is not None] for k in set(root)}
    expected = [(r[0], len(s), min(groups[g], default=None)) for r, s, g in zip(rows, sets, root)]
    found = jaccard_join.near_duplicate_groups(docs, size=size, percent=percent)
    same_rows(found.select("id", "n", "component").collect(), expected)


def test_common_words_that_count_as_rare_lose_no_links(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "MAX_FREQUENT_TOKENS", 0)
    hashed = spark.range(22_000).selectExpr("concat('w', id) as word").selectExpr("word", "xxhash64(word) as h").toPandas()
    tokens = jaccard_join.mixed(hashed["h"].to_numpy().view("uint64"), np.uint64(1))
    # In the order of the index: words of one text, of one pair, of nearly all texts, and others.
    in_order = iter(hashed["word"].to_numpy()[tokens.argsort()])
    take = lambda n: [next(in_order) for _ in range(n)]
    own, first, common = [take(8) for _ in range(40)], [take(1) for _ in range(20)], take(7)
    texts = []
    for i in range(20):
        rest = take(84)
        texts += [own[2 * i + k] + first[i] + common + rest for k in range(2)]
    texts += [common + take(93) for _ in range(200)]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    found = jaccard_join.near_duplicate_groups(docs, size=1, percent=85)
    same_rows(found.select("id", "component").collect(), [(i, i - i % 2 if i < 40 else i) for i in range(240)])


def test_a_key_of_many_sets_is_cut(spark):
    postings = spark.range(20_000).selectExpr("id as set", "100L as n", "7L as key")
    sizes = jaccard_join.in_ranges(postings, 8).groupBy(F.spark_partition_id()).count().toPandas()["count"]
    assert len(sizes) == 8 and sizes.max() < 5_000


def test_near_copies_in_many_ranges_are_one_group(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "KEYS_PER_RANGE", 500)
    monkeypatch.setattr(jaccard_join, "SLICE", 20)
    rng = random.Random(5)
    near = sentence(rng, 150).split()
    texts = [" ".join(near[:k] + [f"changed{i}"] + near[k + 1:]) for i in range(3) for k in range(0, 150, 2)]
    texts += [sentence(rng, 50) for _ in range(20)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = jaccard_join.near_duplicate_groups(docs)
    same_rows(found.select("id", "component").collect(), [(i, 0 if i < 225 else i) for i in range(245)])


@pytest.mark.parametrize("changes, length", [(1, 53), (1, 50), (2, 60)])
def test_pairs_compared_grow_with_the_family(spark, monkeypatch, changes, length):
    compared, similar = [], jaccard_join.similar
    monkeypatch.setattr(jaccard_join, "similar", lambda pairs, *rest: compared.append(pairs.count()) or similar(pairs, *rest))
    rng = random.Random(7)
    base, totals = sentence(rng, length).split(), []
    for members in (300, 600):
        texts = []
        for i in range(members):
            words = base.copy()
            for k in range(changes):
                words[rng.randrange(length)] = f"changed{i}x{k}"
            texts.append(" ".join(words))
        compared.clear()
        found = jaccard_join.near_duplicate_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
        found = {r.id: r.component for r in found.collect()}
        totals.append(sum(compared))
        sets = [{tuple(w[i:i + 4]) for i in range(len(w) - 3)} for w in map(str.split, texts)]
        root = list(range(members))
        for a in range(members):
            for b in range(a):
                if root[a] != root[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    old, new = max(root[a], root[b]), min(root[a], root[b])
                    root = [new if r == old else r for r in root]
        assert found == dict(enumerate(root))
    assert totals[1] < 2.6 * totals[0] + 1000


def test_one_row_of_each_group_stays(spark):
    rng = random.Random(6)
    a, b, c = (sentence(rng, 60) for _ in range(3))
    rows = [(1, a), (1, a), (2, a), (None, b), (None, b), (None, b + " end"), (None, c), (3, ""), (3, ""), (4, c + " end")]
    kept = jaccard_join.keep_one_of_each_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(r.text[:20] for r in kept) == sorted(["", "", a[:20], b[:20], c[:20]])
    assert {r.doc_id for r in kept} == {1, None, 3, 4}


def test_similarity_join_of_nothing(empty):
    assert jaccard_join.keep_one_of_each_group(empty).count() == 0


def test_mix_meets_targets_and_repeats(docs, rows, empty):
    plan = source_mix.plan_mix(docs)
    taken = source_mix.mix_sources(docs)
    assert taken.columns == docs.columns
    sizes = Counter()
    for r in taken.collect():
        sizes[r.source] += len(words(r.text))
    largest = max(len(words(r[1])) for r in rows)
    for p in plan.collect():
        assert p.target <= 3 * p.source_size and abs(sizes[p.source] - p.target) <= largest / 2
    assert abs(sum(p.target for p in plan.collect()) - sum(len(words(r[1])) for r in rows)) < 1e-6
    same_rows(source_mix.mix_sources(docs.repartition(5)).collect(), taken.collect())
    assert source_mix.mix_sources(empty).count() == 0


def test_shards_hold_every_row_once(docs, rows, empty, tmp_path):
    placed = sharding.write_shards(docs, str(tmp_path / "a"), shards=7)
    same_rows(placed.select(docs.columns).collect(), rows)
    slots = {}
    for r in placed.collect():
        slots.setdefault(r.shard, []).append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sorted(slots) == list(range(7)) and max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    same_rows(sharding.write_shards(docs.repartition(5), str(tmp_path / "b"), shards=7).collect(), placed.collect())
    assert sharding.write_shards(empty, str(tmp_path / "c")).count() == 0


def test_archives_round_trip(spark, tmp_path):
    pages = [(3, "http://a", "<p>é</p>\r\n\r\nWARC/1.1\r\n"), (1, "http://b\r\nx: y", "<p>é</p>\r\n\r\nWARC/1.1\r\n"),
             (2, None, None), (5, "u", ""), (4, "v", "x" * 100_000), (None, "w", "no id")]
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), str(tmp_path / "w"))
    found = {r.record_id: r for r in warc.read_archives(spark, str(tmp_path / "w")).collect()}
    assert len(found) == len(pages)
    for page, _, html in pages:
        r, data = found[str(page or "")], (html or "").encode()
        assert r.payload_digest == base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert r.payload_bytes == len(data)
        assert (r.refers_to, r.record_type) == {3: ("1", "revisit"), 5: ("2", "revisit")}.get(page, (None, "response"))
        assert r.payload == (None if r.refers_to else data)


def test_personal_data_in_known_and_new_forms(spark):
    rng = random.Random(2)
    number = lambda n: "".join(rng.choice("0123456789") for _ in range(n))
    forms = [lambda: f"+1 ({number(3)}) 555-{number(4)}", lambda: f"{rng.choice(VOCABULARY)}.{number(2)}@mail.example.com",
             lambda: f"10.0.{number(2)}.7", lambda: f"{number(3)} pieces"]
    texts = [f"{sentence(rng, 8)} {rng.choice(forms)()} {sentence(rng, 8)}" for _ in range(300)]
    texts += [f"{sentence(rng, 8)} (415) 555-01{number(2)} {sentence(rng, 8)}" for _ in range(10)]
    texts += [None, "", "9" * 5000, "é 4111 1111 1111 1111", "1.2.3.400", "+12", "a@b"]
    found = personal_data.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    found = {r.id: r for r in found.collect()}
    for i, text in enumerate(texts):
        assert [tuple(s) for s in found[i].base] == personal_data.pattern_spans(text or "")
    assert [tuple(s) for s in found[313].base] == [("card", 2, 21)]
    assert sum(len(found[i].more) == 1 for i in range(300, 310)) >= 8
    assert sum(len(found[i].more) for i in range(300)) <= 3


def test_patterns_match_the_regular_expressions():
    rng = random.Random(12)
    whole = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"}
    for _ in range(20_000):
        text = "".join(rng.choice("ab1.@_- 2.") for _ in range(rng.randint(1, 40)))
        assert list(personal_data.emails(text)) == [m.span() for m in re.finditer(whole["email"], text)]
        assert list(personal_data.ip_addresses(text)) == [m.span() for m in re.finditer(whole["ip"], text)]


def test_very_long_runs_take_linear_time(spark):
    texts = ["9" * 1_000_000, "a" * 1_000_000, " " * 1_000_000, "1." * 500_000, "a@" * 500_000, "+" + " 1" * 500_000]
    start = time.monotonic()
    assert [personal_data.pattern_spans(t) for t in texts[:3]] == [[], [], []]
    assert len(personal_data.pattern_spans(texts[3])) == 125_000
    assert [personal_data.pattern_spans(t) for t in texts[4:]] == [[], []]
    assert time.monotonic() - start < 20


def test_token_counts_of_long_blank_runs(spark):
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], token_counts.VOCABULARY)
    texts = ["a" + " " * n + end for n in (4_999, 5_000, 7_001) for end in ("", "b", "\nb", "\u3000 .")]
    encode, plain = token_counts.encoder(token_counts.load_ranks(vocabulary)), tiktoken.Encoding(
        "t", pat_str=token_counts.PATTERN, mergeable_ranks=token_counts.load_ranks(vocabulary), special_tokens={})
    assert all(encode(t) == plain.encode_ordinary(t) for t in texts)
    long = [" " * 1_000_000 + "end", "9" * 1_000_000, None, "", "one\ntwo"]
    docs = spark.createDataFrame(list(enumerate(long)), "doc_id long, text string")
    found = {r.id: r for r in token_counts.count_tokens(docs, vocabulary).collect()}
    assert found[0].n_tokens > 1 and found[2].n_tokens == found[3].n_tokens == 0
    assert all(sum(s.n_tokens for s in r.sections) == r.n_tokens for r in found.values())
    assert [s.n_chars for s in found[4].sections] == [4, 3]


def test_long_documents_are_sampled_more_often(spark):
    rows = [(i, "w " * (30 if i % 2 else 10), "ab"[i % 4 > 1]) for i in range(4000)]
    plan = source_mix.plan_mix(docs := spark.createDataFrame(rows, "doc_id long, text string, source string"))
    taken = source_mix.add_copies(docs, plan, "times").selectExpr("source", "doc_id % 2 as long", "times - mix.copies as more")
    rate = {(r.source, r.long): r[2] for r in taken.groupBy("source", "long").avg("more").collect()}
    assert any(rate[s, 1] > 1.2 * rate[s, 0] > 0 for s in "ab") and all(rate[s, 1] >= rate[s, 0] for s in "ab")


def test_quality_scores_of_unseen_documents(spark):
    rng = random.Random(4)
    texts = [(i, sentence(rng, 40) if i % 2 else " ## ".join(sentence(rng, 30).split())) for i in range(400)]
    docs = spark.createDataFrame([*texts, (400, None), (None, "x")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(300)], "doc_id long, quality int")
    scores = quality_model.score(docs, labels).collect()
    assert len(scores) == 402 and all(0 <= r.score <= 1 for r in scores)
    assert sum((r.score > 0.5) == (r.id % 2) for r in scores if r.id and 300 <= r.id < 400) >= 95
    assert {r.score for r in quality_model.score(docs, labels.limit(0)).collect()} == {0.5}


def test_tokens_belong_to_the_section_with_most_of_them():
    lengths = {0: 1, 1: 2, 2: 3, 3: 4}
    tokens = {"ab\ncd\n": [1, 3], "a\nb": [2], "é\nx": [2, 0], "": []}
    count = lambda text: [s["n_tokens"] for s in token_counts.section_counts(
        text, tokens.get, __import__("numpy").array([lengths[i] for i in range(4)]))[1]]
    assert count("ab\ncd\n") == [1, 1]
    assert count("a\nb") == [1, 0]
    assert count("é\nx") == [1, 1]
    assert count("") == []


def test_license_notices(spark):
    texts = ["text\nReleased under the MIT License.\nmore", "Licensed under the Apache License, Version 2.0.", None, "",
             "This work is licensed under the GNU General Public License, version 2.", "licensed under nothing known",
             "Licensed under CC BY-NC 4.0."]
    found = licenses.find_notices(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert [[n.license for n in r.notices] for r in sorted(found)] == [
        ["MIT"], ["Apache-2.0"], [], [], ["GPL-2.0"], [], ["CC-BY-NC-4.0"]]


def test_license_texts_headers_and_lists(spark):
    text = lambda name: licenses.files("quarry.llm").joinpath("license_texts", f"{name}.txt").read_text("utf-8")
    header = licenses.GNU_HEADERS[0].format(name="General Public License", version="2").split()
    wrapped = "\n".join(" * " + " ".join(header[i:i + 9]) for i in range(0, len(header), 9))
    cases = [
        (f"Copyright 2020 A. Body\n\n{text('MIT')}\nTHE SOFTWARE IS PROVIDED AS IS", ["MIT"]),
        (text("BSD-2-Clause"), ["BSD-2-Clause"]), (text("BSD-3-Clause"), ["BSD-3-Clause"]),
        (f"/*\n{wrapped}\n */\nint x;", ["GPL-2.0"]), (text("GPL-3.0")[3000:], ["GPL-3.0"]),
        ("Licensed under the MIT License or the Apache License, Version 2.0.", ["MIT", "Apache-2.0"]),
        ("some words, released under\nthe MIT\nLicense, and more", ["MIT"]),
        ("Licensed under MIT or Apache 2.0 or GPLv3", ["MIT", "Apache-2.0", "GPL-3.0"]),
        ("Licensed under the GNU Library General Public License, version 2.", ["LGPL-2.0"]),
        ("They studied at MIT and were licensed.", []),
    ]
    found = licenses.find_notices(spark.createDataFrame([(i, t) for i, (t, _) in enumerate(cases)], "doc_id long, text string"))
    for row, (text, expected) in zip(sorted(found.collect()), cases):
        assert [n.license for n in row.notices] == expected
        assert all(text[n.start:n.end] in n.line for n in row.notices)


def test_every_license_template_is_recognised_and_ranked():
    table = licenses.templates()[0]
    for i, (name, text, _) in enumerate(table):
        ranked = licenses.ranking(text)
        assert sorted(t for _, t in ranked) == list(range(len(table)))
        assert {n["license"] for n in licenses.recognise(f"Some words.\n{text}\nOther words.")} == {name}, text[:80]
        if len(text) > 40:
            assert table[ranked[0][1]][0] == name or ranked[0][0] == dict((t, s) for s, t in ranked)[i], text[:80]


def test_license_notices_of_odd_rows(spark, docs, rows, empty):
    found = licenses.find_notices(docs).collect()
    same_rows([(r.id, len(r.notices)) for r in found], [(r[0], 0) for r in rows])
    assert licenses.find_notices(empty).count() == 0
    far = "word " * 300_000 + "\nMPL-2.0\n" + "wort mit " * 200_000
    notices = licenses.recognise(far)
    assert [(n["license"], n["line"], n["start"]) for n in notices] == [("MPL-2.0", "MPL-2.0", 1_500_001)]
