"""Corpus operations against brute force on small texts made up for the tests, with
null, empty, repeated and very long ones among them."""

import random
import re
import time
from collections import Counter, defaultdict

import numpy as np
import pytest

from seamline.llm import (exact_dedup, importance, licenses, mixing, near_vectors, ngram_join, packing, repeats,
                          token_counts, toxicity)
from seamline.llm.tokens import tokenizer_path
from seamline.session import new_work_dir

WORDS = [a + b for a in ("ka", "lo", "mi", "ru", "te", "wo") for b in ("na", "sol", "vi", "dor", "pe", "ng", "zu")]
SCHEMA = "doc_id long, text string, source string, kept boolean, n_tokens string"


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", lower(text))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    texts = [" ".join(rng.choices(WORDS, k=rng.randint(30, 120))) for _ in range(30)]
    near = texts[0].split()
    near[3] = "other"
    texts += [None, "", "  \n", "one two", "One Two", texts[0], texts[0].upper(), " ".join(near),
              " ".join(rng.choices(WORDS, k=20_000)), texts[1] + "\n" + texts[2], "ä  b  c\n\n d"]
    return [(i, t, ("a", "b", None)[i % 3], None, "x") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_copies(docs, rows):
    groups = defaultdict(list)
    for i, t, *_ in rows:
        groups[lower(t)].append(i)
    want = {(i, max(g), len(g), i == max(g)) for g in groups.values() for i in g}
    for digest in (exact_dedup.sha256, lambda c: c.substr(1, 1)):  # the second maps many texts to one digest
        got = exact_dedup.exact_copies(docs, digest=digest).select("doc_id", "keep_id", "group_size", "kept")
        assert set(map(tuple, got.collect())) == want
    assert {r.doc_id for r in exact_dedup.without_copies(docs.union(docs)).collect()} == {max(g) for g in groups.values()}


def test_copies_of_earlier_deliveries(spark):
    """Three deliveries judged one after another, as one brute-force pass over all so far judges them."""
    deliveries = [[(1, "Some text"), (2, "other"), (9, "third")], [(3, "some TEXT"), (4, "new"), (5, "new"), (8, None), (6, "thing")],
                  [(7, "other"), (10, "SOME text"), (11, ""), (2, "other")]]
    for digest in (exact_dedup.sha256, lambda c: c.substr(1, 1)):
        folder, before = new_work_dir(spark, "deliveries"), []
        for rows in deliveries:
            earlier = spark.createDataFrame(before, "doc_id long, text string") if before else None
            got = exact_dedup.exact_copies(spark.createDataFrame(rows, "doc_id long, text string"), digest=digest,
                                           folder=folder, earlier=earlier).collect()
            before = before + rows
            groups = defaultdict(list)
            for i, t in before:
                groups[lower(t)].append(i)
            assert sorted((r.doc_id, r.keep_id, r.group_size, r.kept) for r in got) == sorted(
                (i, max(groups[lower(t)]), len(groups[lower(t)]), i == max(groups[lower(t)])) for i, t in rows)


def test_similar_documents(docs, rows):
    sets = {}
    for i, t, *_ in rows:
        w = words(t)
        sets[i] = set(zip(*[w[k:] for k in range(5)])) if len(w) >= 5 else {tuple(w)} if w else set()
    part = {i: i for i in sets}
    for i in sets:
        for j in sets:
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                old, new = max(part[i], part[j]), min(part[i], part[j])
                part = {k: new if v == old else v for k, v in part.items()}
    got = ngram_join.similar_documents(docs).collect()
    assert {tuple(r) for r in got} == {(i, len(s), part[i]) for i, s in sets.items()}


def test_repeats(docs, rows):
    texts = {i: (t or "").encode() for i, t, *_ in rows}
    seen = Counter(t[i:i + 200] for t in texts.values() for i in range(len(t) - 199))
    for r in repeats.without_repeats(docs).collect():
        t = texts[r.doc_id]
        gone = np.zeros(len(t), bool)
        for i in range(len(t) - 199):
            if seen[t[i:i + 200]] > 1:
                gone[i:i + 200] = True
        assert bytes(r["kept"]) == bytes(np.frombuffer(t, np.uint8)[~gone])
        assert (r.n_bytes, r.n_removed) == (len(t), gone.sum())


def test_tokens_and_packing(docs, rows):
    from tokenizers import Tokenizer

    path = tokenizer_path("byte_bpe_50k.json")
    whole = {i: Tokenizer.from_file(path).encode(t or "", add_special_tokens=False).ids for i, t, *_ in rows}
    counts = token_counts.token_counts(docs, path, chunk_chars=2_000, overlap_chars=16).collect()
    assert {r.doc_id: r.n_tokens for r in counts} == {i: len(x) for i, x in whole.items()}
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in packing.pack(docs, path).collect():
        pieces[r.doc_id].append((r.start, np.frombuffer(r.ids, "<u4").tolist()))
        sequences[r.sequence_id].append((r.offset, r.length))
    assert {i: sum((p[1] for p in sorted(x)), []) for i, x in pieces.items()} == {i: x + [0] for i, x in whole.items()}
    for x in sequences.values():
        ends = [0, *(a + n for a, n in sorted(x))]
        assert [a for a, _ in sorted(x)] == ends[:-1] and ends[-1] <= 1024


def test_mix(docs, rows):
    size = {i: len(words(t)) for i, t, *_ in rows}
    layout, targets, manifest = mixing.mix(docs, block_words=16)
    taken = Counter()
    for r in manifest.collect():
        taken[r.id] += r.words
    goal = {r.source: r.target for r in targets.collect()}
    assert all(taken[i] <= 3 * n for i, n in size.items())
    for source in ("a", "b", None):
        assert abs(sum(taken[i] for i, _, s, *_ in rows if s == source) - goal[source]) <= 32
    mixed = mixing.mixed_documents(docs, block_words=16)
    assert mixed.columns == docs.columns
    assert sum(len(words(r.text)) for r in mixed.collect()) == sum(taken.values())


def test_toxicity_and_importance(spark, docs):
    """Held-out accuracy; the insults are made-up words."""
    rng = random.Random(2)
    made = [(i, " ".join(rng.choices(WORDS, k=60) + (["vilk", "drosk", "gnarf"] if i % 4 == 0 else [])), int(i % 4 == 0))
            for i in range(800)]
    data = spark.createDataFrame(made, "doc_id long, text string, toxic int")
    model = toxicity.train(data.drop("toxic"), data.where("doc_id < 400").drop("text"))
    found = {r.doc_id for r in toxicity.severity(data, model).where("toxic").collect()}
    assert {i for i, _, t in made if t} == found
    assert toxicity.without_toxic(docs, model).columns == docs.columns
    picked = importance.resample(data, data.where("toxic = 1"), share=0.25).where("selected").collect()
    assert len(picked) == 200 and sum(r.doc_id % 4 == 0 for r in picked) > 120


def test_licenses(spark):
    data = spark.createDataFrame([
        (1, "words before it. Released under the MIT license, and after"), (2, None), (3, ""), (4, "under the license"),
        (5, " ".join(WORDS) + " This work is licensed under the GNU general public license, version 3.")],
        "doc_id long, text string")
    assert {(r.doc_id, r.license) for r in licenses.license_matches(data).collect()} == {(1, "MIT"), (5, "GPL-3.0")}


def test_notices_that_differ_in_a_word(spark):
    terms = ("This {} is free software; you can redistribute it and/or modify it under the terms of the GNU {}General "
             "Public License as published by the Free Software Foundation, either version 3")
    texts = {
        terms.format("program", ""): {"GPL"}, terms.format("program", "Affero "): {"AGPL"},
        terms.format("program", "Lesser "): {"LGPL"}, terms.format("library", "Lesser "): {"LGPL"},
        terms.format("library", "Library "): {"LGPL"},
        terms.format("program", "") + ". " + terms.format("library", "Lesser "): {"GPL", "LGPL"},
        "Licensed under CC BY 4.0": {"CC-BY-4.0"}, "Licensed under CC BY-NC 4.0": {"CC-BY-NC-4.0"},
        "This is free and unencumbered software released into the public domain.": {"Unlicense"},
        "The author has waived all copyright and related or neighboring rights to this work.": {"CC0-1.0"},
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0": {"EPL"},
        "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, "
        "provided that the above copyright notice and this permission notice appear in all copies.": {"ISC"}}
    found = licenses.license_matches(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert [{r.license for r in found if r.doc_id == i} for i in range(len(texts))] == list(texts.values())


def test_licenses_against_brute_force(spark):
    """Whole made-up licence texts and a notice, some damaged, at any place of short and long texts."""
    rng = random.Random(8)

    def some(n):
        return [rng.choice(WORDS) + rng.choice(WORDS) for _ in range(n)]

    known = {"long": some(900), "middle": some(40), "short": some(5)}
    texts = []
    for i in range(40):
        name = rng.choice(list(known))
        found = list(known[name])
        for _ in range(rng.choice((0, 0, len(found) // 60, len(found) // 15))):
            found[rng.randrange(len(found))] = "changed"
        texts.append(some(rng.choice((0, 3, 50, 700))) + found + some(rng.choice((0, 9, 300))))
    # The notice lies across the border between two parts.
    texts += [some(licenses.PART - 20) + known["middle"] + some(licenses.PART), known["long"][:450], []]

    def grams(words):
        return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}

    expected = {}
    for i, words in enumerate(texts):
        for name, notice in known.items():
            share = len(grams(words) & grams(notice)) / len(grams(notice))
            if share >= 0.75:
                expected[i, name] = share
    notices = spark.createDataFrame([(k, " ".join(v)) for k, v in known.items()], "name string, words string")
    data = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(texts)], "doc_id long, text string")
    got = {(r.doc_id, r.license): r.containment for r in licenses.license_matches(data, notices).collect()}
    assert len(expected) > 20 and got == pytest.approx(expected)
    assert licenses.license_matches(data, notices.limit(0)).count() == 0


def test_long_text_full_of_notices(spark):
    text = "\n".join(f"Released under the MIT License, as file {i} of this listing" for i in range(16_000))
    began = time.monotonic()
    found = licenses.license_matches(spark.createDataFrame([(1, text)], "doc_id long, text string")).collect()
    assert [(r.license, r.first_word) for r in found] == [("MIT", 0)] and time.monotonic() - began < 60


def test_near_vectors(spark):
    rng = np.random.default_rng(1)
    x = rng.standard_normal((60, 8))
    x[20:40] = x[0] + 0.05 * rng.standard_normal((20, 8))
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate(x)] + [
        (60, None, 0), (61, [0.0] * 8, 0), (62, [float("nan")] * 8, 0), (63, x[0].tolist(), None)]
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    near = (unit @ unit.T >= 0.93) & (np.arange(60)[:, None] % 2 == np.arange(60) % 2)
    got = near_vectors.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert {r.vec_id: r.n_links for r in got} == {**{i: int(near[i].sum()) - 1 for i in range(60)}, 60: 0, 61: 0, 62: 0, 63: 0}


def at_cosine(x, cosine, rng):
    """A vector at ``cosine`` from the unit vector ``x``."""
    y = rng.standard_normal(len(x))
    y -= (y @ x) * x
    return cosine * x + np.sqrt(1 - cosine**2) * y / np.linalg.norm(y)


def test_links_between_groups_larger_than_the_lists(spark):
    rng = np.random.default_rng(2)
    x = np.eye(32)[0]
    y = at_cosine(x, 0.95, rng)
    exact = [x] * 20 + [y] * 20
    close = [at_cosine(v, 0.9999, rng) for v in exact]
    rows = [(i, v.tolist(), i // 40) for i, v in enumerate(exact + close)]
    got = near_vectors.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert {(r.vec_id, r.n_links, r.component_id, r.kept) for r in got} == {(i, 39, i // 40 * 40, i % 40 == 0) for i in range(80)}


def test_vectors_meet_in_a_tree_whatever_the_size_of_their_label():
    assert near_vectors.forest(100, 0.93) == (0, 1)
    for rows in (200, 2_000, 1_000_000, 10_000_000):
        depth, trees = near_vectors.forest(rows, 0.93)
        assert rows / 2**depth <= near_vectors.LEAF
        together = (1 - np.arccos(0.93) / np.pi) ** depth
        assert 1 - (1 - together) ** trees >= 0.999


def test_small_label_beside_a_large_one(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "LEAF", 2)  # deep trees for few rows
    rng = np.random.default_rng(3)
    x = np.concatenate([rng.standard_normal((300, 16)), np.eye(16)[:2]])
    data = spark.createDataFrame([(i, 1 if i < 300 else 2, v.tobytes(), i) for i, v in enumerate(x)],
                                 "node long, label long, vector binary, component long")
    sizes = spark.createDataFrame([(1, 300), (2, 2)], "label long, rows long")
    edges = near_vectors.tree_edges(data, sizes, 0, 0.93, 8).where("a >= 300").collect()
    assert {(r.a, r.b) for r in edges} == {(300, 301), (301, 300)}


def test_missed_pairs_are_noticed_beside_a_large_group(spark, monkeypatch):
    rng = np.random.default_rng(4)
    near = [at_cosine(np.eye(64)[0], 0.999, rng) for _ in range(300)]
    pairs = [v for x in np.eye(64)[1:21] for v in (x, at_cosine(x, 0.95, rng))]
    data = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(near + pairs)],
                                 "vec_id long, embedding array<double>, label int")
    search = near_vectors.tree_edges
    monkeypatch.setattr(near_vectors, "tree_edges", lambda *given: search(*given).where("sim > 0.99"))  # no pair is found
    with pytest.raises(RuntimeError, match="of the links"):
        near_vectors.near_vectors(data, passes=1)


def test_vectors_of_two_dimensions(spark):
    x = [[1.0, 0.0, 0.0]] * 3 + [[0.0, 1.0, 0.0, 0.0], [0.0, 1.0, 0.1, 0.0]]
    data = spark.createDataFrame([(i, v, 1) for i, v in enumerate(x)], "vec_id long, embedding array<double>, label int")
    got = near_vectors.near_vectors(data.coalesce(1)).collect()
    assert {(r.vec_id, r.n_links, r.component_id) for r in got} == {(0, 2, 0), (1, 2, 0), (2, 2, 0), (3, 1, 3), (4, 1, 3)}


def test_empty_tables(nothing):
    assert ngram_join.similar_documents(nothing).count() == 0
    assert repeats.without_repeats(nothing).count() == 0
    assert exact_dedup.exact_copies(nothing).count() == 0
    assert mixing.mixed_documents(nothing).count() == 0
