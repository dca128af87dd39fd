"""Extra columns that bear the names used inside, and similarities right at the threshold.
All rows are made up for the tests."""

import math
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from seamline.llm import exact_dedup, mixing, near_vectors, ngram_join, packing, token_counts, toxicity
from seamline.llm.tokens import tokenizer_path

NAMES = ["_id", "_digest", "_kept_digest", "_repeat", "_text", "_own", "_first", "_words", "_print", "_name", "id", "row", "digest",
         "name", "own_id", "own_print", "first", "words", "print", "pass", "run", "nth", "stay_id", "component_id", "found", "batch"]
SCHEMA = "doc_id long, text string, source string, n_chars long, " + ", ".join(f"`{n}` string" for n in NAMES)


def table(spark, texts):
    rows = [(i, t, "s", len(t or ""), *[f"{n} {i}" for n in NAMES]) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3), {r[0]: r for r in rows}


@pytest.mark.parametrize("texts", [[], [" ".join(f"w{i}x{j}" for j in range(40)) for i in range(6)] + ["", None]])
def test_columns_stay_as_they_were(spark, texts):
    docs, rows = table(spark, texts)
    model = toxicity.train(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    for kept in (toxicity.without_toxic(docs, model), exact_dedup.without_copies(docs), ngram_join.without_similar(docs)):
        got = kept.collect()
        assert kept.columns == docs.columns and all(tuple(r) == rows[r.doc_id] for r in got)
        assert len(got) >= len([t for t in texts if t])
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert all(tuple(r)[4:] == rows[r.doc_id][4:] and r.text in rows[r.doc_id][1] for r in mixed.collect())
    counts = token_counts.token_counts(docs, tokenizer_path("word_bpe_49k.json"))
    assert counts.columns == [c for c in docs.columns if c != "text"] + ["n_tokens"]
    assert {tuple(r)[3:-1] for r in counts.collect()} == {r[4:] for r in rows.values()}
    assert {r.doc_id for r in packing.pack(docs, tokenizer_path("byte_bpe_50k.json")).collect()} == set(rows)


def test_cosines_within_a_billionth_of_the_threshold(spark):
    rows, want = [], {}
    for pair in range(60):
        angle = math.acos(0.93) + (pair - 30) * 2e-11 + pair
        for i, a in enumerate((pair, angle)):
            x = [math.cos(a), math.sin(a)]
            rows.append((2 * pair + i, x, pair))
        u, v = (np.array(r[1]) for r in rows[-2:])
        u, v = (w / np.abs(w).max() for w in (u, v))
        u, v = (w / math.sqrt((w * w).sum()) for w in (u, v))
        linked = (u * v).sum() >= 0.93
        want |= {2 * pair: (int(linked), 2 * pair, True), 2 * pair + 1: (int(linked), 2 * pair + (not linked), not linked)}
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").repartition(4)
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_vectors.near_vectors(df).collect()}
    assert got == want and 0 < sum(w[0] for w in want.values()) < len(want)


def test_features_of_many_texts_take_little_memory():
    texts = pa.array([" ".join(f"word{i * 500 + k}" for k in range(500)) for i in range(1500)])
    tracemalloc.start()
    lists = list(toxicity._feature_lists.func(iter([texts])))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert sum(map(len, lists)) == 1500 and peak < 5 * texts.nbytes


def test_shingles_of_many_texts_take_little_memory(spark, monkeypatch):
    class Task:
        def mapInArrow(self, run, schema):
            return run

    monkeypatch.setattr(ngram_join, "importable", lambda df: Task())
    docs = spark.createDataFrame([], "doc_id long, text string")
    texts = pa.array([" ".join(f"word{i * 500 + k}" for k in range(500)) for i in range(1500)])
    batch = pa.record_batch([pa.array(range(1500)), texts], ["id", "_text"])
    run = ngram_join.first_shingles(docs, "doc_id", "text", 5, 75)
    tracemalloc.start()
    rows = sum(part.num_rows for part in run(iter([batch])))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert rows == 1500 and peak < 5 * texts.nbytes
