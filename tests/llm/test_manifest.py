"""The tree over a dataset against one built level by level. All texts are made up for the tests."""

from collections import defaultdict
from hashlib import sha256

import pytest

from seamline.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, arrived string, leaf int, tree int, place int"


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(*fields):
    return digest(*["-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields])


def parents(nodes):
    return [digest(*nodes[i:i + 3]) for i in range(0, len(nodes), 3)]


def proof(nodes, at):
    """Siblings of a node on its way up, as (left, right) for each level."""
    steps = []
    while len(nodes) > 1:
        first = at - at % 3
        steps.append((nodes[first:at], nodes[at + 1:first + 3]))
        nodes, at = parents(nodes), at // 3
    return steps, nodes[0]


def expected(rows):
    groups = defaultdict(list)
    for row in rows:
        groups[row[1]].append(row)
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    leaves = {s: sorted(((r[0] is not None, r[0] or 0), leaf(*r[:5]), leaf(*r[:4], r[5])) for r in groups[s]) for s in names}
    subroots = [proof([x[1] for x in leaves[s]], 0)[1] for s in names]
    out = []
    for g, s in enumerate(names):
        above, root = proof(subroots, g)
        for i, ((known, key), own, received) in enumerate(leaves[s]):
            steps = proof([x[1] for x in leaves[s]], i)[0] + above
            for left, right in steps:
                received = digest(*left, received, *right)
            siblings = digest(*[x for left, right in steps for x in left + right])
            out.append((key if known else None, own, subroots[g], root, siblings, received, received == root))
    return sorted(out, key=repr)


@pytest.mark.parametrize("height", [1, 2, 7])
def test_trees_of_all_sizes(spark, height):
    rows = []
    for source, n in [("a", 1), ("b", 2), ("ä", 3), (None, 4), ("", 10), ("-", 31), ("B", 28)]:
        for i in range(n):
            text = [None, "", "one\ntwo", f"é {i}", "x" * 50_000][i % 5]
            rows.append((len(rows), source, "en" if i % 2 else None, i, text, text and text.replace("\n", ""), 1, 2, 3))
    rows += [rows[5], rows[5], (None, "a", None, None, "no key", "no key", 1, 2, 3)]
    df = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = manifest.checked_rows(df, {"text": "arrived"}, height=height)
    assert sorted(map(tuple, got.collect()), key=repr) == expected(rows)


def test_one_group_and_one_row(spark):
    for n in (1, 5):
        rows = [(i, "a", "en", 1, "t", "t", 0, 0, 0) for i in range(n)]
        got = manifest.checked_rows(spark.createDataFrame(rows, SCHEMA))
        assert sorted(map(tuple, got.collect()), key=repr) == expected(rows)


def test_nothing_to_check(spark):
    assert manifest.checked_rows(spark.createDataFrame([], SCHEMA)).collect() == []
