"""Repaired conversations against a search of all edits. All turns are made up for the tests."""

import heapq
import random
import re
from collections import defaultdict
from hashlib import sha256

from seamline.llm import turns

SCHEMA = "conv_id long, turn long, role string, text string, key int, mark string, audit string"


def faults(rows):
    seen, out = set(), []
    for role, text in rows:
        solid = re.sub("[\x20\x09-\x0d]", "", text)
        out.append("blank" if not solid else "duplicate" if (role, text) in seen
                   else "truncated" if solid[-1] not in ".!?" else None)
        seen.add((role, text))
    return out


def search(rows):
    """Cheapest edits, then the least audit, by trying them in that order."""
    found, queue, done = faults(rows), [(0, "", 0, "", ())], set()
    while queue:
        cost, audit, at, roles, kept = heapq.heappop(queue)
        if (at, roles[-1:]) in done:
            continue
        if at == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit, "\n".join(kept)
        if not re.fullmatch("s?(ua)*u?", roles):
            continue
        done.add((at, roles[-1:]))
        for name in ("user", "assistant"):
            heapq.heappush(queue, (cost + 5, audit + "I", at, roles + name[0], kept + (name + ":",)))
        if at < len(rows):
            role, text = rows[at]
            heapq.heappush(queue, (cost + 2, audit + "D", at + 1, roles, kept))
            if found[at] not in ("blank", "duplicate"):
                more = 5 if found[at] else 0
                heapq.heappush(queue, (cost + more, audit + "K", at + 1, roles + (role[:1] or "?"), kept + (f"{role}:{text}",)))
                for name in ("user", "assistant"):
                    heapq.heappush(queue, (cost + more + 1, audit + "R", at + 1, roles + name[0], kept + (f"{name}:{text}",)))


def expected(rows):
    groups = defaultdict(list)
    for conv, turn, role, text, *_ in rows:
        groups[conv].append((turn, role or "", text or ""))
    out = set()
    for conv, items in groups.items():
        items.sort(key=lambda r: (r[0] is not None, r[0] or 0))
        pairs = [r[1:] for r in items]
        numbers = {r[0] for r in items} - {None}
        found = faults(pairs)
        cost, audit, text = search(pairs)
        illegal = sum((a[0][:1] or "?") + (b[0][:1] or "?") not in ("su", "ua", "au") for a, b in zip(pairs, pairs[1:]))
        out.add((conv, max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, found.count("blank"),
                 found.count("duplicate"), found.count("truncated"), illegal, cost, audit, sha256(text.encode()).hexdigest()))
    return out


def test_against_all_edits(spark):
    rng = random.Random(11)
    rows = []
    for conv in range(400):
        turn = 0
        for _ in range(rng.randint(1, 9)):
            turn += rng.choice([1, 1, 1, 2])
            role = rng.choice(["user", "assistant", "user", "assistant", "system", "tool", None, ""])
            text = rng.choice(["Yes.", "No!", "Why?\n \t", "cut off", "", " \n", None, f"Line {turn}.", f"Line {turn}", "é."])
            rows += [(conv, turn, role, text, 1, "x", "y")] * rng.choice([1, 1, 1, 1, 2])
    rows += [(None, None, "user", "No key.", 1, "x", "y")] * 2 + [(-1, None, "user", "A.", 1, "x", "y"), (-1, 4, "assistant", "B.", 1, "x", "y")]
    df = spark.createDataFrame(rows, SCHEMA).repartition(6)
    assert set(map(tuple, turns.summary(df, df).collect())) == expected(rows)


def test_long_conversation(spark):
    rng = random.Random(2)
    rows = [(1, i, rng.choice(["user", "assistant"]), f"Number {i}" + rng.choice("..!?,"), 0, "", "") for i in range(3000)]
    df = spark.createDataFrame(rows, SCHEMA).repartition(6)
    report, mended = turns.repair(df)
    audit = report.first().audit
    assert len(audit.replace("I", "")) == 3000
    lines = [(r.role, r.text) for r in mended.orderBy("place").collect()]
    assert [r for r, _ in lines] == ["user", "assistant"] * (len(lines) // 2)
    assert len(lines) == 3000 - audit.count("D") + audit.count("I")


def test_no_rows(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert turns.summary(none, none).collect() == []
    named = spark.createDataFrame([(7,)], "conv_id long")
    assert list(map(tuple, turns.summary(none, named).collect())) == [(7, 0, 0, 0, 0, 0, 0, "", sha256(b"").hexdigest())]
