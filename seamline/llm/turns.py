"""Repair of the turn structure of conversations.

A conversation should be an optional system turn followed by pairs of a user and an
assistant turn. The cheapest edits that make it so are found by dynamic programming over
four states: nothing kept yet, or the last turn is the system's, the user's or the
assistant's. To rebuild the edits without keeping a table of states for every turn, the
conversation is halved (Hirschberg's method): cost vectors computed forwards from its
start and backwards from its end meet in the middle, which tells the state there, and each
half is then solved between two known states. So memory grows with the turns by a few
bytes each.

Turns reach a task in order, one after another. The edits are found from a byte for each
turn; the texts pass once more to be written as repaired."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seamline.llm.workers import importable
from seamline.operators.common import materialize

SPACE = " \t\n\x0b\x0c\r"
KEEP, REROLE, DELETE, INSERT, UNFINISHED = 0, 1, 2, 5, 5
FINE, BLANK, DUPLICATE, TRUNCATED = range(4)
ROLES = "sua"  # first letters of the roles; the states after such a turn are 1, 2 and 3
FOLLOWS = {(0, 1), (0, 2), (1, 2), (2, 3), (3, 2)}
# What it takes to end in a state: a system or user turn needs an answer.
ENDINGS = [(0, ""), (2 * INSERT, "II"), (INSERT, "I"), (0, "")]


def spoken_next(state: int) -> int:
    """State after the only turn of a user or an assistant that can follow."""
    return 3 if state == 2 else 2


def edits(role: int, fault: int) -> list[dict[int, tuple[int, str]]]:
    """For each state before a turn: the states that can follow it, each with the cost and
    letters of the cheapest edits that lead there."""
    steps = []
    for state in range(4):
        found = [(DELETE, "D", state)]
        if fault not in (BLANK, DUPLICATE):
            extra = UNFINISHED if fault == TRUNCATED else 0
            for before, cost, letters in ((state, extra, ""), (spoken_next(state), extra + INSERT, "I")):
                found.append((cost + REROLE, letters + "R", spoken_next(before)))
                if (before, role) in FOLLOWS:
                    found.append((cost + KEEP, letters + "K", role))
        best = {}
        for cost, letters, after in sorted(found, reverse=True):
            best[after] = (cost, letters)
        steps.append(best)
    return steps


STEPS = [edits(code // 4, code % 4) for code in range(16)]


def forwards(codes: bytes, start: int) -> dict[int, tuple[int, int]]:
    """For each state that can be reached from ``start``: the lowest cost, and the place of its
    least edits among those of all states. Edits that lead to different states differ within
    both, so their order never changes by what follows."""
    reached = {start: (0, 0)}
    for code in codes:
        best = {}
        for state, (cost, place) in reached.items():
            for after, (more, letters) in STEPS[code][state].items():
                way = (cost + more, place, letters)
                if after not in best or way < best[after]:
                    best[after] = way
        order = sorted(best, key=lambda state: best[state][1:])
        reached = {state: (best[state][0], order.index(state)) for state in order}
    return reached


def backwards(codes: bytes, end: int) -> dict[int, int]:
    """Lowest cost from each state to ``end``."""
    left = {end: 0}
    for code in reversed(codes):
        left = {state: min(costs) for state in range(4)
                if (costs := [cost + left[after] for after, (cost, _) in STEPS[code][state].items() if after in left])}
    return left


def between(codes: bytes, start: int, end: int) -> Iterator[str]:
    """Letters of the cheapest edits from one state to another; of equally cheap ones the least."""
    if len(codes) == 1:
        yield STEPS[codes[0]][start][end][1]
    elif codes:
        half = len(codes) // 2
        left = backwards(codes[half:], end)
        _, _, middle = min((cost + left[state], place, state)
                           for state, (cost, place) in forwards(codes[:half], start).items() if state in left)
        yield from between(codes[:half], start, middle)
        yield from between(codes[half:], middle, end)


def cheapest(codes: bytes) -> tuple[int, str]:
    """Cost and letters of the edits that repair a conversation, one code for each turn."""
    cost, _, end = min((cost + ENDINGS[state][0], place, state) for state, (cost, place) in forwards(codes, 0).items())
    return cost, "".join(between(codes, 0, end)) + ENDINGS[end][1]


def marked(rows: DataFrame, key: str, turn: str, role: str, text: str) -> DataFrame:
    """(key, turn, role, text, mark) with null roles and texts as empty ones. Rows that say the
    same in the same role have the same mark."""
    role, text = F.coalesce(role, F.lit("")), F.coalesce(text, F.lit(""))
    return rows.select(F.col(key).alias("key"), F.col(turn).cast("long").alias("turn"), role.alias("role"),
                       text.alias("text"), F.unhex(F.sha2(F.concat_ws(":", F.length(role), role, text), 256)).alias("mark"))


def code(repeated: Column) -> Column:
    """Role and first fault of a turn, as 4 times the role's state plus the fault."""
    end = F.rtrim("text", F.lit(SPACE))
    fault = (F.when(end == "", BLANK).when(repeated, DUPLICATE)
             .when(~F.substring(end, -1, 1).isin(*".!?"), TRUNCATED).otherwise(FINE))
    role = F.when(F.col("role").startswith("s"), 1).when(F.col("role").startswith("u"), 2).when(
        F.col("role").startswith("a"), 3).otherwise(0)
    return role * 4 + fault


REPORT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def reports(turns: DataFrame) -> DataFrame:
    """One row for each conversation of ``turns``: its faults and the edits that mend them."""
    earlier = Window.partitionBy("key", "mark").orderBy("turn")
    coded = (turns.withColumn("nth", F.row_number().over(earlier))
             .select("key", "turn", "role", "mark", "nth", code(F.col("nth") > 1).cast("int").alias("code")))
    ordered = coded.repartition("key").sortWithinPartitions("key", "turn", "role", "mark", "nth").select("key", "turn", "code")

    def report(key, codes: bytearray, turns: tuple) -> tuple:
        low, high, different = turns
        faults = [c % 4 for c in codes]
        illegal = sum(a < 4 or (a // 4, b // 4) not in FOLLOWS for a, b in zip(codes, codes[1:]))
        return (key, high - low + 1 - different if different else 0, *[faults.count(f) for f in (BLANK, DUPLICATE, TRUNCATED)],
                illegal, *cheapest(bytes(codes)))

    schema = f"key {turns.schema['key'].dataType.simpleString()}, {REPORT}"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, codes, span = None, bytearray(), (None, None, 0)
        for batch in batches:
            done = []
            for key, turn, now in zip(*(column.to_pylist() for column in batch.columns)):
                if key != current:
                    if codes:
                        done.append(report(current, codes, span))
                    current, codes, span = key, bytearray(), (None, None, 0)
                codes.append(now)
                if turn is not None and turn != span[1]:
                    span = (turn if span[0] is None else span[0], turn, span[2] + 1)
            yield from as_batches(done, batch.schema.field(0).type)
        if codes:
            yield from as_batches([report(current, codes, span)], batch.schema.field(0).type)

    def as_batches(rows: list[tuple], key: pa.DataType) -> Iterator[pa.RecordBatch]:
        if rows:
            types = [key] + [pa.int64()] * 6 + [pa.string()]
            names = ["key", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    return importable(ordered).mapInArrow(run, schema)


def mended(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """The turns of the repaired conversations: (key, place, role, text, digest), where ``digest`` is
    the SHA-256 of the conversation up to this turn, written as lines ``role:text``."""
    nothing = F.lit(None)
    both = turns.select("key", F.lit(1).alias("part"), "turn", "role", "mark", "text").unionByName(audits.select(
        "key", F.lit(0).alias("part"), nothing.cast("long").alias("turn"), nothing.cast("string").alias("role"),
        nothing.cast("binary").alias("mark"), F.col("audit").alias("text")))
    ordered = (both.repartition("key").sortWithinPartitions("key", "part", "turn", "role", "mark")
               .select("key", "part", "role", "text"))

    class Transcript:
        def __init__(self, key, audit: str):
            self.key, self.audit, self.at, self.state, self.place, self.hash = key, audit, 0, 0, 0, sha256()

        def add(self, role: str, text: str) -> tuple:
            self.state, self.place = 1 + ROLES.index(role[0]), self.place + 1
            self.hash.update(f"{chr(10) if self.place > 1 else ''}{role}:{text}".encode())
            return self.key, self.place, role, text, self.hash.hexdigest()

        def inserted(self) -> Iterator[tuple]:
            while self.audit[self.at:self.at + 1] == "I":
                self.at += 1
                yield self.add(self.speaker(), "")

        def speaker(self) -> str:
            return "assistant" if self.state == 2 else "user"

        def turn(self, role: str, text: str) -> Iterator[tuple]:
            yield from self.inserted()
            edit = self.audit[self.at]
            self.at += 1
            if edit != "D":
                yield self.add(role if edit == "K" else self.speaker(), text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now = None
        for batch in batches:
            key = batch.schema.field(0).type
            done = []
            for name, part, role, text in zip(*(column.to_pylist() for column in batch.columns)):
                if part == 0:
                    done += now.inserted() if now else []
                    now = Transcript(name, text)
                else:
                    done += now.turn(role, text)
            yield from as_batches(done, key)
        if now:
            yield from as_batches(list(now.inserted()), key)

    def as_batches(rows: list[tuple], key: pa.DataType) -> Iterator[pa.RecordBatch]:
        if rows:
            types = [key, pa.int64(), pa.string(), pa.string(), pa.string()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                                             ["key", "place", "role", "text", "digest"])

    return importable(ordered).mapInArrow(
        run, f"key {turns.schema['key'].dataType.simpleString()}, place long, role string, text string, digest string")


def repair(rows: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role",
           text: str = "text") -> tuple[DataFrame, DataFrame]:
    """Two tables: a report for each conversation, and the turns of the repaired conversations.

    A conversation's rows are taken by ``turn``, null first; rows of the same turn by role and
    then by a digest. The report counts ``gaps`` in the turn numbers, each turn's first fault
    (``blank``, ``duplicate``: role and text came before, ``truncated``: the end isn't one of
    ``.!?``) and ``illegal`` neighbours, and gives the ``cost`` and ``audit`` of the cheapest
    edits, in order: K keeps a turn (0), R gives it to the user or the assistant (1), D deletes it
    (2; a must for blank and duplicate turns), I inserts an empty turn (5). A truncated turn that
    stays costs 5. Of equally cheap edits those first in the alphabet are taken.

    Repaired turns are (key, ``place``, ``role``, ``text``, ``digest``), ``digest`` being the SHA-256
    of the conversation up to there as lines ``role:text``. Null roles and texts count as empty; an
    unknown role is never kept. Null keys are one conversation. Other columns are ignored."""
    turns = marked(rows, key, turn, role, text)
    found = materialize(reports(turns), "conversation-audits")
    return found.withColumnRenamed("key", key), mended(turns, found).withColumnRenamed("key", key)


def summary(rows: DataFrame, everyone: DataFrame, key: str = "conv_id") -> DataFrame:
    """The report of each conversation named in ``everyone``, also of those without rows, with
    ``repaired_sha256``, the digest of the repaired conversation."""
    report, turns = repair(rows, key)
    digests = turns.groupBy(key).agg(F.max_by("digest", "place").alias("repaired_sha256"))
    known = report.join(digests, report[key].eqNullSafe(digests[key]), "left").drop(digests[key])
    ids = everyone.select(F.col(key).alias("_id")).distinct()
    numbers = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return ids.join(known, F.col("_id").eqNullSafe(F.col(key)), "left").select(
        F.col("_id").alias(key), *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in numbers],
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
