"""Repair of the structure of conversations by iterative-deepening A*.

A sound conversation may open with one system turn; user and assistant then alternate and
the assistant has the last word. Blank and repeated turns are deleted. For the others the
search finds the cheapest edits: keep a turn, give it another role, delete it, or insert an
empty turn. It goes depth-first through the edits in the order of their letters, within a
cost bound that grows by what the last pass lacked, and remembers states that failed. So the
first repair that fits is the answer: no other is cheaper, and no equally cheap one is spelled smaller.

Turns are sorted over all tasks and searched in segments. Where a conversation spans several
segments, each is solved for every role it may begin after and end with, and the cheapest
chain of these is taken; so a conversation of any length spreads over the cluster.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripcast.llm import tables

#: What the last turn so far was: nothing yet, system, user or assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The role that an inserted or relabelled turn takes, and the states to which kept turns lead.
NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
KEEP = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
LEGAL = ("su", "ua", "au")
DELETE, CHANGE, TRUNCATED = 3, 2, 1
#: Cost of the empty turns that complete a conversation.
ENDS = {START: 0, SYSTEM: 2 * CHANGE, USER: CHANGE, ASSISTANT: 0}
TAILS = {START: "", SYSTEM: "ua", USER: "a", ASSISTANT: ""}
#: Turns of a segment are numbered by the lower bits of their place.
SEGMENT_BITS = 10
LAST_PLACE = 2 ** 63 - 1
FOUND = "conv {kind}, segment long, entry int, exit int, cost long, spelling int, places array<long>, edits array<string>, roles array<string>"


def least_costs(turns: list[tuple[str, bool]]) -> list[int]:
    """For each turn, a cost that it and the turns after it take at least.

    Truncated turns cost one or are deleted; unknown roles have to change. Two neighbours in an
    illegal order need an edit, which can serve the next such pair as well.
    """
    costs, pairs, fixed = [0, 0], [0, 0], 0
    for at in range(len(turns) - 1, -1, -1):
        role, truncated = turns[at]
        fixed += TRUNCATED * truncated + CHANGE * (role not in ("s", "u", "a"))
        after = turns[at + 1][0] if at + 1 < len(turns) else ""
        clash = role in ("s", "u", "a") and after in ("s", "u", "a") and role + after not in LEGAL
        pairs.append(max(pairs[-1], clash + pairs[-2]))
        costs.append(fixed + CHANGE * pairs[-1])
    return costs[:0:-1]


def cheapest_edits(turns: list[tuple[str, bool]], entry: int, ends: dict[int, int]) -> tuple[int, int, list[str]]:
    """Cost, final state and edits of the cheapest repair that begins after ``entry``.

    ``turns`` are pairs of a role's initial and whether the text is truncated; ``ends`` gives
    the further cost of each state that the repair may end in.
    """
    least = least_costs(turns)
    bound = least[0]
    while True:
        failed: dict[tuple[int, int, int], int] = {}
        lacking = None
        edits, nodes, open_ = [], [], [iter([("", 0, entry, 0, bound)])]
        while open_:
            step = next(open_[-1], None)
            if step is None:
                open_.pop()
                if nodes:
                    at, state, inserted, left = nodes.pop()
                    failed[at, state, inserted] = left
                    edits.pop()
                continue
            edit, at, state, inserted, left = step
            needed = least[at] if at < len(turns) else ends.get(state)
            if needed is None:
                continue
            if needed > left:
                lacking = needed - left if lacking is None else min(lacking, needed - left)
                continue
            if at == len(turns):
                return bound - left, state, [*edits[1:], edit]
            if failed.get((at, state, inserted), -1) >= left:
                continue
            edits.append(edit)
            nodes.append((at, state, inserted, left))
            open_.append(choices(turns[at], at, state, inserted, left))
        bound += lacking


def choices(turn: tuple[str, bool], at: int, state: int, inserted: int, left: int) -> Iterator[tuple]:
    """The edits that are possible before or at a turn, by letter. More than two empty turns never help."""
    role, truncated = turn
    yield "D", at + 1, state, 0, left - DELETE
    if inserted < 2:
        yield "I", at, NEXT[state], inserted + 1, left - CHANGE
    if (state, role) in KEEP:
        yield "K", at + 1, KEEP[state, role], 0, left - TRUNCATED * truncated
    yield "R", at + 1, NEXT[state], 0, left - CHANGE - TRUNCATED * truncated


def crossings(turns: list[tuple[str, bool]]) -> Iterator[tuple[int, int, int, list[str]]]:
    """The cheapest repair of a segment for every state before and after it: ``(entry, exit, cost, edits)``."""
    count = len(turns)
    for entry in range(4):
        if entry in (START, SYSTEM):
            yield entry, entry, DELETE * count, ["D"] * count
        for last in (USER, ASSISTANT):
            cost, _, edits = cheapest_edits(turns, entry, {last: 0})
            yield entry, last, cost, edits
    opening = [(truncated, -at) for at, (role, truncated) in enumerate(turns) if role == "s"]
    if opening:
        truncated, at = min(opening)
        yield START, SYSTEM, DELETE * (count - 1) + truncated, ["D"] * -at + ["K"] + ["D"] * (count - 1 + at)


def by_turn(edits: list[str], entry: int, turns: list[tuple[str, bool]]) -> tuple[list[str], list[str]]:
    """The edits up to and with each turn, and the initials of the roles that these leave."""
    letters, roles, state, own, left = [], [], entry, "", ""
    for edit in edits:
        own += edit
        if edit != "D":
            state = KEEP[state, turns[len(letters)][0]] if edit == "K" else NEXT[state]
            left += " sua"[state]
        if edit != "I":
            letters.append(own)
            roles.append(left)
            own, left = "", ""
    return letters, roles


def solved(turns: DataFrame) -> DataFrame:
    """Repairs of all segments of ``turns (conv, segment, split, place, initial, truncated)``."""
    kind = turns.schema["conv"].dataType.simpleString()

    def rows_of(key: tuple, places: list[int], own: list[tuple[str, bool]]) -> Iterator[tuple]:
        conv, segment, split = key
        if split:
            found = list(crossings(own))
        else:
            cost, state, edits = cheapest_edits(own, START, ENDS)
            found = [(START, state, cost, edits)]
        spelled = sorted("".join(edits) for *_, edits in found)
        for entry, last, cost, edits in found:
            yield conv, segment, entry, last, cost, spelled.index("".join(edits)), places, *by_turn(edits, entry, own)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, places, own, out = None, [], [], []
        for batch in batches:
            convs, segments, splits, at, initials, truncated = (column.to_pylist() for column in batch.columns)
            for i, new in enumerate(zip(convs, segments, splits)):
                if new != key:
                    if own:
                        out += rows_of(key, places, own)
                    key, places, own = new, [], []
                places.append(at[i])
                own.append((initials[i], truncated[i]))
            if out:
                yield table(out)
                out = []
        if own:
            yield table(list(rows_of(key, places, own)))

    types = [turns.select("conv").limit(0).toArrow().schema.types[0], pa.int64(), pa.int32(), pa.int32(), pa.int64(),
             pa.int32(), pa.list_(pa.int64()), pa.list_(pa.string()), pa.list_(pa.string())]

    def table(out: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(column, t) for column, t in zip(zip(*out), types)],
                                          ["conv", "segment", "entry", "exit", "cost", "spelling", "places", "edits", "roles"])

    order = ["conv", "segment"]
    return (turns.select("conv", "segment", "split", "place", "initial", "truncated").repartition(*order)
            .sortWithinPartitions(*order, "place").mapInArrow(run, FOUND.format(kind=kind)))


def chain(found: pd.DataFrame) -> pd.DataFrame:
    """The cheapest chain through the segments of one conversation, a few numbers for each segment."""
    rest, best = dict(ENDS), []
    for segment, rows in sorted(found.groupby("segment"), key=lambda item: -item[0]):
        options: dict[int, tuple] = {}
        for row in rows.itertuples():
            if row.exit in rest:
                option = (row.cost + rest[row.exit], row.spelling, row.exit)
                options[row.entry] = min(options.get(row.entry, option), option)
        rest = {entry: cost for entry, (cost, _, _) in options.items()}
        best.append((segment, options))
    state, out = START, []
    for segment, options in reversed(best):
        out.append((segment, state, options[state][2]))
        state = options[state][2]
    return pd.DataFrame(out, columns=["segment", "entry", "exit"]).assign(conv=found["conv"].iloc[0])


def repair_turns(turns: DataFrame, conv_col: str = "conv_id") -> DataFrame:
    """Every turn of ``(conv, turn, role, text)`` with its fault and the edits that repair its conversation.

    Returns ``(conv, place, turn, role, text, fault, edits, roles)``; ``place`` orders the
    turns by number (missing ones first), role and text. ``edits`` ends with what happens to
    the turn itself (K keep, R other role, D delete) after an I for each empty turn inserted
    before it, and ``roles`` holds the initials of the turns that result. A conversation that needs empty turns at its
    end has one more row for these, without turn and text. The first fault counts: ``blank``, ``duplicate``
    (role and text of an earlier turn), ``truncated`` (does not end in ``.``, ``!`` or ``?``). Null text
    counts as empty; a null or unknown role has to change. Other columns are ignored.
    """
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    order = [F.col("conv"), F.col("turn").asc_nulls_first(), F.col("role"), F.col("text"), F.col("row")]
    rows = turns.select(F.col(conv_col).alias("conv"), F.col("turn").cast("long").alias("turn"), role.alias("role"),
                        text.alias("text"), F.monotonically_increasing_id().alias("row"))
    rows = (rows.repartitionByRange(*order).sortWithinPartitions(*order).drop("row")
            .withColumn("place", F.monotonically_increasing_id()))
    rows = tables.materialise(rows, "turns")
    looks = rows.select(
        "conv", "place", "role", F.sha2("text", 256).alias("digest"), F.substring("role", 1, 1).alias("initial"),
        (~F.col("text").rlike(r"[^\x20\x09-\x0D]")).alias("blank"),
        (~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z")).alias("truncated"))
    same = ["conv", "role", "digest"]
    repeated = (looks.filter("NOT blank").groupBy(*same).agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n"))
                .filter("n > 1").drop("n"))
    fault = (F.when(F.col("blank"), "blank").when(F.col("place") > F.col("first"), "duplicate")
             .when(F.col("truncated"), "truncated"))
    looks = tables.materialise(looks.join(repeated, same, "left").select(
        "conv", "place", "initial", "truncated", fault.alias("fault")), "turn-faults")
    sound = (looks.filter("fault IS NULL OR fault = 'truncated'")
             .withColumn("segment", F.shiftright("place", SEGMENT_BITS)))
    split = (sound.groupBy("conv").agg(F.min("segment").alias("low"), F.max("segment").alias("high"))
             .filter("low < high").select("conv", F.lit(True).alias("split")))
    sound = sound.join(split, "conv", "left").withColumn("split", F.coalesce("split", F.lit(False)))
    found = tables.materialise(solved(sound), "segment-repairs")
    kind = turns.schema[conv_col].dataType.simpleString()
    chosen = (found.join(split, "conv", "left_semi").select("conv", "segment", "entry", "exit", "cost", "spelling")
              .groupBy("conv").applyInPandas(chain, f"segment long, entry int, exit int, conv {kind}"))
    found = (found.join(split, "conv", "left_anti")
             .unionByName(found.join(chosen, ["conv", "segment", "entry", "exit"], "left_semi")))
    edits = found.select("conv", F.explode(F.arrays_zip("places", "edits", "roles")).alias("x")).select(
        "conv", "x.places", "x.edits", "x.roles").withColumnRenamed("places", "place")
    done = (rows.join(looks.select("conv", "place", "fault"), ["conv", "place"]).join(edits, ["conv", "place"], "left")
            .select("conv", "place", "turn", "role", "text", "fault", F.coalesce("edits", F.lit("D")).alias("edits"),
                    F.coalesce("roles", F.lit("")).alias("roles")))
    tails = F.create_map(*[F.lit(x) for pair in TAILS.items() for x in pair])
    ends = (found.groupBy("conv").agg(F.max_by("exit", "segment").alias("exit")).select("conv", tails[F.col("exit")].alias("roles"))
            .filter("roles != ''").select("conv", F.lit(LAST_PLACE).alias("place"), F.repeat(F.lit("I"), F.length("roles")).alias("edits"),
                                          "roles"))
    return done.unionByName(ends, allowMissingColumns=True).withColumnRenamed("conv", conv_col)


class Summary:
    """Figures of one conversation, gathered turn by turn."""

    def __init__(self) -> None:
        self.faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
        self.illegal = self.cost = self.numbers = 0
        self.before, self.lowest, self.highest = None, None, None
        self.audit: list[str] = []
        self.text, self.lines = hashlib.sha256(), 0

    def add(self, turn: int | None, role: str | None, text: str | None, fault: str | None, edits: str, roles: str) -> None:
        if role is not None:
            self.illegal += self.before is not None and self.before + role[:1] not in LEGAL
            self.before = role[:1]
        if turn is not None and turn != self.highest:
            self.lowest = turn if self.lowest is None else self.lowest
            self.highest = turn
            self.numbers += 1
        if fault:
            self.faults[fault] += 1
        self.cost += (DELETE * edits.count("D") + CHANGE * (edits.count("I") + edits.count("R"))
                      + TRUNCATED * (fault == "truncated" and "D" not in edits))
        self.audit.append(edits)
        for edit, initial in zip(edits.replace("D", ""), roles):
            name = role if edit == "K" else {"u": "user", "a": "assistant"}[initial]
            self.text.update(f"{chr(10) if self.lines else ''}{name}:{'' if edit == 'I' else text}".encode())
            self.lines += 1

    def row(self) -> tuple:
        gaps = self.highest - self.lowest + 1 - self.numbers if self.numbers else 0
        return gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit), self.text.hexdigest()


def summarise_repairs(repaired: DataFrame, conv_col: str = "conv_id") -> DataFrame:
    """One row per conversation of ``repair_turns``.

    ``gaps`` counts missing turn numbers, ``illegal`` neighbours whose roles may not follow each
    other, ``cost`` and ``audit`` describe the edits, and ``repaired_sha256`` is the digest of the
    repaired ``role:text`` lines. A digest needs the lines in order, so a conversation streams through one task, a
    batch at a time.
    """
    kind = repaired.schema[conv_col].dataType.simpleString()
    names = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]
    types = [repaired.select(conv_col).limit(0).toArrow().schema.types[0], *[pa.int64()] * 6, pa.string(), pa.string()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, summary, out = None, None, []
        for batch in batches:
            for conv, *turn in zip(*(column.to_pylist() for column in batch.columns)):
                if summary is None or conv != key:
                    if summary:
                        out.append((key, *summary.row()))
                    key, summary = conv, Summary()
                summary.add(*turn)
            if out:
                yield table(out)
                out = []
        if summary:
            yield table([(key, *summary.row())])

    def table(out: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(column, t) for column, t in zip(zip(*out), types)], ["conv", *names])

    columns = ", ".join(f"{name} {'long' if t == pa.int64() else 'string'}" for name, t in zip(names, types[1:]))
    return (repaired.repartition(conv_col).sortWithinPartitions(conv_col, "place")
            .select(conv_col, "turn", "role", "text", "fault", "edits", "roles")
            .mapInArrow(run, f"conv {kind}, {columns}").withColumnRenamed("conv", conv_col))
