"""Chat formatting with repair of the order of roles.

A legal conversation may open with one system turn and then alternates between user
and assistant, starting with the user. For every conversation dynamic programming over
that automaton finds the cheapest repair: join a turn with the one before it, give it
another role, or insert an empty turn. The repaired turns are then rendered with a
template.

Turns stream through a task in order. As soon as all surviving repairs agree on the
turns so far these are written out, so even an endless conversation needs little memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcast.llm import tables

ROLES = ("system", "user", "assistant")
START = 3
#: Roles that may follow each role, and the start of a conversation.
LEGAL = {START: (0, 1), 0: (1,), 1: (2,), 2: (1,)}
MERGE, RELABEL, INSERT = 1.0, 2.0, 3.0
TEMPLATE = "<|{role}|>\n{text}\n"
SCHEMA = "turn long, role string, text string, action string, rendered string"


def moves(role: int | None, state: int) -> list[tuple[float, int, str]]:
    """Ways to place a turn of ``role`` after ``state``: cost, the role it gets, and the action.

    Turns without a known role take whatever role costs least, for the price of a relabel.
    """
    found = []
    if state != START:
        found.append((MERGE + (0 if state == role else RELABEL), state, "merge"))
    for new in LEGAL[state]:
        relabel = 0 if new == role else RELABEL
        found.append((relabel, new, "relabel" if relabel else "keep"))
        for after in LEGAL[new]:
            relabel = 0 if after == role else RELABEL
            found.append((INSERT + relabel, after, f"insert {ROLES[new]}" + (", relabel" if relabel else "")))
    return found


PLACES = {(role, state): moves(role, state) for role in (None, 0, 1, 2) for state in (0, 1, 2, START)}


class Repair:
    """The cheapest repairs of a conversation so far, one for each role it may end in."""

    def __init__(self) -> None:
        self.costs = {START: 0.0}
        self.turns: list[tuple] = []
        self.back: list[dict[int, tuple[int, str]]] = []

    def add(self, turn: tuple, role: int | None) -> list[tuple]:
        """Take the next turn; returns turns ``(turn, role, action)`` that are settled."""
        best: dict[int, tuple[float, int, str]] = {}
        for state in sorted(self.costs):
            for cost, new, action in PLACES[role, state]:
                total = self.costs[state] + cost
                if new not in best or total < best[new][0]:
                    best[new] = (total, state, action)
        low = min(cost for cost, _, _ in best.values())
        self.costs = {new: cost - low for new, (cost, _, _) in best.items()}
        self.turns.append(turn)
        self.back.append({new: (state, action) for new, (_, state, action) in best.items()})
        return self.settle() if len(self.turns) % 64 == 0 else []

    def settle(self) -> list[tuple]:
        alive = set(self.costs)
        for i in range(len(self.back) - 1, 0, -1):
            alive = {self.back[i][state][0] for state in alive}
            if len(alive) == 1:
                return self.release(i, alive.pop())
        return []

    def release(self, count: int, state: int) -> list[tuple]:
        out = []
        for i in range(count - 1, -1, -1):
            before, action = self.back[i][state]
            out.append((self.turns[i], state, action))
            state = before
        del self.turns[:count], self.back[:count]
        return out[::-1]

    def end(self) -> list[tuple]:
        return self.release(len(self.turns), min(self.costs, key=lambda state: (self.costs[state], state == 0, state)))


def render(role: int, text: str, action: str, template: str) -> str:
    """What a turn adds to the rendered conversation, up to the end of its text.

    An inserted empty turn comes before it; a merged text begins on a new line.
    """
    if action == "merge":
        return f"\n{text}"
    empty = template.format(role=action.split()[1].rstrip(","), text="") if action.startswith("insert") else ""
    return empty + template.partition("{text}")[0].format(role=ROLES[role]) + text


def ending(role: str, template: str) -> str:
    """What closes a turn of ``role`` once no other is merged with it."""
    return template.partition("{text}")[2].format(role=role)


def format_chats(turns: DataFrame, conv_col: str = "conv_id", template: str = TEMPLATE) -> DataFrame:
    """Repair and render conversations given as rows ``(conv, turn, role, text)``.

    One row per input turn, with its final ``role``, the ``action`` taken, and ``rendered``;
    joined in order of ``position`` these give the whole conversation. Turns are ordered by
    ``turn`` (missing numbers last), then role and text, so repeated numbers have a fixed
    order. Null text counts as empty. Unknown roles are relabelled. A row without a
    conversation id is a conversation of its own. Other columns are ignored.
    """
    kind = turns.schema[conv_col].dataType.simpleString()
    alone = F.when(F.col(conv_col).isNull(), F.monotonically_increasing_id())
    rows = turns.select(F.col(conv_col).alias("conv"), alone.alias("alone"), F.col("turn").cast("long").alias("turn"),
                        F.lower(F.trim("role")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.repartition("conv", "alone").sortWithinPartitions("conv", "alone", F.col("turn").asc_nulls_last(),
                                                                  "role", "text")

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state, position, out, waiting = None, None, 0, [], None

        def write(settled: list[tuple], last: bool = False) -> None:
            """Pass turns on; the latest one waits until the next shows whether it is complete."""
            nonlocal position, waiting
            for (conv, turn, text), role, action in settled:
                if waiting:
                    out.append((*waiting[:-1], waiting[-1] + ("" if action == "merge" else ending(waiting[3], template))))
                waiting = (conv, position, turn, ROLES[role], text, action, render(role, text, action, template))
                position += 1
            if last and waiting:
                out.append((*waiting[:-1], waiting[-1] + ending(waiting[3], template)))
                waiting = None

        for batch in batches:
            convs, alones, numbers, roles, texts = (column.to_pylist() for column in batch.columns)
            for conv, one, number, role, text in zip(convs, alones, numbers, roles, texts):
                if state is None or (conv, one) != current:
                    if state:
                        write(state.end(), last=True)
                    current, state, position = (conv, one), Repair(), 0
                write(state.add((conv, number, text), ROLES.index(role) if role in ROLES else None))
            if out:
                yield rows_of(out)
                out = []
        if state:
            write(state.end(), last=True)
            yield rows_of(out)

    types = [turns.select(conv_col).limit(0).toArrow().schema.types[0], pa.int64(), pa.int64(), *[pa.string()] * 4]

    def rows_of(out: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)],
                                          ["conv", "position", "turn", "role", "text", "action", "rendered"])

    return rows.mapInArrow(repair, f"conv {kind}, position long, {SCHEMA}").withColumnRenamed("conv", conv_col)


def chat_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every turn of the ``conversations`` table, repaired and rendered."""
    return format_chats(tables.read(spark, data_dir, "conversations"))
