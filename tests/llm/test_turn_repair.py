"""Repair of conversations against a plain search over all edits."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict
from functools import cache

import pytest

from tripcast.llm import turn_repair
from tripcast.llm.turn_repair import repair_turns, summarise_repairs

SCHEMA = "conv_id long, turn long, role string, text string, place int"
FOLLOWS = {"": "u", "s": "u", "u": "a", "a": "u"}


def plain_repair(rows):
    """Figures of one conversation, from the best of all edits of every rest of it."""
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "", r[2] or ""))
    seen, faults = set(), []
    for _, role, text in rows:
        text = text or ""
        bare = re.sub(r"[\x20\x09-\x0D]", "", text)
        faults.append("blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else "")
        seen.add((role, text))

    @cache
    def best(at, last, inserted):
        options = []
        if at == len(rows) and last in ("", "a"):
            options.append((0, "", ()))
        if inserted < 2:
            cost, audit, lines = best(at, FOLLOWS[last], inserted + 1)
            options.append((cost + 2, "I" + audit, ((FOLLOWS[last], None), *lines)))
        if at < len(rows):
            cost, audit, lines = best(at + 1, last, 0)
            options.append((cost + 3, "D" + audit, lines))
            if faults[at] in ("", "truncated"):
                extra, initial = faults[at] == "truncated", (rows[at][1] or "")[:1]
                if initial == FOLLOWS[last] or (initial, last) == ("s", ""):
                    cost, audit, lines = best(at + 1, initial, 0)
                    options.append((cost + extra, "K" + audit, ((rows[at][1], rows[at][2]), *lines)))
                cost, audit, lines = best(at + 1, FOLLOWS[last], 0)
                options.append((cost + 2 + extra, "R" + audit, ((FOLLOWS[last], rows[at][2]), *lines)))
        return min(options, default=(10 ** 9, "", ()), key=lambda option: option[:2])

    cost, audit, lines = best(0, "", 0)
    text = "\n".join(f"{ {'u': 'user', 'a': 'assistant'}.get(role, role)}:{text or ''}" for role, text in lines)
    turns = {r[0] for r in rows} - {None}
    initials = [(r[1] or "")[:1] for r in rows]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    return (max(turns) - min(turns) + 1 - len(turns) if turns else 0, *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
            illegal, cost, audit, hashlib.sha256(text.encode()).hexdigest())


def made_up_turns(seed: int, conversations: int, longest: int) -> list[tuple]:
    """Chat turns invented for the test, many of them faulty."""
    draw = random.Random(seed)
    return [(conv, draw.choice([None, turn, turn, turn, turn, turn + 1]),
             draw.choice(["user", "assistant", "user", "assistant", "system", None, "tool"]),
             draw.choice(["", None, " \n", "yes.", "no", f"why {turn}?", f"so {turn}", f"well {turn}. \t", "é!"]), 5)
            for conv in range(conversations) for turn in range(draw.randrange(1, longest))]


@pytest.mark.parametrize("bits, longest", [(10, 12), (2, 30)])
def test_repairs_match_a_plain_search(spark, monkeypatch, bits, longest):
    monkeypatch.setattr(turn_repair, "SEGMENT_BITS", bits)
    rows = made_up_turns(bits, 150, longest)
    convs = defaultdict(list)
    for conv, turn, role, text, _ in rows:
        convs[conv].append((turn, role, text))
    found = summarise_repairs(repair_turns(spark.createDataFrame(rows, SCHEMA).repartition(4)))
    assert found.columns == ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]
    got = {conv: tuple(rest) for conv, *rest in found.collect()}
    for conv, turns in convs.items():
        assert got[conv] == plain_repair(turns), turns
    assert got.keys() == convs.keys()


def test_long_conversation_of_one_role(spark):
    rows = [(1, i, "user", f"made up {i}.", 0) for i in range(3000)]
    (row,) = summarise_repairs(repair_turns(spark.createDataFrame(rows, SCHEMA))).collect()
    assert row.illegal == 2999 and row.cost == 3000 and len(row.audit.replace("I", "")) == 3000


def test_no_turns(spark):
    assert summarise_repairs(repair_turns(spark.createDataFrame([], SCHEMA))).count() == 0
