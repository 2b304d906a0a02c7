"""Repair of conversations against a search over all edits; all turns are made up for these tests."""

import hashlib
import heapq
import random
from collections import defaultdict

import pytest

from fleetgrid.llm.dialogues import repair_turns, summarise_repairs

SCHEMA = "conv_id long, turn long, role string, text string, place long, kinds string, edit string"


def _cheapest(turns):
    """Cost, audit and lines of the cheapest repair, the ASCII-least first."""
    queue, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, at, last, lines = heapq.heappop(queue)
        if (at, last) in done:
            continue
        done.add((at, last))
        if at == len(turns) and last in ("", "a"):
            return cost, audit, lines
        role = "assistant" if last == "u" else "user"
        heapq.heappush(queue, (cost + 5, audit + "I", at, role[0], (*lines, f"{role}:")))
        if at < len(turns):
            was, text, fault = turns[at]
            heapq.heappush(queue, (cost + 2, audit + "D", at + 1, last, lines))
            if fault not in ("blank", "duplicate"):
                more = cost + 5 * (fault == "truncated")
                if was[:1] == role[0] or (last == "" and was[:1] == "s"):
                    heapq.heappush(queue, (more, audit + "K", at + 1, was[0], (*lines, f"{was}:{text}")))
                heapq.heappush(queue, (more + 1, audit + "R", at + 1, role[0], (*lines, f"{role}:{text}")))


def _expected(rows):
    conversations = defaultdict(list)
    for conversation, turn, role, text, *_ in rows:
        conversations[conversation].append((turn, role or "", text or ""))
    for conversation, turns in conversations.items():
        turns.sort(key=lambda t: (t[0] is not None, t[0] or 0, t[1].encode(), t[2].encode()))
        seen, faults = set(), []
        for _, role, text in turns:
            said = text.rstrip(" \t\n\v\f\r")
            faults.append("blank" if not said else "duplicate" if (role, text) in seen
                          else None if said[-1] in ".!?" else "truncated")
            seen.add((role, text))
        numbers = {t for t, _, _ in turns if t is not None}
        cost, audit, lines = _cheapest([(r, t, f) for (_, r, t), f in zip(turns, faults)])
        yield (conversation, max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
               faults.count("blank"), faults.count("duplicate"), faults.count("truncated"),
               sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:])),
               cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())


def _rows(n, seed):
    dice = random.Random(seed)
    roles = ["user", "assistant", "user", "assistant", "system", "tool", "", None]
    texts = ["Yes.", "No", "Why?", "", " \n", "é漢.", None, "long. " * 3000]
    return [(dice.choice([None, *range(9)]), dice.choice([None, *range(60)]), dice.choice(roles),
             dice.choice([*texts, f"{i}.", f"{i}!"]), 1, "x", "y") for i in range(n)]


@pytest.mark.parametrize("first_block", [1, 3, 64])
def test_repairs_are_the_cheapest_whatever_the_checkpoints(spark, first_block):
    rows = _rows(400, 4)
    got = summarise_repairs(repair_turns(spark.createDataFrame(rows, SCHEMA).repartition(4), first_block)).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(_expected(rows), key=repr)


def test_repaired_turns_are_whole(spark):
    rows = [(1, 0, "user", "Hello.", 1, "", ""), (1, 1, "user", "More?", 1, "", ""), (1, 3, "assistant", "", 1, "", "")]
    got = repair_turns(spark.createDataFrame(rows, SCHEMA)).select("turn", "was", "fault", "edit", "role", "text").collect()
    assert [tuple(r) for r in got] == [(0, "user", None, "K", "user", "Hello."), (1, "user", None, "R", "assistant", "More?"),
                                       (3, "assistant", "blank", "D", None, None)]


def test_no_conversations(spark):
    assert summarise_repairs(repair_turns(spark.createDataFrame([], SCHEMA))).count() == 0
