"""Conversation repair against a shortest-path search; all turns are made up for the tests."""

import hashlib
import heapq
import random
from collections import defaultdict

from batchwatch.llm import dialogues

STEPS = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}
NAMES = {"u": "user", "a": "assistant"}


def faults(rows):
    seen, found = set(), []
    for role, text in rows:
        shown = text.rstrip(" \t\n\x0b\f\r")
        found.append("blank" if not shown else "duplicate" if (role, text) in seen else "truncated" if shown[-1] not in ".!?" else "")
        seen.add((role, text))
    return found


def cheapest(rows):
    """Least cost, first audit and repaired turns, by a search over all edits."""
    marked, done = faults(rows), set()
    waiting = [(0, "", 0, "", ())]
    while True:
        cost, audit, i, last, out = heapq.heappop(waiting)
        if (i, last) in done:
            continue
        done.add((i, last))
        if i == len(rows) and last in ("", "a"):
            return cost, audit, out
        moves = [(5, "I", i, who, (name, "")) for who, name in NAMES.items()]
        if i < len(rows):
            heapq.heappush(waiting, (cost + 2, audit + "D", i + 1, last, out))
            role, text = rows[i]
            if marked[i] in ("", "truncated"):
                extra = 5 * (marked[i] == "truncated")
                moves += [(extra, "K", i + 1, role[:1], (role, text))]
                moves += [(extra + 1, "R", i + 1, who, (name, text)) for who, name in NAMES.items()]
        for more, letter, to, who, turn in moves:
            if (last, who) in STEPS:
                heapq.heappush(waiting, (cost + more, audit + letter, to, STEPS[last, who], (*out, turn)))


def made_up_turns():
    draw = random.Random(5)
    rows = []
    for conv in range(60):
        for turn in range(draw.choice([1, 2, 5, 9, 40])):
            role = draw.choice(["user", "assistant", "user", "assistant", "system", "tool", "", None])
            rows.append((conv, draw.choice([turn, turn, turn + 1, None]), role, draw.choice([f"Line {turn}.", "Same!", f"cut {turn}", " \n", None, ""])))
    return [*rows, *((None, i, "user", f"No {i}?") for i in range(3)), (500, 2, "user", "Twice."), (500, 2, "user", "Twice.")]


def test_repair_equals_a_search_over_all_edits(spark):
    rows = made_up_turns()
    turns = spark.createDataFrame([(*row, 0, "x") for row in rows], "conv_id long, turn long, role string, text string, place int, audit string")
    repaired, report = dialogues.repair(turns.repartition(3))
    sums = {r["conv_id"]: r["sha256"] for r in dialogues.digests(repaired).collect()}
    own = defaultdict(list)
    for conv, turn, role, text in rows:
        own[conv].append((turn is not None, turn or 0, " " if role is None else role, " " if text is None else text))
    found = {r["conv_id"]: r for r in report.collect()}
    assert set(found) == set(own)
    for conv, some in own.items():
        some.sort()
        spoken = [(role, text) for _, _, role, text in some]
        cost, audit, out = cheapest(spoken)
        r, marked = found[conv], faults(spoken)
        assert (r["cost"], r["audit"]) == (cost, audit)
        assert (r["blank"], r["duplicate"], r["truncated"]) == tuple(map(marked.count, ("blank", "duplicate", "truncated")))
        assert r["illegal"] == sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(spoken, spoken[1:], strict=False))
        numbers = {turn for known, turn, _, _ in some if known}
        assert r["gaps"] == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        lines = "\n".join(f"{role}:{text}" for role, text in out)
        assert sums.get(conv) == (hashlib.sha256(lines.encode()).hexdigest() if out else None)


def test_sound_conversations_stay_as_they_are(spark):
    rows = [(1, i, role, f"Turn {i}.") for i, role in enumerate(["system", *["user", "assistant"] * 300])]
    repaired, report = dialogues.repair(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert [(r["role"], r["text"]) for r in repaired.orderBy("place").collect()] == [row[2:] for row in rows]
    assert report.select("gaps", "illegal", "cost", "audit").first() == (0, 0, 0, "K" * 601)


def test_no_turns(spark):
    repaired, report = dialogues.repair(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert repaired.count() == report.count() == dialogues.digests(repaired).count() == 0
