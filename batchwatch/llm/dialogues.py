"""Repair the structure of conversations with the cheapest edits.

A sound conversation is empty, or has an optional system turn and then user and
assistant turns in alternation, the assistant's last.  Each turn may be kept,
given to the other speaker, or deleted, and empty turns may be inserted.

What the rest of a conversation costs depends only on who spoke last: four
numbers.  As their differences are bounded, few such vectors exist up to a
constant, so tables can say how every block of ``BLOCK`` turns changes each of
them (the method of the four Russians).  A conversation is read backward block
by block through these tables; each block is then expanded, backward again, to
choose its edits in reading order, ties included.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache, lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchwatch.llm.components import stored
from batchwatch.operators.batching import number_rows

BLOCK = 4
DELETE, RENAME, INSERT, CUT_OFF = 2, 1, 5, 5
"""Costs of the edits, and of leaving a turn in that breaks off."""

INITIALS = "sua"
FINE, BROKEN, BLANK, DUPLICATE = range(4)
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = (USER, USER, ASSISTANT, USER)
"""Who speaks next in each state, if it is not the system."""
KEPT = {(0, START): SYSTEM, (1, START): USER, (1, SYSTEM): USER, (1, ASSISTANT): USER, (2, USER): ASSISTANT}
"""State after a turn that is kept, by its initial and the state before it."""
AUDIT = str.maketrans("uaUA", "IIRR")
"""Plans tell speakers apart: u, a are inserted turns and U, A renamed ones."""


def with_inserts(costs: list[int]) -> tuple[int, ...]:
    """Costs of the four states when turns may be inserted first."""
    start, system, user, assistant = costs
    user, assistant = min(user, assistant + INSERT), min(assistant, user + INSERT)
    return min(start, user + INSERT), min(system, user + INSERT), user, assistant


def edits(code: int, state: int) -> Iterator[tuple[str, int, int]]:
    """Ways to treat one turn: letter, cost and the state after it."""
    fault, initial = divmod(code, 4)
    yield "D", DELETE, state
    if fault in (FINE, BROKEN):
        extra = CUT_OFF if fault == BROKEN else 0
        if (initial, state) in KEPT:
            yield "K", extra, KEPT[initial, state]
        yield "U" if NEXT[state] == USER else "A", extra + RENAME, NEXT[state]


def before(code: int, after: tuple[int, ...]) -> tuple[int, ...]:
    """Costs from in front of a turn, given those from behind it."""
    return with_inserts([min(cost + after[to] for _, cost, to in edits(code, state)) for state in range(4)])


END = with_inserts([0, 99, 99, 0])


@cache
def block_tables() -> tuple[list[tuple[int, ...]], list[np.ndarray], list[np.ndarray]]:
    """Normalised cost vectors, and per block length how each block changes them.

    Entry [b][v] of the tables is the vector in front of block ``b``, or the
    cost to add to it, when vector ``v`` lies behind.  A block's number is its
    turns' codes read as hexadecimal digits.
    """
    vectors, numbers, steps = [END], {END: 0}, []
    for vector in vectors:  # grows while new vectors appear
        row = []
        for code in range(16):
            found = before(code, vector)
            least = min(found)
            found = tuple(c - least for c in found)
            if found not in numbers:
                numbers[found] = len(vectors)
                vectors.append(found)
            row.append((numbers[found], least))
        steps.append(row)
    one = np.array(steps).transpose(2, 1, 0)
    moves, costs = [np.arange(len(vectors))[None], one[0]], [np.zeros((1, len(vectors)), int), one[1]]
    for _ in range(1, BLOCK):
        behind, paid = moves[-1], costs[-1]
        moves.append(one[0][:, behind].reshape(-1, len(vectors)))
        costs.append((one[1][:, behind] + paid).reshape(-1, len(vectors)))
    return vectors, moves, costs


@lru_cache(1 << 18)
def expand(block: str, behind: int, state: int) -> tuple[tuple[str, ...], int]:
    """Plan of each turn of a block, and the state after it.

    Of the cheapest edits, those whose audit letters come first in ASCII.
    """
    costs = [block_tables()[0][behind]]
    for code in reversed(block):
        costs.append(before(int(code, 16), costs[-1]))
    plans = []
    for code, here, after in zip(block, costs[::-1], costs[-2::-1], strict=False):
        plan, chosen = "", None
        while chosen is None:
            best = {letter: to for letter, cost, to in edits(int(code, 16), state) if cost + after[to] == here[state]}
            if "D" not in best and here[state] == INSERT + here[NEXT[state]]:
                plan, state = plan + "ua"[NEXT[state] - USER], NEXT[state]
            else:
                chosen = min(best, key=lambda letter: letter.translate(AUDIT))
        plans.append(plan + chosen)
        state = best[chosen]
    return tuple(plans), state


def plan_edits(codes: str) -> tuple[int, list[str]]:
    """Least cost of repairing a conversation, and the plan of each of its turns.

    ``codes`` has a hexadecimal digit per turn: four times its fault plus the
    place of its role's initial in "sua" (3 for any other).
    """
    _, moves, costs = block_tables()
    head = len(codes) % BLOCK
    cuts = [*([0] if head else []), *range(head, len(codes), BLOCK)]
    blocks = [codes[a:b] for a, b in zip(cuts, [*cuts[1:], len(codes)], strict=True)]
    behind, total = [0], 0
    for block in reversed(blocks):
        number = int(block, 16)
        total += int(costs[len(block)][number, behind[-1]])
        behind.append(int(moves[len(block)][number, behind[-1]]))
    total += block_tables()[0][behind.pop()][START]
    plans, state = [], START
    for block in blocks:
        found, state = expand(block, behind.pop(), state)
        plans += found
    while state not in (START, ASSISTANT):
        plans[-1] += "ua"[NEXT[state] - USER]
        state = NEXT[state]
    return total, plans


def illegal_pairs(codes: str) -> int:
    """Neighbouring turns whose speakers may not follow each other."""
    who = [int(code, 16) % 4 for code in codes]
    return sum(pair not in ((0, 1), (1, 2), (2, 1)) for pair in zip(who, who[1:], strict=False))


REPORT = "blank long, duplicate long, truncated long, illegal long, cost long, audit string, plans array<string>"


def _report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for codes in batch.column("codes").to_pylist():
            cost, plans = plan_edits(codes)
            count = lambda fault: sum(codes.count(f"{4 * fault + i:x}") for i in range(4))
            rows.append((count(BLANK), count(DUPLICATE), count(BROKEN), illegal_pairs(codes), cost, "".join(plans).translate(AUDIT), plans))
        names = [field.split()[0] for field in REPORT.split(", ")]
        kinds = [*[pa.int64()] * 5, pa.string(), pa.list_(pa.string())]
        columns = [pa.array([row[i] for row in rows], kind) for i, kind in enumerate(kinds)]
        yield pa.RecordBatch.from_arrays([batch.column("conv_id"), batch.column("first"), *columns], names=["conv_id", "first", *names])


def repair(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Repaired turns of all conversations, and a report on each conversation.

    ``turns`` has conv_id, turn, role and text; other columns are not read.
    Turns are ordered by number, null first, then by role and text.  A null
    role or text counts as one space, and a null conv_id is a conversation of
    its own.  A turn is *blank* without a character other than ASCII white
    space, else a *duplicate* if its role and text occurred earlier, else
    *truncated* if its last such character is none of ``.!?``.  Blank turns and
    duplicates are always deleted.

    The first table has conv_id, ``place`` (long, ascending), role and text.
    The second has conv_id, ``gaps`` (numbers missing between the least and the
    greatest turn), the counts ``blank``, ``duplicate``, ``truncated`` and
    ``illegal`` (neighbours that may not follow each other), ``cost`` and
    ``audit``: one letter per edit, Keep, Rename, Delete or Insert.  An empty
    table gives two empty ones.

    Turns are sorted in ranges, so one conversation may spread over many tasks;
    only its codes, a digit per turn, come together in one row.
    """
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    # The order of texts is settled by their beginnings, so sort keys stay short.
    whose = F.coalesce(F.concat(F.lit("+"), F.col("conv_id").cast("string")), F.lit("-"))
    said = F.md5(F.concat_ws("\0", whose, F.length("role").cast("string"), "role", "text").cast("binary"))
    rows = rows.withColumns({"_start": F.substring("text", 1, 64), "_said": said})
    rows = number_rows(rows, ["conv_id", "turn", "role", "_start", "_said"], "place").drop("_start")

    earliest = rows.groupBy("_said").agg(F.min("place").alias("_earliest"), F.count("*").alias("_n")).where("_n > 1").drop("_n")
    trimmed = F.rtrim("text", F.lit(" \t\n\x0b\f\r"))
    seen = rows.select("conv_id", "turn", "place", "_said", F.substring("role", 1, 1).alias("initial"), F.right(trimmed, F.lit(1)).alias("last"))
    fault = (
        F.when(F.col("last") == "", BLANK).when(F.col("place") > F.col("_earliest"), DUPLICATE)
        .when(~F.col("last").isin(".", "!", "?"), BROKEN).otherwise(FINE)
    )
    who = F.when(F.col("initial") == "", 3).otherwise(F.coalesce(F.nullif(F.instr(F.lit(INITIALS), F.col("initial")), F.lit(0)) - 1, F.lit(3)))
    coded = seen.join(earliest, "_said", "left").select("conv_id", "turn", "place", F.lower(F.hex(fault * 4 + who)).alias("code"))
    grouped = coded.groupBy("conv_id").agg(
        F.min("place").alias("first"), F.array_join(F.array_sort(F.collect_list(F.struct("place", "code")))["code"], "").alias("codes")
    )
    id_type = turns.schema["conv_id"].dataType.simpleString()
    report = stored(grouped.mapInArrow(_report, f"conv_id {id_type}, first long, {REPORT}"), "conversation-plans")

    each = report.select("first", F.posexplode("plans").alias("at", "plan")).select((F.col("first") + F.col("at")).alias("place"), "plan")
    letters = rows.join(each, "place").select("conv_id", "place", "role", "text", F.posexplode(F.split("plan", "")).alias("part", "letter"))
    role = F.when(F.lower("letter") == "u", "user").when(F.lower("letter") == "a", "assistant").otherwise(F.col("role"))
    repaired = letters.where("letter <> 'D'").select(
        "conv_id", (F.col("place") * 8 + F.col("part")).alias("place"), role.alias("role"),
        F.when(F.col("letter").isin("u", "a"), "").otherwise(F.col("text")).alias("text"),
    )
    numbers = rows.groupBy("conv_id").agg((F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")).alias("gaps")).withColumnRenamed("conv_id", "_id")
    report = report.join(numbers, report["conv_id"].eqNullSafe(F.col("_id")))
    return repaired, report.select("conv_id", F.coalesce("gaps", F.lit(0)).cast("long").alias("gaps"), "blank", "duplicate", "truncated", "illegal", "cost", "audit")


def digests(turns: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's lines ``role:text``, joined by line ends.

    ``turns`` has conv_id, place, role and text.  Texts stream through in
    order, so a long conversation takes time but no memory.
    """
    id_type = turns.schema["conv_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, state = None, None
        result = lambda: pa.RecordBatch.from_arrays([pa.array([own], kind), pa.array([state.hexdigest()])], names=["conv_id", "sha256"])
        for batch in batches:
            kind = batch.column(0).type
            for conv_id, line in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                if state is None or conv_id != own:
                    if state is not None:
                        yield result()
                    own, state = conv_id, hashlib.sha256()
                else:
                    state.update(b"\n")
                state.update(line.encode())
        if state is not None:
            yield result()

    ordered = turns.select("conv_id", F.concat("role", F.lit(":"), "text").alias("line"), "place").repartition("conv_id").sortWithinPartitions("conv_id", "place")
    return ordered.select("conv_id", "line").mapInArrow(run, f"conv_id {id_type}, sha256 string")
