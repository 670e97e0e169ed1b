"""Repair the structure of conversations at the least cost.

A good conversation may open with a system turn; after that, user and assistant
take turns and the assistant has the last word.  Turns can be kept, given to
the other role, deleted, or inserted without text, each at a price, and the
cheapest edits are a shortest path through a lattice: one layer for each turn,
with a node for what may follow.

An auction finds it.  Every node has a price, no more than the cost of any arc
out of it plus the price at its other end.  A path grows along arcs that make
this an equality; where there is none, the last node raises its price and
leaves the path.  Starting from the last layer, each path soon meets nodes that
are settled.  In the end prices are the costs left to pay, arcs that make the
equality are those of all cheapest repairs, and the first of these in
alphabetical order is traced.

Turns are sorted over the whole cluster and cut into segments, so a very long
conversation keeps many tasks busy.  One place sees only a letter for each of its
turns.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from pooltrace.llm.common import small_batches, stored

KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 3, 4, 3, 3
SEGMENT_TURNS, SEGMENT_CHARS = 512, 1 << 20
HEAD_CHARS = 100

SPACE, STOPS = " \t\n\v\f\r", ".!?"
ROLES = {"u": "user", "a": "assistant"}
INITIALS, FAULTS = "sua-", ("", "blank", "duplicate", "truncated")
GOOD_PAIRS = {"su", "ua", "au"}

# What may follow: anything, the first user turn, an assistant turn, or a user turn or the end.
NEXT = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
LAST = (0, 3)

SEGMENTS = "key string, part int, number int, codes string, roles array<string>, texts array<string>"
COUNTED = ("blank", "duplicate", "truncated", "illegal", "cost")
REPAIR = StructType([StructField(name, LongType()) for name in COUNTED])
REPAIR = REPAIR.add("audit", "string").add("plans", ArrayType(StringType()))
TURNS = ArrayType(StructType().add("role", "string").add("text", "string"))


def _code(role: str, text: str, repeated: bool) -> str:
    """One letter for the initial of a role and the first fault of a turn."""
    rest = text.rstrip(SPACE)
    fault = 1 if not rest else 2 if repeated else 3 if rest[-1] not in STOPS else 0
    return chr(65 + 4 * "sua".find(role[:1] or "-") % 16 + fault)


def _arcs(code: str | None, state: int) -> list[tuple[str, int, int, int]]:
    """Edits that lead on from a node: letter, cost, turns used up and next state.

    Small letters insert a turn of that role and capital ones give a turn to it.
    """
    arcs = [(role, INSERT, 0, NEXT[state][role]) for role in ROLES if role in NEXT[state]]
    if code is None:
        return arcs
    initial, fault = divmod(ord(code) - 65, 4)
    arcs.append(("D", DELETE, 1, state))
    if FAULTS[fault] not in ("blank", "duplicate"):
        extra = TRUNCATED if FAULTS[fault] == "truncated" else 0
        if INITIALS[initial] in NEXT[state]:
            arcs.append(("K", KEEP + extra, 1, NEXT[state][INITIALS[initial]]))
        arcs += [(role.upper(), REROLE + extra, 1, NEXT[state][role]) for role in ROLES if role in NEXT[state]]
    return arcs


_LETTERS = {"u": "I", "a": "I", "U": "R", "A": "R", "D": "D", "K": "K"}
_ARCS = {code: [_arcs(code, state) for state in range(4)] for code in [None, *map(chr, range(65, 81))]}


def prices(codes: str) -> list[list[int]]:
    """What it costs to repair a conversation from each of its turns and states on."""
    count = len(codes)
    price = [[0] * 4 for _ in range(count + 1)]
    settled = [[False] * 4 for _ in range(count + 1)]
    for state in LAST:
        settled[count][state] = True
    for layer in range(count, -1, -1):
        for state in range(4):
            path = [] if settled[layer][state] else [(layer, state)]
            while path:
                turn, at = path[-1]
                arcs = _ARCS[codes[turn] if turn < count else None][at]
                least, next_turn, following = min((cost + price[turn + used][to], turn + used, to) for _, cost, used, to in arcs)
                if price[turn][at] < least:
                    price[turn][at] = least
                    if len(path) > 1:
                        path.pop()
                elif settled[next_turn][following]:
                    for turn, at in path:
                        settled[turn][at] = True
                    break
                else:
                    path.append((next_turn, following))
    return price


def cheapest_plan(codes: str) -> tuple[int, str]:
    """Cost of the best repair and its edits, by the letters of ``_arcs``.

    Of equally cheap repairs, the one whose edits come first by their initials.
    """
    price, count = prices(codes), len(codes)
    turn, reached, steps = 0, {0: None}, []
    while not (turn == count and any(price[turn][state] == 0 for state in reached)):
        found: dict[str, dict[int, tuple[int, str]]] = {}
        for state in reached:
            for letter, cost, used, to in _ARCS[codes[turn] if turn < count else None][state]:
                if price[turn][state] == cost + price[turn + used][to]:
                    found.setdefault(_LETTERS[letter], {}).setdefault(to, (state, letter))
        first = min(found)
        reached = found[first]
        steps.append(reached)
        turn += first != "I"
    state, plan = next(s for s in reached if price[turn][s] == 0), []
    for step in reversed(steps):
        state, letter = step[state]
        plan.append(letter)
    return price[0][0], "".join(reversed(plan))


def _cut(plan: str, sizes: list[int]) -> list[str]:
    """The plan of each segment; the last one also takes what follows its last turn."""
    plans, start, at = [], 0, 0
    for size in sizes:
        while size:
            size -= plan[at] not in ROLES
            at += 1
        plans.append(plan[start:at])
        start = at
    plans[-1] += plan[start:]
    return plans


def _repair(segments: list[str]) -> tuple:
    codes = "".join(segments)
    numbers = np.frombuffer(codes.encode(), np.uint8) - 65
    faults = np.bincount(numbers % 4, minlength=4).tolist()
    initials = "".join(INITIALS[i] for i in (numbers // 4).tolist())
    illegal = sum(a + b not in GOOD_PAIRS for a, b in zip(initials, initials[1:]))
    cost, plan = cheapest_plan(codes)
    return *faults[1:], illegal, cost, "".join(map(_LETTERS.get, plan)), _cut(plan, list(map(len, segments)))


def _segments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Sorted turns as segments of bounded size."""
    names = [part.split()[0] for part in SEGMENTS.split(", ")]
    key, before, number, size = None, None, 0, 0
    codes, roles, texts = [], [], []
    part = 0
    for batch in batches:
        done = []
        for row in batch.itertuples(index=False):
            if codes and (row.key != key or len(codes) == SEGMENT_TURNS or size > SEGMENT_CHARS):
                done.append((key, part, number, "".join(codes), roles, texts))
                codes, roles, texts, size, number = [], [], [], 0, number + 1
            this = row.key, row.turn, row.role, row.text
            codes.append(_code(row.role, row.text, row.later or this == before))
            roles.append(row.role)
            texts.append(row.text)
            key, part, before, size = row.key, row.part, this, size + len(row.text)
        yield pd.DataFrame(done, columns=names)
    if codes:
        yield pd.DataFrame([(key, part, number, "".join(codes), roles, texts)], columns=names)


def _repaired(roles: list[str], texts: list[str], plan: str) -> list[dict]:
    """The turns of a segment after its edits."""
    turns, rows = [], zip(roles, texts)
    for letter in plan:
        role, text = (ROLES[letter], "") if letter in ROLES else next(rows)
        if letter != "D":
            turns.append({"role": ROLES.get(letter.lower(), role), "text": text})
    return turns


@F.pandas_udf(TURNS)
def _repaired_turns(roles: pd.Series, texts: pd.Series, plans: pd.Series) -> pd.Series:
    return pd.Series([_repaired(*row) for row in zip(roles, texts, plans)], dtype=object)


@F.pandas_udf(REPAIR)
def _repairs(segments: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([_repair([s["codes"] for s in row]) for row in segments], columns=REPAIR.names)


def repaired_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Repairs and repaired turns of ``turns(conv_id, turn, role, text)``.

    The first table has a row per conversation: ``conv_id``, the number of turn
    numbers missing (``gaps``), of ``blank``, ``duplicate`` and ``truncated``
    turns by their first fault, of neighbours whose roles do not follow each
    other (``illegal``), and the ``cost`` and ``audit`` of the repair.  The
    second has ``conv_id, part, number, turns``: pieces of every conversation
    in the order of ``part, number``, each with its repaired turns.

    Turns are taken in the order of their numbers, those without a number
    first, and equal numbers by role and text.  A null role or text counts as
    empty; rows without a ``conv_id`` are one conversation.
    """
    small_batches(turns.sparkSession)
    key = F.coalesce(F.concat(F.lit("="), F.col("conv_id").cast("string")), F.lit(""))
    rows = turns.select(
        key.alias("key"), F.col("turn").cast("long").alias("turn"), *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")]
    )
    message = F.xxhash64("role", "text").alias("message")
    place = F.struct(F.col("turn").isNotNull().alias("numbered"), "turn")
    said = rows.groupBy("key", message).agg(F.count(F.lit(1)).alias("n"), F.min(place).alias("first")).filter("n > 1")
    order = ["key", F.asc_nulls_first("turn"), "role", "head"]
    marked = (
        rows.withColumn("message", message)
        .join(said.select("key", "message", "first"), ["key", "message"], "left")
        .withColumn("later", F.coalesce(place != F.col("first"), F.lit(False)))
        .select("key", F.col("turn"), "role", "text", "later", F.substring("text", 1, HEAD_CHARS).alias("head"))
    )
    ordered = marked.repartitionByRange(*order).sortWithinPartitions(*order, "text").drop("head")
    # As text, a turn number stays exact beside nulls.
    ordered = ordered.withColumn("turn", F.col("turn").cast("string")).withColumn("part", F.spark_partition_id())
    segments = stored(ordered.mapInPandas(_segments, SEGMENTS), "conversation-segments")

    pieces = F.sort_array(F.collect_list(F.struct("part", "number", "codes")))
    repairs = stored(
        segments.groupBy("key").agg(pieces.alias("pieces")).select("key", "pieces", _repairs("pieces").alias("repair")),
        "conversation-repairs",
    )
    counts = rows.groupBy("key").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps")
    )
    conv_id = F.when(F.col("key") != "", F.substring("key", 2, 2**31 - 1)).cast(turns.schema["conv_id"].dataType).alias("conv_id")
    report = repairs.join(counts, "key").select(conv_id, "gaps", "repair.*").drop("plans")
    plans = repairs.select("key", F.explode(F.arrays_zip("pieces", "repair.plans")).alias("of")).select(
        "key", "of.pieces.part", "of.pieces.number", F.col("of.plans").alias("plan")
    )
    repaired = segments.join(plans, ["key", "part", "number"]).select(
        conv_id, "part", "number", _repaired_turns("roles", "texts", "plan").alias("turns")
    )
    return report, repaired


def _digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    current, digest = None, None
    for batch in batches:
        done = []
        for conv_id, lines in zip(batch["conv_id"], batch["lines"]):
            if digest is None or conv_id != current:
                if digest is not None:
                    done.append((current, digest.hexdigest()))
                current, digest, between = conv_id, hashlib.sha256(), ""
            if lines is not None:
                digest.update((between + lines).encode("utf-8", "replace"))
                between = "\n"
        yield pd.DataFrame(done, columns=["conv_id", "repaired_sha256"])
    if digest is not None:
        yield pd.DataFrame([(current, digest.hexdigest())], columns=["conv_id", "repaired_sha256"])


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """``conv_id, repaired_sha256``: digest of each conversation's ``role:text`` lines."""
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit(":"), t["text"])), "\n")
    rows = repaired.select(
        F.col("conv_id").cast("string"), "part", "number", F.when(F.size("turns") > 0, lines).alias("lines")
    )
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "part", "number")
    found = ordered.select("conv_id", "lines").mapInPandas(_digests, "conv_id string, repaired_sha256 string")
    return found.withColumn("conv_id", F.col("conv_id").cast(repaired.schema["conv_id"].dataType))
