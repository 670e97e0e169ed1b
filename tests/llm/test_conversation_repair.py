"""Repairs against a search through all edits.  The turns are made up for the test."""

import hashlib
import itertools
import random
import re
from functools import cache

from pooltrace.llm.conversation_repair import cheapest_plan, conversation_digests, repaired_conversations
from tests.llm.documents import no_documents

GOOD = re.compile(r"(s?(ua)+)?")


def _faults(turns):
    seen, found = set(), []
    for role, text in turns:
        rest = text.strip(" \t\n\v\f\r")
        found.append("blank" if not rest else "duplicate" if (role, text) in seen else "" if rest[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return found


def _best(turns):
    """Cheapest repair, taking the first by its edits: cost, edits and the turns left."""
    faults = _faults(turns)

    @cache
    def after(i, roles):  # all that matters of the roles so far is how they end
        options = []
        if i == len(turns) and GOOD.fullmatch(roles):
            options.append((0, "", ()))
        if len(roles) < 2 * len(turns) + 4:
            for role in ("user", "assistant"):
                grown = roles + role[0]
                if GOOD.match(grown + "a" * (role == "user") ).end() >= len(grown):
                    options.append((3, "I", (role, ""), i, grown))
        if i < len(turns):
            options.append((4, "D", None, i + 1, roles))
            if faults[i] not in ("blank", "duplicate"):
                extra = 3 * (faults[i] == "truncated")
                for cost, letter, role in [(0, "K", turns[i][0]), (3, "R", "user"), (3, "R", "assistant")]:
                    grown = roles + role[:1]
                    if any(GOOD.fullmatch(grown + rest) for rest in ("", "a", "ua")) and role[:1]:
                        options.append((cost + extra, letter, (role, turns[i][1]), i + 1, grown))
        results = []
        for option in options:
            if len(option) == 3:
                results.append(option)
            else:
                cost, letter, turn, following, grown = option
                rest = after(following, grown)
                if rest:
                    results.append((cost + rest[0], letter + rest[1], ((turn,) if turn else ()) + rest[2]))
        return min(results, default=None)

    return after(0, "")


def test_cheapest_repairs(spark):
    rng = random.Random(7)
    said = ["Yes.", "No!", "And then", " ", "", "What?", "So."]
    conversations = {
        i: [(rng.choice(["user", "user", "assistant", "assistant", "system", "tool"]), rng.choice(said)) for _ in range(rng.randint(1, 5))]
        for i in range(120)
    }
    rows = [(i, n * 2, role, text) for i, turns in conversations.items() for n, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    report, repaired = repaired_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    digests = dict(conversation_digests(repaired).collect())
    pieces = repaired.collect()
    found = {r.conv_id: r for r in report.collect()}
    assert found.keys() == conversations.keys()
    for i, turns in conversations.items():
        cost, audit, left = _best(turns)
        faults = _faults(turns)
        assert (found[i].cost, found[i].audit) == (cost, audit), turns
        assert [found[i][f] for f in ("blank", "duplicate", "truncated")] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        assert found[i].gaps == len(turns) - 1
        pairs = [a[0][:1] + b[0][:1] for a, b in itertools.pairwise(turns)]
        assert found[i].illegal == sum(p not in ("su", "ua", "au") for p in pairs)
        assert digests[i] == hashlib.sha256("\n".join(f"{r}:{t}" for r, t in left).encode()).hexdigest()
        assert [tuple(t) for p in pieces if p.conv_id == i for t in p.turns] == list(left)


def test_long_conversation(spark):
    turns = [("user" if n % 2 else "assistant", f"Turn {n}.") for n in range(3000)]
    rows = [(1, n, *turn) for n, turn in enumerate(turns)]
    report, repaired = repaired_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    row = report.first()
    assert row.cost == 6 and row.audit == "I" + "K" * 2999 + "KI" and row.illegal == row.gaps == 0
    assert repaired.count() > 4
    text = "\n".join(["user:", *(f"{r}:{t}" for r, t in turns), "assistant:"])
    assert conversation_digests(repaired).first().repaired_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_odd_turns(spark):
    assert cheapest_plan("") == (0, "")
    rows = [
        (1, None, "user", "Hello."), (1, 3, None, None), (1, 3, "assistant", "Hi."), (1, 3, "assistant", "Hi."),
        (None, 1, "user", "A?"), (2, None, None, None),
    ]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").selectExpr("*", "'own' as key", "1 as part")
    report, repaired = repaired_conversations(turns)
    found = {r.conv_id: tuple(r)[1:] for r in report.collect()}
    assert found == {1: (0, 1, 1, 0, 3, 8, "KDKD"), None: (0, 0, 0, 0, 0, 3, "KI"), 2: (0, 1, 0, 0, 0, 4, "D")}
    assert conversation_digests(repaired).count() == 3
    empty = no_documents(spark).selectExpr("doc_id as conv_id", "doc_id as turn", "lang as role", "text")
    assert [t.count() for t in repaired_conversations(empty)] == [0, 0]
