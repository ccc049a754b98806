"""Conversation repair against a search through all edits."""

from __future__ import annotations

import hashlib
import itertools
import re

from catalogflow.llm.conversation_repair import Repair

GAP = " \t\n\v\f\r"


def faults(turns: list[tuple]) -> list[str | None]:
    seen, found = set(), []
    for _, role, text in turns:
        rest = text.rstrip(GAP)
        found.append("blank" if not rest else "duplicate" if (role, text) in seen else None if rest[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return found


def cheapest_repair(turns: list[tuple]) -> tuple[int, str, str]:
    """Try every edit of every turn, with up to two insertions at each place."""
    inserts = [(5 * n, "I" * n, [(r, "") for r in roles]) for n in range(3) for roles in itertools.product(("user", "assistant"), repeat=n)]
    choices = [inserts]
    for (_, role, text), fault in zip(turns, faults(turns), strict=True):
        options = [(2, "D", [])]
        if fault not in ("blank", "duplicate"):
            extra = 5 if fault else 0
            options += [(extra, "K", [(role, text)]), (extra + 1, "R", [("user", text)]), (extra + 1, "R", [("assistant", text)])]
        choices += [options, inserts]
    best = None
    for edits in itertools.product(*choices):
        result = [x for e in edits for x in e[2]]
        if re.fullmatch("(s?(ua)+)?", "".join(r[:1] or "-" for r, _ in result)):
            found = (sum(e[0] for e in edits), "".join(e[1] for e in edits), "\n".join(f"{r}:{t}" for r, t in result))
            best = min(best or found, found)
    return best


def expected(key, rows: list[tuple]) -> tuple:
    turns = sorted(((t, r or "", x or "") for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    cost, audit, text = cheapest_repair(turns)
    found = faults(turns)
    numbers = {t for t, _, _ in turns if t is not None}
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in itertools.pairwise(turns))
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    return (key, gaps, *[found.count(f) for f in ("blank", "duplicate", "truncated")], illegal, cost, audit, hashlib.sha256(text.encode()).hexdigest())


# Chat turns made up for the test.
TALKS = {
    1: [(0, "user", "Hi there."), (1, "assistant", "Hello!")],
    2: [(0, "system", "Be kind."), (1, "user", "Who?"), (2, "assistant", "Me."), (None, None, None)],
    3: [(0, "assistant", "First."), (5, "user", "cut off")],
    4: [(0, "user", "One."), (1, "user", "One."), (1, "user", "Two.")],
    5: [(2, "user", " \n"), (3, "assistant", "")],
    6: [(0, "system", "A."), (1, "system", "B."), (2, "assistant", "C.")],
    7: [(None, "tool", "Result."), (None, "", "Nobody."), (7, "user", "So?")],
    8: [(0, "user", " "), (1, "assistant", "Yes. \x0b")],
    None: [(0, "user", "Lost."), (1, "assistant", "Found.")],
}


def test_equals_a_search_through_all_edits(spark):
    rows = [(key, *turn, 1, "x") for key, turns in TALKS.items() for turn in turns]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, position long, key string")
    want = {expected(key, t) for key, t in TALKS.items()}
    for block_size in (2, 1024):
        found = Repair(turns, block_size=block_size).summary(spark.createDataFrame([(1,), (99,)], "conv_id int"))
        nothing = (99, 0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
        assert {tuple(r) for r in found.collect()} == want | {nothing}


def test_repaired_turns_are_sound(spark):
    rows = [(key, *turn) for key, turns in TALKS.items() for turn in turns]
    repair = Repair(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    talks: dict = {}
    for r in sorted(repair.turns.collect(), key=lambda r: r["place"]):
        talks.setdefault(r["conv_id"], []).append(r["role"][:1])
    assert talks and all(re.fullmatch("s?(ua)+", "".join(t)) for t in talks.values())


def test_a_long_conversation(spark):
    rows = [(1, i, "assistant" if i % 2 else "user", f"Turn {i}.") for i in range(5000) if i % 1000 != 3]
    found = Repair(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), block_size=16).summary().first()
    assert (found["gaps"], found["illegal"], found["cost"], len(found["audit"])) == (5, 5, 10, 4995)


def test_no_conversations(spark):
    assert Repair(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).summary().count() == 0
