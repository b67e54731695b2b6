"""Conversation repair against a plain search over all edits, on made-up conversations."""

from __future__ import annotations

import hashlib
import random
from itertools import product

from learnscale.llm import turn_repair

SOUND = [""] + [s + "ua" * n for s in ("", "s") for n in range(1, 4)]


def cheapest(initials: str, faults: str) -> tuple[int, str]:
    """The cheapest edits by trying all: for each sound list of roles, every way to use up the rows."""
    def ways(rows: list[tuple[str, str]], goal: str):
        if not rows and not goal:
            yield 0, ""
        if rows:
            initial, fault = rows[0]
            for cost, edits in ways(rows[1:], goal):
                yield cost + 4, "D" + edits
            if goal and fault in ".t":
                own = 3 * (fault == "t")
                for cost, edits in ways(rows[1:], goal[1:]):
                    if initial == goal[0]:
                        yield cost + own, "K" + edits
                    if goal[0] in "ua":
                        yield cost + own + 3, "R" + edits
        if goal and goal[0] in "ua":
            for cost, edits in ways(rows, goal[1:]):
                yield cost + 3, "I" + edits

    return min(w for goal in SOUND for w in ways(list(zip(initials, faults)), goal))


def test_lightest_edits_like_a_search_over_all():
    r = random.Random(1)
    cases = ["".join(c) for n in range(4) for c in product("sua", repeat=n)] + ["".join(r.choices("suat", k=4)) for _ in range(40)]
    for initials in cases:
        faults = "".join(r.choices("..tbd", k=len(initials)))
        (found,) = turn_repair.lightest_edits(initials, faults).values()
        assert found == cheapest(initials, faults)


def test_joined_blocks_give_the_edits_of_the_whole():
    r = random.Random(2)
    for _ in range(400):
        n = r.randint(1, 12)
        initials, faults = "".join(r.choices("suat", k=n)), "".join(r.choices("...tbd", k=n))
        cuts = sorted({0, n, *r.sample(range(n), r.randint(0, min(n, 3)))})
        tables = [{p: turn_repair.lightest_edits(initials[a:b], faults[a:b], p, False) for p in turn_repair.FOLLOWS} for a, b in zip(cuts, cuts[1:])]
        steps = turn_repair.join_tables(tables)
        (whole,) = turn_repair.lightest_edits(initials, faults).values()
        assert (sum(s[1] for s in steps), "".join(s[2] for s in steps)) == whole


def test_faults():
    rows = [(0, "user", "Hi."), (1, "user", "Hi."), (2, "user", " \n"), (3, "user", "Hi"), (4, "assistant", "Hi.  \n"), (5, "user", "a ")]
    assert turn_repair.find_faults(rows) == ".dbt.t"
    assert turn_repair.find_faults(rows[:1], [turn_repair._digest("user", "Hi.")]) == "d"


def test_conversations_repaired_in_blocks_and_at_once(spark):
    r, rows = random.Random(3), []
    for conversation in [None, *range(12)]:
        for turn in range(r.randint(1, 40)):
            text = r.choice(["", "Yes.", "No", f"Well {turn}.", f"Line {turn}\nand more!", None])
            rows.append((conversation, r.choice([turn, turn, turn, None]), r.choice(["user", "assistant", "system", "tool", "", None]), text, 1))
    frame = spark.createDataFrame(rows, "c long, turn long, speaker string, said string, key int").repartition(5)
    names = {"conversation": "c", "role": "speaker", "text": "said"}
    want = {}
    for c in {x[0] for x in rows}:
        own = sorted(((t, s if s is not None else " ", x if x is not None else " ") for k, t, s, x, _ in rows if k == c),
                     key=lambda x: (x[0] is not None, x[0] or 0, x[1], x[2]))
        faults, initials = turn_repair.find_faults(own), "".join(s[:1] or " " for _, s, _ in own)
        ((cost, edits),) = turn_repair.lightest_edits(initials, faults).values()
        text = "\n".join(f"{s}:{x}" for s, x in turn_repair.repaired_messages(own, edits))
        turns = {t for t, _, _ in own} - {None}
        illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        want[c] = (min(turns, default=None), max(turns, default=None), len(turns), *map(faults.count, "bdt"), illegal, cost, edits, hashlib.sha256(text.encode()).hexdigest())
    for size in (3, 400):
        repaired = turn_repair.repair(frame, **names, block_rows=size)
        assert {x[0]: tuple(x)[1:] for x in turn_repair.summary(repaired).collect()} == want
        assert repaired.where("n_parts > 1").count() > 0 or size > 3
    assert turn_repair.summary(turn_repair.repair(frame.limit(0), **names)).count() == 0
