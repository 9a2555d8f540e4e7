"""Repaired conversations against a search over all edits."""

from __future__ import annotations

import hashlib
import random
import re
from functools import cache

import numpy as np

from salescast.llm.conversation_repair import cheapest_edits, repair_report

ROLES = ["system", "user", "assistant", "tool", "", None]
# made up for the test: whole, cut short, blank and missing messages
TEXTS = ["Hello there.", "Why?", "no end", "Done! \n", "ends. Not", "", " \t", None, "É…"]


def cheapest(turns: list[tuple[str, str]]) -> tuple[int, str, str]:
    """(cost, audit, text) by trying every edit from every state."""
    seen, faults = set(), []
    for role, text in turns:
        solid = re.sub("[\x20\x09-\x0d]", "", text)
        faults.append("x" if not solid or (role, text) in seen else "t" if solid[-1] not in ".!?" else "")
        seen.add((role, text))

    @cache
    def best(i: int, state: str, inserted: int) -> tuple:
        # the state is the last role's initial in the result, or nothing
        found = [(0, "", ())] if i == len(turns) and state in ("", "a") else []

        def add(cost, letter, line, rest):
            found.append((cost + rest[0], letter + rest[1], line + rest[2]))

        due = "assistant" if state == "u" else "user"
        if inserted < 2:
            add(2, "I", (f"{due}:",), best(i, due[0], inserted + 1))
        if i < len(turns):
            role, text = turns[i]
            add(3, "D", (), best(i + 1, state, 0))
            if faults[i] != "x":
                extra = faults[i] == "t"
                add(2 + extra, "R", (f"{due}:{text}",), best(i + 1, due[0], 0))
                if role[:1] == due[0] or role[:1] == "s" and not state:
                    add(extra, "K", (f"{role}:{text}",), best(i + 1, role[:1], 0))
        return min(found, default=(10**9, "", ()))

    cost, audit, lines = best(0, "", 0)
    return cost, audit, "\n".join(lines)


def test_repairs(spark):
    rng = random.Random(4)
    rows = []
    for conv in range(300):
        number = rng.choice([1, 2, 3, 5, 8, 13])
        for turn in range(number):
            role = rng.choice(ROLES) if rng.random() < 0.4 else ROLES[1 + turn % 2]
            text = rng.choice(TEXTS) if rng.random() < 0.4 else f"Message {rng.randint(0, 99)}."
            rows.append((conv - 5, turn * rng.choice([1, 1, 2]) if rng.random() < 0.9 else None, role, text, "x"))
    rows += [(2**60, i, ROLES[1 + i % 2 * (i % 7 > 0)], f"Part {i}.", "x") for i in range(150)]
    rows += [rows[3], (None, 1, "user", "Hi.", "x")]
    shuffled = rng.sample(rows, len(rows))
    table = spark.createDataFrame(shuffled, "conv_id long, turn long, role string, text string, audit string")
    got = {r.conv_id: r for r in repair_report(spark, table.repartition(3)).collect()}
    assert set(got) == {r[0] for r in rows if r[0] is not None}
    for conv, row in got.items():
        own = [(t, r or "", x or "") for c, t, r, x, _ in rows if c == conv]
        own.sort(key=lambda x: (x[0] is not None, x[0] or 0, x[1], hashlib.md5(x[2].encode()).hexdigest()))
        cost, audit, text = cheapest([x[1:] for x in own])
        assert (row.cost, row.audit) == (cost, audit)
        assert row.repaired_sha256 == hashlib.sha256(text.encode()).hexdigest()
        turns = [t for t, *_ in own if t is not None]
        assert row.gaps == (max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0)
        pairs = [a[1][:1] + b[1][:1] for a, b in zip(own, own[1:])]
        assert row.illegal == sum(p not in ("su", "ua", "au") for p in pairs)
        seen = [i for i, x in enumerate(own) if not x[2].strip(" \t\n")]
        assert row.blank == len(seen)
        assert row.duplicate == sum(x[1:] in [y[1:] for y in own[:i]] for i, x in enumerate(own) if i not in seen)


def test_no_conversations(spark):
    assert repair_report(spark, spark.createDataFrame([], "conv_id long, turn int, role string, text string")).collect() == []


def test_many_turns_at_once():
    kinds = np.tile([3, 6], 100_000)  # user and assistant by turns
    cost, audit = cheapest_edits(np.append(kinds, [6]), np.array([len(kinds), 1]))
    assert cost.tolist() == [0, 2]
    assert audit == ["K" * len(kinds), "IK"]
