"""Repair the structure of conversations with the fewest edits.

A sound conversation is a user and an assistant taking turns, perhaps after one
system message.  Turns are kept, given another role or deleted, and empty ones
inserted, at the lowest total cost.  A dynamic programme from the last turn to the
first finds the costs and thereby the arcs of all cheapest paths.  Among equally
cheap paths the one whose edit letters sort first is taken: every node of the
cheapest arcs is ranked by the first 1, 2, 4, ... letters of its path, each length
from the ranks and pointers of the one before.  The ranks decide between the ways
to begin, and the doubled pointers read the chosen path off.

Long conversations: codes of about 200 bytes a turn are held together in one task,
the texts never are; they stream through, sorted.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescast.sources.storage import materialize

WHITE = " \t\n\x0b\x0c\r"
DELETE, INSERT, KEEP, REROLE = 1, 2, 3, 4
LETTERS = np.frombuffer(b" DIKR", dtype=np.uint8)
INSERT_COST, REROLE_COST, DELETE_COST, TRUNCATED_COST = 2, 2, 3, 1

# What may come next: the system message that opens the result, its first user turn,
# an assistant turn, a user turn or the end, or nothing at all.  The first, second
# and last are the ways to begin.
SYSTEM, FIRST, ASSISTANT, USER, NOTHING = range(5)
STATES = 5
BEGIN = [SYSTEM, FIRST, NOTHING]
WANTED = {SYSTEM: 0, FIRST: 1, ASSISTANT: 2, USER: 1}
NEXT = {SYSTEM: FIRST, FIRST: ASSISTANT, ASSISTANT: USER, USER: ASSISTANT}
ROLES = "sua"  # a turn's kind is 3 times its initial's place here (3: none), plus its fault
SOUND, TRUNCATED, USELESS = range(3)
END = 12
ACCEPTED = (math.inf, math.inf, math.inf, 0, 0)


@lru_cache(maxsize=None)
def _layer(kind: int, after: tuple) -> tuple[tuple, float, tuple, tuple]:
    """(costs less their minimum, the minimum, first letters, targets) before a turn.

    ``after`` holds the costs from each state behind the turn to the end.  Targets
    are counted in nodes from the layer's first; letter 0 leaves the end for good.
    """
    ways = [[] for _ in range(STATES)]
    for state in range(STATES):
        if kind == END:
            ways[state].append((after[state], 0, STATES + state))
            continue
        role, fault = divmod(kind, 3)
        ways[state].append((DELETE_COST + after[state], DELETE, STATES + state))
        if fault != USELESS and state != NOTHING:
            then = after[NEXT[state]] + (TRUNCATED_COST if fault == TRUNCATED else 0)
            if role == WANTED[state]:
                ways[state].append((then, KEEP, STATES + NEXT[state]))
            elif state != SYSTEM:
                ways[state].append((REROLE_COST + then, REROLE, STATES + NEXT[state]))
    costs = [min(w)[0] for w in ways]
    for state in (USER, ASSISTANT, USER, FIRST):
        costs[state] = min(costs[state], INSERT_COST + costs[NEXT[state]])
    for state in (USER, ASSISTANT, FIRST):
        ways[state].append((INSERT_COST + costs[NEXT[state]], INSERT, NEXT[state]))
    # a system message still to come, or deleting all, that costs more than
    # beginning here can never catch up: the former two go on by deletions alone
    for state in (SYSTEM, NOTHING):
        if costs[state] > costs[FIRST]:
            costs[state] = math.inf
    best = [min((way[1:] for way in w if way[0] == cost < math.inf), default=(0, -1)) for w, cost in zip(ways, costs)]
    least = min(costs)
    return tuple(c - least for c in costs), least, tuple(b[0] for b in best), tuple(b[1] for b in best)


def cheapest_edits(kinds: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, list[str]]:
    """(cost, edit letters) of conversations given as their turns' kinds, one after another."""
    kinds = np.insert(kinds, np.cumsum(sizes), END)  # a layer behind each last turn
    first = np.cumsum(sizes + 1) - sizes - 1
    entries, table, after = [], {}, ACCEPTED
    for kind in reversed(kinds.tolist()):
        if kind == END:
            after = ACCEPTED
        entry = (kind, after)
        after = _layer(*entry)[0]
        entries.append(table.setdefault(entry, len(table)))
    entries = np.array(entries[::-1], dtype=np.int64)
    layers = [_layer(*entry) for entry in table]
    costs, least, letters, targets = (np.array(x) for x in zip(*layers))
    total = np.add.reduceat(least[entries], first).astype(np.int64)

    out = STATES * len(kinds)  # the node behind every end
    letter = np.append(letters[entries].ravel(), 0)
    target = targets[entries]
    leave = (target < 0) | (kinds == END)[:, None] & (target >= STATES)
    jump = np.where(leave, out, target + STATES * np.arange(len(kinds))[:, None])
    jump = np.append(jump.ravel(), out).astype(np.int32 if out < 2**31 else np.int64)

    rank, jumps = letter, [jump]
    while (jumps[-1] != out).any():
        jump = jumps[-1]
        _, rank = np.unique(rank * (rank.max() + 1) + rank[jump], return_inverse=True)
        jumps.append(jump[jump])
    begin = STATES * first[:, None] + BEGIN
    start = costs[entries[first]][:, BEGIN]
    lowest = start.min(axis=1)
    ranks = np.where(start == lowest[:, None], rank[begin], len(rank))
    path = begin[np.arange(len(first)), ranks.argmin(axis=1)]
    owner = np.arange(len(first))
    for jump in jumps[-2::-1]:
        path = np.stack([path, jump[path]], axis=1).ravel()
        owner = np.repeat(owner, 2)[path != out]
        path = path[path != out]
    owner, path = owner[letter[path] > 0], letter[path][letter[path] > 0]
    text = LETTERS[path].tobytes().decode()
    ends = np.cumsum(np.bincount(owner, minlength=len(first)))
    return total + lowest.astype(np.int64), [text[a:b] for a, b in zip([0, *ends[:-1]], ends)]


def _report(turns: pd.DataFrame) -> pd.DataFrame:
    """One row for each of the whole conversations in ``turns``."""
    conv = turns["conv_id"].to_numpy(np.int64)
    start = np.flatnonzero(np.append(True, conv[1:] != conv[:-1]))
    repeated = turns.duplicated(["conv_id", "role", "text_key"]).to_numpy()
    blank, cut = turns["last"].to_numpy() == "", ~turns["last"].isin([*".!?"]).to_numpy()
    fault = np.select([blank | repeated, cut], [USELESS, TRUNCATED], SOUND)
    initial = turns["role"].str[:1].map({c: i for i, c in enumerate(ROLES)}).fillna(3).to_numpy(np.int64)
    pair = np.append(-1, initial[:-1] * 4 + initial[1:])
    pair[start] = -1
    cost, audit = cheapest_edits(initial * 3 + fault, np.diff(np.append(start, len(conv))))
    numbered = turns[turns["numbered"]].groupby("conv_id")["turn"].agg(["min", "max", "nunique"])
    gaps = (numbered["max"] - numbered["min"] + 1 - numbered["nunique"]).reindex(conv[start], fill_value=0)
    counts = {
        "blank": blank,
        "duplicate": repeated & ~blank,
        "truncated": fault == TRUNCATED,
        "illegal": (pair >= 0) & ~np.isin(pair, [1, 6, 9]),  # su, ua, au
    }
    counts = {name: np.add.reduceat(x.astype(np.int64), start) for name, x in counts.items()}
    return pd.DataFrame({"conv_id": conv[start], "gaps": gaps.to_numpy(), **counts, "cost": cost, "audit": audit})


def _plans(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Reports on sorted turns; a conversation may go on over many batches."""
    held = []
    for batch in batches:
        if not len(batch):
            continue
        conv = batch["conv_id"].to_numpy()
        cut = int(np.searchsorted(conv, conv[-1]))
        if cut or held and held[-1]["conv_id"].iloc[-1] != conv[0]:
            yield _report(pd.concat([*held, batch[:cut]], ignore_index=True))
            held = []
        held.append(batch[cut:])
    if held:
        yield _report(pd.concat(held, ignore_index=True))


def _ordered(turns: DataFrame) -> DataFrame:
    """Turns with the columns that order them; equal turn numbers go by role and text digest."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    return turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"), role.alias("role"), F.md5(text).alias("text_key"), text.alias("text")
    )


def repair_plans(turns: DataFrame) -> DataFrame:
    """(conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit) by conversation.

    Each turn has at most one fault: blank (only white space), duplicate (role and
    text seen earlier in the conversation) or truncated (no full stop, exclamation or
    question mark at the end).  ``gaps`` counts the missing turn numbers, ``illegal``
    the neighbours whose roles may not follow each other.  ``audit`` lists the
    cheapest edits in order: K keeps a turn (free), R gives it another role (2), D
    deletes it (3), I inserts an empty one (2).  Blank and duplicate turns must go; a
    truncated one that stays adds 1.

    Turns go by number, those without one first.  A missing role fits nowhere, a
    missing text is blank, rows without a conv_id are left out.
    """
    rows = _ordered(turns).select(
        "conv_id",
        F.coalesce("turn", F.lit(0)).alias("turn"),
        F.col("turn").isNotNull().alias("numbered"),
        "role",
        "text_key",
        F.right(F.rtrim("text", F.lit(WHITE)), F.lit(1)).alias("last"),
    )
    rows = rows.repartition("conv_id").sortWithinPartitions("conv_id", "numbered", "turn", "role", "text_key")
    counts = ", ".join(f"{c} long" for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost"))
    return rows.mapInPandas(_plans, f"conv_id long, {counts}, audit string")


def _apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Apply each conversation's edits, which come before its turns."""
    out, conv, edits, at, place, user = [], None, "", 0, 0, True

    def insertions() -> None:
        nonlocal at, place, user
        while at < len(edits) and edits[at] == "I":
            out.append((conv, place, "user" if user else "assistant", "", "I"))
            at, place, user = at + 1, place + 1, not user

    for batch in batches:
        for new, is_turn, role, text in zip(batch["conv_id"], batch["is_turn"], batch["role"], batch["text"]):
            if not is_turn:
                insertions()
                conv, edits, at, place, user = new, text, 0, 0, True
                continue
            insertions()
            edit, at = edits[at], at + 1
            if edit == "D":
                continue
            if edit == "R":
                role = "user" if user else "assistant"
            out.append((conv, place, role, text, edit))
            place, user = place + 1, role[:1] != "u"
        yield pd.DataFrame(out, columns=["conv_id", "place", "role", "text", "edit"])
        out.clear()
    insertions()
    yield pd.DataFrame(out, columns=["conv_id", "place", "role", "text", "edit"])


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """(conv_id, place, role, text, edit): the conversations after the edits of ``repair_plans``.

    Each partition holds whole conversations, one after another and in order.
    """
    rows = _ordered(turns).withColumn("is_turn", F.lit(True))
    plans = plans.select("conv_id", F.col("audit").alias("text"), F.lit(False).alias("is_turn"))
    rows = rows.unionByName(plans, allowMissingColumns=True).repartition("conv_id")
    rows = rows.sortWithinPartitions("conv_id", "is_turn", F.asc_nulls_first("turn"), "role", "text_key")
    rows = rows.select("conv_id", "is_turn", "role", "text")
    return rows.mapInPandas(_apply, "conv_id long, place long, role string, text string, edit string")


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """(conv_id, repaired_sha256) of ``repaired_turns``, its lines ``role:text`` joined by line feeds."""

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        conv, state = None, None
        for batch in batches:
            done = []
            for new, role, text in zip(batch["conv_id"], batch["role"], batch["text"]):
                if state is None or new != conv:
                    if state:
                        done.append((conv, state.hexdigest()))
                    conv, state = new, hashlib.sha256()
                else:
                    state.update(b"\n")
                state.update(f"{role}:{text}".encode("utf-8", "surrogatepass"))
            yield pd.DataFrame(done, columns=["conv_id", "repaired_sha256"])
        if state:
            yield pd.DataFrame([(conv, state.hexdigest())], columns=["conv_id", "repaired_sha256"])

    return repaired.mapInPandas(digest, "conv_id long, repaired_sha256 string")


def repair_report(spark: SparkSession, turns: DataFrame) -> DataFrame:
    """``repair_plans`` with the digest of each repaired conversation."""
    plans = materialize(repair_plans(turns), spark, "repair-plans")
    digests = conversation_digests(repaired_turns(turns, plans))
    nothing = hashlib.sha256().hexdigest()
    return plans.join(digests, "conv_id", "left").fillna({"repaired_sha256": nothing})
