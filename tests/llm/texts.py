"""Small document tables, made up for the tests, with odd rows among them."""

from __future__ import annotations

import random
import re

SCHEMA = "doc_id long, text string, node string, place string, score string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def sentence(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choice("abcdeéß") for _ in range(rng.randint(1, 7))) for _ in range(words))


def documents(seed: int = 7) -> list[tuple]:
    """Rows (doc_id, text, and three columns with names that operators use)."""
    rng = random.Random(seed)
    passage, base = sentence(rng, 70), sentence(rng, 300)
    texts = [base, base, base.replace(" a ", " b "), " ".join([*base.split()[:295], "zz", "yy"]), base.upper()]
    texts += [f"{sentence(rng, 30)} {passage} {sentence(rng, rng.randint(0, 40))}" for _ in range(6)]
    texts += [sentence(rng, 60) + "\n" + "\n".join([passage[:80], passage[80:200], "x", ""]) + sentence(rng, 3) for _ in range(4)]
    texts += [passage + " " + passage, "word " * 200, "x" * 500, "", " \n\t ", "one two", "One  TWO", "\n".join(["same line"] * 20)]
    texts += [sentence(rng, 5_000), sentence(rng, 40)]
    rows = [(i * 3 - 6, t, "n", "p", "s") for i, t in enumerate(texts)]
    rows += [(2**60 + 1, None, None, None, None), (2**60 + 3, base, None, None, None), (None, base, "n", "p", "s"), (None, None, None, None, None)]
    rows += [rows[0], rows[7], (rows[8][0], sentence(rng, 60) + passage, "n", "p", "s")]
    rng.shuffle(rows)
    return rows


def place(doc_id: int | None) -> int:
    """Documents without an id come last."""
    return 2**63 - 1 if doc_id is None else doc_id
