"""Small made-up tables with odd rows for the corpus operators."""

from __future__ import annotations

import random

DOCS = "doc_id long, text string, lang string, source string, n_chars long, rank int, slot string, component string"


def prose(seed: int, words: int) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("abcdefgh", k=pick.randint(2, 6))) for _ in range(words))


def odd_documents() -> list[tuple]:
    """Copies, near copies, repeated rows, nulls, empty and long texts, other scripts; extra columns with clashing names."""
    base = prose(1, 120)
    texts = [base, base, base.replace(base.split()[60], "changed", 1), base + " one more", prose(2, 80), None, "", " \n\t", "one",
             "One two", "one two", prose(3, 4), prose(4, 20_000), "ÉCOLE école 日本語 x\x1cy <|endoftext|>", base.upper(),
             " ".join(prose(1, 120).split()[:60] + prose(9, 60).split())]
    rows = [(i, t, "xx", None if i % 5 == 0 else f"s{i % 3}", len(t or ""), 1, "s", "c") for i, t in enumerate(texts)]
    return [*rows, rows[4], (None, "no id at all here", None, None, 0, 1, "s", "c")]
