"""Made-up documents for the tests: plain ones, copies, and odd ones."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def words(n: int, seed: int, vocabulary: int = 400) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n)]


def text(n: int, seed: int) -> str:
    w = words(n, seed)
    return "\n".join(" ".join(w[i:i + 12]) for i in range(0, n, 12))


def odd_documents() -> list[tuple]:
    """Null and empty texts and fields, white space only, one long text, repeated rows, non-ASCII and copies."""
    shared = text(90, 1)
    rows = [(1, shared, "en", "a", 1), (2, shared, "en", "a", 1), (2, shared, "en", "a", 1), (3, None, None, None, None),
            (4, "", "en", "b", 0), (5, " \t\n \n", "en", "b", 5), (6, "One", "en", "b", 3), (7, text(30_000, 2), "en", "a", 9),
            (8, text(40, 3) + "\n" + shared, None, "a", 2), (9, "É ß 中文 x\r\nİ", "de", None, 4), (10, text(200, 4), "en", "a", 4),
            (11, text(200, 4) + "\nlast words", "en", "a", 4), (None, shared, "en", "a", 1)]
    return rows + [(100 + i, text(60 + i, 10 + i), "en", "c", i) for i in range(25)]
