"""Small documents made up for the tests, with odd rows and clashing column names."""

from __future__ import annotations

import random

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, row string, id string, kept string, size int, block int, words string, dropped int"


def words(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice("the of stone river tall Über night walks a in under green".split()) + str(pick.randrange(40)) for _ in range(n))


def odd_texts() -> list[tuple]:
    """(id, text): nulls, blanks, repeats of id and text, near copies, shared passages, a long text."""
    long, base, shared = words(1, 30_000), words(2, 300), words(3, 40)
    return [
        (1, base), (2, base.replace(" ", "\n", 3)), (3, base + " end"), (4, None), (5, ""), (6, " \t\n"), (7, long), (8, "x"), (8, "x"),
        (9, words(4, 60) + " " + shared), (10, shared + " " + words(5, 60)), (11, words(6, 20) + shared), (12, "ab " * 400), (12, "different " + words(7, 50)),
        (None, words(8, 30)), (13, "é" * 150), (14, "é" * 150 + "!"), (15, words(9, 9)), (16, "a b c"), (17, "A B C"),
    ]


def frame(spark, rows: list[tuple], sources: str = "pqr"):
    full = [(i, t, None, sources[k % len(sources)] if k % 5 else None, k, "r", "i", "k", k, k, "w", k) for k, (i, t) in enumerate(rows)]
    return spark.createDataFrame(full, SCHEMA)
