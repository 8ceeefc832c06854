"""Small document tables that the tests of the text operators share."""

from __future__ import annotations

import random

SCHEMA = ("doc_id bigint, text string, lang string, source string, n_chars bigint, "
          "key string, row int, node string, start int, length int, part int, band int")


def prose(seed: int, n_words: int, vocabulary: int = 2000) -> str:
    """Invented words in lines of twelve, the same for the same seed."""
    draw = random.Random(seed)
    words = [f"w{draw.randrange(vocabulary)}x" for _ in range(n_words)]
    return "\n".join(" ".join(words[i:i + 12]) for i in range(0, n_words, 12))


def table(spark, texts):
    """A documents table with columns named like those the operators use inside."""
    rows = [(i, t, "en", "src", None if t is None else len(t), "k", 1, "n", 2, 3, 4, 5)
            for i, t in texts]
    return spark.createDataFrame(rows, SCHEMA)


def odd_texts() -> list[tuple[int | None, str | None]]:
    """Nulls, blanks, a very long text, one long word, repeated rows and ids."""
    return [(1, None), (2, ""), (3, " \n\t"), (4, prose(4, 30_000)), (5, "é" * 5000),
            (6, prose(6, 80)), (6, prose(6, 80)), (6, prose(7, 80)), (None, prose(8, 60)),
            (None, None), (9, "one two"), (10, "one two"), (11, "\x1c á \U0001f642　b")]
