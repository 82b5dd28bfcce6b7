import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, kept string, size string, words string"


def word(rng: random.Random) -> str:
    return "".join(rng.choice("abcdefghijklmnoprstuvwyzéß") for _ in range(rng.randint(1, 9)))


def prose(rng: random.Random, n: int, vocabulary: list[str] | None = None) -> str:
    """Made-up words; a text built for the tests."""
    parts = [(rng.choice(vocabulary) if vocabulary else word(rng)) + rng.choice(["", "", ",", "."]) for _ in range(n)]
    return "".join(p + rng.choice("    \n") for p in parts).strip()


#: Made-up texts that operators must take as they are.
ODD_TEXTS = [None, "", " ", "\n\n", ".", "7", "a", "A", "ÀÉ ß", "日本語の文章です", "\u00a0x\u2003y", "i\u0307 e\u0301", "no<|endoftext|>end", "\U0001f600 " * 3, "x" * 5000, "é" * 3000]


@pytest.fixture
def make_docs(spark):
    """Documents from texts (or (text, lang) pairs), with extra columns whose names operators use themselves."""

    def make(texts, first_id=0):
        rows = []
        for i, t in enumerate(texts):
            text, lang = t if isinstance(t, tuple) else (t, None)
            rows.append((first_id + i, text, lang, "made", None, "own", None, "own", "own"))
        return spark.createDataFrame(rows, SCHEMA)

    return make
