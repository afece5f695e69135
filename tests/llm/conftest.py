"""Small made-up documents, odd ones included."""

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, kept string, size int"


def prose(rng: random.Random, n: int) -> str:
    """``n`` invented words with a full stop now and then."""
    vocabulary = ["".join(rng.choice("abcdefghilmnoprstu") for _ in range(rng.randint(2, 9))) for _ in range(900)]
    return " ".join(rng.choice(vocabulary) + ("." if i % 11 == 10 else "") for i in range(n))


@pytest.fixture(scope="session")
def texts() -> list[tuple]:
    """(doc_id, text) pairs: copies, near copies, shared passages, NULL, empty and very long texts."""
    rng = random.Random(3)
    base = [prose(rng, 120 + 10 * i) for i in range(12)]
    near = base[0].split()
    near[50] = "changed"
    passage = prose(rng, 70)
    rows = list(enumerate(base))
    rows += [(20, base[1]), (21, base[1]), (21, base[1]), (22, " ".join(near)), (23, base[2].upper())]
    rows += [(30 + i, f"{prose(rng, 40)}\n{passage} {prose(rng, 30)}") for i in range(4)]
    rows += [(40, None), (41, ""), (42, " \n\t "), (43, "one"), (44, "one two"), (None, base[3]), (None, None),
             (45, prose(rng, 30_000)), (46, "x" * 200_000), (47, "buy now!! " * 60), (48, "é ü \x85 ß 🙂 " * 30)]
    return rows


@pytest.fixture(scope="session")
def documents(spark, texts):
    rows = [(i, t, None if k % 5 == 0 else "en", None if k % 7 == 0 else f"s{k % 3}", None, 1.0, "x", 2)
            for k, (i, t) in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
