"""Small tables of odd documents, and the words of a text."""

import random
import re

import pytest

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, shard string, mix string"


def words(text):
    return WORD.findall(text or "")


def fold(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


@pytest.fixture(scope="session")
def odd_texts():
    """Invented documents: copies, near copies, shared passages, nulls, blanks, very long and very short texts."""
    rng = random.Random(3)
    vocabulary = ["".join(rng.choices("abcdeéöß中", k=rng.randint(1, 7))) for _ in range(900)]
    draw = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    base, passage = draw(300), draw(60)
    texts = [None, "", "  \n\t ", "one", "two words", "ONE", " one\n", " ".join(base), "\n".join(base), " ".join(base).upper()]
    for changed in (1, 2, 3, 5, 8, 12, 20):
        near = list(base)
        for at in rng.sample(range(300), changed):
            near[at] = "new"
        texts.append(" ".join(near))
    texts += [" ".join(draw(40) + passage + draw(rng.randint(0, 90))) for _ in range(12)]
    texts += [" ".join(draw(5) + passage[k : k + 13] + draw(4)) for k in (0, 20, 47)]
    texts += [" ".join(draw(4000)), "x" * 5000, " ".join(["same"] * 400), "a b \x1cc d\x85e", "same " * 30, "z " * 12]
    texts += [" ".join(draw(rng.randint(1, 200))) for _ in range(20)]
    return texts


@pytest.fixture(scope="session")
def odd_docs(spark, odd_texts):
    """The odd documents with ids out of order, a repeated row, null ids and sources, and columns with clashing names."""
    ids = list(range(len(odd_texts)))
    random.Random(5).shuffle(ids)
    rows = [(i, t, "en", None if i % 11 == 0 else f"s{i % 4}", len(t or ""), "a", None, "m") for i, t in zip(ids, odd_texts)]
    rows += [rows[7], (None, odd_texts[7], None, None, None, None, None, None), (None, None, None, None, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
