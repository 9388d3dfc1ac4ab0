"""Small documents that the tests build, odd rows included."""

from __future__ import annotations

import os
import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, kept string, target string"
WORDS = {
    "en": "the of and to in that was with for this from water house people time year work".split(),
    "de": "der die und das nicht mit von ist auf eine wasser haus leute zeit jahr arbeit werden".split(),
}


@pytest.fixture(scope="session")
def tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="session")
def documents(spark):
    """160 invented texts with copies, near copies, missing values and columns named like results."""
    draw = random.Random(3)
    rows = []
    for i in range(120):
        lang = ("en", "de")[i % 2]
        text = " ".join(draw.choice(WORDS[lang]) + str(draw.randrange(40)) for _ in range(draw.randrange(1, 150)))
        rows.append((i, text, lang, f"s{i % 3}"))
    for i in range(20):
        words = rows[i * 2 + 1][1].split()
        rows.append((120 + i, " ".join([*words[:-1], "changed"]) if i % 2 else "\t ".join(words), None, None))
    odd = [None, "", " ", "\n\t", "A", "a", "<|endoftext|>x", "it's 12² é　\U0001f600!", "x" * 5000, "same words " * 400]
    rows += [(140 + i, text, None, "odd") for i, text in enumerate(odd)]
    rows += [(150 + i, "copy of one text that many rows share with each other", "en", "s0") for i in range(10)]
    return spark.createDataFrame([(*r, "x", None) for r in rows], SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def texts(documents) -> dict[int, str]:
    return {r.doc_id: r.text or "" for r in documents.collect()}


@pytest.fixture(scope="session")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)
