"""Small document tables with all that can be odd about them."""

from __future__ import annotations

import random

# Columns that operators use inside; a table may have its own columns of these names.
CLASHING = ["doc", "fingerprint", "component_id", "removed", "size", "copies", "bucket", "key", "other_id", "n"]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def sentence(seed: int, words: int = 30) -> str:
    """Made-up prose; another seed gives other words."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefghijklmno") for _ in range(rng.randint(2, 9))) for _ in range(words))


def odd_documents(spark):
    """Nulls, empty and very long texts, copies, repeated rows and clashing columns."""
    texts = [
        (1, sentence(1), "en", "a"),
        (2, sentence(1), "en", "a"),
        (3, None, "en", "b"),
        (4, "", None, None),
        (5, " \t\n ", "en", "b"),
        (6, sentence(6, 60_000), "en", "b"),
        (7, "\n".join([sentence(7), sentence(8), sentence(7)]), "en", None),
        (7, "\n".join([sentence(7), sentence(8), sentence(7)]), "en", None),
        (8, sentence(8), None, "a"),
        (None, sentence(9), "en", "a"),
        (None, None, None, None),
        (9, "Ünïcödé 🤣 ﬁ x " + sentence(10), "de", "c"),
    ]
    rows = [(i, t, lang, source, None if t is None else len(t)) for i, t, lang, source in texts]
    docs = spark.createDataFrame(rows, SCHEMA)
    for name in CLASHING:
        docs = docs.selectExpr("*", f"'own' as {name}")
    return docs


def no_documents(spark):
    return odd_documents(spark).limit(0)
