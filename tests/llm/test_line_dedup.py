"""Removed passages against a search for repeated runs of words."""

import random

from pooltrace.llm.line_dedup import without_repeated_passages
from tests.llm.documents import no_documents, odd_documents, sentence

RUN = 50


def _cleaned(spark, rows, **options):
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted(without_repeated_passages(docs, **options).collect(), key=lambda r: r.doc.doc_id)
    for row in found:
        original, at, kept = row.doc.text, 0, ""
        for start, stop in row.removed:
            assert at <= start < stop
            kept, at = kept + original[at:start], stop
        assert kept + original[at:] == row.text
    return found


def _texts(spark, *texts, **options):
    return [r.text for r in _cleaned(spark, list(enumerate(texts)), **options)]


def test_first_occurrence_stays(spark):
    a, b, c = sentence(1), sentence(2), sentence(3)
    rows = [(3, f"short line\n{a}\n{b}"), (1, f"{a.upper()}\nshort line\n{c}\n{c}"), (2, f"{b}\n\n  {c} \nend")]
    texts = {r.doc.doc_id: r.text for r in _cleaned(spark, rows)}
    assert texts == {1: f"{a.upper()}\nshort line\n{c}\n", 2: f"{b}\n\nend", 3: "short line\n"}


def _prose(rng: random.Random, words: int) -> str:
    """Made-up words with some punctuation and line ends between them."""
    made = ["".join(rng.choice("abcdefghijklmno") for _ in range(rng.randint(2, 9))) for _ in range(words)]
    return "".join(w + rng.choices([" ", ", ", ". ", ".\n"], [12, 2, 1, 1])[0] for w in made)


def _runs(text: str) -> set:
    words = text.lower().split()
    return {tuple(words[i : i + RUN]) for i in range(len(words) - RUN + 1)}


def test_repeated_runs_of_words(spark):
    rng = random.Random(5)
    passages = [_prose(rng, rng.randint(RUN + 10, 200)) for _ in range(8)]
    shared_lines = [sentence(i, 9) + ".\n" for i in range(3)]
    texts = []
    for i in range(60):
        parts = [_prose(rng, rng.randint(0, 150)) for _ in range(3)] + rng.sample(shared_lines, 2)
        if i % 3 == 0:
            parts.append(rng.choice(passages))
        rng.shuffle(parts)
        texts.append("".join(parts))
    found = _cleaned(spark, list(enumerate(texts)))
    before: set = set()
    for row in found:
        runs = _runs(row.doc.text)
        assert bool(row.removed) == (not runs.isdisjoint(before))
        assert _runs(row.text).isdisjoint(before)
        before |= runs


def test_odd_documents(spark):
    docs = odd_documents(spark)
    cleaned = without_repeated_passages(docs)
    assert cleaned.select("doc.*").columns == docs.columns
    rows = cleaned.collect()
    assert len(rows) == 12
    texts = {r.doc.doc_id: r.text for r in rows}
    assert texts[2] == "" and texts[4] == "" and texts[3] is None
    assert texts[7] == "\n".join([sentence(7), sentence(8), ""]) and texts[8] == ""
    assert len([r for r in rows if r.doc.doc_id == 7 and r.text == texts[7]]) == 2
    assert without_repeated_passages(no_documents(spark)).count() == 0


def test_passages_of_short_lines(spark):
    poem = "".join(f"{sentence(i, 1 + i % 4)}\n" for i in range(40))
    new = [sentence(i) for i in range(50, 54)]
    first, second = f"one\n{poem}{new[0]}", f"some other\nlines\n\n{poem}{new[1]}"
    assert _texts(spark, first, second) == [first, f"some other\nlines\n\n{new[1]}"]
    # A lone short line stays, a copy goes to its last line.
    lone, copied = f"{new[0]}\nThe end\n{new[1]}\nBye", f"{new[2]}\nThe end\n{new[3]}"
    assert _texts(spark, lone, copied, lone) == [lone, copied, ""]
    # Within one text, the first of overlapping repeats stays whole.
    assert _texts(spark, "la\n" * 12, min_words=5) == ["la\n" * 5]


def test_cut_within_a_line_leaves_its_end(spark):
    passage = sentence(1)
    assert _texts(spark, f"{passage}.\nA", f"New. {passage}.\n\nB") == [f"{passage}.\nA", "New.\n\nB"]


def test_scripts_without_spaces(spark):
    # Made-up lines: what matters is that they have no spaces.
    chinese, thai = "今天我们一起去公园看花，然后回家吃饭。" * 4, "วันนี้เราไปเดินเล่นที่สวนสาธารณะด้วยกัน" * 4
    first, second = f"{chinese}\n{thai}\n{sentence(1)}", f"{thai}\n{sentence(2)}\n{chinese}"
    cleaned = _texts(spark, first, second, min_words=30)
    assert cleaned == [first, f"{sentence(2)}\n"]
