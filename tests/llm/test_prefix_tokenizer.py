"""Token ids and decoded texts equal those of the sentencepiece library."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from pooltrace.llm.prefix_tokenizer import PrefixTokenizer, decoded, encoded, read_model
from tests.llm.documents import odd_documents


@pytest.fixture(scope="module")
def path():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "piece_bpe_32k.model")


def _texts(pieces):
    rng = random.Random(3)
    alphabet = "ab cd\n▁-=. 1Aé日🤣\t"
    yield from ["", " ", "  ", "\n", " lead", "trail ", "▁ ▁▁a ▁", "<s></s> <0x0A> <unk>", "a" * 99, "=" * 77, " " * 50 + "x"]
    yield from ("".join(rng.choices(alphabet, k=rng.randint(1, 60))) for _ in range(2000))
    yield from ("".join(rng.choices(pieces, k=20)).replace("▁", " ") for _ in range(2000))


def test_ids_and_texts_equal_the_library(path):
    own, library = PrefixTokenizer(read_model(path)), SentencePieceProcessor(model_file=path)
    for text in _texts(list(own.ids)):
        tokens, ids = own.encode(text), library.encode(text, add_bos=True, add_eos=True)
        assert np.frombuffer(tokens, "<u4").tolist() == ids
        assert own.decode(tokens) == library.decode(ids) == text.replace("▁", " ")


def test_any_ids_decode_as_in_the_library(path):
    own, library = PrefixTokenizer(read_model(path)), SentencePieceProcessor(model_file=path)
    rng = random.Random(5)
    for _ in range(2000):
        ids = [rng.choice([rng.randrange(32000), rng.randrange(259)]) for _ in range(12)]
        assert own.decode(np.array(ids, "<u4").tobytes()) == library.decode(ids)


def test_columns(spark, path):
    model = read_model(path)
    tokens = odd_documents(spark).select("text", encoded(F.col("text"), model).alias("tokens"))
    for row in tokens.select("text", decoded(F.col("tokens"), model).alias("back")).collect():
        assert row.back == (row.text or "")
    empty = tokens.filter("text is null").first().tokens
    assert np.frombuffer(empty, "<u4").tolist() == [1, 2]
