"""SentencePiece BPE encoding with a table of last tokens, and decoding.

Byte-pair merging gives every prefix of a text exactly one last token: the
piece that ends there and is compatible with the last token of what comes
before it.  An automaton finds the pieces that end at each position, a test
of two neighbours picks the right one, and following the table from the end
of the text backwards gives the ids.

Pieces hold white space only at their start, so a text can be cut before
each run of spaces and the parts encoded separately; frequent parts are
remembered.  Ids are kept packed as little-endian unsigned 32-bit integers,
the form in which training shards store them.
"""

from __future__ import annotations

import codecs
import math
import re
import struct
from functools import lru_cache
from itertools import groupby

import ahocorasick
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

SPACE = "▁"
UNKNOWN = 0
MAX_REMEMBERED = 250_000
MAX_REMEMBERED_CHARS = 48

codecs.register_error("each-byte", lambda e: ("�" * (e.end - e.start), e.end))


class _Remembered(dict):
    """Ids of the parts met so far, forgotten when they become too many."""

    def __init__(self, encode):
        super().__init__()
        self.encode = encode

    def __missing__(self, part: str) -> bytes:
        ids = self.encode(part)
        if len(part) <= MAX_REMEMBERED_CHARS:
            if len(self) >= MAX_REMEMBERED:
                self.clear()
            self[part] = ids
        return ids


class PrefixTokenizer:
    """Encoder and decoder of one SentencePiece BPE model, given as its file's bytes."""

    def __init__(self, model: bytes):
        proto = sentencepiece_model_pb2.ModelProto()
        proto.ParseFromString(model)
        spec, kinds = proto.normalizer_spec, sentencepiece_model_pb2.ModelProto.SentencePiece
        if spec.precompiled_charsmap or spec.remove_extra_whitespaces or not spec.escape_whitespaces:
            raise ValueError("only models that leave texts as they are can be used")
        library = SentencePieceProcessor(model_proto=model)
        self.begin, self.end = (struct.pack("<I", i) for i in (library.bos_id(), library.eos_id()))
        self.dummy_prefix = spec.add_dummy_prefix
        self.pieces = [p.piece for p in proto.pieces]
        self.scores = {p.piece: p.score for p in proto.pieces if p.type == kinds.NORMAL}
        self.ids = {p.piece: i for i, p in enumerate(proto.pieces) if p.type == kinds.NORMAL}
        self.byte_ids = {}
        self.surfaces = []
        for i, p in enumerate(proto.pieces):
            if p.type == kinds.BYTE:
                byte = int(p.piece.strip("<>"), 16)
                self.byte_ids[byte] = i
                self.surfaces.append(bytes([byte]))
            elif p.type == kinds.NORMAL:
                self.surfaces.append(p.piece.replace(SPACE, " ").encode())
            elif p.type == kinds.UNKNOWN:
                self.surfaces.append(proto.trainer_spec.unk_surface.encode())
            else:
                self.surfaces.append(b"")
        self.silent = {i for i, surface in enumerate(self.surfaces) if not surface}
        if any(SPACE in piece.lstrip(SPACE) for piece in self.ids):
            raise ValueError("pieces with white space inside or at their end are not supported")
        if len(self.byte_ids) != 256:
            raise ValueError("the model has no piece for some bytes")
        self.automaton = ahocorasick.Automaton()
        for piece, i in self.ids.items():
            self.automaton.add_word(piece, (len(piece), i))
        self.automaton.make_automaton()
        alone = "" if "\n" in "".join(self.ids) else "\n"
        self.parts = re.compile(f"{SPACE}*[^{SPACE}{alone}]+|{SPACE}+" + (f"|{alone}" if alone else ""))
        self.compatible: dict[tuple[int, int], bool] = {}
        self.edges: dict[tuple[str, int], list[tuple[str, float]] | None] = {}
        self.remembered = _Remembered(self._encode_part)

    def _last_merge(self, piece: str) -> tuple[str, str] | None:
        """The two parts that merging joins last; None if it never forms this piece."""
        symbols = list(piece)
        while len(symbols) > 2:
            offers = [
                (-self.scores[joint], i)
                for i in range(len(symbols) - 1)
                if (joint := symbols[i] + symbols[i + 1]) in self.scores
            ]
            if not offers:
                return None
            i = min(offers)[1]
            symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
        return (symbols[0], symbols[1]) if len(symbols) == 2 else None

    def _edge(self, piece: str, side: int) -> list[tuple[str, float]] | None:
        """What stands at the left (0) or right (1) end of a piece while it is built.

        Parts in order, each with the moment at which a merge absorbs it;
        merges happen in the order of falling scores, so moments are negated
        scores.  None if merging never forms the piece.
        """
        key = (piece, side)
        if key not in self.edges:
            if len(piece) == 1:
                self.edges[key] = [(piece, math.inf)]
            elif (parts := self._last_merge(piece)) is None or None in (
                below := [self._edge(part, side) for part in parts]
            ):
                self.edges[key] = None
            else:
                grown = below[side]
                self.edges[key] = [*grown[:-1], (grown[-1][0], -self.scores[piece]), (piece, math.inf)]
        return self.edges[key]

    def _fits(self, last: int, token: int) -> bool:
        """Whether merging leaves the two pieces, side by side, as they are.

        They are incompatible if parts at their common border would merge
        before both are absorbed on their own side; of equal scores, the
        merge further left comes first.  With an unknown character or nothing
        before it, ``token`` only has to be one that merging can form.
        """
        known = self.compatible.get((last, token))
        if known is None:
            known = self.compatible[last, token] = self._border_holds(last, token)
        return known

    def _border_holds(self, last: int, token: int) -> bool:
        right = self._edge(self.pieces[token], 0)
        if right is None or last == UNKNOWN:
            return right is not None
        left = self._edge(self.pieces[last], 1)
        i = j = 0
        while True:
            (a, a_ends), (b, b_ends) = left[i], right[j]
            score = self.scores.get(a + b)
            if score is not None and -score < a_ends and -score <= b_ends:
                return False
            if a_ends == b_ends == math.inf:
                return True
            if a_ends <= b_ends:
                i += 1
            else:
                j += 1

    def _encode_part(self, part: str) -> bytes:
        last = [UNKNOWN] * (len(part) + 1)
        compatible = self.compatible
        for end, (length, token) in self.automaton.iter(part):
            end += 1
            if last[end] == UNKNOWN:
                pair = (last[end - length], token)
                fits = compatible.get(pair)
                if self._fits(*pair) if fits is None else fits:
                    last[end] = token
        ids, end = [], len(part)
        while end:
            token = last[end]
            if token == UNKNOWN:
                end -= 1
                ids += [self.byte_ids[b] for b in reversed(part[end].encode("utf-8", "replace"))]
            else:
                ids.append(token)
                end -= len(self.pieces[token])
        return struct.pack(f"<{len(ids)}I", *reversed(ids))

    def encode(self, text: str) -> bytes:
        """Packed ids of a text, between the begin and end ids."""
        if text:
            text = (SPACE if self.dummy_prefix else "") + text.replace(" ", SPACE)
        found = map(self.remembered.__getitem__, self.parts.findall(text))
        return self.begin + b"".join(found) + self.end

    def decode(self, tokens: bytes) -> str:
        """The text of packed ids; begin and end ids have none."""
        surfaces, ids = self.surfaces, memoryview(tokens).cast("I")
        if self.silent.isdisjoint(ids[1:-1]):
            text = b"".join([surfaces[i] for i in ids]).decode("utf-8", "each-byte")
        else:  # bytes on either side of an id without text don't make up a character
            runs = groupby(ids, self.silent.__contains__)
            text = "".join(b"".join([surfaces[i] for i in run]).decode("utf-8", "each-byte") for _, run in runs)
        if self.dummy_prefix and text.startswith(" "):
            first = next(i for i in ids if surfaces[i])
            if self.pieces[first].startswith(SPACE):
                return text[1:]
        return text


@lru_cache(maxsize=2)
def _tokenizer(model: bytes) -> PrefixTokenizer:
    return PrefixTokenizer(model)


def read_model(path: str) -> bytes:
    """The bytes of a model file on the submitting machine; they travel with the job."""
    with open(path, "rb") as file:
        return file.read()


def encoded(text: Column, model: bytes) -> Column:
    """Packed ids of each text, begin and end ids included; a null text counts as empty."""

    @F.pandas_udf("binary")
    def encode(texts: pd.Series) -> pd.Series:
        return texts.map(_tokenizer(model).encode)

    return encode(F.coalesce(text, F.lit("")))


def decoded(tokens: Column, model: bytes) -> Column:
    """The text of packed ids; null stays null."""

    @F.pandas_udf("string")
    def decode(packed: pd.Series) -> pd.Series:
        return packed.map(_tokenizer(model).decode, na_action="ignore")

    return decode(tokens)
