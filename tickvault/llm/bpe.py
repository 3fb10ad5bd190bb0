"""Byte-level BPE encoding and decoding.

The bytes of every vocabulary entry are read as Latin-1 characters, so an Aho-Corasick automaton
finds all entries inside a piece of text in one pass.  Encoding walks the piece from left to right,
always tries the longest entry first, and steps back when no entry fits.  Whether two entries may
stand side by side is decided once per pair, by merging their joined bytes, and remembered.  A
sequence whose neighbours are all compatible is exactly what merging by rank produces.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterable
from functools import cache
from itertools import chain

import ahocorasick
import pandas as pd
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from tickvault.llm.common import Known

#: Splits a text into the pieces that are encoded separately.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Pieces whose ids a codec remembers between texts; beyond that it starts afresh.
REMEMBERED = 400_000


class Codec:
    """Encodes and decodes texts by the ranks of a vocabulary ``{bytes: rank}``."""

    def __init__(self, ranks: dict[bytes, int], split: str = SPLIT):
        self.ranks = ranks
        self.pieces = regex.compile(split).findall
        self.bytes_of = {rank: token for token, rank in ranks.items()}
        self.automaton = ahocorasick.Automaton()
        for token, rank in ranks.items():
            self.automaton.add_word(token.decode("latin-1"), (len(token), rank))
        self.automaton.make_automaton()
        self.known = Known(lambda piece: self.encode_piece(piece.encode()))
        self.pairs: dict[tuple[int, int], bool] = {}

    def merge(self, piece: bytes) -> list[int]:
        """Merge neighbours by lowest rank until none is left; quadratic, for short pieces."""
        rank, none = self.ranks.get, len(self.ranks) + 1
        parts = [piece[i : i + 1] for i in range(len(piece))]
        joined = [rank(a + b, none) for a, b in zip(parts, parts[1:])]
        while joined and (lowest := min(joined)) < none:
            i = joined.index(lowest)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
            del joined[i]
            if i:
                joined[i - 1] = rank(parts[i - 1] + parts[i], none)
            if i < len(joined):
                joined[i] = rank(parts[i] + parts[i + 1], none)
        return [self.ranks[p] for p in parts]

    def compatible(self, left: int, right: int) -> bool:
        """Whether merging leaves these two entries side by side."""
        pair = (left, right)
        if (fits := self.pairs.get(pair)) is None:
            if len(self.pairs) >= 4 * REMEMBERED:
                self.pairs.clear()
            fits = self.pairs[pair] = self.merge(self.bytes_of[left] + self.bytes_of[right]) == [left, right]
        return fits

    def encode_piece(self, piece: bytes) -> tuple[int, ...]:
        """Ids of one piece, in time linear in its length."""
        if (whole := self.ranks.get(piece)) is not None:
            return (whole,)
        starting: list[list[tuple[int, int]]] = [[] for _ in piece]
        for last, (length, rank) in self.automaton.iter(piece.decode("latin-1")):
            starting[last - length + 1].append((length, rank))
        ids: list[int] = []
        at, lengths = 0, []
        while at < len(piece):
            options = starting[at]  # the longest is last; what failed here is never tried again
            while options:
                length, rank = options[-1]
                end = at + length
                if (end == len(piece) or starting[end]) and (not ids or self.compatible(ids[-1], rank)):
                    ids.append(rank)
                    lengths.append(length)
                    at = end
                    break
                options.pop()
            else:
                at -= lengths.pop()
                ids.pop()
                starting[at].pop()
        return tuple(ids)

    def encode(self, text: str) -> list[int]:
        if len(self.known) >= REMEMBERED:
            self.known.clear()
        return list(chain.from_iterable(map(self.known.__getitem__, self.pieces(text))))

    def decode(self, ids: Iterable[int]) -> bytes:
        return b"".join(map(self.bytes_of.__getitem__, ids))


@cache
def codec(path: str) -> Codec:
    """The codec of a rank file (lines of a base64 token and its rank), made once per process."""
    with open(path, "rb") as lines:
        return Codec({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})


def vocabulary(name: str) -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode(text: Column, path: str) -> Column:
    """Token ids of ``text`` as ``array<int>``; a null text counts as empty."""

    @F.pandas_udf("array<int>")
    def ids(texts: pd.Series) -> pd.Series:
        return texts.map(codec(path).encode)

    return ids(F.coalesce(text, F.lit("")))


def decode(ids: Column, path: str) -> Column:
    """The bytes that token ids stand for; null ids give null."""

    @F.pandas_udf("binary")
    def text(arrays: pd.Series) -> pd.Series:
        return arrays.map(lambda a: None if a is None else codec(path).decode(a))

    return text(ids)
