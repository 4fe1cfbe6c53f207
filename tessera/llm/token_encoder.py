"""Encoding whole Arrow text columns with a tokenizer of the ``tokenizers`` library.

A byte-level BPE never merges across a space that precedes a visible
character, nor from an ASCII letter into punctuation other than an apostrophe,
so a text's ids are the ids of its pieces between such places.
Each distinct piece is encoded once and remembered while the Python worker
lives; natural text repeats most of its pieces.  Tokenizers of another kind
encode every text as it is.
"""

from __future__ import annotations

import json
import os

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tessera.llm.text_arrays import byte_codes, gather, span_hashes, text_bytes

MAX_PIECES = 200_000  # remembered pieces, about 10 MB; beyond it the memory starts afresh
_encoders: dict[str, ColumnEncoder] = {}


def default_tokenizer() -> str:
    """The byte-level tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def read_tokenizer(path: str) -> str:
    """The tokenizer file's JSON text, to send to executors."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def encoder(tokenizer_json: str) -> ColumnEncoder:
    """This worker's encoder for a tokenizer."""
    if tokenizer_json not in _encoders:
        _encoders[tokenizer_json] = ColumnEncoder(tokenizer_json)
    return _encoders[tokenizer_json]


def _splits_at_spaces(spec: dict) -> bool:
    before = spec.get("pre_tokenizer") or {}
    return (spec.get("normalizer") is None and spec["model"]["type"] == "BPE" and before.get("type") == "ByteLevel"
            and before.get("use_regex", True) and not before.get("add_prefix_space"))


class ColumnEncoder:
    """Token ids of all texts of an Arrow column."""

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = True  # a control token's name in a text is ordinary text
        self.by_pieces = _splits_at_spaces(json.loads(tokenizer_json))
        names = map(self.tokenizer.id_to_token, range(self.tokenizer.get_vocab_size()))
        self.token_bytes = np.array([len(x or "") for x in names], np.int64)
        self.codes = byte_codes(fold_case=False)
        # Lead bytes of characters that are surely not white space.
        self.solid = np.zeros(256, bool)
        self.solid[[*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]] = True
        self.letter, self.mark = np.zeros((2, 256), bool)
        self.letter[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = True
        self.mark[[x for x in range(0x21, 0x7F) if not chr(x).isalnum() and x != 0x27]] = True
        self.forget()

    def forget(self) -> None:
        """Drop all remembered pieces, as at the end of a task."""
        self.keys = np.zeros(0, np.uint64)  # sorted piece hashes, with each piece's run in ids
        self.starts = self.lengths = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.int32)

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts joined, and the number of ids of each; a null text has none."""
        if not self.by_pieces:
            found = self.tokenizer.encode_batch_fast(column.fill_null("").to_pylist(), add_special_tokens=False)
            return (np.concatenate([np.zeros(0, np.int32), *(np.array(x.ids, np.int32) for x in found)]),
                    np.array([len(x.ids) for x in found], np.int64))
        data, offsets = text_bytes(column)
        if not len(data):
            return np.zeros(0, np.int32), np.zeros(len(column), np.int64)
        starts = self._cut(data, offsets)
        ends = np.append(starts[1:], len(data))
        hashes, first, piece = np.unique(span_hashes(data, starts, ends, self.codes),
                                         return_index=True, return_inverse=True)
        if len(self.keys) > MAX_PIECES:
            self.forget()
        at = np.searchsorted(self.keys, hashes)
        new = at == len(self.keys)
        new[~new] = self.keys[at[~new]] != hashes[~new]
        if new.any():
            self._learn(data, hashes[new], starts[first[new]], ends[first[new]])
            at = np.searchsorted(self.keys, hashes)
        counts = self.lengths[at][piece]
        before = np.concatenate([[0], np.cumsum(counts)])
        return (gather(self.ids, self.starts[at][piece], counts),
                np.diff(before[np.searchsorted(starts, offsets)]))

    def _cut(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Where pieces start: at every text, and wherever no token can lie across."""
        cut = np.zeros(len(data), bool)
        cut[:-1] = (data[:-1] == 0x20) & self.solid[data[1:]]
        cut[1:] |= self.letter[data[:-1]] & self.mark[data[1:]]
        cut[offsets[1:-1][offsets[1:-1] < len(data)] - 1] = False  # a space that ends its text
        cut[offsets[:-1][offsets[:-1] < len(data)]] = True
        return np.flatnonzero(cut)

    def _learn(self, data: np.ndarray, hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        lengths = ends - starts
        spaced = (data[starts] == 0x20) & (lengths > 1) & self.solid[data[np.minimum(starts + 1, len(data) - 1)]]
        ids, counts = [self.ids], np.zeros(len(starts), np.int64)
        # Pieces that open with a space and a visible character keep their ids when joined.
        if spaced.any():
            joined = gather(data, starts[spaced], lengths[spaced]).tobytes().decode()
            found = np.array(self.tokenizer.encode_batch_fast([joined], add_special_tokens=False)[0].ids, np.int32)
            stops = np.searchsorted(np.cumsum(self.token_bytes[found]), np.cumsum(lengths[spaced])) + 1
            counts[spaced] = np.diff(stops, prepend=0)
            ids.append(found)
        alone = np.flatnonzero(~spaced)
        texts = [data[starts[i]:ends[i]].tobytes().decode() for i in alone]
        for i, one in zip(alone, self.tokenizer.encode_batch_fast(texts, add_special_tokens=False), strict=True):
            counts[i] = len(one.ids)
            ids.append(np.array(one.ids, np.int32))
        self._remember(hashes, np.concatenate([np.flatnonzero(spaced), alone]), counts, ids)

    def _remember(self, hashes: np.ndarray, order: np.ndarray, counts: np.ndarray, ids: list[np.ndarray]) -> None:
        """Keep new pieces; their ids follow those known so far, in ``order``."""
        begin = np.empty(len(hashes), np.int64)
        begin[order] = len(self.ids) + np.cumsum(counts[order]) - counts[order]
        keys = np.concatenate([self.keys, hashes])
        sort = np.argsort(keys, kind="stable")
        self.keys = keys[sort]
        self.starts = np.concatenate([self.starts, begin])[sort]
        self.lengths = np.concatenate([self.lengths, counts])[sort]
        self.ids = np.concatenate(ids)
