"""How the tokens of two tokenizers correspond, over a whole corpus.

A byte-level BPE (A) reads a space and the text; a SentencePiece model (B), which adds
that space itself, reads the text.  Wherever a token of A and one of B end at the same
byte, the two are linked, and the tokens up to there since the last such place form a
group.  How often the corpus links a pair of ids tells good translations of a token
from chance ones.

Documents are first shuffled by their full text, so every distinct text is encoded and
aligned once, and counts for as many links as it has copies.  Its measures are then
joined to the ids of all documents that hold it.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.text_arrays import byte_codes, gather, give_back_memory, slices, text_bytes
from tessera.llm.token_encoder import ColumnEncoder, default_tokenizer, encoder, read_tokenizer
from tessera.sources.tables import materialize, read_table

MEASURES = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
_aligners: dict[tuple[str, bytes], Aligner] = {}


def default_piece_model() -> str:
    """The SentencePiece model's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


class PieceEncoder(ColumnEncoder):
    """Ids of a SentencePiece BPE for texts that start with the space it adds.

    If none of its pieces has a space after another character, no token lies across the
    start of a run of spaces, and words can be encoded one by one and remembered.
    """

    def __init__(self, model: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        names = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        self.token_texts = [bytes([int(x[3:5], 16)]) if self.model.is_byte(i) else x.replace("▁", " ").encode() for i, x in enumerate(names)]
        self.by_words = not any(" " in x.decode(errors="replace").lstrip(" ") for x in self.token_texts)
        self.sizes, self.space = np.array([len(x) for x in self.token_texts]), [self.model.piece_to_id("▁")]
        self.by_pieces, self.codes = True, byte_codes(fold_case=False)
        self.forget()

    def _cut(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        cut = np.zeros(len(data), bool)
        if self.by_words:
            cut[1:] = (data[1:] == 0x20) & (data[:-1] != 0x20)
        cut[offsets[:-1][offsets[:-1] < len(data)]] = True
        return np.flatnonzero(cut)

    def _learn(self, data: np.ndarray, hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        lengths = ends - starts
        joined = gather(data, starts, lengths)
        if self.by_words:
            ids = np.array(self.model.encode(joined[1:].tobytes().decode()), np.int32)
            if b"".join([self.token_texts[i] for i in ids]) == joined.tobytes():
                stops = np.searchsorted(np.cumsum(self.sizes[ids]), np.cumsum(lengths)) + 1
                self._remember(hashes, np.arange(len(starts)), np.diff(stops, prepend=0), [self.ids, ids])
                return
        # The model changes some of these words, so each is encoded on its own; it adds no space to nothing.
        words = [data[a + 1:b].tobytes().decode() for a, b in zip(starts, ends, strict=True)]
        found = [np.array(x if word else self.space, np.int32) for x, word in zip(self.model.encode(words, num_threads=1), words, strict=True)]
        self._remember(hashes, np.arange(len(words)), np.array([len(x) for x in found], np.int64), [self.ids, *found])


def _byte_level_texts(tool: ColumnEncoder) -> list[bytes]:
    """The bytes of each token, which its name spells with one visible character a byte."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [x for x in range(256) if x not in visible]
    byte_of = {chr(x): x for x in visible} | {chr(256 + i): x for i, x in enumerate(hidden)}
    names = (tool.tokenizer.id_to_token(i) or "" for i in range(len(tool.token_bytes)))
    return [bytes(byte_of[c] for c in name) if all(c in byte_of for c in name) else name.encode() for name in names]


class _Side:
    """One tokenizer's ids for a slice of texts."""

    def __init__(self, tool: ColumnEncoder, token_texts: list[bytes]):
        self.tool = tool
        self.flat = np.frombuffer(b"".join(token_texts), np.uint8)
        self.lengths = np.array([len(x) for x in token_texts], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        # Each id's decimal digits in eight bytes, padded with zeros in front, the last one left for the sign after it.
        self.digits = np.frombuffer(b"".join(str(i).encode().rjust(7, b"\0") + b"\0" for i in range(len(token_texts))), np.uint64)
        self.widths = np.array([len(str(i)) + 1 for i in range(len(token_texts))])

    def encode(self, column: pa.Array, data: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Encode all texts; true for those that the tokens' bytes give back."""
        self.ids, self.counts = self.tool.encode(column)
        before = np.append(0, np.cumsum(self.lengths[self.ids]))
        rows = np.append(0, np.cumsum(self.counts))
        same = np.diff(before[rows]) == sizes
        whole = same[np.repeat(np.arange(len(sizes)), self.counts)]
        spelled = gather(self.flat, self.starts[self.ids[whole]], self.lengths[self.ids[whole]])
        wrong = np.append(0, np.cumsum(spelled != data[np.repeat(same, sizes)]))
        ends = np.cumsum(np.where(same, sizes, 0))
        return same & (wrong[ends] == wrong[ends - np.where(same, sizes, 0)])

    def keep(self, valid: np.ndarray) -> None:
        self.ids = self.ids[np.repeat(valid, self.counts)]
        self.counts = np.where(valid, self.counts, 0)
        self.ends = np.cumsum(self.lengths[self.ids])


class Aligner:
    """Groups and links of the two tokenizers' tokens for Arrow text columns."""

    def __init__(self, tokenizer_json: str, model: bytes):
        tool, pieces = encoder(tokenizer_json), PieceEncoder(model)
        self.a, self.b = _Side(tool, _byte_level_texts(tool)), _Side(pieces, pieces.token_texts)

    def align(self, texts: pa.Array) -> dict[str, np.ndarray | list[str] | pa.Array]:
        """Per text n_a, n_b, n_groups, groups_sha256, and links: the pair of ids of every link as one number."""
        column = pc.binary_join_element_wise(pa.scalar("", texts.type), texts, pa.scalar(" ", texts.type))
        data, offsets = text_bytes(column)
        sizes = np.diff(offsets)
        a, b = self.a, self.b
        valid = a.encode(column, data, sizes) & b.encode(column, data, sizes) & (sizes > 1)
        a.keep(valid)
        b.keep(valid)
        reached = np.zeros((2, int(a.ends[-1]) + 1 if len(a.ends) else 1), bool)
        reached[0, a.ends] = reached[1, b.ends] = True
        last_a, last_b = reached[1, a.ends], reached[0, b.ends]  # tokens that end a group
        groups = np.append(0, np.cumsum(last_a))[np.append(0, np.cumsum(a.counts))]
        links = b.ids[last_b].astype(np.int64) * len(a.lengths) + a.ids[last_a]
        return {"n_a": a.counts, "n_b": b.counts, "n_groups": np.diff(groups), "groups_sha256": self._digests(last_a, last_b),
                "links": pa.ListArray.from_arrays(groups.astype(np.int32), links)}

    def forget(self) -> None:
        """Drop what the texts of this task have left."""
        for side in (self.a, self.b):
            side.tool.forget()
            side.ids = side.counts = side.ends = None
        give_back_memory()

    def _digests(self, last_a: np.ndarray, last_b: np.ndarray) -> list[str]:
        """SHA-256 of each text's groups, written as ``a1,a2|b1;a3|b2,b3``; empty without tokens."""
        a, b = self.a, self.b
        to_a, to_b = np.append(0, np.flatnonzero(last_a) + 1), np.append(0, np.flatnonzero(last_b) + 1)  # tokens up to each group
        group_a, group_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
        signs, widths = np.empty(len(a.ids) + len(b.ids), np.uint64), np.empty(len(a.ids) + len(b.ids), np.int64)
        place_a, place_b = np.arange(len(a.ids)) + to_b[group_a], np.arange(len(b.ids)) + to_a[group_b + 1]
        signs[place_a], signs[place_b] = a.digits[a.ids], b.digits[b.ids]
        widths[place_a], widths[place_b] = a.widths[a.ids], b.widths[b.ids]
        signs = signs.view(np.uint8)
        signs[7::8] = ord(",")
        signs[8 * place_a[last_a] + 7], signs[8 * place_b[last_b] + 7] = ord("|"), ord(";")
        ends = np.append(0, np.cumsum(widths))[np.append(0, np.cumsum(a.counts + b.counts))]
        line = signs[signs != 0].tobytes()
        return [hashlib.sha256(line[x:y - 1]).hexdigest() if y > x else "" for x, y in zip(ends, ends[1:], strict=False)]


def _aligner(tokenizer_json: str, model: bytes) -> Aligner:
    if (tokenizer_json, model) not in _aligners:
        _aligners[tokenizer_json, model] = Aligner(tokenizer_json, model)
    return _aligners[tokenizer_json, model]


def _count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """This task's number of links of each pair; there are no more pairs than bytes in both vocabularies."""
    pairs, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for batch in batches:
        links = batch.column("links")
        copies = np.repeat(batch.column("copies").to_numpy(), links.value_lengths().to_numpy())
        every = np.concatenate([pairs, links.flatten().to_numpy()])
        pairs, place = np.unique(every, return_inverse=True)
        counts = np.bincount(place, np.concatenate([counts, copies]), len(pairs)).astype(np.int64)
    yield pa.record_batch([pa.array(pairs), pa.array(counts)], names=["pair", "n"])
    give_back_memory()


def align_tokens(docs: DataFrame, tokenizer_path: str, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document's tokens in both vocabularies, and how usual their links are.

    Columns: doc_id; n_a and n_b, its tokens; n_groups; n_links; n_best, its links whose
    pair is the corpus's most frequent for that id of B, ties included; count_sum, the
    frequencies of its links' pairs added up; and groups_sha256.  A text that is null, empty or not
    given back by the tokens' bytes has zeros and an empty digest.  Repeated rows all
    stay, and each counts as a copy.
    """
    tokenizer_json = read_tokenizer(tokenizer_path)
    with open(model_path, "rb") as file:
        model = file.read()

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tool = _aligner(tokenizer_json, model)
        for batch in batches:
            for rows in slices(batch, "text"):
                found = tool.align(rows.column("text"))
                yield pa.record_batch({"key": rows.column("key"), "copies": rows.column("copies"), **found})
        tool.forget()

    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    key = F.unhex(F.sha2("text", 256)).alias("key")
    distinct = texts.where("text != ''").groupBy("text").agg(F.count("*").alias("copies")).select(key, "copies", "text")
    aligned = materialize(distinct.mapInArrow(
        align, "key binary, copies bigint, n_a bigint, n_b bigint, n_groups bigint, groups_sha256 string, links array<bigint>"), "aligned-texts")

    # One token's bytes end the other's, so there are at most as many pairs as bytes in both vocabularies: about half a million.
    counted = aligned.select("copies", "links").mapInArrow(_count_links, "pair bigint, n bigint").groupBy("pair").agg(F.sum("n").alias("n")).toPandas().sort_values("pair")
    pairs, counts = counted["pair"].to_numpy(np.int64), counted["n"].to_numpy(np.int64)
    of_b = pairs // len(encoder(tokenizer_json).token_bytes)
    most = np.zeros(int(of_b.max(initial=-1)) + 1, np.int64)
    np.maximum.at(most, of_b, counts)
    best = counts == most[of_b]

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = batch.column("links")
            at, rows = np.searchsorted(pairs, links.flatten().to_numpy()), np.append(0, np.cumsum(links.value_lengths().to_numpy()))
            total = lambda x: np.diff(np.append(0, np.cumsum(x[at], dtype=np.int64))[rows])
            yield pa.record_batch([*batch.columns[:-1], pa.array(np.diff(rows)), pa.array(total(best)), pa.array(total(counts))],
                                  names=["key", "n_a", "n_b", "n_groups", "groups_sha256", "n_links", "n_best", "count_sum"])

    measured = aligned.select("key", "n_a", "n_b", "n_groups", "groups_sha256", "links").mapInArrow(
        weigh, "key binary, n_a bigint, n_b bigint, n_groups bigint, groups_sha256 string, n_links bigint, n_best bigint, count_sum bigint")
    return texts.select("doc_id", key).join(measured, "key", "left").select(
        "doc_id", *[F.coalesce(c, F.lit(0)).alias(c) for c in MEASURES], F.coalesce("groups_sha256", F.lit("")).alias("groups_sha256"))


def document_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token alignment of all documents between the default byte-level BPE and SentencePiece vocabularies."""
    return align_tokens(read_table(spark, tables_dir, "documents"), default_tokenizer(), default_piece_model())
