"""Byte-level BPE: encode texts to token ids and decode them, by the merge ranks of a tokenizer file.

A text is first cut at special tokens and then by the byte-level split pattern. Each piece is a doubly
linked list of symbols, at first single bytes. A priority queue holds the merges that neighbours allow;
the lowest rank goes first and entries whose symbols have changed since are skipped. Decoding joins the
tokens' bytes. Texts are independent, so Spark encodes each where it lies, without a shuffle.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable, Iterator
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlake.llm.textbytes import text_steps

#: How byte-level BPE splits a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Encoded pieces that a worker remembers at a time, and the longest piece that it does.
MEMORY, MEMORABLE = 100_000, 40


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in the vocabulary: itself if printable, else one from U+0100 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(other)}


class _Known(dict):
    """Ids of the pieces met lately: up to MEMORY since it last started anew, and those from before that."""

    def __init__(self, merged: Callable[[bytes], list[int]]):
        self.merged = merged
        self.former: dict[str, list[int]] = {}

    def __missing__(self, piece: str) -> list[int]:
        ids = self.former.get(piece) or self.merged(piece.encode())
        if len(piece) <= MEMORABLE:
            if len(self) >= MEMORY:
                self.former = dict(self)
                self.clear()
            self[piece] = ids
        return ids


class ByteBpe:
    """A tokenizer file of the ``tokenizers`` library with a byte-level BPE model, as its JSON text."""

    def __init__(self, settings: str):
        parts = json.loads(settings)
        model, split = parts["model"], parts["pre_tokenizer"] or {}
        if model["type"] != "BPE" or split.get("type") != "ByteLevel" or split.get("add_prefix_space") or parts.get("normalizer"):
            raise ValueError("the file isn't a plain byte-level BPE tokenizer")
        letters = byte_letters()
        as_bytes = lambda token: bytes(letters[c] for c in token)
        self.special = {t["content"]: t["id"] for t in parts["added_tokens"]}
        ids = {as_bytes(t): i for t, i in model["vocab"].items() if t not in self.special}
        self.byte_ids = [ids[bytes([b])] for b in range(256)]
        pairs = (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
        merges = [(as_bytes(a), as_bytes(b)) for a, b in pairs]
        self.ranks = {(ids[a], ids[b]): rank for rank, (a, b) in enumerate(merges)}
        self.made = [ids[a + b] for a, b in merges]
        self.tokens = {i: t for t, i in ids.items()} | {i: t.encode() for t, i in self.special.items()}
        self.pieces = regex.compile(SPLIT).findall
        self.cut = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")").split if self.special else lambda text: [text]
        self.known = _Known(self.merged)

    def encode(self, text: str) -> list[int]:
        """Ids of a whole text; special tokens' strings in it become their ids."""
        out: list[int] = []
        for part in self.cut(text):
            if part in self.special:
                out.append(self.special[part])
            else:
                out += chain.from_iterable(map(self.known.__getitem__, self.pieces(part)))
        return out

    def merged(self, piece: bytes) -> list[int]:
        """Ids of one piece: merge neighbours, lowest rank first and leftmost among equals."""
        ids = [self.byte_ids[b] for b in piece]
        size, rank_of, made = len(ids), self.ranks.get, self.made
        ranks = [rank_of(pair, -1) for pair in zip(ids, ids[1:])]  # of the merge of each symbol with the next
        ranks.append(-1)
        waiting = [rank * size + k for k, rank in enumerate(ranks) if rank >= 0]
        heapify(waiting)
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        while waiting:
            rank, k = divmod(heappop(waiting), size)
            if ranks[k] != rank:
                continue  # one of the two symbols has been merged since
            gone = after[k]
            ids[k], ids[gone], ranks[gone] = made[rank], -1, -1
            after[k] = follower = after[gone]
            ranks[k] = -1
            if follower < size:
                before[follower] = k
                ranks[k] = rank = rank_of((ids[k], ids[follower]), -1)
                if rank >= 0:
                    heappush(waiting, rank * size + k)
            former = before[k]
            if former >= 0:
                ranks[former] = rank = rank_of((ids[former], ids[k]), -1)
                if rank >= 0:
                    heappush(waiting, rank * size + former)
        return [x for x in ids if x >= 0]

    def decode(self, ids: list[int]) -> str:
        """The text of ids; bytes that aren't UTF-8 become U+FFFD."""
        tokens = self.tokens
        return b"".join([tokens[i] for i in ids]).decode("utf-8", "replace")


def _with_tokenizer(rows: DataFrame, tokenizer_file: str, schema, work: Callable[[ByteBpe, pa.RecordBatch], list[pa.Array]]) -> DataFrame:
    """Apply ``work`` to Arrow batches with the tokenizer, whose file only the driver has to see."""
    with open(tokenizer_file, encoding="utf-8") as file:
        sent = rows.sparkSession.sparkContext.broadcast(file.read())
    long = "text" in rows.columns

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = ByteBpe(sent.value)  # for this task only: workers live on, and would hold it while they do other work
        for batch in text_steps(batches) if long else batches:
            yield pa.RecordBatch.from_arrays(work(bpe, batch), schema.names)

    return rows.mapInArrow(apply, schema)


def encode_documents(documents: DataFrame, tokenizer_file: str, verify: bool = False) -> DataFrame:
    """Add ``token_ids`` (array of int) to every document.

    With ``verify``, ``decodes`` tells whether they give the text again; the worker that encodes finds out, so
    it holds one tokenizer. A null or empty text has no ids. Other columns stay as they are; columns of these
    names are replaced.
    """
    own = documents.drop("token_ids", *["decodes"] * verify)
    added = [F.array().cast("array<int>").alias("token_ids"), *[F.lit(True).alias("decodes")] * verify]
    schema = own.select("*", *added).schema

    def encode(bpe: ByteBpe, batch: pa.RecordBatch) -> list[pa.Array]:
        ids, decodes = [np.zeros(0, np.int32)], []
        for text in batch.column("text"):
            text = text.as_py() or ""
            found = bpe.encode(text)
            ids.append(np.array(found, np.int32))
            if verify:
                decodes.append(bpe.decode(found) == text)
        ends = np.cumsum([len(x) for x in ids]).astype(np.int32)
        return [*batch.columns, pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids))), *[pa.array(decodes, pa.bool_())] * verify]

    return _with_tokenizer(own, tokenizer_file, schema, encode)


def round_trip_digests(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """``doc_id``, number of tokens, and SHA-256 of the ids and of the text that they decode to.

    Ids are digested as little-endian unsigned 32-bit integers, text as UTF-8. One pass does it all, so that
    a worker holds one tokenizer and neither ids nor decoded texts travel.
    """
    own = documents.select("doc_id", "text")
    schema = own.select("doc_id", *(F.lit(x).alias(c) for c, x in (("n_tokens", 0), ("ids_sha256", ""), ("decoded_sha256", "")))).withColumn(
        "n_tokens", F.col("n_tokens").cast("long")).schema

    def digest(bpe: ByteBpe, batch: pa.RecordBatch) -> list[pa.Array]:
        sizes, of_ids, of_texts = [], [], []
        for text in batch.column("text"):
            ids = bpe.encode(text.as_py() or "")
            sizes.append(len(ids))
            of_ids.append(hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest())
            of_texts.append(hashlib.sha256(bpe.decode(ids).encode()).hexdigest())
        return [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(of_ids, pa.string()), pa.array(of_texts, pa.string())]

    return _with_tokenizer(own, tokenizer_file, schema, digest)


def decode_documents(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add ``decoded`` (string) to rows with ``token_ids``; null ids give an empty text."""
    own = encoded.drop("decoded")
    schema = own.select("*", F.lit("").alias("decoded")).schema

    def decode(bpe: ByteBpe, batch: pa.RecordBatch) -> list[pa.Array]:
        return [*batch.columns, pa.array([bpe.decode(ids or []) for ids in batch.column("token_ids").to_pylist()], pa.string())]

    return _with_tokenizer(own, tokenizer_file, schema, decode)
