"""SentencePiece BPE: encode texts to piece ids and decode them, by the scores of a model file.

Spaces become a visible mark, and one more stands before the text. Words that a worker has not met lately are
merged together: all their symbols lie in one flat array, cut wherever no piece holds both neighbours. Each
round finds the best pair of every part, the leftmost of equals, merges it in all parts at once, and closes the
gaps, until no part has a pair left. Texts are independent, so Spark encodes each where it lies.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlake.llm.textbytes import text_steps

SPACE = "▁"
#: Words that a worker remembers at a time.
MEMORY = 300_000
#: Symbols of a part from which a queue merges it: rounds would read such a part over for every merge.
LONG = 1000
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
_NONE = np.iinfo(np.int64).max
_CODES = 0x110000
_STRAY = re.compile("[\udc80-\udcff]")


def read_pieces(model_file: str) -> tuple:
    """What encoding needs from a model file: pieces, scores, kinds, end id and the text of the unknown piece."""
    from sentencepiece import sentencepiece_model_pb2

    model = sentencepiece_model_pb2.ModelProto()
    with open(model_file, "rb") as file:
        model.ParseFromString(file.read())
    normal, trained = model.normalizer_spec, model.trainer_spec
    kinds = [p.type for p in model.pieces]
    plain = normal.name == "identity" and normal.add_dummy_prefix and not normal.remove_extra_whitespaces and not trained.treat_whitespace_as_suffix
    if trained.model_type != trained.BPE or not plain or not trained.byte_fallback or not {*kinds} <= {NORMAL, UNKNOWN, CONTROL, BYTE}:
        raise ValueError("the file isn't a BPE model with byte fallback that leaves texts as they are")
    return tuple(p.piece for p in model.pieces), tuple(p.score for p in model.pieces), tuple(kinds), trained.eos_id, trained.unk_surface


class PieceBpe:
    """The pieces of a model as tables."""

    def __init__(self, pieces: tuple[str, ...], scores: tuple[float, ...], kinds: tuple[int, ...], end: int, unknown: str):
        self.size, self.end = len(pieces), end
        ids = {p: k for k, (p, kind) in enumerate(zip(pieces, kinds)) if kind == NORMAL}
        self.byte_ids = [pieces.index(f"<0x{b:02X}>") for b in range(256)]
        self.symbols = np.arange(_CODES, dtype=np.int64) + self.size  # characters without a piece keep their code
        for piece, k in ids.items():
            if len(piece) == 1:
                self.symbols[ord(piece)] = k
        order = {score: rank for rank, score in enumerate(sorted({scores[k] for k in ids.values()}, reverse=True))}
        pairs = {}
        for piece, k in ids.items():
            for cut in range(1, len(piece)):
                one, other = ids.get(piece[:cut]), ids.get(piece[cut:])
                if one is not None and other is not None:
                    pairs[one * self.size + other] = order[scores[k]], k
        self.keys = np.array(sorted(pairs), np.int64)
        self.ranks, self.made = (np.array([pairs[k][c] for k in self.keys.tolist()], np.int64) for c in (0, 1))
        self.pairs = pairs
        self.joined = np.unique([ord(a) * _CODES + ord(b) for piece in ids for a, b in zip(piece, piece[1:])])
        # Words end where no piece goes on: before a space after something else, and around line ends.
        apart = "" if any("\n" in p for p in ids) else "\n"
        whole = any(SPACE in p.lstrip(SPACE) for p in ids)
        self.words = re.compile("(?s).+" if whole else f"{SPACE}+[^{SPACE}{apart}]*|[^{SPACE}{apart}]+" + "|\n" * bool(apart)).findall
        surface = {NORMAL: lambda p: p.replace(SPACE, " ").encode(), UNKNOWN: lambda p: unknown.encode(), CONTROL: lambda p: b"", BYTE: lambda p: bytes([int(p[3:5], 16)])}
        self.surfaces = [surface[kind](p) for p, kind in zip(pieces, kinds)]
        self.led = {k for p, k in ids.items() if p.startswith(SPACE)}
        self.silent = {k for k, kind in enumerate(kinds) if kind == CONTROL}
        self.numbers = [str(k) for k in range(self.size)]
        self.known: dict[str, list[int]] = {}

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Ids of whole texts, each with the end id."""
        words = [self.words(SPACE + text.replace(" ", SPACE)) if text else [] for text in texts]
        if len(self.known) > MEMORY:
            self.known.clear()
        fresh = [*{*chain.from_iterable(words)}.difference(self.known)]
        self.known.update(zip(fresh, self.merged(fresh)))
        return [[*chain.from_iterable(map(self.known.__getitem__, its)), self.end] for its in words]

    def merged(self, words: list[str]) -> list[list[int]]:
        """Ids of words, merged all at once."""
        if not words:
            return []
        codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.int64)
        firsts = np.cumsum([0, *map(len, words)])
        cut = np.ones(len(codes), bool)
        cut[1:] = ~_found(self.joined, codes[:-1] * _CODES + codes[1:])[0]
        cut[firsts[:-1]] = True
        starts = np.flatnonzero(cut)
        symbols, sizes = self.symbols[codes], np.diff(np.append(starts, len(codes)))
        for k in np.flatnonzero(sizes > LONG).tolist():  # -1 marks what is merged away
            part = slice(starts[k], starts[k] + sizes[k])
            symbols[part] = self._queued(symbols[part].tolist())
        open_ = sizes <= LONG
        self._rounds(symbols, np.repeat(open_, sizes), cut)
        left = np.flatnonzero(symbols >= 0)
        ids, ends = symbols[left].tolist(), np.searchsorted(left, firsts).tolist()
        out = [ids[a:b] for a, b in zip(ends, ends[1:])]
        for k in {*np.searchsorted(firsts, left[symbols[left] >= self.size], "right").tolist()}:
            out[k - 1] = [*chain.from_iterable([s] if s < self.size else [self.byte_ids[b] for b in chr(s - self.size).encode()] for s in out[k - 1])]
        return out

    def _pair_ranks(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        """Rank of the merge of neighbouring symbols; _NONE if there's none."""
        known = (one < self.size) & (other < self.size)
        found, at = _found(self.keys, np.where(known, one * self.size + other, -1))
        return np.where(found, self.ranks[at], _NONE)

    def _rounds(self, symbols: np.ndarray, chosen: np.ndarray, cut: np.ndarray) -> None:
        """Merge the chosen symbols where they stand."""
        places = np.flatnonzero(chosen)
        ids, part = symbols[places], np.cumsum(cut)[places]
        ranks = np.full(len(ids), _NONE)
        if len(ids) > 1:
            ranks[:-1] = np.where(part[1:] == part[:-1], self._pair_ranks(ids[:-1], ids[1:]), _NONE)
        while len(ids):
            starts = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
            best = np.minimum.reduceat(ranks, starts)
            sizes = np.diff(np.append(starts, len(ids)))
            open_ = np.repeat(best != _NONE, sizes)
            hits = np.flatnonzero(open_ & (ranks == np.repeat(best, sizes)))
            hits = hits[np.append(True, part[hits][1:] != part[hits][:-1])] if len(hits) else hits  # the leftmost
            ids[hits] = self.made[np.searchsorted(self.keys, ids[hits] * self.size + ids[hits + 1])]
            symbols[places[hits]], symbols[places[hits + 1]] = ids[hits], -1
            stay = open_.copy()
            stay[hits + 1] = False
            moved = np.cumsum(stay)[hits] - 1
            ids, part, places, ranks = ids[stay], part[stay], places[stay], ranks[stay]
            for at in (moved, moved[moved > 0] - 1):  # only pairs beside a merged symbol have changed
                inner = at[at + 1 < len(ids)]
                ranks[at] = _NONE
                ranks[inner] = np.where(part[inner] == part[inner + 1], self._pair_ranks(ids[inner], ids[inner + 1]), _NONE)

    def _queued(self, ids: list[int]) -> list[int]:
        """The same merges for one very long part, by a queue of its pairs."""
        size, pairs = len(ids), self.pairs
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        pair = lambda k: pairs.get(ids[k] * self.size + ids[after[k]]) if after[k] < size and max(ids[k], ids[after[k]]) < self.size else None
        waiting = [(found[0], k, ids[k], ids[after[k]]) for k in range(size) if (found := pair(k))]
        heapify(waiting)
        while waiting:
            _, k, one, other = heappop(waiting)
            gone = after[k]
            if ids[k] != one or gone >= size or ids[gone] != other:
                continue
            ids[k], ids[gone], after[k] = pair(k)[1], -1, after[gone]
            if after[k] < size:
                before[after[k]] = k
            for at in (k, before[k]):
                if at >= 0 and (found := pair(at)):
                    heappush(waiting, (found[0], at, ids[at], ids[after[at]]))
        return ids

    def decode(self, ids: list[int]) -> str:
        """The text of ids. Bytes that aren't UTF-8 become U+FFFD each; the mark before the text goes."""
        text = b"".join(map(self.surfaces.__getitem__, ids)).decode("utf-8", "surrogateescape")
        if not text.isascii():
            text = _STRAY.sub("�", text)
        first = next((k for k in ids if k not in self.silent), None)
        return text[1:] if first in self.led else text



def _found(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which wanted numbers are among sorted ``keys``, and where."""
    at = np.minimum(np.searchsorted(keys, wanted), max(len(keys) - 1, 0))
    return (keys[at] == wanted if len(keys) else np.zeros(len(wanted), bool)), at


@lru_cache(maxsize=2)
def _tokenizer(*parts) -> PieceBpe:
    return PieceBpe(*parts)


def _with_tokenizer(rows: DataFrame, model_file: str, schema, work: Callable[[PieceBpe, pa.RecordBatch], list[pa.Array]], text: str | None) -> DataFrame:
    """Apply ``work`` with the tokenizer, whose file only the driver has to see, in small steps of column ``text``."""
    sent = rows.sparkSession.sparkContext.broadcast(read_pieces(model_file))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _tokenizer(*sent.value)
        for step in text_steps(batches, text) if text else batches:
            yield pa.RecordBatch.from_arrays(work(bpe, step), schema.names)

    return rows.mapInArrow(apply, schema)


def _texts(step: pa.RecordBatch) -> list[str]:
    return [text or "" for text in step.column("text").to_pylist()]


def encode_documents(documents: DataFrame, model_file: str) -> DataFrame:
    """Add ``piece_ids`` (array of int), the end id last, to every document.

    A null or empty text has the end id only. Other columns stay as they are; a column of that name is replaced.
    """
    own = documents.drop("piece_ids")
    schema = own.select("*", F.array().cast("array<int>").alias("piece_ids")).schema
    return _with_tokenizer(own, model_file, schema, lambda bpe, step: [*step.columns, pa.array(bpe.encode(_texts(step)), pa.list_(pa.int32()))], "text")


def decode_documents(encoded: DataFrame, model_file: str) -> DataFrame:
    """Add ``decoded`` (string) to rows with ``piece_ids``; null ids give an empty text."""
    own = encoded.drop("decoded")
    schema = own.select("*", F.lit("").alias("decoded")).schema
    return _with_tokenizer(own, model_file, schema, lambda bpe, step: [
        *step.columns, pa.array([bpe.decode(ids or []) for ids in step.column("piece_ids").to_pylist()], pa.string())], None)


def round_trip_digests(documents: DataFrame, model_file: str) -> DataFrame:
    """``doc_id``, number of ids, and SHA-256 of the ids and of the text that they decode to.

    Ids are digested in decimal, joined by spaces. Neither ids nor decoded texts leave the worker. A null or
    empty text gives the end id; repeated rows give repeated results.
    """
    own = documents.select("doc_id", "text")
    schema = own.select("doc_id", *(F.lit(x).alias(c) for c, x in (("n_tokens", 0), ("ids_sha256", ""), ("decoded_sha256", "")))).withColumn(
        "n_tokens", F.col("n_tokens").cast("long")).schema

    def digest(bpe: PieceBpe, step: pa.RecordBatch) -> list[pa.Array]:
        encoded = bpe.encode(_texts(step))
        of_ids = [hashlib.sha256(" ".join(map(bpe.numbers.__getitem__, ids)).encode()).hexdigest() for ids in encoded]
        of_texts = [hashlib.sha256(bpe.decode(ids).encode()).hexdigest() for ids in encoded]
        return [step.column("doc_id"), pa.array(map(len, encoded), pa.int64()), pa.array(of_ids, pa.string()), pa.array(of_texts, pa.string())]

    return _with_tokenizer(own, model_file, schema, digest, "text")
