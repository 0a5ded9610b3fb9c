"""Exact ranked search with posting lists in geometric blocks.

Documents are read once for their length and their counts of the query terms. Each task then indexes its
documents group by group: a term's posting list is dealt to blocks of documents that point the same way, and a
block keeps, for every term, the greatest weight that any of its documents has. A query visits its terms from
the weightiest on. The sum over a block's greatest weights bounds the score of all in it, so a block is read
only if that could still enter the best found so far, and a term's list only if what is left of the query could.
Nothing is skipped on an estimate: the result is that of scoring every document.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchlake.llm.textbytes import text_steps
from pitchlake.session import checkpoint_root

BEST = 50
#: Queries that are searched for at a time; their terms and blocks have to fit in a worker.
QUERIES_AT_ONCE = 1000
#: Documents that are indexed at a time, and documents of a block, on average.
GROUP, BLOCK = 4096, 32
#: Numbers that stand for the direction of a document when posting lists are dealt to blocks.
DIRECTIONS = 8

# Letters and digits stay, A-Z in lower case; all other characters below U+0080 separate terms.
_TERMS = bytes(b + 32 if 65 <= b <= 90 else b if chr(b).isalnum() or b >= 128 else 32 for b in range(128)) + bytes(range(128, 256))


def terms(text: str | None) -> list[bytes]:
    """The terms of a text, in UTF-8."""
    return (text or "").encode().translate(_TERMS).split(b" ")


def term_weight(documents: int, having: int) -> int:
    """Weight of a term that ``having`` of ``documents`` have."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * having + 1)))


def _counted(documents: DataFrame, vocabulary: list[bytes]) -> DataFrame:
    """``doc_id``, ``n`` terms, and the numbers and counts of the vocabulary's terms in each whole text."""
    sent = documents.sparkSession.sparkContext.broadcast({t: k for k, t in enumerate(vocabulary)})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = sent.value
        for rows in text_steps(batches):
            sizes, ends, found, times = [], [0], [], []
            for text in rows.column("text"):
                words = terms(text.as_py())
                counts = Counter(words)
                sizes.append(len(words) - counts[b""])
                its = known.keys() & counts.keys()
                found += [known[t] for t in its]
                times += [counts[t] for t in its]
                ends.append(len(found))
            lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(x, pa.int32())) for x in (found, times)]
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(sizes, pa.int64()), *lists], ["doc_id", "n", "terms", "times"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(count, "doc_id long, n long, terms array<int>, times array<int>")


class Searcher:
    """The best documents of every query so far."""

    def __init__(self, queries: list[list[int]], weights: np.ndarray, documents: int, length: int, best: int = BEST):
        self.weights, self.documents, self.length, self.best = weights, documents, length, best
        # Weightiest terms first.
        self.queries = [np.array(sorted(q, key=lambda t: -weights[t]), np.int64) for q in queries]
        self.scores = [np.zeros(0, np.int64) for _ in queries]
        self.ids = [np.zeros(0, np.int64) for _ in queries]
        together = [set() for _ in weights]
        for q in queries:
            for t in q:
                together[t].update(q)
        #: For each term, those that occur with it in a query: its blocks need no others.
        self.beside = [np.array(sorted(x), np.int64) for x in together]
        self.directions = np.random.default_rng(5).normal(size=(len(weights), DIRECTIONS)).astype(np.float32)

    def add(self, ids: np.ndarray, sizes: np.ndarray, ends: np.ndarray, found: np.ndarray, times: np.ndarray) -> None:
        """Search a group of documents."""
        rows = np.repeat(np.arange(len(ids)), np.diff(ends))
        damping = 50 + (50 * sizes * self.documents) // self.length
        times = times.astype(np.int64)
        impacts = np.zeros((len(ids), len(self.weights)), np.int64)
        values = self.weights[found] * ((1_000_000_000 * times) // (1000 * times + 20 * damping[rows]))
        impacts[rows, found] = values
        greatest = impacts.max(axis=0)
        pointing = np.add.reduceat(values.astype(np.float32)[:, None] * self.directions[found], ends[:-1], axis=0)
        by_term = np.argsort(found, kind="stable")
        posted, firsts = rows[by_term], np.searchsorted(found[by_term], np.arange(len(self.weights) + 1))
        blocks: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}
        seen = np.full(len(ids), -1)
        for k, query in enumerate(self.queries):
            left = np.append(np.cumsum(greatest[query][::-1])[::-1], 0)
            for j, t in enumerate(query.tolist()):
                least = self._least(k)
                if left[j] < least or not left[j]:
                    break  # documents that have none of the terms before can't enter
                if firsts[t] == firsts[t + 1]:
                    continue
                if t not in blocks:
                    blocks[t] = self._blocks(posted[firsts[t]:firsts[t + 1]], pointing, impacts, self.beside[t])
                listed, starts, summaries = blocks[t]
                bounds = summaries[:, np.searchsorted(self.beside[t], query)].sum(axis=1)
                read = listed[np.repeat(bounds >= least, np.diff(np.append(starts, len(listed))))]
                read = read[seen[read] != k]
                seen[read] = k
                self._enter(k, ids[read], impacts[np.ix_(read, query)].sum(axis=1))

    def _blocks(self, listed: np.ndarray, pointing: np.ndarray, impacts: np.ndarray, beside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """A posting list in the order of its blocks, where they begin, and their greatest weights of terms ``beside`` it."""
        centres = listed[::BLOCK]  # documents of the list, which lie in it as they came
        ways = pointing[listed]
        lengths = np.linalg.norm(pointing[centres], axis=1) + 1e-9
        nearest = (ways @ (pointing[centres] / lengths[:, None]).T).argmax(axis=1)
        order = np.argsort(nearest, kind="stable")
        listed, nearest = listed[order], nearest[order]
        starts = np.flatnonzero(np.append(True, nearest[1:] != nearest[:-1]))
        return listed, starts, np.maximum.reduceat(impacts[np.ix_(listed, beside)], starts, axis=0)

    def _least(self, k: int) -> int:
        """The score that a document needs to enter a query's best."""
        return int(self.scores[k][-1]) if len(self.scores[k]) == self.best else 1

    def _enter(self, k: int, ids: np.ndarray, scores: np.ndarray) -> None:
        good = scores >= self._least(k)
        if good.any():
            scores, ids = np.append(self.scores[k], scores[good]), np.append(self.ids[k], ids[good])
            order = np.lexsort((ids, -scores))[:self.best]
            self.scores[k], self.ids[k] = scores[order], ids[order]


def _found(counted: DataFrame, queries: list[list[int]], weights: list[int], documents: int, length: int, best: int) -> DataFrame:
    """``query``, ``doc_id`` and ``score`` of the best documents of each task."""
    sent = counted.sparkSession.sparkContext.broadcast((queries, np.array(weights, np.int64)))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searcher = Searcher(*sent.value, documents, length, best)
        for batch in batches:
            for first in range(0, batch.num_rows, GROUP):
                rows = batch.slice(first, GROUP)
                columns = [rows.column(c) for c in ("terms", "times")]
                ends = np.append(0, np.cumsum(columns[0].value_lengths().to_numpy(zero_copy_only=False)))
                searcher.add(rows.column("doc_id").to_numpy(), rows.column("n").to_numpy(), ends, *(c.flatten().to_numpy() for c in columns))
        sizes = [len(x) for x in searcher.ids]
        if sum(sizes):
            yield pa.RecordBatch.from_arrays([pa.array(np.repeat(np.arange(len(sizes)), sizes)), pa.array(np.concatenate(searcher.ids)),
                                              pa.array(np.concatenate(searcher.scores))], ["query", "doc_id", "score"])

    return counted.where("size(terms) > 0").mapInArrow(search, "query long, doc_id long, score long")


def search(documents: DataFrame, items: DataFrame, best: int = BEST) -> DataFrame:
    """The ``best`` documents for every item: ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``.

    Only scores above 0 count; of equal ones the lesser ``doc_id`` comes first. A null text has no terms, an
    item without terms no result. Repeated rows of an item count once; repeated rows of a document are
    documents of their own. Items are searched for in blocks, each in one pass over all documents.
    """
    spark = documents.sparkSession
    checkpoint_root(spark)
    items = items.select("item_id", "text").distinct()
    blocks = max(1, -(-items.count() // QUERIES_AT_ONCE))
    results = []
    for block in range(blocks):
        asked = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        wanted = [{*terms(item.text)} - {b""} for item in asked]
        vocabulary = sorted(set().union(*wanted))
        counted = _counted(documents, vocabulary).checkpoint()
        size, length = counted.where("n > 0").agg(F.count(F.lit(1)), F.sum("n")).first()
        having = dict(counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
        weights = [term_weight(size, having.get(k, 0)) for k in range(len(vocabulary))]
        number = {t: k for k, t in enumerate(vocabulary)}
        found = _found(counted, [[number[t] for t in sorted(w)] for w in wanted], weights, size, length or 1, best)
        names = spark.createDataFrame([(k, item.item_id) for k, item in enumerate(asked)], "query long, item_id long")
        order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
        ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
        results.append(ranked.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score"))
    out = results[0]
    for more in results[1:]:
        out = out.unionAll(more)
    return out
