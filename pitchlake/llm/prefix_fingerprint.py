"""Document fingerprints from polynomial hashes of prefixes.

Prefix hashes modulo two primes give the hash of any span in a step. A fingerprint holds the hashes of short
spans of one length, chosen by their content alone: those with the lowest mixed hashes of all places. Equal
passages thus give equal spans wherever they stand, and an edit costs only the spans over it, however long
the text is. Prefix arrays also tell by binary search how far two texts agree from given places on.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PRIMES = (2_147_483_647, 2_147_483_629)
BASE = 911_382_323
SPAN = 16                      # characters of a span
SPANS = 128                    # different spans that a fingerprint holds at most; a likeness is off by about 0.04
BUCKET_ROWS = 2_000            # neighbouring documents in a bucket, about
MOST_BUCKETS = 10_000


@lru_cache(maxsize=4)
def _powers(size: int, prime: int, inverse: bool) -> np.ndarray:
    out = np.ones(size, np.uint64)
    factor, done = pow(BASE, -1 if inverse else 1, prime), 1
    while done < size:
        more = min(done, size - done)
        out[done:done + more] = out[:more] * np.uint64(pow(factor, done, prime)) % np.uint64(prime)
        done += more
    return out


def powers(size: int, prime: int, inverse: bool = False) -> np.ndarray:
    return _powers(1 << max(14, (size - 1).bit_length()), prime, inverse)[:size]


def prefix_array(codes: np.ndarray, prime: int) -> np.ndarray:
    """Hashes of all prefixes of code points: sums of (code + 1) * BASE**place modulo the prime."""
    out = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum((codes + np.uint64(1)) * powers(len(codes), prime) % np.uint64(prime), out=out[1:])
    return out % np.uint64(prime)


def span_hash(prefix: np.ndarray, first: np.ndarray, last: np.ndarray, prime: int) -> np.ndarray:
    """Hashes of the spans [first, last), comparable wherever they stand."""
    p = np.uint64(prime)
    return (prefix[last] + p - prefix[first]) % p * powers(len(prefix), prime, True)[first] % p


def common_extension(a: np.ndarray, b: np.ndarray, i: int, j: int, prime: int = PRIMES[0]) -> int:
    """How far two texts agree from places i and j on, by binary search in their prefix arrays."""
    low, high = 0, min(len(a) - 1 - i, len(b) - 1 - j)
    while low < high:
        half = (low + high + 1) // 2
        one = span_hash(a, np.array([i]), np.array([i + half]), prime)
        low, high = (half, high) if one == span_hash(b, np.array([j]), np.array([j + half]), prime) else (low, half - 1)
    return low


def fingerprint(text: str) -> str:
    """Hashes of the chosen spans of a text in hex, ascending and joined by commas; empty for an empty text."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    if not len(codes):
        return ""
    one, two = (prefix_array(codes, p) for p in PRIMES)
    size = min(SPAN, len(codes))
    first = np.arange(len(codes) - size + 1)
    order = span_hash(one, first, first + size, PRIMES[0]) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)
    # Few places are low enough to be chosen, so only those are sorted, unless a text repeats itself too much
    low = np.flatnonzero(order <= np.uint64((4 * SPANS << 32) // len(order))) if len(order) > 8 * SPANS else first
    found, places = np.unique(order[low], return_index=True)
    if len(found) < SPANS and len(low) < len(order):
        low = first
        found, places = np.unique(order, return_index=True)
    chosen = low[places[:SPANS]]
    other = span_hash(two, chosen, chosen + size, PRIMES[1])
    return ",".join(f"{h << 31 | g:x}" for h, g in zip(found[:SPANS].tolist(), other.tolist()))


def likeness(a: str, b: str) -> float:
    """Share of the different spans of two texts, 0 to 1, that both have, from their fingerprints alone.

    The lowest hashes of both fingerprints together are a random part of all spans of both texts.
    """
    if a == b:
        return 1.0
    if not a or not b:
        return 0.0
    own, other = ({int(x, 16) for x in f.split(",")} for f in (a, b))
    both = own & other
    lowest = sorted(own | other)
    if max(len(own), len(other)) == SPANS:  # else both hold all their spans
        lowest = lowest[:SPANS]
    shared = sum(h in both for h in lowest)
    return 2 * shared / (len(lowest) + shared)


def with_next_document(documents: DataFrame) -> DataFrame:
    """Rows of ``doc_id`` and ``text`` in buckets, so that each row's successor is in its bucket.

    The order is descending ``doc_id`` (null last, then by text); the first document follows the last.
    Split points come from percentiles of the ids. A copy of each bucket's first document, with ``guest``
    set, ends the bucket before it.
    """
    lowest = -(1 << 63)
    ids = documents.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(lowest)).alias("id"))
    count, top = ids.agg(F.count("id"), F.max("id")).first()
    buckets = max(1, min(MOST_BUCKETS, count // BUCKET_ROWS))
    firsts = {top} if count else {0}
    if buckets > 1:
        firsts |= set(ids.agg(F.percentile_approx("id", [k / buckets for k in range(1, buckets)], F.lit(100_000))).first()[0])
    sent = documents.sparkSession.sparkContext.broadcast(np.array(sorted(firsts)))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        firsts = sent.value
        for batch in batches:
            ids = batch.column("doc_id").cast(pa.int64()).fill_null(lowest)
            place = np.searchsorted(firsts, ids.to_numpy(), "left")  # ids up to the first of bucket k, above that of k - 1
            leads = np.flatnonzero(firsts[place] == ids.to_numpy())
            before = (place[leads] + 1) % len(firsts)
            for rows, bucket, guest in ((batch, place, False), (batch.take(pa.array(leads)), before, True)):
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(bucket.astype(np.int32)), pa.array([guest] * rows.num_rows, pa.bool_())],
                                                 ["doc_id", "text", "bucket", "guest"])

    rows = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    placed = rows.mapInArrow(place, rows.select("*", F.lit(0).alias("bucket"), F.lit(False).alias("guest")).schema)
    return placed.repartition("bucket").sortWithinPartitions("bucket", "guest", F.col("doc_id").desc_nulls_last(), "text")


FOUND = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"


def fingerprint_documents(documents: DataFrame) -> DataFrame:
    """Fingerprint every text and the same text with its second half replaced by the next document's start.

    Returns FOUND: the likeness of a text's fingerprint to the edited text's and to the next document's.
    Null texts are empty; two empty texts are alike. A repeated row follows its copy. Other columns are
    not kept.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            out = []
            for doc_id, text, bucket, guest in zip(*(c.to_pylist() for c in batch.columns)):
                own = fingerprint(text)
                if held and held[0] == bucket:
                    out.append(_compared(*held[1:], text, own))
                held = None if guest else (bucket, doc_id, text, own)
            names = [x.split()[0] for x in FOUND.split(", ")]
            kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out) if out else [[]] * len(kinds), kinds)], names)

    return with_next_document(documents).mapInArrow(compare, FOUND)


def _compared(doc_id: int | None, text: str, own: str, following: str, next_own: str) -> tuple:
    half = len(text) // 2
    edited = text[:len(text) - half] + following[:half]
    changed = fingerprint(edited)
    return (doc_id, len(text), hashlib.sha256(edited.encode()).hexdigest(), own, changed, likeness(own, changed), likeness(own, next_own))
