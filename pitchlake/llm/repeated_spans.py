"""Remove byte strings that occur twice or more anywhere in a corpus.

Sorting all suffixes by their first WINDOW bytes would put equal windows next to each other. The sort here
is by digits, most significant first, and goes on only where a digit is shared:

1. The first digit of a window is the least hash among the short grams in it. Windows that follow each
   other mostly share it, so a text becomes few runs of windows. Equal windows have equal digits, hence a
   run whose digit no other run has, and that has it at one place, can't repeat.
2. The second digit is a hash of all bytes under a run. Where it is shared, each window of the run repeats.
3. Of the remaining runs the bytes themselves are sorted: windows with the same first digit meet in one
   task, or, where a digit is in very many runs, are counted by Spark window by window.

Texts are joined with the findings by key; no step gathers a group of copies whole.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchlake.llm.textbytes import mix, powers, prefix_hashes, span_hashes, text_buffer, text_steps
from pitchlake.session import new_workspace

WINDOW = 200                   # bytes of a string whose repeats go
GRAM = 50                     # bytes of the grams whose least hash is a window's first digit
SORTED_ROWS = 8_000            # different runs with one first digit that one task sorts; beyond, Spark counts windows
BROADCAST_RUNS = 1_000_000     # runs to sort, of about 50 bytes each, that are broadcast to the texts at most; beyond, texts are shuffled


def text_key() -> Column:
    """Tells texts of one ``doc_id`` apart; only equal rows share both."""
    return F.xxhash64("doc_id", "text")


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Least of each ``width`` neighbours, from running minima within blocks of that width."""
    count = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[:len(values)] = values
    blocks = padded.reshape(-1, width)
    before = np.minimum.accumulate(blocks, 1).ravel()
    after = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    return np.minimum(after[:count], before[width - 1:width - 1 + count])


def window_runs(data: np.ndarray, ends: np.ndarray, window: int, gram: int) -> tuple[np.ndarray, ...]:
    """Runs of windows that share a first digit: text, first window, windows, both digits, and whether the
    gram of the first digit is in the run twice, so that windows may repeat within it."""
    nothing = np.zeros(0, np.int64)
    if len(data) < window:
        return nothing, nothing, nothing, nothing.astype(np.uint64), nothing.astype(np.uint64), nothing.astype(bool)
    prefix = prefix_hashes(data)
    first = np.arange(len(data) - gram + 1)
    grams = mix((prefix[gram:] - prefix[:-gram]) * powers(len(first), inverse=True))
    digit = sliding_minimum(grams, window - gram + 1)
    text = np.repeat(np.arange(len(ends) - 1), np.diff(ends))[:len(digit)]
    whole = first[:len(digit)] + window <= ends[text + 1]
    new = np.ones(len(digit) + 1, bool)
    new[1:-1] = (digit[1:] != digit[:-1]) | (text[1:] != text[:-1]) | (whole[1:] != whole[:-1])
    start = np.flatnonzero(new)
    start, stop = start[:-1], start[1:]
    start, stop = start[whole[start]], stop[whole[start]]
    return (text[start], start - ends[text[start]], stop - start, digit[start], span_hashes(prefix, start, stop - 1 + window),
            _has_twice(grams, digit[start], start, stop + window - gram))


def _has_twice(grams: np.ndarray, digit: np.ndarray, first: np.ndarray, last: np.ndarray, step: int = 1 << 13) -> np.ndarray:
    """Whether each range [first, last) of ``grams`` holds its digit twice or more."""
    twice = np.zeros(len(digit), bool)
    for k in range(0, len(digit), step):
        size = (last - first)[k:k + step]
        begin = np.cumsum(size) - size
        place = np.arange(size.sum()) + np.repeat(first[k:k + step] - begin, size)
        twice[k:k + step] = np.add.reduceat(grams[place] == np.repeat(digit[k:k + step], size), begin, dtype=np.int64) > 1
    return twice


def repeated_windows(group: np.ndarray, data: np.ndarray, ends: np.ndarray, window: int) -> np.ndarray:
    """For each byte place, whether the window there lies in one string and occurs again in its group."""
    repeats = np.zeros(len(data), bool)
    if len(data) < window:
        return repeats
    prefix = prefix_hashes(data)
    owner = np.repeat(np.arange(len(ends) - 1), np.diff(ends))
    place = np.arange(len(data) - window + 1)
    place = place[place + window <= ends[owner[place] + 1]]
    key = mix(span_hashes(prefix, place, place + window) + group[owner[place]].astype(np.uint64))
    _, which, count = np.unique(key, return_inverse=True, return_counts=True)
    repeats[place[count[which] > 1]] = True
    return repeats


def true_runs(flags: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First place and length of each run of true flags; runs end where texts do."""
    edge = np.zeros(len(flags) + 1, bool)
    edge[ends] = True
    before = np.concatenate([[False], flags])
    after = np.concatenate([flags, [False]])
    first = np.flatnonzero(after & (~before | edge))
    return first, np.flatnonzero(before & (~after | edge)) - first


def find_repeats(texts: DataFrame, window: int = WINDOW, gram: int = GRAM, sorted_rows: int = SORTED_ROWS) -> DataFrame:
    """Runs of windows that occur elsewhere, from rows of ``doc_id``, ``key`` and ``text``.

    Returns ``doc_id``, ``key``, ``first`` (byte where the first window begins) and ``windows``. Repeated rows give
    their runs once for each row.
    """
    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_steps(batches):
            text, first, windows, digit, whole, twice = window_runs(*text_buffer(rows.column("text")), window, gram)
            keys = [rows.column(c).take(pa.array(text)) for c in ("doc_id", "key")]
            yield pa.RecordBatch.from_arrays([*keys, pa.array(first.astype(np.int32)), pa.array(windows.astype(np.int32)),
                                              pa.array(digit.view(np.int64)), pa.array(whole.view(np.int64)), pa.array(twice)],
                                             ["doc_id", "key", "first", "windows", "digit", "whole", "twice"])

    found = texts.mapInArrow(runs, "doc_id long, key long, first int, windows int, digit long, whole long, twice boolean")
    shared = found.groupBy("digit").agg(F.count(F.lit(1)).alias("n"), F.max("twice").alias("twice")).where("n > 1 or twice").select("digit")
    found = _stored(found.join(shared, "digit"))
    strings = found.groupBy("digit", "whole").agg(F.count(F.lit(1)).alias("n"), F.max("twice").alias("twice"),
                                                     F.min(F.struct("doc_id", "key", "first", "windows")).alias("one"))
    again = found.join(strings.where("n > 1").select("digit", "whole"), ["digit", "whole"]).select("doc_id", "key", "first", "windows")

    # One run stands for all that have the same bytes. Digits with just one string are settled already.
    mixed = strings.groupBy("digit").agg(F.count(F.lit(1)).alias("strings"), F.max(F.expr("twice and n = 1")).alias("within"))
    mixed = mixed.where("strings > 1 or within").drop("within")
    open_runs = strings.join(mixed, "digit").select("one.*", "digit", "strings")
    asked = open_runs.groupBy("doc_id", "key").agg(F.collect_list(F.struct("first", "windows", "digit", "strings")).alias("runs"))
    asked = _stored(asked)
    if (asked.agg(F.sum(F.size("runs"))).first()[0] or 0) <= BROADCAST_RUNS:
        asked = F.broadcast(asked)
    distinct = texts.join(asked, [texts["doc_id"].eqNullSafe(asked["doc_id"]), texts["key"] == asked["key"]]).select(
        texts["doc_id"], texts["key"], "text", "runs")

    def bytes_of_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_steps(batches):
            data, ends = text_buffer(rows.column("text"))
            data = data.tobytes()
            runs = rows.column("runs")
            text = np.repeat(np.arange(rows.num_rows), runs.value_lengths().to_numpy())
            parts = dict(zip(("first", "windows", "digit", "strings"), runs.flatten().flatten()))
            start = ends[text] + parts["first"].to_numpy()
            strings = [data[a:b] for a, b in zip(start, start + parts["windows"].to_numpy() + window - 1)]
            yield pa.RecordBatch.from_arrays([*(rows.column(c).take(pa.array(text)) for c in ("doc_id", "key")),
                                              *(parts[c] for c in ("first", "digit", "strings")), pa.array(strings, pa.binary())],
                                             ["doc_id", "key", "first", "digit", "strings", "bytes"])

    def sort_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_groups(batches, "digit"):
            data, ends = text_buffer(rows.column("bytes"))
            at, windows = true_runs(repeated_windows(rows.column("digit").to_numpy(), data, ends, window), ends)
            yield _placed(rows, at, windows, ends)

    def hash_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_steps(bytes_of_runs(batches), "bytes"):
            data, ends = text_buffer(rows.column("bytes"))
            prefix, owner = prefix_hashes(data), np.repeat(np.arange(rows.num_rows), np.diff(ends))
            place = np.arange(len(data))
            place = place[place + window <= ends[owner + 1]]
            out = _placed(rows, place, np.ones(len(place), int), ends)
            yield pa.RecordBatch.from_arrays([*out.columns, pa.array(span_hashes(prefix, place, place + window).view(np.int64))],
                                             [*out.schema.names, "hash"])

    # Each task has one Python function to run, as each more would hold a worker of its own in the executor's memory.
    few, many = (distinct.withColumn("runs", F.filter("runs", part)).where("size(runs) > 0") for part in (
        lambda run: run["strings"] <= sorted_rows, lambda run: run["strings"] > sorted_rows))
    small = few.mapInArrow(bytes_of_runs, "doc_id long, key long, first int, digit long, strings long, bytes binary")
    small = small.repartition("digit").sortWithinPartitions("digit")
    hot = many.mapInArrow(hash_windows, f"{FOUND}, hash long")
    often = hot.groupBy("hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("hash")
    return again.unionByName(small.mapInArrow(sort_group, FOUND).where("windows > 0")).unionByName(hot.join(often, "hash").drop("hash"))


def _stored(rows: DataFrame) -> DataFrame:
    """``rows`` written to the shared folder and read again, so that what follows doesn't compute them anew."""
    path = new_workspace(rows.sparkSession, "repeats")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


FOUND = "doc_id long, key long, first int, windows int"


def _placed(rows: pa.RecordBatch, at: np.ndarray, windows: np.ndarray, ends: np.ndarray) -> pa.RecordBatch:
    """Places in strings as places in the texts that the strings are from."""
    row = np.searchsorted(ends, at, "right") - 1
    first = at - ends[row] + rows.column("first").to_numpy()[row]
    return pa.RecordBatch.from_arrays([*(rows.column(c).take(pa.array(row)) for c in ("doc_id", "key")), pa.array(first.astype(np.int32)),
                                       pa.array(windows.astype(np.int32))], ["doc_id", "key", "first", "windows"])


def whole_groups(batches: Iterator[pa.RecordBatch], column: str, least: int = 4_000) -> Iterator[pa.RecordBatch]:
    """Join and cut batches sorted by ``column`` so that each group's rows come in one batch."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        values = batch.column(column).to_numpy()
        if not len(values):
            continue
        cut = int(np.searchsorted(values, values[-1]))  # the last group may go on
        if cut and sum(b.num_rows for b in held) + cut >= least:
            yield pa.concat_batches([*held, batch.slice(0, cut)])
            held = [batch.slice(cut)]
        else:
            held.append(batch)
    if held:
        yield pa.concat_batches(held)


def mark_repeats(documents: DataFrame, window: int = WINDOW, **settings) -> DataFrame:
    """``documents`` with ``removals``: runs of windows (``first``, ``windows``) that occur elsewhere, or null.

    Bytes under these windows repeat. Texts shorter than a window, empty and null ones have none.
    """
    own = documents.drop("removals").withColumn("__key", text_key())
    texts = own.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("__key").alias("key"), F.coalesce("text", F.lit("")).alias("text"))
    found = find_repeats(texts, window, **settings).groupBy("doc_id", "key").agg(F.collect_set(F.struct("first", "windows")).alias("removals"))
    found = found.select(F.col("doc_id").alias("__found_id"), F.col("key").alias("__found_key"), "removals")
    return own.join(found, F.col("doc_id").eqNullSafe(F.col("__found_id")) & (F.col("__key") == F.col("__found_key")), "left").drop(
        "__key", "__found_id", "__found_key")


def kept_bytes(text: bytes, removals: list[tuple[int, int]], window: int) -> tuple[bytes, int]:
    """What is left of a text without the bytes under the windows, and the number of gaps."""
    kept, gaps, place, end = [], 0, 0, -1
    for first, windows in sorted(removals):
        if first > end:
            gaps += 1
            kept.append(text[place:first])
        end = place = max(end, first + windows - 1 + window)
    return b"".join([*kept, text[place:]]), gaps


def removal_digests(marked: DataFrame, window: int = WINDOW) -> DataFrame:
    """``doc_id``, sizes and the SHA-256 of what is left, from rows with ``removals``."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            out = []
            for text, runs in zip(rows.column("text").cast(pa.binary()).to_pylist(), rows.column("removals").to_pylist()):
                left, gaps = kept_bytes(text or b"", [(r["first"], r["windows"]) for r in runs or ()], window)
                size = len(text or b"")
                out.append((size, size - len(left), gaps, hashlib.sha256(left).hexdigest()))
            columns = zip(*out) if out else [[]] * 4
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), *(pa.array(c, k) for c, k in zip(columns, [pa.int64()] * 3 + [pa.string()]))],
                                             ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    return marked.select("doc_id", "text", "removals").mapInArrow(digest, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def without_repeats(documents: DataFrame, window: int = WINDOW, **settings) -> DataFrame:
    """``documents`` with repeated strings cut out of ``text``. Characters cut in two go as a whole; null stays null."""
    marked = mark_repeats(documents, window, **settings)
    place = marked.columns.index("text")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            texts = [text if text is None or not runs else
                     kept_bytes(text, [(r["first"], r["windows"]) for r in runs], window)[0].decode("utf-8", "ignore")
                     for text, runs in zip(rows.column("text").cast(pa.binary()).to_pylist(), rows.column("removals").to_pylist())]
            texts = [x.decode() if isinstance(x, bytes) else x for x in texts]
            columns = [pa.array(texts, pa.string()) if k == place else c for k, c in enumerate(rows.columns[:-1])]
            yield pa.RecordBatch.from_arrays(columns, rows.schema.names[:-1])

    return marked.mapInArrow(cut, marked.drop("removals").schema)
