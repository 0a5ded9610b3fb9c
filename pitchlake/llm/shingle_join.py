"""Exact Jaccard join of documents on word shingles, as a blocked sparse matrix product.

Rows of the matrix are distinct shingle sets, columns are shingles. A row may miss only so many of its
shingles in a partner of the wanted similarity. Taking the rarest columns first, it therefore shares one of
its first few columns with every partner; a row whose shingles are mostly its own has none and is done.
Long rows use a hash-random part of the columns, the same for all rows of like length; a partner is then
overlooked with a chance under MISS, less than that of a hash collision.

Rows that meet in a column are multiplied block by block to count their overlap. First each column's rows
are multiplied with one of them only. Links found there join most copies into components, and just rows of
different components that share a column are multiplied after that, so groups of copies never make all
their pairs, yet no link between components is lost. What is left of a column is dealt to blocks, and blocks are
multiplied as matrices of parity sketches. Sketches differ in no more bits than the sets do in shingles, which
rules most pairs out without their sets; only the others leave a block, to have their overlap counted. A pair that
shares several columns leaves only the first of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, reduce
from math import comb, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlake.llm.textbytes import WHITE_SPACE, broadcast_if_small, mix, prefix_hashes, span_hashes, text_buffer, text_steps
from pitchlake.session import checkpoint_root

WORDS = 5                      # words of a shingle
PER_CENT = 80                  # least similarity of linked documents
COLUMNS = 64                   # shingles of a long row that are used, at least; twice as many at most
MISS = 1e-15
BROADCAST_ROWS = 2_000_000     # keys of candidate texts that are broadcast at most; beyond, texts are shuffled
PAIRS_PER_ROW = 20             # remaining pairs, for each entry of the matrix, up to which all are multiplied at once
STAR_ROUNDS = 6                # tries to join components more cheaply before that, as long as each halves what is left
BLOCK = 256                    # rows of a column that are multiplied with as many others in one step
PAIRS_AT_ONCE = 1 << 18        # pairs whose sketches a worker compares at a time
SKETCH_LONGS = 8               # 64-bit words of a parity sketch
SKETCH_LEVELS = 2              # levels below a row's own from which its sketch takes shingles; each doubles them

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def shingle_sets(data: np.ndarray, ends: np.ndarray) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text; one for the whole sequence if it has fewer words."""
    data = LOWER[data]
    inside = np.append(~WHITE_SPACE[data], False)
    cut = np.zeros(len(data) + 1, bool)
    cut[ends] = True
    before = np.concatenate([[False], inside[:-1]])
    first = np.flatnonzero(inside & (~before | cut))
    last = np.flatnonzero(before & (~inside | cut))
    words = span_hashes(prefix_hashes(data), first, last)
    count = np.diff(np.searchsorted(first, ends))
    rolled = np.zeros(max(0, len(words) - WORDS + 1), np.uint64)
    for j in range(WORDS):
        rolled = mix(rolled * np.uint64(0x9E3779B97F4A7C15) + words[j:j + len(rolled)])
    sets, place = [], 0
    for n in count.tolist():
        if n >= WORDS:
            sets.append(np.unique(rolled[place:place + n - WORDS + 1]))
        else:
            whole = np.array([n], np.uint64)
            for w in words[place:place + n]:
                whole = mix(whole * np.uint64(0x9E3779B97F4A7C15) + w)
            sets.append(whole if n else whole[:0])
        place += n
    return sets


@lru_cache(maxsize=1024)
def missing_in_sample(size: int) -> int:
    """Shingles of a random part of ``size`` that a partner may lack, but for a chance under MISS."""
    share, tail, k = 1 - PER_CENT / 100, 0.0, size
    while k > 0:
        tail += comb(size, k) * share ** k * (1 - share) ** (size - k)
        if tail > MISS:
            return k
        k -= 1
    return 0


def matrix_rows(grams: np.ndarray) -> list[tuple[int, int, np.ndarray]]:
    """The blocks that a set joins by its length: level, shingles that a partner may lack, columns used.

    Level k uses the columns whose hash begins with k zero bits. A set near a level's upper end also joins
    the next, where its longer partners are.
    """
    n = len(grams)
    level = max(0, (n // COLUMNS).bit_length() - 1)
    out = []
    for k in (level, level + 1) if n * 100 >= PER_CENT * (COLUMNS << (level + 1)) else (level,):
        used = grams[:np.searchsorted(grams, np.uint64(1 << (64 - k)))] if k else grams
        lacks = n * (100 - PER_CENT) // 100
        out.append((k, min(lacks, missing_in_sample(len(used))) if k else lacks, used))
    return out


def parity_sketch(grams: np.ndarray) -> np.ndarray:
    """For each of 64 * SKETCH_LONGS parts of all hashes, whether the set has an odd number of them."""
    bits = 64 * SKETCH_LONGS
    odd = np.bincount((grams % np.uint64(bits)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def sketched_part(grams: np.ndarray, level: int) -> np.ndarray:
    """The shingles that the sketch of a row in a block of this level is made from; all, at low levels."""
    k = max(0, level - SKETCH_LEVELS)
    return grams[:np.searchsorted(grams, np.uint64(1 << (64 - k)))] if k else grams


def linked_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (least node that it reaches) for every node of links ``a``, ``b``.

    Each round takes over the least label among neighbours and then that label's own label.
    """
    both = links.select("a", "b").unionAll(links.select("b", "a")).distinct().checkpoint()
    labels = both.groupBy(F.col("a").alias("node")).agg(F.least(F.first("a"), F.min("b")).alias("root")).checkpoint()
    while True:
        near = both.join(labels, both["b"] == labels["node"]).groupBy("a").agg(F.min("root").alias("near"))
        best = labels.join(near, labels["node"] == near["a"]).select("node", "root", F.least("root", "near").alias("best"))
        up = labels.select(F.col("node").alias("up"), F.col("root").alias("up_root"))
        new = best.join(up, F.col("best") == F.col("up")).select("node", F.col("root").alias("old"), F.least("best", "up_root").alias("root")).checkpoint()
        labels = new.drop("old")
        if new.where("root < old").isEmpty():
            return labels


def _sets_of(texts: DataFrame) -> DataFrame:
    """One row for each block that a document joins; the ``main`` one stands for the document."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_steps(batches):
            out = []
            for k, grams in enumerate(shingle_sets(*text_buffer(rows.column("text")))):
                node = int(mix(mix(grams).sum(keepdims=True) + np.uint64(len(grams))).view(np.int64)[0]) if len(grams) else None
                for j, (level, lacks, used) in enumerate(matrix_rows(grams)):
                    part = sketched_part(grams, level)
                    out.append((k, node, len(grams), j == 0, level, lacks, len(used), len(part), parity_sketch(part), mix(used + np.uint64(level)).view(np.int64)))
            text, *columns, sketches, grams = zip(*out)
            ends = np.concatenate([[0], np.cumsum([len(x) for x in grams])]).astype(np.int32)
            kinds = [pa.int64(), pa.int64(), pa.bool_(), pa.int32(), pa.int32(), pa.int32(), pa.int32()]
            starts = np.arange(len(sketches) + 1, dtype=np.int32) * SKETCH_LONGS
            yield pa.RecordBatch.from_arrays([*(rows.column(c).take(pa.array(text)) for c in ("doc_id", "key")), *map(pa.array, columns, kinds),
                                              pa.ListArray.from_arrays(pa.array(starts), pa.array(np.concatenate(sketches))),
                                              pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(grams)))],
                                             ["doc_id", "key", "node", "n", "main", "level", "lacks", "used", "sketched", "sketch", "grams"])

    return texts.mapInArrow(read, "doc_id long, key long, node long, n long, main boolean, level int, lacks int, used int, sketched int, sketch array<long>, grams array<long>")


ROW = ["node", "n", "level", "most"]


def _matrix(sets: DataFrame) -> DataFrame:
    """Entries ``gram`` and ROW by which every row meets each of its partners."""
    # Only two numbers of each entry are shuffled; what else a row needs joins it once its columns are chosen.
    rows = sets.where("node is not null").withColumn("row", F.xxhash64("node", "level"))
    entries = rows.groupBy("row").agg(F.first("grams").alias("grams")).select("row", F.explode("grams").alias("gram"))
    common = entries.groupBy("gram").agg(F.count(F.lit(1)).alias("df")).where("df > 1")
    columns = entries.join(common, "gram").groupBy("row").agg(F.sort_array(F.collect_list(F.struct("df", "gram"))).alias("columns"))
    facts = rows.groupBy("row").agg(*(F.first(c).alias(c) for c in (*ROW[:3], "lacks", "used")))
    needed = F.col("lacks") + 1 - (F.col("used") - F.size("columns"))
    # No partner has more of a row's shingles than those that other rows have. A random part doesn't tell for all.
    most = F.when(F.col("level") == 0, F.size("columns")).otherwise(F.col("n"))
    return (columns.join(facts, "row").where(needed > 0).withColumn("most", most).select(*ROW, F.explode(F.slice("columns", F.lit(1), needed)).alias("column"))
            .select(*ROW, F.col("column.gram").alias("gram")))


def _grams_of(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """Whole shingle sets, packed, of the ``wanted`` nodes, each from one document that has it."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_steps(batches):
            packed = [x.tobytes() for x in shingle_sets(*text_buffer(rows.column("text")))]
            yield pa.RecordBatch.from_arrays([rows.column("node"), pa.array(packed, pa.binary())], ["node", "packed"])

    wanted = broadcast_if_small(wanted.withColumnRenamed("key", "__key"), BROADCAST_ROWS)
    found = texts.join(wanted, texts["doc_id"].eqNullSafe(wanted["of_doc"]) & (F.col("key") == F.col("__key")))
    return found.select("node", "text").mapInArrow(pack, "node long, packed binary").dropDuplicates(["node"])


def _multiplied(pairs: DataFrame, packed: DataFrame) -> DataFrame:
    """Links among pairs ``a``, ``b``: those whose counted overlap reaches the bound that their sizes set."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            linked = np.zeros(rows.num_rows, bool)
            for k, (one, other) in enumerate(zip(rows.column("grams_a"), rows.column("grams_b"))):
                one, other = np.frombuffer(one.as_buffer(), np.uint64), np.frombuffer(other.as_buffer(), np.uint64)
                both = len(one) + len(other) - len(np.union1d(one, other))
                linked[k] = 100 * both >= PER_CENT * (len(one) + len(other) - both)
            yield pa.RecordBatch.from_arrays(rows.columns[:2], ["a", "b"]).filter(pa.array(linked))

    sides = pairs
    for side in "ab":
        sides = sides.join(packed.select(F.col("node").alias(side), F.col("packed").alias(f"grams_{side}")), side)
    return sides.select("a", "b", "grams_a", "grams_b").mapInArrow(count, "a long, b long")


def _similar_size():
    """Whether the greatest overlap that a pair can have is enough for its sizes."""
    overlap = F.least("most", "most_b")
    return 100 * overlap >= PER_CENT * (F.col("n") + F.col("n_b") - overlap)


def similar_sketches(apart: np.ndarray, both: np.ndarray, level: np.ndarray) -> np.ndarray:
    """Whether pairs whose sketches are ``apart`` in so many bits may have the wanted similarity.

    ``both`` is how many shingles the two sketches were made from. Where they stand for whole sets the bound is
    exact. For a random part, Bernstein's inequality widens it so that a link is lost with a chance under MISS.
    """
    share, rare = 1 - PER_CENT / 100, -log(MISS)
    union = both * 0.65 + 20  # no linked pair's parts have a larger union, but for that chance
    widened = union * share + rare / 3 + np.sqrt(rare * rare / 9 + union * (2 * rare * share * (1 - share)))
    return apart <= np.where(level <= SKETCH_LEVELS, both * (100 - PER_CENT) // (100 + PER_CENT), widened)


MEMBER = ["root", "node", "n", "most", "level", "sketched", "sketch", "earlier"]


ROWS_APART = np.uint64(0x9E3779B97F4A7C15)  # keeps the columns of different rows apart in one sorted array


def sorted_columns(starts: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Every row's columns in one array to search in; row k has those from ``starts[k]`` to ``starts[k + 1]``."""
    return np.sort(columns + np.repeat(np.arange(len(starts) - 1, dtype=np.uint64), np.diff(starts)) * ROWS_APART)


def share_column(i: np.ndarray, j: np.ndarray, starts: np.ndarray, columns: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Whether row ``i`` has a column in common with row ``j`` of the ``known`` side, for each pair."""
    shared = np.zeros(len(i), bool)
    left, place = np.arange(len(i)), 0
    while len(known):
        left = left[starts[i[left]] + place < starts[i[left] + 1]]
        if not len(left):
            break
        wanted = columns[starts[i[left]] + place] + j[left].astype(np.uint64) * ROWS_APART
        found = known[np.minimum(np.searchsorted(known, wanted), len(known) - 1)] == wanted
        shared[left[found]] = True
        left, place = left[~found], place + 1
    return shared


def _blocks(placed: DataFrame, sketches: DataFrame, sizes: DataFrame) -> DataFrame:
    """Pairs of blocks ``one``, ``other`` of rows that share a column; a column of few rows is one block."""
    blocks = F.ceil(F.col("rows") / F.lit(BLOCK))
    rows = placed.groupBy("node", "level").agg(*(F.first(c).alias(c) for c in ("root", "n", "most")), F.sort_array(F.collect_list("gram")).alias("columns"))
    members = rows.join(sketches, ["node", "level"]).select("*", F.posexplode("columns").alias("place", "gram"))
    dealt = members.withColumn("earlier", F.slice("columns", F.lit(1), F.col("place"))).join(sizes.select("gram", blocks.alias("blocks")), "gram")
    packed = dealt.groupBy("gram", "blocks", F.pmod(F.xxhash64("node"), F.col("blocks")).alias("block")).agg(
        F.collect_list(F.struct(*MEMBER)).alias("one")).checkpoint()
    several = packed.where("blocks > 1")
    other = several.select("gram", F.col("block").alias("block_b"), F.col("one").alias("other"))
    across = several.join(other, "gram").where("block < block_b").select("one", "other")
    return packed.select("one", F.col("one").alias("other")).unionAll(across)


def _near_pairs(blocks: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` between blocks whose rows aren't joined yet and may be similar, by size and by sketch.

    Rows that also share an earlier column are left to that column's blocks.
    """
    def side(column: pa.ListArray) -> tuple[np.ndarray, dict[str, np.ndarray]]:
        members = column.flatten()
        values = {c: members.field(c).to_numpy(zero_copy_only=False) for c in MEMBER[:-2]}
        values["sketch"] = members.field("sketch").flatten().to_numpy(zero_copy_only=False).view(np.uint64).reshape(-1, SKETCH_LONGS)
        earlier = members.field("earlier")
        starts = np.append(0, np.cumsum(earlier.value_lengths().to_numpy(zero_copy_only=False)))
        values["earlier"] = starts, earlier.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
        return np.append(0, np.cumsum(column.value_lengths().to_numpy(zero_copy_only=False))), values

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            (firsts, one), (firsts_b, other) = side(rows.column("one")), side(rows.column("other"))
            width, known = np.diff(firsts_b), sorted_columns(*other["earlier"])
            ends = np.append(0, np.cumsum(np.diff(firsts) * width))
            for start in range(0, int(ends[-1]), PAIRS_AT_ONCE):
                cell = np.arange(start, min(start + PAIRS_AT_ONCE, int(ends[-1])))
                block = np.searchsorted(ends, cell, "right") - 1
                i, j = np.divmod(cell - ends[block], width[block])
                i, j = i + firsts[block], j + firsts_b[block]
                overlap = np.minimum(one["most"][i], other["most"][j]).astype(np.int64)
                good = (one["root"][i] != other["root"][j]) & (one["node"][i] != other["node"][j])
                good &= 100 * overlap >= PER_CENT * (one["n"][i].astype(np.int64) + other["n"][j] - overlap)
                i, j = i[good], j[good]
                apart = np.bitwise_count(one["sketch"][i] ^ other["sketch"][j]).sum(axis=1, dtype=np.int64)
                good = similar_sketches(apart, one["sketched"][i].astype(np.int64) + other["sketched"][j], one["level"][i])
                i, j = i[good], j[good]
                first = ~share_column(i, j, *one["earlier"], known)
                a, b = one["node"][i[first]], other["node"][j[first]]
                pairs = np.unique(np.stack([np.minimum(a, b), np.maximum(a, b)], axis=1), axis=0)
                yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    return blocks.mapInArrow(multiply, "a long, b long").distinct()


def _near_stars(pairs: DataFrame, sketches: DataFrame) -> DataFrame:
    """Those of the pairs ``a``, ``b`` that meet in a ``level`` whose sketches are near enough."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            one, other = (rows.column(c).flatten().to_numpy(zero_copy_only=False).view(np.uint64).reshape(-1, SKETCH_LONGS) for c in ("sketch", "sketch_b"))
            near = similar_sketches(np.bitwise_count(one ^ other).sum(axis=1, dtype=np.int64), rows.column("both").to_numpy(), rows.column("level").to_numpy())
            yield rows.select(["a", "b"]).filter(pa.array(near))

    one = sketches.select(F.col("node").alias("a"), "level", "sketched", "sketch")
    other = sketches.select(F.col("node").alias("b"), "level", F.col("sketched").alias("sketched_b"), F.col("sketch").alias("sketch_b"))
    met = pairs.distinct().join(one, ["a", "level"]).join(other, ["b", "level"])
    both = (F.col("sketched") + F.col("sketched_b")).cast("long")
    return met.select("a", "b", "level", both.alias("both"), "sketch", "sketch_b").mapInArrow(compare, "a long, b long").distinct()


def _links(entries: DataFrame, sketches: DataFrame, packed: DataFrame) -> DataFrame:
    """Links that connect all rows that any links connect."""
    links, components, before, size = [], None, 0, entries.count()
    for turn in range(STAR_ROUNDS + 1):
        if components is None:
            placed = entries.withColumn("root", F.col("node"))
        else:
            placed = entries.join(components, "node", "left").withColumn("root", F.coalesce("root", "node"))
        open_columns = placed.groupBy("gram", "root").agg(F.count(F.lit(1)).alias("m")).groupBy("gram").agg(
            F.sum("m").alias("rows"), F.sum(F.col("m") * F.col("m")).alias("joined")).where("rows * rows > joined")
        open_columns = open_columns.checkpoint()
        left = open_columns.agg(F.sum(F.expr("(rows * rows - joined) / 2"))).first()[0] or 0
        if not left:
            break
        placed = placed.join(open_columns.select("gram"), "gram").select("gram", "root", *ROW)
        everything = turn == STAR_ROUNDS or turn > 0 and (2 * left > before or left <= PAIRS_PER_ROW * size)
        before = left
        if everything:
            near = _near_pairs(_blocks(placed, sketches, open_columns))
        else:
            other = placed.groupBy("gram").agg(F.min(F.struct(F.xxhash64(F.lit(turn), "root"), F.xxhash64(F.lit(turn), "node"), "root", "node", "n", "most")).alias("one"))
            other = other.select("gram", *(F.col(f"one.{c}").alias(f"{c}_b") for c in ("root", "node", "n", "most")))
            met = placed.join(other, "gram").where("root <> root_b").where(_similar_size())
            near = _near_stars(met.select(F.least("node", "node_b").alias("a"), F.greatest("node", "node_b").alias("b"), "level"), sketches)
        links.append(_multiplied(near, packed).checkpoint())
        components = linked_components(reduce(DataFrame.unionAll, links))
        if everything:
            break
    return components


def _placed(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``key`` (tells repeated ids apart), ``n`` shingles and component ``root`` (null without words)."""
    spark: SparkSession = documents.sparkSession
    checkpoint_root(spark)
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("doc_id", "text").alias("key"), "text")
    sets = _sets_of(texts).checkpoint()
    rows = sets.where("main").select("doc_id", "key", "node", "n")
    entries = _matrix(sets).checkpoint()
    of_node = rows.groupBy("node").agg(F.min(F.struct("doc_id", "key")).alias("one"))
    wanted = entries.select("node").distinct().join(of_node, "node").select("node", F.col("one.doc_id").alias("of_doc"), "one.key").checkpoint()
    met = sets.select("node", "level", "sketched", "sketch").join(entries.select("node", "level").distinct(), ["node", "level"], "left_semi")
    sketches = met.dropDuplicates(["node", "level"]).checkpoint()
    components = _links(entries, sketches, _grams_of(texts, wanted).checkpoint())
    if components is None:
        return rows.withColumn("root", F.col("node"))
    return rows.join(components, "node", "left").withColumn("root", F.coalesce("root", "node"))


def near_duplicates(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``key`` (tells repeated ids apart), ``n_shingles`` and ``component_id`` of every document.

    Documents link when their sets of 5-word shingles have a Jaccard similarity of 0.8 or more; the
    component is the least ``doc_id`` that links lead to. A document without words, or a null text, has
    no shingles and is its own component. Repeated rows are copies of each other.
    """
    placed = _placed(documents)
    least = placed.where("root is not null").groupBy(F.col("root").alias("its_root")).agg(F.min("doc_id").alias("least"))
    return placed.join(least, F.col("root") == F.col("its_root"), "left").select(
        "doc_id", "key", F.col("n").alias("n_shingles"), F.coalesce("least", "doc_id").alias("component_id"))


def without_near_duplicates(documents: DataFrame) -> DataFrame:
    """``documents`` with one of each component: the one with the least ``doc_id``, null last.

    Documents without words stay. Of repeated rows one stays. Texts that only share a ``doc_id`` all stay.
    """
    found = _placed(documents).groupBy("root", "doc_id", "key").agg(F.count(F.lit(1)).alias("copies"))
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "key", "copies")).alias("one")
    kept = found.where("root is not null").groupBy("root").agg(first).select("one.doc_id", "one.key", "one.copies").unionAll(
        found.where("root is null").select("doc_id", "key", "copies")).toDF("kept_id", "kept_key", "copies").checkpoint()
    repeats = not kept.where("copies > 1").isEmpty()
    own = documents.withColumn("__key", F.xxhash64("doc_id", "text"))
    kept = broadcast_if_small(kept, BROADCAST_ROWS)
    rows = own.join(kept, own["doc_id"].eqNullSafe(kept["kept_id"]) & (own["__key"] == kept["kept_key"]), "left_semi")
    return (rows.dropDuplicates(["doc_id", "__key"]) if repeats else rows).drop("__key")
