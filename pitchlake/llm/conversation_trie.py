"""The trie of conversations by truncation: peel turns from the deepest shared end upwards.

A conversation is a sequence of prefixes, each known by a hash chained over its turns. Equal conversations are
counted once. Below the last prefix that a conversation shares with another, its turns are peeled at once, as
nobody can join it there. Then, from the greatest depth at which any meet, those that end there are merged with
the survivors from below, and what they have become is stripped turn by turn up to the next meeting place.
Every node comes out complete in the round that merges it. There is one round for each depth at which
conversations meet, however long they are.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlake.session import checkpoint_root

#: Conversation ids whose decimal texts are joined before they are hashed in order.
IDS_AT_ONCE = 1000
#: A prefix that more than this part of all prefixes are equal to is looked up by broadcast; there are few such.
COMMON = 1 / 10_000
ROOT = bytes(16)
NO_MEMBERS = hashlib.sha256(b"").hexdigest()
PATHS = "conv_id long, n int, end binary, path array<struct<key: binary, bytes: long>>"


def turn_digests(conversations: DataFrame) -> DataFrame:
    """``conv_id`` and ``turns`` (digest of role and text, bytes of text) in order of turn, null first.

    A null role or text is empty. Turns of equal number follow each other by role, then by how their
    texts begin.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary")))
    rows = conversations.select("conv_id", F.struct("turn", role.alias("role"), F.substring(text, 1, 40).alias("begins"), digest.alias("digest"),
                                                    F.octet_length(text).cast("long").alias("bytes")).alias("turn"))
    ordered = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    return ordered.select("conv_id", F.transform("turns", lambda t: F.struct(t["digest"].alias("digest"), t["bytes"].alias("bytes"))).alias("turns"))


def prefix_paths(conversations: DataFrame) -> DataFrame:
    """Conversations ``conv_id``, ``turns`` as PATHS: the key of every prefix, the root first, and the bytes of texts up to it."""
    def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            ends, paths = [], []
            for turns in rows.column("turns").to_pylist():
                key, total, path = ROOT, 0, [{"key": ROOT, "bytes": 0}]
                for turn in turns:
                    key, total = hashlib.blake2b(key + turn["digest"], digest_size=16).digest(), total + turn["bytes"]
                    path.append({"key": key, "bytes": total})
                ends.append(key)
                paths.append(path)
            kind = pa.list_(pa.struct([("key", pa.binary()), ("bytes", pa.int64())]))
            yield pa.RecordBatch.from_arrays([rows.column("conv_id"), pa.array([len(p) - 1 for p in paths], pa.int32()), pa.array(ends, pa.binary()), pa.array(paths, kind)],
                                             ["conv_id", "n", "end", "path"])

    return conversations.select("conv_id", "turns").mapInArrow(chain, PATHS)


def _member_hashes(paths: DataFrame) -> DataFrame:
    """``end`` and ``ends_sha256`` over the ids of the conversations that end there, in ascending order.

    Ids are joined in stretches by many tasks; only the hash itself, which has to follow their order, runs through
    all of a node's stretches, one at a time.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, sha = None, None
        for rows in batches:
            done = []
            for end, ids in zip(rows.column("end").to_pylist(), rows.column("ids").to_pylist()):
                if end == held:
                    sha.update(b"," + ids.encode())
                else:
                    if held is not None:
                        done.append((held, sha.hexdigest()))
                    held, sha = end, hashlib.sha256(ids.encode())
            yield pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], pa.binary()), pa.array([d[1] for d in done], pa.string())], ["end", "ends_sha256"])
        if held is not None:
            yield pa.RecordBatch.from_arrays([pa.array([held], pa.binary()), pa.array([sha.hexdigest()])], ["end", "ends_sha256"])

    stretch = F.floor(F.col("conv_id") / F.lit(IDS_AT_ONCE))
    ids = F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda c: c.cast("string")), ",")
    joined = paths.groupBy("end", stretch.alias("stretch")).agg(ids.alias("ids"))
    return joined.repartition("end").sortWithinPartitions("end", "stretch").select("end", "ids").mapInArrow(digest, "end binary, ends_sha256 string")


def _meeting_places(sequences: DataFrame) -> DataFrame:
    """``end`` and ``meets``: where a sequence meets others, deepest first, with the least conversation there."""
    entries = sequences.select("end", "conv_id", F.posexplode("path").alias("depth", "node")).select("end", "conv_id", "depth", F.col("node.key").alias("key"))
    shared = entries.groupBy("key").agg(F.count(F.lit(1)).alias("passing"), F.min("conv_id").alias("first")).where("passing > 1").checkpoint()
    total = sequences.agg(F.sum(F.col("n") + 1)).first()[0] or 0
    often = F.col("passing") > F.lit(max(total * COMMON, 1.0))
    found = entries.join(F.broadcast(shared.where(often)), "key").unionByName(entries.join(shared.where(~often), "key"))
    along = found.groupBy("end").agg(F.sort_array(F.collect_list(F.struct("depth", "passing", "first"))).alias("along"))
    # Prefixes that others share come first on the path. Somebody leaves it, or ends, where fewer pass below.
    meets = F.filter("along", lambda x, k: x["passing"] > F.coalesce(F.get(F.col("along"), k + 1)["passing"], F.lit(1)))
    return along.select("end", F.reverse(F.transform(meets, lambda x: F.struct(x["depth"].alias("depth"), x["first"].alias("first")))).alias("meets"))


_STATE = ["at", "conv_id", "n_convs", "n_children", "n_leaves", "saved", "ends_sha256", "path", "meets"]


def _merged(arrivals: DataFrame) -> DataFrame:
    """Complete nodes from those that end there and the survivors that were stripped to them."""
    together = arrivals.groupBy("at", F.element_at("path", F.col("at") + 1)["key"].alias("key")).agg(
        F.min("conv_id").alias("conv_id"), *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved")],
        F.max("ends_sha256").alias("ends_sha256"), F.first("path").alias("path"), F.first("meets").alias("meets"))
    return _with_own_saving(together.drop("key"))


def _bytes(depth):
    """Bytes of texts up to a depth."""
    return F.element_at("path", depth + 1)["bytes"]


def _with_own_saving(nodes: DataFrame) -> DataFrame:
    own = F.when(F.col("at") > 0, (F.col("n_convs") - 1) * (_bytes(F.col("at")) - _bytes(F.greatest(F.col("at") - 1, F.lit(0))))).otherwise(0)
    return nodes.withColumn("saved", F.col("saved") + own).withColumn("n_leaves", F.greatest(F.lit(1), "n_leaves"))


def _next():
    """Depth of the next meeting place; -1 if there is none."""
    return F.coalesce(F.get("meets", F.lit(0))["depth"], F.lit(-1))


def _peeled(nodes: DataFrame) -> DataFrame:
    """The nodes from each complete one up to below its next meeting place, as result rows."""
    rows = nodes.select("*", _next().alias("next"), F.explode(F.sequence(_next() + 1, F.col("at"))).alias("depth"))
    last, top = F.col("depth") == F.col("at"), F.col("depth") == F.col("next") + 1
    above = F.when(F.col("depth") > 0, F.when(top, F.get("meets", F.lit(0))["first"]).otherwise(F.col("conv_id")))
    more = (F.col("n_convs") - 1) * (_bytes(F.greatest(F.col("at") - 1, F.lit(0))) - _bytes(F.greatest(F.col("depth") - 1, F.lit(0))))
    return rows.select("conv_id", F.col("depth").cast("long").alias("depth"), above.alias("parent_conv_id"), "n_convs",
                       F.when(last, F.col("n_children")).otherwise(1).alias("n_children"), "n_leaves",
                       F.when(last, F.col("saved")).otherwise(F.col("saved") + more).alias("saved_tokens"),
                       F.when(last, F.coalesce("ends_sha256", F.lit(NO_MEMBERS))).otherwise(NO_MEMBERS).alias("ends_sha256"))


def _stripped(nodes: DataFrame) -> DataFrame:
    """What complete nodes bring to their next meeting place."""
    more = (F.col("n_convs") - 1) * (_bytes(F.greatest(F.col("at") - 1, F.lit(0))) - _bytes(_next()))
    return nodes.where(_next() >= 0).select(
        _next().alias("at"), "conv_id", "n_convs", F.lit(1).cast("long").alias("n_children"), "n_leaves", (F.col("saved") + more).alias("saved"),
        F.lit(None).cast("string").alias("ends_sha256"), F.slice("path", F.lit(1), _next() + 1).alias("path"),
        F.slice("meets", F.lit(2), F.greatest(F.size("meets") - 1, F.lit(0))).alias("meets"))


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """One row for every distinct beginning of conversations ``conv_id``, ``turns`` (see ``turn_digests``).

    ``conv_id`` (least member), ``depth``, ``parent_conv_id`` (null at the root), ``n_convs``, ``n_children``,
    ``n_leaves`` and ``saved_tokens`` of the subtree, and ``ends_sha256`` of the members that end there.
    Conversations without turns end at the root. Without any conversation there is no row.
    """
    checkpoint_root(conversations.sparkSession)
    paths = prefix_paths(conversations).checkpoint()
    sequences = paths.groupBy("end").agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.first("n").alias("n"), F.first("path").alias("path")).checkpoint()
    zero = F.lit(0).cast("long")
    state = (sequences.join(_member_hashes(paths), "end").join(_meeting_places(sequences), "end", "left")
             .select(F.col("n").alias("at"), "conv_id", "n_convs", zero.alias("n_children"), zero.alias("n_leaves"), zero.alias("saved"), "ends_sha256", "path",
                     F.coalesce("meets", F.array().cast("array<struct<depth: int, first: long>>")).alias("meets")).checkpoint())
    alone = _with_own_saving(state.where(_next() < F.col("at")))
    results = [_peeled(alone)]
    # Where a sequence itself ends at a meeting place, that is where it waits.
    waiting = state.where(_next() == F.col("at")).withColumn("meets", F.slice("meets", F.lit(2), F.greatest(F.size("meets") - 1, F.lit(0))))
    waiting = waiting.select(*_STATE).unionAll(_stripped(alone).select(*_STATE)).checkpoint()
    while (deepest := waiting.agg(F.max("at")).first()[0]) is not None:
        nodes = _merged(waiting.where(F.col("at") == deepest)).checkpoint()
        results.append(_peeled(nodes))
        waiting = waiting.where(F.col("at") < deepest).unionAll(_stripped(nodes).select(*_STATE)).checkpoint()
    return reduce(DataFrame.unionAll, results)


def with_shared_openings(conversations: DataFrame, family: int = 5, most: int = 9) -> DataFrame:
    """Conversations ``conv_id``, ``turns`` whose first turns come from the first conversation of their family.

    Families are ``family`` neighbouring ids. How many turns are taken over, fewer than ``most``, depends on
    a checksum of the id.
    """
    taken = F.crc32(F.col("conv_id").cast("string").cast("binary")) % F.lit(most)
    heads = conversations.where(F.col("conv_id") % family == 0).select(F.col("conv_id").alias("head"), F.slice("turns", 1, most - 1).alias("opening"))
    joined = conversations.join(heads, F.col("conv_id") - F.col("conv_id") % family == F.col("head"), "left").withColumn("taken", taken.cast("int"))
    opening = F.when(F.col("opening").isNotNull(), F.slice("opening", F.lit(1), F.col("taken"))).otherwise(F.slice("turns", 1, 0))
    rest = F.slice("turns", F.col("taken") + 1, F.greatest(F.size("turns") - F.col("taken"), F.lit(0)))
    return joined.select("conv_id", F.concat(opening, rest).alias("turns"))
