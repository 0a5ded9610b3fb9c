"""Mix sources to target weights, in words, with Spark expressions only.

Every document gets a hash-random key. Within its source, documents are taken in key order: whole epochs
first, then as much of one more epoch as the source's budget allows. Sums over ranges of keys, and then
over the keys of the one range where the budget ends, find the exact cut, so no task sorts a source and
no text is shuffled. The outcome is one small row for each source, which decides every document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchlake.session import checkpoint_root

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5.0, 2.0, 1.0)      # of the sources in code point order, again and again
MOST_EPOCHS = 3                # times that a document is taken at most
RANGE_ROWS = 20_000            # documents in a range of keys, about
BROADCAST_SOURCES = 100_000    # with more sources than this, their rows aren't broadcast


def with_sizes(documents: DataFrame, seed: int = 0) -> DataFrame:
    """Add ``size`` (words of the text; null: 0) and ``mix_key`` (random, but the same on every run)."""
    return (documents.withColumn("size", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long"))
            .withColumn("mix_key", F.xxhash64(F.lit(seed), "doc_id", "text")))


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = 1.0,
                   most_epochs: int = MOST_EPOCHS) -> DataFrame:
    """One row for each source: ``source_size``, ``target`` and the number of its documents.

    ``share`` of all words is split by weight. No target exceeds ``most_epochs`` times its source; what
    is above that goes to the other sources by weight, until none is above.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n_documents"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(by_name) - 1) % len(weights) + 1)
    limit = F.col("source_size") * F.lit(float(most_epochs))
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    earlier, later = by_limit.rowsBetween(Window.unboundedPreceding, -1), by_limit.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    # Words for each unit of weight, if just the sources with a lower limit for each unit are at their limits:
    # it rises while that many really are, and falls from there on, so its maximum is the level that holds.
    level = ((F.sum("source_size").over(everything) * F.lit(float(share)) - F.coalesce(F.sum("limit").over(earlier), F.lit(0.0)))
             / F.sum("weight").over(later))
    return (sources.withColumn("weight", weight).withColumn("limit", limit).withColumn("level", level)
            .withColumn("target", F.least("limit", F.col("weight") * F.max("level").over(everything)))
            .select("source", "source_size", "n_documents", "target"))


def mixing_plan(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = 1.0,
                most_epochs: int = MOST_EPOCHS) -> DataFrame:
    """Find where each source's budget ends among rows of ``source``, ``size`` and ``mix_key``.

    Adds to ``source_targets`` the whole ``epochs``, the ``cut_key`` up to which one more epoch goes, and
    the words that each document with just that key adds (``at_cut``); repeated rows share a key and so
    share what is left evenly.
    """
    targets = source_targets(sizes, weights, share, most_epochs).withColumn(
        "epochs", F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)).cast("long"))
    targets = targets.withColumn("rest", F.col("target").cast("long") - F.col("epochs") * F.col("source_size"))
    checkpoint_root(sizes.sparkSession)
    targets = targets.checkpoint()
    ranges = (F.col("n_documents") / RANGE_ROWS).cast("long") + 1
    key_range = ((F.col("mix_key") / F.lit(2.0 ** 64) + 0.5) * ranges).cast("long")
    placed = with_source(sizes.select("source", "size", "mix_key"), targets).withColumn("key_range", key_range)

    def where_rest_ends(sums: DataFrame, order: str) -> DataFrame:
        before = F.sum("words").over(Window.partitionBy("source").orderBy(order)) - F.col("words")
        return (sums.withColumn("before", before)
                .where((F.col("before") <= F.col("rest")) & (F.col("rest") < F.col("before") + F.col("words")))
                .withColumn("rest", F.col("rest") - F.col("before")))

    at_range = where_rest_ends(placed.groupBy("source", "rest", "key_range").agg(F.sum("size").alias("words")), "key_range")
    at_range = at_range.select("source", F.col("key_range").alias("cut_range"), F.col("rest").alias("rest_in_range")).checkpoint()
    near = with_source(placed.select("source", "size", "mix_key", "key_range"), at_range).where("key_range = cut_range")
    keys = near.groupBy("source", F.col("rest_in_range").alias("rest"), "mix_key").agg(
        F.sum("size").alias("words"), F.count(F.lit(1)).alias("rows"))
    cut = where_rest_ends(keys, "mix_key").select("source", F.col("mix_key").alias("cut_key"), F.expr("rest div rows").alias("at_cut"))
    return with_source(targets, cut, "left").select("source", "source_size", "target", "epochs", "cut_key", "at_cut").checkpoint()


def with_source(rows: DataFrame, sources: DataFrame, how: str = "inner") -> DataFrame:
    """Join one-row-a-source facts to rows by source, null included; broadcast unless there are very many."""
    few = sources.limit(BROADCAST_SOURCES + 1).count() <= BROADCAST_SOURCES
    facts = sources.withColumnRenamed("source", "fact_source")
    return rows.join(F.broadcast(facts) if few else facts, F.col("source").eqNullSafe(F.col("fact_source")), how).drop("fact_source")


def taken_words() -> Column:
    """Words that the mix takes of a document, repeats counted."""
    more = F.when(F.col("mix_key") < F.col("cut_key"), F.col("size")).when(F.col("mix_key") == F.col("cut_key"), F.col("at_cut"))
    return F.col("epochs") * F.col("size") + F.coalesce(more, F.lit(0))


def mix_sizes(sizes: DataFrame, **settings) -> DataFrame:
    """Add ``source_size``, ``target`` and ``taken`` to every row of ``source``, ``size`` and ``mix_key``.

    Rows with a null source form a source of their own. A document without words takes none. An empty
    table gives an empty result. Columns of the new names are replaced.
    """
    sizes = sizes.drop("source_size", "target", "taken", "epochs", "cut_key", "at_cut")
    mixed = with_source(sizes, mixing_plan(sizes, **settings)).withColumn("taken", taken_words())
    return mixed.drop("epochs", "cut_key", "at_cut")


def mix_documents(documents: DataFrame, **settings) -> DataFrame:
    """The mixed corpus, with the columns of ``documents``: a row for each time a document is taken.

    The last copy of a document at a source's cut holds its first words only, as they were written, so
    that the source meets its budget to the word.
    """
    own = documents.columns
    plain = with_sizes(documents.select("doc_id", "source", "text")).select("source", "size", "mix_key")
    plan = mixing_plan(plain.checkpoint() if checkpoint_root(documents.sparkSession) else plain, **settings)
    facts = F.struct("size", "mix_key", "source").alias("mixing")
    sized = with_sizes(documents.select("doc_id", "source", "text", F.struct(*own).alias("document"))).select("document", facts)
    sized = sized.select("document", "mixing.*")
    copies = with_source(sized, plan).withColumn("taken", taken_words()).where("taken > 0")
    copies = copies.withColumn("copy", F.explode(F.expr("sequence(1, (taken + size - 1) div size)")))
    words = F.least("size", F.col("taken") - (F.col("copy") - 1) * F.col("size"))
    pieces = F.split("document.text", r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])")
    text = F.when(words < F.col("size"), F.array_join(F.slice(pieces, F.lit(1), words.cast("int")), "")).otherwise(F.col("document.text"))
    return copies.select(*(text.alias(c) if c == "text" else F.col(f"document.`{c}`").alias(c) for c in own))
