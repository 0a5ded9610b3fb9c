"""Quality rules: text statistics in Spark expressions and a decision list learned from labelled ones.

The statistics and the verdict are built-in Spark functions only. Rules are learned by sequential covering
on the statistics of a bounded set of labelled documents: each rule grows threshold by threshold until it
covers poor documents alone, is pruned on documents kept apart, and is followed by rules for the poor
documents that it leaves. The list becomes one ordered CASE expression that people can read.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchlake.llm.textbytes import held_out

WORD = r"[^\x20\x09-\x0D]+"
WINDOW = 5                     # words of a window whose repeats count
LEAST_WORDS = 10
MOST_REPEATED = 20             # per cent of the words
LEARN_DOCUMENTS = 20_000       # labelled documents whose statistics the rules are learned from, at most

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper"]


def with_text_statistics(documents: DataFrame) -> DataFrame:
    """Add COUNTS of every whole text; a null or empty text counts 0 throughout.

    ``n_words`` words, ``word_chars`` code points in them, ``n_symbols`` characters of ``#*$%&|<>``,
    ``n_dup_lines`` lines with a word that equal an earlier line, ``n_repeat_words`` words in 5-word
    windows that the text has twice or more, ``n_upper`` letters A to Z. Columns of these names are replaced.
    """
    text = F.coalesce("text", F.lit(""))
    left = lambda pattern: F.length(F.regexp_replace(text, pattern, "")).cast("long")
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(WORD))
    of_words = let(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)),
                   lambda words: F.struct(F.size(words).alias("n"), repeated_words(words).alias("repeated")))
    return (documents.drop(*COUNTS).withColumn("rule_words", of_words)
            .withColumn("n_words", F.col("rule_words.n").cast("long"))
            .withColumn("word_chars", left(r"[\x20\x09-\x0D]+"))
            .withColumn("n_symbols", left(r"[^#*$%&|<>]+"))
            .withColumn("n_dup_lines", let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"))
            .withColumn("n_repeat_words", F.col("rule_words.repeated").cast("long"))
            .withColumn("n_upper", left("[^A-Z]+")).drop("rule_words"))


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often and wherever the optimizer places it.

    A named column would be copied into every filter that Spark pushes below it.
    """
    return F.get(F.transform(F.array(value), use), F.lit(0))


def repeated_words(words: Column) -> Column:
    """How many words lie in windows of WINDOW words that occur twice or more."""
    windows = F.transform(F.sequence(F.lit(1), F.size(words) - WINDOW + 1), lambda k: F.xxhash64(F.slice(words, k, F.lit(WINDOW))))
    # Only texts that have a window twice need its places: sorted by window, equal neighbours are repeats.
    return F.when(F.size(words) <= WINDOW, 0).otherwise(let(windows, lambda found: F.when(
        F.size(F.array_distinct(found)) == F.size(found), 0).otherwise(let(
            F.sort_array(F.transform(found, lambda h, k: F.struct(h.alias("h"), k.alias("k")))), _words_at_repeats))))


def _words_at_repeats(windows: Column) -> Column:
    same = lambda x, k: F.coalesce(F.get(windows, k)["h"] == x["h"], F.lit(False))
    places = F.transform(F.filter(windows, lambda x, k: same(x, k - 1) | same(x, k + 1)), lambda x: x["k"])
    return let(F.sort_array(places), lambda at: F.aggregate(
        F.transform(at, lambda p, k: F.least(F.lit(WINDOW), F.coalesce(F.get(at, k + 1) - p, F.lit(WINDOW)))),
        F.lit(0), lambda total, new: total + new))


def base_failed() -> Column:
    """Texts that are too short, or mostly repeat themselves."""
    return (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))


def shares() -> dict[str, Column]:
    """What the rules set thresholds on."""
    words, chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    return {"words": F.col("n_words").cast("double"), "word_length": F.col("word_chars") / words,
            "symbols_per_word": F.col("n_symbols") / words, "upper_share": F.col("n_upper") / chars,
            "dup_lines_per_word": F.col("n_dup_lines") / words, "repeated_share": F.col("n_repeat_words") / words}


@dataclass(frozen=True)
class Condition:
    """``share`` is at least (or else below) a threshold."""

    share: str
    at_least: bool
    threshold: float

    def column(self) -> Column:
        value = shares()[self.share]
        return value >= self.threshold if self.at_least else value < self.threshold

    def holds(self, table: dict[str, np.ndarray]) -> np.ndarray:
        return (table[self.share] >= self.threshold) == self.at_least


def covered(rule: list[Condition], table: dict[str, np.ndarray]) -> np.ndarray:
    return np.logical_and.reduce([c.holds(table) for c in rule])


def learn_rules(table: dict[str, np.ndarray], poor: np.ndarray, precision: float = 0.9, least: int = 5,
                most_rules: int = 20) -> list[list[Condition]]:
    """Ordered rules for poor documents. Every third document prunes; the others grow the rules.

    The list ends when the next rule isn't right for ``precision`` of what it covers, or covers fewer
    than ``least`` poor documents. Without poor documents it is empty.
    """
    prunes = np.arange(len(poor)) % 3 == 2
    left, rules = np.ones(len(poor), bool), []
    while len(rules) < most_rules and (poor & left).sum() >= least:
        rule = _grown(table, poor, left & ~prunes)
        worth = lambda r: ((hit := covered(r, table) & left & prunes) & poor).sum() * 2 - hit.sum()
        rule = max((rule[:k] for k in range(len(rule), 0, -1)), key=worth, default=[])
        hit = covered(rule, table) & left if rule else np.zeros(len(poor), bool)
        if (hit & poor).sum() < least or (hit & poor).sum() < precision * hit.sum():
            break
        rules.append(rule)
        left &= ~hit
    return rules


def _grown(table: dict[str, np.ndarray], poor: np.ndarray, among: np.ndarray) -> list[Condition]:
    """Add the condition that gains most information until only poor documents are covered."""
    rule: list[Condition] = []
    while (among & ~poor).any() and (among & poor).any() and len(rule) < 5:
        before = np.log2((among & poor).sum() / among.sum())
        best, most = None, 1e-9
        for name, values in table.items():
            own, bad = values[among], poor[among]
            order = np.argsort(own, kind="stable")
            own, bad = own[order], bad[order]
            cuts = np.flatnonzero(own[1:] > own[:-1]) + 1
            below = np.cumsum(bad)[cuts - 1] if len(cuts) else np.zeros(0)
            for at_least, hits, size in ((False, below, cuts), (True, bad.sum() - below, len(own) - cuts)):
                with np.errstate(divide="ignore", invalid="ignore"):
                    gain = np.where(hits > 0, hits * (np.log2(hits / size) - before), 0)
                if len(gain) and gain.max() > most:
                    most, k = gain.max(), cuts[gain.argmax()]
                    best = Condition(name, at_least, float((own[k] + own[k - 1]) / 2))
        if best is None:
            break
        rule.append(best)
        among = among & best.holds(table)
    return rule


def verdict(rules: list[list[Condition]]) -> Column:
    """False for documents that a rule covers: WHEN rule 1 THEN false WHEN rule 2 ... ELSE true."""
    found = F
    for rule in rules:
        test = rule[0].column()
        for condition in rule[1:]:
            test = test & condition.column()
        found = found.when(test, False)
    return found.otherwise(True) if rules else F.lit(True)


def fit_rules(documents: DataFrame, labels: DataFrame, most: int = LEARN_DOCUMENTS) -> list[list[Condition]]:
    """Learn from the statistics of labelled documents outside the held-out fifth that pass the base limits."""
    marked = (labels.where(F.col("quality").isin(0, 1) & ~held_out(F.col("doc_id"))).groupBy("doc_id")
              .agg(F.max("quality").alias("quality")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
    known = with_text_statistics(documents.select("doc_id", "text").join(F.broadcast(marked), "doc_id"))
    rows = known.where(~base_failed()).select("quality", *(c.alias(n) for n, c in shares().items())).collect()
    rows = sorted(map(tuple, rows), key=lambda r: hash(r[1:]))
    table = np.array(rows, float).reshape(len(rows), -1)
    return learn_rules({n: table[:, k + 1] for k, n in enumerate(shares())} if rows else {}, table[:, 0] == 0 if rows else np.zeros(0, bool))


def apply_rules(documents: DataFrame, rules: list[list[Condition]]) -> DataFrame:
    """Add the statistics, ``base_failed`` and ``kept``, which is false where a base limit or a rule says so."""
    measured = with_text_statistics(documents).withColumn("base_failed", base_failed())
    return measured.withColumn("kept", ~F.col("base_failed") & verdict(rules))
