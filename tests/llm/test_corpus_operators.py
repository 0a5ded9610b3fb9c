"""Corpus operators that compare or weigh documents with each other, against brute force."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from pitchlake.llm import mixing, repeated_spans, shingle_join
from pitchlake.session import BATCH_BYTES, BATCH_ROWS, ship_package

COLUMNS = "doc_id long, text string, source string, key string, n long, root string"


@pytest.fixture(scope="module")
def corpus(spark):
    """Made-up texts: copies, edited copies in a chain, a shared passage, self-repeating and odd ones."""
    rng = np.random.default_rng(5)
    some = lambda n: " ".join(rng.choice([f"w{k}" for k in range(400)], n))
    base, passage = some(120), some(40)
    texts = [base, base, base.upper()]
    chain = base.split()
    for k in range(6):
        chain[k * 18] = f"new{k}"
        texts.append(" ".join(chain))
    texts += [f"{some(30)} {passage} {some(30)}" for _ in range(8)] + ["ab" * 300, "la " * 200, None, "", " \n", "one two", "One  two", "tiny", some(700)]
    rows = [(k if k != 9 else None, t, ["a", "b", None][k % 3], "k", 1, "r") for k, t in enumerate(texts)]
    return rows + [rows[3], (4, "other text under a used id", "a", "k", 1, "r")]


def removed(texts, window):
    seen = Counter(t[k:k + window] for t in texts for k in range(len(t) - window + 1))
    for t in texts:
        gone = np.zeros(len(t), bool)
        for k in range(len(t) - window + 1):
            if seen[t[k:k + window]] > 1:
                gone[k:k + window] = True
        yield bytes(np.frombuffer(t, np.uint8)[~gone])


@pytest.mark.parametrize("sorted_rows", [20_000, 1])
def test_repeated_strings_equal_brute_force(spark, corpus, sorted_rows):
    found = repeated_spans.without_repeats(spark.createDataFrame(corpus, COLUMNS), 60, gram=25, sorted_rows=sorted_rows)
    texts = [(r[1] or "").encode() for r in corpus]
    expected = Counter((r[0], left.decode()) for r, left in zip(corpus, removed(texts, 60)))
    assert found.columns == [c.split()[0] for c in COLUMNS.split(", ")]
    assert Counter((r.doc_id, r.text or "") for r in found.collect()) == expected


def test_repeated_strings_take_one_python_worker_a_task(spark, corpus):
    texts = spark.createDataFrame(corpus, COLUMNS).select("doc_id", repeated_spans.text_key().alias("key"), "text")
    plan = repeated_spans.find_repeats(texts, 60, gram=25)._jdf.queryExecution().sparkPlan().toString()
    nodes = re.findall(r"MapInArrow|Exchange|Scan|RepartitionByExpression", plan)
    assert "MapInArrow" in nodes and ("MapInArrow", "MapInArrow") not in set(zip(nodes, nodes[1:]))


def test_python_workers_get_few_documents_at_once(spark):
    def sizes(batches):
        for rows in batches:
            yield pa.RecordBatch.from_arrays([pa.array([rows.num_rows]), pa.array([rows.nbytes])], ["n", "size"])

    ship_package(spark)
    numbers = spark.range(0, 5_000, 1, 1)
    short, long = (numbers.selectExpr(f"repeat('walk ', {n}) AS text").mapInArrow(sizes, "n long, size long").collect() for n in (1, 10_000))
    assert sum(r.n for r in short) == sum(r.n for r in long) == 5_000
    assert max(r.n for r in short) <= BATCH_ROWS and max(r["size"] for r in long) <= 2 * BATCH_BYTES


def components(rows):
    sets = []
    for r in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), r[1] or ""))
        sets.append({tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    root = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                root = [root[j] if x == root[i] else x for x in root]
    ids = defaultdict(list)
    for k, r in enumerate(rows):
        ids[root[k]] += [r[0]] if r[0] is not None else []
    return Counter((r[0], len(sets[k]), min(ids[root[k]], default=None)) for k, r in enumerate(rows))


def test_near_duplicates_equal_brute_force(spark, corpus):
    documents = spark.createDataFrame(corpus, COLUMNS)
    found = shingle_join.near_duplicates(documents)
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in found.collect()) == components(corpus)
    kept = Counter(r.doc_id for r in shingle_join.without_near_duplicates(documents).collect())
    assert set(kept) == {i for i, _, c in components(corpus) if i is None or i == c} and max(kept.values()) == 1


@pytest.mark.parametrize("rounds, block", [(0, 3), (0, 256), (6, 256)])
def test_long_texts_and_blocks_equal_brute_force(spark, monkeypatch, rounds, block):
    """Texts of 3,000 words, compared through a part of their shingles, and a family of texts near the bound."""
    for name, value in (("STAR_ROUNDS", rounds), ("BLOCK", block), ("PAIRS_AT_ONCE", 50 * block), ("PAIRS_PER_ROW", 0)):
        monkeypatch.setattr(shingle_join, name, value)
    rng = np.random.default_rng(8)
    rows = []
    for size, copies, edits in ((3000, 8, (20, 80, 75, 60)), (200, 30, (3, 5, 4))):
        base = rng.choice([f"w{k}" for k in range(4000)], size).tolist()
        for k in range(copies):
            text = list(base)
            for place in rng.choice(size, edits[k % len(edits)], replace=False):
                text[place] = f"new{rng.integers(1 << 30)}"
            rows.append((len(rows), " ".join(text), "a", "k", 1, "r"))
    expected = components(rows)
    assert 2 < len({c for _, _, c in expected}) < len(rows)
    found = shingle_join.near_duplicates(spark.createDataFrame(rows, COLUMNS)).collect()
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in found) == expected


def test_shared_columns_are_found_for_every_pair():
    rng = np.random.default_rng(3)
    sides = [[np.unique(rng.integers(0, 40, rng.integers(0, 9))).astype(np.uint64) for _ in range(n)] for n in (12, 15)]
    (starts, columns), (starts_b, columns_b) = ((np.append(0, np.cumsum([len(x) for x in side])), np.concatenate(side)) for side in sides)
    i, j = np.divmod(np.arange(12 * 15), 15)
    found = shingle_join.share_column(i, j, starts, columns, shingle_join.sorted_columns(starts_b, columns_b))
    assert found.tolist() == [len(np.intersect1d(one, other)) > 0 for one in sides[0] for other in sides[1]]
    nothing = np.zeros(1, np.int64), np.zeros(0, np.uint64)
    assert not shingle_join.share_column(i[:0], j[:0], *nothing, shingle_join.sorted_columns(*nothing)).any()


def test_one_row_of_each_component_stays_whatever_its_id(spark):
    river, bridge, tower = (" ".join(f"{w}{k}" for k in range(40)) for w in ("river", "bridge", "tower"))
    rows = [(1, river), (1, bridge), (None, tower), (None, f"{tower} more"), (None, tower), (2, bridge + " more"), (3, ""), (3, None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    kept = Counter((r.doc_id, r.text) for r in shingle_join.without_near_duplicates(documents).collect())
    towers = [k for k in kept if k[0] is None]
    assert len(towers) == 1 and kept == Counter([(1, river), (1, bridge), (3, ""), (3, None), *towers])


def test_mix_meets_every_budget_to_the_word(spark, corpus):
    documents = spark.createDataFrame(corpus, COLUMNS)
    rows = mixing.mix_sizes(mixing.with_sizes(documents)).collect()
    taken, targets = Counter(), {}
    for r in rows:
        taken[r.source] += r.taken
        targets[r.source] = (r.target, r.source_size)
        assert r.taken <= 3 * r.size
    assert all(int(t) - 3 <= taken[s] <= t and t <= 3 * n for s, (t, n) in targets.items())
    assert sum(t for t, _ in targets.values()) == pytest.approx(sum(n for _, n in targets.values()))
    words = Counter()
    for r in mixing.mix_documents(documents).collect():
        words[r.source] += len(re.findall(r"[^\x20\x09-\x0D]+", r.text))
    assert words == +taken


def test_targets_over_the_limit_go_to_other_sources(spark):
    sizes = spark.createDataFrame([("a", 10, 1), ("b", 500, 2), ("c", 490, 3), ("d", 0, 4)], "source string, size long, mix_key long")
    found = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    assert found["a"] == 30 and found["d"] == 0 and found["b"] == pytest.approx(970 * 2 / 3) and found["c"] == pytest.approx(970 / 3)


def test_empty_tables(spark):
    none = spark.createDataFrame([], COLUMNS)
    assert repeated_spans.without_repeats(none).count() == 0
    assert shingle_join.without_near_duplicates(none).count() == 0
    assert mixing.mix_documents(none).count() == 0
