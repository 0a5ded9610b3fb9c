"""The conversation trie against a direct walk over all prefixes."""

from __future__ import annotations

import hashlib
import zlib
from collections import defaultdict

import pytest

from pitchlake.llm import conversation_trie as trie

SCHEMA = "conv_id long, turn long, role string, text string, note string"


def direct(conversations):
    """Rows of the trie of {conv_id: [(role, text), ...]}."""
    members, ends = defaultdict(list), defaultdict(list)
    for c, turns in conversations.items():
        ends[tuple(turns)].append(c)
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    children = defaultdict(set)
    for node in members:
        if node:
            children[node[:-1]].add(node)
    rows = {}

    def walk(node):
        found = [walk(child) for child in children[node]]
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        leaves, saved = sum(f[0] for f in found) or 1, own + sum(f[1] for f in found)
        ids = ",".join(map(str, sorted(ends[node]))) if node in ends else ""
        rows[node] = (min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]), len(children[node]), leaves, saved,
                      hashlib.sha256(ids.encode()).hexdigest())
        return leaves, saved

    if members:
        walk(())
    return sorted(rows.values(), key=str)


def grouped(rows):
    turns = defaultdict(list)
    for c, turn, role, text, _ in rows:
        turns[c].append((-1 if turn is None else turn, role or "", text or ""))
    return {c: [t[1:] for t in sorted(ts, key=lambda t: (t[0], t[1], t[2].encode()))] for c, ts in turns.items()}


# Turns made up for the test
ROWS = {
    "mixed": [(c, k, "user" if k % 2 else None, f"turn é {k} {c % (k + 2) if k else 0}", "x") for c in range(60) for k in range(c % 7 + 1)],
    "copies and a long one": [(c, k, "user", f"same {k}", "x") for c in range(2500) for k in range(2)] + [(9000 + c, k, "a", f"{k}", None) for c in (1, 2) for k in range(120 + c)],
    "odd": [(5, None, None, None, None), (5, None, None, None, None), (5, 3, "u", "", None), (6, 1, "us", "er", None), (6, 2, "user", "", None), (7, 1, "u", "ser", None)],
    "one": [(3, 0, "user", "hello", None), (3, 1, "user", "hello", None)],
    "none": [],
}


@pytest.mark.parametrize("name", ROWS)
def test_trie_equals_direct_walk(spark, name):
    digests = trie.turn_digests(spark.createDataFrame(ROWS[name], SCHEMA))
    assert sorted((tuple(r) for r in trie.prefix_trie(digests).collect()), key=str) == direct(grouped(ROWS[name]))


def test_shared_openings(spark):
    own = grouped(ROWS["mixed"])
    del own[10]
    rows = [r for r in ROWS["mixed"] if r[0] != 10]
    rebuilt = {}
    for c, turns in own.items():
        h = zlib.crc32(str(c).encode()) % 9
        rebuilt[c] = own.get(c - c % 5, [])[:h] + turns[h:]
    assert any(not turns for turns in rebuilt.values())
    found = trie.prefix_trie(trie.with_shared_openings(trie.turn_digests(spark.createDataFrame(rows, SCHEMA)))).collect()
    assert sorted(map(tuple, found), key=str) == direct(rebuilt)
