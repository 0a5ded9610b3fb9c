"""Piece encoding against its library, and ranked search against scoring every document."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter

import pytest

from pitchlake.llm import block_search, piece_bpe

# Texts made up for the tests, odd ones included.
TEXTS = [None, "", " ", "  two  spaces ", "\n", "a\nb\t c\r\n", "▁x", "é𝒳 🤦🏽‍♀️", "　ｆull", "a\x00b", "é", "<s> </s><unk><0x41>", "x" * 4000 + " " * 2500 + "y",
         "漢字かな交じり文" * 200, "don't  we'll   12½ end", "To be or not to be"]


@pytest.fixture(scope="module")
def model():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_pieces_equal_library(spark, model):
    library = pytest.importorskip("sentencepiece").SentencePieceProcessor(model_file=model)
    rng = random.Random(2)
    texts = TEXTS + ["".join(rng.choice(["the", "ing", " ", "an", "  ", "▁", "\n", "re", "s", "Ж", "7"]) for _ in range(rng.choice([5, 80, 1500]))) for _ in range(60)]
    rows = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)] + [(1, "", "x")], "doc_id long, text string, piece_ids string")
    found = piece_bpe.decode_documents(piece_bpe.encode_documents(rows, model), model).collect()
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    expected = Counter()
    for r in found:
        ids = library.encode(r.text or "", add_eos=True)
        assert (r.piece_ids, r.decoded) == (ids, library.decode(ids))
        expected[r.doc_id, len(ids), sha(" ".join(map(str, ids))), sha(r.decoded)] += 1
    assert Counter(map(tuple, piece_bpe.round_trip_digests(rows, model).collect())) == expected
    assert piece_bpe.round_trip_digests(rows.limit(0), model).count() == 0


def test_any_ids_decode_as_in_library(model):
    library = pytest.importorskip("sentencepiece").SentencePieceProcessor(model_file=model)
    bpe, rng = piece_bpe.PieceBpe(*piece_bpe.read_pieces(model)), random.Random(3)
    for _ in range(1000):
        ids = [rng.choice([rng.randrange(300), rng.randrange(len(library))]) for _ in range(5)]
        assert bpe.decode(ids) == library.decode(ids)


def scored(documents, items, best):
    split = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    counts = [(d, Counter(split(text))) for d, text in documents]
    size, length = sum(bool(c) for _, c in counts), sum(sum(c.values()) for _, c in counts)
    having = Counter(t for _, c in counts for t in c)
    rows = []
    for item, text in set(items):
        found = []
        for d, c in counts:
            m = 50 + (50 * sum(c.values()) * size) // length if length else 0
            score = sum(math.floor(1000 * math.log((2 * size + 2) / (2 * having[t] + 1))) * ((10**9 * c[t]) // (1000 * c[t] + 20 * m)) for t in set(split(text)) if c[t])
            found += [(-score, d)] if score > 0 else []
        rows += [(item, k, d, -s) for k, (s, d) in enumerate(sorted(found)[:best], 1)]
    return Counter(rows)


@pytest.mark.parametrize("best", [3, 50])
def test_search_equals_full_scoring(spark, monkeypatch, best):
    monkeypatch.setattr(block_search, "QUERIES_AT_ONCE", 12)
    monkeypatch.setattr(block_search, "GROUP", 150)
    rng = random.Random(6)
    words = [f"w{int(rng.paretovariate(0.4)) % 400}" for _ in range(3000)] + ["Straße", "ÉTÉ", "x_y", "A1"]
    documents = [(k, " ".join(rng.choice(words) for _ in range(rng.choice([3, 30, 200])))) for k in range(700)]
    documents += [(1000 + k, documents[5][1]) for k in range(80)] + [(2000, None), (2001, ""), (2002, "... !"), (2003, "STRASSE straße A1,a1;é")]
    items = [(k, " ".join(rng.choice(words) for _ in range(12))) for k in range(25)] + [(3, None), (4, "?!"), (90, documents[5][1]), (90, documents[5][1]), (91, "unheard of")]
    found = block_search.search(spark.createDataFrame(documents, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"), best)
    assert Counter(map(tuple, found.collect())) == scored(documents, items, best)


def test_search_of_nothing(spark):
    documents, items = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert block_search.search(documents, items).count() == 0 == block_search.search(items.toDF("doc_id", "text"), items.limit(0)).count()
