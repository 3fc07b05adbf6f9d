import math
import re
from collections import Counter

import numpy as np

from burstline.llm import ranked_search
from tests.llm.rows import ODD, documents, words


def terms_of(text):
    return re.findall("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def by_hand(docs, items, most):
    """Scores every document for every item, in Python."""
    counts = [(i, Counter(terms_of(t))) for i, t in docs]
    number, length = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    holding = Counter(t for _, c in counts for t in c)
    wanted = {}
    for i, t in items:
        wanted.setdefault(i, set()).update(terms_of(t))
    out = set()
    for item, terms in wanted.items():
        ranked = []
        for doc, c in counts:
            m = 100 - 50 + 50 * c.total() * number // length
            score = sum(math.floor(1000 * math.log((2 * number + 2) / (2 * holding[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t in terms)
            if score:
                ranked.append((-score, doc is not None, doc))
        out |= {(item, rank, doc, -score) for rank, (score, _, doc) in enumerate(sorted(ranked, key=lambda r: r[:2] + (r[2] or 0,))[:most], 1)}
    return out


def test_best_documents_match_a_full_search(spark, monkeypatch):
    for name, value in (("ITEMS_AT_ONCE", 5), ("SLICE_CELLS", 40_000), ("LONG_LIST", 20), ("BLOCK_DOCS", 10)):
        monkeypatch.setattr(ranked_search, name, value)
    texts = ODD + [(20 + i, words(i // 3, 10 + 7 * (i % 40))) for i in range(900)]  # in threes, so there are ties
    items = [(1, words(3, 25)), (2, None), (3, "nowhere"), (1, "Benri 2nd"), (None, words(70, 30)), (4, ""), (5, words(8, 3)), *((10 + i, words(i, 40)) for i in range(9))]
    found = ranked_search.best_documents(documents(spark, texts), spark.createDataFrame(items, "item_id long, text string"), most=20)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert {tuple(r) for r in found.collect()} == by_hand(texts, items, 20)


def test_blocks_are_skipped_but_nothing_is_missed(monkeypatch):
    draw = np.random.default_rng(1)
    topic = np.repeat(np.arange(8), 500)
    scores = np.where(draw.random((4000, 64)) < np.where(np.arange(64) // 8 == topic[:, None], 0.6, 0.02), draw.integers(1, 10**9, (4000, 64)), 0).astype(float)
    scores[:, 0] = 1 + draw.integers(0, 5, 4000)  # a common word that says little
    index, order = ranked_search.Slice(scores), np.arange(4000)
    touched = []
    index.members = type("Members", (list,), {"__getitem__": lambda self, b: touched.append(b) or list.__getitem__(self, b)})(index.members)
    for first in range(1, 64, 9):
        terms = np.array([0, first, min(63, first + 1)])
        docs, score = index.best(terms, 10, order)
        want = scores[:, terms].sum(axis=1)
        best = np.lexsort((order, -want))[:10]
        assert docs.tolist() == best.tolist() and score.tolist() == want[best].astype(int).tolist()
    assert len(touched) < 7 * len(index.blocks[0])


def test_search_without_documents_or_items(spark):
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert ranked_search.best_documents(documents(spark, []), items).count() == 0
    assert ranked_search.best_documents(documents(spark, ODD), items.where("false")).count() == 0
