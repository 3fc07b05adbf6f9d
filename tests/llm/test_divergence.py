import re
from collections import Counter, defaultdict

import numpy as np

from burstline.llm import divergence
from tests.llm.rows import ODD, words


def by_hand(rows, least_docs, top):
    """The same comparison term by term, in Python."""
    counts, groups, held = defaultdict(Counter), set(), defaultdict(Counter)
    for text, lang, source in rows:
        lang, source = lang or "", source or ""
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        found = re.findall("[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower)
        groups.add((lang, source))
        counts[lang, source].update(found)
        held[lang].update(set(found))
    out = set()
    for lang, source in groups:
        kept = [t for t, n in held[lang].items() if n >= least_docs]

        def chances(names):
            total = sum(counts[lang, s][t] for s in names for t in kept)
            return {t: 1 + 10**9 * (sum(counts[lang, s][t] for s in names) + 2) // (total + 2 * len(kept)) for t in kept}

        def apart(p, q):
            return (p - q) ** 2 // (p + q)

        own, all_sources = chances([source]), [s for g, s in groups if g == lang]
        pairs = []
        for other in all_sources:
            if other != source:
                theirs = chances([other])
                pairs.append((-sum(apart(own[t], theirs[t]) for t in kept), other.encode(), other))
        usual = chances(all_sources)
        terms = [(-apart(own[t], usual[t]), t.encode(), t) for t in kept if counts[lang, source][t] and own[t] > usual[t]]
        for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
            out |= {(lang, source, part, item, -value, rank) for rank, (value, _, item) in enumerate(found, 1)}
    return out


def test_distances_match_a_count_term_by_term(spark, monkeypatch):
    monkeypatch.setattr(divergence, "PART_TERMS", 7)  # several parts a language
    rows = [(t, "en", None) for _, t in ODD] + [(words(i, 25 + i).replace("a", "É9a" if i % 5 else "a"), ["en", "de", None][i % 3], "pqrs"[i % 4]) for i in range(90)]
    rows += [("Einmal", "fr", "q"), (None, "fr", "p"), ("", "fr", None), ("x", "de", "only")]
    docs = spark.createDataFrame(rows, "text string, lang string, source string").selectExpr("*", "1 as part", "2 as term", "3 as n")
    found = divergence.source_divergence(docs, least_docs=5, top=4)
    assert found.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert {tuple(r) for r in found.collect()} == by_hand(rows, 5, 4)
    assert divergence.source_divergence(docs.where("false")).count() == 0


def test_equal_subtrees_are_stored_once():
    counts = np.tile([0, 0, 3, 1], (3, 256))
    counts[2, :4] = 9
    trees = divergence.CountTrees(counts)
    assert trees.roots[0] == trees.roots[1] != trees.roots[2]
    assert all(len(first) <= 3 for first, _ in trees.levels)


def test_probabilities_are_exact_for_large_counts():
    count, total = 7 * 10**14 + 3, 8 * 10**15
    assert int(divergence.probability(np.array([count]), total, 5)[0]) == 1 + 10**9 * (count + 2) // (total + 10)
