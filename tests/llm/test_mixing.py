import re

from pyspark.sql import functions as F

from burstline.llm import mixing
from tests.llm.rows import ODD, words

SCHEMA = "doc_id long, text string, source string, shard string, key string"


def corpus(spark, rows):
    return spark.createDataFrame([(i, t, s, "x", "y") for i, t, s in rows], SCHEMA)


def test_permutation_reaches_every_place_once(spark):
    for count in (1, 2, 7, 1000):
        numbers = spark.range(count).select(F.col("id").alias("p"), F.lit(count).alias("count"), F.lit(5).alias("seed"))
        found = [r.p for r in mixing.permuted(numbers, "p", "count", "seed").collect()]
        assert sorted(found) == list(range(count)) and (count < 1000 or sum(a == i for i, a in enumerate(found)) < 10)


def test_targets_fill_sources_up_in_turn(spark):
    sizes = {"a": 100, "b": 4000, "c": 900, "é": 10, "": 0, None: 50}
    found = {r.source: r.target for r in mixing.with_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long")).collect()}
    weights = dict(zip(["", "a", "b", "c", "é", None], (5, 2, 1, 5, 2, 1)))
    targets, left, open_sources = {}, 1.5 * sum(sizes.values()), set(sizes)
    while True:  # share by weight, settle those above twice their size, share the rest again
        level = left / sum(weights[s] for s in open_sources)
        above = {s for s in open_sources if weights[s] * level > 2 * sizes[s]}
        if not above:
            break
        targets |= {s: 2 * sizes[s] for s in above}
        left -= sum(2 * sizes[s] for s in above)
        open_sources -= above
    targets |= {s: weights[s] * level for s in open_sources}
    assert {s: round(t, 6) for s, t in found.items()} == {s: round(t, 6) for s, t in targets.items()}


def test_mix_keeps_texts_whole_and_sources_on_target(spark):
    rows = [(i, t, None) for i, t in ODD] + [(100 + i, words(i, 30 + i), "abcd"[min(3, i % 7)]) for i in range(300)]
    docs = corpus(spark, rows)
    mixed = mixing.mix_sources(docs, block_words=8, shard_slots=500, part_rows=40)
    found = mixed.collect()
    again = mixing.mix_sources(docs.repartition(7).orderBy(F.rand(1)), block_words=8, shard_slots=500, part_rows=40)
    assert sorted(map(str, again.collect())) == sorted(map(str, found))

    texts, taken, target = {}, {}, {}
    for r in found:
        texts.setdefault((r.doc_id, r.key, r.start, r.size), {})[r.first] = r.text
        if r.shard is not None:
            taken[r.key] = taken.get(r.key, 0) + r.words
            assert r.place is not None
        target[r.key] = r.target
    # Texts without words share their place, so equal ones count as one here.
    joined = sorted((str(d), " ".join(t for _, t in sorted(p.items()))) for (d, _, _, size), p in texts.items() if size)
    want = sorted((str(i), " ".join(re.findall(r"[^\x20\x09-\x0D]+", t or ""))) for i, t, _ in rows)
    assert joined == [w for w in want if w[1]]
    assert {r.doc_id for r in found} == {i for i, _, _ in rows}
    assert all(abs(taken[k] - t) <= max(24, 0.02 * t) for k, t in target.items())
    # Full shards hold as many slots as they should; a block cut by a text's end stands there in two rows.
    slots = {}
    for r in found:
        if r.shard is not None:
            slots.setdefault(r.shard, set()).add(r.place)
    assert len(slots) > 2 and all(490 <= len(slots[s]) <= 500 for s in range(len(slots) - 1))


def test_no_document_is_taken_more_than_twice(spark):
    docs = corpus(spark, [(i, words(i, 20), "big" if i < 200 else "small") for i in range(210)])
    mixed = mixing.mix_sources(docs, block_words=16, shard_slots=64)
    taken = mixed.where("shard is not null").groupBy("doc_id", "size").agg(F.sum("words").alias("n"))
    assert taken.where("n > 2 * size").count() == 0


def test_empty_and_wordless_tables(spark):
    assert mixing.mix_sources(corpus(spark, [])).count() == 0
    found = mixing.mix_sources(corpus(spark, [(1, None, None), (1, None, None), (2, " ", "a")])).collect()
    assert sorted((r.doc_id, r.size, r.words, r.target, r.shard) for r in found) == [(1, 0, 0, 0.0, None), (1, 0, 0, 0.0, None), (2, 0, 0, 0.0, None)]
