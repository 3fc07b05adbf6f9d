import os
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from burstline.llm import packing, range_coder, sharding, token_counts, token_files
from tests.llm.rows import ODD, documents, words


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@settings(max_examples=30, deadline=None)
@given(st.lists(st.integers(0, 70), max_size=300), st.integers(1, 64))
def test_range_coder_round_trip(ids, block_ids):
    ids = np.array(ids, np.uint32)
    assert range_coder.decode(range_coder.encode(ids, 71, block_ids), len(ids), 71, block_ids).tolist() == ids.tolist()


def test_range_coder_with_long_blocks_and_the_largest_vocabulary():
    draw = np.random.default_rng(5)
    often = draw.integers(0, 2, 40_000) * (2**20 - 1)
    ids = np.where(draw.random(40_000) < 0.9, often, draw.integers(0, 2**20, 40_000)).astype(np.uint32)
    coded = range_coder.encode(ids, 2**20, 2**14)
    assert (range_coder.decode(coded, len(ids), 2**20, 2**14) == ids).all()
    with pytest.raises(ValueError, match="2\\*\\*14"):
        range_coder.encode(ids, 2**20, 2**15)


def test_range_coder_finds_damage():
    coded = range_coder.encode(np.arange(500, dtype=np.uint32) % 50, 50, 100)
    coded[2] = coded[2][:9] + bytes([coded[2][9] ^ 1]) + coded[2][10:]
    with pytest.raises(ValueError, match="block 2"):
        range_coder.decode(coded, 500, 50, 100)


def test_range_coder_tells_once_what_all_blocks_share():
    draw = np.random.default_rng(7)
    ids = np.minimum(draw.zipf(1.3, 100_000), 3000).astype(np.uint32)
    share = np.bincount(ids)[np.unique(ids)] / len(ids)
    coded = range_coder.encode(ids, 50_000, 500)
    assert (range_coder.decode(coded, len(ids), 50_000, 500) == ids).all()
    assert sum(map(len, coded)) < 1.3 * len(ids) * -(share * np.log2(share)).sum() / 8
    coded[-1] = coded[-1][:-1] + bytes([coded[-1][-1] ^ 1])
    with pytest.raises(ValueError, match="whole stream is damaged"):
        range_coder.decode(coded, len(ids), 50_000, 500)


def test_token_files_round_trip(spark, scratch_dir):
    from tokenizers import Tokenizer

    token_files.write_token_ids(documents(spark, ODD), scratch_dir + "/ids", vocabulary("byte_bpe_50k.json"))
    found = token_files.read_token_ids(spark, scratch_dir + "/ids").orderBy("start").collect()
    known = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    expected = [(i, tuple(known.encode(t or "", add_special_tokens=False).ids) + (0,)) for i, t in ODD]
    got = [(r["doc_id"], tuple(np.frombuffer(r["ids"], "<u4").tolist())) for r in found]
    assert sorted(got, key=str) == sorted(expected, key=str)
    assert [r["start"] for r in found] == np.cumsum([0, *(r["n_tokens"] for r in found)])[:-1].tolist()
    assert [i or 0 for i, _ in got] == sorted(i or 0 for i, _ in ODD)


def test_token_ids_stay_where_they_are_read(spark, scratch_dir):
    token_files.write_token_ids(documents(spark, ODD), scratch_dir + "/ids", vocabulary("byte_bpe_50k.json"))
    size = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for a table too large to be sent
    try:
        plan = token_files.read_token_ids(spark, scratch_dir + "/ids")._jdf.queryExecution().sparkPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", size)
    assert plan.index("BroadcastHashJoin") < plan.index("MapInArrow") < plan.index("SortMergeJoin")


def test_token_counts_match_the_library(spark):
    from sentencepiece import SentencePieceProcessor

    texts = ODD + [(60, "  two  spaces "), (61, "▁ mark"), (62, "<s> </s> <unk>"), (63, "ab" * 400)]
    model = SentencePieceProcessor(model_file=vocabulary("piece_bpe_32k.model"))
    found = token_counts.count_tokens(documents(spark, texts), vocabulary("piece_bpe_32k.model")).collect()
    assert sorted(r["n_tokens"] for r in found) == sorted(len(model.encode(t or "")) for _, t in texts)


def best_fit_decreasing(lengths, capacity):
    rooms = []
    for length in sorted(lengths, reverse=True):
        room = min((r for r in rooms if r >= length), default=None)
        if room is None:
            rooms.append(capacity - length)
        else:
            rooms[rooms.index(room)] -= length
    return len(rooms)


def test_packing_fills_sequences_without_gaps(spark):
    texts = ODD + [(i, words(i, 7 * i)) for i in range(60, 90)]
    found = packing.pack_documents(documents(spark, texts), vocabulary("byte_bpe_50k.json"), capacity=256).toPandas()
    for _, sequence in found.sort_values("offset").groupby("sequence_id"):
        assert sequence["offset"].tolist() == np.cumsum([0, *sequence["length"]])[:-1].tolist() and sequence["length"].sum() <= 256
    assert found["sequence_id"].nunique() <= best_fit_decreasing(found["length"], 256)
    assert (found["piece"] == 0).sum() == len(texts)


def test_packed_pieces_hold_the_ids_of_their_documents(spark, scratch_dir):
    from tokenizers import Tokenizer

    import corpus_pipeline

    texts = [(i, words(i, 40 * (i - 59))) for i in range(60, 75)] + [(80, None), (81, words(81, 2500))]
    documents(spark, texts).write.parquet(scratch_dir + "/documents.parquet")
    known = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    expected = {i: known.encode(t or "", add_special_tokens=False).ids + [2] for i, t in texts}
    packed = corpus_pipeline.pack(spark, documents(spark, texts), scratch_dir).orderBy("doc_id", "piece").collect()
    assert {i: sum((r["ids"] for r in packed if r["doc_id"] == i), []) for i, _ in texts} == expected
    for r in packing.packed_documents_job(spark, scratch_dir).collect():
        ids = expected[r["doc_id"]][r["start"] : r["start"] + r["length"]]
        assert r["ids_crc32"] == zlib.crc32(np.array(ids, "<u4").tobytes())


@pytest.mark.parametrize("lengths", [[], [10], [6, 6, 4, 4, 5, 5], [7, 5, 5, 3, 3, 3, 2, 2]])
def test_plan_is_optimal_for_small_cases(lengths):
    plan = packing.plan_fillings(np.bincount(lengths, minlength=11), 10)
    assert sorted(n for filling, times in plan for n in filling * times) == sorted(lengths)
    assert sum(times for _, times in plan) == -(-sum(lengths) // 10)


def fewest_sequences(lengths, rooms=()):
    """By trying every piece in every sequence."""
    if not lengths:
        return len(rooms)
    first, *rest = lengths
    tries = [fewest_sequences(rest, (*rooms[:i], r - first, *rooms[i + 1 :])) for i, r in enumerate(rooms) if r >= first and r not in rooms[:i]]
    return min([*tries, fewest_sequences(rest, (*rooms, 20 - first))])


@settings(max_examples=150, deadline=None)
@given(st.lists(st.integers(2, 15), max_size=8))
def test_plan_matches_an_exhaustive_search(lengths):
    plan = packing.plan_fillings(np.bincount(lengths, minlength=21), 20, max_nodes=10**6)
    assert sorted(n for filling, times in plan for n in filling * times) == sorted(lengths)
    assert sum(times for _, times in plan) == fewest_sequences(sorted(lengths, reverse=True))


def test_undominated_fillings_are_all_found():
    found = set(packing._undominated(np.bincount([2, 3, 3, 4, 6, 9], minlength=11), 10))
    assert found == {(6, 4), (4, 3, 3), (9,)}


def test_pieces_of_one_length_are_numbered_in_parts(spark, monkeypatch):
    monkeypatch.setattr(packing, "BUCKET_ROWS", 20)
    pieces = spark.createDataFrame([(i // 2, 8 if i % 3 else 5) for i in range(500)], "doc_id long, length long")
    packed = packing.pack_pieces(pieces, capacity=16).toPandas()
    places = packed.sort_values(["sequence_id", "offset"]).groupby("sequence_id")["length"]
    assert len(packed) == 500 and not packed.duplicated(["sequence_id", "offset"]).any() and places.sum().max() <= 16


def test_shards_are_even_and_gapless(spark):
    texts = ODD[:6] + [(i, words(i, 30)) for i in range(1000, 1600)] + [(i, "the same text " * 10) for i in range(2000, 2300)]
    found = sharding.assign_shards(documents(spark, texts), shards=4).toPandas()
    sizes = found.groupby("shard")["size"].sum()
    assert len(found) == len(texts) and len(sizes) == 4 and sizes.max() < 1.03 * sizes.mean()
    for _, shard in found.groupby("shard"):
        assert sorted(shard["slot"]) == list(range(len(shard)))
    assert sharding.assign_shards(documents(spark, []), shards=4).count() == 0
