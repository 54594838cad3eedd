"""Near duplicates, links between embeddings and source mixing, against brute force."""

import itertools
import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from lakeforge.llm import embeddings, graph, mixing, simhash

DOCS = "doc_id long, text string, lang string, source string, n_chars long, language string, block int"


def docs_of(spark, texts, sources=None):
    return spark.createDataFrame([
        (i, t, "en", sources[i] if sources else "a", 0, "extra", 1) for i, t in texts], DOCS)


def slow_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprint():
    for text in (None, "", "one", "One TWO three", "É a b c d e é", "x " * 5000, "a b c d e f g"):
        assert simhash.fingerprint(text) == slow_fingerprint(text)


@pytest.mark.parametrize("distance", [3, 4, 5])
def test_tree_finds_all_pairs(distance):
    rng = np.random.default_rng(distance)
    points = rng.integers(0, 2**63, 600, dtype=np.uint64)
    near = points[:300].copy()
    for _ in range(distance):
        near ^= np.uint64(1) << rng.integers(0, 64, 300, dtype=np.uint64)
    points = np.concatenate((points, near))
    linked = np.zeros((len(points), len(points)), bool)
    for mask, allowance in simhash.bit_blocks(distance):
        tree = simhash.VantageTree(points, mask, allowance, 40)
        for _, at, home in tree.visits(points):
            close = np.bitwise_count(points[at[home]][:, None] ^ points[at]) <= distance
            i, j = np.nonzero(close)
            linked[at[home][i], at[j]] = True
    assert (linked == (np.bitwise_count(points[:, None] ^ points) <= distance)).all()


def test_groups_and_survivors(spark):
    base = " ".join(f"w{i}" for i in range(400))
    rows = [(5, base), (3, base.replace("w200 ", "other ")), (9, "something else entirely here"),
            (1, None), (2, ""), (None, base), (None, None), (7, base), (7, base)]
    docs = docs_of(spark, rows)
    groups = {(r.doc_id, r.component_id) for r in simhash.near_duplicate_groups(docs).collect()}
    assert groups == {(5, 3), (3, 3), (9, 9), (1, 1), (2, 1), (None, 3), (None, 1), (7, 3)}
    kept = simhash.one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.where("doc_id is not null").collect()) == [1, 3, 9]
    assert simhash.near_duplicate_groups(docs.limit(0)).count() == 0


def test_groups_of_common_and_rare_texts(spark, monkeypatch):
    texts = ["the same words every time", "rare words of a single text", "two of these words", None]
    docs = docs_of(spark, [(i, texts[0 if i < 30 else i % 4]) for i in range(1, 40)])
    groups = lambda: {(r.doc_id, r.fingerprint, r.component_id)
                      for r in simhash.near_duplicate_groups(docs).collect()}
    looked_up = groups()
    monkeypatch.setattr(graph, "FREQUENT_KEYS", 2)  # only the text that most documents share
    assert groups() == looked_up and len(looked_up) == 39
    assert {c for _, _, c in looked_up} == {1, 30, 31, 33}


def test_survivors_that_share_an_id(spark):
    base, other = " ".join(f"w{i}" for i in range(400)), "rivers run down from the far hills"
    docs = docs_of(spark, [(5, base), (5, other), (5, other), (2, base), (5, "a third text of its own")])
    kept = simhash.one_of_each_group(docs).collect()
    assert sorted((r.doc_id, r.text) for r in kept) == [
        (2, base), (5, "a third text of its own"), (5, other)]


def test_embedding_links(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(40, 8))
    vectors = np.concatenate((base, base[:15] + 0.15 * rng.normal(size=(15, 8)), base[:5] * 3))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(90, None), (91, [0.0] * 8), (92, [float("nan")] + [1.0] * 7), (93, [None] * 8),
           (94, []), (95, [float("inf")] * 8), (96, [1.0, 2.0]), (97, [2.0, 4.0])]
    found = {r.vec_id: r for r in embeddings.link_embeddings(
        spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")).collect()}
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = units @ units.T >= 0.9
    for i in range(len(vectors)):
        reach, before = {i}, set()
        while reach != before:
            before, reach = reach, reach | {int(j) for k in reach for j in np.flatnonzero(linked[k])}
        assert (found[i].n_links, found[i].component_id) == (linked[i].sum() - 1, min(reach))
    assert all(found[i].n_links == 0 and found[i].kept for i in range(90, 96))
    assert found[97].component_id == 96 and not found[97].kept


def test_targets_stop_at_their_source():
    assert mixing.target_sizes([100, 100, 100], [3, 1, 2], 1.5, 2) == pytest.approx([200, 250 / 3, 500 / 3])
    assert mixing.target_sizes([0, 10], [3, 1], 1.5, 2) == [0, 15]
    assert mixing.target_sizes([], [1], 1.5, 2) == []


def test_quotas_are_dealt_whole():
    quotas = np.array([7, 0, 31, 2])
    dealt = mixing.split_quotas(quotas, 5, np.random.default_rng(1))
    assert len(dealt) == 5 and (sum(dealt) == quotas).all()
    assert max(d.sum() for d in dealt) - min(d.sum() for d in dealt) <= 1


def test_mix_of_whole_documents_comes_near_each_target(spark):
    draw = random.Random(4)
    texts = [(i, " ".join(f"w{i}-{k}" for k in range(draw.randint(0, 40)))) for i in range(200)]
    sources = [draw.choice(["a", "b", "ü", None]) for _ in texts]
    docs = docs_of(spark, texts, sources).union(docs_of(spark, [(0, None)], sources))
    mixed = mixing.mix_sources(docs, (3, 1, 2), share=1.5, shards=4)
    assert mixed.columns == [*docs.columns, "mix_shard", "mix_copy"]
    words = lambda frame: {r.source: r.n for r in frame.groupBy("source").agg(
        F.sum(mixing.word_count()).alias("n")).collect()}
    order = ["a", "b", "ü", None]
    sizes = words(docs)
    targets = mixing.target_sizes([sizes[s] for s in order], [3, 1, 2, 3], 1.5, 2)
    taken = words(mixed)
    assert all(abs(taken[s] - t) <= 20 for s, t in zip(order, targets))  # the longest has 40 words
    rows = lambda: sorted((r.doc_id, r.text, r.mix_shard, r.mix_copy) for r in mixing.mix_sources(
        docs.where("text is not null"), (3, 1, 2), share=1.5, shards=4).collect())
    assert rows() == rows()
    whole = dict(texts)
    for _, copies in itertools.groupby(rows(), key=lambda r: r[0]):
        copies = list(copies)
        assert len(copies) <= 2 and all(whole[c[0]] == c[1] for c in copies)
    assert mixing.mix_sources(docs.limit(0), (1,)).count() == 0
    assert mixing.mix_sources(mixed, (1,)).columns == mixed.columns


def test_shards_grow_with_the_corpus(spark):
    count = lambda words: mixing.shard_count(spark.createDataFrame([(words,)], "words long"), share=1.5)
    assert count(None) == count(10 ** 6) == mixing.MIN_SHARDS
    assert count(10 ** 10) == 750 and count(10 ** 14) == mixing.MAX_BLOCKS


def test_every_shard_is_one_partition(spark):
    mixed = mixing.mix_sources(docs_of(spark, [(i, f"text {i}") for i in range(3000)]), (1,), shards=4)
    places = mixed.select("mix_shard", F.spark_partition_id().alias("at")).distinct().collect()
    assert all(r.mix_shard == r["at"] for r in places)
