"""What a task holds does not grow with its batches or with the number of different words."""

import pickle

import numpy as np
import pytest

from sparkworks.llm import common
from sparkworks.llm.minhash import ShingleSets
from sparkworks.llm.similar_sets import Lists, Shingler, count_shingles, list_entries, rarest_shingles, unpacked
from sparkworks.llm.toxicity import ToxicityModel


def test_sets_are_entered_some_at_a_time_and_similar_ones_still_meet():
    random = np.random.default_rng(6)
    sets = [np.unique(random.integers(0, 1 << 63, 60).astype(np.uint64)) for _ in range(2500)]
    sets.append(sets[0][1:])  # similar to the first, and entered long after it
    names = np.arange(1, len(sets) + 1, dtype=np.uint64)
    batches = list(list_entries(dict(zip(names, sets)), Lists(80)))
    held = [np.unique(b["name"].to_numpy()) for b in batches]
    assert max(map(len, held)) <= 1000 and len(np.unique(np.concatenate(held))) == len(sets)
    lists = {name: {x for b in batches for x in b["list"].to_numpy()[b["name"].to_numpy() == name]} for name in (1, len(sets))}
    assert lists[1] & lists[len(sets)]


@pytest.mark.parametrize("kind", [Shingler, ShingleSets])
def test_few_words_are_remembered(kind):
    shingles_of = kind(5)
    for start in range(0, 150_000, 1000):
        shingles_of(" ".join(f"w{i}" for i in range(start, start + 1000)))
    assert len(shingles_of.hashes) <= 100_000


def test_scores_do_not_depend_on_what_is_remembered():
    score = ToxicityModel({"nasty$": 2.0}, -1.0).scorer()  # a made-up model
    first = score(["a nasty word"])
    score([" ".join(f"w{i}" for i in range(start, start + 1000)) for start in range(0, 150_000, 1000)])
    assert score(["a nasty word"]) == first


def test_tasks_give_memory_back_after_their_last_batch(monkeypatch):
    steps = []
    monkeypatch.setattr(common, "give_back_memory", lambda: steps.append("given back"))
    for batch in common.giving_back(iter)(["first", "last"]):
        steps.append(batch)
    assert steps == ["first", "last", "given back"]


def test_counts_of_shingles_are_small_to_keep(spark):
    texts = ["a b c d", "a b c e", "a b c d"]
    counts = count_shingles(spark.createDataFrame([(t,) for t in texts], "text string"), 3)
    assert len(pickle.dumps(counts)) < 1 << 20
    total = unpacked(counts)
    assert total.sum() == 6 and total.max() == 3
    assert len(rarest_shingles(Shingler(3)("a b c e"), total, 50)) == 1  # "b c e" is in no other text
