"""b-bit MinHash grouping against comparing all pairs. Texts are made up for the tests."""

from __future__ import annotations

import random

import numpy as np

from sparkworks.llm import minhash

SCHEMA = "doc_id bigint, text string, name string, band int, id int, t string, bits int, n string"


def frame(spark, rows):
    return spark.createDataFrame([(i, t, "x", 1, 2, "t", 3, "n") for i, t in rows], SCHEMA).repartition(4)


def shingles(text, words):
    found = (text or "").encode().lower().split()
    return {tuple(found[i:i + words]) for i in range(max(1, len(found) - words + 1))} if found else set()


def plainly(rows, words, percent):
    sets = [shingles(t, words) for _, t in rows]
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(rows)):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and 100 * both >= percent * (len(sets[i]) + len(sets[j]) - both):
                root[find(i)] = find(j)
    least = {}
    for i, (key, _) in enumerate(rows):
        least[find(i)] = min(key, least.get(find(i), key))
    return sorted((key, len(s), least[find(i)], key == least[find(i)]) for i, ((key, _), s) in enumerate(zip(rows, sets)))


def drifting(rng, words, steps, changes):
    """Texts that each differ a little from the one before, so that the ends are unlike."""
    text, out = [f"v{rng.randrange(10 ** 6)}" for _ in range(words)], []
    for _ in range(steps):
        out.append(" ".join(text))
        for _ in range(changes):
            text[rng.randrange(words)] = f"v{rng.randrange(10 ** 6)}"
    return out


def test_equals_all_pairs(spark):
    rng = random.Random(4)
    texts = [None, "", " \n", "One", "one", "a b c", "A b C", "a b c d e", "a b c d f", "x " * 5000]
    for _ in range(12):
        texts += drifting(rng, rng.choice([8, 40, 200, 600]), 12, rng.choice([1, 2, 5]))
    rng.shuffle(texts)
    rows = list(enumerate(texts)) + [(3, texts[9]), (7, texts[7])]
    got = minhash.minhash_groups(frame(spark, rows), words=4, percent=80).collect()
    assert sorted(tuple(r) for r in got) == plainly(rows, 4, 80)


def test_rows_without_id_and_no_rows(spark):
    got = minhash.minhash_groups(frame(spark, [(None, "same old words here"), (4, "same old words here"), (None, None)])).collect()
    assert sorted((tuple(r) for r in got), key=repr) == [(4, 1, 4, True), (None, 0, None, True), (None, 1, None, True)]
    assert minhash.minhash_groups(frame(spark, [])).count() == 0


def test_estimates_are_near_the_truth():
    rng = np.random.default_rng(1)
    for likeness in (0.0, 0.5, 0.8, 0.95):
        errors = []
        for _ in range(60):
            pool = rng.integers(0, 2 ** 63, 2000).astype(np.uint64)
            both = int(2000 * likeness)
            half = (2000 - both) // 2
            a, b = (minhash.packed_bits(minhash.minima(s)).view(np.uint64).reshape(minhash.BITS, -1)
                    for s in (pool[:both + half], np.append(pool[:both], pool[both + half:])))
            equal = np.bitwise_count(~np.bitwise_or.reduce(a ^ b, axis=0)).sum()
            errors.append(minhash.corrected(equal) - likeness)
        assert abs(np.mean(errors)) < 0.015 and np.max(np.abs(errors)) < 0.15


def test_groups_are_joined_by_scanned_sets_only():
    pool = np.arange(100, dtype=np.uint64)
    sets = [pool[:90], pool[:85], pool[5:90], pool[50:]]
    groups = np.array([7, 3, 7, 9])
    assert minhash.joined_groups(sets, groups, np.array([False, True, False, True]), 80).tolist() == [3, 3, 3, 9]
    assert minhash.joined_groups(sets, groups, np.zeros(4, bool), 80).tolist() == [7, 3, 7, 9]
