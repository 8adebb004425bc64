"""Collocations against plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np

from sparkworks.llm import phrases
from sparkworks.llm.phrases import collocations

SCHEMA = "doc_id bigint, text string, lang string, phrase string, key string, n int, tile int"


def frame(spark, rows):
    return spark.createDataFrame([(i, t, lang, "p", "k", 1, 2) for i, (t, lang) in enumerate(rows)], SCHEMA).repartition(3)


def plainly(rows, min_count, top):
    f, total = Counter(), Counter()
    for text, lang in rows:
        low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", low):
            words = re.findall("[^ \t]+", piece)
            total[lang or "und"] += len(words)
            f.update((lang or "und", tuple(words[i:i + k])) for k in range(1, 6) for i in range(len(words) - k + 1))
    found = {key for key, n in f.items() if n >= min_count and len(key[1]) > 1}
    out = {}
    for lang, p in found:
        a, n = f[lang, p], total[lang]
        if any(q[0] == lang and len(q[1]) > len(p) and f[q] >= a
               and any(q[1][i:i + len(p)] == p for i in range(len(q[1]))) for q in found):
            continue
        score, k = min((1000 * a * n // (f[lang, p[:k]] * f[lang, p[k:]]), k) for k in range(1, len(p)))
        out.setdefault(lang, []).append((-score, -a, " ".join(p).encode(), f[lang, p[:k]], f[lang, p[k:]], n))
    return {(lang, i + 1, p.decode(), -a, left, right, n, -s) for lang, rows in out.items()
            for i, (s, a, p, left, right, n) in enumerate(sorted(rows)[:top])}


def made_up():
    """Made-up prose with set phrases, in three languages and odd spacing."""
    rng = random.Random(5)
    words = [f"w{i}" for i in range(30)] + ["É", "é", "a.b", "New York City", "big red dog runs fast", "x\x00y", "\x1c"]
    return [(None, "en"), ("", None), (" \t\n", "en"), ("one", "fr"), (". . .", "en")] + [
        (rng.choice([" ", "  ", "\t"]).join(rng.choice(words) + rng.choice(["", "", "", ",", "\r\n"]) for _ in range(rng.randrange(120))),
         rng.choice(["en", "en", "fr", None])) for _ in range(80)]


def test_equals_plain_python(spark):
    rows = made_up()
    want = plainly(rows, 6, 40)
    assert any(len(r[2].split(" ")) == 5 for r in want)
    for dictionary in (1 << 20, 7):  # most items without an id in the second run
        got = collocations(frame(spark, rows), min_count=6, top=40, dictionary=dictionary).collect()
        assert {tuple(r) for r in got} == want and len(got) == len(want)


def test_full_tiles_are_added_up(spark):
    rows = [("a b c a b " * 9000, "en")] * 6  # enough pairs for dense counting in each task
    got = collocations(frame(spark, rows), min_count=50)
    assert {tuple(r) for r in got.collect()} == plainly(rows, 50, 2000)


def test_no_rows_and_no_phrases(spark):
    assert collocations(frame(spark, [])).count() == 0
    assert collocations(frame(spark, [("some words", "en")])).count() == 0


def test_a_task_hands_on_a_row_for_each_part_however_many_tiles_there_are():
    rng = np.random.default_rng(3)
    left, right = (rng.integers(0, 200 * phrases.SIDE, 60_000) for _ in range(2))  # pairs in nearly all of 40,000 tiles
    left[:30_000], right[:30_000] = left[:30_000] % 9, right[:30_000] % 9  # and one that is well filled
    rows = phrases._dealt(*phrases._cells(left, right), 8)
    assert rows["part"].to_pylist() == list(range(8))
    got = Counter()
    for cells, counts in zip(rows["cells"].to_pylist(), rows["counts"].to_pylist()):
        got.update(dict(zip(np.frombuffer(cells, np.int64).tolist(), np.frombuffer(counts, np.uint32).tolist())))
    assert got == Counter((left << 32 | right).tolist())
