"""The corpus operators against plain Python on small rows, with odd ones among them."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparkworks.llm import (bpe, fuzzy_hash, line_dedup, neighbours, packing, personal_data, repeated_passages,
                            sharding, similar_sets, toxicity)

SCHEMA = ("doc_id bigint, text string, score double, row string, id bigint, part int, place int, size string, "
          "lists string, kept string, shard string")  # names that the operators use themselves
WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu".split()


def frame(spark, texts, ids=None):
    rows = [(i, t, None, "x", 7, None, 1, "s", None, "k", "h") for i, t in zip(ids or range(len(texts)), texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def made_up(n, seed=1, words=60):
    """Random prose with copies, near copies, odd texts and shared lines; made up for the tests."""
    rng = random.Random(seed)
    texts = [" ".join(rng.choice(WORDS) + str(rng.randrange(40)) for _ in range(rng.randrange(1, words))) for _ in range(n)]
    for i in range(0, n, 7):
        copy = texts[i].split(" ")
        copy[rng.randrange(len(copy))] = "changed"
        texts += [texts[i], " ".join(copy), "Shared Line \n" + texts[i] + "\nshared line"]
    return texts + [None, "", " \n\t ", "\n\n", "a", "one two", "x " * 3000, "日本語 テキスト x", "long" * 2000]


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_empty_tables(spark):
    none = frame(spark, [])
    assert packing.pack_texts(none).count() == 0
    assert line_dedup.drop_shared_lines(none).count() == 0
    assert repeated_passages.drop_repeated_passages(none).count() == 0
    assert sharding.shard_texts(none).count() == 0
    assert bpe.encode_texts(none).count() == 0
    assert similar_sets.near_duplicate_groups(none).count() == 0
    assert fuzzy_hash.fingerprint_texts(none).count() == 0
    model = toxicity.fit_toxicity(none, none, 0.1)
    assert toxicity.score_toxicity(none, model).count() == 0
    assert personal_data.find_personal_data(none, personal_data.fit_field(none)).count() == 0
    vectors = spark.createDataFrame([], "vec_id bigint, embedding array<float>")
    assert neighbours.nearest(vectors, F.lit(True)).count() == 0


def test_rows_without_id_and_repeated_rows_are_kept(spark):
    texts = ["same words in both of these rows", "same words in both of these rows", None, "other"]
    docs = frame(spark, texts, ids=[1, 1, None, None])
    for df in (packing.pack_texts(docs).where("start = 0"), line_dedup.drop_shared_lines(docs), sharding.shard_texts(docs),
               repeated_passages.drop_repeated_passages(docs), similar_sets.near_duplicate_groups(docs)):
        assert df.count() == 4


def test_encoding_equals_the_tokenizers_library(spark):
    from tokenizers import Tokenizer

    real = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rng = random.Random(3)
    texts = made_up(30) + ["a  <|endoftext|> b", " \n a", "x\n \ny", "I'll 'S   12½", "a" * 500] + [
        "".join(rng.choice("ab  \n'st1.é日\u0085-") for _ in range(40)) for _ in range(300)]
    got = {r["row"]["doc_id"]: r for r in bpe.encode_texts(frame(spark, texts), keep=["doc_id"]).collect()}
    fast = bpe.fast_encoder(bpe.read_definition())
    for i, text in enumerate(texts):
        ids = real.encode(text or "", add_special_tokens=False).ids
        assert got[i]["ids"] == ids and got[i]["decoded"] == real.decode(ids, skip_special_tokens=False)
        assert np.frombuffer(fast(text or ""), "<u4").tolist() == ids


def test_packing_places_every_id_once_without_padding(spark):
    texts = made_up(80)
    pieces = packing.pack_texts(frame(spark, texts), keep=["doc_id"], capacity=256, open_windows=4).collect()
    encode = bpe.fast_encoder(bpe.read_definition())
    for i, text in enumerate(texts):
        own = sorted((p for p in pieces if p["row"]["doc_id"] == i), key=lambda p: p["start"])
        assert b"".join(bytes(p["ids"]) for p in own) == encode(text or "") + b"\1\0\0\0"
        assert [p["start"] for p in own] == [sum(len(q["ids"]) for q in own[:k]) // 4 for k in range(len(own))]
    sequences = {}
    for p in sorted(pieces, key=lambda p: p["offset"]):
        assert p["offset"] == sequences.get(p["sequence_id"], 0)
        sequences[p["sequence_id"]] = p["offset"] + len(p["ids"]) // 4
    assert all(n <= 256 and n & (n - 1) == 0 for n in sequences.values())
    assert len(sequences) <= sum(sequences.values()) // 256 + 9


def test_shared_lines_go_everywhere(spark):
    texts = made_up(60)
    key = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))
    lines = [(t or "").split("\n") for t in texts]
    count = {}
    for own in lines:
        for k in {key(x) for x in own}:
            count[k] = count.get(k, 0) + 1
    got = {r["row"]["doc_id"]: r for r in line_dedup.drop_shared_lines(frame(spark, texts), min_documents=5).collect()}
    for i, own in enumerate(lines):
        kept = [x for x in own if key(x) == "" or count[key(x)] < 5]
        assert (got[i]["n_lines"], got[i]["n_dropped"]) == (len(own), len(own) - len(kept))
        assert got[i]["kept"] == "\n".join(kept)


@pytest.mark.parametrize("common", [5000, 2])
def test_repeated_passages_equal_brute_force(spark, monkeypatch, common):
    monkeypatch.setattr(repeated_passages, "COMMON_ANCHOR", common)
    texts = made_up(60, words=90)
    got = {r["row"]["doc_id"]: r for r in repeated_passages.drop_repeated_passages(frame(spark, texts)).collect()}
    seen = set()
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        covered = set()
        for s in range(len(words) - 19):
            window = tuple(words[s:s + 20])
            if window in seen:
                covered.update(range(s, s + 20))
            seen.add(window)
        assert got[i]["n_removed"] == len(covered)
        assert got[i]["kept"].encode() == b" ".join(w for k, w in enumerate(words) if k not in covered)


def test_minimax_cuts():
    rng = random.Random(5)
    for _ in range(200):
        sizes, shards = [rng.randrange(1, 50) for _ in range(rng.randrange(1, 9))], rng.randrange(1, 5)
        got = sharding.cut_minimax(sizes, shards)
        assert got == sorted(got) and set(got) <= set(range(shards))

        def best(rest, left):
            if left == 1 or not rest:
                return sum(rest)
            return min(max(sum(rest[:k]), best(rest[k:], left - 1)) for k in range(len(rest) + 1))

        assert max(sum(s for s, g in zip(sizes, got) if g == k) for k in range(shards)) == best(sizes, shards)


def test_shards_keep_equal_texts_together_and_slots_gapless(spark):
    texts = made_up(300)
    rows = sharding.shard_texts(frame(spark, texts), shards=4, keep=["doc_id"]).collect()
    home, slots = {}, {}
    for r in rows:
        text = (texts[r["row"]["doc_id"]] or "").encode()
        assert (r["size"], r["text_crc32"]) == (len(text) + 1, zlib.crc32(text))
        assert home.setdefault(text, r["shard"]) == r["shard"]
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert len(rows) == len(texts) and all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_toxicity_is_learnt_from_positive_and_unlabelled_text(spark):
    rng = random.Random(2)  # made-up insults stand for toxic words
    texts = []
    for i in range(900):
        words = [rng.choice(WORDS) + rng.choice("abcdefgh") for _ in range(rng.randrange(20, 60))]
        if i % 5 == 0:
            words[rng.randrange(len(words))] = rng.choice(["grumblefoo!", "Snarkbaz", "grumblefoos"])
        texts.append(" ".join(words))
    docs = frame(spark, texts)
    model = toxicity.fit_toxicity(docs.where("doc_id % 10 = 0"), docs.where("doc_id < 700"), 0.2)
    scored = {r["row"]["doc_id"]: r["score"] for r in toxicity.score_toxicity(docs, model).collect()}
    held_out = range(700, 900)
    assert sum((scored[i] >= 0.5) == (i % 5 == 0) for i in held_out) >= 195
    assert all(0 <= s <= 1 for s in scored.values())


def test_neighbours_reach_the_recall_and_exact_scores(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(1500, 16)).astype("f4").astype(float)
    vectors[5:9] = vectors[4]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(9001, None), (9002, [0.0] * 16), (9003, [float("nan")] + [1.0] * 15), (9004, [1.0] * 3), (None, [1.0] * 16),
           (9005, [None] + [1.0] * 15), (7, vectors[7].tolist())]
    df = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<float>")
    found = {}
    for r in neighbours.nearest(df, F.col("vec_id") % 20 == 0, centroids=16).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for q in range(0, 1500, 20):
        scores = units @ units[q]
        scores[q] = -9
        best = np.lexsort((np.arange(1500), -scores.round(12)))[:5].tolist()
        hits += len(set(best) & {i for i, _ in found[q]})
        assert len(found[q]) == 5 and all(abs(scores[i] - s) < 1e-9 for i, s in found[q])
    assert hits >= 0.9 * 5 * 75


PLAIN = {0: r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", 1: r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         2: r"[0-9]([\x20-]?[0-9])+", 3: r"\+[0-9][\x20().0-9-]+[0-9]"}


def test_pattern_spans_equal_the_plain_patterns():
    rng = random.Random(4)  # random strings, no real addresses or numbers
    pieces = ["a@b.c", "x@", "@y.z", "1.2.3.4", "300.1.1.1", "4111 1111 1111 1111", "4111-1111-1111-1112", "+49 (30) 123456-78",
              "+1", " ", ".", "-", "@", "7", "ab", "é", "0001.2.3.4.5"]
    for _ in range(3000):
        text = "".join(rng.choice(pieces) for _ in range(rng.randrange(1, 14)))
        want = []
        for kind, pattern in PLAIN.items():
            for m in re.finditer(pattern, text):
                digits = re.sub("[^0-9]", "", m[0])
                if (kind == 0 or kind == 1 and all(int(p) <= 255 for p in m[0].split("."))
                        or kind == 2 and 14 <= len(digits) <= 19 and personal_data.passes_luhn(digits)
                        or kind == 3 and 10 <= len(digits) <= 15):
                    want.append((m.start(), kind, m.end()))
        assert personal_data.pattern_spans(text) == sorted(want), text


def test_linked_words_are_found_and_clean_text_is_left_alone(spark):
    known = "Pay with 4111 1111 1111 1111 today."  # a published test card number
    again = known + " Or was it 4111.1111.1111.1111 again?"
    texts = [again, known, "Section 12.4 of 2024 has 1234567890123456 parts.", None, ""] + [known] * 20
    docs = frame(spark, texts)
    field = personal_data.fit_field(docs)
    got = {r["row"]["doc_id"]: r for r in personal_data.find_personal_data(docs, field).collect()}
    start = again.index("4111.")
    assert got[0]["found"] == [9, 2, 28] and got[0]["all"] == [9, 2, 28, start, 2, start + 19]
    assert got[1]["all"] == [9, 2, 28] and got[2]["all"] == got[3]["all"] == got[4]["all"] == []
    redacted = {r["row"]["doc_id"]: r["redacted"] for r in personal_data.redact_texts(docs, field).collect()}
    assert redacted[0] == "Pay with [card] today. Or was it [card] again?"


def test_fingerprints_survive_edits():
    rng = random.Random(6)
    prose = lambda: " ".join(rng.choice(WORDS) + str(rng.randrange(99)) for _ in range(400))
    for _ in range(20):
        one, other = prose(), prose()
        mark = fuzzy_hash.fingerprint(one)
        assert fuzzy_hash.likeness(mark, fuzzy_hash.fingerprint(one)) == 1
        assert fuzzy_hash.likeness(mark, fuzzy_hash.fingerprint(one[:1500] + "edited" + one[1500:])) > 0.85
        assert fuzzy_hash.likeness(mark, fuzzy_hash.fingerprint(other)) < 0.1
    a, b = ([rng.choice("abc") for _ in range(n)] for n in (30, 40))
    table = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, table[0] = table[0], i
        for j, y in enumerate(b, 1):
            last, table[j] = table[j], min(table[j] + 1, table[j - 1] + 1, last + (x != y))
    assert fuzzy_hash._edits(a, b) == table[-1]


def test_each_document_is_compared_with_the_next(spark, small_dir):
    got = by_id(fuzzy_hash.document_fingerprints(spark, small_dir))
    docs = sorted((r["doc_id"], r["text"] or "") for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect())
    for k, (i, text) in enumerate(docs):
        quarter = len(text) // 4
        edited = text[:len(text) - quarter] + docs[(k + 1) % len(docs)][1][:quarter]
        assert got[i]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()


@pytest.mark.parametrize("words,percent,block", [(3, 90, 2_000_000), (2, 80, 300)])
def test_near_duplicates_equal_brute_force(spark, monkeypatch, words, percent, block):
    monkeypatch.setattr(similar_sets, "BLOCK_SHINGLES", block)
    texts = made_up(120, words=45)
    sets = []
    for text in texts:
        w = (text or "").encode().lower().split()
        n = min(words, len(w))
        sets.append({tuple(w[i:i + n]) for i in range(len(w) - n + 1)} if w else set())
    root = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b) and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    got = by_id(similar_sets.near_duplicate_groups(frame(spark, texts), words=words, percent=percent))
    assert [(got[i]["n_shingles"], got[i]["component_id"]) for i in range(len(texts))] == [
        (len(s), r) for s, r in zip(sets, root)]
