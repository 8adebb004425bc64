"""Conversation repair against trying out all edits. The turns are made up for the tests."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

from sparkworks.llm.conversations import Grammar, _text, cheapest, inspect_conversations, repaired_digests, repaired_turns

SCHEMA = "conv_id string, turn int, role string, text string, conv int, place string, audit int, h1 string"
BLANK = " \t\n\x0b\x0c\r"


def fault(role, text, seen):
    return ("blank" if not text.strip(BLANK) else "duplicate" if (role, text) in seen
            else "truncated" if text.strip(BLANK)[-1] not in ".!?" else None)


def plainly(turns):
    """Report and repaired lines of one conversation of few turns, by trying everything."""
    turns = sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0))
    turns = [(n, " " if r is None else r, " " if t is None else t) for n, r, t in turns]
    seen, faults = set(), []
    for _, role, text in turns:
        faults.append(fault(role, text, seen))
        seen.add((role, text))
    options = []
    for (_, role, text), wrong in zip(turns, faults):
        more = 3 * (wrong == "truncated")
        options.append([(4, "D", [])] + ([] if wrong in ("blank", "duplicate") else [
            (more, "K", [(role, text)]), (3 + more, "R", [("user", text)]), (3 + more, "R", [("assistant", text)])]))
    fill = [(3 * n, "I" * n, [(r, "") for r in roles]) for n in range(3) for roles in itertools.product(("user", "assistant"), repeat=n)]
    slots = [fill]
    for o in options:
        slots += [o, fill]
    best = None
    for way in itertools.product(*slots):
        lines = [line for _, _, lines in way for line in lines]
        if re.fullmatch("(s?(ua)+)?", "".join(r[:1] for r, _ in lines)):
            found = (sum(c for c, _, _ in way), "".join(e for _, e, _ in way), lines)
            best = found if best is None or found[:2] < best[:2] else best
    numbers = {n for n, _, _ in turns if n is not None}
    pairs = [a[1][:1] + b[1][:1] for a, b in zip(turns, turns[1:])]
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
            *[faults.count(f) for f in ("blank", "duplicate", "truncated")],
            sum(p not in ("su", "ua", "au") for p in pairs), best[0], best[1]), best[2]


def made_up(n):
    rng, out = random.Random(3), {}
    for c in range(n):
        numbers = rng.sample(range(6), rng.randrange(1, 4))
        out[str(c)] = [(rng.choice([k, k, k, k, None]) if i == 0 else k, rng.choice(["system", "user", "assistant", "assistant", "tool", None, ""]),
                        rng.choice(["Yes.", "Yes.", "What?  \n", "cut off", "", " \t", None, "é!"])) for i, k in enumerate(numbers)]
    return out


def frame(spark, conversations):
    return spark.createDataFrame([(c, n, r, t, 1, "p", 2, "h") for c, turns in conversations.items() for n, r, t in turns], SCHEMA).repartition(5)


def test_equals_trying_everything(spark):
    talks = made_up(60)
    turns = frame(spark, talks)
    repairs = inspect_conversations(turns)
    got = {r["conv"]: tuple(r)[1:] for r in repairs.collect()}
    digests = {r["conv"]: r["sha256"] for r in repaired_digests(turns, repairs).collect()}
    lines = {}
    for r in repaired_turns(turns, repairs).orderBy("place").collect():
        lines.setdefault(r["conv"], []).append((r["role"], r["text"]))
    assert len(got) == len(talks)
    for c, talk in talks.items():
        report, repaired = plainly(talk)
        assert got[c] == report, talk
        assert lines.get(c, []) == repaired
        assert digests[c] == hashlib.sha256("\n".join(f"{r}:{t}" for r, t in repaired).encode()).hexdigest()


def test_repeated_rows_and_no_conversation(spark):
    turns = frame(spark, {None: [(0, "user", "Hello."), (0, "user", "Hello."), (1, "assistant", "Hi."), (3, "assistant", "Hi.")]})
    (row,) = inspect_conversations(turns).collect()
    assert tuple(row) == (None, 1, 0, 2, 0, 2, 8, "KDKD")
    assert inspect_conversations(frame(spark, {})).count() == 0


def test_long_conversation_is_spread_and_joined(spark):
    rng = random.Random(1)
    talk = [(i, rng.choice(["user", "assistant"]), f"Turn {i}" + rng.choice([".", ".", ""])) for i in range(3000)]
    turns = frame(spark, {"long": talk, "short": talk[:1]})
    rows = {r["conv"]: r for r in inspect_conversations(turns).collect()}
    after = {0: (0, ""), 3: (0, "")}  # cheapest ends of the edits by state, from the last turn back
    def close(ends):
        for _ in range(2):
            for s, t in ((0, 2), (1, 2), (2, 3), (3, 2)):
                if t in ends:
                    ends[s] = min(ends.get(s, (9 ** 9, "")), (ends[t][0] + 3, "I" + ends[t][1]))
        return ends
    after = close(after)
    for _, role, text in reversed(talk):
        more, now = 3 * (text[-1] != "."), {}
        for s, t in ((0, 2), (1, 2), (2, 3), (3, 2)):
            ways = [(4 + after[s][0], "D" + after[s][1]), (3 + more + after[t][0], "R" + after[t][1])]
            if role[0] == ("a" if s == 2 else "u"):
                ways.append((more + after[t][0], "K" + after[t][1]))
            now[s] = min(ways)
        after = close(now)
    assert (rows["long"]["cost"], rows["long"]["audit"]) == after[0]


def test_rules_change_nothing():
    import numpy as np

    rng = random.Random(2)
    talks = [[rng.randrange(11) for _ in range(rng.randrange(1, 12))] * 3 for _ in range(40)]
    one = [cheapest(Grammar()(np.array(t), np.array([len(t)]))[0]) for t in talks]
    together = Grammar()(np.concatenate(talks), np.cumsum([len(t) for t in talks]))
    assert [cheapest(m) for m in together] == one
    assert all(set(_text(rope)) <= set("KRDI") for m in together for _, rope in m.values())
