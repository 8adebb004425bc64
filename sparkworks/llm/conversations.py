"""Repairing conversations whose turns were lost, repeated, cut short or mislabelled.

A sound conversation is an optional system turn and then pairs of a user and an
assistant turn. The cheapest edits that make one are found with transfer matrices:
for a stretch of turns, a matrix holds the least cost, and the edits, from each state
before it to each state after it. Turns become symbols of role and fault. Symbol
pairs that occur often, in any conversation, become rules (Re-Pair); the matrix of
a rule is the min-plus product of those of its two parts and is worked out once.

Turns are spread by their place in the order, so a very long conversation is worked
on by several tasks and its stretches are joined afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkworks.llm.common import BLANKS, Remembered, stored
from sparkworks.session import ship_package

#: States: nothing yet, after a system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: State that a turn's initial leads to, by the state before. An empty role has none and changes nothing.
STEPS = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT},
         "": {s: s for s in range(4)}}
#: State that an inserted or relabelled turn leads to.
NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
RELABEL, DELETE, INSERT, CUT_SHORT = 3, 4, 3, 3
#: Symbol of a turn that must go; others are 2 * place of the initial here + 1, plus 1 if cut short.
GONE = 0
INITIALS = ("s", "u", "a", "", "other")
#: Least occurrences of a pair of symbols that make it a rule.
RULE_USES = 4


def _text(rope) -> str:
    """Edits as a string, from nested pairs."""
    parts, left = [], [rope]
    while left:
        part = left.pop()
        if isinstance(part, tuple):
            left += (part[1], part[0])
        else:
            parts.append(part)
    return "".join(parts)


def _better(found: dict, way: tuple[int, int], cost: int, rope) -> None:
    """Keeps the cheaper edits, of equally cheap ones the first in ASCII order.

    Edits decide the states that they lead through, so of two different ways that cost
    the same and join the same states, neither begins with the other; which one
    is first therefore does not depend on what follows."""
    known = found.get(way)
    if known is None or cost < known[0] or cost == known[0] and _text(rope) < _text(known[1]):
        found[way] = (cost, rope)


def product(left: dict, right: dict) -> dict:
    """The matrix of two stretches of turns, one after the other."""
    out = {}
    for (a, b), (cost, rope) in left.items():
        for c in range(4):
            if (b, c) in right:
                more, rest = right[b, c]
                _better(out, (a, c), cost + more, (rope, rest))
    return out


def _inserts() -> dict:
    out = {(s, s): (0, "") for s in range(4)}
    for s in range(4):
        at, n = s, 0
        while n < 2:
            at, n = NEXT[at], n + 1
            _better(out, (s, at), INSERT * n, "I" * n)
    return out


def turn_matrix(symbol: int) -> dict:
    """The matrix of one turn and of turns inserted before it."""
    out = {(s, s): (DELETE, "D") for s in range(4)}
    if symbol != GONE:
        initial, short = INITIALS[(symbol - 1) // 2], CUT_SHORT * ((symbol - 1) % 2)
        for s in range(4):
            _better(out, (s, NEXT[s]), RELABEL + short, "R")
            if s in STEPS.get(initial, {}):
                _better(out, (s, STEPS[initial][s]), short, "K")
    return product(_inserts(), out)


def cheapest(matrix: dict) -> tuple[int, str]:
    """Cost and edits of a whole conversation."""
    out = {}
    for (a, b), (cost, rope) in product(matrix, _inserts()).items():
        if a == START and b in (START, ASSISTANT):
            _better(out, (START, START), cost, rope)
    cost, rope = out[START, START]
    return cost, _text(rope)


class Grammar:
    """Transfer matrices of many symbol sequences, which share the rules found in them."""

    def __init__(self):
        self.rules = Remembered(lambda pair: product(self.matrix(pair[0]), self.matrix(pair[1])))
        self.single = {s: turn_matrix(s) for s in range(2 * len(INITIALS) + 1)}

    def matrix(self, symbol) -> dict:
        return self.rules[symbol] if isinstance(symbol, tuple) else self.single[symbol]

    def __call__(self, symbols: np.ndarray, ends: np.ndarray) -> list[dict]:
        """One matrix for each sequence; ``ends`` are their ends in ``symbols``."""
        self.rules.trim()
        meaning = list(range(len(self.single)))
        owner = np.repeat(np.arange(len(ends)), np.diff(np.append(0, ends)))
        now = symbols.astype(np.int64)
        while len(now) > 1:
            pairs = np.where(owner[1:] == owner[:-1], now[:-1] * len(meaning) + now[1:], -1)
            kinds, uses = np.unique(pairs[pairs >= 0], return_counts=True)
            if not len(kinds) or uses.max() < RULE_USES:
                break
            pair = kinds[uses.argmax()]
            at = np.flatnonzero(pairs == pair)
            if pair // len(meaning) == pair % len(meaning):  # in a run of equal symbols every other pair counts
                run = np.cumsum(np.append(True, np.diff(at) != 1))
                at = at[(np.arange(len(at)) - np.searchsorted(run, run)) % 2 == 0]
            now[at] = len(meaning)
            meaning.append((meaning[pair // len(meaning)], meaning[pair % len(meaning)]))
            keep = np.ones(len(now), bool)
            keep[at + 1] = False
            now, owner = now[keep], owner[keep]
        out = []
        for part in np.split(now, np.searchsorted(owner, np.arange(1, len(ends)))) if len(ends) else []:
            total = self.matrix(meaning[part[0]])
            for symbol in part[1:]:
                total = product(total, self.matrix(meaning[symbol]))
            out.append(total)
        return out


_WAYS = "struct<a:int,b:int,cost:bigint,edits:string>"
_PIECE = (f"conv string, place bigint, first string, last string, blank bigint, duplicate bigint, truncated bigint, "
          f"illegal bigint, ways array<{_WAYS}>")
_SUMS = ("blank", "duplicate", "truncated", "illegal")
LEGAL = ("su", "ua", "au")


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts and transfer matrix of every stretch of a conversation in a batch of turns."""
    grammar, place = Grammar(), TaskContext.get().partitionId() << 32
    for batch in batches:
        conv, initial, fault, copies = (c.to_pylist() for c in batch.columns)
        rows, symbols, ends = [], [], []
        for c, i, f, n in zip(conv, initial, fault, copies):
            if not rows or rows[-1]["conv"] != c:
                ends.append(len(symbols))
                rows.append({"conv": c, "place": place, "first": i, "last": None, **dict.fromkeys(_SUMS, 0)})
                place += 1
            row = rows[-1]
            row["illegal"] += (row["last"] is not None and row["last"] + i not in LEGAL) + (n - 1)
            row["last"] = i
            if f in _SUMS:
                row[f] += 1
            row["blank" if f == "blank" else "duplicate"] += n - 1
            kind = INITIALS.index(i if i in STEPS else "other")
            symbols += [GONE if f in ("blank", "duplicate") else 2 * kind + 1 + (f == "truncated")] + [GONE] * (n - 1)
        ends = np.append(ends[1:], len(symbols)).astype(np.int64) if rows else np.empty(0, np.int64)
        for row, matrix in zip(rows, grammar(np.array(symbols, np.int64), ends)):
            row["ways"] = [{"a": a, "b": b, "cost": cost, "edits": _text(rope)} for (a, b), (cost, rope) in matrix.items()]
        yield pa.RecordBatch.from_pylist(rows, schema=_PIECES)


_PIECES = pa.schema([("conv", pa.string()), ("place", pa.int64()), ("first", pa.string()), ("last", pa.string()),
                     *[(c, pa.int64()) for c in _SUMS],
                     ("ways", pa.list_(pa.struct([("a", pa.int32()), ("b", pa.int32()), ("cost", pa.int64()),
                                                  ("edits", pa.string())])))])
_REPORT = pa.schema([("conv", pa.string()), *[(c, pa.int64()) for c in _SUMS], ("cost", pa.int64()), ("audit", pa.string())])


def _join_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each conversation from its stretches, which come in order."""
    row = matrix = None

    def done() -> dict:
        cost, audit = cheapest(matrix)
        return {"conv": row["conv"], **{c: row[c] for c in _SUMS}, "cost": cost, "audit": audit}

    for batch in batches:
        out = []
        for piece in batch.to_pylist():
            ways = {(w["a"], w["b"]): (w["cost"], w["edits"]) for w in piece["ways"]}
            if row is not None and row["conv"] == piece["conv"]:
                row["illegal"] += row["last"] + piece["first"] not in LEGAL
                row["last"] = piece["last"]
                for c in _SUMS:
                    row[c] += piece[c]
                matrix = product(matrix, ways)
                continue
            if row is not None:
                out.append(done())
            row, matrix = piece, ways
        yield pa.RecordBatch.from_pylist(out, schema=_REPORT)
    if row is not None:
        yield pa.RecordBatch.from_pylist([done()], schema=_REPORT)


def _ordered(turns: DataFrame, conv: str, turn: str, role: str, text: str) -> DataFrame:
    """Turns with one blank for a null role or text, and what they are sorted by. The
    conversation is a string; a null one sorts first."""
    body, by = (F.coalesce(F.col(f"`{c}`").cast("string"), F.lit(" ")) for c in (text, role))
    return turns.select(F.col(f"`{conv}`").cast("string").alias("conv"), F.col(f"`{turn}`").cast("bigint").alias("turn"),
                        by.alias("role"), body.alias("text"), F.xxhash64(body).alias("h1"), F.xxhash64(F.lit(1), body).alias("h2"))


_ORDER = ("conv", "turn", "role", "h1", "h2")


def _last_character(text: Column) -> Column:
    return F.substring(F.rtrim(text, F.lit(BLANKS)), -1, 1)


def inspect_conversations(turns: DataFrame, conv: str = "conv_id", turn: str = "turn", role: str = "role",
                          text: str = "text") -> DataFrame:
    """Faults and cheapest repair of every conversation: ``conv`` (as a string), ``gaps`` (turn numbers
    missing between the first and the last), ``blank``, ``duplicate`` and ``truncated`` (turns by their first
    fault), ``illegal`` (neighbours whose roles do not follow each other), ``cost`` and ``audit``.

    ``audit`` has a letter for each edit in order: K keeps a turn, R gives it the role
    that fits, D deletes it, I inserts an empty one. Turns are ordered by number (null
    first), then role, then a hash of the text. A null role or text is one blank.
    Turns without a conversation form one. Texts do not move; only hashes do.
    """
    ship_package(turns.sparkSession)
    rows = _ordered(turns, conv, turn, role, text)
    last = _last_character(F.col("text"))
    once = stored(rows.select(*_ORDER, F.substring("role", 1, 1).alias("initial"), F.when(last == "", "blank")
                              .when(~last.isin(".", "!", "?"), "truncated").otherwise("sound").alias("fault"))
                  .groupBy(*_ORDER, "initial", "fault").agg(F.count(F.lit(1)).alias("copies")), "turns")
    # The first turn of each role and text is no duplicate; the join is on the turn as well, so a text that is repeated very often is spread.
    first = once.groupBy("conv", "role", "h1", "h2").agg(F.min(F.struct("turn")).alias("at")).select(
        *[F.col(c).alias(f"_{c}") for c in ("conv", "role", "h1", "h2")], F.col("at.turn").alias("_turn"))
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in _ORDER]
    marked = stored(once.join(first, same[0] & same[1] & same[2] & same[3] & same[4], "left").select(
        *_ORDER, "initial", "copies",
        F.when((F.col("fault") != "blank") & F.col("_h1").isNull(), "duplicate").otherwise(F.col("fault")).alias("fault")), "marked-turns")
    pieces = (marked.repartitionByRange(*[F.col(c).asc_nulls_first() for c in _ORDER]).sortWithinPartitions(*_ORDER)
              .select("conv", "initial", "fault", "copies").mapInArrow(_pieces, _PIECE))
    report = pieces.repartition("conv").sortWithinPartitions("conv", "place").mapInArrow(
        _join_pieces, "conv string, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string")
    gaps = marked.groupBy("conv").agg((F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")).alias("gaps")).select(
        F.col("conv").alias("_conv"), F.coalesce("gaps", F.lit(0)).alias("gaps"))
    return stored(report.join(gaps, F.col("conv").eqNullSafe(F.col("_conv"))).select(
        "conv", "gaps", *_SUMS, "cost", "audit"), "conversation-repairs")


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """``conv``, ``role`` and ``text`` of every turn after the repair. A conversation comes as
    its audit and then its turns in order; at its end comes a row with null role."""
    conv, audit, at, state = None, None, 0, START

    def inserted():
        nonlocal at, state
        while at < len(audit) and audit[at] == "I":
            at, state = at + 1, NEXT[state]
            yield conv, "user" if state == USER else "assistant", ""

    for batch in batches:
        for name, edits, role, text in zip(*(c.to_pylist() for c in batch.columns)):
            if edits is not None:
                if audit is not None:
                    yield from inserted()
                    yield conv, None, None
                conv, audit, at, state = name, edits, 0, START
                continue
            yield from inserted()
            edit, at = audit[at], at + 1
            if edit == "R":
                state = NEXT[state]
                yield conv, "user" if state == USER else "assistant", text
            elif edit == "K":
                state = STEPS[role[:1]][state]
                yield conv, role, text
    if audit is not None:
        yield from inserted()
        yield conv, None, None


def _with_audits(turns: DataFrame, repairs: DataFrame, names: tuple[str, ...]) -> DataFrame:
    """The audit of each conversation followed by its turns in order. Only sorting holds a
    conversation together, so memory does not grow with its length."""
    rows = _ordered(turns, *names).withColumn("audit", F.lit(None).cast("string"))
    return (rows.unionByName(repairs.select("conv", "audit"), allowMissingColumns=True)
            .repartition("conv").sortWithinPartitions("conv", F.col("audit").isNull(), *_ORDER[1:])
            .select("conv", "audit", "role", "text"))


def repaired_turns(turns: DataFrame, repairs: DataFrame, conv: str = "conv_id", turn: str = "turn", role: str = "role",
                   text: str = "text") -> DataFrame:
    """``conv``, ``place`` (from 1), ``role`` and ``text`` of the turns that ``repairs`` (see
    ``inspect_conversations``) leaves and inserts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, place = [], 0
        for name, by, body in _edited(batches):
            place = place + 1 if by is not None else 0
            if by is not None:
                rows.append((name, place, by, body))
            if len(rows) == 1000:
                yield _columns(rows)
                rows = []
        yield _columns(rows)

    def _columns(rows: list) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(
            (pa.string(), pa.int64(), pa.string(), pa.string()))], names=["conv", "place", "role", "text"])

    return _with_audits(turns, repairs, (conv, turn, role, text)).mapInArrow(run, "conv string, place bigint, role string, text string")


def repaired_digests(turns: DataFrame, repairs: DataFrame, conv: str = "conv_id", turn: str = "turn", role: str = "role",
                     text: str = "text") -> DataFrame:
    """``conv`` and ``sha256`` of the repaired turns, each written ``role:text``, joined by line ends.
    A digest is made of one conversation from beginning to end, turn by turn."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, digest, begun = [], hashlib.sha256(), False
        for name, by, body in _edited(batches):
            if by is not None:
                digest.update(f"{chr(10) if begun else ''}{by}:{body}".encode())
                begun = True
                continue
            rows.append({"conv": name, "sha256": digest.hexdigest()})
            digest, begun = hashlib.sha256(), False
            if len(rows) == 1000:
                yield pa.RecordBatch.from_pylist(rows, schema=pa.schema([("conv", pa.string()), ("sha256", pa.string())]))
                rows = []
        yield pa.RecordBatch.from_pylist(rows, schema=pa.schema([("conv", pa.string()), ("sha256", pa.string())]))

    return _with_audits(turns, repairs, (conv, turn, role, text)).mapInArrow(run, "conv string, sha256 string")
