"""Personal data in texts: e-mail and IP addresses, card and phone numbers.

Patterns find the regular cases. Digits that repeat a card or phone number found in
the same text are that number too, with other separators or without the country
code. A skip-chain conditional random field then looks at what is left: every
mention so far and every other word with a digit or an ``@`` is a node; neighbours
in the text are linked, and so are distant words that resemble each other. Loopy
message passing makes linked words agree, so a mention that no pattern matches is
found when the document shows elsewhere what it is.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkworks.llm.common import map_texts
from sparkworks.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
OTHER = len(KINDS)

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGITS = re.compile(r"[0-9]+")
_NOT_DIGITS = re.compile(r"[^0-9]+")
_NOT_WORD = re.compile(r"[\W_]+")
#: Words with a digit or an @, without punctuation around them.
_MARKED = re.compile(r"(?<![^ \t-\r])[^ \t-\r0-9@]*+[0-9@][^ \t-\r]*")
_EDGES = ".,;:!?()[]{}<>\"'"
#: Groups of digits with up to three other signs between them.
_GROUPS = re.compile(r"[0-9]++(?:(?:[^\w\n@]|_){1,3}+[0-9]++)*+")
#: Digits at the end of a phone number that tell it from others; what comes before
#: them may be left out.
_LEAST_DIGITS = 8
CARD, PHONE = KINDS.index("card"), KINDS.index("phone")

Span = tuple[int, int, int]  # start, kind, end


def passes_luhn(digits: str) -> bool:
    doubled = [2 * int(d) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """The leftmost matches of each kind, without overlaps within a kind."""
    spans, free = [], 0
    if "@" in text:
        for m in _DOMAIN.finditer(text):
            start = m.start()
            while start > free and text[start - 1] in _LOCAL:
                start -= 1
            if start < m.start():
                spans.append((start, 0, free := m.end()))
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in m[0].split(".")):
            spans.append((m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() > 13 and 14 <= len(digits := _NOT_DIGITS.sub("", m[0])) <= 19 and passes_luhn(digits):
            spans.append((m.start(), 2, m.end()))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 10 <= len(_NOT_DIGITS.sub("", m[0])) <= 15:
                spans.append((m.start(), 3, m.end()))
    return sorted(spans)


def _shape(word: str) -> str:
    """What a word looks like: marks, digits, dots and whether letters occur."""
    digits = sum(map(word.count, "0123456789"))
    return f"{'@' in word:d}{word[:1] == '+':d}{min(digits, 20)},{min(word.count('.'), 4)},{len(word) > digits + word.count('.')}"


def _endings(number: str) -> set[str]:
    """The digits of a phone number as they are written with and without the country
    code, without zeros in front; also without the zero in "+44 (0)20"."""
    written = {_NOT_DIGITS.sub("", number), _NOT_DIGITS.sub("", number.replace("(0)", ""))}
    return {d[i:].lstrip("0") for d in written for i in range(len(d) - _LEAST_DIGITS + 1)}


def _likes(word: str, kind: int = OTHER) -> list[str]:
    """Words with one of these in common are linked: the same letters and digits,
    the same long number, the same phone number with or without its country code,
    or the same name before the @."""
    keys = {_NOT_WORD.sub("", word).lower()}
    if len(digits := _NOT_DIGITS.sub("", word)) >= 8:
        keys |= {digits, digits.lstrip("0")}
    if kind == PHONE:
        keys |= _endings(word)
    if "@" in word:
        keys.add(_NOT_WORD.sub("", word.partition("@")[0]).lower())
    return [k for k in keys if len(k) >= 5]


def _repeats(text: str, spans: list[Span]) -> list[Span]:
    """Groups of digits outside ``spans`` that together write one of the card or phone
    numbers among them again, however they are separated."""
    known: dict[str, int] = {}
    for start, kind, end in spans:
        if kind == PHONE:
            known |= dict.fromkeys(_endings(text[start:end]), PHONE)
        elif kind == CARD:
            known[_NOT_DIGITS.sub("", text[start:end]).lstrip("0")] = CARD
    found: list[Span] = []
    if not known:
        return found
    longest, at = max(map(len, known)), 0
    for begin, _, end in [*spans, (len(text), OTHER, len(text))]:
        for run in _GROUPS.finditer(text, at, max(at, begin)):
            groups = [m.span() for m in _DIGITS.finditer(text, *run.span())]
            i = 0
            while i < len(groups):
                digits, j = "", i
                while j < min(len(groups), i + longest + 2) and len(digits) <= longest:
                    digits = (digits + text[slice(*groups[j])]).lstrip("0")
                    j += 1
                    if digits in known and _apart(text, groups[i][0], groups[j - 1][1]):
                        start = groups[i][0]
                        opened = text[start - 1:start] == "(" and ")" in text[start:groups[j - 1][1]]
                        found.append((start - opened, known[digits], groups[j - 1][1]))
                        i = j - 1
                        break
                i += 1
        at = max(at, end)
    return found


def _apart(text: str, start: int, end: int) -> bool:
    """Whether no letter or digit touches the part from ``start`` to ``end``."""
    return not text[max(start - 1, 0):start].isalnum() and not text[end:end + 1].isalnum()


def nodes_of(text: str, spans: list[Span]) -> list[Span]:
    """Known mentions and the marked words outside them, in text order."""
    words, at, covered = [], 0, 0
    for m in _MARKED.finditer(text):
        start = m.start() + len(m[0]) - len(m[0].lstrip(_EDGES))
        end = start + len(m[0].strip(_EDGES))
        while at < len(spans) and spans[at][0] < end:
            covered, at = max(covered, spans[at][2]), at + 1
        if covered <= start < end:
            words.append((start, OTHER, end))
    return sorted([*spans, *words])


@dataclass
class SkipChainField:
    """Log potentials: of a kind given a word's shape, of neighbouring kinds, and of
    agreement between linked words."""

    by_shape: dict[str, np.ndarray]
    chain: np.ndarray
    agree: float

    def added_spans(self, text: str, spans: list[Span], rounds: int = 10) -> list[Span]:
        """Spans that no pattern matched: numbers that repeat a match, and words that more
        likely than not are personal data. Without a match in the document there are none."""
        if not spans:
            return []
        repeats = _repeats(text, spans)
        return repeats + self._likely_spans(nodes_of(text, sorted(spans + repeats)), text, rounds)

    def _likely_spans(self, nodes: list[Span], text: str, rounds: int) -> list[Span]:
        last: dict[str, int] = {}
        links = []
        for order in (range(len(nodes)), range(len(nodes) - 1, -1, -1)):  # the nearest match on either side
            last.clear()
            for i in order:
                start, kind, end = nodes[i]
                for like in _likes(text[start:end], kind):
                    if kind != OTHER:
                        last[like] = i
                    elif like in last:
                        links.append((last[like], i))
        if not links:
            return []
        skip = np.eye(OTHER + 1) * self.agree
        edges = [(i, i + 1, self.chain) for i in range(len(nodes) - 1)] + [(a, b, skip) for a, b in set(links)]
        local = np.array([self._local(text[a:b], kind) for a, kind, b in nodes])
        source = np.array([e[0] for e in edges] + [e[1] for e in edges])
        target = np.array([e[1] for e in edges] + [e[0] for e in edges])
        pair = np.array([e[2] for e in edges] + [e[2].T for e in edges])
        back = np.roll(np.arange(len(source)), len(edges))
        messages = np.zeros((len(source), OTHER + 1))
        for _ in range(rounds):
            belief = local.copy()
            np.add.at(belief, target, messages)
            new = np.logaddexp.reduce((belief[source] - messages[back])[:, :, None] + pair, axis=1)
            messages = (messages + new - np.logaddexp.reduce(new, axis=1, keepdims=True)) / 2
        belief = local.copy()
        np.add.at(belief, target, messages)
        belief -= np.logaddexp.reduce(belief, axis=1, keepdims=True)
        return [(a, int(b.argmax()), end) for (a, kind, end), b in zip(nodes, belief)
                if kind == OTHER and b[:OTHER].max() > np.log(0.5)]

    def _local(self, word: str, kind: int) -> np.ndarray:
        if kind != OTHER:  # matched by its pattern, hence known
            return np.where(np.arange(OTHER + 1) == kind, 0.0, -50.0)
        return self.by_shape.get(_shape(word), self.by_shape[""])


def _evidence(texts: list[str]) -> Counter:
    """Counts of shapes with their kinds, and of kinds of neighbours."""
    seen: Counter = Counter()
    for text in texts:
        spans = pattern_spans(text)
        nodes = nodes_of(text, sorted(spans + _repeats(text, spans)))
        seen.update(f"s {_shape(text[a:b])} {kind}" for a, kind, b in nodes)
        seen.update(f"c {x[1]} {y[1]}" for x, y in zip(nodes, nodes[1:]))
    return seen


def fit_field(docs: DataFrame, text: str = "text", missed: float = 0.02, agree: float = 9.0) -> SkipChainField:
    """Estimate the potentials from what the patterns find in all documents.
    ``missed`` is the assumed share of personal data that the patterns miss; ``agree``
    the log odds that linked words are of one kind. Counts are summed in Spark; the
    driver gets the totals, whose number is bounded by shapes and kinds."""

    def work():
        def each(texts: list[str]) -> list[list]:
            seen = _evidence(texts)
            return [["\n".join(f"{k} {n}" for k, n in seen.items()) if i == 0 else "" for i in range(len(texts))]]
        return each

    found = map_texts(docs, text, [], T.StructType([T.StructField("seen", T.StringType())]), work)
    totals = (found.where("seen <> ''").select(F.explode(F.split("seen", "\n")).alias("line"))
              .groupBy(F.regexp_extract("line", "^(.*) ", 1).alias("name"))
              .agg(F.sum(F.substring_index("line", " ", -1).cast("bigint")).alias("n")))
    counts = {name: n for name, n in totals.collect()}
    shapes: dict[str, np.ndarray] = {"": np.full(OTHER + 1, 0.2)}
    chain = np.zeros((OTHER + 1, OTHER + 1))
    for name, n in counts.items():
        part, *rest = name.split(" ")
        if part == "s":
            shapes.setdefault(rest[0], np.full(OTHER + 1, 0.2))[int(rest[1])] += n
        else:
            chain[int(rest[0]), int(rest[1])] += n
    by_shape = {}
    for shape, n in shapes.items():
        hidden = missed * n[:OTHER] / n.sum() + missed / 100
        by_shape[shape] = np.log(np.append(hidden, 1 - hidden.sum()))
    apart = np.outer(chain.sum(1), chain.sum(0)) / max(chain.sum(), 1)
    together = np.log((chain + 1) / (apart + 1))  # near 0 for kinds too rare to tell
    return SkipChainField(by_shape, np.clip(together, -1, 1), agree)


def find_personal_data(docs: DataFrame, field: SkipChainField, text: str = "text",
                       keep: list[str] | None = None) -> DataFrame:
    """``row`` (the columns in ``keep``), ``found`` and ``all``: the pattern matches, and
    these with what the field adds, as flat arrays of start, kind (its place in
    ``KINDS``) and end, in characters. Null and empty texts hold nothing."""
    sent = docs.sparkSession.sparkContext.broadcast(field)

    def work():
        def each(texts: list[str]) -> list[list]:
            found, every = [], []
            for body in texts:
                spans = pattern_spans(body)
                found.append([x for span in spans for x in span])
                every.append([x for span in sorted(spans + sent.value.added_spans(body, spans)) for x in span])
            return [found, every]
        return each

    spans = T.ArrayType(T.IntegerType())
    return map_texts(docs, text, keep or docs.columns,
                     T.StructType([T.StructField("found", spans), T.StructField("all", spans)]), work)


def redact(text: str, spans: list[int]) -> str:
    """``text`` with each span replaced by its kind in brackets; overlapping spans
    are replaced as one, by the kind of the first."""
    out, at = [], 0
    for start, kind, end in zip(spans[::3], spans[1::3], spans[2::3]):
        if start >= at:
            out += [text[at:start], f"[{KINDS[kind]}]"]
        at = max(at, end)
    return "".join(out) + text[at:]


def redact_texts(docs: DataFrame, field: SkipChainField, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``row`` (the columns in ``keep``) and ``redacted``, the text with what was found
    replaced by its kind. A null text becomes an empty one."""
    sent = docs.sparkSession.sparkContext.broadcast(field)

    def work():
        def each(texts: list[str]) -> list[list]:
            out = []
            for body in texts:
                spans = pattern_spans(body)
                every = sorted(spans + sent.value.added_spans(body, spans))
                out.append(redact(body, [x for span in every for x in span]))
            return [out]
        return each

    return map_texts(docs, text, keep or docs.columns, T.StructType([T.StructField("redacted", T.StringType())]), work)


def _written(spans: str) -> str:
    """SQL for ``kind:start:end`` of each span, joined by commas."""
    names = ", ".join(f"'{k}'" for k in KINDS)
    return (f"array_join(transform(sequence(1, size({spans}) div 3), i -> concat_ws(':', array({names})"
            f"[{spans}[3 * i - 2]], {spans}[3 * i - 3], {spans}[3 * i - 1])), ',')")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of the pattern matches by kind, their digest, and all spans found, for
    every document."""
    docs = read_table(spark, data_dir, "documents")
    found = find_personal_data(docs, fit_field(docs), keep=["doc_id"])
    count = lambda i: F.expr(f"cast(size(filter(found, (x, i) -> i % 3 = 1 AND x = {i})) AS bigint)")
    written = lambda c: F.when(F.size(c) > 0, F.expr(_written(f"`{c}`"))).otherwise("")
    return found.select(F.col("row.doc_id").alias("doc_id"), *[count(i).alias(f"n_{k}") for i, k in enumerate(KINDS)],
                        F.sha2(written("found").cast("binary"), 256).alias("base_sha256"), written("all").alias("spans"))
