"""Byte-pair encoding through a tokenisation automaton.

The merge list is compiled into a deterministic automaton over tokens, one merge
after the other. A state stands for the token just read and says which tokens
may follow. A merge ``a b -> ab`` adds one gadget: it closes the arc for ``b``
after ``a``; opens an arc for ``ab`` wherever ``a`` was open; and lets the state
after ``ab`` begin as a copy of the one after ``b``. The automaton then accepts
exactly the token sequences that applying the merges in order gives, so encoding
a word is finding the one accepted path that spells it, and decoding is writing
out the labels along the path.

Copied arcs are looked up through the gadgets they came from and remembered,
which keeps the table as small as the merge list.
"""

from __future__ import annotations

import json
import os
import re

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkworks.llm.common import CACHE_ENTRIES, Remembered, map_texts
from sparkworks.sources.tables import read_table


def byte_letters() -> dict[str, int]:
    """The printable letter that byte-level vocabularies write for each byte:
    printable Latin-1 stands for itself, the others follow from U+0100 on."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class MergeAutomaton:
    """The automaton of a merge list. Tokens are numbered as in ``vocabulary``."""

    def __init__(self, vocabulary: dict[bytes, int], merges: list[tuple[bytes, bytes]]):
        self.labels = {i: label for label, i in vocabulary.items()}
        size = max(self.labels, default=-1) + 1
        self._born, self._left, self._right = [-1] * size, [-1] * size, [-1] * size
        self._closed: dict[tuple[int, int], int] = {}  # arc -> the merge that closed it
        self._arcs: dict[tuple[int, int], bool] = {}
        self._tokens = {bytes([b]): vocabulary[bytes([b])] for b in range(256) if bytes([b]) in vocabulary}
        for rank, (a, b) in enumerate(merges):
            self._add_gadget(rank, vocabulary[a], vocabulary[b], vocabulary[a + b])
        self._arcs.clear()  # later merges may have closed arcs looked up on the way
        self._longest: dict[bytes, int] = {}  # by the first four bytes
        for label in self._tokens:
            if len(label) > 3:
                self._longest[label[:4]] = max(len(label), self._longest.get(label[:4], 4))

    def _add_gadget(self, rank: int, a: int, b: int, ab: int) -> None:
        reachable = self.labels[a] in self._tokens and self.labels[b] in self._tokens and self._look_up(a, b)
        self._closed.setdefault((a, b), rank)
        if reachable and self.labels[ab] not in self._tokens:
            self._born[ab], self._left[ab], self._right[ab] = rank, a, b
            self._tokens[self.labels[ab]] = ab

    def _look_up(self, a: int, b: int) -> bool:
        """Whether ``b`` may follow ``a``: go back through the gadgets of both,
        youngest first, and see that no older merge closed the arc meanwhile. Of
        equal pairs in a row the left one merges first, so the right token also
        yields to its own merge."""
        before = len(self._closed) + 1
        while self._closed.get((a, b), before) >= before:
            if self._born[a] > self._born[b]:
                before, a = self._born[a], self._right[a]
            elif self._born[b] >= 0:
                before, b = self._born[b] + 1, self._left[b]
            else:
                return True
        return False

    def encode(self, word: bytes) -> list[int]:
        """The tokens of one pre-split word. At each place the longest token with an
        open arc is tried first; a place from which no path leads on is not tried
        again, so the work is linear in the word's length."""
        find, longest, arcs = self._tokens.get, self._longest.get, self._arcs
        if (whole := find(word)) is not None:
            return [whole]
        path: list[int] = []
        at, end, last, dead = 0, len(word), -1, set()
        stop = min(end, longest(word[:4], 3))
        while at < end:
            while stop > at:
                token = find(word[at:stop])
                if token is not None and (not dead or stop not in dead):
                    if last < 0:
                        break
                    is_open = arcs.get((last, token))
                    if is_open is None:
                        is_open = arcs[last, token] = self._look_up(last, token)
                    if is_open:
                        break
                stop -= 1
            if stop > at:
                path.append(token)
                at, last = stop, token
                stop += longest(word[at:at + 4], 3)
                if stop > end:
                    stop = end
            else:
                dead.add(at)
                stop = at - 1
                at -= len(self.labels[path.pop()])
                last = path[-1] if path else -1
        if len(arcs) > 4 * CACHE_ENTRIES:
            arcs.clear()
        return path

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.labels.__getitem__, ids))


#: The pre-split of byte-level vocabularies of this family.
PRE_SPLIT = r"'(?:s|t|re|ve|m|ll|d)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

_LETTER = "A-Za-zÀ-ÖØ-öø-ɏ"
#: Characters whose class (letter, digit, blank, other) no Unicode version disputes.
_PLAIN = re.compile(rf"[\t-\r -~{_LETTER}]*")
#: The byte-level pre-split for such text.
_PIECES = re.compile(rf"'(?:s|t|re|ve|m|ll|d)| ?[{_LETTER}]+| ?[0-9]+| ?[^\s{_LETTER}0-9]+|\s+(?!\S)|\s+")
#: A space that starts a new word: what follows is no blank by any definition.
_BLANK = r"\t-\r\x1c-\x20\x85\xa0 ᠎ -​    ⁠　﻿"
_WORD_SPACE = re.compile(rf" (?=[^{_BLANK}])")
_STARTS_WORD = re.compile(rf"[^{_BLANK}]")


class TextEncoder:
    """Encodes whole texts with a byte-level BPE tokenizer file.

    A text is cut before each space that starts a word, where the tokenizer's own
    pre-split always cuts too, so the tokens of a piece do not depend on its
    surroundings and are remembered as packed little-endian 32-bit ids.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        spec = json.loads(definition)
        model, letters = spec["model"], byte_letters()
        if (model.get("type", "BPE") != "BPE" or spec.get("normalizer") or model.get("dropout")
                or (spec.get("pre_tokenizer") or {}).get("type") != "ByteLevel"
                or spec["pre_tokenizer"].get("add_prefix_space")):
            raise ValueError("only plain byte-level BPE tokenizers are supported")
        raw = lambda token: bytes(letters[c] for c in token)
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        vocabulary = {raw(t): i for t, i in model["vocab"].items() if t not in self.special}
        self.automaton = MergeAutomaton(vocabulary, [(raw(a), raw(b)) for a, b in pairs])
        self.labels = self.automaton.labels | {i: t.encode() for t, i in self.special.items()}
        self._split = Tokenizer.from_str(definition).pre_tokenizer.pre_tokenize_str
        self._at_special = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")"
                                      if self.special else r"(?!)")
        self._first = Remembered(self._pack)
        self._later = Remembered(lambda piece: self._pack(" " + piece) if _STARTS_WORD.match(piece) else None)

    def _pack(self, piece: str) -> bytes:
        if _PLAIN.fullmatch(piece):
            words = _PIECES.findall(piece)
        else:
            words = [piece[a:b] for _, (a, b) in self._split(piece)]
        encode = self.automaton.encode
        return np.array([i for w in words for i in encode(w.encode())], "<u4").tobytes()

    def has_special(self, text: str) -> bool:
        return self._at_special.search(text) is not None

    def packed(self, text: str) -> bytes:
        """The ids of ``text`` as little-endian unsigned 32-bit numbers."""
        if self.has_special(text):
            return b"".join(np.uint32(self.special[part]).tobytes() if part in self.special else self._plain(part)
                            for part in self._at_special.split(text))
        return self._plain(text)

    def _plain(self, text: str) -> bytes:
        if not text:
            return b""
        first, *later = text.split(" ")
        try:
            out = b"".join([self._first[first], *map(self._later.__getitem__, later)])
        except TypeError:  # a space that starts no word: cut with care
            first, *later = _WORD_SPACE.split(text)
            out = b"".join([self._first[first], *map(self._later.__getitem__, later)])
        self._first.trim()
        self._later.trim()
        return out

    def decode(self, ids: list[int]) -> str:
        """The text along the path of ``ids``; bytes that are no UTF-8 are replaced."""
        return b"".join(map(self.labels.__getitem__, ids)).decode("utf-8", "replace")


_ENCODERS: dict[int, TextEncoder] = {}


def worker_encoder(definition: str) -> TextEncoder:
    """This process's encoder for a tokenizer definition, compiled once."""
    key = hash(definition)
    if key not in _ENCODERS:
        _ENCODERS[key] = TextEncoder(definition)
    return _ENCODERS[key]


def fast_encoder(definition: str):
    """A function from a text to its packed ids, for work that needs the ids alone.

    Plain Latin text goes to a compiled encoder with the same merges where the
    vocabulary is numbered in merge order; all other text goes to the automaton.
    """
    import tiktoken

    exact = worker_encoder(definition)
    pairs = json.loads(definition)["model"]["merges"]
    ranks = {label: i for i, label in exact.automaton.labels.items()}
    letters = byte_letters()
    made = [ranks[bytes(letters[c] for c in "".join(m if isinstance(m, list) else m.split(" ")))] for m in pairs]
    if made != list(range(256, 256 + len(made))):
        return exact.packed
    compiled = tiktoken.Encoding("merges", pat_str=PRE_SPLIT, mergeable_ranks=ranks, special_tokens={})

    def encode(text: str) -> bytes:
        if _PLAIN.fullmatch(text) and not exact.has_special(text):
            return compiled.encode_to_numpy(text, disallowed_special=()).astype("<u4", copy=False).tobytes()
        return exact.packed(text)

    return encode


def read_definition(path: str | None = None) -> str:
    """A tokenizer file's JSON text; by default the 50k byte-level vocabulary in
    the folder that ``TOKENIZER_DIR`` names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def encode_texts(docs: DataFrame, text: str = "text", keep: list[str] | None = None,
                 tokenizer: str | None = None) -> DataFrame:
    """``row``, the token ids of each text and the text that they decode to.

    Null and empty texts have no tokens. Special tokens written out in a text are
    encoded as such, as the tokenizer does.
    """
    sent = docs.sparkSession.sparkContext.broadcast(read_definition(tokenizer))

    def work():
        encoder = worker_encoder(sent.value)

        def each(texts: list[str]) -> list[list]:
            ids = [np.frombuffer(encoder.packed(t), "<u4") for t in texts]
            return [ids, [encoder.decode(i.tolist()) for i in ids]]

        return each

    fields = [T.StructField("ids", T.ArrayType(T.IntegerType())), T.StructField("decoded", T.StringType())]
    return map_texts(docs, text, keep or docs.columns, T.StructType(fields), work)


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count, digest of the ids and digest of the decoded text for every
    document: what to compare when a tokenizer, its file or its version changes."""
    encoded = encode_texts(read_table(spark, data_dir, "documents"), keep=["doc_id"])
    return encoded.select(
        F.col("row.doc_id").alias("doc_id"), F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")).cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
