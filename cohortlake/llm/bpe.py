"""Byte-pair encoding by backtracking, and decoding by an offset table.

A word's tokens are found from left to right. An Aho-Corasick automaton gives the
longest token that starts at each place; it is taken if merging would leave it
apart from the token before it, else the next shorter one is tried, and a dead end
takes the last token back. Places that led to a dead end are remembered, so the work
is linear in the word's length, and the tokens are exactly those that applying the
merges in order of rank gives.

Whether two neighbouring tokens stay apart depends on these two alone, so the
answers are kept in a table.
"""

from __future__ import annotations

import json
import re
import unicodedata
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache, partial, reduce
from typing import Any

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import pieces

# The words of byte-level tokenizers whose files name no pattern.
BYTE_LEVEL_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
NEVER = 1 << 40
MOST_KEPT = 300_000
LONGEST_KEPT = 64


class Kept(dict):
    """Results of a function by its argument; long arguments aren't kept, and a full table starts anew."""

    def __init__(self, find: Callable[[str], Any]):
        self.find = find

    def __missing__(self, key: str) -> Any:
        found = self.find(key)
        if len(key) <= LONGEST_KEPT:
            if len(self) >= MOST_KEPT:
                self.clear()
            self[key] = found
        return found


class Encoder:
    """The merges of one byte-level tokenizer file, given as its JSON text."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model = spec["model"]
        if model["type"] != "BPE" or model.get("dropout") or model.get("ignore_merges") or model.get("continuing_subword_prefix"):
            raise ValueError("only plain byte-pair encodings can be read")
        self.plain, self.split = _normalizer(spec["normalizer"]), _splitter(spec["pre_tokenizer"])
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.find_special = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        self.end = model.get("end_of_word_suffix") or ""
        self.ids = {t: i for t, i in model["vocab"].items() if t not in self.special}
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        # Each merge joins two tokens; `rank` tells when, `parts` what a token was made from.
        self.rank = {(self.ids[a], self.ids[b]): k for k, (a, b) in enumerate(pairs)}
        self.parts, self.made = {}, {}
        for k, (a, b) in enumerate(pairs):
            whole = self.ids[a.removesuffix(self.end) + b if self.end else a + b]
            if whole not in self.parts:
                self.parts[whole], self.made[whole] = (self.ids[a], self.ids[b]), k
        self.apart: dict[tuple[int, int], bool] = {}
        self._build()
        self.words = Kept(lambda w: self._search(_spelled(w) + "\n" if self.end else _spelled(w)))
        self.parts_between_blanks = Kept(lambda p: array("i", self.encode(p)).tobytes())
        # Where blanks are dropped, no word reaches over one.
        self.blanks_part = not any(" " in t for t in self.special) and self.split(" ") == [] and self.split("a b") == ["a", "b"]

    def _build(self) -> None:
        """The automaton over all tokens that merging can reach, and each one's next shorter prefix."""
        reached: dict[int, bool] = {}
        for token in sorted(self.ids.values(), key=lambda t: self.made.get(t, -1)):
            parts = self.parts.get(token)
            reached[token] = not parts or reached[parts[0]] and reached[parts[1]] and self._meet_at(*parts) == self.made[token]
        spelled = {self._spell(t): i for t, i in self.ids.items() if reached[i]}
        self.length = {i: len(s) for s, i in spelled.items()}
        self.shorter = {i: next((spelled[s[:k]] for k in range(len(s) - 1, 0, -1) if s[:k] in spelled), None) for s, i in spelled.items()}
        self.automaton = ahocorasick.Automaton()
        for s, i in spelled.items():
            self.automaton.add_word(s, (i, len(s)))
        self.automaton.make_automaton()

    def _spell(self, token: str) -> str:
        """A token's characters, the end of a word being one more, so that only last tokens can have it."""
        return token[: -len(self.end)] + "\n" if self.end and token.endswith(self.end) else token

    def _meet_at(self, left: int, right: int) -> int:
        """The rank of the first merge that joins some end of `left` with some start of `right`, or NEVER.

        A piece takes part from when it is made until it is merged into the next
        larger one. Of equal merges the leftmost comes first.
        """
        best, until = NEVER, NEVER
        while left is not None:
            start, before = right, NEVER
            while start is not None:
                at = self.rank.get((left, start), NEVER)
                if at < until and at <= before:
                    best = min(best, at)
                before = self.made.get(start, -1)
                start = self.parts[start][0] if start in self.parts else None
            until = self.made.get(left, -1)
            left = self.parts[left][1] if left in self.parts else None
        return best

    def stay_apart(self, left: int, right: int) -> bool:
        known = self.apart.get((left, right))
        if known is None:
            if len(self.apart) > MOST_KEPT:
                self.apart.clear()
            known = self.apart[left, right] = self._meet_at(left, right) == NEVER
        return known

    def _search(self, word: str) -> list[int]:
        longest = [None] * len(word)
        for last, (token, length) in self.automaton.iter(word):
            longest[last - length + 1] = token
        found: list[int] = []
        dead = bytearray(len(word) + 1)
        at, token = 0, longest[0]
        while at < len(word):
            while token is not None and (dead[at + self.length[token]] or found and not self.stay_apart(found[-1], token)):
                token = self.shorter[token]
            if token is not None:
                found.append(token)
                at += self.length[token]
                token = longest[at] if at < len(word) else None
            else:
                dead[at] = 1
                if not found:
                    raise ValueError("the vocabulary lacks a byte of the text")
                token = found.pop()
                at -= self.length[token]
        return found

    def encode(self, text: str) -> list[int]:
        """The tokens of a whole text; special tokens in it count as such."""
        found: list[int] = []
        for part in self.find_special.split(text) if self.find_special else [text]:
            if part in self.special:
                found.append(self.special[part])
            elif part:
                for word in self.split(self.plain(part)):
                    found += self.words[word]
        return found

    def encode_bytes(self, text: str) -> bytes:
        """The same as 32-bit integers in a row; parts seen before are looked up."""
        if self.blanks_part:
            return b"".join(map(self.parts_between_blanks.__getitem__, text.split(" ")))
        return array("i", self.encode(text)).tobytes()


class Decoder:
    """All tokens' texts in one row of bytes, with a table of where each starts."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        of_bytes = (spec["decoder"] or {}).get("type")
        if of_bytes not in (None, "ByteLevel"):
            raise ValueError(f"unknown decoder {of_bytes}")
        texts = {i: t for t, i in spec["model"]["vocab"].items()} | {t["id"]: t["content"] for t in spec["added_tokens"]}
        letters = _letters()
        # Without a decoder, tokens are written as they are, a blank before each.
        spelled = [
            (bytes(map(letters.__getitem__, t)) if all(c in letters for c in t) else t.encode()) if of_bytes else b" " + t.encode()
            for t in (texts.get(i, "") for i in range(max(texts) + 1))
        ]
        self.lead = 0 if of_bytes else 1
        self.offsets = np.concatenate([[0], np.cumsum([len(t) for t in spelled])])
        self.bytes = np.frombuffer(b"".join(spelled), np.uint8)

    def decode(self, ids: np.ndarray, rows: np.ndarray) -> pa.Array:
        """One text per row; row k has the ids from rows[k] to rows[k + 1]."""
        sizes = (self.offsets[1:] - self.offsets[:-1])[ids]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        data = self.bytes[np.repeat(self.offsets[ids] - ends[:-1], sizes) + np.arange(ends[-1])]
        cuts = ends[rows]
        return pa.array([data[a + self.lead : b].tobytes().decode(errors="replace") for a, b in zip(cuts[:-1], cuts[1:])], pa.string())


def _normalizer(spec: dict | None) -> Callable[[str], str]:
    """What a tokenizer file does to a text before splitting it."""
    kind = spec and spec["type"]
    if kind is None:
        return lambda text: text
    if kind == "Sequence":
        steps = [_normalizer(s) for s in spec["normalizers"]]
        return lambda text: reduce(lambda t, step: step(t), steps, text)
    if kind in ("NFC", "NFD", "NFKC", "NFKD"):
        return partial(unicodedata.normalize, kind)
    if kind == "Lowercase":
        # Letter by letter: a sigma at the end of a word has no form of its own.
        return lambda text: text.replace("\u03a3", "\u03c3").lower()
    if kind == "Replace" and "Regex" in spec["pattern"]:
        return partial(regex.compile(spec["pattern"]["Regex"]).sub, spec["content"].replace("\\", r"\\"))
    raise ValueError(f"unknown normalizer {kind}")


def _splitter(spec: dict) -> Callable[[str], list[str]]:
    """How a tokenizer file splits a text into words."""
    steps = spec["pretokenizers"] if spec["type"] == "Sequence" else [spec]
    *before, last = steps
    if last["type"] != "ByteLevel" or last["add_prefix_space"] or len(before) > 1:
        raise ValueError("only byte-level tokenizers can be read")
    if not before and last["use_regex"]:
        return regex.compile(BYTE_LEVEL_WORDS).findall
    if before and before[0]["type"] == "Split" and before[0]["behavior"] == "Removed" and before[0]["invert"] and not last["use_regex"]:
        return regex.compile(before[0]["pattern"]["Regex"]).findall
    raise ValueError("unknown way of splitting")


def _spelled(word: str) -> str:
    """A word in the letters that byte-level vocabularies have for its bytes."""
    return word if word.isascii() and word.isprintable() and " " not in word else word.encode().decode("latin-1").translate(_BYTES)


def _letters() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes of Latin-1 as themselves, the others as letters from U+0100 on."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


_BYTES = {b: c for c, b in _letters().items()}


@lru_cache(maxsize=1)
def _coders(definition: str) -> tuple[Encoder, Decoder]:
    return Encoder(definition), Decoder(definition)


def add_tokens(docs: DataFrame, tokenizer: str, text: str = "text") -> DataFrame:
    """Each row's columns but the text in `row`, the tokens of its whole text in `ids`, and the text these stand for in `decoded`.

    `tokenizer` is the path of a tokenizer file with a byte-level vocabulary, read
    here once. Tokens that the file adds around a text are left out. Null and
    empty texts have no tokens and decode to an empty text. What a tokenizer drops,
    such as capitals and runs of blanks, is not in `decoded`. Letters newer than the
    Unicode tables of the installed libraries may be split off from their words.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = file.read()
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != text]).alias("row"), F.col(f"`{text}`").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, decoder = _coders(definition)
        for piece in pieces(batches, size=1 << 20):
            found = [encoder.encode_bytes(t or "") for t in piece.column("text").to_pylist()]
            rows = np.concatenate([[0], np.cumsum([len(f) // 4 for f in found])])
            ids = np.frombuffer(b"".join(found), np.int32)
            lists = pa.ListArray.from_arrays(pa.array(rows, pa.int32()), pa.array(ids))
            yield pa.record_batch([piece.column("row"), lists, decoder.decode(ids, rows)], ["row", "ids", "decoded"])

    out = packed.select("row", F.array(F.lit(0)).alias("ids"), F.lit("").alias("decoded")).schema
    return packed.mapInArrow(run, out)
