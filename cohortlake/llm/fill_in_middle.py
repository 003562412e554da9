"""Fill-in-the-middle training texts: a document's middle moved behind its end.

Cut points are counted in words, so every text must be counted before it can be
cut. Texts are divided into chunks wherever a rolling hash of the last bytes says
so, which gives passages that texts share the same chunks. A chunk's summary (its
words, and whether one reaches over its borders) is worked out once and then looked
up by the chunk's content. Summaries of neighbouring chunks combine to counts of the
whole text, and lead to the one chunk that holds a cut.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .words import PIECE_BYTES, RollingHash, flat

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
WIDTH = 16
CHUNK_BITS = np.uint64(8)
MOST_KEPT = 100_000
LONGEST_KEPT = 2048
WORD = re.compile(rb"[^\x20\x09-\x0D]+")
BLANKS = b" \t\n\v\f\r"
CONTINUED = bytes(range(0x80, 0xC0))


def rearrange_middles(docs: DataFrame, percent: int = 50, suffix_first: int = 80, seed: int = 42, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Rearrange `percent` of all texts as prefix, suffix, middle, each after its mark.

    Of these, `suffix_first` percent start with the suffix ("spm", else "psm"). Cuts
    fall after words (a word brings the blanks before it; blanks at the end count as
    one more), at two places drawn from the key's hash; so equal keys, and all null
    ones, draw alike. Empty texts, and texts that contain a mark, stay as they are
    ("plain"); a null text counts as empty.

    Returns the row's columns but the text in `row`, n (words), form, output, and
    prefix_chars and middle_chars, which are null for plain texts.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(f"`{key}`").cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long").alias(f"draw{k}") for k in range(4)]
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != text]).alias("row")
    drawn = docs.select(row, F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"), *draws)
    cut = drawn.withColumn("cut", F.arrow_udf(_find_cuts, "n long, first long, second long")("text", "draw0", "draw1"))
    marked = F.contains("text", F.lit(PREFIX)) | F.contains("text", F.lit(SUFFIX)) | F.contains("text", F.lit(MIDDLE))
    plain = (F.length("text") == 0) | marked | (F.col("draw2") % 100 >= percent)
    form = F.when(plain, "plain").when(F.col("draw3") % 100 < suffix_first, "spm").otherwise("psm")
    formed = cut.select("row", "text", "cut.*", form.alias("form"))
    moved = F.col("form") != "plain"
    first, second = F.col("first").cast("int"), F.col("second").cast("int")
    start = F.concat(F.lit(PREFIX), F.substring(F.col("text"), F.lit(1), first))
    end = F.concat(F.lit(SUFFIX), F.substring(F.col("text"), second + 1, F.length("text")))
    middle = F.concat(F.lit(MIDDLE), F.substring(F.col("text"), first + 1, second - first))
    output = F.when(F.col("form") == "spm", F.concat(end, start, middle)).when(moved, F.concat(start, end, middle)).otherwise(F.col("text"))
    return formed.select("row", "n", "form", output.alias("output"), F.when(moved, F.col("first")).alias("prefix_chars"), F.when(moved, F.col("second") - F.col("first")).alias("middle_chars"))


def restored(output: Column, form: Column) -> Column:
    """The text that a rearranged one was made from."""
    part = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    return F.when(form == "psm", F.concat(part[1], part[3], part[2])).when(form == "spm", F.concat(part[2], part[3], part[1])).otherwise(output)


class Summaries(dict):
    """Of each chunk seen: its words, whether it starts and ends within one, and its characters."""

    def __missing__(self, chunk: bytes) -> tuple[int, bool, bool, int]:
        found = len(chunk.split()), chunk[0] not in BLANKS, chunk[-1] not in BLANKS, len(chunk.translate(None, CONTINUED))
        if len(chunk) <= LONGEST_KEPT:
            if len(self) >= MOST_KEPT:
                self.clear()
            self[chunk] = found
        return found


_summaries = Summaries()


def _find_cuts(texts: pa.Array, one: pa.Array, other: pa.Array) -> pa.Array:
    """For each text its words, and after how many characters its prefix and its middle end."""
    data, offsets = flat(texts)
    found = np.zeros((len(texts), 3), np.int64)
    draws = np.column_stack([one.to_numpy(zero_copy_only=False), other.to_numpy(zero_copy_only=False)])
    from_row = 0
    while from_row < len(texts):
        to_row = max(from_row + 1, int(np.searchsorted(offsets, offsets[from_row] + PIECE_BYTES, "right")) - 1)
        edges = offsets[from_row : to_row + 1]
        found[from_row:to_row] = _piece_cuts(data[edges[0] : edges[-1]], edges - edges[0], draws[from_row:to_row])
        from_row = to_row
    return pa.StructArray.from_arrays([pa.array(c) for c in found.T], ["n", "first", "second"])


def _piece_cuts(data: np.ndarray, offsets: np.ndarray, draws: np.ndarray) -> np.ndarray:
    found = np.zeros((len(draws), 3), np.int64)
    if not len(data):
        return found
    starts = np.unique(np.concatenate([offsets[:-1][np.diff(offsets) > 0], _borders(data)]))
    body, ends = data.tobytes(), np.append(starts[1:], len(data))
    chunks = [body[a:b] for a, b in zip(starts.tolist(), ends.tolist())]
    words, opens, closes, chars = np.array([_summaries[c] for c in chunks], np.int64).T
    at = np.searchsorted(starts, offsets)
    goes_on = closes[:-1] & opens[1:]
    goes_on[at[(at > 0) & (at < len(chunks))] - 1] = 0
    # A word counts where it ends.
    ended = np.concatenate([[0], np.cumsum(words - np.append(goes_on, 0))])
    before = np.concatenate([[0], np.cumsum(chars)])
    for k, (a, b) in enumerate(zip(at[:-1], at[1:])):
        if a < b:
            n_words = ended[b] - ended[a]
            n = int(n_words + (not closes[b - 1]))
            found[k, 0] = n
            for side, units in enumerate(sorted(int(d) % (n + 1) for d in draws[k])):
                if units > n_words:
                    found[k, side + 1] = before[b] - before[a]
                elif units:
                    chunk = int(np.searchsorted(ended, ended[a] + units, "left")) - 1
                    found[k, side + 1] = before[chunk] - before[a] + _chars_to_word(chunks[chunk], int(ended[a] + units - ended[chunk]))
    return found


def _borders(data: np.ndarray) -> np.ndarray:
    """Where chunks start because of the bytes before."""
    found = []
    for start in range(0, len(data) - WIDTH, PIECE_BYTES):
        part = data[start : start + PIECE_BYTES + WIDTH - 1]
        hashes = RollingHash(part).windows(0, len(part), WIDTH)
        found.append(np.flatnonzero(hashes >> (np.uint64(64) - CHUNK_BITS) == 0) + start + WIDTH)
    borders = np.concatenate([np.zeros(0, np.int64), *found])
    return borders[borders < len(data)]


def _chars_to_word(chunk: bytes, number: int) -> int:
    """Characters of a chunk up to the end of its word of that number, from 1."""
    for count, word in enumerate(WORD.finditer(chunk), 1):
        if count == number:
            return len(chunk[: word.end()].translate(None, CONTINUED))
    raise AssertionError("a chunk has fewer words than its summary says")
