"""SpotSigs fingerprints: what content words follow the common words of a text.

Every anchor (an article or a form of "to be") starts a chain of the next
content words; other common words are skipped. The set of hashed chains is the
text's fingerprint. Where no anchor came for `SPARSE` words, as in code, tables or
other languages, every second content word, chosen by its hash, is an anchor too. Prose keeps its chains when lines, menus or markup around it
change. Two fingerprints are compared by their Jaccard similarity, and skipped
without a look inside when their lengths alone rule the wanted similarity out.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .words import BASE, mix, pieces, split_words

# Articles and forms of "to be" in English, German, French and Spanish.
ANCHORS = "a an the is are was der die das ein eine ist le la les un une est el los las una es".split()
# Other common words, which chains skip.
COMMON = (
    "and of to in it that for on with as be by this or from at he "
    "und zu von im in den mit auf für dem des sich nicht "
    "de et du des en que qui dans pour par sur au il ne "
    "y en que se por con del su para al lo como"
).split()
CHAIN = 2
SPARSE = 8
DIGITS = 8


def add_fingerprints(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Add a fingerprint column for each text column: {text column: new column}.

    A fingerprint is the sorted set of hashed chains, each as 8 hexadecimal
    digits, joined. The start of the text counts as an anchor, so any text with
    a word has a fingerprint; null, empty and wordless texts have an empty one.
    The text columns are left out of the result; other columns of df that have a
    new column's name are replaced.
    """
    kept = [c for c in df.columns if c not in columns and c not in columns.values()]
    places = list(columns)
    packed = df.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"), *[F.col(f"`{c}`").alias(f"text{k}") for k, c in enumerate(places)])
    names = [f"print{k}" for k in range(len(places))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text0"):
            yield pa.record_batch([piece.column("row"), *(fingerprints(piece.column(f"text{k}")) for k in range(len(places)))], ["row", *names])

    found = packed.mapInArrow(run, packed.select("row", *[F.lit("").alias(n) for n in names]).schema)
    return found.select("row.*", *[F.col(n).alias(columns[c]) for n, c in zip(names, places)])


def add_likeness(df: DataFrame, pairs: dict[str, tuple[str, str]], at_least: float = 0.0) -> DataFrame:
    """Add the Jaccard similarity of two fingerprint columns for each {new column: (one, other)}.

    Two empty fingerprints are alike (1). Pairs whose lengths rule out `at_least`
    get 0 without being compared.
    """
    for name, (one, other) in pairs.items():
        a, b = F.length(F.col(one)) / DIGITS, F.length(F.col(other)) / DIGITS
        parts = [F.regexp_extract_all(F.col(c), F.lit(f"(.{{{DIGITS}}})")) for c in (one, other)]
        common = F.size(F.array_intersect(*parts))
        value = F.when(F.col(one) == F.col(other), 1.0).when(F.least(a, b) < at_least * F.greatest(a, b), 0.0).when(F.least(a, b) == 0, 0.0)
        df = df.withColumn(name, value.otherwise(common / (a + b - common)))
    return df


def similar_fingerprints(df: DataFrame, at_least: float = 0.8, key: str = "doc_id", fingerprint: str = "fingerprint") -> DataFrame:
    """Pairs of different fingerprints with a Jaccard similarity of `at_least` or more, and no others.

    Returns key and other_id, each the smallest key that has the fingerprint, and
    likeness; texts with equal fingerprints stand for each other and make no pairs.
    Fingerprints meet only inside partitions of set lengths that allow the similarity,
    and only if they share one of their rarest chains: of n chains, any n - at_least * n + 1
    hold one that both have. Empty and null fingerprints and null keys have no pairs.
    """
    if not 0 < at_least < 1:
        raise ValueError("at_least must lie between 0 and 1")
    prints = df.select(F.col(f"`{key}`").alias("id"), F.col(f"`{fingerprint}`").alias("print")).where("id is not null and print <> ''")
    # A key may come with several fingerprints, so the print's hash tells them apart.
    prints = prints.groupBy("print").agg(F.min("id").alias("id")).select(F.struct("id", F.xxhash64("print").alias("hash")).alias("set"), "print")
    chains = prints.select("set", F.expr(f"length(print) div {DIGITS}").alias("n"), F.explode(F.regexp_extract_all("print", F.lit(f"(.{{{DIGITS}}})"))).alias("chain"))
    ranked = chains.join(chains.groupBy("chain").agg(F.count("*").alias("sets")), "chain")
    ranked = ranked.withColumn("rank", F.row_number().over(Window.partitionBy("set").orderBy("sets", "chain")))
    rare = ranked.where((F.col("sets") > 1) & (F.col("rank") <= F.col("n") - F.ceil(at_least * F.col("n") - 1e-9) + 1))

    def part(n: Column) -> Column:
        return F.floor(F.log(n) / -math.log(at_least))

    longest = F.floor(F.col("n") / at_least + 1e-9)
    one = rare.select("chain", F.col("set").alias("a"), F.col("n").alias("n_a"), longest.alias("longest"), F.explode(F.sequence(part(F.col("n")), part(longest))).alias("part"))
    other = rare.select("chain", F.col("set").alias("b"), F.col("n").alias("n_b"), part(F.col("n")).alias("part"))
    is_longer = (F.col("n_b") > F.col("n_a")) | ((F.col("n_b") == F.col("n_a")) & (F.col("a") < F.col("b")))
    pairs = one.join(other, ["chain", "part"]).where(is_longer & (F.col("n_b") <= F.col("longest"))).select("a", "b").distinct()
    both = pairs.join(prints.select(F.col("set").alias("a"), F.col("print").alias("print_a")), "a").join(prints.select(F.col("set").alias("b"), F.col("print").alias("print_b")), "b")
    found = add_likeness(both, {"likeness": ("print_a", "print_b")}).where(F.col("likeness") >= at_least)
    return found.select(F.least("a.id", "b.id").alias(key), F.greatest("a.id", "b.id").alias("other_id"), "likeness")


def _hashes(words: list[str]) -> np.ndarray:
    return np.sort(split_words(pa.array(words)).hashes)


_ANCHORS, _COMMON = _hashes(ANCHORS), _hashes(sorted({*ANCHORS, *COMMON}))


def _among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def fingerprints(texts: pa.Array) -> pa.Array:
    """The fingerprint of each text, for use inside a task."""
    found = split_words(texts)
    words, doc, n = found.hashes, found.doc, len(found.hashes)
    anchor = _among(words, _ANCHORS)
    is_content = ~_among(words, _COMMON)
    content = np.flatnonzero(is_content)
    # A text's first word starts a chain of its own; other chains start after an anchor.
    first = found.first()[:-1][found.counts > 0]
    known = anchor.copy()
    known[first] = True
    since = np.arange(n) - np.maximum.accumulate(np.where(known, np.arange(n), 0))
    anchor |= is_content & (since > SPARSE) & (words % np.uint64(2) == 0)
    start = np.concatenate([first, np.flatnonzero(anchor) + 1])
    owner = np.concatenate([doc[first], doc[start[len(first) :] - 1]])
    value = np.concatenate([np.zeros(len(first), np.uint64), words[start[len(first) :] - 1]])
    padded = np.append(content, [n] * CHAIN)
    at = np.searchsorted(content, start)
    words, doc = np.append(words, np.uint64(0)), np.append(doc, -1)
    for k in range(CHAIN):
        link = padded[at + k]
        value = value * BASE + np.where(doc[link] == owner, words[link], np.uint64(k + 1))
    short = (mix(value) >> np.uint64(32)) | (owner.astype(np.uint64) << np.uint64(32))
    short = np.unique(short)
    ends = np.searchsorted(short >> np.uint64(32), np.arange(len(texts) + 1).astype(np.uint64))
    text = short.astype(">u4").tobytes().hex()
    return pa.array([text[a * DIGITS : b * DIGITS] for a, b in zip(ends[:-1], ends[1:])], pa.string())
