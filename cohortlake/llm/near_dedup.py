"""Near-duplicate documents by weighted MinHash (DartMinHash) and banding.

A document is a weighted set: its five-word shingles, each weighing as often as
it occurs. Hashed darts fall on every unit of weight in order of their rank, the
same darts wherever that shingle occurs; each dart names one coordinate of the
signature, which keeps the earliest. Two documents agree in a coordinate with
the probability of their weighted Jaccard similarity. Only darts below a rank
that falls with the document's total weight are thrown, so a signature costs
about as much for a long document as for a short one.

Documents sharing a band of coordinates are candidates. In each band group the
most central document is compared with all others, which usually leaves one
class. Where it doesn't, the signatures of all documents outside the group's
largest class are held against the whole group's, in blocks of bounded size, and
pairs of different classes with enough equal coordinates are compared there and
then, so that only links leave a block. All comparisons are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .components import connected_components
from .store import checkpointed
from .words import BASE, OTHER_BASE, flat, mix, pieces, shingles, split_words

BANDS, ROWS = 24, 4
COORDINATES = BANDS * ROWS
LEAST_EQUAL = 58
BLOCK, BLOCK_UNITS = 1024, 4 << 20
BROADCAST_IDS = 1_000_000


def near_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id", words: int = 5, similarity: float = 0.8) -> DataFrame:
    """Each row's class of near-duplicates: (key, class_id, is_kept).

    class_id is the smallest key of the class; is_kept marks exactly one row
    of each class. Classes are the connected components of document pairs whose weighted
    Jaccard similarity over shingles of `words` words is `similarity` or more; a
    pair at 0.8 is missed with a probability under 0.00001. A text of fewer
    words is one shingle. Texts with the same words are always in one class, and
    so are equal texts without words, null and empty ones included.
    Keys are integers; they may be null or repeat with the same or other texts. A
    class of null keys alone has a null class_id.
    """
    rows = docs.select(F.col(f"`{key}`").alias(key), _row_id(text, key).alias("id"))
    found = rows.join(_classes(docs, text, key, words, similarity), "id")
    number = F.row_number().over(Window.partitionBy("id").orderBy("id"))
    return found.select(key, "class_id", (F.col("is_first") & (number == 1)).alias("is_kept"))


def without_near_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id", words: int = 5, similarity: float = 0.8) -> DataFrame:
    """The rows of docs, one of each class of near-duplicates; only rows that are repeated as a whole are shuffled to do so."""
    kept = checkpointed(_classes(docs, text, key, words, similarity).where("is_first").select("id", "n"))
    found = docs.select(F.struct("*").alias("row"), _row_id(text, key).alias("id")).join(kept, "id")
    return found.where("n = 1").unionByName(found.where("n > 1").dropDuplicates(["id"])).select("row.*")


def _row_id(text: str, key: str) -> Column:
    """Tells rows apart by key and text."""
    return F.xxhash64(F.col(f"`{key}`").cast("long"), F.col(f"`{text}`"))


def _classes(docs: DataFrame, text: str, key: str, words: int, similarity: float) -> DataFrame:
    """For each row id its class_id, whether it is the one to keep of its class, and how many rows have it (n)."""
    rows = docs.select(_row_id(text, key).alias("id"), F.col(f"`{key}`").cast("long").alias("key"), F.col(f"`{text}`").alias("text"))
    signed = rows.mapInArrow(lambda batches: _signatures(batches, words), "id long, key long, words_a long, words_b long, bands array<long>, darts binary, weight long")
    signed = checkpointed(signed)
    same = signed.groupBy("words_a", "words_b").agg(F.min("id").alias("text_id"), F.first("bands").alias("bands"), F.first("darts").alias("darts"), F.first("weight").alias("weight"))
    members = signed.select("id", "key", "words_a", "words_b").join(same.select("words_a", "words_b", "text_id"), ["words_a", "words_b"]).select("id", "key", "text_id")
    banded = same.select("text_id", F.posexplode("bands").alias("place", "band")).select("text_id", "place", F.xxhash64("place", "band").alias("band"))
    shared = banded.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    banded = checkpointed(banded.join(shared, "band"))
    central = banded.groupBy("text_id").agg(F.sum("n").alias("reach"))
    leaders = banded.join(central, "text_id").groupBy("band").agg(F.max_by("text_id", F.struct("reach", "text_id")).alias("leader"))
    stars = banded.join(leaders, "band").where("text_id <> leader").select(F.col("text_id").alias("a"), F.col("leader").alias("b")).distinct()
    stars = checkpointed(stars)
    links = checkpointed(_similar(stars, rows, words, similarity))

    classes = connected_components(links)
    more = checkpointed(_across_classes(banded, same, classes, rows, words, similarity))
    if not more.isEmpty():
        classes = connected_components(links.unionByName(more))

    found = members.join(classes.withColumnRenamed("id", "text_id"), "text_id", "left")
    found = found.groupBy("id").agg(F.first("key").alias("key"), F.first(F.coalesce("component", "text_id")).alias("class"), F.count("*").alias("n"))
    first = F.min(F.struct(F.col("key").isNull().alias("no_key"), "key", "id"))
    classes = found.groupBy("class").agg(first.alias("first"))
    return found.join(classes, "class").select("id", F.col("first.key").alias("class_id"), (F.col("id") == F.col("first.id")).alias("is_first"), "n")


def _across_classes(banded: DataFrame, texts: DataFrame, classes: DataFrame, rows: DataFrame, words: int, similarity: float) -> DataFrame:
    """Links (a, b) that join all classes with a near pair in a common band group.

    The texts outside a group's largest class and the whole group are dealt into
    blocks, and every block of the one meets every block of the other. A pair is
    compared only in the first group it shares, and only while nothing else in
    the block has joined its classes.
    """
    labelled = banded.join(classes.withColumnRenamed("id", "text_id"), "text_id", "left").join(texts.select("text_id", "darts", "weight"), "text_id")
    labelled = labelled.select("band", "place", "text_id", "darts", "weight", F.coalesce("component", "text_id").alias("component"))
    sizes = labelled.groupBy("band", "component").agg(F.count("*").alias("n"), F.sum("weight").alias("weight"))
    mixed = sizes.groupBy("band").agg(F.max(F.struct("n", "component", "weight")).alias("main"), F.sum("n").alias("n"), F.sum("weight").alias("weight")).where("main.n < n")

    def blocks(n, weight):
        return F.ceil(F.greatest(n / BLOCK, weight / BLOCK_UNITS))

    mixed = mixed.select("band", F.col("main.component").alias("main"), blocks(F.col("n"), F.col("weight")).alias("blocks"), blocks(F.col("n") - F.col("main.n"), F.col("weight") - F.col("main.weight")).alias("asking_blocks"))
    labelled = checkpointed(labelled.drop("weight").join(mixed, "band"))
    labelled = labelled.join(_sets(rows, labelled.select(F.col("text_id").alias("id")).distinct(), words).withColumnRenamed("id", "text_id"), "text_id")

    def dealt(asks: bool) -> DataFrame:
        own, other = ("asking_blocks", "blocks") if asks else ("blocks", "asking_blocks")
        block = F.pmod(F.xxhash64("text_id"), F.col(own))
        every = F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1))
        member = F.struct("text_id", "component", "darts", "elements", F.lit(asks).alias("asks")).alias("member")
        return labelled.where("component <> main" if asks else "true").select("band", "place", block.alias(own), every.alias(other), member)

    cells = dealt(False).unionByName(dealt(True)).groupBy("band", "place", "blocks", "asking_blocks").agg(F.collect_list("member").alias("members"))

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for place, members in zip(batch.column("place").to_pylist(), batch.column("members")):
                ids, component, darts, sets, asks = members.values.flatten()
                ids, component, asks = (np.array(x.to_numpy(zero_copy_only=False)) for x in (ids, component, asks))
                darts = flat(darts)[0].reshape(len(ids), -1)
                darts, bands = darts[:, :COORDINATES], np.ascontiguousarray(darts[:, COORDINATES:]).view(np.uint32)[:, :place]
                asked, found = np.flatnonzero(~asks), []
                asked_darts, asked_bands = darts[asked], bands[asked]
                for k in np.flatnonzero(asks):
                    equal = (asked_darts == darts[k]).sum(axis=1)
                    near = (equal >= LEAST_EQUAL) & (component[asked] != component[k])
                    near[near] = ~(asked_bands[near] == bands[k]).any(axis=1)
                    for j in asked[near]:
                        if component[j] != component[k] and _near(sets[int(j)], sets[int(k)], similarity):
                            component[component == component[j]] = component[k]
                            found.append((ids[j], ids[k]))
                yield pa.record_batch([pa.array([x[i] for x in found], pa.int64()) for i in (0, 1)], ["a", "b"])

    return cells.select("place", "members").mapInArrow(meet, "a long, b long")


def _elements(piece: pa.RecordBatch, words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Units of weight of each text: (hash, text) pairs, distinct within a text and sorted by text; and its whole content's hash."""
    found = split_words(piece.column("text"))
    grams, at = shingles(found.hashes, found.doc, words)
    doc = found.doc[at]
    short = np.flatnonzero((found.counts > 0) & (found.counts < words))
    if len(short):
        first = found.first()
        whole = []
        for k in short:
            value = np.uint64(1)
            for h in found.hashes[first[k] : first[k + 1]]:
                value = np.multiply(value, BASE) + h
            whole.append(value)
        grams, doc = np.concatenate([grams, mix(np.array(whole, np.uint64))]), np.concatenate([doc, short])
    order = np.lexsort((grams, doc))
    grams, doc = grams[order], doc[order]
    new = np.ones(len(grams), bool)
    new[1:] = (grams[1:] != grams[:-1]) | (doc[1:] != doc[:-1])
    starts = np.flatnonzero(new)
    unit = np.arange(len(grams)) - np.repeat(starts, np.diff(np.append(starts, len(grams))))
    return mix(grams + unit.astype(np.uint64) * OTHER_BASE), doc, found


def _signatures(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    with np.errstate(over="ignore"):
        for piece in pieces(batches):
            units, doc, found = _elements(piece, words)
            n = piece.num_rows
            weight = np.bincount(doc, minlength=n)
            coordinates = _throw(units, doc, weight)
            bands = np.zeros((n, BANDS), np.uint64)
            for k in range(ROWS):
                bands = mix(bands * BASE + coordinates[:, k::ROWS])
            used = np.flatnonzero(weight)
            sizes = np.where(weight > 0, BANDS, 0)
            lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)), pa.array(bands[used].ravel().view(np.int64)))
            content = [_content(found, piece, k) for k in range(n)]
            short = np.hstack([coordinates.astype(np.uint8), bands.astype(np.uint32).view(np.uint8)])
            darts = pa.array([row.tobytes() for row in short], pa.binary())
            yield pa.record_batch([piece.column("id"), piece.column("key"), pa.array([x[0] for x in content], pa.int64()), pa.array([x[1] for x in content], pa.int64()), lists, darts, pa.array(weight, pa.int64())], ["id", "key", "words_a", "words_b", "bands", "darts", "weight"])


def _content(found, piece: pa.RecordBatch, k: int) -> tuple[int, int]:
    """128 bits that name a text's sequence of words, or the text itself if it has none."""
    from hashlib import blake2b

    if found.counts[k]:
        first = int(np.searchsorted(found.doc, k))
        body = found.hashes[first : first + found.counts[k]].tobytes()
    else:
        body = b"-" + bytes(found.data[found.offsets[k] : found.offsets[k + 1]])
    return tuple(np.frombuffer(blake2b(body, digest_size=16).digest(), np.int64).tolist())


def _throw(units: np.ndarray, doc: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """For each text, the earliest dart at every coordinate: an array of texts by coordinates.

    The darts of one unit of weight arrive with exponential gaps, drawn from its
    hash. All darts up to a rank of about COORDINATES * ln(COORDINATES) / weight
    are thrown; a text that leaves a coordinate empty gets a doubled rank.
    """
    n = len(weight)
    best = np.zeros((n, COORDINATES), np.uint64)
    reach = COORDINATES * (np.log(COORDINATES) + 2) / np.maximum(weight, 1)
    todo = weight > 0
    while todo.any():
        chosen = np.flatnonzero(todo[doc])
        state, owner, rank = units[chosen], doc[chosen], np.zeros(len(chosen))
        ranks, places, darts = [], [], []
        while len(state):
            state = mix(state + BASE)
            rank = rank - np.log(((state >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53)
            near = np.flatnonzero(rank < reach[owner])
            state, owner, rank = state[near], owner[near], rank[near]
            dart = mix(state ^ OTHER_BASE)
            ranks.append(rank)
            places.append(owner * COORDINATES + (dart % np.uint64(COORDINATES)).astype(np.int64))
            darts.append(dart)
        rank, place, dart = np.concatenate(ranks), np.concatenate(places), np.concatenate(darts)
        earliest = np.full(n * COORDINATES, np.inf)
        np.minimum.at(earliest, place, rank)
        hit = rank == earliest[place]
        best.reshape(-1)[place[hit]] = dart[hit]
        full = np.isfinite(earliest.reshape(n, COORDINATES)).all(axis=1)
        todo &= ~full
        reach = np.where(todo, 2 * reach, reach)
    return best


def _sets(rows: DataFrame, ids: DataFrame, words: int) -> DataFrame:
    """The weighted shingle sets of some texts: (id, elements), 32 bits of each element's hash in order."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            with np.errstate(over="ignore"):
                units, doc, _ = _elements(piece, words)
            units = (units >> np.uint64(32)).astype(np.uint32)
            ends = np.searchsorted(doc, np.arange(piece.num_rows + 1))
            yield pa.record_batch([piece.column("id"), pa.array([np.sort(units[a:b]).tobytes() for a, b in zip(ends[:-1], ends[1:])], pa.binary())], ["id", "elements"])

    if ids.count() <= BROADCAST_IDS:
        ids = F.broadcast(ids)
    # Rows may be repeated as a whole.
    return rows.join(ids, "id", "left_semi").mapInArrow(sets, "id long, elements binary").dropDuplicates(["id"])


def _near(x: pa.Scalar, y: pa.Scalar, similarity: float) -> bool:
    """Whether the weighted Jaccard similarity of two sets reaches the threshold."""
    x, y = np.frombuffer(x.as_buffer(), np.uint32), np.frombuffer(y.as_buffer(), np.uint32)
    small, large = sorted((len(x), len(y)))
    if small < similarity * large:
        return False
    both = np.concatenate([x, y])
    both.sort(kind="stable")
    common = np.count_nonzero(both[1:] == both[:-1])
    return bool(common >= similarity * (small + large - common))


def _similar(pairs: DataFrame, rows: DataFrame, words: int, similarity: float) -> DataFrame:
    """The pairs (a, b) whose weighted Jaccard similarity reaches the threshold."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = [_near(x, y, similarity) for x, y in zip(batch.column("left_set"), batch.column("right_set"))]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    elements = _sets(rows, pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), words)
    left = pairs.join(elements.select(F.col("id").alias("a"), F.col("elements").alias("left_set")), "a")
    both = left.join(elements.select(F.col("id").alias("b"), F.col("elements").alias("right_set")), "b")
    return both.select("a", "b", "left_set", "right_set").mapInArrow(compare, "a long, b long").distinct()
