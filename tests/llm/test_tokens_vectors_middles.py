"""Encoding, clustering and rearranging against plain versions, on small rows with nulls, empty and repeated values."""

import hashlib
import os
import re
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cohortlake.llm.bpe import add_tokens
from cohortlake.llm.centroids import _nearest, _turn, cluster_vectors
from cohortlake.llm.fill_in_middle import rearrange_middles, restored

TEXTS = "doc_id long, text string, row string, form string, ids int"  # the last three have names that operators use themselves
UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


@pytest.fixture()
def texts(prose):
    draw = Random(9)
    runs = ["".join(draw.choices(letters, k=draw.randint(1, 60))) for letters in ("a", "ab ", "they're 12", "!?. ", "é́ß日 \n") for _ in range(30)]
    shared = prose(300)
    return [None, "", "", "  ", "\n", "one", " two  words ", shared, f"{shared} more", f"{prose(20)}\n{shared}", "é" * 5000, "<P> marked", "x<|endoftext|> Y<|startoftext|>", "a" * 200_000, prose(30_000), *runs]


def table(spark, texts):
    return spark.createDataFrame([(k, t, "r", "f", 7) for k, t in enumerate(texts)], TEXTS)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_tokens_are_the_librarys(spark, texts, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    library = Tokenizer.from_file(path)
    rows = add_tokens(table(spark, texts), path).select("row.*", F.col("ids").alias("found"), "decoded").collect()
    assert len(rows) == len(texts)
    for r in rows:
        wanted = library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert r.found == wanted and r.form == "f"
        assert r.decoded == library.decode(wanted, skip_special_tokens=False)


def test_no_texts_no_tokens(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    assert add_tokens(table(spark, []).where("false"), path).count() == 0
    assert rearrange_middles(table(spark, []).where("false")).count() == 0


def plain_middle(key, text, percent, suffix_first):
    units = UNIT.findall(text)
    digest = hashlib.sha256(f"42:{key}".encode()).hexdigest()
    one, other, share, order = (int(digest[8 * k : 8 * k + 8], 16) for k in range(4))
    first, second = sorted((one % (len(units) + 1), other % (len(units) + 1)))
    prefix, middle, suffix = ("".join(u) for u in (units[:first], units[first:second], units[second:]))
    if not text or re.search("<[PSM]>", text) or share % 100 >= percent:
        return len(units), "plain", text, None, None
    if order % 100 < suffix_first:
        return len(units), "spm", f"<S>{suffix}<P>{prefix}<M>{middle}", len(prefix), len(middle)
    return len(units), "psm", f"<P>{prefix}<S>{suffix}<M>{middle}", len(prefix), len(middle)


@pytest.mark.parametrize("percent,suffix_first", [(100, 50), (50, 80)])
def test_middles_move_whole_words_and_come_back(spark, texts, percent, suffix_first):
    found = rearrange_middles(table(spark, texts), percent, suffix_first)
    back = restored(F.col("output"), F.col("moved")).alias("back")
    rows = found.withColumnRenamed("form", "moved").select("row.*", "n", "moved", "output", "prefix_chars", "middle_chars", back).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r.doc_id] or ""
        assert (r.n, r.moved, r.output, r.prefix_chars, r.middle_chars) == plain_middle(r.doc_id, text, percent, suffix_first)
        assert r.back == text


def plain_clusters(vectors, k, rounds, scale):
    kept = [(key, [int(np.floor(scale * x)) for x in v]) for key, v in vectors if v and len(v) == 3 and all(x is not None and np.isfinite(x) for x in v)]
    first = sorted(kept, key=lambda r: (hashlib.sha256(f"2:{r[0]}".encode()).hexdigest(), r))[:k]
    centroids = [list(v) for _, v in first]
    for last in [False] * rounds + [True]:
        found = [min((sum((a - b) ** 2 for a, b in zip(v, c)), j) for j, c in enumerate(centroids)) for _, v in kept]
        if last:
            return sorted((key, j, d) for (key, _), (d, j) in zip(kept, found)), centroids
        for j in range(len(centroids)):
            own = [v for (_, v), (_, at) in zip(kept, found) if at == j]
            if own:
                centroids[j] = [sum(x) // len(own) for x in zip(*own)]


def test_clusters_are_exact(spark):
    draw = Random(5)
    vectors = [(k, [draw.choice([-1.5, 0.0, 0.25, 2.0]) + draw.choice([0, 0.01]) for _ in range(3)]) for k in range(300)]
    vectors += [(300, None), (301, []), (302, [1.0, 2.0]), (303, [1.0, None, 2.0]), (304, [float("nan")] * 3), (305, [float("inf")] * 3), (7, [0.5] * 3), (7, [0.5] * 3)]
    df = spark.createDataFrame([(k, v, 1) for k, v in vectors], "vec_id long, embedding array<double>, cluster int")
    for k in (9, 1000):
        found, centroids = cluster_vectors(df, k=k, rounds=3, size=3, scale=100)
        assert (sorted(map(tuple, found.collect())), centroids) == plain_clusters(vectors, k, 3, 100)
    nothing, none = cluster_vectors(df.where("false"), size=3)
    assert nothing.columns == ["vec_id", "cluster", "distance"] and nothing.count() == 0 and none == []


def test_too_large_components_are_an_error(spark):
    df = spark.createDataFrame([(1, [1e12] * 3), (2, [0.0] * 3)], "vec_id long, embedding array<double>")
    with pytest.raises(Exception, match="too large"):
        cluster_vectors(df, size=3)[0].collect()


def test_bounds_lose_no_centroid_on_few_axes():
    random = np.random.default_rng(1)
    whole, centroids = (random.integers(-(2**20), 2**20, (n, 64)) for n in (500, 40))
    axes = np.linalg.qr(random.normal(size=(64, 4)))[0]
    found, distance = _nearest(whole, _turn(whole, axes), centroids, _turn(centroids, axes))
    every = ((whole[:, None] - centroids) ** 2).sum(2)
    assert (found == every.argmin(1)).all() and (distance == every.min(1)).all()
