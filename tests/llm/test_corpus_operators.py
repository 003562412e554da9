"""Each corpus operator against a plain version of it, on small rows with nulls, empty and repeated texts."""

import datetime as dt
import math
import re
from collections import Counter
from itertools import combinations
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from cohortlake.llm.components import connected_components
from cohortlake.llm.decontaminate import find_passages
from cohortlake.llm.licences import Automaton, scan_licences
from cohortlake.llm.mixing import cumulative_poisson, mix_sources
from cohortlake.llm.near_dedup import near_duplicates, without_near_duplicates
from cohortlake.llm.quality import score_quality, train_quality
from cohortlake.llm.repeated_text import cut_repeats
from cohortlake.llm.revisits import canonical_url, resolve_revisits
from cohortlake.llm.spotsigs import add_fingerprints, add_likeness, similar_fingerprints
from cohortlake.llm.toxicity import score_toxicity, train_toxicity
from cohortlake.llm.training import is_held_out
from cohortlake.llm.words import split_words

SCHEMA = "doc_id long, text string, row string, score double"  # the last two have names that operators use themselves
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def table(spark, texts):
    return spark.createDataFrame([(k, t, "r", 0.5) for k, t in enumerate(texts)], SCHEMA)


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.fixture()
def texts(prose):
    base, passage = prose(300), prose(80)
    edited = base.split()
    edited[50] = edited[200] = "changed"
    return [base, base, " ".join(edited), f"{prose(100)} {passage} {prose(60)}", f"{passage}. {prose(90)}", prose(200) * 3, None, "", "", "?!", "one two", "One, two", "é" * 300, "a" * 500]


def test_words_match_the_pattern(texts):
    import pyarrow as pa

    found = split_words(pa.array(texts))
    assert [bytes(found.data[a:b]).decode() for a, b in zip(found.start, found.end)] == [w for t in texts for w in words(t)]


def test_repeated_strings_are_cut(spark, texts):
    n, blobs = 200, [(t or "").encode() for t in texts]
    seen = Counter(b[k : k + n] for b in blobs for k in range(len(b) - n + 1))
    expected = {}
    for i, b in enumerate(blobs):
        gone = [False] * len(b)
        for k in range(len(b) - n + 1):
            if seen[b[k : k + n]] > 1:
                gone[k : k + n] = [True] * n
        runs = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        expected[i] = (bytes(c for c, g in zip(b, gone) if not g), len(b), sum(gone), runs)
    got = cut_repeats(table(spark, texts), length=n).select("row.doc_id", "kept", "n_bytes", "n_removed", "n_spans").collect()
    assert {r[0]: (bytes(r[1]), *r[2:]) for r in got} == expected
    assert cut_repeats(table(spark, texts).limit(0)).count() == 0


def test_texts_are_shuffled_once_to_cut_repeats(spark, texts):
    found = cut_repeats(table(spark, texts))
    found.collect()
    plan = found._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert plan.count("_compress") == 1


def test_near_duplicates_share_a_class(spark, texts):
    found = {r.doc_id: r for r in near_duplicates(table(spark, texts)).collect()}
    assert [found[k].class_id for k in range(len(texts))] == [0, 0, 0, 3, 4, 5, 6, 6, 6, 9, 10, 10, 12, 13]
    assert [k for k in found if not found[k].is_kept] == [k for k in found if found[k].class_id != k]
    assert near_duplicates(table(spark, texts).limit(0)).count() == 0


def test_one_row_of_each_class_is_kept_whatever_the_keys(spark, prose):
    one, two, three, four = (prose(100) for _ in range(4))
    rows = [(1, one), (1, one), (None, one), (2, f"{one} end"), (2, two), (None, three), (None, three), (3, four), (3, four)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = near_duplicates(docs).collect()
    assert len(found) == len(rows) and sorted(r.class_id or 0 for r in found if r.is_kept) == [0, 1, 2, 3]
    assert sorted(map(tuple, without_near_duplicates(docs).collect()), key=str) == sorted([(1, one), (2, two), (None, three), (3, four)], key=str)


def test_large_group_of_near_copies_is_one_class(spark, prose):
    base, copies = prose(120).split(), []
    for k in range(120):
        copy = list(base)
        copy[k % 120] = f"edit{k}"
        copies.append(" ".join(copy))
    assert near_duplicates(table(spark, copies)).select("class_id").distinct().count() == 1


def test_classes_of_many_similar_texts_match_brute_force(spark, prose):
    """A family of texts around the threshold, and a chain in which only neighbours are near."""
    random, base, other, new = Random(4), prose(120).split(), prose(120).split(), prose(120).split()
    family = [" ".join(f"edit{random.random()}" if random.random() < share else w for w in base) for share in [0.01, 0.02, 0.03, 0.05] * 40]
    texts = family + [" ".join(new[:k] + other[k:]) for k in range(0, 120, 2)]
    sets = [Counter(zip(*(words(t)[k:] for k in range(5)))) for t in texts]
    classes = list(range(len(texts)))
    for b in range(len(texts)):
        for a in range(b):
            common = (sets[a] & sets[b]).total()
            if classes[a] != classes[b] and common >= 0.8 * (sets[a].total() + sets[b].total() - common):
                low, high = sorted((classes[a], classes[b]))
                classes = [low if c == high else c for c in classes]
    assert 10 < len(set(classes)) < 150
    found = {r.doc_id: r.class_id for r in near_duplicates(table(spark, texts)).collect()}
    assert [found[k] for k in range(len(texts))] == classes


def test_components(spark):
    edges = spark.createDataFrame([(k, k + 1) for k in range(20)] + [(30, 31), (31, 30), (40, 40)], "a long, b long")
    assert {r.id: r.component for r in connected_components(edges).collect()} == {k: 0 for k in range(21)} | {30: 30, 31: 30}


def test_benchmark_passages_are_found(spark, texts):
    items = [("a", " ".join(texts[3].split()[100:140])), ("b", "one TWO"), ("c", None), ("d", "!"), ("b", "one TWO"), (None, texts[0])]
    got = {r[0]: tuple(r)[1:] for r in find_passages(table(spark, texts), spark.createDataFrame(items, "item_id string, text string")).select("row.doc_id", "n_words", "n_hit", "items").collect()}
    for i, t in enumerate(texts):
        own, hit, met = words(t), set(), set()
        for item, wording in items:
            w = words(wording) if item else []
            n = min(13, len(w))
            for k in range(len(own) - n + 1 if n else 0):
                if any(own[k : k + n] == w[j : j + n] for j in range(len(w) - n + 1)):
                    hit |= set(range(k, k + n))
                    met.add(item)
        assert got[i] == (len(own), len(hit), sorted(met))


def test_sources_reach_their_weights(spark):
    rows = spark.range(6000).select(F.col("id").alias("doc_id"), F.lit("0123456789").alias("text"), F.expr("case when id % 3 > 0 then 'big' when id % 2 = 0 then 'small' end").alias("source"))
    mixed = mix_sources(rows, {"big": 1.0, "small": 1.0, None: 2.0}).cache()
    counts = {r[0]: r[1] for r in mixed.groupBy("row.source").count().collect()}
    assert counts["big"] == pytest.approx(1500, rel=0.1) and counts["small"] == pytest.approx(1500, rel=0.1) and counts[None] == pytest.approx(3000, rel=0.1)
    copies = {r[0]: r[1] for r in mixed.where("row.source = 'small'").groupBy("row.doc_id").count().groupBy("count").count().collect()}
    assert copies[1] == pytest.approx(1000 * 0.3347, rel=0.2) and copies[2] == pytest.approx(1000 * 0.2510, rel=0.2)  # Poisson with mean 1.5
    assert mix_sources(rows, {"big": 1.0}).select("row.source").distinct().count() == 1
    assert mix_sources(rows.limit(0)).count() == 0


def test_licences(spark):
    notice = "Intro. This work is licensed under the GNU General Public License, version 3. MIT license, CC-BY"
    got = {r.id: r for r in scan_licences(table(spark, [notice, None, "gnu general", "apache  LICENSE"])).select(F.col("row.doc_id").alias("id"), "n_words", "n_base", "first_word", "last_word", "base_labels", "labels").collect()}
    assert tuple(got[0])[1:] == (17, 3, 7, 15, ["cc-by", "gpl", "mit"], ["cc-by", "gpl", "gpl-notice", "mit"])
    assert tuple(got[1])[1:] == (0, 0, None, None, [], []) and got[2].n_base == 0 and got[3].base_labels == ["apache"]


def test_automaton_wants_mandatory_wording():
    import pyarrow as pa

    accepts = lambda t: Automaton("free <<optional>>of charge<<end>> to use by <<any 2>> today").longest(split_words(pa.array([t])).hashes)
    assert [accepts(t) for t in ("free to use by all today", "Free of charge to use by you today now", "free of to use by you today", "free to use by one two three today")] == [6, 8, 0, 0]


def test_fingerprints(spark, texts):
    rows = add_fingerprints(table(spark, texts).withColumn("other", F.lit(texts[0])), {"text": "print", "other": "other_print"})
    got = {r.doc_id: r for r in add_likeness(rows, {"near": ("print", "other_print")}).collect()}
    assert got[0].print == got[1].print and got[0].near == 1 and got[6].print == got[7].print == got[9].print == "" and got[6].near == 0
    assert got[10].print == got[11].print != ""


def test_fingerprints_cover_texts_without_common_words(spark):
    code = [f"call{k}" for k in range(80)]
    docs = table(spark, [" ".join(code)]).withColumn("other", F.lit(" ".join(code[:60] + [f"new{k}" for k in range(20)])))
    near = add_likeness(add_fingerprints(docs, {"text": "print", "other": "other_print"}), {"near": ("print", "other_print")}).first().near
    assert 0.3 < near < 0.9


def test_classifiers_on_held_out_rows(spark, prose):
    # Made-up marker words stand for insults; unseen endings test the shared n-grams.
    rows = [(k, f"{prose(15)} {'grobnix' + prose(1) if k % 2 else prose(1)} {prose(10)}{' *** $$$ !!!' * (k % 3 == 0)}", k % 2, int(k % 3 > 0)) for k in range(1200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int, quality int")
    labels, texts = docs.select("doc_id", "toxic", "quality"), docs.select("doc_id", "text")
    for label, train, score in (("toxic", train_toxicity, score_toxicity), ("quality", train_quality, score_quality)):
        model = train(texts, labels)
        scored = score(texts, model).select("row.doc_id", "score").join(labels, "doc_id").where(is_held_out(F.col("doc_id")))
        right = scored.select(F.avg(((F.col("score") >= 0.5).cast("int") == F.col(label)).cast("int"))).first()[0]
        assert right > 0.9, label
        odd = [r.score for r in score(table(spark, [None, "", "?"]), model).select("score").collect()]
        assert all(0 <= s <= 1 for s in odd) and odd[0] == odd[1]


def test_revisits(spark):
    at = lambda h: dt.datetime(2024, 1, 1 + h // 24, h % 24)
    rows = [
        (1, "http://www.A.org/x/", at(1), False, {"ETag": '"v1"', "Content-Length": "9"}), (2, "https://a.org/x#top", at(5), False, {"ETag": '"v2"', "Content-Type": "text/html"}),
        (3, "http://a.org/x", at(4), True, {"etag": 'W/"v1"', "Content-Length": "0", "Date": "d"}), (4, "http://a.org/x", at(40), True, {"etag": '"v1"'}),
        (5, "http://a.org/x", at(5), True, None), (6, "http://b.org/", at(5), True, {}), (7, None, at(5), True, {}), (8, "http://a.org/x", None, True, {}),
    ]
    got = {r.record_id: r for r in resolve_revisits(spark.createDataFrame(rows, "record_id long, url string, captured_at timestamp, is_revisit boolean, headers map<string,string>")).collect()}
    assert {k: (r.response_id, r.outcome) for k, r in got.items()} == {3: (1, "resolved"), 4: (2, "changed"), 5: (1, "resolved"), 6: (None, "missing"), 7: (None, "missing"), 8: (None, "missing")}
    assert got[3].headers == {"etag": 'W/"v1"', "content-length": "9", "date": "d"}


def test_canonical_url(spark):
    urls = ["HTTP://WWW.Site.org:80/a/?utm_source=f&b=1#c", "site.org/a?b=1", "https://site.org/a/?b=1&utm_id=2"]
    assert {r[0] for r in spark.createDataFrame([(u,) for u in urls], "u string").select(canonical_url(F.col("u"))).collect()} == {"site.org/a?b=1"}


def test_headers_that_differ_in_case_are_joined(spark):
    day = dt.datetime(2024, 1, 1)
    rows = [(1, "http://a.example/", day, False, {"ETag": "x", "Set-Cookie": "a", "set-cookie": "b"}), (2, "http://a.example/", day + dt.timedelta(days=1), True, {"etag": "x", "Date": "d", "DATE": "e"})]
    found = resolve_revisits(spark.createDataFrame(rows, "record_id long, url string, captured_at timestamp, is_revisit boolean, headers map<string,string>")).collect()
    assert [(r.outcome, r.headers["set-cookie"], r.headers["date"]) for r in found] == [("resolved", "a, b", "d, e")]
    assert resolve_revisits(spark.createDataFrame([], "record_id long, url string, captured_at timestamp, is_revisit boolean, headers map<string,string>")).count() == 0


def test_counts_follow_the_poisson_distribution_at_any_rate(spark):
    rates = spark.createDataFrame([("a", 0.3), ("b", 40.0), ("c", 67e6)], "rated_source string, rate double")
    for r in cumulative_poisson(rates).collect():
        assert len(r.steps) < 100 + 26 * r.rate**0.5
        below, chance = 0.0, None
        for k, step in enumerate(r.steps, r.least_times):
            chance = math.exp(k * math.log(r.rate) - r.rate - math.lgamma(k + 1))
            below += chance
            assert abs(step - below) < 1e-6


@pytest.mark.parametrize("at_least", [0.5, 0.8])
def test_similar_fingerprints_are_those_of_all_pairs(spark, at_least):
    chance = Random(7)
    sets = [{chance.randrange(40) for _ in range(chance.randint(1, 30))} for _ in range(60)]
    for one in sets[:40]:  # near copies, and copies at the very threshold
        sets.append({*one, *range(100, 100 + len(one) // 4)})
        sets.append({x for x in one if x % 9})
    prints = ["".join(f"{x:08x}" for x in sorted(s)) for s in sets] + ["", None]
    rows = [(k, p) for k, p in enumerate(prints)] + [(200, prints[0]), (3, prints[1]), (None, "0" * 8)]
    first = {}
    for k, p in rows:
        if p and k is not None:
            first[p] = min(k, first.get(p, k))
    expected = []
    for a, b in combinations(first, 2):
        x, y = ({p[k : k + 8] for k in range(0, len(p), 8)} for p in (a, b))
        if len(x & y) / len(x | y) >= at_least:
            expected.append((*sorted((first[a], first[b])), len(x & y) / len(x | y)))
    df = spark.createDataFrame(rows, "doc_id long, fingerprint string")
    assert expected and sorted(map(tuple, similar_fingerprints(df, at_least).collect())) == sorted(expected)
    assert similar_fingerprints(df.limit(0)).count() == 0
