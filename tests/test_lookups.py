"""Reference lookups, code decoding and language pairing on small rows made in the tests."""


from cohortlake.operators.lookups import decode, reference_lookup


def test_reference_lookup_miss_is_null_and_no_fanout(spark):
    df = spark.createDataFrame([(1, "ak"), (2, "ZZ"), (3, None)], "id int, state string")
    ref = spark.createDataFrame([("AK", "Alaska"), ("AK ", "Alaska"), ("AL", "Alabama")], "abbr string, name string")
    out = reference_lookup(df, ref, {"state": "abbr"}, "name", "state_name")
    assert sorted((r.id, r.state_name) for r in out.collect()) == [(1, "Alaska"), (2, None), (3, None)]


def test_decode(spark):
    df = spark.createDataFrame([("Regular",), ("Other",)], "t string")
    got = [r[0] for r in df.select(decode("t", {"Regular": "1", "Special": "2"}, "-1")).collect()]
    assert got == ["1", "-1"]
