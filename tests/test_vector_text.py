import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from nutriprofile.functions.vector_text import array_text, parse_vector_text, vector_text

CASES = [
    ((0.0, 0.0, 0.0, 0.0), "(4,[],[])"),
    ((40.0, 0.0, 0.0, 0.0), "(4,[0],[40.0])"),
    ((0.0, 0.0, 0.0, 7.5), "(4,[3],[7.5])"),
    ((900.0, 100.0, 0.0, 0.0), "[900.0,100.0,0.0,0.0]"),
    ((12000000.0, 0.0001, 1.0, 1.0), "[1.2E7,1.0E-4,1.0,1.0]"),
    ((-0.0, 0.0, 5.0, -0.0), "(4,[2],[5.0])"),
    ((float("inf"), 1.0, 0.0, 0.0), "[Infinity,1.0,0.0,0.0]"),
    ((float("-inf"), 0.0, 0.0, 0.0), "(4,[0],[-Infinity])"),
]


def test_fixed_texts(spark):
    df = spark.createDataFrame([c for c, _ in CASES], "a double, b double, c double, d double")
    got = [r[0] for r in df.select(vector_text(["a", "b", "c", "d"])).collect()]
    assert got == [t for _, t in CASES]


def test_matches_spark_vector_cast(spark):
    rows = [c for c, _ in CASES if all(math.isfinite(v) for v in c)] + [(1.5, -2.25, 3e-5, 123456789.0)]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double")
    assembled = VectorAssembler(inputCols=["a", "b", "c", "d"], outputCol="v").transform(df)
    out = assembled.select(F.col("v").cast("string").alias("spark"), vector_text(["a", "b", "c", "d"]).alias("ours"))
    for r in out.collect():
        assert r["spark"] == r["ours"]


def test_parse_both_forms(spark):
    texts = [t for _, t in CASES] + [
        "[1,2,3,4]",
        "(4,[1,3],[2.5,-1.0E-3])",
        "[NaN,0.0,0.0,0.0]",
        None,
        "",
        "[1.0,2.0,3.0]",
        "(4,[4],[1.0])",
        "(4,[2,1],[1.0,2.0])",
        "(4,[1],[1.0,2.0])",
        "(5,[1],[1.0])",
        "[1.0, 2.0,3.0,4.0]",
        "[1e3,0.0,0.0,0.0]",
        "garbage",
    ]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_vector_text("t")).collect()]
    for (vals, _), g in zip(CASES, got):
        assert g is not None
        for a, b in zip(vals, g):
            assert a == b
    extra = got[len(CASES):]
    assert extra[0] == [1.0, 2.0, 3.0, 4.0]
    assert extra[1] == [0.0, 2.5, 0.0, -0.001]
    assert math.isnan(extra[2][0])
    assert all(g is None for g in extra[3:])


@settings(max_examples=30, deadline=None)
@given(
    st.lists(
        st.tuples(*[st.one_of(st.just(0.0), st.floats(allow_nan=False, width=64)) for _ in range(4)]),
        min_size=1,
        max_size=20,
    )
)
def test_round_trip(spark, rows):
    df = spark.createDataFrame(rows, "a double, b double, c double, d double")
    text = df.select(F.array("a", "b", "c", "d").alias("v")).withColumn("t", array_text("v"))
    back = text.withColumn("p", parse_vector_text("t")).withColumn("t2", array_text("p"))
    for r in back.collect():
        assert r["t2"] == r["t"]
        assert [x == y for x, y in zip(r["p"], r["v"])] == [True] * 4
