import math

import pytest
from pyspark.sql import functions as F

from nutriprofile.functions.nutrients import fill_numeric
from nutriprofile.operators.scaling import fit_deviations, scaled_vector
from nutriprofile.sources.delimited import prepare_dataset

FEATURES = ["energy-kcal_100g", "fat_100g", "proteins_100g", "carbohydrates_100g"]

# A made-up three-product export for the preparation chain.
TINY_CSV = """id,product_name,energy-kcal_100g,fat_100g,proteins_100g,carbohydrates_100g
1,oat bar,100,2.0,5.0,10.0
2,,200,4.0,5.0,
3,broth,,NaN,5.0,20.0
"""


@pytest.fixture()
def tiny(spark, tmp_path):
    path = tmp_path / "tiny.csv"
    path.write_text(TINY_CSV)
    return str(path)


def test_tiny_fill_assemble_scale(spark, tiny):
    df, model = prepare_dataset(spark, tiny)
    rows = {r["id"]: r for r in df.collect()}
    assert len(rows) == 3
    assert list(model.stages[1].std) == pytest.approx([100.0, 2.0, 0.0, 10.0])
    assert list(rows[1]["features"]) == [100.0, 2.0, 5.0, 10.0]
    assert list(rows[1]["scaled_features"]) == pytest.approx([1.0, 1.0, 0.0, 1.0])
    assert list(rows[2]["scaled_features"]) == pytest.approx([2.0, 2.0, 0.0, 0.0])
    assert list(rows[3]["scaled_features"]) == pytest.approx([0.0, 0.0, 0.0, 2.0])
    assert rows[2]["product_name"] is None


def test_deviations_match_mllib_and_rules(spark):
    df = spark.createDataFrame([(100.0, 2.0, 5.0), (200.0, 4.0, 5.0), (0.0, 0.0, 5.0)], "a double, b double, c double")
    assert fit_deviations(df, ["a", "b", "c"]) == pytest.approx([100.0, 2.0, 0.0])
    one = spark.createDataFrame([(3.0,)], "a double")
    assert fit_deviations(one, ["a"]) == [0.0]
    inf = spark.createDataFrame([(1.0,), (float("inf"),)], "a double")
    assert math.isnan(fit_deviations(inf, ["a"])[0])
    with pytest.raises(ValueError):
        fit_deviations(one.where(F.lit(False)), ["a"])


def test_scaled_vector_rules(spark):
    df = spark.createDataFrame([(2.0, 1.0, 4.0)], "a double, b double, c double")
    got = df.select(scaled_vector(["a", "b", "c"], [2.0, 0.0, float("nan")])).collect()[0][0]
    assert got[0] == 1.0 and got[1] == 0.0 and math.isnan(got[2])


def test_fill_numeric_keeps_strings_and_infinities(spark):
    df = spark.createDataFrame(
        [(None, None, float("nan"), float("inf")), (5, "x", None, -1.0)], "id bigint, s string, a double, b double"
    )
    rows = fill_numeric(df).collect()
    assert rows[0]["id"] == 0 and rows[0]["s"] is None and rows[0]["a"] == 0.0 and rows[0]["b"] == float("inf")
    assert rows[1]["a"] == 0.0 and rows[1]["b"] == -1.0


def _csv(tmp_path, name, text):
    path = tmp_path / name
    path.write_text(text)
    return str(path)


HEAD = "id,energy-kcal_100g,fat_100g,proteins_100g,carbohydrates_100g\n"


def test_prepare_edge_cases(spark, tmp_path):
    # made-up export files, one per edge case
    with pytest.raises(ValueError, match="fat_100g"):
        prepare_dataset(spark, _csv(tmp_path, "word.csv", HEAD + "1,1,abc,1,1\n2,2,3,4,5\n"))
    with pytest.raises(ValueError, match="carbohydrates_100g"):
        prepare_dataset(spark, _csv(tmp_path, "absent.csv", "id,energy-kcal_100g,fat_100g,proteins_100g\n1,1,2,3\n"))
    df, _ = prepare_dataset(spark, _csv(tmp_path, "inf.csv", HEAD + "1,Inf,1,1,1\n2,2,3,4,5\n"))
    assert all(math.isnan(r["scaled_features"][0]) for r in df.collect())
    df, _ = prepare_dataset(spark, _csv(tmp_path, "one.csv", HEAD + "7,1,2,3,4\n"))
    assert list(df.collect()[0]["scaled_features"]) == [0.0, 0.0, 0.0, 0.0]
    with pytest.raises(Exception):
        prepare_dataset(spark, _csv(tmp_path, "empty.csv", HEAD))
    df, _ = prepare_dataset(spark, _csv(tmp_path, "ragged.csv", HEAD + "1,1,2\n2,1,2,3,4,5,6\n"))
    rows = {r["id"]: list(r["features"]) for r in df.collect()}
    assert rows == {1: [1.0, 2.0, 0.0, 0.0], 2: [1.0, 2.0, 3.0, 4.0]}
