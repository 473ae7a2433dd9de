"""Delimited text files: the product CSV the clustering job starts from.

``read_products_csv`` reads a header line and a chosen separator; with no
declared schema it infers column types, which costs one extra pass over
the file. Declaring the schema skips that pass and should be preferred for
large inputs. ``prepare_dataset`` is the job's preparation chain on such a
file: zero fill of numeric columns, the four-nutrient ML vector (rows with a
missing feature skipped) and the scaled vector, keeping all input columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nutriprofile.functions.nutrients import fill_numeric
from nutriprofile.schema import EXPORT_FEATURES


#: A quote escapes itself, so backslashes are ordinary, and edge spaces stay.
EXACT_TEXT = {"escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
#: Stands for a quoted empty field while reading, which Spark would take for a missing one.
EMPTY = "\ufffe\uffff"


def write_delimited(df: DataFrame, path: str, sep: str = ",", mode: str = "errorifexists") -> None:
    """Write rows as delimited text with a header line, for ``read_delimited`` with ``multi_line``.

    Nulls become empty fields and empty strings become ``""``. Fields with
    separators, quotes or line breaks are quoted, and quotes inside doubled.
    """
    df.write.mode(mode).options(header=True, sep=sep, **EXACT_TEXT).csv(path)


def read_delimited(
    spark: SparkSession, path: str, sep: str = ",", schema: T.StructType | str | None = None,
    multi_line: bool = False, infer: bool = True, exact: bool | None = None,
) -> DataFrame:
    """Read delimited text with a header. Without ``schema``, types are inferred, or all text unless ``infer``.

    ``exact`` reads what ``write_delimited`` wrote without any change; it comes
    with ``multi_line``, which allows line breaks inside quotes. A file is then
    read by one task, so without such fields leave ``multi_line`` out and large
    files are split.
    """
    exact = multi_line if exact is None else exact
    reader = spark.read.option("header", True).option("sep", sep)
    if exact:
        reader = reader.options(multiLine=multi_line, emptyValue=EMPTY, **EXACT_TEXT)
    if schema is None:
        reader = reader.option("inferSchema", infer)
    else:
        reader = reader.schema(schema)
    df = reader.csv(path)
    if exact:
        texts = [f.name for f in df.schema if f.dataType == T.StringType()]
        df = df.withColumns({c: F.when(df[f"`{c}`"] == EMPTY, "").otherwise(df[f"`{c}`"]) for c in texts})
    return df


def preparation_pipeline(
    features: Sequence[str] = EXPORT_FEATURES, output: str = "features", scaled: str = "scaled_features"
) -> Pipeline:
    """Assemble (skipping rows with a missing feature) and scale by sample deviation, no centring."""
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=list(features), outputCol=output, handleInvalid="skip"),
            StandardScaler(inputCol=output, outputCol=scaled, withMean=False, withStd=True),
        ]
    )


def check_features(df: DataFrame, features: Sequence[str]) -> None:
    """Fail early, naming the column, when a feature is absent or not numeric."""
    types = dict(df.dtypes)
    for f in features:
        if f not in types:
            raise ValueError(f"feature column {f!r} is absent")
        if types[f] not in ("double", "float", "int", "bigint", "smallint", "tinyint", "boolean") and not types[
            f
        ].startswith("decimal"):
            raise ValueError(f"feature column {f!r} has type {types[f]}, not a number")


def prepare_dataset(
    spark: SparkSession,
    path: str,
    sep: str = ",",
    schema: T.StructType | str | None = None,
    features: Sequence[str] = EXPORT_FEATURES,
) -> tuple[DataFrame, PipelineModel]:
    """Scan, zero fill, assemble and scale a product CSV; return the frame and the fitted stages."""
    df = fill_numeric(read_delimited(spark, path, sep, schema))
    check_features(df, features)
    model = preparation_pipeline(features).fit(df)
    return model.transform(df), model
