"""Small documents, made up for these tests, with everything that real tables may hold."""

import pytest

PASSAGE = "one two three four five six seven eight nine ten eleven twelve"
NAMES = ["doc_id", "text", "lang", "source", "digest", "row", "size", "words", "key", "fingerprint"]
SCHEMA = "doc_id bigint, text string, lang string, source string, digest string, row int, size string, words array<int>, key struct<a: int>, fingerprint double"


@pytest.fixture(scope="session")
def texts() -> list[tuple[int | None, str | None, str | None, str | None]]:
    """Rows of id, text, language and source."""
    long = " ".join(f"word{i % 977}x{i % 31}" for i in range(30_000))
    return [
        (1, f"Here is {PASSAGE} and more.", "en", "a"),
        (2, f"here IS {PASSAGE}, and more.", "en", "a"),
        (3, None, "en", None),
        (4, "", None, "b"),
        (5, "", "en", "b"),
        (6, " \t\n ", "fr", "b"),
        (7, long, "en", "a"),
        (8, long, "en", "c"),
        (9, long + " end", None, "c"),
        (10, "Éa B c \U0001f600 É", "fr", "c"),
        (11, "same row", "en", "a"),
        (11, "same row", "en", "a"),
        (None, "no id", "en", None),
        (None, "no id", "en", None),
        (12, "Six SEVEN eight", "de", ""),
        (13, "x", "de", "c"),
    ]


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The rows with further columns whose names the operators might use themselves."""
    rows = [(*t, "d", i % 2, "s", [1], (1,), 0.5) for i, t in enumerate(texts)]
    return spark.createDataFrame([r if r[0] != 11 else (*r[:5], 0, *r[6:]) for r in rows], SCHEMA).cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
