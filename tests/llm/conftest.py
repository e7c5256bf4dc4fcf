"""Small made-up tables with the odd rows every text operator must take."""

import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, row string"


@pytest.fixture(scope="session")
def odd_rows():
    """Made-up rows: NULLs in every column, an empty and a wordless text, repeated rows."""
    long = " ".join(f"word{i}" for i in range(30_000))
    return [(1, "one two three four five six seven", "en", "a", 33, "x"), (1, "one two three four five six seven", "en", "a", 33, "x"),
            (2, None, "en", "a", None, None), (3, "", None, None, 0, None), (4, " \n\t ", "fr", "b", 4, None),
            (None, "ein zwei drei vier", "de", None, 18, None), (5, long, "en", "a", len(long), None),
            (6, "é" * 40 + "\n\n" + "日本 語", None, "b", 46, None)]


@pytest.fixture(scope="session")
def odd_documents(spark, odd_rows):
    """With a column named like one that the operators use themselves."""
    return spark.createDataFrame(odd_rows, SCHEMA)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
