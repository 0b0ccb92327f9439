"""Small corpora that the tests build; all texts are made up for the tests."""

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, row string"


@pytest.fixture
def corpus(spark):
    """Documents of the given (doc_id, text), with columns whose names the operators use themselves."""

    def build(*rows, lang="en"):
        return spark.createDataFrame([(i, t, lang, None, 0, "mine", None) for i, t in rows], SCHEMA)

    return build


@pytest.fixture(scope="session")
def odd_rows():
    """Null and empty texts, a null id, repeated rows and ids, one very long text."""
    words = " ".join(f"w{i % 977}x{i % 13}" for i in range(60_000))
    return [(1, None), (2, ""), (3, " \n\t "), (None, "no id here"), (4, "same row"), (4, "same row"), (4, "same id"), (5, words), (6, "don't  stop… 東京 <|endoftext|>")]
