import pytest

LONG = "lorem ipsum dolor sit amet " * 8_000


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up documents with nulls, repeated rows, blank and very long texts, and columns
    named like those that operators add."""
    texts = [
        "a b c", "abc", "a  b\nc", "abc ", None, "", " \t\n", LONG, LONG + "x", "x", "x", "UPPER case", "upper case", "Ünïcode ñ 漢字", "<|endoftext|> isn't it",
        "one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen",
        "one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen.",
    ]
    rows = [(i, t, [None, "en", "de"][i % 3], [None, "s1", "s2", "s3"][i % 4], i, "q", 1.5, i) for i, t in enumerate(texts)]
    rows += [rows[3], rows[3], rows[7]]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, run string, size double, key int").repartition(3)


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)


@pytest.fixture(scope="session")
def small_tables(data_root):
    return f"{data_root}/sf0.001"
