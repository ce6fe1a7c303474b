import pytest


@pytest.fixture(scope="session")
def texts():
    """Made-up texts with the cases that real corpora hold: NULL, empty, repeated, short and long."""
    words = "the quick brown fox jumps over a lazy dog while seven green birds watch from an old stone wall near our river".split()
    long = " ".join(words[(i * i + i // 7) % len(words)] + str(i % 97) for i in range(3000))
    near = long.split()
    near[100] = "changed"
    return [
        (1, long, "en", "a"), (2, " ".join(near), "en", "a"), (3, long, "en", None), (4, None, None, None), (5, "", "en", "b"), (6, "  \n\t ", "en", "b"),
        (7, "two words", "en", "b"), (8, "Two WORDS", "en", "b"), (9, "x", None, "c"), (None, long, "en", "c"), (7, "two words", "en", "b"),
    ]


@pytest.fixture(scope="session")
def documents(spark, texts):
    """The texts with extra columns named like the operators' own."""
    rows = [(*t, i, i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, component long")
