import pytest

ROWS = [
    (1, "The quick brown fox jumps over the lazy dog near the old river bank today", "en", "a"),
    (2, "The quick brown fox jumps over the lazy dog near the old river bank today", "en", "b"),
    (3, "Der schnelle braune Fuchs springt über den faulen Hund am alten Fluss", "de", "a"),
    (4, None, "en", "a"), (5, "", None, None), (6, "  \n\t ", "de", "b"), (7, "12 34 -- 56", None, "c"),
    (8, "word " * 30_000, "en", None), (9, "Élan ÜBER Straße İstanbul ΑΣ", None, "a"), (10, "x", "de", "c"),
]


@pytest.fixture(scope="session")
def documents(spark):
    """Small made-up documents: copies, nulls, blanks, one very long text, and columns that operators also use."""
    return spark.createDataFrame([(*r, 1, "kept") for r in ROWS],
                                 "doc_id long, text string, lang string, source string, size int, bits string").repartition(3)


@pytest.fixture(scope="session")
def nothing(documents):
    return documents.limit(0)
