import pytest
from pyspark.sql import functions as F

# Texts made up for the tests: prose, repeats, odd white space, marks, and nothing at all.
PROSE = " ".join(f"word{i % 37} of{i % 11} the{i % 5} tale{i}" for i in range(40))
TEXTS = [PROSE, PROSE, "intro " + PROSE + " outro", None, "", " \n\t ", "a" * 300, "ab" * 200, "one two three",
         "ONE two three", "é́ 日本語 ▁mark  two  spaces\n\nlines\x0b end", "x " * 400, PROSE[:200] + "\n" + PROSE[50:500]]


@pytest.fixture(scope="session")
def documents(spark):
    """Rows with a missing id, a repeated row, and extra columns whose names operators use themselves."""
    rows = [(i, t, "s", 1) for i, t in enumerate(TEXTS)] + [(None, PROSE, "s", 1), (8, "one two three", "s", 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, kept string, fingerprint int").repartition(3)


@pytest.fixture(scope="session")
def no_documents(documents):
    return documents.where(F.lit(False))
