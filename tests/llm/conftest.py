"""Small document tables with every kind of odd row."""

import pytest

PROSE = ("Rain fell over the harbour while the last ferry turned slowly against the tide and the gulls "
         "settled on the empty quay. Nobody on deck noticed that the light on the northern pier had gone out, "
         "nor that a small boat without lamps was drifting across the narrow channel towards them in the dark. ")


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Nulls in every column, empty and blank texts, repeated rows and ids, a long text and a column named like an output."""
    rows = [
        (1, PROSE, "en", "a", 5, "x"), (1, PROSE, "en", "a", 5, "x"), (1, PROSE + "again", None, "a", None, "x"),
        (2, None, "en", None, None, None), (3, "", "en", "b", 0, "x"), (4, " \t\n ", "de", "b", 4, "x"),
        (None, PROSE, None, None, None, None), (5, "word " * 60_000, "en", "b", 300_000, "x"),
        (6, "é▁  ß", "fr", "c", 6, "x"), (7, "one", "es", "c", 3, "x"), (8, PROSE.upper(), "en", "a", 9, "x"),
    ]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, n_words string")


@pytest.fixture(scope="session")
def folders(odd_docs, tmp_path_factory):
    """Folders with that table, and with an empty one."""
    out = []
    for name, docs in (("odd", odd_docs), ("empty", odd_docs.limit(0))):
        path = tmp_path_factory.mktemp(name)
        docs.write.parquet(f"{path}/documents.parquet")
        docs.selectExpr("doc_id", "1 as quality", "0 as toxic").write.parquet(f"{path}/labels.parquet")
        out.append(str(path))
    return out
