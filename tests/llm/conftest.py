import pytest

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint, key string, spans int"


@pytest.fixture()
def documents(spark):
    """Makes a table of documents from (doc_id, text), with further columns whose names operators use inside."""

    def make(*rows):
        full = [(doc_id, text, "en", None, len(text or ""), "own", 1) for doc_id, text in rows]
        return spark.createDataFrame(full, DOCUMENTS)

    return make
