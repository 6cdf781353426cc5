import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def documents(spark):
    """Builds a documents table from texts; ids count from 0 unless given as pairs."""

    def build(texts, source="a", lang=None):
        rows = [t if isinstance(t, tuple) else (i, t) for i, t in enumerate(texts)]
        return spark.createDataFrame([(i, t, lang, source, None) for i, t in rows], DOCUMENTS)

    return build
