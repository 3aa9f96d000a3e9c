import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a table of documents from texts, numbered from 0, or from (doc_id, text) pairs."""
    def build(texts, schema="doc_id long, text string"):
        rows = [x if isinstance(x, tuple) else (i, x) for i, x in enumerate(texts)]
        return spark.createDataFrame(rows, schema).repartition(3)
    return build
