import pytest


@pytest.fixture
def texts(spark):
    """Turn ``{id: text}`` or ``[(id, text)]`` into a table with columns that clash with internal names."""
    def make(rows):
        rows = list(rows.items()) if isinstance(rows, dict) else rows
        return spark.createDataFrame([(i, t, "x", 0, "y") for i, t in rows],
                                     "doc_id long, text string, source string, id int, text_key string")
    return make
