import pytest

from worthline.llm import tables
from worthline.llm.queries import read_table


@pytest.fixture(scope="session")
def corpus(spark, small_data):
    """Return the document texts in the small dataset, ordered by ``doc_id``."""
    return [
        row.text for row in read_table(spark, small_data).orderBy("doc_id").collect()
    ]


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request, monkeypatch):
    """Run a test twice: with default settings and with broadcast joins disabled."""
    if request.param == "shuffled":
        request.getfixturevalue("as_if_huge")
        monkeypatch.setattr(tables, "MAX_BROADCAST_BYTES", -1)
