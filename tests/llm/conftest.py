import pytest

from crowdtone.operators import joins
from tests.llm.corpus import (
    get_test_data_dir,
    make_edge_case_documents,
    write_documents,
    stored,
)
from tests.support import setting


@pytest.fixture(scope="session")
def corpus_dir(tmp_path_factory) -> str:
    """Write a corpus of realistic and edge-case documents and return its directory."""
    realistic_rows = [
        row | {"doc_id": row["doc_id"] + 100}
        for row in stored(get_test_data_dir("sf0.001"))
    ]
    return write_documents(
        tmp_path_factory.mktemp("corpus"), realistic_rows + make_edge_case_documents()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_documents(tmp_path_factory.mktemp("no-documents"), [])


@pytest.fixture
def no_broadcasts(spark, monkeypatch):
    """Disable broadcast joins to exercise the code paths for large tables."""
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 0)
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        yield
