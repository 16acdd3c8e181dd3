import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from crowdtone.plans.catalog import QUERIES
from crowdtone.scoring.lexicon import LexiconBackend
from crowdtone.session import build_session
from tests.awkward_tables import generate_edge_case_tables
from tests.samples import GAZETTEER, LEXICON, make_df, write_input_tables
from tests.support import records


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "3",
        # Use a zone with DST and a half-hour offset to expose any session time zone dependence.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def folders(tmp_path_factory) -> dict[str, str]:
    """Return the input directories for the realistic, edge-case and empty datasets."""
    return {
        "realistic": str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01"),
        "awkward": write_input_tables(
            tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
        ),
        "empty": write_input_tables(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture
def data_dir(folders, tables) -> str:
    return folders[tables]


@pytest.fixture(scope="session")
def query_runs(request, spark, folders):
    """Run the queries that the selected tests are parametrized with concurrently, once each.

    Planning dominates query time on small tables, so this speeds up the suite considerably.
    """

    def run_query(query: str, tables: str) -> list[dict]:
        return records(QUERIES[query](spark, folders[tables]))

    tests = [item for item in request.session.items if "result" in item.fixturenames]
    test_params = [test.callspec.params for test in tests]
    run_keys = dict.fromkeys(
        (params["query"], params["tables"]) for params in test_params
    )
    with ThreadPoolExecutor(5) as pool:
        return {key: pool.submit(run_query, *key) for key in run_keys}


@pytest.fixture
def result(query_runs, query, tables) -> list[dict]:
    """Return the rows produced by running the test's ``query`` on its ``tables``."""
    return query_runs[query, tables].result()


@pytest.fixture(scope="session")
def word_lists(spark) -> LexiconBackend:
    return LexiconBackend(
        make_df(spark, "lexicon", LEXICON), make_df(spark, "gazetteer", GAZETTEER)
    )
