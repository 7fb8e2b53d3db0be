import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from linkloom.queries.catalog import all_queries
from linkloom.session import build_session
from linkloom.sources.scratch import scratch_scope
from tests import odd_wiki

# A large UTC offset and daylight saving time expose any dependence on the session time zone.
TIME_ZONE = "Pacific/Auckland"


@pytest.fixture(scope="session")
def session():
    spark = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.log.level": "ERROR",
            "spark.sql.session.timeZone": TIME_ZONE,
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    yield spark
    spark.stop()


@pytest.fixture
def spark(session):
    with scratch_scope(session):
        yield session


@pytest.fixture
def scattered(spark):
    """Return a session that mimics large-scale execution by disabling auto broadcast joins and partition coalescing."""
    new_session = spark.newSession()
    new_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    new_session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    new_session.conf.set("spark.sql.shuffle.partitions", "5")
    return new_session


@pytest.fixture(scope="session")
def wikis(tmp_path_factory) -> dict[str, str]:
    """Return the table directories of a generated wiki, a small edge-case wiki and an empty wiki."""
    return {
        "generated": os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"),
        "odd": odd_wiki.write(
            odd_wiki.generate_tables(), tmp_path_factory.mktemp("odd")
        ),
        "empty": odd_wiki.write({}, tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(scope="module")
def query_results(request, session, wikis):
    """Run the queries needed by the module's selected tests. They are small, so several run concurrently."""

    def run_query(name: str, wiki: str):
        with scratch_scope(session):
            return all_queries()[name](session, wikis[wiki]).toArrow()

    selected_params = (
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    )
    query_keys = dict.fromkeys(
        (params["name"], params["wiki"]) for params in selected_params
    )
    pool = ThreadPoolExecutor(6)
    yield {key: pool.submit(run_query, *key) for key in query_keys}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(query_results, name, wiki):
    """Return the result of query ``name`` on ``wiki`` as an Arrow table."""
    return query_results[name, wiki].result()


@pytest.fixture
def tables_dir(wikis, wiki) -> str:
    return wikis[wiki]
