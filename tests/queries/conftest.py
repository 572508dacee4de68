from concurrent.futures import ThreadPoolExecutor

import pytest

from airside.queries.catalog import named_queries


@pytest.fixture(scope="module")
def results(spark, request, data_dir):
    """Run the queries for the module's selected tests and return completed futures by query name.

    Queries run concurrently because a single small query leaves most cores idle.
    """
    query_names = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module and "results" in item.fixturenames
    }

    def run_query(name):
        return named_queries()[name](spark, data_dir).toArrow()

    with ThreadPoolExecutor(max_workers=6) as pool:
        return {name: pool.submit(run_query, name) for name in sorted(query_names)}
