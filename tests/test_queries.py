"""Tests every query against its SQL or brute-force reference on sample, edge-case and empty datasets."""

import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

from ranktide.cli import all_queries
from tests import expectations
from tests.comparing import assert_tables_equal, run_sql, arrow_to_sorted_rows

QUERIES = all_queries()
QUERIES_NEEDING_MORE_DATA = (
    "link_communities",
    "spam_page_classifier",
    "rank_estimator",
    "link_suggestions",
    "walk_rank_estimate",
    "approx_personal_ranks",
    "cocited_pages",
    "core_numbers",
)
CASES = [
    (dataset, name) for dataset in ("sample", "awkward", "empty") for name in QUERIES
]
CASES += [("larger", name) for name in QUERIES_NEEDING_MORE_DATA]


@pytest.fixture(scope="module")
def datasets(spark, skewed_spark, data_root, awkward_dir, empty_dir):
    return {
        "sample": (spark, str(data_root / "sf0.001")),
        "larger": (spark, str(data_root / "sf0.01")),
        "awkward": (skewed_spark, awkward_dir),
        "empty": (spark, empty_dir),
    }


@pytest.fixture(scope="module")
def results(request, datasets):
    """Yield futures for the selected cases, run concurrently because a query on tiny tables uses only one core."""

    def run_query(dataset, name):
        spark, data_dir = datasets[dataset]
        result_df = QUERIES[name](spark, data_dir)
        assert result_df.sparkSession is spark
        return result_df.toArrow()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.function is test_query
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        (case["dataset"], case["name"]): pool.submit(run_query, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("dataset", "name"), CASES)
def test_query(datasets, results, dataset, name):
    _, data_dir = datasets[dataset]
    result = results[dataset, name].result()
    sql = getattr(inspect.getmodule(QUERIES[name]), f"{name.upper()}_SQL", None)
    if sql:
        assert_tables_equal(result, run_sql(sql, data_dir))
    else:
        getattr(expectations, name)(
            arrow_to_sorted_rows(result), expectations.InMemoryTables(data_dir)
        )
