"""Check that every query with reference SQL matches the result of running that SQL in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from rainledger.queries.directory import discover_queries, get_reference_sql
from tests.support import assert_same_rows, run_sql, get_sample_dir, write_dataset

EXACT_QUERIES = {
    name: query
    for name, query in discover_queries().items()
    if get_reference_sql(query)
}
# Reports that return a fixed set of rows even when the input is empty.
FIXED_REPORTS = "catalog_audit dataset_summary feature_correlations merge_audit naive_baselines top_up_weekly".split()

CASES = [(name, dataset) for name in EXACT_QUERIES for dataset in ("sample", "awkward")]
CASES += [(name, "empty") for name in FIXED_REPORTS]


@pytest.fixture(scope="module")
def folders(awkward, tmp_path_factory):
    empty_dir = write_dataset(tmp_path_factory.mktemp("empty"), {})
    return {"sample": get_sample_dir("sf0.001"), "awkward": awkward, "empty": empty_dir}


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Yield futures for the selected cases. Queries run concurrently because planning time dominates on small data."""

    def run_query(name, dataset):
        return EXACT_QUERIES[name](spark, folders[dataset]).toArrow()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (case["name"], case["dataset"]): pool.submit(run_query, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "dataset"), CASES)
def test_query_matches_reference_sql(results, folders, name, dataset):
    expected = run_sql(get_reference_sql(EXACT_QUERIES[name]), folders[dataset])
    assert (
        expected.num_rows > 0 or dataset == "sample"
    ), "the case should exercise the query"
    assert_same_rows(results[name, dataset].result(), expected)
