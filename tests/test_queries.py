"""Tests for built-in queries against their reference SQL on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pyarrow as pa
import pytest

from matweave.queries import products
from matweave.queries.catalog import all_queries, get_query_sql
from tests import awkward
from tests.support import assert_same_rows, dataset, run_sql, write_dataset

WITH_SQL = [name for name in all_queries() if get_query_sql(name)]
WITHOUT_SQL = [
    name for name in all_queries() if name not in (*WITH_SQL, "auto_product")
]


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    return {
        "sample": dataset("sf0.001"),
        "awkward": write_dataset(
            tmp_path_factory.mktemp("awkward"), **awkward.tables()
        ),
        "empty": write_dataset(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(scope="module")
def results(spark, folders, request):
    """Yield futures for the selected tests' queries, run concurrently as small tables underutilize Spark."""

    def run_query(name: str, kind: str):
        return all_queries()[name](spark, folders[kind]).toArrow()

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    query_keys = dict.fromkeys(
        (params["name"], params["kind"]) for params in selected_params
    )
    with ThreadPoolExecutor(4) as pool:
        yield {key: pool.submit(run_query, *key) for key in query_keys}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("kind", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("name", WITH_SQL)
def test_query_matches_reference_sql(folders, results, name, kind):
    assert_same_rows(
        results[name, kind].result(), run_sql(folders[kind], get_query_sql(name))
    )


@pytest.mark.parametrize("kind", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("name", ["auto_product"])
def test_auto_product_metrics_match_reference_sql(folders, results, name, kind):
    result = results[name, kind].result()
    assert set(result["method"].to_pylist()) <= {"naive", "broadcast", "block"}
    expected = run_sql(folders[kind], products.AUTO_PRODUCT_FIGURES_SQL)
    assert_same_rows(result.drop_columns("method"), expected)


@pytest.mark.parametrize("kind", ["awkward", "empty"])
@pytest.mark.parametrize("name", WITHOUT_SQL)
def test_query_without_sql_handles_edge_case_and_empty_tables(results, name, kind):
    result = results[name, kind].result()
    assert (result.num_rows == 0) == (kind == "empty")
    for column in result.columns:
        if pa.types.is_floating(column.type):
            assert np.isfinite(column).all()
