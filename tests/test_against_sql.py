"""Check that every query expressible in SQL returns the same rows as its reference SQL statement."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from importlib.resources import files

import pytest

from lanewise.queries import all_queries, sql
from tests.building import LabBuilder
from tests.comparing import assert_same_rows, connect

QUERIES = all_queries()

# Maps a query name to its SQL statement name where the two differ.
STATEMENT_NAME_OVERRIDES = {
    "catalog_snapshot": "catalog_profile",
    "library_qc_upsert": "library_qc_changes",
    "storage_inventory_upsert": "storage_inventory",
    "stream_export_requests": "export_demand",
    "stream_manifest_plans": "transfer_plan",
}


def get_statement_name(query: str) -> str:
    return STATEMENT_NAME_OVERRIDES.get(query, query.removeprefix("stream_"))


QUERIES_WITH_SQL = [
    query
    for query in QUERIES
    if files(sql).joinpath(f"{get_statement_name(query)}.sql").is_file()
]


@pytest.fixture(scope="module")
def folders(data_dir, untidy_folder, tmp_path_factory) -> dict[str, str]:
    empty_folder = LabBuilder().write(tmp_path_factory.mktemp("empty"))
    return {
        "sample": f"{data_dir}/sf0.01",
        "untidy": untidy_folder,
        "empty": empty_folder,
    }


@pytest.fixture(scope="module")
def results(request, spark, folders) -> Iterator[dict[tuple[str, str], Future]]:
    """Map each selected case to a future of its columns and rows. Queries run concurrently, as small ones leave most cores idle."""

    def run_query(tables: str, query: str) -> tuple[list[str], list]:
        session = spark.newSession()
        # Disable coalescing for the untidy dataset so it spans all partitions, as large tables would.
        session.conf.set(
            "spark.sql.adaptive.coalescePartitions.enabled", tables != "untidy"
        )
        result_df = QUERIES[query](session, folders[tables])
        return result_df.columns, result_df.collect()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["tables"], case["query"]): pool.submit(run_query, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "untidy"])
@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(results, folders, tables, query):
    columns, rows = results[tables, query].result()
    expected = connect(folders[tables]).sql(
        sql.build_statement(get_statement_name(query))
    )
    assert rows and columns == expected.columns
    assert_same_rows(rows, expected.fetchall())


@pytest.mark.parametrize("tables", ["empty"])
@pytest.mark.parametrize("query", QUERIES)
def test_empty_input_returns_no_rows_or_zero_counts(results, tables, query):
    _, rows = results[tables, query].result()
    assert len(rows) == {"catalog_broken_links": 11, "catalog_snapshot": 69}.get(
        query, 0
    )
    assert all(row.n_rows == 0 for row in rows)


def test_only_queries_without_unique_exact_result_lack_reference_sql():
    assert set(QUERIES) - set(QUERIES_WITH_SQL) == {
        "approx_distinct_libraries",
        "approx_quality_quantiles",
        "lane_quality_clusters",
        "qc_failure_model",
        "qc_review_sample",
        "run_yield_model",
        "top_up_lane_plan",
        "transfer_batches",
    }
