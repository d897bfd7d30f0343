"""Check that every analysis with a SQL equivalent returns the same rows in Spark and DuckDB, including edge cases."""

import math
import random
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.compare import assert_same_rows, connect_duckdb
from tripmesh.queries import sql
from tripmesh.queries.catalog import list_analyses
from tripmesh.schemas import COORDINATE_COLUMNS
from tripmesh.sources.tables import TABLE_SCHEMAS

ANALYSES_WITH_SQL = [name for name in sql.names() if name in list_analyses()]

# Synthetic values that are deliberately extreme or corrupted.
EDGE_CASE_VALUES = {
    **dict.fromkeys(
        COORDINATE_COLUMNS, [None, math.nan, math.inf, 0.0, -0.0, 90.0, -180.0, 1e300]
    ),
    "leg_id": [None, 7, 7, 7, -(2**63), 2**63 - 1],
    "start_time": [
        None,
        " ",
        'a,"b"\r\nc',
        "1969-12-31 23:59:59.5",
        "2022-03-13 02:30:00",
        "2022-03-09 10:00:60",
    ],
    "centroidid": [None, 0, -5, 7, 2**63 - 1],
    "centroidid_o": ["+7", "-0.00", "7.", ".0", "1e3", "9" * 25],
}


@pytest.fixture(scope="module")
def odd_dir(data_dir, tmp_path_factory):
    """Copy the dataset, replacing about 3% of the values in selected columns with edge cases."""
    output_dir = tmp_path_factory.mktemp("odd")
    rng = random.Random(0)
    for name in TABLE_SCHEMAS:
        source_table = pq.read_table(f"{data_dir}/{name}.parquet")
        columns = source_table.to_pydict()
        for column in (column for column in EDGE_CASE_VALUES if column in columns):
            columns[column] = [
                rng.choice(EDGE_CASE_VALUES[column]) if rng.random() < 0.03 else v
                for v in columns[column]
            ]
        pq.write_table(
            pa.table(columns, source_table.schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


@pytest.fixture(scope="module")
def results(request, spark, odd_dir):
    """Yield a future per selected analysis. They run concurrently because each mostly waits on small Spark jobs."""
    selected = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(
                lambda name: list_analyses()[name](spark, odd_dir).toArrow(), name
            )
            for name in selected
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", ANALYSES_WITH_SQL)
def test_analysis_matches_duckdb(name, results, odd_dir):
    actual = results[name].result()
    expected = connect_duckdb(odd_dir).sql(sql.build_statement(name)).to_arrow_table()
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_same_rows(actual, expected)
