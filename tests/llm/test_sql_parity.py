"""Tests that text jobs with exact results match their reference SQL queries."""

import duckdb
import pyarrow as pa
import pytest

from furrow.llm import jobs, jobs_sql
from furrow.llm.corpus import TABLE_SCHEMAS
from tests.comparison import assert_same_rows

SQL_BY_JOB = {
    jobs.top_products: jobs_sql.TOP_PRODUCTS_SQL,
    jobs.benchmark_contamination: jobs_sql.BENCHMARK_CONTAMINATION_SQL,
    jobs.jaccard_components: jobs_sql.JACCARD_COMPONENTS_SQL,
}


@pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(spark, data_dir, job):
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        assert_same_rows(
            job(spark, data_dir), pa.table(connection.sql(SQL_BY_JOB[job]))
        )
