"""Test task retries on the queries most sensitive to double counting or resampling after a mid-task failure."""

import pytest
from pyspark import TaskContext

from tests.support import assert_rows_equal
from tilth.cleaning.validation import nutrient_masking
from tilth.jobs.publishing import export_cleaning_run
from tilth.model.schemas import EXPORT_SCHEMAS, STORED_STAR_TABLES
from tilth.plans.sales import order_sample, order_surrogate_keys
from tilth.sources.tables import read_star_tables


def inject_first_attempt_failure(df):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("simulated loss of a task")

    return df.repartition(3, df.columns[0]).mapInArrow(fail_on_first_attempt, df.schema)


@pytest.mark.parametrize(
    ("query", "table"),
    [
        (order_surrogate_keys, "fact_sales"),
        (order_sample, "fact_sales"),
        (nutrient_masking, "fact_iot_readings"),
        (export_cleaning_run, "sales_export"),
    ],
)
def test_task_retries_do_not_change_results(spark, tiny, query, table):
    source = read_star_tables(spark, tiny, [*STORED_STAR_TABLES, *EXPORT_SCHEMAS])
    assert_rows_equal(
        query(spark, {**source, table: inject_first_attempt_failure(source[table])}),
        query(spark, source),
    )
