"""Resumable job that runs the reporting pipeline end to end."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tilth.jobs.publishing import (
    dashboard_publish,
    eda_kpi_summary,
    export_cleaning_run,
    star_csv_publish,
)
from tilth.jobs.warehouse import (
    DATABASE,
    analyst_sql_run,
    attach_warehouse,
    warehouse_load,
)
from tilth.model.calendar import CALENDAR, Calendar
from tilth.model.schemas import EXPORT_SCHEMAS, STORED_STAR_TABLES
from tilth.sources.files import (
    create_json_atomically,
    list_names,
    qualify_path,
    read_json,
)
from tilth.sources.scratch import new_scratch_path
from tilth.sources.tables import Source, validate_schemas, literal_table

log = logging.getLogger(__name__)


def _resume_or_create_run(
    spark: SparkSession, journal: str, inputs: dict[str, str], last_stage: str
) -> str:
    """Return the latest run's directory if it is incomplete and has the same inputs, otherwise create a new one."""
    run_ids = list_names(spark, journal)
    if run_ids:
        latest_run_dir = f"{journal}/{run_ids[-1]}"
        marker_files = list_names(spark, latest_run_dir)
        is_incomplete = (
            "inputs.json" in marker_files and f"{last_stage}.json" not in marker_files
        )
        if (
            is_incomplete
            and read_json(spark, f"{latest_run_dir}/inputs.json") == inputs
        ):
            return latest_run_dir
    run_dir = f"{journal}/{int(run_ids[-1]) + 1 if run_ids else 1:06d}"
    create_json_atomically(spark, f"{run_dir}/inputs.json", inputs)
    return run_dir


def full_refresh(
    spark: SparkSession,
    source: Source,
    out: str | None = None,
    database: str = DATABASE,
    calendar: Calendar = CALENDAR,
) -> DataFrame:
    """Publish the star schema, clean the exports, and build the KPI summary, warehouse, SQL results and dashboard.

    Each stage writes a completion marker under ``out/runs`` after all of its output and before the next stage starts.
    An interrupted run resumes at the first stage without a marker. After a completed run, the next one starts over.
    """
    out = out or new_scratch_path(spark, "refresh")
    validate_schemas(spark, source, [*STORED_STAR_TABLES, *EXPORT_SCHEMAS])
    star_path = f"{out}/star"
    warehouse_path = f"{out}/warehouse"

    def get_warehouse_tables() -> Source:
        return attach_warehouse(spark, warehouse_path, database)

    stages: dict[str, Callable[[], DataFrame]] = {
        "star_csv_publish": lambda: star_csv_publish(
            spark, source, star_path, calendar
        ),
        "export_cleaning_run": lambda: export_cleaning_run(
            spark, source, f"{out}/cleaned"
        ),
        "eda_kpi_summary": lambda: eda_kpi_summary(
            spark, star_path, f"{out}/headline", calendar
        ),
        "warehouse_load": lambda: warehouse_load(
            spark, star_path, warehouse_path, database
        ),
        "analyst_sql_run": lambda: analyst_sql_run(
            spark, get_warehouse_tables(), f"{out}/analyses", calendar=calendar
        ),
        "dashboard_publish": lambda: dashboard_publish(
            spark, get_warehouse_tables(), f"{out}/dashboard"
        ),
    }
    inputs = {
        "source": qualify_path(spark, source) if isinstance(source, str) else "tables",
        "calendar": repr(calendar),
    }
    run_dir = _resume_or_create_run(
        spark, f"{out}/runs", inputs, last_stage=list(stages)[-1]
    )

    marker_files = list_names(spark, run_dir)
    results = []
    for stage_no, (name, run_stage) in enumerate(stages.items(), 1):
        if f"{name}.json" in marker_files:
            log.info("stage %d, %s, is already done", stage_no, name)
        else:
            log.info("stage %d, %s, starts", stage_no, name)
            create_json_atomically(
                spark, f"{run_dir}/{name}.json", {"result_rows": run_stage().count()}
            )
        results.append(
            (stage_no, name, read_json(spark, f"{run_dir}/{name}.json")["result_rows"])
        )
    return literal_table(
        spark, results, "stage_no int, stage string, result_rows bigint"
    )
