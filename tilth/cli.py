"""Command-line interface for running any analysis or job by name."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame

from tilth.cleaning import exports, profiling, rehearsal, validation
from tilth.jobs import (
    bi_model,
    incremental,
    intake,
    landing,
    publishing,
    reconciliation,
    refresh,
    upserts,
    warehouse,
)
from tilth.learning import clusters, forecast, nutrients, predictions
from tilth.measures import reports, requests
from tilth.model.calendar import CALENDAR, Calendar
from tilth.plans import (
    attribution,
    customers,
    dashboard,
    fleet,
    launch,
    sales,
    support,
    telemetry,
    traffic,
)
from tilth.session import build_session
from tilth.streaming import sales as sales_streams
from tilth.streaming import support as support_streams
from tilth.streaming import telemetry as telemetry_streams
from tilth.streaming.runner import AVAILABLE_NOW, Pace

Command = Callable[..., DataFrame]

COMMANDS: tuple[Command, ...] = (
    refresh.full_refresh,
    bi_model.bi_model_refresh,
    incremental.telemetry_incremental_refresh,
    intake.export_intake_run,
    intake.export_merge_refresh,
    landing.export_csv_landing,
    landing.workbook_ingest,
    publishing.dashboard_publish,
    publishing.eda_kpi_summary,
    publishing.export_cleaning_run,
    publishing.report_pages_refresh,
    publishing.star_csv_publish,
    publishing.support_page_refresh,
    reconciliation.kpi_reconciliation,
    upserts.customer_upsert,
    upserts.sales_upsert,
    upserts.traffic_upsert,
    warehouse.analyst_sql_run,
    warehouse.inferred_csv_load,
    warehouse.warehouse_load,
    exports.approx_median_fill,
    exports.clean_customers_export,
    exports.clean_sales_export,
    exports.clean_traffic_export,
    exports.customer_dimension_build,
    profiling.column_length_profile,
    profiling.export_type_inference,
    rehearsal.cleaning_rehearsal,
    rehearsal.defect_injection,
    rehearsal.rehearsal_exports_publish,
    validation.alert_reclassification,
    validation.nutrient_masking,
    validation.order_amount_audit,
    validation.sensor_range_validation,
    attribution.conversion_lift_interval,
    attribution.launch_effect_regression,
    attribution.mix_adjusted_conversion_lift,
    customers.acquisition_efficiency,
    customers.cohort_retention,
    customers.customer_360,
    customers.segment_value,
    customers.signup_cohorts,
    customers.weighted_division_assignment,
    dashboard.channel_summary,
    dashboard.division_summary,
    dashboard.kpi_cards,
    dashboard.monthly_trend,
    dashboard.product_summary,
    dashboard.ticket_summary,
    fleet.battery_drain_rates,
    fleet.deployment_coverage,
    fleet.device_deployments,
    fleet.device_reporting_gaps,
    fleet.reading_schedule,
    launch.daily_conversion_means,
    launch.launch_impact,
    launch.period_lift,
    launch.period_summary,
    launch.welch_test_by_division,
    sales.device_unit_mix,
    sales.monthly_revenue_growth,
    sales.order_sample,
    sales.order_surrogate_keys,
    sales.product_mix,
    sales.regional_sales,
    sales.revenue_by_division,
    sales.sensor_units_shipped,
    sales.top_districts,
    support.onboarding_impact,
    support.recurring_tickets,
    support.resolution_by_category,
    support.support_sla,
    support.ticket_latest_reading,
    telemetry.alert_type_mix,
    telemetry.approx_active_devices,
    telemetry.approx_sensor_percentiles,
    telemetry.device_health,
    telemetry.soil_ph_outliers,
    telemetry.telemetry_monthly,
    traffic.calendar_dimension,
    traffic.monthly_traffic,
    traffic.traffic_dense_grid,
    reports.customer_value_slices,
    reports.district_revenue_rank,
    reports.division_revenue_map,
    reports.executive_cards,
    reports.launch_measures,
    reports.measure_cube,
    reports.sliced_measures,
    reports.soil_trend,
    reports.support_overview,
    reports.time_intelligence,
    requests.adhoc_measure_query,
    sales_streams.stream_sales_cards,
    support_streams.stream_tickets_after_alerts,
    telemetry_streams.stream_alert_episodes,
    telemetry_streams.stream_device_status,
    telemetry_streams.stream_telemetry_ingest,
    telemetry_streams.stream_weekly_alerts,
    clusters.soil_profile_clusters,
    forecast.daily_sessions_forecast,
    nutrients.nutrient_estimation,
    predictions.low_csat_prediction,
    predictions.next_alert_prediction,
)


class _Pairs(argparse.Action):
    """Collect ``NAME=VALUE`` arguments into a dict, rejecting duplicate names."""

    def __call__(
        self,
        parser: argparse.ArgumentParser,
        namespace: argparse.Namespace,
        values: Any,
        *_: Any,
    ) -> None:
        pairs = getattr(namespace, self.dest, None) or {}
        for arg in values:
            name, separator, value = arg.partition("=")
            if not separator or name in pairs:
                parser.error(
                    f"{name} is given twice"
                    if separator
                    else f"expected NAME=VALUE, not {arg}"
                )
            pairs[name] = json.loads(value) if value.startswith("[") else value
        setattr(namespace, self.dest, pairs)


def _add_options(parser: argparse.ArgumentParser, command: Command) -> None:
    """Add CLI arguments based on the command function's signature."""
    parser.add_argument("source", help="the input folder")
    for name, parameter in list(inspect.signature(command).parameters.items())[2:]:
        flag, default = f"--{name.replace('_', '-')}", parameter.default
        if name == "out":
            parser.add_argument(
                "out", help="the folder under which the job keeps its outputs"
            )
        elif name == "calendar":
            for date_field in ("start", "end", "cutover"):
                options = {
                    "type": date.fromisoformat,
                    "default": getattr(CALENDAR, date_field),
                }
                parser.add_argument(
                    f"--{date_field}",
                    **options,
                    help=f"the calendar's {date_field} (%(default)s)",
                )
        elif name == "pace":
            parser.add_argument(
                "--files-per-batch",
                type=int,
                default=AVAILABLE_NOW.files_per_batch,
                help="(%(default)s)",
            )
            parser.add_argument(
                "--interval",
                help='keep running, with a batch this often, such as "1 minute"',
            )
        elif name == "filters":
            parser.add_argument(
                flag,
                nargs="+",
                action=_Pairs,
                help="TABLE.COLUMN=VALUE, or a JSON list of values",
            )
        elif name == "aliases":
            parser.add_argument(
                flag,
                nargs="*",
                action=_Pairs,
                default=argparse.SUPPRESS,
                help="ALIAS=CHANNEL",
            )
        elif name == "script":
            parser.add_argument(
                flag,
                type=lambda path: Path(path).read_text("utf-8"),
                help="a SQL file to run instead",
            )
        elif isinstance(default, tuple) and all(
            isinstance(item, str) for item in default
        ):
            parser.add_argument(
                flag, nargs="*", default=default, help=f"({', '.join(default)})"
            )
        elif isinstance(default, int | float | str | date):
            arg_type = (
                date.fromisoformat if isinstance(default, date) else type(default)
            )
            parser.add_argument(
                flag, type=arg_type, default=default, help="(%(default)s)"
            )
    parser.add_argument(
        "--save",
        metavar="FOLDER",
        help="write the whole result to a new Parquet folder",
    )
    parser.add_argument(
        "--show",
        type=int,
        default=50,
        metavar="ROWS",
        help="rows to print otherwise (%(default)s)",
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tilth", description="Analyses and jobs for a soil-sensor business."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        description = inspect.getdoc(command)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            command.__name__, help=summary, description=description
        )
        subparser.set_defaults(command=command)
        _add_options(subparser, command)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, and print or save its result."""
    options = vars(_build_parser().parse_args(argv))
    command, save_path, num_rows = (
        options.pop(name) for name in ("command", "save", "show")
    )
    if "cutover" in options:
        options["calendar"] = Calendar(
            *(options.pop(date_field) for date_field in ("start", "end", "cutover"))
        )
    if "interval" in options:
        options["pace"] = Pace(options.pop("files_per_batch"), options.pop("interval"))

    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tilth").setLevel(logging.INFO)
    result_df = command(build_session(), **options)
    if save_path:
        result_df.write.parquet(save_path)
    else:
        result_df.show(num_rows, truncate=60)
