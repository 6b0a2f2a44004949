"""Tests for the command-line interface."""

import pytest

from tilth.cli import COMMANDS, main


def test_help_lists_every_command(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(command.__name__ in help_text for command in COMMANDS)


def test_function_parameters_are_exposed_as_options(spark, tiny, out):
    main(["top_districts", tiny, "--count", "3", "--save", out])
    assert spark.read.parquet(out).count() == 3


def test_calendar_date_range_is_configurable(spark, tiny, out):
    main(
        [
            "calendar_dimension",
            tiny,
            out,
            "--start",
            "2025-03-01",
            "--end",
            "2025-03-10",
        ]
    )
    assert spark.read.parquet(f"{out}/dim_date").count() == 10


def test_adhoc_query_accepts_measures_and_filters(spark, tiny, out):
    query_args = ["--measures", "total_orders", "--by", "dim_date.quarter"]
    filter_args = ["--filters", "dim_date.year=2025", 'dim_date.quarter=["Q3", "Q4"]']
    main(["adhoc_measure_query", tiny, *query_args, *filter_args, "--save", out])
    assert sorted(row.quarter for row in spark.read.parquet(out).collect()) == [
        "Q3",
        "Q4",
    ]


def test_rejects_multiple_filters_on_same_attribute(tiny, capsys):
    with pytest.raises(SystemExit):
        main(
            [
                "adhoc_measure_query",
                tiny,
                "--filters",
                "dim_date.year=2025",
                "--filters",
                "dim_date.year=2026",
            ]
        )
    assert "dim_date.year is given twice" in capsys.readouterr().err


def test_channel_aliases_are_configurable(spark, tiny, out):
    main(["clean_traffic_export", tiny, "--aliases", "Poster QR=Print", "--save", out])
    assert {row.channel for row in spark.read.parquet(out).collect()} & {
        "Poster QR",
        "Print",
    } == {"Print"}


def test_stream_stops_after_processing_available_data(spark, tiny, out, capsys):
    main(["stream_sales_cards", tiny, out, "--files-per-batch", "1", "--show", "1"])
    assert "revenue_bdt" in capsys.readouterr().out
