"""Tests for the command-line interface."""

from datetime import date
from decimal import Decimal

import pytest

from ovenroute.cli import main
from ovenroute.queries import all_queries
from tests.comparing import collect_sorted_rows
from tests.made_up import line, run


def test_help_lists_every_query(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in all_queries())


def test_report_is_printed_to_stdout(tables, capsys):
    main(["volume_by_weekday", tables(customer_orders=[line(1)]).folder])
    assert "Wednesday" in capsys.readouterr().out


def test_job_writes_table_and_saves_result(spark, tables, namespace, tmp_path):
    dataset = tables(runner_orders=[run(1)], ratings=[(1, 4)])
    save_path = str(tmp_path / "saved")
    options = [
        "--output-dir",
        namespace.folder,
        "--save",
        save_path,
        "--format",
        "json",
    ]
    main(["order_ratings", dataset.folder, *options])
    assert (
        collect_sorted_rows(namespace.read("order_ratings"))
        == collect_sorted_rows(spark.read.json(save_path))
        == [(1, 4)]
    )


@pytest.mark.parametrize(
    "command, column, expected",
    [
        ("net_profit --km-rate 2", "total_paid_to_runners", [20]),
        ("revenue_with_extras --extra-fee 0.25", "total_earned", [Decimal("20.5")]),
        ("largest_delivered_order --top 2", "order_id", [1, 2]),
        ("weekly_signups --anchor 2021-01-04", "week_start", [date(2021, 5, 31)]),
        ("order_receipts --display-names 1=Big;9=None", "orderitem", ["Big", "Big"]),
        ("order_item_labels --display-names 1=Big", "pizza_name", ["Plain", "Plain"]),
        ("order_item_labels --display-names 1=Big", "orderitem", ["Big", "Big"]),
        ("weekly_scenario_report --scenarios a,3,2.5,2021-01-01,2", "loss_runs", [1]),
        ("refresh_runner_pay --id-range-width 2 --km-rate 1", "pay", [10]),
    ],
)
def test_options_override_business_parameters(
    spark, tables, tmp_path, command, column, expected
):
    dataset = tables(
        customer_orders=[line(1, extras="1, 2"), line(2)],
        runner_orders=[run(1), run(2)],
        runners=[(1, date(2021, 6, 2))],
        pizza_names=[(1, "Plain")],
        pizza_prices=[(1, "veg", Decimal(10))],
    )
    main([*command.split(), dataset.folder, "--save", str(tmp_path / "saved")])
    result_df = spark.read.parquet(str(tmp_path / "saved"))
    assert [
        value for (value,) in collect_sorted_rows(result_df.select(column))
    ] == expected
