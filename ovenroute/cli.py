"""Command-line interface: ``python -m ovenroute <query> <data_dir> [options]``."""

import argparse
import inspect
import re
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from decimal import Decimal

from ovenroute.operators.scenarios import Scenario
from ovenroute.queries import all_queries
from ovenroute.session import build_session


def amount(text: str) -> Decimal:
    if not re.fullmatch(r"[0-9]+(\.[0-9]+)?", text):
        raise ValueError(text)
    return Decimal(text)


def scenario_list(text: str) -> list[Scenario]:
    return [
        Scenario(
            name,
            amount(km_rate),
            amount(extra_fee),
            date.fromisoformat(anchor),
            int(top),
        )
        for name, km_rate, extra_fee, anchor, top in (
            entry.split(",") for entry in text.split(";")
        )
    ]


def name_list(text: str) -> dict[int, str]:
    return {
        int(pizza_id): name
        for pizza_id, name in (entry.split("=", 1) for entry in text.split(";"))
    }


# Maps each optional query parameter to its parser and help text.
_OPTIONS = {
    "output_dir": (
        str,
        "folder for the job's tables; give it again to resume or update them",
    ),
    "catalog_namespace": (str, "also publish the tables to SQL users under this name"),
    "batches": (int, "number of steps in which the new rows are taken in"),
    "id_range_width": (
        int,
        "order ids in a stored folder: about the new orders of one batch",
    ),
    "state_partitions": (
        int,
        "partitions of the stream's state; fixed by its first run",
    ),
    "km_rate": (amount, "a courier's pay for a kilometre"),
    "extra_fee": (amount, "the charge for one extra topping"),
    "anchor": (date.fromisoformat, "any day, as yyyy-MM-dd, on which a week starts"),
    "top": (int, "number of orders to list"),
    "scenarios": (
        scenario_list,
        "name,km rate,extra fee,anchor,top; several with ; between",
    ),
    "display_names": (name_list, "pizza id=name; several with ; between"),
    "next_week": (
        date.fromisoformat,
        "first day, as yyyy-MM-dd, of the week to forecast",
    ),
    "cutoff": (
        date.fromisoformat,
        "first day, as yyyy-MM-dd, that the model does not learn from",
    ),
}


def build_parser(queries: Mapping[str, Callable]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "ovenroute", description="Order and delivery analytics."
    )
    subparsers = parser.add_subparsers(dest="query", required=True, metavar="query")
    for name, query in queries.items():
        summary = inspect.getdoc(query)
        subparser = subparsers.add_parser(
            name, help=summary.replace("%", "%%"), description=summary
        )
        subparser.add_argument(
            "data_dir", help="folder with the source tables as <table>.parquet"
        )
        for parameter in list(inspect.signature(query).parameters.values())[2:]:
            arg_type, help_text = _OPTIONS[parameter.name]
            flag = "--" + parameter.name.replace("_", "-")
            subparser.add_argument(
                flag, type=arg_type, default=parameter.default, help=help_text
            )
        subparser.add_argument(
            "--save", metavar="FOLDER", help="write the result to a new folder"
        )
        subparser.add_argument(
            "--format", default="parquet", help="Spark format used by --save"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="rows to print without --save"
        )
    return parser


def main(
    argv: Sequence[str] | None = None, queries: Mapping[str, Callable] | None = None
) -> None:
    queries = queries or all_queries()
    args = build_parser(queries).parse_args(argv)
    options = {name: value for name, value in vars(args).items() if name in _OPTIONS}
    result_df = queries[args.query](build_session(), args.data_dir, **options)
    if args.save:
        result_df.write.format(args.format).option("header", True).save(args.save)
    else:
        result_df.show(args.show, truncate=False)
