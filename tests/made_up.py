"""Small source tables for tests. All values, including the malformed ones, are synthetic."""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from ovenroute.sources.schemas import SOURCE_SCHEMAS

BASE_TIME = datetime(2021, 6, 2, 12)


def make_timestamp(minutes: float = 0, seconds: int = 0) -> datetime:
    """Return a timestamp offset from ``BASE_TIME`` (noon on Wednesday, 2 June 2021)."""
    return BASE_TIME + timedelta(minutes=minutes, seconds=seconds)


def line(
    order_id, customer=1, pizza=1, exclusions=None, extras=None, time=BASE_TIME
) -> tuple:
    return order_id, customer, pizza, exclusions, extras, time


def run(
    order_id,
    runner=1,
    pickup=make_timestamp(10),
    distance="5km",
    duration="20",
    cancellation=None,
) -> tuple:
    pickup = str(pickup) if isinstance(pickup, datetime) else pickup
    return order_id, runner, pickup, distance, duration, cancellation


def make_change(change_id, changed_at, record: tuple, operation="upsert") -> tuple:
    return change_id, record[0], operation, changed_at, *record[1:]


def make_deletion(change_id, changed_at, order_id) -> tuple:
    return make_change(
        change_id, changed_at, (order_id, None, None, None, None, None), "delete"
    )


def write_file(path: Path, table_name: str, rows: list[tuple]) -> None:
    schema = to_arrow_schema(SOURCE_SCHEMAS[table_name])
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema), path
    )


def write_tables(data_dir: Path, **rows: list[tuple]) -> str:
    """Write every source table to ``data_dir``. Tables not given in ``rows`` are written empty."""
    assert rows.keys() <= SOURCE_SCHEMAS.keys()
    for table_name in SOURCE_SCHEMAS:
        write_file(
            data_dir / f"{table_name}.parquet", table_name, rows.get(table_name, [])
        )
    return str(data_dir)


MENU_TABLES = {
    "pizza_names": [
        (1, "Harbour"),
        (2, "Meadow"),
        (3, "Meadow"),
        (4, "meadow "),
        (5, None),
        (6, "Ｚest"),
        (7, "🔥 Ember"),
        (8, ""),
        (9, "Never ordered"),
    ],
    "pizza_toppings": [
        (0, "Salt"),
        (1, "Olive"),
        (2, "Basil"),
        (3, "Leek, charred"),
        (4, "Olive"),
        (5, None),
        (6, "Épinard"),
        (7, ""),
        (14, 'Cook\'s "best" \\ ${x}'),
        (141, "🌶"),
        (555, "Never used"),
    ],
    "pizza_recipes": [
        (1, "1, 2, 3"),
        (2, "4,2,4, 99"),
        (3, "6"),
        (4, ""),
        (5, None),
        (6, " 14 ,,x, 5,7,"),
        (77, "1, 141"),
    ],
    "pizza_prices": [
        (1, "meat", Decimal("12.00")),
        (2, "veg", Decimal("10.00")),
        (3, "Veg", Decimal("9.99")),
        (4, None, Decimal("7.25")),
        (5, "meat", None),
        (7, "fish", Decimal("0.00")),
        (77, "veg", Decimal("3.01")),
    ],
}

_EDGE_CASE_LISTS = (
    *(
        "",
        " ",
        ",",
        "null",
        "none",
        "-3",
        "2.5",
        "3.999",
        "4 slices",
        "1; 2",
        "１",
        "1\n",
        "\t2",
    ),
    *(
        "07,00",
        "1,,x",
        " 14 , 1 ,",
        "2,2,2",
        "9" * 18,
        "9" * 19,
        "1,2,3,4,5,6,7,14,141,0," * 30,
    ),
)
_EDGE_CASE_NUMBERS = (
    *(
        None,
        "",
        " ",
        "null",
        "0",
        "0.004",
        "0.005km",
        "-2",
        ".8",
        "7.",
        "6,5 km",
        "\t3 KM",
        "５",
    ),
    *(
        "1 hr",
        "99999999.995",
        "0" * 45 + "7",
        "2.344" + "9" * 45,
        "1e3",
        "minmins",
        "3km\n",
        "3K㎞",
    ),
)
_EDGE_CASE_TIMES = (
    *(
        None,
        "",
        "null",
        "2022-02-30 10:00:00",
        "2022-03-01 24:00:00",
        "0000-00-00 00:00:00",
    ),
    *("2022-03-01", "2022-3-1 9:00:00", "2022-03-01T09:00:00", "2022-03-01 09:00:00.5"),
    *("2022-03-01 09:00:60", "\t2022-03-01 09:00:00", "2022-03-01 09:00:00\n"),
)
_CANCELLATION_REASONS = (
    " ",
    "null",
    "CUSTOMER left",
    " customer left ",
    "Restaurant: customer",
    "ÉTÉ",
    "été",
)
_EDGE_CASE_RECORDS = (
    None,
    "",
    ",,,,,",
    '"","","","","",""',
    "order_id,customer_id,pizza_id,exclusions,extras,order_time",
    "1,2,3,4,5",
    "1,2,3,4,5,2022-01-01 10:00:00,",
    '1,2,3,"4, 5,6,2022-01-01 10:00:00',
    '1,2,3,4"5,6,2022-01-01 10:00:00',
    '1,2,3,"4"5,6,2022-01-01 10:00:00',
    '+1,-2,003,"a ""big"", one","""",2022-03-13 02:30:00',
    '9223372036854775807,-9223372036854775808,1, x ,"two\nlines","2022-01-01 10:00:00"',
    "9223372036854775808,2,3,,,2022-01-01 10:00:00",
    " 1,2,3,,,2022-01-01 10:00:00",
    "1,2,3.0,,,2022-01-01 10:00:00",
    "1,2,3,,,2022-01-01 10:00:00 ",
    "1,2,3,,,2022-01-01 10:00:00\n",
    "1,2,3,,,2022-02-29 10:00:00",
)
# Cover the week anchor, both New York DST transitions and the models' cutoff date.
_PEAK_PERIOD_STARTS = (
    datetime(2020, 12, 31, 22),
    datetime(2021, 11, 7, 0),
    datetime(2022, 2, 28, 22),
    datetime(2022, 3, 13, 0),
)


class _DataGenerator:
    """Generates typical values mixed with edge cases, from ranges narrow enough to produce ties."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def mostly(self, default, edge_cases=(None,), chance=0.1):
        return (
            self.random.choice(edge_cases) if self.random.random() < chance else default
        )

    def topping_list(self) -> str | None:
        ids = self.random.choices(
            [1, 2, 3, 4, 5, 6, 7, 14, 99], k=self.random.choice([0, 0, 1, 3])
        )
        return self.mostly(", ".join(map(str, ids)) or None, _EDGE_CASE_LISTS, 0.2)

    def time(self) -> datetime:
        minutes = 10 * self.random.randrange(30) + self.mostly(
            0, [1 / 60, 0.5, 4000], 0.3
        )
        return self.random.choice(_PEAK_PERIOD_STARTS) + timedelta(
            seconds=round(60 * minutes)
        )

    def line(self, order_id: int, customer: int, time: datetime) -> tuple:
        return line(
            self.mostly(order_id, chance=0.03),
            self.mostly(customer, [None, 2, 3]),
            self.mostly(
                self.random.choice([1, 1, 1, 2, 2, 3, 4, 5, 6, 7, 8]), [None, 77, -1]
            ),
            self.topping_list(),
            self.topping_list(),
            self.mostly(time, [None, time + timedelta(seconds=59)]),
        )

    def run(self, order_id: int, runner: int, time: datetime) -> tuple:
        wait_seconds = self.random.choice(
            [-61, 0, 1, 59, 600, 600, 1200, 1800, 1801, 7200, 7201, 40000]
        )
        pickup = time + timedelta(seconds=wait_seconds)
        duration = self.random.choice(["10", "20 mins", "80min", "10.01"])
        return run(
            order_id,
            self.mostly(runner, [None, 1, 404]),
            self.mostly(pickup, [*_EDGE_CASE_TIMES, f" {pickup} "], 0.2),
            self.mostly(
                f"{self.random.randrange(1, 90) / 10}km", _EDGE_CASE_NUMBERS, 0.25
            ),
            self.mostly(duration, _EDGE_CASE_NUMBERS, 0.25),
            self.mostly(self.random.choice([None, ""]), _CANCELLATION_REASONS, 0.2),
        )


def generate_edge_case_tables(
    seed: int, num_orders: int = 400
) -> dict[str, list[tuple]]:
    """Generate tables covering all source edge cases, with hot keys holding a third of the rows."""
    generator = _DataGenerator(seed)
    rng = generator.random
    lines, runs, ratings, changes = [], [], [], []
    for order_id in [*range(-2, num_orders - 3), 2**62]:
        customer, time = (
            generator.mostly(rng.randrange(2, 40), [1], 0.33),
            generator.time(),
        )
        num_lines = num_orders if order_id == 7 else rng.choice([0, 1, 1, 1, 2, 3, 6])
        lines += [generator.line(order_id, customer, time) for _ in range(num_lines)]
        run_record = generator.run(
            order_id, 1 + customer // 2 + generator.mostly(0, [1], 0.2), time
        )
        runs += [run_record] * (
            num_orders // 2 if order_id == 8 else generator.mostly(1, [0, 2])
        )
        for _ in range(rng.choice([0, 1, 1, 3])):
            rated_order_id = generator.mostly(order_id)
            ratings.append(
                (rated_order_id, generator.mostly(rng.randint(1, 5), [None, 0, 6, 33]))
            )
        for _ in range(
            num_orders // 4 if order_id == 9 else rng.choice([0, 0, 0, 1, 2])
        ):
            operation = generator.mostly("upsert", ["delete", "delete", "DELETE"], 0.3)
            changed_at = make_timestamp(rng.randrange(3))
            changes.append(
                (
                    changed_at,
                    generator.run(order_id, rng.randint(1, 5), time),
                    operation,
                )
            )
    lines += lines[:20]
    for rows in (lines, runs, changes):
        rng.shuffle(rows)
    change_records = [
        make_change(change_id, *fields) for change_id, fields in enumerate(changes)
    ]
    upload_records = [*_EDGE_CASE_RECORDS, *['5,6,1,,"1, 2",2022-01-01 10:00:00'] * 4]
    signup_dates = [
        generator.mostly(date(2020, 12, 20) + timedelta(rng.randrange(20)))
        for _ in range(25)
    ]
    return MENU_TABLES | {
        "customer_orders": lines,
        "runner_orders": runs,
        "ratings": ratings,
        "runners": list(enumerate(signup_dates, start=1)),
        "runner_order_changes": change_records + change_records[:10],
        "order_uploads": [
            (n, f"desk{n % 3}.csv", text) for n, text in enumerate(upload_records)
        ],
    }
