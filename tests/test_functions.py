"""Unit tests for column expressions. The malformed inputs are synthetic."""

import random
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

from ovenroute.functions import decimals, text, times


def evaluate(spark, column, schema: str, rows: list[tuple]) -> list:
    return [
        row[0] for row in spark.createDataFrame(rows, schema).select(column).collect()
    ]


def assert_parses(spark, function, cases: dict, data_type: str = "string") -> None:
    results = evaluate(
        spark, function("value"), f"value {data_type}", [(v,) for v in cases]
    )
    assert dict(zip(cases, results)) == cases


def test_leading_number_ignores_suffix_and_rounds_half_up(spark):
    valid_cases = {
        "4.6km": "4.60",
        " \t7 km": "7",
        "6,5 km": "6",
        "1 hr": "1",
        "7.": "7",
        "1.005": "1.01",
        "1.00499999": "1.00",
        "99999999.99": "99999999.99",
    }
    invalid_inputs = [
        None,
        "",
        "null",
        "-2",
        ".8",
        "~4",
        "５km",
        "100000000",
        "99999999.995",
    ]
    cases = {key: Decimal(value) for key, value in valid_cases.items()} | dict.fromkeys(
        invalid_inputs
    )
    assert_parses(spark, text.leading_number, cases)


def test_wall_clock_time_requires_exact_format_and_valid_timestamp(spark):
    invalid_inputs = [
        *(None, "", "2021-02-29 10:00:00", "2021-01-01", "2021-01-01 10:00:00Z"),
        *("0000-01-01 00:00:00", "2021-01-01 23:59:60", "2021-01-01 10:00:00\n"),
    ]
    cases = {"2022-03-13 02:30:00": datetime(2022, 3, 13, 2, 30)} | dict.fromkeys(
        invalid_inputs
    )
    assert_parses(spark, text.wall_clock_time, cases)


def test_id_list_matches_reference_parser_on_random_input(spark):
    rng = random.Random(0)
    fragments = [",", ",", " ", "0", "7", "42", "9" * 9, "x", "-", ".", "\n", "４"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(3000)]

    def parse_with_split(value: str) -> list[int]:
        tokens = [token.strip(" ") for token in value.split(",")]
        return [int(t) for t in tokens if t.isascii() and t.isdigit() and len(t) <= 18]

    assert_parses(
        spark,
        text.id_list,
        {value: parse_with_split(value) for value in texts} | {None: []},
    )


def test_id_list_parses_long_list_without_truncation(spark):
    assert_parses(spark, text.id_list, {"1, " * 100_000 + "2": [1] * 100_000 + [2]})


def test_ascii_lower_preserves_non_ascii_letters(spark):
    assert_parses(spark, text.ascii_lower, {"ÉTÉ Rain": "ÉtÉ rain"})


def test_rounded_ratio_is_exact_on_ties_and_negative_values(spark):
    rng = random.Random(0)
    pairs = [
        (rng.randint(-5000, 5000), rng.choice([3, 7, 8, 40, 200, 400]))
        for _ in range(2000)
    ]
    pairs.append((10**15 // 200 - 1, 10**15))
    expected = [
        (Decimal(a) / b).quantize(Decimal("0.01"), ROUND_HALF_UP) for a, b in pairs
    ]
    assert (
        evaluate(spark, decimals.rounded_ratio("a", "b"), "a long, b long", pairs)
        == expected
    )


def test_rounded_ratio_is_null_for_zero_divisor_or_null_operand(spark):
    rows = [(1, 0), (1, None), (None, 1)]
    assert (
        evaluate(spark, decimals.rounded_ratio("a", "b"), "a long, b long", rows)
        == [None] * 3
    )


def test_elapsed_time_ignores_dst_and_truncates_toward_zero(spark):
    in_dst_gap = datetime(2022, 3, 13, 2, 30)
    after_dst_gap = datetime(2022, 3, 13, 3, 10, 59)
    rows = [(in_dst_gap, after_dst_gap), (after_dst_gap, in_dst_gap)]
    schema = "a timestamp_ntz, b timestamp_ntz"
    assert evaluate(spark, times.seconds_between("a", "b"), schema, rows) == [
        2459,
        -2459,
    ]
    assert evaluate(spark, times.minutes_between("a", "b"), schema, rows) == [40, -40]


def test_hour_start_preserves_hour_in_session_timezone_dst_gap(spark):
    cases = {datetime(2022, 3, 13, 2, 59, 59): datetime(2022, 3, 13, 2), None: None}
    assert_parses(spark, times.hour_start, cases, "timestamp_ntz")


def test_week_start_handles_dates_before_and_after_anchor(spark):
    cases = {
        date(2020, 12, 25): date(2020, 12, 25),
        date(2020, 12, 31): date(2020, 12, 25),
        date(2021, 1, 7): date(2021, 1, 1),
        date(2021, 1, 8): date(2021, 1, 8),
    }
    assert_parses(spark, times.week_start, cases, "date")
