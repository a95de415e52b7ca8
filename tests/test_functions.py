"""Edge-case tests for the column expressions."""

import csv
import io
import random
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.support import evaluate, utc
from tillflow.functions import fields, numbers, phones, strings, times


@pytest.fixture
def check(spark):
    """Return a helper that checks an expression over ``x`` and ``y`` against expected values."""

    def assert_cases(build_expr, cases, schema="x string"):
        column_names = [column.split()[0] for column in schema.split(", ")]
        actual = evaluate(spark, build_expr(*map(F.col, column_names)), schema, cases)
        assert dict(zip(cases, actual)) == cases

    return assert_cases


def test_integers_are_parsed_strictly(check):
    invalid = [None, "", " 10 ", "10\n", "2.5", "1e2", "１", "abc", "2147483648"]
    check(numbers.to_int, {"15": 15, "+10": 10, "-007": -7} | dict.fromkeys(invalid))
    check(
        numbers.to_bigint,
        {"2147483648": 2**31, str(-(2**63)): -(2**63), str(2**63): None},
    )


def test_to_double_accepts_only_plain_decimal_notation(check):
    invalid = [".", "-", "1.2.3", "1e2", "1d", "12,5", "NaN", "Infinity", " 1"]
    check(
        numbers.to_double, {"7.": 7.0, "-.5": -0.5, "+3": 3.0} | dict.fromkeys(invalid)
    )


def test_is_finite_rejects_infinity_and_nan(spark):
    values = [0.0, -1e308, float("inf"), float("-inf"), float("nan"), None]
    actual = evaluate(spark, numbers.is_finite(F.col("x")), "x double", values)
    assert actual == [True, True, False, False, False, None]


def test_safe_quotient_truncates_and_handles_division_by_zero(check):
    cases = {(20, 2): 10, (-7, 2): -3, (5, 0): 0, (None, 0): None, (5, None): None}
    check(numbers.safe_quotient, cases | {(-(2**31), -1): 2**31}, "x int, y int")


def test_truncating_divide_raises_on_division_by_zero(spark):
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        evaluate(spark, numbers.truncating_divide(F.col("x"), 0), "x int", [20])


def test_floor_divide_rounds_toward_negative_infinity(check):
    check(
        lambda x: numbers.floor_divide(x, 10),
        {19: 1, -1: -1, -10: -1, -11: -2},
        "x bigint",
    )


def test_percentage_rounds_half_up(check):
    cases = {(1, 2): 50.0, (1, 3): 33.33, (1, 32): 3.13, (23, 160): 14.38, (3, 0): None}
    check(numbers.percentage, cases, "x bigint, y bigint")


def test_doubles_are_formatted_without_scientific_notation(check):
    finite_values = [0.0, 1.005, -2.5, 1e7, -12345678.5, 1e21, 1e-4, -2.5e-10]
    cases = {x: f"{Decimal(repr(x)):f}" for x in finite_values} | {1e21: f"{10**21}.0"}
    check(
        numbers.as_plain_decimal, cases | {float("inf"): None, None: None}, "x double"
    )


def test_parse_timestamp_requires_valid_date_and_time(check):
    cases = {
        "2012-02-29": utc("2012-02-29"),
        "2019-03-10 02:30:00": utc("2019-03-10 02:30"),
    }
    invalid = [
        "2011-02-29",
        "2011-1-5",
        "2011-01-05 24:00:00",
        "2011-01-05T10:00:00",
        "2011",
        "",
    ]
    check(times.parse_timestamp, cases | dict.fromkeys(invalid))


def test_parse_iso_8601_converts_to_utc(check):
    cases = {
        "2020-04-09": utc("2020-04-09"),
        "2020-04-09T10:00:00": utc("2020-04-09 10:00"),
        "2020-04-09T10:00:00.9999999Z": utc("2020-04-09 10:00:00.999999"),
        "2020-04-09T01:00:00+02:00": utc("2020-04-08 23:00"),
    }
    invalid = [
        "2020-04-09 10:00:00",
        "2020-04-09T10:00Z",
        "2020-04-09Z",
        "2020-04-31",
        None,
    ]
    check(times.parse_iso_8601, cases | dict.fromkeys(invalid))


def test_quarter_hour_labels(check):
    cases = {
        utc("2020-04-09 09:14:59.999"): "09:00 - 09:15",
        utc("2020-04-09 09:15"): "09:15 - 09:30",
        utc("2020-04-09 09:44:59"): "09:30 - 09:45",
        utc("1969-12-31 23:45"): "23:45 - 23:60",
        None: None,
    }
    check(times.quarter_hour_label, cases, "x timestamp")


def test_timestamps_are_formatted_and_truncated_in_utc(check):
    timestamp = utc("1969-12-31 23:59:59.5")
    check(times.utc_text, {timestamp: "1969-12-31 23:59:59"}, "x timestamp")
    check(times.utc_day, {utc("2020-04-10 00:00:01"): date(2020, 4, 10)}, "x timestamp")
    check(
        lambda x: times.floor_time(x, 600),
        {timestamp: utc("1969-12-31 23:50")},
        "x timestamp",
    )


def test_words_drops_only_trailing_empty_tokens(check):
    cases = {
        " a  b  ": ("", "a", "", "b"),
        "a\tb": ("a\tb",),
        "": ("",),
        "  ": (),
        None: None,
    }
    check(strings.words, cases)


def test_characters_splits_into_code_points(check):
    cases = {"e\u0301😀 ": ("e", "\u0301", "😀", " "), "": (), None: ()}
    check(strings.characters, cases)


def test_hashtags_are_space_delimited(check):
    cases = {
        "#a b #C, # #a": ("#a", "#C,", "#", "#a"),
        "(#a) x\n#b": (),
        "#a\n#b": ("#a\n#b",),
    }
    check(strings.hashtags, cases)


def test_contains_any_is_case_insensitive_for_ascii_only(check):
    cases = {
        "BANANES": True,
        "a C++": True,
        "ccc": False,
        "É": False,
        "\N{KELVIN SIGN}": False,
    }
    check(
        lambda x: strings.contains_any(x, ["banane", "c++", "é", "k"]),
        cases | {None: None},
    )
    check(lambda x: strings.contains_any(x, []), {"anything": False})


def test_trimmed_length_and_capitalize_first(check):
    check(strings.trimmed_length, {"\t é😀\x00\n": 2, "\xa0a": 2, "": 0, None: None})
    cases = {
        "évian les BAINS": "Évian les BAINS",
        "ßen": "ßen",
        "ﬁn": "ﬁn",
        " a": " a",
        "": "",
    }
    check(strings.capitalize_first, cases)


def test_phone_validation_matches_in_dataframe_api_and_sql(spark, check):
    # These numbers are made up for the test.
    valid = ["0639980001", " 0639980001\n"]
    invalid = [
        "",
        "+33639980001",
        "O639980001",
        "06399800011",
        "0639980001\xa0",
        "063998000７",
    ]
    cases = dict.fromkeys(valid, True) | dict.fromkeys(invalid, False) | {None: None}
    check(phones.valid_phone, cases)
    for _ in range(2):
        phones.register_valid_phone(spark)
    check(lambda x: F.expr("valid_phone(x)"), cases)


@pytest.mark.parametrize("separator", [",", ";", "\t", "|"])
def test_field_value_unquotes_csv_fields(check, separator):
    rng = random.Random(separator)
    cases = {}
    for _ in range(200):
        lengths = rng.choices(range(5), k=3)
        values = [
            "".join(rng.choices(f'a "\\{separator}', k=length)) for length in lengths
        ]
        buffer = io.StringIO()
        csv.writer(buffer, delimiter=separator, lineterminator="").writerow(values)
        cases[buffer.getvalue()] = (*(value or None for value in values), None)

    def parse_first_four_fields(line):
        raw_fields = fields.split_raw_fields(line, separator)
        return F.array(
            *(fields.field_value(raw_fields, position) for position in range(4))
        )

    check(parse_first_four_fields, cases)
    check(lambda x: fields.is_well_quoted(x, separator), dict.fromkeys(cases, True))


def test_detects_unclosed_quotes_even_in_large_fields(check):
    large_field = '"' + 'a"",' * 50_000
    cases = {
        'a,"b': False,
        '"a"b,c': False,
        '"a""': False,
        '12" tall,b': True,
        large_field: False,
    }
    check(lambda x: fields.is_well_quoted(x, ","), cases | {large_field + '"': True})
