"""Edge-case tests for the column functions. Names and phone numbers are synthetic."""

from datetime import date, datetime
from decimal import Decimal

import hypothesis
import pytest
from hypothesis import strategies as st
from pyspark.errors import DateTimeException
from pyspark.sql.functions import col, lit

from feedworks.functions import delimited, numbers, text, times
from feedworks.functions.casts import Typed, storage_type
from feedworks.functions.names import catalog_identifier, sql_literal
from feedworks.runtime import create_local_df
from tests import brute_force
from tests.comparing import records


def apply_column_rule(spark, function, values) -> list:
    df = create_local_df(spark, [(value,) for value in values], "value string")
    return [
        row["result"]
        for row in records(df.withColumn("result", function(col("value"))))
    ]


def in_new_york(value):
    return times.parse_instant(value, "America/New_York")


CASES = {
    text.clean_text: {
        "  Ann O'Neil  ": "ann oneil",
        "A.B-c_d@Ex.COM": "a.b-c_d@ex.com",
        "José": "jos",
        "# 12": " 12",
        "\tX\v": "\tx\v",
        "!!!": "",
        "İ\N{KELVIN SIGN}\N{NO-BREAK SPACE}": "ik",
    },
    text.phone_digits: {"+1 (555) 010-2030 x7": "155501020307", "n/a": "", "٣3": "3"},
    text.postal_code: {" k1a\t0b1 ": "K1A0B1", "02139-4307": "02139-4307"},
    text.yes_or_no: {
        " YES ": True,
        "t": True,
        "0": False,
        "on": None,
        "1.0": None,
        "y\t": None,
    },
    text.mask_digits: {"5550102030": "******2030", "2030": "2030", "7": "7", "": ""},
    text.value_pattern: {"Ab-12 é": "Aa-99 é"},
    text.pattern_outline: {"$999.99 AAaa--": "$9.9 Aa--"},
    numbers.parse_money: {
        "$1,200.50": 1200.5,
        "-$3": -3.0,
        " $ 7.10 ": 7.1,
        "1.234,56": 1.23456,
        "1E+3": 1000.0,
        "NaN": "NaN",
        "-Infinity": float("-inf"),
        **dict.fromkeys(["(45.00)", "€9", "9 USD", "$", "5d", "0x1p3", "."]),
    },
    numbers.parse_whole_number: {
        "007": 7,
        "\t+4 ": 4,
        "-2147483648": -(2**31),
        **dict.fromkeys(["2.5", "1,000", "4000000000", "two", ""]),
    },
    times.parse_day: {
        "2024-2-9": date(2024, 2, 9),
        " 2015-11-20T23:30:00-05:00": date(2015, 11, 20),
        "2024-02-29 whenever": date(2024, 2, 29),
        **dict.fromkeys(
            ["2023-02-29", "01/02/2024", "2024.01.02", "2024", "2024-01-022"]
        ),
    },
    times.parse_instant: {
        "2021-03-04": datetime(2021, 3, 4),
        "2021-3-4 5:6": datetime(2021, 3, 4, 5, 6),
        "2021-03-04T05:06:07.1234567\n": datetime(2021, 3, 4, 5, 6, 7, 123456),
        "2021-03-04T05:06:07+02:00": datetime(2021, 3, 4, 3, 6, 7),
        "2021-03-04 05:06:07 Europe/Berlin": datetime(2021, 3, 4, 4, 6, 7),
        "2021-03-14 02:30:00": datetime(2021, 3, 14, 2, 30),
        **dict.fromkeys(
            ["03/04/2021", "2021-00-04", "2021-03-04 25:00", "now", "12:30:00Z"]
        ),
        "2021-03-04 05:06:07 PM": None,
    },
    in_new_york: {
        "2021-01-15 20:00:00": datetime(2021, 1, 16, 1),
        "2021-07-15": datetime(2021, 7, 15, 4),
        "2021-03-14 02:30:00": datetime(2021, 3, 14, 7, 30),
        "2021-11-07 01:30:00": datetime(2021, 11, 7, 5, 30),
        "2021-01-15T20:00:00Z": datetime(2021, 1, 15, 20),
    },
    delimited.field_count: {
        "": 1,
        "a,,": 3,
        '"a,b",c': 2,
        r'"a\",b",c': 2,
        'a"b,c"d': 2,
    },
    delimited.split_fields: {r' a ,"b,\"c\"","",': [" a ", 'b,"c"', "", ""]},
}


@pytest.mark.parametrize("function", CASES)
@pytest.mark.parametrize("ansi", [True, False])
def test_edge_values(spark, settings, function, ansi):
    settings({"spark.sql.ansi.enabled": ansi})
    expected = CASES[function] | {None: None}
    assert dict(zip(expected, apply_column_rule(spark, function, expected))) == expected


@hypothesis.settings(max_examples=15, deadline=None, database=None)
@hypothesis.given(st.lists(st.text(), min_size=10))
def test_clean_text_matches_python_reference(spark, values):
    assert apply_column_rule(spark, text.clean_text, values) == list(
        map(brute_force.clean, values)
    )


@pytest.mark.parametrize("rule", [text.phone_digits, text.postal_code])
@hypothesis.settings(max_examples=8, deadline=None, database=None)
@hypothesis.given(values=st.lists(st.text(), min_size=10))
def test_normalization_is_idempotent(spark, rule, values):
    assert apply_column_rule(
        spark, lambda value: rule(rule(value)), values
    ) == apply_column_rule(spark, rule, values)


def test_long_values_are_not_truncated(spark):
    line = '"' + '\\",' * 100_000 + '",b'
    assert apply_column_rule(spark, delimited.field_count, [line]) == [2]
    assert apply_column_rule(spark, delimited.split_fields, [line]) == [
        delimited.parse_header_names(line)
    ]
    assert apply_column_rule(spark, text.clean_text, ["A#" * 100_000]) == [
        "a" * 100_000
    ]
    assert apply_column_rule(spark, numbers.parse_money, ["1" * 100_000 + "x"]) == [
        None
    ]


def test_unknown_time_zone_raises(spark):
    with pytest.raises(DateTimeException):
        spark.range(1).select(
            times.parse_instant(lit("2024-01-01"), "Mars/Base")
        ).collect()


@pytest.mark.parametrize(
    ("written", "type_names", "expected"),
    [
        ("2024-01-01 01:00:00", ["timestamp", "date"], date(2024, 1, 1)),
        (
            "2024-11-03T09:30:00.000001Z",
            ["timestamp", "string"],
            "2024-11-03 09:30:00.000001",
        ),
        ("2024-01-01", ["date", "timestamp"], datetime(2024, 1, 1)),
        ("12.345", ["decimal(6, 2)"], Decimal("12.35")),
        ("4000000000", ["bigint", "int"], None),
    ],
)
def test_casts_use_utc(spark, written, type_names, expected):
    def apply_casts(value):
        typed = Typed(value, storage_type("string"))
        for name in type_names:
            typed = typed.to(storage_type(name))
        return typed.value

    assert apply_column_rule(spark, apply_casts, [written]) == [expected]


@pytest.mark.usefixtures("spark")
def test_storage_type_resolves_type_names():
    expected = {
        "STR": "string",
        "varchar(9)": "string",
        "Long": "bigint",
        "array<int>": "array<int>",
    }
    assert {name: storage_type(name).simpleString() for name in expected} == expected
    assert all(storage_type(name) is None for name in ("money", "", "a int", "void"))


def test_sql_literals_round_trip_and_catalog_identifiers_are_unique(spark):
    names = ["acme", "Acme", "a-b", "a b", "", "it's \\ ${env:HOME}", "x" * 300]
    assert (
        list(spark.sql(f"SELECT {', '.join(map(sql_literal, names))}").first()) == names
    )
    assert len(set(map(catalog_identifier, names))) == len(names)
    assert catalog_identifier("acme") == "acme"
