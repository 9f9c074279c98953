"""Tests for column functions and null-handling operators."""

import math
from datetime import date
from decimal import Decimal

from pyspark.sql.functions import col, expr

from riskloom.functions.measures import count_where, most_frequent, rate, total
from riskloom.functions.numbers import parse_as_type_sql, to_number, format_two_decimals
from riskloom.functions.predicates import equals, in_range, presence_label
from riskloom.operators.nulls import fill_nulls, missing_to_null
from riskloom.operators.rows import collect_low_cardinality_codes
from tests.support import assert_rows_equal, make_df


def evaluate(spark, dtype, values, expression):
    return [
        row[0]
        for row in make_df(spark, f"x {dtype}", [(value,) for value in values])
        .select(expression)
        .collect()
    ]


def test_to_number_parses_only_ascii_decimals(spark):
    valid = {
        "06": 6,
        " 5\t\n": 5,
        "+3": 3,
        "-.5": -0.5,
        "6.": 6,
        "1.5E3": 1500,
        "1e999": math.inf,
    }
    invalid = [
        "",
        " ",
        ".",
        "14:30",
        "０３",
        "1d",
        "0x1p3",
        "NaN",
        "Infinity",
        "1,250",
        "1 2",
        "e5",
        "\x005",
        "\xa05",
        None,
    ]
    assert evaluate(spark, "string", [*valid, *invalid], to_number("x")) == [
        *valid.values(),
        *[None] * len(invalid),
    ]


def test_integer_parsing_accepts_integral_decimals(spark):
    inputs = [
        "2.0",
        "1.5E3",
        "2.5",
        "2147483647",
        "2147483648",
        "-2147483648",
        "9007199254740993",
        "1e999",
    ]
    assert evaluate(spark, "string", inputs, expr(parse_as_type_sql("x", "int"))) == [
        2,
        1500,
        None,
        2**31 - 1,
        None,
        -(2**31),
        None,
        None,
    ]
    assert evaluate(spark, "string", inputs, expr(parse_as_type_sql("x", "bigint")))[
        -2:
    ] == [2**53 + 1, None]


def test_format_two_decimals_matches_python_rounding(spark):
    values = [step / 1000 for step in range(-1200, 1200)] + [
        1234567.005,
        math.inf,
        -math.inf,
        math.nan,
    ]
    values += [
        1234567890123456.75,
        -98765432109876.546875,
        2.0**62,
        99999999999.999,
        -1e10 - 0.125,
    ]
    assert evaluate(spark, "double", [*values, None], format_two_decimals("x")) == [
        *map("{:.2f}".format, values),
        None,
    ]


def test_predicates_tolerate_invalid_input_and_never_match_null(spark):
    assert evaluate(spark, "string", ["2", "2.0", "D", None], equals("x", 2)) == [
        True,
        True,
        None,
        None,
    ]
    assert evaluate(spark, "int", [1, None], equals("x", "D")) == [False, None]
    assert evaluate(spark, "string", ["0", "6", "6.5", "x"], in_range("x", 0, 6)) == [
        True,
        True,
        False,
        None,
    ]


def test_presence_label_treats_zero_as_present_and_empty_string_as_missing(spark):
    assert evaluate(spark, "int", [0, 18270, None], presence_label("x")) == [1, 1, 0]
    assert evaluate(spark, "string", ["0", "", None], presence_label("x")) == [1, 0, 0]


def test_measures_on_all_null_column(spark):
    nulls_df = make_df(spark, "x int", [(None,), (None,)])
    measures = [
        total("x"),
        rate("x"),
        count_where(col("x") == 1),
        most_frequent("x"),
        most_frequent("x", [1, 2]),
    ]
    assert tuple(nulls_df.agg(*measures).first()) == (0, 0, None, None, None)


def test_most_frequent_gives_same_result_with_and_without_known_codes(spark):
    groups = {
        "tie": [17, 3, 17, 3],
        "null wins": [None, None, 5],
        "null joins zero": [None, 0, -1, 4],
        "clear": [17, 17, 3],
    }
    df = make_df(
        spark,
        "name string, x int",
        [(name, code) for name, codes in groups.items() for code in codes],
    )
    for codes in (None, [-1, 0, 3, 4, 5, 17, 99]):
        modes_df = df.groupBy("name").agg(
            most_frequent("x", codes), most_frequent("x", codes, null_as=0)
        )
        assert_rows_equal(
            modes_df,
            [
                ("tie", 3, 3),
                ("null wins", 5, 0),
                ("null joins zero", -1, 0),
                ("clear", 17, 17),
            ],
        )


def test_collects_all_codes_only_for_low_cardinality_integer_columns(spark):
    df = spark.range(50).selectExpr(
        "int(id % 3) AS few", "int(id) AS many", "string(id % 2) AS text"
    )
    codes_by_column = collect_low_cardinality_codes(
        df, ["few", "text", "many"], at_most=10
    )
    assert {name: sorted(codes) for name, codes in codes_by_column.items()} == {
        "few": [0, 1, 2]
    }


def test_fill_nulls_uses_type_defaults_and_preserves_dtypes_nan_and_special_column_names(
    spark,
):
    schema = "`a.b` int, `c d` double, e decimal(5,2), f string, g date, h boolean"
    df = make_df(
        spark,
        schema,
        [(None,) * 6, (1, math.nan, Decimal("1.50"), " x ", date(2024, 1, 1), True)],
    )
    filled_df = fill_nulls(df)
    assert filled_df.dtypes == df.dtypes
    assert_rows_equal(
        filled_df, [(0, 0.0, Decimal("0.00"), "", None, None), df.collect()[1]]
    )
    assert_rows_equal(fill_nulls(filled_df), filled_df)
    assert [row[0] for row in fill_nulls(df, as_text=["A.B"]).collect()] == ["", "1"]


def test_missing_to_null_requires_exact_marker_match(spark):
    df = make_df(
        spark,
        "x string, y double",
        [("N/A", math.nan), (" N/A", math.inf), ("", 0.0), ("none", None)],
    )
    assert_rows_equal(
        missing_to_null(df),
        [(None, None), (" N/A", math.inf), (None, 0.0), ("none", None)],
    )
