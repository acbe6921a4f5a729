from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from jornada.functions import labels, numbers, periods, text
from tests.support import NAN


@pytest.fixture
def check(spark):
    def assert_cases(column_fn, data_type, cases):
        df = spark.createDataFrame([(value,) for value in cases], f"given {data_type}")
        assert [
            row[0] for row in df.select(column_fn(F.col("given"))).collect()
        ] == list(cases.values())

    return assert_cases


def test_parse_decimal_accepts_only_plain_decimals(check):
    invalid_cases = dict.fromkeys(
        ["1e3", "12,5", "NaN", "Infinity", "12d", "", ".", "\t1", "1\n", "١٢", None]
    )
    check(
        numbers.parse_decimal,
        "string",
        {" 12 ": 12.0, "-.5": -0.5, "+7.": 7.0, **invalid_cases},
    )


def test_integer_parsing(check):
    large_integer = "9007199254740993"
    check(
        numbers.parse_nearest_whole,
        "string",
        {
            "2.5": 2,
            "3.5": 4,
            "-2.5": -2,
            large_integer: int(large_integer),
            "9" * 30: None,
        },
    )
    check(
        numbers.parse_whole_part,
        "string",
        {"12.7": 12, "-12.7": -12, "12.0": 12, "9" * 19: None},
    )


def test_parse_rounded_uses_exact_decimal_value(check):
    cases = {"2.675": 2.68, "-2.675": -2.68, "2.67499999999999999999": 2.67}
    check(lambda col: numbers.parse_rounded(col, 2), "string", cases)


def test_missing_values_are_not_out_of_range(check):
    cases = {
        4.9: True,
        5.0: False,
        25.0: False,
        float("inf"): True,
        NAN: False,
        None: False,
    }
    check(lambda col: numbers.is_out_of_range(col, (5, 25)), "double", cases)


def test_clip_preserves_nulls(check):
    check(
        lambda col: numbers.clip(col, 0.0, 100.0),
        "double",
        {-1.0: 0.0, 7.0: 7.0, 101.0: 100.0, None: None},
    )


def test_strip_and_title_case_match_python(check):
    names = [
        "\u00a0ÓPTICA a/b 3d\t",
        "o'neil  (nivel\na)",
        "3d",
        "",
        " ",
        "ñandú-güero",
        "x\u2003y",
        "a_b.c",
    ]
    check(
        lambda col: text.title_case(text.strip(col)),
        "string",
        {name: name.strip().title() for name in names},
    )


def test_spelling_key(check):
    cases = {
        "Zurabón A.M.": "zurabonam",
        "ZURABO\u0301N AM": "zurabonam",
        "Peña 2": "pena2",
        "Güí": "gui",
    }
    check(text.spelling_key, "string", cases)


def test_safe_file_name(check):
    cases = {
        " año (1)/b ": "año__1__b.zip",
        "a.CSV": "a.CSV",
        "x" * 78 + ".csv": "x" * 78 + ".c.zip",
    }
    check(lambda col: text.safe_file_name(col, (".zip", ".csv")), "string", cases)


def test_readable_size_rounds_half_to_even(check):
    cases = {
        0: "0.0 B",
        1023: "1023.0 B",
        1280: "1.2 KB",
        1792: "1.8 KB",
        1024**2 - 1: "1024.0 KB",
    }
    check(
        text.readable_size, "bigint", {**cases, 1024**3: "1.0 GB", 1024**5: "1024.0 TB"}
    )


def test_labels(check):
    age_cases = {
        14: None,
        15: "15-28",
        28: "15-28",
        29: "29-45",
        45: "29-45",
        46: "46-65+",
        None: None,
    }
    check(labels.age_band, "int", age_cases)
    sex_cases = {1: "Hombre", 2: "Mujer", 9: "Sin dato", None: "Sin dato"}
    check(lambda col: labels.code_label(col, labels.SEXES), "int", sex_cases)
    check(
        labels.department_code, "string", {"5": "05", "315": "315", "": "", None: None}
    )
    check(
        labels.traffic_light,
        "double",
        {10.0: "verde", 12.0: "amarillo", 12.1: "rojo", None: None},
    )


def test_month_conversions(check):
    check(
        periods.month_of_name,
        "string",
        {"ENE": 1, "dic": 12, "set": None, "": None, "e,f": None, None: None},
    )
    check(
        lambda col: periods.first_of_month(lit(2024), col),
        "int",
        {2: date(2024, 2, 1), 0: None, 13: None},
    )
