from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from aforo.functions import codes, csv_text, dates, json_text, numbers, text
from aforo.functions.columns import fingerprint
from aforo.plans.model.facts import build_rejection_reasons
from tests.support import create_df


@pytest.fixture
def check(spark):
    """Return a helper that checks a string column function against an input-to-expected mapping."""

    def assert_cases(column_fn, cases: dict):
        input_df = create_df(
            spark, "value string", [(value,) for value in cases]
        ).repartition(1)
        assert dict(input_df.select("value", column_fn("value")).collect()) == cases

    return assert_cases


def test_cleaning_preserves_accents_inner_spaces_and_nulls(check):
    padded = "\N{NO-BREAK SPACE}a  b\N{IDEOGRAPHIC SPACE}"
    check(
        text.clean_text,
        {None: None, "  ": "", "\tñ\n": "Ñ", padded: "A  B", "straße": "STRASSE"},
    )
    check(text.clean_or_default, {None: "NO REPORTA", "  ": "", "ips": "IPS"})
    check(text.fold_text, {"Río ñu": "RIO NU", "ri\N{COMBINING ACUTE ACCENT}o": "RIO"})


def test_municipality_codes(check):
    check(
        codes.department_code,
        {"5001": "05", "11001": "11", "123456": "12", "": "00", None: None},
    )
    check(codes.padded_municipality, {"5001": "05001", "123456": "123456", None: None})


def test_tax_ids(check):
    check(
        codes.canonical_nit,
        {"00800.197.268-4": "800197268", "-1": None, "00": None, None: None},
    )
    check(
        codes.check_digit,
        {"800197268": 4, "0": 0, "4": 1, "1": 8, "1\n": None, "9" * 16: None},
    )


def test_quantities_are_truncated_and_default_to_zero(check):
    numeric = {
        " 7 ": 7,
        "3.9": 3,
        "-2.7": -2,
        "1e2": 100,
        "3.": 3,
        ".5": 0,
        "+4\n": 4,
        "1.2E1": 12,
    }
    numeric |= {
        "2147483647.9": 2**31 - 1,
        "-2147483648.9": -(2**31),
        "2." + "9" * 30: 2,
        "1e-999": 0,
        "2.99999999999999999e0": 2,
        "2147483647.9999999999e0": 2**31 - 1,
        "-0.0299999999999999999999E+3": -29,
        "299999999999999999999e-20": 2,
        "0" * 20 + "12e3": 12_000,
        "0.0e" + "9" * 30: 0,
        "7e-" + "9" * 30: 0,
    }
    non_numeric = dict.fromkeys(
        [None, "", "1,5", "5d", "NaN", "Infinity", "0x1p3", ".", "1e", "1.2.3", "٣"], 0
    )
    check(numbers.quantity, numeric | non_numeric)
    check(
        numbers.is_numeric,
        dict.fromkeys(numeric, True) | dict.fromkeys(non_numeric, False),
    )


@pytest.mark.parametrize(
    "value", ["2147483648", "-2147483649", "1e999", "1e" + "9" * 30]
)
def test_quantity_overflow_raises(check, value):
    check(numbers.try_quantity, {value: None})
    with pytest.raises(SparkRuntimeException, match="32-bit"):
        check(numbers.quantity, {value: 0})


def test_percentages_round_half_up(spark):
    df = create_df(
        spark, "part bigint, whole bigint", [(1, 32), (31, 32), (0, 3), (2**62, 2**62)]
    )
    percentages = [
        row[0] for row in df.select(numbers.percent("part", "whole")).collect()
    ]
    assert percentages == [
        Decimal("3.13"),
        Decimal("96.88"),
        Decimal("0.00"),
        Decimal("100.00"),
    ]


def test_cutoff_date_formats(check):
    valid_cases = {
        "Fecha corte REPS: Nov  5 2022  1:37PM": date(2022, 11, 5),
        "dEC 05 2022 12:00am": date(2022, 12, 5),
        "03/02/2024": date(2024, 3, 2),
        "13/2/2024": date(2024, 2, 13),
        "\t2024-02-29T23:59:59.1234567890\n": date(2024, 2, 29),
        "2024-09-08   00:30:00": date(2024, 9, 8),
        "2024-Fecha corte REPS: 01-02": date(2024, 1, 2),
    }
    invalid_inputs = [
        None,
        "",
        "x",
        "2025-02-30",
        "2025-2-3",
        "2/30/2024",
        "13/13/2024",
        "0000-01-01",
    ]
    invalid_inputs += [
        "fecha corte reps: 2024-01-02",
        "2024-01-02 24:00:00",
        "2024-01-02T10:00",
        "2024",
    ]
    invalid_inputs += [
        "Nov 5 2022 13:37PM",
        "Nov 5 2022 0:37AM",
        "Ene 5 2022 1:37PM",
        "Feb 30 2022 1:37PM",
    ]
    check(dates.cutoff_date, valid_cases | dict.fromkeys(invalid_inputs))


def test_cutoff_date_format_precedence_is_configurable(check):
    formats = [dates.DAY_FIRST, dates.MONTH_FIRST]
    check(
        lambda value: dates.cutoff_date(value, forms=formats),
        {"03/02/2024": date(2024, 2, 3)},
    )


def test_parse_records_requires_valid_json_array_of_objects(check):
    # These malformed response bodies are synthetic.
    malformed = [
        None,
        "",
        "null",
        "{}",
        "[1]",
        "[null]",
        '[""]',
        "[[]]",
        "[{}",
        "[{}]x",
        "[],[]",
        "[{},]",
    ]
    malformed += ["[{'a':1}]", '[{"a":NaN}]', '[{"a":01}]']
    malformed += [
        '[{"a":"1"}]],"x":[1',
        '[]],"x":[',
        '[]],"items":[[]',
        '[]]},"x":{"y":[',
        "[]]}}",
    ]
    valid_cases = {" [ ] ": [], '[{"a":"","A":null},{}]': [{"a": "", "A": None}, {}]}
    check(json_text.parse_records, valid_cases | dict.fromkeys(malformed))


def test_json_numbers_preserve_original_formatting(check):
    body = '[{"a": 1.50, "b":900123456.0,"c":-1E2,"d":"\\":1.5","e":7}]'
    record = {"a": "1.50", "b": "900123456.0", "c": "-1E2", "d": '":1.5', "e": "7"}
    cases = {body: [record], '[{"a":1.5,"b":01}]': None, '[{"a":1.5,2:3}]': None}
    check(lambda value: json_text.parse_records(json_text.quote_numbers(value)), cases)


def test_csv_line_validation_and_splitting(check):
    long_field = 'x""' * 50_000
    expected_fields = {
        'a,"b,""c""", d\\': ["a", 'b,"c"', " d\\"],
        ',"",': [None, None, None],
        f'"{long_field}",,': ['x"' * 50_000, None, None],
    }
    malformed = ["a,b", "a,b,c,d", 'a,"b,c', 'a,b"b,c', 'a,"b" ,c']
    expected_validity = dict.fromkeys(expected_fields, True) | dict.fromkeys(
        malformed, False
    )
    check(lambda line: csv_text.is_well_formed(line, 3), expected_validity)
    check(csv_text.split_fields, expected_fields)


def test_fingerprints_distinguish_nulls_and_column_boundaries(spark):
    values = [
        ("a", None),
        (None, "a"),
        ("a", ""),
        ("", "a"),
        ("ab", ""),
        ("a", "b"),
        (None, None),
    ]
    df = create_df(spark, "x string, y string", values * 2)
    assert df.select(*fingerprint(["x", "y"]).values()).distinct().count() == len(
        values
    )


def test_rejection_reason_combinations(spark):
    cases = {
        ("1", True, "4"): "OTRO_ERROR",
        ("", True, "4"): "NIT_NULO_O_VACIO",
        ("1", False, "4"): "NIT_NO_EXISTE_EN_REPS",
        ("1", True, "4\n"): "CANTIDAD_NO_NUMERICA",
        (
            None,
            False,
            None,
        ): "NIT_NULO_O_VACIO | NIT_NO_EXISTE_EN_REPS | CANTIDAD_NO_NUMERICA",
    }
    df = create_df(spark, "nit string, known boolean, amount string", cases)
    actual = df.select(
        "*", build_rejection_reasons("nit", F.col("known"), "amount")
    ).collect()
    assert {row[:3]: row[3] for row in actual} == cases
