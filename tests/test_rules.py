"""Tests for the cleaning rules, using hand-written inputs."""

from datetime import date

import pytest
from pyspark.sql.functions import col, collate, struct

from smeltery.functions import amounts, codes, dates, keys, text
from smeltery.operators.rows import create_small_df
from smeltery.warehouse.table import DATE, INT, TEXT

NBSP = "\N{NO-BREAK SPACE}"


def evaluate_rule(spark, rule, data_type, inputs) -> list:
    """Return the result of applying `rule` to each tuple in `inputs`."""
    column_names = [f"input_{index}" for index in range(len(inputs[0]))]
    df = create_small_df(spark, dict.fromkeys(column_names, data_type), inputs)
    return [row[0] for row in df.select(rule(*map(col, column_names))).collect()]


TEXT_RULES = {
    codes.marital_status: {
        "Single": ["S", " s "],
        "Married": ["m"],
        "Unknown": ["", None, "X", "Single", "S\t"],
    },
    codes.crm_gender: {
        "Female": ["F", "f "],
        "Male": [" M"],
        "Unknown": [None, "Female"],
    },
    codes.erp_gender: {
        "Female": ["Female", "F ", "F \r", "fe\tmale"],
        "Male": ["M\r", " male ", f"{NBSP}M"],
        "Unknown": [None, "", "n/a", "\r F"],
    },
    codes.product_line: {
        "Mountain": ["M "],
        "Road": ["r"],
        "Other Sales": [" s"],
        "Touring": ["T"],
        "Unknown": [None, "Z"],
    },
    codes.country: {
        "Germany": ["DE", "Germany", "germany ", "\tDE"],
        "United States": ["US", "usa", "United States", " US\r", f"{NBSP} USA"],
        "United Kingdom": ["uk", "GB", "United Kingdom"],
        "France": ["FR", "FRA", "france"],
        "Canada": ["Canada", "canada "],
        "Australia": ["Australia ", "AUSTRALIA"],
        "Unknown": ["", "   ", "\r\n", None],
        "ESPAÑA": ["España"],
        "UNKNOWN": ["Unknown"],
    },
    keys.category_id: {"NV_CP": ["NV-CP-XA-01", "NV_CP"], "N_": ["N-"], None: [None]},
    keys.product_number: {
        "XA-01 ": ["NV-CP-XA-01 "],
        "": ["NV-CP-", "NV"],
        None: [None],
    },
    keys.without_erp_prefix: {
        "KV01": ["NASKV01", "nasKV01", "KV01"],
        "NASKV01": ["NASNASKV01"],
        " NASKV01": [" NASKV01"],
        None: [None],
    },
    keys.without_hyphens: {"kv01 ": ["-k-v--01 "], None: [None]},
    keys.version_group: {"AB": ["ab  "], "": ["", " "], " ": [None]},
    text.is_padded: {
        True: [" a", "a ", " "],
        False: ["", "a b", "a\t", NBSP],
        None: [None],
    },
}


@pytest.mark.parametrize("rule", TEXT_RULES, ids=lambda rule: rule.__name__)
def test_text_rule(spark, rule):
    expected = {
        raw: clean
        for clean, raw_values in TEXT_RULES[rule].items()
        for raw in raw_values
    }
    assert (
        dict(
            zip(
                expected, evaluate_rule(spark, rule, TEXT, [(raw,) for raw in expected])
            )
        )
        == expected
    )


def test_match_key_is_equivalent_to_case_insensitive_rtrim_collation(spark):
    raw_keys = ["kv1", "KV1", "KV1  ", " KV1", "KV1\t", "éa", "ÉA ", "", " ", None]
    pairs = [(left, right) for left in raw_keys for right in raw_keys]
    key_matches = evaluate_rule(
        spark, lambda a, b: keys.match_key(a) == keys.match_key(b), TEXT, pairs
    )
    assert key_matches == evaluate_rule(
        spark, lambda a, b: collate(a, "UTF8_LCASE_RTRIM") == b, TEXT, pairs
    )


def test_crm_gender_takes_precedence_unless_unknown(spark):
    expected = {
        ("Male", "Female"): "Male",
        ("Unknown", "Female"): "Female",
        (None, "Male"): "Male",
        ("Unknown", None): "Unknown",
    }
    assert evaluate_rule(spark, codes.agreed_gender, TEXT, list(expected)) == list(
        expected.values()
    )


def test_amount_and_price_are_repaired_from_raw_values_only(spark):
    int_min = -(2**31)
    expected = {
        (100, 2, 50): (100, 50),
        (None, 2, 50): (100, 50),
        (0, 2, 50): (100, 50),
        (-100, 2, 50): (100, 50),
        (90, 2, 50): (100, 50),
        (100, 2, None): (100, 50),
        (100, 2, 0): (0, 50),
        (100, 2, -50): (100, 50),
        (None, 2, None): (None, None),
        (100, 0, 50): (0, 50),
        (100, 0, None): (100, None),
        (100, None, 50): (100, 50),
        (7, 2, None): (7, 3),
        (90, 2, -50): (100, 45),
        (-7, 2, None): (None, -3),
        (100, -2, 50): (-100, 50),
        (int_min, -1, int_min): (int_min, -int_min),
        (1, int_min, int_min): (-(2**62), 0),
    }

    def repair_amount_and_price(*raw_cols):
        return struct(amounts.repair_amount(*raw_cols), amounts.repair_price(*raw_cols))

    assert (
        dict(
            zip(
                expected,
                evaluate_rule(spark, repair_amount_and_price, INT, list(expected)),
            )
        )
        == expected
    )


def test_date_code_parsing_matches_python_for_edge_case_years(shuffling):
    def parse_date_code(code: int) -> date | None:
        try:
            return date.fromisoformat(str(code)) if len(str(code)) == 8 else None
        except ValueError:
            return None

    years = [0, 999, 1000, 1582, 1900, 2000, 2011, 2023, 2024, 9999, 10000, -202]
    inputs = [
        year * 10_000 + month_day for year in years for month_day in range(1400)
    ] + [-(2**31)]
    actual = evaluate_rule(
        shuffling, dates.day_from_code, INT, [(code,) for code in inputs]
    )
    assert actual == [parse_date_code(code) for code in inputs]


def test_only_eight_character_codes_are_flagged_as_invalid_dates(spark):
    expected = {
        20230229: True,
        -2023011: True,
        20240229: False,
        0: False,
        2023011: False,
    }
    actual = evaluate_rule(
        spark, dates.is_impossible_code, INT, [(code,) for code in expected]
    )
    assert actual == list(expected.values())


def test_leap_day_age_increments_on_march_first_in_non_leap_years(spark):
    birth_date = date(2004, 2, 29)
    as_of_dates = [
        date(2004, 2, 28),
        birth_date,
        date(2023, 2, 28),
        date(2023, 3, 1),
        date(2024, 2, 29),
        None,
    ]
    ages = evaluate_rule(
        spark,
        dates.completed_years,
        DATE,
        [(birth_date, as_of) for as_of in as_of_dates],
    )
    assert ages == [None, 0, 18, 19, 20, None]
