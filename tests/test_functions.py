from __future__ import annotations

from datetime import date, datetime, timezone
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from ledgerloom.functions import display, text
from ledgerloom.functions.dates import utc_day
from ledgerloom.functions.documents import (
    is_object,
    to_json_text,
    string_at,
    value_at,
    with_parsed_document,
)
from ledgerloom.functions.money import MONEY, percent_change, ratio
from tests.support import money


@pytest.fixture
def apply(spark):
    """Return a helper that evaluates a column function and maps each input to its result."""

    def evaluate(column_fn, inputs, data_type="string"):
        df = spark.createDataFrame([(value,) for value in inputs], f"value {data_type}")
        return dict(
            zip(
                inputs,
                (row[0] for row in df.select(column_fn(F.col("value"))).collect()),
            )
        )

    return evaluate


def test_amounts_are_scaled_by_magnitude_then_rounded_half_to_even(apply):
    cases = {
        0: "0 TL",
        0.5: "0 TL",
        1.5: "2 TL",
        500: "500 TL",
        999.5: "1000 TL",
        1500: "2k TL",
        2500: "2k TL",
        2500.01: "3k TL",
        -50000: "50k TL",
        999500: "1000k TL",
        1250000: "1.2M TL",
        1350000: "1.4M TL",
        2000000: "2.0M TL",
        "9999999999999999.99": "10000000000.0M TL",
    }
    expected = {money(amount): formatted for amount, formatted in cases.items()}
    assert apply(display.format_amount, expected, MONEY) == expected
    assert apply(display.format_value, [None, money(0)], MONEY) == {None: "-", 0: "-"}


def test_month_labels(apply):
    expected = {
        date(2022, 1, 15): "Ocak 2022",
        date(2022, 9, 1): "Eylül 2022",
        date(2023, 12, 31): "Aralık 2023",
    }
    assert apply(display.month_label_tr, expected, "date") == expected


def test_percentages_and_shares_round_like_exact_fractions(spark):
    pairs = [
        (Decimal(cents) / 100, Decimal(base))
        for base in (20, -40, 30)
        for cents in range(-3000, 3001)
    ]
    rounded_df = spark.createDataFrame(pairs, f"value {MONEY}, base {MONEY}").select(
        display.round_for_display(percent_change("value", "base")),
        display.share_percent(ratio("value", "base")),
    )
    for (value, base), (change, share) in zip(pairs, rounded_df.collect()):
        exact_change = Fraction(value - base) / abs(Fraction(base)) * 100
        assert change == (float(round(exact_change, 1)) if exact_change else None)
        assert share == float(round(Fraction(value) / Fraction(base) * 100, 1))


def test_round_half_even_tolerates_floating_point_error_at_ties(apply):
    expected = {
        15 * 2.03: 30.4,
        15 * 2.09: 31.4,
        0.1 + 0.35: 0.4,
        30.450000001: 30.5,
        98765432.15: 98765432.2,
    }
    assert (
        apply(lambda value: display.round_half_even(value, 1), expected, "double")
        == expected
    )


def test_fixed_point_has_no_exponent_and_no_negative_zero(apply):
    expected = {-0.04: "%0.0", -4.0: "%-4.0", 123456789.25: "%123456789.2", None: "N/A"}
    assert (
        apply(
            lambda value: display.format_fixed_point(value, 1, prefix="%"),
            expected,
            "double",
        )
        == expected
    )


def test_template_renders_null_field_as_empty_string(apply):
    assert apply(lambda value: display.fill("<{name}>", name=value), ["{x}", None]) == {
        "{x}": "<{x}>",
        None: "<>",
    }


def test_receipt_date_parsing(apply):
    valid = [
        "2022-09-05",
        "2022-9-5",
        "2022-09-05T23:30:00-05:00",
        "2022-09-05Tanything",
    ]
    invalid = [
        "2022",
        "2022-09",
        "2022-02-30",
        "05.09.2022",
        "2022-09-05 10:00:00",
        " 2022-09-05",
        "2022-09-05\n",
    ]
    invalid += ["22-09-05", "0000-01-01", "12022-09-05", "T10:00"]
    assert apply(text.parse_date, valid + invalid) == dict.fromkeys(
        valid, date(2022, 9, 5)
    ) | dict.fromkeys(invalid)


def test_month_parsing(apply):
    valid = ["2024-02", "2024-02-29"]
    invalid = [
        "2024-2",
        "2024-13",
        "2023-02-29",
        " 2024-02",
        "2024-02\n",
        "2024",
        "",
        "02/2024",
    ]
    assert apply(text.parse_month, valid + invalid) == dict.fromkeys(
        valid, date(2024, 2, 1)
    ) | dict.fromkeys(invalid)


def test_amount_parsing(apply):
    valid = {
        "1.005": 1.01,
        "-1.005": -1.01,
        "1.0049": 1,
        " 12.5 ": 12.5,
        "1.5e+3": 1500,
        "+.5": 0.5,
        "7.": 7,
    }
    valid |= {
        "0.005": 0.01,
        "0e99": 0,
        "1e-999999999": 0,
        "9999999999999999.99": "9999999999999999.99",
    }
    invalid = [
        "abc",
        "1.234,56",
        "12 TL",
        " ",
        "NaN",
        "Infinity",
        "1e16",
        "9999999999999999.995",
        "1e999999999",
        "1d",
        "0x1",
    ]
    expected = {
        amount_text: money(amount) for amount_text, amount in valid.items()
    } | dict.fromkeys(invalid)
    assert apply(text.parse_amount, expected) == expected


def test_file_slugs(apply):
    expected = {
        "Göl A.Ş.": "göl_a_ş_",
        "İz-IŞIK_2": "i_z-işik_2",
        "a/../b": "a____b",
        "a🙂b": "a_b",
    }
    assert apply(text.file_slug, expected) == expected


def test_name_normalization(apply):
    expected = {
        "Çağrı  İNŞAAT, Ltd.": "cagriinsaatltd",
        "Négoce 24": "ngoce24",
        "---": "",
    }
    assert apply(text.name_form, expected) == expected


def test_strip_trims_unicode_whitespace(apply):
    padded = "\N{NO-BREAK SPACE}\n a b\t\N{IDEOGRAPHIC SPACE}\N{LINE SEPARATOR}"
    assert apply(text.strip, [padded, " "]) == {padded: "a b", " ": ""}


def test_timestamps_convert_to_utc_dates(apply):
    before_midnight = datetime(2025, 3, 1, 23, 59, tzinfo=timezone.utc)
    before_epoch = datetime(1969, 12, 31, 23, tzinfo=timezone.utc)
    assert apply(utc_day, [before_midnight, before_epoch], "timestamp") == {
        before_midnight: before_midnight.date(),
        before_epoch: before_epoch.date(),
    }


def test_is_object_requires_entire_input_to_be_a_json_object(spark):
    json_objects = ["{}", ' {"a": 1}\n', '{"a": 1, "a": 2}']
    non_object_json = ["[{}]", "null", "12", '"{}"']
    # Synthetic, intentionally malformed JSON.
    malformed_json = [
        None,
        "",
        "{} x",
        "{}{}",
        "{},",
        "{}]",
        "{}}",
        "{}, 1",
        "{}, 1]",
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 1,}',
        "{",
    ]
    bodies = json_objects + non_object_json + malformed_json
    parsed_df = with_parsed_document(
        spark.createDataFrame([(value,) for value in bodies], "body string"), "body"
    )
    rows = parsed_df.select(
        "body",
        is_object().alias("is_object"),
        F.col("document").isNotNull().alias("is_json"),
    ).collect()
    assert [row.body for row in rows if row.is_object] == json_objects
    assert [row.body for row in rows if row.is_json] == json_objects + non_object_json


def test_json_parsing_preserves_types_precision_and_last_duplicate_key(spark):
    body = '{"n": 1234567890123456.785, "s": "first", "s": "\\u015f", "S": "other", "list": [1]}'
    parsed_df = with_parsed_document(
        spark.createDataFrame([(body,)], "body string"), "body"
    )
    row = parsed_df.select(
        value_at("n", "string"),
        string_at("n"),
        string_at("s"),
        value_at("list", "string"),
    ).first()
    assert tuple(row) == ("1234567890123456.785", None, "ş", "[1]")


def test_json_serialization_preserves_nulls_and_turkish_characters(apply):
    assert apply(lambda value: to_json_text(F.struct(value)), ["ş", None]) == {
        "ş": '{"value":"ş"}',
        None: '{"value":null}',
    }
