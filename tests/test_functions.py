"""Edge case tests for column expressions."""

from datetime import date
from decimal import Decimal

from afterbill.functions.money import cents_to_units, derived_payment_reason
from afterbill.functions.payloads import payload_schema_signature, with_payload_ids
from afterbill.functions.text import ascii_lower, ascii_upper, build_url, term_key
from afterbill.functions.times import (
    seconds_between,
    utc_date,
    utc_month_label,
    utc_period_start,
    utc_year,
)
from tests.builders import at


def evaluate(spark, schema, rows, *columns):
    results = spark.createDataFrame(rows, schema).select(*columns).collect()
    return [tuple(row) if len(columns) > 1 else row[0] for row in results]


def test_keys_and_urls_propagate_nulls(spark):
    rows = [("T_1", "a b"), ("", ""), (None, "x"), ("T", None)]
    assert evaluate(
        spark,
        "term_code string, id string",
        rows,
        term_key("id"),
        build_url("<", "id", ">"),
    ) == [
        ("T_1_a b", "<a b>"),
        ("_", "<>"),
        (None, "<x>"),
        (None, None),
    ]


def test_case_conversion_preserves_non_ascii_characters(spark):
    assert evaluate(
        spark, "text string", [("aZéÉß",)], ascii_upper("text"), ascii_lower("text")
    ) == [("AZéÉß", "azéÉß")]


def test_cents_convert_exactly(spark):
    rows = [(1,), (-250,), (999_999_999_999_999_999,), (None,)]
    expected = [Decimal("0.01"), Decimal("-2.50"), Decimal("9999999999999999.99"), None]
    assert evaluate(spark, "cents bigint", rows, cents_to_units("cents")) == expected


def test_payment_reason_is_derived_from_amounts(spark):
    cases = {
        (5, 5): "Full Payment Facilitated",
        (0, 0): "Full Payment Facilitated",
        (5, 3): "Hit funding cap",
        (None, 3): "Hit funding cap",
        (5, 0): "Other Payment Status",
        (5, -1): "Other Payment Status",
        (None, None): "Other Payment Status",
    }
    assert evaluate(
        spark,
        "cost int, funded int",
        list(cases),
        derived_payment_reason("cost", "funded"),
    ) == list(cases.values())


def test_date_functions_use_utc_regardless_of_session_timezone(spark):
    columns = (
        utc_date("time"),
        utc_period_start("week", "time"),
        utc_month_label("time"),
        utc_year("time"),
    )
    rows = [(at(),), (at(microseconds=-1),), (at(-19723, microseconds=-1),)]
    assert evaluate(spark, "time timestamp", rows, *columns) == [
        (date(2024, 1, 1), date(2024, 1, 1), "2024-01", 2024),
        (date(2023, 12, 31), date(2023, 12, 25), "2023-12", 2023),
        (date(1969, 12, 31), date(1969, 12, 29), "1969-12", 1969),
    ]


def test_seconds_between_floors_positive_and_negative_durations(spark):
    rows = [
        (at(seconds=0.9), at(seconds=0.9 + offset))
        for offset in (0.999999, 1, -0.000001)
    ]
    assert evaluate(
        spark, "a timestamp, b timestamp", rows, seconds_between("a", "b")
    ) == [0, 1, -1]


def test_payloads_are_parsed_strictly(spark):
    # Synthetic payloads; the invalid ones are intentionally malformed.
    valid_cases = {
        '{"user":{"employeeId":"E1"}}': "E1",
        ' {\n "x": [1], "user": {"employeeId": "\\u00c9\\"1\\""}}\n': "É1",
        '{"user":{"employeeId":12}}': "12",
        '{"user":{"employeeId":1.0}}': "1.0",
        '{"user":{"employeeId":false}}': "false",
        '{"user":{"employeeId":{"b": 1, "a": ["x"]}}}': "{b:1,a:[x]}",
        '{"user":{"employeeId":""}}': "",
        '{"user":{"employeeId":"null"}}': "null",
        '{"fault":1,"fault":2,"user":{"employeeId":"E2"}}': "E2",
        '{"user":{"employeeId":null}}': None,
        '{"User":{"employeeId":"E1"}}': None,
        '{"x":{"user":{"employeeId":"E1"}}}': None,
        '{"user":[{"employeeId":"E1"}]}': None,
        '{"user":"{\\"employeeId\\":1}"}': None,
        "{}": None,
    }
    payload = '{"user":{"employeeId":"E1"}}'
    invalid_cases = [
        *[
            None,
            "",
            " ",
            "null",
            "1",
            '""',
            "[]",
            f"[{payload}]",
            '{"x":NaN}',
            '{"user":1,}',
            '{"x":"a\tb"}',
            '{"x":01}',
        ],
        *[payload[:length] for length in range(1, len(payload))],
        *[payload + suffix for suffix in ("x", "}", "]}", "{}", ",{}", ",", ',"x":1')],
        payload.replace('"', "'"),
    ]
    df = spark.createDataFrame(
        [(text,) for text in [*valid_cases, *invalid_cases]], "text string"
    )
    actual = {
        row.text: (row.readable, row.employee_id)
        for row in with_payload_ids(df, "text").collect()
    }
    assert actual == {
        text: (True, value) for text, value in valid_cases.items()
    } | dict.fromkeys(invalid_cases, (False, None))


def test_payloads_with_trailing_text_are_invalid(spark):
    payload = '{"user":{"employeeId":"a"}}'
    # Synthetic suffixes crafted to close any brackets a parser may have wrapped around the payload.
    suffixes = [
        '],"x":[1',
        "]}",
        '],"docs":[{}',
        ',{"seal":"0"}]}',
        "}",
        ',"closed":true}',
        ',"x":1',
    ]
    df = spark.createDataFrame(
        [(payload + suffix,) for suffix in ["", *suffixes]],
        "supporting_information string",
    )
    valid_row, *malformed_rows = (
        with_payload_ids(df)
        .select("readable", payload_schema_signature().alias("layout"))
        .collect()
    )
    assert valid_row.readable and valid_row.layout is not None
    assert all(
        row.readable is False and row.layout != valid_row.layout
        for row in malformed_rows
    )


def test_numeric_ids_preserve_original_formatting(spark):
    values = [
        "12345678.0",
        "-12345678.5",
        "0.0001",
        "1.5",
        "12345678901234567890123",
        '"1.2E7"',
        '"a.E"',
    ]
    values += [
        "1.50",
        "1e3",
        "-0",
        "1e400",
        "[12345678.0,-0,true]",
        "0.12345678901234567890123",
        '"Infinity"',
    ]
    note = 'says \\"1.0\\" \\\\' * 20_000
    rows = [
        (
            f'{{"note":"{note}","old":{{"employeeId":7.5}},"user":{{"employeeId" : {value}}}}}',
        )
        for value in values
    ]
    actual = with_payload_ids(
        spark.createDataFrame(rows, "supporting_information string")
    ).collect()
    assert [row.employee_id for row in actual] == [value.strip('"') for value in values]
