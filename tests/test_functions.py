"""Tests for the scalar column functions. The malformed JSON is synthetic."""

import json
import random
from datetime import date, datetime, timezone

import pytest
from pyspark.sql.functions import col, expr

from tests.awkward_tables import EXACT_FIELD_CASES
from tests.support import make_df, raw, records
from trustgauge.functions import json_text, text, times
from trustgauge.functions.columns import typed_lit
from trustgauge.functions.scores import score_band
from trustgauge.functions.sql_text import quote_text
from trustgauge.runtime import session_settings
from trustgauge.sources.payloads import Field, PayloadLayout

TYPE_NAMES = {
    dict: "object",
    list: "array",
    str: "string",
    int: "number",
    float: "number",
    bool: "boolean",
}


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def evaluate(spark, request):
    def evaluate_expression(expression, values):
        df = make_df(spark, [{"x": value} for value in values], "x STRING")
        return [row["result"] for row in records(df.select(expression.alias("result")))]

    with session_settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield evaluate_expression


def strict_type(document):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return TYPE_NAMES.get(
            type(json.loads(document, parse_constant=reject_constant)), "null"
        )
    except ValueError:
        return None


def generate_fuzzed_documents():
    """Yield JSON documents with up to three random mutations each; some remain valid."""
    rng = random.Random(7)
    originals = [
        '{"a": "x\\"y\\u00e9", "b": [10, {"c": null}], "d:1,": -2.5e3}',
        '[{"a": "1"}, {"a": true}]',
        '"a" ',
    ]
    for _ in range(4000):
        document = rng.choice(originals)
        for _ in range(rng.randrange(4)):
            offset = rng.randrange(len(document) + 1)
            inserted = rng.choice(["", "", *"{}[]\",:\\'\n\t 0-.e", "NaN"])
            document = (
                document[:offset]
                + inserted
                + document[offset + rng.choice([0, 1, 1, 5, 99]) :]
            )
        yield document


def test_json_validation_matches_strict_parser(evaluate):
    documents = list(generate_fuzzed_documents())
    expected_types = list(map(strict_type, documents))
    is_object = [json_type == "object" for json_type in expected_types]
    assert evaluate(json_text.json_type("x"), documents) == expected_types
    assert (
        evaluate(json_text.parse_object_fields("x", ["a"]).isNotNull(), documents)
        == is_object
    )
    assert (
        evaluate(
            json_text.parse_object_as_map(json_text.skeleton("x")).isNotNull(),
            documents,
        )
        == is_object
    )


@pytest.mark.usefixtures("evaluate")
def test_fields_are_extracted_as_strings(spark):
    cases = {
        '{"a": "", "b": "second"}': "",
        '{"a": null, "b": "second"}': "second",
        '{"a": 10000000000000000000001}': "10000000000000000000001",
        '{"a": {"z": 1, "b": [true, "\\u00e9"]}}': '{"z":1,"b":[true,"é"]}',
        '{"a": "twice", "a": "twice"}': "twice",
        '{"A": 1, "c": {"a": 1}}': None,
        '{"a": 1}, {"a": 2}]': None,
        None: None,
        **EXACT_FIELD_CASES,
    }
    extracted_df = PayloadLayout(first=Field("a", "b")).extract(
        make_df(spark, map(raw, cases)), "first"
    )
    assert [row.first for row in extracted_df.collect()] == list(cases.values())


def test_json_numbers_are_preserved_verbatim(evaluate):
    rng = random.Random(8)

    def generate_digits(max_length):
        return "".join(rng.choices("00123456789", k=rng.randint(1, max_length)))

    numbers = [
        f"{rng.choice(['', '-'])}{int(generate_digits(9))}.{generate_digits(9)}"
        for _ in range(2000)
    ]
    numbers += ["1234567890123456789.12", "1e400", "1E2", "-2.5e-400"]
    objects = [f'{{"a":{number},"b":"1.50,"}}' for number in numbers]
    assert evaluate(json_text.parse_object_fields("x", "a")["a"], objects) == numbers
    arrays = [[number, obj, f'"{number}"'] for number, obj in zip(numbers, objects)]
    assert (
        evaluate(
            json_text.extract_json_elements("x"),
            [f"[{' , '.join(elements)}]" for elements in arrays],
        )
        == arrays
    )


def test_array_elements_preserve_json_type(evaluate):
    elements = [
        "12",
        12,
        "{}",
        {},
        None,
        "null",
        "",
        'a"\\\n',
        [""],
        {"k": "v", "n": None},
        1.5,
        '"x' * 50_000,
    ]
    [actual] = evaluate(
        json_text.extract_json_elements("x"), [json.dumps(elements, indent=1)]
    )
    assert list(map(json.loads, actual)) == elements


def test_json_strings_are_not_parsed_as_objects_or_arrays(evaluate):
    arrays = [
        '[{"a": 1}, {}]',
        '[{"a": 1}, "{}"]',
        '["\\u007B}"]',
        '[{"a": "{}"}]',
        "[{}, null]",
        "[]",
    ]
    actual = evaluate(json_text.extract_json_elements("x"), arrays)
    assert [list(map(json.loads, elements)) for elements in actual] == list(
        map(json.loads, arrays)
    )

    objects = {
        '{"a": []}': True,
        '{"a": ["["]}': True,
        '{"a": "[]"}': False,
        '{"a": "\\u005b]"}': False,
    }
    assert evaluate(
        json_text.is_array_field("x", json_text.parse_object_fields("x", "a"), "a"),
        objects,
    ) == [*objects.values()]


def test_is_truthy_uses_parsed_value_not_raw_text(evaluate):
    values = [
        None,
        False,
        0,
        0.0,
        -0.0,
        "",
        [],
        {},
        True,
        "false",
        "0",
        "[]",
        "{}",
        0.1,
        [0],
        " ",
    ]
    truthy = json_text.is_truthy("x", json_text.parse_object_fields("x", "a"), "a")
    assert evaluate(truthy, [json.dumps({"a": value}) for value in values]) == list(
        map(bool, values)
    )
    assert evaluate(truthy, ['{"a": 0.00}', '{"a": -0e5}', '{"a": "0.00"}']) == [
        False,
        False,
        True,
    ]


@pytest.mark.parametrize(
    "rule, cases",
    [
        (
            text.normalize_name,
            {"  ÉTÉ ": "été", "\tA\u00a0": "\ta\u00a0", "": "", None: None},
        ),
        (
            text.keyword,
            {"\u2003 Skip\t\u00a0": "skip", "a b": "a b", "\u200bx": "\u200bx"},
        ),
        (
            text.parse_flag,
            {
                " YES\n": True,
                "t": True,
                "0": False,
                "2": None,
                "": None,
                "\u00a0y": None,
                None: None,
            },
        ),
        (text.parse_flag_or_false, {None: False, "junk": None, "1": True}),
        (
            text.parse_decimal,
            {
                " -1.5e1 ": -15,
                "+7": 7,
                "NaN": None,
                "1d": None,
                "0x1": None,
                "1\n": None,
                "": None,
            },
        ),
        (
            text.normalize_status,
            {"PASSED": "Pass", "partially": "Partial", "fail": "Fail", None: "Unknown"},
        ),
        (
            text.is_blank,
            {
                None: True,
                "": True,
                text.WHITE_SPACE: True,
                " x ": False,
                "\u200b": False,
                "\x1f": False,
            },
        ),
        (
            lambda x: score_band(col(x).cast("double")),
            {"90": "Green", "89.99": "Yellow", "74.99": "Red", None: "Red"},
        ),
        (
            times.parse_utc_second,
            {
                "2024-01-05T13:22:10Z": datetime(
                    2024, 1, 5, 13, 22, 10, tzinfo=timezone.utc
                ),
                "2024-01-05 13:22:10": None,
                "2024-02-30T00:00:00Z": None,
            },
        ),
        (
            lambda x: times.utc_date(times.parse_utc_second(x)),
            {"1969-12-31T23:59:59Z": date(1969, 12, 31)},
        ),
    ],
)
def test_scalar_functions_return_expected_values(evaluate, rule, cases):
    assert evaluate(rule("x"), cases) == list(cases.values())


def test_literals_round_trip_through_sql_parser(evaluate):
    special_chars = "it's \\n ${spark.app.name} \n\u00a0 é 😀 %_ {}"
    assert evaluate(expr(quote_text(special_chars)), [""]) == [special_chars]
    assert evaluate(typed_lit([special_chars, None], "ARRAY<STRING>"), [""]) == [
        [special_chars, None]
    ]
