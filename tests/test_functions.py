"""Column functions against plain Python. The broken lines and JSON are made up for the tests."""

import csv
import json
import math
import random
from datetime import date, datetime, timedelta, timezone
from decimal import ROUND_HALF_UP, Decimal, localcontext
from functools import partial

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from bondlake.functions import csv_text, json_text, routing, times
from bondlake.functions.numbers import ExactMean
from bondlake.operators.frames import create_local_df
from bondlake.schema import (
    DOUBLE,
    JSON_NAMES,
    LONG,
    RECORD_SCHEMA,
    STRING,
    TIMESTAMP,
    struct_of,
)
from tests.support import assert_same_rows, bronze, payload, record


@pytest.fixture
def apply(spark):
    def evaluate(column_fn, values, data_type=STRING):
        df = create_local_df(
            spark, [(value,) for value in values], struct_of(value=data_type)
        )
        return [
            result
            for (result,) in df.coalesce(1).select(column_fn(F.col("value"))).collect()
        ]

    return evaluate


def test_epoch_millis_round_down_and_ignore_daylight_saving(apply):
    dst_gap = datetime(2017, 10, 15, 0, 30)
    timestamps = [
        dst_gap,
        datetime(1969, 12, 31, 23, 59, 59, 999_500),
        datetime(9999, 12, 31),
    ]
    expected = [
        (ts - datetime(1970, 1, 1)) // timedelta(milliseconds=1) for ts in timestamps
    ]
    assert apply(times.epoch_millis, timestamps, TIMESTAMP) == expected
    formatted = [ts.isoformat(" ", "seconds") for ts in timestamps]
    assert apply(times.millis_to_text, expected, LONG) == formatted
    assert apply(times.millis_to_date, expected, LONG) == [
        ts.date() for ts in timestamps
    ]


def test_out_of_range_epoch_millis_decode_to_null(apply):
    invalid_millis = [2**63 - 1, -(2**63), None]
    assert apply(times.millis_to_text, invalid_millis, LONG) == [None] * 3
    assert apply(times.millis_to_date, invalid_millis, LONG) == [None] * 3


def test_timezone_aware_literal_is_converted_to_utc(apply):
    ts = datetime(2026, 1, 1, tzinfo=timezone(timedelta(hours=-3)))
    assert apply(lambda _: times.timestamp(ts), [""]) == [datetime(2026, 1, 1, 3)]


def exact_means(spark, groups):
    rows = [
        (group_id, value) for group_id, values in enumerate(groups) for value in values
    ]
    mean = ExactMean("value", places=2)
    grouped = create_local_df(
        spark, rows, struct_of(number=LONG, value=DOUBLE)
    ).groupBy("number")
    return grouped.agg(*mean.sums()).select("number", mean.value()).collect()


def test_exact_mean_matches_decimal_arithmetic(spark):
    def decimal_mean(values):
        with localcontext(prec=60):
            total = sum(
                Decimal(repr(v)).quantize(Decimal("1e-6"), ROUND_HALF_UP)
                for v in values
            )
            return float((total / len(values)).quantize(Decimal("0.01"), ROUND_HALF_UP))

    rng = random.Random(1)
    groups = [
        [1.0, 1.01],
        [-1.0, -1.01],
        [2.0049995],
        [0.005] * 999 + [0.004999],
        [-0.001],
    ]
    for _ in range(300):
        magnitude, decimals = 10 ** rng.randrange(9), rng.choice([2, 3, 7])
        groups.append(
            [
                round(rng.uniform(-magnitude, magnitude), decimals)
                for _ in range(rng.randint(1, 2))
            ]
        )
    for magnitude in (1e9, 2e9, -2e9, 1e12):
        cents = (
            round(magnitude * 100) + rng.randrange(-9999, 9999) for _ in range(200)
        )
        groups += [[cent / 100, (cent + 1) / 100] for cent in cents]
    groups += [[3e20, -3e20, 0.015], [1.5e24, 2.5e24]]
    groups += [[1e30, -1e30, 2e9 + 0.015], [-5e18, 1e18, 1.0]]
    assert dict(exact_means(spark, groups)) == dict(
        enumerate(map(decimal_mean, groups))
    )


def test_exact_mean_handles_non_finite_null_and_extreme_values(spark):
    inf, nan = math.inf, math.nan
    groups = [[1.0, nan], [1.0, inf], [inf, -inf], [None], [None, 3.0], [1e300, 1.0]]
    assert_same_rows(
        exact_means(spark, groups), enumerate([nan, inf, nan, None, 3.0, 5e299])
    )


def test_numbers_and_dates_are_parsed_strictly(apply):
    numbers = {" 6,12 ": 6.12, "+6.12": 6.12, "-7": -7.0}
    numbers |= dict.fromkeys(
        ["1.234,56", "5,", ",5", "1e3", "NaN", "6\t", "6\r", "٣", "", "nan"]
    )
    assert apply(csv_text.parse_number, numbers) == list(numbers.values())
    dates = {"1/2/2026": date(2026, 2, 1), " 29/02/2024 ": date(2024, 2, 29)}
    dates |= dict.fromkeys(
        ["29/02/2026", "1/2/26", "2026-02-01", "0/1/2026", "1/1/0000", ""]
    )
    assert apply(csv_text.parse_date, dates) == list(dates.values())


def test_numbers_are_formatted_for_export(apply):
    cases = {
        1.005: "1,01",
        -0.004: "0,00",
        1234567.0: "1234567,00",
        1e40: "1" + "0" * 40 + ",00",
    }
    cases |= dict.fromkeys([None, math.nan, -math.inf])
    assert apply(csv_text.format_number, cases, DOUBLE) == list(cases.values())


def test_split_fields_matches_csv_module(apply):
    rng = random.Random(2)
    lines = ["".join(rng.choices('";aé ', k=rng.randrange(1, 12))) for _ in range(2000)]
    lines.append('"' + 'x""' * 20_000 + '";end')
    fields = apply(
        lambda line: F.transform(csv_text.split_fields(line), csv_text.unquote), lines
    )
    assert fields == [next(csv.reader([line], delimiter=";")) for line in lines]


def test_each_line_is_decoded_with_detected_charset(apply):
    lines = {
        b"": ("ascii", ""),
        b"a\r\r": ("ascii", "a\r"),
        "título\r".encode(): ("utf-8", "título"),
        "título\x85".encode("latin-1"): ("latin-1", "título\x85"),
        "\ufeff\ufeffa".encode(): ("utf-8", "\ufeffa"),
        b"\xed\xa0\x80": ("latin-1", "\xed\xa0\x80"),
        b"\xc0\x80": ("latin-1", "\xc0\x80"),
    }
    charsets = apply(csv_text.charset_of, lines, BinaryType())
    decoded_lines = apply(csv_text.decode_line, lines, BinaryType())
    assert list(zip(charsets, decoded_lines)) == list(lines.values())


def test_load_and_backfill_routing_rules(apply):
    names = ["IPCA", "ipca", "Selic", "IPCA Prefixado", None]
    assert apply(partial(routing.loads_into, "ipca"), names) == [
        True,
        True,
        False,
        True,
        False,
    ]
    assert apply(partial(routing.loads_into, "pre"), names) == [
        False,
        False,
        False,
        True,
        False,
    ]
    assert apply(routing.backfill_family, names) == [
        "ipca",
        "pre",
        "pre",
        "ipca",
        "pre",
    ]


def edge_case_payloads():
    base = payload(tipo='série "B" \\ 2030')
    payloads = [
        base,
        payload(pucompramanha=math.nan, puvendamanha=-math.inf, dt_update=2**63 - 1),
        payload(pucompramanha=10**30, compramanha=1e-300),
        payload(pucompramanha="NaN"),
        payload(dt_update=2**63),
        payload(dt_update=5.0),
        payload(tipo=7),
        payload(tipo='\\"' * 20_000),
        '{"Tipo": 7, "Tipo": "last"}',
        '{"Tipo": "first", "Tipo": null, "tipo": 1, "": {"a": [1]}, "end": 0}',
        '{"\\u0054ipo": "escaped", "CompraManha": 1e400}',
        '{"Tipo": "a"},{"end":0}]',
        "{'Tipo': 'a'}",
        '{"Tipo": "a",}',
        *(
            f'{{"CompraManha": {token}}}'
            for token in ("+Infinity", "-INF", "+INF", "1e+2")
        ),
        '{"Tipo": "+INF", "INF": 1}',
        ' \n{"Tipo": "a"}\r\n',
        *["", " ", "{}", "[]", "[{}]", "null", '"text"', "{} {}", "{},{}", None],
    ]
    rng = random.Random(3)
    for _ in range(3000):
        pos = rng.randrange(len(base) + 1)
        payloads.append(
            base[:pos] + rng.choice('"\\,:{}[] 0e.-') + base[pos + rng.randrange(3) :]
        )
    return payloads


def parse_json_object(text):
    try:
        parsed = json.loads(text or "")
    except ValueError:
        return None
    return parsed if isinstance(parsed, dict) else None


def json_type(value):
    if type(value) is int:
        return "bigint" if -(2**63) <= value < 2**63 else "double"
    type_names = {
        float: "double",
        str: "string",
        bool: "boolean",
        list: "array",
        dict: "struct",
    }
    return type_names.get(type(value))


def expected_record(text):
    members = parse_json_object(text)
    if members is None:
        return None
    values = []
    for field in RECORD_SCHEMA:
        value = members.get(JSON_NAMES[field.name])
        if field.dataType == DOUBLE and type(value) is int:
            value = float(value)
        if json_type(value) not in (None, field.dataType.simpleString()):
            return None
        values.append(value)
    return tuple(values)


def test_decode_record_matches_json_module(apply):
    payloads = edge_case_payloads()
    for text, decoded in zip(
        payloads, apply(json_text.decode_record, payloads), strict=True
    ):
        assert repr(decoded and tuple(decoded)) == repr(expected_record(text)), text


def test_inferred_member_types_match_json_module(apply):
    payloads = edge_case_payloads()
    inferred = apply(
        lambda text: json_text.infer_member_types(json_text.to_schema_template(text)),
        payloads,
    )
    for text, members in zip(payloads, inferred, strict=True):
        if (expected := parse_json_object(text)) is None:
            assert members is None, text
        else:
            expected_types = [
                (name, json_type(value)) for name, value in expected.items()
            ]
            assert sorted(map(tuple, members)) == sorted(expected_types), text


def test_encode_record_writes_explicit_nulls_and_unquoted_non_finite_numbers(spark):
    overrides = {
        "compramanha": None,
        "pucompramanha": math.nan,
        "puvendamanha": -math.inf,
    }
    overrides["tipo"] = 'Manha":"NaN"\n'
    (encoded,) = (
        bronze(spark, record(**overrides)).select(json_text.encode_record()).first()
    )
    assert json.dumps(json.loads(encoded)) == payload(**overrides)
