"""Repairs undo known damage exactly. The damaged messages and names are made up for the tests."""

import json
import math

from bondlake.quality import queries, repair
from bondlake.schema import FIELDS
from tests.support import (
    assert_same_rows,
    bronze,
    run_sql_definition,
    message,
    messages,
    payload,
    record,
    collect_tuples,
)


def collect_repaired_messages(spark, *payloads):
    duplicated_df = messages(
        spark, *list(map(message, range(len(payloads)), payloads)) * 2
    )
    repaired_df = repair.repair_messages(duplicated_df, queries.FIELD_ALIASES)
    return collect_tuples(repaired_df, "msg_offset", "was_unreadable", *FIELDS)


def test_repair_recovers_original_record_from_corrupt_messages(spark):
    original = record(compramanha=None, vendamanha=math.nan, tipo='série "B"')
    original["dt_update"] = 1_748_865_600_000

    def make_payload(**overrides):
        return payload(**{**original, **overrides})

    def wrap_in_envelope(text):
        return f'{{"schema": {{"type": "struct"}}, "payload": {text}}}'

    was_unreadable = {
        wrap_in_envelope(make_payload()): False,
        make_payload().replace("PUVendaManha", "PU_Venda"): False,
        make_payload(pucompramanha="100,00", puvendamanha="99.0"): True,
        make_payload(compramanha="nan"): True,
        make_payload(data_base="2025-06-02", data_vencimento="1/1/2030"): True,
        make_payload(dt_update="1748865600000"): True,
        wrap_in_envelope(
            make_payload(pubasemanha="98").replace("PUBaseManha", "PU_Base")
        ): False,
    }
    values = [original[name] for name in FIELDS]
    expected = [
        (offset, flag, *values) for offset, flag in enumerate(was_unreadable.values())
    ]
    assert_same_rows(collect_repaired_messages(spark, *was_unreadable), expected)


def test_repair_skips_valid_and_unrecoverable_messages(spark):
    valid = [payload(), json.dumps(json.loads(payload(tipo="2030")), indent=1), "{}"]
    unrecoverable = [None, "", payload()[:-5], f"[{payload()}]", '{"payload": "text"}']
    mistyped = [
        payload(pucompramanha="1.234,56"),
        payload(data_base="2025-02-30"),
        payload(tipo=7),
    ]
    assert collect_repaired_messages(spark, *valid, *unrecoverable, *mistyped) == []


def test_repair_skips_unsupported_number_and_date_formats(spark):
    price_payloads = [
        payload(pucompramanha=text)
        for text in ("12d", "0x1p3", "NaN", "inf", "1 000", "1f")
    ]
    date_payloads = [
        payload(data_base=text)
        for text in ("20250602", "1748822400", "20250602120000", "")
    ]
    assert collect_repaired_messages(spark, *price_payloads, *date_payloads) == []
    ((_, _, *values),) = collect_repaired_messages(spark, payload(pucompramanha="nan"))
    assert values == [record(pucompramanha=None)[name] for name in FIELDS]


def test_only_mojibake_names_are_repaired(spark):
    def to_mojibake(name):
        return name.encode().decode("latin-1")

    names = [
        "Emissão",
        to_mojibake("Emissão"),
        to_mojibake("Emissão"),
        to_mojibake("€"),
        "SÃO",
        "€uro",
        "a",
        None,
    ]
    result_df = repair.find_mojibake_names(
        bronze(spark, *(record(tipo=name) for name in names))
    )
    assert collect_tuples(result_df.drop("family")) == [
        (to_mojibake("Emissão"), "Emissão", 2, 1),
        (to_mojibake("€"), "€", 1, 0),
    ]


def test_mojibake_repair_matches_python_codecs_on_sample_data(spark, data_root):
    expected = []
    for row in (
        run_sql_definition(data_root / "sf0.1", "quality_funnel").dropna().itertuples()
    ):
        try:
            decoded_name = row.tipo.encode("latin-1").decode()
        except UnicodeError:
            continue
        if decoded_name != row.tipo:
            expected.append((row.family, row.tipo, decoded_name, row.raw_rows))
    result_df = queries.garbled_name_repair(spark, str(data_root / "sf0.1")).drop(
        "intact_records"
    )
    assert collect_tuples(result_df) == sorted(expected) != []
