"""Reading single Bronze lines. The lines, damaged ones included, are made up for the test."""

from bondlake.sources.lake import read_bronze


def test_read_bronze_parses_seq_only_from_trailing_integer_field_and_skips_blank_lines(
    spark, tmp_path
):
    expected = {
        '{"Tipo":"a","seq":7}': 7,
        ' {"Tipo": "Emissão, b", "seq": -8} \r': -8,
        '{"Tipo":"a","seq":9223372036854775807}': 2**63 - 1,
        '{"Tipo":"a","seq":9223372036854775808}': None,
        '{"Tipo":"a","seq":07}': None,
        '{"Tipo":"a","seq":"7"}': None,
        '{"seq":7,"Tipo":"a"}': None,
        '{"Tipo":"a","extra":{"n":1,"seq":7}}': None,
        '"seq":7}': None,
    }
    (tmp_path / "records.json").write_bytes(
        "\n".join(["", *expected, " \t\r"]).encode()
    )
    records = read_bronze(spark, str(tmp_path)).collect()
    assert [record.seq for record in records] == list(expected.values())
