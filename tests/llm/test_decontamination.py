import random
from collections import Counter

import pyarrow as pa
import pytest

from bondlake.definitions import load_sql_definition
from bondlake.llm.decontamination import find_benchmark_matches, flag_contamination
from bondlake.llm.inverted_index import PositionalIndex
from bondlake.llm.queries import benchmark_contamination
from tests.llm import support
from tests.support import assert_matches_sql


def benchmark(spark, *items: tuple[int | None, str | None]):
    schema = pa.schema({"item_id": pa.int64(), "text": pa.string()})
    rows = [dict(zip(schema.names, item)) for item in items]
    return spark.createDataFrame(pa.Table.from_pylist(rows, schema))


def brute_force_matches(
    texts: list[list[str]], phrase: list[str], slop: int
) -> list[tuple]:
    word_counts = Counter(word for text in texts for word in text)
    rarest_offset = min(
        range(len(phrase)), key=lambda offset: word_counts[phrase[offset]]
    )
    matches = []
    for key, text in enumerate(texts):
        for start in (
            pos - rarest_offset
            for pos, word in enumerate(text)
            if word == phrase[rarest_offset]
        ):
            word_positions = [
                [
                    pos
                    for pos in range(len(text))
                    if text[pos] == word and abs(pos - expected_pos) <= slop
                ]
                for expected_pos, word in enumerate(phrase, start)
            ]
            if all(word_positions):
                matches.append(
                    (
                        key,
                        start,
                        sorted(
                            {pos for positions in word_positions for pos in positions}
                        ),
                    )
                )
    return matches


@pytest.mark.parametrize(("slop", "large"), [(0, False), (2, False), (1, True)])
def test_persisted_index_matches_brute_force(spark, tmp_path, request, slop, large):
    if large:
        request.getfixturevalue("at_scale")
    rng = random.Random(slop)
    texts = [rng.choices("aaaabbcde", k=rng.randrange(40)) for _ in range(30)]
    phrases = ["a", "e e", "a b a", "a a c b", "d a b a a", "a b unseen"]
    docs = support.documents(spark, map(" ".join, texts)).withColumnRenamed(
        "doc_id", "key"
    )
    PositionalIndex.build(docs, str(tmp_path / "index"))

    index = PositionalIndex.open(spark, str(tmp_path / "index"))
    rows = find_benchmark_matches(
        index, benchmark(spark, *enumerate(phrases)), slop=slop
    ).collect()
    for item_id, phrase in enumerate(phrases):
        actual = [
            (row.key, row.start, row.positions)
            for row in rows
            if row.items == [str(item_id)]
        ]
        assert sorted(actual) == brute_force_matches(texts, phrase.split(), slop)


def test_edge_case_rows_and_match_thresholds(spark):
    words = support.random_text(1, 20).split()
    thirteen_gram = " ".join(words[3:16])
    twelve_gram = " ".join(words[:12])
    items = [
        (9, " ".join(words)),
        (9, " ".join(words)),
        (10, thirteen_gram),
        (2, "Éa short"),
    ]
    items += [(3, None), (4, "?!"), (None, "nameless item")]
    texts = [
        None,
        "",
        twelve_gram,
        thirteen_gram.upper().replace(" ", "_, "),
        "ÉA SHORT",
        "ÉA SHORT",
    ]
    texts += ["éa short", "a nameless item"]
    texts += [
        f"{support.random_text(2, num_words)} {thirteen_gram}"
        for num_words in (247, 248, 60_000)
    ]
    docs = support.documents(spark, texts, [0, 1, 2, 3, 4, 4, 5, 6, 7, 8, None])
    result = flag_contamination(
        support.with_conflicting_columns(docs, "items"),
        support.with_conflicting_columns(benchmark(spark, *items), "terms"),
    )
    rows = support.collect_sorted(result)
    assert [
        (row["n_words"], row["n_hit"], row["items"], row["contaminated"])
        for row in rows
    ] == [
        (0, 0, [], False),
        (0, 0, [], False),
        (12, 0, [], False),
        (13, 13, ["10", "9"], True),
        (2, 2, ["2"], True),
        (2, 2, ["2"], True),
        (2, 0, [], False),
        (3, 2, [], True),
        (260, 13, ["10", "9"], True),
        (261, 13, ["10", "9"], False),
        (60_013, 13, ["10", "9"], False),
    ]
    support.assert_conflicting_columns_preserved(rows)


def test_handles_empty_corpus_or_benchmark(spark):
    assert (
        flag_contamination(
            support.documents(spark, []), benchmark(spark, (1, "a"))
        ).count()
        == 0
    )
    (row,) = flag_contamination(
        support.documents(spark, ["a b"]), benchmark(spark)
    ).collect()
    assert (row.n_words, row.n_hit, row.contaminated) == (2, 0, False)


def test_query_matches_sql_definition(spark, data_root):
    sample_dir = data_root / "sf0.01"
    result = benchmark_contamination(spark, str(sample_dir))
    assert_matches_sql(
        result, sample_dir, load_sql_definition("benchmark_contamination")
    )
    assert not result.filter("contaminated").isEmpty()
