"""Detect benchmark contamination in training documents using a positional inverted index."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bondlake.functions.binding import bind
from bondlake.llm.corpus import Corpus
from bondlake.llm.inverted_index import PositionalIndex, term_of, extract_words
from bondlake.llm.workspace import Workspace, store
from bondlake.operators.skew import Lookup


def find_benchmark_matches(
    index: PositionalIndex, benchmark: DataFrame, ngram_size: int = 13, slop: int = 0
) -> DataFrame:
    """Find all occurrences of the benchmark items' word n-grams in the index.

    `benchmark` must have `item_id` and `text`. An item shorter than `ngram_size` is treated as a
    single n-gram. Returns the columns of `PositionalIndex.search` plus `items`, the IDs (as
    strings) of all items that contain the matched n-gram.
    """

    def build_ngrams(terms: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.size(terms) - ngram_size + 1, F.lit(1))
        )
        return F.transform(starts, lambda start: F.slice(terms, start, ngram_size))

    ngrams = benchmark.select(
        F.col("item_id").cast("string").alias("item"),
        F.explode(
            bind(F.transform(extract_words(F.col("text")), term_of), build_ngrams)
        ).alias("terms"),
    )
    distinct_ngrams = ngrams.groupBy("terms").agg(F.collect_set("item").alias("items"))
    phrases = store(
        distinct_ngrams.withColumn("phrase", F.monotonically_increasing_id()), "phrases"
    )
    return Lookup(phrases.select("phrase", "items")).join(
        index.search(phrases, slop), ["phrase"]
    )


def flag_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = 13,
    slop: int = 0,
    min_percent: int = 5,
) -> DataFrame:
    """Measure each document's overlap with the benchmark and flag contaminated documents.

    Matching ignores punctuation and ASCII case. `slop` allows words to be up to that many positions
    from their expected position. Uses only built-in Spark functions (no UDFs).

    Returns `docs` with the following columns, overwriting any with the same name:

    - `n_words` and `n_hit`: the total word count and the number of words covered by any match;
    - `items`: the sorted IDs of the matched items, as strings;
    - `contaminated`: true if `n_hit` is positive and at least `min_percent` percent of `n_words`.

    Null text in either table is treated as empty, and long texts are not truncated. An item with a
    null ID counts towards `n_hit` but is omitted from `items`, and duplicate items are listed once.
    Every document row gets a result, including duplicates. An empty benchmark produces no matches.
    """
    corpus = Corpus(docs)
    with Workspace(docs.sparkSession, "decontamination") as workspace:
        index = PositionalIndex.build(
            corpus.select("text"), workspace.new_path("postings")
        )
        hits = _aggregate_matches(
            find_benchmark_matches(index, benchmark, ngram_size, slop)
        )
        counts = store(index.text_lengths().join(hits, "key", "left"), "contamination")

    def build_output_columns(stats: Column) -> dict[str, Column]:
        n_words = F.zeroifnull(stats["n_words"])
        n_hit = F.zeroifnull(stats["n_hit"])
        return {
            "n_words": n_words,
            "n_hit": n_hit,
            "items": F.coalesce(stats["items"], F.array()),
            "contaminated": (n_hit > 0) & (100 * n_hit >= min_percent * n_words),
        }

    return corpus.attach(counts, build_output_columns)


def _aggregate_matches(matches: DataFrame) -> DataFrame:
    # The arrays are zipped only to collect both sets in one pass. The shorter one is null-padded.
    exploded = matches.select("key", F.inline(F.arrays_zip("positions", "items")))
    return exploded.groupBy("key").agg(
        F.size(F.collect_set("positions")).cast("long").alias("n_hit"),
        F.sort_array(F.collect_set("items")).alias("items"),
    )
