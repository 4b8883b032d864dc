"""Text statistics computed with built-in Spark functions, without a shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bondlake.functions.binding import bind, evaluate_once

# A run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# The most common function words in English, German, French and Spanish.
STOP_WORDS = """
    the of and to a in is that it for was with as on be by this at are from
    der die das und zu den von mit ist im nicht ein eine für sich auf dem des
    le la les de et un une du en que qui est dans pour pas sur au
    el los las y del al con por para su no se es una
""".split()


def compute_text_metrics(df: DataFrame) -> DataFrame:
    """Replace the `text` column with count metrics, all of which are 0 for null or empty text.

    - `n_words`: words; `word_chars`: total code points in those words;
    - `n_symbols`: occurrences of any of `#*$%&|<>`;
    - `n_lines`: non-blank lines; `n_dup_lines`: those that duplicate an earlier line;
    - `n_repeat_words`: words covered by a trigram that occurs more than once;
    - `n_letters`, `n_capitals`, `n_stop_words`, `n_letterless_words` and `n_sentences`.
    """
    other_columns = [name for name in df.columns if name != "text"]
    text = F.col("text")
    words = F.col("words")
    lines = F.col("lines")
    tokenized_df = (
        df.withColumn("text", F.coalesce(text.cast("string"), F.lit("")))
        .withColumn(
            "words", evaluate_once(F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0))
        )
        .withColumn(
            "lines",
            F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)),
        )
    )
    metrics = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_words_in_repeated_ngrams(words, 3),
        "n_letters": F.length(F.regexp_replace(text, r"\P{L}+", "")),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        "n_stop_words": F.size(F.filter(words, lambda word: word.isin(STOP_WORDS))),
        "n_letterless_words": F.size(
            F.filter(words, lambda word: ~word.rlike(r"\p{L}"))
        ),
        "n_sentences": F.regexp_count(text, F.lit(r"[.?!](?<![.?!]{2})(?!\S)")),
    }
    return tokenized_df.select(
        *other_columns, *(c.cast("long").alias(name) for name, c in metrics.items())
    )


def _count_words_in_repeated_ngrams(words: Column, n: int) -> Column:
    """Count the words covered by an n-gram that occurs more than once.

    Sorting makes equal n-grams adjacent, so the cost for a long text is bounded by the sort.
    """

    def count_covered_words(ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            previous = F.get(ngrams, index - 1)
            following = F.get(ngrams, index + 1)
            return (ngram["words"] == previous["words"]) | (
                ngram["words"] == following["words"]
            )

        starts = F.filter(ngrams, is_duplicate)["start"]
        spans = F.transform(starts, lambda start: F.sequence(start, start + n - 1))
        return F.size(F.array_distinct(F.flatten(spans)))

    def build_ngram(start: Column) -> Column:
        joined = F.concat_ws(
            " ", *(F.get(words, start + offset) for offset in range(n))
        )
        return F.struct(joined.alias("words"), start.alias("start"))

    ngrams = F.transform(F.sequence(F.lit(0), F.size(words) - n), build_ngram)
    return F.when(
        F.size(words) > n, bind(F.sort_array(ngrams), count_covered_words)
    ).otherwise(0)
