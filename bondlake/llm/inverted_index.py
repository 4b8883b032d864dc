"""A positional inverted index implemented with built-in Spark functions only (no UDFs)."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bondlake.llm.workspace import store
from bondlake.operators.skew import Lookup

# A word is a run of ASCII letters, digits and non-ASCII characters.
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_POSTING_SCHEMA = "term long, key long, position int"


def extract_words(text: Column) -> Column:
    """Split text into words, preserving case. Null text returns an empty array."""
    return F.regexp_extract_all(
        F.coalesce(text.cast("string"), F.lit("")), F.lit(_WORD_PATTERN), 0
    )


def term_of(word: Column) -> Column:
    """Return the index term for a word: its 64-bit hash after lowercasing ASCII letters."""
    # `translate` is slow, but `lower` also changes non-ASCII letters, so it only suits ASCII words.
    is_ascii = F.octet_length(word) == F.length(word)
    ascii_lowercased = F.translate(word, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())
    return F.xxhash64(F.when(is_ascii, F.lower(word)).otherwise(ascii_lowercased))


@dataclass(frozen=True)
class PositionalIndex:
    """An inverted index with one (`term`, `key`, `position`) posting per word occurrence."""

    postings: DataFrame

    @classmethod
    def build(cls, texts: DataFrame, path: str) -> "PositionalIndex":
        """Index the `text` column into a new directory. `key` must be unique.

        Each task writes a segment for its own partition, sorted by term. This avoids a shuffle and
        spreads the posting list of a frequent term across all segments.
        """
        words = texts.select(
            "key", F.posexplode(extract_words(F.col("text"))).alias("position", "word")
        )
        postings = words.select(term_of(F.col("word")).alias("term"), "key", "position")
        postings.sortWithinPartitions("term").write.parquet(path)
        return cls.open(texts.sparkSession, path)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "PositionalIndex":
        return cls(spark.read.schema(_POSTING_SCHEMA).parquet(path))

    def text_lengths(self) -> DataFrame:
        """Return `key` and `n_words` for each text with at least one word."""
        return self.postings.groupBy("key").agg(F.count("*").alias("n_words"))

    def search(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Find all occurrences of `phrases`, given as rows of a unique `phrase` ID and its `terms`.

        A `slop` of 0 is an exact phrase match. Otherwise it is a proximity match: each term must be
        within `slop` of its expected position relative to the phrase's rarest term.

        Returns `phrase`, `key`, the `start` derived from the rarest term, and the sorted
        `positions` of the matched words. A phrase with no terms never matches.
        """
        if slop < 0:
            raise ValueError("The slop cannot be negative")
        plans = store(self._rarest_first(phrases), "phrase-plans")
        candidates = store(self._candidate_starts(plans, slop), "phrase-candidates")
        return self._confirm(candidates, plans, slop)

    def _rarest_first(self, phrases: DataFrame) -> DataFrame:
        """Return `slots` per `phrase`: each `term` and its `offset`, by ascending `frequency`."""
        slots = phrases.select("phrase", F.posexplode("terms").alias("offset", "term"))
        query_postings = Lookup(slots.select("term").distinct()).join(
            self.postings, ["term"]
        )
        frequencies = Lookup(
            query_postings.groupBy("term").agg(F.count("*").alias("frequency"))
        )
        slot = F.struct(F.zeroifnull("frequency").alias("frequency"), "offset", "term")
        with_frequency = frequencies.join(slots, ["term"], "left")
        return with_frequency.groupBy("phrase").agg(
            F.sort_array(F.collect_list(slot)).alias("slots")
        )

    def _candidate_starts(self, plans: DataFrame, slop: int) -> DataFrame:
        """Intersect the offset-adjusted posting lists of each phrase's two rarest terms."""
        rarest_terms = plans.select(
            "phrase",
            F.least(F.size("slots"), F.lit(2)).alias("lists"),
            F.posexplode(F.slice("slots", 1, 2)).alias("rank", "slot"),
        )
        phrase_ref = F.struct("phrase", "lists", "rank", "slot.offset")
        refs_by_term = rarest_terms.groupBy("slot.term").agg(
            F.collect_list(phrase_ref).alias("uses")
        )
        hits = (
            Lookup(refs_by_term)
            .join(self.postings, ["term"])
            .select("*", F.inline("uses"))
        )
        term_slop = F.col("rank") * slop
        start = F.col("position") - F.col("offset")
        candidates = hits.withColumn(
            "start", F.explode(F.sequence(start - term_slop, start + term_slop))
        )
        match_counts = candidates.groupBy("phrase", "key", "start", "lists").agg(
            (F.max("rank") - F.min("rank") + 1).alias("lists_met")
        )
        return match_counts.filter("lists_met = lists").select("phrase", "key", "start")

    def _confirm(self, candidates: DataFrame, plans: DataFrame, slop: int) -> DataFrame:
        """Verify candidates against the postings of all their terms, within the candidate texts."""
        slots = (
            Lookup(plans)
            .join(candidates, ["phrase"])
            .select(*candidates.columns, F.inline("slots"))
        )
        expected_pos = F.col("start") + F.col("offset")
        probes = slots.withColumn(
            "position", F.explode(F.sequence(expected_pos - slop, expected_pos + slop))
        )

        terms = plans.select(F.explode("slots.term").alias("term")).distinct()
        postings = Lookup(terms).join(self.postings, ["term"])
        postings = Lookup(candidates.select("key").distinct()).join(postings, ["key"])
        joined = probes.join(
            postings.withColumn("at", F.col("position")), postings.columns, "left"
        )

        by_slot = joined.groupBy(*candidates.columns, "offset").agg(
            F.collect_list("at").alias("at")
        )
        matches = by_slot.groupBy(*candidates.columns).agg(
            F.every(F.size("at") > 0).alias("complete"),
            F.sort_array(F.array_distinct(F.flatten(F.collect_list("at")))).alias(
                "positions"
            ),
        )
        return matches.filter("complete").drop("complete")
