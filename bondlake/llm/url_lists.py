"""Point-in-time matching of web captures against URL blocklists.

Domain ownership changes. A site that serves spam today may have been legitimate when it was
crawled, and vice versa, so each capture is checked against the lists as of its fetch time.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bondlake.functions.binding import evaluate_once
from bondlake.llm.corpus import KeyedRows
from bondlake.llm.workspace import store
from bondlake.operators.ordered import OrderedGroups, apply_group_windows
from bondlake.operators.skew import Lookup, detect_hot_keys

_ENTRY_KEYS = ["list_name", "pattern"]
# Captures the host and path, skipping the optional scheme, user info and port.
_URL_PATTERN = (
    r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#]*@)?"
    r"(\[[^\]]*\]|[^/:?#\s]*)[^/?#]*([^?#\s]*)"
)


def build_validity_intervals(changes: DataFrame) -> DataFrame:
    """Convert a blocklist change log into validity intervals for each entry.

    `changes` has `list_name`, `pattern`, `changed_at` and `listed` (false for a removal).
    A pattern is a domain, which also matches its subdomains, plus an optional path, which also
    matches its subpaths. Returns `list_name`, `pattern`, `valid_from` and `valid_to`, which is
    exclusive, or null if the entry is still active.

    No-op changes and changes with a null in any of the four columns are ignored. If an addition
    and a removal have the same timestamp, the addition takes precedence.
    """
    normalized_df = changes.select(
        "list_name",
        F.nullif(_build_pattern(*_split_url(F.col("pattern"))), F.lit("")).alias(
            "pattern"
        ),
        F.col("changed_at").alias("valid_from"),
        "listed",
    )
    states_df = (
        normalized_df.dropna()
        .groupBy(*_ENTRY_KEYS, "valid_from")
        .agg(F.max("listed").alias("listed"))
    )
    states_df = store(states_df, "list-states")

    def compute_intervals(df: DataFrame, by_time: OrderedGroups) -> DataFrame:
        df = by_time.previous(df, "before", F.col("listed"))
        transitions_df = df.filter("listed <> coalesce(before, false)")
        return by_time.next(transitions_df, "valid_to", F.col("valid_from")).filter(
            "listed"
        )

    by_time = OrderedGroups(_ENTRY_KEYS, ["valid_from"])
    intervals = apply_group_windows(
        states_df, by_time, detect_hot_keys(states_df, _ENTRY_KEYS), compute_intervals
    )
    return intervals.select(*_ENTRY_KEYS, "valid_from", "valid_to")


def match_captures_to_lists(
    captures: DataFrame, intervals: DataFrame, id_column: str = "page_id"
) -> DataFrame:
    """Match each capture's `url` against the blocklist entries active at its `fetched_at`.

    `intervals` is the output of `build_validity_intervals`. Hosts are matched case-insensitively
    on whole labels, and paths case-sensitively on whole segments.

    Returns `captures` with these columns, replacing any with the same name:

    - `entries`: the matching intervals, most specific pattern first;
    - `blocked`: whether any interval matched.

    A capture with a null or unparseable URL, or a null timestamp, matches nothing. Every row is
    evaluated, including duplicates. If `intervals` is empty, nothing is blocked.
    """
    keyed = KeyedRows(captures, id_column)
    intervals = store(
        intervals.select(*_ENTRY_KEYS, "valid_from", "valid_to"), "list-intervals"
    )
    candidates = _match_listed_patterns(
        keyed.select("url", F.col("fetched_at").alias("at")), intervals
    )
    entry = F.struct(*_ENTRY_KEYS, "period.valid_from", "period.valid_to")
    ranked_entry = F.struct((-F.length("pattern")).alias("rank"), entry.alias("entry"))
    matches = _join_active_intervals(candidates, intervals).groupBy("key")
    matches = matches.agg(
        F.sort_array(F.collect_list(ranked_entry))["entry"].alias("entries")
    )

    def build_output_columns(result: Column) -> dict[str, Column]:
        return {
            "entries": F.coalesce(result["entries"], F.array()),
            "blocked": result.isNotNull(),
        }

    return keyed.attach(matches, build_output_columns)


def _match_listed_patterns(captures: DataFrame, intervals: DataFrame) -> DataFrame:
    """Return one row per capture and matching entry, regardless of when the entry was active."""
    # Cap labels and segments at the maximum in any pattern, to bound the fan-out for long URLs.
    max_sizes_df = intervals.select(
        [F.zeroifnull(F.max(F.size(p))) for p in _split_url(F.col("pattern"))]
    )
    max_labels, max_segments = max_sizes_df.first()

    labels = F.col("labels")
    segments = F.col("segments")
    parsed_df = captures.dropna().withColumn(
        "labels", evaluate_once(_split_url(F.col("url"))[0])
    )
    parsed_df = parsed_df.filter(F.size(labels) > 0).withColumn(
        "segments", evaluate_once(F.slice(_split_url(F.col("url"))[1], 1, max_segments))
    )
    label_counts = F.sequence(
        F.lit(1), F.least(F.size(labels), F.lit(max(max_labels, 1)))
    )
    exploded_df = parsed_df.withColumn("width", F.explode(label_counts)).withColumn(
        "depth", F.explode(F.sequence(F.lit(0), F.size(segments)))
    )
    pattern = _build_pattern(
        F.slice(labels, -F.col("width"), "width"), F.slice(segments, 1, "depth")
    )

    lookup_df = intervals.groupBy("pattern").agg(
        F.collect_set("list_name").alias("lists")
    )
    matched_df = Lookup(lookup_df).join(
        exploded_df.select("key", "at", pattern.alias("pattern")), ["pattern"]
    )
    return matched_df.select(
        "key", "at", "pattern", F.explode("lists").alias("list_name")
    )


def _join_active_intervals(candidates: DataFrame, intervals: DataFrame) -> DataFrame:
    """As-of join each candidate to its entry's latest interval (`period`), if still active.

    Candidates and intervals are unioned into one timeline, which avoids a many-to-many join of an
    entry's captures and intervals. The timeline of a hot key is split into ranges.
    """
    period = F.struct("valid_from", "valid_to").alias("period")
    starts_df = intervals.select(*_ENTRY_KEYS, F.col("valid_from").alias("at"), period)
    timeline_df = store(
        candidates.unionByName(starts_df, allowMissingColumns=True), "list-time-line"
    )

    def add_latest_interval(df: DataFrame, by_time: OrderedGroups) -> DataFrame:
        return by_time.earlier_max(df, "latest", F.col("period"))

    # Interval starts have a null key, so they sort before captures with the same timestamp.
    joined_df = apply_group_windows(
        timeline_df,
        OrderedGroups(_ENTRY_KEYS, ["at", "key"]),
        detect_hot_keys(timeline_df, _ENTRY_KEYS),
        add_latest_interval,
    )
    is_active = "latest IS NOT NULL AND coalesce(at < latest.valid_to, true)"
    return joined_df.filter(f"key IS NOT NULL AND {is_active}").withColumn(
        "period", F.col("latest")
    )


def _split_url(url: Column) -> tuple[Column, Column]:
    """Split a URL into lowercase host labels and path segments."""
    host, path = (F.regexp_extract(url, _URL_PATTERN, group) for group in (1, 2))
    return (
        F.regexp_extract_all(F.lower(host), F.lit("[^.]+"), 0),
        F.regexp_extract_all(path, F.lit("[^/]+"), 0),
    )


def _build_pattern(labels: Column, segments: Column) -> Column:
    return F.concat_ws("/", F.array_join(labels, "."), segments)
