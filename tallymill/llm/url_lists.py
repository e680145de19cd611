"""Match web captures against URL blocklists and allowlists as of their fetch date.

Each list is a change log with the columns ``list_name``, ``verdict`` (block or allow), ``pattern``,
``action`` (add or remove) and ``dated``. A pattern is a domain, which also matches its subdomains,
with an optional path, which also matches its subpaths. Scheme, user, port, query, fragment and host
case are ignored. An entry takes effect at the start of its date.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymill.llm.columns import (
    count_at_most,
    bind_once,
    nest_input_columns,
    unnest_input_columns,
)
from tallymill.operators.joins import lookup_join
from tallymill.sources.scratch import materialize

URL_PATTERN = (
    r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#]*@)?"  # scheme and user
    r"(\[[^\]/]*\]|[^/?#:\s]*)[^/?#]*"  # host and port
    r"([^?#\s]*)"  # path
)
DECISION_COLUMNS = ("verdict", "list_name", "pattern", "valid_from", "valid_to")
RULE_KEYS = ("pattern", "list_name", "verdict")


def normalize_url(url: Column) -> Column:
    """Normalize a URL or pattern to ``host/path`` without empty segments, or null if no host."""
    host = F.btrim(F.lower(F.regexp_extract(url, URL_PATTERN, 1)), F.lit("."))
    segments = F.array_remove(F.split(F.regexp_extract(url, URL_PATTERN, 2), "/"), "")
    return F.when(host != "", F.concat_ws("/", host, segments))


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Build each rule's validity intervals, ``valid_from`` inclusive to ``valid_to`` exclusive.

    ``valid_to`` is null while the rule is active. Redundant additions and removals are no-ops, and
    a removal overrides an addition on the same day. Entries without a date, a host, or a valid
    verdict and action are ignored; a null list name is treated like any other name. Entries are
    first deduplicated per rule and day, so the number of days bounds each window partition.
    """
    valid_entries = entries.select(
        normalize_url(F.col("pattern")).alias("pattern"),
        "list_name",
        F.when(F.col("verdict").isin("block", "allow"), F.col("verdict")).alias(
            "verdict"
        ),
        F.when(F.col("action").isin("add", "remove"), F.col("action") == "add").alias(
            "listed"
        ),
        F.col("dated").try_cast("date").alias("valid_from"),
    ).dropna(subset=["pattern", "verdict", "listed", "valid_from"])
    rule_window = Window.partitionBy(*RULE_KEYS).orderBy("valid_from")
    return (
        valid_entries.groupBy(*RULE_KEYS, "valid_from")
        .agg(F.bool_and("listed").alias("listed"))
        .withColumn("was_listed", F.lag("listed", default=False).over(rule_window))
        .filter(F.col("listed") != F.col("was_listed"))
        .withColumn("valid_to", F.lead("valid_from").over(rule_window))
        .filter("listed")
        .select(*RULE_KEYS, "valid_from", "valid_to")
    )


def apply_url_rules(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Add the best matching rule and a ``blocked`` flag to each capture (``url``, ``fetched_at``).

    Among the rules active at fetch time, the longest domain takes precedence, then the longest
    path, then allow over block, then the first list by name. ``verdict`` is that rule's verdict,
    ``unlisted`` if no rule matches, or ``unknown`` if the capture has no host or no fetch time.
    Only ``block`` sets ``blocked``. Duplicate captures are preserved and get the same result.
    """
    keyed_captures = nest_input_columns(
        captures, address=normalize_url(F.col("url")), day=F.to_date("fetched_at")
    )
    keyed_captures = keyed_captures.withColumn(
        "visit", F.concat(F.col("day").cast("string"), F.col("address"))
    )
    intervals = materialize(build_validity_intervals(entries))
    visits = keyed_captures.select("visit", "address", "day").dropna().distinct()
    candidates = visits.select(
        "visit",
        "day",
        F.inline(
            _candidate_patterns(F.col("address"), *_get_max_pattern_depth(intervals))
        ),
    )
    precedence = F.struct(-F.col("labels"), -F.col("segments"), "verdict", "list_name")
    decisions = (
        _join_active_rules(candidates, intervals)
        .groupBy("visit")
        .agg(F.min_by(F.struct(*DECISION_COLUMNS), precedence).alias("decision"))
        .select("visit", "decision.*")
    )
    default_verdict = F.when(F.col("visit").isNull(), "unknown").otherwise("unlisted")
    annotated = (
        lookup_join(keyed_captures, decisions, "visit", "left")
        .withColumn("verdict", F.coalesce("verdict", default_verdict))
        .withColumn("blocked", F.col("verdict") == "block")
    )
    return unnest_input_columns(annotated, *DECISION_COLUMNS, "blocked")


def _join_active_rules(candidates: DataFrame, intervals: DataFrame) -> DataFrame:
    """As-of join each candidate pattern to the rule intervals that are active on its fetch date.

    Each rule's intervals are collected into one sorted array and looked up by binary search, so
    captures of a hot host never fan out across that host's rule history.
    """
    rule_histories = (
        intervals.groupBy(*RULE_KEYS)
        .agg(
            F.sort_array(F.collect_list(F.struct("valid_from", "valid_to"))).alias(
                "intervals"
            )
        )
        .withColumn("beginnings", F.col("intervals.valid_from"))
    )
    latest_interval = F.get(
        "intervals", count_at_most(F.col("beginnings"), F.col("day")) - 1
    )
    return (
        lookup_join(candidates, rule_histories, "pattern")
        .select(
            *candidates.columns,
            "list_name",
            "verdict",
            F.inline(F.array(latest_interval))
        )
        .filter(F.col("valid_from").isNotNull())
        .filter(F.col("valid_to").isNull() | (F.col("day") < F.col("valid_to")))
    )


def _get_max_pattern_depth(intervals: DataFrame) -> tuple[int, int]:
    """Return the maximum domain label and path segment counts; deeper candidates cannot match."""
    parts = F.split("pattern", "/")
    max_labels, max_parts = intervals.agg(
        F.max(F.array_size(F.split(parts[0], r"\."))), F.max(F.array_size(parts))
    ).first()
    return max_labels or 1, (max_parts or 1) - 1


def _candidate_patterns(url: Column, max_labels: int, max_segments: int) -> Column:
    """Return the patterns that would match a normalized URL, with label and segment counts."""

    def build_patterns(parts: Column, host_labels: Column) -> Column:
        def build_pattern(num_labels: Column, num_segments: Column) -> Column:
            domain = F.array_join(F.slice(host_labels, -num_labels, num_labels), ".")
            pattern = F.concat_ws("/", domain, F.slice(parts, 2, num_segments))
            return F.struct(
                pattern.alias("pattern"),
                num_labels.alias("labels"),
                num_segments.alias("segments"),
            )

        label_counts = F.sequence(
            F.lit(1), F.least(F.size(host_labels), F.lit(max_labels))
        )
        segment_counts = F.sequence(
            F.lit(0), F.least(F.size(parts) - 1, F.lit(max_segments))
        )
        nested = F.transform(
            label_counts,
            lambda n: F.transform(segment_counts, lambda m: build_pattern(n, m)),
        )
        return F.flatten(nested)

    return bind_once(
        F.split(url, "/"),
        lambda parts: bind_once(
            F.split(parts[0], r"\."),
            lambda host_labels: build_patterns(parts, host_labels),
        ),
    )
