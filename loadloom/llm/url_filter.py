"""Point-in-time filtering of captured pages against URL blocklists and allowlists.

A list is a change log of entries with these columns:

``pattern``
    A host, which also matches its subdomains, with an optional path prefix, as in
    ``example.com/shop``. Scheme, user, port, query and fragment are ignored in patterns and URLs.
``action``
    ``block``, ``allow``, or ``remove`` to delist the pattern.
``category``
    The reason for the listing. History is tracked per pattern and category; a removal with a null
    category applies to all categories of the pattern.
``listed_at``, ``expires_at``
    When the entry takes effect and when it expires. Null means unbounded.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadloom.llm.corpus import ROW_KEY, join_decisions
from loadloom.plans.ordered import top_n_per_group, with_preceding_max
from loadloom.plans.skew import lookup_join
from loadloom.plans.workspace import materialize

# In order of precedence for entries with the same pattern and timestamp.
ACTIONS = ("block", "allow", "remove")
MIN_TIMESTAMP = -(2**63 - 1)

_SCHEME_AND_USER = r"(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#]*@)?"
_URL_PATTERN = rf"^\s*{_SCHEME_AND_USER}(\[[^\]]*\]|[^/?#:\s]*)[^/?#]*([^?#]*)"
_NUMERIC_HOST = r"^([0-9.]+|\[.*\])$"
_RULE_KEYS = ["pattern", "reason"]


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Convert entries to ``pattern``, ``action``, ``category``, ``valid_from``, ``valid_to`` rows.

    An entry is valid from ``listed_at`` until it expires or is superseded by the next entry for its
    pattern and category. ``valid_to`` is exclusive, and null means unbounded. Timestamp ties are
    broken by action (block, allow, remove), then by latest expiry. Entries without a host or a
    known action are ignored.
    """
    labels, segments = _parse_url(F.col("pattern"))
    normalized = entries.filter(
        (F.size(labels) > 0) & F.col("action").isin(*ACTIONS)
    ).select(
        _build_pattern(labels, segments).alias("pattern"),
        "action",
        "category",
        F.col("listed_at").cast("timestamp").alias("valid_from"),
        F.col("expires_at").cast("timestamp").alias("expires_at"),
    )
    start_micros = F.coalesce(F.unix_micros("valid_from"), F.lit(MIN_TIMESTAMP))
    normalized = materialize(
        normalized.withColumns({"at": start_micros, "reason": F.struct("category")})
    )
    is_remove_all = (F.col("action") == "remove") & F.col("category").isNull()
    rules = normalized.select(*_RULE_KEYS).distinct()
    removals = lookup_join(
        normalized.filter(is_remove_all).drop("reason"), rules, ["pattern"], "inner"
    )
    events = normalized.filter(~is_remove_all).unionByName(removals)
    precedence = [_precedence("action"), F.desc_nulls_first("expires_at")]
    deduplicated = materialize(
        top_n_per_group(events, [*_RULE_KEYS, "at"], precedence, 1, "rank")
    )
    # In descending time order, the preceding max of the negated timestamp gives the next entry's.
    with_next = with_preceding_max(
        deduplicated, _RULE_KEYS, [F.desc("at")], -F.col("at"), "negated_next"
    )
    valid_to = F.least("expires_at", F.timestamp_micros(-F.col("negated_next")))
    return (
        with_next.withColumn("valid_to", valid_to)
        .filter(F.col("action") != "remove")
        .filter(F.coalesce(F.col("valid_from") < F.col("valid_to"), F.lit(True)))
        .select("pattern", "action", "category", "valid_from", "valid_to")
    )


def filter_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Classify each capture's ``url`` using the entries active at its ``fetched_at``.

    The most specific pattern applies: longest host, then longest path. Its active entries are
    ranked newest first, then block before allow, then by category. ``verdict`` is the top entry's
    action, or ``unlisted``; ``pattern``, ``category``, ``valid_from`` and ``valid_to`` describe that
    entry. ``is_kept`` is true for ``allow`` and ``unlisted``. URLs are normalized as in a browser:
    percent escapes are decoded, backslashes become slashes, dot segments are resolved, and hosts
    are case-insensitive. Malformed escapes are left unchanged.

    A URL that is null or has no host is ``unreadable``, and a capture without a timestamp is
    ``undated``; ``is_kept`` is false for both. URLs may have any length. Duplicate rows get the same
    verdict, an empty list leaves valid captures unlisted, and empty input returns no rows. Other
    columns pass through unless their names collide with the output columns.
    """
    join_key = F.struct(
        "url", F.unix_micros(F.col("fetched_at").cast("timestamp")).alias("at")
    )
    intervals = materialize(
        build_validity_intervals(entries).withColumn("reason", F.struct("category"))
    )
    capture_keys = (
        captures.select(join_key.alias(ROW_KEY))
        .filter(F.col("row.at").isNotNull())
        .distinct()
    )
    active_entries = _join_active_entries(
        _find_candidate_rules(capture_keys, intervals), intervals
    )
    tie_breakers = [
        F.desc("entry.at"),
        _precedence("entry.action"),
        F.asc_nulls_last("entry.category"),
    ]
    decisions = top_n_per_group(
        active_entries, [ROW_KEY], [F.desc("specificity"), *tie_breakers], 1, "rank"
    ).select(
        ROW_KEY,
        F.col("entry.action").alias("verdict"),
        "pattern",
        *[f"entry.{name}" for name in ("category", "valid_from", "valid_to")],
    )
    verdict = (
        F.when(F.size(_parse_url(F.col("url"))[0]) == 0, "unreadable")
        .when(F.col("fetched_at").isNull(), "undated")
        .otherwise(F.coalesce("verdict", F.lit("unlisted")))
    )
    classified = join_decisions(captures, join_key, decisions).withColumn(
        "verdict", verdict
    )
    return classified.withColumn("is_kept", F.col("verdict").isin("allow", "unlisted"))


def _precedence(action_column: str) -> Column:
    return F.array_position(F.lit(list(ACTIONS)), F.col(action_column))


def _parse_url(url: Column) -> tuple[Column, Column]:
    """Split a URL into host labels and path segments. An IP address is a single label."""
    cleaned_url = F.translate(F.coalesce(url, F.lit("")), "\\\t\r\n", "/")
    host = F.lower(_percent_decode(F.regexp_extract(cleaned_url, _URL_PATTERN, 1)))
    path = _percent_decode(F.rtrim(F.regexp_extract(cleaned_url, _URL_PATTERN, 2)))
    labels = F.when(host.rlike(_NUMERIC_HOST), F.array(host)).otherwise(
        F.split(host, r"\.")
    )
    segments = F.array_remove(F.array_remove(F.split(path, "/"), ""), ".")
    resolved = F.when(
        path.contains(".."), _resolve_parent_segments(segments)
    ).otherwise(segments)
    return F.array_remove(labels, ""), resolved


def _percent_decode(text: Column) -> Column:
    """Decode valid percent escapes, preserving plus signs and any other percent signs."""
    escaped = F.regexp_replace(text, "%(?![0-9A-Fa-f]{2})", "%25")
    return F.url_decode(F.replace(escaped, F.lit("+"), F.lit("%2B")))


def _resolve_parent_segments(segments: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(0)))
        return F.when(segment == "..", parent).otherwise(F.array_append(acc, segment))

    return F.aggregate(segments, F.array().cast("array<string>"), apply_segment)


def _build_pattern(labels: Column, segments: Column) -> Column:
    return F.concat_ws("/", F.array_join(labels, "."), segments)


def _find_candidate_rules(capture_keys: DataFrame, intervals: DataFrame) -> DataFrame:
    """Match captures to rules by host suffix and path prefix, up to the maximum listed depth."""
    rules = materialize(intervals.select(*_RULE_KEYS).distinct())
    parts = F.split("pattern", "/")
    max_depths = rules.agg(
        F.max(F.size(F.split(parts[0], r"\."))), F.max(F.size(parts) - 1)
    ).first()
    max_labels, max_segments = (F.lit(depth or 0) for depth in max_depths)

    def explode_lengths(array_column: str, max_length: Column) -> Column:
        return F.explode(
            F.sequence(F.lit(0), F.least(F.size(array_column), max_length))
        )

    labels, segments = _parse_url(F.col("row.url"))
    exploded = (
        capture_keys.select(ROW_KEY, labels.alias("labels"), segments.alias("segments"))
        .withColumn("hosts", explode_lengths("labels", max_labels))
        .filter(F.col("hosts") > 0)
        .withColumn("steps", explode_lengths("segments", max_segments))
    )
    host_depth = F.col("hosts")
    path_depth = F.col("steps")
    candidates = exploded.select(
        ROW_KEY,
        _build_pattern(
            F.slice("labels", -host_depth, host_depth),
            F.slice("segments", 1, path_depth),
        ).alias("pattern"),
        F.struct(host_depth, path_depth).alias("specificity"),
    )
    return materialize(lookup_join(candidates, rules, ["pattern"], "inner"))


def _join_active_entries(candidates: DataFrame, intervals: DataFrame) -> DataFrame:
    """As-of join each candidate to its rule's latest ``entry``, keeping only active matches.

    Both sides are unioned into one evenly partitioned timeline, which avoids skew from hot hosts
    or long rule histories. Each candidate matches at most one entry.
    """
    start_micros = F.coalesce(F.unix_micros("valid_from"), F.lit(MIN_TIMESTAMP)).alias(
        "at"
    )
    entry = F.struct(
        start_micros, "action", "category", "valid_from", "valid_to"
    ).alias("entry")
    timeline = intervals.select(*_RULE_KEYS, start_micros, entry).unionByName(
        candidates.withColumn("at", F.col("row.at")), allowMissingColumns=True
    )
    forward_filled = with_preceding_max(
        timeline, _RULE_KEYS, ["at", ROW_KEY], "entry", "latest"
    )
    is_active = F.coalesce(
        F.col("at") < F.unix_micros("latest.valid_to"), F.col("latest").isNotNull()
    )
    return forward_filled.filter(F.col(ROW_KEY).isNotNull() & is_active).withColumn(
        "entry", F.col("latest")
    )
