"""Evaluate each capture against the URL blocklists as of its fetch time.

Domain ownership changes, so today's list is wrong for last year's crawl. A list is therefore stored
as dated entries: ``list_name``, ``pattern``, ``action`` (``block``, ``allow`` or ``remove``),
``dated`` and, optionally, ``expires``. A pattern is a domain, which also matches its subdomains,
and an optional path, which also matches its subpaths: ``example.org`` or ``example.org/forum``.

The as-of join uses two equi-joins. The first finds the last day, as of the fetch, on which a
pattern's entry changed, and the second looks up that day's intervals. A capture thus joins to only
one day of a pattern's history, and a host's captures are never sorted in a single task.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_max,
    array_min,
    array_position,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    element_at,
    explode,
    flatten,
    floor,
    greatest,
    inline,
    isnull,
    lead,
    least,
    lit,
    lower,
    min_by,
    negative,
    regexp_extract,
    replace,
    rtrim,
    sequence,
    size,
    split,
    struct,
    transform,
    try_url_decode,
    unix_seconds,
    when,
)

from cupel.functions.text import quoted
from cupel.operators.joins import lookup
from cupel.sources.tables import materialize

# In ascending order of tie-break precedence.
ACTIONS = ("remove", "allow", "block")
VERDICT_COLUMNS = (
    "blocked",
    "list_name",
    "pattern",
    "valid_from",
    "valid_to",
    "active_entries",
)

# Scheme, user, host, port and path; only the host is required.
_URL_PATTERN = (
    r"^\s*+(?:(?:[A-Za-z][A-Za-z0-9+.-]*+:)?//)?+(?:[^/?#\\]*@)?"
    r"(\[[^\]]*+\]|[^/?#:\s\\]*+)(?::\d*+)?([^?#]*+)"
)
_ENTRY_KEY = ["pattern", "list_name"]


def validity_intervals(entries: DataFrame) -> DataFrame:
    """Compute the half-open validity interval ``[valid_from, valid_to)`` of each entry.

    An entry ends when it expires or is superseded by the next entry for the same list and pattern;
    otherwise ``valid_to`` is null. Ties on the timestamp are broken by action (block, then allow,
    then remove) and then by latest expiry. Duplicate entries count once.
    Entries missing a list, a host, a date or a known action are ignored.
    """
    host, path = _parse_host_and_path(col("pattern"))
    expires = col("expires") if "expires" in entries.columns else lit(None)
    changes_df = (
        entries.select(
            _build_pattern(array_remove(host, "*"), path).alias("pattern"),
            "list_name",
            col("dated").cast("timestamp").alias("valid_from"),
            array_position(lit(list(ACTIONS)), col("action")).alias("strength"),
            expires.cast("timestamp").alias("expires"),
        )
        .dropna(subset=[*_ENTRY_KEY, "valid_from"])
        .filter("strength > 0 AND pattern RLIKE '^[^/]'")
        .groupBy(*_ENTRY_KEY, "valid_from")
        .agg(F.max(struct("strength", isnull("expires"), "expires")).alias("entry"))
        .withColumn("day", _epoch_day("valid_from"))
    )
    # Keep window partitions small: one holds a pattern's changes for a day, the other a row per day.
    intraday_window = Window.partitionBy(*_ENTRY_KEY, "day").orderBy("valid_from")
    next_days_df = (
        changes_df.groupBy(*_ENTRY_KEY, "day")
        .agg(F.min("valid_from").alias("first"))
        .withColumn(
            "next_day",
            lead("first").over(Window.partitionBy(*_ENTRY_KEY).orderBy("day")),
        )
    )
    next_change = coalesce(lead("valid_from").over(intraday_window), "next_day")
    return (
        changes_df.join(next_days_df, [*_ENTRY_KEY, "day"])
        .select(
            "list_name",
            "pattern",
            element_at(lit(list(ACTIONS)), col("entry.strength").cast("int")).alias(
                "action"
            ),
            "valid_from",
            least(next_change, "entry.expires").alias("valid_to"),
        )
        .filter("action <> 'remove' AND (valid_to IS NULL OR valid_to > valid_from)")
    )


def evaluate_blocklists(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Add the blocklist verdict for each row's ``url`` as of ``fetched_at``.

    ``active_entries`` counts the entries that matched the URL at that time. The most specific one
    applies, by domain and then by path; ties prefer block over allow, then the first list by name.
    That entry supplies ``list_name``, ``pattern``, ``valid_from``, ``valid_to`` and ``blocked``.
    Matching ignores the scheme, user, port, query and fragment, and normalises host case,
    percent-encoding and dot segments. IP addresses must match exactly.

    Rows without a host or a fetch time match nothing and are not blocked. All rows are preserved,
    including duplicates. Input columns are preserved unless an added column has the same name, in
    which case they are replaced.
    """
    passthrough_cols = [
        quoted(name) for name in captures.columns if name.lower() not in VERDICT_COLUMNS
    ]
    return _join_verdicts(captures, struct(*passthrough_cols), entries).select(
        "row.*", *VERDICT_COLUMNS
    )


def drop_blocked(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Drop the rows that ``evaluate_blocklists`` marks as blocked, leaving columns unchanged."""
    row_struct = struct(*map(quoted, captures.columns))
    return (
        _join_verdicts(captures, row_struct, entries)
        .filter("NOT blocked")
        .select("row.*")
    )


def _join_verdicts(
    captures: DataFrame, row_struct: Column, entries: DataFrame
) -> DataFrame:
    join_keys = ["url", "fetched_at"]
    rows_df = captures.select(
        row_struct.alias("row"), "url", col("fetched_at").cast("timestamp")
    )
    active_df = _join_active_entries(
        materialize(rows_df.select(join_keys).distinct()), entries
    )
    precedence = struct(*map(negative, _pattern_depths()), ~col("blocked"), "list_name")
    best_match = min_by(struct(*VERDICT_COLUMNS[:-1]), precedence)
    verdicts_df = active_df.groupBy(join_keys).agg(
        best_match.alias("entry"), count("*").alias("entries")
    )
    return (
        lookup(rows_df, verdicts_df, join_keys)
        .select("row", "entry.*", col("entries").alias("active_entries"))
        .fillna({"blocked": False, "active_entries": 0})
    )


def _join_active_entries(fetches: DataFrame, entries: DataFrame) -> DataFrame:
    """Join each distinct fetch to the matching entries that were active at fetch time."""
    daily_intervals_df = materialize(
        validity_intervals(entries)
        .withColumn("blocked", col("action") == "block")
        .groupBy(*_ENTRY_KEY, _epoch_day("valid_from").alias("day"))
        .agg(
            collect_list(struct("blocked", "valid_from", "valid_to")).alias("intervals")
        )
    )
    # A pattern has at most one start time per list and calendar day.
    pattern_starts_df = materialize(
        daily_intervals_df.groupBy(*_ENTRY_KEY)
        .agg(collect_list(array_min("intervals.valid_from")).alias("starts"))
        .groupBy("pattern")
        .agg(collect_list(struct("list_name", "starts")).alias("lists"))
    )
    max_labels, max_segments = pattern_starts_df.agg(
        *map(F.max, _pattern_depths())
    ).first()
    candidates_df = (
        fetches.withColumns(
            dict(zip(("host", "path"), _parse_host_and_path(col("url"))))
        )
        .withColumn(
            "pattern", explode(_candidate_patterns(max_labels or 0, max_segments or 0))
        )
        .drop("host", "path")
    )
    last_start = array_max(F.filter("starts", lambda start: start <= col("fetched_at")))
    matched_df = materialize(
        lookup(candidates_df, pattern_starts_df, ["pattern"], "inner")
        .select(*candidates_df.columns, inline("lists"))
        .select(
            *candidates_df.columns, "list_name", _epoch_day(last_start).alias("day")
        )
    )
    active_intervals = inline(F.filter("intervals", _is_valid_at_fetch))
    return lookup(matched_df, daily_intervals_df, [*_ENTRY_KEY, "day"], "inner").select(
        *matched_df.columns, active_intervals
    )


def _pattern_depths() -> tuple[Column, Column]:
    """Count the domain labels and path segments in ``pattern``."""
    parts = split("pattern", "/")
    return size(split(parts[0], r"\.")), size(parts) - 1


def _is_valid_at_fetch(interval: Column) -> Column:
    has_ended = coalesce(interval["valid_to"] <= col("fetched_at"), lit(False))
    return (interval["valid_from"] <= col("fetched_at")) & ~has_ended


def _candidate_patterns(max_labels: int, max_segments: int) -> Column:
    """Combine every ``host`` suffix with every ``path`` prefix, up to the longest in any list."""
    host, path = col("host"), col("path")
    domains = transform(
        F.slice(host, 1, max_labels), lambda _, i: F.slice(host, -1 - i, i + 1)
    )
    depths = sequence(lit(0), least(size(path), lit(max_segments)))

    def append_path_prefixes(domain: Column) -> Column:
        return transform(
            depths, lambda depth: _build_pattern(domain, F.slice(path, 1, depth))
        )

    return flatten(transform(domains, append_path_prefixes))


def _parse_host_and_path(url: Column) -> tuple[Column, Column]:
    """Parse a URL into canonical host labels and path segments."""

    def decode_group(group: int) -> Column:
        part = regexp_extract(coalesce(url, lit("")), _URL_PATTERN, group)
        return coalesce(try_url_decode(replace(part, lit("+"), lit("%2B"))), part)

    def resolve_segment(acc: Column, segment: Column) -> Column:
        parent_path = F.slice(acc, 1, greatest(size(acc) - 1, lit(0)))
        extended_path = when(segment.isin("", "."), acc).otherwise(
            array_append(acc, segment)
        )
        return when(segment == "..", parent_path).otherwise(extended_path)

    host = lower(decode_group(1))
    is_ip_address = host.rlike(r"^(\[.*|\d+\.\d+\.\d+\.\d+)$")
    labels = when(is_ip_address, array(host)).otherwise(
        array_remove(split(host, r"\."), "")
    )
    segments = split(rtrim(decode_group(2)), r"[/\\]")
    return labels, aggregate(segments, array().cast("array<string>"), resolve_segment)


def _build_pattern(labels: Column, segments: Column) -> Column:
    return concat_ws("/", array_join(labels, "."), segments)


def _epoch_day(timestamp: Column | str) -> Column:
    return floor(unix_seconds(timestamp) / 86_400)
