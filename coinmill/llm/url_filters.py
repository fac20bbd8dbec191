"""Point-in-time URL filtering: check each capture against the blocklist as of its fetch time.

A blocklist is a changelog of ``(pattern, action, category, effective_at, expires_at)`` entries. A
pattern is a host with an optional path. It also matches the host's subdomains and everything under
the path, on whole label and segment boundaries. Scheme, user, port, query, fragment and host case
are ignored. An action is ``block``, ``allow``, or ``remove`` to delete the pattern from the list.
All matching runs in the JVM.
"""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from coinmill.operators.joins import Lookup
from coinmill.operators.series import Series, as_of_join, with_bounded_window
from coinmill.runtime import materialize_as_parquet

# In ascending precedence, to break ties between entries with the same pattern and timestamp.
ACTIONS = ("remove", "allow", "block")
DECISION_COLUMNS = (
    "blocked",
    "pattern",
    "action",
    "category",
    "valid_from",
    "valid_to",
)

_URL_PATTERN = (
    r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#]*@)?"
    r"(\[[^\]]*\]|[^/?#:\s]*)[^/?#]*([^?#\s]*)"
)


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Return the half-open interval ``[valid_from, valid_to)`` for each block or allow entry.

    An interval ends when the entry expires or the pattern's next entry takes effect; ``valid_to`` is
    null if neither happens. Entries without a host, an effective time or a known action are ignored,
    and duplicates count once. Ties are broken by the strictest action, then the latest expiry.
    """
    labels, segments = _split_url("pattern")
    strictness = F.array_position(F.lit(list(ACTIONS)), F.col("action"))
    never_expires = F.isnull("expires_at").alias("lasting")
    entry = F.struct(
        strictness.alias("strictness"),
        never_expires,
        "expires_at",
        "category",
        "action",
    )
    valid_entries = entries.filter(
        (strictness > 0) & (F.size(labels) > 0) & F.isnotnull("effective_at")
    )
    changes = valid_entries.select(
        _build_pattern(labels, segments), "effective_at", entry
    )
    changes = _materialize_with_row_ids(changes.toDF("pattern", "valid_from", "entry"))

    def compute_valid_to(window: WindowSpec) -> dict[str, Column]:
        return {
            "valid_to": F.least(F.lead("valid_from").over(window), "entry.expires_at")
        }

    # Among tied entries, all but the last get a zero-length interval and are filtered out.
    history = Series(changes, ["pattern"], ["valid_from", "entry", "row_no"])
    intervals = with_bounded_window(changes, history, compute_valid_to, after=1)
    is_non_empty = F.isnull("valid_to") | (F.col("valid_to") > F.col("valid_from"))
    return intervals.filter(is_non_empty & (F.col("entry.action") != "remove")).select(
        "pattern", "entry.action", "entry.category", "valid_from", "valid_to"
    )


def flag_blocked_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Add a ``blocked`` flag and the matching validity interval to every ``(url, fetched_at)`` row.

    Among entries active at fetch time, the longest host takes precedence, then the longest path.
    A capture with no match, host or fetch time is not blocked and has null interval columns. URLs
    of any length are matched, and duplicate rows are preserved. Existing columns named in
    `DECISION_COLUMNS` are replaced; an empty blocklist blocks nothing.
    """
    passthrough = captures.drop(*DECISION_COLUMNS)
    with_decision = _with_decision(captures, F.struct(passthrough["*"]), entries)
    interval_columns = [
        F.col("decision")[name].alias(name) for name in DECISION_COLUMNS[1:]
    ]
    return with_decision.select(
        "row.*", _is_blocked().alias("blocked"), *interval_columns
    )


def drop_blocked(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Return the captures that were not blocked at fetch time, keeping all columns."""
    return (
        _with_decision(captures, F.struct("*"), entries)
        .filter(~_is_blocked())
        .select("row.*")
    )


def _materialize_with_row_ids(df: DataFrame) -> DataFrame:
    """Materialize with a unique ``row_no`` so even duplicate rows can be split across partitions."""
    return materialize_as_parquet(
        df.withColumn("row_no", F.monotonically_increasing_id())
    )


def _is_blocked() -> Column:
    return F.col("decision.action").eqNullSafe("block")


def _with_decision(
    captures: DataFrame, row_struct: Column, entries: DataFrame
) -> DataFrame:
    intervals = materialize_as_parquet(build_validity_intervals(entries))
    candidates = _materialize_with_row_ids(
        _candidate_patterns(captures.select("url", "fetched_at"), intervals)
    )
    latest = as_of_join(
        candidates,
        "fetched_at",
        intervals.withColumn("row_no", F.lit(0)),
        ["valid_from", "valid_to", "action", "category"],
        key=["pattern"],
        spread_by=["row_no"],
    )
    valid_to = F.col("entry.valid_to")
    decisions = (
        latest.filter(
            F.isnotnull("entry")
            & (valid_to.isNull() | (F.col("fetched_at") < valid_to))
        )
        .groupBy("url", "fetched_at")
        .agg(
            F.max(F.struct("n_labels", "n_segments", "pattern", "entry.*")).alias(
                "decision"
            )
        )
    )
    salt = F.xxhash64(F.struct("*").cast("string")).alias("spread")
    salted_captures = captures.select(
        "url", "fetched_at", row_struct.alias("row"), salt
    )
    return Lookup(decisions, ["url", "fetched_at"]).join_to(
        salted_captures, ["spread"], how="left"
    )


def _candidate_patterns(captures: DataFrame, intervals: DataFrame) -> DataFrame:
    """Generate the patterns that could match each capture, limited to listed hosts and their max path depth."""
    parts = F.split("pattern", "/")
    depths = intervals.groupBy(parts[0].alias("host")).agg(
        F.max(F.size(parts) - 1).alias("depth")
    )
    host_lookup = Lookup(depths, ["host"])
    max_labels = (
        host_lookup.rows.agg(F.max(F.size(F.split("host", r"\.")))).first()[0] or 1
    )

    labels, segments = _split_url("url")
    parsed = captures.dropna().withColumns({"labels": labels, "segments": segments})
    suffix_lengths = F.sequence(F.lit(1), F.least(F.size("labels"), F.lit(max_labels)))
    suffixes = (
        parsed.withColumn(
            "n_labels", F.explode(F.when(F.size("labels") > 0, suffix_lengths))
        )
        .withColumn("labels", F.slice("labels", -F.col("n_labels"), F.col("n_labels")))
        .withColumn("host", F.array_join("labels", "."))
    )
    depths = F.sequence(F.lit(0), F.least(F.size("segments"), "depth"))
    pattern = _build_pattern(
        F.col("labels"), F.slice("segments", 1, F.col("n_segments"))
    )
    return (
        host_lookup.join_to(suffixes, spread_by=["url", "fetched_at"])
        .withColumn("n_segments", F.explode(depths))
        .select("url", "fetched_at", "n_labels", "n_segments", pattern)
    )


def _split_url(url_column: str) -> tuple[Column, Column]:
    host, path = (F.regexp_extract(url_column, _URL_PATTERN, group) for group in (1, 2))
    path = F.coalesce(F.try_url_decode(path), path)
    return F.array_remove(F.split(F.lower(host), r"\."), ""), F.array_remove(
        F.split(path, "/"), ""
    )


def _build_pattern(labels: Column, segments: Column) -> Column:
    return F.concat_ws("/", F.array_join(labels, "."), segments).alias("pattern")
