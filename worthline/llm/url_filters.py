"""Filter captured pages against the blocklists and allowlists in effect at fetch time.

Lists change as domains are hijacked, cleaned up or sold. Their timestamped entries are therefore
converted to validity intervals and matched to each capture with a point-in-time join.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    bool_and,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    flatten,
    lag,
    lead,
    least,
    lit,
    lower,
    regexp_extract,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
)

from worthline.llm.columns import bind, unique_column_name, with_struct_fields
from worthline.llm.tables import join_lookup, prepare_lookup_table
from worthline.sources.storage import pin

URL_PATTERN = (
    r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#]*@)?"  # scheme and userinfo
    r"(\[[^\]]*\]|[^\s/?#:]*)[^/?#]*"  # host (1) and port
    r"([^\s?#]*)"  # path (2)
)
RULE_KEY_COLUMNS = ("list_name", "verdict", "pattern")


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Convert a list change log into ``valid_from`` and an exclusive ``valid_to`` per rule.

    Each entry has a ``list_name``, a ``verdict`` (block or allow), a ``pattern``, an ``action``
    (add or remove) and an ``effective_at`` timestamp. A pattern is a host, which also matches its
    subdomains, and an optional path, which also matches its subpaths.

    ``valid_to`` is null while a rule is still active. Adding an active rule or removing an inactive
    one is a no-op, and a removal overrides an addition with the same timestamp. Entries without a
    host, a timestamp, or a valid verdict and action are ignored. A null list name is treated as
    its own list.
    """
    labels = _host_labels(col("pattern"))
    segments = _path_segments(col("pattern"))
    changes = (
        entries.filter("verdict IN ('block', 'allow') AND action IN ('add', 'remove')")
        .filter(col("effective_at").isNotNull() & (size(labels) > 0))
        .withColumn("pattern", _format_pattern(labels, segments))
        .groupBy(*RULE_KEY_COLUMNS, "effective_at")
        .agg(bool_and(col("action") == "add").alias("is_listed"))
    )
    # After deduplication, each rule has at most one row per published version of its list.
    rule_window = Window.partitionBy(*RULE_KEY_COLUMNS).orderBy("effective_at")
    return (
        changes.withColumn(
            "was_listed", lag("is_listed", default=False).over(rule_window)
        )
        .filter(col("is_listed") != col("was_listed"))
        .withColumn("valid_to", lead("effective_at").over(rule_window))
        .filter("is_listed")
        .select(*RULE_KEY_COLUMNS, col("effective_at").alias("valid_from"), "valid_to")
    )


def apply_url_rules(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Annotate each capture with the verdict for its ``url`` as of ``fetched_at``.

    Adds ``blocked``, ``n_active_rules``, and the top-priority rule's ``list_name``, ``pattern``,
    ``valid_from`` and ``valid_to``. Rules are prioritised by longest host, then longest path, then
    block over allow, then list name. Host matching is case-insensitive; scheme, userinfo, port,
    query and fragment are ignored. A capture with no matching rule, no host or no timestamp is not
    blocked and has null rule columns. There is no limit on URL length.
    """
    pattern = col("pattern")
    rules = pin(
        build_validity_intervals(entries).withColumns(
            {
                "n_labels": size(_host_labels(pattern)),
                "depth": size(_path_segments(pattern)),
            }
        )
    )
    max_labels, max_depth = rules.agg(F.max("n_labels"), F.max("depth")).first()

    join_key = struct("url", "fetched_at")
    fetched_at = col("capture.fetched_at")
    patterns = _candidate_patterns(col("capture.url"), max_labels or 1, max_depth or 0)
    precedence = struct(
        -col("n_labels"),
        -col("depth"),
        (col("verdict") == "allow").alias("allows"),
        *("list_name", "pattern", "valid_from", "valid_to"),
    )
    decision_col = unique_column_name(captures, "decision")
    # Each capture explodes into many patterns, so input size understates the parallelism needed.
    n_partitions = int(captures.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    distinct_keys = (
        captures.select(join_key.alias("capture")).distinct().repartition(n_partitions)
    )
    decisions = (
        join_lookup(
            distinct_keys.withColumn("pattern", explode(patterns)), rules, "pattern"
        )
        .filter(fetched_at >= col("valid_from"))
        .filter(col("valid_to").isNull() | (fetched_at < col("valid_to")))
        .groupBy("capture")
        .agg(count("*").alias("n_rules"), F.min(precedence).alias("rule"))
        .select(struct("*").alias(decision_col))
    )
    decision = col(decision_col)
    rule = col(decision_col)["rule"]
    result = struct(
        coalesce(~rule["allows"], lit(False)).alias("blocked"),
        coalesce(decision["n_rules"], lit(0)).alias("n_active_rules"),
        *(
            rule[field].alias(field)
            for field in ("list_name", "pattern", "valid_from", "valid_to")
        ),
    )
    joined = captures.join(
        prepare_lookup_table(decisions), join_key == decision["capture"], "left"
    )
    return with_struct_fields(joined, result).drop(decision_col)


def _candidate_patterns(url: Column, max_labels: int, max_depth: int) -> Column:
    """Return every pattern that matches a URL, up to the longest host and path in the lists.

    An equi-join on these avoids pairing every capture of a hot host with all of that host's rules.
    """

    def build_patterns(parts: Column) -> Column:
        labels = parts["labels"]
        segments = parts["segments"]
        depths = sequence(lit(0), least(size(segments), lit(max_depth)))

        def build_host_patterns(n_labels: Column) -> Column:
            host = F.slice(labels, -n_labels, n_labels)
            return transform(
                depths, lambda depth: _format_pattern(host, F.slice(segments, 1, depth))
            )

        label_counts = sequence(lit(1), least(size(labels), lit(max_labels)))
        return when(
            size(labels) > 0, flatten(transform(label_counts, build_host_patterns))
        )

    labels = _host_labels(url)
    segments = _path_segments(url)
    return bind(
        struct(labels.alias("labels"), segments.alias("segments")), build_patterns
    )


def _host_labels(url: Column) -> Column:
    labels = split(lower(regexp_extract(url, URL_PATTERN, 1)), r"\.")
    return F.filter(labels, lambda label: ~label.isin("", "*"))


def _path_segments(url: Column) -> Column:
    return array_remove(split(regexp_extract(url, URL_PATTERN, 2), "/"), "")


def _format_pattern(labels: Column, segments: Column) -> Column:
    return concat_ws("/", array_join(labels, "."), segments)
