"""URL allowlists and blocklists, applied with a sort-merge range join.

Reversing the labels of `www.example.com` gives `com.example.www.`, so a host and all its subdomains
form one interval of sorted keys. Intervals can nest but never partially overlap, so a sweep over rules
and URLs in key order only needs a stack. The first sweep finds the rule hosts matching each URL, and the
second finds the matching rule paths for each host. Neither side is broadcast, so lists can be any size.
"""

import string
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.llm.staging import assign_range_partitions, stage

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
# This byte never occurs in UTF-8, so appending it to a prefix gives an upper bound for all keys with that prefix.
_MAX_KEY_SENTINEL = b"\xff"
_OPEN, _LOOK, _CLOSE = 1, 0, -1


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: Literal["allow", "block"] = "allow",
    id_column: str = "page_id",
) -> DataFrame:
    """Return each page's id, the `host` and `path` of its `url`, the applied `rule` and the `verdict`.

    `rules` has a `verdict` (`allow` or `block`), a `host` and a `path`. A rule matches its host and all
    subdomains if its path is a prefix of the URL's. The longest rule (host plus path) takes precedence,
    with ties resolved to `block`. If no rule matches, `rule` is null and the verdict is `default`.

    The host follows the first `://`, has A-Z lowercased and includes any port or user name. The path
    ends before `?` or `#`. Both are empty if the URL is null or lacks `://`. Duplicate pages and null ids
    are preserved. Rules without a host or verdict are ignored; rules without a path match all paths.
    """
    url = F.coalesce("url", F.lit(""))
    host, path = (
        F.regexp_extract(url, _HOST_AND_PATH_PATTERN, group) for group in (1, 2)
    )
    page = F.struct(
        F.col(id_column).alias("id"),
        _lowercase_ascii(host).alias("host"),
        path.alias("path"),
    )
    urls = stage(
        pages.select(
            F.monotonically_increasing_id().alias("row_no"), page.alias("page")
        ),
        "urls",
    )
    rules = stage(_canonicalize_rules(rules), "rules")

    host_prefixes = rules.select(
        F.col("host_key").alias("prefix"), F.col("host_key").alias("entry")
    ).distinct()
    host_matches = _sweep_prefix_matches(
        urls.withColumn("key", _host_key(F.col("page.host"))), host_prefixes
    )
    host_matches = stage(
        host_matches.select(
            "row_no", "page", F.explode_outer("stack").alias("host_key")
        ),
        "hosts",
    )

    path_prefixes = rules.select(_path_key("path").alias("prefix"), "entry")
    path_matches = _sweep_prefix_matches(
        host_matches.select("row_no", "page", _path_key("page.path").alias("key")),
        path_prefixes,
    )
    best_matches = path_matches.groupBy("row_no", "page").agg(
        F.max(F.try_element_at("stack", F.lit(-1))).alias("entry")
    )
    return best_matches.select(
        F.col("page.id").alias(id_column),
        "page.host",
        "page.path",
        "entry.rule",
        F.coalesce("entry.verdict", F.lit(default)).alias("verdict"),
    )


def _lowercase_ascii(host: Column) -> Column:
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def _host_key(host: Column) -> Column:
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def _path_key(path_column: str) -> Column:
    return F.concat("host_key", F.lit("/"), path_column)


def _canonicalize_rules(rules: DataFrame) -> DataFrame:
    """Normalize and deduplicate rules to one `entry` per `host_key` and `path`. Greater entries take precedence."""
    valid_rules = rules.filter(
        F.col("verdict").isNotNull() & F.col("host").rlike("^[^/]+$")
    )
    verdict_error = F.raise_error(
        F.concat(F.lit("a verdict must be allow or block, not "), "verdict")
    )
    verdict = F.when(
        F.col("verdict").isin("allow", "block"), F.col("verdict")
    ).otherwise(verdict_error)
    host = _lowercase_ascii(F.col("host"))
    path = F.coalesce("path", F.lit(""))
    rule_name = F.concat(host, path)
    entry = F.struct(
        F.length(rule_name).alias("length"),
        verdict.alias("verdict"),
        rule_name.alias("rule"),
    )
    return valid_rules.groupBy(
        _host_key(host).alias("host_key"), path.alias("path")
    ).agg(F.max(entry).alias("entry"))


def _sweep_prefix_matches(points: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Return each point with the `stack` of entries whose `prefix` matches its `key`, shortest prefix first.

    Events are range-partitioned, and points with the same key may be split across partitions. An interval
    that spans several partitions is reopened in each, so that all partitions can be swept in parallel.
    """
    start = F.col("prefix").cast("binary")
    open_events = prefixes.withColumns({"key": start, "step": F.lit(_OPEN)})
    close_events = prefixes.withColumns(
        {"key": F.concat(start, F.lit(_MAX_KEY_SENTINEL)), "step": F.lit(_CLOSE)}
    )
    lookups = points.withColumns(
        {"key": F.col("key").cast("binary"), "step": F.lit(_LOOK)}
    )
    order = ["key", F.desc("step"), "row_no"]
    events = assign_range_partitions(
        lookups.unionByName(open_events.union(close_events), allowMissingColumns=True),
        order,
    )

    spans = events.filter(F.col("step") != _LOOK).groupBy("prefix", "entry")
    spans = spans.agg(
        F.min("range_no").alias("first"), F.max("range_no").alias("last")
    ).filter("first < last")
    later_partition = F.explode(F.sequence(F.col("first") + 1, "last")).alias(
        "range_no"
    )
    reopen_events = spans.select(
        "entry", start.alias("key"), F.lit(_OPEN).alias("step"), later_partition
    )

    window = (
        Window.partitionBy("range_no")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    events = events.unionByName(reopen_events, allowMissingColumns=True)
    rule_depths = events.filter(F.col("step") != _LOOK).select(
        F.sum("step").over(window).alias("depth")
    )
    max_depth = rule_depths.agg(F.max("depth")).first()[0] or 1
    num_partitions = (events.agg(F.max("range_no")).first()[0] or 0) + 1

    events = events.repartitionById(num_partitions, "range_no").withColumn(
        "depth", F.sum("step").over(window)
    )
    levels = [
        F.last(
            F.when(
                (F.col("step") == _OPEN) & (F.col("depth") == level), F.col("entry")
            ),
            True,
        ).over(window)
        for level in range(1, max_depth + 1)
    ]
    events_with_stack = events.withColumn(
        "stack", F.slice(F.array(*levels), 1, F.col("depth").cast("int"))
    )
    return events_with_stack.filter(F.col("step") == _LOOK).select(
        "row_no", "page", "stack"
    )
