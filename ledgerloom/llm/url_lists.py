"""Filtering captures by the block and allow lists as they stood at fetch time, in built-in functions only.

A list is a history of dated entries ``(pattern, action, effective_at, expires_at)``. A pattern is a domain, which
covers its subdomains, and optionally a path, which covers everything below it by whole segments. Each entry holds until
it expires or its pattern gets another. Those intervals are joined to every pattern that could cover a capture.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.frames import Lookup, content_key, unused_column_name
from ledgerloom.session import materialize

ACTIONS = ("remove", "allow", "block")
"""From the mildest to the strictest. ``remove`` takes a pattern off the list."""

_PERIOD_MICROS = 30 * 24 * 3600 * 10**6
_MAX_TIMESTAMP_MICROS = (1 << 63) - 1
_SCHEME, _LOGIN = r"[A-Za-z][A-Za-z0-9+.-]*:[/\\]{2,}|//", r"[^/\\?#]*@"
_HOST, _PATH = r"\[[^\]]*\]|[^/\\?#:\s]*", r"[^?#\s]*"
_URL_REGEX = rf"^\s*(?:{_SCHEME})?(?:{_LOGIN})?(?:\*\.)?({_HOST})(?::\d*)?({_PATH})"
_ESCAPED_RESERVED = r"(?i)%(?!2[de]|3[0-9]|[46][1-9a-f]|[57][0-9a]|5f|7e)"


def _host_labels(url: Column) -> Column:
    """The labels of the host in lower case. A numeric address is one label, as it has no parent domain."""
    host = F.lower(F.regexp_extract(url, _URL_REGEX, 1))
    return F.when(host.rlike(r"^[\d.]+$|^\["), F.array(host)).otherwise(
        F.array_remove(F.split(host, r"\."), "")
    )


def _segments(url: Column) -> Column:
    """The segments of the path, with needlessly escaped letters, digits and ``-._~`` decoded."""
    path = F.regexp_replace(
        F.regexp_extract(url, _URL_REGEX, 2), _ESCAPED_RESERVED, "%25"
    )
    return F.array_remove(
        F.split(F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B"))), r"[/\\]"), ""
    )


def _build_url_pattern(labels: Column, segments: Column) -> Column:
    return F.concat_ws("/", F.array_join(labels, "."), segments)


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Turn a list's history into ``(pattern, action, valid_from, valid_to)``, disjoint for each normalised pattern.

    The end is exclusive, and null while open. Of entries for one pattern and instant, the strictest and then the
    longest counts. An expired entry does not bring back the one before it. Entries without a host, a date or a known
    action are ignored. ``labels`` and ``segments`` say how specific a pattern is.
    """
    labels = _host_labels(F.col("pattern"))
    segments = _segments(F.col("pattern"))
    dated = entries.select(
        _build_url_pattern(labels, segments).alias("pattern"),
        F.size(labels).alias("labels"),
        F.size(segments).alias("segments"),
        F.unix_micros(F.col("effective_at").cast("timestamp")).alias("start"),
        F.array_position(F.lit(list(ACTIONS)), F.lower(F.trim("action"))).alias(
            "strictness"
        ),
        F.coalesce(
            F.unix_micros(F.col("expires_at").cast("timestamp")),
            F.lit(_MAX_TIMESTAMP_MICROS),
        ).alias("expiry"),
    ).where("labels > 0 AND start IS NOT NULL AND strictness > 0")
    changes = dated.groupBy("pattern", "labels", "segments", "start").agg(
        F.expr("max((strictness, expiry)) AS entry")
    )
    changes = changes.withColumn("period", F.expr(f"start div {_PERIOD_MICROS}"))

    # The next change is looked for within the month and then among months, so no task sorts a pattern's whole history.
    periods = changes.groupBy("pattern", "period").agg(F.min("start").alias("first"))
    periods = periods.withColumn(
        "later", F.lead("first").over(Window.partitionBy("pattern").orderBy("period"))
    )
    following = F.lead("start").over(
        Window.partitionBy("pattern", "period").orderBy("start")
    )
    ended = changes.join(periods, ["pattern", "period"]).withColumn(
        "end", F.least(following, "later", "entry.expiry")
    )
    return ended.where("entry.strictness > 1 AND start < end").select(
        "pattern",
        F.element_at(F.lit(list(ACTIONS)), F.col("entry.strictness").cast("int")).alias(
            "action"
        ),
        F.timestamp_micros("start").alias("valid_from"),
        F.timestamp_micros(F.nullif("end", F.lit(_MAX_TIMESTAMP_MICROS))).alias(
            "valid_to"
        ),
        "labels",
        "segments",
    )


def _explode_candidate_patterns(captures: DataFrame, intervals: DataFrame) -> DataFrame:
    """Each capture with every domain and path above its ``url``, as deep as the list's deepest pattern."""
    labels, segments = intervals.agg(F.max("labels"), F.max("segments")).first()
    parts = captures.withColumns(
        {"labels": _host_labels(F.col("url")), "segments": _segments(F.col("url"))}
    )
    hosts = F.sequence(F.lit(1), F.least(F.size("labels"), F.lit(labels or 1)))
    paths = F.sequence(F.lit(0), F.least(F.size("segments"), F.lit(segments or 0)))

    def under(host: Column) -> Column:
        return F.transform(
            paths,
            lambda path: _build_url_pattern(
                F.slice("labels", -host, host), F.slice("segments", 1, path)
            ),
        )

    patterns = F.when(F.size("labels") > 0, F.flatten(F.transform(hosts, under)))
    return parts.select("key", "time", F.explode(patterns).alias("pattern"))


def _join_entries_as_of(probes: DataFrame, intervals: DataFrame) -> DataFrame:
    """The as-of join of ``(pattern, time)`` to the ``entry`` that was valid then.

    It first finds the month of the pattern's last change and then the interval among that month's, so a probe is
    tested against a small part of even a very long history.
    """
    start = F.unix_micros("valid_from")
    end = F.coalesce(F.unix_micros("valid_to"), F.lit(_MAX_TIMESTAMP_MICROS))
    spans = intervals.withColumns(
        {"start": start, "end": end, "period": F.floor(start / _PERIOD_MICROS)}
    )
    periods = spans.groupBy(F.col("pattern").alias("key"), "period")
    periods = Lookup(
        periods.agg(F.min("start").alias("start"), F.max("end").alias("end"))
    )
    in_period = F.expr("span.start <= time AND time < span.end")
    probes = periods.attach(
        probes, F.col("pattern"), "span", F.col("key"), "inner", in_period
    )
    entries = Lookup(spans.withColumn("key", F.struct("pattern", "period")))
    in_entry = F.expr("entry.start <= time AND time < entry.end")
    return entries.attach(
        probes,
        F.struct("pattern", "span.period"),
        "entry",
        F.col("key"),
        "inner",
        in_entry,
    )


def flag_blocked_urls(
    captures: DataFrame,
    entries: DataFrame,
    *,
    url: str = "url",
    fetched_at: str = "fetched_at",
) -> DataFrame:
    """Add ``blocked``, and the ``matched_pattern``, ``action`` and ``listed_since`` of the entry that decided.

    Of the entries valid at ``fetched_at``, the one with the longest domain and then the longest path decides. A capture
    that none covers, or that has no host or no fetch time, is not blocked and has null for the rest.
    """
    intervals = materialize(build_validity_intervals(entries), "intervals")
    key = content_key(url, fetched_at)
    time = F.unix_micros(F.col(fetched_at).cast("timestamp"))
    distinct = captures.select(
        key.alias("key"), F.col(url).alias("url"), time.alias("time")
    ).distinct()
    active = _join_entries_as_of(
        _explode_candidate_patterns(distinct, intervals), intervals
    )
    deciding = F.max(
        F.struct(
            "entry.labels",
            "entry.segments",
            "entry.pattern",
            "entry.action",
            "entry.valid_from",
        )
    )
    verdicts = Lookup(active.groupBy("key").agg(deciding.alias("entry")))

    name = unused_column_name(captures, "verdict")
    row_hash = unused_column_name(captures, "row_hash")
    entry = F.col(name).entry
    results = {
        "blocked": entry.action.eqNullSafe("block"),
        "matched_pattern": entry.pattern,
        "action": entry.action,
        "listed_since": entry.valid_from,
    }
    hashed = captures.withColumn(row_hash, F.xxhash64(F.to_json(F.struct("*"))))
    return (
        verdicts.attach(hashed, key, name, F.col(row_hash))
        .withColumns(results)
        .drop(name, row_hash)
    )
