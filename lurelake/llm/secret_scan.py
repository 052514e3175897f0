"""Secret scanning with multipart credential linking, in native Spark expressions.

Strong matches are always reported. Weak matches, such as a short password, username or host, are
common in ordinary text and are reported only as part of a credential: a weak secret requires an
identifier or endpoint, and those require a secret. Matches are linked by scope, which is the
enclosing paragraph or configuration file section.

Texts are read once and never shuffled. The scan emits match and gap lengths, never matched text.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    concat,
    count_if,
    desc,
    exists,
    expr,
    inline,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    regexp_extract_all,
    size,
    split,
    struct,
    transform,
    when,
)

from lurelake.functions.evaluation import evaluate_once, with_column_no_pushdown
from lurelake.llm.columns import sanitize_text
from lurelake.llm.scratch import materialize_result, scratch_tables

SECRET = "secret"
IDENTIFIER = "identifier"
ENDPOINT = "endpoint"
SCOPE_BREAK = "scope break"


class MatchRule(NamedTuple):
    """A detection rule. A match is valid if its ``group`` has at least ``shortest`` characters."""

    kind: str
    role: str
    pattern: str
    is_weak: bool = True
    shortest: int = 0
    group: int = 0


_ASSIGNMENT = r"""["']?\x20*[:=]\x20*["']?"""
_VALUE = r"""[^\s"',;]"""
_TOKEN = "[A-Za-z0-9+/_-]"

# Rule order breaks ties between spans with the same start offset.
MATCH_RULES = (
    MatchRule(
        "assign",
        SECRET,
        rf"(?i)(password|passwd|secret|token|api_?key){_ASSIGNMENT}([A-Za-z0-9+/_.=-]+)",
        is_weak=False,
        shortest=12,
        group=2,
    ),
    MatchRule("access", IDENTIFIER, "AKIA[A-Z0-9]{14,}", is_weak=False),
    MatchRule("hex", SECRET, "[0-9a-f]{16,}", is_weak=False),
    MatchRule(
        "weak_assign",
        SECRET,
        rf"(?i)(?<![a-z])(?:pass(?:word|wd)?|pwd|secret|token|key){_ASSIGNMENT}{_VALUE}{{4,}}",
    ),
    MatchRule(
        "bare_token",
        SECRET,
        rf"(?<!{_TOKEN})(?={_TOKEN}{{20}})(?={_TOKEN}*[0-9])(?={_TOKEN}*[a-z])(?={_TOKEN}*[A-Z])"
        rf"(?<![.:%]){_TOKEN}+={{0,2}}",
    ),
    MatchRule("url_login", SECRET, r"://[^\s/:@]{1,128}:[^\s/@]{1,256}@"),
    MatchRule(
        "account",
        IDENTIFIER,
        r"(?i)(?<![a-z])(?:user(?:_?name|_?id)?|uid|login|account|(?:client|app|key)_?id)"
        rf"{_ASSIGNMENT}{_VALUE}+",
    ),
    MatchRule("temporary_access", IDENTIFIER, r"\bASIA[A-Z0-9]{16}\b"),
    MatchRule("url", ENDPOINT, r"""(?i)\b[a-z][a-z0-9+]{1,31}://[^\s"'<>]+"""),
    MatchRule(
        "host",
        ENDPOINT,
        rf"(?i)(?<![a-z])(?:host(?:name)?|server|endpoint){_ASSIGNMENT}{_VALUE}+"
        r"|\b(?:\d{1,3}\.){3}\d{1,3}:\d{2,5}\b",
    ),
    MatchRule("scope_break", SCOPE_BREAK, r"\n[\x20\t\r]*(?:\n|\[[^\]\n]{1,80}\])"),
)

_SPANS_SCHEMA = "array<struct<kind: string, start: bigint, end: bigint, role: string, is_weak: boolean>>"


def find_secrets(docs_df: DataFrame) -> DataFrame:
    """Scan each row's full ``text`` for secrets and return its ``doc_id`` and matched ``spans``.

    Each span has ``kind``, ``start`` and ``end`` (0-based code point offsets, end exclusive),
    ``role`` and ``is_weak``. Spans are sorted by start, then by :data:`MATCH_RULES` order. Matches
    of the same kind are leftmost and non-overlapping. A weak match is reported if its scope
    contains a complementary credential part and no strong match with the same role overlaps it.

    Null or empty texts have no spans. Rows are scanned independently, so IDs may be null or
    duplicated. Empty input returns an empty DataFrame.
    """
    with scratch_tables(docs_df.sparkSession) as save:
        scanned_df = save(_scan_documents(docs_df))
        matches_df = save(_locate_matches(scanned_df))
        findings_df = matches_df.filter("NOT is_weak").unionByName(
            _find_linked_weak_matches(matches_df)
        )
        sorted_sql = (
            "sort_array(collect_list(struct(start, rank, kind, end, role, is_weak)))"
        )
        spans_sql = f"transform({sorted_sql}, p -> struct(p.kind, p.start, p.end, p.role, p.is_weak))"
        spans_df = findings_df.groupBy("row").agg(
            expr(spans_sql).cast(_SPANS_SCHEMA).alias("spans")
        )
        spans = coalesce("spans", array().cast(_SPANS_SCHEMA)).alias("spans")
        return materialize_result(
            scanned_df.join(spans_df, "row", "left").select("doc_id", spans)
        )


def _scan_documents(docs_df: DataFrame) -> DataFrame:
    """Extract each row's matches. Context rules run only on texts with a secret match."""
    primary_rules = [
        rule for rule in MATCH_RULES if rule.role == SECRET or not rule.is_weak
    ]
    context_rules = [rule for rule in MATCH_RULES if rule not in primary_rules]
    texts_df = docs_df.select("doc_id", sanitize_text().alias("text"))
    matches_df = with_column_no_pushdown(
        texts_df, "matches", concat(*map(_extract_matches, primary_rules))
    )
    has_secret = exists(
        "matches", lambda match: _rule_attribute("role", match["rank"]) == SECRET
    )
    matches = when(has_secret, concat("matches", *map(_extract_matches, context_rules)))
    return matches_df.select(
        monotonically_increasing_id().alias("row"),
        "doc_id",
        matches.otherwise(col("matches")).alias("matches"),
    )


def _extract_matches(part: MatchRule) -> Column:
    """Extract a rule's matches from ``text``, each as a length and a gap from the previous one."""

    def build_match_structs(matches: Column, gaps: Column) -> Column:
        return transform(
            matches,
            lambda match, index: struct(
                lit(MATCH_RULES.index(part)).alias("rank"),
                index.alias("number"),
                length(gaps[index]).alias("gap"),
                length(match).alias("length"),
                _is_long_enough(part, match).alias("counts"),
            ),
        )

    return evaluate_once(
        regexp_extract_all("text", lit(part.pattern), 0),
        lambda matches: evaluate_once(
            when(size(matches) > 0, split("text", part.pattern)),
            lambda gaps: build_match_structs(matches, gaps),
        ),
    )


def _is_long_enough(part: MatchRule, match: Column) -> Column:
    value = regexp_extract(match, part.pattern, part.group) if part.group else match
    return length(value) >= part.shortest


def _rule_attribute(name: str, rule_index: Column) -> Column:
    return lit([getattr(rule, name) for rule in MATCH_RULES])[rule_index]


def _locate_matches(scanned_df: DataFrame) -> DataFrame:
    """Return one row per valid match, with its offsets and scope ID."""
    rule_window = Window.partitionBy("row", "rank").orderBy("number")
    doc_window = Window.partitionBy("row").orderBy("start")
    return (
        scanned_df.select("row", inline("matches"))
        .withColumns(
            {
                name: _rule_attribute(name, col("rank"))
                for name in ("kind", "role", "is_weak")
            }
        )
        .withColumn("end", F.sum(col("gap") + col("length")).over(rule_window))
        .withColumn("start", col("end") - col("length"))
        .withColumn("scope", count_if(col("role") == SCOPE_BREAK).over(doc_window))
        .filter(col("counts") & (col("role") != SCOPE_BREAK))
        .select("row", "scope", "rank", "kind", "role", "is_weak", "start", "end")
    )


def _find_linked_weak_matches(matches_df: DataFrame) -> DataFrame:
    """Return the weak matches that complete a credential.

    Window aggregates supply each scope's roles and the nearest strong match offsets, which avoids
    a pairwise self-join.
    """
    scope_window = Window.partitionBy("row", "scope")
    role_window = Window.partitionBy("row", "scope", "role")
    is_secret = col("role") == SECRET
    is_strong = ~col("is_weak")
    is_complete = bool_or(is_secret).over(scope_window) & bool_or(~is_secret).over(
        scope_window
    )
    prev_end = F.max(when(is_strong, col("end"))).over(role_window.orderBy("start"))
    next_start = F.min(when(is_strong, col("start"))).over(
        role_window.orderBy(desc("start"))
    )
    overlaps_strong = (
        (prev_end > col("start")) | (next_start < col("end"))
    ).eqNullSafe(True)
    return (
        matches_df.withColumn("is_reported", is_complete & ~overlaps_strong)
        .filter("is_weak AND is_reported")
        .select(*matches_df.columns)
    )
