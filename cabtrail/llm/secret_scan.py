"""Detect credentials in text by linking nearby pattern matches.

Strong patterns are reported wherever they match. A short password, user name or host is
inconclusive on its own, so these weak candidates are reported only near a complementary match: a
secret near an identifier or endpoint, and vice versa. Proximity is computed with an interval join
within a scope, which is a paragraph or a ``[section]``. Only offsets are shuffled, never the
secrets, and no Python runs on executors.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count_if,
    expr,
    inline,
    lag,
    length,
    lit,
    regexp_extract_all,
    rlike,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from cabtrail.functions.tiles import explode_tiles
from cabtrail.llm.documents import document_key, let, join_results
from cabtrail.scratch import restage, stage

SPANS_SCHEMA = "array<struct<kind: string, start: bigint, end: bigint, linked_with: array<string>>>"


class SecretRule(NamedTuple):
    """A detection rule. The span is the pattern's only capture group, which must end the match."""

    name: str
    role: str
    is_strong: bool
    pattern: str
    min_length: int = 1


_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""
_VALUE_PATTERN = r"""([^\s"',;&]+)"""
_SECRET_KEYWORD_PATTERN = "password|passwd|secret|token|api_?key"
_URL_USER = r"[^\s:/@]{1,128}"
_URL_PASSWORD = r"[^\s/@]{1,256}"
_HOST_PREFIX_PATTERN = (
    f"://(?:{_URL_USER}(?::{_URL_PASSWORD})?@)?"
    f"|(?:host(?:name)?|server|endpoint){_ASSIGNMENT_PATTERN}(?![a-z]{{1,16}}://)"
)
# Exactly 40 base64 characters, with mixed case and at least one non-letter.
_BARE_KEY_PATTERN = (
    "(?<![A-Za-z0-9+/])(?=[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=]))"
    "(?=[a-z0-9+/]*[A-Z])(?=[A-Z0-9+/]*[a-z])(?=[A-Za-z]*[0-9+/])(.{40})"
)

# Spans with the same start offset are listed in this order.
SECRET_RULES = (
    SecretRule(
        "assign",
        "secret",
        True,
        f"(?i)(?:{_SECRET_KEYWORD_PATTERN}){_ASSIGNMENT_PATTERN}([A-Za-z0-9+/_.=-]+)",
        12,
    ),
    SecretRule("access", "identifier", True, "(AKIA[A-Z0-9]{14,})"),
    SecretRule("hex", "unknown", True, "([0-9a-f]{16,})"),
    SecretRule(
        "password",
        "secret",
        False,
        f"(?i)(?:{_SECRET_KEYWORD_PATTERN}|pwd|_key){_ASSIGNMENT_PATTERN}{_VALUE_PATTERN}",
        4,
    ),
    SecretRule("password", "secret", False, f"://{_URL_USER}:({_URL_PASSWORD})(?=@)"),
    SecretRule("key", "secret", False, _BARE_KEY_PATTERN),
    SecretRule(
        "user",
        "identifier",
        False,
        f"(?i)(?:user_?(?:name|id)?|login|client_?id){_ASSIGNMENT_PATTERN}{_VALUE_PATTERN}",
    ),
    SecretRule("user", "identifier", False, f"://({_URL_USER})(?=:{_URL_PASSWORD}@)"),
    SecretRule(
        "endpoint",
        "endpoint",
        False,
        rf"(?i)(?:{_HOST_PREFIX_PATTERN})(\w[\w.-]*\w(?::\d{{1,5}})?)",
    ),
    SecretRule("scope", "scope", False, r"(\n[\x20\t\r]*\n|\n(?=\[))"),
)
STRONG_KINDS = tuple(rule.name for rule in SECRET_RULES if rule.is_strong)


def find_secrets(
    docs: DataFrame, max_distance: int = 300, whole_assignments: bool = False
) -> DataFrame:
    """Scan each row's full text and add the credentials found as ``spans``, sorted by start offset.

    A span has a ``kind``, a ``start`` and exclusive ``end`` in code points, and ``linked_with``:
    the kinds of complementary matches in the same scope at most ``max_distance`` characters away.
    Matches of one pattern never overlap. Matches of different patterns may, but a weak match is
    dropped if an earlier rule's match has the same start. Null and empty texts have no spans.
    Null and duplicate ids do not affect the result, and empty input gives empty output.

    An ``assign`` span covers the assigned value. With ``whole_assignments`` it covers the full
    match, starting at the keyword. Link distance is measured from the value in both cases.
    """
    candidates = stage(_extract_candidates(docs))
    span = struct("start", "index", "kind", "end", "linked_with")
    findings = _link_nearby_candidates(candidates, max_distance).filter(
        "is_strong OR size(linked_with) > 0"
    )
    if whole_assignments:
        findings = findings.withColumn(
            "start", expr("IF(kind = 'assign', match_start, start)")
        )
    doc_spans = findings.groupBy("key").agg(
        sort_array(collect_list(span)).alias("spans")
    )
    doc_spans = doc_spans.selectExpr(
        "key",
        "transform(spans, s -> struct(s.kind, s.start, s.end, s.linked_with)) AS spans",
    )
    return join_results(
        docs,
        restage(doc_spans, candidates),
        lambda result: {"spans": coalesce(result["spans"], array().cast(SPANS_SCHEMA))},
    )


def _extract_candidates(docs: DataFrame) -> DataFrame:
    """Extract all candidate matches with their offsets and scope index."""

    def get_rule_field(field: str) -> Column:
        return lit([getattr(rule, field) for rule in SECRET_RULES])[col("index")]

    # Secondary rules matter only near a primary match, so most texts can skip them.
    primary_rules = [
        rule for rule in SECRET_RULES if rule.is_strong or rule.role == "secret"
    ]
    secondary_matches = [
        _extract_matches(rule) for rule in SECRET_RULES if rule not in primary_rules
    ]
    matches = let(
        concat(*map(_extract_matches, primary_rules)),
        lambda primary_matches: when(
            size(primary_matches) > 0, concat(primary_matches, *secondary_matches)
        ),
    )
    doc_window = Window.partitionBy("key").orderBy("start", "index")
    return (
        docs.select(document_key().alias("key"), "text")
        .select("key", inline(matches))
        .distinct()
        .repartition("key")
        .withColumn(
            "end",
            F.sum("step").over(Window.partitionBy("key", "index").orderBy("number")),
        )
        .filter(col("length") >= get_rule_field("min_length"))
        .selectExpr(
            "key", "index", "end - length AS start", "end", "end - whole AS match_start"
        )
        .select(
            "*",
            get_rule_field("name").alias("kind"),
            get_rule_field("role").alias("role"),
            get_rule_field("is_strong").alias("is_strong"),
            count_if(get_rule_field("role") == "scope").over(doc_window).alias("scope"),
            lag("start").over(doc_window).alias("previous_start"),
        )
        .filter("role != 'scope' AND (is_strong OR NOT start <=> previous_start)")
        .drop("previous_start")
    )


def _extract_matches(kind: SecretRule) -> Column:
    """Return each match's capture group ``length`` and the ``step`` from the previous end to its own.

    ``whole`` is the full match length. Spark has no function that returns all match offsets, but
    splitting on the pattern gives the gaps between matches.
    """
    pattern = lit(kind.pattern)
    segments = arrays_zip(
        split("text", pattern).alias("gap"),
        regexp_extract_all("text", pattern, 0).alias("match"),
        regexp_extract_all("text", pattern, 1).alias("group"),
    )

    def build_match_struct(segment: Column, match_index: Column) -> Column:
        return struct(
            lit(SECRET_RULES.index(kind)).alias("index"),
            match_index.alias("number"),
            (length(segment["gap"]) + length(segment["match"])).alias("step"),
            length(segment["group"]).alias("length"),
            length(segment["match"]).alias("whole"),
        )

    return when(
        rlike("text", pattern), transform(segments, build_match_struct)
    ).otherwise(array())


def _link_nearby_candidates(candidates: DataFrame, max_distance: int) -> DataFrame:
    """Add ``linked_with`` using a tiled interval join. A tile fits only a few matches of each kind."""
    tile_chars = 2 * max_distance + 1
    left = candidates.withColumn(
        "tile",
        explode_tiles(f"start - {max_distance}", f"end + {max_distance}", tile_chars),
    )
    right = candidates.filter("role != 'unknown'")
    right = right.withColumn("tile", explode_tiles("start", "end", tile_chars))
    right = right.toDF(*[f"other_{name}" for name in right.columns])
    join_condition = expr(
        "key = other_key AND scope = other_scope AND tile = other_tile"
        f" AND other_start <= end + {max_distance} AND start <= other_end + {max_distance}"
        " AND role != 'unknown' AND (role = 'secret') != (other_role = 'secret')"
    )
    return (
        left.join(right, join_condition, "left")
        .groupBy(*candidates.columns)
        .agg(sort_array(collect_set("other_kind")).alias("linked_with"))
    )
