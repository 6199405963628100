"""Apply URL allow and block rules using a Bloom filter cascade instead of a join."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    left,
    length,
    lit,
    parse_json,
    regexp_count,
    regexp_extract,
    regexp_replace,
    struct,
    to_json,
    transform,
    translate,
)

from pickmetrics.llm.bloom import MAX_BYTES, build_cascade
from pickmetrics.llm.frames import with_struct_fields

ALLOW, BLOCK = "allow", "block"
MAX_SHAPES = 10_000

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def apply_url_rules(
    pages_df: DataFrame,
    rules_df: DataFrame,
    default: str = ALLOW,
    max_bytes: int = MAX_BYTES,
) -> DataFrame:
    """Add the ``host``, ``path``, best matching ``rule`` and ``verdict`` for each ``url``.

    ``rules_df`` has the columns ``host``, ``path`` and ``verdict`` ('allow' or 'block'). A rule
    matches its host and all subdomains when its path is a prefix of the URL path. The longest rule
    takes precedence; ties go to 'block', then to the rule that sorts last. If no rule matches,
    ``rule`` is null and the verdict is ``default``.

    A null URL or one without '://' has an empty host and path. A null rule path is treated as
    empty, and a missing leading '/' is added. Rules without a host or a valid verdict are ignored.

    Each URL is expanded into candidate rules, one per rule *shape*: number of host labels, path
    length and verdict. The cascade is built over the candidate keys of all pages, so it has no
    false positives for them, and the pages are never shuffled.
    """
    rules_df = _normalize_rules(rules_df)
    parsed_df = pages_df.withColumns(
        {"host": _ascii_lower(_extract_url_part(1)), "path": _extract_url_part(2)}
    )
    candidates = transform(_get_rule_patterns(rules_df), _build_candidate_rule)

    rule_keys_df = rules_df.select(
        _rule_lookup_key(struct(concat("host", "path").alias("rule"), "verdict"))
    )
    candidate_keys_df = parsed_df.select(
        explode(transform(candidates, _rule_lookup_key))
    )
    cascade = build_cascade(rule_keys_df, candidate_keys_df, max_bytes)

    matches = F.filter(
        candidates, lambda candidate: cascade.contains(_rule_lookup_key(candidate))
    )
    result_df = with_struct_fields(parsed_df, array_max(matches), ["rule", "verdict"])
    return result_df.withColumn("verdict", coalesce("verdict", lit(default)))


def _normalize_rules(rules_df: DataFrame) -> DataFrame:
    path = regexp_replace(coalesce("path", lit("")), "^(?=[^/])", "/")
    valid_df = rules_df.filter((col("host") != "") & col("verdict").isin(ALLOW, BLOCK))
    return valid_df.select(
        _ascii_lower(col("host")).alias("host"), path.alias("path"), "verdict"
    )


def _get_rule_patterns(rules_df: DataFrame) -> Column:
    num_labels = (regexp_count("host", lit(r"\.")) + 1).alias("labels")
    shapes_df = rules_df.select(
        num_labels, length("path").alias("length"), "verdict"
    ).distinct()
    shape_rows = shapes_df.select(to_json(struct("*"))).take(MAX_SHAPES + 1)
    if len(shape_rows) > MAX_SHAPES:
        raise ValueError(f"the rules have more than {MAX_SHAPES} shapes")
    shapes_json = lit(f"[{','.join(shape for shape, in shape_rows)}]")
    return parse_json(shapes_json).cast(
        "array<struct<labels: int, length: int, verdict: string>>"
    )


def _build_candidate_rule(shape: Column) -> Column:
    host = call_function("substring_index", col("host"), lit("."), -shape["labels"])
    rule = concat(host, left("path", shape["length"]))
    verdict = shape["verdict"].alias("verdict")
    return struct(length(rule).alias("length"), verdict, rule.alias("rule"))


def _rule_lookup_key(rule: Column) -> Column:
    return concat_ws(" ", rule["verdict"], rule["rule"])


def _extract_url_part(group: int) -> Column:
    return coalesce(regexp_extract("url", _URL_PARTS_PATTERN, group), lit(""))


def _ascii_lower(text: Column) -> Column:
    return translate(text, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())
