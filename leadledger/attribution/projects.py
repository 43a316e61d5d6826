"""Match touches to projects (housing developments) by their tags.

Project map keys are literals or LIKE patterns, where '_' matches one character and '%' matches any
sequence. A match's *tier* identifies where the key was found. Matches are ranked by lowest tier,
then by longest key.

Testing every key against every touch would be a cross join, so keys are prefiltered by their
*anchor*: the longest wildcard-free substring, which must occur literally. For a typical map, one
regular expression finds all anchors in a single pass over the text, without shuffling the touches.
A large map is joined on anchor n-grams instead.
"""

import json
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_min,
    array_union,
    call_function,
    concat,
    concat_ws,
    count,
    explode,
    expr,
    flatten,
    from_json,
    isnotnull,
    least,
    lit,
    regexp_extract_all,
    sequence,
    struct,
    transform,
    when,
)

from leadledger.functions.patterns import build_word_pattern
from leadledger.functions.text import lower_trim, null_to_empty
from leadledger.operators.joins import skew_join
from leadledger.schemas import PROJECT_MAP

MAX_INLINE_KEYS = 1_000

# The column searched at each tier. Tier 1 is an exact match on the search term.
TIERS = {
    2: "utm_term_norm",
    3: "utm_campaign_norm",
    4: "utm_content_norm",
    5: "all_utm_text",
    9: "_channel",
}

_TIE_BREAKERS = ("project_key", "cabinet_id", "project_name", "cabinet_name")
_NGRAM_LENGTH = 6


def match_projects(
    touches: DataFrame,
    project_map: DataFrame,
    conditions: Mapping[str, Column] | None = None,
    max_inline_keys: int = MAX_INLINE_KEYS,
) -> DataFrame:
    """Add a ``project`` struct with the best match's tier and map row, or null if no key matches.

    ``touches`` must have parsed tags and one row per ``touch_id``. Each entry in ``conditions``
    adds the same struct under that name, populated only where its condition holds. A query that
    uses only such a column skips the search for all other rows.
    """
    keys = _build_search_keys(project_map)
    enriched = touches.withColumn("_channel", lower_trim(null_to_empty("channel_name")))
    text = concat_ws("|", "all_utm_text", "_channel")
    collected_keys = [row.key.asDict() for row in keys.take(max_inline_keys + 1)]
    if len(collected_keys) <= max_inline_keys:
        project = _search_inline(text, collected_keys, dict(keys.dtypes)["key"])
    else:
        enriched = enriched.join(
            _search_by_join(enriched, text, keys), "touch_id", "left"
        )
        project = F.col("project")
    conditional_cols = {
        name: when(cond, project) for name, cond in (conditions or {}).items()
    }
    return enriched.withColumns({"project": project, **conditional_cols}).drop(
        "_channel"
    )


def _build_search_keys(project_map: DataFrame) -> DataFrame:
    """Build a ``key`` struct of the map row, anchor and LIKE pattern for each non-null key."""
    segments = (
        "transform(split(project_key, '[_%]'), text -> struct(length(text), text))"
    )
    anchor = f"array_max({segments}).text AS anchor"
    pattern = r"concat('%', replace(project_key, r'\', r'\\'), '%') AS pattern"
    key = f"struct({', '.join([*PROJECT_MAP.columns, anchor, pattern])}) AS key"
    return project_map.filter("project_key IS NOT NULL").selectExpr(key)


def _build_match_sql() -> str:
    """Build the SQL expression that matches a touch against ``key``.

    It returns a struct of the tier and map row that sorts the best match first. The tier is null
    if the key does not match.
    """
    is_literal = "key.project_key = key.anchor"
    when_clauses = " ".join(
        f"WHEN contains({col}, key.anchor) AND ({is_literal} OR {col} LIKE key.pattern) THEN {n}"
        for n, col in TIERS.items()
    )
    tier = f"CASE WHEN utm_term_norm = key.project_key THEN 1 {when_clauses} END"
    nulls_last = ", ".join(
        f"key.{name} IS NULL, key.{name} AS {name}" for name in _TIE_BREAKERS
    )
    return f"struct({tier} AS tier, -length(key.project_key), {nulls_last})"


def _search_inline(text: Column, keys: list[dict[str, str]], key_type: str) -> Column:
    """Return the best match, with the keys inlined as a map literal.

    Finds the longest anchor at each text position, then tests every key whose anchor is a prefix
    of it.
    """
    anchors = sorted({key["anchor"] for key in keys} - {""})
    by_anchor = {
        x: [key for key in keys if x.startswith(key["anchor"])] for x in ["", *anchors]
    }
    key_lookup = from_json(
        lit(json.dumps(by_anchor)), f"map<string, array<{key_type}>>"
    )
    hits = array_union(
        regexp_extract_all(text, lit(build_word_pattern(anchors)), 1), lit([""])
    )
    candidates = flatten(transform(hits, lambda anchor: key_lookup[anchor]))
    matches = call_function(
        "transform", candidates, expr(f"key -> {_build_match_sql()}")
    )
    return array_min(F.filter(matches, lambda match: isnotnull(match["tier"])))


def _search_by_join(touches: DataFrame, text: Column, keys: DataFrame) -> DataFrame:
    """Return the best match per touch by joining on each key's rarest anchor n-gram."""
    anchor = F.col("key.anchor")
    length = least(F.length(anchor), lit(_NGRAM_LENGTH))
    key_ngrams = keys.distinct().withColumn(
        "piece", explode(_distinct_ngrams(anchor, length))
    )
    ngram_counts = key_ngrams.groupBy("piece").agg(count("*").alias("keys"))
    ngram_index = (
        skew_join(key_ngrams, ngram_counts, ["piece"], spread_by=["key"])
        .groupBy("key")
        .agg(F.min(struct("keys", "piece"))["piece"].alias("piece"))
    )
    lengths = [row[0] for row in keys.select(length).distinct().collect()]
    text_ngrams = concat(*(_distinct_ngrams(F.col("text"), lit(n)) for n in lengths))
    texts = touches.select("touch_id", *TIERS.values(), text.alias("text"))
    touch_ngrams = texts.withColumn("piece", explode(text_ngrams))
    return (
        skew_join(
            touch_ngrams, ngram_index, ["piece"], spread_by=["touch_id"], how="inner"
        )
        .selectExpr("touch_id", f"{_build_match_sql()} AS match")
        .filter("match.tier IS NOT NULL")
        .groupBy("touch_id")
        .agg(F.min("match").alias("project"))
    )


def _distinct_ngrams(text: Column, length: Column) -> Column:
    """Return the distinct character n-grams of ``text``, which must be at least ``length`` long."""
    starts = sequence(lit(1), F.length(text) - length + 1)
    return array_distinct(transform(starts, lambda start: text.substr(start, length)))
