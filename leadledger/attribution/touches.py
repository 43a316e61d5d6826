"""Best-touch selection and tag parsing for a lead's UTM history."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import when

from leadledger.functions.text import lower_trim
from leadledger.functions.utm import (
    AD_IDS,
    AD_TOKENS,
    PREFERRED_TOKENS,
    TAGS,
    extract_ad_id,
    all_tags_text,
    mentions_token,
    normalize_tag,
)
from leadledger.operators.ranking import first_per_key
from leadledger.rules import DEFAULT_RULES, Rules

NORMALIZED_TAGS = {
    f"{tag}_norm": tag
    for tag in ("utm_source", "utm_medium", "utm_campaign", "utm_content", "utm_term")
}
PARSED_COLUMNS = (*NORMALIZED_TAGS, "all_utm_text", *AD_IDS, "is_candidate")


def classify_touches(touches: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Drop touches without a lead id and add ``touch_class``: 1 for likely ad traffic, else 2."""
    has_ad_signal = (
        lower_trim("utm_source").isin(*rules.ad_sources)
        | mentions_token(F.col("utm_campaign"), PREFERRED_TOKENS)
        | mentions_token(F.col("utm_content"), PREFERRED_TOKENS)
    )
    return touches.filter(F.col("estate_buy_id").isNotNull()).withColumns(
        {"touch_id": F.col("id"), "touch_class": when(has_ad_signal, 1).otherwise(2)}
    )


def touch_ranking_columns() -> list[Column]:
    """Return sort keys for classified touches: ad traffic, then recency. Higher is better."""
    return [
        -F.col("touch_class"),
        F.col("date_added"),
        F.col("updated_at"),
        F.col("touch_id"),
    ]


def select_best_touches(touches: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return each lead's top-ranked touch, which determines its attribution."""
    order_by = [col.desc() for col in touch_ranking_columns()]
    best_touches = first_per_key(
        classify_touches(touches, rules), ["estate_buy_id"], order_by
    )
    return best_touches.select(
        "estate_buy_id", "touch_id", "touch_class", "date_added", *TAGS
    )


def parse_tags(touches: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add ``PARSED_COLUMNS``: normalized tags, ad ids and a paid ad traffic flag."""
    normalized, derived = _build_parsing_columns(rules)
    return touches.withColumns(normalized).withColumns(derived)


def extract_campaign_ids(touches: DataFrame) -> DataFrame:
    """Extract the campaign id from every touch, without ranking, for cheap hot key detection."""
    return parse_tags(touches).select("parsed_campaign_id")


@cache
def _build_parsing_columns(rules: Rules) -> tuple[dict[str, Column], dict[str, Column]]:
    """Build the normalized and derived tag columns. Cached to avoid rebuilding many expressions."""
    normalized = {name: normalize_tag(tag) for name, tag in NORMALIZED_TAGS.items()}
    text = F.col("all_utm_text")
    ids = {
        name: extract_ad_id(text, *spec, rules.strict_ids)
        for name, spec in AD_IDS.items()
    }
    is_ad_source = F.col("utm_source_norm").isin(*rules.ad_sources)
    is_paid = F.col("utm_medium_norm").isin(*rules.ad_mediums)
    is_candidate = (is_ad_source & is_paid) | mentions_token(text, AD_TOKENS)
    return {**normalized, "all_utm_text": all_tags_text()}, {
        **ids,
        "is_candidate": is_candidate,
    }
