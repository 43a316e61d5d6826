"""UTM tag parsing: normalization, ad id extraction and paid traffic detection."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    lit,
    lower,
    raise_error,
    regexp_extract,
    when,
)

from leadledger.functions.numbers import parse_int64
from leadledger.functions.text import (
    normalize_yo,
    lower_trim,
    null_to_empty,
    unless_empty,
)

# The tag columns of a touch, in search order.
TAGS = (
    "channel_type",
    "channel_name",
    "channel_medium",
    "utm_source",
    "utm_medium",
    "utm_campaign",
    "utm_content",
    "utm_term",
    "utm_keyword",
    "utm_campaign_id",
    "utm_ad_id",
    "utm_phrase_id",
)

# Sources of each id: tokens such as "cid:123" in priority order, then a fallback tag column.
AD_IDS = {
    "parsed_campaign_id": (("cid", "campaign_id"), "utm_campaign_id"),
    "parsed_ad_group_id": (("gid",), None),
    "parsed_phrase_id": (("phid",), "utm_phrase_id"),
    "parsed_criterion_id": (("phid", "ret", "dsa"), None),
}

# Tokens that only the ad platform's link templates produce.
AD_TOKENS = ("cid", "gid", "phid", "aid")

# Tokens that rank a touch above the lead's other touches.
PREFERRED_TOKENS = ("cid", "gid")


def normalize_tag(tag: Column | str) -> Column:
    """Normalize a tag for comparison: replace null with '', fold 'ё', trim, then lowercase."""
    return lower_trim(normalize_yo(null_to_empty(tag)))


def all_tags_text() -> Column:
    """Join all tags with '|', apply ``normalize_yo`` and lowercase. Null tags become ''."""
    joined = array_join(array(*TAGS), "|", null_replacement="")
    return lower(normalize_yo(joined))


def mentions_token(text: Column, tokens: tuple[str, ...]) -> Column:
    """Check for any token followed by a colon, ignoring case and word boundaries."""
    # Matching the colon first is several times faster than trying each token at each position.
    return text.rlike(f":(?<=(?i:{'|'.join(tokens)}):)")


def extract_ad_id(
    text: Column, tokens: tuple[str, ...], tag: str | None, strict: bool = False
) -> Column:
    """Extract the id from the first of ``tokens`` that occurs with digits, falling back to ``tag``.

    The first non-empty candidate is used. If it is not a valid int64, such as an unexpanded
    ``{campaign_id}``, the result is null, or the job fails if ``strict`` is set.
    """
    candidates = [regexp_extract(text, f"{token}:([0-9]+)", 1) for token in tokens]
    if tag:
        candidates.append(col(tag))
    raw_id = coalesce(*map(unless_empty, candidates))
    if not strict:
        return parse_int64(raw_id)
    parse_error = raise_error(concat(lit("a UTM tag holds an invalid ad id: "), raw_id))
    return coalesce(parse_int64(raw_id), when(raw_id.isNotNull(), parse_error))
