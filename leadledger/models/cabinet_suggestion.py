"""Suggest cabinets for unresolved leads using a model trained on the text of matched leads.

The model is a decision list: each unigram and bigram maps to its most frequent cabinet, and a lead
is classified by its highest-confidence token. It acts as a learned project map, with one row per
token regardless of the number of cabinets.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    col,
    concat,
    concat_ws,
    explode,
    flatten,
    get,
    isnotnull,
    lit,
    lower,
    regexp_extract_all,
    struct,
    transform,
    upper,
    when,
)

from leadledger.attribution.leads import is_matched
from leadledger.functions.text import normalize_yo, null_to_empty
from leadledger.models.evaluation import HoldoutResult, evaluate
from leadledger.operators.joins import skew_join
from leadledger.sources.scratch import materialize

TEXT_TAGS = ("utm_campaign", "utm_term", "channel_name")

# Added to every lead, so leads with no known tokens fall back to the most frequent cabinet.
_FALLBACK_TOKEN = ""

# Pseudo-count of negative examples per token, which keeps rare tokens from being overconfident.
_SMOOTHING_COUNT = 1.0


def suggest_cabinets(attributed: DataFrame, first_scored_day: date) -> HoldoutResult:
    """Train on matched leads before ``first_scored_day`` and suggest a cabinet for all others."""
    label = when(is_matched(), col("cabinet_id"))
    is_training = label.isNotNull() & (col("lead_date") < first_scored_day)
    leads = attributed.select(
        "buy_id",
        label.alias("known_cabinet_id"),
        is_training.alias("is_training"),
        *TEXT_TAGS,
    )
    tokens = _explode_tokens(materialize(leads, "lead-texts"))
    token_model = materialize(
        _fit_token_model(tokens.filter("is_training")), "decision-list"
    )

    best = F.max(
        when(isnotnull("confidence"), struct("confidence", "suggested_cabinet_id"))
    )
    suggestions = (
        skew_join(
            tokens.filter("NOT is_training"),
            token_model,
            ["clue"],
            spread_by=["buy_id"],
        )
        .groupBy("buy_id", "known_cabinet_id")
        .agg(
            *(best[name].alias(name) for name in ("suggested_cabinet_id", "confidence"))
        )
    )
    fallback_row = token_model.filter(col("clue") == _FALLBACK_TOKEN).first()
    baseline_cabinet = lit(fallback_row and fallback_row.suggested_cabinet_id).cast(
        "string"
    )
    accuracies = (
        avg((col("known_cabinet_id") == prediction).cast("double"))
        for prediction in (col("suggested_cabinet_id"), baseline_cabinet)
    )
    return evaluate("cabinet-suggestion", suggestions, "accuracy", *accuracies)


def _explode_tokens(leads: DataFrame) -> DataFrame:
    """Return one row per lead and distinct token (``clue``): a tag-prefixed unigram or bigram."""

    def tokenize(tag: str) -> Column:
        normalized = normalize_yo(lower(upper(null_to_empty(tag))))
        return regexp_extract_all(normalized, lit(r"[\p{L}\p{N}]+"), 0)

    def build_ngrams(tag: str) -> Column:
        def build_unigram_and_bigram(word: Column, index: Column) -> Column:
            unigram = concat(lit(f"{tag}="), word)
            return array(unigram, concat_ws(" ", unigram, get(tag, index + 1)))

        return flatten(transform(tag, build_unigram_and_bigram))

    tokens = array_distinct(
        concat(array(lit(_FALLBACK_TOKEN)), *map(build_ngrams, TEXT_TAGS))
    )
    tokenized = leads.withColumns({tag: tokenize(tag) for tag in TEXT_TAGS})
    return tokenized.withColumn("clue", explode(tokens)).drop(*TEXT_TAGS)


def _fit_token_model(tokens: DataFrame) -> DataFrame:
    """Return each token's most frequent cabinet, with its smoothed share of leads as confidence."""
    counts = tokens.groupBy("clue", "known_cabinet_id").count()
    top_cabinet = F.max(struct("count", "known_cabinet_id"))["known_cabinet_id"]
    return counts.groupBy("clue").agg(
        top_cabinet.alias("suggested_cabinet_id"),
        (F.max("count") / (F.sum("count") + _SMOOTHING_COUNT)).alias("confidence"),
    )
