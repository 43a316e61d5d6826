"""Aggregate spend and leads by word, since individual keywords have too few leads to evaluate."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    explode,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    translate,
)

from leadledger.functions.aggregates import maxima, sums_or_zero
from leadledger.functions.numbers import ratio, total_with_vat
from leadledger.marts.dashboard import RATIOS
from leadledger.rules import DEFAULT_RULES, Rules

_CRITERION_KEY = ["criterion_id", "ad_group_id", "campaign_id", "cabinet_id"]
_MEASURES = ("impressions", "clicks", "cost", "total_leads", "target_leads")


def tokenize_keyword(text: Column) -> Column:
    """Split a keyword into distinct lowercase words, excluding negative keywords."""
    normalized = translate(lower(text), "ё", "е")
    without_negatives = regexp_replace(normalized, "(?<![^ ])-[^ ]*", "")
    return array_distinct(
        regexp_extract_all(without_negatives, lit(r"[\p{L}\p{Nd}]+"), 0)
    )


def compute_word_performance(
    criterion_mart: DataFrame, criterion_fact: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute all-time metrics per cabinet and word, counting a criterion in full for each word.

    Criterion text comes from the fact table, because the mart shows a placeholder on days with
    leads but no spend. Daily rows are aggregated first, so each text is tokenized only once.
    """
    has_criterion = col("criterion_id") != 0
    totals = (
        criterion_mart.filter(has_criterion)
        .groupBy(_CRITERION_KEY)
        .agg(*sums_or_zero(*_MEASURES))
    )
    known_criteria = criterion_fact.filter(has_criterion).withColumn(
        "campaign_id", col("campaign_id").cast("string")
    )
    criterion_texts = known_criteria.groupBy(_CRITERION_KEY).agg(*maxima("criterion"))
    word_metrics = (
        totals.join(criterion_texts, _CRITERION_KEY)
        .withColumn("word", explode(tokenize_keyword(col("criterion"))))
        .groupBy("cabinet_id", "word")
        .agg(count("*").alias("criteria"), *sums_or_zero(*_MEASURES))
        .withColumn("cost", total_with_vat(col("cost"), rules.vat_factor))
        .withColumnRenamed("cost", "cost_with_vat")
    )
    return word_metrics.withColumns(
        {name: ratio(*RATIOS[name]) for name in ("cpl", "target_cpl")}
    )
