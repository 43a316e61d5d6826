"""Predict which new leads will become target leads, using only features known at creation time.

Lead statuses take weeks to become final. The score lets a campaign be evaluated on its first day.
"""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    floor,
    hour,
    lit,
    log2,
    struct,
    weekday,
)

from leadledger.analytics.paths import PATH_ORDER, path_touches
from leadledger.attribution.status import classify_leads, is_reportable
from leadledger.functions.text import lower_trim
from leadledger.models.evaluation import (
    HoldoutResult,
    clip_probability,
    evaluate,
    log_loss,
)
from leadledger.rules import DEFAULT_RULES, Rules
from leadledger.sources.scratch import materialize

_LEAD_FEATURE_COLUMNS = (
    "category",
    "contacts_buy_geo_region_name",
    "contacts_buy_geo_city_name",
)
_NUM_HASHED_FEATURES = 1 << 14

# Prior standard deviation of each coefficient, in log-odds. It sets the L2 regularization strength,
# which prevents overfitting to rare values.
_PRIOR_STDDEV = 0.2


def build_lead_features(
    leads: DataFrame, touches: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return ``buy_id``, ``lead_date``, ``is_target``, then string features per reportable lead.

    Touches after the lead's creation are excluded to avoid target leakage.
    """
    touch = struct(*PATH_ORDER, "utm_source_norm", "utm_medium_norm", "channel_type")
    path_summaries = (
        path_touches(leads, touches, rules)
        .groupBy("buy_id")
        .agg(
            F.min(touch).alias("first"),
            F.max(touch).alias("last"),
            count("*").alias("touches"),
            bool_or("is_candidate").alias("saw_ad"),
        )
    )
    features = {
        **{name: lower_trim(name) for name in _LEAD_FEATURE_COLUMNS},
        "time_of_day": floor(hour("lead_created_at") / 3),
        "is_weekend": weekday("lead_date") >= 5,
        "first_source": col("first.utm_source_norm"),
        "last_source": col("last.utm_source_norm"),
        "last_medium": col("last.utm_medium_norm"),
        "last_channel": col("last.channel_type"),
        "path_length": floor(log2("touches")),
        "saw_ad": col("saw_ad"),
    }
    reportable = classify_leads(leads, rules, keep=_LEAD_FEATURE_COLUMNS).filter(
        is_reportable(rules)
    )
    string_features = (
        coalesce(x.cast("string"), lit("?")).alias(name) for name, x in features.items()
    )
    enriched = reportable.join(path_summaries, "buy_id", "left")
    return enriched.select("buy_id", "lead_date", "is_target", *string_features)


def score_leads(features: DataFrame, first_scored_day: date) -> HoldoutResult:
    """Train a logistic regression on leads before ``first_scored_day`` and score the rest."""
    input_columns = features.columns[3:]
    hasher = FeatureHasher(
        inputCols=input_columns, outputCol="features", numFeatures=_NUM_HASHED_FEATURES
    )
    hashed = hasher.transform(materialize(features, "lead-features"))
    is_training = col("lead_date") < first_scored_day
    training = hashed.filter(is_training)
    holdout = hashed.filter(~is_training)

    num_leads, num_targets = training.agg(
        count("*"), count_if(col("is_target") == 1)
    ).first()
    baseline_rate = lit(num_targets / num_leads if num_leads else 0.5)
    if 0 < num_targets < num_leads:
        regression = LogisticRegression(
            labelCol="is_target",
            regParam=1 / (num_leads * _PRIOR_STDDEV**2),
            standardization=False,
            maxIter=40,
            tol=1e-4,
        )
        holdout = regression.fit(training).transform(holdout)
        score = vector_to_array(col("probability"))[1]
    else:
        score = lit((num_targets + 1) / (num_leads + 2))

    scores = holdout.select(
        "buy_id", "is_target", clip_probability(score).alias("score")
    )
    losses = (
        log_loss(col("is_target"), lit(1), p) for p in (col("score"), baseline_rate)
    )
    return evaluate("lead-quality", scores, "log loss", *losses)
