"""URL filtering with manually maintained allow/block rules and a trained model as fallback.

The model is a logistic regression on hashed character n-grams of the host and path. It needs only a
small labelled dataset and generalises to hosts not yet on any list. Everything runs in the JVM.
"""

import json
import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    from_json,
    get,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    transform,
    translate,
    when,
)

from leadledger.llm.frames import pick, working_space
from leadledger.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


class UrlRule(NamedTuple):
    """An allow/block rule for a lowercase host and its subdomains, limited to the ``path`` prefix."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class UrlModel:
    """A logistic regression that predicts the ``block`` probability, and its n-gram sizes."""

    regression: LogisticRegressionModel
    gram_sizes: tuple[int, ...]


def train_url_model(
    labelled_df: DataFrame,
    gram_sizes: tuple[int, ...] = (3, 4, 5),
    n_features: int = 1 << 16,
    reg_param: float = 0.02,
) -> UrlModel:
    """Train a classifier on all rows of ``labelled_df``, using ``url`` and the boolean ``blocked``.

    Rows with a null in either column are dropped, and duplicate rows count once per occurrence.
    Raises ``ValueError`` unless both classes are present.
    """
    valid_df = pick(labelled_df, url="string", blocked="boolean").dropna()
    with working_space(valid_df.sparkSession):
        train_df = _with_features(_with_host_and_path(valid_df), gram_sizes, n_features)
        train_df = train_df.select(
            "features", col("blocked").cast("double").alias("label")
        )
        train_df = materialize(train_df, "url-examples")
        if tuple(train_df.agg(F.min("label"), F.max("label")).first()) != (0, 1):
            raise ValueError("the labelled URLs must include blocked and allowed ones")
        return UrlModel(
            LogisticRegression(regParam=reg_param, maxIter=25).fit(train_df), gram_sizes
        )


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[UrlRule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Classify each page as allowed or blocked based on its URL.

    Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``block_probability`` for
    each input row.

    The host follows the first ``://`` and is lowercased (ASCII only); the path ends before ``?`` or
    ``#``. The longest matching rule takes precedence, with ties going to the longer host, then to
    ``block``. If no rule matches, ``rule`` is null and the page is blocked when its probability
    exceeds ``threshold``. URLs are never truncated, and no shuffle is needed.

    A null URL, or one without ``://``, is classified by the model with an empty host and path. Null
    ids and duplicate rows are classified like any other row. Other columns are ignored, and empty
    input returns an empty DataFrame.
    """
    parsed_df = _with_host_and_path(pick(pages, page_id="long", url="string"))
    regression = model.regression
    scored_df = regression.transform(
        _with_features(parsed_df, model.gram_sizes, regression.numFeatures)
    )
    evaluated_df = scored_df.withColumns(
        {
            "best": _best_matching_rule(rules),
            "block_probability": vector_to_array("probability")[1],
        }
    )
    model_verdict = when(col("block_probability") > threshold, BLOCK).otherwise(ALLOW)
    verdict = coalesce("best.verdict", model_verdict).alias("verdict")
    return evaluated_df.select(
        "page_id", "host", "path", "best.rule", verdict, "block_probability"
    )


def _with_host_and_path(df: DataFrame) -> DataFrame:
    host, path = (
        regexp_extract(coalesce("url", lit("")), _HOST_AND_PATH_PATTERN, n)
        for n in (1, 2)
    )
    lower_host = translate(host, string.ascii_uppercase, string.ascii_lowercase)
    return df.withColumns({"host": lower_host, "path": path})


def _with_features(
    df: DataFrame, gram_sizes: Sequence[int], n_features: int
) -> DataFrame:
    def extract_ngrams(part: str, size: int) -> Column:
        # The lookahead finds overlapping n-grams in one pass. Prefixing them with the column name
        # keeps host and path features distinct.
        padded = concat(lit("^"), lower(part), lit("$"))
        ngrams = regexp_extract_all(padded, lit(f"(?s)(?=(.{{{size}}}))"), 1)
        return transform(ngrams, lambda ngram: concat(lit(f"{part}:"), ngram))

    all_ngrams = concat(
        *(
            extract_ngrams(part, size)
            for part in ("host", "path")
            for size in gram_sizes
        )
    )
    hashing_tf = HashingTF(
        inputCol="grams", outputCol="features", numFeatures=n_features, binary=True
    )
    return hashing_tf.transform(df.withColumn("grams", all_ngrams))


def _best_matching_rule(rules: Sequence[UrlRule]) -> Column:
    """Return a struct with the highest-precedence matching ``rule`` and its ``verdict``, or null."""
    if invalid_verdicts := {rule.verdict for rule in rules} - {ALLOW, BLOCK}:
        raise ValueError(
            f"a rule's verdict is {ALLOW} or {BLOCK}, not {min(invalid_verdicts)}"
        )

    def precedence(rule: UrlRule) -> tuple:
        return len(rule.host + rule.path), len(rule.host), rule.verdict == BLOCK

    def matches_url(rule: Column) -> Column:
        host_matches = concat(lit("."), "host").endswith(concat(lit("."), rule["host"]))
        return host_matches & col("path").startswith(rule["path"])

    sorted_rules = sorted(rules, key=precedence, reverse=True)
    rules_json = json.dumps(
        [{**rule._asdict(), "rule": rule.host + rule.path} for rule in sorted_rules]
    )
    schema = "array<struct<verdict: string, host: string, path: string, rule: string>>"
    return get(F.filter(from_json(lit(rules_json), schema), matches_url), 0)
