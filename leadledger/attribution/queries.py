"""Predefined queries for each attribution step over a directory of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from leadledger.attribution.leads import attribute_leads
from leadledger.attribution.projects import match_projects
from leadledger.attribution.status import classify_leads
from leadledger.attribution.touches import (
    PARSED_COLUMNS,
    select_best_touches,
    parse_tags,
)
from leadledger.schemas import CAMPAIGNS, LEAD_TOUCHES, LEADS, PROJECT_MAP
from leadledger.sources.parquet import read_table, read_tables


def stored_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``attribute_leads`` on the stored tables. Unselected columns are pruned."""
    return attribute_leads(
        *read_tables(spark, data_dir, LEADS, LEAD_TOUCHES, CAMPAIGNS, PROJECT_MAP)
    )


def lead_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dated lead with its effective status and target, closed and deleted flags."""
    return classify_leads(read_table(spark, data_dir, LEADS))


def best_touch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the UTM history row used to attribute each lead."""
    return select_best_touches(read_table(spark, data_dir, LEAD_TOUCHES))


def utm_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the normalized tags, ad ids and ad traffic flag for every touch."""
    parsed = parse_tags(read_table(spark, data_dir, LEAD_TOUCHES))
    return parsed.selectExpr("id AS touch_id", *PARSED_COLUMNS)


def project_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each ad lead's best touch to a project (housing development) and cabinet."""
    candidates = parse_tags(best_touch(spark, data_dir)).filter("is_candidate")
    matched = match_projects(candidates, read_table(spark, data_dir, PROJECT_MAP))
    project_cols = (f"project.{name}" for name in ("tier", *PROJECT_MAP.columns))
    return matched.select("estate_buy_id", "touch_id", *project_cols)
