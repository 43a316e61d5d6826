"""Ad spend analysis: campaign trends, placements, devices, and criteria without leads."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc

from leadledger.functions.aggregates import sums_or_zero
from leadledger.functions.numbers import null_to_zero, ratio, total_with_vat
from leadledger.functions.times import daily_window, month_start
from leadledger.marts.dashboard import RATIOS
from leadledger.operators.joins import broadcast_join
from leadledger.operators.ranking import top_per_key
from leadledger.rules import DEFAULT_RULES, Rules
from leadledger.schemas import MONEY_TOTAL
from leadledger.sources.scratch import materialize


def compute_campaign_trends(
    campaign_mart: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute rolling seven-day and month-to-date campaign totals for each mart row.

    The mart has one row per campaign and day, so window partitions are bounded by the day count.
    """
    campaign_keys = ("cabinet_id", "campaign_id")
    window_7d = daily_window("stat_date", *campaign_keys).rangeBetween(-6, 0)
    window_mtd = daily_window("stat_date", *campaign_keys, month_start("stat_date"))
    cost_7d = total_with_vat(F.sum("cost").over(window_7d), rules.vat_factor)
    leads_7d = F.sum("total_leads").over(window_7d)
    return campaign_mart.select(
        "stat_date",
        *campaign_keys,
        cost_7d.alias("cost_with_vat_7d"),
        F.sum("clicks").over(window_7d).alias("clicks_7d"),
        leads_7d.alias("leads_7d"),
        ratio(cost_7d, leads_7d).alias("cpl_7d"),
        total_with_vat(F.sum("cost").over(window_mtd), rules.vat_factor).alias(
            "cost_with_vat_mtd"
        ),
    )


def evaluate_placements(
    placements: DataFrame,
    rules: Rules = DEFAULT_RULES,
    min_cost: int = 0,
    min_clicks: int = 20,
    max_bounce_rate: Fraction = Fraction(1, 2),
) -> DataFrame:
    """Aggregate all-time metrics per cabinet and placement, and flag placements to block.

    A placement (site or app) is flagged if its cost with VAT exceeds ``min_cost``, it has at least
    ``min_clicks`` clicks, and its bounce rate exceeds ``max_bounce_rate``.
    """
    totals = placements.groupBy("cabinet_id", "placement").agg(
        *sums_or_zero("impressions", "clicks", "bounces"),
        _gross_cost(rules).alias("cost_with_vat"),
    )
    cabinet_costs = placements.groupBy("cabinet_id").agg(
        _gross_cost(rules).alias("cabinet_cost")
    )
    cabinet_costs = materialize(cabinet_costs, "cabinet-costs")
    clicks = col("clicks")
    threshold = max_bounce_rate
    is_high_bounce = (
        col("bounces") * threshold.denominator > clicks * threshold.numerator
    )
    should_block = (
        (col("cost_with_vat") > min_cost) & (clicks >= min_clicks) & is_high_bounce
    )
    return broadcast_join(totals, cabinet_costs, ["cabinet_id"], ["placement"]).select(
        *totals.columns,
        *_click_ratios(),
        ratio("bounces", "clicks").alias("bounce_rate"),
        ratio("cost_with_vat", "cabinet_cost").alias("cost_share"),
        should_block.alias("should_block"),
    )


def compare_devices(facts: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compute all-time metrics and cost share for each device within each campaign."""
    campaign_keys = ("cabinet_id", "campaign_id")
    totals = facts.groupBy(*campaign_keys, "device").agg(
        *sums_or_zero("impressions", "clicks"),
        _gross_cost(rules).alias("cost_with_vat"),
    )
    campaign_cost = F.sum("cost_with_vat").over(Window.partitionBy(*campaign_keys))
    cost_share = ratio("cost_with_vat", campaign_cost)
    return totals.select("*", *_click_ratios(), cost_share.alias("cost_share"))


def find_top_wasted_criteria(criterion_mart: DataFrame, count: int = 20) -> DataFrame:
    """Return each cabinet's ``count`` highest-cost criteria with no leads.

    Filtering out service rows (criterion id 0) leaves one row per criterion and day.
    """
    id_cols = ("campaign_id", "ad_group_id", "criterion_id")
    totals = (
        criterion_mart.filter(col("criterion_id") != 0)
        .groupBy(*reversed(id_cols), "cabinet_id")
        .agg(
            F.max("criterion").alias("criterion"),
            F.sum("cost").cast(MONEY_TOTAL).alias("cost"),
            count_if(col("cost") > 0).alias("paid_days"),
            *sums_or_zero("clicks", "total_leads"),
        )
    )
    wasted = totals.filter("cost > 0 AND total_leads = 0")
    top = top_per_key(
        wasted, ["cabinet_id"], [desc("cost"), *id_cols], count, "cost_rank"
    )
    return top.select(
        "cabinet_id", "cost_rank", *id_cols, "criterion", "clicks", "cost", "paid_days"
    )


def _gross_cost(rules: Rules) -> Column:
    return total_with_vat(null_to_zero(F.sum("cost")), rules.vat_factor)


def _click_ratios() -> tuple[Column, ...]:
    return tuple(ratio(*RATIOS[name]).alias(name) for name in ("ctr", "cpc"))
