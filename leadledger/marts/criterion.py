"""The criterion mart: the campaign mart broken down by ad group and criterion.

Not everything can be allocated at this grain. Some leads have no criterion, and the detail reports
do not always sum to the campaign's spend. These residuals become labelled placeholder rows, so
that the two marts reconcile for every campaign-day.

The criterion fact is by far the largest input and is shuffled once. A first pass over its keys
sizes the tiles. The second co-locates its rows with the leads and control row in their
campaign-day's tile. One sort then covers the sums, names, gaps and date-partitioned write.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    expr,
    first,
    isnotnull,
    isnull,
    lit,
    when,
)

from leadledger.attribution.status import funnel_counts, is_reportable
from leadledger.functions.aggregates import maxima, sums_or_zero
from leadledger.functions.numbers import normalize_for_comparison, null_to_zero
from leadledger.functions.utm import AD_IDS, extract_ad_id
from leadledger.marts.campaign import (
    UNRESOLVED_ROW,
    campaign_name_aggregates,
    build_control_totals,
)
from leadledger.operators.joins import union_by_name
from leadledger.operators.sizes import repartition_small_input
from leadledger.operators.tiles import TILE, TilePartitioner, plan_tiles
from leadledger.rules import (
    BLANK_CRITERION,
    CRITERION_WITHOUT_SPEND,
    DEFAULT_RULES,
    GROUP_WITHOUT_SPEND,
    NO_CAMPAIGN,
    NO_CRITERION,
    NO_GROUP,
    SPEND_WITHOUT_DETAIL,
    Rules,
)
from leadledger.schemas import (
    CAMPAIGN_DAY,
    CRITERION_DAY,
    CRITERION_MART,
    GROUP_DAY,
    LEAD_MEASURES,
    MONEY,
    SPEND_MEASURES,
)
from leadledger.session import run_concurrently
from leadledger.sources.scratch import materialize

GAP_ROW = "cost_gap"

_CAMPAIGN_COLUMNS = (
    "stat_date",
    "cabinet_id",
    "cabinet_name",
    "campaign_id",
    "campaign_name",
)
_NAMES = ("cabinet_name", "campaign_name")
_CRITERION_KEYS = ("ad_group_id", "criterion_id")
_DETAIL_TOTALS = {name: f"detail_{name}" for name in SPEND_MEASURES}

# SQL literal for the route that identifies a control row within a tile.
_CONTROL_ROUTE_SQL = "'control'"

# A campaign-day, or one tile's share of a skewed one. Date goes first for date-partitioned writes.
_TILE_KEYS = ("stat_date", "campaign_id", "cabinet_id", TILE)

_FACT_COLUMNS = (
    "impressions",
    "clicks",
    *CAMPAIGN_DAY,
    "campaign_type",
    "ad_group_id",
    "ad_group_name",
    "criterion_id",
    "criterion",
    "cost",
)


def route_leads(attributed: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Assign mart keys and a ``route`` to each reportable lead.

    The route is 'exact' (group and criterion), 'group_only' or 'no_group'. A criterion is ignored
    without its group. The audit table does not store the criterion, so it is parsed from UTM tags.
    """
    has_group = col("parsed_ad_group_id").isNotNull()
    criterion_id = extract_ad_id(
        col("all_utm_text"), *AD_IDS["parsed_criterion_id"], rules.strict_ids
    )
    keyed_leads = attributed.filter(is_reportable(rules)).withColumns(
        {
            "stat_date": col("lead_date"),
            "campaign_id": null_to_zero("campaign_id").cast("string"),
            "ad_group_id": col("parsed_ad_group_id"),
            "criterion_id": when(has_group, criterion_id),
        }
    )
    route = when(~has_group, "no_group").when(isnull("criterion_id"), "group_only")
    return keyed_leads.withColumn("route", route.otherwise("exact"))


def aggregate_leads_by_criterion(
    attributed: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate reportable leads by criterion-day. Unlike the campaign mart, count closed deals only."""
    grouped = route_leads(attributed, rules).groupBy(*reversed(CRITERION_DAY), "route")
    aggregated = grouped.agg(*campaign_name_aggregates(), *funnel_counts(rules))
    return aggregated.withColumn("revenue", col("revenue").cast(MONEY)).select(
        *_CAMPAIGN_COLUMNS, "ad_group_id", "criterion_id", "route", *LEAD_MEASURES
    )


def aggregate_spend_by_criterion(detail: DataFrame, control: DataFrame) -> DataFrame:
    """Sum detail spend across devices for the campaign-days in ``control``, using its names."""
    fact = _cast_campaign_id_to_string(detail)
    criteria = _aggregate_criteria_by_tile(
        plan_tiles(fact, CAMPAIGN_DAY, by_day=False), fact, control
    )
    with_control = criteria.withColumn("control", _campaign_day_control())
    matched = with_control.filter(col("has_spend") & isnotnull("control"))
    enriched = matched.withColumns({name: col(f"control.{name}") for name in _NAMES})
    columns = [name for name in CRITERION_MART.columns if name in enriched.columns]
    return enriched.withColumn("cost", col("cost").cast(MONEY)).select(columns)


def aggregate_detail_by_group(detail: DataFrame) -> DataFrame:
    """Return the spend, ``criteria`` count and maximum ad group name for each group-day."""
    by_criterion = repartition_small_input(detail, *GROUP_DAY).groupBy(
        *reversed(CRITERION_DAY)
    )
    by_group = by_criterion.agg(_group_name(), *sums_or_zero(*SPEND_MEASURES)).groupBy(
        *reversed(GROUP_DAY)
    )
    agg_exprs = (
        *maxima("ad_group_name"),
        *sums_or_zero(*SPEND_MEASURES),
        count("*").alias("criteria"),
    )
    return _cast_campaign_id_to_string(by_group.agg(*agg_exprs))


def build_unmatched_lead_rows(groups: DataFrame, leads: DataFrame) -> DataFrame:
    """Build zero-spend rows for leads with no criterion or no ad group.

    Names come from ``aggregate_detail_by_group``, so the join cannot fan out leads per criterion.
    """
    group_names = groups.select(*GROUP_DAY, "ad_group_name")
    unmatched = leads.filter(col("route") != "exact").join(
        group_names, list(GROUP_DAY), "left"
    )
    return _select_mart_columns(unmatched, _unmatched_lead_values())


def aggregate_detail_by_campaign(detail: DataFrame) -> DataFrame:
    """Aggregate detail spend by campaign-day."""
    return _cast_campaign_id_to_string(
        detail.groupBy(*CAMPAIGN_DAY).agg(*sums_or_zero(*SPEND_MEASURES))
    )


def build_gap_rows(detail: DataFrame, control: DataFrame) -> DataFrame:
    """Build a balancing row, possibly negative, where detail differs from a campaign-day's totals.

    ``detail`` is the criterion fact or any aggregate of it, such as ``aggregate_detail_by_group``.
    """
    detail_totals = aggregate_detail_by_campaign(detail).withColumnsRenamed(
        _DETAIL_TOTALS
    )
    control_spend = control.select(*_CAMPAIGN_COLUMNS, *SPEND_MEASURES)
    joined = control_spend.join(detail_totals, list(CAMPAIGN_DAY), "left")
    return _select_mart_columns(joined.filter(_has_gap()), _gap_values())


def build_criterion_mart(
    detail: DataFrame,
    attributed: DataFrame,
    campaign_mart: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Build the full mart, clustering each day into as few partitions as its row count allows.

    A skewed campaign-day is split across several tiles, so no tile has all of its rows. Its
    unmatched lead rows and gap row are computed from a separate aggregate of its detail.
    """
    leads, control = run_concurrently(
        detail.sparkSession,
        lambda: materialize(
            aggregate_leads_by_criterion(attributed, rules), "criterion-leads"
        ),
        lambda: materialize(build_control_totals(campaign_mart), "control"),
    )
    fact = _cast_campaign_id_to_string(detail)
    tiles = plan_tiles(
        union_by_name(df.select(*CAMPAIGN_DAY) for df in (fact, leads, control)),
        CAMPAIGN_DAY,
    )
    tile_rows = _build_tile_rows(
        _aggregate_criteria_by_tile(tiles, fact, control, leads), tiles
    )
    if not tiles.crowded:
        return tile_rows
    fact, leads, control = (
        df.filter(tiles.is_crowded()) for df in (fact, leads, control)
    )
    groups = materialize(aggregate_detail_by_group(fact), "group-days")
    residual_rows = union_by_name(
        [build_unmatched_lead_rows(groups, leads), build_gap_rows(groups, control)]
    )
    return union_by_name([tile_rows, residual_rows.hint("rebalance", "stat_date")])


def _aggregate_criteria_by_tile(
    tiles: TilePartitioner,
    fact: DataFrame,
    control: DataFrame,
    leads: DataFrame | None = None,
) -> DataFrame:
    """Sum fact rows across devices, co-located with their campaign-day's lead and control rows.

    A criterion row has a null ``route`` and holds its matched leads in the ``leads`` struct.
    Unmatched leads and ``control`` rows remain separate rows. Packing both as structs keeps the
    much more numerous fact rows narrow.
    """
    sides = {
        "control": tiles.repeat(
            _pack_measures(control, "control", _CONTROL_ROUTE_SQL, SPEND_MEASURES)
        )
    }
    if leads is not None:
        packed_leads = _pack_measures(
            leads, "leads", "nullif(route, 'exact')", LEAD_MEASURES, *_CRITERION_KEYS
        )
        sides["leads"] = tiles.place(packed_leads, _CRITERION_KEYS)
    spend = tiles.place(fact.select(*_FACT_COLUMNS), _CRITERION_KEYS)
    grouped = tiles.gather(spend, *sides.values()).groupBy(
        *_TILE_KEYS, *_CRITERION_KEYS, "route"
    )
    return grouped.agg(
        *maxima("campaign_type"),
        _group_name(),
        coalesce(F.max("criterion"), lit(BLANK_CRITERION)).alias("criterion"),
        *sums_or_zero(*SPEND_MEASURES),
        bool_or(expr(" AND ".join(f"{side} IS NULL" for side in sides))).alias(
            "has_spend"
        ),
        *(first(side, ignorenulls=True).alias(side) for side in sides),
    )


def _campaign_day_control() -> Column:
    """Return the campaign-day control struct for each ``_aggregate_criteria_by_tile`` row, or null."""
    first_control = first(when(_has_non_null_keys(), col("control")), ignorenulls=True)
    return coalesce("control", first_control.over(Window.partitionBy(*_TILE_KEYS)))


def _build_tile_rows(criteria: DataFrame, tiles: TilePartitioner) -> DataFrame:
    """Build the mart rows computable within a single tile of ``_aggregate_criteria_by_tile``."""
    route = col("route")
    has_spend = col("has_spend")
    is_exact = route.isNull()
    is_control = expr(f"route <=> {_CONTROL_ROUTE_SQL}")
    campaign_window = Window.partitionBy(*_TILE_KEYS)
    group_window = Window.partitionBy(*_TILE_KEYS, "ad_group_id")

    def get_fact_value(name: str) -> Column:
        return when(has_spend & _has_non_null_keys(), col(name))

    def get_control_value(name: str, condition: Column, fallback: str) -> Column:
        return when(condition, col(f"control.{name}")).otherwise(col(fallback))

    sums = {
        total: F.sum(get_fact_value(name)).over(campaign_window)
        for name, total in _DETAIL_TOTALS.items()
    }
    group_name = when(
        route == "group_only", F.max(get_fact_value("ad_group_name")).over(group_window)
    )
    enriched = criteria.withColumns(
        {**sums, "control": _campaign_day_control()}
    ).withColumns(
        {
            **{
                name: get_control_value(name, is_control, name)
                for name in SPEND_MEASURES
            },
            **{
                name: get_control_value(name, has_spend | is_control, f"leads.{name}")
                for name in _NAMES
            },
            **{name: null_to_zero(f"leads.{name}") for name in LEAD_MEASURES},
            "ad_group_name": when(is_exact, col("ad_group_name")).otherwise(group_name),
        }
    )
    in_scope = (
        when(is_exact, isnotnull("control") | (col("total_leads") > 0))
        .when(tiles.is_crowded(), False)
        .otherwise(~is_control | _has_gap())
    )
    exact = _exact_match_values()
    gap = _gap_values()
    unmatched = _unmatched_lead_values()
    overrides = {
        name: when(is_exact, exact.get(name, col(name)))
        .when(is_control, gap.get(name, col(name)))
        .otherwise(unmatched.get(name, col(name)))
        for name in exact | gap | unmatched
    }
    return _select_mart_columns(enriched.filter(in_scope), overrides)


def _exact_match_values() -> dict[str, Column]:
    """Return the label columns for a criterion-day with spend or matched leads."""
    cost = col("cost")
    has_leads = col("total_leads") > 0
    row_type = (
        when((cost > 0) & has_leads, "paid_criterion_with_leads")
        .when(cost > 0, "paid_criterion_no_leads")
        .when((cost == 0) & has_leads, "crm_leads_without_criterion_spend")
        .otherwise("other")
    )
    criterion = when(col("has_spend"), col("criterion")).otherwise(
        CRITERION_WITHOUT_SPEND
    )
    return {"criterion": criterion, "row_type": row_type}


def _unmatched_lead_values() -> dict[str, Column]:
    has_group = col("route") == "group_only"
    is_unresolved = col("campaign_name") == NO_CAMPAIGN
    fallback_name = when(~has_group & is_unresolved, NO_CAMPAIGN).otherwise(NO_GROUP)
    row_type = (
        when(has_group, "crm_leads_without_criterion")
        .when(is_unresolved, UNRESOLVED_ROW)
        .otherwise("crm_leads_without_group")
    )
    return {
        "ad_group_id": null_to_zero("ad_group_id"),
        "ad_group_name": coalesce("ad_group_name", fallback_name),
        "criterion_id": lit(0),
        "criterion": when(has_group, NO_CRITERION).otherwise(BLANK_CRITERION),
        "row_type": row_type,
    }


def _has_gap() -> Column:
    differs = lit(False)
    for name, total in _DETAIL_TOTALS.items():
        differs |= normalize_for_comparison(
            name, col(name)
        ) != normalize_for_comparison(name, null_to_zero(total))
    return differs


def _gap_values() -> dict[str, Column]:
    return {
        **{
            name: col(name) - null_to_zero(total)
            for name, total in _DETAIL_TOTALS.items()
        },
        **dict.fromkeys(_CRITERION_KEYS, lit(0)),
        "ad_group_name": lit(SPEND_WITHOUT_DETAIL),
        "criterion": lit(BLANK_CRITERION),
        "row_type": lit(GAP_ROW),
    }


def _pack_measures(
    df: DataFrame,
    struct_name: str,
    route_sql: str,
    measures: Sequence[str],
    *extra_keys: str,
) -> DataFrame:
    struct_sql = f"struct({', '.join([*_NAMES, *measures])}) AS {struct_name}"
    return df.selectExpr(
        *CAMPAIGN_DAY, *extra_keys, f"{route_sql} AS route", struct_sql
    )


def _has_non_null_keys() -> Column:
    """Check that all campaign-day keys are non-null. As in a join, null keys never match."""
    return expr(" AND ".join(f"{name} IS NOT NULL" for name in CAMPAIGN_DAY))


def _cast_campaign_id_to_string(df: DataFrame) -> DataFrame:
    return df.withColumn("campaign_id", col("campaign_id").cast("string"))


def _group_name() -> Column:
    return coalesce(F.max("ad_group_name"), lit(GROUP_WITHOUT_SPEND)).alias(
        "ad_group_name"
    )


def _select_mart_columns(df: DataFrame, overrides: dict[str, Column]) -> DataFrame:
    """Conform to the mart schema. Missing ids and measures default to 0, and strings to null."""
    available_columns = {*df.columns, *overrides}
    zero, null = lit(0), lit(None)
    defaults = {
        name: null if data_type == "string" else zero
        for name, data_type in CRITERION_MART.columns.items()
        if name not in available_columns
    }
    return CRITERION_MART.conform(df.withColumns(defaults | overrides))
