"""Tests for status classification, best-touch selection, project matching and lead attribution."""

import random
import re
from datetime import timedelta

import pytest

from leadledger.attribution.leads import (
    CABINET_ONLY,
    MATCHED,
    UNRESOLVED,
    attribute_leads,
)
from leadledger.attribution.projects import MAX_INLINE_KEYS, match_projects
from leadledger.attribution.status import classify_leads
from leadledger.attribution.touches import select_best_touches, parse_tags
from leadledger.rules import NO_CAMPAIGN, Rules
from leadledger.schemas import CAMPAIGNS, LEAD_TOUCHES, LEADS, PROJECT_MAP
from tests.building import (
    NOON,
    collect_by_key,
    make_campaign_record,
    make_table_df,
    lead,
    project,
    touch,
    values,
)

LATER = NOON + timedelta(hours=1)
PARAMETRIZE_LOOKUP_STRATEGIES = pytest.mark.parametrize(
    "max_inline_keys", [MAX_INLINE_KEYS, 0]
)


def match_project_keys(spark, touches, projects, max_inline_keys):
    parsed_df = parse_tags(
        make_table_df(spark, LEAD_TOUCHES, *touches)
    ).withColumnRenamed("id", "touch_id")
    project_map_df = make_table_df(spark, PROJECT_MAP, *projects)
    matched_df = match_projects(
        parsed_df, project_map_df, max_inline_keys=max_inline_keys
    )
    return collect_by_key(
        matched_df,
        "touch_id",
        "project.tier",
        "project.project_key",
        "project.cabinet_id",
    )


def test_custom_status_takes_precedence_unless_empty(spark):
    leads = [
        lead(1, "Удалено", custom_status_name=" БРОНЬ "),
        lead(2, "Сделка совершена", custom_status_name=""),
        lead(3, "Бронь", custom_status_name=" "),
        lead(4, "Бронь\u00a0"),
        lead(5, " удалено"),
        lead(6, None),
        lead(7, "Бронь", created_at=None),
    ]
    classified_df = classify_leads(make_table_df(spark, LEADS, *leads))
    assert collect_by_key(
        classified_df, "buy_id", "status_norm", "is_target", "is_closed", "is_deleted"
    ) == {
        1: ("бронь", 1, False, False),
        2: ("сделка совершена", 1, True, False),
        3: ("", 0, False, False),
        4: ("бронь\u00a0", 0, False, False),
        5: ("удалено", 0, False, True),
        6: ("", 0, False, False),
    }


def test_best_touch_prefers_ad_traffic_over_recency_and_breaks_ties_by_max_id(spark):
    newsletter_tags = {"utm_source": "newsletter"}
    touches = [
        *(touch(10, 1), touch(11, 1, date_added=LATER, **newsletter_tags)),
        *(
            touch(20, 2, "GID:x", **newsletter_tags),
            touch(21, 2, "phid:5", date_added=LATER, **newsletter_tags),
        ),
        *(touch(30, 3), touch(31, 3, date_added=None)),
        *(touch(40, 4, updated_at=NOON), touch(41, 4)),
        *(touch(50, 5), touch(51, 5)),
        touch(60, None),
    ]
    best_touches_df = select_best_touches(make_table_df(spark, LEAD_TOUCHES, *touches))
    assert collect_by_key(best_touches_df, "estate_buy_id", "touch_id") == {
        1: 10,
        2: 20,
        3: 30,
        4: 40,
        5: 51,
    }


def test_identifies_ad_traffic_with_default_and_custom_rules(spark):
    touches = [
        touch(1, 1, utm_source=" Ya.Direct ", utm_medium="КОНТЕКСТ"),
        touch(2, 1, utm_medium="organic"),
        touch(3, 1, "PAID:yes", utm_source=None),
        touch(4, 1, "campaign_id:5|ret:6|dsa:7", utm_source="partner"),
    ]
    touches_df = make_table_df(spark, LEAD_TOUCHES, *touches)
    assert values(parse_tags(touches_df).filter("is_candidate"), "id") == [1, 3]
    custom_rules = Rules(ad_sources=("partner",))
    assert values(
        parse_tags(touches_df, custom_rules).filter("is_candidate"), "id"
    ) == [3, 4]


@PARAMETRIZE_LOOKUP_STRATEGIES
def test_project_matching_prefers_lowest_tier_then_longest_key(spark, max_inline_keys):
    projects = [
        project(key)
        for key in ("asia", "europe", "europe-park", "a_b", "x%z", "c\\d", "ёж")
    ]
    projects += [
        project("UPPER"),
        project(None),
        project("twin", None),
        project("twin", "z"),
    ]
    touches = [
        touch(1, 1, utm_term="Asia", utm_campaign="europe-park"),
        touch(2, 1, utm_campaign="asia sale-europe-park"),
        touch(3, 1, utm_term="a🏠b"),
        touch(4, 1, "x and\nthen z"),
        touch(5, 1, utm_keyword="c\\d"),
        touch(6, 1, channel_name=" Сайт ёж "),
        touch(7, 1, utm_term="UPPER"),
        touch(8, 1, "twin"),
    ]
    assert match_project_keys(spark, touches, projects, max_inline_keys) == {
        1: (1, "asia", "cab"),
        2: (3, "europe-park", "cab"),
        3: (2, "a_b", "cab"),
        4: (4, "x%z", "cab"),
        5: (5, "c\\d", "cab"),
        6: (9, "ёж", "cab"),
        7: (None, None, None),
        8: (4, "twin", "z"),
    }


@PARAMETRIZE_LOOKUP_STRATEGIES
def test_empty_and_wildcard_only_keys_match(spark, max_inline_keys):
    touches = [touch(1, 1), touch(2, 1, utm_term="a"), touch(3, 1, utm_term="ab")]
    actual = match_project_keys(
        spark, touches, [project(""), project("__")], max_inline_keys
    )
    assert actual == {1: (1, "", "cab"), 2: (2, "", "cab"), 3: (2, "__", "cab")}
    assert match_project_keys(spark, touches[:1], [], max_inline_keys) == {
        1: (None, None, None)
    }


@PARAMETRIZE_LOOKUP_STRATEGIES
def test_project_matching_agrees_with_brute_force_on_random_keys(
    spark, max_inline_keys
):
    rng = random.Random(4)

    def generate_word(alphabet, max_length):
        return "".join(rng.choices(alphabet, k=rng.randint(2, max_length)))

    def brute_force_match(term, campaign):
        combined_tags = f"|||||{campaign}||{term}||||"
        for tier, search_text in (
            (1, term),
            (2, term),
            (3, campaign),
            (5, combined_tags),
        ):
            for key in sorted(keys, key=lambda key: (-len(key), key)):
                pattern = re.escape(key).replace("_", ".").replace("%", ".*")
                if key == term if tier == 1 else re.search(pattern, search_text):
                    return tier, key, "cab"
        return None, None, None

    keys = {generate_word("abяab.я[&\\_%|", 8) for _ in range(120)}
    tags = [
        (generate_word("abя.[&\\", 9), generate_word("abя.[&\\", 14))
        for _ in range(300)
    ]
    touches = [
        {"id": i, "utm_term": term, "utm_campaign": campaign}
        for i, (term, campaign) in enumerate(tags)
    ]
    actual = match_project_keys(
        spark, touches, list(map(project, keys)), max_inline_keys
    )
    assert actual == {i: brute_force_match(*pair) for i, pair in enumerate(tags)}


def test_attributes_leads_to_campaign_with_cabinet_fallback(spark):
    leads = [*map(lead, range(1, 7)), lead(7, utm_source="yandex", utm_medium="cpc")]
    touches = [
        touch(1, 1, "cid:1"),
        touch(2, 2, "cid:1 river"),
        touch(3, 3, "cid:2 river"),
        touch(4, 4, "cid:404 river"),
        touch(5, 5, utm_campaign_id="{campaign_id}"),
        touch(6, 6, "cid:1"),
        touch(7, 6, utm_medium="organic", date_added=LATER),
        touch(8, 404, "cid:1"),
    ]
    projects = [
        project("river", "other", cabinet_name="Other"),
        *(project("park", cabinet_name=name) for name in ("Cab A", "Cab B", None)),
    ]
    attributed_df = attribute_leads(
        make_table_df(spark, LEADS, *leads),
        make_table_df(spark, LEAD_TOUCHES, *touches),
        make_table_df(
            spark, CAMPAIGNS, make_campaign_record(1), make_campaign_record(2, None)
        ),
        make_table_df(spark, PROJECT_MAP, *projects),
    )
    columns = (
        "match_status",
        "campaign_name",
        "cabinet_id",
        "cabinet_name",
        "project_name",
    )
    assert collect_by_key(attributed_df, "buy_id", *columns) == {
        1: (MATCHED, "Campaign 1", "cab", "Cab B", "Cab B"),
        2: (MATCHED, "Campaign 1", "cab", "Cab B", "Project river"),
        3: (MATCHED, "Campaign 2", "other", "Other", "Project river"),
        4: (CABINET_ONLY, NO_CAMPAIGN, "other", "Other", "Project river"),
        5: (UNRESOLVED, NO_CAMPAIGN, None, None, None),
    }
