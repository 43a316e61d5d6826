"""Business rules that define ad traffic, target leads and deals."""

import json
from dataclasses import dataclass
from decimal import Decimal

# Dashboard placeholder labels for unknown names. Saved filters depend on their exact spelling.
NO_CAMPAIGN = "Yandex / без распознанной кампании"
NO_CABINET = "Без ЖК"
NO_GROUP = "CRM-лиды без распознанной группы"
NO_CRITERION = "CRM-лиды без распознанного criterion"
GROUP_WITHOUT_SPEND = "Группа не найдена в расходах"
CRITERION_WITHOUT_SPEND = "Criterion не найден в расходах"
SPEND_WITHOUT_DETAIL = "Расход без детализации группы / criterion"
BLANK_GROUP = "--"
BLANK_CRITERION = "---"


@dataclass(frozen=True)
class Rules:
    """Advertiser-specific settings. Sources, mediums and statuses are lowercase and trimmed."""

    # UTM sources and mediums that identify the ad platform's paid traffic.
    ad_sources: tuple[str, ...] = (
        "yandex",
        "ya.direct",
        "yandex_context",
        "yandex_apartments",
        "ya_apartments",
        "realtyyandex",
    )
    ad_mediums: tuple[str, ...] = ("cpc", "cpc_search", "cpc_mk", "context", "контекст")

    # CRM statuses, each list in descending order of priority.
    closed_statuses: tuple[str, ...] = ("сделка проведена", "сделка совершена")
    open_target_statuses: tuple[str, ...] = ("бронь", "сделка в работе", "подбор")
    deleted_status: str = "удалено"

    # If True, a non-numeric ad id fails attribution instead of being treated as missing.
    strict_ids: bool = False

    vat_factor: Decimal = Decimal("1.22")
    crm_time_zone: str = "Asia/Yekaterinburg"

    @classmethod
    def from_json(cls, text: str) -> "Rules":
        """Parse rules from a JSON object, using the defaults for omitted fields."""
        overrides = json.loads(text, parse_float=Decimal, parse_int=Decimal)
        return cls(
            **{
                name: tuple(x) if isinstance(x, list) else x
                for name, x in overrides.items()
            }
        )

    @property
    def target_statuses(self) -> tuple[str, ...]:
        """Statuses of qualified leads, in descending order of priority."""
        return self.closed_statuses + self.open_target_statuses


DEFAULT_RULES = Rules()
