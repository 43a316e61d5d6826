"""Registry of predefined queries from all packages, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from leadledger.ads import queries as ads
from leadledger.analytics import queries as analytics
from leadledger.attribution import queries as attribution
from leadledger.crm import queries as crm
from leadledger.marts import queries as marts
from leadledger.models import queries as models
from leadledger.plans import queries as plans
from leadledger.quality import queries as quality
from leadledger.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return the public functions of the ``queries`` modules, excluding ``stored_*`` helpers."""
    return {
        name: query
        for module in (
            ads,
            crm,
            attribution,
            marts,
            plans,
            quality,
            analytics,
            models,
            streaming,
        )
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith(("_", "stored_"))
    }
