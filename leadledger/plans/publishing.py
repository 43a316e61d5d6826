"""Register published tables in the Spark catalog, so other jobs can query them with plain SQL.

No data is copied. Each of a table's folders is registered as an external table, and the table is
exposed as a view over them. Altering a view is atomic, so readers see either the old rows or the
new ones, and dependent views stay valid. The entries last as long as the session's catalog does.
"""

import hashlib
import re
from collections.abc import Sequence

from pyspark.sql import SparkSession

from leadledger.errors import UnknownTableError
from leadledger.marts.dashboard import VIEW_NAME, report_columns
from leadledger.quality import reconcile
from leadledger.rules import DEFAULT_RULES, Rules
from leadledger.schemas import (
    AD_PLACEMENT_DAILY,
    CAMPAIGN_MART,
    CRITERION_MART,
    DERIVED_TABLES,
    SPEND_FACTS,
    Table,
)
from leadledger.sources.commits import TableFolder
from leadledger.sources.files import StorageFolder
from leadledger.sources.warehouse import Snapshot

PUBLISHABLE_TABLES = {table.name: table for table in (*SPEND_FACTS, *DERIVED_TABLES)}
DEFAULT_OBJECTS = (
    *(table.name for table in (*DERIVED_TABLES, AD_PLACEMENT_DAILY)),
    VIEW_NAME,
)


def publish_to_catalog(
    snapshot: Snapshot,
    namespace: str,
    objects: Sequence[str] = DEFAULT_OBJECTS,
    rules: Rules = DEFAULT_RULES,
) -> list[str]:
    """Point each ``<namespace>.<object>`` view at the snapshot, and return the qualified names.

    Publishing the dashboard view also publishes the criterion mart. If a mart is among the objects
    and the two marts do not reconcile, nothing is changed.
    """
    spark = snapshot.warehouse.spark
    root = snapshot.warehouse.root
    names = {CRITERION_MART.name if name == VIEW_NAME else name for name in objects}
    if unknown := sorted(
        names - (PUBLISHABLE_TABLES.keys() & snapshot.commit.tables.keys())
    ):
        raise UnknownTableError(f"cannot publish {', '.join(unknown)}")
    if not re.fullmatch(r"\w+", namespace, re.ASCII):
        raise ValueError("a namespace consists of letters, digits and underscores")
    if names & {CAMPAIGN_MART.name, CRITERION_MART.name}:
        marts = map(snapshot.read, (CAMPAIGN_MART, CRITERION_MART))
        reconcile.check(reconcile.diff_by_campaign_day(*marts)).require_pass()

    location = StorageFolder(spark, f"{root}/_catalog").uri().replace("'", r"\'")
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {namespace} LOCATION '{location}'")
    for name in sorted(names):
        _publish_table(snapshot, namespace, PUBLISHABLE_TABLES[name])
    if VIEW_NAME in objects:
        columns = ", ".join(report_columns(rules))
        mart = f"{namespace}.{CRITERION_MART.name}"
        _define_view(
            spark, f"{namespace}.{VIEW_NAME}", f"SELECT *, {columns} FROM {mart}"
        )
    return [f"{namespace}.{name}" for name in objects]


def _publish_table(snapshot: Snapshot, namespace: str, table_def: Table) -> None:
    spark = snapshot.warehouse.spark
    state = snapshot.commit.state_of(table_def)
    table = state.table
    nulls = ", ".join(
        f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in table.columns.items()
    )
    columns = ", ".join(f"`{name}`" for name in table.columns)
    selects = [f"SELECT {nulls} WHERE false"]
    for folder in state.folders:
        days = ", ".join(f"DATE '{day}'" for day in folder.replaced)
        is_current = (
            f"(`{table.partition}` IN ({days})) IS NOT TRUE" if days else "true"
        )
        source = _register_external_table(snapshot, namespace, table, folder)
        selects.append(f"SELECT {columns} FROM {source} WHERE {is_current}")
    _define_view(spark, f"{namespace}.{table.name}", " UNION ALL ".join(selects))


def _register_external_table(
    snapshot: Snapshot, namespace: str, table: Table, folder: TableFolder
) -> str:
    """Create an external table for the folder if it does not exist, and return its name."""
    spark = snapshot.warehouse.spark
    files = StorageFolder(spark, snapshot.warehouse.location(folder.path))
    name = f"{namespace}.files_{table.name}_{hashlib.sha256(files.uri().encode()).hexdigest()[:16]}"
    is_partitioned = any(
        entry.startswith(f"{table.partition}=") for entry in files.names()
    )
    partition_clause = f"PARTITIONED BY (`{table.partition}`)" if is_partitioned else ""
    location = files.uri().replace("'", r"\'")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({table.ddl}) "
        f"USING parquet {partition_clause} LOCATION '{location}'"
    )
    if is_partitioned:
        spark.catalog.recoverPartitions(name)
    return name


def _define_view(spark: SparkSession, name: str, query: str) -> None:
    command = "ALTER" if spark.catalog.tableExists(name) else "CREATE"
    spark.sql(f"{command} VIEW {name} AS {query}")
