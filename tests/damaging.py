"""Write a copy of the sample tables with synthetic data corruption.

Keys that the warehouse guarantees stay non-null and unique; any other value may be replaced
with null or an edge case.
"""

import random
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq

from leadledger.rules import NO_CAMPAIGN
from leadledger.schemas import (
    AD_REPORTS,
    CABINETS,
    CRM_BUYS,
    CRM_CONTACTS,
    CRM_UTM,
    LOADED_TABLES,
    MONEY,
    PROJECT_MAP,
    TIMESTAMP_NTZ,
)
from leadledger.sources.parquet import table_path
from tests.building import RUN, append_records

_NO_BREAK_SPACE = "\N{NO-BREAK SPACE}"
_EDGE_CASE_VALUES = {
    "string": [
        *(
            "",
            " ",
            _NO_BREAK_SPACE,
            "🏠",
            "Ё ё",
            "a|b",
            "x\ny",
            "a\\b",
            "%",
            "_",
            "it's",
        ),
        *(NO_CAMPAIGN, " YANDEX ", "cpc", "Бронь", "бронь ", "Удалено", "cab-4100"),
        *("cid:", "cid:0|gid:0|phid:0", "CID:700000001|GID:1|ret:0", "gid:5"),
        *("0", "+5", "1.0", " 700000001 ", "700000001\n", str(2**63)),
    ],
    "bigint": [0, 1, -1, 700_000_001, 10**13],
    MONEY: [
        Decimal(x) for x in ("0", "-0.00005", "0.00005", "-12.5", "99999999999.999999")
    ],
    "date": [date(1970, 1, 1), RUN.first_day, RUN.target_date, date(2099, 1, 1)],
    TIMESTAMP_NTZ: [
        datetime(1969, 12, 31, 23, 59),
        datetime(2026, 3, 8, 2, 30),
        RUN.start,
        RUN.end,
    ],
}
_EDGE_CASE_CELLS = [
    *(
        "",
        "--",
        " 5 ",
        "-2.7",
        "12.",
        ".5",
        "1e3",
        "9" * 20,
        "٣",
        "2026-7-2",
        "2026-02-30",
    ),
    *('"open', "x\r", f"{_NO_BREAK_SPACE}x", "Cost", "Total rows", "a\tb", "\n\r\n"),
]


def write_corrupted_copy(data_dir: str, output_dir: Path, seed: int = 0) -> None:
    """Corrupt about 8% of values, duplicate 10% of the source rows, and randomize row order."""
    rng = random.Random(seed)
    for table in (
        AD_REPORTS,
        CRM_BUYS,
        CRM_CONTACTS,
        CRM_UTM,
        CABINETS,
        PROJECT_MAP,
        *LOADED_TABLES,
    ):
        rows = pq.read_table(table_path(data_dir, table)).to_pylist()
        key_columns = table.key if table in LOADED_TABLES else ()
        for row in rows:
            if table is AD_REPORTS:
                # Seed by file ID so that duplicate deliveries of a file stay identical.
                file_rng = random.Random(seed + row["file_id"])
                row["body"] = row["body"] and _corrupt_random_cell(
                    row["body"], file_rng
                )
                continue
            for name, dtype in table.columns.items():
                if rng.random() < 0.04:
                    row[name] = rng.choice(_EDGE_CASE_VALUES[dtype])
                elif rng.random() < 0.04 and name not in key_columns:
                    row[name] = None
        if key_columns:
            rows = list(
                {tuple(row[name] for name in key_columns): row for row in rows}.values()
            )
        else:
            rows += rng.sample(rows, len(rows) // 10)
        append_records(output_dir, table, *rng.sample(rows, len(rows)))


def _corrupt_random_cell(body: str, rng: random.Random) -> str:
    lines = [line.split("\t") for line in body.split("\n")]
    cells = rng.choice(lines)
    cells[rng.randrange(len(cells))] = rng.choice(_EDGE_CASE_CELLS)
    return "\n".join(map("\t".join, lines))
