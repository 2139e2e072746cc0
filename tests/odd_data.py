"""Generate a copy of the small test tables with edge cases injected.

The copy contains nulls, NaN, infinities, categories with special characters, duplicate rows, an
applicant present in both application tables, and a hot loan key with a third of each history table.
"""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from creditloom.sources.schemas import OUTLIERS_TABLE, RAW_LINES_TABLE, SOURCE_TABLES
from tests.support import INF, NAN

EDGE_CASE_VALUES = {
    pa.int64(): [None],
    pa.float64(): [None, None, NAN, NAN, 0.0, 0.0, INF, -INF],
    pa.string(): [None, "", "it's ${x}\\", "a\r\nb\n", "A.`b`"],
}
UNIQUE_KEY_TABLES = ("application_train", "application_test", "bureau", "orders")


def write_edge_case_tables(source_dir: str, output_dir: Path) -> None:
    rng = np.random.default_rng(7)
    applicant_id = pq.read_table(f"{source_dir}/application_train.parquet")[
        "sk_id_curr"
    ][3].as_py()
    for name in (*SOURCE_TABLES, OUTLIERS_TABLE, RAW_LINES_TABLE, "orders", "lineitem"):
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        rows = table.to_pylist()
        if name != RAW_LINES_TABLE:
            _inject_edge_case_values(rows, table.schema, rng)
        if name not in (*UNIQUE_KEY_TABLES, RAW_LINES_TABLE):
            rows += [dict(row) for row in rows[::17]]
            _inject_hot_key(rows, table.column_names, applicant_id)
        if name == "application_test":
            rows[0]["sk_id_curr"] = applicant_id
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), output_dir / f"{name}.parquet"
        )


def _inject_edge_case_values(
    rows: list[dict], schema: pa.Schema, rng: np.random.Generator
) -> None:
    for field in list(schema)[1:]:
        if field.type in EDGE_CASE_VALUES and not field.name.startswith("sk_id"):
            choices = EDGE_CASE_VALUES[field.type]
            for index in np.flatnonzero(rng.random(len(rows)) < 0.03):
                rows[index][field.name] = choices[rng.integers(len(choices))]


def _inject_hot_key(rows: list[dict], columns: list[str], applicant_id: int) -> None:
    hot_key = {columns[0]: rows[1][columns[0]]}
    if "sk_id_curr" in columns:
        hot_key["sk_id_curr"] = applicant_id
    for row in rows[::3]:
        row.update(hot_key)
