"""Helpers for writing small test input tables. All sites, accounts and reports are synthetic."""

import json
import uuid
from collections.abc import Mapping, Sequence
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from webvane.functions.audit_json import CATEGORIES
from webvane.sources.schemas import PARTITION_COLUMNS, SCHEMAS, SIZE_COLUMNS

MONTH = "201912"
SNAPSHOT = "2019_12_01_mobile"


def write_tables(folder: Path, partitioned: bool = False, **tables: Sequence) -> str:
    """Write all input tables to `folder` and return its path. Omitted tables are written empty."""
    for table_name in SCHEMAS:
        add_file(folder, table_name, tables.get(table_name, []), partitioned)
    return str(folder)


def add_file(
    folder: Path | str, table_name: str, rows: Sequence, partitioned: bool = False
) -> None:
    """Append rows, given as dicts or tuples of the leading columns. Missing columns are null."""
    table = _to_arrow_table(rows, SCHEMAS[table_name])
    table_dir = Path(folder, f"{table_name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    if partitioned and rows and table_name in PARTITION_COLUMNS:
        _write_partitions(table, table_dir, list(PARTITION_COLUMNS[table_name]))
    else:
        pq.write_table(table, table_dir / f"{uuid.uuid4().hex}.parquet")


def _write_partitions(table: pa.Table, table_dir: Path, columns: list[str]) -> None:
    """Write partitions with Spark's directory naming. Arrow's writer would escape more characters."""
    for partition_values in table.group_by(columns).aggregate([]).to_pylist():
        partition_dir, rows = table_dir, table
        for column, value in partition_values.items():
            partition_dir = partition_dir / f"{column}={value}"
            rows = rows.filter(pc.field(column) == value)
        partition_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            rows.drop_columns(columns), partition_dir / f"{uuid.uuid4().hex}.parquet"
        )


def make_df(spark: SparkSession, rows: Sequence, schema: str) -> DataFrame:
    """Create a DataFrame through Arrow to avoid starting Python workers."""
    return spark.createDataFrame(_to_arrow_table(rows, schema))


def _to_arrow_table(rows: Sequence, schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_local_origin_tables(
    origins_by_country: Mapping[str, Sequence[str]], month: str = MONTH
) -> dict[str, list]:
    """Build field data tables in which the given origins are local to their countries."""
    pairs = [
        (origin, country)
        for country, origins in origins_by_country.items()
        for origin in origins
    ]
    return {
        "country_summary": [(origin, month, country) for origin, country in pairs],
        "country_histograms": [
            make_visit(origin, country, month) for origin, country in pairs
        ],
    }


def make_visit(
    origin: str, country: str, month: str = MONTH, connection_type: str | None = "4G"
) -> dict:
    return {
        "origin": origin,
        "country": country,
        "yyyymm": month,
        "effective_connection_type": {"name": connection_type},
    }


def make_audit_report(score=0.5, audits: Mapping | None = None, **extra_fields) -> str:
    """Build a JSON audit report with the same `score` in every category."""
    return json.dumps(
        {
            **extra_fields,
            "audits": {key: {"score": value} for key, value in (audits or {}).items()},
            "categories": {key: {"score": score} for key in CATEGORIES},
        }
    )


def make_page_test(
    page_id: int, url: str | None, total: int | None = 2048, **columns
) -> dict:
    return {
        "page_id": page_id,
        "url": url,
        "table_suffix": SNAPSHOT,
        "started_at": datetime(2019, 12, 2, 10),
        "loaded_at": datetime(2019, 12, 2, 12),
        "req_total": 10,
        **dict.fromkeys(SIZE_COLUMNS, 100),
        "bytes_total": total,
        **columns,
    }
