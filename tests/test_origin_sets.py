"""Tests for the origin set setup jobs and their output tables."""

import pytest

from tests.compare import assert_same_rows, query_sql_rows
from tests.tables import (
    SNAPSHOT,
    make_local_origin_tables,
    make_audit_report,
    write_tables,
)
from webvane.errors import MissingTableError, NoSnapshotError, WebvaneError
from webvane.files import safe_name
from webvane.plans.history import backfill_local_spans, origins_as_of
from webvane.plans.origin_sets import build_listed_origin_sets, build_origin_sets
from webvane.sinks.warehouse import Warehouse

A = "https://a.example"
B = "https://b.example"
C = "https://c.example"
TECHNOLOGIES = ["Vane.js", "Un used"]


@pytest.fixture
def data_dir(tmp_path) -> str:
    field_tables = make_local_origin_tables({"xa": [A, B], "xb": [C]})
    for name, rows in make_local_origin_tables({"xa": [C]}, month="201911").items():
        field_tables[name] += rows
    return write_tables(
        tmp_path / "data",
        partitioned=True,
        **field_tables,
        audit_reports=[
            (A, SNAPSHOT, make_audit_report()),
            (C, "2019_11_01_mobile", make_audit_report()),
        ],
        page_technologies=[
            (f"{A}//", "2019_12_01_desktop", "Script", "Vane.js"),
            (f"{B}/", SNAPSHOT, "Script", "vane js"),
            (f"{B}/", "2019_12_15_mobile", "Script", "Vane.js"),
            (f"{C}/", "2019_11_01_mobile", "Script", "Vane.js"),
        ],
    )


def collect_origins(spark, table: str) -> list[str]:
    return sorted(row.origin for row in spark.table(table).collect())


def test_build_registers_catalog_tables_and_is_idempotent(spark, data_dir, tmp_path):
    options = {"technologies": TECHNOLOGIES, "warehouse_dir": str(tmp_path / "tables")}
    first_run = build_origin_sets(
        spark, data_dir, common_namespace="world", **options
    ).collect()
    assert_same_rows(
        build_origin_sets(spark, data_dir, common_namespace="world", **options),
        first_run,
    )
    assert collect_origins(spark, "world.origin_appearances") == [A, B, C]
    assert collect_origins(spark, "xa.origins") == [A, B]
    assert collect_origins(spark, "xa.vane_js") == [A]
    assert collect_origins(spark, "xa.un_used") == []


def test_builds_origin_sets_as_of_earlier_month(spark, data_dir):
    build_origin_sets(spark, data_dir, technologies=TECHNOLOGIES, as_of="201911")
    assert (
        collect_origins(spark, "xa.origins")
        == collect_origins(spark, "xa.vane_js")
        == [C]
    )
    with pytest.raises(WebvaneError, match="YYYYMM"):
        build_origin_sets(spark, data_dir, technologies=TECHNOLOGIES, as_of="2019-11")


def test_backfilled_spans_reconstruct_origin_sets_for_any_month(spark, odd_dir):
    spans_df = backfill_local_spans(spark, odd_dir)
    for month in ("201812", "201901", "201906"):
        expected_sql = (
            f"SELECT country, origin FROM local_history WHERE month = '{month}'"
        )
        assert_same_rows(
            origins_as_of(spans_df, month), query_sql_rows(odd_dir, expected_sql)
        )


def test_table_name_collision_uses_last_technology(spark, data_dir):
    build_origin_sets(spark, data_dir, technologies=["Vane.js", "vane js"])
    assert collect_origins(spark, "xa.vane_js") == [B]


def test_rejects_technology_name_colliding_with_origins_table(spark, data_dir):
    with pytest.raises(WebvaneError, match="Origins"):
        build_origin_sets(spark, data_dir, technologies=["Origins"])


def test_missing_crawl_snapshot_preserves_existing_tables(spark, data_dir, tmp_path):
    options = {"technologies": [], "warehouse_dir": str(tmp_path / "tables")}
    build_origin_sets(spark, data_dir, **options)
    no_crawl_dir = write_tables(
        tmp_path / "uncrawled", **make_local_origin_tables({"xa": [C]})
    )
    with pytest.raises(NoSnapshotError, match="audit_reports"):
        build_origin_sets(spark, no_crawl_dir, **options)
    assert collect_origins(spark, "xa.origins") == [A, B]


def test_builds_origin_sets_from_hand_edited_country_file(
    spark, data_dir, tmp_path, caplog
):
    country_file = tmp_path / "countries.csv"
    country_file.write_text("xa,\r\nzz,pilot\r\n\r\nxa,\r\nxb")
    origins_df = build_listed_origin_sets(
        spark, data_dir, country_file=str(country_file)
    )
    assert_same_rows(
        origins_df, [("xa", "201912", A), ("xa", "201912", B), ("xb", "201912", C)]
    )
    assert collect_origins(spark, "xb.origins") == [C]
    assert "without field data: zz" in caplog.text


def test_warehouse_reads_tables_by_path_unless_write_failed(spark, tmp_path):
    Warehouse(spark, str(tmp_path)).replace("kept", "numbers", spark.range(3))
    assert Warehouse(spark).read("kept", "numbers", "id bigint").count() == 3
    spark.sql("DROP TABLE kept.numbers")
    warehouse = Warehouse(spark, str(tmp_path))
    assert warehouse.read("kept", "numbers", "id bigint").count() == 3

    with pytest.raises(Exception, match="broke off"):
        warehouse.replace(
            "kept", "numbers", spark.range(3).filter("raise_error('broke off') IS NULL")
        )
    with pytest.raises(MissingTableError):
        warehouse.read("kept", "numbers", "id bigint")


def test_table_names_are_escaped_only_when_invalid_in_catalog(spark, tmp_path):
    detections = [(A, SNAPSHOT, None, ".NET"), (B, SNAPSHOT, None, "Vue-x")]
    tables = {"audit_reports": [(A, SNAPSHOT)], "page_technologies": detections}
    data_dir = write_tables(
        tmp_path, **tables, **make_local_origin_tables({"xa": [A, B]})
    )
    build_origin_sets(spark, data_dir, technologies=[".NET", "Vue-x"])
    assert (
        collect_origins(spark, "xa._net"),
        collect_origins(spark, "xa.vuex2d_x"),
    ) == ([A], [B])


def test_safe_name_prevents_path_traversal_and_collisions():
    names = ["xa", "XA", "../xa", "c++", "c#", "_hidden", "é", ""]
    safe_names = [safe_name(name) for name in names]
    assert safe_names[0] == "xa" and len(set(safe_names)) == len(names)
    assert all(
        name.isidentifier() and name.isascii() and name[0] != "_" for name in safe_names
    )
