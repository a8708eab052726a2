import pytest

from vitrine.schemas import TREND_LOG_SCHEMA
from vitrine.sinks.export import export_csv, read_csv_log
from vitrine.sinks.warehouse import Warehouse, use_namespace


def test_table_lifecycle(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "wh"))
    first = spark.createDataFrame([(1, "a"), (1, "a"), (2, None)], "id long, v string")
    assert not warehouse.exists("t")
    assert warehouse.create_if_absent("t", first).count() == 3
    other = spark.createDataFrame([(9, "z")], "id long, v string")
    kept = warehouse.create_if_absent("t", other)
    assert sorted((r.id, r.v) for r in kept.collect()) == [(1, "a"), (1, "a"), (2, None)]
    assert warehouse.replace("t", other).count() == 1
    assert warehouse.append("t", other).count() == 2


def test_registered_tables_in_a_named_schema(spark, tmp_path):
    use_namespace(spark, "spark_catalog", "lifecycle_check")
    try:
        warehouse = Warehouse(spark, str(tmp_path / "reg"), register=True)
        warehouse.replace("items", spark.createDataFrame([(1,)], "id long"))
        warehouse.replace("items", spark.createDataFrame([(1,), (2,)], "id long"))
        assert spark.read.table("lifecycle_check.items").count() == 2
    finally:
        spark.catalog.setCurrentDatabase("default")


def test_readers_never_see_half_a_registered_table(spark, tmp_path):
    """A query that began before a replacement reads the old rows, and a failed replacement changes nothing."""
    use_namespace(spark, "spark_catalog", "replacement_check")
    try:
        warehouse = Warehouse(spark, str(tmp_path / "atomic"), register=True)
        begun = warehouse.replace("items", spark.range(3))
        assert warehouse.replace("items", begun.selectExpr("id + 10 AS id")).count() == 3
        assert sorted(r.id for r in begun.collect()) == [0, 1, 2]
        with pytest.raises(Exception, match="broken row"):
            warehouse.replace("items", spark.range(5).selectExpr("IF(id = 4, raise_error('broken row'), id) AS id"))
        for rows in (warehouse.read("items"), spark.read.table("items")):
            assert sorted(r.id for r in rows.collect()) == [10, 11, 12]
        warehouse.append("items", spark.range(1))
        assert spark.read.table("items").count() == 4
    finally:
        spark.catalog.setCurrentDatabase("default")


def test_csv_export_keeps_nulls_and_empty_strings(spark, tmp_path):
    import datetime as dt
    rows = [(dt.date(2025, 10, 6), "", 3, None, None), (dt.date(2025, 10, 13), "Boot", 4, 3.0, 33.3),
            (dt.date(2025, 10, 13), None, 1, 2.0, -50.0)]
    df = spark.createDataFrame(rows, TREND_LOG_SCHEMA)
    back = read_csv_log(spark, export_csv(df, str(tmp_path / "csv")), TREND_LOG_SCHEMA)
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)
