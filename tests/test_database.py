"""The published database: lasting views, defaults, joins without a shuffle, and failed runs."""

import os

import pytest

from chipreg.plans import attempts, database, refresh, reports, views
from chipreg.sources.tables import is_dir

DB = "registro"


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def published(spark, folder):
    return {r.objeto: r for r in database.registry_database_publish(spark, folder, database=DB).collect()}


def rows(df):
    return sorted(map(str, df.select(*sorted(df.columns)).collect()))


def test_every_object_answers_in_a_later_session(spark, folder, published):
    later = spark.newSession()
    assert len(published) == 16 and sum(r.tipo == "view" for r in published.values()) == 7
    assert all(later.table(f"{DB}.{name}").count() == r.filas for name, r in published.items())
    assert published["mascota"].filas == refresh.registry_refresh(spark, folder).count()
    assert published["tx_log"].filas == 2 * attempts.Tables(spark, folder).chip_attempts.select("id").distinct().count()


def test_reports_link_pets_and_chips_without_a_shuffle(spark, folder, published, monkeypatch):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        plan = lambda source: reports.link_pets(*(getattr(reports.Tables(spark, source), t) for t in ("mascota", "microchip")))._jdf.queryExecution().executedPlan().toString()
        assert "Exchange" in plan(folder)
        assert "SortMergeJoin" in plan(f"database:{DB}") and "Exchange" not in plan(f"database:{DB}")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_pets_and_chips_are_written_once(spark, published):
    folder = database.published_folder(spark, database._home(spark, DB))
    assert all(is_dir(spark, f"{folder}/{name}") and not is_dir(spark, f"{folder}/refresh/{name}") for name in ("mascota", "microchip"))


def test_inserts_take_defaults_and_show_in_views(spark, folder):
    database.registry_database_publish(spark, folder, database="pruebas")
    spark.sql("INSERT INTO pruebas.microchip (id, codigo) VALUES (-5, 'CHIP-NEW')")
    spark.sql("INSERT INTO pruebas.microchip (id, codigo, eliminado) VALUES (-6, 'CHIP-NULL', NULL)")
    spark.sql("INSERT INTO pruebas.tx_log (id, attempt_id) VALUES (-1, -1)")
    spark.sql("INSERT INTO pruebas.bench_results (pasada_id, measured_at) VALUES (-1, NULL)")
    assert [tuple(r) for r in spark.sql("SELECT id, eliminado FROM pruebas.microchip WHERE id < 0 ORDER BY id").collect()] == [(-6, None), (-5, 0)]
    assert spark.sql("SELECT ts > current_timestamp() - INTERVAL 1 HOUR FROM pruebas.tx_log WHERE id = -1").first()[0]
    assert spark.sql("SELECT measured_at FROM pruebas.bench_results WHERE pasada_id = -1").first()[0] is None
    assert spark.sql("SELECT codigo_oculto FROM pruebas.v_microchip_segura WHERE id = -5").first()[0] == "CHIP-****"


def test_a_failed_run_leaves_the_database_in_place(spark, folder, published, monkeypatch):
    before = {name: rows(spark.table(f"{DB}.{name}")) for name in ("microchip", "v_raza_con_especie")}
    with monkeypatch.context() as broken:
        broken.setitem(database.VIEWS, "v_mascota_segura", "SELECT nothing FROM {db}.mascota")
        with pytest.raises(Exception, match="nothing"):
            database.registry_database_publish(spark, folder, database=DB)
    assert before == {name: rows(spark.table(f"{DB}.{name}")) for name in before}
    assert spark.table(f"{DB}.v_mascota_segura").count() == published["mascota"].filas


def test_a_catalog_that_forgot_the_database_gets_it_back(spark, published):
    spark.sql(f"DROP DATABASE {DB} CASCADE")
    assert sorted(database.open_database(spark, DB)) == sorted(published)
    assert all(spark.table(f"{DB}.{name}").count() == r.filas for name, r in published.items())


def test_tables_of_others_are_not_replaced(spark, folder):
    spark.sql("CREATE DATABASE ajena")
    spark.sql("CREATE TABLE ajena.raza (x INT) USING parquet")
    with pytest.raises(database.NameTaken):
        database.registry_database_publish(spark, folder, database="ajena")
    assert spark.table("ajena.raza").columns == ["x"]
