"""The registry after loads and refreshes keeps its rules, and views answer by name."""

import os

import pytest
from pyspark.sql import functions as F

from chipreg.plans import intake, refresh, views


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


def repeated(df, column):
    return df.where(F.col(column).isNotNull()).groupBy(column).count().where("count > 1").count()


def test_refresh_keeps_ids_and_links_unique(spark, folder):
    pets = refresh.registry_refresh(spark, folder)
    assert pets.count() > spark.read.parquet(f"{folder}/mascota.parquet").count()
    assert repeated(pets, "id") == repeated(pets, "microchip_id") == 0
    assert pets.where("microchip_id is not null and codigo is null").count() == 0
    assert sorted(map(str, pets.collect())) == sorted(map(str, refresh.registry_refresh(spark, folder).collect()))


def test_a_failed_refresh_leaves_the_published_tables_in_place(spark, folder, monkeypatch):
    pets = refresh.registry_refresh(spark, folder).count()
    with monkeypatch.context() as broken:
        broken.setattr(refresh, "split_pet_batch", lambda *a: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            refresh.registry_refresh(spark, folder)
    assert refresh.refreshed_table(spark, folder, "mascota").count() == pets
    for table, codes in (("chip_changes", {1406, 1452}), ("pet_changes", {1048, 1406, 1452, 1644}), ("chip_intake", {1048, 1062}), ("pet_intake", {1048, 1452})):
        found = {r.error_code for r in refresh.refreshed_table(spark, folder, f"quarantine/{table}").select("error_code").distinct().collect()}
        assert found and None not in found and (found & codes)


def test_a_load_run_on_another_day_replaces_its_rows(spark, folder):
    for as_of in ("2026-12-31", "2027-01-01"):
        added = intake.pet_intake_load(spark, folder, as_of=as_of).count()
        target = intake.loaded_table(spark, folder, "mascota", "pet_intake_load")
        assert target.count() == added + spark.read.parquet(f"{folder}/mascota.parquet").count()
        assert repeated(target, "id") == repeated(target, "microchip_id") == 0


def test_published_views_have_the_reported_rows(spark, folder):
    counts = {r.vista: r.filas for r in views.publish_views(spark, folder).collect()}
    assert len(counts) == 12
    assert all(spark.table(name).count() == rows for name, rows in counts.items())
