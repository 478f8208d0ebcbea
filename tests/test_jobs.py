"""Write-side steps of the jobs: what they write, what a rerun does, and
when they refuse to write."""

import os

import pytest

from chipreg.plans import changes, generate, integrity, intake

SPECIES = [(1, "Caninos"), (2, "Felinos")]
BREEDS = [(1, 1, "Mestizo"), (2, 2, "Mestizo")]
SITES = [(1, "Sede Uno"), (2, "Sede Dos")]
PET_NAMES = [(1, "Luna"), (2, "Toby"), (3, "Ñato")]
OWNER_NAMES = [(1, "Inés"), (2, "Ana")]


def catalogs(**extra):
    tables = dict(especie=SPECIES, raza=BREEDS, veterinaria_cat=SITES,
                  cat_nombre_mascota=PET_NAMES, cat_nombre=OWNER_NAMES)
    tables.update(extra)
    return tables


def test_full_build_counts_and_rerun_replaces(spark, make_tables):
    folder = make_tables(**catalogs())
    first = {r.tabla: r.filas for r in generate.registry_full_build(spark, folder, rows=500).collect()}
    assert first == {"especie": 2, "raza": 2, "veterinaria_cat": 2, "cat_nombre_mascota": 3,
                     "cat_nombre": 2, "microchip": 500, "mascota": 500}
    again = {r.tabla: r.filas for r in generate.registry_full_build(spark, folder, rows=500).collect()}
    assert again == first
    assert spark.table("v_microchip_segura").count() == 500


def test_full_build_publishes_nothing_on_a_bad_catalog(spark, make_tables):
    folder = make_tables(**catalogs(raza=BREEDS + [(3, 999, "Huérfana")]))
    bad = [(r.id, r.especie_id, r.error_code)
           for r in integrity.check_breed_species(spark, folder).collect()]
    assert bad == [(3, 999, 1452)]
    spark.catalog.dropTempView("v_mascota_segura")
    with pytest.raises(generate.InvalidRows):
        generate.registry_full_build(spark, folder, rows=10)
    assert not spark.catalog.tableExists("v_mascota_segura")


def test_bulk_load_rejects_an_empty_catalog(spark, make_tables):
    folder = make_tables(**catalogs(cat_nombre=[]))
    with pytest.raises(generate.EmptyCatalog):
        generate.bulk_load_registry(spark, folder, rows=10)


def test_bulk_load_formulas(spark, make_tables):
    folder = make_tables(**catalogs())
    rows = {r.n: r for r in generate.bulk_load_registry(spark, folder, rows=400).collect()}
    one, two_hundred = rows[1], rows[200]
    assert one.codigo == "CHIP-CAAT1-000001"
    assert (one.veterinaria, one.nombre, one.especie, one.duenio) == (
        "Sede Uno", "Luna", "Caninos", "Ana Apellido000001")
    assert two_hundred.observaciones == "Control masivo200" and one.observaciones is None
    assert rows[2].veterinaria == "Sede Dos" and rows[2].especie == "Felinos"


def test_strict_pet_load_writes_nothing(spark, make_tables):
    import datetime as dt

    rows = [(1, 0, "A", "Felinos", None, None, None, None, dt.datetime(2026, 12, 1))]
    folder = make_tables(pet_intake=rows)
    with pytest.raises(intake.RejectedBatch):
        intake.pet_intake_load(spark, folder, strict=True)


def test_change_merge_rerun_gives_the_same_snapshot(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    first = sorted(changes.chip_change_upsert(spark, folder).collect())
    assert sorted(changes.chip_change_upsert(spark, folder).collect()) == first


def test_stream_audit_log_equals_batch_log_except_ids(spark, data_root):
    from chipreg.plans import attempts
    from chipreg.streaming import loads

    folder = os.path.join(data_root, "sf0.01")
    streamed = loads.attempt_stream_audit_log(spark, folder)
    batch = attempts.attempt_audit_log(spark, folder)
    rest = [c for c in batch.columns if c != "id"]
    assert sorted(streamed.select(*rest).collect()) == sorted(batch.select(*rest).collect())
    assert streamed.select("id").distinct().count() == streamed.count()
