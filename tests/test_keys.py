"""Merging few changes into a large table moves only the rows that may change."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from chipreg.operators import keys
from chipreg.plans import changes, compare, intake, maintenance
from chipreg.sources import schemas

NOW, AS_OF = dt.datetime(2026, 5, 1), dt.date(2026, 12, 31)


@pytest.fixture
def shuffled_joins(spark):
    """Joins as over large tables: shuffled, and no shuffle made smaller."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def chips(spark, n=2000):
    return spark.createDataFrame([(i, int(i == 7), f"C{i}", None, "a", None) for i in range(n)], schemas.MICROCHIP).coalesce(1)


def pets(spark, n=2000):
    return spark.createDataFrame([(i, 0, "a", "b", None, None, "c", i if i % 2 else None) for i in range(n)], schemas.MASCOTA).coalesce(1)


def moved(df):
    """How many rows left the partition that holds most rows."""
    sizes = [r["count"] for r in df.groupBy(F.spark_partition_id().alias("p")).count().collect()]
    return sum(sizes) - max(sizes)


def test_a_filter_misses_no_key_and_never_takes_nulls(spark):
    rows = spark.createDataFrame([(i if i % 10 else None,) for i in range(3000)], "k long")
    wanted = keys.key_filter(spark.createDataFrame([(5,), (2999,), (None,), (5,), (-1,)], "k long"))
    may, others = keys.split_by_keys(rows, "k", wanted)
    found = {r.k for r in may.collect()}
    assert {5, 2999} <= found and None not in found and len(found) < 10
    assert may.count() + others.count() == 3000 and others.where("k is null").count() == 300


def test_unchanged_rows_are_not_shuffled(spark, shuffled_joins):
    feed = spark.createDataFrame([(1, 3, "veterinaria", "new", NOW), (2, 99999, "veterinaria", "x", NOW)], schemas.CHIP_CHANGES)
    merged = changes.apply_changes(chips(spark), feed)
    assert merged.count() == 2000 and [r.id for r in merged.where("veterinaria = 'new'").collect()] == [3] and moved(merged) < 10
    feed = spark.createDataFrame([(1, 4, 0, "new", "b", None, None, "c", NOW)], schemas.PET_CHANGES)
    merged = changes.apply_pet_changes(pets(spark), feed, AS_OF)
    assert merged.count() == 2000 and [r.id for r in merged.where("nombre = 'new'").collect()] == [4] and moved(merged) < 10


def test_pets_of_kept_chips_are_not_shuffled(spark, shuffled_joins):
    cleared, kept = maintenance.without_deleted_chips(pets(spark), chips(spark))
    assert kept.count() == 1999 and cleared.where("microchip_id is null").count() == 1001 and moved(cleared) < 10


def test_only_differing_keys_are_compared(spark):
    rows = pets(spark)
    after = rows.where("id != 8").withColumn("nombre", F.when(F.col("id") == 5, "z").otherwise(F.col("nombre")))
    assert {r.id for r in compare.differing_keys(rows, after, "id", ["nombre", "raza"]).collect()} == {5, 8}


def test_a_pet_batch_is_joined_once_for_all_its_rules(spark, shuffled_joins):
    batch = spark.createDataFrame([(f, 0, "a", "b", None, None, "c", chip, NOW) for f, chip in enumerate((3, 1990, 1990, 2500, None, 2001))], schemas.PET_INTAKE)
    accepted, rejected = intake.split_pet_batch(batch, pets(spark, 10), chips(spark), AS_OF)
    assert {r.fila for r in accepted.collect()} == {1, 4}
    assert {(r.fila, r.error_code, r.choque) for r in rejected.collect()} == {(0, 1062, "existing"), (2, 1062, "batch"), (3, 1452, None), (5, 1452, None)}
    assert accepted._jdf.queryExecution().executedPlan().toString().count("SortMergeJoin") == 1


def test_changes_of_known_rows_are_not_shuffled(spark, shuffled_joins):
    feed = spark.createDataFrame([(i, i, "veterinaria", "b", NOW) for i in range(1000)] + [(1000, 99999, "veterinaria", "x", NOW)] * 2
                                 + [(1001, None, "veterinaria", "x", NOW), (1002, 5, "id", "x", NOW)], "change_id long, microchip_id long, columna string, valor string, cambiado_en timestamp").coalesce(1)
    marked = keys.mark_missing(feed, "microchip_id", chips(spark).select("id"))
    assert marked.count() == 1004 and {r.microchip_id for r in marked.where("_missing").collect()} == {99999, None} and moved(marked) < 10
    rejected = changes.split_changes(feed, chips(spark))[1]
    assert sorted((r.change_id, r.error_code) for r in rejected.collect()) == [(1000, 1452), (1001, 1452), (1002, schemas.ERR_CHECK)]


def test_accepted_rows_of_a_batch_are_not_shuffled(spark, shuffled_joins):
    found = spark.createDataFrame([(3, "x"), (3, "y"), (8, "x")], "id long, regla string")
    rejected, accepted = keys.split_off(chips(spark), found, "id")
    assert sorted((r.id, r.regla, r.codigo) for r in rejected.collect()) == [(3, "x", "C3"), (3, "y", "C3"), (8, "x", "C8")]
    assert accepted.count() == 1998 and accepted.where("id in (3, 8)").isEmpty() and moved(accepted) < 10
