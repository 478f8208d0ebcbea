"""Merging, erasing and cleaning names and pets, on small rows made up for the tests."""

import datetime as dt
import random

import pytest

from chipreg.operators.components import connected_components
from chipreg.plans import customers
from chipreg.sources.tables import read_table
from chipreg.sources.warehouse import job_dir

BORN = dt.date(2024, 5, 1)


def pet(i, owner, name="Luna", deleted=0, chip=None, species="Felinos", breed=None, born=BORN):
    return i, deleted, name, species, breed, born, owner, chip


def visit(i, owner):
    return i, owner, None, None


def test_components_match_a_search_of_the_graph(spark):
    rng = random.Random(3)
    links = [(i, i + 1) for i in range(60)] + [(500, i) for i in range(501, 700)] + [(rng.randrange(1000, 1200), rng.randrange(1000, 1200)) for _ in range(90)]
    links += [(7, 7), (2000, 2000), *links[:5]]
    least = {n: n for pair in links for n in pair}
    for _ in least:
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
    linked = {n for a, b in links if a != b for n in (a, b)}
    rng.shuffle(links)
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {n: least[n] for n in linked}


def test_owners_linked_through_others_get_one_name(spark, make_tables):
    tables = make_tables(mascota=[pet(1, "Ana Paz"), pet(2, "Ana Paz"), pet(3, "ána-paz"), pet(4, "Leo"), pet(5, "--")], visitas=[visit(1, "Ana Pas"), visit(2, "Ana Pass"), visit(3, "...")])
    pairs = spark.createDataFrame([("ANA PAZ", "Ana Pas"), ("Ana Pass", "Ana Pas"), ("nobody", "else")], "duenio_a string, duenio_b string")
    names = {r.duenio: r.duenio_final for r in customers.owner_merge_apply(spark, tables, pairs).collect()}
    assert names == {**dict.fromkeys(["Ana Paz", "ána-paz", "Ana Pas", "Ana Pass"], "Ana Paz"), "Leo": "Leo", "--": "--", "...": "..."}
    written = read_table(spark, job_dir(spark, "owner_merge_apply", tables), "visitas")
    assert {(r.id, r.duenio) for r in written.collect()} == {(1, "Ana Paz"), (2, "Ana Paz"), (3, "...")}


def test_erased_owners_are_found_nowhere_and_failed_runs_change_nothing(spark, make_tables, monkeypatch):
    tables = make_tables(mascota=[pet(1, "Ána Paz "), pet(2, "Leo"), pet(3, "!")], visitas=[visit(8, "ana-paz"), visit(9, "Leo")],
                         pet_intake=[(5, 0, "x", "y", None, None, "ANAPAZ", None, None)] * 2)
    asked = spark.createDataFrame([("Ana Paz",), ("?",), (None,)], "duenio string")
    assert {tuple(r) for r in customers.erase_owner_data(spark, tables, asked).collect()} == {("mascota", 1), ("visitas", 8), ("pet_intake", 5)}
    folder = customers.erased_tables(spark, tables)
    assert [r.duenio for r in read_table(spark, folder, "mascota").orderBy("id").collect()] == [customers.ERASED, "Leo", "!"]
    assert read_table(spark, folder, "pet_intake").where(f"duenio = '{customers.ERASED}'").count() == 2
    assert customers.erase_owner_data(spark, folder, asked).count() == 0
    with monkeypatch.context() as broken:
        broken.setitem(customers.OWNER_TABLES, "visitas", "no_such_column")
        with pytest.raises(Exception, match="no_such_column"):
            customers.erase_owner_data(spark, tables, asked)
    assert customers.erased_tables(spark, tables) == folder


def test_owner_merge_looks_up_changed_names_only(spark, make_tables):
    folder = make_tables(mascota=[pet(1, "Ana Paz"), pet(2, "Ana Paz"), pet(3, "Leo Gil")], visitas=[visit(1, "Ana Pas")])
    pairs = spark.createDataFrame([("Ana Paz", "Ana Pas")], "duenio_a string, duenio_b string")
    assert customers.owner_merge_apply(spark, folder, pairs).count() == 3
    changed = spark.read.parquet(f"{job_dir(spark, 'owner_merge_apply', folder)}/cambios")
    assert [tuple(row) for row in changed.collect()] == [("Ana Pas", "Ana Paz")]
