"""Snapshot comparison and species renumbering on small rows made up for the tests."""

import datetime as dt

import pytest

from chipreg.plans import compare, maintenance

OLD = [(1, "a", dt.date(2020, 1, 2), 5), (2, None, None, 5), (300, "x", None, None), (301, "same", None, 7), (-4, "b ", None, 1)]
NEW = [(1, "A", None, 5), (2, "", None, 5), (301, "same", None, 7), (-4, "b", None, 1), (9000, None, None, None)]
SCHEMA = "id long, t string, d date, n int"
EXPECTED = {
    (1, "t", "cambio", "a", "A"), (1, "d", "cambio", "2020-01-02", None), (2, "t", "cambio", None, ""), (300, None, "baja", None, None),
    (-4, "t", "cambio", "b ", "b"), (9000, None, "alta", None, None),
}


def changes(spark, old, new):
    old, new = (spark.createDataFrame(rows, SCHEMA) for rows in (old, new))
    return {tuple(r) for r in compare.compare_snapshots(old, new, "id", ["t", "d", "n"]).collect()}


def test_changes_are_listed_value_by_value(spark):
    assert changes(spark, OLD, NEW) == EXPECTED
    swapped = {"alta": "baja", "baja": "alta", "cambio": "cambio"}
    assert changes(spark, NEW, OLD) == {(i, c, swapped[kind], new, old) for i, c, kind, old, new in EXPECTED}
    assert changes(spark, OLD, OLD) == changes(spark, [], []) == set()


def test_equal_ranges_are_not_compared(spark):
    old, new = (spark.createDataFrame(rows, SCHEMA) for rows in (OLD, NEW))
    ranges = compare.differing_ranges(old, new, "id", ["t"]).collect()
    assert {r[0] for r in ranges} == {-1, 0, 1, 9000 // compare.RANGE_KEYS}
    assert compare.differing_ranges(old, old, "id", ["t"]).count() == 0


@pytest.mark.parametrize("ids", [(7, 7), (7, None), (-5, -5, 3)])
def test_snapshots_that_repeat_or_lack_a_key_are_refused(spark, ids):
    bad = spark.createDataFrame([(i, None, None, None) for i in ids], SCHEMA)
    for pair in ((bad, bad.limit(0)), (bad.limit(0), bad)):
        with pytest.raises(compare.RepeatedKey):
            compare.compare_snapshots(*pair, "id", ["t"])


def test_breeds_follow_their_species_new_ids(spark, make_tables):
    tables = make_tables(especie=[(1, "Caninos"), (2, "Felinos"), (3, "Aves")], raza=[(1, 1, "a"), (2, 2, "b"), (3, 3, "c"), (4, 9, "d"), (5, None, "e")])
    mapping = lambda *pairs: spark.createDataFrame(pairs, "old_id long, new_id long")
    first = maintenance.cascade_species_id_remap(spark, tables, mapping((1, 2), (2, 1), (9, 8)))
    other = maintenance.cascade_species_id_remap(spark, tables, mapping((3, 4)))
    assert {(r.id, r.especie_id) for r in first.collect()} == {(1, 2), (2, 1), (3, 3), (4, 9), (5, None)}
    assert {(r.id, r.especie_id) for r in other.collect()} == {(1, 1), (2, 2), (3, 4), (4, 9), (5, None)}
    for wrong in (mapping((1, 3)), mapping((1, 5), (2, 5)), mapping((1, 5), (1, 6))):
        with pytest.raises(maintenance.InvalidMapping):
            maintenance.cascade_species_id_remap(spark, tables, wrong)
