"""Order statistics, pages and searches against plain versions on small rows made up for the tests."""

import datetime as dt
import random
from statistics import median

import pytest
from pyspark.sql import functions as F

from chipreg.functions.text import fold_literal
from chipreg.operators import selection
from chipreg.plans import browse

D = dt.date


@pytest.fixture(params=[3, 4096])
def parts(request, monkeypatch):
    monkeypatch.setattr(selection, "PARTS", request.param)


def test_medians_of_groups_with_ties_nulls_and_one_hot_group(spark, parts):
    rng = random.Random(2)
    rows = [("hot", rng.choice([5, 5, 7, -3, 10**12])) for _ in range(900)] + [(None, 4), (None, 9), ("one", 1), ("b", None), ("b", 2), ("none", None)]
    got = {r.g: r.m for r in selection.medians(spark.createDataFrame(rows, "g string, v long"), ["g"], "v", "m").collect()}
    groups = {g: [v for k, v in rows if k == g and v is not None] for g, _ in rows}
    assert got == {g: median(values) for g, values in groups.items() if values}


def test_weights_count_as_equal_rows(spark, parts):
    df = spark.createDataFrame([(1, 10), (2, 1), (8, 12)], "v long, n long")
    got = selection.values_at(df, [], "v", F.expr("array(1L, 10L, 11L, 12L, 23L, 24L, 0L)"), weight="n")
    assert sorted((r.rank, r.value, r.below) for r in got.collect()) == [(1, 1, 0), (10, 1, 0), (11, 2, 10), (12, 8, 11), (23, 8, 11)]


@pytest.mark.parametrize("skip, size", [(0, 1), (0, 7), (38, 5), (39, 50), (40, 5), (400, 5), (7, 0)])
def test_pages_of_the_chip_list_lie_end_to_end(spark, make_tables, monkeypatch, skip, size):
    monkeypatch.setattr(selection, "PARTS", 16)
    dates = [None] * 12 + [D(2026, 5, 1)] * 20 + [D(1969, 12, 31), D(2020, 1, 1)] * 4
    random.Random(1).shuffle(dates)
    chips = [(7 * i - 9, 0, f"C{i}", day, None, None) for i, day in enumerate(dates)]
    ordered = sorted(chips, key=lambda c: (c[3] is not None, c[3] or D.min, c[0]))
    got = browse.chip_list_page(spark, make_tables(microchip=chips), skip, size).collect()
    assert sorted(map(tuple, got)) == [(i + 1, c[0], c[2], c[3], None) for i, c in enumerate(ordered)][skip: skip + size]


def test_returns_count_from_each_visit_to_the_next_later_day(spark, make_tables):
    visits = [("Ana", "Sede Uno", 1), ("ANA ", "sede uno", 1), ("Aná", "Sede Dos", 4), ("Ana", "Sede Uno", 9), ("Ana", "Sede Uno", None), ("Leo", "nowhere", 2), ("Leo", None, 3)]
    rows = [(i, owner, site, day and D(2026, 1, day)) for i, (owner, site, day) in enumerate(visits)]
    tables = make_tables(visitas=rows, veterinaria_cat=[(1, "Sede Uno"), (2, "Sede Dos")])
    got = {tuple(r) for r in browse.visit_return_intervals(spark, tables).collect()}
    assert got == {(1, 2, 3.0), (2, 1, 5.0), (None, 1, 1.0)}


@pytest.fixture(scope="module")
def registry():
    rng = random.Random(5)
    day = lambda: rng.choice([None, *[D(2020, 1, 1) + dt.timedelta(days=rng.randrange(2000)) for _ in range(9)]])
    chips = [(i, 0, f"C{i}", day(), rng.choice(["Uno", "uno ", "Dos", "Dós", "Tres", "Cuatro", "rare", None]), None) for i in range(600)]
    pets = [(i, i % 2, f"p{i}", rng.choice(["Felinos", "FELINOS", "Caninos", "Aves", "odd"]), None, day(), "x", i if i % 10 else None) for i in range(600)]
    return chips, pets


SEARCHES = [
    {"implanted_from": D(2020, 1, 1), "implanted_to": D(2020, 6, 1)}, {"site": "dos"}, {"species": "félinos "},
    {"born_to": D(2020, 3, 1)}, {"born_from": D(2025, 3, 1)}, {"site": "RARE", "species": "odd", "born_from": D(2021, 1, 1)}, {"site": "none"}, {},
]


@pytest.mark.parametrize("wanted", SEARCHES)
def test_searches_find_the_same_pets_and_skip_files(spark, make_tables, registry, wanted):
    chips, pets = registry
    tables = make_tables(microchip=chips, mascota=pets)
    given = {"species": None, "born_from": None, "born_to": None, **wanted}
    found = browse.registry_search(spark, tables, **given)
    within = lambda day, low, high: (low is None and high is None) or (day is not None and (low or D.min) <= day <= (high or D.max))
    same = lambda text, asked: asked is None or (text is not None and fold_literal(text) == fold_literal(asked))
    expected = {p[0] for p in pets if p[7] and same(p[3], given["species"]) and within(p[5], given["born_from"], given["born_to"])
                and same(chips[p[7]][4], given.get("site")) and within(chips[p[7]][3], given.get("implanted_from"), given.get("implanted_to"))}
    assert {r.pet_id for r in found.collect()} == expected
    scan = found._jdf.queryExecution().executedPlan().collectLeaves().head()
    scan.executeColumnar().count() if scan.supportsColumnar() else scan.execute().count()
    files = len(spark.read.parquet(f"{browse.search_layout(spark, tables)}/mascotas").inputFiles())
    assert (scan.metrics().apply("numFiles").value() < files) == bool(wanted)


def test_an_empty_registry_can_be_searched(spark, make_tables):
    assert browse.registry_search(spark, make_tables()).count() == 0
    assert browse.chip_list_page(spark, make_tables()).count() == browse.visit_return_intervals(spark, make_tables()).count() == 0
