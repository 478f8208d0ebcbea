"""Laws the jobs must keep whatever the partitioning, skew or arrival order,
and the shape of the plans they produce."""

import glob
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import functions as F

from chipreg.operators.numbering import dense_number
from chipreg.oracle import compare
from chipreg.plans import generate, intake, reports, views
from chipreg.functions.dates import REGISTRY_AS_OF
from chipreg.sources.tables import Tables, read_table
from chipreg.streaming import aggregates, loads


@pytest.fixture(scope="module")
def sf(data_root):
    return os.path.join(data_root, "sf0.01")


def test_dense_numbering_ignores_partitioning(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7 + 3).alias("k"))
    one = dense_number(df.repartition(1), "k", partitions=1).orderBy("k").collect()
    many = dense_number(df.repartition(13), "k", partitions=7).orderBy("k").collect()
    assert [r.rn for r in one] == list(range(1, 5001))
    assert one == many


def test_bulk_load_golden_counts(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    rows = generate.bulk_load_registry(spark, base, rows=200000)
    assert rows.count() == 200000
    first = rows.where("n = 1").first()
    assert first.codigo == "CHIP-CAAT1-000001"
    per_site = [r["count"] for r in rows.groupBy("veterinaria").count().collect()]
    assert per_site == [50000] * 4
    assert rows.where(F.col("observaciones").isNotNull()).count() == 1000
    assert rows.where(F.col("fecha_implantacion") == F.lit(REGISTRY_AS_OF)).count() == 8640
    species_ids = read_table(spark, base, "especie").select(F.col("nombre").alias("especie"), "id")
    per_species = [r["count"] for r in rows.join(species_ids, "especie").groupBy("id").count()
                   .orderBy("id").collect()]
    assert per_species == [34148, 34146, 24390, 19512, 24390, 34146, 29268]
    assert rows.select("duenio").distinct().count() == 200000


def test_site_counts_sum_to_species_count(spark, sf):
    total = reports.species_count(spark, sf).first()[0]
    by_site = reports.species_count_by_site(spark, sf).agg(F.sum("perros_atendidos")).first()[0]
    assert total == by_site and total > 0


def test_species_range_is_a_subset(spark, sf):
    wide = reports.implanted_in_age_range(spark, sf, lo=90, hi=125, site=3)
    narrow = reports.species_in_age_range(spark, sf)
    assert narrow.exceptAll(wide).count() == 0


def test_intake_load_partitions_every_row(spark, sf):
    accepted = intake.chip_intake_load(spark, sf)
    t = Tables(spark, sf)
    batch = t.chip_intake.dropDuplicates(["fila"])
    _, rejected = intake.split_chip_batch(batch, t.microchip, REGISTRY_AS_OF)
    rejected_filas = rejected.select("fila").distinct()
    assert accepted.select("fila").join(rejected_filas, "fila").count() == 0
    assert accepted.count() + rejected_filas.count() == batch.count()
    codes = accepted.select(F.lower("codigo")).distinct().count()
    assert codes == accepted.count()


def _split_table(spark, src_dir, name, parts, out_dir):
    df = read_table(spark, src_dir, name)
    df.repartition(parts, "fila" if "fila" in df.columns else df.columns[0]).write.parquet(
        f"{out_dir}/{name}.parquet")


def test_streams_match_batch_over_many_files(spark, sf, scratch):
    folder = tempfile.mkdtemp(prefix="stream-", dir=scratch)
    for name in ("microchip", "mascota", "chip_intake", "pet_intake", "chip_changes",
                 "chip_attempts"):
        parts = 4 if name not in ("microchip", "mascota") else 1
        _split_table(spark, sf, name, parts, folder)
    for name in ("especie", "raza", "veterinaria_cat", "cat_nombre_mascota", "cat_nombre",
                 "timing_runs"):
        read_table(spark, sf, name).write.parquet(f"{folder}/{name}.parquet")
    assert len(glob.glob(f"{folder}/chip_intake.parquet/*.parquet")) == 4

    streamed = loads.chip_intake_stream_load(spark, folder, max_files_per_trigger=1)
    first = sorted(streamed.collect())
    # restarting from the checkpoint appends nothing twice
    assert sorted(loads.chip_intake_stream_load(spark, folder, max_files_per_trigger=1).collect()) == first
    assert len({r.fila for r in first}) == len(first)
    assert len({r.id for r in first}) == len(first)

    snap = loads.change_feed_stream_upsert(spark, folder, max_files_per_trigger=1)
    from chipreg.plans.changes import chip_change_upsert
    assert sorted(snap.collect()) == sorted(chip_change_upsert(spark, folder).collect())

    sessions = aggregates.change_sessions_per_chip(spark, folder, max_files_per_trigger=1)
    batch_sessions = aggregates.sessionize(read_table(spark, folder, "chip_changes"))
    assert sorted(sessions.collect()) == sorted(batch_sessions.collect())

    hourly = aggregates.attempt_failures_hourly(spark, folder, max_files_per_trigger=1)
    assert hourly.agg(F.sum("intentos")).first()[0] == \
        read_table(spark, folder, "chip_attempts").select("id").distinct().count()


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_plans_push_dates_and_stay_in_the_jvm(spark, sf):
    plan = _plan(reports.monthly_count_by_site(spark, sf))
    assert "PushedFilters: [IsNotNull(fecha_implantacion), GreaterThanOrEqual(fecha_implantacion" in plan
    for df in (reports.implanted_in_age_range(spark, sf), views.daily_first_implants(spark, sf),
               views.owner_rollup(spark, sf)):
        text = _plan(df)
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    top = _plan(views.daily_first_implants(spark, sf))
    assert "WindowGroupLimit" in top


def test_clustered_layout_prunes_months(spark, sf):
    import datetime as dt

    from chipreg.plans import maintenance

    written = maintenance.clustered_registry_write(spark, sf)
    path = written.inputFiles()[0].split("/mes=")[0]
    month = maintenance.read_clustered(spark, path, dt.date(2026, 3, 1), dt.date(2026, 3, 31))
    plan = month._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(mes" in plan
    assert "(mes#" in plan.split("PartitionFilters: [")[1].split("]")[0]
    expected = written.where("fecha_implantacion BETWEEN '2026-03-01' AND '2026-03-31'")
    assert sorted(month.collect()) == sorted(expected.collect())


@pytest.mark.parametrize("source, job, sql", [
    ("chip_intake", loads.chip_intake_stream_load, loads.CHIP_INTAKE_STREAM_LOAD_SQL),
    ("pet_intake", loads.pet_intake_stream_load, loads.PET_INTAKE_STREAM_LOAD_SQL),
])
def test_intake_that_arrives_in_parts_loads_like_one_delivery(spark, sf, scratch, source, job, sql):
    folder = tempfile.mkdtemp(prefix="parts-", dir=scratch)
    for name in ("microchip", "mascota"):
        read_table(spark, sf, name).write.parquet(f"{folder}/{name}.parquet")
    rows = read_table(spark, sf, source)
    cuts = [None, *rows.selectExpr("percentile(unix_micros(recibido_en), array(0.3, 0.7)) AS q").first().q, None]
    for low, high in zip(cuts, cuts[1:]):  # the job stops after each part and starts again with the next
        part = rows.where(f"unix_micros(recibido_en) >= {low or 0} and unix_micros(recibido_en) < {high or 2**62}")
        part.coalesce(1).write.mode("append").parquet(f"{folder}/{source}.parquet")
        loaded = job(spark, folder)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ("microchip", "mascota", source):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet/*.parquet')")
    assert compare(loaded, con, sql) is None


@pytest.mark.parametrize("job", [loads.chip_intake_stream_load, loads.pet_intake_stream_load])
def test_stream_loads_keep_claimed_keys_without_python(spark, make_tables, monkeypatch, job):
    streams = []
    monkeypatch.setattr(loads, "run_until_caught_up", lambda stream, *rest: streams.append(stream))
    job(spark, make_tables())
    plan = streams[0]._jdf.queryExecution().analyzed().toString()
    assert "Deduplicate" in plan and "Pandas" not in plan and "Python" not in plan


def test_typo_search_moves_hashes_in_place_of_names(spark, make_tables):
    from chipreg.plans.owners import owner_typo_pairs

    names = ["Anna Paz", "Ana Paz", "Ana Pas", "Aan Paz", "ana-pax"]
    folder = make_tables(visitas=[(i, name, None, None) for i, name in enumerate(names)])
    pairs = owner_typo_pairs(spark, folder)
    assert sorted(map(tuple, pairs.collect())) == [("Ana Pas", "Ana Paz"), ("Ana Pas", "ana-pax"), ("Ana Paz", "Anna Paz"), ("Ana Paz", "ana-pax")]
    exploded = [line.split("], false, [")[0].rsplit("[", 1)[1] for line in _plan(pairs).splitlines() if "Generate explode" in line]
    assert exploded and not any("duenio" in kept for kept in exploded)
