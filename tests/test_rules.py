"""Edge cases of the registry rules on small hand-built tables (odd rows
included), checked against values worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from chipreg.functions.dates import REGISTRY_AS_OF
from chipreg.functions.text import fold, fold_literal
from chipreg.operators import numbering
from chipreg.operators.grouping import rollup_with_lists
from chipreg.plans import (
    attempts, benchmark, changes, integrity, intake, maintenance, reports, views,
)

D = dt.date
TS = dt.datetime
AS_OF = REGISTRY_AS_OF
SITES = [(1, "Sede Uno"), (2, "Sede Dos"), (3, "Sede Tres"), (4, "Sede Cuatro")]
SPECIES = [(1, "Caninos"), (2, "Felinos")]


def days_ago(n):
    return AS_OF - dt.timedelta(days=n)


def test_fold_ignores_case_accents_and_trailing_spaces(spark):
    df = spark.createDataFrame([("Inés",), ("ines  ",), ("INÉS",), ("Sede  Uno",), (" ines",)], "s string")
    keys = [r[0] for r in df.select(fold("s")).collect()]
    assert keys[:3] == ["ines", "ines", "ines"]
    assert keys[3] == "sede  uno"
    assert keys[4] == " ines"
    assert fold_literal("Roedores pequeños  ") == "roedores pequenos"
    assert fold_literal("Ñandú") == "nandu"


def test_fold_ignores_all_accents_in_both_unicode_forms(spark):
    names = ["Nguyễn", "Nguye\u0302\u0303n", "NGUYỄN ", "nguyen", "José", "Jose\u0301"]
    keys = [r[0] for r in spark.createDataFrame([(n,) for n in names], "s string").select(fold("s")).collect()]
    assert keys == ["nguyen"] * 4 + ["jose"] * 2 == [fold_literal(n) for n in names]


def test_months_back_clamps_to_month_end(spark):
    got = spark.range(1).select(F.add_months(F.lit(D(2024, 8, 31)), -6)).first()[0]
    assert got == D(2024, 2, 29)


def test_age_range_is_inclusive(spark, make_tables):
    chips, pets = [], []
    for i, gap in enumerate([94, 95, 105, 106], start=1):
        born = D(2025, 1, 1)
        chips.append((i, 0, f"C{i}", born + dt.timedelta(days=gap), "Sede Uno", None))
        pets.append((100 + i, 0, f"P{i}", "Felinos", None, born, "Ana", i))
    folder = make_tables(microchip=chips, mascota=pets, veterinaria_cat=SITES, especie=SPECIES)
    rows = reports.implanted_in_age_range(spark, folder).collect()
    assert sorted(r.dias_diferencia for r in rows) == [95, 105]


def test_daily_first_implants_filters_then_numbers(spark, make_tables):
    chips, pets = [], []
    # six qualifying chips on one date; the lowest five ids stay
    for cid in [16, 11, 15, 12, 14, 13]:
        chips.append((cid, 0, f"C{cid}", days_ago(3), "Sede Uno", None))
        pets.append((cid + 100, 0, "P", "Felinos", None, days_ago(400), "Ana", cid))
    chips += [(1, 0, "C1", days_ago(10), "Sede Uno", None),
              (2, 0, "C2", days_ago(11), "Sede Uno", None),
              (3, 0, "C3", days_ago(5), "Sede Uno", None),
              (4, 0, "C4", days_ago(5), "Sede Uno", None)]
    pets += [(201, 0, "P", "Felinos", None, days_ago(400), "Ana", 1),
             (202, 0, "P", "Felinos", None, days_ago(400), "Ana", 2),
             (203, 0, "P", "Felinos", None, days_ago(59), "Ana", 3),
             (204, 0, "P", "Felinos", None, days_ago(60), "Ana", 4)]
    folder = make_tables(microchip=chips, mascota=pets)
    rows = views.daily_first_implants(spark, folder).collect()
    ids = [r.id for r in rows]
    assert ids == [11, 12, 13, 14, 15, 4, 1]
    assert [r.rn_por_dia for r in rows][:5] == [1, 2, 3, 4, 5]
    assert rows[-1].dias_desde_implantacion == 10


def test_owner_rollup_groups_spellings_in_pet_id_order(spark, make_tables):
    pets = [(2, 0, "Luna", "Felinos", None, None, "ines", None),
            (1, 0, "Toby", "Caninos", None, None, "Inés", None),
            (3, 0, "Solo", "Caninos", None, None, "Otro", None)]
    folder = make_tables(mascota=pets)
    rows = views.owner_rollup(spark, folder).collect()
    assert [(r.duenio, r.total_mascotas, r.nombres_mascotas, r.especies) for r in rows] == [
        ("Inés", 2, "Toby, Luna", "Caninos, Felinos")]
    assert views.owner_rollup(spark, folder, more_than=2).count() == 0


def test_owner_rollup_lists_a_hot_owner_whole(spark):
    rows = [(i, "hot" if i % 3 else f"o{i}", None if 640 <= i < 768 else f"n{i}") for i in range(1, 3001)]
    df = spark.createDataFrame(rows, "id long, k string, nombre string")
    got = rollup_with_lists(df, "k", "id", "k", "label", "n", {"nombre": "lista"}, ", ", chunk=64)
    hot = got.where("k = 'hot'").first()
    assert (hot.label, hot.n) == ("hot", 2000)
    assert hot.lista == ", ".join(name for _, key, name in rows if key == "hot" and name)


def test_multi_pet_owners_and_initials(spark, make_tables):
    pets = [(1, 0, "Ñandú", "Aves", None, None, "Refugio", None),
            (2, 0, "nube", "Aves", None, None, "refugio ", None),
            (3, 0, "Kira", "Felinos", None, None, "REFUGIO", None),
            (4, 0, "kiwi", "Felinos", None, None, "Ana", None)]
    folder = make_tables(mascota=pets)
    owners = reports.multi_pet_owners(spark, folder).collect()
    assert [(r.duenio, r.mascotas) for r in owners] == [("REFUGIO", 3)]
    n = reports.name_initial_count(spark, folder, letter="n").collect()
    assert [(r.letra_inicial, r.total_mascotas) for r in n] == [("N", 2)]
    assert reports.name_initial_count(spark, folder, letter="A").count() == 0
    assert {r.letra_inicial for r in reports.name_initials_count(spark, folder, "KN").collect()} == {"K", "N"}


@pytest.fixture
def intake_folder(make_tables):
    chips = [(1, 0, "CHIP-X-0001", D(2026, 1, 1), "Sede Uno", None)]
    chip_rows = [
        (1, 0, "chip-x-0001", None, None, None, TS(2026, 12, 1, 1)),     # existing, lower case
        (2, 0, "NEW-1", None, None, None, TS(2026, 12, 1, 2)),
        (3, 0, "new-1 ", None, None, None, TS(2026, 12, 1, 3)),          # clashes with fila 2
        (4, 2, "NEW-2", None, None, None, TS(2026, 12, 1, 4)),           # flag 2
        (5, None, "NEW-3", None, None, None, TS(2026, 12, 1, 5)),        # null flag
        (6, 0, "X" * 26, None, None, None, TS(2026, 12, 1, 6)),          # 26 characters
        (7, 0, "NEW-4", AS_OF, None, None, TS(2026, 12, 1, 7)),
        (8, 0, "NEW-5", AS_OF + dt.timedelta(days=1), None, None, TS(2026, 12, 1, 8)),
        (9, 0, None, None, None, None, TS(2026, 12, 1, 9)),
        (7, 0, "NEW-4", AS_OF, None, None, TS(2026, 12, 1, 7)),          # delivered twice
    ]
    pets = [(10, 0, "Reg", "Felinos", None, None, "Ana", 1)]
    pet_rows = [
        (1, 0, "A", "Felinos", None, None, "Ana", None, TS(2026, 12, 1, 1)),
        (2, 2, "B", "Felinos", None, None, "Ana", None, TS(2026, 12, 1, 2)),   # flag 2 on a pet
        (3, 0, "C", "Felinos", None, None, None, None, TS(2026, 12, 1, 3)),   # null owner
        (4, 0, "D", "Felinos", None, None, "Ana", 1, TS(2026, 12, 1, 4)),     # chip already linked
        (5, 0, "E", "Felinos", None, None, "Ana", 77, TS(2026, 12, 1, 5)),    # chip nowhere
        (6, 0, "F", "Felinos", None, AS_OF + dt.timedelta(days=1), "Ana", None, TS(2026, 12, 1, 6)),
    ]
    return make_tables(microchip=chips, mascota=pets, chip_intake=chip_rows, pet_intake=pet_rows)


def test_intake_checks(spark, intake_folder):
    codes = {(r.fila, r.choque) for r in integrity.check_code_unique(spark, intake_folder).collect()}
    assert codes == {(1, "existing"), (3, "batch")}
    flags = [(r.fila, r.eliminado) for r in integrity.check_flag_domain(spark, intake_folder).collect()]
    assert flags == [(4, 2)]
    lengths = [(r.tabla, r.fila, r.columna, r.largo)
               for r in integrity.check_text_lengths(spark, intake_folder).collect()]
    assert lengths == [("chip_intake", 6, "codigo", 26)]
    future = {(r.tabla, r.fila) for r in integrity.check_dates_not_future(spark, intake_folder).collect()}
    assert future == {("chip_intake", 8), ("pet_intake", 6)}
    required = {(r.tabla, r.fila, r.columna)
                for r in integrity.check_required_values(spark, intake_folder).collect()}
    assert required == {("chip_intake", 5, "eliminado"), ("chip_intake", 9, "codigo"),
                        ("pet_intake", 3, "duenio")}
    links = [(r.fila, r.choque) for r in integrity.check_chip_link_unique(spark, intake_folder).collect()]
    assert links == [(4, "existing")]
    missing = [r.fila for r in integrity.check_chip_link_exists(spark, intake_folder).collect()]
    assert missing == [5]
    repeated = [(r.tabla, r.fila, r.copias, r.distintas)
                for r in integrity.intake_repeated_rows(spark, intake_folder).collect()]
    assert repeated == [("chip_intake", 7, 2, 1)]


def test_chip_intake_load_accounts_for_every_row(spark, intake_folder):
    accepted = intake.chip_intake_load(spark, intake_folder).orderBy("fila").collect()
    assert [(r.fila, r.id) for r in accepted] == [(2, 2), (7, 3)]
    again = intake.chip_intake_load(spark, intake_folder)
    assert again.count() == 2
    with pytest.raises(intake.RejectedBatch):
        intake.chip_intake_load(spark, intake_folder, strict=True)


def test_pet_intake_load(spark, intake_folder):
    accepted = intake.pet_intake_load(spark, intake_folder).orderBy("fila").collect()
    assert [(r.fila, r.id) for r in accepted] == [(1, 11), (2, 12)]


def test_pet_link_clash_within_batch(spark, make_tables):
    chips = [(5, 0, "C5", None, None, None)]
    pet_rows = [(1, 0, "A", "Felinos", None, None, "Ana", None, TS(2026, 12, 1)),
                (2, 0, "B", "Felinos", None, None, "Ana", None, TS(2026, 12, 1)),
                (3, 0, "C", "Felinos", None, None, "Ana", 5, TS(2026, 12, 1)),
                (4, 0, "D", "Felinos", None, None, "Ana", 5, TS(2026, 12, 1))]
    folder = make_tables(microchip=chips, pet_intake=pet_rows)
    clashes = [(r.fila, r.choque) for r in integrity.check_chip_link_unique(spark, folder).collect()]
    assert clashes == [(4, "batch")]


def test_registry_audit_rules(spark, make_tables):
    chips = [(1, 2, "CHIP-1", AS_OF + dt.timedelta(days=1), None, None),
             (2, 0, "chip-1", None, None, None)]
    pets = [(1, 2, "P", "Felinos", None, None, "Ana", 1),
            (2, 0, "Q", "Felinos", None, None, "Ana", 1),
            (3, 0, "R", "Felinos", None, None, "Ana", 99)]
    folder = make_tables(microchip=chips, mascota=pets)
    got = {(r.tabla, r.id, r.columna, r.regla, r.error_code)
           for r in integrity.registry_integrity_audit(spark, folder).collect()}
    assert got == {("microchip", 1, "eliminado", integrity.RULE_DOMAIN, 3819),
                   ("microchip", 1, "fecha_implantacion", integrity.RULE_NOT_FUTURE, 1644),
                   ("microchip", 2, "codigo", integrity.RULE_UNIQUE, 1062),
                   ("mascota", 2, "microchip_id", integrity.RULE_UNIQUE, 1062),
                   ("mascota", 3, "microchip_id", integrity.RULE_PARENT, 1452)}


def test_change_merge_latest_wins_and_late_changes_do_not_override(spark, make_tables):
    chips = [(1, 0, "C1", None, "Sede Uno", "nota"), (2, 0, "C2", None, "Sede Dos", None)]
    feed = [(1, 1, "veterinaria", "Sede Tres", TS(2026, 5, 2)),
            (2, 1, "veterinaria", "Sede Cuatro", TS(2026, 5, 1)),      # late and older
            (3, 1, "observaciones", None, TS(2026, 5, 1)),             # clears the note
            (4, 2, "observaciones", "a", TS(2026, 6, 1)),
            (5, 2, "observaciones", "b", TS(2026, 6, 1)),              # tie: higher id wins
            (6, 2, "veterinaria", "x" * 121, TS(2026, 7, 1)),           # too long
            (7, 9, "veterinaria", "Sede Uno", TS(2026, 7, 1)),          # unknown chip
            (5, 2, "observaciones", "b", TS(2026, 6, 1))]               # delivered twice
    folder = make_tables(microchip=chips, chip_changes=feed)
    snap = {r.id: (r.veterinaria, r.observaciones)
            for r in changes.chip_change_upsert(spark, folder).collect()}
    assert snap == {1: ("Sede Tres", None), 2: ("Sede Dos", "b")}
    diff = {(r.id, r.columna, r.antes, r.despues) for r in changes.snapshot_diff(spark, folder).collect()}
    assert diff == {(1, "veterinaria", "Sede Uno", "Sede Tres"), (1, "observaciones", "nota", None),
                    (2, "observaciones", None, "b")}
    ties = changes.change_feed_ties(spark, folder).collect()
    assert [(r.microchip_id, r.cambios, r.valores, r.ganador) for r in ties] == [(2, 2, 2, 5)]
    history = {r.change_id: r.hasta for r in changes.chip_value_history(spark, folder).collect()}
    assert history[2] == TS(2026, 5, 2) and history[1] is None


def test_annotation_prefixes_newest_first(spark, make_tables):
    chips = [(1, 0, "C1", None, None, None), (2, 0, "C2", None, None, "x" * 250),
             (3, 0, "C3", None, None, "old")]
    # rows: id, etiqueta, microchip_id, intento, error_code, inicio
    tries = [(1, "demo", 1, 1, None, TS(2026, 1, 1)),
             (2, "job", 2, 1, None, TS(2026, 1, 2)),          # would exceed 255: skipped
             (3, "b", 3, 1, None, TS(2026, 1, 1)),
             (4, "c", 3, 1, 1213, TS(2026, 1, 2)),            # failed: rolled back
             (5, "c", 3, 2, None, TS(2026, 1, 3)),
             (6, None, 3, 1, None, TS(2026, 1, 4)),           # null label clears
             (7, "d", 3, 1, None, TS(2026, 1, 5)),
             (8, "z", 99, 1, None, TS(2026, 1, 5))]           # unknown chip
    folder = make_tables(microchip=chips, chip_attempts=tries)
    notes = {r.id: r.observaciones
             for r in attempts.chip_annotation_apply(spark, folder).collect()}
    assert notes == {1: "[demo T1] ", 2: "x" * 250, 3: "[d T1] "}


def test_annotation_of_a_chip_with_most_attempts(spark, make_tables):
    """Labels of mixed lengths, so that short prefixes still fit after long ones do not."""
    labels = ["abc" * 11, "mid label", "", "s", "x" * 90]
    tries = [(i, labels[i * i % 5], 1 if i % 3 else 2, 1 + i % 3, None, TS(2026, 1, 1 + i // 50, i % 24))
             for i in range(1, 400)]
    tries.append((400, None, 2, 1, None, TS(2026, 1, 1, 5)))  # clears part of the way
    notes = {1: "kept", 2: None}
    for i, label, chip, number, _, _ in sorted(tries, key=lambda r: (r[5], r[0])):
        longer = None if label is None else f"[{label} T{number}] {notes[chip] or ''}"
        if longer is None or len(longer) <= 255:
            notes[chip] = longer
    folder = make_tables(microchip=[(1, 0, "C1", None, None, "kept"), (2, 0, "C2", None, None, "gone")],
                         chip_attempts=tries)
    assert {r.id: r.observaciones for r in attempts.chip_annotation_apply(spark, folder).collect()} == notes


def test_running_sum_joins_blocks(spark):
    rows = numbering.running_sum(spark.range(1, 101), "id", "id", "total", block=7).collect()
    assert {r.id: r.total for r in rows} == {i: i * (i + 1) // 2 for i in range(1, 101)}


def test_clustered_write_splits_a_hot_combination(spark, scratch):
    rows = spark.range(3000).select(F.col("id").alias("chip_id"), F.lit("2026-01-01").cast("date").alias("mes"),
                                    F.lit("one site").alias("veterinaria"), F.lit("perro").alias("especie"))
    maintenance.write_clustered(rows, f"{scratch}/hot-combination", partitions=4)
    assert len(spark.read.parquet(f"{scratch}/hot-combination").inputFiles()) == 4


def test_attempt_requests_and_outcomes(spark, make_tables):
    tries = [(1, "l", 1, 1, 1213, TS(2026, 1, 1)), (2, "l", 1, 2, 1205, TS(2026, 1, 1, 1)),
             (3, "l", 1, 3, None, TS(2026, 1, 1, 2)), (4, "l", 1, 1, 1213, TS(2026, 1, 2)),
             (5, None, 1, 2, None, TS(2026, 1, 3)), (5, None, 1, 2, None, TS(2026, 1, 3))]
    folder = make_tables(chip_attempts=tries)
    reqs = {(r.first_id, r.intentos, r.resultado)
            for r in attempts.attempt_requests(spark, folder).collect()}
    assert reqs == {(1, 3, "OK"), (4, 1, "1213"), (5, 1, "OK")}
    log = attempts.attempt_audit_log(spark, folder).orderBy("id").collect()
    assert [r.id for r in log] == list(range(1, 11))
    assert (log[0].error_msg, log[0].detalle) == ("BEGIN", "chip=1")
    assert log[1].detalle == "deadlock"
    tail = attempts.audit_tail(spark, folder, k=3).collect()
    assert [r.id for r in tail] == [10, 9, 8]
    label = {r.etiqueta: (r.intentos, r.ok, r.deadlocks, r.timeouts, r.reintentos)
             for r in attempts.retry_outcome_by_label(spark, folder).collect()}
    assert label == {"l": (4, 1, 2, 1, 2), None: (1, 1, 0, 0, 1)}


def test_benchmark_median_and_rounding(spark, make_tables):
    runs = [(1, 1, "Q1", "base", 1, 900, TS(2026, 1, 1)), (2, 1, "Q1", "BASE", 2, 1005, TS(2026, 1, 2)),
            (3, 1, "Q1", "BASE", 3, 5000, TS(2026, 1, 3)), (3, 1, "Q1", "BASE", 3, 5000, TS(2026, 1, 3)),
            (4, 2, "Q1", "FORCE", 1, 1001, TS(2026, 1, 1)), (5, 2, "Q1", "FORCE", 2, 1002, TS(2026, 1, 1)),
            (6, 2, "Q1", "FORCE", 3, None, TS(2026, 1, 1))]
    folder = make_tables(timing_runs=runs)
    rows = {r.variant: r for r in benchmark.benchmark_run_summary(spark, folder).collect()}
    assert rows["BASE"].median_us == 1005.0 and str(rows["BASE"].median_ms) == "1.01"
    assert rows["FORCE"].median_us == 1001.5 and str(rows["FORCE"].median_ms) == "1.00"
    assert rows["FORCE"].n_runs == 2 and rows["FORCE"].run3_us is None
    cmp = {r.variant: r.vs_base for r in benchmark.benchmark_variant_comparison(spark, folder).collect()}
    assert cmp["BASE"] == 1.0 and abs(cmp["FORCE"] - 1001.5 / 1005) < 1e-12


def test_referential_actions(spark, make_tables):
    chips = [(1, 1, "C1", None, None, None), (2, 0, "C2", None, None, None)]
    pets = [(10, 1, "P", "Felinos", None, None, "Ana", 1), (11, 0, "Q", "Felinos", None, None, "Ana", 2),
            (12, 0, "R", "Felinos", None, None, "Ana", None)]
    breeds = [(1, 1, "Mestizo"), (2, 2, "Mestizo"), (3, 2, "Siames")]
    folder = make_tables(microchip=chips, mascota=pets, especie=SPECIES, raza=breeds)
    purged = {r.id: r.microchip_id for r in maintenance.purge_deleted_chips(spark, folder).collect()}
    assert purged == {10: None, 11: 2, 12: None}
    left = sorted(r.id for r in maintenance.delete_species_cascade(spark, folder, species_id=2).collect())
    assert left == [1]
    mapping = spark.createDataFrame([(1, 100)], "old_id long, new_id long")
    remapped = {r.id: r.microchip_id
                for r in maintenance.cascade_chip_id_remap(spark, folder, mapping).collect()}
    assert remapped == {10: 100, 11: 2, 12: None}
    with pytest.raises(maintenance.InvalidMapping):
        maintenance.cascade_chip_id_remap(
            spark, folder, spark.createDataFrame([(1, 2)], "old_id long, new_id long"))
    with pytest.raises(maintenance.InvalidMapping):
        maintenance.cascade_chip_id_remap(
            spark, folder, spark.createDataFrame([(1, 5), (2, 5)], "old_id long, new_id long"))


def test_month_window_uses_the_clamped_cutoff(spark, make_tables):
    chips = [(1, 0, "C1", D(2024, 2, 28), "Sede Uno", None),
             (2, 0, "C2", D(2024, 2, 29), "Sede Uno", None),
             (3, 0, "C3", D(2024, 9, 15), "Sede Uno", None)]     # after as_of: no upper bound
    pets = [(10 + i, 0, "P", "Felinos", None, None, "Ana", i) for i in (1, 2, 3)]
    folder = make_tables(microchip=chips, mascota=pets, especie=SPECIES)
    rows = views.recent_months_detail(spark, folder, months=6, as_of=D(2024, 8, 31)).collect()
    assert [r.codigo for r in rows] == ["C3", "C2"]
    assert rows[1].dias_desde_implantacion == (D(2024, 8, 31) - D(2024, 2, 29)).days
    count = reports.species_count(spark, folder, species=2, months=6, as_of=D(2024, 8, 31))
    assert [tuple(r) for r in count.collect()] == [(2,)]
    none = reports.species_count(spark, folder, species=1, months=6, as_of=D(2024, 8, 31))
    assert [tuple(r) for r in none.collect()] == [(0,)]


def test_changes_one_gap_apart_are_two_sessions(spark):
    from chipreg.streaming.aggregates import sessionize

    at = lambda minute, micro=0: dt.datetime(2026, 1, 1, 8, minute, 0, micro)
    rows = [(1, 7, at(0)), (2, 7, at(10)), (3, 7, at(19, 999999)), (3, 7, at(19, 999999))]
    feed = spark.createDataFrame(rows, "change_id long, microchip_id long, cambiado_en timestamp")
    got = sessionize(feed).orderBy("sesion_inicio").selectExpr("sesion_fin - sesion_inicio = INTERVAL 10 MINUTES", "cambios").collect()
    assert [tuple(r) for r in got] == [(True, 1), (False, 2)]


def test_empty_inputs_give_empty_results(spark, make_tables):
    from chipreg.plans import benchmark, generate
    from chipreg.streaming import loads

    folder = make_tables()
    assert benchmark.benchmark_run_summary(spark, folder).count() == 0
    assert loads.attempt_stream_audit_log(spark, folder).count() == 0
    with pytest.raises(generate.EmptyCatalog):
        generate.generate_pets_for_batch(spark, folder)
