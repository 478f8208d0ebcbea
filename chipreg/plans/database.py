"""The registry as a lasting database: tables and views that every session can query.

Pets and chips are stored in equally many buckets by the chip's id, so reports
link the two without moving a row of either table. Columns that an insert
leaves out take their defaults from the catalog. Views are stored as queries
over the tables and show rows added later.

Every run writes new data files below a folder of its own, and only then points
the tables at them. If that fails, they are pointed back. The definitions are
kept with the data: where the catalog itself forgets them when the application
ends, :func:`open_database` restores them.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chipreg.functions.dates import as_date
from chipreg.functions.text import fold_sql
from chipreg.plans.attempts import attempt_audit_log
from chipreg.plans.benchmark import benchmark_run_summary
from chipreg.plans.refresh import refreshed
from chipreg.sources.tables import Tables
from chipreg.sources.warehouse import job_dir, publish_folder, published_folder, write_table

CATALOGS = ("especie", "raza", "veterinaria_cat", "cat_nombre_mascota", "cat_nombre")
#: What an insert that leaves out the column stores.
DEFAULTS = {"eliminado": "0", "ts": "current_timestamp()", "measured_at": "current_timestamp()"}
#: The column whose hash places a row in a bucket.
BUCKET_KEYS = {"microchip": "id", "mascota": "microchip_id"}
BUCKET_ROWS, MOST_BUCKETS = 1_000_000, 100_000
#: Marks tables and views made here; others of the same name are never replaced.
OWNER = "chipreg.published"


class NameTaken(ValueError):
    """Raised when the database holds a table or view of that name that was not published here."""


class Definition(NamedTuple):
    """A table's or view's name, kind and the statement that creates it, with ``{name}`` for its full name."""

    objeto: str
    tipo: str
    sentencia: str


_DETAIL = """c.codigo, c.fecha_implantacion, c.veterinaria, c.observaciones, m.nombre AS mascota_nombre,
       m.especie, m.raza, m.fecha_nacimiento, m.duenio, datediff({as_of}, c.fecha_implantacion) AS dias_desde_implantacion
FROM {db}.mascota m JOIN {db}.microchip c ON m.microchip_id = c.id"""

#: Rows of an owner that one task lists; the pieces are then joined in order.
_PIECE = 65536

VIEWS = {
    "v_raza_con_especie": """
SELECT r.id AS id_raza, e.id AS id_especie, e.nombre AS especie_txt, r.nombre AS raza_txt
FROM {db}.raza r JOIN {db}.especie e ON r.especie_id = e.id""",
    "v_mascotas_con_chips_10d_y_reservas": f"""
SELECT {_DETAIL}
WHERE c.fecha_implantacion >= date_sub({{as_of}}, 10)
ORDER BY c.fecha_implantacion DESC, c.codigo""",
    "v_mascotas_chips_10d_5reg": f"""
SELECT * FROM (
  SELECT c.id, row_number() OVER (PARTITION BY c.fecha_implantacion ORDER BY c.id) AS rn_por_dia, {_DETAIL}
  WHERE c.fecha_implantacion BETWEEN date_sub({{as_of}}, 10) AND {{as_of}} AND m.fecha_nacimiento <= date_sub({{as_of}}, 60)
) WHERE rn_por_dia <= 5
ORDER BY fecha_implantacion DESC, id""",
    "v_mascotas_y_chips_ultimos_seis_meses": f"""
SELECT {_DETAIL}
WHERE c.fecha_implantacion >= add_months({{as_of}}, -6)
ORDER BY c.fecha_implantacion DESC, c.codigo""",
    "v_duenios_varias_mascotas": f"""
SELECT min(duenio) AS duenio, sum(mascotas) AS total_mascotas,
       array_join(transform(array_sort(collect_list(struct(parte, nombres))), p -> p.nombres), ', ') AS nombres_mascotas,
       array_join(transform(array_sort(collect_list(struct(parte, especies))), p -> p.especies), ', ') AS especies
FROM (
  SELECT clave, parte, duenio, mascotas, array_join(filas.nombre, ', ') AS nombres, array_join(filas.especie, ', ') AS especies
  FROM (
    SELECT clave, parte, min(duenio) AS duenio, count(*) AS mascotas, array_sort(collect_list(struct(id, nombre, especie))) AS filas
    FROM (SELECT {{duenio}} AS clave, id DIV {_PIECE} AS parte, duenio, id, nombre, especie FROM {{db}}.mascota)
    GROUP BY clave, parte
  )
)
GROUP BY clave HAVING sum(mascotas) > 1
ORDER BY total_mascotas DESC, duenio""",
    "v_mascota_segura": """
SELECT id, nombre AS nombre_mascota, especie, raza, fecha_nacimiento FROM {db}.mascota""",
    "v_microchip_segura": """
SELECT id, concat(left(codigo, 5), '****') AS codigo_oculto, fecha_implantacion, veterinaria FROM {db}.microchip""",
}


def _view(database: str, name: str, as_of: dt.date) -> Definition:
    query = VIEWS[name].format(db=f"`{database}`", as_of=f"DATE '{as_of}'", duenio=fold_sql("duenio"))
    return Definition(name, "view", f"CREATE VIEW {{name}} TBLPROPERTIES ('{OWNER}' = 'true') AS {query}")


def _table(df: DataFrame, name: str, folder: str, buckets: int) -> Definition:
    columns = ", ".join(
        f"`{f.name}` {f.dataType.simpleString()}" + (f" DEFAULT {DEFAULTS[f.name]}" if f.name in DEFAULTS else "")
        for f in df.schema.fields)
    key = BUCKET_KEYS.get(name)
    layout = f"CLUSTERED BY ({key}) SORTED BY ({key}) INTO {buckets} BUCKETS" if key else ""
    place = f"{folder}/{name}".replace("\\", "\\\\").replace("'", "\\'")
    return Definition(name, "table", f"CREATE TABLE {{name}} ({columns}) USING parquet {layout} LOCATION '{place}' TBLPROPERTIES ('{OWNER}' = 'true')")


def _fill(df: DataFrame, database: str, table: Definition, buckets: int) -> None:
    """Writes the table's files through a passing catalog entry, one file for each bucket.

    Pets without a chip belong to one bucket; they are spread by their own id, so
    that no task writes them all."""
    if table.objeto in BUCKET_KEYS:
        df = df.repartition(buckets, F.coalesce(BUCKET_KEYS[table.objeto], "id"))
    passing = f"`{database}`.`{table.objeto}_{uuid.uuid4().hex}`"
    df.sparkSession.sql(table.sentencia.replace("{name}", passing))
    try:
        df.write.insertInto(passing)
    finally:
        df.sparkSession.sql(f"DROP TABLE {passing}")  # the files stay: the table names their place itself


def _present(spark: SparkSession, database: str, names: list[str]) -> dict[str, str]:
    """Those of the names that the database holds, and whether each is a table or a view."""
    present = {row.name: row.tableType for row in spark.catalog.listTables(database) if row.name in names and not row.isTemporary}
    for name in present:
        if OWNER not in {row.key for row in spark.sql(f"SHOW TBLPROPERTIES `{database}`.`{name}`").collect()}:
            raise NameTaken(f"{database}.{name} exists and was not published here")
    return present


def _attach(spark: SparkSession, database: str, definitions: list[Definition]) -> None:
    """Points the database's tables and views at the given definitions, tables first."""
    present = _present(spark, database, [d.objeto for d in definitions])
    for objeto, _, sentencia in sorted(definitions, key=lambda d: d.tipo):
        name = f"`{database}`.`{objeto}`"
        if objeto in present:
            spark.sql(f"DROP {'VIEW' if present[objeto] == 'VIEW' else 'TABLE'} {name}")
        spark.sql(sentencia.replace("{name}", name))


def _definitions(spark: SparkSession, folder: str) -> list[Definition]:
    return [Definition(*row) for row in spark.read.parquet(f"{folder}/definiciones").collect()]


def _home(spark: SparkSession, database: str) -> str:
    return job_dir(spark, "registry_database", database)


def open_database(spark: SparkSession, database: str = "default") -> list[str]:
    """Restores the tables and views published last, for a catalog that does not
    outlive its application; returns their names."""
    folder = published_folder(spark, _home(spark, database))
    if folder is None:
        raise LookupError(f"nothing was published as database {database}")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    found = _definitions(spark, folder)
    _attach(spark, database, found)
    return [d.objeto for d in found]


def registry_database_publish(spark: SparkSession, base_dir: str, as_of: dt.date | str | None = None,
                              database: str = "default") -> DataFrame:
    """Applies all pending inputs and publishes the registry, its logs and its views.

    Returns ``objeto, tipo, filas`` for nine tables and seven views. Publishing
    again replaces them; the input tables stay as they are."""
    as_of = as_date(as_of)
    home = _home(spark, database)
    folder = f"{home}/{uuid.uuid4().hex}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    _present(spark, database, [*CATALOGS, *BUCKET_KEYS, "tx_log", "bench_results", *VIEWS])
    given = Tables(spark, base_dir)
    pets, chips = refreshed(spark, base_dir, as_of, f"{folder}/refresh")
    contents = {
        **{name: getattr(given, name) for name in CATALOGS},
        "microchip": chips.select(given.microchip.columns), "mascota": pets.select(given.mascota.columns),
        "tx_log": attempt_audit_log(spark, base_dir), "bench_results": benchmark_run_summary(spark, base_dir),
    }
    buckets = min(MOST_BUCKETS, max(4, given.microchip.count() // BUCKET_ROWS))
    definitions = []
    for name, df in contents.items():
        definitions.append(_table(df, name, folder, buckets))
        _fill(df, database, definitions[-1], buckets)
    definitions += [_view(database, name, as_of) for name in VIEWS]
    write_table(spark.createDataFrame(definitions, "objeto string, tipo string, sentencia string").coalesce(1), f"{folder}/definiciones")

    before = published_folder(spark, home)
    try:
        _attach(spark, database, definitions)
        publish_folder(spark, home, folder)
    except BaseException:
        if before is not None:
            _attach(spark, database, _definitions(spark, before))
        raise
    counts = [spark.table(f"`{database}`.`{d.objeto}`").agg(F.count("*").alias("filas")).select(
        F.lit(d.objeto).alias("objeto"), F.lit(d.tipo).alias("tipo"), "filas") for d in definitions]
    return reduce(DataFrame.unionByName, counts)
