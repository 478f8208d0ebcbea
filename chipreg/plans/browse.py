"""Looking through the registry: pages of the chip list, search by any mix of
traits, and how soon owners return to a site."""

from __future__ import annotations

import datetime as dt
import json
import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chipreg.functions.text import fold, fold_literal
from chipreg.operators.registry import attach_catalog_id, link_pets
from chipreg.operators.selection import medians, page
from chipreg.sources.tables import Tables, is_dir
from chipreg.sources.warehouse import job_dir, write_table


def chip_list_page(spark: SparkSession, base_dir: str, skip: int | None = None, size: int = 50) -> DataFrame:
    """One page of all chips by implant date (without a date first), then id.

    ``skip`` chips come before the page, by default half of them. The page is found
    by counting, so a deep one costs no more than the first."""
    chips = Tables(spark, base_dir).microchip.select("id", "codigo", "fecha_implantacion", "veterinaria")
    days = F.coalesce(F.unix_date("fecha_implantacion"), F.lit(-2**31)).cast("long")
    found = page(chips.withColumn("_day", days), ["_day", "id"], chips.count() // 2 if skip is None else skip, size, "posicion")
    return found.select("posicion", "id", "codigo", "fecha_implantacion", "veterinaria")


CHIP_LIST_PAGE_SQL = """
SELECT row_number() OVER (ORDER BY fecha_implantacion NULLS FIRST, id) AS posicion, id, codigo, fecha_implantacion, veterinaria
FROM microchip
QUALIFY posicion > (SELECT count(*) // 2 FROM microchip) AND posicion <= (SELECT count(*) // 2 FROM microchip) + 50
"""


def visit_return_intervals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per site: the visits after which the owner came back on a later day, to any
    site, and the exact median of the days between.

    An owner's visits are counted per day and site first, so even an owner with a
    tenth of all visits has only as many rows as the calendar has days."""
    t = Tables(spark, base_dir)
    days = t.visitas.where("fecha is not null").groupBy(
        fold("duenio").alias("_owner"), "fecha", fold("veterinaria").alias("_site")).agg(F.count("*").alias("n"))
    later = Window.partitionBy("_owner").orderBy(F.unix_date("fecha")).rangeBetween(1, Window.unboundedFollowing)
    returns = days.withColumn("dias", F.datediff(F.min("fecha").over(later), "fecha")).where("dias is not null")
    counts = attach_catalog_id(returns, "_site", t.veterinaria_cat, "sede_id").groupBy("sede_id", "dias").agg(F.sum("n").alias("n"))
    counts = write_table(counts, f"{job_dir(spark, 'visit_return_intervals', base_dir)}/intervalos")
    middle = medians(counts, ["sede_id"], "dias", "mediana_dias", weight="n").withColumnRenamed("sede_id", "_sede")
    visits = counts.groupBy("sede_id").agg(F.sum("n").alias("visitas"))
    return visits.join(middle, F.col("sede_id").eqNullSafe(F.col("_sede"))).select("sede_id", "visitas", "mediana_dias")


VISIT_RETURN_INTERVALS_SQL = """
WITH v AS (SELECT lower(strip_accents(rtrim(duenio, ' '))) AS k, fecha, veterinaria FROM visitas WHERE fecha IS NOT NULL),
d AS (SELECT k, fecha, lead(fecha) OVER (PARTITION BY k ORDER BY fecha) AS despues FROM (SELECT DISTINCT k, fecha FROM v))
SELECT c.id AS sede_id, count(*) AS visitas, CAST(median(date_diff('day', v.fecha, d.despues)) AS DOUBLE) AS mediana_dias
FROM v JOIN d ON d.k = v.k AND d.fecha = v.fecha AND d.despues IS NOT NULL
LEFT JOIN veterinaria_cat c ON lower(strip_accents(rtrim(c.nombre, ' '))) = lower(strip_accents(rtrim(v.veterinaria, ' ')))
GROUP BY c.id
"""


#: Traits by which the search layout is ordered. Each in turn halves the rows again.
TRAITS = ("fecha_implantacion", "veterinaria", "especie", "fecha_nacimiento")
DATES = ("fecha_implantacion", "fecha_nacimiento")
#: Rows that a cell of the layout should hold, and bounds on how often the rows are halved.
CELL_ROWS, LEAST_HALVINGS, MOST_HALVINGS = 1_000_000, 4, 16
#: Different spellings of a site or species that get a place of their own; rarer ones share places.
COMMON_VALUES = 64
SEARCH_COLUMNS = ("pet_id", "chip_id", "codigo", "nombre", "especie", "raza", "fecha_nacimiento", "duenio", "fecha_implantacion", "veterinaria")


class Layout:
    """Numbers cells along a Z-order curve through the four traits.

    A trait's rows are dealt to 2**bits places: dates by quantiles, texts by
    frequency. The bits of all places, taken in turn, make the number of the cell.
    """

    def __init__(self, turns: list[str], marks: dict[str, list]):
        self.turns, self.marks = turns, marks

    @classmethod
    def of(cls, rows: DataFrame) -> Layout:
        halvings = min(MOST_HALVINGS, max(LEAST_HALVINGS, math.ceil(math.log2(max(rows.count(), 1) / CELL_ROWS))))
        turns = [TRAITS[i % len(TRAITS)] for i in range(halvings)]
        marks = {}
        shares = lambda trait: [i / 2 ** turns.count(trait) for i in range(1, 2 ** turns.count(trait))]
        quantiles = rows.agg(*[F.percentile_approx(F.unix_date(c), shares(c), 10_000).alias(c) for c in DATES]).first()
        for trait in TRAITS:
            if trait in DATES:
                marks[trait] = list(quantiles[trait] or [])
            else:
                common = rows.groupBy(fold(trait).alias("v")).count().where("v is not null").orderBy(F.desc("count"), "v").limit(COMMON_VALUES)
                marks[trait] = [r.v for r in common.collect()]
        return cls(turns, marks)

    def place(self, trait: str, value: Column, spread: Column) -> Column:
        """The place of a trait's value; nulls meet no search and go where ``spread`` says."""
        places = 2 ** self.turns.count(trait)
        if trait in DATES:
            found = sum((F.when(F.unix_date(value) > mark, 1).otherwise(0) for mark in self.marks[trait]), F.lit(0))
        else:
            known = F.array_position(F.array(*map(F.lit, self.marks[trait])).cast("array<string>"), fold(value))
            found = F.when(known > 0, (known - 1) % places).otherwise(F.pmod(F.xxhash64(fold(value)), F.lit(places)))
        return F.when(value.isNull(), F.pmod(F.xxhash64(spread), F.lit(places))).otherwise(found).cast("int")

    def _bits(self, trait: str) -> list[tuple[int, int]]:
        """Where the bits of a trait's place stand in the place and in the cell's number."""
        spots = [len(self.turns) - 1 - i for i, turn in enumerate(self.turns) if turn == trait]
        return list(zip(range(len(spots) - 1, -1, -1), spots))

    def cell(self, spread: Column) -> Column:
        parts = []
        for trait in TRAITS:
            place = self.place(trait, F.col(trait), spread)
            parts += [F.shiftleft(F.shiftright(place, own).bitwiseAND(1), spot) for own, spot in self._bits(trait)]
        return sum(parts, F.lit(0))

    def place_in(self, trait: str, cell: Column) -> Column:
        return sum((F.shiftleft(F.shiftright(cell, spot).bitwiseAND(1), own) for own, spot in self._bits(trait)), F.lit(0))


def _linked(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return link_pets(t.mascota, t.microchip).select(*SEARCH_COLUMNS)


def _cells(spark: SparkSession, base_dir: str, layout: Layout) -> DataFrame:
    return _linked(spark, base_dir).withColumn("celda", layout.cell(F.col("pet_id")))


def search_layout(spark: SparkSession, base_dir: str) -> str:
    """The folder of the linked pets laid out for searches; written once for each state of the tables."""
    t = Tables(spark, base_dir)
    state = [tuple(df.agg(F.count("*"), F.max("_metadata.file_modification_time")).first()) for df in (t.mascota, t.microchip)]
    out = job_dir(spark, "registry_search", base_dir, state)
    if not is_dir(spark, f"{out}/curva"):
        layout = Layout.of(_linked(spark, base_dir))
        (_cells(spark, base_dir, layout).repartitionByRange("celda", "pet_id").sortWithinPartitions("celda", "fecha_implantacion")
         .write.mode("overwrite").partitionBy("celda").parquet(f"{out}/mascotas"))
        # Written last: without it the layout does not count as complete.
        curve = json.dumps({"turns": layout.turns, "marks": layout.marks})
        write_table(spark.range(1).select(F.lit(curve).alias("curva")), f"{out}/curva")
    return out


def registry_search(spark: SparkSession, base_dir: str, implanted_from: dt.date | None = None, implanted_to: dt.date | None = None,
                    site: str | None = None, species: str | None = "Felinos", born_from: dt.date | None = dt.date(2024, 2, 1),
                    born_to: dt.date | None = dt.date(2024, 2, 29)) -> DataFrame:
    """Linked pets that meet every given trait; None leaves a trait open.

    Dates include both ends; texts compare ignoring case, accents and trailing
    spaces. Only the cells in which such pets can lie are read."""
    out = search_layout(spark, base_dir)
    layout = Layout(**json.loads(spark.read.parquet(f"{out}/curva").first()[0]))
    found = spark.read.schema(_cells(spark, base_dir, layout).schema).parquet(f"{out}/mascotas")
    place = lambda trait, value: layout.place(trait, value, F.lit(0))
    for trait, low, high in (("fecha_implantacion", implanted_from, implanted_to), ("fecha_nacimiento", born_from, born_to)):
        for end, meets in ((low, Column.__ge__), (high, Column.__le__)):
            if end is not None:
                found = found.where(meets(F.col(trait), F.lit(end)) & meets(layout.place_in(trait, F.col("celda")), place(trait, F.lit(end).cast("date"))))
    for trait, text in (("veterinaria", site), ("especie", species)):
        if text is not None:
            found = found.where((fold(trait) == fold_literal(text)) & (layout.place_in(trait, F.col("celda")) == place(trait, F.lit(text))))
    return found.select(*SEARCH_COLUMNS)


REGISTRY_SEARCH_SQL = """
SELECT m.id AS pet_id, c.id AS chip_id, c.codigo, m.nombre, m.especie, m.raza, m.fecha_nacimiento, m.duenio,
       c.fecha_implantacion, c.veterinaria
FROM mascota m JOIN microchip c ON m.microchip_id = c.id
WHERE lower(strip_accents(rtrim(m.especie, ' '))) = 'felinos' AND m.fecha_nacimiento BETWEEN DATE '2024-02-01' AND DATE '2024-02-29'
"""
