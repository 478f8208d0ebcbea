"""Near-duplicate vectors by cosine, compared within cells of a spherical k-means.

Each vector lives in the cell of its nearest centre. It also visits the cells
across all borders that a link of its can reach, so no link is missed. With many
dimensions most borders are that near, and the work grows with the square of the
vectors; a short form of the vectors rules most pairs out first. Cells are
compared in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chipreg.llm.shared import connected_components, saved

#: Vectors, on average, that the centres are fitted to, and most centres.
SAMPLE_ROWS, MAX_CELLS = 40_000, 4096
#: Vectors for each centre, rows on each side of a block, and rows that are compared with the other side at once.
CELL_ROWS, BLOCK_ROWS, STEP_ROWS = 16384, 16384, 1024


def spherical_centres(vectors: np.ndarray, count: int, rounds: int = 12) -> np.ndarray:
    """Unit centres of unit vectors: each is the direction of its vectors' sum."""
    centres = vectors[np.random.default_rng(9).choice(len(vectors), min(count, len(vectors)), replace=False)]
    for _ in range(rounds):
        home = (vectors @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, home, vectors)
        size = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(size > 1e-9, sums / np.maximum(size, 1e-9), centres)
    return np.unique(centres, axis=0)


def _matrix(column) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return np.asarray(column.flatten(), float).reshape(len(column), -1)


def _units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors of length 1 in double precision; null for those without a direction."""
    for batch in batches:
        units = []
        for value in batch.column(1):
            vector = np.asarray(value.values.cast(pa.float64()).fill_null(np.nan)) if value.is_valid else np.zeros(1)
            top = np.abs(vector).max(initial=0.0)
            scaled = vector / top if 0 < top < np.inf else None
            units.append(None if scaled is None else scaled / np.linalg.norm(scaled) + 0.0)
        yield pa.record_batch({"vec_id": batch.column(0), "unit": pa.array(units, pa.list_(pa.float64()))})


def _cells(centres: np.ndarray, reach: float, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Home and visited cells of each unit vector; ``reach`` is the distance from a border up to which it is crossed.

    Of two cells, only vectors of the later one visit the other."""
    gaps = np.sqrt(np.maximum(0, 2 - 2 * centres @ centres.T))
    for batch in batches:
        near = _matrix(batch.column("unit")) @ centres.T
        home = near.argmax(axis=1)
        border = near[np.arange(len(near)), home][:, None] - near <= reach * gaps[home] + 1e-7
        row, cell = np.nonzero(border & (np.arange(len(centres)) < home[:, None]))
        visits = pa.ListArray.from_arrays(pa.array(np.searchsorted(row, np.arange(len(near) + 1)), pa.int32()), pa.array(cell))
        yield pa.record_batch({**{c: batch.column(c) for c in ("id", "weight", "unit")}, "home": pa.array(home), "visits": visits})


def _short(units: np.ndarray) -> np.ndarray:
    """A quarter of the numbers of each vector and the length of the rest: their products are never below the cosine."""
    head = units[:, : units.shape[1] // 4]
    return np.column_stack([head, np.sqrt(np.maximum(0, 1 - (head * head).sum(axis=1)))]).astype(np.float32)


def _linked_pairs(a: np.ndarray, b: np.ndarray, short_a: np.ndarray, short_b: np.ndarray, least: float) -> np.ndarray:
    """Whether the cosine of each vector of ``a`` with each of ``b`` is at least ``least``."""
    linked = short_a @ short_b.T >= np.float32(least - 1e-5)
    if np.count_nonzero(linked) > linked.size // 256:
        return a @ b.T >= least
    row, column = np.divmod(np.flatnonzero(linked), len(b))
    linked[row, column] = np.einsum("ij,ij->i", a[row], b[column]) >= least
    return linked


def _lowest(linked: np.ndarray, ids: np.ndarray, other_ids: np.ndarray) -> list[tuple]:
    """Pairs that hang every linked vector under the smallest id that it reaches."""
    rows, columns = np.flatnonzero(linked.any(axis=1)), np.flatnonzero(linked.any(axis=0))
    linked = linked[np.ix_(rows, columns)]
    low, top = ids[rows], np.iinfo(np.int64).max
    other_low = other_ids[columns]
    while len(rows):
        new = np.minimum(low, np.where(linked, other_low, top).min(axis=1))
        new_other = np.minimum(other_low, np.where(linked, new[:, None], top).min(axis=0))
        if (new == low).all() and (new_other == other_low).all():
            break
        low, other_low = new, new_other
    return [*zip(ids[rows], low), *zip(other_ids[columns], other_low)]


def block_links(home: pa.Table, others: pa.Table, least: float) -> tuple[np.ndarray, np.ndarray, list[tuple]]:
    """Links of each home vector and of each other one, by the weights of what they link to, and pairs that connect what is linked."""
    a, b = _matrix(home["unit"]), _matrix(others["unit"])
    short_a, short_b = _short(a), _short(b)
    ids, other_ids, weights, other_weights = (x[c].to_numpy() for c in ("id", "weight") for x in (home, others))
    counts, other_counts, pairs = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64), []
    for i in range(0, len(a), STEP_ROWS):
        step = slice(i, i + STEP_ROWS)
        linked = _linked_pairs(a[step], b, short_a[step], short_b, least)
        linked &= ids[step, None] != other_ids
        if linked.any():
            counts[step] = linked @ other_weights
            other_counts += weights[step] @ linked
            pairs += _lowest(linked, ids[step], other_ids)
    return counts, other_counts, pairs


def linked_vectors(vectors: DataFrame, least: float = 0.95) -> DataFrame:
    """Links and group of each vector: ``vec_id, n_links, component_id, kept``.

    Vectors whose cosine is at least ``least`` (above 0) are linked; none below it
    are. Equal vectors are compared once and counted each. A vector that is null, empty, zero or holds a null or
    non-finite number has no links. Vectors of different lengths are not linked.
    """
    units = saved(vectors.select("vec_id", "embedding").mapInArrow(_units, "vec_id long, unit array<double>"))
    sound = units.where("unit is not null")
    same = saved(sound.groupBy("unit").agg(F.min("vec_id").alias("id"), F.count("*").alias("weight")))
    parts = [_linked(same.where(F.size("unit") == size), least) for (size,) in same.select(F.size("unit")).distinct().collect()]
    result = vectors.select("vec_id")
    if not parts:
        return result.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    found = parts[0]
    for part in parts[1:]:
        found = found.unionByName(part)
    groups = sound.join(same.join(found, "id", "left"), "unit").select(
        "vec_id", (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id")
    )
    alone = units.where("unit is null").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return groups.unionByName(alone).withColumn("kept", F.col("vec_id") == F.col("component_id"))


def _linked(same: DataFrame, least: float) -> DataFrame:
    """``id, links, component`` of different unit vectors of one length that have a link."""
    count = same.count()
    part = int(min(1.0, SAMPLE_ROWS / count) * (1 << 30)) + 1
    sample = same.where(F.pmod(F.xxhash64(F.lit(9), "id"), F.lit(1 << 30)) < part).select("unit").limit(2 * SAMPLE_ROWS).toArrow()
    units = _matrix(sample["unit"]) if len(sample) else _matrix(same.limit(1).toArrow()["unit"])
    centres = spherical_centres(units, min(MAX_CELLS, count // CELL_ROWS + 1))
    # A link is no longer than this chord, so it crosses no border that is farther away.
    reach = float(np.sqrt(max(0.0, 2 - 2 * least)))
    placed = saved(same.mapInArrow(lambda b: _cells(centres, reach, b), "id long, weight long, unit array<double>, home long, visits array<long>"))
    everywhere = F.explode(F.concat(F.array("home"), "visits")).alias("cell")
    sizes = placed.select("home", everywhere).groupBy("cell").agg(F.count_if(F.col("home") == F.col("cell")).alias("homes"), F.count("*").alias("all")).where("homes > 0")
    sizes = F.broadcast(saved(sizes))
    # Each home block meets each block of all the cell's vectors.
    blocks = lambda n: F.ceil(F.col(n) / BLOCK_ROWS).cast("long")
    numbers = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), blocks(n) - 1))
    block = lambda n: F.pmod(F.xxhash64("id"), blocks(n))
    sides = placed.withColumn("cell", F.col("home")).join(sizes, "cell").select(
        "cell", block("homes").alias("i"), numbers("all").alias("j"), F.lit(True).alias("left"), F.lit(False).alias("visitor"), "id", "weight", "unit"
    ).unionByName(placed.select("*", everywhere).join(sizes, "cell").select(
        "cell", numbers("homes").alias("i"), block("all").alias("j"), F.lit(False).alias("left"), (F.col("home") != F.col("cell")).alias("visitor"), "id", "weight", "unit"
    ))

    def compare(table: pa.Table) -> pa.Table:
        a, b = (table.filter(x) for x in (table["left"], pa.compute.invert(table["left"])))
        if not len(a) or not len(b):
            return pa.table({"id": pa.array([], pa.int64()), "low": pa.array([], pa.int64()), "links": pa.array([], pa.int64())})
        counts, other_counts, pairs = block_links(a, b, least)
        # Vectors at home meet each other from both sides; visitors are counted here only.
        ids, links = np.concatenate([a["id"], b["id"]]), np.concatenate([counts, np.where(b["visitor"], other_counts, 0)])
        ids, links = ids[links > 0], links[links > 0]
        lows = np.array(pairs, np.int64).reshape(-1, 2)
        return pa.table({"id": np.concatenate([lows[:, 0], ids]), "low": np.concatenate([lows[:, 1], ids]), "links": np.concatenate([np.zeros(len(lows), np.int64), links])})

    found = saved(sides.groupBy("cell", "i", "j").applyInArrow(compare, "id long, low long, links long"))
    groups = connected_components(found.select("id", "low")).withColumnRenamed("node", "id")
    return found.groupBy("id").agg(F.sum("links").alias("links")).join(groups, "id")
