"""The chip-note annotation job and its audit trail.

An annotation request updates one chip's notes; each try is an attempt with
an attempt number (1-3) and, on failure, a lock error (1213 deadlock, 1205
lock wait timeout). Failed attempts were rolled back, so only successful
attempts change data. Copies of an attempt (same id) count once.

* :func:`attempt_audit_log` - two log rows per attempt (start and outcome),
  numbered 1.. over the whole log, appended to the audit log table.
* :func:`audit_tail` - the latest log rows.
* :func:`attempt_requests` - attempts grouped into requests.
* :func:`retry_outcome_by_label` - per-label counts.
* :func:`chip_annotation_apply` - the notes after the successful attempts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chipreg.operators.numbering import dense_number, running_sum
from chipreg.operators.registry import distinct_rows
from chipreg.sources import schemas as S
from chipreg.sources.tables import Tables
from chipreg.sources.warehouse import append_batch, job_dir, output_root, run_key, write_table

# Message texts the source database reports for the two lock errors.
DEADLOCK_MESSAGE = "Deadlock found when trying to get lock; try restarting transaction"
LOCK_WAIT_MESSAGE = "Lock wait timeout exceeded; try restarting transaction"

NOTES_LIMIT = S.CHIP_TEXT_LIMITS["observaciones"]
# Shortest possible prefix: '[' + empty label + ' T' + one digit + '] '.
MIN_PREFIX = 6


def log_events(attempts: DataFrame) -> DataFrame:
    """The audit rows of each attempt, without the log id: a start row
    (``seq`` 1, ``BEGIN``, ``chip=<id>``) and an outcome row (``seq`` 2)."""
    code = F.col("error_code")
    start = F.struct(
        F.lit(1).alias("seq"), F.lit(None).cast("int").alias("error_code"),
        F.lit("BEGIN").alias("error_msg"),
        F.concat(F.lit("chip="), F.col("microchip_id").cast("string")).alias("detalle"),
    )
    outcome = F.struct(
        F.lit(2).alias("seq"), code.alias("error_code"),
        F.when(code.isNull(), F.lit("OK"))
        .when(code == S.ERR_DEADLOCK, F.lit(DEADLOCK_MESSAGE))
        .when(code == S.ERR_LOCK_WAIT, F.lit(LOCK_WAIT_MESSAGE))
        .otherwise(F.concat(F.lit("error "), code.cast("string"))).alias("error_msg"),
        F.when(code.isNull(), F.lit("commit"))
        .when(code == S.ERR_DEADLOCK, F.lit("deadlock"))
        .when(code == S.ERR_LOCK_WAIT, F.lit("lock_wait_timeout"))
        .otherwise(F.lit("error")).alias("detalle"),
    )
    return attempts.select(
        F.col("id").alias("attempt_id"), "etiqueta", "intento",
        F.col("inicio").alias("ts"), F.explode(F.array(start, outcome)).alias("_e"),
    ).select("attempt_id", "_e.seq", "etiqueta", "intento", "_e.error_code", "_e.error_msg",
             "_e.detalle", "ts")


LOG_COLUMNS = ["attempt_id", "seq", "id", "etiqueta", "intento", "error_code", "error_msg",
               "detalle", "ts"]


def audit_log_path(spark: SparkSession, base_dir: str) -> str:
    return f"{output_root(spark)}/chipreg/registry/{run_key(base_dir)}/tx_log"


def attempt_audit_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Audit log rows of every attempt, ``id`` = 1, 2, ... in order of
    ``ts``, attempt id and ``seq``; appends them to the audit log table (a
    rerun replaces its own rows) and returns them as written."""
    attempts = distinct_rows(Tables(spark, base_dir).chip_attempts, "id")
    numbered = dense_number(log_events(attempts), ["ts", "attempt_id", "seq"], "id")
    out = job_dir(spark, "attempt_audit_log", base_dir)
    result = write_table(numbered.select(*LOG_COLUMNS), f"{out}/log")
    append_batch(result, audit_log_path(spark, base_dir), run_key("attempt_audit_log", base_dir))
    return result


_EVENTS_SQL = f"""
  SELECT id AS attempt_id, 1 AS seq, etiqueta, intento, CAST(NULL AS INTEGER) AS error_code,
         'BEGIN' AS error_msg, 'chip=' || CAST(microchip_id AS VARCHAR) AS detalle, inicio AS ts
  FROM (SELECT DISTINCT * FROM chip_attempts)
  UNION ALL
  SELECT id, 2, etiqueta, intento, error_code,
         CASE WHEN error_code IS NULL THEN 'OK'
              WHEN error_code = 1213 THEN '{DEADLOCK_MESSAGE}'
              WHEN error_code = 1205 THEN '{LOCK_WAIT_MESSAGE}'
              ELSE 'error ' || CAST(error_code AS VARCHAR) END,
         CASE WHEN error_code IS NULL THEN 'commit' WHEN error_code = 1213 THEN 'deadlock'
              WHEN error_code = 1205 THEN 'lock_wait_timeout' ELSE 'error' END,
         inicio
  FROM (SELECT DISTINCT * FROM chip_attempts)
"""

ATTEMPT_AUDIT_LOG_SQL = f"""
SELECT attempt_id, seq, row_number() OVER (ORDER BY ts, attempt_id, seq) AS id,
       etiqueta, intento, error_code, error_msg, detalle, ts
FROM ({_EVENTS_SQL})
"""


def audit_tail(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` audit log rows with the highest id, newest first.

    Only the tail is ordered: a top-k of the log events (per-task top-k, then
    a merge of at most k rows per task), with ids derived from the log's
    total row count, so the whole log is never numbered or sorted.
    """
    attempts = distinct_rows(Tables(spark, base_dir).chip_attempts, "id")
    events = log_events(attempts)
    total = attempts.agg((F.count(F.lit(1)) * 2).alias("n")).scalar()
    tail = events.orderBy(F.desc("ts"), F.desc("attempt_id"), F.desc("seq")).limit(k)
    back = Window.orderBy(F.desc("ts"), F.desc("attempt_id"), F.desc("seq"))
    return tail.withColumn("id", total - F.row_number().over(back) + 1).select(
        "id", "attempt_id", "seq", "etiqueta", "intento", "error_code", "error_msg", "detalle", "ts"
    ).orderBy(F.desc("id"))


AUDIT_TAIL_SQL = f"""
SELECT id, attempt_id, seq, etiqueta, intento, error_code, error_msg, detalle, ts
FROM ({ATTEMPT_AUDIT_LOG_SQL}) ORDER BY id DESC LIMIT 10
"""


def attempt_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Attempts grouped into requests: per chip and label, in id order, an
    attempt starts a request unless its attempt number is higher than the
    previous attempt's; the result is the last attempt's outcome.

    A chip can hold a large share of all attempts, so no window is partitioned
    by chip: rows are numbered densely in (chip, label, id) order across range
    partitions, each row meets its predecessor through an equi-join on the
    number, and request ids are a distributed prefix sum of the request starts.
    """
    attempts = distinct_rows(Tables(spark, base_dir).chip_attempts, "id")
    order = ["microchip_id", "etiqueta", "id"]
    numbered = dense_number(attempts, order, "_g")
    prev = numbered.select((F.col("_g") + 1).alias("_g"), F.col("microchip_id").alias("_pchip"),
                           F.col("etiqueta").alias("_plabel"), F.col("intento").alias("_pint"))
    paired = numbered.join(prev, "_g", "left")
    same_key = (F.col("_pchip") == F.col("microchip_id")) & \
        F.col("_plabel").eqNullSafe(F.col("etiqueta"))
    continues = same_key & (F.col("intento") > F.col("_pint"))
    flagged = paired.select(
        "_g", "id", "microchip_id", "etiqueta", "intento", "error_code", "inicio",
        F.when(continues, 0).otherwise(1).alias("_start"))
    with_req = running_sum(flagged, "_g", "_start", "_req")
    # Request ids are unique across chips and labels, so they alone group.
    return _summarize_requests(with_req, ["_req"],
                               [F.first("microchip_id").alias("microchip_id"),
                                F.first("etiqueta").alias("etiqueta")])


def _summarize_requests(numbered: DataFrame, keys: list[str], extra: list) -> DataFrame:
    return (
        numbered.groupBy(*keys)
        .agg(F.min("id").alias("first_id"), *extra, F.count(F.lit(1)).alias("intentos"),
             F.max_by("error_code", "id").alias("_last_code"),
             F.min_by("inicio", "id").alias("inicio"))
        .select("first_id", "microchip_id", "etiqueta", "intentos",
                F.coalesce(F.col("_last_code").cast("string"), F.lit("OK")).alias("resultado"),
                "inicio")
    )


ATTEMPT_REQUESTS_SQL = """
WITH a AS (SELECT DISTINCT * FROM chip_attempts),
s AS (
  SELECT *, CASE WHEN lag(intento) OVER w IS NULL OR intento <= lag(intento) OVER w
                 THEN 1 ELSE 0 END AS st
  FROM a WINDOW w AS (PARTITION BY microchip_id, etiqueta ORDER BY id)
),
r AS (
  SELECT *, sum(st) OVER (PARTITION BY microchip_id, etiqueta ORDER BY id
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS req
  FROM s
)
SELECT min(id) AS first_id, microchip_id, etiqueta, count(*) AS intentos,
       coalesce(CAST(arg_max(struct_pack(e := error_code), id).e AS VARCHAR), 'OK') AS resultado,
       arg_min(inicio, id) AS inicio
FROM r GROUP BY microchip_id, etiqueta, req
"""


def retry_outcome_by_label(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per label (null labels one group): attempts, requests (attempt 1),
    successes, deadlocks, timeouts and retries (attempt above 1)."""
    attempts = distinct_rows(Tables(spark, base_dir).chip_attempts, "id")
    code = F.col("error_code")

    def count_if(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("long")

    return attempts.groupBy("etiqueta").agg(
        F.count(F.lit(1)).alias("intentos"),
        count_if(F.col("intento") == 1).alias("solicitudes"),
        count_if(code.isNull()).alias("ok"),
        count_if(code == S.ERR_DEADLOCK).alias("deadlocks"),
        count_if(code == S.ERR_LOCK_WAIT).alias("timeouts"),
        count_if(F.col("intento") > 1).alias("reintentos"),
    )


RETRY_OUTCOME_BY_LABEL_SQL = """
SELECT etiqueta, count(*) AS intentos,
       count(*) FILTER (WHERE intento = 1) AS solicitudes,
       count(*) FILTER (WHERE error_code IS NULL) AS ok,
       count(*) FILTER (WHERE error_code = 1213) AS deadlocks,
       count(*) FILTER (WHERE error_code = 1205) AS timeouts,
       count(*) FILTER (WHERE intento > 1) AS reintentos
FROM (SELECT DISTINCT * FROM chip_attempts) GROUP BY etiqueta
"""


def annotate_notes(chips: DataFrame, attempts: DataFrame) -> DataFrame:
    """The chip table after the successful attempts' prefixes.

    Each successful attempt prepends ``'[<label> T<attempt>] '`` to the
    current notes (null notes count as empty), in order of start time then
    id, so the newest prefix comes first; a null label makes the notes null;
    an attempt whose result would exceed the notes limit is skipped.

    After a chip's last null label its notes only grow. So once a prefix no
    longer fits, no later one of its length does, and of the prefixes of length
    L only the first ``limit / L`` can count. Those few are applied in order,
    however many attempts the chip has.
    """
    tries = (distinct_rows(attempts, "id").where(F.col("error_code").isNull())
             .select("microchip_id", F.struct("inicio", "id").alias("_o"),
                     F.concat(F.lit("["), F.col("etiqueta"), F.lit(" T"),
                              F.col("intento").cast("string"), F.lit("] ")).alias("_p")))
    resets = tries.where(F.col("_p").isNull()).groupBy("microchip_id").agg(F.max("_o").alias("_reset"))
    of_length = Window.partitionBy("microchip_id", "_len").orderBy("_o")
    # The constant bound lets Spark cut each group before the shuffle.
    fitting = (
        tries.where(F.length("_p") <= NOTES_LIMIT).join(resets, "microchip_id", "left")
        .where(F.col("_reset").isNull() | (F.col("_o") > F.col("_reset")))
        .select("microchip_id", "_o", "_p", F.length("_p").alias("_len"))
        .withColumn("_rank", F.row_number().over(of_length))
        .where(F.col("_rank") <= NOTES_LIMIT // MIN_PREFIX)
        .where(F.col("_rank") * F.col("_len") <= NOTES_LIMIT)
    )
    prefixes = fitting.groupBy("microchip_id").agg(
        F.array_sort(F.collect_list(F.struct("_o", "_p"))).alias("_prefixes"))

    def prepend(note, prefix):
        longer = F.concat(prefix["_p"], F.coalesce(note, F.lit("")))
        return F.when(F.length(longer) <= NOTES_LIMIT, longer).otherwise(note)

    changes = resets.join(prefixes, "microchip_id", "full").withColumnRenamed("microchip_id", "id")
    base = F.when(F.col("_reset").isNull(), F.col("observaciones"))
    return chips.join(changes, "id", "left").select(
        "id", "eliminado", "codigo", "fecha_implantacion", "veterinaria",
        F.when(F.col("_prefixes").isNull(), base)
        .otherwise(F.aggregate("_prefixes", base, prepend)).alias("observaciones"),
    )


def chip_annotation_apply(spark: SparkSession, base_dir: str) -> DataFrame:
    """Writes the annotated chip snapshot to a new location and appends the
    attempts' audit rows to the log; returns the snapshot."""
    t = Tables(spark, base_dir)
    out = job_dir(spark, "chip_annotation_apply", base_dir)
    snapshot = write_table(annotate_notes(t.microchip, t.chip_attempts), f"{out}/microchip")
    attempt_audit_log(spark, base_dir)
    return snapshot


CHIP_ANNOTATION_APPLY_SQL = """
WITH RECURSIVE a AS (
  SELECT microchip_id,
         row_number() OVER (PARTITION BY microchip_id ORDER BY inicio, id) AS k,
         '[' || etiqueta || ' T' || CAST(intento AS VARCHAR) || '] ' AS p
  FROM (SELECT DISTINCT * FROM chip_attempts)
  WHERE error_code IS NULL AND microchip_id IN (SELECT id FROM microchip)
),
r AS (
  SELECT c.id AS microchip_id, CAST(0 AS BIGINT) AS k, c.observaciones AS note
  FROM microchip c WHERE c.id IN (SELECT microchip_id FROM a)
  UNION ALL
  SELECT r.microchip_id, a.k,
         CASE WHEN a.p IS NULL THEN NULL
              WHEN length(a.p || coalesce(r.note, '')) <= 255 THEN a.p || coalesce(r.note, '')
              ELSE r.note END
  FROM r JOIN a ON a.microchip_id = r.microchip_id AND a.k = r.k + 1
),
fin AS (
  SELECT microchip_id, note FROM r
  WHERE k = (SELECT max(k) FROM r r2 WHERE r2.microchip_id = r.microchip_id)
)
SELECT c.id, c.eliminado, c.codigo, c.fecha_implantacion, c.veterinaria,
       CASE WHEN f.microchip_id IS NOT NULL THEN f.note ELSE c.observaciones END AS observaciones
FROM microchip c LEFT JOIN fin f ON f.microchip_id = c.id
"""
