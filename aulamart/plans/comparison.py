"""A fair comparison of departments: CREA use as it would be if all had the same students.

Expected days are a constant plus one effect for each value of school year, grade, zone, context and
department. The effects minimise the squared error plus their own squares, which makes them unique.
Spark counts how often each two values come together; that is all the solution needs, and its size
depends on the number of different values, not on the number of rows.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aulamart.activity import DIM_GEOGRAPHY, RAW_TABLE, YEAR
from aulamart.functions.casts import typed_staging
from aulamart.functions.recode import apply_recodes
from aulamart.sources.files import read_table

SUBSYSTEM = "DGEIP"
DEPARTMENT = "departamento"
FACTORS = (YEAR, "grado", "zona", "contexto", DEPARTMENT)
MEASURE = "crea_dias_ingreso"


def solve_effects(n: int, total: float, sums: np.ndarray, together: np.ndarray) -> tuple[float, np.ndarray]:
    """The constant and the effect of each value.

    ``sums`` holds the measure summed over the rows with a value, ``together`` the rows with two values.
    """
    counts = np.diag(together)
    left = np.block([[np.array([[float(n)]]), counts[None, :]], [counts[:, None], together + np.eye(len(counts))]])
    solution = np.linalg.solve(left, np.concatenate([[total], sums]))
    return float(solution[0]), solution[1:]


def adjusted_use(staging: DataFrame) -> DataFrame:
    """Per department: n_rows, mean CREA days, and the mean expected if all rows were its own.

    Only rows of the primary subsystem with CREA days count; NULL is a value like any other.
    """
    rows = staging.where((F.col("subsistema") == SUBSYSTEM) & F.col(MEASURE).isNotNull())
    rows = apply_recodes(rows.select(*FACTORS, MEASURE), DIM_GEOGRAPHY.recodes)
    cells = rows.groupBy(*FACTORS).agg(F.count("*").alias("n"), F.sum(MEASURE).alias("days"))
    values = F.array(*[F.struct(F.lit(f).alias("factor"), F.col(f).cast("string").alias("value")) for f in FACTORS])
    each = cells.select(values.alias("values"), F.explode(values).alias("a"), "n", "days")
    pairs = each.select("a", F.explode("values").alias("b"), "n", "days")
    # As many rows as pairs of values that a school system has.
    found = pairs.groupBy("a", "b").agg(F.sum("n").alias("n"), F.sum("days").alias("days")).collect()

    names = sorted({tuple(row["a"]) for row in found}, key=repr)
    place = {name: i for i, name in enumerate(names)}
    together, sums = np.zeros((len(names), len(names))), np.zeros(len(names))
    for row in found:
        a, b = place[tuple(row["a"])], place[tuple(row["b"])]
        together[a, b] = row["n"]
        if a == b:
            sums[a] = row["days"]
    counts = np.diag(together)
    own = [i for i, (factor, _) in enumerate(names) if factor == DEPARTMENT]
    n, total = int(counts[own].sum()), float(sums[own].sum())
    constant, effects = solve_effects(n, total, sums, together) if own else (0.0, sums)
    others = np.setdiff1d(np.arange(len(names)), own)
    common = constant + float(counts[others] @ effects[others]) / max(1, n)
    result = [(names[i][1], int(counts[i]), float(sums[i] / counts[i]), common + float(effects[i])) for i in own]
    schema = f"{DEPARTMENT} string, n_rows bigint, crea_dias_avg double, crea_dias_ajustado double"
    return staging.sparkSession.createDataFrame(result, schema)


def department_use_adjusted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CREA use by department, allowing for different grades, zones, vulnerability and school years."""
    return adjusted_use(typed_staging(read_table(spark, tables_dir, RAW_TABLE)))
