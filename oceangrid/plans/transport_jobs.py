"""What the ocean carries and where its water lies: northward transports of mass,
heat and salt, and a census of water masses by temperature and salinity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from oceangrid.functions.labels import with_nan_as_null
from oceangrid.operators import temporal as tm
from oceangrid.operators.joins import broadcast_if_small
from oceangrid.plans.sql_fragments import CLEAN_FIELD_CTE, nan_null
from oceangrid.sources.fields import FIELD_ROW_KEYS, distinct_per_cell, field_rows
from oceangrid.sources.tables import RUN_KEYS, read_table

# Heat that warms one kilogram of sea water by one degree, in joules.
HEAT_CAPACITY = 3992.0
TEMPERATURE_STEP, SALINITY_STEP = 0.5, 0.25
_RUN = ", ".join(RUN_KEYS)


# ---------------------------------------------------------- northward transports

def northward_transports(rows: DataFrame) -> DataFrame:
    """Yearly means of the mass, heat and salt that cross each latitude row northward.

    `rows` are field rows of one version per run, repeats allowed. Water that
    crosses the north face of a cell has the mean temperature and salinity of
    the cells on both sides; one of them suffices. Faces without a flow, a
    temperature or a salinity are left out.

    The field is shuffled once, by the lines of cells that run from south to
    north: repeated rows go and each cell meets its neighbour on that shuffle.
    """
    line = [*RUN_KEYS, "year", "month", "k", "i"]
    cells = distinct_per_cell(rows, line, FIELD_ROW_KEYS)
    northward = Window.partitionBy(*line).orderBy("j")

    def at_face(variable: str):
        here = F.col(variable).cast("double")
        beyond = F.when(F.lead("j").over(northward) == F.col("j") + 1, F.lead(here).over(northward))
        return F.coalesce((here + beyond) / 2, here, beyond)

    faces = (tm.with_month_weight(cells)
             .select(*line, "j", "w", F.col("vmo").cast("double").alias("flow"),
                     at_face("thetao").alias("t"), at_face("so").alias("s"))
             .where("flow IS NOT NULL AND t IS NOT NULL AND s IS NOT NULL"))
    monthly = faces.groupBy(*RUN_KEYS, "year", "month", "j").agg(
        F.max("w").alias("w"), F.sum("flow").alias("mass"),
        (F.sum(F.col("flow") * F.col("t")) * HEAT_CAPACITY).alias("heat"),
        (F.sum(F.col("flow") * F.col("s")) / 1000).alias("salt"))
    return monthly.groupBy(*RUN_KEYS, "year", "j").agg(
        F.count("*").cast("int").alias("n_months"),
        *[(F.sum(F.col(x) * F.col("w")) / F.sum("w")).alias(x) for x in ("mass", "heat", "salt")])


def northward_transports_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Northward mass, heat and salt transport of every run, year and latitude row."""
    return northward_transports(field_rows(spark, tables_dir, variables=["vmo", "thetao", "so"]))


def _face_sql(variable: str) -> str:
    a, b = f"CAST(f.{variable} AS DOUBLE)", f"CAST(n.{variable} AS DOUBLE)"
    return f"coalesce(({a} + {b}) / 2, {a}, {b})"


NORTHWARD_TRANSPORTS_SQL = f"""
WITH {CLEAN_FIELD_CTE},
faces AS (SELECT f.source_id, f.experiment_id, f.member_id, f.year, f.month, f.j, f.w,
          CAST(f.vmo AS DOUBLE) AS q, {_face_sql("thetao")} AS t, {_face_sql("so")} AS s
          FROM frw f LEFT JOIN frw n ON n.source_id = f.source_id AND n.experiment_id = f.experiment_id
          AND n.member_id = f.member_id AND n.year = f.year AND n.month = f.month
          AND n.k = f.k AND n.i = f.i AND n.j = f.j + 1),
m AS (SELECT {_RUN}, year, month, j, max(w) AS w, sum(q) AS mass, 3992 * sum(q * t) AS heat, sum(q * s) / 1000 AS salt
      FROM faces WHERE q IS NOT NULL AND t IS NOT NULL AND s IS NOT NULL GROUP BY ALL)
SELECT {_RUN}, year, j, CAST(count(*) AS INTEGER) AS n_months, sum(mass * w) / sum(w) AS mass,
       sum(heat * w) / sum(w) AS heat, sum(salt * w) / sum(w) AS salt
FROM m GROUP BY ALL
"""


# ------------------------------------------------------------ water mass census

def water_mass_census(rows: DataFrame, volumes: DataFrame) -> DataFrame:
    """Per run, year and class of temperature and salinity, the mean volume of its water and its age.

    `rows` are field rows of one version per run, repeats allowed; `volumes`
    has the `volume` of every grid cell. A class is named by its lower limits,
    which belong to it. Months count towards a year's mean volume as soon as
    the run has rows in them, whether or not those hold values.
    """
    weighted = tm.with_month_weight(rows)
    year = [*RUN_KEYS, "year"]
    lengths = weighted.select(*year, "month", "w").distinct().groupBy(*year).agg(F.sum("w").alias("days"))
    water = (weighted.where("thetao IS NOT NULL AND so IS NOT NULL").distinct()
             .join(broadcast_if_small(volumes.where("volume IS NOT NULL")), ["source_id", "k", "j", "i"]))
    share = F.col("volume") * F.col("w")
    age = F.col("agessc").cast("double")
    classes = water.groupBy(
        *year, (F.floor(F.col("thetao").cast("double") / TEMPERATURE_STEP) * TEMPERATURE_STEP).alias("t_class"),
        (F.floor(F.col("so").cast("double") / SALINITY_STEP) * SALINITY_STEP).alias("s_class")).agg(
        F.sum(share).alias("held"),
        F.try_divide(F.sum(age * share), F.sum(F.when(age.isNotNull(), share))).alias("age"))
    return classes.join(broadcast_if_small(lengths), year).select(
        *year, "t_class", "s_class", (F.col("held") / F.col("days")).alias("volume"), "age")


def water_mass_census_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Volume and age of the water in every class of 0.5 degrees and 0.25 salinity units."""
    grid = with_nan_as_null(read_table(spark, tables_dir, "grid_cells"), ["volcello"])
    return water_mass_census(field_rows(spark, tables_dir, variables=["thetao", "so", "agessc"]), grid.select(
        "source_id", "k", "j", "i", F.col("volcello").cast("double").alias("volume")))


WATER_MASS_CENSUS_SQL = f"""
WITH {CLEAN_FIELD_CTE},
g AS (SELECT source_id, k, j, i, CAST({nan_null("volcello")} AS DOUBLE) AS v FROM grid_cells),
days AS (SELECT {_RUN}, year, sum(w) AS d FROM (SELECT DISTINCT {_RUN}, year, month, w FROM frw) GROUP BY ALL),
c AS (SELECT {_RUN}, year, floor(CAST(thetao AS DOUBLE) * 2) / 2 AS t_class,
      floor(CAST(so AS DOUBLE) * 4) / 4 AS s_class, sum(v * w) AS vw,
      sum(agessc * v * w) / nullif(sum(CASE WHEN agessc IS NOT NULL THEN v * w END), 0) AS age
      FROM frw JOIN g USING (source_id, k, j, i)
      WHERE thetao IS NOT NULL AND so IS NOT NULL AND v IS NOT NULL GROUP BY ALL)
SELECT {_RUN}, year, t_class, s_class, vw / d AS volume, age FROM c JOIN days USING ({_RUN}, year)
"""
