"""How many addresses have incidents each year, and how many of them are new.

Each year's addresses are summed up in a theta sketch of fixed size. Sketches can be merged and taken from
one another, so a further extract only adds its own rows to the stored ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldwork.functions import squeeze_blanks
from fieldwork.session import job_folder
from fieldwork.sources.sinks import version_path, versions
from fieldwork.sources.tables import read_table

DETAIL = 15  # a sketch keeps 2 to this power hashes, for a standard error of about 0.6%
SKETCHES_SCHEMA = "year int, addresses binary"


def year_sketches(incidents: DataFrame, detail: int = DETAIL) -> DataFrame:
    """A sketch of each year's addresses; blanks that differ do not make two addresses."""
    return incidents.groupBy("year").agg(F.theta_sketch_agg(squeeze_blanks("block"), detail).alias("addresses"))


def add_extract(incidents: DataFrame, folder: str, detail: int = DETAIL) -> DataFrame:
    """Merge an extract into the sketches that ``folder`` keeps, and write them as its next version."""
    spark = incidents.sparkSession
    done, sketches = versions(spark, folder), year_sketches(incidents, detail)
    if done:
        stored = spark.read.schema(SKETCHES_SCHEMA).parquet(version_path(folder, done[-1]))
        sketches = stored.unionByName(sketches).groupBy("year").agg(F.theta_union_agg("addresses", detail).alias("addresses"))
    path = version_path(folder, done[-1] + 1 if done else 0)
    sketches.write.mode("overwrite").parquet(path)
    return spark.read.schema(SKETCHES_SCHEMA).parquet(path)


def addresses_by_year(sketches: DataFrame, detail: int = DETAIL) -> DataFrame:
    """Estimated addresses of each year, and those that no earlier year has."""
    years = F.collect_set("year").over(Window.partitionBy())
    earlier = (
        sketches.withColumn("years", years)
        .select(F.explode(F.filter("years", lambda y: y > F.col("year"))).alias("year"), "addresses")
        .groupBy("year")
        .agg(F.theta_union_agg("addresses", detail).alias("earlier"))
    )
    new = F.when(F.col("earlier").isNull(), F.col("addresses")).otherwise(F.theta_difference("addresses", "earlier"))
    return sketches.join(earlier, "year", "left").select(
        "year", F.theta_sketch_estimate("addresses").cast("double").alias("est_addresses"), F.theta_sketch_estimate(new).cast("double").alias("est_new")
    )


def approx_new_addresses_by_year(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Estimates over both extracts, added to the sketches in ``folder`` one after the other."""
    folder = folder or job_folder(spark, "address_sketches")
    add_extract(read_table(spark, root, "incidents"), folder)
    return addresses_by_year(add_extract(read_table(spark, root, "incident_updates"), folder))
