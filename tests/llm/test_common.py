"""Steps that several corpus operators share."""

import pytest
from pyspark.sql import functions as F

from fieldwork.llm.common import FREE_SHUFFLES, stored, stored_by


@pytest.mark.parametrize("store", [stored, lambda df, job: stored_by(df, ["k"], job)])
def test_a_stored_table_leaves_no_shuffle_files(spark, store):
    def shuffled():
        files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles().mkString("\n")
        return {f for f in files.split("\n") if "shuffle_" in f}

    before, setting = shuffled(), spark.conf.get(FREE_SHUFFLES)
    rows = spark.range(1000).groupBy((F.col("id") % 10).alias("k")).count()
    table = store(rows, "counts")
    assert shuffled() <= before
    assert spark.conf.get(FREE_SHUFFLES) == setting
    assert table.count() == 10


def test_joins_on_the_keys_of_a_bucketed_table_do_not_shuffle_it(spark):
    rows = spark.range(100).select("id", (F.col("id") % 3).alias("part"), F.lit("text").alias("text"))
    tables = spark.catalog.listTables()
    table = stored_by(rows, ["id", "part"], "texts")
    few = rows.where("id < 20").groupBy("id", "part").agg(F.collect_list("text").alias("texts"))
    joined = table.join(few.hint("merge"), ["id", "part"], "left")
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1  # the one that groups the few rows
    assert joined.where("texts is not null").count() == 20
    assert sorted(table.collect()) == sorted(rows.collect())
    assert spark.catalog.listTables() == tables
