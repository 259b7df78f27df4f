from pyspark.sql import functions as F

from tripnet.checkpoints import checkpoint_root, cut_lineage, new_output_dir


def test_checkpoint_root_is_the_session_setting(spark):
    assert checkpoint_root(spark) == spark.sparkContext.getCheckpointDir()


def test_new_output_dirs_are_fresh_and_under_the_root(spark):
    first, second = new_output_dir(spark, "export"), new_output_dir(spark, "export")
    assert first != second
    assert first.startswith(checkpoint_root(spark).rstrip("/") + "/export-")


def test_cut_lineage_keeps_rows_and_drops_the_plan(spark):
    df = spark.range(100).withColumn("twice", F.col("id") * 2).where("id % 3 = 0")
    cut = cut_lineage(df)
    assert sorted(cut.collect()) == sorted(df.collect())
    assert "Filter" not in cut._jdf.queryExecution().optimizedPlan().toString()
