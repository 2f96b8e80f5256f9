"""Session settings and the shared working folder."""

from __future__ import annotations

from pyspark.sql import SparkSession

from litlake.session import CLUSTER_CONF, configure_for_cluster, fresh_workspace


def test_cluster_settings_reach_the_builder():
    builder = configure_for_cluster(SparkSession.Builder(), **{"spark.sql.shuffle.partitions": "8"})
    options = builder._options
    assert options["spark.sql.adaptive.skewJoin.enabled"] == "true"
    assert options["spark.sql.shuffle.partitions"] == "8"
    assert set(CLUSTER_CONF) <= set(options)


def test_workspaces_are_new_and_under_the_checkpoint_folder(spark):
    root = spark.conf.get("spark.checkpoint.dir")
    a, b = fresh_workspace(spark, "x"), fresh_workspace(spark, "x")
    assert a != b and a.startswith(root) and b.startswith(root)
