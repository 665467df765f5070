"""Intermediate tables: written once under the shared folder, removed on request."""

from marketframe.session import materialize, path_kind, release_materialized, shared_dir


def test_materialized_tables_are_released(spark):
    df = materialize(spark.range(100).withColumnRenamed("id", "v"))
    assert df.count() == 100
    source = df.inputFiles()[0]
    assert source.split("://")[-1].startswith(shared_dir(spark).split("://")[-1])
    assert release_materialized(spark) is True
    assert path_kind(spark, source) is None
    assert path_kind(spark, shared_dir(spark)) == "dir"
    assert release_materialized(spark) is False
