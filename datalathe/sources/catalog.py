"""Named relations for SQL: register frames and SQL views, list columns."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def register_relations(spark: SparkSession, frames: Mapping[str, DataFrame] = {},
                       views: Mapping[str, str] = {}, drop: tuple[str, ...] = ()) -> list[str]:
    """Create or replace temporary views from frames and from SQL text (in
    order, so later views may use earlier ones); drop the names in ``drop``.
    Returns the registered names."""
    for name in drop:
        spark.catalog.dropTempView(name)
    for name, df in frames.items():
        df.createOrReplaceTempView(name)
    for name, sql in views.items():
        spark.sql(sql).createOrReplaceTempView(name)
    return list(frames) + list(views)


def save_relations(spark: SparkSession, frames: Mapping[str, DataFrame], views: Mapping[str, str], folder: str) -> None:
    """Save frames as tables under ``folder`` and create views over them.

    Relations that an earlier call left are replaced, temporary views of the same
    names too. The tables are external, so replacing one removes no file; a
    managed table of the same name was made by somebody else and raises an error.
    """
    for name in (*frames, *views):
        spark.catalog.dropTempView(name)
    for name, df in frames.items():
        if spark.catalog.tableExists(name):
            if spark.catalog.getTable(name).tableType == "MANAGED":
                raise ValueError(f"{name} is a managed table; drop or rename it first")
            spark.sql(f"DROP TABLE `{name}`")
        df.write.option("path", f"{folder}/{name}").saveAsTable(name)
    for name, sql in views.items():
        spark.sql(f"CREATE OR REPLACE VIEW `{name}` AS {sql}")


def relation_columns(spark: SparkSession, kinds: Mapping[str, str]) -> DataFrame:
    """Columns of the named relations, one row each, with the relation's kind
    (as given in ``kinds``) and row count."""
    found = []
    for name, kind in kinds.items():
        relation = spark.table(name)
        rows = relation.count()
        found += [(name, kind, i, f.name, f.dataType.simpleString(), rows) for i, f in enumerate(relation.schema, 1)]
    return spark.createDataFrame(
        found, "relation string, kind string, position int, column_name string, data_type string, rows bigint")
