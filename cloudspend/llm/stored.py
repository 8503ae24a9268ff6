"""Intermediate results that must survive lost executors."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cloudspend.session import join_path, new_run_id, require_checkpoint_dir


def stored(df: DataFrame) -> DataFrame:
    """Write a result to the shared checkpoint folder and return it as read from there, so
    that later steps neither compute it again nor depend on the executors that did."""
    path = join_path(require_checkpoint_dir(df.sparkSession), "llm", new_run_id())
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
