"""Joins against small dimension tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from slotwise.sources.catalog import catalog_columns

def enrich_with_catalog(samples: DataFrame, catalog: DataFrame, how: str = "left") -> DataFrame:
    """Attach `queuetotal` and `class_util` to samples by queue name.

    The match is exact text with NULL matching NULL.  A queue listed k times
    in the catalog gives k rows; with `how="left"` an unmatched sample keeps
    one row with NULL group and class, with `how="inner"` it is dropped.
    Spark ships the catalog to every executor while it is below
    `spark.sql.autoBroadcastJoinThreshold`.
    """
    cat = catalog_columns(catalog)
    joined = samples.join(cat, samples["queue"].eqNullSafe(cat["queuename"]), how)
    return joined.drop("queuename")
