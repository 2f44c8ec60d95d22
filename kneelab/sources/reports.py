"""File sinks and sources for reports: headed CSV, nested JSON reports and
reading a report's records back into a table.

A report is one JSON document per series: the series keys, run parameters,
a generation time and the series' result rows as an array of records. The
records of one series are collected with ``collect_list``; a series has one
record per operating point, so the array stays small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite a headed CSV folder; nested columns become JSON text."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.StructType, T.ArrayType, T.MapType)):
            cols.append(F.to_json(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    df.select(*cols).write.mode("overwrite").option("header", True).csv(path)


def nest_report(df: DataFrame, keys: Sequence[str], order: str, params: dict[str, object] | None = None,
                summary: dict[str, Column] | None = None, records: str = "records") -> DataFrame:
    """One row per series: keys, parameters, summary aggregates, generation time and sorted records."""
    value_cols = [c for c in df.columns if c not in keys]
    rec = F.struct(*[F.col(c) for c in [order] + [c for c in value_cols if c != order]])
    aggs = [F.sort_array(F.collect_list(rec)).alias(records)]
    aggs += [v.alias(k) for k, v in (summary or {}).items()]
    d = df.groupBy(*keys).agg(*aggs)
    if params:
        d = d.withColumn("parameters", F.struct(*[F.lit(v).alias(k) for k, v in params.items()]))
    return d.withColumn("generated_at", F.current_timestamp())


def write_report(report: DataFrame, path: str, by: str | Sequence[str] | None = None) -> None:
    """Write the nested report as JSON lines, one folder per value of the column or columns ``by`` when given."""
    w = report.write.mode("overwrite")
    if by:
        w = w.partitionBy(by)
    w.json(path)


def read_report(spark: SparkSession, path: str, field: str = "records", schema: T.StructType | None = None,
                multiline: bool = False) -> DataFrame:
    """Turn a report's record array back into a table, one row per record."""
    r = spark.read.option("multiLine", multiline)
    r = r.schema(schema) if schema is not None else r
    d = r.json(path)
    keep = [c for c in d.columns if c not in (field,)]
    scalar = [c for c in keep if not isinstance(d.schema[c].dataType, (T.StructType, T.ArrayType))]
    return d.select(*scalar, F.inline(F.col(field)))
