"""Column type inference for DataFrames read as strings.

Spark's ``inferSchema`` neither counts non-empty values nor supports custom numeric patterns,
so this module does both in a single aggregation over all values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skerry.functions.parsing import (
    DATE_PATTERN,
    DECIMAL_PATTERN,
    INTEGER_PATTERN,
    quoted,
)


def detect_types(raw_df: DataFrame) -> DataFrame:
    """Infer the type of each string column.

    Returns one row per column: ``column_name``, ``column_no``, ``filled``, ``detected_type`` and ``storage_type``.
    The detected type is the first of integer, float and date that matches every non-empty value, falling
    back to string. ``storage_type`` is the Spark type that stores those values without loss.
    """
    column_names = raw_df.columns
    cell = F.col("cell")
    cells_df = raw_df.select(
        F.posexplode(F.array(*map(quoted, column_names))).alias("index", "cell")
    ).filter(cell != "")
    stats_df = cells_df.groupBy("index").agg(
        F.count("*").alias("filled"),
        F.max(F.octet_length(cell)).alias("width"),
        F.bool_and(cell.rlike(INTEGER_PATTERN)).alias("integer"),
        F.bool_and(cell.rlike(DECIMAL_PATTERN)).alias("float"),
        F.bool_and(cell.rlike(DATE_PATTERN) & cell.try_cast("date").isNotNull()).alias(
            "date"
        ),
    )
    detected_type = F.coalesce(
        *(
            F.when(F.col(type_name), type_name)
            for type_name in ("integer", "float", "date")
        ),
        F.lit("string"),
    )
    columns_df = raw_df.sparkSession.tvf.posexplode(F.lit(column_names)).toDF(
        "index", "column_name"
    )
    return columns_df.join(stats_df, "index", "left").select(
        "column_name",
        (F.col("index") + 1).alias("column_no"),
        F.coalesce("filled", F.lit(0)).alias("filled"),
        detected_type.alias("detected_type"),
        _storage_type(detected_type, F.col("width")).alias("storage_type"),
    )


def cast_to_detected(raw_df: DataFrame, types_df: DataFrame) -> DataFrame:
    """Cast the columns of ``raw_df`` to the storage types inferred by :func:`detect_types`."""
    storage_types = dict(types_df.select("column_name", "storage_type").collect())
    return raw_df.select(
        [
            F.nullif(F.col(quoted(name)), F.lit(""))
            .cast(storage_types[name])
            .alias(name)
            for name in raw_df.columns
        ]
    )


def _storage_type(detected_type: Column, max_width: Column) -> Column:
    return (
        F.when((detected_type == "integer") & (max_width <= 18), "bigint")
        .when((detected_type == "integer") & (max_width <= 38), "decimal(38,0)")
        .when(detected_type == "float", "double")
        .when(detected_type == "date", "date")
        .otherwise("string")
    )
