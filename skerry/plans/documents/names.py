"""Dictionary of named entities to match in documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skerry.functions.text import WORD_PATTERN
from skerry.operators.relational import union_all


def build_entity_dictionary(
    employees: DataFrame, departments: DataFrame, trips: DataFrame
) -> DataFrame:
    """Return employees as ``person``, departments as ``organization`` and start stations as ``location`` entities.

    Employees must have both a first and a last name, since partial names would cause false positives.
    """
    with_full_name = employees.filter(
        F.col("first_name").rlike(WORD_PATTERN) & F.col("last_name").rlike(WORD_PATTERN)
    )
    names_by_type = {
        "person": with_full_name.select(F.concat_ws(" ", "first_name", "last_name")),
        "organization": departments.select("dept_name"),
        "location": trips.select("start_station_name"),
    }
    return union_all(
        df.toDF("name").withColumn("entity_type", F.lit(entity_type))
        for entity_type, df in names_by_type.items()
    )
