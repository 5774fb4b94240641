"""Load monthly flight CSV files into catalog tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skerry.sources.catalog import replace_table
from skerry.sources.csv_files import read_csv
from skerry.sources.detection import cast_to_detected, detect_types
from skerry.sources.monthly import replace_months, with_part_month, write_monthly
from skerry.sources.storage import find
from skerry.workspace import pin

# All columns except the ID and date are strings, to preserve leading zeros and tolerate "NA" values.
RAW_FLIGHTS_SCHEMA = """
    flight_id bigint, flight_date date, flight_year string, flight_month string, day_of_month string,
    reporting_airline string, flight_number string,
    origin_airport_seq_id string, origin string, dest_airport_seq_id string, dest string,
    crs_dep_time string, dep_time string, dep_delay string, taxi_out string, wheels_off string,
    wheels_on string, taxi_in string, crs_arr_time string, arr_time string, arr_delay string,
    cancelled string, diverted string, distance string,
    carrier_delay string, weather_delay string, nas_delay string
"""


def load_monthly_files(
    spark: SparkSession,
    input_dir: str,
    table: str,
    year: int | None = None,
    *,
    multiline: bool = False,
) -> DataFrame:
    """Load the CSV files in ``input_dir`` into a table partitioned by month, and return that table.

    Each month is a file or directory with ``yyyyMM`` in its name; ``year`` limits the load to that year.
    A row that does not match the schema fails the load before the table is modified. See
    :func:`~skerry.sources.csv_files.read_csv` for ``multiline``.
    """
    paths = (
        [input_dir] if year is None else find(spark, input_dir, f"*{year}[01][0-9]*")
    )
    if not paths:
        raise FileNotFoundError(f"{input_dir} has no flight files for {year}")
    return overwrite_monthly_partitions(
        read_csv(spark, paths, RAW_FLIGHTS_SCHEMA, multiline=multiline),
        table,
        by_month=True,
    )


def reload_all_files(
    spark: SparkSession, input_dir: str, table: str, *, multiline: bool = False
) -> None:
    """Overwrite an entire month-partitioned table with the CSV files in ``input_dir``."""
    raw_flights = read_csv(spark, input_dir, RAW_FLIGHTS_SCHEMA, multiline=multiline)
    write_monthly(with_part_month(raw_flights, "flight_date"), table, arranged=True)


def overwrite_monthly_partitions(
    raw_flights: DataFrame, table: str, *, by_month: bool = False
) -> DataFrame:
    """Overwrite only the monthly partitions present in ``raw_flights`` and return the table.

    Set ``by_month`` if the input is already grouped by month, so no shuffle is needed to avoid small files.
    """
    replace_months(
        with_part_month(raw_flights, "flight_date"), table, arranged=by_month
    )
    return raw_flights.sparkSession.table(table)


def load_with_inferred_schema(
    spark: SparkSession, path: str, table: str, *, multiline: bool = False
) -> DataFrame:
    """Load CSV files with a header into a table using schema inference, and return the inferred column types."""
    raw_df = read_csv(spark, path, multiline=multiline)
    inferred_types = pin(detect_types(raw_df))
    replace_table(cast_to_detected(raw_df, inferred_types), table)
    return inferred_types.drop("storage_type").orderBy("column_no")
