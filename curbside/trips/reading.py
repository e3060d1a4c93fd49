"""Predefined queries on the trip table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, asc, col, desc, lit
from pyspark.sql.types import StructField

from curbside.sources.json_members import FIELD, KIND, serialise_member
from curbside.operators.latest import top_n_with_position
from curbside.table import COMMIT_TIME, VersionedTable
from curbside.table.changes import pull_recent
from curbside.trips.history import TRIP_KEY_COLUMNS


def with_commit_time(df: DataFrame) -> DataFrame:
    """Rename the table's commit time column to ``commit_time``."""
    return df.withColumnRenamed(COMMIT_TIME, "commit_time")


def get_top_fares(
    snapshot: DataFrame, min_fare: float = 20, max_fare: float = 50, count: int = 20
) -> DataFrame:
    """Return the highest-fare trips within the inclusive fare range, breaking ties by latest commit time."""
    in_range = with_commit_time(snapshot).filter(
        col("fare").between(min_fare, max_fare)
    )
    top = top_n_with_position(
        in_range,
        [desc("fare"), desc("commit_time"), *map(asc, TRIP_KEY_COLUMNS)],
        count,
    )
    return top.select(
        "position",
        "driver",
        "rider",
        "fare",
        "begin_lat",
        "begin_lon",
        "partitionpath",
        "commit_time",
    )


def query_recent_fares(
    table: VersionedTable,
    view_name: str = "trips_incremental",
    fare_threshold: float = 20,
) -> DataFrame:
    """Register recently written trips as a temp view, and return those with a fare above ``fare_threshold``."""
    with_commit_time(pull_recent(table)).createOrReplaceTempView(view_name)
    recent_trips = table.spark.table(view_name).filter(col("fare") > fare_threshold)
    return recent_trips.select("commit_time", "fare", "begin_lon", "begin_lat", "ts")


def added_column_values(columns: Sequence[StructField]) -> Column:
    """Return an array with the ``field``, ``field_type`` and string ``value`` of each non-null added column."""
    structs = [
        F.struct(lit(c.metadata[FIELD]), lit(c.metadata[KIND]), serialise_member(c))
        for c in columns
    ]
    entry_type = "struct<field: string, field_type: string, value: string>"
    entries = array(*(struct.cast(entry_type) for struct in structs)).cast(
        f"array<{entry_type}>"
    )
    return F.filter(entries, lambda entry: entry["value"].isNotNull())
