"""Origin-destination flows between areas of the city.

Trips are first aggregated by origin and destination, so graph size is bounded regardless of the trip count.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, when

from milepost.functions.columns import floor_div
from milepost.functions.geo import CITY, Grid, distance_km
from milepost.operators.graphs import weighted_pagerank, shortest_paths
from milepost.plans.trips.selection import (
    END,
    START,
    duration_micros,
    duration_seconds,
    deduplicate_trips,
    filter_within_geofence,
)
from milepost.sources.feeds import TRIPS
from milepost.storage import materialize


def block_flows(
    spark: SparkSession, data_dir: str, grid: Grid = CITY, block_side: int = 10
) -> DataFrame:
    """Build an origin-destination table between grid blocks. The mean duration includes only positive values."""
    trips = deduplicate_trips(
        filter_within_geofence(TRIPS.read(spark, data_dir), grid),
        from_block=grid.block_id(START, block_side),
        to_block=grid.block_id(END, block_side),
        km=distance_km(START, END),
        seconds=when(col("end_ts") > col("start_ts"), duration_seconds()),
    )
    return trips.groupBy("from_block", "to_block").agg(
        count("*").alias("trips"),
        avg("km").alias("mean_km"),
        avg("seconds").alias("mean_seconds"),
    )


def cell_flow_rank(spark: SparkSession, data_dir: str, grid: Grid = CITY) -> DataFrame:
    """Score grid cells using PageRank weighted by trip count. Scores sum to 1."""
    trips = deduplicate_trips(
        filter_within_geofence(TRIPS.read(spark, data_dir), grid),
        source=grid.cell_id(START),
        target=grid.cell_id(END),
    )
    return weighted_pagerank(
        trips.groupBy("source", "target").count(), "count"
    ).withColumnRenamed("node", "cell_id")


def fastest_cell_paths(
    spark: SparkSession, data_dir: str, grid: Grid = CITY
) -> DataFrame:
    """Compute shortest-path travel times (`seconds`) over the trip graph from the cell with the most trip starts."""
    trips = deduplicate_trips(
        filter_within_geofence(TRIPS.read(spark, data_dir), grid).filter(
            duration_seconds() >= 1
        ),
        source=grid.cell_id(START),
        target=grid.cell_id(END),
        seconds=floor_div(duration_micros(), 1_000_000),
    )
    edges = materialize(
        trips.groupBy("source", "target").agg(
            F.min("seconds").alias("seconds"), count("*").alias("trips")
        )
    )
    start_counts = edges.groupBy(col("source").alias("node")).agg(
        F.sum("trips").alias("trips")
    )
    busiest_cell = start_counts.orderBy(desc("trips"), "node").limit(1)
    return shortest_paths(edges, "seconds", busiest_cell).withColumnRenamed(
        "node", "cell_id"
    )
