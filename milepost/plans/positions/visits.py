"""Detect each car's visits to geofenced areas."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from milepost.functions.clock import epoch_micros, from_epoch_micros, micros
from milepost.functions.columns import all_not_null
from milepost.functions.geo import Point
from milepost.functions.measures import count, max_measure, min_measure
from milepost.operators.areas import BOUNDS, area_contains, join_areas
from milepost.operators.running import running
from milepost.plans.positions.density import FIX
from milepost.plans.positions.tracks import has_valid_coordinates
from milepost.sinks.tables import PlainTable
from milepost.sources.feeds import CAR_POSITIONS, GEO_AREAS
from milepost.storage import SharedPath, materialize, create_scratch_folder

MAX_GAP = timedelta(minutes=10)


def find_visits(
    fixes: DataFrame, areas: DataFrame, max_gap: timedelta = MAX_GAP
) -> DataFrame:
    """Sessionize fixes into visits: maximal runs of a car's consecutive fixes in one area, at most `max_gap` apart.

    Each row carries its previous and next fix, so visit boundaries can be detected row by row. Only the boundary
    rows need a second sort.
    """
    valid_fixes = fixes.filter(all_not_null("car_id", "ts") & has_valid_coordinates())
    fix_struct = struct("time", "seq", "lon", "lat")
    tracks = running(
        valid_fixes.select(
            "car_id", epoch_micros("ts").alias("time"), "seq", "lon", "lat"
        ),
        ["car_id"],
        ["time", "seq"],
        through={"fix_no": count()},
        before={"previous": max_measure(fix_struct)},
        after={"next": min_measure(fix_struct)},
    )

    def is_same_visit(neighbour: str) -> Column:
        is_within_gap = F.abs(col(f"{neighbour}.time") - col("time")) <= micros(max_gap)
        return coalesce(
            is_within_gap
            & area_contains(Point(f"{neighbour}.lon", f"{neighbour}.lat")),
            lit(False),
        )

    boundary_fixes = materialize(
        join_areas(tracks, areas.select("area_id", *BOUNDS), FIX)
        .withColumns(
            {"opens": ~is_same_visit("previous"), "closes": ~is_same_visit("next")}
        )
        .filter("opens OR closes")
        .select("area_id", "car_id", "fix_no", "seq", "time", "opens", "closes")
    )
    visit_start = max_measure(when(col("opens"), struct("fix_no", "seq", "time")))
    visits = running(
        boundary_fixes,
        ["area_id", "car_id"],
        ["fix_no"],
        through={"first": visit_start},
    ).filter("closes")
    return visits.select(
        "area_id",
        "car_id",
        col("first.seq").alias("first_seq"),
        from_epoch_micros("first.time").alias("first_ts"),
        from_epoch_micros("time").alias("last_ts"),
        ((col("time") - col("first.time")) / 1_000_000).alias("dwell_seconds"),
        (col("fix_no") - col("first.fix_no") + 1).alias("fixes"),
    )


def write_visits(
    fixes: DataFrame, areas: DataFrame, folder: str, *, max_gap: timedelta = MAX_GAP
) -> DataFrame:
    """Overwrite the table in `folder` with each car's area visits, with entry and dwell times, and read it back."""
    table = PlainTable(SharedPath(fixes.sparkSession, folder))
    table.replace(find_visits(fixes, areas, max_gap))
    return table.read()


def area_visits_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the visits found in the stored fixes to a new table and read them back."""
    return write_visits(
        CAR_POSITIONS.read(spark, data_dir),
        GEO_AREAS.read(spark, data_dir),
        create_scratch_folder(spark).uri,
    )
