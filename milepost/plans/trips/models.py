"""Trip models: duration prediction, demand forecasting and start-location clustering."""

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    cos,
    count,
    exp,
    explode,
    greatest,
    least,
    lit,
    log,
    posexplode,
    radians,
    sequence,
    sin,
    sort_array,
    struct,
    try_divide,
    zeroifnull,
)

from milepost.functions.columns import all_not_null
from milepost.functions.geo import CITY, KM_PER_DEGREE, Grid, distance_km, heading
from milepost.operators.clusters import k_means
from milepost.plans.trips.selection import (
    COORDINATES,
    END,
    START,
    duration_seconds,
    deduplicate_trips,
    filter_within_geofence,
)
from milepost.sources.feeds import TRIPS
from milepost.storage import materialize

# Trips starting before this UTC date form the training set; the rest are held out for evaluation.
HOLDOUT_START_DATE = date(2025, 3, 6)

# Durations outside this range, in seconds, come from faulty clocks.
MIN_TRIP_SECONDS = 1
MAX_TRIP_SECONDS = 10_800

# The length of one degree of longitude at the city centre.
KM_PER_DEGREE_LON = 83.52

_HOURS_PER_DAY = 24


def fit_duration_model(trips: DataFrame) -> PipelineModel:
    """Fit a ridge regression on the log of `actual_seconds`, in one pass over trips within the city.

    The log transform makes rush-hour and location effects multiplicative, and limits the influence of
    outliers whose end time was reported far too late.
    """
    features = _duration_features()
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    regression = LinearRegression(
        labelCol="log_seconds", solver="normal", regParam=0.001
    )
    training = trips.withColumns({**features, "log_seconds": log("actual_seconds")})
    return Pipeline(stages=[assembler, regression]).fit(training)


def predict_durations(model: PipelineModel, trips: DataFrame) -> DataFrame:
    """Add `predicted_seconds`, using only each trip's coordinates and `start_ts`."""
    clamped_seconds = least(
        greatest(exp("prediction"), lit(MIN_TRIP_SECONDS)), lit(MAX_TRIP_SECONDS)
    )
    predictions = model.transform(trips.withColumns(_duration_features()))
    return predictions.select(
        *trips.columns, clamped_seconds.alias("predicted_seconds")
    )


def trip_duration_model(
    spark: SparkSession, data_dir: str, holdout_start: date = HOLDOUT_START_DATE
) -> DataFrame:
    """Return the actual and predicted duration of each trip in the holdout set."""
    valid_trips = filter_within_geofence(TRIPS.read(spark, data_dir)).filter(
        duration_seconds().between(MIN_TRIP_SECONDS, MAX_TRIP_SECONDS)
    )
    trips = materialize(
        deduplicate_trips(
            valid_trips, "start_ts", *COORDINATES, actual_seconds=duration_seconds()
        )
    )
    is_holdout = col("start_ts").cast("date") >= holdout_start
    training = trips.filter(~is_holdout)
    holdout = trips.filter(is_holdout)
    if training.isEmpty():
        # Without training data, fall back to a baseline of one minute plus three minutes per kilometre.
        predictions = holdout.withColumn(
            "predicted_seconds", 60 + 180 * distance_km(START, END)
        )
    else:
        predictions = predict_durations(fit_duration_model(training), holdout)
    return predictions.select("trip_id", "actual_seconds", "predicted_seconds")


def forecast_starts(history: DataFrame) -> DataFrame:
    """Forecast a day's `predicted_starts` per block and hour from `starts` per `block_id`, `day` and `start_hour`.

    Each block's daily volume is distributed according to the citywide hourly profile. The block's own
    profile contributes only to the extent that it differs from the city's by more than chance
    (James-Stein shrinkage), since a few days of data for one block are mostly noise.
    """
    daily_totals = history.groupBy("day").agg(
        F.sum("starts").cast("double").alias("starts")
    )
    # Use the effective number of days, so outlier dates with few trips have negligible weight.
    total_starts, effective_days = daily_totals.selectExpr(
        "sum(starts)", "pow(sum(starts), 2) / sum(starts * starts)"
    ).first()
    hourly_profile = history.groupBy("start_hour").agg(
        (F.sum("starts") / lit(total_starts)).alias("city_share")
    )
    observed = (
        history.select("block_id")
        .distinct()
        .withColumn("start_hour", explode(sequence(lit(0), lit(_HOURS_PER_DAY - 1))))
        .unionByName(history, allowMissingColumns=True)
        .groupBy("block_id", "start_hour")
        .agg(zeroifnull(F.sum("starts")).alias("starts"))
        .join(broadcast(hourly_profile), "start_hour", "left")
    )

    block_window = Window.partitionBy("block_id")
    expected = observed.withColumn(
        "expected", F.sum("starts").over(block_window) * zeroifnull("city_share")
    )
    deviation = col("starts") - col("expected")
    chi_squared = F.sum(try_divide(deviation * deviation, "expected")).over(
        block_window
    )
    block_weight = greatest(
        1 - try_divide(lit(_HOURS_PER_DAY - 1), chi_squared), lit(0.0)
    )
    predicted = (col("expected") + block_weight * deviation) / lit(effective_days)
    return expected.select(
        "block_id", "start_hour", predicted.alias("predicted_starts")
    )


def demand_forecast(
    spark: SparkSession,
    data_dir: str,
    day: date = HOLDOUT_START_DATE,
    grid: Grid = CITY,
    block_side: int = 50,
) -> DataFrame:
    """Return the actual trip starts per block and hour on `day`, with forecasts based on the preceding days."""
    trip_starts = deduplicate_trips(
        TRIPS.read(spark, data_dir).filter(
            all_not_null("start_ts") & grid.contains(START)
        ),
        block_id=grid.block_id(START, block_side),
        day=col("start_ts").cast("date"),
        start_hour=F.hour("start_ts"),
    )
    counts = materialize(
        trip_starts.groupBy("block_id", "day", "start_hour").agg(
            count("*").alias("starts")
        )
    )
    forecast = forecast_starts(counts.filter(col("day") < day))
    return forecast.join(
        counts.filter(col("day") == day), ["block_id", "start_hour"], "left"
    ).select(
        "block_id",
        "start_hour",
        zeroifnull("starts").alias("actual_starts"),
        "predicted_starts",
    )


def trip_start_clusters(
    spark: SparkSession,
    data_dir: str,
    num_clusters: int = 12,
    tolerance_km: float = 0.08,
) -> DataFrame:
    """Cluster trip starts with k-means to find waiting locations for idle cars, numbered from west to east."""
    starts = deduplicate_trips(
        TRIPS.read(spark, data_dir).filter(CITY.contains(START)),
        x=(START.lon - CITY.west) * KM_PER_DEGREE_LON,
        y=(START.lat - CITY.south) * KM_PER_DEGREE,
    )
    cluster = struct(
        (col("x") / KM_PER_DEGREE_LON + CITY.west).alias("center_lon"),
        (col("y") / KM_PER_DEGREE + CITY.south).alias("center_lat"),
        col("points").alias("starts"),
        col("squared_distance").alias("squared_km"),
    )
    sorted_clusters = k_means(starts, num_clusters, tolerance_km).agg(
        sort_array(collect_list(cluster)).alias("clusters")
    )
    indexed_clusters = sorted_clusters.select(
        posexplode("clusters").alias("cluster_no", "cluster")
    )
    return indexed_clusters.select("cluster_no", "cluster.*")


def _duration_features() -> dict[str, Column]:
    km = distance_km(START, END)
    log_km = log(km + 0.1)
    heading_radians = radians(zeroifnull(heading(START, END)))
    east_offset = (START.lon + END.lon - CITY.west - CITY.east) / (
        CITY.east - CITY.west
    )
    north_offset = (START.lat + END.lat - CITY.south - CITY.north) / (
        CITY.north - CITY.south
    )
    start_hour = F.hour("start_ts")
    return {
        "log_km": log_km,
        "log_km_squared": log_km * log_km,
        "stands_still": km == 0,
        "eastward": cos(heading_radians),
        "southward": sin(heading_radians),
        "diagonal": F.abs(sin(2 * heading_radians)),
        "east_of_middle": east_offset,
        "north_of_middle": north_offset,
        "far_from_middle": east_offset * east_offset + north_offset * north_offset,
        **{
            f"starts_at_{hour}": start_hour == hour for hour in range(1, _HOURS_PER_DAY)
        },
    }
