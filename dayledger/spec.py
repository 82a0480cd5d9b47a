"""Table specification for a keyed daily time series.

Every operator in the package takes its key, date and measure columns from a
``TableSpec`` so the same jobs serve any entity-per-day dataset.  ``WEATHER`` is
the preset for daily weather observations per city.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T


@dataclass(frozen=True)
class TableSpec:
    entity: str
    date: str
    measures: tuple[str, ...]
    # Inclusive plausible bounds per measure, in measure order.
    ranges: dict[str, tuple[float, float]] = field(default_factory=dict)
    null_tolerance: float = 0.10
    # The pair of measures whose order is checked: (high, low).
    ordered_pair: tuple[str, str] | None = None
    unique_check: str = "unique_key"
    unique_detail: str = "duplicate keys"
    order_check: str = "high_not_below_low"
    order_detail: str = "rows where high is below low"
    completeness_check: str = "completeness"
    completeness_noun: str = "entities"

    @property
    def key(self) -> tuple[str, str]:
        return (self.entity, self.date)

    @property
    def fact_columns(self) -> tuple[str, ...]:
        return (self.entity, self.date, *self.measures)

    @property
    def csv_header(self) -> str:
        return ",".join(self.fact_columns)


# Daily weather measures, in their fixed order.
WEATHER_MEASURES = (
    "temperature_2m_max",
    "temperature_2m_min",
    "temperature_2m_mean",
    "precipitation_sum",
    "windspeed_10m_max",
)

# Lowest and highest value that passes, in °C, mm a day and km/h.
WEATHER_RANGES = {
    "temperature_2m_max": (-60.0, 60.0),
    "temperature_2m_min": (-70.0, 50.0),
    "temperature_2m_mean": (-65.0, 55.0),
    "precipitation_sum": (0.0, 500.0),
    "windspeed_10m_max": (0.0, 200.0),
}

WEATHER = TableSpec(
    entity="city_id",
    date="observed_date",
    measures=WEATHER_MEASURES,
    ranges=WEATHER_RANGES,
    null_tolerance=0.10,
    ordered_pair=("temperature_2m_max", "temperature_2m_min"),
    unique_check="unique_city_date",
    unique_detail="duplicate (city_id, observed_date) pairs",
    order_check="max_not_below_min",
    order_detail="rows where max temperature is below min",
    completeness_check="completeness_cities",
    completeness_noun="cities",
)

# Days the source archive needs before a day is settled.
SOURCE_LAG_DAYS = 6
# Attempts per source request before giving up, and the first backoff wait.
MAX_ATTEMPTS = 4
BACKOFF_SECONDS = 2.0
# Public daily weather archive that source requests target by default.
DEFAULT_ENDPOINT = "https://archive-api.open-meteo.com/v1/archive"
# Run log messages are cut to this many characters.
MESSAGE_LIMIT = 500
# Expected number of cities in one landed batch.
DEFAULT_EXPECTED_CITIES = 10


def _measure_fields(nullable: bool = True) -> list[T.StructField]:
    return [T.StructField(m, T.DoubleType(), nullable) for m in WEATHER_MEASURES]


# A flattened batch row as landed, before validation: dates are still text.
BATCH_SCHEMA = T.StructType(
    [
        T.StructField("city_id", T.StringType()),
        T.StructField("city_name", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("observed_date", T.StringType()),
        *_measure_fields(),
    ]
)

LANDED_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType(), False),
        T.StructField("landed_at", T.TimestampType(), False),
        *BATCH_SCHEMA.fields,
    ]
)

FACT_SCHEMA = T.StructType(
    [
        T.StructField("city_id", T.StringType(), False),
        T.StructField("observed_date", T.DateType(), False),
        *_measure_fields(),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

DIM_SCHEMA = T.StructType(
    [
        T.StructField("city_id", T.StringType(), False),
        T.StructField("city_name", T.StringType(), False),
        T.StructField("country", T.StringType(), False),
        T.StructField("latitude", T.DoubleType(), False),
        T.StructField("longitude", T.DoubleType(), False),
    ]
)

RUN_LOG_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType(), False),
        T.StructField("started_at", T.TimestampType(), False),
        T.StructField("finished_at", T.TimestampType()),
        T.StructField("target_start", T.DateType()),
        T.StructField("target_end", T.DateType()),
        T.StructField("rows_loaded", T.LongType()),
        T.StructField("status", T.StringType(), False),
        T.StructField("quality_passed", T.BooleanType()),
        T.StructField("message", T.StringType()),
        T.StructField("batch_id", T.LongType()),
    ]
)

CHECK_FIELDS = ["name", "passed", "blocking", "detail", "failing_rows"]
