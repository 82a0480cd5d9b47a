"""Made-up spring weather for three cities."""

from __future__ import annotations

import datetime as dt

from dayledger.spec import LANDED_SCHEMA, WEATHER_MEASURES

CITIES = [
    ("rig", "Riga", "LV", 56.9496, 24.1052),
    ("lis", "Lisbon", "PT", 38.7223, -9.1393),
    ("osl", "Oslo", "NO", 59.9139, 10.7522),
]
_ATTRIBUTES = {c[0]: c for c in CITIES}
ARRIVED = dt.datetime(2025, 3, 9, 6, 30)

# Maximum, minimum and mean temperature, precipitation and wind, day by day from 1 March 2025.
MARCH = [
    (6.5, -1.0, 2.5, 4.0, 31.0),
    (8.0, 0.5, 4.5, 0.0, 19.5),
    (3.5, -4.0, -1.0, 7.5, 44.0),
    (10.0, 2.0, 6.0, 1.0, 12.0),
    (12.5, 3.0, 8.0, 0.0, 25.5),
]


def observation(city_id="rig", observed_date="2025-03-01", day=0, **measures):
    """One landed row: the weather of ``MARCH[day]``, with the given measures in its place."""
    _, name, country, latitude, longitude = _ATTRIBUTES.get(city_id, CITIES[0])
    weather = dict(zip(WEATHER_MEASURES, MARCH[day], strict=True)) | measures
    return {"city_id": city_id, "city_name": name, "country": country, "latitude": latitude,
            "longitude": longitude, "observed_date": observed_date, **weather}


def days(city_id="rig", first=1, n=3):
    """The first ``n`` days of ``MARCH``, dated from the day ``first`` of the month."""
    return [observation(city_id, f"2025-03-{first + k:02d}", k) for k in range(n)]


def batch(spark, rows, batch_id=1):
    names = LANDED_SCHEMA.fieldNames()[2:]
    return spark.createDataFrame(
        [(batch_id, ARRIVED, *(row[name] for name in names)) for row in rows], LANDED_SCHEMA)
