"""Column names, types and fixed value lists of the accident data model.

Raw accident reports arrive as text, one column per field of the feed. The
typed table keeps 40 of the 49 raw columns and gives each a proper type once,
at ingest, so that every later operator sees typed columns only.
"""

from __future__ import annotations

# Raw columns, in feed order. Every raw value is text.
RAW_COLUMNS = (
    "id", "source", "tmc", "severity", "start_time", "end_time",
    "start_lat", "start_lng", "end_lat", "end_lng", "distance_mi",
    "description", "number", "street", "side", "city", "county", "state",
    "zipcode", "country", "timezone", "airport_code", "weather_timestamp",
    "temperature_f", "wind_chill_f", "humidity_pct", "pressure_in",
    "visibility_mi", "wind_direction", "wind_speed_mph", "precipitation_in",
    "weather_condition",
    "amenity", "bump", "crossing", "give_way", "junction", "no_exit",
    "railway", "roundabout", "station", "stop", "traffic_calming",
    "traffic_signal", "turning_loop",
    "sunrise_sunset", "civil_twilight", "nautical_twilight",
    "astronomical_twilight",
)

# Raw columns that no report uses; ingest drops them.
UNUSED_COLUMNS = (
    "tmc", "end_lat", "end_lng", "number", "country", "timezone",
    "airport_code", "wind_chill_f", "wind_direction",
)

# Road-feature flag columns and the feature names reports show for them.
ROAD_FEATURE_COLUMNS = (
    "amenity", "bump", "crossing", "give_way", "junction", "no_exit",
    "railway", "roundabout", "station", "stop", "traffic_calming",
    "traffic_signal", "turning_loop",
)
ROAD_FEATURES = (
    "Amenity", "Bump", "Crossing", "Give_Way", "Junction", "No_Exit",
    "Railway", "Roundabout", "Station", "Stop", "Traffic_Calming",
    "Traffic_Signal", "Turning_Loop",
)

TIMESTAMP_COLUMNS = ("start_time", "end_time", "weather_timestamp")
DOUBLE_COLUMNS = (
    "start_lat", "start_lng", "distance_mi", "temperature_f", "humidity_pct",
    "pressure_in", "visibility_mi", "wind_speed_mph", "precipitation_in",
)
INT_COLUMNS = ("severity",)

# The typed table, in output order, with Spark DDL types.
TYPED_COLUMNS = (
    ("id", "string"), ("source", "string"), ("severity", "int"),
    ("start_time", "timestamp_ntz"), ("end_time", "timestamp_ntz"),
    ("start_lat", "double"), ("start_lng", "double"), ("distance_mi", "double"),
    ("description", "string"), ("street", "string"), ("side", "string"),
    ("city", "string"), ("county", "string"), ("state", "string"),
    ("zipcode", "string"), ("weather_timestamp", "timestamp_ntz"),
    ("temperature_f", "double"), ("humidity_pct", "double"),
    ("pressure_in", "double"), ("visibility_mi", "double"),
    ("wind_speed_mph", "double"), ("precipitation_in", "double"),
    ("weather_condition", "string"),
    *((flag, "boolean") for flag in ROAD_FEATURE_COLUMNS),
    ("sunrise_sunset", "string"), ("civil_twilight", "string"),
    ("nautical_twilight", "string"), ("astronomical_twilight", "string"),
)
TYPED_DDL = ", ".join(f"{name} {kind}" for name, kind in TYPED_COLUMNS)

# Change-feed columns that carry new values, and their typed form.
UPDATE_VALUE_COLUMNS = (
    ("severity", "int"), ("end_time", "timestamp_ntz"),
    ("weather_condition", "string"), ("visibility_mi", "double"),
    ("description", "string"),
)

# Day parts by the nearest hour of the start time: first hour, last hour, name.
# Hours 21-23 and 0-4 are both "Night".
DAY_PARTS = (
    (5, 8, "Early Morning"),
    (9, 12, "Late Morning"),
    (13, 15, "Early Afternoon"),
    (16, 17, "Late Afternoon"),
    (18, 20, "Early Evening"),
    (21, 23, "Night"),
    (0, 4, "Night"),
)
DAY_PART_NAMES = (
    "Early Morning", "Late Morning", "Early Afternoon", "Late Afternoon",
    "Early Evening", "Night",
)

# Severity names for levels 1 to 4.
SEVERITY_LABELS = {
    1: "Very Low Severity",
    2: "Low Severity",
    3: "High Severity",
    4: "Very High Severity",
}
LOW_BAND = (1, 2)
HIGH_BAND = (3, 4)
LOW_VISIBILITY_MILES = 5.0

# The ten weather conditions the monthly weather timeline charts.
TOP_WEATHER = (
    "Fair", "Clear", "Mostly Cloudy", "Overcast", "Partly Cloudy", "Cloudy",
    "Scattered Clouds", "Light Rain", "Light Snow", "Rain",
)

# The twenty cities the monthly city chart covers.
TOP_CITIES = (
    "Houston", "Los Angeles", "Charlotte", "Dallas", "Austin", "Raleigh",
    "Atlanta", "Oklahoma City", "Miami", "Baton Rouge", "Nashville",
    "Sacramento", "Orlando", "Phoenix", "Minneapolis", "Seattle", "San Diego",
    "San Antonio", "Richmond", "San Jose",
)

# Weather conditions of the one-city day-part profile.
CITY_WEATHER = (
    "Fair", "Clear", "Mostly Cloudy", "Overcast", "Partly Cloudy", "Cloudy",
    "Scattered Clouds", "Light Rain", "Rain", "Fog", "Heavy Rain", "Haze",
    "Shallow Fog", "Thunder", "Thunderstorm", "Fair / Windy",
    "Cloudy / Windy", "Light Drizzle", "Partly Cloudy / Windy",
    "Mostly Cloudy / Windy",
)

# The city the one-city profile reports describe by default.
PROFILE_CITY = "Houston"

# Hotspot detection defaults: busiest streets examined, points per group,
# and the largest step that still counts as near. A step qualifies when its
# distance rounded to two places is under 10 km, that is at most 9.995 km.
HOTSPOT_STREETS = 100
HOTSPOT_SIZE = 3
HOTSPOT_MAX_STEP_KM = 9.995

EARTH_RADIUS_KM = 6371.0
