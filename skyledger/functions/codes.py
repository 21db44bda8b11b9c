"""WMO weather code lookups."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger.functions.columns import ColumnOrName, as_column

# The WMO weather interpretation codes and their labels.
WEATHER_LABELS = {
    0: "Clear sky",
    1: "Mainly clear",
    2: "Partly cloudy",
    3: "Overcast",
    45: "Fog",
    48: "Depositing rime fog",
    51: "Light drizzle",
    53: "Moderate drizzle",
    55: "Dense drizzle",
    56: "Light freezing drizzle",
    57: "Dense freezing drizzle",
    61: "Slight rain",
    63: "Moderate rain",
    65: "Heavy rain",
    66: "Light freezing rain",
    67: "Heavy freezing rain",
    71: "Slight snow fall",
    73: "Moderate snow fall",
    75: "Heavy snow fall",
    77: "Snow grains",
    80: "Slight rain showers",
    81: "Moderate rain showers",
    82: "Violent rain showers",
    85: "Slight snow showers",
    86: "Heavy snow showers",
    95: "Thunderstorm",
    96: "Thunderstorm with slight hail",
    99: "Thunderstorm with heavy hail",
}
UNKNOWN_LABEL = "Unknown"

# Codes in this range, listed or not, mean drizzle, rain, snow or storm.
FIRST_WET_CODE, LAST_WET_CODE = 51, 99


def weather_label(code: ColumnOrName = "weather_code") -> Column:
    """Return the label for a weather code, or ``Unknown`` if the code is null or unlisted."""
    entries = ", ".join(
        f"{wmo_code}, '{label}'" for wmo_code, label in WEATHER_LABELS.items()
    )
    return F.coalesce(
        F.try_element_at(F.expr(f"map({entries})"), as_column(code)),
        F.lit(UNKNOWN_LABEL),
    )


def is_precipitation(code: ColumnOrName = "weather_code") -> Column:
    """Return whether the code indicates precipitation, or null if the code is null."""
    return as_column(code).between(FIRST_WET_CODE, LAST_WET_CODE)
