"""Valid ranges for weather measures, and formulas for derived measures."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F


class Range(NamedTuple):
    """An inclusive range from ``low`` to ``high``."""

    low: float
    high: float

    def holds(self, column: str) -> Column:
        """Return whether the column value is in range, or null for null input."""
        return F.col(column).between(self.low, self.high)

    def keep(self, column: str) -> Column:
        """Return the column with out-of-range values replaced by null."""
        return F.when(self.holds(column), F.col(column))


KELVIN = Range(180, 340)
PERCENT = Range(0, 100)
MEASURED_HUMIDITY = Range(1, 100)
LATITUDE = Range(-90, 90)
LONGITUDE = Range(-180, 180)

SENSOR_CELSIUS = Range(-10, 60)
GAUGE_LEVEL = Range(200, 2000)

STATION_MIN_CELSIUS = Range(-10, 30)
STATION_MAX_CELSIUS = Range(-9, 45)
STATION_CELSIUS = Range(-10, 45)
STATION_HUMIDITY = Range(30, 90)
STATION_PRECIPITATION = Range(0, 20)

WET_DAY_MM = 1.0
_FREEZING_KELVIN = 273.15
# Coefficients of the Magnus formula for the saturation pressure of water vapour.
_MAGNUS_A = 17.27
_MAGNUS_B = 237.7
_MAGNUS_HPA = 6.105


def to_celsius(kelvin: Column) -> Column:
    """Convert a temperature from kelvin to degrees Celsius."""
    return kelvin - _FREEZING_KELVIN


def dew_point(celsius: Column, humidity_percent: Column) -> Column:
    """Compute the dew point in degrees Celsius using the Magnus formula."""
    exponent = _vapour_exponent(celsius, humidity_percent)
    return _MAGNUS_B * exponent / (_MAGNUS_A - exponent)


def apparent_celsius(
    celsius: Column, humidity_percent: Column, wind_speed: Column
) -> Column:
    """Compute Steadman's apparent temperature in the shade."""
    vapour_hpa = _MAGNUS_HPA * F.exp(_vapour_exponent(celsius, humidity_percent))
    return celsius + 0.33 * vapour_hpa - 0.7 * wind_speed - 4


def _vapour_exponent(celsius: Column, humidity_percent: Column) -> Column:
    return F.log(humidity_percent / 100) + _MAGNUS_A * celsius / (_MAGNUS_B + celsius)
