"""Unit conversions from the archive's metric codes to US units.

Each conversion keeps the order of floating-point operations fixed (divide by
ten first where the code is in tenths) and rounds the double to two places,
half up, as Spark's ``round`` does on the value's decimal form.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Conversion factors of the warehouse's US units.
MPS_TO_MPH = 2.23694
METERS_TO_MILES = 0.000621371
METERS_TO_FEET = 3.28084
HPA_TO_INHG = 0.02953
MM_TO_INCHES = 0.0393701
CELSIUS_SCALE = 1.8
FAHRENHEIT_ZERO = 32


def round_half_up(x: Column, places: int = 2) -> Column:
    return F.round(x, places)


def tenths_mps_to_mph(x: Column) -> Column:
    """Wind speed in tenths of m/s to mph."""
    return round_half_up(x / 10 * F.lit(MPS_TO_MPH))


def meters_to_miles(x: Column) -> Column:
    """Ceiling height or visibility in metres to miles."""
    return round_half_up(x * F.lit(METERS_TO_MILES))


def tenths_c_to_fahrenheit(x: Column) -> Column:
    """Temperature or dew point in tenths of a degree Celsius to Fahrenheit."""
    return round_half_up(x / 10 * F.lit(CELSIUS_SCALE) + F.lit(FAHRENHEIT_ZERO))


def tenths_hpa_to_inhg(x: Column) -> Column:
    """Sea-level pressure in tenths of a hectopascal to inches of mercury."""
    return round_half_up(x / 10 * F.lit(HPA_TO_INHG))


def tenths_mm_to_inches(x: Column) -> Column:
    """Precipitation depth in tenths of a mm to inches."""
    return round_half_up(x / 10 * F.lit(MM_TO_INCHES))


def meters_to_feet(x: Column) -> Column:
    """Station elevation in metres to feet."""
    return round_half_up(x * F.lit(METERS_TO_FEET))


def exact_difference(a: Column, b: Column, places: int = 2) -> Column:
    """``a - b`` computed in decimal and rounded, returned as a double.

    In doubles 29.92 - 30.01 is -0.08999999999999986; in decimal it is -0.09.
    """
    dec = "decimal(20,6)"
    return F.round(a.cast(dec) - b.cast(dec), places).cast("double")
