"""Derived columns for cleaned incidents, shared by feature engineering and profiling."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from blotter.functions.literals import complex_literal
from blotter.functions.numbers import finite_or_null

DAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

# Inclusive hour range of each time-of-day bucket. All other hours are 'Evening'.
DAY_PARTS = {"Night": (0, 5), "Morning": (6, 11), "Afternoon": (12, 17)}

# Inclusive upper bound of each age group.
AGE_GROUPS = {
    "0-12": 12,
    "13-17": 17,
    "18-25": 25,
    "26-35": 35,
    "36-45": 45,
    "46-55": 55,
    "56-65": 65,
    "66+": 120,
}

UNKNOWN = "Unknown"


def hour() -> Column:
    """Extract the hour from `time_occ`, which is encoded as HHMM."""
    return F.floor(F.col("time_occ") / 100).cast("int")


def day_name() -> Column:
    return complex_literal(DAY_NAMES, "array<string>")[F.weekday("date_occ")]


def time_of_day() -> Column:
    hour_of_day = hour()
    label = F.when(hour_of_day.isNull(), UNKNOWN)
    for day_part, (start_hour, end_hour) in DAY_PARTS.items():
        label = label.when(hour_of_day.between(start_hour, end_hour), day_part)
    return label.otherwise("Evening")


def known_age() -> Column:
    """Return the victim's age, or null if it is missing or not positive (0 is a placeholder)."""
    age = finite_or_null("vict_age")
    return F.when(age > 0, age)


def age_group() -> Column:
    """Return the victim's age group, or null for ages above the highest bound."""
    age = known_age()
    label = F.when(age.isNull(), UNKNOWN)
    for group, max_age in AGE_GROUPS.items():
        label = label.when(age <= max_age, group)
    return label


def has_coordinates() -> Column:
    """Check that both coordinates are finite, using plain comparisons to allow Parquet predicate pushdown."""
    lat = F.col("lat")
    lon = F.col("lon")
    infinity = float("inf")
    return (lat > -infinity) & (lat < infinity) & (lon > -infinity) & (lon < infinity)


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, and 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)
