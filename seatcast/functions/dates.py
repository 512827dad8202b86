"""Date parts and the cyclical features derived from them."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The cyclical features are defined with this rounded constant and these cycle lengths.
TWO_PI = 2 * 3.14159
CYCLE_LENGTHS = {"day": 31, "month": 12, "weekday": 7, "week": 52}


def weekday(date: Column) -> Column:
    """Return the ISO weekday, where Monday is 1 and Sunday is 7."""
    return F.weekday(date) + 1


def week_start(date: Column) -> Column:
    """Return the Monday on or before the date."""
    return F.date_sub(date, F.weekday(date))


# The week is the ISO week but the year is the calendar year: 2024-12-30 is week 1 of 2024.
DATE_PARTS = {
    "weekday": weekday,
    "month": F.month,
    "day": F.dayofmonth,
    "quarter": F.quarter,
    "week": F.weekofyear,
    "day_of_year": F.dayofyear,
    "year": F.year,
}
TRIG_FUNCTIONS = {"sin": F.sin, "cos": F.cos}
CYCLICAL_COLS = [
    f"{part}_{func_name}" for part in CYCLE_LENGTHS for func_name in TRIG_FUNCTIONS
]


def parts(date: Column) -> dict[str, Column]:
    """Extract the seven date parts, keyed by name."""
    return {name: extract(date) for name, extract in DATE_PARTS.items()}


def encode_cyclical_features(date: Column) -> dict[str, Column]:
    """Encode each cyclical date part as sine and cosine, so December is adjacent to January."""
    angles = {
        part: TWO_PI * DATE_PARTS[part](date) / n for part, n in CYCLE_LENGTHS.items()
    }
    return {
        f"{part}_{func_name}": func(angle)
        for part, angle in angles.items()
        for func_name, func in TRIG_FUNCTIONS.items()
    }
