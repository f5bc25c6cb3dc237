"""Date parsing and calendar features, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import array_join, month, reverse, split, weekday, when


def parse_date(text: Column) -> Column:
    """Parse a date in strict yyyy-MM-dd format, returning null for invalid input."""
    return when(text.rlike(r"\A\d{4}-\d{2}-\d{2}\z"), text.try_cast("date"))


def parse_day_first_date(text: Column) -> Column:
    """Parse a date in strict dd-MM-yyyy format, returning null for invalid input."""
    return parse_date(array_join(reverse(split(text, "-")), "-"))


def day_of_week(date_col: Column | str) -> Column:
    """Return the day of the week, from 0 (Monday) to 6 (Sunday)."""
    return weekday(date_col)


def month_of_year(date_col: Column | str) -> Column:
    """Return the month, from 1 (January) to 12 (December)."""
    return month(date_col)


def calendar_fields(date_col: Column | str) -> dict[str, Column]:
    """Return the day-of-week and month features, keyed by column name."""
    return {
        "day_of_week_num": day_of_week(date_col),
        "month_num": month_of_year(date_col),
    }
