"""Date and month expressions. Months are formatted as ``yyyy-MM``; a sequential month index supports window ranges."""


def parse_strict_date(text: str) -> str:
    """Parse a valid date in exactly ``yyyy-MM-dd`` format; return null otherwise."""
    return rf"CASE WHEN {text} RLIKE r'\A(?!0000)\d\d\d\d-\d\d-\d\d\z' THEN try_cast({text} AS DATE) END"


def date_field(date: str, index: int) -> str:
    """Extract a hyphen-separated field from a date string by zero-based index, without validation."""
    return f"get(split(CAST({date} AS STRING), '-'), {index})"


def is_valid_month(text: str) -> str:
    """Check whether a string matches ``yyyy-MM`` exactly; false for null."""
    return rf"coalesce({text} RLIKE r'\A\d\d\d\d-(0[1-9]|1[0-2])\z', false)"


def month_of(date: str) -> str:
    return f"left(CAST({date} AS STRING), 7)"


def lookup_month(date: str, years: range) -> str:
    """Compute ``month_of`` for a date within ``years`` by array lookup, which is much cheaper than date formatting."""
    months = ", ".join(
        f"'{year:04d}-{month:02d}'" for year in years for month in range(1, 13)
    )
    return f"array({months})[(year({date}) - {years.start}) * 12 + month({date}) - 1]"


def year_of_month(month: str) -> str:
    return f"CAST(left({month}, 4) AS INT)"


def calendar_month(month: str) -> str:
    """Return the month number, from 1 (January) to 12 (December)."""
    return f"CAST(right({month}, 2) AS INT)"


def month_index(month: str) -> str:
    """Return the number of months since January of year 0."""
    return f"({year_of_month(month)} * 12 + {calendar_month(month)} - 1)"


def month_at_index(index: str) -> str:
    """Convert a month index to ``yyyy-MM``; the inverse of ``month_index``."""
    return f"concat(lpad(string(({index}) DIV 12), 4, '0'), '-', lpad(string(({index}) % 12 + 1), 2, '0'))"
