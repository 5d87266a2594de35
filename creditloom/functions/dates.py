"""Date expressions."""

SECONDS_PER_DAY = 86_400


def utc_date(timestamp: str) -> str:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / {SECONDS_PER_DAY})))"


def utc_week(timestamp: str) -> str:
    """Return the start date (Monday) of the timestamp's UTC week."""
    return f"date_sub({utc_date(timestamp)}, weekday({utc_date(timestamp)}))"
