"""SQL date expressions that are independent of the session time zone."""

from pyspark.sql.types import StructField, TimestampType


def utc_date(time_field: StructField) -> str:
    """Return SQL for the UTC date of a timestamp column. Timezone-naive values are assumed to be in UTC."""
    if isinstance(time_field.dataType, TimestampType):
        return (
            f"date_from_unix_date(int(floor(unix_seconds({time_field.name}) / 86400)))"
        )
    return f"date({time_field.name})"
