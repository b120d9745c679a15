"""Expressions for a report row's series key and dashboard label."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat_ws, lit, split_part


def coordinate_key(lat: Column | str = "lat", long_: Column | str = "long_") -> Column:
    """Join the non-null coordinates with a comma; return an empty string if both are null."""
    return concat_ws(",", lat, long_)


def parse_coordinate_key(
    coordinates: Column | str = "coordinates",
) -> dict[str, Column]:
    """Parse a series key into ``lat`` and ``long_``. ``long_`` is null without a second number."""
    return {
        name: split_part(coordinates, lit(","), lit(part)).try_cast("double")
        for part, name in enumerate(("lat", "long_"), start=1)
    }


def location_label(
    province: Column | str = "province_state", country: Column | str = "country_region"
) -> Column:
    """Return the province, falling back to the country if it is null."""
    return coalesce(province, country)
