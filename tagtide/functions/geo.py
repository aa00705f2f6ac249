"""Parse and validate post coordinates."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr


def _parse_coordinate_pair(
    pair_col: str, longitude_at: int, latitude_at: int
) -> Column:
    longitude = f"get({pair_col}, {longitude_at})"
    latitude = f"get({pair_col}, {latitude_at})"
    return expr(
        f"CASE WHEN size({pair_col}) = 2 AND abs({longitude}) <= 180 AND abs({latitude}) <= 90 "
        f"THEN struct({longitude} AS longitude, {latitude} AS latitude) END"
    )


def parse_point(coordinates_col: str, geo_col: str) -> Column:
    """Return the first valid (longitude, latitude) from the feed's two point fields, or null.

    ``coordinates_col`` stores longitude first, while ``geo_col`` stores latitude first.
    """
    return coalesce(
        _parse_coordinate_pair(
            f"{coordinates_col}.coordinates", longitude_at=0, latitude_at=1
        ),
        _parse_coordinate_pair(f"{geo_col}.coordinates", longitude_at=1, latitude_at=0),
    )
