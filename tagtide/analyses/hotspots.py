"""Geographic hotspots: exact grid-based DBSCAN that avoids pairwise comparisons in dense areas.

Points are converted to 3D vectors, scaled so that the neighbourhood radius is 1. This needs no
special handling at the poles or the date line. Space is divided into cubes small enough that all
points in a cube are neighbours. A cube with enough posts therefore contains only core points, and
only the few points in sparse cubes need a neighbour search. Hotspots are connected components of
cubes.
"""

import math
from functools import reduce
from itertools import count, product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, expr, struct

from tagtide.analyses import keywords
from tagtide.graphs.components import label_components
from tagtide.operators.counts import count_by, sum_by
from tagtide.operators.posts import with_point
from tagtide.operators.ranking import number_rows
from tagtide.operators.stop_list import StopList
from tagtide.storage.scratch import Workspace, materialize_to_parquet

EARTH_RADIUS_KM = 6371

_POINT_COLUMNS = ["longitude", "latitude"]
# Just over the square root of 3, so that a cube's diagonal is below 1. Neighbouring points are then
# at most two cubes apart on each axis. A cube id packs its three coordinates into one integer.
_CUBES_PER_UNIT = 1.75
_AXIS_BITS = 21
_REFINEMENT_FACTOR = 4


def keyword_hotspots(
    posts: DataFrame,
    stop: StopList,
    keyword: str,
    radius_km: float = 25,
    min_posts: int = 5,
) -> DataFrame:
    """Run ``find_hotspots`` on the distinct locations of posts that match ``keyword``."""
    matched_posts = keywords.filter_by_keyword(posts, stop, keyword)
    geotagged_posts = with_point(matched_posts).filter("longitude IS NOT NULL")
    return find_hotspots(
        count_by(geotagged_posts, *_POINT_COLUMNS, name="n_posts"), radius_km, min_posts
    )


def find_hotspots(points: DataFrame, radius_km: float, min_posts: int) -> DataFrame:
    """Cluster distinct points weighted by ``n_posts``, adding ``core`` and ``hotspot`` columns.

    A core point has at least ``min_posts`` posts within ``radius_km``, which must be at least 0.02.
    Neighbouring core points share a hotspot, and hotspots are numbered by their smallest core
    point. A non-core point gets the lowest hotspot id among the core points in range, if any.
    """
    with Workspace(points.sparkSession) as workspace:
        points = workspace.store(_assign_cubes(points, radius_km))
        cubes = workspace.store(sum_by(points, "cube", of="n_posts"))
        adjacent_cubes = workspace.store(_find_adjacent_cubes(cubes))
        neighbour_pairs = workspace.store(
            points.join(cubes.filter(f"n < {min_posts:d}"), "cube", "semi")
            .selectExpr(*_POINT_COLUMNS, "cube", "position AS a")
            .join(adjacent_cubes, "cube")
            .join(
                points.selectExpr("cube AS neighbour", "position AS b", "n_posts"),
                "neighbour",
            )
            .filter(_within_radius_sql("a", "b"))
        )
        non_core_points = sum_by(neighbour_pairs, *_POINT_COLUMNS, of="n_posts").filter(
            f"n < {min_posts:d}"
        )
        points = workspace.store(
            points.join(non_core_points, _POINT_COLUMNS, "left").selectExpr(
                "*", "n IS NULL AS core"
            )
        )

        core_points = points.filter("core")
        core_labels = core_points.join(
            workspace.store(
                _assign_hotspot_ids(core_points, adjacent_cubes, workspace)
            ),
            "cube",
        )
        neighbour_labels = neighbour_pairs.join(
            core_labels.selectExpr("position AS b", "hotspot"), "b"
        )
        candidate_labels = core_labels.select(*_POINT_COLUMNS, "hotspot").union(
            neighbour_labels.select(*_POINT_COLUMNS, "hotspot")
        )
        labels = candidate_labels.groupBy(_POINT_COLUMNS).agg(
            expr("min(hotspot) AS hotspot")
        )
        return materialize_to_parquet(
            points.select(*_POINT_COLUMNS, "n_posts", "core").join(
                labels, _POINT_COLUMNS, "left"
            )
        )


def _assign_cubes(points: DataFrame, radius_km: float) -> DataFrame:
    chord = 2 * math.sin(radius_km / EARTH_RADIUS_KM / 2)
    if _CUBES_PER_UNIT / chord + 3 > 1 << _AXIS_BITS - 1:
        raise ValueError("radius_km is too small")
    position_sql = f"""struct(
        cos(radians(latitude)) * cos(radians(longitude)) / {chord!r}D AS x,
        cos(radians(latitude)) * sin(radians(longitude)) / {chord!r}D AS y,
        sin(radians(latitude)) / {chord!r}D AS z)"""
    cube_id_sql = " + ".join(
        f"floor(position.{axis} * {_CUBES_PER_UNIT}D) * {1 << _AXIS_BITS * axis_index}L"
        for axis_index, axis in enumerate("xyz")
    )
    return points.selectExpr("*", f"{position_sql} AS position").selectExpr(
        "*", f"{cube_id_sql} AS cube"
    )


def _find_adjacent_cubes(cubes: DataFrame) -> DataFrame:
    """Pair each ``cube`` with every non-empty ``neighbour`` within two cubes, including itself."""
    offsets = [
        x + (y << _AXIS_BITS) + (z << 2 * _AXIS_BITS)
        for x, y, z in product(range(-2, 3), repeat=3)
    ]
    with_offsets = cubes.selectExpr(
        "cube",
        f"explode(array({', '.join(f'{offset}L' for offset in offsets)})) AS shift",
    )
    return with_offsets.selectExpr("cube", "cube + shift AS neighbour").join(
        cubes.selectExpr("cube AS neighbour"), "neighbour"
    )


def _within_radius_sql(a: str, b: str) -> str:
    return " + ".join(f"pow({a}.{axis} - {b}.{axis}, 2)" for axis in "xyz") + " <= 1"


def _assign_hotspot_ids(
    core_points: DataFrame, adjacent_cubes: DataFrame, workspace: Workspace
) -> DataFrame:
    nodes = core_points.groupBy(expr("cube AS node")).agg(
        F.min(struct(*_POINT_COLUMNS)).alias("smallest")
    )
    components = workspace.store(
        label_components(
            nodes, _find_connected_cubes(core_points, adjacent_cubes, workspace)
        )
    )
    min_points = components.groupBy("component").agg(expr("min(smallest) AS smallest"))
    hotspot_ids = number_rows(min_points, [asc("smallest")], "hotspot")
    return components.join(hotspot_ids, "component").selectExpr(
        "node AS cube", "hotspot"
    )


def _find_connected_cubes(
    core_points: DataFrame, adjacent_cubes: DataFrame, workspace: Workspace
) -> DataFrame:
    """Return the cube pairs ``a``, ``b`` connected by two core points within the radius.

    A pair of bounding boxes is accepted if their sample points are within the radius, and pruned
    if their bounds are too far apart. Only unresolved pairs are subdivided, down to single points
    if necessary.
    """
    min_squared_distance_sql = " + ".join(
        f"pow(greatest(a.low_{axis} - b.high_{axis}, b.low_{axis} - a.high_{axis}, 0), 2)"
        for axis in "xyz"
    )
    candidate_pairs = adjacent_cubes.filter("cube < neighbour").selectExpr(
        "array(cube) AS in_a", "array(neighbour) AS in_b"
    )
    edges_by_level, parent_sql = [], "array(cube)"
    for level in count():
        grid_coordinates = (
            f"floor(position.{axis} * {_CUBES_PER_UNIT * _REFINEMENT_FACTOR**level}D)"
            for axis in "xyz"
        )
        box_sql = f"array(cube, {', '.join(grid_coordinates)})"
        boxes = workspace.store(_build_bounding_boxes(core_points, box_sql, parent_sql))
        box_pairs, metrics = workspace.store_measured(
            candidate_pairs.join(boxes.toDF("in_a", "a"), "in_a")
            .join(boxes.toDF("in_b", "b"), "in_b")
            .filter(f"{min_squared_distance_sql} <= 1")
            .selectExpr(
                "a.box AS in_a",
                "b.box AS in_b",
                f"{_within_radius_sql('a.sample', 'b.sample')} AS near",
            )
            .selectExpr("*", "in_a[0] AS a", "in_b[0] AS b"),
            n_open="count_if(NOT near)",
        )
        edges_by_level.append(box_pairs.filter("near").select("a", "b"))
        if metrics["n_open"] == 0:
            return reduce(DataFrame.union, edges_by_level)
        candidate_pairs = box_pairs.join(edges_by_level[-1], ["a", "b"], "anti").select(
            "in_a", "in_b"
        )
        parent_sql = box_sql


def _build_bounding_boxes(
    core_points: DataFrame, box_sql: str, parent_sql: str
) -> DataFrame:
    """Return each box's parent and a struct with its tight bounds and one ``sample`` point."""
    bounds = [
        expr(f"{agg_func}(position.{axis}) AS {prefix}_{axis}")
        for axis in "xyz"
        for prefix, agg_func in (("low", "min"), ("high", "max"))
    ]
    return (
        core_points.groupBy(expr(f"{parent_sql} AS parent"), expr(f"{box_sql} AS box"))
        .agg(expr("min(position) AS sample"), *bounds)
        .selectExpr("parent", "struct(*) AS described")
    )
