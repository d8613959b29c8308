"""Traverse the hierarchy of metered units under each building.

A *listing* is the set of rows that share a ``parent_id``. An item's drill-down link identifies its
child listing. Links may form cycles, and a listing may be reachable by multiple paths.
"""

from collections.abc import Callable, Collection
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadloom.plans.ordered import top_n_per_group, with_row_number
from loadloom.plans.skew import CHUNK_ID, broadcast_if_small, chunk_count
from loadloom.plans.workspace import materialize

BUILDING_PREFIX = "bld-"
# Number of levels traversed per Spark job before intermediate results are materialized.
LEVELS_PER_JOB = 4

_ITEM_KEYS = ["parent_id", "list_position"]
_LISTING_KEYS = ["root_id", "parent_id"]

# Listing ids, as a collection or a single-column DataFrame; None selects all buildings.
Roots = Collection[str] | DataFrame | None


def unit_descendants(listings: DataFrame, roots: Roots = None) -> DataFrame:
    """Return every visit of a depth-first traversal from each root (default: all buildings).

    ``visit_order`` starts at 1 within each ``root_id``. A unit appears once per path to it.
    """
    visits = _traverse_all_paths(listings, roots)
    numbered = with_row_number(visits, ["root_id"], ["positions"], "visit_order")
    return numbered.join(listings.select(*_ITEM_KEYS, "unit_name"), _ITEM_KEYS).select(
        "root_id",
        "visit_order",
        F.size("positions").alias("depth"),
        "parent_id",
        "unit_id",
        "unit_name",
    )


def distinct_units(listings: DataFrame, roots: Roots = None) -> DataFrame:
    """Return each root's distinct units, with the name and ``datasources`` of their first visit.

    Only the first path to each listing is followed, so the cost does not grow with the number of
    paths, which can double with every level.
    """
    items = _select_items(listings)
    visits = _make_frontier_expander(items)(_find_first_paths(items, roots))
    deduped = top_n_per_group(visits, ["root_id", "unit_id"], ["positions"], 1, "_rank")
    details = listings.select(*_ITEM_KEYS, "unit_name", "datasources")
    return deduped.join(details, _ITEM_KEYS).select(
        "root_id", "unit_id", "unit_name", "datasources"
    )


def child_listing_id() -> Column:
    """Return an item's child listing id, or null if its link is missing or self-referencing."""
    target = F.substring_index("links.drilldown.href", "/", -1)
    return F.when((target != "") & (target != F.col("unit_id")), target)


def _select_items(listings: DataFrame) -> DataFrame:
    return listings.select(*_ITEM_KEYS, "unit_id", child_listing_id().alias("below"))


def _initial_frontier(items: DataFrame, roots: Roots) -> DataFrame:
    """Build the initial frontier, with one row per root.

    A *frontier* row records a path to a listing: the listing ids (``trail``) and item ``positions``
    along it. Sorting by ``positions`` gives depth-first order, although traversal is breadth-first.
    """
    parent = F.col("parent_id")
    if not isinstance(roots, DataFrame):
        is_root = (
            parent.startswith(BUILDING_PREFIX)
            if roots is None
            else parent.isin(list(roots))
        )
        roots = items.filter(is_root).select(parent)
    start = {
        "root_id": parent,
        "trail": F.array(parent),
        "positions": F.array().cast("array<int>"),
    }
    return roots.toDF("parent_id").distinct().withColumns(start)


def _make_frontier_expander(items: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Return a function that joins a frontier to its items, salted to split large listings."""
    num_chunks = chunk_count(items, ["parent_id"])
    items = broadcast_if_small(
        items.withColumn(CHUNK_ID, F.pmod("list_position", num_chunks))
    )

    def expand(frontier: DataFrame) -> DataFrame:
        salted = frontier.withColumn(
            CHUNK_ID, F.explode(F.sequence(F.lit(0), num_chunks - 1))
        )
        visits = salted.join(items, ["parent_id", CHUNK_ID]).drop(CHUNK_ID)
        return visits.withColumn(
            "positions", F.concat("positions", F.array("list_position"))
        )

    return expand


def _next_frontier(visits: DataFrame) -> DataFrame:
    """Follow the links in ``visits``, skipping listings already in ``trail`` to avoid cycles."""
    return visits.filter(~F.array_contains("trail", F.col("below"))).select(
        "root_id",
        F.col("below").alias("parent_id"),
        F.concat("trail", F.array("below")).alias("trail"),
        "positions",
    )


def _traverse_all_paths(listings: DataFrame, roots: Roots) -> DataFrame:
    """Traverse every path below the roots breadth-first, processing all roots together."""
    items = _select_items(listings)
    expand = _make_frontier_expander(items)
    frontier = _initial_frontier(items, roots)
    results = []
    while not results or not frontier.isEmpty():
        levels = []
        for _ in range(LEVELS_PER_JOB):
            levels.append(expand(frontier))
            frontier = _next_frontier(levels[-1])
        visits = reduce(DataFrame.unionByName, levels)
        results.append(materialize(visits.repartition("root_id", "positions")))
        is_deepest = F.size("positions") == len(results) * LEVELS_PER_JOB
        frontier = _next_frontier(results[-1].filter(is_deepest))
    return reduce(DataFrame.unionByName, results).drop("below", "trail")


def _find_first_paths(items: DataFrame, roots: Roots) -> DataFrame:
    """Find the first path, in depth-first order, from each root to every reachable listing.

    The first path to a listing extends the first path to its predecessor. It is therefore enough
    to keep the best path found so far and expand it again whenever it improves.
    """

    def keep_first_paths(paths: DataFrame) -> DataFrame:
        return top_n_per_group(paths, _LISTING_KEYS, ["positions"], 1, "_rank").drop(
            "_rank"
        )

    expand = _make_frontier_expander(items.filter(F.col("below").isNotNull()))
    best_paths = frontier = _initial_frontier(items, roots)
    depth = 0
    while not depth or not frontier.isEmpty():
        for _ in range(LEVELS_PER_JOB):
            frontier = keep_first_paths(_next_frontier(expand(frontier)))
            best_paths = best_paths.unionByName(frontier)
        best_paths = materialize(keep_first_paths(best_paths))
        depth = depth + LEVELS_PER_JOB
        frontier = best_paths.filter(F.size("positions") == depth)
    return best_paths
