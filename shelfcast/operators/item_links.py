"""Graph traversal of the item hierarchy and production catalogs, to any depth.

Traversals are iterative joins. Each iteration is checkpointed, which truncates the query plan and allows
recovery from executor loss. Iteration stops on convergence rather than at a fixed depth.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.operators.joins import join_lookup
from shelfcast.operators.rows import union_by_name
from shelfcast.storage.scratch import checkpoint, working_tables

LINK_KEYS = ("store_id", "entity_id", "item_id")


def get_direct_parents(item_links: DataFrame) -> DataFrame:
    """Map each `child_id` to its direct `parent_id`, choosing the smallest if there are several."""
    links = item_links.where("link_kind = 'parent'")
    return links.groupBy(F.col("entity_id").alias("child_id")).agg(
        F.min("item_id").alias("parent_id")
    )


def resolve_root_parents(item_links: DataFrame) -> DataFrame:
    """Return each child's root parent and hop count, or flag it as `cyclic` if it never reaches a root.

    Uses pointer jumping, so the number of iterations is logarithmic in the depth. Every iteration resolves at
    least one row while acyclic chains remain, so rows still unresolved at convergence are in or lead into a cycle.
    """

    def jump_pointers(paths: DataFrame) -> DataFrame:
        ancestors = paths.selectExpr(
            "child_id AS via", "reached AS beyond", "hops AS more", "is_open AS goes_on"
        )
        return paths.join(
            ancestors, F.expr("reached = via AND is_open"), "left"
        ).selectExpr(
            "child_id",
            "coalesce(beyond, reached) AS reached",
            "hops + coalesce(more, 0) AS hops",
            "coalesce(goes_on, false) AS is_open",
        )

    initial_paths = get_direct_parents(item_links).selectExpr(
        "child_id", "parent_id AS reached", "1L AS hops", "true AS is_open"
    )
    return _iterate_until_converged(initial_paths, jump_pointers, "is_open").selectExpr(
        "child_id AS item_id",
        "CASE WHEN NOT is_open THEN reached END AS root_id",
        "CASE WHEN NOT is_open THEN int(hops) END AS hops",
        "is_open AS cyclic",
    )


def aggregate_production_links(item_links: DataFrame) -> DataFrame:
    """Merge duplicate links in each store's production catalog, summing and counting their non-null coefficients."""
    return (
        item_links.where(
            "link_kind = 'catalog' AND catalog_type = 1 AND store_id IS NOT NULL"
        )
        .groupBy(*LINK_KEYS)
        .agg(
            F.sum("replacement_coeff").alias("coeff"),
            F.count("replacement_coeff").alias("copies"),
        )
    )


def explode_recipes(item_links: DataFrame) -> DataFrame:
    """Compute the units of each final item per unit of an ingredient, summed over all simple paths.

    Traverses backwards from the final items, one link per iteration. A path can only revisit a node within a
    cycle, so `seen` tracks just the nodes visited since entering one. Paths with the same endpoints and `seen`
    set are aggregated into one row, which limits the work when the number of paths is exponential.
    """
    links = checkpoint(aggregate_production_links(item_links).where("copies > 0"))
    reverse_links = flag_cycles(links).withColumnsRenamed(
        {"entity_id": "source", "item_id": "entity_id"}
    )
    frontier = (
        links.select("store_id", "item_id")
        .distinct()
        .join(
            _get_distinct_endpoints(links, "entity_id", "item_id"),
            ["store_id", "item_id"],
            "left_anti",
        )
        .selectExpr(
            "*",
            "item_id AS entity_id",
            "array(item_id) AS seen",
            "1L AS paths",
            "1D AS total_coeff",
        )
    )
    paths_by_length = []
    while not paths_by_length or not frontier.isEmpty():
        frontier = checkpoint(_extend_paths(frontier, reverse_links))
        paths_by_length.append(
            frontier.withColumn("hops", F.lit(len(paths_by_length) + 1))
        )
    return (
        union_by_name(*paths_by_length)
        .groupBy(*LINK_KEYS)
        .agg(
            F.sum("paths").alias("paths"),
            F.max("hops").alias("max_hops"),
            F.sum("total_coeff").alias("total_coeff"),
        )
    )


def _extend_paths(frontier: DataFrame, reverse_links: DataFrame) -> DataFrame:
    seen = F.expr(
        "IF(loops, sort_array(array_append(seen, source)), array(source)) AS seen"
    )
    return (
        frontier.join(reverse_links, ["store_id", "entity_id"])
        .where("NOT array_contains(seen, source)")
        .groupBy("store_id", "item_id", F.col("source").alias("entity_id"), seen)
        .agg(
            F.expr("sum(paths * copies) AS paths"),
            F.expr("sum(total_coeff * coeff) AS total_coeff"),
        )
    )


def flag_cycles(links: DataFrame) -> DataFrame:
    """Add a `loops` column that is true for links that are part of a cycle.

    Each node is labeled with its minimum ancestor and minimum descendant. Nodes in a cycle share both labels,
    so a link whose endpoints' labels differ is acyclic. If all four labels are equal, both endpoints are in that
    node's strongly connected component. Undecided links are processed again with a pseudorandom node order.
    """
    with working_tables(links.sparkSession) as materialize:
        remaining, cyclic_links = links.select(*LINK_KEYS), [
            links.select(*LINK_KEYS).limit(0)
        ]
        while not (
            remaining := materialize(_prune_dangling_links(remaining))
        ).isEmpty():
            sort_key = (
                F.col("mark")
                if len(cyclic_links) == 1
                else F.xxhash64("mark", F.lit(len(cyclic_links)))
            )
            labels = _propagate_min_labels(remaining, sort_key, materialize)
            sources, targets = (
                labels.withColumnRenamed("id", endpoint_col)
                for endpoint_col in ("entity_id", "item_id")
            )
            matched = remaining.join(sources, ["store_id", "entity_id"]).join(
                targets, ["store_id", "item_id", "up", "down"]
            )
            cyclic_links.append(matched.where("up = down").select(*LINK_KEYS))
            remaining = matched.where("up != down").select(*LINK_KEYS)
        cycle_flags = union_by_name(*cyclic_links).withColumn("loops", F.lit(True))
        return checkpoint(
            links.join(cycle_flags, list(LINK_KEYS), "left").fillna({"loops": False})
        )


def _prune_dangling_links(links: DataFrame) -> DataFrame:
    """Drop links with no predecessor or no successor, which cannot be in a cycle. This is nearly all of a catalog."""
    with_predecessor = join_lookup(
        links,
        _get_distinct_endpoints(links, "item_id", "entity_id"),
        ["store_id", "entity_id"],
        "left_semi",
    )
    return join_lookup(
        with_predecessor,
        _get_distinct_endpoints(links, "entity_id", "item_id"),
        ["store_id", "item_id"],
        "left_semi",
    )


def _propagate_min_labels(
    links: DataFrame, sort_key: Column, store: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Label each `id` with its minimum ancestor (`up`) and descendant (`down`) by `sort_key`, itself included.

    Each node reads labels from its neighbours and from the node that its label points to. This pointer jumping
    propagates labels further on each iteration.
    """
    label_keys = ["store_id", "is_up", "id"]
    neighbours = union_by_name(
        links.selectExpr(
            "store_id", "true AS is_up", "item_id AS id", "entity_id AS via"
        ),
        links.selectExpr(
            "store_id", "false AS is_up", "entity_id AS id", "item_id AS via"
        ),
    )

    def propagate(labels: DataFrame) -> DataFrame:
        label_sources = union_by_name(
            neighbours, labels.selectExpr(*label_keys, "mark AS via")
        )
        messages = label_sources.join(
            labels.selectExpr("store_id", "is_up", "id AS via", "mark"),
            ["store_id", "is_up", "via"],
        )
        min_label = F.min_by("mark", sort_key)
        candidates = union_by_name(
            messages, labels.selectExpr(*label_keys, "mark", "mark AS held")
        ).groupBy(*label_keys)
        return candidates.agg(
            min_label.alias("mark"), (min_label != F.max("held")).alias("moved")
        )

    nodes = neighbours.select("store_id", "id").distinct()
    labels = store(
        propagate(
            nodes.selectExpr("*", "id AS mark", "explode(array(true, false)) AS is_up")
        )
    )
    while not labels.where("moved").isEmpty():
        labels = store(propagate(labels))
    min_ancestor = F.max_by("mark", "is_up").alias("up")
    min_descendant = F.min_by("mark", "is_up").alias("down")
    return labels.groupBy("store_id", "id").agg(min_ancestor, min_descendant)


def _get_distinct_endpoints(
    links: DataFrame, endpoint_col: str, output_col: str
) -> DataFrame:
    """Return each store's distinct `endpoint_col` values, renamed to `output_col`."""
    return links.select("store_id", F.col(endpoint_col).alias(output_col)).distinct()


def _iterate_until_converged(
    df: DataFrame, step: Callable[[DataFrame], DataFrame], condition: str
) -> DataFrame:
    """Repeat `step` until the number of rows that meet `condition` is 0 or stops changing."""
    previous_count = None
    while True:
        df = checkpoint(step(df))
        count = df.where(condition).count()
        if count in (0, previous_count):
            return df
        previous_count = count
