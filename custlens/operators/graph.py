"""Connected components in a number of rounds that grows with the logarithm of the graph.

Each round contracts the graph. Every vertex has a pseudo-random priority and moves to the
vertex of lowest priority among itself and its neighbours; edges whose ends moved to the
same vertex disappear. On average the vertices left shrink by a constant factor whatever
the order of the ids, so a chain of a million links takes a few more rounds than a chain of
ten, and a star takes two. The moves of all rounds are then followed back to label every
vertex.

Moves and remaining edges are written to the session's shared folder once per round: a
lost executor costs a re-read, and neither plans nor their size estimates grow. The minimum over neighbours is a
hash aggregate with map-side combine, and the joins that relabel edges are plain
equi-joins which adaptive execution splits when one vertex has very many edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custlens.session import stored


def component_roots(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``vertex`` and ``root`` for every vertex of an undirected graph given as edges.

    Two vertices have the same ``root`` exactly when a path joins them; which vertex of a
    component is its root is arbitrary. Edges with a null end are ignored, a vertex with
    only a loop is its own root, and repeated edges are allowed.
    """
    edges = edges.select(F.col(a).alias("a"), F.col(b).alias("b")).filter("a is not null and b is not null")
    left = stored(edges.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "edges")
    moves: list[DataFrame] = []
    while not moves or not left.isEmpty():
        both = left.select(F.col("a").alias("vertex"), F.explode(F.array("a", "b")).alias("near")).unionAll(
            left.select(F.col("b").alias("vertex"), F.explode(F.array("a", "b")).alias("near"))
        )
        priority = F.struct(F.xxhash64("near"), F.col("near"))
        move = stored(both.groupBy("vertex").agg(F.min(priority).getField("near").alias("to")), "moves")
        moves.append(move)
        left = stored(
            left.join(move.select(F.col("vertex").alias("a"), F.col("to").alias("ta")), "a")
            .join(move.select(F.col("vertex").alias("b"), F.col("to").alias("tb")), "b")
            .filter("ta <> tb")
            .select(F.least("ta", "tb").alias("a"), F.greatest("ta", "tb").alias("b"))
            .distinct(),
            "edges",
        )
    roots = moves.pop().withColumnRenamed("to", "root")
    while moves:
        later = roots.select(F.col("vertex").alias("to"), "root")
        roots = moves.pop().join(later, "to", "left").select("vertex", F.coalesce("root", "to").alias("root"))
    return roots


def smallest_in_component(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``vertex`` and ``component``: the smallest vertex that a path leads to."""
    roots = stored(component_roots(edges, a, b), "roots")
    smallest = roots.groupBy("root").agg(F.min("vertex").alias("component"))
    return roots.join(smallest, "root").select("vertex", "component")


def connected_components(
    edges: DataFrame, entities: DataFrame, group: list[str], entity: str = "entity", value: str = "value"
) -> DataFrame:
    """Label every entity with the smallest entity id of its component.

    Entities are linked when they share an attribute value. A value is a vertex of its
    own, so a value shared by n entities costs n edges instead of n² pairs. ``edges`` has
    the ``group`` columns (components never cross groups), ``entity`` and ``value``;
    ``entities`` lists every entity (with the ``group`` columns), so that entities without
    edges form components of one. Returns ``group``, ``entity`` and ``component``.
    """
    none = F.lit(None).cast(edges.schema[value].dataType)
    as_entity = F.struct(*group, F.col(entity).alias("entity"), none.alias("value"))
    no_entity = F.lit(None).cast(edges.schema[entity].dataType)
    as_value = F.struct(*group, no_entity.alias("entity"), F.col(value).alias("value"))
    roots = component_roots(edges.select(as_entity.alias("a"), as_value.alias("b"))).filter("vertex.entity is not null")
    roots = roots.select(*[F.col(f"vertex.{g}").alias(g) for g in group], F.col("vertex.entity").alias(entity), "root")
    roots = stored(roots, "roots")
    smallest = roots.groupBy("root").agg(F.min(entity).alias("component"))
    found = roots.join(smallest, "root").select(*group, entity, "component")
    every = entities.select(*group, entity).distinct()
    return every.join(found, [*group, entity], "left").withColumn("component", F.coalesce("component", entity))
