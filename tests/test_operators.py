"""Operators checked against brute-force Python on frames built here."""

import random

from pyspark.sql import functions as F

from custlens.operators.graph import connected_components, smallest_in_component
from custlens.operators.ranking import positions, tile
from custlens.operators.relational import keep_first, keep_last


def test_positions_and_tiles_match_sorting(spark):
    rnd = random.Random(5)
    # One group holds most rows, values repeat, and a small group has fewer rows than tiles.
    rows = [("big", f"c{i:05d}", rnd.randint(0, 30)) for i in range(3000)]
    rows += [("mid", f"c{i:05d}", rnd.randint(0, 5)) for i in range(47)]
    rows += [("tiny", f"c{i:05d}", i) for i in range(3)]
    df = spark.createDataFrame(rows, "g string, id string, v int").repartition(7)
    got = positions(df, ["g"], [F.col("v").desc(), F.col("id").asc()], "pos")
    sizes = got.groupBy("g").agg(F.count(F.lit(1)).alias("n"))
    got = got.join(sizes, "g").withColumn("t", tile(F.col("pos"), F.col("n"), 5))
    result = {(r["g"], r["id"]): (r["pos"], r["t"]) for r in got.collect()}
    for g in ("big", "mid", "tiny"):
        members = sorted([r for r in rows if r[0] == g], key=lambda r: (-r[2], r[1]))
        n = len(members)
        q, extra = divmod(n, 5)
        bounds, start = [], 0
        for k in range(5):
            size = q + (1 if k < extra else 0)
            bounds += [k + 1] * size
            start += size
        for i, r in enumerate(members):
            assert result[(g, r[1])] == (i + 1, bounds[i])


def test_connected_components_match_union_find(spark):
    rnd = random.Random(11)
    edges = [("m", f"e{rnd.randint(0, 199):03d}", f"v{rnd.randint(0, 120)}") for _ in range(260)]
    # A chain through several values and one value shared by many entities.
    edges += [("m", "e900", "chain1"), ("m", "e901", "chain1"), ("m", "e901", "chain2"), ("m", "e902", "chain2")]
    edges += [("m", f"e{i:03d}", "hot") for i in range(300, 400)]
    entities = sorted({e[1] for e in edges} | {"e999"})
    e_df = spark.createDataFrame(edges, "g string, entity string, value string")
    n_df = spark.createDataFrame([("m", e) for e in entities], "g string, entity string")
    got = {r["entity"]: r["component"] for r in connected_components(e_df, n_df, ["g"]).collect()}
    parent = {e: e for e in entities}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    first = {}
    for _, ent, val in edges:
        if val in first:
            a, b = find(first[val]), find(ent)
            if a != b:
                parent[max(a, b)] = min(a, b)
        else:
            first[val] = ent
    comps = {}
    for e in entities:
        comps.setdefault(find(e), []).append(e)
    want = {e: min(members) for members in comps.values() for e in members}
    assert got == want
    assert got["e999"] == "e999" and got["e902"] == "e900"


def test_long_chain_is_one_component(spark):
    links = [("m", f"e{i:03d}", f"v{j}") for i in range(300) for j in (i, i + 1)]
    edges = spark.createDataFrame(links, "g string, entity string, value string")
    got = connected_components(edges, edges.select("g", "entity"), ["g"]).collect()
    assert len(got) == 300 and {r["component"] for r in got} == {"e000"}


def test_components_without_edges_loops_and_nulls(spark):
    edges = spark.createDataFrame([(1, None), (None, 2), (5, 5), (7, 6), (7, 8), (7, 8)], "a long, b long")
    assert {tuple(r) for r in smallest_in_component(edges).collect()} == {(5, 5), (6, 6), (7, 6), (8, 6)}
    assert smallest_in_component(edges.limit(0)).count() == 0


def test_keep_first_and_last(spark):
    rows = [("a", 3, "x"), ("a", 1, None), ("a", 2, "y"), (None, 5, "n1"), (None, 4, "n2"), ("b", 1, "z")]
    df = spark.createDataFrame(rows, "k string, line_no long, v string")
    first = {r["k"]: r["v"] for r in keep_first(df, ["k"]).collect()}
    assert first == {"a": None, None: "n2", "b": "z"}
    last = {r["k"]: r["v"] for r in keep_last(df, ["k"], ["line_no"]).collect()}
    assert last == {"a": "x", None: "n1", "b": "z"}
