from blockfold.operators import graph


def _union_find(pairs, vertices):
    parent = {v: v for v in vertices}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    comp = {}
    for v in vertices:
        comp.setdefault(find(v), []).append(v)
    return {v: min(members) for members in comp.values() for v in members}


def test_components_of_a_long_chain_and_isolated_vertex(spark):
    # A path 0-1-2-...-40 written out of order plus an isolated vertex and a self-loop.
    names = [f"v{i:03d}" for i in range(41)]
    edges = [(names[i + 1], names[i]) for i in range(40)][::-1] + [("z", "z")]
    e = spark.createDataFrame(edges, "src string, dst string")
    v = spark.createDataFrame([(n,) for n in names + ["z", "solo"]], "id string")
    got = {r.id: r.component for r in graph.connected_components(v, e).collect()}
    assert all(got[n] == "v000" for n in names)
    assert got["z"] == "z" and got["solo"] == "solo"
