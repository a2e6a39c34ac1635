from claimlake.plans import identity, quality


def _union_find(rows):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_ident = {}
    for cust, pan, aad in rows:
        parent.setdefault(cust, cust)
        for ident in (("p", pan), ("a", aad)):
            if ident[1] is not None:
                by_ident.setdefault(ident, []).append(cust)
    for members in by_ident.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comp = {c: find(c) for c in parent}
    size = {}
    for c in comp.values():
        size[c] = size.get(c, 0) + 1
    return {c: (comp[c], size[comp[c]]) for c in comp}


def test_clusters_match_union_find(spark, data_dir):
    for sf in ("odd", "sf0.01"):
        sales = spark.read.parquet(f"{data_dir}/{sf}/policy_sales.parquet")
        digests = quality.normalised_identifier_digests(sales)
        want = _union_find([(r.customer_code, r.pan_digest, r.aadhaar_digest) for r in digests.collect()])
        got = {r.customer_code: (r.cluster_id, r.cluster_size)
               for r in identity.identity_clusters_of(digests).collect()}
        assert got == want


def test_long_chain_is_one_cluster(spark):
    # Made-up digests forming one chain 1-2-3-...-40 through alternating ids.
    rows = [(i, f"t{(i + 1) // 2}", f"n{i // 2}") for i in range(1, 41)]
    df = spark.createDataFrame(rows, "customer_code long, pan_digest string, aadhaar_digest string")
    got = {r.customer_code: (r.cluster_id, r.cluster_size) for r in identity.identity_clusters_of(df).collect()}
    assert got == {i: (1, 40) for i in range(1, 41)}


def test_chain_links_three_codes(spark):
    # Made-up digests: 1 and 2 share a tax id, 2 and 3 share a national id.
    rows = [(1, "t1", "n1"), (2, "t1", "n2"), (3, "t3", "n2"), (4, None, None), (5, "t5", None)]
    df = spark.createDataFrame(rows, "customer_code long, pan_digest string, aadhaar_digest string")
    got = {r.customer_code: (r.cluster_id, r.cluster_size) for r in identity.identity_clusters_of(df).collect()}
    assert got == {1: (1, 3), 2: (1, 3), 3: (1, 3), 4: (4, 1), 5: (5, 1)}


def test_digests_are_worked_out_once(spark):
    # Made-up digests: codes 2k and 2k + 1 share a tax id.
    rows = spark.range(100).selectExpr("id AS customer_code", "CAST(id DIV 2 AS string) AS pan_digest", "CAST(NULL AS string) AS aadhaar_digest")
    reads = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            reads.add(batch.num_rows)
            yield batch

    found = identity.identity_clusters_of(rows.mapInArrow(count, rows.schema))
    assert found.where("cluster_id = customer_code DIV 2 * 2 AND cluster_size = 2").count() == 100
    assert reads.value == 100
