"""Identity clusters against a union-find over the same email keys."""

import pytest

from ledgerwise import runs
from ledgerwise.operators.identity import customer_identity_resolution
from ledgerwise.plans.reports import CLV_REPORT_SQL
from tests.compare import duckdb_result


def _email_key(email):
    if email is None:
        return None
    key = email.strip().lower()
    return key if "@" in key else None


def _union_find_clusters(records) -> dict[int, tuple[int, int]]:
    parent: dict[int, int] = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    first_owner: dict[str, int] = {}
    for cid, email in records:
        parent.setdefault(cid, cid)
        key = _email_key(email)
        if key is None:
            continue
        if key in first_owner:
            a, b = find(cid), find(first_owner[key])
            if a != b:
                parent[max(a, b)] = min(a, b)
        else:
            first_owner[key] = cid
    members: dict[int, list[int]] = {}
    for cid in parent:
        members.setdefault(find(cid), []).append(cid)
    out = {}
    for ids in members.values():
        for cid in ids:
            out[cid] = (min(ids), len(ids))
    return out


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_clusters_match_union_find(spark, data_root, folder):
    source = f"{data_root}/{folder}"
    records = duckdb_result(source, "SELECT customer_id, email FROM raw_customers").rows
    expected = _union_find_clusters(records)
    got = runs.customer_identity_resolution(spark, source).collect()
    assert len(got) == len(expected)
    assert {r.customer_id: (r.cluster_id, r.cluster_size) for r in got} == expected
    assert all(r.cluster_id <= r.customer_id for r in got)


def test_case_padding_and_chains(spark):
    # Made-up records: 1-2 share an address in different case and padding,
    # 2-3 share another, 4 has only placeholders, 5 repeats its own address.
    rows = [
        (1, " Ann@Example.com"),
        (2, "ann@example.COM\t"),
        (2, "a.n@example.org"),
        (3, "A.N@EXAMPLE.ORG"),
        (4, "n/a"),
        (4, "   "),
        (4, None),
        (5, "solo@example.net"),
        (5, "SOLO@example.net "),
        (6, "Élise@exemple.fr"),
        (7, "élise@EXEMPLE.fr"),
    ]
    customers = spark.createDataFrame(rows, "customer_id bigint, email string")
    got = {r.customer_id: (r.cluster_id, r.cluster_size) for r in customer_identity_resolution(customers).collect()}
    assert got == {
        1: (1, 3),
        2: (1, 3),
        3: (1, 3),
        4: (4, 1),
        5: (5, 1),
        6: (6, 2),
        7: (6, 2),
    }


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_merge_impact_matches_union_find_and_clv(spark, data_root, folder):
    source = f"{data_root}/{folder}"
    records = duckdb_result(source, "SELECT customer_id, email FROM raw_customers").rows
    clusters = _union_find_clusters(records)
    clv = {r[0]: (r[2], r[3]) for r in duckdb_result(source, CLV_REPORT_SQL).rows}
    cluster_totals: dict[int, tuple[int, float]] = {}
    for cid, (cluster, size) in clusters.items():
        if size > 1:
            orders, value = cluster_totals.get(cluster, (0, 0.0))
            cluster_totals[cluster] = (orders + clv[cid][0], value + clv[cid][1])
    got = runs.customer_merge_impact(spark, source).collect()
    assert [(r.cluster_id, r.customer_id) for r in got] == sorted(
        (cluster, cid) for cid, (cluster, size) in clusters.items() if size > 1
    )
    for r in got:
        orders, value = cluster_totals[r.cluster_id]
        assert r.cluster_size == clusters[r.customer_id][1]
        assert (r.total_orders_placed, r.lifetime_value_usd) == pytest.approx(clv[r.customer_id])
        assert r.cluster_orders == orders
        assert r.cluster_value_usd == pytest.approx(round(value, 2), abs=0.005)
        assert r.value_change_usd == pytest.approx(round(value - clv[r.customer_id][1], 2), abs=0.005)
