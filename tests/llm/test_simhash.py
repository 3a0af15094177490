"""SimHash groups against all pairs, on invented texts with small edits."""

from __future__ import annotations

import random
import re

import xxhash

from seismic_spark.operators.components import smallest_reachable
from seismic_spark.llm.simhash import fingerprint_links, simhash_groups


def _fingerprint(text: str | None) -> int:
    words = (text or "").lower().split()
    runs = [" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _roots(nodes, linked):
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if linked(a, b) and root[a] != root[b]:
                    root[a] = root[b] = min(root[a], root[b])
                    changed = True
    return root


def test_groups_match_all_pairs(table):
    rng = random.Random(9)
    base = [[f"w{rng.randint(0, 999)}" for _ in range(300)] for _ in range(4)]
    rows: list[tuple[int, str | None]] = [(90, None), (91, ""), (92, "One two"), (93, "one TWO")]
    for i in range(40):
        words = list(rng.choice(base))
        for _ in range(rng.randint(0, 4)):
            words[rng.randrange(300)] = "edit"
        rows.append((i, " ".join(words)))
    prints = {i: _fingerprint(t) for i, t in rows}
    want = _roots(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 4)
    got = simhash_groups(table(rows, ["simhash", "component_id"]), 4, 4).collect()
    assert {r.doc_id: r.simhash % (1 << 64) for r in got} == prints
    assert {r.doc_id: r.component_id for r in got} == want
    assert len(set(want.values())) < len(want)
    assert simhash_groups(table([]), 4, 4).count() == 0


def test_long_chains_reach_the_smallest_node(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(100, 160)] + [(7, 9), (9, 8), (8, 8)], "src bigint, dst bigint")
    found = {r.node: r.root for r in smallest_reachable(links).collect()}
    assert found == {**{i: 100 for i in range(101, 161)}, 9: 7, 8: 7}


def test_keys_of_fingerprints_are_not_broadcast(spark):
    """Each fingerprint grows into 64 keys, too many for the driver even where the fingerprints are few."""
    prints = spark.range(1000).selectExpr("xxhash64(id) AS simhash")
    plan = fingerprint_links(prints, 4)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan
    assert "BroadcastExchange" not in plan


def test_groups_are_not_broadcast(table):
    """The groups grow with the documents; they would fill the driver's memory in the end."""
    groups = simhash_groups(table([(i, f"text number {i}") for i in range(50)]), 4, 4)
    assert len(groups.collect()) == 50
    assert not re.search("BroadcastHashJoin.* Inner", groups._jdf.queryExecution().executedPlan().toString())
