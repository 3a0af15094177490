"""The mix stays within one block of every source's share, and keeps every document."""

from __future__ import annotations

from seismic_spark.llm.mixing import frame, in_mixed_order, mixed_slots, schedule


def test_every_source_stays_within_one_block_of_its_share():
    shares = {"a": 13, "b": 7, "c": 4, "d": 1}
    order = frame(shares) * 2
    for t in range(1, len(order) + 1):
        for source, share in shares.items():
            assert abs(order[:t].count(source) - t * share / 25) < 1


def test_schedule_fills_every_slot_once():
    blocks = {"a": 500, "b": 33, "c": 4, "d": 1}
    used = []
    for _, first, each, end, base, length, slots in schedule(blocks, {"a": 5, "b": 3, "c": 9, "d": 2}):
        used += [base + (b - first) // each * length + slots[(b - first) % each] for b in range(first, end)]
    assert sorted(used) == list(range(538))


def test_all_documents_in_the_order_of_the_mix(table):
    rows = [(i, "x" * (i % 7 * 30), "big" if i % 3 else "small") for i in range(200)]
    rows += [(500, None, None), (501, "y" * 900, None), (None, "z", "small"), (7, "again", "big"), (7, "again", "big")]
    documents = table(rows, ["slot"])
    slots = mixed_slots(documents, {"big": 2, "small": 1}, block_chars=100)
    places = {r.doc_id: r for r in slots.collect()}
    assert len(places) == 203
    sizes = {i: max(1, len(t or "")) for i, t, _ in rows} | {7: 11}  # three rows share the id 7
    filled = {(r.source, b) for i, r in places.items() for b in range(r.start // 100, (r.start + sizes[i] - 1) // 100 + 1)}
    starts = {(r.source, r.block): r.slot for r in places.values()}
    assert len(set(starts.values())) == len(starts)
    assert set(starts.values()) <= set(range(len(filled)))
    mixed = in_mixed_order(documents, slots)
    assert mixed.columns == documents.columns
    got = [places[r.doc_id].slot for r in mixed.collect()]
    assert len(got) == len(rows)
    assert got == sorted(got)
    assert mixed_slots(table([])).count() == 0


def test_long_documents_use_up_the_slots_they_fill(table):
    rows = [(i, "x" * 1000, "long") for i in range(20)] + [(100 + i, "y" * 50, "short") for i in range(400)]
    placed = mixed_slots(table(rows), {"long": 1, "short": 1}, block_chars=100).orderBy("slot", "start").collect()
    chars = {"long": 0, "short": 0}
    for r in placed:
        assert abs(chars["long"] - chars["short"]) <= 1000 + 100
        chars[r.source] += 1000 if r.source == "long" else 50
    assert chars == {"long": 20000, "short": 20000}


def test_default_shares_follow_characters(table):
    rows = [(i, "x" * 1000, "long") for i in range(20)] + [(100 + i, "y" * 100, "short") for i in range(200)]
    placed = mixed_slots(table(rows), block_chars=100).orderBy("slot", "start").collect()
    first = placed[: len(placed) // 2]
    assert 9 <= sum(r.source == "long" for r in first) <= 11
