"""SimHash fingerprints, links and groups against brute force."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import xxhash

from tests.llm.rows import documents, stored, words
from tierhouse.llm import simhash
from tierhouse.llm.components import connected_components


def plain_fingerprint(text: str) -> int:
    own = text.encode().lower().split()
    if not own:
        return 0
    shingles = [b" ".join(own[i:i + 4]) for i in range(max(1, len(own) - 3))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(ids: dict[int, int], max_bits: int = 4) -> dict[int, int]:
    """Smallest id reachable over links, by repeated merging."""
    found = {i: i for i in ids}
    pairs = [(a, b) for a, b in combinations(ids, 2) if (ids[a] ^ ids[b]).bit_count() <= max_bits]
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            low = min(found[a], found[b])
            changed |= found[a] != low or found[b] != low
            found[a] = found[b] = low
    return found


def test_fingerprint_matches_definition(monkeypatch):
    text = "É A-Z  x\x0b one\x0cTWO " + " ".join(words(500, 3))
    for t in ("", " \n", "one", "One two three", "a b c d", "a a a a a a", text):
        assert simhash.fingerprint(t.encode()) == plain_fingerprint(t), t
    monkeypatch.setattr("tierhouse.llm.texts._BLOCK_BYTES", 50)
    assert simhash.fingerprint(text.encode()) == plain_fingerprint(text)


def scattered(count: int, seed: int) -> list[int]:
    """Fingerprints in chains: each a few bits away from an earlier one."""
    pick = random.Random(seed)
    marks = [pick.getrandbits(64) for _ in range(count // 4)]
    while len(marks) < count:
        mark = pick.choice(marks)
        for _ in range(pick.randint(0, 6)):
            mark ^= 1 << pick.randrange(64)
        marks.append(mark)
    return marks


def test_links_and_components(spark):
    marks = scattered(400, 5)
    ids = dict(enumerate(marks))
    signed = [(m - (1 << 64) if m >> 63 else m,) for m in set(marks)]
    nodes = spark.createDataFrame(signed, "fingerprint long")
    first = {}
    for i, m in ids.items():
        first.setdefault(m, i)
    want = plain_components(ids)
    for limit in (simhash.BUCKET_LIMIT, 3):
        found = simhash.links(nodes, bucket_limit=limit)
        links = found.collect()
        assert all(((r.src ^ r.dst) & (2**64 - 1)).bit_count() <= 4 for r in links)
        joined = {r.node & (2**64 - 1): r.component for r in connected_components(found).collect()}
        groups: dict = {}
        for i, m in ids.items():
            groups.setdefault(joined.get(m, m), []).append(i)
        assert {i: min(g) for g in groups.values() for i in g} == want


def test_groups_of_documents(spark, scratch_dir):
    base = words(300, 9)
    texts = {20: " ".join(base), 3: " ".join(base[:299]), 8: " ".join(words(50, 1)), 9: None,
             10: "", 30: " ".join(base), 11: "a", 12: "A"}
    rows = simhash.near_duplicate_groups(documents(spark, texts)).collect()
    want = plain_components({i: plain_fingerprint(t or "") for i, t in texts.items()})
    assert {r.doc_id: r.component_id for r in rows} == want
    assert want[20] == 3 and want[10] == 9 and want[12] == 11
    pairs = [*texts.items(), (3, texts[3]), (None, "lone text here"), (None, "some other words")]
    docs = stored(spark, documents(spark, pairs).selectExpr("*", "0 AS fingerprint", "1 AS row_key"),
                  scratch_dir, "docs")
    kept = simhash.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id is None, r.doc_id or 0) for r in kept.collect()) == [
        (False, 3), (False, 8), (False, 9), (False, 11), (True, 0), (True, 0)]


def test_empty_table(spark):
    assert simhash.near_duplicate_groups(documents(spark, [])).count() == 0


def test_small_and_large_buckets_link_alike(monkeypatch):
    pick = random.Random(4)
    core = pick.getrandbits(64)
    near = {core ^ sum(1 << b for b in pick.sample(range(64), pick.randint(0, 5))) for _ in range(300)}
    marks = np.array([*near, *(set(scattered(200, 8)) - near)], dtype=np.uint64)
    group = np.array([0] * 300 + [1] * (len(marks) - 300))
    parts = [dict(enumerate(marks[group == g].tolist())) for g in (0, 1)]
    want = plain_components(parts[0]) | {i + 300: c + 300 for i, c in
                                         plain_components(parts[1]).items()}
    for small in (0, 64, 1_000):
        monkeypatch.setattr(simhash, "SMALL_BUCKET", small)
        links = simhash._bucket_links(group, marks, 4)
        assert len(links) == len(marks) - len(set(want.values()))  # a forest
        forest = simhash._Forest(len(marks))
        for a, b in links:
            forest.join(a, b)
        assert {i: forest.root(i) for i in range(len(marks))} == want
