"""Near-duplicate groups against a brute-force comparison."""

import numpy as np
import xxhash
from pyspark.sql import functions as F

from salesmith.llm import simhash
from salesmith.operators.components import connected_components


def slow_simhash(text):
    """The fingerprint, one shingle and one bit at a time."""
    words = [w for w in "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
             .replace("\t", " ").replace("\n", " ").split(" ") if w]
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_components(ids, links):
    label = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            if label[a] != low or label[b] != low:
                label[a] = label[b] = low
                changed = True
    return label


def test_fingerprint_follows_its_definition():
    texts = [None, "", " \n\t ", "One", "one TWO three", "É a É b c d", "a b c d e f g\nh i",
             " ".join(f"w{i % 37}" for i in range(500))]
    for text in texts:
        assert simhash.simhash(text) % 2**64 == slow_simhash(text)


def test_long_text_in_blocks(monkeypatch):
    text = " ".join(f"w{i % 91}" for i in range(1000))
    whole = simhash.simhash(text)
    monkeypatch.setattr(simhash, "_BLOCK", 64)
    assert simhash.simhash(text) == whole


def signed(code: int) -> int:
    """The signed 64-bit number with the bits of ``code``."""
    return ((code + 2**63) & (2**64 - 1)) - 2**63


def test_links_connect_what_brute_force_connects(spark):
    """Random codes, a dense family larger than a leaf, and pairs at exactly 4 and 5 bits."""
    rng = np.random.default_rng(1)
    base = rng.integers(-2**63, 2**63, 60)
    codes = set(base.tolist())
    for code in base[:20].tolist():
        for flips in (1, 4, 5):
            bits = rng.choice(64, flips, replace=False)
            bits[0] = 63 if flips == 4 and 63 not in bits else bits[0]  # the sign bit differs too
            codes.add(signed(code ^ sum(1 << int(b) for b in bits)))
    family = int(base[30])
    codes |= {family ^ sum(1 << b for b in range(10) if i >> b & 1) for i in range(700)}
    codes = sorted(codes)
    array = np.array(codes, np.int64)
    near = np.bitwise_count((array[:, None] ^ array[None]).view(np.uint64)) <= 4
    expected = slow_components(range(len(codes)), np.argwhere(np.triu(near, 1)).tolist())
    prints = spark.createDataFrame(list(zip(codes, range(len(codes)))), "fingerprint long, node long")
    for leaf_size in (8, 256):
        found = connected_components(simhash.near_links(prints.repartition(5), 4, leaf_size))
        got = {r["id"]: r["component"] for r in found.collect()}
        assert {i: got.get(i, i) for i in range(len(codes))} == expected


def test_groups_with_odd_rows(spark):
    """NULL, empty and repeated rows, a missing id, and columns with clashing names."""
    long = "some words that are long enough to make many shingles in this text " * 8
    rows = [(5, long, 1), (3, long, 2), (3, long, 2), (9, None, 3), (8, "", 4), (None, long, 5),
            (7, "quite another text", 6), (None, "text without an id", 7)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, component long")
    groups = simhash.near_duplicate_groups(documents)
    got = sorted((r["doc_id"] or 0, r["component_id"]) for r in groups.collect())
    assert got[:1] == [(0, 3)] and got[1][1] >= simhash.NO_ID
    assert got[2:] == [(3, 3), (3, 3), (5, 3), (7, 7), (8, 8), (9, 8)]
    kept = simhash.drop_near_duplicates(documents)
    assert kept.columns == documents.columns
    assert sorted((r["doc_id"] or 0) for r in kept.collect()) == [0, 3, 7, 8]


def test_empty_table(spark):
    documents = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.near_duplicate_groups(documents).count() == 0
    assert simhash.drop_near_duplicates(documents).count() == 0


def test_components_of_a_chain_and_a_hub(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    links = [*chain, *[(7, i) for i in range(200, 260)], (5, 5), (None, 3)]
    found = connected_components(spark.createDataFrame(links, "a long, b long"))
    counts = {r[0]: r[1] for r in found.groupBy("component").agg(F.count("*")).collect()}
    assert counts == {100: 61, 7: 61}
