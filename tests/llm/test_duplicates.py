"""Near-duplicate vectors and texts, and frequent lines, against plain comparisons."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from cartonflow.llm import candidates, components, line_dedup, simhash, vectors


def groups(n, linked):
    """Smallest row that each row reaches."""
    root = list(range(n))
    changed = True
    while changed:
        changed = False
        for i in range(n):
            for j in range(n):
                if linked[i][j] and root[j] < root[i]:
                    root[i], changed = root[j], True
    return root


def test_components_of_paths_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(200, 200), (301, 300), (300, 301)]
    found = {r["node"]: r["root"] for r in components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 140)} | {300: 300, 301: 300}


def test_every_pair_meets_once(spark):
    rows = spark.createDataFrame([(1, i) for i in range(50)] + [(2, 7)], "key int, id long")
    blocks = candidates.comparison_blocks(rows, ["key"], "id", size=8).toArrow()
    met = Counter()
    for i, j in candidates.pairs_in_blocks(blocks.combine_chunks()):
        ids = blocks["id"].to_numpy()
        met.update(zip(np.minimum(ids[i], ids[j]).tolist(), np.maximum(ids[i], ids[j]).tolist()))
    assert met == Counter({(i, j): 1 for i in range(50) for j in range(i + 1, 50)})


def test_vectors_like_brute_force(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(30, 16))
    rows = [base[i % 30] + rng.normal(size=16) * 0.05 * (i % 4) for i in range(240)]
    rows = [(i, [float(x) for x in v], i % 3 if i % 30 else None) for i, v in enumerate(rows)]
    rows += [(500, rows[1][1], 1), (501, [2 * x for x in rows[1][1]], 1), (502, None, 1), (503, [0.0] * 16, 1), (504, [], 1)]
    rows += [(505, [float("nan")] * 16, 1), (506, [None] * 16, 1), (507, [1.0, float("inf")], 1), (508, [1.0], 1), (509, [2.0], 1)]
    frame = spark.createDataFrame([(*r, 1, "x") for r in rows], "vec_id long, embedding array<double>, label int, n_links int, node string")

    def linked(a, b):
        u, v = a[1], b[1]
        if a[0] == b[0] or a[2] is None or a[2] != b[2] or not u or not v or len(u) != len(v) or None in u or None in v:
            return False
        u, v = np.array(u), np.array(v)
        if not np.isfinite(u).all() or not np.isfinite(v).all() or not u.any() or not v.any():
            return False
        return u @ v / np.linalg.norm(u) / np.linalg.norm(v) >= 0.98

    table = [[linked(a, b) for b in rows] for a in rows]
    root = groups(len(rows), table)
    want = {r[0]: (sum(table[i]), rows[root[i]][0], root[i] == i) for i, r in enumerate(rows)}
    found = vectors.near_duplicate_vectors(frame, 0.98).collect()
    assert {r["vec_id"]: tuple(r)[1:] for r in found} == want
    assert max(n for n, _, _ in want.values()) > 3
    assert vectors.near_duplicate_vectors(frame.limit(0)).count() == 0


def plain_fingerprint(text, words):
    from xxhash import xxh64_intdigest

    found = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    shingles = [b" ".join(found[i : i + words]) for i in range(max(1, len(found) - words + 1))] if found else []
    hashes = [xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_like_brute_force(spark, docs_of, odd_texts):
    rng = np.random.default_rng(5)
    words = [f"w{i}" for i in range(400)]
    texts = list(odd_texts[:-1])
    for _ in range(12):
        text = rng.choice(words, 150)
        for _ in range(6):
            copy = text.copy()
            copy[rng.integers(0, 150)] = "Other"
            texts.append(" ".join(copy))
    prints = [plain_fingerprint(t, 3) for t in texts]
    root = groups(len(texts), [[(a ^ b).bit_count() <= 3 for b in prints] for a in prints])
    frame = docs_of(texts)
    found = {r["doc_id"]: (r["fingerprint"] % (1 << 64), r["component_id"]) for r in simhash.near_duplicates(frame).collect()}
    assert found == {i: (prints[i], root[i]) for i in range(len(texts))}
    kept = simhash.keep_one_per_group(frame.union(frame))
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(root))
    assert kept.columns == frame.columns
    assert simhash.near_duplicates(docs_of([])).count() == 0
    assert simhash.keep_one_per_group(docs_of([(None, "a", "s"), (None, "a", "s")])).count() == 2


def test_texts_that_share_an_id_stay_for_their_own_groups(docs_of):
    one, two, three = ("".join(f"{w}{i} " for i in range(40)) for w in "abc")
    rows = [(1, one, "s"), (1, two, "s"), (1, two, "s"), (2, three, "s"), (2, one, "s"), (3, two, "s"), (4, three, "s")]
    kept = simhash.keep_one_per_group(docs_of(rows)).collect()
    assert sorted((r["doc_id"], r["text"]) for r in kept) == sorted([(1, one), (1, two), (2, three)])


def test_pivots_save_comparisons(spark):
    rng = np.random.default_rng(6)
    prints = rng.integers(0, 1 << 64, 600, np.uint64)
    prints = np.unique(np.concatenate([prints, prints[:50] ^ np.uint64(5)]))
    frame = spark.createDataFrame([(int(p),) for p in prints.view(np.int64)], "fingerprint long")
    table = simhash.pivot_distances(frame).selectExpr("*", "1 block", "0 chunk", "false joins_two").orderBy("far").toArrow()
    found, formed = set(), 0
    for i, j, n in simhash.close_pairs(table, 3):
        found |= {tuple(sorted((table["fingerprint"][int(a)].as_py(), table["fingerprint"][int(b)].as_py()))) for a, b in zip(i, j)}
        formed += n
    signed = prints.view(np.int64).tolist()
    assert found == {(a, b) for a in signed for b in signed if a < b and ((a ^ b) % (1 << 64)).bit_count() <= 3}
    assert len(found) >= 50 and formed < 0.6 * len(prints) * (len(prints) - 1) / 2


@pytest.mark.parametrize("min_chars", [1, 3])
def test_frequent_lines_like_brute_force(docs_of, odd_texts, min_chars):
    texts = [*odd_texts, *[f" Shared LINE \nown {i % 5}\nÜb\nzz\r" for i in range(12)], "shared line", "Shared line\nShared line", "last\n"]
    key = lambda line: line.encode().strip().lower().decode()
    seen = Counter(k for t in texts for k in {key(x) for x in (t or "").split("\n")} if len(k) >= min_chars)
    frame = docs_of(texts)
    found = {r["doc_id"]: tuple(r)[1:] for r in line_dedup.drop_frequent_lines(frame, 4, min_chars, shard_lines=1, shards_at_once=2)
             .selectExpr("row.doc_id", "text", "n_lines", "n_dropped").collect()}
    for i, text in enumerate(texts):
        lines = (text or "").split("\n")
        left = [x for x in lines if seen[key(x)] < 4]
        assert found[i] == ("\n".join(left), len(lines), len(lines) - len(left))
    whole = line_dedup.without_frequent_lines(frame, 4)
    assert whole.columns == frame.columns
    assert line_dedup.without_frequent_lines(docs_of([])).count() == 0


def test_index_is_perfect_and_rejects_strangers():
    rng = np.random.default_rng(1)
    hashes = np.unique(rng.integers(0, 1 << 64, 5000, np.uint64))
    index = line_dedup.LineIndex(hashes[::2], np.arange(len(hashes[::2])))
    assert sorted(index._place(hashes[::2])) == list(range(len(hashes[::2])))
    assert (index.counts(hashes[::2]) == np.arange(len(hashes[::2]))).all()
    assert not index.counts(hashes[1::2]).any()
