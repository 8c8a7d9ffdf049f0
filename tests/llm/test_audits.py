"""Benchmark passages, the filter audit and vector codes against plain versions."""

from __future__ import annotations

import hashlib
import math
import re
from itertools import permutations

import numpy as np
import pytest

from cartonflow.llm import decontamination, filter_audit, lookup, queries, vector_codes

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
LABELS = "doc_id long, quality int, toxic int"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_audit(docs, labels):
    """Audit rows from (doc_id, text, lang) and (doc_id, quality, toxic)."""
    good = {d for d, q, _ in labels if q == 1 and d is not None}
    toxic = {d for d, _, t in labels if t == 1 and d is not None}
    least = {}
    for i, text, _ in docs:
        if i is not None:
            least[text or ""] = min(i, least.get(text or "", i))
    failed = []
    for i, text, _ in docs:
        text = text or ""
        words = re.findall("[^\x20\x09-\x0d]+", text)
        fails = {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
            "D": bool(re.search("[#$%&*|]", text)),
            "E": i is not None and least[text] < i,
        }
        failed.append({f for f, x in fails.items() if x})
    out = {}
    for part in {lang or "" for _, _, lang in docs}:
        here = [(f, d in good, d in toxic) for f, (d, _, lang) in zip(failed, docs) if (lang or "") == part]
        removals = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = here
            for step, f in enumerate(order, 1):
                gone = [x for x in left if f in x[0]]
                left = [x for x in left if f not in x[0]]
                removals[f] += len(gone)
                out[part, "".join(order), step] = [
                    len(left),
                    len(gone),
                    sum(f in x[0] for x in here) - len(gone),
                    sum(x[0] == {f} for x in here),
                    sum(x[1] for x in gone),
                    sum(x[2] for x in gone),
                ]
        for (of, order, step), row in out.items():
            if of == part:
                row.append(removals[order[step - 1]])
    return out


def plain_passages(texts, items, width=10):
    """n_words, n_hit and items of every text; ``items`` holds (item_id, text)."""
    words_of = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    windows = {}
    for i, text in items:
        w = words_of(text)
        for at in range(max(1, len(w) - width + 1) if w else 0):
            windows.setdefault(tuple(w[at : at + width]), set()).add("" if i is None else str(i))
    out = []
    for text in texts:
        w, hit, found = words_of(text), set(), set()
        for size in {len(x) for x in windows}:
            for at in range(len(w) - size + 1):
                if (items_here := windows.get(tuple(w[at : at + size]))) is not None:
                    hit.update(range(at, at + size))
                    found |= items_here
        out.append((len(w), len(hit), sorted(found)))
    return out


def plain_codes(rows, entries=256, rounds=4, parts=4):
    """code, error and label_error by position in ``rows`` of (vec_id, vector, label), and the codebook digest."""
    kept = [r for r in rows if r[1] is not None and all(x is not None and math.isfinite(x) for x in r[1])]
    kept.sort(key=lambda r: (r[0] is None, r[0] or 0, r[1]))
    split = [np.split(np.array([math.floor(1024 * x) for x in v]), parts) for _, v, _ in kept]
    books = [[s[p] for s in split[:entries]] for p in range(parts)]

    def nearest(v, book):
        away = ((np.array(book) - v) ** 2).sum(1)
        return int(away.min()), int(away.argmin())

    for _ in range(rounds):
        for p, book in enumerate(books):
            own = {}
            for s in split:
                own.setdefault(nearest(s[p], book)[1], []).append(s[p])
            books[p] = [sum(own[k]) // len(own[k]) if k in own else e for k, e in enumerate(book)]
    found = [[nearest(s[p], books[p]) for p in range(parts)] for s in split]
    total = {}
    for (_, _, label), f in zip(kept, found):
        total[label] = total.get(label, 0) + sum(d for d, _ in f)
    rows = [(r[0], "".join(f"{k:02x}" for _, k in f), sum(d for d, _ in f), total[r[2]]) for r, f in zip(kept, found)]
    return rows, sha(",".join(str(x) for b in books for e in b for x in e))


def saved(spark, folder, **tables):
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_audit_equals_filtering_in_every_order(spark, tmp_path):
    long_text = " ".join(f"word{i}" for i in range(250))
    few, loud = "Same words " * 120, long_text.upper()
    texts = [long_text, long_text, few, loud, few + "#", long_text + " |", None, "", "short", "SHORT $", long_text + " x"]
    docs = [(i, t, lang) for i, t in enumerate(texts) for lang in (("de", None, "")[i % 3],)]
    docs += [(3, loud, "de"), (None, few, "fr"), (None, few, "fr"), (20, few, "fr"), (21, "only here", "it")]
    labels = [(0, 1, 0), (0, 1, 0), (1, 1, 1), (4, None, 1), (5, 0, None), (20, 1, 1), (99, 1, 1), (None, 1, 1)]
    rows = [(i, t, lang, "s", None) for i, t, lang in docs]
    found = queries.filter_audit_table(spark, saved(spark, tmp_path, documents=(rows, DOCS), labels=(labels, LABELS))).collect()
    assert {tuple(r[:3]): list(r[3:]) for r in found} == plain_audit(docs, labels)
    assert len(found) == 600 * 4
    assert filter_audit.audit_filters(spark.createDataFrame([], DOCS), spark.createDataFrame([], LABELS)).count() == 0


def test_survivors_of_every_set_of_filters():
    rng = np.random.default_rng(3)
    failed, counts = np.arange(32), rng.integers(0, 9, (32, 2))
    states = filter_audit.survivors(failed, counts, 5)
    assert all((states[s] == counts[failed & s == 0].sum(0)).all() for s in range(32))


def test_passages_equal_a_search_for_every_window(spark, tmp_path):
    passage = " ".join(f"wort{i % 13} über" for i in range(14))
    items = [(1, passage), (10, passage.upper()), (2, "Only; four small WORDS"), (3, "Single"), (4, None), (5, " ,;"), (6, "it is not in any text"), (None, "a b"), (7, "a a a a a a a a a a a a")]
    texts = [
        f"Before. {passage}, after",
        passage[40:],
        passage.replace(" ", "\n"),
        "only four small words only four, small words",
        "single",
        "not here: singled out",
        "a a a a a a a a a a b",
        None,
        "",
        "ÜBER " + passage[:120],
        " ".join(["wort1 über"] * 400) + " " + passage,
        "four small words",
    ]
    texts.append(texts[0])
    rows = [(i, t, "en", "s", None) for i, t in enumerate(texts)]
    base = saved(spark, tmp_path, documents=(rows, DOCS), benchmark=(items, "item_id long, text string"))
    found = {r["doc_id"]: r for r in queries.benchmark_contamination(spark, base).collect()}
    for i, (n_words, n_hit, names) in enumerate(plain_passages(texts, items)):
        r = found[i]
        assert (r["n_words"], r["n_hit"], r["n_items"], r["items_sha256"]) == (n_words, n_hit, len(names), sha(",".join(names))), i
        assert r["contaminated"] == (n_hit > 0)


def test_passages_of_empty_tables_and_clashing_columns(spark):
    extra = "doc_id long, text string, words string, hash long, number int, items int"
    items = spark.createDataFrame([(1, "one two three", 5)], "item_id long, text string, words int")
    docs = spark.createDataFrame([(None, "one two three four", "x", 1, 2, 3)] * 2, extra)
    found = decontamination.find_benchmark_passages(docs, items).collect()
    assert [(r["row"]["hash"], r["n_hit"], r["items"]) for r in found] == [(1, 3, ["1"])] * 2
    assert decontamination.find_benchmark_passages(docs.limit(0), items).count() == 0
    assert [r["n_hit"] for r in decontamination.find_benchmark_passages(docs, items.limit(0)).collect()] == [0, 0]


@pytest.mark.parametrize("spread", [0.02, 1.0])
def test_codes_equal_plain_rounds(spark, tmp_path, spread):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(300, 16))
    vectors = (centres[rng.integers(0, 300, 1500)] + spread * rng.normal(size=(1500, 16))).astype(np.float32).tolist()
    rows = [(i * 3 % 4001, v, None if i % 7 == 0 else i % 5) for i, v in enumerate(vectors)]
    rows += [rows[0]] * 3 + [(5, None, 1), (6, [float("nan")] * 16, 1), (7, [None] + [1.0] * 15, 1), (8, [float("inf")] * 16, 1), (None, vectors[0], 2)]
    base = saved(spark, tmp_path, embeddings=(rows, "vec_id long, embedding array<float>, label int"))
    found = queries.vector_code_table(spark, base).collect()
    expected, digest = plain_codes(rows)
    key = lambda r: (r[0] is None, r[0] or 0, *r[1:])
    assert sorted([tuple(r)[:4] for r in found], key=key) == sorted(expected, key=key)
    assert {r["codebooks_sha256"] for r in found} == {digest}


def test_codes_of_few_large_and_odd_vectors(spark):
    schema = "vec_id long, embedding array<double>, label int, error string, of int"
    rows = [(1, [1e9, -1e9, 0.0, 0.0], 1), (2, [1e9, 0.0, 0.0, 0.0], None), (3, [1.0], 1), (4, [], 1), (5, [0.0] * 8, 1)]
    coded, books = vector_codes.compress_vectors(spark.createDataFrame([(*r, "x", 1) for r in rows], schema))
    assert {r["vec_id"]: (bytes(r["codes"]), r["error"]) for r in coded.collect()} == {1: (b"\0\0\0\0", 0), 2: (b"\0\1\0\0", 0)}
    coded, books = vector_codes.compress_vectors(spark.createDataFrame([], schema))
    assert vector_codes.with_label_error(coded).count() == 0 and books == []


def test_cover_trees_assign_whole_subtrees():
    rng = np.random.default_rng(8)
    centres = rng.integers(-1000, 1000, (20, 8))
    points = centres[rng.integers(0, 20, 1000)] + rng.integers(-9, 9, (1000, 8))
    tree = vector_codes.CoverTree(points)
    nearest, compared = tree.assign(centres)
    assert (nearest[tree.row_of] == vector_codes.squared_distances(points, centres).argmin(1)).all()
    assert compared < 1000 * 20 / 5


def test_counted_joins_give_the_same_rows(spark):
    rows, table = spark.range(50).selectExpr("id % 5 k", "id"), spark.range(4).selectExpr("id k", "id * 2 v")
    few, many = (sorted(map(tuple, lookup.join_counted(rows, table, "k", most=m).collect())) for m in (10, 1))
    assert few == many and len(few) == 40
