"""Quality rules, secrets, URL rules, toxicity and the source mix."""

from __future__ import annotations

import re
import time
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from cartonflow.llm import mixing, quality, secrets, toxicity, url_filter


def test_quality_figures_like_brute_force(docs_of, odd_texts):
    texts = [*odd_texts, "a b c d a b c " * 9, "x y z\nx y z\n \n \nq", "$$ ## a|b <c> 100%", "Menu | Home | News | Shop\n" + "plain words here " * 3]
    found = {r["doc_id"]: r for r in quality.judge_documents(docs_of(texts)).collect()}
    for i, text in enumerate(texts):
        text = text or ""
        words = text.encode().split()
        windows = list(zip(words, words[1:], words[2:]))
        seen = Counter(windows)
        repeated = {k + j for k, w in enumerate(windows) if seen[w] > 1 for j in range(3)}
        lines = [x for x in text.split("\n") if x.encode().split()]
        r = found[i]
        assert (r["n_words"], r["word_chars"]) == (len(words), sum(len(w.decode()) for w in words))
        assert r["n_symbols"] == len(re.findall(r"[#*$%&|<>]", text))
        assert (r["n_dup_lines"], r["n_repeat_words"]) == (len(lines) - len(set(lines)), len(repeated))
        assert r["base_failed"] == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
        assert not (r["base_failed"] and r["kept"])


def test_bad_lines_go_and_poor_documents_are_rejected(docs_of):
    prose = "\n".join(f"Line {i} tells of {i * 7} ships and {i * 3} harbours." for i in range(12))
    bar = "Home | News | Shop | Contact | About"
    texts = [prose, f"{bar}\n{prose}\nAll rights reserved.", "\n".join([bar] * 3 + [f"{bar} | {i} | {i + 1}" for i in range(30)])]
    frame = docs_of(texts)
    assert {r["doc_id"]: r["text"] for r in quality.clean_documents(frame).collect()} == {0: prose, 1: prose}
    assert quality.clean_documents(frame).columns == frame.columns
    assert quality.judge_documents(docs_of([])).count() == 0


def test_prose_that_mentions_a_boilerplate_phrase_stays(docs_of):
    article = "The film was released under the title Dawn. " + " ".join(f"Scene {i} shows {i * 7} ships near harbour {i * 3}." for i in range(12))
    notices = ["This work is licensed under the GNU General Public License, version 3.", "See our Privacy Policy.", "Released under the MIT License."]
    frame = docs_of([article, "\n".join([article, *notices])])
    assert [r["text"] for r in quality.clean_documents(frame).collect()] == [article, article]


def test_menus_and_lines_of_punctuation_go(docs_of):
    prose = "\n".join(f"Line {i} tells of {i * 7} ships - and {i * 3} harbours." for i in range(12)) + "\nA Heading\nThe end."
    noise = ["Home - News - Shop", "-----", ".....", "= = = =", "Home\nNews\nOnline Shop\nAbout Us\nContact"]
    menu = "\n".join(f"Entry {chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(60))
    frame = docs_of([prose, "\n".join([*noise, prose]), menu])
    assert {r["doc_id"]: r["text"] for r in quality.clean_documents(frame).collect()} == {0: prose, 1: prose}


def test_verse_code_and_short_lists_stay_and_foreign_boilerplate_goes(docs_of):
    prose = "\n".join(f"Line {i} tells of {i * 7} ships and {i * 3} harbours." for i in range(12))
    good = ["床前明月光\n疑是地上霜\n舉頭望明月\n低頭思故鄉", "古池や\n蛙飛び込む\n水の音\n静かな夜", "if (a[0]) {\n  run();\n}\n});\n};", "milk\neggs\nbread\nbutter\nsalt"]
    notices = ["Alle Rechte vorbehalten.", "© Tous droits réservés", "Todos los derechos reservados", "Política de privacidad", "Datenschutzerklärung"]
    texts = [*(f"{prose}\n{g}" for g in good), "\n".join([prose, *notices])]
    assert [r["text"] for r in quality.clean_documents(docs_of(texts)).orderBy("doc_id").collect()] == [*texts[:-1], prose]


def test_long_runs_of_blanks_and_underscores_end_soon(docs_of):
    blanks = "word " * 60 + " " * 1_000_000 + "end"
    began = time.monotonic()
    assert quality.judge_documents(docs_of([blanks])).first()["n_words"] == 61
    line = "_" * 10_000 + "Date: a f o o l " + "_" * 10_000
    toxicity.suspicious_sentences(pa.array([line, "a_b_c_d" + "_" * 10_000 + "x"]), ["fool"], np.zeros(1, np.float32))
    assert time.monotonic() - began < 30


def test_secrets_and_linked_parts(docs_of):
    # All credentials here are made up for the test.
    access = "AKIA" + "Q7" * 8
    texts = [
        f"é {access} password = \"hunter22\" TOKEN:abc secret=token:abcdefgh",
        "user=maria then https://db.example.org/x and password: s3cretpw",
        "user=maria alone",
        "see https://example.org/a only",
        f"{'0a' * 12} api_key=zzzzzz {'f' * 23}",
        None,
        "",
        "user=maria " + "x " * 400 + "password=abcdef",
    ]
    found = {r["doc_id"]: r["spans"] for r in secrets.find_secrets(docs_of(texts)).selectExpr("doc_id", "concat(assign, access, hex, linked) spans").collect()}
    cut = {i: [(secrets.KINDS[s["kind"]], texts[i][s["start"] : s["end"]]) for s in sorted(spans)] for i, spans in found.items() if texts[i]}
    assert cut[0] == [("access", access), ("assign", 'password = "hunter22')]
    assert cut[1] == [("identifier", "user=maria"), ("endpoint", "https://db.example.org/x"), ("assign", "password: s3cretpw")]
    assert cut[2] == cut[3] == []
    assert cut[4] == [("hex", "0a" * 12), ("assign", "api_key=zzzzzz")]
    assert cut[7] == [("assign", "password=abcdef")]
    assert found[5] == found[6] == []
    assert secrets.find_secrets(docs_of([])).count() == 0


def plain_spans(text, scope=200):
    """Strong spans, and the weak ones found by comparing each with all others."""
    spans = []
    for kind, (pattern, least) in (secrets.STRONG | secrets.WEAK).items():
        spans += [(m.start(), m.end(), kind) for m in re.finditer(pattern, text) if len(m[1]) >= least]
    near = lambda s, kinds: any(k in kinds and (0 <= s[0] - b <= scope or 0 <= a - s[1] <= scope) for a, b, k in spans)
    identifier = lambda s: near(s, ("access", "identifier"))
    secret = lambda s: near(s, ("assign", "hex", "opaque"))
    wanted = {"identifier": secret, "opaque": identifier, "endpoint": lambda s: identifier(s) and secret(s)}
    order = lambda s: (s[0], secrets.KINDS.index(s[2]))
    return ",".join(f"{k}:{a}:{b}" for a, b, k in sorted((s for s in spans if wanted.get(s[2], lambda _: True)(s)), key=order))


def test_secrets_like_brute_force(docs_of):
    # All credentials here are made up for the test.
    rng = np.random.default_rng(11)
    parts = ["user=maria", "login: bo", "password=hunter22", "token=ab", "AKIA" + "Q7" * 9, "0a" * 13, "https://db.example.org/x", "aB3" * 7, "é", "\n"]
    texts = ["".join(rng.choice(parts) + rng.choice([" ", ";", " " + "y " * 60, "z " * 99]) for _ in range(n)) for n in rng.integers(0, 40, 60)]
    spans = secrets.listed(F.concat(*secrets.STRONG, "linked"))
    found = {r[0]: r[1] for r in secrets.find_secrets(docs_of(texts)).select("doc_id", spans).collect()}
    assert found == {i: plain_spans(t) for i, t in enumerate(texts)}


def test_many_secrets_in_one_text_end_soon(docs_of):
    # Made-up credentials, far too many for comparing each with all others.
    text = "https://a.example.org/x " * 50_000 + "password=hunter22 " * 50_000
    began = time.monotonic()
    found = secrets.find_secrets(docs_of([text])).select(F.size("assign"), F.size("linked")).first()
    assert tuple(found) == (50_000, 0)
    assert time.monotonic() - began < 30


RULES = (("allow", "good.org", "/"), ("block", "bad.com", "/"), ("block", "good.org", "/x/"))


def test_url_rules_and_links(spark):
    link = lambda *hosts: "".join(f"<a href='http://{h}/'>" for h in hosts)
    pages = [
        (1, "http://WWW.good.org/a?b", link("friend.net", "friend.net")),
        (2, "https://good.org/x/1", None),
        (3, "http://bad.com", link("nobody.net")),
        (4, "http://bad.com/1", ""),
        (5, "http://spam.net/1#/x", link("bad.com", "BAD.com")),
        (6, "http://friend.net/", None),
        (7, "http://notgood.org/", None),
        (8, None, None),
        (9, "no url", None),
        (9, "no url", None),
        (None, "http://a.good.org/x/", ""),
    ]
    frame = spark.createDataFrame([(*p, "x", 1.0) for p in pages], "page_id long, url string, html string, host string, trust double")
    rows = url_filter.judge_pages(frame, RULES).collect()
    assert len(rows) == len(pages)
    found = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in rows}
    assert found[1] == ("www.good.org", "/a", "good.org/", "allow")
    assert found[2][2:] == found[None][2:] == ("good.org/x/", "block")
    assert found[3] == ("bad.com", "", None, "block")
    assert found[5] == ("spam.net", "/1", None, "block")
    assert found[6][3] == found[7][3] == "allow"
    assert found[8] == found[9] == ("", "", None, "allow")
    assert next(r["trust"] for r in rows if r["page_id"] == 6) > 0
    assert url_filter.judge_pages(frame.limit(0), RULES).count() == 0


def test_pagerank_like_a_matrix(spark):
    links = [("a", "b", 0.5), ("a", "c", 0.5), ("b", "c", 1.0), ("c", "a", 1.0)]
    matrix = np.zeros((3, 3))
    for a, b, share in links:
        matrix["abc".index(b), "abc".index(a)] = share
    want = np.linalg.solve(np.eye(3) - 0.85 * matrix, 0.15 * np.array([1.0, 0, 0]))
    seeds = spark.createDataFrame([("k", "a", 1.0)], "kind string, host string, score double")
    frame = spark.createDataFrame([("k", *x) for x in links], "kind string, a string, b string, share double")
    found = {r["host"]: r["score"] for r in url_filter.propagate(seeds, frame, tolerance=1e-3).collect()}
    assert np.allclose([found[h] for h in "abc"], want, atol=5e-3)


def test_toxicity_on_held_out_texts(spark, docs_of):
    rng = np.random.default_rng(2)
    words = ["river", "stone", "cloud", "garden", "window", "letter", "market", "bridge", "orange", "silver"]
    plain = lambda n: " ".join(rng.choice(words, n))
    insults = ["idiot", "moron", "scum"]  # the test's stand-ins for toxic words
    rows = [f"{plain(12)}. {plain(4)} {insults[i % 3]} {plain(3)}." if i % 4 == 0 else f"{plain(20)}." for i in range(240)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(240)] + [(None, 1), (3, None)], "doc_id long, toxic int")
    model = toxicity.train(docs_of(rows), labels)
    altered = ["you idxiot", "what a m o r o n he is", "i.d.i.o.t", "IDIOTS", "sc-um"]
    clean = [f"{plain(30)}." for _ in range(20)] + [None, "", "x" * 5000]
    scores = {r["doc_id"]: r["score"] for r in toxicity.score_texts(docs_of(altered + clean), model).collect()}
    assert all(scores[i] >= 0.5 for i in range(len(altered)))
    assert all(0 <= scores[i] < 0.5 for i in range(len(altered), len(altered) + len(clean)))
    none = toxicity.train(docs_of(rows), labels.where("toxic = 0"))
    assert {r["score"] < 0.5 for r in toxicity.score_texts(docs_of(rows), none).collect()} == {True}
    assert toxicity.score_texts(docs_of([]), model).count() == 0


def test_toxicity_finds_rare_insults_of_every_language(spark, docs_of):
    rng = np.random.default_rng(3)
    # Made-up stand-ins for toxic words; each is in one of sixteen toxic texts.
    insults = {
        "en": ["blorkhead", "snivvler", "grubwort", "dunkflap"],
        "de": ["mückßer", "schlömpf", "trübzahn", "knöterling"],
        "fr": ["crâpoué", "évaurien", "gnôleux", "bêtassou"],
        "es": ["zopeñaco", "lerdúpido", "cañutero", "mamárrez"],
    }
    words = ["river", "stone", "garten", "fenster", "maison", "fenêtre", "mercado", "mañana", "orange", "silver"]
    plain = lambda n: " ".join(rng.choice(words, n))
    toxic = [(lang, f"{plain(9)}. {plain(3)} {w} {plain(3)}.") for lang, own in insults.items() for w in own for _ in range(25)]
    texts = [t for _, t in toxic] + [f"{plain(16)}." for _ in toxic]
    held_out = lambda i: i % 5 == 0
    labels = spark.createDataFrame([(i, int(i < len(toxic))) for i in range(len(texts)) if not held_out(i)], "doc_id long, toxic int")
    model = toxicity.train(docs_of(texts), labels)
    scores = {r["doc_id"]: r["score"] for r in toxicity.score_texts(docs_of(texts), model).collect()}
    for lang in insults:
        own = [scores[i] >= 0.5 for i, (x, _) in enumerate(toxic) if x == lang and held_out(i)]
        assert np.mean(own) >= 0.9, lang
    assert np.mean([scores[i] >= 0.5 for i in range(len(toxic), len(texts)) if held_out(i)]) <= 0.05


def test_toxic_words_are_found_among_joined_words():
    # Made-up sentences; each holds a stand-in for a toxic word.
    texts = ["idiot/cloud/river", "so—idiot—it is", "a\tidiot\tb", "cloud,idiot,river", "oldidiotcloudriver", "an i d i o t", "id-iot", "river" * 18 + "idiot" + "cloud" * 18]
    clean = ["cloud/river/stone", "a\tcloud\triver", "", None]
    found, features = toxicity.suspicious_sentences(pa.array(texts + clean), ["idiot"], np.zeros(1))
    assert set(found) == set(range(len(texts)))
    assert features.min() > 0.5


def test_kernel_like_its_definition():
    def plain(s, t):
        from itertools import combinations

        total = 0.0
        for i in combinations(range(len(s)), 3):
            for j in combinations(range(len(t)), 3):
                if all(s[a] == t[b] for a, b in zip(i, j)):
                    total += toxicity._DECAY ** (i[2] - i[0] + j[2] - j[0] + 2)
        return total

    pairs = [("idiot", "idxiot"), ("moron", "oror"), ("abcabc", "cab")]
    for s, t in pairs:
        assert np.isclose(toxicity.common_sequences(toxicity._letters([s]), toxicity._letters([t]))[0], plain(s, t))


def test_mix_reaches_targets(docs_of):
    rng = np.random.default_rng(4)
    rows = [(i, "w " * int(n), s) for i, (n, s) in enumerate(zip(rng.integers(0, 40, 900), rng.choice(["a", "b", "c", "d"], 900, p=[0.02, 0.6, 0.3, 0.08])))]
    rows += [(1000, None, None), (1001, "x y", None), (None, "x y z", None)]
    frame = docs_of(rows)
    found = mixing.mix_report(frame).collect()
    size, taken, target = Counter(), Counter(), {}
    source = {i: s for i, _, s in rows}
    for r in found:
        s = source[r["doc_id"]]
        size[s] += r["size"]
        taken[s] += r["size"] * r["times"]
        target[s] = r["target"]
        assert 0 <= r["times"] <= 3
    assert np.isclose(sum(target.values()), sum(size.values()))
    assert target["a"] == 3 * size["a"] and target[None] == 3 * size[None]
    weights = {"b": 2, "c": 1, "d": 5}
    free = [s for s in weights if target[s] < 3 * size[s]]
    assert len({round(target[s] / weights[s], 6) for s in free}) == 1
    assert all(abs(taken[s] - target[s]) <= 3 for s in target)
    assert sorted(map(str, found)) == sorted(map(str, mixing.mix_report(frame.repartition(5)).collect()))
    mixed = mixing.mixed_documents(frame)
    assert mixed.columns == frame.columns and mixed.count() == sum(r["times"] for r in found)
    assert mixing.mix_report(docs_of([])).count() == 0
    assert mixing.mixed_documents(docs_of(["", None])).count() <= 2


def test_mix_leaves_texts_where_they_are(docs_of, capsys):
    mixing.mixed_documents(docs_of([(i, "w " * i, "ab"[i % 2]) for i in range(40)])).explain()
    assert "Exchange hashpartitioning" not in capsys.readouterr().out
