"""Vector links, languages, toxicity, chat format and URL rules."""

from __future__ import annotations

import math
import re
import sys
from collections import Counter
from pathlib import Path

import numpy as np
import pytest

sys.path.insert(0, str(Path(__file__).resolve().parent))

from corpora import prose

from betapanel.llm import chat_format, language, sampling, toxicity, url_rules, vector_links


def test_vector_links_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((6, 48))
    rows = [(i, (centres[i % 6] + rng.standard_normal(48) * (0.05 if i % 4 else 2)).tolist(), i % 2) for i in range(240)]
    odd = [(300, None, 1), (301, [0.0] * 48, 1), (302, [float("nan")] * 48, 1), (303, [None] * 48, 1), (304, rows[1][1], None),
           (305, [], 1), (306, rows[1][1], 1), (307, [1.0, 0.0], 1), (308, [2.0, 0.0], 1)]
    got = {r[0]: tuple(r)[1:] for r in vector_links.vector_links(
        spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")).collect()}
    known = [(i, np.array(v), y) for i, v, y in [*rows, odd[6], *odd[7:]]]
    near = {i: {j for j, w, z in known if i != j and y == z and len(v) == len(w)
                and v @ w / np.linalg.norm(v) / np.linalg.norm(w) >= 0.93} for i, v, y in known}
    part = {i: i for i in near}
    for _ in range(5):
        for i in near:
            part[i] = min([part[i], *(part[j] for j in near[i])])
    for i in range(300, 306):
        assert got[i] == (0, i, True)
    assert all(got[i] == (len(near[i]), part[i], part[i] == i) for i in near)


def test_languages_of_unseen_texts(spark):
    alphabets = {"aa": "abcde", "bb": "fghij", "cc": "éèàüö"}
    swap = {k: str.maketrans("abcdefgh", (v * 2)[:8]) for k, v in alphabets.items()}
    rows = [(i, prose(i, 40).translate(swap[k]), k) for i in range(60) for k in alphabets]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.learn_languages(docs.filter("doc_id < 40"))
    test = docs.filter("doc_id >= 40")
    want = sorted((r[0], r[2]) for r in rows if r[0] >= 40)
    assert sorted((r["doc_id"], r["lang_pred"]) for r in language.identify_languages(test, model).collect()) == want
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 !?")], "doc_id long, text string")
    assert {tuple(r)[1:] for r in language.identify_languages(odd, model).collect()} == {("und", 0.0, True)}
    none = language.learn_languages(docs.limit(0))
    assert {r["lang_pred"] for r in language.identify_languages(test, none).collect()} == {"und"}


def test_toxicity_of_unseen_texts(spark):
    rows = [(i, prose(i, 60) + (" zonk vile zonker" * 2 if i % 3 == 0 else ""), int(i % 3 == 0)) for i in range(400)]  # made-up insults
    docs = spark.createDataFrame([r[:2] for r in rows] + [(900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows if r[0] < 300], "doc_id long, toxic int")
    model = toxicity.learn_toxicity(docs, labels)
    got = {r["doc_id"]: r for r in toxicity.score_toxicity(docs, model).collect()}
    right = sum(got[i]["predicted"] == y for i, _, y in rows if i >= 300)
    assert right >= 95 and all(0 <= r["score"] <= 1 for r in got.values()) and got[900]["score"] == got[901]["score"]
    assert toxicity.without_toxic(docs, model).count() == sum(r["predicted"] == 0 for r in got.values())
    assert toxicity.score_toxicity(docs, toxicity.learn_toxicity(docs, labels.limit(0))).filter("predicted = 1").count() == 0


def test_chat_texts_can_be_read_back_from_any_window(spark):
    # Turns made up to imitate the template.
    texts = [r"\### a: </turn> ok", "####", r"\\</turn>", "\n</turn>\n### x: y", "", None, "plain " * 30, "end\\"]
    rows = [(c, t, ["system", "user", "assistant", "a:b\n%"][(t + (t > 0)) % 4], texts[(t + c) % 8]) for c in range(4) for t in range(20)]
    table = spark.createDataFrame([*rows, (None, None, None, None)], "conv_id long, turn long, role string, text string")
    windows = chat_format.format_conversations(table, budget=80)
    said = {}
    for w in sorted(windows.filter("conv_id is not null").collect(), key=lambda w: (w["conv_id"], w["window"])):
        turns = list(chat_format.parse_turns(w["text"]))
        said.setdefault(w["conv_id"], []).extend(turns[w["repeated"]:])
        assert w["window"] == 0 or turns[0] == said[w["conv_id"]][0]
        targets = [chat_format.unescape(w["text"][s["start"]:s["end"]]) for s in w["loss_spans"]]
        assert targets == [t for r, t in turns[w["repeated"]:] if r == "assistant"]
    assert said == {c: [(r, t or "") for d, _, r, t in rows if d == c] for c in range(4)}
    assert chat_format.conversation_digests(windows).count() == 5


def test_longest_url_rule_wins(spark):
    rules = spark.createDataFrame([("net", "/", "block"), ("example.net", "/en/", "allow"), ("a.example.net", "/", "block"),
                                   ("example.net", "/en/x", "block"), (None, "/", "block")], "host string, path string, verdict string")
    cases = {"http://example.net/en/1": "example.net/en/", "HTTP://WWW.Example.NET/en/x?q": "example.net/en/x",
             "http://a.example.net/en/": "example.net/en/", "http://a.example.net/de": "a.example.net/", "http://net": None,
             "http://badexample.net/en/": "net/", "http://network/": None, "no scheme": None, None: None, "x://net/?a://b": "net/", "": None}
    pages = spark.createDataFrame(list(enumerate(cases)), "page_id long, url string")
    got = {r["page_id"]: r["rule"] for r in url_rules.judge_urls(pages, rules).collect()}
    assert got == dict(enumerate(cases.values()))
    assert {r["verdict"] for r in url_rules.judge_urls(pages, rules.limit(0)).collect()} == {"allow"}


def test_toxicity_evidence_equals_plain_kneser_ney():
    """Probabilities by their textbook recursion over dictionaries, for made-up texts of both classes."""
    order, discount, window = toxicity.ORDER, toxicity.DISCOUNT, toxicity.WINDOW
    classes = [["the cat sat on the mat", "a dog, the cat"], ["you rotten cat", "rotten ROTTEN mat"]]

    def letters(text):
        return " " * order + re.sub("[^a-z]+", " ", text.lower() + " ")

    grams = [Counter(t[i - order + 1:i + 1] for t in map(letters, own) for i in range(order, len(t))) for own in classes]
    types = {order: set(grams[0]) | set(grams[1])}
    follows = {}
    for n in range(order - 1, 0, -1):
        follows[n] = Counter(g[1:] for g in types[n + 1])
        types[n] = set(follows[n])

    def shared(gram):
        n, counts = len(gram), follows[len(gram)]
        if n == 1:
            return counts[gram] / counts.total()
        same = {g: c for g, c in counts.items() if g[:-1] == gram[:-1]}
        return (max(counts[gram] - discount, 0) + discount * len(same) * shared(gram[1:])) / sum(same.values())

    def likely(label, gram):
        same = {g: c for g, c in grams[label].items() if g[:-1] == gram[:-1]}
        known = shared(gram[1:]) if gram in types[order] else 1.0  # the same for both classes, so it cancels out
        if not same:
            return known
        return (max(same.get(gram, 0) - discount, 0) + discount * len(same) * known) / sum(same.values())

    codes, counts = zip(*(np.unique(toxicity.sequences(own)[0], return_counts=True) for own in classes))
    every = np.unique(np.concatenate(codes))
    every = every[every > 0]
    table = np.zeros((2, len(every)), np.int64)
    for label in (0, 1):
        inside = codes[label] > 0
        table[label, np.searchsorted(every, codes[label][inside])] = counts[label][inside]
    model = toxicity.ToxicityModel.of_counts(every, table)
    texts = ["a rotten day", "the mat", "zzz", "", "the cat sat on a rotten dog mat"]
    for text, (peak, _, _) in zip(texts, model.evidence(texts)):
        t = letters(text)
        value = [0.0] * order + [math.log(likely(1, t[i - order + 1:i + 1]) / likely(0, t[i - order + 1:i + 1])) for i in range(order, len(t))]
        assert peak == pytest.approx(max(sum(value[i:i + window]) / window for i in range(len(value))), abs=1e-5)


def test_what_counts_as_a_letter(spark):
    docs = spark.createDataFrame([(i, t, "xx") for i, t in enumerate(["²", "½ ①", "Ⅷ", "a²"])], "doc_id long, text string, lang string")
    model = language.learn_languages(docs)
    assert [r["lang_pred"] for r in language.identify_languages(docs, model).orderBy("doc_id").collect()] == ["und"] * 3 + ["xx"]


def test_samples_take_a_repeated_text_once_and_every_label(spark):
    rows = [("a", "copy")] * 500 + [("a", f"text {i}") for i in range(50)] + [(f"label {i}", "one") for i in range(1500)]
    got = sampling.labelled_sample(spark.createDataFrame(rows, "label string, text string"), "text", 3002).collect()
    assert len({r["label"] for r in got}) == 1501
    assert len(got) == len({(r["label"], r["text"]) for r in got})
    assert {r["of_label"] for r in got if r["label"] == "a"} == {550}
