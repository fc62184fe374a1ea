"""Packed sequences, token alignment and ranked search against plain versions over whole small tables."""

from __future__ import annotations

import os
import random
import re
import sys
from collections import Counter, defaultdict
from math import floor, log
from pathlib import Path

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

sys.path.insert(0, str(Path(__file__).resolve().parent))

from corpora import DOCS, odd_documents, prose

from betapanel.llm import packing, search_index, token_alignment
from betapanel.llm.token_files import WordTokens

ODD_LETTERS = "abT .,'\n\t  é日本😀́▁\x00\x1c\xa0İΣß<|endoftext|></s><0x41>012"


def _file(name):
    return Path(os.environ["TOKENIZER_DIR"], name).read_bytes()


def odd_texts(count):
    pick = random.Random(5)
    texts = ["".join(pick.choices(ODD_LETTERS, k=pick.randint(0, 30))) for _ in range(count)]
    return [*texts, None, "", " ", "  a", "x" * 5000 + " y", "日本" * 100, "İ. İstanbul, KİRA."]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(odd_documents(), DOCS)


def test_words_have_the_ids_that_the_library_gives():
    text = _file("word_bpe_49k.json").decode()
    words, library = WordTokens(text, most=50), Tokenizer.from_str(text)
    for t in odd_texts(3000):
        assert np.frombuffer(words.encode(t or ""), np.uint16).tolist() == library.encode(t or "", add_special_tokens=False).ids, t


# --- packing -------------------------------------------------------------------


def test_patterns_hold_every_piece_once_and_leave_little_room():
    rng = np.random.default_rng(3)
    for size, counts in ((64, rng.integers(0, 50, 65)), (10, np.array([0] * 6 + [7] + [0] * 4)), (8, np.array([0] + [1000] + [0] * 7)),
                         (5, np.zeros(6, int))):
        counts[0] = 0
        held, sequences = np.zeros(size + 1, int), 0
        for n, parts in packing.pack_histogram(counts, size):
            assert 0 < sum(length * each for length, each in parts) <= size
            sequences += n
            for length, each in parts:
                held[length] += n * each
        assert (held == counts).all()
        if size != 10:
            assert sequences <= -(-(counts * np.arange(size + 1)).sum() // size) * 1.05
        else:
            assert sequences == 7  # nothing fits beside a 6 in 10


def test_packed_pieces_hold_every_document(spark, docs, scratch_dir):
    text = _file("word_bpe_49k.json").decode()
    library = Tokenizer.from_str(text)
    want = sorted([*library.encode(r[1] or "", add_special_tokens=False).ids, 2] for r in odd_documents())
    pieces = packing.pack_documents(docs, text, 2, scratch_dir + "/packed", size=256)
    rows = [r.asDict() | {"ids": np.frombuffer(r["ids"], f"<u{r['id_bytes']}").tolist()} for r in pieces.collect()]
    assert all(len(r["ids"]) == r["length"] <= 256 for r in rows)
    assert sum(r["length"] for r in rows) == sum(map(len, want))
    of = defaultdict(list)
    for r in sorted(rows, key=lambda r: r["start"]):
        of[r["doc_id"]].append(r)
    single = [r for r in odd_documents() if sum(x[0] == r[0] for x in odd_documents()) == 1]
    for r in single:
        parts = of[r[0]]
        assert [i for p in parts for i in p["ids"]] == [*library.encode(r[1] or "", add_special_tokens=False).ids, 2]
        assert [p["start"] for p in parts] == [256 * i for i in range(len(parts))]
        assert {p["doc_tokens"] for p in parts} == {sum(p["length"] for p in parts)}
    sequences = defaultdict(list)
    for r in sorted(rows, key=lambda r: r["offset"]):
        assert r["offset"] == sum(p["length"] for p in sequences[r["sequence_id"]])
        sequences[r["sequence_id"]].append(r)
    assert sorted(sequences) == list(range(len(sequences)))
    assert all(sum(p["length"] for p in s) <= 256 for s in sequences.values())
    for s in packing.packed_sequences(pieces).collect():
        own = sequences[s["sequence_id"]]
        assert s["lengths"] == [p["length"] for p in own]
        assert np.frombuffer(s["ids"], f"<u{s['id_bytes']}").tolist() == [i for p in own for i in p["ids"]]
    assert packing.pack_documents(docs.limit(0), text, 2, scratch_dir + "/none").count() == 0


# --- alignment -----------------------------------------------------------------


def plain_alignment(text, a, b, piece_bytes):
    """Counts, groups and linked ids of one text, token by token."""
    own = (" " + (text or "")).encode()
    pair = (a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)) if text else ([], [])
    spans = []
    for ids, spelled in zip(pair, piece_bytes):
        at, out = 0, []
        for i in ids:
            out.append((at, at + len(spelled[i]), i))
            at += len(spelled[i])
        if not text or b"".join(spelled[i] for i in ids) != own:
            return (0, 0, 0, 0), "", {}
        spans.append(out)
    cuts = sorted({e for _, e, _ in spans[0]} & {e for _, e, _ in spans[1]})
    groups, links, start = [], Counter(), 0
    for cut in cuts:
        mine = [[t for t in side if start <= t[0] < cut] for side in spans]
        groups.append("|".join(",".join(str(t[2]) for t in side) for side in mine))
        links.update((x[2], y[2]) for x in mine[0] for y in mine[1] if x[0] < y[1] and y[0] < x[1])
        start = cut
    return (len(pair[0]), len(pair[1]), len(groups), links.total()), ";".join(groups), dict(links)


def test_alignment_equals_the_token_by_token_version(spark, scratch_dir):
    a_json, b_model = _file("byte_bpe_50k.json").decode(), _file("piece_bpe_32k.model")
    a, b = Tokenizer.from_str(a_json), SentencePieceProcessor(model_proto=b_model)
    a.encode_special_tokens = True
    both = token_alignment.aligner(a_json, b_model)
    texts = [*odd_texts(400), prose(1, 200), prose(1, 200)]
    want = [plain_alignment(t, a, b, (both.a.pieces, both.b.pieces)) for t in texts]
    docs = spark.createDataFrame([(i, t, "extra") for i, t in enumerate(texts)], "doc_id long, text string, groups string")
    aligned = token_alignment.align_tokens(docs, a_json, b_model).withColumnRenamed("doc_id", "row_id")
    aligned.write.parquet(scratch_dir + "/aligned")
    stored = spark.read.parquet(scratch_dir + "/aligned")
    for r in stored.collect():
        got = (r["n_a"], r["n_b"], r["n_groups"], r["n_links"]), r["groups"], {(p["a"], p["b"]): p["links"] for p in r["pairs"]}
        assert got == want[r["row_id"]], texts[r["row_id"]]

    counts = sum((Counter(links) for _, _, links in want), Counter())
    most = defaultdict(int)
    for (_, y), n in counts.items():
        most[y] = max(most[y], n)
    result = token_alignment.link_strength(stored.withColumn("doc_id", stored["row_id"]), token_alignment.pair_counts(stored))
    for r in result.collect():
        links = want[r["doc_id"]][2]
        assert r["n_best"] == sum(n for p, n in links.items() if counts[p] == most[p[1]])
        assert r["count_sum"] == sum(n * counts[p] for p, n in links.items())
    assert token_alignment.align_tokens(docs.limit(0), a_json, b_model).count() == 0


# --- search --------------------------------------------------------------------


def plain_search(docs, queries, k):
    """Score every document for every query."""
    term = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")

    def terms(text):
        return [t.translate({c: c + 32 for c in range(65, 91)}) for t in term.findall(text or "")]

    held = [(i, Counter(terms(t))) for i, t in docs]
    n_docs, n_terms = sum(bool(c) for _, c in held), sum(c.total() for _, c in held)
    df = Counter(t for _, c in held for t in c)
    out = []
    for item, text in queries:
        scores = []
        for i, c in held:
            m = 25 + 75 * c.total() * n_docs // n_terms
            score = sum(floor(1000 * log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10 ** 9 * c[t] // (1000 * c[t] + 8 * m))
                        for t in terms(text) if t in c)
            if score > 0:
                scores.append((-score, i))
        out += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("shard_bytes", [1 << 23, 3000])
def test_search_equals_scoring_every_document(spark, scratch_dir, shard_bytes):
    pick = random.Random(8)
    common = prose(77, 300).split()
    texts = [" ".join(pick.choices(common, weights=range(1, 301), k=pick.randint(0, 90))) for _ in range(400)]
    texts += [None, "", "...", "Ünï日本, x_y", texts[3], texts[3].upper(), prose(4, 5000)]
    docs = list(enumerate(texts))
    queries = [(i, " ".join(pick.choices(common, k=pick.randint(1, 40)))) for i in range(30)]
    queries += [(100, None), (101, "?!"), (102, "nowhere"), (103, texts[3]), (104, "ünï X"), (105, texts[3][:50] * 3), (105, texts[3][:50] * 3)]
    index = scratch_dir + "/index"
    frame = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    search_index.write_index(frame, index, shard_bytes)
    got = search_index.search(spark, index, spark.createDataFrame(queries, "item_id int, text string"), k=10, at_once=20)
    assert sorted(map(tuple, got.collect())) == plain_search(docs, dict(queries).items(), 10)
    assert got.schema["item_id"].dataType.simpleString() == "int"
    empty = scratch_dir + "/empty"
    search_index.write_index(frame.limit(0), empty)
    assert search_index.search(spark, empty, spark.createDataFrame(queries, "item_id int, text string")).count() == 0
