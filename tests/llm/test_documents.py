"""Near-duplicates, passages, mixing, shards and token files against plain versions over whole small tables."""

from __future__ import annotations

import os
import re
import sys
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pytest

sys.path.insert(0, str(Path(__file__).resolve().parent))

from corpora import DOCS, odd_documents, prose

from betapanel.llm import decontaminate, mixing, near_duplicates, shards, token_files


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(odd_documents(), DOCS)


def _ascii_lower(text):
    return (text or "").encode().lower().decode()


def test_near_duplicates_equal_brute_force(spark, docs):
    def shingles(text):
        w = _ascii_lower(text).encode().split()
        return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()

    sets = {r[0]: shingles(r[1]) for r in odd_documents() if r[0] is not None}
    part = {i: i for i in sets}
    for _ in sets:
        for i, a in sets.items():
            for j, b in sets.items():
                if a and b and 100 * len(a & b) >= 85 * len(a | b):
                    part[i] = part[j] = min(part[i], part[j])
    got = near_duplicates.near_duplicates(docs).collect()
    assert len(got) == docs.count()
    for r in got:
        if r["doc_id"] is None:
            assert (r["component_id"], r["kept"]) == (None, True)
        else:
            assert tuple(r)[1:] == (len(sets[r["doc_id"]]), part[r["doc_id"]], part[r["doc_id"]] == r["doc_id"])
    left = near_duplicates.one_of_each_group(docs).select("doc_id").collect()
    assert sorted(r[0] for r in left if r[0] is not None) == sorted(i for i in part if part[i] == i)
    assert near_duplicates.near_duplicates(docs.limit(0)).count() == 0


def test_large_group_of_edited_copies_stays_connected(spark):
    words = prose(5, 200).split()
    rows = []
    for i in range(150):  # copies of one text, each with some words replaced
        own = list(words)
        for k in range(i % 5):
            own[(i * 37 + k * 41) % 200] = f"edit{i}x{k}"
        rows.append((i + 10, " ".join(own)))
    got = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    sets = {i: {tuple(t.split()[k:k + 5]) for k in range(196)} for i, t in rows}
    near = {i for i in sets if len(sets[i] & sets[10]) / len(sets[i] | sets[10]) >= 0.85}
    assert near and {r["doc_id"] for r in got if r["component_id"] == 10} >= near


def test_passages_equal_brute_force(spark, docs):
    base = odd_documents()[0][1].split()
    items = [(1, " ".join(base[10:35])), (2, "ONE, two"), (3, "one"), (4, None), (5, "!?"), (1, " ".join(base[10:35])),
             (6, " ".join(base[50:57] + ["else"] * 6))]

    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", _ascii_lower(text))

    windows = defaultdict(set)
    for item, text in items:
        w = words(text)
        for k in range(max(len(w) - 9, 1) if w else 0):
            windows[tuple(w[k:k + 10])].add(str(item))
    table = spark.createDataFrame(items, "item_id long, text string")
    got = defaultdict(list)
    for r in decontaminate.contamination(docs, table).collect():
        got[r["doc_id"]].append(tuple(r)[1:])
    for doc, text, *_ in odd_documents():
        w, hit, found = words(text), set(), set()
        for window, ids in windows.items():
            for k in range(len(w) - len(window) + 1):
                if tuple(w[k:k + len(window)]) == window:
                    hit.update(range(k, k + len(window)))
                    found |= ids
        assert got[doc] and all(x == (len(w), len(hit), sorted(found), bool(hit)) for x in got[doc])
    assert not any(r["contaminated"] for r in decontaminate.contamination(docs, table.limit(0)).collect())


def test_mix_meets_its_targets_exactly(spark, docs):
    got = mixing.taken_words(docs, block_words=16).collect()
    size = {r["doc_id"]: r["size"] for r in got}
    source = {r[0]: r[3] for r in odd_documents()}
    taken, target = defaultdict(int), {}
    for r in got:
        assert r["taken"] <= 3 * r["size"]
        taken[source[r["doc_id"]]] += r["taken"]
        target[source[r["doc_id"]]] = r["target"]
    assert len(got) == docs.count() and abs(sum(target.values()) - sum(r["size"] for r in got)) < 1
    assert all(abs(taken[s] - target[s]) <= 1 for s in target) and size[5] == 0
    mixed = mixing.mixed_documents(docs.dropDuplicates(["doc_id", "text"]), block_words=16)
    assert mixed.columns == docs.columns and mixing.taken_words(docs.limit(0)).count() == 0
    texts = {r[0]: r[1] for r in odd_documents()}
    assert all(r["text"] in texts[r["doc_id"]] for r in mixed.collect())


def test_shards_are_even_and_gapless(spark):
    rows = [(i, prose(i % 700, 5 + i % 40)) for i in range(2000)] + [(5000 + i, "one hot text") for i in range(2000)] + [(None, None)]
    got = shards.assign_shards(spark.createDataFrame(rows, "doc_id long, text string"), 8).collect()
    sizes, slots = defaultdict(int), defaultdict(list)
    for r in got:
        sizes[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
    assert len(got) == len(rows) and max(sizes.values()) < 1.03 * min(sizes.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_token_files_hold_what_the_tokenizer_gives(spark, docs, scratch_dir):
    from tokenizers import Tokenizer

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        content = file.read()
    tokenizer = Tokenizer.from_str(content)
    token_files.write_token_files(docs, content, f"{scratch_dir}/tokens", 1, shard_rows=4)
    want = sorted(((r[0] is not None, r[0] or 0), tokenizer.encode(r[1] or "", add_special_tokens=False).ids + [1]) for r in odd_documents())
    got = {(r["doc_id"], r["start"]): r for r in token_files.token_file_index(spark, f"{scratch_dir}/tokens").collect()}
    start = 0
    for (known, doc), ids in want:
        row = got[(doc if known else None, start)]
        assert (row["n_tokens"], row["ids_crc32"]) == (len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    read = token_files.read_token_files(spark, f"{scratch_dir}/tokens").filter("doc_id = 9").first()
    assert read["token_ids"] == tokenizer.encode("One two", add_special_tokens=False).ids + [1]
    token_files.write_token_files(docs.limit(0), content, f"{scratch_dir}/none", 1)
    assert token_files.token_file_index(spark, f"{scratch_dir}/none").count() == 0


def test_packed_numbers_round_trip():
    values = np.array([0, 255, 256, 65535, 65536, 1 << 24, (1 << 32) - 1, 7, 9], np.uint32)
    control, data = token_files.pack(values, np.array([5, 0, 3, 1]))
    assert (token_files.unpack(b"".join(control), b"".join(data), np.array([5, 0, 3, 1])) == values).all()
