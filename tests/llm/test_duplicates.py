"""Near-duplicate groups, repeated text and benchmark passages against brute force. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import zstandard

from helioframe.llm import near_duplicates
from helioframe.llm.components import components
from helioframe.llm.decontamination import drop_contaminated, find_contamination
from helioframe.llm.near_duplicates import fewest_matches, keep_one_of_each_group, near_duplicate_groups, rare_pairs
from helioframe.llm.repeated_text import _cut, remove_repeats, without_repeats

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, word string, id long"


def made_up_texts() -> list[tuple[int | None, str | None]]:
    """Random words, near copies in chains, shared passages, and odd rows."""
    draw = random.Random(4)
    vocabulary = [f"w{k}" if k % 5 else f"Wörd{k}" for k in range(400)]
    passage = " ".join(draw.choice(vocabulary) for _ in range(40))
    texts: list[str | None] = []
    for _ in range(12):
        base = [draw.choice(vocabulary) for _ in range(draw.choice([3, 30, 120, 400]))]
        for _ in range(draw.choice([1, 2, 8])):
            texts.append(" ".join(base))
            for _ in range(max(1, len(base) // 90)):
                base[draw.randrange(len(base))] = draw.choice(vocabulary)
    texts += [f"{draw.choice(vocabulary)} {k} {passage}\n{k}{k}" for k in range(6)]
    texts += [None, "", " \t\n", "one", "one", "ONE", "a b a b a b " * 60, "x" * 350, passage * 3, "é" * 130]
    return list(enumerate(texts))


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(k, text, None, "s", 1, "clash", 7) for k, text in made_up_texts()]
    return spark.createDataFrame(rows, DOCUMENTS)


def test_comparisons_grow_with_the_size_of_a_group_and_not_with_its_pairs(spark, monkeypatch):
    draw, compared = random.Random(6), []
    base = [f"w{draw.randrange(5000)}" for _ in range(150)]
    texts = [" ".join(base)]
    for k in range(400):  # most still reach the threshold with the first text, but seldom with each other
        words = list(base)
        for at in draw.sample(range(150), 1 + k % 5):
            words[at] = f"new{k}"
        texts.append(" ".join(words))
    confirm = near_duplicates._confirm

    def counted(pairs, *others):
        compared.append(pairs.count())
        return confirm(pairs, *others)

    monkeypatch.setattr(near_duplicates, "_confirm", counted)
    groups = near_duplicate_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 4)
    assert groups.where("component_id = 0").count() > 300
    assert sum(compared) < 5 * len(texts)


@pytest.mark.parametrize(("n", "rounds"), [(4, 3), (5, 3), (4, 0)])
def test_groups_equal_those_of_all_pairs(documents, monkeypatch, n, rounds):
    monkeypatch.setattr("helioframe.llm.near_duplicates.HEAD_ROUNDS", rounds)
    sets = {}
    for k, text in made_up_texts():
        words = (text or "").encode().lower().split()
        sets[k] = {tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, 1))} if words else set()
    group = {k: k for k in sets}
    for a, b in combinations(sets, 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = {k: low if g == high else g for k, g in group.items()}
    found = {r["doc_id"]: r[1:] for r in near_duplicate_groups(documents, n).collect()}
    assert found == {k: (len(sets[k]), group[k], group[k] == k) for k in sets}
    kept = keep_one_of_each_group(documents)
    assert kept.columns == documents.columns
    if n == 5:
        assert {r["doc_id"] for r in kept.collect()} == {k for k in sets if group[k] == k}


def test_texts_of_one_template_hardly_meet(spark):
    """Texts that share most words, but not enough to be copies, next to a few real copies."""
    frame = [f"frame{k}" for k in range(170)]
    texts = [(k, " ".join([*frame, *(f"own{k}x{j}" for j in range(30))])) for k in range(400)]
    texts += [(1000 + k, texts[k][1] + " more") for k in range(5)]
    nodes = spark.createDataFrame([(k, k, 0, 0) for k, _ in texts], "node long, group long, bits_1 long, bits_2 long")
    table = spark.createDataFrame([(k, text.encode()) for k, text in texts], "doc_id long, text binary")
    assert {tuple(r) for r in rare_pairs(nodes, table, 4, 80).collect()} == {(k, 1000 + k) for k in range(5)}


def test_one_row_of_each_group_stays_when_ids_repeat_or_are_missing(spark):
    first, second, third = (" ".join(f"{start}{k}" for k in range(30)) for start in "abc")
    rows = [(1, first), (2, first), (2, second), (2, second), (None, third), (None, third), (None, first), (3, None), (4, "")]
    kept = keep_one_of_each_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(1, first), (2, second), (None, third), (3, None), (4, "")], key=str)


def test_pruning_bounds_grow_and_stay_below_the_threshold():
    bounds = fewest_matches()
    assert list(bounds) == sorted(bounds)
    assert 0 < bounds[-1] < 0.8 * 128


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(0, 30)] + [(50, 40), (50, 60)], "a long, b long")
    found = {r["node"]: r["component"] for r in components(links).collect()}
    assert found == {**{k: 0 for k in range(1, 31)}, 50: 40, 60: 40}


def test_repeated_bytes_equal_those_of_a_direct_scan(documents):
    seen, expected = set(), {}
    for k, text in made_up_texts():
        data = (text or "").encode()
        gone = bytearray(len(data))
        for start in range(len(data) - 99):
            window = data[start : start + 100]
            if window in seen:
                gone[start : start + 100] = b"\1" * 100
            seen.add(window)
        kept = bytes(x for x, cut in zip(data, gone, strict=True) if not cut)
        expected[k] = (len(data), sum(gone), len(re.findall(rb"\x01+", bytes(gone))), hashlib.sha256(kept).hexdigest(), kept)
    found = {r["doc_id"]: (*r[1:5], bytes(r["kept"])) for r in remove_repeats(documents).collect()}
    assert sum(x[1] for x in expected.values()) > 1000
    assert found == expected


def test_large_groups_are_merged_across_blocks(documents, monkeypatch):
    whole = {r["doc_id"]: r["kept_sha256"] for r in remove_repeats(documents).collect()}
    monkeypatch.setattr("helioframe.llm.repeated_text.ROWS_PER_BLOCK", 2)
    assert {r["doc_id"]: r["kept_sha256"] for r in remove_repeats(documents).collect()} == whole


def test_one_text_full_of_one_anchor_is_split_into_blocks(spark):
    runs = [{"at": k << 14, "anchor": 5, "blocks": 50} for k in range(5000)]
    batch = pa.RecordBatch.from_pylist([{"id": 1, "packed": zstandard.compress(b"x" * 5100), "runs": runs}])
    blocks = np.concatenate([part.column("block").to_numpy() for part in _cut(iter([batch]), 7)])
    assert len(blocks) == 5000
    assert np.bincount(blocks).max() < 200
    found = remove_repeats(spark.createDataFrame([(1, "x" * 5000)], "doc_id long, text string")).first()
    assert (found["n_removed"], found["n_spans"]) == (4999, 1)


def test_cut_texts_keep_their_columns(documents):
    cut = without_repeats(documents)
    assert cut.columns == documents.columns
    expected = {}
    for r in remove_repeats(documents).collect():
        if r["n_removed"] < r["n_bytes"] or not r["n_bytes"]:
            expected[r["doc_id"]] = bytes(r["kept"]).decode(errors="ignore")
    assert {r["doc_id"]: r["text"] or "" for r in cut.collect()} == expected


def test_repeated_rows_keep_each_other(spark):
    rows = spark.createDataFrame([(1, "ab" * 20 + "c" * 80), (1, "ab" * 20 + "c" * 80), (None, "z" * 50)], "doc_id long, text string")
    assert [r["n_removed"] for r in remove_repeats(rows).collect()] == [0, 0, 0]


def test_passages_equal_those_of_a_direct_search(spark, documents):
    texts = dict(made_up_texts())
    long_text = next(t for t in texts.values() if t and len(t.split()) == 400)
    items = [(3, " ".join(long_text.split()[50:75])), (21, "ONE"), (4, None), (5, ""), (6, "never seen words"), (7, "a b a b a b a b a b a")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    pattern = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows: dict[tuple, set[str]] = {}
    for item, text in items:
        words = pattern.findall((text or "").encode().lower())
        for k in range(max(len(words) - 9, 1) if words else 0):
            windows.setdefault(tuple(words[k : k + 10]), set()).add(str(item))
    expected = {}
    for k, text in texts.items():
        words, hit, found = pattern.findall((text or "").encode().lower()), set(), set()
        for window, names in windows.items():
            for at in range(len(words) - len(window) + 1):
                if tuple(words[at : at + len(window)]) == window:
                    hit |= set(range(at, at + len(window)))
                    found |= names
        expected[k] = (len(words), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit))
    assert {r["doc_id"]: tuple(r)[1:] for r in find_contamination(documents, benchmark).collect()} == expected
    clean = drop_contaminated(documents, benchmark)
    assert clean.columns == documents.columns
    assert {r["doc_id"] for r in clean.collect()} == {k for k, x in expected.items() if not x[4]}


def test_empty_tables(spark, documents):
    none, items = documents.limit(0), spark.createDataFrame([], "item_id long, text string")
    assert near_duplicate_groups(none).count() == 0
    assert remove_repeats(none).count() == 0
    assert find_contamination(none, items).count() == 0
    assert find_contamination(documents, items).where("contaminated").count() == 0
