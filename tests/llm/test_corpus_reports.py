"""Shared lines, spelling variants and the filter audit against brute force. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import Counter, defaultdict
from itertools import permutations

import pytest

from helioframe.llm import repeated_lines, spelling_variants
from helioframe.llm.filter_audit import audit_filters
from helioframe.llm.repeated_lines import LineRuns, strip_shared_lines
from helioframe.llm.spelling_variants import document_variants, group_variants, one_letter_apart, vocabulary
from tests.oracle import check_against_sql

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, key string, id long, places string"
BLANK = " \t\n\x0b\x0c\r"


def rows_of(texts: list[tuple[int | None, str | None]], source=lambda k: f"s{k % 3}") -> list[tuple]:
    return [(k, text, None, source(k or 0), 1, "clash", 7, None) for k, text in texts]


def lower(text: str) -> str:
    return re.sub("[A-Z]+", lambda found: found[0].lower(), text)


@pytest.fixture(scope="module")
def shared_texts():
    draw = random.Random(3)
    pool = [f"A line that {k} documents may share É" for k in range(12)] + ["short", "", "   "]
    texts = []
    for k in range(60):
        lines = [draw.choice(pool) for _ in range(draw.randrange(1, 9))] + [f"only document number {k} has this"]
        draw.shuffle(lines)
        texts.append((k, "\n".join(draw.choice(["", " ", "\t"]) + draw.choice([line, lower(line)]) + draw.choice(["", "\r"]) for line in lines)))
    return [*texts, (60, None), (61, ""), (62, "\n\n"), (63, pool[0]), (64, "\n".join(pool * 3000)), (65, pool[1] + "\n")]


def test_shared_lines_stay_in_the_newest_document(spark, shared_texts):
    split = {k: (text or "").split("\n") for k, text in shared_texts}
    holders = defaultdict(set)
    for k, lines in split.items():
        for line in lines:
            holders[lower(line.strip(BLANK))].add(k)

    def stays(k: int, line: str) -> bool:
        key = lower(line.strip(BLANK))
        return len(key) < 20 or len(holders[key]) < 3 or k == max(holders[key])

    found = {r["doc_id"]: tuple(r)[1:] for r in strip_shared_lines(spark.createDataFrame(rows_of(shared_texts), DOCUMENTS)).collect()}
    kept = {k: [line for line in lines if stays(k, line)] for k, lines in split.items()}
    assert found == {k: (len(lines), len(lines) - len(kept[k]), "\n".join(kept[k])) for k, lines in split.items()}
    assert sum(r[1] for r in found.values()) > 100


def test_shared_lines_of_repeated_and_missing_ids(spark):
    line = "the very same line of text"
    texts = [(None, line), (None, line), (4, line), (4, line), (2, line + "\nx"), (5, "other")]
    found = strip_shared_lines(spark.createDataFrame(rows_of(texts), DOCUMENTS)).collect()
    assert sorted((r["doc_id"] or 0, r["kept"]) for r in found) == [(0, ""), (0, ""), (2, "x"), (4, line), (4, line), (5, "other")]


def test_runs_are_merged_when_a_level_is_full(spark):
    runs = LineRuns(spark)
    for k in range(5):
        lines = spark.createDataFrame([(k, 0, k), (0, 0, k)], "high long, low long, id long")
        runs.add(runs.unseen(lines.dropDuplicates(["high", "low"])))
    assert [len(level) for level in runs.levels] == [1, 2]
    assert sorted(map(tuple, runs.close().select("high", "low", "id").collect())) == [(k, 0, k) for k in range(5)]


def test_shared_lines_of_the_stored_documents(spark, sf001):
    check_against_sql(repeated_lines.stripped_documents(spark, sf001), sf001, repeated_lines.STRIPPED_DOCUMENTS_SQL, ["doc_id"])


def is_near(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def made_up_words() -> list[str]:
    draw = random.Random(5)
    words = {"".join(draw.choice("abÀé") for _ in range(draw.randrange(5, 9))) for _ in range(400)}
    return sorted(words | {"x" * 700, "x" * 701, "x" * 350 + "y" + "x" * 350, "aaaaa", "aaaaaa", "aaaaaaa"})


def test_pairs_one_letter_apart_equal_those_of_all_pairs():
    words = made_up_words()
    left, right = one_letter_apart(words)
    found = [(words[a], words[b]) for a, b in zip(left, right, strict=True)]
    assert len(found) == len(set(found)) > 300
    assert set(found) == {(a, b) for a in words for b in words if is_near(a, b)}


def grouped(counts: dict[str, int]) -> dict[str, tuple]:
    near = {a: [b for b in counts if is_near(a, b)] for a in counts}
    best = {a: min(near[a], key=lambda b: (-counts[b], b), default=None) for a in counts}
    form = {a: b if b and counts[b] >= 2 * counts[a] else None for a, b in best.items()}

    def root(word: str) -> str:
        return root(form[word]) if form[word] else word

    return {a: (form[a], root(a), counts[a], len(near[a]), counts.get(form[a])) for a in counts}


@pytest.mark.parametrize("block", [2048, 20])
def test_variants_equal_those_of_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(spelling_variants.near_words, "__defaults__", (block,))
    draw = random.Random(6)
    counts = {word: 2 ** draw.randrange(1, 12) for word in made_up_words()}
    found = group_variants(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()
    assert {r["word"]: tuple(r)[1:] for r in found} == grouped(counts)
    assert len(found) == len(counts)


def drawn_words(texts: list[tuple[int | None, str | None]]) -> dict[str, int]:
    counts = Counter()
    for k, text in texts:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = lower(run)
            h = zlib.crc32(f"{'' if k is None else k}:{word}".encode())
            counts[word if h % 97 else word[: h % len(word)] + word[h % len(word) + 1 :]] += 1
    return {word: n for word, n in counts.items() if len(word) >= 5 and n >= 3}


def test_words_lose_letters_at_drawn_places(spark):
    draw = random.Random(7)
    pool = ["Letter", "ÉTÉS×ab", "straße", "a", "don't", "żółwie", "日本letters", "x" * 5000, "naïveté"] + [f"word{chr(97 + k)}word" for k in range(20)]
    texts = [(k, " ".join(draw.choice(pool) for _ in range(60))) for k in range(80)] + [(None, "letter letter"), (90, None), (91, "")]
    found = vocabulary(spark.createDataFrame(rows_of(texts), DOCUMENTS)).collect()
    expected = drawn_words(texts)
    assert {r["word"]: r["n"] for r in found} == expected
    assert any(word not in {lower(w) for p in pool for w in re.findall("[A-Za-zÀ-ÿ]+", p)} for word in expected)


def test_variants_of_the_stored_documents(spark, sf0001):
    texts = [(r["doc_id"], r["text"]) for r in spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").collect()]
    assert {r["word"]: tuple(r)[1:] for r in document_variants(spark, sf0001).collect()} == grouped(drawn_words(texts))


def audited(texts: list[tuple], labels: dict[int, tuple]) -> dict[tuple, tuple]:
    fails = {}
    for row, (k, text, source) in enumerate(texts):
        text = text or ""
        words = re.findall("[^\x20\x09-\x0d]+", text)
        checks = [
            len(words) < 50,
            100 * len(set(words)) < 65 * len(words),
            100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            bool(re.search("[#$%&*|]", text)),
            any((other or "") == text and i is not None and (k is None or i < k) for i, other, _ in texts),
        ]
        fails[row] = {letter for letter, failed in zip("ABCDE", checks, strict=True) if failed}
    out, shapley = {}, Counter()
    for part in {source or "" for _, _, source in texts}:
        inside = [row for row, (_, _, source) in enumerate(texts) if (source or "") == part]
        for order in map("".join, permutations("ABCDE")):
            left = set(inside)
            for step, letter in enumerate(order, 1):
                gone = {row for row in left if letter in fails[row]}
                redundant = sum(letter in fails[row] for row in inside if row not in left)
                left -= gone
                lost = [sum(labels.get(texts[row][0], (0, 0))[k] == 1 for row in gone) for k in (0, 1)]
                shapley[part, letter] += len(gone)
                out[part, order, step] = (len(left), len(gone), redundant, sum(fails[row] == {letter} for row in inside), *lost)
    return {key: (*value, shapley[key[0], key[1][key[2] - 1]]) for key, value in out.items()}


def test_audit_equals_filtering_in_every_order(spark):
    draw = random.Random(8)
    texts = []
    for k in range(150):
        words = [f"w{draw.randrange(draw.choice([20, 900]))}" for _ in range(draw.choice([20, 49, 50, 120]))]
        words += ["SHOUT" * 9] * draw.randrange(2) + [draw.choice("#$%&*|é!")] * draw.randrange(2)
        texts.append((k, " ".join(words) if k % 5 else draw.choice([t for _, t, _ in texts] or [None]), f"s{k % 2}"))
    texts += [(200, None, None), (201, "", ""), (202, "\x85 \x1c", None), (7, texts[7][1], "s1"), (None, texts[3][1], "s0"), (None, "new", "s0")]
    labels = {k: (draw.choice([0, 1, None]), draw.choice([0, 1])) for k in range(0, 150, 2)}
    documents = spark.createDataFrame([(k, t, None, s, 1, "clash", 7, None) for k, t, s in texts], DOCUMENTS.replace("key", "mask"))
    marks = spark.createDataFrame([(k, *v) for k, v in labels.items()], "doc_id long, quality int, toxic int")
    found = {tuple(r)[:3]: tuple(r)[3:] for r in audit_filters(documents, marks).collect()}
    assert found == audited(texts, labels)


def test_reports_on_empty_tables(spark):
    none = spark.createDataFrame([], DOCUMENTS)
    marks = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert strip_shared_lines(none).count() == 0
    assert group_variants(vocabulary(none)).count() == 0
    assert audit_filters(none, marks).count() == 0
    assert {tuple(r)[3:] for r in audit_filters(spark.createDataFrame(rows_of([(1, "")]), DOCUMENTS), marks).collect()} >= {(0, 1, 0, 1, 0, 0, 120)}
