"""Tell toxic texts by how well they compress.

Two zstandard dictionaries are learned from labelled texts. Both hold what ordinary texts repeat; one also holds the
words that mark toxic texts. A text is cut into windows of a few words, and each window is compressed with both. Where
the toxic dictionary saves more bytes, the window speaks as toxic texts do. A logistic model, calibrated on labelled
texts, turns the savings of all windows into a score. Half of the ordinary texts only serve that calibration.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from math import exp, lgamma, log

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from helioframe.llm.language import id_fold
from helioframe.llm.tables import read_table, small_side, stored, text_key

LABELLED_TEXTS = 4_000  # of each label at most
WINDOW_WORDS = 8
ORDINARY_BYTES = 8_192
MARK_TEXTS, MARK_ODDS = 4, 20  # a mark is in so many toxic texts at least, and so many times rarer in ordinary ones
MARK_CHANCE = 1e-4  # that a word which both kinds use alike is found in toxic texts as often as a mark
THRESHOLD = 0.5
_FILLER = b"\x01"
_EDGES = b".,;:!?*$%#&|()[]\"'"


def windows(text: bytes, size: int = WINDOW_WORDS) -> list[bytes]:
    words = text.lower().split()
    return [b" " + b" ".join(words[k : k + size]) for k in range(0, len(words), size)]


def _starts(text: bytes) -> set[bytes]:
    """Words, and beginnings of words from four bytes on."""
    found = {x.strip(_EDGES) for x in text.lower().split()} - {b""}
    return found | {word[:k] for word in found for k in range(4, len(word))}


def _by_chance(toxic: int, ordinary: int, share: float) -> float:
    """The chance that, of so many texts with a word, `toxic` or more are toxic ones, which are this share of all texts."""
    n = toxic + ordinary
    ways = (lgamma(n + 1) - lgamma(k + 1) - lgamma(n - k + 1) + (n - k) * log(share) + k * log(1 - share) for k in range(ordinary + 1))
    return sum(map(exp, ways))


def toxic_marks(toxic: list[bytes], ordinary: list[bytes]) -> list[bytes]:
    """Words, and beginnings that many words share, which ordinary texts hardly hold; the most frequent come last.

    Of beginnings that go on in one way only, the longest stands for all.
    """
    seen = Counter(x for text in toxic for x in _starts(text))
    marks = {x: n for x, n in seen.items() if n >= MARK_TEXTS}
    usual = Counter(x for text in ordinary for x in _starts(text) & marks.keys())
    rate = (len(ordinary) + 1) / MARK_ODDS / max(len(toxic), 1)
    share = len(toxic) / (len(toxic) + len(ordinary) + 1)
    marks = {x: n for x, n in marks.items() if n * rate >= usual[x] + 0.5 and _by_chance(n, usual[x], share) <= MARK_CHANCE}
    shorter = {x[:-1] for x, n in marks.items() if n >= 0.9 * marks.get(x[:-1], n + 1)}
    return sorted(marks.keys() - shorter, key=lambda x: (marks[x], x))


class Compressors:
    """The ordinary and the toxic dictionary. Both have the same length, so that ordinary text costs the same in both."""

    def __init__(self, toxic: list[bytes], ordinary: list[bytes]) -> None:
        samples = [x for text in ordinary for x in windows(text, 2 * WINDOW_WORDS)]
        try:
            common = zstandard.train_dictionary(ORDINARY_BYTES, samples).as_bytes()
        except zstandard.ZstdError:  # too few texts to train on
            common = b"".join(samples)[-ORDINARY_BYTES:]
        marks = b" " + b" ".join([*toxic_marks(toxic, ordinary), b""])
        self.contents = (common + _FILLER * len(marks), common + marks)
        self._ready: list | None = None

    def __getstate__(self) -> dict:
        return {"contents": self.contents, "_ready": None}

    def savings(self, text: bytes) -> np.ndarray:
        """Bytes that the toxic dictionary saves in each window."""
        if self._ready is None:
            settings = zstandard.ZstdCompressionParameters(
                window_log=max(14, (len(self.contents[0]) + 4096).bit_length()), hash_log=13, chain_log=13, search_log=3, min_match=4, strategy=zstandard.STRATEGY_BTLAZY2,
                write_content_size=False, write_dict_id=False, write_checksum=False,
            )
            self._ready = []
            for content in self.contents:
                held = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
                held.precompute_compress(compression_params=settings)
                self._ready.append(zstandard.ZstdCompressor(dict_data=held, compression_params=settings).compress)
        ordinary, toxic = self._ready
        return np.array([len(ordinary(x)) - len(toxic(x)) for x in windows(text)], float)


def features(savings: np.ndarray) -> list[float]:
    best = np.sort(np.r_[savings, 0, 0, 0])[::-1]
    n = len(savings)
    return [1, best[0], best[1], best[2], savings.mean() if n else 0, np.log1p(n), *((savings >= k).sum() / np.sqrt(n + 1) for k in (3, 5, 7))]


class ToxicityModel:
    """Dictionaries and calibrated weights; a text is toxic from a score of `THRESHOLD`."""

    def __init__(self, toxic: list[bytes], ordinary: list[bytes], toxic_rate: float) -> None:
        self.compressors = Compressors(toxic, ordinary[::2])
        rest = [(x, 1) for x in toxic] + [(x, 0) for x in ordinary[1::2]]
        self.weights = np.zeros(9)
        self.weights[0] = np.log((toxic_rate + 1e-6) / (1 - toxic_rate + 1e-6))
        wanted = np.array([y for _, y in rest], float)
        if not 0 < wanted.sum() < len(wanted):
            return
        seen = np.array([features(self.compressors.savings(x)) for x, _ in rest])
        share = np.where(wanted == 1, toxic_rate / wanted.mean(), (1 - toxic_rate) / (1 - wanted.mean()))
        for _ in range(30):  # Newton steps of a ridge logistic regression
            chance = self._chance(seen)
            slope = seen.T @ (share * (chance - wanted)) + 0.1 * self.weights
            bend = (seen.T * (share * chance * (1 - chance))) @ seen + 0.1 * np.eye(len(self.weights))
            self.weights = self.weights - np.clip(np.linalg.solve(bend, slope), -2, 2)

    def _chance(self, seen: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(seen @ self.weights, -30, 30)))

    def score(self, texts: list[bytes]) -> np.ndarray:
        return self._chance(np.array([features(self.compressors.savings(x)) for x in texts]).reshape(-1, len(self.weights)))


def train_toxicity(labelled: DataFrame) -> ToxicityModel:
    """Learn from `labelled(doc_id, text, toxic)`; at most `LABELLED_TEXTS` texts of each label come to the driver."""
    known = labelled.where("toxic is not null").select("doc_id", "text", (F.col("toxic") == 1).alias("toxic"))
    totals = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    texts = {}
    for label in (True, False):
        part = known.where(F.col("toxic") == label)
        chosen = part.select(F.col("doc_id").alias("chosen")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(LABELLED_TEXTS).distinct()
        rows = part.join(F.broadcast(chosen), F.col("doc_id") == F.col("chosen")).select("doc_id", "text").collect()
        texts[label] = [(r["text"] or "").encode() for r in sorted(rows, key=lambda r: (hash(r["doc_id"]) % 1009, r["doc_id"], r["text"] or ""))]
    return ToxicityModel(texts[True], texts[False], totals.get(True, 0) / max(sum(totals.values()), 1))


def _judged(batches: Iterator[pa.RecordBatch], shared: object) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        scores = shared.value.score([x.as_buffer().to_pybytes() for x in batch.column("text")])
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("key"), pa.array(scores, pa.float64())], ["doc_id", "key", "score"])


def score_toxicity(documents: DataFrame, labelled: DataFrame) -> DataFrame:
    """Per document row: `doc_id`, the `key` of its text, `score` from 0 to 1, and `predicted` 1 from a score of 0.5.

    Null and empty texts get the score of a text without any sign. Without labels of both kinds, every text gets the
    share of toxic labels. Repeated rows each get a score.
    """
    shared = documents.sparkSession.sparkContext.broadcast(train_toxicity(labelled))
    text = F.coalesce("text", F.lit("")).cast("binary").alias("text")
    rows = documents.select(F.col("doc_id").cast("long"), text_key(F.col("text")).alias("key"), text)
    scored = rows.mapInArrow(lambda batches: _judged(batches, shared), "doc_id long, key long, score double")
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def labelled_texts(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Texts and labels of the documents that the dictionaries may learn from; a fifth of the ids is held out."""
    marks = labels.where((id_fold(F.col("doc_id"), 5) != 0) & F.col("toxic").isNotNull()).select(F.col("doc_id").alias("marked"), "toxic")
    marks = small_side(stored(marks.dropDuplicates(["marked"])))
    return documents.join(marks, documents["doc_id"] == marks["marked"]).select(documents["doc_id"], documents["text"], marks["toxic"])


def drop_toxic(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that are not judged toxic, with all their columns."""
    found = score_toxicity(documents, labelled_texts(documents, labels)).where("predicted = 1")
    found = small_side(stored(found.select(F.col("doc_id").alias("toxic_id"), F.col("key").alias("toxic_key")).distinct()))
    same = documents["doc_id"].eqNullSafe(found["toxic_id"]) & (text_key(documents["text"]) == found["toxic_key"])
    return documents.join(found, same, "left_anti")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every stored document."""
    documents = read_table(spark, data_dir, "documents")
    found = score_toxicity(documents, labelled_texts(documents, read_table(spark, data_dir, "labels")))
    return found.select("doc_id", (id_fold(F.col("doc_id"), 5) == 0).alias("held_out"), "score", "predicted")
