"""Identify the languages of a text as a mixture.

Every language has a model of byte n-grams. A document's proportions of languages are estimated by expectation
maximisation over its n-grams. Languages join the mixture one at a time, best first, as long as the likelihood grows by
more than the penalty for a further proportion; the language with the largest proportion names the document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from helioframe.llm.tables import read_table
from helioframe.llm.texts import slices

GRAM = 4
SLOT_BITS = 16
SMOOTHING = 0.5
ROUNDS = 12
UNKNOWN = "und"
_CLASSES = np.zeros(256, np.uint32)  # letters keep their value, all else is a gap
_CLASSES[97:123] = np.arange(97, 123)
_CLASSES[65:91] = np.arange(97, 123)
_CLASSES[128:] = np.arange(128, 256)


def gram_slots(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A slot for each n-gram of letters and gaps, and the bounds of each text. Runs of gaps count as one."""
    codes = _CLASSES[data]
    heads = np.zeros(len(codes) + 1, bool)
    heads[offsets] = True
    keep = (codes > 0) | heads[:-1]
    keep[1:] |= codes[:-1] > 0
    codes = codes[keep]
    bounds = np.r_[0, np.cumsum(keep)][offsets]
    mixed = np.zeros(len(codes), np.uint32)
    for k in range(GRAM):  # an n-gram ends at its place and starts in its own text or at gaps before it
        mixed[k:] += codes[: len(codes) - k] * np.uint32((0x9E3779B1 ** (k + 1)) & 0xFFFFFFFF)
    mixed ^= mixed >> np.uint32(15)
    return (mixed * np.uint32(0x85EBCA6B)) >> np.uint32(32 - SLOT_BITS), bounds


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """N-gram counts of this task's texts, one row per language."""
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        langs = batch.column("lang").to_pylist()
        for row, data, offsets in slices(batch.column("text")):
            slots, bounds = gram_slots(data, offsets)
            names = np.array(langs[row : row + len(offsets) - 1], object)
            owner = np.repeat(names, np.diff(bounds))
            for lang in set(names):
                held = np.bincount(slots[owner == lang], minlength=1 << SLOT_BITS)
                counts[lang] = counts.get(lang, 0) + held
    langs = list(counts)
    yield pa.RecordBatch.from_arrays(
        [pa.array(langs, pa.string()), pa.array([counts[x].astype(np.int64).tobytes() for x in langs], pa.binary())], ["lang", "counts"]
    )


def _summed(table: pa.Table) -> pa.Table:
    total = sum(np.frombuffer(x.as_buffer(), np.int64) for x in table["counts"])
    return pa.table({"lang": table["lang"][:1], "counts": pa.array([total.tobytes()], pa.binary())})


def train_languages(texts: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages and the log probability of each n-gram slot in each, from `texts(text, lang)`.

    Each task sends one vector of fixed size per language, and each language's vectors are added up in one place.
    """
    known = texts.where("lang is not null").select("lang", F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    kind = "lang string, counts binary"
    rows = known.mapInArrow(_counted, kind).groupBy("lang").applyInArrow(_summed, kind).orderBy("lang").collect()
    if not rows:
        return [], np.zeros((1 << SLOT_BITS, 0), np.float32)
    counts = np.stack([np.frombuffer(row["counts"], np.int64) for row in rows], axis=1) + SMOOTHING
    return [row["lang"] for row in rows], (counts / counts.sum(axis=0)).astype(np.float32)


def fit_mixture(chances: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Languages of the chosen set and their proportions, for a text's n-gram chances (n-grams by languages)."""
    n = len(chances)
    single = np.log(chances).sum(axis=0)
    order = np.argsort(-single, kind="stable")
    chosen, share, best = order[:1], np.ones(1), float(single[order[0]])
    rest = list(order[1:])
    while rest:
        # The language that explains most of what the present mixture explains badly.
        now = chances[:, chosen] @ share
        gain = np.log(0.8 * now[:, None] + 0.2 * chances[:, rest]).sum(axis=0)
        pick = int(np.argmax(gain))
        trial = np.r_[chosen, rest[pick]]
        part, shares = chances[:, trial], np.r_[0.8 * share, 0.2]
        for _ in range(ROUNDS):
            weighted = part * shares
            shares = (weighted / weighted.sum(axis=1, keepdims=True)).mean(axis=0)
        likelihood = float(np.log(part @ shares).sum())
        if likelihood - best <= 0.5 * np.log(n) * GRAM:  # overlapping n-grams repeat each letter GRAM times
            break
        chosen, share, best = trial, shares, likelihood
        del rest[pick]
    return chosen, share


def _identified(batches: Iterator[pa.RecordBatch], model: object) -> Iterator[pa.RecordBatch]:
    langs, chances = model.value
    for batch in batches:
        names, scores, mixtures = [], [], []
        for _, data, offsets in slices(batch.column("text")):
            slots, bounds = gram_slots(data, offsets)
            letters = np.r_[0, np.cumsum(_CLASSES[data] > 0)][offsets]
            for k in range(len(offsets) - 1):
                if letters[k] == letters[k + 1] or not langs:
                    names.append(UNKNOWN)
                    scores.append(0.0)
                    mixtures.append([])
                    continue
                chosen, share = fit_mixture(chances[slots[bounds[k] : bounds[k + 1]]])
                top = int(np.argmax(share))
                names.append(langs[chosen[top]])
                scores.append(min(1.0, float(share[top])))
                mixtures.append([{"lang": langs[c], "share": float(s)} for c, s in zip(chosen, share, strict=True)])
        kind = pa.list_(pa.struct([("lang", pa.string()), ("share", pa.float64())]))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(names, pa.string()), pa.array(scores, pa.float64()), pa.array(mixtures, kind)],
            ["doc_id", "lang_pred", "score", "mixture"],
        )


def identify_languages(documents: DataFrame, training: DataFrame) -> DataFrame:
    """Per document row: the main language, its proportion as `score`, and the whole `mixture`.

    `training(text, lang)` teaches the languages. Null texts, texts without letters, and all texts when nothing could
    be learned, are `und` with score 0 and an empty mixture. Repeated rows each get a result.
    """
    model = documents.sparkSession.sparkContext.broadcast(train_languages(training))
    rows = documents.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    return rows.mapInArrow(
        lambda batches: _identified(batches, model),
        "doc_id long, lang_pred string, score double, mixture array<struct<lang: string, share: double>>",
    )


def id_fold(doc_id: Column, folds: int) -> Column:
    """A fold from 0 that depends on the id alone."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % folds


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every stored document; a quarter of the documents is held out of the training."""
    documents = read_table(spark, data_dir, "documents")
    training = documents.where(id_fold(F.col("doc_id"), 4) != 2).select("text", "lang")
    found = identify_languages(documents, training)
    return found.select("doc_id", (id_fold(F.col("doc_id"), 4) == 2).alias("held_out"), "lang_pred", "score", "mixture")
