"""Group spelling variants: words of a corpus that differ by one inserted, deleted or replaced letter.

Two such words share their first or their second half, so only words with a half in common are compared, in blocks of
bounded size. A block holds one set of words, as bits, for every position and letter. A word is read letter by letter
while four sets are kept up to date, 64 words at a time: those equal so far, and those with one letter replaced, one more
or one less, which are looked up at the same, the next and the previous position.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from helioframe.llm.tables import read_table, small_side, stored

MIN_LETTERS = 5
MIN_COUNT = 3
DROPS_ONE_IN = 97
ROOT_RATIO = 2
BLOCK_WORDS = 2048
BLOCK_BYTES = 1 << 19  # letters of a block's words, each as long as the longest
DISTINCT_WORDS = 200_000  # a task passes its counts on when it holds this many
_LETTERS = [*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0xC0, 0x100)]
_WORDS_ONLY = bytes(code if code in _LETTERS else 0x20 for code in range(256)).lower()


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of the words in the texts, in Latin-1, where every letter that counts is one byte."""
    counts: Counter[bytes] = Counter()

    def batch() -> pa.RecordBatch:
        names = [word.decode("latin-1") for word in counts]
        return pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])

    for rows in batches:
        for doc_id, text in zip(rows.column(0), rows.column(1), strict=True):
            start = zlib.crc32(f"{'' if doc_id.as_py() is None else doc_id.as_py()}:".encode())
            plain = (text.as_py() or "").encode("latin-1", "replace").translate(_WORDS_ONLY)
            for word, n in Counter(plain.split()).items():
                drawn = zlib.crc32(word if word.isascii() else word.decode("latin-1").encode(), start)
                if drawn % DROPS_ONE_IN == 0:
                    at = drawn % len(word)
                    word = word[:at] + word[at + 1 :]
                counts[word] += n
            if len(counts) > DISTINCT_WORDS:
                yield batch()
                counts.clear()
    yield batch()


def vocabulary(documents: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """The words of the texts with their number of occurrences `n`.

    One word in `DROPS_ONE_IN` of each document, drawn by the checksum of id and word, loses one letter there. This puts
    slips at known places into any corpus, so that the grouping can be judged.
    """
    counts = documents.select("doc_id", "text").mapInArrow(_count, "word string, n long")
    words = counts.where(F.char_length("word") >= min_letters).groupBy("word").agg(F.sum("n").alias("n"))
    return words.where(F.col("n") >= min_count)


def _halves(words: DataFrame) -> DataFrame:
    """Each word under the hashes of the halves that a word one letter away may share.

    Of two words, the shorter has `size` letters. They share its first `size // 2` letters or its other letters at the end.
    """
    size = F.explode(F.array(F.char_length("word"), F.char_length("word") - 1)).alias("size")
    sized = words.select("word", "n", size)
    front = F.floor(F.col("size") / 2).cast("int")
    first = F.xxhash64(F.lit(0), "size", F.left("word", front))
    last = F.xxhash64(F.lit(1), "size", F.right("word", F.col("size") - front))
    return sized.select("word", "n", "size", F.explode(F.array(first, last)).alias("half"))


def _cells(halves: DataFrame, block: int) -> DataFrame:
    """Split halves that over `block` words share: their words are dealt into parts, and any two parts meet in one cell."""
    large = halves.groupBy("half").count().where(F.col("count") > block)
    parts = small_side(stored(large.select("half", F.ceil(F.col("count") / block).cast("int").alias("parts"))))
    dealt = halves.join(parts, "half", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    part = F.pmod(F.xxhash64("word"), F.col("parts")).cast("int")
    dealt = dealt.select("*", part.alias("part"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
    cell: Column = F.xxhash64("half", F.least("part", "other"), F.greatest("part", "other"))
    return dealt.select("word", "n", "size", cell.alias("cell"))


def one_letter_apart(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Places of all ordered pairs of words in the list that differ by exactly one letter."""
    sizes = np.array([len(word) for word in words])
    longest = int(sizes.max())
    letters = np.zeros((len(words), longest + 2), np.uint8)  # position 0 and the one after the longest hold no letter
    for row, word in enumerate(words):
        letters[row, 1 : len(word) + 1] = np.frombuffer(word.encode("latin-1"), np.uint8)
    width = -(-len(words) // 64) * 64

    def bits(member: np.ndarray) -> np.ndarray:
        padded = np.zeros((*member.shape[:-1], width), bool)
        padded[..., : len(words)] = member
        return np.packbits(padded, axis=-1, bitorder="little").view(np.uint64)

    used, codes = np.unique(letters, return_inverse=True)
    codes = codes.reshape(letters.shape)
    alphabet = used[:, None]

    def holders(position: int) -> np.ndarray:
        return bits((letters[:, position][None, :] == alphabet) & (alphabet > 0))

    readers = np.argsort(-sizes, kind="stable")  # the longest first, so that those still reading are the first rows
    equal = np.repeat(bits(np.ones(len(words), bool))[None, :], len(words), axis=0)
    replaced, longer, shorter = (np.zeros_like(equal) for _ in range(3))
    before, here = np.zeros((len(used), width // 64), np.uint64), holders(1)
    for position in range(1, longest + 1):
        after = holders(position + 1)
        reading = int((sizes >= position).sum())
        letter = codes[readers[:reading], position]
        same, ahead, behind = here[letter], after[letter], before[letter]
        was = equal[:reading].copy()
        replaced[:reading] = (replaced[:reading] & same) | (was & ~same)
        longer[:reading] = (longer[:reading] | was) & ahead
        shorter[:reading] = (shorter[:reading] & behind) | was
        equal[:reading] = was & same
        before, here = here, after
    of_size = {size: bits(sizes == size) for size in {*sizes.tolist(), *(sizes + 1).tolist(), *(sizes - 1).tolist()}}
    own, more, less = (np.stack([of_size[size + k] for size in sizes[readers]]) for k in (0, 1, -1))
    near = (replaced & own) | ((longer | equal) & more) | (shorter & less)
    row, word64 = np.nonzero(near)
    hit, bit = np.nonzero(np.unpackbits(near[row, word64].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
    return readers[row[hit]], word64[hit] * 64 + bit


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare rows sorted by size and cell in blocks; a cell is never cut."""
    words: list[str] = []
    counts: list[int] = []
    cells: list[int] = []

    def compare(stop: int) -> pa.RecordBatch:
        left, right = one_letter_apart(words[:stop])
        cell, n = np.array(cells[:stop]), np.array(counts[:stop])
        left, right = (side[cell[left] == cell[right]] for side in (left, right))
        names = pa.array(words[:stop], pa.string())
        out = [names.take(pa.array(left)), names.take(pa.array(right)), pa.array(n[right], pa.int64())]
        for held in (words, counts, cells):
            del held[:stop]
        return pa.RecordBatch.from_arrays(out, ["word", "near", "near_n"])

    start = longest = 0  # where the last cell starts, and the longest word
    for rows in batches:
        for word, n, cell in zip(*(rows.column(name).to_pylist() for name in ("word", "n", "cell")), strict=True):
            if cells and cell != cells[-1]:
                start = len(cells)
            longest = max(longest, len(word))
            full = len(cells) >= BLOCK_WORDS or (len(cells) + 1) * longest > BLOCK_BYTES
            words.append(word)
            counts.append(n)
            cells.append(cell)
            if full and start:
                yield compare(start)
                start, longest = 0, max(map(len, words))
    if words:
        yield compare(len(words))


def near_words(words: DataFrame, block: int = BLOCK_WORDS) -> DataFrame:
    """Each word with every `near` word that is one letter away, and that word's count."""
    cells = _cells(_halves(words), block)
    dealt = cells.repartition("size", "cell").sortWithinPartitions("size", "cell")
    return dealt.select("word", "n", "cell").mapInArrow(_neighbours, "word string, near string, near_n long").distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """Follow `form` from word to word. Counts at least double on the way, so a few rounds of doubled steps reach the end."""
    roots = stored(forms.select("word", F.col("form").alias("root")))
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        stepped = stored(roots.join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root"), "further"))
        if stepped.where(F.col("further").isNotNull()).isEmpty():
            return roots
        roots = stepped.select("word", "root")


def group_variants(words: DataFrame, ratio: int = ROOT_RATIO) -> DataFrame:
    """Per word of a vocabulary (`word`, `n`): its more usual `form`, the `root` at the end of the forms, and `n_near`.

    A word's form is the near word with the largest count (ties: the first in code-point order), if that is at least
    `ratio` times the word's own. Words without one have a null form and are their own root.
    """
    words = stored(words)
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best)
    usual = F.when(-F.col("best.less") >= ratio * F.col("n"), F.col("best"))
    found = words.join(near, "word", "left").select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), usual.alias("best"))
    found = stored(found.select("word", "n", "n_near", F.col("best.near").alias("form"), (-F.col("best.less")).alias("form_n")))
    roots = _roots(found.where(F.col("form").isNotNull()))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", F.col("n_near").cast("long").alias("n_near"), "form_n"
    )


def document_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spelling variants among all words of the stored documents. Null and empty texts have no words."""
    return group_variants(vocabulary(read_table(spark, data_dir, "documents")))
