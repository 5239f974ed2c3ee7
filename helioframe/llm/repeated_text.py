"""Remove every byte that lies in a string of `LENGTH` bytes which also starts earlier in the corpus.

Each window of `LENGTH` bytes belongs to an anchor: the short string inside it with the smallest hash. Equal windows
have equal anchors at equal places, so all their occurrences meet under one anchor, lined up on it. Anchors that occur
once are dropped before any text moves.

The lined-up rows of an anchor are shards of one text collection. Their Burrows-Wheeler order is kept column by column,
from the right: the order at a column follows from the order at the next column by one stable interleave on the symbols
(the positional form of the transform), and so do the common prefixes of neighbours. Neighbours that share at least
`LENGTH` symbols form an interval of equal windows. No suffix is ever sorted by comparing texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from helioframe.llm.tables import read_table, stored, text_key
from helioframe.llm.texts import Powers, byte_codes, mix, slices

LENGTH = 100
ANCHOR = 16
SPAN = LENGTH - ANCHOR  # how far an anchor can start after its window
ROWS_PER_BLOCK = 2_000  # rows of one anchor that are merged together; more are merged block by block, then across
ROWS_PER_GROUP = 20_000
PIECE = 1 << 22
_PLACE_BITS = 24
_GAP = 0xFF  # no UTF-8 text holds this byte


def anchors(data: np.ndarray, offsets: np.ndarray, power: Powers) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor: text number, first window, last window, anchor place, and the anchor's hash."""
    found = []
    for start in range(0, max(len(data) - LENGTH + 1, 0), PIECE):
        piece = data[start : start + PIECE + LENGTH - 1]
        place = np.arange(len(piece) - ANCHOR + 1)
        hashes = power.between(power.sums(piece, byte_codes()), place, place + ANCHOR)
        least = (hashes & ~np.uint64((1 << _PLACE_BITS) - 1)) | place.astype(np.uint64)
        width = 1
        while 2 * width <= SPAN + 1:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        rest = SPAN + 1 - width
        least = np.minimum(least[: len(least) - rest], least[rest:])
        anchor = (least & np.uint64((1 << _PLACE_BITS) - 1)).astype(np.int64)
        window = np.arange(len(anchor))
        text = np.searchsorted(offsets, window + start, "right") - 1
        inside = window + start + LENGTH <= offsets[text + 1]
        window, anchor, text = window[inside], anchor[inside], text[inside]
        if len(window):
            new = np.flatnonzero((np.diff(anchor) != 0) | (np.diff(text) != 0)) + 1
            first, last = np.r_[0, new], np.r_[new, len(window)] - 1
            found.append((text[first], window[first] + start, window[last] + start, anchor[first] + start, hashes[anchor[first]]))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True)) if found else tuple(np.empty(0, np.int64) for _ in range(5))


def _anchored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row per run of windows. `at` packs the first window's place in its text, the windows and the anchor's place."""
    power = Powers()
    for batch in batches:
        ids, keys = batch.column("id").to_numpy(), batch.column("key").to_numpy()
        for row, data, offsets in slices(batch.column("text")):
            text, first, last, anchor, hashes = anchors(data, offsets, power)
            at = ((first - offsets[text]) << 14) | ((last - first) << 7) | (anchor - first)
            at |= (keys[row + text] & 0x3FFF) << 49
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes.view(np.int64)), pa.array(ids[row + text]), pa.array(at)], ["anchor", "id", "at"]
            )


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts compressed for the way through a shuffle."""
    pack = zstandard.ZstdCompressor(level=1).compress
    for batch in batches:
        texts = pa.array([pack(text.as_buffer()) for text in batch.column("text")], pa.binary())
        yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("key"), batch.column("run_key"), texts], ["id", "text_key", "run_key", "packed"])


def _unpack(at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return (at >> 14) & ((1 << 35) - 1), (at >> 7) & 0x7F, at & 0x7F


def _cut(batches: Iterator[pa.RecordBatch], groups: int) -> Iterator[pa.RecordBatch]:
    """The bytes of each run of windows, with the group that merges them."""
    unpack = zstandard.ZstdDecompressor().decompress
    for batch in batches:
        for row in range(batch.num_rows):
            runs = batch.column("runs")[row].values
            at, anchor, blocks = (runs.field(c).to_numpy() for c in ("at", "anchor", "blocks"))
            text = unpack(batch.column("packed")[row].as_buffer())
            first, more, _ = _unpack(at)
            ids = np.full(len(at), batch.column("id")[row].as_py(), np.int64)
            # The place counts too: a text can hold one anchor at every byte, and no block could take all of them.
            block = (mix(mix(ids.view(np.uint64)) + first.astype(np.uint64)) % blocks.astype(np.uint64)).astype(np.int64)
            group = ((anchor.view(np.uint64) >> np.uint64(20)) + block.astype(np.uint64) * np.uint64(7919)) % np.uint64(groups)
            columns = [pa.array(x) for x in (group.astype(np.int64), anchor, block, blocks, ids, at)]
            for k in range(0, len(at), ROWS_PER_GROUP):
                part = slice(k, k + ROWS_PER_GROUP)
                pieces = [text[a:b] for a, b in zip(first[part].tolist(), (first + more + LENGTH)[part].tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [*(x[part] for x in columns), pa.array(pieces, pa.binary())], ["group", "anchor", "block", "blocks", "id", "at", "bytes"]
                )


def equal_windows(symbols: np.ndarray, owner: np.ndarray, rank: np.ndarray, columns: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per column, from right to left: the rows in merged order and, for each, the lowest `rank` with an equal window.

    `symbols` holds a row per occurrence, lined up on the anchor; rows of different `owner` never match. `owner` must
    be sorted. Yields only the first `columns` columns, where windows start.
    """
    order = np.arange(len(symbols))
    common = np.zeros(len(symbols), np.int64)
    fresh = np.r_[True, owner[1:] != owner[:-1]]
    for column in range(symbols.shape[1] - 1, -1, -1):
        key = owner[order] * 256 + symbols[order, column]
        moved = np.argsort(key, kind="stable")
        key = key[moved]
        same = np.r_[False, key[1:] == key[:-1]]
        shared = np.zeros(len(order), np.int64)
        here = np.flatnonzero(same)
        before, now = moved[here - 1], moved[here]
        least = common[now]
        far = np.flatnonzero(now - before > 1)
        if len(far):
            bounds = np.stack([before[far] + 1, now[far]], axis=1).reshape(-1)
            least[far] = np.minimum(least[far], np.minimum.reduceat(common, bounds)[::2])
        shared[here] = least + 1
        order, common = order[moved], shared
        if column < columns:
            starts = np.flatnonzero((common < LENGTH) | fresh)
            first = np.minimum.reduceat(rank[order], starts)
            yield column, order, np.repeat(first, np.diff(np.r_[starts, len(order)]))


def _merged(table: pa.Table) -> pa.Table:
    """Windows that start earlier elsewhere, as runs; of split anchors also the windows that are first in their block."""
    table = table.combine_chunks()
    ids, at = table["id"].to_numpy(), table["at"].to_numpy()
    anchor, block, blocks = (table[c].to_numpy() for c in ("anchor", "block", "blocks"))
    place, more, lead = _unpack(at)
    sort = np.lexsort((place, at >> 49, ids, block, anchor))
    ids, at, anchor, block, blocks, place, more, lead = (x[sort] for x in (ids, at, anchor, block, blocks, place, more, lead))
    owner = np.cumsum(np.r_[0, (np.diff(anchor) != 0) | (np.diff(block) != 0)])
    again = np.r_[False, (np.diff(ids) == 0) & (np.diff(at) == 0) & (np.diff(owner) == 0)]  # a repeated row is no earlier text
    rank = np.cumsum(~again)
    column = table["bytes"].combine_chunks().cast(pa.large_binary())
    _, offsets, data = column.buffers()
    begins = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8)
    size, begins = np.diff(begins)[sort], begins[:-1][sort]
    step = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
    symbols = np.full((len(ids), SPAN + LENGTH), _GAP, np.uint8)
    left = SPAN - lead
    symbols[np.repeat(np.arange(len(ids)), size), np.repeat(left, size) + step] = data[np.repeat(begins, size) + step]
    later = np.zeros((len(ids), SPAN + 2), bool)
    for c, order, first in equal_windows(symbols, owner, rank, SPAN + 1):
        later[order, c + 1] = first < rank[order]
    columns = np.arange(SPAN + 1)
    owned = (columns >= left[:, None]) & (columns <= (left + more)[:, None])
    later[:, 1:] &= owned
    edge = np.diff(np.pad(later, ((0, 0), (0, 1))).astype(np.int8), axis=1)
    row, start = np.nonzero(edge == 1)
    _, stop = np.nonzero(edge == -1)
    origin = place - left
    out = [ids[row], at[row] >> 49, origin[row] + start, origin[row] + stop + LENGTH - 1, np.zeros(len(row), np.int64), np.zeros(len(row), np.int64)]
    split = np.flatnonzero(blocks > 1)
    if len(split):
        row, start = np.nonzero(owned[split] & ~later[split, 1:])
        row = split[row]
        power = Powers()
        flat = np.ascontiguousarray(symbols[split]).reshape(-1)
        where = np.searchsorted(split, row) * symbols.shape[1] + start
        hashes = power.between(power.sums(flat, byte_codes()), where, where + LENGTH).view(np.int64)
        extra = [ids[row], at[row] >> 49, origin[row] + start, origin[row] + start + LENGTH, anchor[row], hashes]
        out = [np.concatenate(x) for x in zip(out, extra, strict=True)]
    return pa.table(out, ["id", "key", "start", "end", "anchor", "window"])


def packed_texts(documents: DataFrame) -> DataFrame:
    rows = documents.select("id", "key", F.col("key").bitwiseAND(F.lit(0x3FFF)).alias("run_key"), "text")
    return rows.mapInArrow(_packed, "id long, text_key long, run_key long, packed binary")


def repeated_spans(documents: DataFrame) -> DataFrame:
    """`id`, `key` and the sorted `spans` (start, end) of bytes in windows that start earlier; only texts that have any."""
    runs = documents.mapInArrow(_anchored, "anchor long, id long, at long")
    counts = runs.groupBy("anchor").count().where("count > 1")
    counts = stored(counts.select("anchor", F.ceil(F.col("count") / ROWS_PER_BLOCK).cast("long").alias("blocks"), "count"))
    shared = runs.join(counts.select("anchor", "blocks"), "anchor")
    total = counts.agg(F.sum("count")).first()[0] or 0
    by_text = shared.groupBy("id", F.shiftright("at", 49).alias("run_key")).agg(F.collect_list(F.struct("at", "anchor", "blocks")).alias("runs"))
    groups = total // ROWS_PER_GROUP + 1
    cut = packed_texts(documents).join(stored(by_text), ["id", "run_key"]).select("id", "packed", "runs").mapInArrow(
        lambda rows: _cut(rows, groups), "group long, anchor long, block long, blocks long, id long, at long, bytes binary"
    )
    merged = stored(cut.groupBy("group").applyInArrow(_merged, "id long, key long, start long, end long, anchor long, window long"))
    open_windows = merged.where("window != 0")
    first = open_windows.groupBy("anchor", "window").agg(F.min(F.struct("id", "key", "start")).alias("first"), F.count("*").alias("n"))
    late = open_windows.join(first.where("n > 1"), ["anchor", "window"]).where(F.struct("id", "key", "start") > F.col("first"))
    spans = merged.where("window = 0").select("id", "key", "start", "end").unionByName(late.select("id", "key", "start", "end"))
    return spans.groupBy("id", F.col("key").alias("run_key")).agg(F.array_sort(F.collect_set(F.struct("start", "end"))).alias("spans"))


def _joined(spans: pa.Scalar) -> list[tuple[int, int]]:
    """Overlapping and touching spans made one."""
    if not spans.is_valid:
        return []
    start, end = (spans.values.field(c).to_numpy() for c in ("start", "end"))
    reach = np.maximum.accumulate(end)
    new = np.flatnonzero(start[1:] > reach[:-1]) + 1
    return list(zip(start[np.r_[0, new]].tolist(), reach[np.r_[new, len(start)] - 1].tolist(), strict=True))


def _removed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    unpack = zstandard.ZstdDecompressor().decompress
    for batch in batches:
        rows = []
        for text, spans in zip(batch.column("packed"), batch.column("spans"), strict=True):
            text = unpack(text.as_buffer())
            gone = _joined(spans)
            edges = [0, *(x for span in gone for x in span), len(text)]
            kept = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))
            rows.append((len(text), len(text) - len(kept), len(gone), hashlib.sha256(kept).hexdigest(), kept))
        columns = [list(x) for x in zip(*rows, strict=True)] or [[]] * 5
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *(pa.array(x, kind) for x, kind in zip(columns, kinds, strict=True)), batch.column("text_key")],
            ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept", "text_key"],
        )


def _keyed(documents: DataFrame) -> DataFrame:
    """Rows without an id come after all others."""
    text = F.coalesce("text", F.lit(""))
    number = F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1))
    return documents.select(number.alias("id"), text_key(F.col("text")).alias("key"), text.cast("binary").alias("text"))


def remove_repeats(documents: DataFrame) -> DataFrame:
    """Per document row: bytes, removed bytes, removed runs, the SHA-256 of the rest, the rest itself as `kept`,
    and `text_key`, which tells apart rows that share an id.

    A string counts as earlier if it starts in a smaller doc_id, or before in the same text. Null texts are empty.
    Repeated rows get the same result and do not remove each other; different texts under one id do, in a fixed order.
    """
    rows = _keyed(documents)
    spans = stored(repeated_spans(rows))
    doc_id = F.when(F.col("id") < (1 << 63) - 1, F.col("id")).alias("doc_id")
    joined = packed_texts(rows).join(spans, ["id", "run_key"], "left").select(doc_id, "text_key", "packed", "spans")
    return joined.mapInArrow(
        _removed, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary, text_key long"
    )


def without_repeats(documents: DataFrame) -> DataFrame:
    """The documents with repeated strings cut out and all their columns; those of which nothing is left are dropped.

    Where a cut falls inside a character, the rest of that character goes too, and with it any replacement marks
    (U+FFFD) of that text. `n_chars`, where there is one, is counted anew. Texts that were empty before stay.
    """
    found = remove_repeats(documents).where("n_removed > 0")
    found = stored(found.select(F.col("doc_id").alias("_cut_id"), F.col("text_key").alias("_cut_key"), F.col("kept").alias("_kept")).distinct())
    same = documents["doc_id"].eqNullSafe(found["_cut_id"]) & (text_key(documents["text"]) == found["_cut_key"])
    rest = F.replace(F.make_valid_utf8(F.col("_kept").cast("string")), F.lit("\ufffd"), F.lit(""))
    text = F.when(F.col("_cut_key").isNull(), documents["text"]).otherwise(rest)
    changed = {"text": text}
    if "n_chars" in documents.columns:
        changed["n_chars"] = F.when(F.col("_cut_key").isNull(), documents["n_chars"]).otherwise(F.length(text).cast("long"))
    joined = documents.join(found, same, "left").where("_cut_key is null or length(_kept) > 0")
    return joined.select(*(changed.get(c, documents[c]).alias(c) for c in documents.columns))


def strip_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every stored document without repeated strings of 100 bytes."""
    return remove_repeats(read_table(spark, data_dir, "documents")).drop("kept", "text_key")
