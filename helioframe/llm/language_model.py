"""Score documents with a gated recurrent language model.

The model predicts a word in two steps, both from a recurrent state: its class, and the word within its class. The
`WORDS` most frequent words have weights of their own and are read as such. All rarer words are read and predicted as one
of a few groups by their spelling, which come from a clustering of documents; within a group, counts weigh the words.
Counts, groups and the recurrent network all learn from every training document. Each round takes another part of them:
tasks run truncated backpropagation over their own texts, and the mean of their weights starts the next round. When the network scores a
text, its state runs on from window to window up to the end.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from copy import deepcopy
from dataclasses import dataclass
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from helioframe.llm.language import id_fold
from helioframe.llm.tables import read_table, stored, text_key
from helioframe.llm.texts import Powers, slices, words

SEEDS = 1_500  # documents whose clusters the spelling groups start from
SPELLING_ROUNDS = 2  # rounds over all documents that then move the groups
WORDS = 4_096  # most frequent words, which have weights of their own
CLASS_WORDS = 64  # words of a class at most
GROUPS = 8
HEAD = 1 << 17  # words whose counts go to every task; the counts of all others are joined
HIDDEN = 24
WINDOW, ROUNDS, RATE = 20, 3, 0.01  # each round reads another part of the texts
LONG_SLICE = 1 << 21  # bytes of text that are split into words together
TASK_TOKENS = 200_000  # tokens that are worth a task of their own
STREAMS = 256  # texts that are read side by side at most
STATES = 1 << 15  # states that are scored together
_FOLD = np.arange(256)
_FOLD[65:91] += 32


@dataclass
class Vocabulary:
    """Numbers of words: words with weights first, class by class, then the groups of all others, then the end of a text."""

    hashes: np.ndarray  # sorted hashes of the words with weights
    numbers: np.ndarray  # their numbers
    edges: np.ndarray  # first number of each class, and the number of words with weights
    spelling: np.ndarray  # log chance of each pair of bytes in each group

    @property
    def end(self) -> int:
        return len(self.hashes) + self.spelling.shape[1]

    def of(self, data: np.ndarray, hashes: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        """Numbers of the words with these hashes and places in `data`; only words without weights need their group."""
        found, rare = np.empty(len(hashes), np.int64), np.ones(len(hashes), bool)
        if len(self.hashes):
            at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
            found, rare = self.numbers[at], self.hashes[at] != hashes
        _, first, which = np.unique(hashes[rare], return_index=True, return_inverse=True)
        groups = spelling_groups_of_words(data, start[rare][first], stop[rare][first], self.spelling)
        found[rare] = groups[which] + len(self.hashes)
        return found


def byte_pairs(data: np.ndarray) -> np.ndarray:
    low = _FOLD[data]
    return low * 256 + np.r_[low[1:], 32][: len(low)]


def fit_spelling(data: np.ndarray, offsets: np.ndarray, groups: int = GROUPS, rounds: int = 12) -> np.ndarray:
    """Cluster documents by their pairs of bytes; the log chances of the pairs in each cluster."""
    pairs, size = byte_pairs(data).astype(np.uint16), np.diff(offsets)
    filled = np.flatnonzero(size)
    spans = list(zip(offsets[filled].tolist(), offsets[filled + 1].tolist(), strict=True))
    owner = np.repeat(np.arange(len(filled)), size[filled])
    member = np.random.default_rng(3).integers(0, groups, len(filled))
    table = np.zeros((1 << 16, groups), np.float32)
    for _ in range(rounds if len(filled) else 0):
        counts = np.stack([np.bincount(pairs[member[owner] == g], minlength=1 << 16) for g in range(groups)], axis=1) + 0.05
        table = np.log(counts / counts.sum(axis=0)).astype(np.float32)
        member = np.array([table[pairs[a:b]].sum(axis=0).argmax() for a, b in spans])
    return table


def pair_counts(batches: Iterator[pa.RecordBatch], spelling: np.ndarray) -> np.ndarray:
    """How often each pair of bytes occurs in the texts that fit each group best."""
    groups = spelling.shape[1]
    counts = np.zeros(groups << 16)
    for batch in batches:
        for _, data, offsets in slices(batch.column("text")):
            size = np.diff(offsets)
            filled = np.flatnonzero(size)
            if len(filled):
                pairs = byte_pairs(data)
                member = np.add.reduceat(spelling[pairs], offsets[filled], axis=0).argmax(axis=1)
                counts += np.bincount(pairs * groups + np.repeat(member, size[filled]), minlength=len(counts))
    return counts


def summed(texts: DataFrame, tasks: int, make: Callable[[Iterator[pa.RecordBatch]], np.ndarray]) -> np.ndarray:
    """The sum of the arrays that `make` returns for the texts of each task; few partial sums reach the driver."""

    def made(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.RecordBatch.from_arrays([pa.array([make(batches).astype(np.float64).tobytes()], pa.binary())], ["sums"])

    def added(table: pa.Table) -> pa.Table:
        return pa.table({"sums": pa.array([sum(np.frombuffer(x.as_buffer()) for x in table["sums"]).tobytes()], pa.binary())})

    parts = texts.select("text").coalesce(tasks).mapInArrow(made, "sums binary").withColumn("part", F.spark_partition_id() % isqrt(tasks))
    rows = parts.groupBy("part").applyInArrow(lambda table: added(table), "sums binary").collect()
    return sum((np.frombuffer(row["sums"]) for row in rows), np.zeros(1))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


class GatedNetwork:
    """A gated recurrent network from words to the chances of the next word's class and of the word within its class.

    `counts` holds how often each number of a vocabulary occurs; the untrained network predicts words by these alone.
    """

    def __init__(self, edges: np.ndarray, counts: np.ndarray, hidden: int = HIDDEN) -> None:
        words, classes = int(edges[-1]), len(edges) - 1
        self.edges, self.start, self.hidden = edges, len(counts), hidden
        self.classes = np.r_[np.repeat(np.arange(classes), np.diff(edges)), np.arange(classes, classes + len(counts) - words)].astype(np.uint16)
        sums = np.bincount(self.classes, counts)
        draw, scale = np.random.default_rng(5), 1 / np.sqrt(hidden)
        weights = {
            "embed": draw.normal(0, 1, (len(counts) + 1, hidden)), "into": draw.normal(0, scale, (hidden, 3 * hidden)),
            "back": draw.normal(0, scale, (hidden, 3 * hidden)), "out": np.zeros((hidden, len(sums))), "bias": np.log(sums / sums.sum()),
            "word_out": np.zeros((words, hidden)), "word_bias": np.log(counts / sums[self.classes])[:words],
        }
        self.weights = {k: v.astype(np.float32) for k, v in weights.items()}
        self.mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        self.square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        self.steps = 0

    def step(self, state: np.ndarray, drive: np.ndarray, back: np.ndarray) -> tuple[np.ndarray, tuple]:
        """The next state of each text. Texts are columns here, and so are the weights `back`: gates lie together."""
        h = self.hidden
        past = back @ state
        gates = _sigmoid(drive[: 2 * h] + past[: 2 * h])
        keep, use = gates[:h], gates[h:]
        new = np.tanh(drive[2 * h :] + use * past[2 * h :])
        return new + keep * (state - new), (state, keep, use, new, past[2 * h :])

    def log_chances(self, states: np.ndarray, wanted: np.ndarray, grad: dict[str, np.ndarray] | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Log chance of each wanted word after its state. With `grad`, the slopes of the mean loss are added there, and
        those of the states are returned."""
        w, part = self.weights, 1 / max(len(wanted), 1)

        def chosen(states: np.ndarray, out: np.ndarray, bias: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            """Log chance of the outcome `at` of a softmax, and the slopes of the loss at its inputs."""
            power, rows = states @ out, np.arange(len(at))
            power += bias
            power -= power.max(axis=1, keepdims=True)
            logs = power[rows, at]
            np.exp(power, out=power)
            total = power @ np.ones(power.shape[1], power.dtype)
            if grad is not None:
                power *= (part / total)[:, None]
                power[rows, at] -= part
            return logs - np.log(total), power

        order = np.argsort(self.classes[wanted], kind="stable")
        states, wanted = states[order], wanted[order]
        of = self.classes[wanted]
        logs, error = chosen(states, w["out"], w["bias"], of)
        behind = np.zeros_like(states)
        if grad is not None:
            grad["out"] += states.T @ error
            grad["bias"] += error.sum(axis=0)
            np.matmul(error, w["out"].T, out=behind)
        bounds = np.searchsorted(of, np.arange(len(self.edges)))
        for c in np.flatnonzero(np.diff(bounds)):
            rows, words = slice(bounds[c], bounds[c + 1]), slice(self.edges[c], self.edges[c + 1])
            more, error = chosen(states[rows], w["word_out"][words].T, w["word_bias"][words], wanted[rows] - self.edges[c])
            logs[rows] += more
            if grad is not None:
                grad["word_out"][words] += error.T @ states[rows]
                grad["word_bias"][words] += error.sum(axis=0)
                behind[rows] += error @ w["word_out"][words]
        found, slopes = np.empty_like(logs), np.empty_like(behind)
        found[order], slopes[order] = logs, behind
        return found, slopes

    def slopes(self, state: np.ndarray, given: np.ndarray, wanted: np.ndarray) -> tuple[dict[str, np.ndarray], np.ndarray, float]:
        """Gradients over one window (steps by streams), the state after it, and the mean loss."""
        w, h = self.weights, self.hidden
        inputs = w["embed"][given]
        drive = np.ascontiguousarray((inputs.reshape(-1, h) @ w["into"]).reshape(*given.shape, 3 * h).transpose(0, 2, 1))
        runs_on, back = given != self.start, w["back"].T.copy()
        state, trail = np.ascontiguousarray(state.T), []
        states = np.empty((len(given), *state.shape), inputs.dtype)
        for t in range(len(given)):
            state, held = self.step(state * runs_on[t], drive[t], back)
            states[t] = state
            trail.append(held)
        grad = {k: np.zeros_like(v) for k, v in w.items()}
        logs, up_all = self.log_chances(states.transpose(0, 2, 1).reshape(-1, h), wanted.reshape(-1), grad)
        up_all = np.ascontiguousarray(up_all.reshape(*given.shape, h).transpose(0, 2, 1))
        behind, d_drive = np.zeros_like(state), np.empty_like(drive)
        for t in range(len(given) - 1, -1, -1):
            before, keep, use, new, past = trail[t]
            up = behind + up_all[t]
            d_new = up * (1 - keep) * (1 - new * new)
            d_drive[t, :h] = up * (before - new) * keep * (1 - keep)
            d_drive[t, h : 2 * h] = d_new * past * use * (1 - use)
            d_drive[t, 2 * h :] = d_new
            d_past = np.concatenate([d_drive[t, : 2 * h], d_new * use])
            grad["back"] += before @ d_past.T
            behind = (up * keep + w["back"] @ d_past) * runs_on[t]
        flat, given = d_drive.transpose(0, 2, 1).reshape(-1, 3 * h), given.reshape(-1)
        grad["into"] += inputs.reshape(-1, h).T @ flat
        order = np.argsort(given, kind="stable")
        first = np.flatnonzero(np.diff(given[order], prepend=-1))
        grad["embed"][given[order[first]]] = np.add.reduceat((flat @ w["into"].T)[order], first, axis=0)
        return grad, state.T, -float(logs.mean())

    def learn(self, tokens: np.ndarray, streams: int = STREAMS, rate: float = RATE) -> float:
        """One pass over texts laid end to end, each with its end token; returns the mean loss."""
        if not len(tokens):
            return 0.0
        given = np.r_[self.start, np.where(tokens[:-1] == self.start - 1, self.start, tokens[:-1])]
        streams = max(1, min(streams, len(tokens) // WINDOW))
        length = -(-len(tokens) // streams)
        place = np.linspace(0, len(tokens) - length, streams).astype(np.int64) + np.arange(length)[:, None]
        state, losses = np.zeros((streams, self.hidden), np.float32), []
        for at in range(0, length, WINDOW):
            here = place[at : at + WINDOW]
            grad, state, loss = self.slopes(state, given[here], tokens[here])
            losses.append(loss)
            self.steps += 1
            now = rate * np.sqrt(1 - 0.999**self.steps) / (1 - 0.9**self.steps)
            for k, g in grad.items():
                self.mean[k] += np.float32(0.1) * (g - self.mean[k])
                self.square[k] += np.float32(0.001) * (g * g - self.square[k])
                self.weights[k] -= np.float32(now) * self.mean[k] / (np.sqrt(self.square[k]) + np.float32(1e-8))
        return float(np.mean(losses))

    def score(self, tokens: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Natural log chance of each text's tokens. Texts run side by side, longest first, and drop out as they end."""
        size = np.diff(bounds)
        order = np.argsort(-size, kind="stable")
        first, size = bounds[:-1][order], size[order]
        total = np.zeros(len(order))
        state = np.zeros((self.hidden, len(order)), np.float32)
        back = self.weights["back"].T.copy()
        drives = (self.weights["embed"] @ self.weights["into"]).T.copy()
        given = np.full(len(order), self.start)
        active = np.searchsorted(-size, -np.arange(1, size[0] + 1), "right") if len(size) else []
        states, wanted, held = [], [], 0
        for t, n in enumerate(active):
            state, _ = self.step(state[:, :n], drives.take(given[:n], axis=1), back)
            given = tokens[first[:n] + t]
            states.append(state)
            wanted.append(given)
            held += n
            if held >= STATES or t == len(active) - 1:
                text = np.concatenate([np.arange(len(x)) for x in wanted])
                logs, _ = self.log_chances(np.concatenate(states, axis=1).T, np.concatenate(wanted))
                total += np.bincount(text, logs, len(total))
                states, wanted, held = [], [], 0
        out = np.empty(len(order))
        out[order] = total
        return out


def _counted(batches: Iterator[pa.RecordBatch], spelling: object) -> Iterator[pa.RecordBatch]:
    power = Powers()
    for batch in batches:
        for _, data, offsets in slices(batch.column("text"), LONG_SLICE):
            hashes, start, stop, _ = words(data, offsets, power)
            hashes, at, counts = np.unique(hashes, return_index=True, return_counts=True)
            groups = spelling_groups_of_words(data, start[at], stop[at], spelling.value)
            yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(groups.astype(np.int32)), pa.array(counts)], ["word", "group", "n"])


def spelling_groups_of_words(data: np.ndarray, start: np.ndarray, stop: np.ndarray, spelling: np.ndarray) -> np.ndarray:
    """The group whose pairs of bytes fit each word best; words of one byte are in the first."""
    groups = np.zeros(len(start), np.int64)
    longer = np.flatnonzero(stop - start > 1)
    if len(longer):
        size = stop[longer] - start[longer] - 1
        first = np.cumsum(size) - size
        at = np.arange(size.sum()) + np.repeat(start[longer] - first, size)
        pairs = _FOLD[data[at]] * 256 + _FOLD[data[at + 1]]
        groups[longer] = np.add.reduceat(spelling[pairs], first, axis=0).argmax(axis=1)
    return groups


@dataclass
class Model:
    vocabulary: Vocabulary
    network: GatedNetwork
    head: np.ndarray  # sorted hashes of the most frequent words
    head_counts: np.ndarray
    log_sizes: np.ndarray  # log10 of how often each number of the vocabulary occurs, smoothed
    train_tokens: int
    distinct: int
    texts: int


def _encoded(column: pa.Array, vocabulary: Vocabulary, power: Powers) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Word hashes, their numbers with the end of each text, and the bounds of the words."""
    for _, data, offsets in slices(column, LONG_SLICE):
        hashes, start, stop, bounds = words(data, offsets, power)
        found = vocabulary.of(data, hashes, start, stop)
        yield hashes, np.insert(found, bounds[1:], vocabulary.end), bounds


def _scored(batches: Iterator[pa.RecordBatch], shared: object) -> Iterator[pa.RecordBatch]:
    model, power = shared.value, Powers()
    end_value = np.log10(model.texts + 1)
    for batch in batches:
        out, texts = [[] for _ in range(4)], []
        for hashes, tokens, bounds in _encoded(batch.column("text"), model.vocabulary, power):
            at = np.minimum(np.searchsorted(model.head, hashes), max(len(model.head) - 1, 0))
            known = model.head[at] == hashes if len(model.head) else np.zeros(len(hashes), bool)
            counts = np.where(known, model.head_counts[at], 0) if len(model.head) else np.zeros(len(hashes))
            ends = bounds + np.arange(len(bounds))
            summed = lambda x, where: np.diff(np.r_[0.0, np.cumsum(x)][where])
            out[0].append(np.diff(ends))
            out[1].append(summed(known, bounds) + (model.texts > 0))
            out[2].append(summed(np.log10(counts + 1), bounds) + end_value)
            out[3].append(summed(model.log_sizes[tokens], ends))
            texts.append(tokens.astype(np.int32))
        n, known, counts, sizes = (np.concatenate(x) if x else np.empty(0, np.int64) for x in out)
        # All texts of a batch run side by side, so that few steps are spent on the longest alone.
        chances = model.network.score(np.concatenate(texts), np.r_[0, np.cumsum(n)]) / np.log(10) if texts else np.empty(0)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("key"), pa.array(n.astype(np.int64)), pa.array(known.astype(np.int64)), pa.array(counts), pa.array(chances - sizes)],
            ["doc_id", "key", "n_tokens", "head_known", "head_value", "class_score"],
        )


def _rare(batches: Iterator[pa.RecordBatch], shared: object) -> Iterator[pa.RecordBatch]:
    """Words outside the head with their number in each text."""
    head, power = shared.value.head, Powers()
    for batch in batches:
        ids, keys = batch.column("id").to_numpy(), batch.column("key").to_numpy()
        for row, data, offsets in slices(batch.column("text")):
            hashes, _, _, bounds = words(data, offsets, power)
            text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
            if len(head):
                rare = head[np.minimum(np.searchsorted(head, hashes), len(head) - 1)] != hashes
                hashes, text = hashes[rare], text[rare]
            order = np.lexsort((hashes, text))
            hashes, text = hashes[order], text[order]
            new = np.flatnonzero(np.r_[True, (np.diff(text) != 0) | (hashes[1:] != hashes[:-1])][: len(hashes)])
            times = np.diff(np.r_[new, len(hashes)])
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[row + text[new]]), pa.array(keys[row + text[new]]), pa.array(hashes[new].view(np.int64)), pa.array(times.astype(np.int64))],
                ["id", "key", "word", "times"],
            )


def _bytes(documents: DataFrame) -> DataFrame:
    number = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63)))
    return documents.select(
        F.col("doc_id").cast("long"), number.alias("id"), text_key(F.col("text")).alias("key"), F.coalesce("text", F.lit("")).cast("binary").alias("text")
    )


def frequent_words(counts: DataFrame, most: int) -> DataFrame:
    """The most frequent words, at most `most`: all words from a count on, which is found from the sizes of count classes."""
    step = F.floor(8 * F.log2("n"))
    sizes = counts.groupBy(step.alias("step")).count().orderBy(F.desc("step")).collect()
    least, held = None, 0
    for row in sizes:
        held += row["count"]
        if held > most:
            break
        least = row["step"]
    return counts.limit(0) if least is None else counts.where(step >= least)


def learned(batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary, network: GatedNetwork, streams: int, rate: float) -> np.ndarray:
    """The network's weights after the texts, times the number of tokens, and that number."""
    network = deepcopy(network)  # tasks of one worker share what was broadcast
    power, tokens = Powers(), 0
    for batch in batches:
        for _, found, _ in _encoded(batch.column("text"), vocabulary, power):
            network.learn(found, streams, rate)
            tokens += len(found)
    return np.r_[np.concatenate([w.reshape(-1) for w in network.weights.values()]).astype(np.float64) * tokens, tokens]


def train_network(training: DataFrame, vocabulary: Vocabulary, network: GatedNetwork, tokens: int) -> None:
    """Fit the network to all texts of `training`, which hold so many tokens."""
    context = training.sparkSession.sparkContext
    tasks = min(context.defaultParallelism, tokens // TASK_TOKENS + 1)
    for k in range(ROUNDS):
        part = training.where(F.pmod(F.xxhash64("id"), F.lit(ROUNDS)) == k)
        shared = context.broadcast((vocabulary, network))
        streams = int(np.clip(tokens // tasks // 10_000, 4, STREAMS))
        rate = RATE / (1 + k)
        total = summed(part, tasks, lambda batches: learned(batches, *shared.value, streams, rate))
        if not total[-1]:
            continue
        mean, at = total[:-1] / total[-1], 0
        for name, old in network.weights.items():
            network.weights[name] = mean[at : at + old.size].reshape(old.shape).astype(np.float32)
            at += old.size


def class_edges(groups: np.ndarray) -> np.ndarray:
    """Where classes of at most `CLASS_WORDS` words begin, none of which spans two of the sorted groups; then the end."""
    first = np.flatnonzero(np.r_[True, np.diff(groups) != 0][: len(groups)])
    return np.array([*(k for a, b in zip(first, [*first, len(groups)][1:], strict=True) for k in range(a, b, CLASS_WORDS)), len(groups)], np.int64)


def train_model(training: DataFrame) -> tuple[Model, DataFrame]:
    """The model, and the counts of all training words."""
    context = training.sparkSession.sparkContext
    tasks = context.defaultParallelism
    training = stored(training.select("id", "text").repartition(4 * tasks))  # so that all tasks have texts to learn from
    chosen = training.select(F.col("id").alias("chosen")).orderBy(F.xxhash64("id"), "id").limit(SEEDS).distinct()
    sample = [bytes(row["text"]) for row in training.join(F.broadcast(chosen), F.col("id") == F.col("chosen")).select("text").collect()]
    data = np.frombuffer(b"".join(sample), np.uint8)
    spelling = fit_spelling(data, np.r_[0, np.cumsum([len(x) for x in sample], dtype=np.int64)].astype(np.int64))
    for _ in range(SPELLING_ROUNDS):
        shared = context.broadcast(spelling)
        pairs = summed(training, tasks, lambda batches: pair_counts(batches, shared.value))
        pairs = np.broadcast_to(pairs, GROUPS << 16).reshape(-1, GROUPS) + 0.05
        spelling = np.log(pairs / pairs.sum(axis=0)).astype(np.float32)
    shared = context.broadcast(spelling)
    counts = training.select("text").mapInArrow(lambda rows: _counted(rows, shared), "word long, group int, n long")
    counts = stored(counts.groupBy("word").agg(F.sum("n").alias("n"), F.min("group").alias("group")))
    head = frequent_words(counts, HEAD).toPandas().sort_values(["n", "word"], ascending=[False, True])
    texts = training.count()
    top = head.iloc[:WORDS].sort_values("group", kind="stable")
    edges = class_edges(top["group"].to_numpy())
    order = np.argsort(top["word"].to_numpy().view(np.uint64))
    vocabulary = Vocabulary(top["word"].to_numpy().view(np.uint64)[order], order, edges, spelling)
    sizes = np.r_[top["n"].to_numpy() + 1.0, np.ones(GROUPS), texts + 1]
    for row in counts.groupBy("group").agg(F.sum("n").alias("n"), F.count("*").alias("v")).collect():
        sizes[len(top) + row["group"]] += row["n"] + row["v"]
    np.subtract.at(sizes, len(top) + top["group"].to_numpy(), top["n"].to_numpy() + 1)
    network = GatedNetwork(edges, sizes)
    order = np.argsort(head["word"].to_numpy().view(np.uint64))
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    train_network(training, vocabulary, network, total[0] + texts)
    model = Model(
        vocabulary, network, head["word"].to_numpy().view(np.uint64)[order], head["n"].to_numpy()[order], np.log10(sizes), total[0] + texts, total[1] + (texts > 0), texts
    )
    return model, counts


def score_texts(documents: DataFrame, training: DataFrame) -> DataFrame:
    """Per document row: tokens, known tokens, training tokens, and the log10 chance of the text under word counts alone
    (`base_score`) and under the model (`score`).

    A text ends with a token of its own, so null and empty texts have one token. Words that were never seen count as
    seen once less than words seen once. Without training texts, all chances come from an untrained model.
    """
    rows = _bytes(documents)
    model, counts = train_model(_bytes(training))
    shared = documents.sparkSession.sparkContext.broadcast(model)
    scored = rows.select("doc_id", "key", "text").mapInArrow(
        lambda batches: _scored(batches, shared),
        "doc_id long, key long, n_tokens long, head_known long, head_value double, class_score double",
    )
    rare = rows.select("id", "key", "text").mapInArrow(lambda batches: _rare(batches, shared), "id long, key long, word long, times long")
    # Exact repeats of a row would add up, so each text counts its rare words once per row and is divided by its rows.
    found = rare.join(counts.select("word", "n"), "word").groupBy("id", F.col("key").alias("rare_key")).agg(
        F.sum("times").alias("known"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("value")
    )
    copies = rows.groupBy("id", F.col("key").alias("rare_key")).count()
    found = found.join(copies, ["id", "rare_key"])
    number = F.coalesce("doc_id", F.lit(-(1 << 63)))
    joined = scored.join(found, (number == F.col("id")) & (F.col("key") == F.col("rare_key")), "left")
    value = F.col("head_value") + F.coalesce(F.col("value") / F.col("count"), F.lit(0.0))
    known = F.col("head_known") + F.coalesce(F.col("known") / F.col("count"), F.lit(0.0)).cast("long")
    return joined.select(
        "doc_id", "n_tokens", known.alias("n_known"), F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        (value - F.col("n_tokens") * float(np.log10(model.train_tokens + model.distinct + 1))).alias("base_score"),
        (value + F.col("class_score")).alias("score"),
    )


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of every stored document; a seventh of the documents is held out of the training."""
    documents = read_table(spark, data_dir, "documents")
    fold = id_fold(F.col("doc_id"), 7) == 2
    found = score_texts(documents, documents.where(~fold))
    return found.select("doc_id", fold.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
