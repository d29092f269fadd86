"""Language identification with a small recurrent network over bytes.

Two gated recurrent layers read a text's UTF-8 bytes, one from each end.  At every
position their states together give each language a probability, and a text's
probabilities are the means over all its positions.  Long texts are read in windows,
many of them side by side.  The network is trained here, by backpropagation through
time, on a bounded sample of labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabflow.llm.text import read_documents

#: Labelled texts that train the network, at most, per language; pieces taken from each, and their characters.
SAMPLE_TEXTS, PIECES, PIECE_CHARS = 600, 4, 120
#: Units per direction, values that describe a byte, and bytes in a window.
UNITS, BYTE_VALUES, WINDOW = 12, 8, 64
#: Windows that a worker reads side by side.
LANES = 512
UNKNOWN = "und"


class Direction:
    """One gated recurrent layer.  Units are rows and windows are columns.

    The two gates and the candidate each see the state, the byte's values and a constant one.
    """

    def __init__(self, gates: np.ndarray, candidate: np.ndarray, start: np.ndarray):
        self.gates, self.candidate, self.start = gates, candidate, start  # start: state before the first byte

    @property
    def weights(self) -> list[np.ndarray]:
        return [self.gates, self.candidate, self.start]

    def run(self, values: np.ndarray, keep: bool = False) -> tuple[np.ndarray, list]:
        """The state after every byte, for ``values`` of shape (steps, byte values and one, windows)."""
        units, (steps, _, lanes) = len(self.candidate), values.shape
        states = np.empty((steps, units, lanes), np.float32)
        seen = np.empty((self.gates.shape[1], lanes), np.float32)
        reset = np.empty_like(seen)
        gates, new = np.empty((2 * units, lanes), np.float32), np.empty((units, lanes), np.float32)
        state, steps_kept = np.repeat(self.start[:, None], lanes, 1), []
        for t, value in enumerate(values):
            seen[:units], seen[units:], reset[units:] = state, value, value
            np.matmul(self.gates, seen, out=gates)
            np.tanh(gates, out=gates)  # the logistic function, as half of 1 + tanh; its weights hold the inner half
            gates += 1
            gates *= 0.5
            np.multiply(gates[units:], state, out=reset[:units])
            np.matmul(self.candidate, reset, out=new)
            np.tanh(new, out=new)
            if keep:
                steps_kept.append((seen.copy(), reset.copy(), gates.copy(), new.copy()))
            new -= state
            new *= gates[:units]
            state = np.add(state, new, out=states[t])
        return states, steps_kept

    def learn(self, values: np.ndarray, steps: list, slopes: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
        """Gradients of the weights and of ``values``, from the loss's ``slopes`` by state, last step first."""
        units = len(self.candidate)
        by_gates, by_candidate, by_value = np.zeros_like(self.gates), np.zeros_like(self.candidate), np.empty_like(values)
        back = np.zeros_like(slopes[0])
        for t in range(len(steps) - 1, -1, -1):
            seen, reset, gates, new = steps[t]
            back = back + slopes[t]
            state, update, open_ = seen[:units], gates[:units], gates[units:]
            from_new = back * update * (1 - new * new)
            to_reset = self.candidate.T @ from_new
            from_gates = np.concatenate([back * (new - state), to_reset[:units] * state]) * gates * (1 - gates) * 2
            to_seen = self.gates.T @ from_gates
            by_gates += from_gates @ seen.T
            by_candidate += from_new @ reset.T
            by_value[t] = to_seen[units:] + to_reset[units:]
            back = back * (1 - update) + to_reset[:units] * open_ + to_seen[:units]
        return [by_gates, by_candidate, back.sum(1)], by_value


class ByteNetwork:
    """Gives every byte of a text a probability for each of ``languages``."""

    def __init__(self, languages: Sequence[str], seed: int = 11):
        rng = np.random.default_rng(seed)
        draw = lambda *shape: rng.normal(0, 0.3, shape).astype(np.float32)
        self.languages = list(languages)
        self.bytes = draw(BYTE_VALUES + 1, 256)
        self.bytes[-1] = 1
        width = UNITS + BYTE_VALUES + 1
        self.directions = [Direction(draw(2 * UNITS, width), draw(UNITS, width), np.zeros(UNITS, np.float32)) for _ in range(2)]
        self.out = draw(len(self.languages), 2 * UNITS + 1)

    @property
    def weights(self) -> list[np.ndarray]:
        return [self.bytes, *self.directions[0].weights, *self.directions[1].weights, self.out]

    def _chances(self, forward: np.ndarray, backward: np.ndarray) -> np.ndarray:
        scores = np.matmul(self.out[:, :UNITS], forward) + np.matmul(self.out[:, UNITS:-1], backward[::-1])
        scores += self.out[:, -1:]
        scores -= scores.max(1, keepdims=True)
        np.exp(scores, out=scores)
        scores /= scores.sum(1, keepdims=True)
        return scores

    def label(self, windows: np.ndarray) -> np.ndarray:
        """Probabilities of shape (position, language, window) for bytes of shape (position, window)."""
        values = self.bytes[:, windows].transpose(1, 0, 2)
        forward, backward = (d.run(v)[0] for d, v in zip(self.directions, (values, values[::-1])))
        return self._chances(forward, backward)

    def gradients(self, windows: np.ndarray, truth: np.ndarray) -> tuple[float, list[np.ndarray]]:
        """The mean loss over all positions, and its gradient by each of ``weights``."""
        values = self.bytes[:, windows].transpose(1, 0, 2)
        (forward, first), (backward, second) = (d.run(v, keep=True) for d, v in zip(self.directions, (values, values[::-1])))
        chances = self._chances(forward, backward)
        lanes = np.arange(windows.shape[1])
        loss = -float(np.log(chances[:, truth, lanes] + 1e-9).mean())
        chances[:, truth, lanes] -= 1
        chances /= windows.size
        slopes = np.matmul(self.out[:, :-1].T, chances)
        by_out = np.concatenate([np.einsum("tlb,tub->lu", chances, forward), np.einsum("tlb,tub->lu", chances, backward[::-1]),
                                 chances.sum((0, 2))[:, None]], 1)
        ahead, by_values = self.directions[0].learn(values, first, slopes[:, :UNITS])
        behind, more = self.directions[1].learn(values[::-1], second, slopes[::-1, UNITS:])
        by_values = (by_values + more[::-1]).transpose(1, 0, 2).reshape(len(self.bytes), -1)
        by_bytes = np.stack([np.bincount(windows.ravel(), row, 256) for row in by_values]).astype(np.float32)
        by_bytes[-1] = 0  # the constant one stays
        return loss, [by_bytes, *ahead, *behind, by_out]

    def train(self, texts: Sequence[bytes], languages: Sequence[str], steps: int = 350, lanes: int = 160, rate: float = 0.02) -> None:
        """Adjust the weights on windows drawn from ``texts``, all languages alike."""
        rng = np.random.default_rng(len(texts))
        known = {name: i for i, name in enumerate(self.languages)}
        own = [[t.ljust(WINDOW) for t, name in zip(texts, languages) if name == language] for language in self.languages]
        mean, square = ([np.zeros_like(w) for w in self.weights] for _ in range(2))
        for step in range(1, steps + 1):
            truth = rng.integers(0, len(known), lanes)
            drawn = [own[k][rng.integers(len(own[k]))] for k in truth]
            starts = [int(rng.integers(len(t) - WINDOW + 1)) for t in drawn]
            windows = np.frombuffer(b"".join(t[s:s + WINDOW] for t, s in zip(drawn, starts)), np.uint8).reshape(lanes, WINDOW).T
            _, slopes = self.gradients(windows, truth)
            size = np.sqrt(sum(float((g * g).sum()) for g in slopes))
            pace = rate * min(1, 2 * (1 - step / (steps + 1))) * np.sqrt(1 - 0.99 ** step) / (1 - 0.9 ** step)
            for weight, g, m, s in zip(self.weights, slopes, mean, square):
                g = g / max(size, 1)
                m += 0.1 * (g - m)
                s += 0.01 * (g * g - s)
                weight -= (pace * m / (np.sqrt(s) + 1e-8)).astype(np.float32)

    def pool(self, texts: Sequence[bytes]) -> np.ndarray:
        """Each text's probabilities: the means over all its bytes.  An empty text counts as one blank.

        The last window of a text ends with it and counts only the bytes that no window before has read.
        """
        texts = [t or b" " for t in texts]
        sizes = np.array([len(t) for t in texts])
        stored = np.maximum(sizes, WINDOW)
        data = np.frombuffer(b"".join([t if len(t) >= WINDOW else t.ljust(WINDOW) for t in texts]), np.uint8)
        counts = -(-stored // WINDOW)
        text = np.repeat(np.arange(len(texts)), counts)
        nth = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
        start = np.minimum(nth * WINDOW, stored[text] - WINDOW)
        first, end = nth * WINDOW - start, np.minimum(sizes[text] - start, WINDOW)
        start += (np.cumsum(stored) - stored)[text]
        found, place = np.empty((len(text), len(self.languages))), np.arange(WINDOW)[:, None]
        for at in range(0, len(text), LANES):
            lanes = slice(at, at + LANES)
            chances = self.label(data[start[lanes] + place])
            counted = (place >= first[lanes]) & (place < end[lanes])
            found[lanes] = np.einsum("tlb,tb->bl", chances, counted.astype(np.float32))
        return np.stack([np.bincount(text, column, len(texts)) for column in found.T], 1) / sizes[:, None]


def sample_texts(labelled: DataFrame, text: str = "text", language: str = "lang") -> DataFrame:
    """``language`` and pieces from all over ``text``, for at most ``SAMPLE_TEXTS`` texts of each language.

    The texts with the smallest hashes are taken.  Only pieces leave the executors, never whole texts.
    """
    length = F.length(text)
    pieces = F.concat_ws(" ", *[F.substring(F.col(text), F.floor(length * i / PIECES).cast("int") + 1, F.lit(PIECE_CHARS))
                                for i in range(PIECES)])
    rows = labelled.where(F.col(language).isNotNull() & F.col(text).rlike(r"\p{L}")).select(
        F.col(language).alias("language"), F.xxhash64(text).alias("_order"), pieces.alias("pieces"))
    order = F.row_number().over(Window.partitionBy("language").orderBy("_order", "pieces"))
    return rows.withColumn("_rank", order).where(F.col("_rank") <= SAMPLE_TEXTS).select("language", "pieces")


def train_network(labelled: DataFrame, text: str = "text", language: str = "lang") -> ByteNetwork | None:
    """A network for the languages of ``labelled``; None if no row has both a language and a letter."""
    rows = sorted(map(tuple, sample_texts(labelled, text, language).collect()))
    if not rows:
        return None
    network = ByteNetwork(sorted({name for name, _ in rows}))
    network.train([pieces.encode().lower() for _, pieces in rows], [name for name, _ in rows])
    return network


def identify_languages(docs: DataFrame, network: ByteNetwork | None, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, its probability, in place of the text.

    A text that is null or has no letter is of the unknown language ``und``, with score 0;
    so is every text if there is no network.  Columns of these names are replaced.
    """
    new = ["lang_pred", "score"]
    rest = [c for c in docs.columns if c not in (text, *new)]
    if network is None:
        return docs.select(*rest, F.lit(UNKNOWN).alias(new[0]), F.lit(0.0).alias(new[1]))
    shared = docs.sparkSession.sparkContext.broadcast(network)
    schema = docs.select(*rest, F.lit("").alias(new[0]), F.lit(0.0).alias(new[1])).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*shared.value.languages, UNKNOWN], object)
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                some = batch.slice(at, 200)
                texts = [(t or "").encode().lower() for t in some.column("_letters").to_pylist()]
                chances = shared.value.pool(texts)
                empty = np.array([not t for t in texts])
                best = np.where(empty, len(names) - 1, chances.argmax(1))
                scores = np.where(empty, 0.0, np.clip(chances.max(1), 0, 1).round(5))
                yield pa.RecordBatch.from_arrays([*(some.column(c) for c in rest), pa.array(names[best], pa.string()), pa.array(scores)],
                                                 [*rest, *new])

    lettered = F.when(F.col(text).rlike(r"\p{L}"), F.col(text)).alias("_letters")
    return docs.select(*rest, lettered).mapInArrow(run, schema)


def languages_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of all documents with a network trained on about two thirds of them.

    A hash of its id holds a document out of the training.
    """
    docs = read_documents(spark, data_dir).select(
        "doc_id", "text", "lang", (F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 3 == 1).alias("held_out"))
    network = train_network(docs.where("NOT held_out"))
    return identify_languages(docs.drop("lang"), network).select("doc_id", "held_out", "lang_pred", "score")
