"""A quality classifier on word vectors that the corpus itself shapes.

Random indexing: each word has a fixed random vector, and its context vector is the sum of its
neighbours' random vectors over the whole corpus. A document is the pooled vectors of its words.
A network of two layers, trained with numpy on labelled documents, turns that into a probability,
and one temperature, fitted on labelled documents set aside, calibrates it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from walkshed import tables
from walkshed.llm import words

#: Context vectors and their length; words share a vector if their hashes fall together.
SLOTS, SIZE = 4096, 32
#: Neighbours on either side that shape a word's context vector.
REACH = 2
#: About how many labelled documents train the network: a sample by id where there are more.
TRAINING_ROWS = 50_000
#: Bytes of text whose word vectors are held at once; they take about a hundred times as much memory.
POOLED_BYTES = 250_000

_PARTS = 3 * SIZE + 2


def _slots(found: words.Words) -> tuple[np.ndarray, np.ndarray]:
    hashes = found.hashes()
    return (hashes >> np.uint64(52)).astype(np.int64), hashes


def _contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per slot: the summed random vectors of its words' neighbours in this partition."""
    total = np.zeros(SLOTS * SIZE)
    for batch in batches:
        for step in words.steps(batch):
            found = words.split_words(step["text"], words.LETTERS_AND_MARKS)
            slot, hashes = _slots(found)
            owner = found.owners()
            # Two places of a word's random vector are not zero: one is 1, the other -1.
            plus = (hashes & np.uint64(SIZE - 1)).astype(np.int64)
            minus = (hashes >> np.uint64(8) & np.uint64(SIZE - 1)).astype(np.int64)
            for gap in range(1, REACH + 1):
                same = owner[gap:] == owner[:-gap]
                for one, other in ((slice(gap, None), slice(None, -gap)), (slice(None, -gap), slice(gap, None))):
                    row = slot[one][same] * SIZE
                    total += np.bincount(row + plus[other][same], minlength=len(total))
                    total -= np.bincount(row + minus[other][same], minlength=len(total))
    values = total.reshape(SLOTS, SIZE)
    seen = np.flatnonzero(values.any(axis=1))
    yield pa.RecordBatch.from_arrays(
        [pa.array(seen), *(pa.array(c) for c in values[seen].T)], ["slot", *(f"v{i}" for i in range(SIZE))]
    )


def word_vectors(docs: DataFrame) -> np.ndarray:
    """Context vectors of unit length, one row per slot, from the column ``text`` of all rows."""
    columns = [f"v{i}" for i in range(SIZE)]
    schema = "slot long, " + ", ".join(f"{c} double" for c in columns)
    rows = docs.select("text").mapInArrow(_contexts, schema).groupBy("slot").agg(*(F.sum(c).alias(c) for c in columns))
    table = rows.toArrow()
    vectors = np.zeros((SLOTS, SIZE), np.float32)
    if table.num_rows:
        vectors[table["slot"].to_numpy()] = np.stack([table[c].to_numpy() for c in columns], axis=1)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def pooled(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Features of each text: mean and spread of its word vectors, and how neighbours agree."""
    found = words.split_words(texts, words.LETTERS_AND_MARKS)
    slot, hashes = _slots(found)
    n = np.diff(found.bounds)
    out = np.zeros((len(texts), _PARTS), np.float32)
    owner = found.owners()
    follows = np.append(False, owner[1:] == owner[:-1])[: len(slot)]
    again = follows & (slot == np.roll(slot, 1)) & (hashes == np.roll(hashes, 1))
    own = vectors[slot]
    beside = np.where(follows[:, None], own * np.roll(own, 1, axis=0), 0)
    some = np.flatnonzero(n)
    first = found.bounds[some]
    if len(some):
        count = n[some, None]
        mean = np.add.reduceat(own, first) / count
        out[some, :SIZE] = mean
        out[some, SIZE : 2 * SIZE] = np.sqrt(np.maximum(np.add.reduceat(own * own, first) / count - mean**2, 0))
        out[some, 2 * SIZE : 3 * SIZE] = np.add.reduceat(beside, first) / count
        out[some, -2] = np.add.reduceat(again.astype(np.float32), first) / n[some]
        out[some, -1] = np.log1p(n[some]) / 10
    return out


@dataclass
class Network:
    """Two layers over standardised features, and the temperature of their output."""

    vectors: np.ndarray
    centre: np.ndarray
    scale: np.ndarray
    hidden: tuple[np.ndarray, np.ndarray]
    output: tuple[np.ndarray, np.ndarray]
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        inner = np.tanh((features - self.centre) / self.scale @ self.hidden[0] + self.hidden[1])
        return (inner @ self.output[0] + self.output[1])[:, 0] / self.temperature


def _chance(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(logits, -30, 30)))


def train(vectors: np.ndarray, features: np.ndarray, labels: np.ndarray, width: int = 16, epochs: int = 60) -> Network:
    """Fit the network by Adam on nine tenths of the rows, and the temperature on the rest."""
    random = np.random.default_rng(0)
    scale = np.maximum(features.std(axis=0), 1e-3) if len(features) else np.ones(_PARTS)
    net = Network(
        vectors,
        features.mean(axis=0) if len(features) else np.zeros(_PARTS),
        scale,
        (random.normal(0, 0.1, (_PARTS, width)), np.zeros(width)),
        (random.normal(0, 0.1, (width, 1)), np.zeros(1)),
    )
    order = random.permutation(len(features))
    aside, used = order[: len(order) // 10], order[len(order) // 10 :]
    weights = [*net.hidden, *net.output]
    first, second, turn = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    for _ in range(epochs):
        for rows in np.array_split(random.permutation(used), max(1, len(used) // 128)):
            if not len(rows):
                continue
            x = (features[rows] - net.centre) / net.scale
            inner = np.tanh(x @ weights[0] + weights[1])
            error = (_chance((inner @ weights[2] + weights[3])[:, 0]) - labels[rows])[:, None] / len(rows)
            back = error @ weights[2].T * (1 - inner**2)
            slopes = [x.T @ back + 1e-4 * weights[0], back.sum(0), inner.T @ error + 1e-4 * weights[2], error.sum(0)]
            turn += 1
            for w, g, m, v in zip(weights, slopes, first, second, strict=True):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= 0.003 * (m / (1 - 0.9**turn)) / (np.sqrt(v / (1 - 0.999**turn)) + 1e-8)
    if len(aside):
        logits, truth = net.logits(features[aside]), labels[aside]
        choices = np.geomspace(0.25, 8, 41)
        chances = [np.clip(_chance(logits / t), 1e-6, 1 - 1e-6) for t in choices]
        losses = [-np.mean(truth * np.log(p) + (1 - truth) * np.log(1 - p)) for p in chances]
        net.temperature = float(choices[int(np.argmin(losses))])
    return net


def _scored(net: Network):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for step in words.steps(batch, most=POOLED_BYTES):
                scores = pa.array(_chance(net.logits(pooled(step["text"], net.vectors))).astype(np.float64))
                rest = [step[name] for name in step.schema.names]
                yield pa.RecordBatch.from_arrays([*rest, scores], [*step.schema.names, "quality_score"])

    return score


def _features(vectors: np.ndarray):
    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for step in words.steps(batch, most=POOLED_BYTES):
                found = pa.array(list(pooled(step["text"], vectors)), pa.list_(pa.float32()))
                yield pa.RecordBatch.from_arrays([step["label"], found], ["label", "features"])

    return features


def score_quality(docs: DataFrame, examples: DataFrame) -> DataFrame:
    """Add ``quality_score`` to ``docs``: how likely its ``text`` is good, from 0 to 1.

    ``examples`` has ``text`` and ``label`` (1 good, 0 bad), few enough rows for one machine; rows
    without a label are not used. Only ``text`` is scored: equal texts score
    alike, and null counts as empty. Without examples, all texts score about 0.5. An older column
    ``quality_score`` is replaced; all other columns stay.
    """
    docs = docs.drop("quality_score")
    vectors = word_vectors(docs)
    examples = examples.select("text", F.col("label").cast("double")).where("label is not null")
    rows = examples.mapInArrow(_features(vectors), "label double, features array<float>").toArrow()
    features = np.array(rows["features"].to_pylist(), np.float32).reshape(-1, _PARTS)
    net = train(vectors, features, rows["label"].to_numpy())
    schema = docs.withColumn("quality_score", F.lit(0.0)).schema
    return docs.mapInArrow(_scored(net), schema)


def held_out(column: str = "doc_id"):
    """Whether a document's label is set aside for measuring: a third of all ids, by their text."""
    return F.crc32(F.col(column).cast("string")) % 3 == 1


def labelled(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Training examples: about TRAINING_ROWS texts with their quality label, none held out."""
    known = labels.where(~held_out() & F.col("quality").isNotNull())
    share = TRAINING_ROWS / max(TRAINING_ROWS, known.count())
    sample = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20))
    # The sample's size is bounded, so it can go to every task.
    sample = F.broadcast(sample.select("doc_id", F.col("quality").alias("label")))
    return docs.select("doc_id", "text").join(sample, "doc_id").select("text", "label")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, learnt from the labels that are not held out."""
    docs = tables.scan(spark, data_dir, "documents").select("doc_id", "text")
    scored = score_quality(docs, labelled(docs, tables.scan(spark, data_dir, "labels")))
    score = F.col("quality_score")
    return scored.select(
        "doc_id", held_out().alias("held_out"), score.alias("score"), (score >= 0.5).cast("int").alias("predicted")
    )
