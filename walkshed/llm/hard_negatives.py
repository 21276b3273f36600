"""Hard negatives for contrastive training: rows of another label that score nearly as high as a positive.

Vectors become whole numbers, and scores are their exact inner products. Several candidates share one
wide integer: their components, made positive by a bias, lie in fields of it that no sum can overflow.
One multiplication per component of an anchor then serves all of them, and the fields hold their scores.

Anchors are scored against all rows, block by block; each task keeps only the best of what it has seen.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from walkshed import tables

#: Rows of a block. Blocks of candidates meet blocks of anchors.
BLOCK = 2048
#: Anchors that are sent to all tasks at once; more take turns.
TOGETHER = 1 << 17
#: Bits of a whole number that a double holds exactly.
WIDE = 53

_LEAST, _MOST = np.iinfo(np.int64).min, np.iinfo(np.int64).max


def exact_scores(anchors: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Inner products of all pairs of rows. Components are whole numbers, held as doubles.

    Scores beyond 64 bits are held at the limit of 64 bits.
    """
    size = max(anchors.shape[1], candidates.shape[1], 1)
    a, c = (np.pad(x, ((0, 0), (0, size - x.shape[1]))) for x in (anchors, candidates))
    if 4.0 * size * max(np.abs(a).max(), np.abs(c).max(), 1) ** 2 >= 2.0**WIDE:
        whole = np.vectorize(int, otypes=[object])
        return np.clip(whole(a) @ whole(c).T, _LEAST, _MOST).astype(np.int64)
    bias_a, bias_c = a.min(), c.min()
    a, c = a - bias_a, c - bias_c
    field = max(1, int(size * a.max() * c.max()).bit_length())
    fields = WIDE // field
    packed = np.vstack([c, np.zeros((-len(c) % fields, size))]).reshape(-1, fields, size)
    left = a @ np.tensordot(2.0 ** (field * np.arange(fields)), packed, (0, 1)).T
    out = np.empty((*left.shape, fields))
    for i in reversed(range(fields)):
        out[..., i] = np.floor(left * 2.0 ** (-field * i))
        left -= out[..., i] * 2.0 ** (field * i)
    # Take the biases out again.
    scores = out.reshape(len(a), -1)[:, : len(c)]
    scores += bias_c * a.sum(axis=1)[:, None] + (bias_a * c.sum(axis=1) + size * bias_a * bias_c)
    return scores


def _matrix(column: pa.Array, kind: type, fill: float) -> np.ndarray:
    """The lists of an Arrow column as rows of equal length; shorter lists end in ``fill``."""
    sizes = np.diff(column.offsets.to_numpy())
    out = np.full((len(sizes), sizes.max(initial=0)), fill, kind)
    out[np.arange(out.shape[1]) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def _as_blocks(scale: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Put rows in blocks, their vectors as whole numbers in the smallest type that holds them."""

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), BLOCK):
                rows = batch.slice(start, BLOCK)
                vectors = np.floor(_matrix(rows["vector"], np.float64, 0.0) * scale)
                top = np.abs(vectors).max(initial=0)
                kind = "<i2" if top < 2**15 else "<i4" if top < 2**31 else "<f8"
                columns = {
                    "ids": rows["id"].to_numpy().tobytes(),
                    "labels": rows["label"].to_numpy().tobytes(),
                    "kind": kind,
                    "vectors": vectors.astype(kind).tobytes(),
                }
                for name in ("lows", "highs"):
                    if name in batch.schema.names:
                        columns[name] = _matrix(rows[name], np.int64, _LEAST if name == "highs" else _MOST).tobytes()
                yield pa.RecordBatch.from_pylist([columns])

    return convert


_BLOCK_COLUMNS = "ids binary, labels binary, kind string, vectors binary"


class _Best:
    """The best candidates so far of each place of each anchor of a block."""

    def __init__(self, ids: np.ndarray, lows: np.ndarray, highs: np.ndarray, keep: int):
        self.ids, self.lows, self.highs, self.keep = ids, lows.copy(), highs, keep
        self.found = np.zeros((3, 0), np.int64)  # place, score, candidate

    def add(self, scores: np.ndarray, allowed: np.ndarray, candidates: np.ndarray) -> None:
        places = self.lows.shape[1]
        near = allowed & (scores >= self.lows.min(axis=1)[:, None]) & (scores <= self.highs.max(axis=1)[:, None])
        row, column = np.nonzero(near)
        score = scores[row, column].astype(np.int64)
        parts = [self.found]
        for i in range(places):
            fits = (score >= self.lows[row, i]) & (score <= self.highs[row, i])
            parts.append(np.stack([row[fits] * places + i, score[fits], candidates[column[fits]]]))
        place, score, candidate = np.concatenate(parts, axis=1)
        order = np.lexsort((candidate, ~score, place))
        place = place[order]
        rank = np.arange(len(place)) - np.searchsorted(place, place)
        best = order[rank < self.keep]
        self.found = np.concatenate(parts, axis=1)[:, best]
        # A full place takes no candidate that scores less than its last one.
        last = np.flatnonzero(rank == self.keep - 1)
        self.lows.reshape(-1)[place[last]] = score[order[last]]

    def rows(self) -> pa.RecordBatch:
        place, score, candidate = self.found
        anchor, rank = np.divmod(place, self.lows.shape[1])
        return pa.RecordBatch.from_arrays(
            [pa.array(self.ids[anchor]), pa.array(rank.astype(np.int32)), pa.array(candidate), pa.array(score)],
            ["anchor_id", "place", "id", "score"],
        )


def _search(same_label: bool, keep: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def vectors(row: dict, prefix: str, n: int) -> np.ndarray:
        return np.frombuffer(row[prefix + "vectors"], row[prefix + "kind"]).astype(np.float64).reshape(n, -1)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[bytes, _Best] = {}
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1).to_pylist()[0]
                ids, labels, other, others = (
                    np.frombuffer(row[c], np.int64) for c in ("ids", "labels", "anchor_ids", "anchor_labels")
                )
                if row["anchor_ids"] not in best:
                    bounds = (np.frombuffer(row[c], np.int64).reshape(len(other), -1) for c in ("lows", "highs"))
                    best[row["anchor_ids"]] = _Best(other, *bounds, keep)
                allowed = (others[:, None] == labels) == same_label
                if same_label:
                    allowed &= other[:, None] != ids
                scores = exact_scores(vectors(row, "anchor_", len(other)), vectors(row, "", len(ids)))
                best[row["anchor_ids"]].add(scores, allowed, ids)
        for found in best.values():
            yield found.rows()

    return search


def _best_candidates(candidates: DataFrame, anchors: DataFrame, same_label: bool, keep: int, scale: int) -> DataFrame:
    """The ``keep`` best candidates within each pair of bounds of each anchor, ranked from 1.

    A turn sends at most about TOGETHER anchors to all tasks, which read the candidates where they lie.
    """
    turns = -(-anchors.count() // TOGETHER)
    found = []
    for turn in range(turns):
        some = anchors.where(F.pmod(F.xxhash64("id"), F.lit(turns)) == turn)
        blocks = some.mapInArrow(_as_blocks(scale), f"{_BLOCK_COLUMNS}, lows binary, highs binary")
        renamed = blocks.withColumnsRenamed({c: f"anchor_{c}" for c in ("ids", "labels", "kind", "vectors")})
        with_turn = candidates.withColumn("turn", F.explode(F.array(F.lit(turn))))
        pairs = with_turn.join(F.broadcast(renamed.withColumn("turn", F.explode(F.array(F.lit(turn))))), "turn")
        part = pairs.drop("turn").mapInArrow(
            _search(same_label, keep), "anchor_id long, place int, id long, score long"
        )
        found.append(part if turns == 1 else tables.cut_lineage(part))
    if not found:
        schema = "anchor_id long, place int, id long, score long, rank int"
        return anchors.sparkSession.createDataFrame([], schema)
    order = Window.partitionBy("anchor_id", "place").orderBy(F.desc("score"), "id")
    return reduce(DataFrame.unionAll, found).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= keep)


def mine_hard_negatives(
    rows: DataFrame,
    is_anchor: Callable[[Column], Column],
    id_col: str = "vec_id",
    label_col: str = "label",
    vector_col: str = "embedding",
    positives: int = 5,
    negatives: int = 5,
    least_percent: int = 80,
    scale: int = 256,
) -> DataFrame:
    """Find hard negatives for the best positives of each anchor.

    ``is_anchor`` says which ids are anchors. A component x counts as floor(scale * x). An anchor's
    positives are the other rows of its label that score highest; a positive's negatives are the rows
    of other labels with the highest scores from ``least_percent`` per cent of the positive's score up
    to that score. Ties go to the smaller id. Returns anchor_id, positive_id, rank (from 1),
    negative_id, positive_score and negative_score; a pair without negatives has no row.

    Rows take no part if their id, label or vector is null, or a component is null or not finite. Of
    rows that share an id, the one with the smallest label, then vector, counts. Shorter vectors end in
    zeros. Other columns are not read.
    """
    finite = F.forall("vector", lambda x: F.abs(x) < float("inf"))
    rows = (
        rows.select(
            F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector")
        )
        .where(F.col("id").isNotNull() & F.col("label").isNotNull() & finite)
        .groupBy("id")
        .agg(F.min(F.struct(F.col("label").cast("long").alias("label"), "vector")).alias("row"))
        .select("id", "row.*")
    )
    candidates = tables.cut_lineage(rows.mapInArrow(_as_blocks(scale), _BLOCK_COLUMNS))
    anchors = tables.cut_lineage(rows.where(is_anchor(F.col("id"))))

    free = anchors.withColumns({"lows": F.array(F.lit(_LEAST)), "highs": F.array(F.lit(_MOST))})
    near = tables.cut_lineage(_best_candidates(candidates, free, True, positives, scale))
    least = F.ceil(F.col("score").cast("decimal(19,0)") * least_percent / 100).cast("long")
    bounds = (
        near.groupBy(F.col("anchor_id").alias("id"))
        .agg(F.array_sort(F.collect_list(F.struct("rank", least.alias("low"), "score"))).alias("best"))
        .select("id", F.col("best.low").alias("lows"), F.col("best.score").alias("highs"))
    )
    hard = _best_candidates(candidates, anchors.join(bounds, "id"), False, negatives, scale)
    pairs = near.select(
        "anchor_id", (F.col("rank") - 1).alias("place"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score")
    )
    return hard.join(pairs, ["anchor_id", "place"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
