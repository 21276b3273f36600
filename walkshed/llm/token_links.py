"""How the tokens of two tokenizers correspond, over a whole corpus.

Two tokens are linked where their bytes overlap. For every pair of token ids the job keeps inverted
bitmaps: one of the documents that hold the pair linked, and one for each binary digit of how many
more times a document holds it. Counting their bits gives a pair's documents and links; the bitmaps
then carry these scores back to their documents.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from walkshed import tables
from walkshed.llm import words
from walkshed.llm.byte_bpe import byte_bpe, split_text
from walkshed.llm.packing import tokenizer_file

#: Documents whose bitmaps are built together: at most as many as 16 bits number, or with so many links.
CHUNK_DOCUMENTS, CHUNK_LINKS = 1 << 16, 6_000_000
#: From so many documents on, a bitmap has one bit per document; below, it lists them in 16 bits each.
DENSE = CHUNK_DOCUMENTS // 16
#: Characters of text parts whose alignment is remembered, at most.
REMEMBERED = 4_000_000

#: Bits of an id of the second tokenizer, and of a document's number, in a link's key.
_ID_BITS, _DOCUMENT_BITS = 24, 16


class _Pieces:
    """A sentencepiece model with the bytes of each of its pieces."""

    def __init__(self, path: str):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.pieces = []
        for i in range(self.model.get_piece_size()):
            piece = self.model.id_to_piece(i)
            byte = self.model.is_byte(i)
            self.pieces.append(bytes([int(piece[3:-1], 16)]) if byte else piece.replace("▁", " ").encode())
        self.sizes = np.array([len(p) for p in self.pieces])

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.model.encode(texts, num_threads=1)


@lru_cache(maxsize=2)
def _pieces(path: str) -> _Pieces:
    return _Pieces(path)


class Aligner:
    """Aligns the tokens of text parts, each distinct part once."""

    def __init__(self, path_a: str, path_b: str):
        self.a, self.b = byte_bpe(path_a), _pieces(path_b)
        self.names_a, self.names_b = ([str(i) for i in range(len(t.pieces))] for t in (self.a, self.b))
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.groups: list[str] = []
        self.size = 0
        #: Per part: tokens of a and b, groups, and the end of its links; a part that failed has no tokens.
        self.counts = np.zeros((0, 3), np.int64)
        self.ends = np.zeros(1, np.int64)
        self.links = np.zeros(0, np.int64)

    def add(self, parts: list[str]) -> None:
        """Align new parts, each as it stands behind a space."""
        if not parts:
            return
        parts, ids_a = self.a.encode_parts(parts)
        raw = "".join(f" {p}" for p in parts).encode()
        ends = np.cumsum([len(p.encode()) + 1 for p in parts])
        ids_a = ids_a.astype(np.int64)
        lists = self.b.encode(parts)
        ids_b = np.fromiter(chain.from_iterable(lists), np.int64)
        if b"".join(map(self.b.pieces.__getitem__, ids_b.tolist())) != raw:
            good = [b"".join(map(self.b.pieces.__getitem__, x)) == b" " + p.encode() for x, p in zip(lists, parts, strict=True)]
            self._fail([p for p, fine in zip(parts, good, strict=True) if not fine])
            self.add([p for p, fine in zip(parts, good, strict=True) if fine])
            return
        end_a, end_b = np.cumsum(self.a.sizes[ids_a]), np.cumsum(self.b.sizes[ids_b])
        # Between two ends of either kind lies the overlap of one token of a with one of b.
        cuts = np.union1d(end_a, end_b)
        links = ids_a[np.searchsorted(end_a, cuts)] << _ID_BITS | ids_b[np.searchsorted(end_b, cuts)]
        shared = np.intersect1d(end_a, end_b, assume_unique=True)
        place = [np.searchsorted(x, ends, "right") for x in (end_a, end_b, shared, cuts)]
        self.counts = np.vstack([self.counts, np.diff(np.stack(place[:3], axis=1), axis=0, prepend=0)])
        self.ends = np.append(self.ends, self.ends[-1] + place[3])
        self.links = np.append(self.links, links)
        self._name_groups(ids_a, ids_b, end_a, end_b, shared, place[2])
        self._remember(parts)

    def _name_groups(self, ids_a, ids_b, end_a, end_b, shared, last) -> None:
        """Write each part's groups as text, the ids of a before those of b."""
        group_a, group_b = np.searchsorted(shared, end_a), np.searchsorted(shared, end_b)
        at_a = np.arange(len(ids_a)) + np.searchsorted(group_b, group_a)
        at_b = np.arange(len(ids_b)) + np.searchsorted(group_a, group_b, "right")
        names = np.empty(len(ids_a) + len(ids_b), object)
        names[at_a] = [self.names_a[i] for i in ids_a.tolist()]
        names[at_b] = [self.names_b[i] for i in ids_b.tolist()]
        marks = np.full(len(names), ",", object)
        marks[at_a[np.append(group_a[1:] != group_a[:-1], True)]] = "|"
        marks[at_b[np.append(group_b[1:] != group_b[:-1], True)]] = ";"
        whole = (names + marks).tolist()
        stops = [0, *(at_b[np.searchsorted(group_b, last - 1, "right") - 1] + 1).tolist()]
        self.groups += ["".join(whole[i:j]) for i, j in zip(stops, stops[1:], strict=False)]

    def _fail(self, parts: list[str]) -> None:
        self.counts = np.vstack([self.counts, np.zeros((len(parts), 3), np.int64)])
        self.ends = np.append(self.ends, np.full(len(parts), self.ends[-1]))
        self.groups += [""] * len(parts)
        self._remember(parts)

    def _remember(self, parts: list[str]) -> None:
        self.known.update(zip(parts, range(len(self.known), len(self.known) + len(parts)), strict=True))
        self.size += sum(map(len, parts))

    def align(self, texts: list[str | None]) -> tuple[np.ndarray, list[str], np.ndarray, np.ndarray]:
        """Counts (tokens of a, of b, groups, links) and groups per text; then all links and their texts.

        A text that is null, empty, or not what its tokens of b spell has none of them.
        """
        parts = [split_text(t) for t in texts]
        if self.size > REMEMBERED:
            self.forget()
        self.add(list(set().union(*parts) - self.known.keys()))
        sizes = np.array([len(p) for p in parts])
        at = np.fromiter(map(self.known.__getitem__, chain.from_iterable(parts)), np.int64, sizes.sum())
        owner = np.repeat(np.arange(len(texts)), sizes)
        failed = np.bincount(owner[self.counts[at, 0] == 0], minlength=len(texts)) > 0
        at, owner = at[~failed[owner]], owner[~failed[owner]]
        n_links = np.diff(self.ends)[at]
        totals = [np.bincount(owner, x, len(texts)) for x in (*self.counts[at].T, n_links)]
        names = ["" if bad else "".join(self.groups[self.known[p]] for p in ps)[:-1] for bad, ps in zip(failed, parts, strict=True)]
        first = np.cumsum(n_links) - n_links
        links = self.links[np.arange(n_links.sum()) + np.repeat(self.ends[at] - first, n_links)]
        return np.stack(totals, axis=1).astype(np.int64), names, links, np.repeat(owner, n_links)


def pack_documents(documents: np.ndarray) -> bytes:
    """A compressed bitmap of sorted 16-bit document numbers."""
    if len(documents) < DENSE:
        return documents.astype("<u2").tobytes()
    bits = np.zeros(CHUNK_DOCUMENTS, bool)
    bits[documents] = True
    return np.packbits(bits, bitorder="little").tobytes()


def unpack_documents(packed: bytes) -> np.ndarray:
    """The document numbers of a compressed bitmap."""
    if len(packed) < DENSE * 2:
        return np.frombuffer(packed, "<u2")
    return np.flatnonzero(np.unpackbits(np.frombuffer(packed, np.uint8), bitorder="little"))


def _bitmaps(pairs: np.ndarray, documents: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, pa.Array]]:
    """Pairs, their number of documents and their bitmaps, from sorted pairs and documents."""
    if not len(pairs):
        return
    starts = np.flatnonzero(np.append(True, pairs[1:] != pairs[:-1]))
    sizes = np.diff(np.append(starts, len(pairs)))
    many = np.flatnonzero(sizes >= DENSE)
    if len(many):
        packed = [pack_documents(documents[starts[i] : starts[i] + sizes[i]]) for i in many]
        yield pairs[starts[many]], sizes[many], pa.array(packed, pa.binary())
        few = np.repeat(sizes < DENSE, sizes)
        pairs, documents, starts, sizes = pairs[few], documents[few], starts[sizes < DENSE], sizes[sizes < DENSE]
        starts = np.cumsum(sizes) - sizes
    if len(sizes):
        offsets = np.append(0, np.cumsum(sizes) * 2).astype(np.int32)
        lists = documents.astype("<u2")
        yield pairs[starts], sizes, pa.Array.from_buffers(
            pa.binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(lists)]
        )


_FOUND = pa.schema(
    [("chunk", pa.int64()), ("place", pa.int32()), ("id", pa.int64())]
    + [(c, pa.int64()) for c in ("n_a", "n_b", "n_groups", "n_links")]
    + [("groups", pa.string()), ("pair", pa.int64()), ("plane", pa.int32()), ("n", pa.int64()), ("holders", pa.binary())]
)


def _rows(**columns) -> pa.RecordBatch:
    """A batch of the columns given; all others are null."""
    size = len(columns["chunk"])
    return pa.RecordBatch.from_arrays(
        [pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(size, f.type) for f in _FOUND], schema=_FOUND
    )


def _postings(chunk: int, keys: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """The bitmaps of a chunk: plane 0 has a pair's documents, the others the digits of further links."""
    if not sum(map(len, keys)):
        return
    links = np.sort(np.concatenate(keys))
    starts = np.flatnonzero(np.append(True, links[1:] != links[:-1]))
    further = np.diff(np.append(starts, len(links))) - 1
    pairs, documents = links[starts] >> _DOCUMENT_BITS, links[starts] & (1 << _DOCUMENT_BITS) - 1
    for plane in range(1 + int(further.max()).bit_length()):
        held = slice(None) if plane == 0 else (further >> plane - 1 & 1).astype(bool)
        for pair, n, holders in _bitmaps(pairs[held], documents[held]):
            yield _rows(
                chunk=np.full(len(pair), chunk), pair=pair, plane=np.full(len(pair), plane, np.int32), n=n, holders=holders
            )


def _aligned(path_a: str, path_b: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Rows for documents, with their groups, and rows for the bitmaps of each chunk of documents."""

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(path_a, path_b)
        chunk, size, keys = TaskContext.get().partitionId() << 32, 0, []
        for batch in batches:
            for start in range(0, len(batch), CHUNK_DOCUMENTS):
                for step in words.steps(batch.slice(start, CHUNK_DOCUMENTS)):
                    if size + len(step) > CHUNK_DOCUMENTS or sum(map(len, keys)) > CHUNK_LINKS:
                        yield from _postings(chunk, keys)
                        chunk, size, keys = chunk + 1, 0, []
                    counts, groups, links, owner = aligner.align(step["text"].to_pylist())
                    keys.append(links << _DOCUMENT_BITS | owner + size)
                    yield _rows(
                        chunk=np.full(len(step), chunk),
                        place=np.arange(size, size + len(step), dtype=np.int32),
                        id=step["id"],
                        groups=groups,
                        **dict(zip(("n_a", "n_b", "n_groups", "n_links"), counts.T, strict=True)),
                    )
                    size += len(step)
        yield from _postings(chunk, keys)

    return align


class _Sums:
    """Adds up, for the documents of a chunk, the scores of the pairs whose bitmaps hold them."""

    def __init__(self, chunk: int):
        self.chunk = chunk
        self.scores: list[np.ndarray] = []
        self.known = np.zeros((3, 0), np.int64)
        self.sums = np.zeros((2, CHUNK_DOCUMENTS), np.int64)

    def add(self, rows: pa.RecordBatch) -> None:
        """Take rows with the scores of pairs, or later ones with their bitmaps."""
        bitmap = rows["holders"].is_valid()
        given = rows.filter(pc.invert(bitmap))
        if len(given):
            self.scores.append(np.stack([given[c].to_numpy() for c in ("pair", "links", "best")]))
        rows = rows.filter(bitmap)
        if not len(rows):
            return
        if self.scores:
            self.known = np.concatenate([self.known, *self.scores], axis=1)
            self.known = self.known[:, np.argsort(self.known[0])]
            self.scores = []
        at = np.searchsorted(self.known[0], rows["pair"].to_numpy())
        weight = rows["weight"].to_numpy()
        values = self.known[2, at] * weight, self.known[1, at] * weight
        sizes = pc.binary_length(rows["holders"]).to_numpy()
        for i in np.flatnonzero(sizes >= DENSE * 2):
            self.sums[:, unpack_documents(rows["holders"][i].as_py())] += [[values[0][i]], [values[1][i]]]
        few = sizes < DENSE * 2
        documents = np.frombuffer(b"".join(rows["holders"].filter(pa.array(few)).to_pylist()), "<u2")
        for total, value in zip(self.sums, values, strict=True):
            np.add.at(total, documents, np.repeat(value[few], sizes[few] // 2))

    def rows(self) -> pa.RecordBatch:
        held = np.flatnonzero(self.sums[1])
        return pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(held), self.chunk)), pa.array(held.astype(np.int32)), *map(pa.array, self.sums[:, held])],
            ["chunk", "place", "n_best", "count_sum"],
        )


def _summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sums of all documents; rows come in order of chunk, scores before bitmaps."""
    sums = None
    for batch in batches:
        chunks = batch["chunk"].to_numpy()
        edges = [0, *(np.flatnonzero(np.diff(chunks)) + 1).tolist(), len(batch)] if len(batch) else []
        for start, end in pairwise(edges):
            if sums is None or sums.chunk != chunks[start]:
                if sums is not None:
                    yield sums.rows()
                sums = _Sums(int(chunks[start]))
            sums.add(batch.slice(start, end - start))
    if sums is not None:
        yield sums.rows()


def link_tokens(
    docs: DataFrame,
    path_a: str,
    path_b: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    groups: Column | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Link the tokens of a byte-level BPE (a) with those of a sentencepiece BPE (b) in every text.

    Both encode a space and the text, special tokens' strings as plain text. Returns documents and
    pairs. Documents: id, n_a and n_b tokens, n_groups, n_links, n_best (links whose pair has the most
    links of all pairs with its id of b, ties included), count_sum (the links of the pair, summed over
    the document's links), and groups: the shortest runs of tokens that cover the same bytes, as
    `a1,a2|b1;a3|b2,b3`, or what the expression ``groups`` makes of them. Pairs: token_a, token_b,
    documents, links.

    Every row gives one row, repeated ones and those without an id too. Texts that are null or empty,
    or that the tokens of b don't spell, have no tokens and count zero. Other columns are not read.
    """
    found = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    found = found.mapInArrow(
        _aligned(path_a, path_b),
        "chunk long, place int, id long, n_a long, n_b long, n_groups long, n_links long, groups string, "
        "pair long, plane int, n long, holders binary",
    )
    shown = F.when(F.col("pair").isNull(), F.col("groups") if groups is None else groups)
    staged = tables.cut_lineage(found.withColumn("groups", shown))
    weight = F.when(F.col("plane") < 2, F.lit(1).cast("long")).otherwise(F.expr("shiftleft(1L, plane - 1)"))
    bitmaps = staged.where("pair is not null").select("chunk", "pair", "plane", weight.alias("weight"), "n", "holders")

    counts = bitmaps.groupBy("pair").agg(
        F.sum(F.when(F.col("plane") == 0, F.col("n")).otherwise(0)).alias("documents"),
        F.sum(F.col("n") * F.col("weight")).alias("links"),
    )
    token_b = F.col("pair").bitwiseAND((1 << _ID_BITS) - 1)
    pairs = tables.cut_lineage(
        counts.select("pair", F.shiftright("pair", _ID_BITS).alias("token_a"), token_b.alias("token_b"), "documents", "links")
    )
    most = pairs.groupBy("token_b").agg(F.max("links").alias("most"))
    is_best = (F.col("links") == F.col("most")).cast("long")
    scores = pairs.join(most, "token_b").select("pair", "links", is_best.alias("best"))
    # Only ids travel to the scores and back; bitmaps go straight to the task that sums up their chunk.
    scored = bitmaps.where("plane = 0").select("chunk", "pair").join(scores, "pair")
    rows = bitmaps.drop("plane", "n").unionByName(scored, allowMissingColumns=True)
    sums = (
        rows.repartition("chunk")
        .sortWithinPartitions("chunk", F.col("holders").isNotNull())
        .mapInArrow(_summed, "chunk long, place int, n_best long, count_sum long")
    )
    documents = (
        staged.where("pair is null")
        .join(sums, ["chunk", "place"], "left")
        .na.fill(0, ["n_best", "count_sum"])
        .select("id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups")
    )
    return documents, pairs.drop("pair")


def linked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two public tokenizers correspond in every document, with a digest of the groups."""
    docs = tables.scan(spark, data_dir, "documents")
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    paths = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    documents, _ = link_tokens(docs, *paths, groups=digest)
    return documents.withColumnsRenamed({"id": "doc_id", "groups": "groups_sha256"})
