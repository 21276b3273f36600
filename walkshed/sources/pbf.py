"""Reading OpenStreetMap ``.osm.pbf`` extracts as a Spark data source.

``spark.read.format("osmpbf").option("entity", "node" | "way" | "relation")
.load(path)`` gives the raw tables the importer reads (``osm_nodes``,
``osm_ways``, ``osm_relations``) with declared schemas.

A PBF file is a sequence of blobs, each a length-prefixed header and a
zlib-compressed block of up to 8,000 entities. Planning reads only the blob
headers to find their offsets; each Spark partition then decodes one run of
blobs on an executor, so a large extract is read by many tasks in parallel.
``decode_files`` does the same for files that are held in a table, one per row.
All entities of a group are decoded together (``sources.wire``), straight into
Arrow columns; only the fields the tables need are read.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from walkshed.sources.wire import Messages, numbers, running, spans, zigzag
from walkshed.tables import cut_lineage

NODE_SCHEMA = (
    "id bigint, lon double, lat double, tags map<string,string>, version int, "
    "changeset bigint, uid bigint, user string, timestamp timestamp"
)
WAY_SCHEMA = "id bigint, refs array<bigint>, tags map<string,string>, version int, changeset bigint, uid bigint, timestamp timestamp"
RELATION_SCHEMA = (
    "id bigint, members array<struct<type:string,ref:bigint,role:string>>, tags map<string,string>, "
    "version int, changeset bigint, uid bigint, timestamp timestamp"
)
SCHEMAS = {"node": NODE_SCHEMA, "way": WAY_SCHEMA, "relation": RELATION_SCHEMA}
_TAGS = pa.map_(pa.string(), pa.string())
_MEMBERS = pa.list_(pa.struct([("type", pa.string()), ("ref", pa.int64()), ("role", pa.string())]))
_EDIT = [("version", pa.int32()), ("changeset", pa.int64()), ("uid", pa.int64())]
_TIME = ("timestamp", pa.timestamp("us", tz="UTC"))
#: The same columns as in ``SCHEMAS``, as Arrow types.
ARROW_SCHEMAS = {
    "node": pa.schema([("id", pa.int64()), ("lon", pa.float64()), ("lat", pa.float64()), ("tags", _TAGS),
                       *_EDIT, ("user", pa.string()), _TIME]),
    "way": pa.schema([("id", pa.int64()), ("refs", pa.list_(pa.int64())), ("tags", _TAGS), *_EDIT, _TIME]),
    "relation": pa.schema([("id", pa.int64()), ("members", _MEMBERS), ("tags", _TAGS), *_EDIT, _TIME]),
}
# Relation member types, by their number in the file format.
MEMBER_TYPES = ("node", "way", "relation")
# Fields of a group that hold one entity each.
_FIELD = {"node": 1, "way": 3, "relation": 4}
# Blobs per Spark partition.
BLOBS_PER_PARTITION = 16


def _open(path: str):
    """A seekable input stream on any filesystem Arrow knows (local, s3, hdfs, gs...)."""
    from pyarrow import fs

    if "://" in path:
        filesystem, inner = fs.FileSystem.from_uri(path)
    else:
        filesystem, inner = fs.LocalFileSystem(), path
    return filesystem.open_input_file(inner)


def blob_offsets(f) -> list[tuple[int, int]]:
    """``(offset, size)`` of every data blob of an open file, reading only the headers."""
    out, pos = [], 0
    while True:
        head = f.read(4)
        if len(head) < 4:
            return out
        (hlen,) = struct.unpack(">I", head)
        header = f.read(hlen)
        kind, size = "", 0
        for num, first, end in spans(header, 0, hlen):
            if num == 1:
                kind = header[first:end].decode()
            elif num == 3:
                size = _number(header, first, end)
        start = pos + 4 + hlen
        if kind == "OSMData":
            out.append((start, size))
        f.seek(start + size)
        pos = start + size


def _number(buf: bytes, start: int, end: int) -> int:
    return int(numbers(np.frombuffer(buf, np.uint8)[start:end])[-1].astype(np.int64))


def _block_bytes(blob: bytes) -> bytes:
    for num, start, end in spans(blob, 0, len(blob)):
        if num == 1:
            return blob[start:end]
        if num == 3:
            return zlib.decompress(memoryview(blob)[start:end])
    raise ValueError("blob without raw or zlib data")


class _Block:
    """A decompressed block: its texts, units and groups of entities."""

    def __init__(self, block: bytes):
        self.bytes, self.data = block, np.frombuffer(block, np.uint8)
        self.groups, texts = [], []
        units = {17: 100, 18: 1000, 19: 0, 20: 0}
        for num, start, end in spans(block, 0, len(block)):
            if num == 1:
                texts = [block[a:b] for n, a, b in spans(block, start, end) if n == 1]
            elif num == 2:
                self.groups.append((start, end))
            elif num in units:
                units[num] = _number(block, start, end)
        self.step, self.time_step, self.south, self.west = units.values()
        self.texts = pa.array(texts, pa.binary()).cast(pa.string())
        # Equal texts share the number of the first.
        self.same = self.texts.dictionary_encode().indices.to_numpy(zero_copy_only=False)

    def text(self, at: np.ndarray, missing: np.ndarray | None = None) -> pa.Array:
        return self.texts.take(pa.array(at.astype(np.int64), mask=missing))

    def degrees(self, raw: np.ndarray, offset: int) -> pa.Array:
        # Division rounds once, so 44.65 degrees stay 44.65 and a box edge keeps its nodes.
        return pa.array((offset + self.step * raw) / 1e9)

    def tags(self, keys: np.ndarray, values: np.ndarray, counts: np.ndarray) -> pa.Array:
        """Maps of the lists' keys and values; of a key that one entity repeats, the last value counts."""
        owner = np.repeat(np.arange(len(counts)), counts)
        one = owner * max(1, len(self.texts)) + self.same[keys.astype(np.int64)]
        last = len(one) - 1 - np.unique(one[::-1], return_index=True)[1]
        if len(last) < len(one):
            last.sort()
            keys, values, counts = keys[last], values[last], np.bincount(owner[last], minlength=len(counts))
        return pa.MapArray.from_arrays(_offsets(counts), self.text(keys), self.text(values))

    def edits(self, version, time, changeset, uid, user=None) -> list[pa.Array]:
        """Columns of an entity's last edit; each argument is numbers and which of them are missing."""
        seconds = time[0].astype(np.int64) * self.time_step // 1000
        columns = [pa.array(version[0].astype(np.int64), mask=version[1]).cast(pa.int32())]
        columns += [pa.array(n.astype(np.int64), mask=missing) for n, missing in (changeset, uid)]
        if user:
            columns.append(self.text(*user))
        return [*columns, pa.array(seconds * 1_000_000, mask=time[1]).cast(_TIME[1])]


def _offsets(counts: np.ndarray) -> pa.Array:
    return pa.array(np.append(0, np.cumsum(counts)).astype(np.int32))


def _entities(block: _Block, found: Messages, entity: str) -> list[pa.Array]:
    """The columns of nodes, ways or relations that are stored as one message each."""
    ids = found.value(1)[0]
    (keys, counts), (values, _) = found.lists(2), found.lists(3)
    owner, start, end = found.parts(4)
    edit = Messages(block.data, start, end)

    def last(field: int) -> tuple[np.ndarray, np.ndarray]:
        number, missing = np.zeros(found.count, np.uint64), np.ones(found.count, bool)
        number[owner], missing[owner] = edit.value(field)
        return number, missing

    tags = block.tags(keys, values, counts)
    edits = [last(field) for field in (1, 2, 3, 4)]
    if entity == "node":
        lat, lon = (zigzag(found.value(field)[0]) for field in (8, 9))
        place = [block.degrees(lon, block.west), block.degrees(lat, block.south)]
        return [pa.array(zigzag(ids)), *place, tags, *block.edits(*edits, last(5))]
    if entity == "way":
        refs, n = found.lists(8)
        parts = pa.ListArray.from_arrays(_offsets(n), pa.array(running(zigzag(refs), n)))
    else:
        (roles, n), (refs, _), (kinds, _) = (found.lists(field) for field in (8, 9, 10))
        columns = [pa.array(MEMBER_TYPES).take(pa.array(kinds.astype(np.int64))), pa.array(running(zigzag(refs), n)), block.text(roles)]
        parts = pa.ListArray.from_arrays(_offsets(n), pa.StructArray.from_arrays(columns, fields=list(_MEMBERS.value_type)))
    return [pa.array(ids.astype(np.int64)), parts, tags, *block.edits(*edits)]


def _dense(block: _Block, start: int, end: int) -> list[pa.Array]:
    """The columns of nodes that are stored together, each kind of number in one list."""
    found = Messages(block.data, np.array([start]), np.array([end]))
    ids, lat, lon = (np.cumsum(zigzag(found.lists(field)[0])) for field in (1, 8, 9))
    edit = Messages(block.data, *found.parts(5)[1:])

    def last(field: int, steps: bool = True) -> tuple[np.ndarray, np.ndarray]:
        values = edit.lists(field)[0] if edit.count else np.zeros(0, np.uint64)
        if not len(values):
            return np.zeros(len(ids), np.int64), np.ones(len(ids), bool)
        return np.cumsum(zigzag(values)) if steps else values, np.zeros(len(ids), bool)

    # Each node's keys and values take turns up to a zero in place of a key; a value may be zero too.
    tags = found.lists(10)[0].astype(np.int64)
    plain, at, counts = tags.tolist(), 0, []
    for _ in range(len(ids)):
        first = at
        while at < len(plain) and plain[at]:
            at += 2
        counts.append((at - first) // 2)
        at += 1
    counts = np.array(counts, np.int64)
    pairs = np.delete(tags, (np.cumsum(2 * counts + 1) - 1)[: np.searchsorted(np.cumsum(2 * counts + 1), len(tags), "right")])
    maps = block.tags(pairs[::2], pairs[1::2], counts)
    place = [block.degrees(lon, block.west), block.degrees(lat, block.south)]
    return [pa.array(ids), *place, maps, *block.edits(last(1, False), last(2), last(3), last(4), last(5))]


def decode_blob(blob: bytes, entity: str) -> Iterator[pa.RecordBatch]:
    """The rows of one entity kind in a blob, as one Arrow batch for each group of entities."""
    block = _Block(_block_bytes(blob))
    for group in block.groups:
        fields = list(spans(block.bytes, *group))
        found = np.array([(a, b) for n, a, b in fields if n == _FIELD[entity]], np.int64).reshape(-1, 2)
        groups = [_entities(block, Messages(block.data, *found.T), entity)] if len(found) else []
        groups += [_dense(block, a, b) for n, a, b in fields if n == 2 and entity == "node"]
        for columns in groups:
            yield pa.RecordBatch.from_arrays(columns, schema=ARROW_SCHEMAS[entity])


class BlobRun(InputPartition):
    """A run of blobs of one file."""

    def __init__(self, path: str, blobs: list[tuple[int, int]]):
        super().__init__((path, blobs))
        self.path, self.blobs = path, blobs


class OsmPbfReader(DataSourceReader):
    def __init__(self, options: dict, entity: str):
        self.paths = [p for p in options.get("path", "").split(",") if p]
        self.entity = entity
        self.per_part = int(options.get("blobsPerPartition", BLOBS_PER_PARTITION))

    def partitions(self):
        parts = []
        for p in self.paths:
            with _open(p) as f:
                blobs = blob_offsets(f)
            for i in range(0, len(blobs), self.per_part):
                parts.append(BlobRun(p, blobs[i:i + self.per_part]))
        return parts or [BlobRun("", [])]

    def read(self, partition: BlobRun):
        if not partition.blobs:
            return
        with _open(partition.path) as f:
            for off, size in partition.blobs:
                f.seek(off)
                yield from decode_blob(f.read(size), self.entity)


class OsmPbfDataSource(DataSource):
    """``format("osmpbf")``: nodes, ways or relations of ``.osm.pbf`` files (option ``entity``)."""

    @classmethod
    def name(cls) -> str:
        return "osmpbf"

    def _entity(self) -> str:
        e = self.options.get("entity", "node")
        if e not in SCHEMAS:
            raise ValueError(f"entity must be one of {sorted(SCHEMAS)}, not {e!r}")
        return e

    def schema(self) -> str:
        return SCHEMAS[self._entity()]

    def reader(self, schema) -> DataSourceReader:
        return OsmPbfReader(self.options, self._entity())


def read_pbf(spark: SparkSession, paths: str | list[str]) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``(nodes, ways, relations)`` DataFrames of one or more ``.osm.pbf`` files."""
    spark.dataSource.register(OsmPbfDataSource)
    p = paths if isinstance(paths, str) else ",".join(paths)
    r = spark.read.format("osmpbf").option("path", p)
    return (
        r.option("entity", "node").load(),
        r.option("entity", "way").load(),
        r.option("entity", "relation").load(),
    )


def _split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each file's data blobs, one row per blob."""
    for batch in batches:
        for content in batch.column("content"):
            data = content.as_buffer()
            if data is None:
                continue
            f = pa.BufferReader(data)
            for start, size in blob_offsets(f):
                yield pa.record_batch({"blob": pa.array([data.slice(start, size).to_pybytes()], pa.binary())})


def _decoder(entity: str):
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for blob in batch.column("blob"):
                yield from decode_blob(blob.as_py(), entity)

    return decode


def decode_files(files: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``(nodes, ways, relations)`` of ``.osm.pbf`` files held in a binary column ``content``.

    Such a table comes from ``spark.read.format("binaryFile")``, for instance. Files are cut into
    their blobs once; the blobs are then dealt out evenly, so one large file keeps many tasks busy.
    A NULL or empty ``content`` gives no rows.
    """
    blobs = cut_lineage(files.select("content").mapInArrow(_split, "blob binary").repartition(F.xxhash64("blob")))
    return tuple(blobs.mapInArrow(_decoder(entity), schema) for entity, schema in SCHEMAS.items())
