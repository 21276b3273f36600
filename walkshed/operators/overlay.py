"""Shortest paths over a network cut into cells.

The map is cut into squares, the cells, that hold a bounded number of nodes each. Inside every cell,
all cells at once, the least costs between all its nodes are found. A search then steps from cell to
cell: one step crosses a cell between two of its border nodes and goes on into the next one. The
number of rounds follows the cells that a path crosses, however many junctions it has.

Costs are those of the whole network, because a path can only leave a cell at a border node.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from walkshed.tables import cut_lineage, dealt_by

#: Nodes of a cell, at most. Larger cells take more work inside each.
CELL_NODES = 300
#: Up to so many labels a round of the search counts as small.
FEW_LABELS = 100_000
#: The earth is 2**GRID finest squares wide and high; one of level s joins 2**s by 2**s of them.
GRID = 20
LEVELS = range(16)
#: Places in a square's number: its level, then how far across, then how far up.
_LEVEL, _ACROSS = 1 << 44, 1 << 22

_COSTS = ("cost", "length_m", "duration_s")
#: What a step between two nodes on one spot costs at least, so that no path runs in circles.
_LEAST_COST = 1e-9


def _square(lon: Column, lat: Column, level: Column) -> Column:
    """The square of a level that holds a position, as one number."""
    side = F.pow(F.lit(2.0), level)
    across = F.floor((lon + 180.0) / 360.0 * (1 << GRID) / side).cast("long")
    up = F.floor((lat + 90.0) / 180.0 * (1 << GRID) / side).cast("long")
    return level.cast("long") * _LEVEL + across * _ACROSS + up


def cells(places: DataFrame, most: int = CELL_NODES) -> DataFrame:
    """``node_id, cell``: each node (``node_id, lon, lat``) with the largest square that holds at most ``most`` nodes.

    Nodes crowded on less than the finest square share it, however many they are.
    """
    lon, lat = F.col("lon"), F.col("lat")
    placed = places.withColumn("finest", _square(lon, lat, F.lit(0)))
    spots = placed.groupBy("finest").agg(F.min("lon").alias("lon"), F.min("lat").alias("lat"), F.count(F.lit(1)).alias("n"))
    levels = spots.withColumn("level", F.explode(F.array(*map(F.lit, LEVELS)))).withColumn("cell", _square(lon, lat, F.col("level")))
    inside = levels.groupBy("cell").agg(F.sum("n").alias("inside"))
    fitting = inside.where((F.col("inside") <= most) | (F.col("cell") < _LEVEL))
    # A number begins with the level, so the largest one is that of the largest square.
    chosen = levels.join(fitting, "cell").groupBy("finest").agg(F.max("cell").alias("cell"))
    return placed.join(chosen, "finest").select("node_id", "cell")


class _Cell:
    """Least costs between all nodes of one cell, and the first step of each way."""

    def __init__(self, row: dict):
        self.ids = np.array(row["nodes"]["id"], np.int64)
        self.at = {node: i for i, node in enumerate(row["nodes"]["id"])}
        size = len(self.ids)
        self.costs = np.full((3, size, size), np.inf)
        self.first = np.full((size, size), -1, np.int32)
        edges = row["edges"] or {"src": [], "dst": [], **dict.fromkeys(_COSTS, [])}
        a, b = ([self.at[i] for i in edges[end]] for end in ("src", "dst"))
        self.costs[:, a, b] = [edges[c] for c in _COSTS]
        self.first[a, b] = b
        self.costs[0] = np.maximum(self.costs[0], _LEAST_COST)
        self.costs[:, range(size), range(size)] = 0.0
        least = self.costs[0]
        joined = np.isfinite(least)
        into, out = joined.sum(axis=0), joined.sum(axis=1)
        waiting = np.ones(size, bool)
        for _ in range(size):
            # Ways are led first through the nodes that join the fewest pairs: most nodes then cost next to nothing.
            k = np.where(waiting, into * out, size * size + 1).argmin()
            waiting[k] = False
            before, after = np.flatnonzero(joined[:, k]), np.flatnonzero(joined[k])
            a, b = np.nonzero(least[before, k, None] + least[k, after] < least[np.ix_(before, after)])
            a, b = before[a], after[b]
            new = ~joined[a, b]
            joined[a, b] = True
            into += np.bincount(b[new], minlength=size)
            out += np.bincount(a[new], minlength=size)
            self.costs[:, a, b] = self.costs[:, a, k] + self.costs[:, k, b]
            self.first[a, b] = self.first[a, k]

    def steps(self, start: int, end: int) -> Iterator[tuple[int, int]]:
        """The edges from one node to another, as pairs of ids."""
        a, b = self.at[start], self.at[end]
        while a != b:
            following = int(self.first[a, b])
            yield int(self.ids[a]), int(self.ids[following])
            a = following


def _batch(schema: pa.Schema, columns: list[list[np.ndarray]]) -> pa.RecordBatch:
    arrays = [pa.array(np.concatenate(c) if c else [], f.type) for c, f in zip(columns, schema, strict=True)]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def _rows(batch: pa.RecordBatch) -> Iterator[dict]:
    """The rows one by one: a batch may hold thousands of cells, whose lists take far more room as Python objects."""
    for i in range(batch.num_rows):
        yield batch.slice(i, 1).to_pylist()[0]


_IDS = [(c, pa.int64()) for c in ("kind", "cell", "part", "src", "dst")]
_WAYS = pa.schema(_IDS + [(c, pa.float64()) for c in _COSTS])
_ARRIVALS = pa.schema([(c, pa.int64()) for c in ("origin", "target", "gate")] + [(c, pa.float64()) for c in _COSTS])
_LABELS = pa.schema([(c, pa.int64()) for c in ("target", "node")] + [(c, pa.float64()) for c in _COSTS]
                    + [(c, pa.int64()) for c in ("exit", "following")])
_THROUGH, _TO_TARGET, _NEED = range(3)


def _ways(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What the search needs to know of each cell.

    THROUGH: from border node to border node. TO_TARGET: from border node to target. NEED: from
    border node ``src``, the costliest way to one of a group of origins that want target ``dst``.
    """
    for batch in batches:
        for row in _rows(batch):
            cell, columns = _Cell(row), [[] for _ in _WAYS]

            def put(kind: int, part: int, src: np.ndarray, dst: np.ndarray, costs: np.ndarray) -> None:
                fixed = (np.full(len(src), x) for x in (kind, row["cell"], part))
                for column, values in zip(columns, (*fixed, src, dst, *costs), strict=True):
                    column.append(values)

            border, target = (np.array(row["nodes"][c], bool) for c in ("is_border", "is_target"))
            joined = np.isfinite(cell.costs[0])
            for kind, ends in ((_THROUGH, border), (_TO_TARGET, target)):
                a, b = np.nonzero(joined & ends & (border[:, None] | (np.eye(len(border), dtype=bool) & ends)))
                put(kind, 0, cell.ids[a], cell.ids[b], cell.costs[:, a, b])
            wanted: dict[int, list[int]] = {}
            for origin, to in zip(*((row["trips"] or {"origin": [], "target": []})[c] for c in ("origin", "target")), strict=True):
                wanted.setdefault(to, []).append(cell.at[origin])
            for to, origins in wanted.items():
                gates = np.flatnonzero(border | (cell.ids == to))
                legs = cell.costs[0][np.ix_(origins, gates)]
                # Origins from which the same border nodes can be reached form a group.
                _, group = np.unique(np.isfinite(legs), axis=0, return_inverse=True)
                for part in range(group.max() + 1):
                    worst = legs[group.reshape(-1) == part].max(axis=0)
                    near = np.isfinite(worst)
                    put(_NEED, part, cell.ids[gates[near]], np.full(near.sum(), to), np.stack([worst[near]] * 3))
            yield _batch(_WAYS, columns)


def _crossed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The best way through a cell from each of its border nodes, for every target whose labels lie behind its exits."""
    for batch in batches:
        for row in _rows(batch):
            columns = [[] for _ in _LABELS]
            ways, labels = row["ways"], {c: np.array(v) for c, v in row["labels"].items()}
            ids = np.unique(ways["src"])
            costs = np.full((3, len(ids), len(ids)), np.inf)
            costs[:, np.searchsorted(ids, ways["src"]), np.searchsorted(ids, ways["dst"])] = [ways[c] for c in _COSTS]
            order = np.lexsort((labels["following"], labels["exit"], labels["target"]))
            labels = {c: v[order] for c, v in labels.items()}
            exits, onward = np.searchsorted(ids, labels["exit"]), np.array([labels[c] for c in _COSTS])
            targets, begins = np.unique(labels["target"], return_index=True)
            for to, begin, end in zip(targets, begins, [*begins[1:], len(order)], strict=True):
                through = costs[:, :, exits[begin:end]] + onward[:, None, begin:end]
                # Of equally cheap ways the shortest counts.
                cheapest = through[0] == through[0].min(axis=1, keepdims=True)
                best = np.where(cheapest, through[1], np.inf).argmin(axis=1)
                through = through[:, np.arange(len(ids)), best]
                found = np.isfinite(through[0]) & (through[0] <= labels["bound"][begin])
                last = begin + best[found]
                values = np.full(len(last), to), ids[found], *through[:, found], labels["exit"][last], labels["following"][last]
                for column, value in zip(columns, values, strict=True):
                    column.append(value)
            yield _batch(_LABELS, columns)


def _arrivals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The best border node to leave by, for every trip that begins in a cell."""
    for batch in batches:
        for row in _rows(batch):
            cell, columns = _Cell(row), [[] for _ in _ARRIVALS]
            labels: dict[int, list[int]] = {}
            for i, to in enumerate(row["labels"]["target"]):
                labels.setdefault(to, []).append(i)
            gates = np.array([cell.at[i] for i in row["labels"]["node"]])
            onward = np.array([row["labels"][c] for c in _COSTS])
            wanted: dict[int, list[int]] = {}
            for origin, to in zip(row["trips"]["origin"], row["trips"]["target"], strict=True):
                wanted.setdefault(to, []).append(cell.at[origin])
            for to in wanted.keys() & labels.keys():
                origins, known = np.array(wanted[to]), np.array(labels[to])
                costs = cell.costs[:, origins[:, None], gates[known]] + onward[:, None, known]
                best = costs[0].argmin(axis=1)
                costs = costs[:, np.arange(len(origins)), best]
                found = np.isfinite(costs[0])
                values = cell.ids[origins], np.full(len(origins), to), cell.ids[gates[known[best]]], *costs
                for column, value in zip(columns, values, strict=True):
                    column.append(value[found])
            yield _batch(_ARRIVALS, columns)


def _legs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes passed inside a cell between the two ends of each leg; the first one is left out."""
    for batch in batches:
        for row in _rows(batch):
            cell, edges = _Cell(row), row["edges"]
            via = dict(zip(zip(edges["src"], edges["dst"], strict=True), edges["via"], strict=True))
            ends = row["legs"]["a"], row["legs"]["b"]
            way = [[x for step in cell.steps(a, b) for x in (*via[step], step[1])] for a, b in zip(*ends, strict=True)]
            yield pa.RecordBatch.from_arrays([*map(pa.array, ends), pa.array(way, pa.list_(pa.int64()))], ["a", "b", "way"])


def _listed(df: DataFrame, name: str, *columns: str) -> DataFrame:
    """One row per cell, with a list for each column."""
    rows = df.groupBy("cell").agg(F.collect_list(F.struct(*columns)).alias("rows"))
    return rows.select("cell", F.struct(*(F.col(f"rows.{c}").alias(c) for c in columns)).alias(name))


class Overlay:
    """A network prepared for searches between the given trips.

    ``edges``: ``src, dst, cost, length_m, duration_s, via``, one per pair of nodes. ``places``:
    ``node_id, lon, lat`` of all their ends. ``trips``: ``origin, target`` node pairs.
    """

    def __init__(self, edges: DataFrame, places: DataFrame, trips: DataFrame, cell_nodes: int = CELL_NODES):
        self.trips = cut_lineage(trips.select("origin", "target").distinct())
        ends = edges.select(F.explode(F.array("src", "dst")).alias("node_id"))
        ends = ends.union(self.trips.select(F.explode(F.array("origin", "target")))).distinct()
        self.cell_of = cut_lineage(cells(places.join(ends, "node_id", "left_semi").dropDuplicates(["node_id"]), cell_nodes))
        for end in ("src", "dst"):
            edges = edges.join(self.cell_of.select(F.col("node_id").alias(end), F.col("cell").alias(f"{end}_cell")), end)
        edges = cut_lineage(edges)
        self.crossings = edges.where("src_cell <> dst_cell").drop("dst_cell").withColumnRenamed("src_cell", "cell")

        border = self.crossings.select(F.explode(F.array("src", "dst")).alias("node_id"), F.lit(True).alias("is_border"))
        targets = self.trips.select(F.col("target").alias("node_id"), F.lit(True).alias("is_target"))
        nodes = self.cell_of.join(border.distinct(), "node_id", "left").join(targets.distinct(), "node_id", "left")
        nodes = nodes.na.fill(False).withColumnRenamed("node_id", "id")
        inner = edges.where("src_cell = dst_cell").withColumnRenamed("src_cell", "cell")
        begun = self.trips.join(self.cell_of.withColumnRenamed("node_id", "origin"), "origin")
        self.cells = cut_lineage(
            _listed(nodes, "nodes", "id", "is_border", "is_target")
            .join(_listed(inner, "edges", "src", "dst", *_COSTS, "via"), "cell", "left")
            .join(_listed(begun, "trips", "origin", "target"), "cell", "left")
        )

    def _dealt_cells(self) -> DataFrame:
        """The cells, dealt to a fixed number of tasks: their rows are small, but each one takes long."""
        parts = int(self.cells.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        return self.cells.repartition(parts, "cell")

    @cached_property
    def _cell_ways(self) -> DataFrame:
        """The rows of ``_ways`` for all cells, found once however many searches follow."""
        return cut_lineage(self.cells.mapInArrow(_ways, "kind long, cell long, part long, src long, dst long, "
                                                 "cost double, length_m double, duration_s double"))

    @cached_property
    def _all_labels(self) -> DataFrame:
        """The labels of all targets, found once: the rounds of a search take about as long for a few of them."""
        return self._labels()

    def _labels(self) -> DataFrame:
        """``target, node``, costs, and the next step: leave the cell at ``exit``, enter the next one at ``following``."""
        ways = self._cell_ways
        # Every round looks up both tables, which are far larger than what a round finds.
        through = dealt_by(_listed(ways.where(F.col("kind") == _THROUGH), "ways", "src", "dst", *_COSTS), "cell")
        needs = dealt_by(ways.where(F.col("kind") == _NEED).select(
            F.col("dst").alias("target"), "cell", "part", F.col("src").alias("node"), F.col("cost").alias("worst")), "target", "node")
        groups = cut_lineage(needs.groupBy("target").agg(F.count_distinct("cell", "part").alias("groups")), spread_out=False)
        nowhere = F.lit(None).cast("long")
        columns = ["target", "node", *_COSTS, "exit", "following"]
        reached = ways.where(F.col("kind") == _TO_TARGET).select(
            F.col("dst").alias("target"), F.col("src").alias("node"), *_COSTS, nowhere.alias("exit"), nowhere.alias("following"))
        known = most = None
        while True:
            new = cut_lineage(reached, spread_out=False)
            count = new.count()
            if known is not None and not count:
                break
            # The least that each group of origins is known to need, from the labels of this round and before.
            met = needs.join(new.select("target", "node", "cost"), ["target", "node"]).select(
                "target", "cell", "part", (F.col("worst") + F.col("cost")).alias("most"))
            most = cut_lineage((met if most is None else most.unionByName(met)).groupBy("target", "cell", "part").agg(
                F.min("most").alias("most")), spread_out=False)
            # Once every group of origins can be reached, the costliest of them bounds its target's search.
            bounds = most.groupBy("target").agg(F.max("most").alias("bound"), F.count(F.lit(1)).alias("reached")).join(
                groups, "target").where("reached = groups").select("target", "bound")
            within = new.join(bounds, "target", "left").where("bound is null or cost <= bound")
            if count > FEW_LABELS:
                # Later rounds read these labels again and again, so those beyond the bound are left behind.
                within = cut_lineage(within, spread_out=False)
                new = within.select(*columns)
            known = before = new if known is None else known.unionByName(new)
            if count <= FEW_LABELS:
                # The last rounds go on for a few targets only; labels of all others stay where they are.
                before = known.join(F.broadcast(new.select("target").distinct()), "target", "left_semi")
            # Labels move to the cells that lead to them. Each cell finds its best ways to a target at once, so that
            # only one way from each of its border nodes is moved on, and none beyond the bound.
            onto = self.crossings.select("cell", F.col("src").alias("exit"), F.col("dst").alias("node"), *(
                (F.greatest(c, F.lit(_LEAST_COST)) if c == "cost" else F.col(c)).alias(f"step_{c}") for c in _COSTS))
            behind = within.drop("exit", "following").join(onto, "node").select(
                "cell", "target", F.coalesce("bound", F.lit(float("inf"))).alias("bound"), "exit", F.col("node").alias("following"),
                *((F.col(c) + F.col(f"step_{c}")).alias(c) for c in _COSTS)).where("cost <= bound")
            ahead = _listed(behind, "labels", "target", "bound", "exit", "following", *_COSTS).join(through, "cell").mapInArrow(
                _crossed, "target long, node long, cost double, length_m double, duration_s double, exit long, following long")
            reached = ahead.alias("r").join(before.alias("k"), (
                F.col("r.target") == F.col("k.target")) & (F.col("r.node") == F.col("k.node")) & (
                F.col("k.cost") <= F.col("r.cost")), "left_anti").select(*columns)
        through.unpersist()
        needs.unpersist()
        known = known.join(bounds, "target", "left").where("bound is null or cost <= bound")
        best = known.groupBy("target", "node").agg(F.min(F.struct(*_COSTS, "exit", "following")).alias("best"))
        return cut_lineage(best.select("target", "node", "best.*"))

    def search(self, with_path: bool = False, trips: DataFrame | None = None) -> DataFrame:
        """``origin, target, cost, length_m, duration_s`` (and ``path``) of every trip that has a path.

        ``trips`` limits the search to some of the trips.
        """
        labels = self._all_labels
        if trips is not None:
            labels = labels.join(trips.select("target").distinct(), "target", "left_semi")
        placed = labels.join(self.cell_of.withColumnRenamed("node_id", "node"), "node")
        begun = self.trips.join(self.cell_of.withColumnRenamed("node_id", "origin"), "origin").select("cell", "target").distinct()
        useful = _listed(placed.join(begun, ["cell", "target"], "left_semi"), "labels", "target", "node", *_COSTS)
        found = self._dealt_cells().where("trips is not null").join(useful, "cell").mapInArrow(
            _arrivals, "origin long, target long, gate long, cost double, length_m double, duration_s double")
        if trips is not None:
            found = found.join(trips, ["origin", "target"], "left_semi")
        if not with_path:
            return found.drop("gate")
        found = cut_lineage(found)
        return found.drop("gate").join(self._paths(found, labels), ["origin", "target"])

    def _paths(self, found: DataFrame, labels: DataFrame) -> DataFrame:
        """``origin, target, path``, for the trips only. Each round doubles how far their pointers reach."""
        stops = found.select("origin", "target", F.lit(0).alias("place"), F.col("gate").alias("node"))
        jumps = labels.where("following is not null").select("target", "node", F.col("following").alias("landing"))
        reach = 1
        while True:
            ahead = cut_lineage(stops.join(jumps, ["target", "node"]).select(
                "origin", "target", (F.col("place") + reach).alias("place"), F.col("landing").alias("node")))
            if ahead.isEmpty():
                break
            stops = stops.union(ahead)
            second = jumps.select("target", F.col("node").alias("landing"), F.col("landing").alias("farther"))
            jumps = cut_lineage(jumps.join(second, ["target", "landing"]).select("target", "node", F.col("farther").alias("landing")))
            reach *= 2
        stops = cut_lineage(stops.join(labels.select("target", "node", "exit", "following"), ["target", "node"]))
        inside = stops.select("origin", "target", (2 * F.col("place")).alias("place"), F.col("node").alias("a"),
                              F.coalesce("exit", "target").alias("b"))
        inside = inside.union(found.select("origin", "target", F.lit(-1), "origin", "gate")).where("a <> b")
        wanted = inside.select("a", "b").distinct().join(self.cell_of.withColumnRenamed("node_id", "a"), "a")
        legs = self._dealt_cells().join(_listed(wanted, "legs", "a", "b"), "cell").mapInArrow(_legs, "a long, b long, way array<long>")
        across = stops.where("following is not null").select(
            "origin", "target", (2 * F.col("place") + 1).alias("place"), F.col("exit").alias("src"), F.col("following").alias("dst"))
        crossed = across.join(self.crossings, ["src", "dst"]).select(
            "origin", "target", "place", F.concat("via", F.array("dst")).alias("way"))
        ways = inside.join(legs, ["a", "b"]).select("origin", "target", "place", "way").union(crossed)
        whole = ways.groupBy("origin", "target").agg(F.array_sort(F.collect_list(F.struct("place", "way"))).alias("ways"))
        passed = F.coalesce(F.flatten("ways.way"), F.array().cast("array<long>"))
        return found.select("origin", "target").join(whole, ["origin", "target"], "left").select(
            "origin", "target", F.concat(F.array("origin"), passed).alias("path"))
