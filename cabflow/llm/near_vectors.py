"""Near-duplicate vectors by hierarchical navigable small-world graphs.

The vectors of a label are dealt to shards of bounded size, each with a graph
of its own: every level links a vector with near ones in different directions,
and each level above holds a sixteenth of the one below.  Every vector is
looked up in every shard of its label, from the top level down, with a beam at
the lowest.  Beams widen until an audit against a full scan passes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabflow.llm.components import connected
from cabflow.llm.staging import discard, schema_with, staged, with_columns

#: Most vectors of a shard; a label is dealt to as few shards as this allows, since each is looked up in all of them.
SHARD_ROWS = 1 << 14
LINKS, NEAR = 16, 48
LEVEL_SHARE = 16
FIRST_BEAM, AUDITED, WANTED_RECALL = 16, 128, 0.99
MOST_TASKS = 10_000
QUERIES_AT_ONCE = 512


def _nearest(rows: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` nearest others of each row, nearest first; fewer are filled up with the row itself."""
    out = np.empty((len(rows), n), np.int32)
    for first in range(0, len(rows), QUERIES_AT_ONCE):
        some = rows[first : first + QUERIES_AT_ONCE]
        near = some @ rows.T
        own = np.arange(first, first + len(some))
        near[np.arange(len(some)), own] = -np.inf
        k = min(n, len(rows) - 1)
        best = np.argpartition(-near, k - 1, axis=1)[:, :k] if k else np.zeros((len(some), 0), int)
        order = np.argsort(-np.take_along_axis(near, best, 1), axis=1, kind="stable")
        out[own] = own[:, None]
        out[own, :k] = np.take_along_axis(best, order, 1)
    return out


def _level(rows: np.ndarray) -> np.ndarray:
    """Links of one level: near rows, each nearer to the row than to those linked before, then links back."""
    near = _nearest(rows, NEAR)
    every = np.arange(len(rows))
    links, used = np.tile(every[:, None], (1, 2 * LINKS)).astype(np.int32), np.zeros(len(rows), np.int64)
    for column in near.T:
        own = np.einsum("ij,ij->i", rows, rows[column])
        between = np.einsum("ij,ikj->ik", rows[column], rows[links[:, :LINKS]])
        between[np.arange(LINKS) >= used[:, None]] = -np.inf
        take = (column != every) & (used < LINKS) & (own > between.max(axis=1))
        links[every[take], used[take]] = column[take]
        used[take] += 1
    source, target = np.repeat(every, LINKS), links[:, :LINKS].ravel()
    source, target = source[source != target], target[source != target]
    order = np.argsort(target, kind="stable")
    source, target = source[order], target[order]
    place = np.arange(len(target)) - np.searchsorted(target, target)
    free = place < LINKS
    links[target[free], LINKS + place[free]] = source[free]
    return links


class Graph:
    """Vectors of a shard, in random order, with links for each level; the first rows form the upper levels."""

    def __init__(self, rows: np.ndarray, levels: list[np.ndarray]) -> None:
        self.rows, self.levels = rows, levels

    @staticmethod
    def build(rows: np.ndarray) -> Graph:
        levels, size = [], len(rows)
        while size > 1:
            levels.append(_level(rows[:size]))
            size //= LEVEL_SHARE
        return Graph(rows, levels)

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows in the beam of each query with their cosines; unused places hold -1."""
        every = np.arange(len(queries))
        at = np.zeros(len(queries), np.int64)
        for links in self.levels[:0:-1]:
            moved = np.ones(len(queries), bool)
            while moved.any():
                live = every[moved]
                around = np.concatenate([at[live][:, None], links[at[live]]], axis=1)
                best = np.einsum("ij,ikj->ik", queries[live], self.rows[around]).argmax(axis=1)
                new = around[np.arange(len(live)), best]
                moved[live] = new != at[live]
                at[live] = new
        found, near = np.full((len(queries), beam), -1), np.full((len(queries), beam), -np.inf, np.float32)
        found[:, 0], near[:, 0] = at, np.einsum("ij,ij->i", queries, self.rows[at])
        done, seen = np.zeros((len(queries), beam), bool), np.zeros((len(queries), len(self.rows)), bool)
        seen[every, at] = True
        live = every if self.levels else every[:0]
        while len(live):
            waiting = np.where(done[live], -np.inf, near[live])
            place = waiting.argmax(axis=1)
            more = waiting[np.arange(len(live)), place] > -np.inf
            live, place = live[more], place[more]
            done[live, place] = True
            around = self.levels[0][found[live, place]]
            fresh = ~seen[live[:, None], around]
            seen[live[:, None], around] = True
            close = np.where(fresh, np.einsum("ij,ikj->ik", queries[live], self.rows[around]), -np.inf).astype(np.float32)
            # A row may be linked twice; only its first place counts.
            order = np.argsort(around, axis=1, kind="stable")
            same = np.take_along_axis(around, order, 1)
            again = np.zeros(around.shape, bool)
            np.put_along_axis(again, order[:, 1:], same[:, 1:] == same[:, :-1], 1)
            close[again] = -np.inf
            ids, nears = np.concatenate([found[live], around], axis=1), np.concatenate([near[live], close], axis=1)
            keep = np.argpartition(-nears, beam - 1, axis=1)[:, :beam]
            near[live], done[live] = np.take_along_axis(nears, keep, 1), np.take_along_axis(np.concatenate([done[live], np.zeros(around.shape, bool)], axis=1), keep, 1)
            found[live] = np.where(near[live] > -np.inf, np.take_along_axis(ids, keep, 1), -1)
        return found, near

    def recall(self, queries: np.ndarray, beam: int, least: float) -> float:
        """Share of the nearest row, and of those with a cosine of ``least``, that some queries find.

        A query whose beam holds nothing but such rows counts as finding all, since a scan answers it.
        """
        near = queries @ self.rows.T
        wanted = near >= np.minimum(near.max(axis=1), least)[:, None]
        found, close = self.search(queries, beam)
        hit = np.zeros(near.shape, bool)
        row, place = np.nonzero(found >= 0)
        hit[row, found[row, place]] = True
        hit |= (close.min(axis=1) >= least)[:, None]
        return float((hit & wanted).sum() / max(1, wanted.sum()))


def links_between(graph: Graph, queries: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, row) with a cosine of ``least`` or more.

    The beam doubles until the audited queries find what a scan finds.  A query
    whose beam holds nothing but links is answered by a scan of the shard, as
    are all queries if no beam passes: some rows may be out of the graph's reach.
    """
    margin = least - 1e-5
    graph32, queries32 = Graph(graph.rows.astype(np.float32), graph.levels), queries.astype(np.float32)
    sample = queries32[:: max(1, len(queries) // AUDITED)]
    beam, passed = FIRST_BEAM, False
    while beam < len(graph.rows) and not (passed := graph32.recall(sample, beam, margin) >= WANTED_RECALL):
        beam *= 2
    found = []
    for first in range(0, len(queries), QUERIES_AT_ONCE):
        some = queries32[first : first + QUERIES_AT_ONCE]
        full = np.ones(len(some), bool)
        if passed:
            rows, near = graph32.search(some, beam)
            full = near.min(axis=1) >= margin
            query, place = np.nonzero((near >= margin) & ~full[:, None])
            found.append((first + query, rows[query, place]))
        query, row = np.nonzero(some[full] @ graph32.rows.T >= margin)
        found.append((first + np.flatnonzero(full)[query], row))
    query, row = (np.concatenate(x) for x in zip(*found, strict=True))
    exact = np.concatenate([np.einsum("ij,ij->i", queries[q], graph.rows[r]) for q, r in zip(np.array_split(query, 1 + len(query) // 65536), np.array_split(row, 1 + len(row) // 65536), strict=True)])
    return query[exact >= least], row[exact >= least]


def _groups(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """Smallest number that each of ``n`` nodes reaches over the links."""
    low = np.arange(n)
    while True:
        new = low.copy()
        least = np.minimum(low[a], low[b])
        np.minimum.at(new, a, least)
        np.minimum.at(new, b, least)
        np.minimum.at(new, low[a], least)
        np.minimum.at(new, low[b], least)
        new = new[new]
        if (new == low).all():
            return low
        low = new


def _matrix(cell: pa.Scalar, kind: type = np.float64) -> np.ndarray:
    return np.frombuffer(cell.as_py(), kind)


def _usable(vector: Column) -> Column:
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~bad & F.exists(vector, lambda x: x != 0), F.lit(False))


def near_vectors(vectors: DataFrame, least: float = 0.98, id: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """Link vectors of equal label and length whose cosine is ``least`` or more.

    Returns for each row: the id, n_links (other rows linked directly),
    component_id (smallest id that can be reached, itself included) and kept
    (id = component_id).  Rows without an id, a label or a vector, zero
    vectors and those with null or non-finite components link with nothing.
    Equal vectors are one node, so copies cost no comparison.  Ids must be
    unique for counts of links to be right.  An empty table gives none.
    """
    rows = vectors.select(F.col(id).alias("id"), F.col(vector).cast("array<double>").alias("vector"), F.col(label).alias("label"))
    usable = F.col("id").isNotNull() & F.col("label").isNotNull() & _usable(F.col("vector"))
    rows = staged(rows.withColumn("usable", usable), "vectors")
    kind = rows.schema["id"].dataType.simpleString()
    nodes = staged(rows.where("usable").groupBy("label", "vector").agg(F.min("id").alias("id"), F.count("*").alias("copies")), "nodes")
    keys = ["label", "width"]
    nodes_ = nodes.withColumn("width", F.size("vector"))
    shards = nodes_.groupBy(*keys).agg(F.ceil(F.count("*") / SHARD_ROWS).alias("shards"))
    dealt = (
        nodes_.join(shards, keys)
        .withColumn("shard", F.pmod(F.xxhash64("id"), F.col("shards")).cast("int"))
        .groupBy(*keys, "shards", "shard")
        .agg(F.sort_array(F.collect_list(F.struct(F.xxhash64("id", F.lit(1)).alias("order"), "id", "copies", "vector"))).alias("rows"))
    )
    plain = dealt.drop("rows")
    names = plain.columns
    shapes = {"ids": f"array<{kind}>", "copies": "array<long>", "unit": "binary", "links": "array<binary>"}

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, rows_ in enumerate(batch.column("rows")):
                some = rows_.values
                table = np.asarray(some.field("vector").flatten()).reshape(len(some), -1)
                table = table / np.abs(table).max(axis=1, keepdims=True)
                table /= np.linalg.norm(table, axis=1, keepdims=True)
                levels = Graph.build(table.astype(np.float32)).levels
                yield with_columns(
                    batch.slice(i, 1).select(names),
                    ids=pa.ListArray.from_arrays(pa.array([0, len(some)], pa.int32()), some.field("id")),
                    copies=pa.ListArray.from_arrays(pa.array([0, len(some)], pa.int32()), some.field("copies")),
                    unit=pa.array([table.tobytes()], pa.binary()),
                    links=pa.array([[x.tobytes() for x in levels]], pa.list_(pa.binary())),
                )

    graphs = staged(dealt.mapInArrow(build, schema_with(plain, **shapes)), "graphs")
    shard = graphs.select(*keys, "shard", "ids", "copies", "unit", "links")
    lookups = graphs.select(*keys, "shard", F.explode(F.sequence("shard", (F.col("shards") - 1).cast("int"))).alias("other"))
    work = lookups.repartition(*keys, "shard", "other").join(shard, [*keys, "shard"]).join(
        shard.select(*keys, F.col("shard").alias("other"), F.col("ids").alias("ids2"), F.col("copies").alias("copies2"), F.col("unit").alias("unit2")), [*keys, "other"]
    )

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                cell = {name: batch.column(name)[i] for name in batch.schema.names}
                ids, copies, width, own = cell["ids"].values, np.asarray(cell["copies"].values), cell["width"].as_py(), cell["shard"] == cell["other"]
                graph = Graph(_matrix(cell["unit"]).reshape(-1, width), [_matrix(x, np.int32).reshape(-1, 2 * LINKS) for x in cell["links"]])
                queries = graph.rows if own else _matrix(cell["unit2"]).reshape(-1, width)
                query, row = links_between(graph, queries, least)
                n = len(ids)
                if own:
                    query, row = np.concatenate([query, row]), np.concatenate([row, query])
                    pairs = np.unique(query * n + row)
                    query, row = pairs // n, pairs % n
                    query, row = query[query != row], row[query != row]
                    links = np.bincount(query, copies[row], n)
                else:
                    ids, n_rows = pa.concat_arrays([ids, cell["ids2"].values]), n
                    copies = np.concatenate([copies, np.asarray(cell["copies2"].values)])
                    query, n = query + n_rows, len(copies)
                    links = np.bincount(query, copies[row], n) + np.bincount(row, copies[query], n)
                group = _groups(query, row, n)
                some = np.flatnonzero(links)
                yield pa.RecordBatch.from_arrays(
                    [ids.take(pa.array(some)), pa.array(links[some].astype(np.int64)), ids.take(pa.array(group[some]))], ["id", "links", "near"]
                )

    # One lookup is long work on a short row, so each gets a task of its own where there are not too many.
    tasks = min(MOST_TASKS, max(1, lookups.count()))
    work = work.select(*keys, "shard", "other", "ids", "copies", "unit", "links", "ids2", "copies2", "unit2").repartition(tasks)
    links = staged(work.mapInArrow(look_up, f"id {kind}, links long, near {kind}"), "near")
    discard(graphs)
    groups = connected(links.select(F.col("id").alias("a"), F.col("near").alias("b")))
    columns = ["id", "n_links", "component_id"]
    placed = (
        nodes.select("id", "copies", "label", F.when(F.col("copies") > 1, F.col("vector")).alias("vector"))
        .join(links.groupBy("id").agg(F.sum("links").alias("links")), "id", "left")
        .join(groups, "id", "left")
        .select("id", "label", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    )
    placed = staged(placed, "placed")
    # A row without copies is its node. Only copies are looked up by their vector, in a table that is broadcast if it is small.
    repeated = staged(placed.where("vector is not null").drop("id"), "repeated")
    copies = rows.where("usable").join(repeated, ["label", "vector"])
    found = placed.where("vector is null").select(*columns).union(copies.select(*columns))
    alone = rows.where("not usable").select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    return found.union(alone).withColumn("kept", F.col("id").eqNullSafe(F.col("component_id"))).withColumnRenamed("id", id)
