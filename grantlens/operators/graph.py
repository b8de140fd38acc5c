"""Reachability and connectivity on edge tables with the columns ``source`` and ``target``."""

from collections import defaultdict, deque
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantlens.operators.joins import skew_aware_join, make_reusable_join, union_all
from grantlens.operators.staging import Staged, checkpoint, stage

_PASSES_BETWEEN_MEASUREMENTS = 6
_LEVELS_BEFORE_DOUBLING = 16
_NODES_PER_BATCH = 50_000


def shortest_paths(edges: DataFrame, with_path: bool = False) -> Staged:
    """Return every pair of nodes connected by one or more edges, with the shortest path length as ``depth``.

    Each iteration doubles the depth covered, so a chain of n edges takes log2(n) iterations. A shortest
    path longer than the covered depth has a prefix of exactly that depth, so only those pairs are
    extended and the loop terminates on cyclic graphs. ``with_path`` adds ``path``, the nodes after
    the source on the lexicographically smallest shortest path.
    """
    pairs = edges.selectExpr(
        "source", "target", "1 AS depth", *["array(target) AS path"] * with_path
    )
    prefixes = pairs
    suffixes = pairs
    covered_depth = 1
    while True:
        extended = (
            prefixes.filter(f"depth = {covered_depth}")
            .selectExpr(
                "source AS origin", "target AS source", *["path AS lead_in"] * with_path
            )
            .join(suffixes, "source")
            .selectExpr(
                "origin AS source",
                "target",
                f"depth + {covered_depth} AS depth",
                *["concat(lead_in, path) AS path"] * with_path,
            )
        )
        covered_depth *= 2
        paths = stage(
            _keep_shortest_paths(prefixes.unionByName(extended), with_path),
            unfinished=F.expr(
                f"count_if(depth = {covered_depth} AND source != target)"
            ),
        )
        if not paths.metrics["unfinished"]:
            return paths
        prefixes, suffixes = paths.frame, paths.hinted


def _keep_shortest_paths(pairs: DataFrame, with_path: bool) -> DataFrame:
    by_pair = pairs.groupBy("source", "target")
    if with_path:
        return by_pair.agg(F.expr("min(struct(depth, path)) AS best")).select(
            "source", "target", "best.*"
        )
    return by_pair.agg(F.expr("min(depth) AS depth"))


class Reachability:
    """Breadth-first search from given roots. Edges unreachable from the roots are never traversed.

    Nodes in ``edges`` must be strings. If the edges fit within the broadcast threshold, they are broadcast
    and each task searches from its own roots in one pass. Otherwise the frontier is joined to the edges
    one level at a time, falling back to path doubling for unusually deep graphs.
    """

    def __init__(self, edges: Staged) -> None:
        self._edges, self._neighbours = edges, None
        if edges.is_small:
            neighbours = defaultdict(list)
            for source, target in zip(
                *edges.frame.select("source", "target").toArrow().to_pydict().values()
            ):
                neighbours[source].append(target)
            sorted_neighbours = {
                source: sorted(targets) for source, targets in neighbours.items()
            }
            self._neighbours = edges.frame.sparkSession.sparkContext.broadcast(
                sorted_neighbours
            )

    def of(self, roots: DataFrame, with_path: bool = False) -> DataFrame:
        """Expand each row of ``roots`` to one row per reachable ``node``, itself included, with its minimum ``depth``.

        ``with_path`` adds ``path``, the nodes after the root on the lexicographically smallest shortest path.
        """
        start = roots.selectExpr("*", *_root_path_exprs(with_path))
        return (
            self._by_joins(start, with_path)
            if self._neighbours is None
            else self._within_tasks(start, with_path)
        )

    def _within_tasks(self, start: DataFrame, with_path: bool) -> DataFrame:
        neighbours = self._neighbours

        def bfs(root: str) -> Iterator[tuple[str, int, list[str]]]:
            # Neighbours are sorted, so the first path to reach a node is also the lexicographically smallest.
            visited = {root}
            queue = deque([(root, 0, [])])
            adjacency = neighbours.value
            while queue:
                node, depth, path = queue.popleft()
                yield node, depth, path
                for target in adjacency.get(node, ()):
                    if target not in visited:
                        visited.add(target)
                        queue.append(
                            (target, depth + 1, [*path, target] if with_path else path)
                        )

        def build_output_batch(
            batch: pa.RecordBatch, results: list[tuple]
        ) -> pa.RecordBatch:
            indices, nodes, depths, paths = zip(*results)
            columns = dict(
                zip(batch.column_names, batch.take(list(indices)).columns)
            ) | {"node": nodes, "depth": depths}
            return pa.record_batch(
                columns | {"path": paths} if with_path else columns, batch.schema
            )

        def search_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                results, node_count = [], 0
                for row_index, root in enumerate(batch["node"].to_pylist()):
                    for node, depth, path in bfs(root):
                        results.append((row_index, node, depth, path))
                        node_count += 1 + len(path)
                        if node_count >= _NODES_PER_BATCH:
                            yield build_output_batch(batch, results)
                            results, node_count = [], 0
                if results:
                    yield build_output_batch(batch, results)

        return start.mapInArrow(search_batches, start.schema)

    def _by_joins(self, start: DataFrame, with_path: bool) -> DataFrame:
        def make_edge_join(
            edges: Staged, length_expr: str, path_expr: str
        ) -> Callable[[DataFrame], DataFrame]:
            columns = [
                "source AS node",
                "target",
                f"{length_expr} AS length",
                *[f"{path_expr} AS onward"] * with_path,
            ]
            return make_reusable_join(edges.narrowed(*columns), ["node"])

        roots = stage(
            start.withColumnRenamed("node", "root").drop("depth", *["path"] * with_path)
        )
        frontier = stage(
            roots.frame.select("root")
            .distinct()
            .selectExpr("root", "root AS node", *_root_path_exprs(with_path))
        )
        visited = frontier.frame
        join_edges = make_edge_join(self._edges, "1", "array(target)")
        for level in range(_LEVELS_BEFORE_DOUBLING + 1):
            if not frontier.rows:
                break
            if level == _LEVELS_BEFORE_DOUBLING:
                join_edges = make_edge_join(
                    self._closure_around(frontier.frame, with_path), "depth", "path"
                )
            extended = join_edges(frontier.frame).selectExpr(
                "root AS source",
                "target",
                "depth + length AS depth",
                *["concat(path, onward) AS path"] * with_path,
            )
            reached = _keep_shortest_paths(extended, with_path).withColumnsRenamed(
                {"source": "root", "target": "node"}
            )
            frontier = stage(reached.join(visited, ["root", "node"], "anti"))
            visited = visited.unionByName(frontier.frame)
        return skew_aware_join(visited, roots, ["root"]).select(*start.columns)

    def _closure_around(self, nodes: DataFrame, with_path: bool) -> Staged:
        """Compute ``shortest_paths`` within the connected components that contain ``nodes``."""
        edges = self._edges.frame.select("source", "target")
        components = connected_components(edges)
        active_components = stage(
            components.join(nodes, "node", "semi").select("component").distinct()
        )
        active_nodes = skew_aware_join(
            components, active_components, ["component"]
        ).selectExpr("node AS source")
        return shortest_paths(
            checkpoint(edges.join(active_nodes, "source", "semi")), with_path
        )


def _root_path_exprs(with_path: bool) -> list[str]:
    return ["0 AS depth", *["CAST(array() AS array<string>) AS path"] * with_path]


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in ``edges`` with ``component``, the smallest node in its weakly connected component.

    Each node's label points to its parent. An iteration propagates the minimum label of a node's
    neighbours and parent to both the node and its parent, so that whole trees merge at once (based
    on Zhang, Azad and Hu, "FastSV", 2020).
    """
    undirected_edges = checkpoint(
        edges.selectExpr("stack(2, source, target, target, source) AS (origin, node)")
    )

    def update_labels(labels: Staged) -> DataFrame:
        return (
            undirected_edges.unionByName(
                labels.frame.selectExpr("node AS origin", "label AS node")
            )
            .join(labels.narrowed("node", "label").hinted, "node")
            .join(labels.narrowed("node AS origin", "label AS former").hinted, "origin")
            .selectExpr(
                "label", "stack(2, origin, former, former, NULL) AS (node, former)"
            )
            .groupBy("node")
            .agg(F.expr("min(label) AS label"), F.expr("min(former) AS former"))
        )

    initial_labels = undirected_edges.groupBy("node").agg(
        F.expr("least(min(origin), node) AS label")
    )
    return _iterate_until_convergence(initial_labels, update_labels).frame.selectExpr(
        "node", "label AS component"
    )


def strong_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` on a cycle with ``component``, the smallest node in its strongly connected component.

    Nodes in one component share the same minimum descendant and minimum ancestor, so edges whose
    endpoints differ in either label are dropped. A component is complete when the two labels are equal.
    The remaining edges are relabelled. Unlike a transitive closure, this needs space only for the edges.
    """
    remaining, components = checkpoint(edges), []
    while True:
        candidate_edges = _prune_dead_ends(remaining)
        labels = _propagate_min_labels(candidate_edges)
        for direction, label in (("forward", "ahead"), ("NOT forward", "behind")):
            source_labels = labels.narrowed(
                "node AS source", f"label AS {label}", where=direction
            )
            target_labels = labels.narrowed(
                "node AS target", f"label AS {label}", where=direction
            )
            candidate_edges = candidate_edges.join(source_labels.hinted, "source").join(
                target_labels.hinted, ["target", label]
            )
        matched_edges = stage(
            candidate_edges, unsettled=F.expr("count_if(ahead != behind)")
        )
        components.append(
            matched_edges.frame.filter("ahead = behind").selectExpr(
                "source AS node", "ahead AS component"
            )
        )
        if not matched_edges.metrics["unsettled"]:
            return union_all(components).distinct()
        remaining = (
            matched_edges.remeasured()
            .frame.filter("ahead != behind")
            .select("source", "target")
        )


def _prune_dead_ends(edges: DataFrame) -> DataFrame:
    endpoints = edges.selectExpr("stack(2, source, 1, target, 2) AS (node, role)")
    internal_nodes = stage(
        endpoints.groupBy("node")
        .agg(F.expr("bit_or(role) AS roles"))
        .filter("roles = 3")
    )
    for endpoint in ("source", "target"):
        edges = edges.join(
            internal_nodes.narrowed(f"node AS {endpoint}").hinted, endpoint, "semi"
        )
    return checkpoint(edges)


def _propagate_min_labels(edges: DataFrame) -> Staged:
    """Return the smallest reachable node as ``label`` for each ``node``, both ``forward`` and in reverse.

    Uses pointer jumping: besides its neighbours, each node reads from ``jump``, a node whose distance doubles
    in every iteration, so long chains and cycles converge in a logarithmic number of iterations.
    """
    adjacency = edges.selectExpr(
        """stack(4, true, source, target, true, target, target, false, target, source, false, source, source)
           AS (forward, origin, node)""",
        "false AS is_jump",
    )

    def update_labels(labels: Staged) -> DataFrame:
        shortcuts = labels.frame.selectExpr(
            "forward",
            "node AS origin",
            "stack(3, node, false, label, false, jump, true) AS (node, is_jump)",
        )
        return (
            adjacency.unionByName(shortcuts)
            .join(labels.hinted, ["node", "forward"])
            .groupBy("origin", "forward")
            .agg(
                F.expr("min(label) AS label"),
                F.expr("min(IF(node = origin, label, NULL)) AS former"),
                F.expr("min(IF(is_jump, jump, NULL)) AS jump"),
            )
            .withColumnRenamed("origin", "node")
        )

    initial_labels = adjacency.groupBy("origin", "forward").agg(
        F.expr("least(min(node), origin) AS label"),
        F.expr("coalesce(min(nullif(node, origin)), origin) AS jump"),
    )
    return _iterate_until_convergence(
        initial_labels.withColumnRenamed("origin", "node"), update_labels
    )


def _iterate_until_convergence(
    initial_labels: DataFrame, update_labels: Callable[[Staged], DataFrame]
) -> Staged:
    """Apply ``update_labels`` until no ``label`` is smaller than its previous value, ``former``."""
    labels, iteration = stage(initial_labels), 0
    while labels.metrics.get("lowered", labels.rows):
        iteration += 1
        if iteration % _PASSES_BETWEEN_MEASUREMENTS == 0:
            labels = labels.remeasured()
        labels = stage(
            update_labels(labels), lowered=F.expr("count_if(label < former)")
        )
    return labels
