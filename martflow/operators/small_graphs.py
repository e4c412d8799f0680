"""``mapInArrow`` functions that traverse graphs already known to fit in one task."""

import sys
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import compress, islice

import pyarrow as pa
from pyspark import cloudpickle

Batches = Iterable[pa.RecordBatch]

LONG, TEXT = pa.int64(), pa.string()
ROWS_PER_BATCH = 10_000

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def longest_paths(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Map ``(graph, nodes, parents, weights)`` to longest paths ``(graph, node, depth, length)``."""

    def traverse(
        graph: int, nodes: list[str], parents: list[list[str]], weights: list[int]
    ):
        children = _build_children_map(nodes, parents)
        weight = dict(zip(nodes, weights))
        depth = dict.fromkeys(nodes, 0)
        length = dict(weight)
        in_degree = dict.fromkeys(nodes, 0)
        for node in weight:
            for child in children[node]:
                in_degree[child] += 1
        queue = [node for node in weight if not in_degree[node]]
        for node in queue:
            for child in children[node]:
                depth[child] = max(depth[child], depth[node] + 1)
                length[child] = max(length[child], length[node] + weight[child])
                in_degree[child] -= 1
                if not in_degree[child]:
                    queue.append(child)
        for node in weight:
            yield graph, node, *(
                (None, None) if in_degree[node] else (depth[node], length[node])
            )

    rows = (row for graph in _iter_rows(batches) for row in traverse(*graph))
    return _iter_batches(rows, graph=LONG, node=TEXT, depth=LONG, length=LONG)


def descendants(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Run a breadth-first search per origin in each ``(graph, nodes, parents, is_origin, flags)``."""

    def traverse(
        graph: int, nodes: list[str], parents: list[list[str]], is_origin, flags
    ):
        children = _build_children_map(nodes, parents)
        flag = dict(zip(nodes, flags))
        for origin in set(compress(nodes, is_origin)):
            hops, queue = {origin: 0}, [origin]
            for node in queue:
                for child in children[node]:
                    if child not in hops:
                        hops[child] = hops[node] + 1
                        queue.append(child)
                        yield graph, origin, child, hops[child], flag[child]

    rows = (row for graph in _iter_rows(batches) for row in traverse(*graph))
    return _iter_batches(
        rows, graph=LONG, origin=TEXT, node=TEXT, hops=LONG, flag=pa.bool_()
    )


def _build_children_map(
    nodes: list[str], parents: list[list[str]]
) -> dict[str, list[str]]:
    children = defaultdict(list)
    for node, node_parents in zip(nodes, parents):
        for parent in node_parents:
            children[parent].append(node)
    return children


def _iter_rows(batches: Batches) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _iter_batches(
    rows: Iterator[tuple], **types: pa.DataType
) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(rows, ROWS_PER_BATCH)):
        yield pa.record_batch(
            [list(column) for column in zip(*chunk)], schema=pa.schema(types)
        )
