"""Learn a tree of path templates for each host from labelled URLs.

Under each template, numbers and ids in the next path segment become placeholders, and rare segments become the
wildcard `*`. Branches whose rates of unwanted pages do not differ significantly are merged, which pools their labels
at deeper levels: `/{de|fr}/ads/{n}.html`.

A tree is as deep as its labelled paths and unbounded in size, so it is never collected in one place. Instead, path
shapes (distinct normalised paths per host) are assigned to deeper nodes as the tree grows. An oversized node is split
one level at a time by joining with its edges; any other node builds its whole subtree in a single task.
"""

import heapq
import math
from collections import Counter, defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate, groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    col,
    collect_list,
    expr,
    get,
    lit,
    regexp_replace,
    size,
    split,
    struct,
    substr,
    when,
)

from furrow.operators.skew import lookup_join_with_counts, with_group_aggregates
from furrow.sources.workspace import stage, staged_result

WILDCARD = "*"

_NODE_TYPE = "struct<template string, depth bigint, n_labelled bigint, n_unwanted bigint, prior double>"
_HEX_ID_PATTERN = r"(?i)(?<![0-9a-z-])(?=[a-f-]*+\d)[0-9a-f-]{16,}+(?![0-9a-z])"
# Every page row stores its template name, so larger branches are abbreviated to the first and last segment and a count.
_MAX_LISTED_SEGMENTS = 512


@dataclass(frozen=True)
class TemplateRules:
    """Parameters for building and applying a template tree.

    A segment stays literal if it has at least `min_support` labelled URLs, regardless of its host's total. Two branches
    stay separate if their unwanted rates differ and the G statistic of their labels reaches `significance`; the default
    is the 1% level. A template's purity is its unwanted rate, smoothed with `smoothing` pseudo-counts from a prior
    based on its siblings. A template is rejected if its purity is at least `reject_purity`.

    A node with more than `shapes_per_task` path shapes is distributed across tasks, which never changes the result.
    """

    min_support: int = 3
    significance: float = 6.63
    smoothing: float = 2.0
    reject_purity: float = 0.7
    shapes_per_task: int = 20_000

    def __post_init__(self) -> None:
        if self.min_support < 1 or self.smoothing <= 0:
            raise ValueError(
                f"the least support and the smoothing must be positive; got {self}"
            )

    def purity(
        self, n_unwanted: Column | int, n_labelled: Column | int, prior: Column | float
    ) -> Column | float:
        """Return the smoothed rate of unwanted pages."""
        return (n_unwanted + self.smoothing * prior) / (n_labelled + self.smoothing)


class Branch(NamedTuple):
    """A group of sibling path segments and their label counts."""

    segments: list[str]
    n_labelled: int
    n_unwanted: int


class _Node(NamedTuple):
    template: str
    depth: int
    n_labelled: int
    n_unwanted: int
    prior: float


def with_templates(
    rows: DataFrame, labelled: DataFrame, rules: TemplateRules
) -> DataFrame:
    """Add the deepest `template` matching each row's `host` and `path`, and its `purity`; null for unknown hosts.

    The trees are learned from `labelled` (`host`, `path`, `is_unwanted`). Paths are deduplicated per host, and
    conflicting labels resolve to unwanted. Rows with a null label are ignored.
    """
    with_segments = rows.withColumn("segments", _path_segments(col("path")))
    with_nodes = lookup_join_with_counts(
        with_segments,
        _find_deepest_nodes(with_segments, labelled, rules),
        ["host", "segments"],
        "left",
    )
    node = col("node")
    purity = rules.purity(node.n_unwanted, node.n_labelled, node.prior)
    return with_nodes.select(*rows.columns, "node.template", purity.alias("purity"))


def merge_similar_branches(
    branches: Sequence[Branch], significance: float
) -> list[Branch]:
    """Sort branches by unwanted rate and merge the most similar neighbours until all differ significantly (G-test)."""
    ordered = [
        _combine_branches(list(group))
        for _, group in groupby(
            sorted(branches, key=_unwanted_rate), key=_unwanted_rate
        )
    ]
    cum_labelled = [0, *accumulate(branch.n_labelled for branch in ordered)]
    cum_unwanted = [0, *accumulate(branch.n_unwanted for branch in ordered)]
    end_by_start = {start: start + 1 for start in range(len(ordered))}
    start_by_end = {end: start for start, end in end_by_start.items()}

    def log_likelihood(start: int, end: int) -> float:
        return _log_likelihood(
            cum_labelled[end] - cum_labelled[start],
            cum_unwanted[end] - cum_unwanted[start],
        )

    def run_g_test(boundary: int) -> tuple[float, int, int, int]:
        start = start_by_end[boundary]
        end = end_by_start[boundary]
        return (
            2
            * (
                log_likelihood(start, boundary)
                + log_likelihood(boundary, end)
                - log_likelihood(start, end)
            ),
            start,
            boundary,
            end,
        )

    merge_heap = sorted(map(run_g_test, range(1, len(ordered))))
    while merge_heap and merge_heap[0][0] < significance:
        _, start, boundary, end = heapq.heappop(merge_heap)
        if (start_by_end.get(boundary), end_by_start.get(boundary)) == (start, end):
            del start_by_end[boundary], end_by_start[boundary]
            start_by_end[end], end_by_start[start] = start, end
            for neighbour in {start, end} - {0, len(ordered)}:
                heapq.heappush(merge_heap, run_g_test(neighbour))
    return [
        _combine_branches(ordered[start:end]) for start, end in end_by_start.items()
    ]


def _path_segments(path: Column) -> Column:
    normalised = regexp_replace(
        regexp_replace(path, _HEX_ID_PATTERN, "{id}"), r"\d+", "{n}"
    )
    return split(substr(normalised, lit(2)), "/")


@staged_result
def _find_deepest_nodes(
    rows: DataFrame, labelled: DataFrame, rules: TemplateRules
) -> DataFrame:
    """Return the deepest `node` and the count `n_rows` for each (`host`, `segments`) in `rows` with a known host."""

    def grow_subtree(shapes: pa.Table) -> pa.Table:
        return _grow_subtree(shapes, rules)

    columns = ["host", "segments", "n_pages", "node"]
    is_oversized = col("n_shapes") > rules.shapes_per_task
    can_descend = col("node_key").isNotNull() & (size("segments") > col("node.depth"))
    levels = [_init_root_nodes(rows, labelled)]
    while not (oversized := levels[-1].filter(can_descend & is_oversized)).isEmpty():
        levels.append(_descend_one_level(oversized, rules))
    shapes = reduce(DataFrame.unionByName, levels)
    subtrees = shapes.filter(can_descend & ~is_oversized).groupBy("node_key")
    subtree_assignments = subtrees.applyInArrow(
        grow_subtree,
        f"host string, segments array<string>, n_pages bigint, node {_NODE_TYPE}",
    )
    assignments = subtree_assignments.unionByName(
        shapes.filter(~can_descend).select(*columns)
    )
    return assignments.filter("n_pages > 0").withColumnRenamed("n_pages", "n_rows")


@staged_result
def _init_root_nodes(rows: DataFrame, labelled: DataFrame) -> DataFrame:
    """Return the shapes (`host`, `segments`) of labelled hosts, with their page and label counts.

    Each shape is assigned to its host's root `node`, which has a unique `node_key` and contains `n_shapes` shapes.
    """
    paths = (
        labelled.filter("is_unwanted IS NOT NULL")
        .groupBy("host", "path")
        .agg(expr("max(is_unwanted) AS is_bad"))
    )
    labels = paths.select(
        "host", _path_segments(col("path")).alias("segments"), "is_bad"
    )
    labels_and_pages = labels.unionByName(
        rows.select("host", "segments"), allowMissingColumns=True
    )
    counts = (
        "count_if(is_bad IS NULL) AS n_pages",
        "count(is_bad) AS n_labelled",
        "count_if(is_bad) AS n_unwanted",
    )
    shapes = stage(labels_and_pages.groupBy("host", "segments").agg(*map(expr, counts)))
    (prior,) = shapes.selectExpr(
        "nvl(try_divide(sum(n_unwanted), sum(n_labelled)), 0)"
    ).first()
    root = struct(
        lit(""), lit(0), F.sum("n_labelled"), F.sum("n_unwanted"), lit(prior)
    ).cast(_NODE_TYPE)
    with_roots = with_group_aggregates(
        shapes, ["host"], node=root, n_shapes=F.count("*")
    )
    return with_roots.filter("node.n_labelled > 0").withColumn("node_key", col("host"))


@staged_result
def _descend_one_level(shapes: DataFrame, rules: TemplateRules) -> DataFrame:
    """Assign each shape to the child matching its next segment, or else keep its node and set `node_key` to null."""

    def split_node(groups: pa.Table) -> pa.Table:
        return _split_node(groups, rules)

    totals = F.sum("n_labelled").alias("n_labelled"), F.sum("n_unwanted").alias(
        "n_unwanted"
    )
    with_next_segment = shapes.withColumn(
        "segment", get("segments", col("node.depth").cast("int"))
    )
    with_support = with_group_aggregates(
        with_next_segment, ["node_key", "segment"], support=F.sum("n_labelled")
    )
    edge = when(col("support") >= rules.min_support, col("segment")).otherwise(WILDCARD)
    with_edges = stage(with_support.withColumn("segment", edge))
    edges = with_edges.groupBy("node_key", "node", "segment").agg(
        F.count("*").alias("n_shapes"), *totals
    )
    edges = stage(
        edges.withColumn("share", expr("nvl(try_divide(n_unwanted, n_labelled), -1)"))
    )

    # Edges with equal unwanted rates always merge, so pre-aggregate to send the node's task one row per distinct rate.
    listed_segments = collect_list(
        when(col("n_edges") <= _MAX_LISTED_SEGMENTS, col("segment"))
    )
    name_segments = array_union(
        listed_segments, array(F.min("segment"), F.max("segment"))
    )
    child_schema = f"child_key string, child {_NODE_TYPE}, child_shapes bigint"
    children = (
        with_group_aggregates(edges, ["node_key", "share"], n_edges=F.count("*"))
        .groupBy("node_key", "node", "share", "n_edges")
        .agg(
            name_segments.alias("segments"), F.sum("n_shapes").alias("n_rows"), *totals
        )
        .groupBy("node_key")
        .applyInArrow(
            split_node, f"node_key string, share double, n_rows bigint, {child_schema}"
        )
    )
    edge_rates = edges.selectExpr("node_key", "segment", "share", "n_shapes AS n_rows")
    with_rates = lookup_join_with_counts(
        with_edges, edge_rates, ["node_key", "segment"]
    ).drop("n_rows")
    with_children = lookup_join_with_counts(
        with_rates, children, ["node_key", "share"]
    ).drop("node_key", "node", "n_shapes")
    renamed = with_children.withColumnsRenamed(
        {"child_key": "node_key", "child": "node", "child_shapes": "n_shapes"}
    )
    return renamed.select(*shapes.columns)


def _split_node(groups: pa.Table, rules: TemplateRules) -> pa.Table:
    """Assign a child node to each group of edges with the same unwanted rate. Unlabelled groups keep the parent."""
    parent = _Node(**groups["node"][0].as_py())
    rows = groups.drop_columns("node").to_pylist()
    branches = [
        Branch(row["segments"], row["n_labelled"], row["n_unwanted"])
        for row in rows
        if row["n_labelled"]
    ]
    merged = merge_similar_branches(branches, rules.significance)
    index_by_segment = {
        segment: index
        for index, branch in enumerate(merged)
        for segment in branch.segments
    }
    branch_indices = [index_by_segment.get(row["segments"][0]) for row in rows]
    n_edges = Counter()
    n_shapes = Counter()
    for index, row in zip(branch_indices, rows, strict=True):
        n_edges[index] += row["n_edges"]
        n_shapes[index] += row["n_rows"]
    keys = {
        index: f"{rows[0]['node_key']}/{branch.segments[0]}"
        for index, branch in enumerate(merged)
    }
    nodes = {
        index: _build_child_node(parent, branch, n_edges[index], rules)
        for index, branch in enumerate(merged)
    }
    return (
        groups.select(["node_key", "share", "n_rows"])
        .append_column(
            "child_key", pa.array(map(keys.get, branch_indices), pa.string())
        )
        .append_column(
            "child",
            pa.array(
                [nodes.get(index, parent) for index in branch_indices],
                groups["node"].type,
            ),
        )
        .append_column(
            "child_shapes", pa.array([n_shapes[index] for index in branch_indices])
        )
    )


def _grow_subtree(shapes: pa.Table, rules: TemplateRules) -> pa.Table:
    """Build one node's subtree in memory and assign each of its shapes to the deepest matching node."""
    rows = shapes.select(["segments", "n_labelled", "n_unwanted"]).to_pylist()

    def count_labels(members: list[dict]) -> tuple[int, int]:
        return sum(row["n_labelled"] for row in members), sum(
            row["n_unwanted"] for row in members
        )

    stack = [(_Node(**shapes["node"][0].as_py()), rows)]
    while stack:
        node, members = stack.pop()
        by_segment, by_edge = defaultdict(list), defaultdict(list)
        for row in members:
            row["node"] = node
            if len(row["segments"]) > node.depth:
                by_segment[row["segments"][node.depth]].append(row)
        for segment, group in by_segment.items():
            by_edge[
                segment if count_labels(group)[0] >= rules.min_support else WILDCARD
            ] += group
        branches = (
            Branch([edge], *count_labels(group)) for edge, group in by_edge.items()
        )
        for branch in merge_similar_branches(
            [branch for branch in branches if branch.n_labelled], rules.significance
        ):
            child_rows = [row for edge in branch.segments for row in by_edge[edge]]
            stack.append(
                (
                    _build_child_node(node, branch, len(branch.segments), rules),
                    child_rows,
                )
            )
    nodes = pa.array([row["node"] for row in rows], shapes["node"].type)
    return shapes.select(["host", "segments", "n_pages"]).append_column("node", nodes)


def _build_child_node(
    parent: _Node, branch: Branch, n_segments: int, rules: TemplateRules
) -> _Node:
    if n_segments > _MAX_LISTED_SEGMENTS:
        name = f"{{{branch.segments[0]}|...{n_segments - 2} more...|{branch.segments[-1]}}}"
    else:
        name = (
            branch.segments[0]
            if n_segments == 1
            else f"{{{'|'.join(branch.segments)}}}"
        )
    # Derive the prior from siblings only, to avoid counting the branch's own labels again at every level.
    prior = rules.purity(
        parent.n_unwanted - branch.n_unwanted,
        parent.n_labelled - branch.n_labelled,
        parent.prior,
    )
    return _Node(
        f"{parent.template}/{name}",
        parent.depth + 1,
        branch.n_labelled,
        branch.n_unwanted,
        prior,
    )


def _unwanted_rate(branch: Branch) -> float:
    return branch.n_unwanted / branch.n_labelled


def _combine_branches(branches: Sequence[Branch]) -> Branch:
    segment_lists, labelled_counts, unwanted_counts = zip(*branches, strict=True)
    return Branch(
        sorted(segment for segments in segment_lists for segment in segments),
        sum(labelled_counts),
        sum(unwanted_counts),
    )


def _log_likelihood(n_labelled: int, n_unwanted: int) -> float:
    return sum(
        count * math.log(count / n_labelled)
        for count in (n_unwanted, n_labelled - n_unwanted)
        if count
    )
