"""The tree of shared openings of conversations, with what each shared opening would save.

Conversations are sorted by their turns, so that those with a common opening are
neighbours. Two neighbours share a number of first turns; taken from the deepest such
link to the shallowest, each link joins two groups of conversations at the node where
they part. Every task builds the forest of its own stretch. A node is finished there
unless the stretch's first or last conversation passes through it: only those two
paths go on, contracted to one row per turn, and are joined in the same way.
"""

from __future__ import annotations

from collections.abc import Generator, Iterable, Iterator
from dataclasses import dataclass, field
from hashlib import sha256

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventweave.session import cut_lineage

DIGEST = 16  # bytes that stand for one turn in a path
OPEN = "open"  # the conversations that end at a node are listed elsewhere
# Turns and ids held in memory at once, and ids in one piece of a list of conversations.
HELD, PIECE = 400_000, 10_000

NODE, PATH, IDS = 0, 1, 2
COLUMNS = ("kind int, task int, place int, depth long, turn binary, size long, node binary, parent binary, "
           "conv_id long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
           "ends string")
NAMES = [c.split()[0] for c in COLUMNS.split(", ")]


@dataclass(slots=True)
class Figures:
    """What is known so far about one node; ``below`` are rows that still lack this parent's id."""

    convs: int = 0
    least: int | None = None
    children: int = 0
    leaves: int = 0
    saved: int = 0
    ends: str | None = None
    below: list[list] = field(default_factory=list)

    def add(self, other: Figures) -> None:
        self.convs += other.convs
        if other.least is not None:
            self.least = other.least if self.least is None else min(self.least, other.least)
        self.children += other.children
        self.leaves += other.leaves
        self.saved += other.saved
        self.ends = self.ends or other.ends
        if len(self.below) < len(other.below):
            self.below, other.below = other.below, self.below
        self.below += other.below


@dataclass(slots=True)
class Path:
    """A conversation's turns as digests and text sizes, with figures for some of its nodes.

    Nodes of a ``known`` path carry a key, since rows elsewhere refer to them.
    """

    turns: bytes
    sizes: list[int]
    figures: dict[int, Figures]
    known: bool = False
    keys: list[bytes] = field(default_factory=list)

    def key(self, depth: int) -> bytes:
        """A key for the first ``depth`` turns."""
        if not self.keys:
            self.keys.append(b"")
            for at in range(0, len(self.turns), DIGEST):
                self.keys.append(sha256(self.keys[-1] + self.turns[at:at + DIGEST]).digest())
        return self.keys[depth]


def shared(a: Path, b: Path) -> int:
    """How many first turns two paths have in common."""
    most = min(len(a.sizes), len(b.sizes))
    if a.turns[:most * DIGEST] == b.turns[:most * DIGEST]:
        return most
    low, high = 0, most
    while high - low > 1:
        middle = (low + high) // 2
        if a.turns[low * DIGEST:middle * DIGEST] == b.turns[low * DIGEST:middle * DIGEST]:
            low = middle
        else:
            high = middle
    return low


@dataclass(slots=True)
class Group:
    """Neighbouring paths joined so far, seen from their common node at ``depth``."""

    path: Path
    depth: int
    top: Figures
    known: list[Path]
    first: bool = False
    last: bool = False


def forest(paths: list[Path], closed: bool) -> tuple[list[list], list[Path]]:
    """Rows of the finished nodes of sorted paths, and the paths that stay open.

    Unless ``closed``, more paths may come on either side, so the nodes on the first
    and the last path are not finished.
    """
    groups = [Group(p, len(p.sizes), p.figures.pop(len(p.sizes), Figures()), [p] if p.known else []) for p in paths]
    rows: list[list] = []
    left, right = (Path(p.turns, p.sizes, {}, True, p.keys) for p in (paths[0], paths[-1]))
    groups[0].first, groups[-1].last = not closed, not closed

    def rise(g: Group, depth: int) -> None:
        """Finish or put aside the group's nodes below ``depth``."""
        while g.depth > depth:
            top, g.top = g.top, Figures()
            if g.first or g.last:
                keep = left if g.first else right
                for row in top.below:
                    row[7] = keep.key(g.depth)
                top.below = []
                keep.figures[g.depth] = top
            else:
                size = g.path.sizes[g.depth - 1] if g.depth else 0
                saved, leaves = top.saved + (top.convs - 1) * size, top.leaves if top.children else 1
                for row in top.below:
                    row[9] = top.least
                row = [NODE, None, None, g.depth, None, None, g.known[0].key(g.depth) if g.known else None, None,
                       top.least, None, top.convs, top.children, leaves, saved, top.ends]
                rows.append(row)
                g.top = Figures(top.convs, top.least, 1, leaves, saved, None, [row])
            g.depth -= 1
            for path in g.known:
                if g.depth in path.figures:
                    g.top.add(path.figures.pop(g.depth))

    links = [shared(a, b) for a, b in zip(paths, paths[1:])]
    owner = list(range(len(paths)))

    def find(i: int) -> int:
        while owner[i] != i:
            owner[i] = i = owner[owner[i]]
        return i

    for i in sorted(range(len(links)), key=links.__getitem__, reverse=True):
        a, b = find(i), find(i + 1)
        rise(groups[a], links[i])
        rise(groups[b], links[i])
        if len(groups[a].top.below) < len(groups[b].top.below):
            a, b = b, a
        g, other = groups[a], groups[b]
        owner[b] = a
        g.top.add(other.top)
        g.known = g.known + other.known if other.known else g.known
        g.first, g.last = g.first or other.first, g.last or other.last
        groups[b] = None
    rise(groups[find(0)], -1)
    return rows, [] if closed else [left, right] if len(paths) > 1 else [left]


def grow(paths: Iterable[Path], closed: bool) -> Generator[list[list], None, list[Path]]:
    """Rows of finished nodes over any number of sorted paths; returns the paths left open."""
    held, size = [], 0
    for path in paths:
        if size > HELD:
            rows, held = forest(held, False)
            yield rows
            size = 0
        held.append(path)
        size += len(path.sizes) + min(PIECE, path.figures[len(path.sizes)].convs)
    if held:
        rows, held = forest(held, closed)
        yield rows
    return held


def _frame(rows: list[list]) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=NAMES).astype(
        {n: "Int64" for n, t in (c.split() for c in COLUMNS.split(", ")) if t in ("int", "long")})


def _stretch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The forest of one task's sorted conversations."""
    pieces: list[list] = []

    def finish(path: Path, ids: list[int], listed: bool) -> Path:
        """Add what the ids tell about the path's last node; their list goes elsewhere if ``listed``."""
        text, depth = ",".join(map(str, ids)), len(path.sizes)
        path.figures[depth] = Figures(len(ids), ids[0], ends=OPEN if listed else sha256(text.encode()).hexdigest())
        if listed:
            path.known = True
            pieces.append([IDS, *[None] * 5, path.key(depth), None, ids[0], *[None] * 5, text])
        return path

    def distinct() -> Iterator[Path]:
        """One path for each run of equal conversations, or several for a long one.

        The ids of the first, the last and every long run are listed in pieces, since the
        run may go on in another task or not fit into memory.
        """
        path, ids, listed = None, [], True
        for batch in batches:
            for conv, turns, sizes in zip(batch["conv_id"].tolist(), batch["path"], batch["sizes"]):
                same = path is not None and turns == path.turns
                if not same or len(ids) == PIECE:
                    if path:
                        yield finish(path, ids, listed or same)
                        listed = same
                    path, ids = Path(turns, list(sizes), {}), []
                ids.append(conv)
        if path:
            yield finish(path, ids, True)

    growing = grow(distinct(), False)
    while True:
        try:
            rows = next(growing)
        except StopIteration as end:
            left_open = end.value
            break
        yield _frame(rows + pieces)
        pieces.clear()
    task = TaskContext.get().partitionId()
    for place, path in enumerate(left_open):
        rows = []
        for depth in range(len(path.sizes) + 1):
            f = path.figures.get(depth, Figures())
            turn = path.turns[(depth - 1) * DIGEST:depth * DIGEST] if depth else b""
            rows.append([PATH, task, place, depth, turn, path.sizes[depth - 1] if depth else 0, None, None,
                         f.least, None, f.convs, f.children, f.leaves, f.saved, f.ends])
        yield _frame(rows)


def _close(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Join the open paths of all tasks, given turn by turn in order."""
    def paths() -> Iterator[Path]:
        turns, sizes, figures = [], [], {}
        for batch in batches:
            for r in batch.astype(object).where(batch.notna(), None).itertuples(index=False):
                if r.depth == 0 and figures:
                    yield Path(b"".join(turns), sizes[1:], figures, True)
                    turns, sizes, figures = [], [], {}
                turns.append(r.turn)
                sizes.append(r.size)
                figures[r.depth] = Figures(r.n_convs, r.conv_id, r.n_children, r.n_leaves, r.saved_tokens, r.ends)
        if figures:
            yield Path(b"".join(turns), sizes[1:], figures, True)

    for rows in grow(paths(), True):
        yield _frame(rows)


def _digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The digest of each node's list of ids, read piece by piece in order."""
    node, digest = None, None
    for batch in batches:
        for key, ids in zip(batch["node"], batch["ends"]):
            if key != node:
                if digest:
                    yield pd.DataFrame({"node": [node], "listed": [digest.hexdigest()]})
                node, digest = key, sha256()
            else:
                digest.update(b",")
            digest.update(ids.encode())
    if digest:
        yield pd.DataFrame({"node": [node], "listed": [digest.hexdigest()]})


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Each conversation as ``conv_id``, ``path`` (a digest per turn) and ``sizes`` (bytes per text).

    Turns follow each other by ``turn``, null first; equal numbers are put into a fixed
    order. A null role or text counts as empty. ``conversations`` may name ids without
    any turn.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.substring(F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256), 1, 2 * DIGEST)
    said = turns.select("conv_id", F.struct(
        F.col("turn").isNotNull(), "turn", digest.alias("digest"), F.octet_length(text).alias("size")).alias("said"))
    if conversations is not None:
        said = said.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    in_order = F.array_sort(F.collect_list("said"))
    return said.groupBy("conv_id").agg(in_order.alias("said")).select(
        "conv_id", F.unhex(F.array_join("said.digest", "")).alias("path"), F.col("said.size").alias("sizes"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct opening of the conversations, from the empty one down to whole ones.

    ``conv_id`` is the smallest conversation with that opening and ``parent_conv_id`` the
    same for the opening one turn shorter; ``n_convs`` counts the conversations,
    ``n_children`` the different next turns and ``n_leaves`` the openings below that
    nobody continues. ``saved_tokens`` is what the node and all below it would save, in
    bytes of text, if each shared turn were kept once. ``ends_sha256`` digests the ids
    of the conversations that end there, in order. See :func:`conversation_paths` for
    nulls and ties. No conversation gives no row. The digest of one list is worked out
    in one task, which reads it piece by piece.
    """
    grown = cut_lineage(conversation_paths(turns, conversations).repartitionByRange("path", "conv_id")
                        .sortWithinPartitions("path", "conv_id").mapInPandas(_stretch, COLUMNS))
    # A few rows per task, however large the table is.
    edges = grown.where(F.col("kind") == PATH).repartition(1).sortWithinPartitions("task", "place", "depth")
    nodes = cut_lineage(grown.where(F.col("kind") == NODE).union(edges.mapInPandas(_close, COLUMNS)))
    parents = nodes.where("node IS NOT NULL").select(F.col("node").alias("parent"), F.col("conv_id").alias("above"))
    listed = grown.where(F.col("kind") == IDS).select("node", "conv_id", "ends").repartition("node") \
        .sortWithinPartitions("node", "conv_id").mapInPandas(_digests, "node binary, listed string")
    return nodes.join(parents, "parent", "left").join(listed, "node", "left").select(
        "conv_id", "depth", F.coalesce("parent_conv_id", "above").alias("parent_conv_id"), "n_convs", "n_children",
        "n_leaves", "saved_tokens", F.coalesce("listed", "ends", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
