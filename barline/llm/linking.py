"""Links between similar sets within groups, and the components that links form."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barline.llm.storage import Steps

# Members of one group that are compared with each other in one task.
BLOCK = 128


def whole_groups(batches: Iterator[pa.RecordBatch], rows: int = 4096) -> Iterator[pa.Table]:
    """Regroup sorted batches such that rows with the same first column stay together."""
    rest: list[pa.RecordBatch] = []
    for batch in batches:
        for part in (batch.slice(i, rows) for i in range(0, batch.num_rows, rows)):
            key = part.column(0).to_numpy()
            cut = int(np.searchsorted(key, key[-1]))
            if not cut and rest and rest[0].column(0)[0].as_py() != key[0]:
                yield pa.Table.from_batches(rest)
                rest = []
            if cut:
                yield pa.Table.from_batches([*rest, part.slice(0, cut)])
                rest = []
            rest.append(part.slice(cut))
    if rest:
        yield pa.Table.from_batches(rest)


def _lowest_common(sets: np.ndarray, size: np.ndarray, own: np.ndarray, place: np.ndarray,
                   lowest: int) -> tuple[np.ndarray, np.ndarray]:
    """Per row of ``sets``, how many of the smallest values of its union with ``own`` lie in both, and of how many.

    The rows of ``sets`` and ``own`` ascend; ``place`` is a buffer of -1 for every value.
    """
    place[own] = np.arange(len(own))
    at = place[sets]
    place[own] = -1
    both = at >= 0
    seen = np.cumsum(both, axis=1)
    # Values before a common one: those of either set, less the common ones counted twice.
    before = at + np.arange(sets.shape[1]) - (seen - 1)
    return (both & (before < lowest)).sum(1), np.minimum(size + len(own) - seen[:, -1], lowest)


def spanning_links(values: np.ndarray, bounds: np.ndarray, percent: int,
                   lowest: int | None = None, side: np.ndarray | None = None) -> list[tuple[int, int]]:
    """Enough links between similar sets to connect all that links connect.

    Set ``i`` is ``values[bounds[i]:bounds[i + 1]]``, without repeats.  Two sets
    are linked if ``100 * intersection >= percent * union``.  Intersections are
    counted through inverted lists, so all earlier sets are compared at once.

    With ``lowest``, each set is the ``lowest`` smallest values of a larger one, in
    ascending order, and only the ``lowest`` smallest values of a union count: an
    estimate for the larger sets that holds for unequal sizes too.

    With ``side``, sets of one side are also compared among themselves elsewhere, so
    only links between the sides are returned, and none that those make needless.
    """
    size = np.diff(bounds)
    count = len(size)
    if count == 2:
        held = np.unique(values, return_counts=True)[1][:lowest]
        common = np.count_nonzero(held == 2)
        return [(0, 1)] if common and 100 * common >= percent * len(held) else []
    _, code, times = np.unique(values, return_inverse=True, return_counts=True)
    holder = np.repeat(np.arange(count), size)[np.argsort(code, kind="stable")]
    start = np.cumsum(times) - times
    root = np.arange(count)
    links = []
    if lowest:
        # Shorter sets are filled up with a code that no set holds.
        sets = np.full((count, size.max()), len(times))
        sets[np.arange(size.max()) < size[:, None]] = code
        place = np.full(len(times) + 1, -1)
    for i in range(1, count):
        own = code[bounds[i]:bounds[i + 1]]
        if lowest:
            common, union = _lowest_common(sets[:i], size[:i], own, place, lowest)
        else:
            n = times[own]
            at = np.arange(n.sum()) + np.repeat(start[own] - np.cumsum(n) + n, n)
            common = np.bincount(holder[at], minlength=count)[:i]
            union = size[i] + size[:i] - common
        hits = np.flatnonzero((common > 0) & (100 * common >= percent * union))
        if side is not None:
            hits = hits[np.argsort(side[hits] != side[i], kind="stable")]
        roots, first = np.unique(root[hits], return_index=True)
        links += [(int(hits[k]), i) for k in first if side is None or side[hits[k]] != side[i]]
        root[np.isin(root, roots)] = i
        root[i] = i
    return links


def link_within(members: DataFrame, group: str, sets: DataFrame, values: str, percent: int, block: int = BLOCK,
                lowest: int | None = None) -> DataFrame:
    """Spanning links (a, b) between the similar members of every group.

    ``members`` has ``doc_id`` and ``group``; ``sets`` has, for each ``doc_id``, a
    binary column ``values`` of distinct unsigned 64-bit numbers; ``lowest`` is that
    of ``spanning_links``.  A large group is cut into blocks, and every two blocks
    meet in a task of their own, so no task holds more than two blocks and no pair of
    the group is left out.  Sets are moved only once members are dealt to blocks.
    """
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches):
            table = table.combine_chunks()
            key, doc = table.column(0).to_numpy(), table.column(1).to_numpy()
            sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in table.column(2)]
            own = table.column(3).to_numpy()
            new = np.append(np.flatnonzero(np.append(True, key[1:] != key[:-1])), len(key))
            found = []
            for a, b in zip(new[:-1], new[1:]):
                if b - a > 1:
                    bounds = np.cumsum([0, *map(len, sets[a:b])])
                    side = own[a:b] if (own[a:b] != own[a]).any() else None
                    found += [(doc[a + x], doc[a + y]) for x, y in
                              spanning_links(np.concatenate(sets[a:b]), bounds, percent, lowest, side)]
            first, second = zip(*found) if found else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(first, pa.int64()), pa.array(second, pa.int64())], ["a", "b"])

    return (block_pairs(members, group, None, block).select("cell", "doc_id", "own")
            .join(sets.select("doc_id", values), "doc_id").select("cell", "doc_id", values, "own")
            .repartition("cell").sortWithinPartitions("cell", "doc_id")
            .mapInArrow(link, "a long, b long").where("a != b"))


def block_pairs(members: DataFrame, group: str, values: str | None, block: int) -> DataFrame:
    """Send the members of each group to cells that each hold two of its blocks.

    Returns ``cell``, ``doc_id``, ``values`` (if named), the member's ``own`` block and the
    ``other`` one of the cell.  Groups with one member are left out.
    """
    sizes = (members.groupBy(group).agg(F.count("*").alias("size")).where("size > 1")
             .select(group, F.ceil(F.col("size") / block).alias("blocks")))
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks"))
    values = [values] if values else []
    return (members.join(sizes, group)
            .select("doc_id", group, *values, own.alias("own"),
                    F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
            .select(F.xxhash64(group, F.least("own", "other"), F.greatest("own", "other")).alias("cell"), "doc_id",
                    *values, "own", "other"))


def components(links: DataFrame, steps: Steps, name: str) -> DataFrame:
    """The smallest id reachable from each linked id: columns ``id`` and ``component``.

    Alternates two steps: every node's larger neighbours, then its smaller ones,
    are linked to the smallest neighbour instead.  The links end as stars around
    the smallest ids after a number of rounds that grows with the logarithm of
    the component's size.  Links stay in tables; only their count and checksum
    reach the driver.
    """
    links = links.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).where("high > low").distinct()
    links = steps.write(links, f"{name}_0")
    mark, step = None, 0
    while True:
        both = links.unionAll(links.select(F.col("low").alias("high"), F.col("high").alias("low"))).toDF("node", "near")
        least = both.groupBy("node").agg(F.min("near").alias("least")).select("node", F.least("node", "least").alias("least"))
        large = (both.join(least, "node").where("near > node").select(F.col("near").alias("high"), F.col("least").alias("low"))
                 .distinct())
        lowest = large.groupBy("high").agg(F.min("low").alias("least"))
        small = (large.join(lowest, "high")
                 .select(F.explode(F.array(F.struct("high", F.col("least").alias("low")),
                                           F.struct(F.col("low").alias("high"), F.col("least").alias("low")))).alias("x"))
                 .select("x.*").where("high > low").distinct())
        step += 1
        links = steps.write(small, f"{name}_{step}")
        steps.drop(f"{name}_{step - 1}")
        now = tuple(links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first())
        if now == mark:
            break
        mark = now
    return links.select(F.col("high").alias("id"), F.col("low").alias("component")).unionAll(
        links.select(F.col("low").alias("id"), F.col("low").alias("component")).distinct())
