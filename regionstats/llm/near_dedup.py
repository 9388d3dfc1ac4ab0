"""Near-duplicate documents by an LSH forest over MinHash signatures.

A document is the set of its five-word shingles. Each tree of the forest sorts
all documents by a signature of its own. Documents that share a long prefix
there are likely to be similar, so neighbours in the order become candidates.
The depth adapts to the region: where few documents share the shortest prefix,
all of them are compared; where many do, only those that share a longer one,
and neighbours keep the parts of the region connected.

Some regions are crowded even at full depth. Those that share sets are taken as
one, so that each set is treated once. What neighbours leave apart is compared
with the majority of the region, the shingles that more than half of its sets
have. Two sets that differ from it in different places are as far from each other
as both distances add up to, so one set, the nearest to the majority, links all of
those that are close enough. Any other link joins sets that share a number of
differences. The rarest are looked at first, and a set alone with its differences
is done. The others form regions of at most half the
size, treated the same way until one task can compare all sets of a region.
All links are found like this without comparing all pairs.

Candidates are confirmed on their full shingle sets. Equal sets are one node,
however many documents have them. Of the remaining candidates, each document's
strongest is confirmed first; the others matter only where they would join
documents that aren't connected yet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regionstats.llm.arrays import U64, chunks, counted, mix, packed, unpacked, word_hashes
from regionstats.llm.components import block_roots, connected_components
from regionstats.llm.hash_tables import HELD_KEYS, Partials, build_table, merged
from regionstats.sources.store import materialize, release

#: Words of a shingle.
SHINGLE = 5
#: Trees of the forest, hashes that order a tree, and hashes that candidates share at least.
TREES, DEPTH, SHALLOW = 20, 6, 4
#: Documents of a region that are all compared with each other.
REGION = 8
#: Sets of a crowded region that one task compares with each other at once.
CROWD = 64
#: Shingles that such a comparison looks at together.
COLUMNS = 4096
_DRAW = np.random.default_rng(5)
_FACTORS = _DRAW.integers(0, 2**63, TREES * DEPTH, dtype=np.int64).astype(U64) * U64(2) + U64(1)
_STEPS = _DRAW.integers(0, 2**63, SHINGLE, dtype=np.int64).astype(U64) * U64(2) + U64(1)


def shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of each text's distinct shingles, and where each text's begin.

    A text of fewer than five words has one shingle, all its words; a text
    without words has none.
    """
    words, at = word_hashes(texts)
    sizes = np.diff(at)
    runs = np.zeros(max(0, len(words) - SHINGLE + 1), U64)
    for k in range(SHINGLE):
        runs += words[k : k + len(runs)] * _STEPS[k]
    runs = mix(runs)
    parts = []
    for start, size in zip(at[:-1].tolist(), sizes.tolist(), strict=True):
        if size >= SHINGLE:
            parts.append(np.unique(runs[start : start + size - SHINGLE + 1]))
        else:
            whole = (words[start : start + size] * _STEPS[:size]).sum(dtype=U64) + U64(size)
            parts.append(mix(np.array([whole] if size else [], U64)))
    return np.concatenate(parts), np.concatenate(([0], np.cumsum([len(p) for p in parts])))


def signatures(docs: DataFrame) -> DataFrame:
    """``id, n_shingles, low, high, trees`` for rows of ``id, text``.

    ``low`` and ``high`` are sums over the set and tell sets apart; ``trees``
    holds the smallest hash of the set for every function of the forest.
    """

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            hashes, at = shingles(batch.column("text"))
            sizes = np.diff(at)
            filled = np.flatnonzero(sizes)
            smallest = np.zeros((len(sizes), TREES * DEPTH), np.uint32)
            totals = np.zeros((2, len(sizes)), U64)
            if len(filled):
                starts = at[:-1][filled]
                for k, factor in enumerate(_FACTORS):
                    smallest[filled, k] = np.minimum.reduceat(hashes * factor, starts) >> U64(32)
                totals[0, filled] = np.add.reduceat(mix(hashes), starts)
                totals[1, filled] = np.add.reduceat(mix(hashes + U64(1)), starts)
            width = smallest.shape[1] * 4
            trees = pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer((np.arange(len(sizes) + 1) * width).astype(np.int32)), pa.py_buffer(smallest.tobytes())])
            yield pa.record_batch({"id": batch.column("id"), "n_shingles": sizes, "low": totals[0].view(np.int64), "high": totals[1].view(np.int64), "trees": trees})

    return docs.mapInArrow(sign, "id long, n_shingles long, low long, high long, trees binary")


def _ordered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each document and tree, with the tree's hashes two to a column."""
    for batch in batches:
        for part in (batch.slice(i, 2000) for i in range(0, batch.num_rows, 2000)):
            hashes = np.array([np.frombuffer(x.as_py(), np.uint32) for x in part.column("trees")]).reshape(-1, 2)
            keys = (hashes[:, 0].astype(U64) << U64(32) | hashes[:, 1]).view(np.int64).reshape(-1, DEPTH // 2)
            columns = {f"key{k}": keys[:, k] for k in range(DEPTH // 2)}
            repeated = {c: np.repeat(part.column(c).to_numpy(), TREES) for c in ("id", "n_shingles")}
            yield pa.record_batch({"tree": np.tile(np.arange(TREES, dtype=np.int32), part.num_rows), **columns, **repeated})


def region_pairs(prefixes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the candidates among sorted rows.

    ``prefixes[d]`` tells for each row but the first whether it shares its
    first ``SHALLOW + d`` hashes with the row before.
    """
    rows = prefixes.shape[1] + 1
    region, settled = np.zeros(rows, np.int64), np.zeros(rows, bool)
    for depth, shared in enumerate(prefixes):
        number = np.concatenate(([0], np.cumsum(~shared)))
        small = np.bincount(number)[number] <= REGION
        new = small & ~settled
        region[new] = number[new] * len(prefixes) + depth + 1
        settled |= small
    left, right = [np.flatnonzero(prefixes[0])], [np.flatnonzero(prefixes[0]) + 1]
    for step in range(2, REGION):
        same = np.flatnonzero((region[step:] == region[:-step]) & settled[step:])
        left.append(same)
        right.append(same + step)
    return np.concatenate(left), np.concatenate(right)


def _candidates(percent: int):
    """Turn sorted rows of trees into pairs of ids whose sizes allow the similarity."""

    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            if last is not None:
                batch = pa.Table.from_batches([last, batch]).combine_chunks().to_batches()[0]
            last = batch.slice(max(0, batch.num_rows - REGION))
            if batch.num_rows < 2:
                continue
            keys = [batch.column(f"key{k}").to_numpy().view(U64) for k in range(DEPTH // 2)]
            hashes = [half for key in keys for half in (key >> U64(32), key & U64(0xFFFFFFFF))]
            shared = batch.column("tree").to_numpy()[1:] == batch.column("tree").to_numpy()[:-1]
            prefixes = []
            for depth, column in enumerate(hashes, 1):
                shared = shared & (column[1:] == column[:-1])
                if depth >= SHALLOW:
                    prefixes.append(shared)
            left, right = region_pairs(np.array(prefixes))
            ids, sizes = batch.column("id").to_numpy(), batch.column("n_shingles").to_numpy()
            a, b = np.minimum(ids[left], ids[right]), np.maximum(ids[left], ids[right])
            fits = (100 * np.minimum(sizes[left], sizes[right]) >= percent * np.maximum(sizes[left], sizes[right])) & (a != b)
            yield pa.record_batch({"a": a[fits], "b": b[fits]})

    return pair


def _sets(docs: DataFrame, ids: DataFrame, rows: int) -> DataFrame:
    """``id, shingles`` of the documents whose ids are in ``ids``, without shuffling any text.

    The ids lie as a table of hashes in the shared folder, which workers map.
    """
    ranges = 1 + rows // 5_000_000

    def hold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = Partials(ranges)
        for batch in batches:
            yield from held.add(*counted(mix(batch.column("id").to_numpy())))
        yield from held.rest()

    wanted = build_table(ids.mapInArrow(hold, Partials.schema), "candidate-ids", ranges, lambda table: ({"keys": merged(table)[0]}, {}))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, which = np.unique(mix(batch.column("id").to_numpy()), return_inverse=True)
            for part in chunks(iter([batch.filter(pa.array((wanted.find(keys) >= 0)[which]))]), "text"):
                hashes, at = shingles(part.column("text"))
                sets = [packed(hashes[i:j]) for i, j in zip(at[:-1].tolist(), at[1:].tolist(), strict=True)]
                yield pa.record_batch({"id": part.column("id"), "shingles": pa.array(sets, pa.binary())})

    return materialize(docs.mapInArrow(read, "id long, shingles binary"), "candidate-sets")[0]


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` (``a, b``) whose full sets are similar enough."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            similar = []
            for one, other in zip(batch.column("one"), batch.column("other"), strict=True):
                x, y = unpacked(one.as_py()), unpacked(other.as_py())
                both = len(np.intersect1d(x, y, assume_unique=True))
                similar.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(similar, pa.bool_()))

    first = sets.select(F.col("id").alias("a"), F.col("shingles").alias("one"))
    second = sets.select(F.col("id").alias("b"), F.col("shingles").alias("other"))
    return pairs.join(first, "a").join(second, "b").select("a", "b", "one", "other").mapInArrow(compare, "a long, b long")


def common_sizes(sets: list[np.ndarray]) -> np.ndarray:
    """How many values each two of these sets have in common, as a square table."""
    rows = np.repeat(np.arange(len(sets)), [len(own) for own in sets])
    _, which, holders = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    several = holders > 1
    rows, columns = rows[several[which]], (np.cumsum(several) - 1)[which[several[which]]]
    both = np.zeros((len(sets), len(sets)), np.int64)
    for start in range(0, int(several.sum()), COLUMNS):
        inside = (columns >= start) & (columns < start + COLUMNS)
        has = np.zeros((len(sets), COLUMNS), np.float32)
        has[rows[inside], columns[inside] - start] = 1
        both += (has @ has.T).astype(np.int64)
    np.fill_diagonal(both, [len(own) for own in sets])
    return both


def _region_links(percent: int):
    """Compare all sets of a small region; its links come as one for each set that they lead to a smaller id."""

    def link(table: pa.Table) -> pa.Table:
        ids, roots = table["id"].to_numpy(), table["root"].to_numpy()
        sets = [unpacked(own.as_py()) for own in table["shingles"]]
        both, sizes = common_sizes(sets), np.array([len(own) for own in sets])
        similar = (100 * both >= percent * (sizes[:, None] + sizes - both)) & (roots[:, None] != roots)
        one, other = np.nonzero(np.triu(similar))
        node, root = block_roots(ids[one], ids[other])
        return pa.table({"a": root, "b": node})

    return link


def _region_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many sets have each shingle, for each region: one row for a region now and then, with packed keys and counts."""
    held: dict[int, tuple[int, list[np.ndarray]]] = {}
    size = 0

    def rows() -> Iterator[pa.RecordBatch]:
        for region, (n, sets) in held.items():
            keys, counts = counted(np.concatenate(sets))
            yield pa.record_batch({"region": [region], "n": [n], "keys": [packed(keys)], "counts": [packed(counts)]})

    for batch in batches:
        for region, n, own in zip(*(batch.column(c) for c in ("region", "n", "shingles")), strict=True):
            values = unpacked(own.as_py())
            held.setdefault(region.as_py(), (n.as_py(), []))[1].append(values)
            size += len(values)
            if size >= HELD_KEYS:
                yield from rows()
                held, size = {}, 0
    yield from rows()


def _majority(table: pa.Table) -> pa.Table:
    """The shingles that more than half of a region's sets have."""
    keys, counts = merged(table)
    most = keys[2 * counts > table["n"][0].as_py()].view(np.int64)
    return pa.table({"region": table["region"].slice(0, 1), "majority": pa.array([most], pa.list_(pa.int64()))})


def _differences(percent: int):
    """Compare each set with its region's majority: where they differ, and by how much that is too far.

    Two sets are similar enough when ``(100 + percent) * differences`` is at most
    ``(100 - percent) * both sizes``. ``excess`` is one set's part in that, so sets
    of one region whose excesses add up to 0 or less are always linked. What only
    the set has comes before what only the majority has. ``least`` differences at
    least are shared by any set that is similar but not linked like this: such a
    set has as many of its own, and a size that the similarity allows.
    """
    more, less = 100 + percent, 100 - percent

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            excess, least, apart = [], [], []
            for own, most in zip(batch.column("shingles"), batch.column("majority"), strict=True):
                x = unpacked(own.as_py())
                y = most.values.to_numpy().view(U64) if most.is_valid else np.zeros(0, U64)
                apart.append(np.concatenate((np.setdiff1d(x, y, assume_unique=True), np.setdiff1d(y, x, assume_unique=True))).view(np.int64))
                excess.append(more * len(apart[-1]) - less * len(x))
                least.append(max(1, -((less * len(x) * (percent + 100) // percent - more * len(apart[-1])) // more)))
            columns = {"excess": pa.array(excess, pa.int64()), "least": pa.array(least, pa.int64()), "apart": pa.array(apart, pa.list_(pa.int64()))}
            yield pa.record_batch({"region": batch.column("region"), "id": batch.column("id"), **columns})

    return compare


def _value_keys(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """An even hash of region and value for each of a batch's differences (``apart``), and the row that has it."""
    lists = batch.column("apart")
    rows = np.repeat(np.arange(batch.num_rows), lists.value_lengths().to_numpy())
    regions = mix(batch.column("region").to_numpy().view(U64))
    return mix(lists.flatten().to_numpy().view(U64) ^ regions[rows]) & ~U64(1), rows


def _sharing(compared: DataFrame, *also: str) -> DataFrame:
    """``region, id``: the sets of each region that share one of their rarest differences, as regions of their own.

    All sets order differences by how many sets have them, so two sets that share
    enough have one in common among the first ``firsts`` of both. Sets that are
    ``linked`` to the nearest one have their links, so a value counts only where
    another set has it too. Values are counted as packed hashes; those of a single
    set never become rows, and values of the same sets make one region. Long
    columns named in ``also`` come with each id.
    """
    values = compared.agg(F.sum(F.size("apart"))).first()[0] or 0
    ranges = 1 + int(values) // 5_000_000

    def hold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = Partials(ranges)
        for batch in batches:
            keys, rows = _value_keys(batch)
            weights = np.where(batch.column("linked").to_numpy(zero_copy_only=False), 1, 1 << 32)
            holders = mix(batch.column("id").to_numpy()).view(np.int64)
            # The even key adds up how many sets have the value, the odd one which.
            yield from held.add(*counted(np.concatenate((keys, keys | U64(1))), np.concatenate((weights[rows], holders[rows]))))
        yield from held.rest()

    def several(table: pa.Table) -> tuple[dict[str, np.ndarray], dict[str, int]]:
        keys, sums = merged(table)
        open_ones, linked = sums[::2] >> 32, sums[::2] & 0xFFFFFFFF
        found = (open_ones > 0) & (open_ones + linked > 1)
        return {"keys": keys[::2][found], "sets": (open_ones + linked)[found], "holders": sums[1::2][found]}, {}

    shared = build_table(compared.mapInArrow(hold, Partials.schema), "shared-values", ranges, several)

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, rows = _value_keys(batch)
            distinct, which = np.unique(keys, return_inverse=True)
            sets, holders = (found[which] for found in shared.values(distinct, "sets", "holders"))
            order = np.lexsort((keys, holders, sets, rows))
            sets, holders = sets[order], holders[order]
            place = np.arange(len(rows)) - np.searchsorted(rows, rows)
            hits = np.flatnonzero((place < batch.column("firsts").to_numpy()[rows]) & (sets > 0))
            again = (np.diff(rows[hits], prepend=-1) == 0) & (np.diff(holders[hits], prepend=0) == 0)
            hits = hits[~again]
            yield pa.record_batch({"region": holders[hits], **{c: batch.column(c).to_numpy()[rows[hits]] for c in ("id", *also)}})

    return materialize(compared.mapInArrow(emit, ", ".join(f"{c} long" for c in ("region", "id", *also))).distinct(), "regions")[0]


def _rooted(rows: DataFrame, roots: DataFrame) -> DataFrame:
    """``rows`` with the ``root`` of each ``id``, itself where it has no link."""
    return rows.join(roots.withColumnRenamed("node", "id"), "id", "left").withColumn("root", F.coalesce("root", "id"))


def _parted(rows: DataFrame) -> DataFrame:
    """The regions of ``rows`` (``region, root``) that hold several components, with ``n`` rows each."""
    ends = [F.min("root").alias("low"), F.max("root").alias("high")]
    return rows.groupBy("region").agg(F.count(F.lit(1)).alias("n"), *ends).where("low != high").select("region", "n")


def _joined_regions(members: DataFrame, sets: DataFrame, roots: DataFrame, percent: int) -> DataFrame:
    """``roots`` after every link between two sets of one region (``members``: ``region, id``)."""
    firsts = members.groupBy("region").agg(F.min("id").alias("a"))
    overlapping = connected_components(members.join(firsts, "region").select("a", F.col("id").alias("b")))
    regions = overlapping.unionByName(overlapping.select(F.col("root").alias("node"), "root").distinct())
    members = _rooted(regions.select(F.col("root").alias("region"), F.col("node").alias("id")), roots)
    while True:
        current, found = materialize(members.join(_parted(members), "region"), "region-members")
        if not found:
            return roots
        # The sets themselves move to their small regions, so no pair becomes a row unless it is a link.
        few = current.where(F.col("n") <= CROWD).join(sets, "id").select("region", "id", "root", "shingles")
        close = few.groupBy("region").applyInArrow(_region_links(percent), "a long, b long")

        many = current.where(F.col("n") > CROWD).select("region", "n", "id")
        counts = many.join(sets, "id").select("region", "n", "shingles").mapInArrow(_region_counts, "region long, n long, keys binary, counts binary")
        majority = counts.groupBy("region").applyInArrow(_majority, "region long, majority array<long>")
        # Majorities move to the sets: few regions share an id, while one region can hold a large part of the sets.
        compared = many.join(majority, "region", "left").join(sets, "id").select("region", "id", "shingles", "majority")
        compared, _ = materialize(compared.mapInArrow(_differences(percent), "region long, id long, excess long, least long, apart array<long>"), "differences")
        nearest = compared.groupBy("region").agg(F.min(F.struct("excess", "id")).alias("nearest"))
        compared = compared.join(nearest, "region").withColumn("both", F.col("excess") + F.col("nearest.excess"))
        near = compared.where("both <= 0 and id != nearest.id").select(F.least("id", "nearest.id").alias("a"), F.greatest("id", "nearest.id").alias("b"))

        links, found = materialize(close.unionByName(near), "links")
        if found:
            roots = connected_components(roots.select(F.col("node").alias("a"), F.col("root").alias("b")).unionByName(links))
        # Only links to sets outside the nearest one's component are left to find, and those sets are too far from the nearest one.
        placed = _rooted(compared.select("region", "id", "excess", "least", "apart"), roots)
        centres = placed.groupBy("region").agg(F.min(F.struct("excess", "id", "root")).alias("nearest"))
        lowest, linked = F.col("nearest.excess"), F.col("root") == F.col("nearest.root")
        other = F.when(linked, F.greatest(lowest, 1 - lowest)).otherwise(lowest)
        # A link needs this many shared differences at least, so one of them is among the first ones of both sets.
        shared = F.greatest("least", F.ceil((F.col("excess") + other) / (2 * (100 + percent)))).cast("int")
        firsts = (F.size("apart") - shared + 1).alias("firsts")
        sharers = placed.join(centres, "region").select("region", "id", "root", linked.alias("linked"), "apart", firsts).where("firsts > 0")
        sharers, found = materialize(sharers, "sharers")
        if not found:
            return roots
        members = _sharing(sharers, "root")


def near_duplicates(docs: DataFrame, percent: int = 85, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For every row: ``id_col, n_shingles, component_id, kept``.

    Documents are linked when their sets share at least ``percent`` of their
    union (80 or more). ``component_id`` is the smallest id that links lead to;
    the document with that id is kept. Ids are integers. A missing text or one
    without words is linked with nothing; a row without an id stays alone, with
    no component, and is kept; rows repeated with one id share their component.
    An empty table gives an empty result.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    signed, _ = materialize(signatures(rows), "signatures")
    key, filled = ["n_shingles", "low", "high"], "n_shingles > 0 and id is not null"
    keyed, _ = materialize(signed.select("id", *key), "set-keys")
    groups = keyed.where(filled).groupBy(*key).agg(F.min("id").alias("first"))
    firsts = signed.where(filled).join(groups.select(F.col("first").alias("id")), "id", "left_semi")
    firsts, _ = materialize(firsts.select("id", "n_shingles", "trees"), "first-signatures")
    release(signed)

    shape = "tree int, " + ", ".join(f"key{k} long" for k in range(DEPTH // 2)) + ", id long, n_shingles long"
    order = ["tree", *(f"key{k}" for k in range(DEPTH // 2)), "id"]
    unordered = firsts.mapInArrow(_ordered, shape)
    trees = unordered.repartitionByRange(*order).sortWithinPartitions(*order)
    pairs, _ = materialize(trees.mapInArrow(_candidates(percent), "a long, b long").groupBy("a", "b").agg(F.count(F.lit(1)).alias("trees")), "candidates")

    members = unordered.select(F.xxhash64(*order[:-1]).alias("region"), "id")
    crowded, _ = materialize(members.groupBy("region").count().where(F.col("count") > REGION).select("region"), "crowded-regions")
    members, crowd = materialize(members.join(crowded, "region", "left_semi"), "regions")
    release(firsts)

    ids = pairs.select(F.explode(F.array("a", "b")).alias("id")).unionByName(members.select("id")).distinct()
    sets = _sets(rows.where("id is not null"), *materialize(ids, "candidate-list"))
    strongest = pairs.groupBy("b").agg(F.max_by("a", F.struct("trees", "a")).alias("a")).select("a", "b")
    linked, _ = materialize(_confirmed(strongest, sets, percent), "links")
    roots = connected_components(linked)
    others = pairs.select("a", "b").join(strongest, ["a", "b"], "left_anti")
    for end in ("a", "b"):
        named = roots.select(F.col("node").alias(end), F.col("root").alias(f"root_{end}"))
        others = others.join(named, end, "left").withColumn(f"root_{end}", F.coalesce(f"root_{end}", end))
    more, found = materialize(_confirmed(others.where("root_a != root_b").select("a", "b"), sets, percent), "links")
    if found:
        roots = connected_components(roots.select(F.col("node").alias("a"), F.col("root").alias("b")).unionByName(more))
    if crowd:
        roots = _joined_regions(members, sets, roots, percent)

    named = groups.join(roots.withColumnRenamed("node", "first"), "first", "left").select(*key, F.coalesce("root", "first").alias("component_id"))
    component = F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id"))
    return keyed.join(named, key, "left").select(
        F.col("id").alias(id_col), "n_shingles", component.alias("component_id"), F.col("id").eqNullSafe(component).alias("kept")
    )


def drop_near_duplicates(docs: DataFrame, percent: int = 85, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each component, the one with the smallest id; rows without an id are dropped."""
    kept = near_duplicates(docs, percent, id_col, text_col).where("kept").select(id_col)
    return docs.join(kept, id_col, "left_semi")
