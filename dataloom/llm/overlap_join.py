"""Near-duplicate documents: an exact Jaccard join on word shingles.

Two documents are linked when their sets of five-word shingles have a Jaccard
similarity of at least 0.75; linked documents form groups.  The search keeps every
link between groups and lists no pairs within one:

1. Documents with equal shingle sets are one *node*.  Shingles that many nodes hold
   are counted, to order them last.
2. Each node announces the first shingles of its set in that order, as many as it
   could miss in a similar set plus one, so two similar nodes announce a common one.
   All holders of an announced shingle are sent to its smallest holder, the *hub*.
3. *Profiles*, small histograms of the sets, bound the overlap of two nodes from above.
   A node that can't be similar to any other at its hub leaves it, so that documents
   which only share a passage go no further.
4. Each node is compared with its hubs.  That connects whole groups of copies with
   one comparison a member.
5. For the nodes not connected with their hub, a T-occurrence search over the hub's
   inverted lists finds partners: short lists are merged, long ones only probed for
   nodes that can still reach the needed overlap (DivideSkip).
   Large hubs are searched in blocks.
6. Links are joined to groups by connected components.

Ordering by frequency only affects the cost, never the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dataloom.operators.graph import connected_components
from dataloom.llm.shingles import set_key, shingle_sets
from dataloom.session import materialize
from dataloom.sources.tables import read_table

#: words of a shingle, and the least similarity of a link in hundredths
WIDTH, PERCENT = 5, 75
#: a shingle in more nodes than this is common; at most so many common ones are broadcast (16 bytes each)
COMMON_FROM, MOST_COMMON = 16, 1_000_000
#: inverted lists with more members are probed, not merged
LONG_LIST = 256
#: nodes of one block of a hub
BLOCK_NODES = 1000
#: shingles gathered in a task before they are packed or counted
GATHERED = 1_500_000

#: a column that no table of documents has
KEY = "__text_key"

LINK = "a long, b long"
Batches = Iterator[pa.RecordBatch]


def _table(**columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict(columns)


def needed_overlap(n: int, m: int, percent: int = PERCENT) -> int:
    """Least intersection with which sets of ``n`` and ``m`` elements are similar."""
    return -(-percent * (n + m) // (100 + percent))


def announced(shingles: np.ndarray, common: np.ndarray, counts: np.ndarray, percent: int = PERCENT) -> np.ndarray:
    """The shingles of a sorted set that a similar set can't all miss, rarest first."""
    n = len(shingles)
    length = n - -(-percent * n // 100) + 1
    rank = np.zeros(n, dtype=np.int64)
    if len(common):
        at = np.minimum(np.searchsorted(common, shingles), len(common) - 1)
        rank = np.where(common[at] == shingles, counts[at], 0)
    return shingles[np.argsort(rank, kind="stable")[:length]]


def profile(shingles: np.ndarray) -> bytes:
    """How many shingles fall into each range of hashes; one to two shingles a range on average."""
    bits = max(0, (len(shingles) - 1).bit_length() - 1)
    ranges = (shingles >> np.uint64(63 - bits) >> np.uint64(1)).astype(np.int64)
    return np.minimum(np.bincount(ranges, minlength=1 << bits), 65535).astype("<u2").tobytes()


def _halved(profiles: np.ndarray) -> np.ndarray:
    """The same profiles over ranges twice as wide."""
    return profiles[:, ::2] + profiles[:, 1::2]


def plausible(profiles: list[np.ndarray], percent: int = PERCENT) -> np.ndarray:
    """Which sets could be similar to another one, judged by their profiles.

    The smaller count of each range, summed, is at least the intersection.  Nothing
    similar is missed.
    """
    found = np.zeros(len(profiles), dtype=bool)
    width = np.array([len(p) for p in profiles])
    for n in np.unique(width).tolist():
        own, wider = np.flatnonzero(width == n), np.flatnonzero(width == 2 * n)
        at = np.concatenate((own, wider))
        table = np.stack([profiles[i] for i in own])
        if len(wider):
            table = np.concatenate((table, _halved(np.stack([profiles[i] for i in wider]))))
        size = table.sum(axis=1, dtype=np.int64)
        for i in range(len(own)):
            shared = np.minimum(table[i + 1:], table[i]).sum(axis=1, dtype=np.int64)
            near = (100 + percent) * shared >= percent * (size[i + 1:] + size[i])
            found[at[i + 1:][near]] = True
            found[own[i]] |= near.any()
    return found


def _describe(width: int):
    """Per document its node and set size; per task the shingles it saw in several nodes."""

    def run(batches: Batches) -> Batches:
        seen: set[int] = set()
        held: list[np.ndarray] = []
        size = 0

        def counted() -> pa.RecordBatch:
            values, n = np.unique(np.concatenate(held), return_counts=True)
            values, n = values[n > 1], n[n > 1]
            empty = pa.nulls(len(values), pa.int64())
            return _table(doc_id=empty, text_key=empty, n_shingles=empty, node=empty, profile=pa.nulls(len(values), pa.binary()),
                          shingle=values.view(np.int64), n_nodes=n)

        for batch in batches:
            sizes, nodes, profiles = [], [], []
            for shingles in shingle_sets(batch.column("text"), width):
                sizes.append(len(shingles))
                nodes.append(set_key(shingles) if len(shingles) else None)
                profiles.append(None)
                if len(shingles) and nodes[-1] not in seen:
                    seen.add(nodes[-1])
                    profiles[-1] = profile(shingles)
                    held.append(shingles)
                    size += len(shingles)
                    if size > GATHERED:
                        yield counted()
                        held, size = [], 0
            empty = pa.nulls(len(sizes), pa.int64())
            yield _table(doc_id=batch.column("doc_id"), text_key=batch.column("text_key"), n_shingles=pa.array(sizes, pa.int64()),
                         node=pa.array(nodes, pa.int64()), profile=pa.array(profiles, pa.binary()),
                         shingle=empty, n_nodes=empty)
        if held:
            yield counted()

    return run


def _announce(width: int, percent: int, common, buckets: int):
    """Announced shingles with their nodes, packed by ranges of the shingle's hash."""

    def run(batches: Batches) -> Batches:
        values, counts = common.value
        seen: set[int] = set()
        held: list[tuple[int, np.ndarray]] = []
        size = 0

        def packed() -> pa.RecordBatch:
            shingles = np.concatenate([s for _, s in held])
            nodes = np.repeat(np.array([k for k, _ in held], dtype=np.int64), [len(s) for _, s in held])
            order = np.argsort(shingles)
            shingles, nodes = shingles[order], nodes[order]
            edges = np.array([(k << 64) // buckets for k in range(1, buckets)], dtype=np.uint64)
            cuts = [0, *np.searchsorted(shingles, edges).tolist(), len(shingles)]
            spans = [(k, a, b) for k, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]
            return _table(bucket=pa.array([k for k, _, _ in spans], pa.int32()),
                          shingles=pa.array([shingles[a:b].tobytes() for _, a, b in spans], pa.binary()),
                          nodes=pa.array([nodes[a:b].tobytes() for _, a, b in spans], pa.binary()))

        for batch in batches:
            for shingles in shingle_sets(batch.column("text"), width):
                if len(shingles) and (key := set_key(shingles)) not in seen:
                    seen.add(key)
                    held.append((key, announced(shingles, values, counts, percent)))
                    size += len(held[-1][1])
                    if size > GATHERED // 3:
                        yield packed()
                        held, size = [], 0
        if held:
            yield packed()

    return run


def _hubs(table: pa.Table) -> pa.Table:
    """Pairs (hub, node) of one bucket: for each announced shingle its smallest holder and the others."""
    shingles = np.concatenate([np.frombuffer(x.as_buffer(), np.uint64) for x in table.column("shingles")])
    nodes = np.concatenate([np.frombuffer(x.as_buffer(), np.int64) for x in table.column("nodes")])
    order = np.lexsort((nodes, shingles))
    shingles, nodes = shingles[order], nodes[order]
    first = np.flatnonzero(np.concatenate(([True], shingles[1:] != shingles[:-1])))
    hubs = np.repeat(nodes[first], np.diff(np.append(first, len(nodes))))
    pairs = np.unique(np.stack([hubs, nodes], axis=1)[hubs != nodes], axis=0)
    return pa.table({"hub": pairs[:, 0], "node": pairs[:, 1]})


def _sets(width: int):
    """The shingle sets of documents that stand for a node."""

    def run(batches: Batches) -> Batches:
        for batch in batches:
            sets = list(shingle_sets(batch.column("text"), width))
            keys = [set_key(s) if len(s) else None for s in sets]
            right = [i for i, (k, want) in enumerate(zip(keys, batch.column("node").to_pylist())) if k == want]
            yield _table(node=pa.array([keys[i] for i in right], pa.int64()),
                         shingles=pa.array([sets[i].tobytes() for i in right], pa.binary()))

    return run


class InvertedLists:
    """Inverted lists of a block of sets, for T-occurrence searches (DivideSkip).

    Short lists are merged.  Long ones are bit rows, which are only probed for sets that
    can still reach the needed overlap.
    """

    def __init__(self, sets: list[np.ndarray]) -> None:
        self.sizes = np.array([len(s) for s in sets], dtype=np.int64)
        tokens = np.concatenate(sets) if sets else np.zeros(0, np.uint64)
        self.tokens, list_of, lengths = np.unique(tokens, return_inverse=True, return_counts=True)
        members = np.repeat(np.arange(len(sets)), self.sizes)
        self.long = lengths > LONG_LIST
        self.row = np.cumsum(self.long) - 1
        self.rows = np.zeros((int(self.long.sum()), len(sets)), dtype=np.uint8)
        in_long = self.long[list_of]
        self.rows[self.row[list_of[in_long]], members[in_long]] = 1
        self.list_of, self.members = list_of[~in_long], members[~in_long]

    def search(self, query: np.ndarray, percent: int = PERCENT) -> list[int]:
        """Positions of the sets similar to ``query``."""
        if not len(self.tokens):
            return []
        at = np.minimum(np.searchsorted(self.tokens, query), len(self.tokens) - 1)
        at = at[self.tokens[at] == query]
        least = -(-percent * len(query) // 100)  # a similar set shares that much at least
        if len(at) < least:
            return []
        # only the number of times a set comes up in the merged lists matters
        short = np.zeros(len(self.tokens), dtype=bool)
        short[at] = True
        counts = np.bincount(self.members[short[self.list_of]], minlength=len(self.sizes))
        rows = self.row[at[self.long[at]]]
        found = np.flatnonzero(counts >= least - len(rows))
        count = counts[found]
        if len(rows):
            count = count + self.rows[rows][:, found].sum(axis=0, dtype=np.int64)
        return found[(100 + percent) * count >= percent * (len(query) + self.sizes[found])].tolist()


def _groups(batches: Batches, *keys: str) -> Iterator[tuple[tuple, list[dict]]]:
    """Consecutive rows with equal keys, from batches sorted by them."""
    key, rows = None, []
    for batch in batches:
        for row in batch.to_pylist():
            now = tuple(row[k] for k in keys)
            if now != key:
                if rows:
                    yield key, rows
                key, rows = now, []
            rows.append(row)
    if rows:
        yield key, rows


def _leave_hubs(percent: int):
    """Drop the nodes of each block that can't be similar to their hub or another node of the block.

    Where a hub has several blocks, only the whole of them could tell; then all stay.
    """

    def run(batches: Batches) -> Batches:
        for (hub, _), rows in _groups(batches, "hub", "block"):
            stay = np.ones(len(rows), dtype=bool)
            if rows[0]["blocks"] == 1:
                stay = plausible([np.frombuffer(r["profile"], "<u2") for r in rows], percent)
            nodes = [r["node"] for r, x in zip(rows, stay) if x and r["node"] != hub]
            if nodes:
                yield _table(hub=pa.array([hub] * len(nodes), pa.int64()), node=pa.array(nodes, pa.int64()))

    return run


def _in_blocks(pairs: DataFrame) -> DataFrame:
    """``hub, blocks, node, block``: a hub's nodes dealt to blocks of bounded size, the hub itself in each."""
    blocks = pairs.groupBy("hub").agg(F.ceil(F.count("*") / BLOCK_NODES).cast("int").alias("blocks"))
    return (pairs.join(blocks, "hub").withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
            .unionByName(blocks.select("hub", F.col("hub").alias("node"), "blocks",
                                       F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))))


def connect(hub: int, sets: dict[int, np.ndarray], percent: int) -> tuple[list[tuple[int, int]], list[int]]:
    """Links that connect the similar ones among ``sets``, and the nodes not connected with the hub.

    Nodes are first compared with the hub.  Of the others, one after the other is searched
    for partners until each is searched or connected with the hub: a link between two
    nodes that are both connected with it adds nothing.
    """
    nodes = list(sets)
    group = {node: node for node in nodes}

    def root(x: int) -> int:
        while group[x] != x:
            group[x] = x = group[group[x]]
        return x

    links = []
    centre = sets[hub]
    for node, s in sets.items():
        shared = int((centre[np.minimum(np.searchsorted(centre, s), len(centre) - 1)] == s).sum())
        if node != hub and shared >= needed_overlap(len(s), len(centre), percent):
            links.append((hub, node))
            group[node] = hub
    left = [node for node in nodes if group[node] != hub]
    if len(left) > 1 or left and links:
        index = InvertedLists(list(sets.values()))
        for node in left:
            if root(node) != root(hub):
                for i in index.search(sets[node], percent):
                    if (a := root(node)) != (b := root(nodes[i])):
                        links.append((node, nodes[i]))
                        group[a] = b
    return links, [node for node in left if root(node) != root(hub)]


def _link_with_hub(percent: int):
    """Links in each block.  Where a hub has several blocks, nodes not connected with it are handed on (``open``)."""

    def run(batches: Batches) -> Batches:
        for (hub, _), rows in _groups(batches, "hub", "block"):
            links, left = connect(hub, {r["node"]: np.frombuffer(r["shingles"], np.uint64) for r in rows}, percent)
            pairs = [(a, b, False) for a, b in links]
            if rows[0]["blocks"] > 1:
                pairs += [(hub, node, True) for node in left]
            if pairs:
                a, b, rest = zip(*pairs)
                yield _table(a=pa.array(a, pa.int64()), b=pa.array(b, pa.int64()), open=pa.array(rest, pa.bool_()))

    return run


def _search_block(percent: int):
    """Search the partners of a large hub's open nodes in one of its blocks."""

    def run(batches: Batches) -> Batches:
        for _, rows in _groups(batches, "hub", "block", "part"):
            members = [r for r in rows if not r["query"]]
            index = InvertedLists([np.frombuffer(r["shingles"], np.uint64) for r in members])
            pairs = [(q["node"], members[i]["node"]) for q in rows if q["query"]
                     for i in index.search(np.frombuffer(q["shingles"], np.uint64), percent)]
            pairs = [(a, b) for a, b in pairs if a != b]
            if pairs:
                a, b = zip(*pairs)
                yield _table(a=pa.array(a, pa.int64()), b=pa.array(b, pa.int64()))

    return run


def _links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between nodes that share a hub, enough of them to connect every similar pair."""
    members = _in_blocks(pairs)
    rows = members.join(sets, "node")
    found = materialize(rows.repartition("hub", "block").sortWithinPartitions("hub", "block")
                        .mapInArrow(_link_with_hub(percent), LINK + ", open boolean"), "links")
    # the open nodes of large hubs go to all blocks of their hub, in parts of a block's size
    still = found.where("open").select(F.col("a").alias("hub"), F.col("b").alias("node"))
    parts = still.groupBy("hub").agg(F.ceil(F.count("*") / BLOCK_NODES).cast("int").alias("parts"))
    spread = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    queries = (still.join(parts, "hub").join(members.where("node = hub").select("hub", "blocks").distinct(), "hub")
               .withColumn("part", F.pmod(F.xxhash64("node", F.lit(1)), F.col("parts")).cast("int"))
               .select("hub", "node", "part", spread("blocks").alias("block"), F.lit(True).alias("query")))
    index = (members.where("node <> hub").join(parts, "hub")
             .select("hub", "node", spread("parts").alias("part"), "block", F.lit(False).alias("query")))
    more = (queries.unionByName(index).join(sets, "node").repartition("hub", "block", "part")
            .sortWithinPartitions("hub", "block", "part").mapInArrow(_search_block(percent), LINK))
    return found.where("not open").select("a", "b").unionByName(more)


def _grouped(documents: DataFrame, width: int, percent: int) -> DataFrame:
    """``doc_id, text_key, n_shingles, root`` for each row; ``root`` is the group's key, null without words."""
    spark = documents.sparkSession
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"),
                             F.xxhash64(F.col("text").cast("string")).alias("text_key"))
    columns = "doc_id long, text_key long, n_shingles long, node long, profile binary, shingle long, n_nodes long"
    seen = materialize(texts.mapInArrow(_describe(width), columns), "shingle_sets")
    rows = seen.where("n_shingles is not null").select("doc_id", "text_key", "n_shingles", "node")
    common = (seen.where("shingle is not null").groupBy("shingle").agg(F.sum("n_nodes").alias("n"))
              .where(F.col("n") > COMMON_FROM).orderBy(F.desc("n"), "shingle").limit(MOST_COMMON).toPandas())
    values = common["shingle"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(values)
    sent = spark.sparkContext.broadcast((values[order], common["n"].to_numpy(np.int64)[order]))

    buckets = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    together = (
        texts.mapInArrow(_announce(width, percent, sent, buckets), "bucket int, shingles binary, nodes binary")
        .groupBy("bucket").applyInArrow(_hubs, "hub long, node long").distinct())
    profiles = seen.where("profile is not null").groupBy("node").agg(F.max("profile").alias("profile"))
    pairs = materialize(
        _in_blocks(materialize(together, "hubs")).join(profiles, "node")
        .repartition("hub", "block").sortWithinPartitions("hub", "block")
        .mapInArrow(_leave_hubs(percent), "hub long, node long"), "hubs")
    wanted = pairs.select("node").unionByName(pairs.select(F.col("hub").alias("node"))).distinct()
    stand_ins = rows.join(wanted, "node").groupBy("node").agg(F.min("doc_id").alias("doc_id"))
    match = F.col("t.doc_id").eqNullSafe(F.col("s.doc_id"))
    sets = materialize(texts.alias("t").join(stand_ins.alias("s"), match).select("node", "text")
                       .mapInArrow(_sets(width), "node long, shingles binary").dropDuplicates(["node"]), "node_sets")

    roots = connected_components(_links(pairs, sets, percent))
    return (rows.join(roots, "node", "left")
            .select("doc_id", "text_key", "n_shingles", F.coalesce("root", "node").alias("root")))


def similar_groups(documents: DataFrame, width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for each row of ``documents`` (``doc_id`` long, ``text``).

    ``component_id`` is the smallest ``doc_id`` of the row's group.  Rows without words
    (null, empty or blank text) have no shingles and are groups of their own.  Repeated
    rows stay and fall into one group; rows without a ``doc_id`` take part, but give no
    group its id unless all its rows lack one.  Other columns are ignored.
    """
    rows = materialize(_grouped(documents, width, percent), "groups")
    groups = rows.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return (rows.join(groups, "root", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def keep_one_of_each_group(documents: DataFrame) -> DataFrame:
    """``documents`` with one row of each group of near-duplicates, with all its columns.

    The row with the smallest ``doc_id`` stays, rows without one coming last.  Rows without
    words are groups of their own and stay.
    """
    rows = materialize(_grouped(documents, WIDTH, PERCENT), "groups").where("root is not null")
    place = F.struct(F.col("doc_id").isNull().alias("late"), "doc_id", "text_key")
    first = rows.groupBy("root").agg(F.min(place).alias("first"))
    keys = materialize(rows.join(first, "root").groupBy("doc_id", "text_key")
                       .agg(F.min(place == F.col("first")).alias("stays"), F.count("*").alias("n")), "groups")
    d, text_key = documents.alias("d"), F.xxhash64(F.col("d.text").cast("string"))
    same = F.col("d.doc_id").cast("long").eqNullSafe(F.col("k.doc_id")) & (text_key == F.col("k.text_key"))
    once = d.join(keys.where("not stays or n > 1").alias("k"), same, "left_anti")
    # a row that is repeated in full has the same keys each time
    repeated = d.join(keys.where("stays and n > 1").alias("k"), same, "left_semi")
    return once.unionByName(repeated.withColumn(KEY, F.xxhash64(F.col("text").cast("string")))
                            .dropDuplicates(["doc_id", KEY]).drop(KEY))


def run_similar_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicates in the whole table ``documents``."""
    return similar_groups(read_table(spark, folder, "documents"))
