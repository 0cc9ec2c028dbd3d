"""Near-duplicate documents by fast similarity sketches, banding and verification on full shingle sets.

Documents with equal sets of shingles form one class, so exact copies cost one row each.  Every class gets a
sketch of SKETCH values: round after round, each shingle is thrown into one hashed bin with a value that grows
by round, and bins keep their minimum, until all are filled.  That takes about n log n throws for n bins
however small the set is, and gives estimates as concentrated as independent minima.  Bands of BAND values
bring similar classes together.

A band may hold very many classes.  Its members are compared with two of them, its smallest and its largest,
not with each other.  Members that stay outside the component of the smallest one are then compared with two of
their own, as they may be a second group.  Pairs that this leaves open are those in different components so far.
Shingles have an order, rare ones first.  Two linked sets share a shingle that comes early enough in both to leave
room for the rest of their intersection, so only pairs with such a shingle are compared on their full sets.  Texts
that share a frame but differ by words of their own have none, and a large group of them costs no pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentgrid.llm.components import connected_components
from rentgrid.llm.storage import StoredTable, cut_lineage, order_id, release, release_shuffles, text_key
from rentgrid.llm.textscan import mix64, scan_words, slices, whole_windows, window_hashes

WORDS = 5
BAND, BANDS = 6, 60
SKETCH = BAND * BANDS
SALTS = 16
TILE_CLASSES, TILE_BYTES = 250, 4 << 20
COUNT_BITS = 20
PAIRS_AT_ONCE = 1 << 20
_LOW = np.uint64((1 << 48) - 1)
_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)


def shingle_sets(texts: pa.Array, size: int = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct shingles of each text, and the n + 1 offsets between texts.

    A-Z counts as a-z.  A text of fewer words than a shingle is one shingle; one without words has none.
    """
    words = scan_words(texts, lower=True)
    owners, counts = words.documents(), words.counts
    starts = np.flatnonzero(whole_windows(words.first, size))
    hashes, owner = [window_hashes(words.hashes, size)[starts]], [owners[starts]]
    for n in range(1, size):
        short = np.flatnonzero(counts == n)
        if len(short):
            hashes.append(window_hashes(words.hashes, n, 20 + n)[words.first[short]])
            owner.append(short)
    h, o = np.concatenate(hashes), np.concatenate(owner)
    order = np.lexsort((h, o))
    h, o = h[order], o[order]
    new = np.r_[True, (h[1:] != h[:-1]) | (o[1:] != o[:-1])] if len(h) else np.zeros(0, bool)
    h, o = h[new], o[new]
    return h, np.searchsorted(o, np.arange(len(texts) + 1))


def sketches(shingles: np.ndarray, first: np.ndarray, size: int = SKETCH) -> np.ndarray:
    """One row of `size` values for each set; every value is filled unless the set is empty."""
    n = len(first) - 1
    out = np.full(n * size, _EMPTY)
    owner = np.repeat(np.arange(n), np.diff(first))
    for step in range(2 * size):
        if not len(shingles):
            break
        thrown = mix64(shingles, 100 + step)
        if step < size:
            bins = ((thrown >> np.uint64(32)) * np.uint64(size) >> np.uint64(32)).astype(np.int64)
        else:  # the second half fills one given bin a round, so that the smallest sets end too
            bins = step - size
        np.minimum.at(out, owner * size + bins, np.uint64(step << 48) | (thrown & _LOW))
        open_sets = (out.reshape(n, size) == _EMPTY).any(axis=1)
        if not open_sets[owner].all():
            stays = open_sets[owner]
            shingles, owner = shingles[stays], owner[stays]
    return out.reshape(n, size)


def band_keys(values: np.ndarray) -> np.ndarray:
    """BANDS keys for each sketch; equal keys mean BAND equal values in a row."""
    parts = values.reshape(len(values), -1, BAND)
    keys = np.broadcast_to(np.arange(parts.shape[1], dtype=np.uint64), parts.shape[:2])
    for k in range(BAND):
        keys = mix64(keys ^ parts[:, :, k], k)
    return keys


def document_sets(docs: DataFrame) -> DataFrame:
    """(doc, key, node, n, bands): the class of each document, its shingle count and the bands of its sketch.

    `node` names the set of shingles; it is null, without bands, where a document has no words.
    """
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, limit=2 << 20):
            shingles, first = shingle_sets(part.column("text"))
            counts = np.diff(first)
            sums = np.r_[np.uint64(0), np.cumsum(mix64(shingles, 5))]
            node = mix64((sums[first[1:]] - sums[first[:-1]]) ^ counts.astype(np.uint64), 6).view(np.int64)
            full = counts > 0
            keys = np.ascontiguousarray(band_keys(sketches(shingles, first)[full])).view(np.int64).reshape(-1)
            offsets = np.r_[0, np.cumsum(full * BANDS)].astype(np.int32)
            bands = pa.ListArray.from_arrays(pa.array(offsets), pa.array(keys))
            yield pa.RecordBatch.from_arrays([part.column("doc"), part.column("key"), pa.array(node, mask=~full), pa.array(counts), bands], ["doc", "key", "node", "n", "bands"])

    texts = docs.select(order_id().alias("doc"), text_key().alias("key"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(sketch, "doc long, key long, node long, n long, bands array<long>")


def _tiles(pairs: DataFrame, sizes: DataFrame) -> DataFrame:
    """(node, tile) for the classes in pairs: classes with common partners share tiles, of a bounded size.

    A class follows its smallest partner, so a group in which nearly all pairs occur follows one class.  A large group
    is cut into several tiles by hash.
    """
    ends = pairs.select(F.col("a").alias("node"), F.col("b").alias("other")).unionByName(pairs.select(F.col("b").alias("node"), F.col("a").alias("other")))
    led = ends.groupBy("node").agg(F.min("other").alias("least")).select("node", F.least("node", "least").alias("leader")).join(sizes, "node")
    cuts = led.groupBy("leader").agg(F.ceil(F.greatest(F.count(F.lit(1)) / TILE_CLASSES, F.sum("size") / TILE_BYTES)).cast("int").alias("cuts"))
    return led.join(cuts, "leader").select("node", F.xxhash64("leader", F.pmod(F.xxhash64("node"), "cuts")).alias("tile"))


def _measure(pairs: pa.Table, texts: pa.Table) -> pa.Table:
    """The sizes of the intersection and the union of each pair's sets; every text is read once."""
    order = pc.sort_indices(texts, [("node", "ascending")])
    nodes, texts = texts.column("node").take(order).to_numpy(), texts.column("text").take(order).combine_chunks()
    sets = []
    for part in slices([pa.RecordBatch.from_arrays([texts], ["text"])] if len(texts) else []):
        shingles, first = shingle_sets(part.column("text"))
        sets += [shingles[begin:end] for begin, end in zip(first[:-1], first[1:])]
    left, right = (np.searchsorted(nodes, pairs.column(side).to_numpy()) for side in ("a", "b"))
    common = np.array([len(np.intersect1d(sets[i], sets[j], assume_unique=True)) for i, j in zip(left, right)], np.int64)
    counts = np.array([len(own) for own in sets], np.int64)
    return pa.table({"a": pairs.column("a"), "b": pairs.column("b"), "common": common, "total": counts[left] + counts[right] - common})


def compared(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """pairs (a, b) with `common` and `total`: the sizes of the intersection and the union of their full sets.

    A pair belongs to the block of its two tiles.  A class's text goes once to each block in which it has pairs, not
    once for each pair.  Small blocks share a task.
    """
    pairs = cut_lineage(pairs)
    tiles = _tiles(pairs, texts.select("node", F.octet_length("text").alias("size")))
    placed = (pairs.join(tiles.select(F.col("node").alias("a"), F.col("tile").alias("tile_a")), "a")
              .join(tiles.select(F.col("node").alias("b"), F.col("tile").alias("tile_b")), "b"))
    placed = cut_lineage(placed.select("a", "b", F.xxhash64(F.least("tile_a", "tile_b"), F.greatest("tile_a", "tile_b")).alias("block")))
    bytes_all = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    placed = placed.withColumn("block", F.pmod("block", F.lit(1 + 4 * bytes_all // TILE_BYTES)))
    wanted = placed.select(F.col("block").alias("place"), F.explode(F.array("a", "b")).alias("node")).distinct().join(texts, "node")
    return placed.groupBy("block").cogroup(wanted.groupBy("place")).applyInArrow(_measure, "a long, b long, common long, total long")


def _cells(shingles: np.ndarray) -> np.ndarray:
    return (mix64(shingles, 8) >> np.uint64(64 - COUNT_BITS)).astype(np.int64)


def shingle_ranks(texts: DataFrame) -> np.ndarray:
    """How common the shingles of each of 2^COUNT_BITS cells are, on a scale of 1 to 255; 0 if one text alone has any."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << COUNT_BITS, np.int64)
        for part in slices(batches):
            np.add.at(counts, _cells(shingle_sets(part.column("text"))[0]), 1)
        cells = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(cells.astype(np.int32)), pa.array(counts[cells])], ["cell", "n"])

    total = texts.select("text").mapInArrow(count, "cell int, n long").groupBy("cell").agg(F.sum("n").alias("n")).where("n > 1")
    ranked = total.select("cell", F.least(F.lit(255), F.floor(F.log2("n") * 8)).cast("int").alias("rank")).toArrow()
    ranks = np.zeros(1 << COUNT_BITS, np.uint8)
    ranks[ranked.column("cell").to_numpy()] = ranked.column("rank").to_numpy()
    return ranks


def early_shingles(texts: DataFrame, percent: int) -> DataFrame:
    """(shingle, node, component, n, place): the shingles of each set by which it can be found, rare ones first.

    `place` counts the shingles before it in the set, `n` all of them.  Where less than `percent` of a set is left, no
    first common shingle of a link can lie.
    """
    ranks = texts.sparkSession.sparkContext.broadcast(shingle_ranks(texts))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            shingles, first = shingle_sets(part.column("text"))
            counts = np.diff(first)
            owner, rank = np.repeat(np.arange(len(counts)), counts), ranks.value[_cells(shingles)]
            order = np.lexsort((shingles, rank, owner))
            place, n = np.arange(len(owner)) - first[owner], counts[owner]
            early = (rank[order] > 0) & ((n - place) * 100 >= n * percent)
            rows = pa.array(owner[early])
            yield pa.RecordBatch.from_arrays([pa.array(shingles[order][early].view(np.int64)), part.column("node").take(rows), part.column("component").take(rows),
                                              pa.array(n[early]), pa.array(place[early])], ["shingle", "node", "component", "n", "place"])

    return texts.select("node", "component", "text").mapInArrow(find, "shingle long, node long, component long, n long, place long")


def _meeting(rows: pa.Table, percent: int) -> pa.Table:
    """(a, b): sets of different components with a common shingle that leaves room for a link after it in both."""
    rows = rows.take(pc.sort_indices(rows, [("shingle", "ascending"), ("n", "ascending")]))
    shingle, node, component, n, place = (rows.column(name).to_numpy() for name in ("shingle", "node", "component", "n", "place"))
    most = (100 + percent) * (n - place) // percent - n  # the largest partner for which there is room
    least, most = -(-n * percent // 100), np.minimum(most, n * 100 // percent)
    edges = np.r_[0, np.flatnonzero(shingle[1:] != shingle[:-1]) + 1, len(shingle)]
    mixed = np.minimum.reduceat(component, edges[:-1]) != np.maximum.reduceat(component, edges[:-1])
    found = [np.zeros((0, 2), np.int64)]
    for begin, end in zip(edges[:-1][mixed], edges[1:][mixed]):
        # One side of each pair lies outside the largest component.
        names, members = np.unique(component[begin:end], return_counts=True)
        some = begin + np.flatnonzero(component[begin:end] != names[np.argmax(members)])
        low = begin + np.searchsorted(n[begin:end], least[some], "left")
        width = np.maximum(begin + np.searchsorted(n[begin:end], most[some], "right") - low, 0)
        parts = np.cumsum(width) // PAIRS_AT_ONCE
        for part in np.unique(parts[width > 0]):
            own, start, wide = (x[parts == part] for x in (some, low, width))
            x = np.repeat(own, wide)
            y = np.arange(len(x)) + np.repeat(start - (np.cumsum(wide) - wide), wide)
            fits = (component[x] != component[y]) & (n[x] <= most[y])
            found.append(np.unique(np.sort(np.column_stack([node[x[fits]], node[y[fits]]]), axis=1), axis=0))
    found = np.unique(np.concatenate(found), axis=0)
    return pa.table({"a": found[:, 0], "b": found[:, 1]})


def possible_links(texts: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of different components among texts (node, component, text), every link between them included."""
    groups = 1 + 4 * (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // TILE_BYTES
    rows = early_shingles(texts, percent).groupBy(F.pmod("shingle", F.lit(groups)))
    return rows.applyInArrow(lambda table: _meeting(table, percent), "a long, b long").distinct()


def _ordered(a, b) -> list:
    return [F.least(a, b).alias("a"), F.greatest(a, b).alias("b")]


def _as_links(components: DataFrame) -> DataFrame:
    return components.select(F.col("node").alias("a"), F.col("component").alias("b"))


def _band_state(placed: DataFrame, found: DataFrame) -> DataFrame:
    """(band, node, low, component, main): the component of each member and of its band's smallest member."""
    low = found.select(F.col("node").alias("low"), F.col("component").alias("low_component"))
    rows = placed.select("band", "node", "low").join(found, "node", "left").join(low, "low", "left")
    return rows.select("band", "node", "low", F.coalesce("component", "node").alias("component"), F.coalesce("low_component", "low").alias("main"))


def near_duplicates(docs: DataFrame, percent: int = 75) -> DataFrame:
    """(doc, key, n_shingles, component, kept) for each document of docs.

    Two documents are linked where 100 * intersection >= percent * union of their sets of five-word shingles.
    `component` is the smallest doc_id that links lead to.  `kept` marks one text of each component: a document
    with that id, and among several rows with the id the one with the smallest `key`, the hash of its text.

    A null text, or one without words, has no shingles and is a component of its own.  A missing doc_id counts
    as larger than any other.  An empty table gives an empty table.  Columns other than doc_id and text are
    ignored.
    """
    linked = F.col("common") * 100 >= F.col("total") * percent
    sets = cut_lineage(document_sets(docs))
    classes = sets.where("node is not null").dropDuplicates(["node"])
    # Bands with more than one class, by parts, as one band may hold a large share of all classes.
    with StoredTable(classes.select("node", F.explode("bands").alias("band")), "bands") as members:
        bands = members.groupBy("band").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low < high")
        parts = bands.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
        placed = members.withColumn("salt", F.pmod("node", F.lit(SALTS)).cast("int")).join(parts, ["band", "salt"])
        placed = cut_lineage(placed.select("band", "node", "low", "high"))
    stars = placed.select(_ordered("node", "low")).unionByName(placed.select(_ordered("node", "high"))).where("a < b").distinct()
    stars = cut_lineage(stars)

    wanted = stars.select(F.col("a").alias("node")).union(stars.select("b")).distinct()
    chosen = classes.join(wanted, "node").select("node", "doc", "key")
    texts = docs.select(order_id().alias("doc"), text_key().alias("key"), F.col("text").cast("string").alias("text"))
    texts = cut_lineage(texts.join(chosen, ["doc", "key"]).dropDuplicates(["node"]).select("node", "text"))
    release_shuffles(docs.sparkSession)

    checked = cut_lineage(compared(stars, texts))
    found = connected_components(checked.where(linked).select("a", "b"))

    # Members outside the component of their band's smallest member may be a group of their own: two stars again.
    rest = _band_state(placed, found).where("component != main")
    centres = rest.groupBy("band").agg(F.min_by("node", F.xxhash64("node")).alias("one"), F.max_by("node", F.xxhash64("node")).alias("two"))
    pairs = rest.join(centres, "band").select("node", F.explode(F.array("one", "two")).alias("centre")).select(_ordered("node", "centre")).where("a < b").distinct()
    more = cut_lineage(compared(pairs.join(checked, ["a", "b"], "left_anti"), texts))
    release_shuffles(docs.sparkSession)
    found = connected_components(_as_links(found).unionByName(more.where(linked).select("a", "b")))

    # What is left lies in bands that still hold several components.
    state = _band_state(placed, found)
    open_nodes = state.join(state.where("component != main").select("band").distinct(), "band").select("node", "component").distinct()
    pairs = possible_links(cut_lineage(open_nodes).join(texts, "node"), percent)
    last = compared(pairs, texts)
    found = connected_components(_as_links(found).unionByName(last.where(linked).select("a", "b")))

    # The smallest document of each component, then of each class that has more than one document.
    copies = sets.where("node is not null").groupBy("node").agg(F.min("doc").alias("first"), F.count("*").alias("rows"))
    copies = copies.join(found, "node", "left").where("rows > 1 or component is not null").withColumn("component", F.coalesce("component", "node"))
    least = copies.groupBy("component").agg(F.min("first").alias("least"))
    grouped = copies.join(least, "component").select("node", "least", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
    rows = sets.select("doc", "key", "node", "n", F.pmod("doc", F.lit(SALTS)).cast("int").alias("salt")).join(grouped, ["node", "salt"], "left")
    rows = rows.select("doc", "key", F.col("n").alias("n_shingles"), F.coalesce("least", "doc").alias("component"))
    return rows.withColumn("kept", F.col("doc") == F.col("component"))
