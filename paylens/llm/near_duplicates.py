"""Documents that share most of their word shingles, found by a chosen-path
similarity join."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import comb

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylens.llm.components import connected_components
from paylens.llm.filters import fill_filter, may_contain
from paylens.llm.hashing import U, chunks, min_hashes, mix, seeded_min_hashes, shingle_hashes
from paylens.llm.tables import discard, keep, text_key, text_rows

WORDS = 5
PERCENT = 75
TREES = 6
BRANCHES = 2
SKETCH, QUICK = 128, 32
SMALL_NODE, SMALL_SHINGLES = 4096, 1 << 22
FEW_OUTSIDE = 48
CHILDREN, TOKENS = 6, 4
MAX_DEPTH = 5


def sketches(docs: DataFrame, words: int = WORDS) -> DataFrame:
    """doc_id, text_key, n_shingles, set_a and set_b (a 128-bit name of the set
    of shingles), tokens (its first min-hashes) and sketch (the lowest byte of each
    min-hash, which is equal wherever the min-hash is)."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            texts = frame["text"].tolist()
            for a, b in chunks(texts):
                values, begins = shingle_hashes(texts[a:b], words)
                sets = [np.unique(values[x:y]) for x, y in zip(begins, begins[1:])]
                least = min_hashes(values, begins, SKETCH)
                yield pd.DataFrame({
                    "doc_id": frame["doc_id"].iloc[a:b].array,
                    "text_key": frame["text_key"].iloc[a:b].array,
                    "n_shingles": [len(s) for s in sets],
                    "set_a": [int(mix(s).sum().astype(np.int64)) for s in sets],
                    "set_b": [int(mix(s ^ U(0x5BD1E995)).sum().astype(np.int64)) for s in sets],
                    "tokens": list(least[:, : TREES * BRANCHES]), "sketch": list(least.astype(np.int8))})

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = text_rows(docs, "doc_id", "text").withColumn("text_key", text_key())
    return rows.mapInPandas(
        run, f"doc_id {kind}, text_key long, n_shingles long, set_a long, set_b long, "
             "tokens array<int>, sketch array<tinyint>")


def shingle_sets(docs: DataFrame, nodes: DataFrame, words: int = WORDS) -> DataFrame:
    """node, shingles: the full sets of the nodes, each named by one document."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            texts = frame["text"].tolist()
            for a, b in chunks(texts):
                values, begins = shingle_hashes(texts[a:b], words)
                yield pd.DataFrame({
                    "node": frame["node"].iloc[a:b].array,
                    "shingles": [np.unique(values[x:y]).view(np.int64) for x, y in zip(begins, begins[1:])]})

    name = F.xxhash64("doc_id", "text_key")
    # most texts stay where they are: only those that the filter lets through are shuffled
    wanted = docs.sparkSession.sparkContext.broadcast(fill_filter(nodes.select(F.array(name).alias("hashes"))))

    @F.pandas_udf("boolean")
    def named_here(names: pd.Series) -> pd.Series:
        return pd.Series(may_contain(wanted.value, names.to_numpy()))

    texts = text_rows(docs, "doc_id", "text").withColumn("text_key", text_key()).where(named_here(name))
    nodes = nodes.select("node", F.col("doc_id").alias("named_by"), F.col("text_key").alias("named_key"))
    named = F.col("doc_id").eqNullSafe(F.col("named_by")) & (F.col("text_key") == F.col("named_key"))
    return texts.join(nodes, named).select("node", "text").mapInPandas(
        run, "node long, shingles array<long>")


def _agreeing(x: str, y: str) -> Column:
    """How many min-hashes two sketches share."""
    return F.aggregate(
        F.zip_with(x, y, lambda a, b: (a == b).cast("int")), F.lit(0), lambda total, one: total + one)


def least_agreeing(functions: int, percent: int) -> int:
    """How many of so many min-hashes a pair at `percent` shares at least, but for
    once in a million times."""
    share, below = percent / 100, 0.0
    for k in range(functions):
        below += comb(functions, k) * share**k * (1 - share) ** (functions - k)
        if below > 1e-6:
            return k
    return functions


def _like_sizes(x: str, y: str, percent: int) -> Column:
    """Sets of other sizes share less than `percent`, whatever they hold."""
    return F.lit(100) * F.least(x, y) >= F.lit(percent) * F.greatest(x, y)


def _low_bits(sketch: str) -> Column:
    """The two lowest bits of each of the first QUICK min-hashes in one integer."""
    return F.aggregate(F.slice(sketch, 1, QUICK), F.lit(0).cast("long"), lambda bits, x: F.shiftleft(bits, 2).bitwiseOR(x.bitwiseAND(3)))


def _maybe_similar(x: str, y: str) -> Column:
    """A quick first test on low bits: half of the min-hashes must agree in
    them, which as rarely fails for a pair at three quarters."""
    unlike = F.col(x).bitwiseXOR(F.col(y))
    unlike = unlike.bitwiseOR(F.shiftrightunsigned(unlike, 1)).bitwiseAND(F.lit(0x5555555555555555))
    return F.bit_count(unlike) <= QUICK // 2


def _confirmed(pairs: DataFrame, sets_of: Callable[[DataFrame], DataFrame], percent: int) -> DataFrame:
    """The rows of pairs (a, b, ...) whose full sets are similar enough, kept."""
    sets = sets_of(pairs.select(F.explode(F.array("a", "b")).alias("node")))
    one = sets.select(F.col("node").alias("a"), F.col("shingles").alias("first"))
    two = sets.select(F.col("node").alias("b"), F.col("shingles").alias("second"))
    shared = F.size(F.array_intersect("first", "second"))
    found = keep(
        pairs.join(two, "b").join(one, "a")
        .select(*pairs.columns, shared.alias("shared"), (F.size("first") + F.size("second")).alias("sizes"))
        .where(F.lit(100) * F.col("shared") >= F.lit(percent) * (F.col("sizes") - F.col("shared")))
        .select(pairs.columns), "links")
    discard(sets)
    return found


def _merged(members: DataFrame, links: DataFrame) -> DataFrame:
    """The members with components that links (own, other) join named alike, as
    far as two steps along the links reach. Equal names always mean connected;
    what stays apart here is joined by later levels or at the end."""
    both = links.select(F.col("own").alias("x"), F.col("other").alias("y")).distinct()
    both = both.unionByName(both.select(F.col("y").alias("x"), F.col("x").alias("y")))
    near = both.groupBy("x").agg(F.min(F.least("x", "y")).alias("name"))
    names = keep(both.join(near.withColumnRenamed("x", "y"), "y").groupBy("x").agg(F.min("name").alias("name")), "names")
    return members.join(names.withColumnRenamed("x", "component"), "component", "left").withColumn(
        "component", F.coalesce("name", "component")).drop("name")


def similar_sets(docs: DataFrame, classes: DataFrame, percent: int = PERCENT) -> DataFrame | None:
    """node, component over the distinct sets `classes` (node, doc_id, text_key,
    n_shingles, tokens, sketch), or None if no two are linked.

    Each of TREES independent trees first branches its documents by BRANCHES
    min-hashes, so documents stay together where they share the smallest token.
    In every node they are held against its centre, which joins most groups of
    copies at once; links within a component change nothing. A node of at most
    SMALL_NODE documents and SMALL_SHINGLES shingles is compared exhaustively by
    one task. Of a larger one with at most FEW_OUTSIDE documents outside its
    largest component, those are compared with all the others. Each level
    starts from the components that the links before it have joined. Larger nodes
    branch again into CHILDREN nodes by TOKENS min-hashes each, of functions that
    no other path uses, so that trees and levels are independent: of a pair at three quarters 5 of 6 trees keep it together at any
    depth, all trees miss it six times in a million, and pairs that share little
    part soon. What is left at MAX_DEPTH is compared whatever its size.

    Sketches alone tell which documents may be similar at all; full sets are made
    from the texts of these only, for the step that confirms them."""
    node_sketches = classes.select("node", "sketch")

    def sets_of(nodes: DataFrame) -> DataFrame:
        named = keep(classes.select("node", "doc_id", "text_key").join(nodes.distinct(), "node"), "named")
        sets = keep(shingle_sets(docs, named), "sets")
        discard(named)
        return sets

    level = classes.select("node", "n_shingles", F.posexplode("tokens")).select(
        F.xxhash64("pos", "col").alias("path"), "node", "n_shingles")
    members = _shared(level)
    stars = _stars(members, classes.select("node", "sketch", "n_shingles"), percent)
    links = _confirmed(stars, sets_of, percent)
    discard(stars)
    labelled = _merged(
        members.select("path", "node", "n_shingles", F.col("node").alias("component")),
        links.select(F.col("a").alias("own"), F.col("b").alias("other")))
    read = [members]
    for depth in range(1, MAX_DEPTH + 1):
        labelled = keep(labelled, "labelled")
        discard(*read)
        largest = keep(
            labelled.groupBy("path", "component").agg(F.count("*").alias("count"), F.sum("n_shingles").alias("size"))
            .groupBy("path").agg(
                F.sum("count").alias("n"), F.sum("size").alias("size"), F.max(F.struct("count", "component")).alias("top"))
            .select("path", F.col("top.component").alias("main"), (F.col("n") - F.col("top.count")).alias("others"),
                    ((F.col("n") <= SMALL_NODE) & (F.col("size") <= SMALL_SHINGLES)).alias("small"))
            .where("others > 0"), "mixed")
        mixed = keep(labelled.join(largest, "path").join(node_sketches, "node"), "compared")
        discard(labelled, largest)
        found = _joined_inside(mixed.where("small"), sets_of, percent)
        links = links.unionByName(found.select("a", "b"))
        large = mixed.where("not small")
        if large.isEmpty():
            break
        few = large if depth == MAX_DEPTH else large.where(F.col("others") <= FEW_OUTSIDE)
        pairs = keep(_across(few, percent), "pairs")
        across = _confirmed(pairs, sets_of, percent)
        discard(pairs)
        links = links.unionByName(across.select("a", "b"))
        large = large.where(F.col("others") > FEW_OUTSIDE)
        if depth == MAX_DEPTH or large.isEmpty():
            break
        branched = _branches(_merged(large, found.unionByName(across)), sets_of)
        read, labelled = [mixed, branched], branched.drop("n")
    discard(mixed)
    return None if links.isEmpty() else connected_components(links)


def child_paths(shingles: np.ndarray, paths: np.ndarray) -> np.ndarray:
    """Per path the paths of the CHILDREN nodes that a set of shingles goes to. Each
    is named by TOKENS min-hashes whose functions the path and the child determine."""
    seeds = mix(paths.view(U)[:, None] ^ mix(np.arange(1, CHILDREN * TOKENS + 1, dtype=U)))
    tokens = np.array([seeded_min_hashes(shingles.view(U), own) for own in seeds]).reshape(-1, CHILDREN, TOKENS)
    names = seeds[:, ::TOKENS]
    for k in range(TOKENS):
        names = mix(names * U(0xA0761D6478BD642F) + tokens[:, :, k])
    return names.view(np.int64)


def _branches(members: DataFrame, sets_of: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The members (path, node, n_shingles, component) of large nodes in the nodes
    that these branch into. A document's full set is read once for all its paths."""
    paths = keep(members.groupBy("node", "n_shingles", "component").agg(F.collect_list("path").alias("paths")), "large")
    sets = sets_of(paths.select("node"))

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                found = [child_paths(s, p).ravel() for s, p in zip(frame["shingles"], frame["paths"])]
                times = [len(x) for x in found]
                yield pd.DataFrame({"path": np.concatenate(found)} | {
                    c: np.repeat(frame[c].to_numpy(), times) for c in ("node", "n_shingles", "component")})

    branched = _shared(paths.join(sets, "node").mapInPandas(
        run, "path long, node long, n_shingles long, component long"))
    discard(paths, sets)
    return branched


def _shared(members: DataFrame) -> DataFrame:
    """The members of nodes with more than one, and n, each node's size."""
    members = keep(members, "paths")
    nodes = keep(members.groupBy("path").agg(F.count("*").alias("n")).where("n > 1"), "nodes")
    shared = keep(members.join(nodes, "path"), "members")
    discard(members, nodes)
    return shared


def _stars(members: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """One pair (a, b) per document b that is likely similar to the centre a of one
    of its nodes: the smallest a among the clearly similar, or else the most
    similar. A node's centre is the document that shares nodes with most others,
    which in a group of edited copies is close to what they were made from."""
    company = keep(members.groupBy("node").agg(F.sum("n").alias("company")), "company")
    centres = keep(members.join(company, "node").groupBy("path").agg(
        F.max(F.struct("company", "node")).alias("centre")), "centres")
    stars = keep(members.join(centres, "path").where("node <> centre.node").select(
        F.col("centre.node").alias("a"), F.col("node").alias("b")).distinct(), "stars")
    likely = (
        stars.join(sketches.select(F.col("node").alias("b"), F.col("sketch").alias("two"), F.col("n_shingles").alias("n")), "b")
        .join(sketches.select(F.col("node").alias("a"), F.col("sketch").alias("one"), F.col("n_shingles").alias("m")), "a")
        .where(_like_sizes("m", "n", percent))
        .select("a", "b", _agreeing("one", "two").alias("same"))
        .where(F.col("same") >= least_agreeing(SKETCH, percent)))
    clear = F.col("same") >= SKETCH * 0.85
    best = keep(likely.groupBy("b").agg(F.min(F.struct(
        (~clear).alias("unclear"), F.when(~clear, -F.col("same")).alias("rank"), "a")).alias("best")
    ).select("best.a", "b"), "pairs")
    discard(company, centres, stars)
    return best


def _by_node(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One frame per node from rows sorted by path."""
    rest = None
    for frame in frames:
        if rest is not None:
            frame = pd.concat([rest, frame], ignore_index=True)
        if len(frame):
            begins = np.r_[0, np.flatnonzero(np.diff(frame["path"])) + 1]
            for a, b in zip(begins, begins[1:]):
                yield frame.iloc[a:b]
            rest = frame.iloc[begins[-1]:]
    if rest is not None:
        yield rest


def _join(group: np.ndarray, i: np.ndarray, j: np.ndarray) -> None:
    """Give all that the links between i and j connect the smallest index among them."""
    while len(i):
        np.minimum.at(group, np.maximum(group[i], group[j]), np.minimum(group[i], group[j]))
        while (group[group] != group).any():
            group[:] = group[group]
        apart = group[i] != group[j]
        i, j = i[apart], j[apart]


def likely_groups(sketches: np.ndarray, sizes: np.ndarray, components: np.ndarray, percent: int) -> np.ndarray:
    """Per document of a node the group that likely links between different
    components put it in, or -1 where it has none. In order of size, each meets
    only those that are not too large for it; QUICK min-hashes choose the pairs
    whose whole sketches are compared."""
    order = np.argsort(sizes, kind="stable")
    sketches, sizes, components = sketches[order], sizes[order], components[order]
    group, found = np.arange(len(order)), np.zeros(len(order), dtype=bool)
    columns = np.ascontiguousarray(sketches[:, :QUICK].T)
    quick, whole = least_agreeing(QUICK, percent), least_agreeing(SKETCH, percent)
    for a in range(0, len(order), 256):
        rows = slice(a, min(a + 256, len(order)))
        end = np.searchsorted(sizes, sizes[rows.stop - 1] * 100 // percent, side="right")
        same = np.zeros((rows.stop - a, end - a), dtype=np.uint8)
        for column in columns:
            same += column[rows, None] == column[a:end]
        near = (same >= quick) & (components[rows, None] != components[a:end])
        x, y = np.nonzero(np.triu(near, 1) & (100 * sizes[rows, None] >= percent * sizes[a:end]))
        for k in range(0, len(x), 1 << 17):
            i, j = x[k : k + (1 << 17)] + a, y[k : k + (1 << 17)] + a
            alike = (sketches[i] == sketches[j]).sum(axis=1) >= whole
            found[i[alike]] = found[j[alike]] = True
            _join(group, i[alike], j[alike])
    out = np.empty_like(group)
    out[order] = np.where(found, group, -1)
    return out


def linked_groups(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Per set the first one that links reach from it, all compared with all:
    the sizes of their intersections are a product of the matrix of sets and shingles."""
    n, sizes = len(sets), np.array([len(x) for x in sets])
    _, shingle, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    repeated = counts[shingle] > 1
    column = (np.cumsum(counts > 1) - 1)[shingle[repeated]]
    order = np.argsort(column, kind="stable")
    column, row = column[order], np.repeat(np.arange(n), sizes)[repeated][order]
    shared = np.zeros((n, n), dtype=np.float32)
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, 2048):
        a, b = np.searchsorted(column, [first, first + 2048])
        block = np.zeros((n, min(2048, column[-1] + 1 - first)), dtype=np.float32)
        block[row[a:b], column[a:b] - first] = 1
        shared += block @ block.T
    linked = np.array([100 * x.astype(np.int64) >= percent * (size + sizes - x.astype(np.int64))
                       for x, size in zip(shared, sizes)])
    np.fill_diagonal(linked, False)
    group = np.arange(n)
    seen = ~linked.any(axis=1)
    for i in range(n):
        reached = np.array([i]) if not seen[i] else np.zeros(0, dtype=int)
        while len(reached):
            seen[reached], group[reached] = True, i
            reached = np.flatnonzero(linked[reached].any(axis=0) & ~seen)
    return group


def _joined_inside(nodes: DataFrame, sets_of: Callable[[DataFrame], DataFrame], percent: int) -> DataFrame:
    """Pairs (a, b, own, other) of documents that links within a node connect,
    and their components, which differ. Only documents with a likely partner
    bring their full sets, once for each group of them: a group is named by its
    documents, so that several nodes that hold it name it alike."""

    def partners(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for node in _by_node(frames):
            group = likely_groups(
                np.stack(node["sketch"].tolist()), node["n_shingles"].to_numpy(), node["component"].to_numpy(), percent)
            found = group >= 0
            if found.any():
                names = np.zeros(len(group), dtype=U)
                np.add.at(names, group[found], mix(node["node"].to_numpy()[found].view(U) + U(1)))
                yield node.loc[found, ["node", "component"]].assign(path=names[group[found]].view(np.int64))

    def connected(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for node in _by_node(frames):
            group = linked_groups(node["shingles"].tolist(), percent)
            names, components = node["node"].to_numpy(), node["component"].to_numpy()
            found = components != components[group]
            if found.any():
                yield pd.DataFrame({
                    "a": names[group[found]], "b": names[found], "own": components[group[found]], "other": components[found]})

    likely = keep(nodes.select("path", "node", "n_shingles", "component", "sketch").repartition("path").sortWithinPartitions(
        "path").mapInPandas(partners, "node long, component long, path long").distinct(), "likely")
    sets = sets_of(likely.select("node"))
    links = keep(likely.join(sets, "node").repartition("path").sortWithinPartitions("path").mapInPandas(
        connected, "a long, b long, own long, other long").distinct(), "links")
    discard(likely, sets)
    return links


def _across(nodes: DataFrame, percent: int) -> DataFrame:
    """Likely similar pairs of one node's documents from different components,
    one of them outside the largest."""
    nodes = nodes.withColumn("bits", _low_bits("sketch"))
    outside = nodes.where("component <> main").select(
        "path", F.col("bits").alias("low"), F.col("node").alias("a"), F.col("component").alias("own"), F.col("sketch").alias("one"),
        F.col("n_shingles").alias("m"))
    everyone = nodes.select("path", "bits", F.col("n_shingles").alias("n"), F.col("node").alias("b"), "component", "main", F.col("sketch").alias("two"))
    return outside.join(
        everyone, (outside.path == everyone.path) & (F.col("own") != F.col("component"))
        & ((F.col("component") == F.col("main")) | (F.col("a") < F.col("b")))
        & _like_sizes("m", "n", percent) & _maybe_similar("low", "bits")
        & (_agreeing("one", "two") >= least_agreeing(SKETCH, percent))
    ).select("a", "b", "own", F.col("component").alias("other")).distinct()


def near_duplicates(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """One row per document: doc_id, text_key, n_shingles, component_id and kept.

    Documents are linked when 100 times their shared five-word shingles are at
    least `percent` times all their shingles together; component_id is the
    smallest id that links reach. kept marks the document of that id. A text of
    fewer than five words has one shingle of them all; a missing text or one
    without words has none and is linked with nothing. Documents with equal sets
    are one class and are compared once. Rows that repeat an id are documents of
    their own with that id, told apart by text_key."""
    rows = keep(sketches(docs), "sketches")
    name = ["set_a", "set_b", "n_shingles"]
    classes = keep(
        rows.where("n_shingles > 0").groupBy(*name)
        .agg(F.min("doc_id").alias("least"), F.min(F.struct("doc_id", "text_key", "tokens", "sketch")).alias("one"))
        .select(F.monotonically_increasing_id().alias("node"), *name, "least", "one.*"), "classes")
    components = similar_sets(docs, classes.select("node", "doc_id", "text_key", "n_shingles", "tokens", "sketch"), percent)
    named = classes.select("node", *name, "least")
    if components is not None:
        joined = keep(named.join(components, "node", "left").withColumn(
            "component", F.coalesce("component", "node")), "classes")
        smallest = joined.groupBy("component").agg(F.min("least").alias("component_id"))
        named = joined.join(smallest, "component")
    else:
        named = named.withColumn("component_id", F.col("least"))
    ids = keep(named.select(*name, "component_id"), "components")
    discard(classes, *([joined] if components is not None else []))
    found = rows.drop("tokens", "sketch").join(ids, name, "left")
    component = F.coalesce("component_id", "doc_id")
    return found.select(
        "doc_id", "text_key", "n_shingles", component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))
