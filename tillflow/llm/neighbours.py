"""Near-duplicate embeddings by NN-descent.

A neighbour graph starts from random orders: vectors that lie close in a
random projection are compared in runs of bounded length.  Then it is refined:
the neighbours of a vector are compared with one another, as a neighbour's
neighbour is likely a neighbour.  Rounds go on until an audit against brute
force finds the wanted share of the true links.

Lists of neighbours only steer the search.  Whatever is compared also gives
links that join all it can join, so a vector whose list is full of copies still
reaches other groups.  Later rounds compare a few members of every component as
well: large groups then lie close to others and not only to themselves.

Lists of bounded length are saturated where more vectors pass the threshold
than fit.  They are enlarged to all members of the vector's component: these
are compared in blocks of bounded size, which gives the exact number of links
without writing out pairs.

Equal vectors are folded into one with their number first, so copies cost
nothing however many there are.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.llm.tables import checkpointed, components, sorted_groups

# Neighbours in a list before it is enlarged.
NEIGHBOURS = 8
# Vectors compared with each other in one run of a random order.
RUN = 512
# Random orders at the start, and one more in every later round.
ORDERS = 3
# Members of a component that stand for it in the later rounds.
MEMBERS = 8
# Vectors of the audit, and the share of their links that must be found.
AUDITED = 1_024
RECALL = 0.99
MOST_ROUNDS = 8
# Vectors in a block of a component.
BLOCK = 2_048

_PAIRS = "a bigint, b bigint, cosine double"


def _matrix(column) -> np.ndarray:
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return flat.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _pairs(a, b, cosine) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(cosine, pa.float64())], ["a", "b", "cosine"])


def unit_vectors(embeddings: DataFrame) -> DataFrame:
    """(vec_id, unit) of all rows, in double precision.

    ``unit`` is null for vectors that are null, empty or zero, or hold null or
    non-finite components.
    """
    wide = embeddings.select("vec_id", F.col("embedding").cast("array<double>").alias("v"))
    fine = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    norm = F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x))
    # Adding zero makes negative zeros positive ones, which equal vectors may differ in.
    unit = F.transform("v", lambda x: x / F.col("norm") + F.lit(0.0))
    return wide.withColumn("norm", norm).select("vec_id", F.when(fine & (F.col("norm") > 0), unit).alias("unit"))


def folded(rows: DataFrame) -> DataFrame:
    """(vec_id, unit, copies): each vector once, under its smallest vec_id."""
    return rows.where("unit IS NOT NULL AND vec_id IS NOT NULL").groupBy("unit").agg(
        F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")
    ).select("vec_id", "unit", "copies")


def _fingerprint() -> list:
    """128 bits, f and g, that tell vectors apart; null for unusable ones."""
    return [F.when(F.col("unit").isNotNull(), F.xxhash64(F.lit(seed), "unit")).alias(name) for seed, name in enumerate("fg")]


def joining_links(near: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Few of the links in a symmetric matrix, which join all that it joins."""
    source = np.full(len(near), -1)
    left = near.any(axis=1)
    while left.any():
        front = np.flatnonzero(left)[:1]
        left[front] = False
        while len(front):
            reached = near[front] & left
            new = np.flatnonzero(reached.any(axis=0))
            source[new] = front[reached[:, new].argmax(axis=0)]
            left[new] = False
            front = new
    ends = np.flatnonzero(source >= 0)
    return source[ends], ends


def _best(cosine: np.ndarray, ids: np.ndarray, keep: int, threshold: float) -> pa.RecordBatch:
    """The ``keep`` nearest others of every vector, and the joining links."""
    np.fill_diagonal(cosine, -2)
    keep = min(keep, len(ids) - 1)
    near = np.argpartition(-cosine, keep - 1, axis=1)[:, :keep]
    i, j = joining_links(cosine >= threshold)
    i, j = np.concatenate([np.repeat(np.arange(len(ids)), keep), i]), np.concatenate([near.ravel(), j])
    return _pairs(ids[i], ids[j], cosine[i, j])


def ordered_neighbours(vectors: DataFrame, seed: int, threshold: float) -> DataFrame:
    """Nearest neighbours and joining links within runs of one random order."""

    def project(batches):
        for batch in batches:
            unit = _matrix(batch.column("unit"))
            sides = np.random.default_rng(seed).standard_normal((unit.shape[1], 16))
            bits = ((unit @ sides > 0) << np.arange(16)).sum(axis=1)
            # Vectors that are almost equal still spread over many places.
            yield pa.RecordBatch.from_arrays([pa.array(bits.astype(np.int64)), batch.column("vec_id"), batch.column("unit")], ["place", "vec_id", "unit"])

    def compare(batches):
        ids, unit = np.zeros(0, np.int64), None
        for batch in batches:
            if not batch.num_rows:
                continue
            ids = np.concatenate([ids, batch.column("vec_id").to_numpy()])
            new = _matrix(batch.column("unit"))
            unit = new if unit is None or not len(unit) else np.concatenate([unit, new])
            while len(ids) >= 2 * RUN:
                yield _best(unit[:RUN] @ unit[:RUN].T, ids[:RUN], NEIGHBOURS, threshold)
                ids, unit = ids[RUN:], unit[RUN:]
        if len(ids) > 1:
            yield _best(unit @ unit.T, ids, NEIGHBOURS, threshold)

    placed = vectors.mapInArrow(project, "place bigint, vec_id bigint, unit array<double>")
    shuffled = placed.withColumn("tie", F.xxhash64("vec_id", F.lit(seed)))
    return shuffled.repartitionByRange("place", "tie").sortWithinPartitions("place", "tie").select("vec_id", "unit").mapInArrow(compare, _PAIRS)


def _lists(pairs: DataFrame, keep: int) -> DataFrame:
    """The ``keep`` nearest of the pairs of every vector."""
    ranked = pairs.groupBy("a", "b").agg(F.max("cosine").alias("cosine"))
    return ranked.withColumn("rank", F.expr("row_number() OVER (PARTITION BY a ORDER BY cosine DESC, b)")).where(f"rank <= {keep}").drop("rank")


def refined(vectors: DataFrame, graph: DataFrame, threshold: float) -> DataFrame:
    """New pairs among the neighbours of each vector, on both sides, and the
    links that join them."""
    both = _lists(graph.union(graph.select("b", "a", "cosine")), 2 * NEIGHBOURS)
    bars = graph.groupBy("a").agg(F.min("cosine").alias("bar"))
    met = vectors.join(bars, F.expr("vec_id = a")).select("vec_id", "unit", "bar").join(both.selectExpr("a AS centre", "b AS vec_id"), "vec_id")

    def compare(batches):
        for rows in sorted_groups(batches, ["centre"]):
            ids, unit = rows["vec_id"].to_numpy(), _matrix(rows["unit"])
            cosine = unit @ unit.T
            np.fill_diagonal(cosine, -2)
            closer, joining = np.nonzero(cosine > rows["bar"].to_numpy()[:, None] + 1e-12), joining_links(cosine >= threshold)
            i, j = (np.concatenate(side) for side in zip(closer, joining))
            yield _pairs(ids[i], ids[j], cosine[i, j])

    return met.repartition("centre").sortWithinPartitions("centre").mapInArrow(compare, _PAIRS)


def _sized(vectors: DataFrame, linked: DataFrame) -> DataFrame:
    """(vec_id, unit, component, members) of all vectors."""
    sizes = linked.groupBy("component").agg(F.count("*").alias("members"))
    homes = vectors.join(linked, F.expr("vec_id = node"), "left").select("vec_id", "unit", F.coalesce("component", "vec_id").alias("component"))
    return homes.join(sizes, "component", "left").select("vec_id", "unit", "component", F.coalesce("members", F.lit(1)).alias("members"))


def audited_recall(links: np.ndarray, found: np.ndarray) -> float:
    """Lowest mean share of a vector's links that were found, over the kinds of
    vectors with about as many links, so that large groups hide no small ones."""
    some = links > 0
    share, kind = found[some] / links[some], np.log2(links[some]).astype(int)
    return min((float(share[kind == k].mean()) for k in np.unique(kind)), default=1.0)


def _audit(vectors: DataFrame, linked: DataFrame, threshold: float, seed: int) -> float:
    """Recall of the links of ``AUDITED`` vectors: a link is found when it lies
    within one component.  Components of every size have a like share."""
    sized = checkpointed(_sized(vectors, linked).withColumn("kind", F.floor(F.log2("members")).cast("int")))
    kinds = {r["kind"]: r["count"] for r in sized.groupBy("kind").count().collect()}
    if not kinds:
        return 1.0
    among = F.create_map(*[F.lit(x) for kind in kinds.items() for x in kind])[F.col("kind")]
    # The smallest of exponential times, each as fast as its kind is rare.
    rows = sized.orderBy(-F.log((F.pmod(F.xxhash64("vec_id", F.lit(seed)), F.lit(1 << 40)) + 1) / float(1 << 40)) * among).limit(AUDITED).collect()
    ids, home = (np.array([r[k] for r in rows]) for k in ("vec_id", "component"))
    unit = np.array([r["unit"] for r in rows])

    def compare(batches):
        links, found = np.zeros((2, len(ids)), np.int64)
        for batch in batches:
            near = _matrix(batch.column("unit")) @ unit.T >= threshold
            near &= batch.column("vec_id").to_numpy()[:, None] != ids
            links += near.sum(axis=0)
            found += (near & (batch.column("component").to_numpy()[:, None] == home)).sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (np.arange(len(ids)), links, found)], ["audited", "links", "found"])

    counted = sized.select("vec_id", "unit", "component").mapInArrow(compare, "audited bigint, links bigint, found bigint")
    sums = counted.groupBy("audited").agg(F.sum("links"), F.sum("found")).collect()
    return audited_recall(np.array([r[1] for r in sums]), np.array([r[2] for r in sums]))


def count_links(vectors: DataFrame, linked: DataFrame, threshold: float) -> DataFrame:
    """(vec_id, near): vectors near each one in its component, itself and all
    copies included."""
    members = vectors.join(linked, F.expr("vec_id = node"))
    blocks = linked.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    dealt = (
        members.join(blocks, "component")
        .withColumn("block", F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("component", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), F.expr("int(block > other)").alias("side"), "vec_id", "unit", "copies")
    )

    def compare(batches):
        for rows in sorted_groups(batches, ["component", "i", "j"]):
            ids, side, unit = rows["vec_id"].to_numpy(), rows["side"].to_numpy(), _matrix(rows["unit"])
            near = unit @ unit.T >= threshold
            np.fill_diagonal(near, True)
            if rows["i"][0] != rows["j"][0]:
                near &= side[:, None] != side
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(near @ rows["copies"].to_numpy())], ["vec_id", "n"])

    found = dealt.repartition("component", "i", "j").sortWithinPartitions("component", "i", "j").mapInArrow(compare, "vec_id bigint, n bigint")
    return found.groupBy("vec_id").agg(F.sum("n").alias("near"))


def near_duplicate_vectors(embeddings: DataFrame, threshold: float = 0.9) -> DataFrame:
    """Link all vectors whose cosine reaches the threshold.

    ``embeddings`` has ``vec_id`` (unique) and ``embedding``, all of one
    length; other columns are ignored.  Returns one row per input row:
    (vec_id, n_links, component_id, kept).  ``component_id`` is the smallest
    vec_id reachable by links, and ``kept`` marks that vector.  Unusable
    vectors, and those without vec_id, have no links.  A row that is there
    twice counts as a copy of itself.
    """
    rows = checkpointed(unit_vectors(embeddings))
    vectors = checkpointed(folded(rows))
    graph = linked = None
    for round_ in range(MOST_ROUNDS):
        seeds = range(100 * round_, 100 * round_ + ORDERS)
        if linked is None:
            found = [ordered_neighbours(vectors, seed, threshold) for seed in seeds]
        else:
            # A few members of each component, others in every round.
            drawn = F.rand(round_) * F.col("members") < MEMBERS
            few = checkpointed(_sized(vectors, linked).where(drawn).select("vec_id", "unit"))
            found = [ordered_neighbours(vectors, seeds[-1] + 1, threshold), *(ordered_neighbours(few, seed, threshold) for seed in seeds)]
        found = checkpointed(reduce(DataFrame.union, found))
        graph = checkpointed(_lists(found if graph is None else found.union(graph), NEIGHBOURS))
        new = checkpointed(refined(vectors, graph, threshold))
        links = found.union(new).where(f"cosine >= {threshold}").select("a", "b")
        graph = checkpointed(_lists(graph.union(new), NEIGHBOURS))
        linked = components(links if linked is None else links.union(linked.select("node", "component")))
        recall = _audit(vectors, linked, threshold, round_)
        if recall >= RECALL:
            break
    else:
        raise RuntimeError(f"only {recall:.3f} of the links were found after {MOST_ROUNDS} rounds")
    near = count_links(vectors, linked, threshold)
    # Vectors without links to others still have their copies.
    named = (
        vectors.join(linked, F.expr("vec_id = node"), "left")
        .join(near, "vec_id", "left")
        .select(*_fingerprint(), (F.coalesce("near", "copies") - 1).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
    )
    found = rows.select("vec_id", *(F.when(F.col("vec_id").isNotNull(), f).alias(n) for n, f in zip(("f", "g"), _fingerprint())))
    return found.join(named, ["f", "g"], "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        F.coalesce(F.expr("vec_id = component_id"), F.lit(True)).alias("kept"),
    )
