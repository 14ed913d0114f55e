"""A Merkle manifest of a dataset, with a proof for every document.

Documents are the leaves of one tree per source, and the sources' roots are the
leaves of the tree above. A document's proof lists the siblings on its way to
the root; whoever holds the root can check one document without the others.

Proofs are made by pointer jumping. Every node starts with a pointer to its
parent and the siblings it passes on that step. Joining the nodes with
themselves doubles the distance of each pointer and appends the siblings of the
node that it pointed to, so a tree of height h needs log2(h) joins. The leaves
of one run share all their ancestors, so they travel as one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shardmerge.llm.frames import read_documents, saved, text_hash_mod
from shardmerge.operators.ordering import BEFORE, TOTAL, totals_before

FANOUT = 16
STEPS = "array<struct<left:string,right:string>>"
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_TOP = "*"  # names the tree above the sources; theirs are '' for null and else '+' and the source


def digest(*parts: Column) -> Column:
    """Hex sha256 of the joined parts."""
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def leaf_digest(**changed: Column) -> Column:
    """A document's digest: each field as its length in bytes, a colon and its text, or ``-`` if null."""
    texts = [changed.get(name, F.col(name)).cast("string") for name in FIELDS]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def _around(children: Column, place: Column) -> Column:
    """The digests beside one child: those to its left and those to its right."""
    joined = lambda part: F.array_join(F.transform(part, lambda c: c["digest"]), "")
    return F.struct(joined(F.filter(children, lambda c: c["place"] < place)).alias("left"), joined(F.filter(children, lambda c: c["place"] > place)).alias("right"))


def _runs(nodes: DataFrame) -> DataFrame:
    """Gathers each run of nodes under its parent.

    ``size`` is the number of nodes of the tree on this level. A tree of one node
    needs no parent; its run is marked ``lone`` and keeps that node's digest.
    """
    run = F.floor(F.col("place") / FANOUT).alias("place")
    child = F.struct("place", "digest", *[c for c in nodes.columns if c not in ("tree", "height", "place", "size", "digest")])
    found = nodes.groupBy("tree", run).agg(F.max("height").alias("height"), F.max("size").alias("size"), F.array_sort(F.collect_list(child)).alias("children"))
    together = F.sha2(F.array_join(F.transform("children", lambda c: c["digest"]), "").cast("binary"), 256)
    lone, size = F.col("size") == 1, F.ceil(F.col("size") / FANOUT)
    own = F.when(lone, F.col("children")[0]["digest"]).otherwise(together)
    return found.select("tree", (F.col("height") + 1).alias("height"), "place", size.alias("size"), lone.alias("lone"), "children", own.alias("digest"))


def _node(row: str = "") -> Column:
    return F.struct(*[F.col(row + c).alias(c) for c in ("tree", "height", "place")])


def _climb(nodes: DataFrame) -> tuple[DataFrame | None, DataFrame]:
    """Links from every node to its parent, and the trees' roots.

    ``nodes`` holds one level of each tree, with ``key`` naming the node.
    """
    links, roots = None, nodes.where("size = 1")
    while (nodes := nodes.where("size > 1")).take(1):
        runs = saved(_runs(nodes))
        child = F.explode("children").alias("child")
        up = runs.select("height", _node().alias("up"), F.col("digest").alias("reached"), "children", child)
        up = up.select(F.col("child.key").alias("node"), (F.col("height") - 1).alias("height"), "up", "reached", F.array(_around(F.col("children"), F.col("child.place"))).alias("steps"))
        links = up if links is None else links.union(up)
        nodes = runs.select("tree", "height", "place", "size", "digest", _node().alias("key"))
        roots = roots.union(nodes.where("size = 1"))
    return links, roots


def _jump(links: DataFrame, height: int) -> DataFrame:
    """Double every pointer until all of them have reached the root."""
    reach = 1
    while reach < height:
        # a node that somebody points at lies at least ``reach`` levels above the lowest
        above = links.where(F.col("height") > reach).select(F.col("node").alias("_at"), F.col("up").alias("_up"), F.col("reached").alias("_reached"), F.col("subroot").alias("_subroot"), F.col("steps").alias("_steps"))
        links = links.join(above, F.col("up") == F.col("_at"), "left").select(
            "node",
            "height",
            F.col("_up").alias("up"),
            F.coalesce("_reached", "reached").alias("reached"),
            F.coalesce("subroot", "_subroot").alias("subroot"),
            F.when(F.col("_at").isNull(), F.col("steps")).otherwise(F.concat("steps", "_steps")).alias("steps"),
        )
        links = saved(links)
        reach *= 2
    return links


def merkle_proofs(docs: DataFrame, altered: Column | None = None) -> DataFrame:
    """One row per document: doc_id, leaf, altered, subroot, root and steps.

    Within a source, leaves are ordered by doc_id and then by digest, so nulls
    come first and repeated rows are leaves of their own. ``steps`` lists, from
    the leaf to the root, the digests to the ``left`` and ``right`` of the path,
    each side joined to one text. ``altered``, if given, is carried along: the
    digest of another version of the row, to be checked against the root. A
    table of one document has its leaf as root and no steps; an empty table
    gives no rows.
    """
    tree = F.coalesce(F.concat(F.lit("+"), F.col("source").cast("string")), F.lit(""))
    altered = F.lit(None) if altered is None else altered
    leaves = docs.select("doc_id", tree.alias("tree"), leaf_digest().alias("digest"), altered.cast("string").alias("altered"))
    placed = totals_before(leaves, ["tree"], [F.col("doc_id"), F.col("digest")])
    runs = saved(_runs(placed.select("tree", F.lit(0).alias("height"), F.col(BEFORE).alias("place"), F.col(TOTAL).alias("size"), "digest", "doc_id", "altered")))
    inner, subroots = _climb(runs.select("tree", "height", "place", "size", "digest", _node().alias("key")))
    links = _links_to_root(inner, subroots)
    own, children = F.col("own"), F.col("children")
    found = runs.select(_node().alias("run"), "lone", "children", F.explode("children").alias("own")).join(links, F.col("run") == F.col("node"))
    first = F.when(F.col("lone"), F.array().cast(STEPS)).otherwise(F.array(_around(children, own["place"])))
    return found.select(own["doc_id"].alias("doc_id"), own["digest"].alias("leaf"), own["altered"].alias("altered"), "subroot", F.col("reached").alias("root"), F.concat(first, "steps").alias("steps"))


def _links_to_root(inner: DataFrame | None, subroots: DataFrame) -> DataFrame:
    """For every node above the leaves: its source's root, the root reached, and the steps to it."""
    highest = subroots.agg(F.coalesce(F.max("height"), F.lit(1))).first()[0]
    ranked = totals_before(subroots.select("tree", "digest", "key"), [], [F.col("tree")])
    outer, root = _climb(ranked.select(F.lit(_TOP).alias("tree"), F.lit(highest).alias("height"), F.col(BEFORE).alias("place"), F.col(TOTAL).alias("size"), "digest", "key"))
    links = root.select(F.col("key").alias("node"), "height", F.when(F.lit(False), F.col("key")).alias("up"), F.col("digest").alias("reached"), F.array().cast(STEPS).alias("steps"))
    for part in (inner, outer):
        links = links if part is None else links.union(part.select(links.columns))
    own = subroots.select(F.col("key").alias("_key"), F.col("digest").alias("subroot"))
    links = links.join(own, F.col("node") == F.col("_key"), "left").drop("_key")
    return _jump(saved(links), root.agg(F.coalesce(F.max("height"), F.lit(0))).first()[0])


def folded_root(leaf: Column, steps: Column) -> Column:
    """The root that follows from a leaf and its proof."""
    return F.aggregate(steps, leaf, lambda inner, step: digest(step["left"], inner, step["right"]))


def document_proofs(spark: SparkSession, location: str) -> DataFrame:
    """Proofs of all documents, tried on copies of which a fifth had their text lower-cased."""
    changed = F.when(text_hash_mod("doc_id", 5) == 0, leaf_digest(text=F.translate("text", UPPER, LOWER)))
    proofs = merkle_proofs(read_documents(spark, location), changed)
    siblings = F.array_join(F.transform("steps", lambda s: F.concat(s["left"], s["right"])), "")
    checked = proofs.select("doc_id", "leaf", "subroot", "root", F.sha2(siblings.cast("binary"), 256).alias("proof_sha256"), folded_root(F.coalesce("altered", "leaf"), F.col("steps")).alias("folded_root"))
    return checked.withColumn("verified", F.col("folded_root") == F.col("root"))
