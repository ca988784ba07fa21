"""Merkle manifest of a corpus: a root hash that commits to every document, with a short inclusion proof for each.

Each source has a tree over its documents, and their roots, the *subroots*, form a top-level tree. Each level is built
by hashing groups of ``fan_out`` consecutive nodes as hexadecimal text; the last group may be smaller, even a single
node. This repeats until one node remains.

Nodes are stored as rows with parent links, which a recursive query traverses for all documents at once. Each iteration
updates a document's running hash and appends a row with the siblings it used, which avoids repeatedly shuffling a
growing proof. Each iteration still costs a Spark job, so a link spans ``stride`` levels.
"""

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from fairweather.functions.expressions import literal, named_columns, quoted
from fairweather.llm.rows import running_totals
from fairweather.operators.columns import derive_columns
from fairweather.operators.joins import join_summary
from fairweather.sources.filesystem import FileSystem, ManagedFolder, without_wildcards
from fairweather.sources.scratch import materialize

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

# Every proof path ends at the root. To avoid join skew, a node is replicated once per this many descendant leaves.
_LEAVES_PER_COPY = 1 << 14

_STORED, _SUMMARY = "nodes", "_summary.json"

_NODE_COLUMNS = ["tier", "first_leaf", "last_leaf", "digest", "is_subroot", "doc_id"]
_EMPTY_PATH = "CAST(array() AS array<struct<left: binary, right: binary>>)"


class Manifest(NamedTuple):
    """The stored ``nodes`` and the hexadecimal ``root`` hash, which is None for an empty corpus.

    A node is keyed by its ``tier`` (0 for a leaf) and ``first_leaf``, the index of its first descendant leaf. Its row
    holds its ``digest``, its parent's key (``parent_tier``, ``parent_leaf``) and the ``path`` to that parent: the
    ``left`` and ``right`` siblings at each level. The root is at tier ``height`` and is its own parent.
    """

    nodes: DataFrame
    root: str | None
    height: int
    fields: Sequence[str]


def build_manifest(
    docs: DataFrame, fields: Sequence[str] = FIELDS, fan_out: int = 3, stride: int = 4
) -> Manifest:
    """Hash the ``fields`` of every row into a leaf, and build the trees. Only digests are shuffled and stored.

    Sources are sorted in byte order and leaves by ``doc_id``, nulls first, with ties broken by digest. Every row
    becomes a leaf, including duplicates. Null and empty fields hash differently, texts are never truncated, and other
    columns are ignored.

    Args:
        stride: Number of tree levels between stored nodes. Does not affect hashes or proofs.
    """
    if fan_out < 2 or stride < 1 or fan_out**stride > _LEAVES_PER_COPY:
        raise ValueError(
            f"fan_out to the power of stride must be from 2 to {_LEAVES_PER_COPY}"
        )
    hashed = materialize(
        docs.select(
            "source", "doc_id", *named_columns(digest=_leaf_expr(fields), one="1L")
        )
    )
    ranked = running_totals(hashed, ["source", "doc_id", "digest"], "one").rows
    sources = materialize(
        ranked.groupBy("source").agg(
            *named_columns(tree="min(rows_before)", width="count(*)")
        )
    )
    position_exprs = {
        "index": "rows_before - tree",
        "first_leaf": "rows_before",
        "last_leaf": "rows_before",
    }
    leaves = derive_columns(
        join_summary(ranked, sources, ["source"]),
        **position_exprs,
        tier="0",
        is_subroot="false",
    )

    builder = _TreeBuilder(fan_out, stride)
    subroots = builder.grow(
        leaves, sources.selectExpr("coalesce(max(width), 0)").first()[0]
    )
    ranked_subroots = running_totals(
        derive_columns(subroots, one="1L"), ["first_leaf"], "one"
    )
    position_exprs = {
        "tree": "0L",
        "index": "rows_before",
        "width": f"{ranked_subroots.row_count}L",
    }
    root_node = builder.grow(
        derive_columns(ranked_subroots.rows, **position_exprs, is_subroot="true"),
        ranked_subroots.row_count,
    )

    linked_root = derive_columns(
        root_node, parent_tier="tier", parent_leaf="first_leaf", path=_EMPTY_PATH
    )
    nodes = materialize(reduce(DataFrame.unionByName, [*builder.linked, linked_root]))
    root, height = root_node.selectExpr(_to_hex("digest"), "tier").first() or (None, 0)
    return Manifest(nodes, root, height, fields)


def verify_documents(docs: DataFrame, manifest: Manifest) -> DataFrame:
    """Verify each row against the manifest leaf for its ``doc_id`` by recomputing the root from the row's hash.

    Returns ``doc_id``; the manifest's ``leaf``, ``subroot`` and ``root``; the ``proof``, which lists sibling hashes
    bottom-up and left to right; the recomputed ``folded_root``; and ``verified``, which is true if the roots match.

    If several leaves share the row's id, including null, the first with a matching digest is used, falling back to the
    first with that id. A row with no leaf gets nulls and is not verified. Empty input returns no rows.
    """
    leaves = manifest.nodes.where("tier = 0")
    exact_leaves = leaves.groupBy("doc_id", "digest").agg(
        *named_columns(own="min(first_leaf)")
    )
    fallback_leaves = leaves.groupBy("doc_id").agg(
        *named_columns(any_leaf="min(first_leaf)")
    )
    hashed = docs.select("doc_id", *named_columns(digest=_leaf_expr(manifest.fields)))
    joined = join_summary(
        join_summary(hashed, exact_leaves, ["doc_id", "digest"], "left"),
        fallback_leaves,
        ["doc_id"],
        "left",
    )
    anchor_columns = named_columns(
        climber="monotonically_increasing_id()",
        shown="digest",
        first_leaf="coalesce(own, any_leaf)",
    )

    salt_expr = f"explode(sequence(first_leaf DIV {_LEAVES_PER_COPY}, last_leaf DIV {_LEAVES_PER_COPY}))"
    proof_steps = docs.sparkSession.sql(
        _PROOF_PATH_SQL,
        starts=materialize(joined.select("doc_id", *anchor_columns)).join(
            leaves.drop("doc_id"), "first_leaf", "left"
        ),
        above=materialize(
            derive_columns(manifest.nodes.where("tier > 0"), copy=salt_expr)
        ),
        height=manifest.height,
    )
    single_value_aggs = {
        name: f"any_value({name}, true)" for name in ("doc_id", "leaf", "subroot")
    }
    siblings = _concat_digests(
        "sort_array(collect_list(struct(next_tier, siblings))).siblings"
    )
    proofs = proof_steps.groupBy("climber").agg(
        *named_columns(
            **single_value_aggs, siblings=siblings, folded="max_by(folded, next_tier)"
        )
    )
    hex_exprs = {name: _to_hex(name) for name in ("leaf", "subroot")} | {
        "root": f"string({literal(manifest.root)})"
    }
    proof_expr = f"regexp_extract_all({_to_hex('siblings')}, '.{{64}}', 0)"
    results = proofs.select(
        "doc_id",
        *named_columns(**hex_exprs, proof=proof_expr, folded_root=_to_hex("folded")),
    )
    return derive_columns(results, verified="coalesce(folded_root = root, false)")


def find_changed_documents(docs: DataFrame, manifest: Manifest) -> DataFrame:
    """Return each ``doc_id`` whose rows differ from the manifest. Unlike a proof, this also detects missing documents.

    ``rows_gone`` counts unmatched leaves and ``rows_new`` counts unmatched rows, including duplicates. They determine
    whether ``change`` is ``removed``, ``added`` or ``altered``. Null ids form one group, and empty input reports every
    document as removed. Stored leaves are trusted without verification, and only digests are shuffled.
    """
    expected = manifest.nodes.where("tier = 0").select(
        "doc_id", "digest", *named_columns(surplus="-1L")
    )
    actual = docs.select(
        "doc_id", *named_columns(digest=_leaf_expr(manifest.fields), surplus="1L")
    )
    deltas = (
        expected.union(actual)
        .groupBy("doc_id", "digest")
        .agg(*named_columns(surplus="sum(surplus)"))
    )
    counts = named_columns(
        rows_gone="sum(greatest(-surplus, 0))", rows_new="sum(greatest(surplus, 0))"
    )
    change_type = "CASE WHEN rows_new = 0 THEN 'removed' WHEN rows_gone = 0 THEN 'added' ELSE 'altered' END"
    return derive_columns(
        deltas.where("surplus <> 0").groupBy("doc_id").agg(*counts), change=change_type
    )


def write_manifest(manifest: Manifest, folder: str) -> None:
    """Write a manifest to durable storage atomically. An existing manifest is never overwritten."""
    spark = manifest.nodes.sparkSession
    with ManagedFolder(spark, folder, hidden=True) as staging:
        manifest.nodes.write.parquet(f"{staging.path}/{_STORED}")
        summary = {
            "root": manifest.root,
            "height": manifest.height,
            "fields": list(manifest.fields),
        }
        staging.write_json(f"{staging.path}/{_STORED}/{_SUMMARY}", summary)
        staging.rename(f"{staging.path}/{_STORED}", f"{folder}/{_STORED}")


def has_manifest(spark: SparkSession, folder: str) -> bool:
    return FileSystem(spark, folder).exists(f"{folder}/{_STORED}")


def read_manifest(
    spark: SparkSession, folder: str, root: str | None = None
) -> Manifest:
    """Read a manifest written by ``write_manifest``. Pass the published ``root`` unless the folder is trusted."""
    if not has_manifest(spark, folder):
        raise FileNotFoundError(f"There is no manifest in {folder}")
    summary = FileSystem(spark, folder).read_json(f"{folder}/{_STORED}/{_SUMMARY}")
    if root not in (None, summary["root"]):
        raise ValueError(
            f"The manifest in {folder} has the root {summary['root']}, not {root}"
        )
    return Manifest(
        spark.read.parquet(without_wildcards(f"{folder}/{_STORED}")), **summary
    )


def _leaf_expr(fields: Sequence[str]) -> str:
    """Build the leaf hash expression. Each field is encoded as ``<byte length>:<value>``, or ``-`` if null."""
    values = (f"CAST({quoted(name)} AS STRING)" for name in fields)
    parts = (
        f"coalesce(concat(octet_length({value}), ':', {value}), '-')"
        for value in values
    )
    return f"unhex(sha2(concat({', '.join(parts)}), 256))"


def _to_hex(digests: str) -> str:
    return f"lower(hex({digests}))"


def _hash(digests: str) -> str:
    """Build the expression that hashes concatenated child digests into their parent digest."""
    return f"unhex(sha2({_to_hex(digests)}, 256))"


def _concat_digests(digests: str) -> str:
    return f"aggregate({digests}, X'', (joined, digest) -> concat(joined, digest))"


def _proof_step(running_hash: str) -> str:
    """Build a node's select list: parent key, digest if it is a subroot, siblings, and the updated running hash."""
    return f"""parent_tier, parent_leaf, IF(is_subroot, digest, NULL),
               aggregate(path, X'', (siblings, level) -> concat(siblings, level.left, level.right)),
               aggregate(path, {running_hash}, (own, level) -> {_hash("concat(level.left, own, level.right)")})"""


# LIMIT ALL disables Spark's row limit for recursive CTEs. The tree height bounds the recursion.
_PROOF_PATH_SQL = f"""
    WITH RECURSIVE climb (climber, copy, doc_id, leaf, next_tier, next_leaf, subroot, siblings, folded) AS (
        SELECT climber, first_leaf DIV {_LEAVES_PER_COPY}, doc_id, digest, {_proof_step("shown")}
        FROM {{starts}}
        UNION ALL
        SELECT climber, climb.copy, NULL, NULL, {_proof_step("folded")}
        FROM climb JOIN {{above}} node ON tier = next_tier AND first_leaf = next_leaf AND node.copy = climb.copy
        WHERE next_tier < {{height}})
    SELECT * FROM climb LIMIT ALL"""


class _TreeBuilder:
    """Builds trees in parallel from nodes with a ``tree`` id, an ``index`` within their level and its ``width``.

    The children of one stored parent form a *tile*. Tiles are small and independent, regardless of tree size.
    """

    def __init__(self, fan_out: int, stride: int) -> None:
        self.fan_out = fan_out
        self.stride = stride
        self.tile = fan_out**stride
        self.linked: list[DataFrame] = []

    def grow(self, nodes: DataFrame, max_width: int) -> DataFrame:
        """Build the trees and return their roots. All other nodes are appended to ``linked``."""
        roots = []
        while max_width > 1:
            roots.append(nodes.where("width = 1").select(*_NODE_COLUMNS))
            tiles = materialize(
                self._tiles(nodes.where("width > 1"), tier=len(self.linked) + 1)
            )
            self.linked.append(self._members(tiles))
            nodes = derive_columns(tiles, width=f"(width - 1) DIV {self.tile} + 1")
            max_width = (max_width - 1) // self.tile + 1
        return reduce(DataFrame.union, roots, nodes.select(*_NODE_COLUMNS))

    def _tiles(self, nodes: DataFrame, tier: int) -> DataFrame:
        """Return one parent per tile, with its ``members`` and the digests at every level up to the parent."""
        members = named_columns(
            members=f"sort_array(collect_list(struct(index, {', '.join(_NODE_COLUMNS)})))"
        )
        tiles = nodes.groupBy(
            "tree", "width", *named_columns(tile=f"index DIV {self.tile}")
        ).agg(*members)
        tiles = derive_columns(tiles, level_0="members.digest")
        for level in range(self.stride):
            children = _concat_digests(f"slice(level_{level}, start, {self.fan_out})")
            parents = f"transform(sequence(1, size(level_{level}), {self.fan_out}), start -> {_hash(children)})"
            next_level = f"IF({self._has_several(level)}, {parents}, level_{level})"
            tiles = derive_columns(tiles, **{f"level_{level + 1}": next_level})
        return derive_columns(
            tiles.withColumnRenamed("tile", "index"),
            tier=str(tier),
            first_leaf="members[0].first_leaf",
            last_leaf="array_max(members.last_leaf)",
            digest=f"level_{self.stride}[0]",
            is_subroot="false",
            doc_id="IF(false, members[0].doc_id, NULL)",
        )

    def _members(self, tiles: DataFrame) -> DataFrame:
        def siblings_expr(level: int) -> str:
            ancestor_index = f"int(place DIV {self.fan_out**level})"
            left_count = f"{ancestor_index} % {self.fan_out}"
            left = _concat_digests(
                f"slice(level_{level}, {ancestor_index} - {left_count} + 1, {left_count})"
            )
            right = _concat_digests(
                f"slice(level_{level}, {ancestor_index} + 2, {self.fan_out - 1} - {left_count})"
            )
            return f"IF({self._has_several(level)}, named_struct('left', {left}, 'right', {right}), NULL)"

        path = (
            f"array_compact(array({', '.join(map(siblings_expr, range(self.stride)))}))"
        )
        exploded_members = f"inline(transform(members, (member, place) -> named_struct('member', member, 'path', {path})))"
        links = tiles.selectExpr(
            "tier AS parent_tier", "first_leaf AS parent_leaf", exploded_members
        )
        return links.select(
            *(f"member.{name}" for name in _NODE_COLUMNS),
            "parent_tier",
            "parent_leaf",
            "path",
        )

    def _has_several(self, level: int) -> str:
        """Build a predicate for whether the tree has more than one node ``level`` levels above a tile's members."""
        return f"width > {self.fan_out**level}"
