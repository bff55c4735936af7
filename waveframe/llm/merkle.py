"""A Merkle manifest of a dataset: one overall root, a subroot per source, and an inclusion proof per document.

Digests are lower-case hexadecimal SHA-256, and a parent is the hash of its children's concatenated digests. Each group
of ``arity`` consecutive nodes, including a partial last group, is hashed into a parent until one node remains. A proof
(the ``witness`` column) links a leaf to the root with one step per level: the siblings ``before`` and ``after`` the
node on the path.

Proofs are built incrementally. A task appends one aligned block of leaves to a :class:`MerkleFrontier`, which gives
each leaf a partial proof. Block roots are combined in the same way, recursively up through the subroots, and each
root's proof extends all proofs below it. No task holds more than one block, regardless of source size.
"""

import hashlib
from collections.abc import Callable, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_join,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    sha2,
    sort_array,
    struct,
    transform,
    when,
)

from waveframe.llm.corpus import stored
from waveframe.llm.joins import skewed_join
from waveframe.operators.ordering import with_sorted_row_number

DEFAULT_LEAF_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_PROOF_TYPE = "array<struct<before: string, after: string>>"
_PROOF_ARROW_TYPE = pa.list_(pa.struct({"before": pa.string(), "after": pa.string()}))


def leaf_digest(fields: Sequence[Column | str] = DEFAULT_LEAF_FIELDS) -> Column:
    """Hash a row. To avoid ambiguity, each field is encoded as ``<UTF-8 length>:<text>``, or as ``-`` if null."""

    def encode_field(field: Column | str) -> Column:
        text = (col(field) if isinstance(field, str) else field).cast("string")
        return coalesce(
            concat(octet_length(text).cast("string"), lit(":"), text), lit("-")
        )

    return sha2(concat(*map(encode_field, fields)), 256)


def build_manifest(
    docs: DataFrame,
    fields: Sequence[Column | str] = DEFAULT_LEAF_FIELDS,
    received: Sequence[Column | str] | None = None,
    arity: int = 3,
    block_height: int = 6,
) -> DataFrame:
    """Return ``doc_id, source, position, leaf, subroot, root, witness`` for every row.

    ``received`` specifies the same fields as received by a consumer. If given, each row also gets ``folded_root``, the
    root recomputed from those fields and its proof, and ``verified``, which is true if that equals ``root``.

    Leaves are sorted by ``doc_id`` within a source, and subroots by the bytes of ``source``, both with nulls first. A
    single node is its own root. Every row is a leaf, including duplicates, and ties on id are broken by digest. Null
    and empty fields hash differently, texts may have any length, other columns are ignored, and empty input gives
    empty output. A block has ``arity ** block_height`` nodes; the result does not depend on ``block_height``.
    """
    if arity < 2 or block_height < 1:
        raise ValueError("arity must be at least 2 and block_height at least 1")
    leaves = docs.select(
        col("source").cast("string").alias("tree"),
        col("doc_id").cast("long"),
        leaf_digest(fields).alias("digest"),
        (leaf_digest(received) if received else lit("")).alias("received"),
        # Unique tiebreaker, so the sort can split many identical rows across partitions.
        monotonically_increasing_id().alias("row"),
    )
    sort_keys = [col("doc_id"), col("digest"), col("row")]
    builder = _MerkleForestBuilder(arity, block_height)
    numbered_leaves = with_sorted_row_number(
        stored(leaves, "leaves"), ["tree"], sort_keys, "position"
    ).drop("row")
    entries = builder.witnesses(
        numbered_leaves, above=builder.join_subroots
    ).selectExpr(
        "doc_id",
        "tree AS source",
        "position",
        "digest AS leaf",
        "subroot",
        "root",
        "witness",
        "received",
    )
    if received:
        entries = entries.withColumn("folded_root", compute_root_from_proof("received"))
        entries = entries.withColumn("verified", col("folded_root") == col("root"))
    return entries.drop("received")


def compute_root_from_proof(
    leaf: Column | str, proof: Column | str = "witness"
) -> Column:
    """Recompute the Merkle root from a leaf and its inclusion proof."""
    return aggregate(
        proof,
        leaf,
        lambda node, step: sha2(concat(step["before"], node, step["after"]), 256),
    )


def concat_proof_siblings(proof: Column | str = "witness") -> Column:
    """Concatenate a proof's sibling digests into one string, bottom-up and left to right."""
    return array_join(
        transform(proof, lambda step: concat(step["before"], step["after"])), ""
    )


def verify_documents(
    docs: DataFrame,
    manifest: DataFrame,
    root: str,
    fields: Sequence[Column | str] = DEFAULT_LEAF_FIELDS,
) -> DataFrame:
    """Return each row's ``doc_id`` and whether it is ``verified`` as part of the dataset with the trusted ``root``.

    ``docs`` may be any subset of the dataset, and ``manifest`` need not be trusted. Modified or unknown rows get false.
    """
    verified_leaves = (
        manifest.filter(compute_root_from_proof("leaf") == root)
        .select("leaf", lit(True).alias("verified"))
        .distinct()
    )
    leaves = docs.select(
        "doc_id",
        leaf_digest(fields).alias("leaf"),
        monotonically_increasing_id().alias("row"),
    )
    joined = skewed_join(
        stored(leaves, "leaves"), verified_leaves, ["leaf"], ["row"], "left"
    )
    return joined.select("doc_id", coalesce("verified", lit(False)).alias("verified"))


class _Subtree(NamedTuple):
    digest: str
    step: dict[str, str]
    witnesses: list[list[dict[str, str]]]


class MerkleFrontier:
    """The right edge of an incremental Merkle tree: for each level, the complete subtrees that have no parent yet."""

    def __init__(self, arity: int) -> None:
        self._arity = arity
        self._open: dict[int, list[_Subtree]] = {}

    def append(self, digest: str) -> None:
        self._complete(0, digest, [[]])

    def finish(self, min_height: int = 0) -> tuple[str, list[list[dict[str, str]]]]:
        """Hash the remaining partial sibling groups, and return the root and the proof of every appended node."""
        level = min(self._open)
        while len(self._open) > 1 or len(self._open[level]) > 1 or level < min_height:
            self._close(level)
            level = min(self._open)
        (root,) = self._open[level]
        return root.digest, [proof[:-1] for proof in root.witnesses]

    def _complete(
        self, level: int, digest: str, witnesses: list[list[dict[str, str]]]
    ) -> None:
        """Add a complete subtree. Its proofs share one step object, so a later sibling updates them all at once."""
        siblings = self._open.setdefault(level, [])
        step = {"before": "".join(sibling.digest for sibling in siblings), "after": ""}
        for proof in witnesses:
            proof.append(step)
        for sibling in siblings:
            sibling.step["after"] += digest
        siblings.append(_Subtree(digest, step, witnesses))
        if len(siblings) == self._arity:
            self._close(level)

    def _close(self, level: int) -> None:
        children = self._open.pop(level)
        parent = hashlib.sha256(
            "".join(child.digest for child in children).encode()
        ).hexdigest()
        self._complete(
            level + 1,
            parent,
            [proof for child in children for proof in child.witnesses],
        )


class _MerkleForestBuilder(NamedTuple):
    """Builds multiple Merkle trees in parallel from ``tree, position, digest`` rows."""

    arity: int
    block_height: int

    def witnesses(
        self, nodes: DataFrame, above: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Add each node's proof as ``witness``. ``above`` adds the roots' proofs and any columns to propagate down."""
        blocks = stored(self._append_blocks(nodes), "blocks")
        roots = blocks.selectExpr("block.*", "grown.root AS digest")
        root_proofs = (
            above(roots)
            if roots.filter("position > 0").isEmpty()
            else self.witnesses(roots, above)
        )
        inherited_cols = root_proofs.drop(*roots.columns, "witness").columns
        root_proofs = root_proofs.selectExpr(
            "struct(tree, position) AS block", "witness AS extension", *inherited_cols
        )
        members = blocks.join(root_proofs.hint("merge"), "block").selectExpr(
            "block.tree",
            "extension",
            *inherited_cols,
            "inline(arrays_zip(members, grown.witnesses)) AS (member, partial)",
        )
        return members.selectExpr(
            "tree", "member.*", *inherited_cols, "concat(partial, extension) AS witness"
        )

    def join_subroots(self, subroots: DataFrame) -> DataFrame:
        """Combine the roots of all trees into one top-level tree."""

        def add_empty_proof(root: DataFrame) -> DataFrame:
            return root.selectExpr(
                "*", "digest AS root", f"cast(array() AS {_PROOF_TYPE}) AS witness"
            )

        nodes = subroots.selectExpr("'' AS tree", "tree AS source", "digest")
        proofs = self.witnesses(
            with_sorted_row_number(nodes, ["tree"], [col("source")], "position"),
            above=add_empty_proof,
        )
        return proofs.selectExpr(
            "source AS tree", "0L AS position", "digest AS subroot", "root", "witness"
        )

    def _append_blocks(self, nodes: DataFrame) -> DataFrame:
        arity = self.arity

        @arrow_udf(f"struct<root: string, witnesses: array<{_PROOF_TYPE}>>")
        def build_subtrees(blocks: pa.Array, min_heights: pa.Array) -> pa.Array:
            def build_subtree(digests: pa.ListScalar, min_height: int) -> tuple:
                frontier = MerkleFrontier(arity)
                for digest in digests.as_py():
                    frontier.append(digest)
                return frontier.finish(min_height)

            result_type = pa.struct(
                {"root": pa.string(), "witnesses": pa.list_(_PROOF_ARROW_TYPE)}
            )
            return pa.array(
                map(build_subtree, blocks, min_heights.to_pylist()), result_type
            )

        block_key = expr(
            f"struct(tree, position div {arity**self.block_height} AS position) AS block"
        )
        member = struct("position", *nodes.drop("tree", "position").columns)
        blocks = nodes.groupBy(block_key).agg(
            sort_array(collect_list(member)).alias("members")
        )
        # A partial block after full ones is hashed up to their height; a tree's only block needs no extra levels.
        min_height = when(col("block.position") > 0, self.block_height).otherwise(0)
        return blocks.withColumn("grown", build_subtrees("members.digest", min_height))
