"""Brute-force reference implementations of the prefix trie and the Merkle manifest."""

import hashlib
from collections import defaultdict


def sha256_hex(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def nulls_first_key(value) -> tuple:
    return value is not None, value


def group_conversations(rows) -> dict[int, list[tuple[str, str]]]:
    """Group (conv_id, turn, role, text) rows into an ordered list of (role, text) per conversation."""
    turns_by_conv = defaultdict(list)
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            turns_by_conv[conv_id].append(
                (nulls_first_key(turn), role or "", text or "")
            )
    return {
        conv_id: [turn[1:] for turn in sorted(turns)]
        for conv_id, turns in turns_by_conv.items()
    }


def build_trie_nodes(conversations: dict[int, list[tuple[str, str]]]) -> list[dict]:
    conv_ids_by_node = defaultdict(list)
    children = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            conv_ids_by_node[tuple(turns[:depth])].append(conv_id)
    for node in conv_ids_by_node:
        if node:
            children[node[:-1]].append(node)

    def collect_subtree(node: tuple) -> list[tuple]:
        return [
            node,
            *(
                descendant
                for child in children[node]
                for descendant in collect_subtree(child)
            ),
        ]

    return [
        {
            "conv_id": conv_ids[0],
            "depth": len(node),
            "parent_conv_id": conv_ids_by_node[node[:-1]][0] if node else None,
            "n_convs": len(conv_ids),
            "n_children": len(children[node]),
            "n_leaves": sum(
                not children[descendant] for descendant in collect_subtree(node)
            ),
            "saved_tokens": sum(
                (len(conv_ids_by_node[descendant]) - 1) * len(descendant[-1][1])
                for descendant in collect_subtree(node)
                if descendant
            ),
            "ends_sha256": sha256_hex(
                ",".join(
                    str(member_id)
                    for member_id in conv_ids
                    if len(conversations[member_id]) == len(node)
                )
            ),
        }
        for node, conv_ids in conv_ids_by_node.items()
    ]


def leaf_of(row: dict) -> str:
    values = (row[name] for name in ("doc_id", "source", "lang", "n_chars", "text"))
    return sha256_hex(
        "".join(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in values
        )
    )


def build_merkle_tree(nodes: list[str], arity: int = 3) -> tuple[str, list[list[dict]]]:
    """Return the Merkle root of the given digests and an inclusion proof for each."""
    proofs, positions = [[] for _ in nodes], range(len(nodes))
    while len(nodes) > 1:
        for proof, position in zip(proofs, positions):
            start = position - position % arity
            proof.append(
                {
                    "left": "".join(nodes[start:position]),
                    "right": "".join(nodes[position + 1 : start + arity]),
                }
            )
        nodes = [
            sha256_hex("".join(nodes[start : start + arity]))
            for start in range(0, len(nodes), arity)
        ]
        positions = [position // arity for position in positions]
    return nodes[0], proofs


def build_audited_manifest(rows: list[dict], get_copy, arity: int = 3) -> list[dict]:
    """Build each row's manifest entry, including the root recomputed from ``get_copy(row)`` and the row's proof."""
    sources = sorted(
        {row["source"] for row in rows},
        key=lambda source: (source is not None, (source or "").encode()),
    )
    sorted_rows = sorted(
        rows, key=lambda row: (nulls_first_key(row["doc_id"]), leaf_of(row))
    )
    source_groups = [
        [row for row in sorted_rows if row["source"] == source] for source in sources
    ]
    subtrees = [
        build_merkle_tree(list(map(leaf_of, source_rows)), arity)
        for source_rows in source_groups
    ]
    root, subroot_proofs = build_merkle_tree(
        [subroot for subroot, _ in subtrees], arity
    )
    entries = []
    for source_rows, (subroot, proofs), subroot_proof in zip(
        source_groups, subtrees, subroot_proofs
    ):
        for row, proof in zip(source_rows, proofs):
            digest = get_copy(row) and leaf_of(get_copy(row))
            for step in proof + subroot_proof if digest else ():
                digest = sha256_hex(step["left"] + digest + step["right"])
            manifest_fields = {
                "doc_id": row["doc_id"],
                "source": row["source"],
                "leaf": leaf_of(row),
                "subroot": subroot,
            }
            audit_fields = {
                "root": root,
                "proof": proof + subroot_proof,
                "folded_root": digest,
                "verified": digest == root,
            }
            entries.append(manifest_fields | audit_fields)
    return entries
