"""A SHA-256 Merkle tree that caches each parent's intermediate hash state (midstate) before each child.

A parent is the hash of its children's concatenated hex digests. Each hex digest fills exactly one SHA-256
block, so a cached midstate has already fully processed the child's left siblings.
"""

import hashlib
from collections.abc import Iterable, Sequence
from itertools import batched
from typing import Any, NamedTuple


class Step(NamedTuple):
    """One step of a Merkle path, from a child to its parent."""

    state: Any
    """The parent's midstate after hashing ``left``."""
    left: bytes
    right: bytes
    """``left`` and ``right`` hold the concatenated sibling digests on each side."""

    @classmethod
    def between(cls, left: bytes, right: bytes) -> "Step":
        return cls(hashlib.sha256(left), left, right)


class MidstateTree:
    def __init__(self, digests: Sequence[bytes], arity: int, min_height: int = 0):
        """Hash nodes in groups of up to ``arity`` until one root remains and the height is at least ``min_height``."""
        self.arity, self.levels = arity, []
        while len(digests) > 1 or len(self.levels) < min_height:
            steps, parents = [], []
            for children in batched(digests, arity):
                state = hashlib.sha256()
                for index, child in enumerate(children):
                    steps.append(
                        Step(
                            state.copy(),
                            b"".join(children[:index]),
                            b"".join(children[index + 1 :]),
                        )
                    )
                    state.update(child)
                parents.append(state.hexdigest().encode())
            self.levels.append(steps)
            digests = parents
        (self.top,) = digests

    def path(self, leaf_index: int) -> list[Step]:
        return [
            steps[leaf_index // self.arity**height]
            for height, steps in enumerate(self.levels)
        ]


def compute_root(digest: bytes, path: Iterable[Step]) -> bytes:
    """Compute the root from a digest and its Merkle path. Each step hashes only the digest and its right siblings."""
    for state, _, right in path:
        hasher = state.copy()
        hasher.update(digest + right)
        digest = hasher.hexdigest().encode()
    return digest
