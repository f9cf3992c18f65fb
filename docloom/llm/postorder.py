"""Postorder layout of a Merkle tree in an append-only log, where each node is written as soon as it is complete."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from hashlib import sha256
from itertools import count


@dataclass(frozen=True)
class TreeShape:
    """A tree in which each group of ``fanout`` consecutive nodes shares a parent. A level's last group may be smaller.

    Leaves are at level 0. In a single-leaf tree, the leaf is the root.
    """

    leaves: int
    fanout: int

    @cached_property
    def height(self) -> int:
        return next(level for level in count() if self.fanout**level >= self.leaves)

    def width(self, level: int) -> int:
        return -(-self.leaves // self.fanout**level)

    def run(self, level: int, index: int) -> range:
        """Return the index range of a node and its siblings."""
        start = index - index % self.fanout
        return range(start, min(start + self.fanout, self.width(level)))

    def position(self, level: int, index: int) -> int:
        """Return a node's postorder position.

        A node comes ``level`` positions after its last leaf, and that leaf comes after all full subtrees formed by the
        preceding leaves. Positions within a full subtree therefore stay stable as more leaves are appended.
        """
        leaves_before = min((index + 1) * self.fanout**level, self.leaves) - 1
        return (
            sum(
                leaves_before // self.fanout**subtree_height
                for subtree_height in range(self.height)
            )
            + level
        )

    def completed(
        self, level: int, start_index: int, digests: Iterable[str], max_level: int
    ) -> Iterator[tuple[int, int, str]]:
        """Append nodes at ``level`` from ``start_index``, yielding each node up to ``max_level`` as it is completed.

        Nodes are ``(level, index, digest)`` tuples. Only the incomplete sibling group of each level is buffered.
        """
        pending: list[list[str]] = [[] for _ in range(max_level)]
        for index, digest in enumerate(digests, start_index):
            yield level, index, digest
            for child_level in range(level, max_level):
                pending[child_level].append(digest)
                if index != self.run(child_level, index)[-1]:
                    break
                index = index // self.fanout
                digest = sha256("".join(pending[child_level]).encode()).hexdigest()
                pending[child_level].clear()
                yield child_level + 1, index, digest
