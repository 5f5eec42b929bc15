"""An adaptive radix tree: a byte-wise trie whose nodes grow with their branches.

A node starts with room for 4 branches and moves to layouts for 16, 48 and 256
as it fills. Bytes that all keys below a node share are kept in the node itself,
so a chain without branches is one node.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

NONE = 255


class SortedBranches:
    """Up to `room` branches, found by their byte in a sorted list."""

    __slots__ = ("room", "signs", "nodes")

    def __init__(self, room: int = 4) -> None:
        self.room, self.signs, self.nodes = room, bytearray(), []

    def find(self, sign: int) -> Node | None:
        at = self.signs.find(sign)
        return self.nodes[at] if at >= 0 else None

    def put(self, sign: int, node: Node) -> bool:
        """Add a branch or replace one; False if there is no room."""
        at = bisect_left(self.signs, sign)
        if at < len(self.signs) and self.signs[at] == sign:
            self.nodes[at] = node
        elif len(self.nodes) == self.room:
            return False
        else:
            insort(self.signs, sign)
            self.nodes.insert(at, node)
        return True

    def items(self) -> Iterator[tuple[int, Node]]:
        return zip(self.signs, self.nodes)

    def grown(self) -> SortedBranches | IndexedBranches:
        larger = SortedBranches(16) if self.room == 4 else IndexedBranches()
        for sign, node in self.items():
            larger.put(sign, node)
        return larger


class IndexedBranches:
    """Up to 48 branches, with the place of each of the 256 possible bytes in an index."""

    __slots__ = ("index", "nodes")

    def __init__(self) -> None:
        self.index, self.nodes = bytearray([NONE]) * 256, []

    def find(self, sign: int) -> Node | None:
        at = self.index[sign]
        return None if at == NONE else self.nodes[at]

    def put(self, sign: int, node: Node) -> bool:
        at = self.index[sign]
        if at != NONE:
            self.nodes[at] = node
        elif len(self.nodes) == 48:
            return False
        else:
            self.index[sign] = len(self.nodes)
            self.nodes.append(node)
        return True

    def items(self) -> Iterator[tuple[int, Node]]:
        return ((sign, self.nodes[at]) for sign, at in enumerate(self.index) if at != NONE)

    def grown(self) -> DirectBranches:
        larger = DirectBranches()
        for sign, node in self.items():
            larger.put(sign, node)
        return larger


class DirectBranches:
    """One place for each of the 256 possible bytes."""

    __slots__ = ("nodes",)

    def __init__(self) -> None:
        self.nodes: list[Node | None] = [None] * 256

    def find(self, sign: int) -> Node | None:
        return self.nodes[sign]

    def put(self, sign: int, node: Node) -> bool:
        self.nodes[sign] = node
        return True

    def items(self) -> Iterator[tuple[int, Node]]:
        return ((sign, node) for sign, node in enumerate(self.nodes) if node is not None)


class Node:
    """A node with the bytes from its parent's branch on, its branches, and the value of the key that ends here."""

    __slots__ = ("path", "branches", "value")

    def __init__(self, path: bytes, value: object = None) -> None:
        self.path, self.value, self.branches = path, value, SortedBranches()

    def put(self, node: Node) -> None:
        """Add or replace the branch that starts with the first byte of `node`'s path."""
        if not self.branches.put(node.path[0], node):
            self.branches = self.branches.grown()
            self.branches.put(node.path[0], node)


def _shared(a: bytes, b: bytes) -> int:
    """How many bytes `a` and `b` share at the start."""
    if a == b:
        return len(a)
    return next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))


class RadixTree:
    """Keys of any length, one a prefix of another or not, each with a value that isn't None."""

    def __init__(self) -> None:
        self.root = Node(b"")

    def insert(self, key: bytes, value: object) -> None:
        """Add a key or replace its value."""
        node, at = self.root, 0
        while at < len(key):
            following = node.branches.find(key[at])
            if following is None:
                node.put(Node(key[at:], value))
                return
            same = _shared(following.path, key[at : at + len(following.path)])
            if same < len(following.path):
                # The key leaves the shared path, so a node is put in where they part.
                fork = Node(following.path[:same])
                following.path = following.path[same:]
                fork.put(following)
                node.put(fork)
                following = fork
            node, at = following, at + same
        node.value = value

    def bottom_up(self) -> Iterator[tuple[Node, int]]:
        """Every node after all nodes below it, with the length of the key down to its end."""
        waiting, found = [(self.root, 0)], []
        while waiting:
            node, end = waiting.pop()
            found.append((node, end))
            waiting.extend((below, end + len(below.path)) for _, below in node.branches.items())
        return reversed(found)
