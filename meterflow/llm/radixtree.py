"""An adaptive radix tree over byte keys, for use inside tasks.

A node branches on one byte and keeps its children in the smallest layout that
holds them: sorted lists of up to 4 or 16 bytes, an index of all bytes into 48
places, or a place for each of the 256 bytes.  Bytes that all keys below a node
share are kept in the node (path compression), so there is no node without a
branch or a value.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

SORTED_LAYOUTS = (4, 16)
INDEXED_LAYOUT = 48


class Node:
    """``prefix`` follows the byte that leads here; ``value`` belongs to the key that ends here."""

    __slots__ = ("prefix", "value", "room", "bytes", "below")

    def __init__(self, prefix: bytes, value=None):
        self.prefix, self.value = prefix, value
        self.room = SORTED_LAYOUTS[0]
        self.bytes = bytearray()
        self.below: list[Node | None] = []

    def get(self, byte: int) -> Node | None:
        if self.room in SORTED_LAYOUTS:
            at = self.bytes.find(byte)
            return self.below[at] if at >= 0 else None
        if self.room == INDEXED_LAYOUT:
            at = self.bytes[byte]
            return self.below[at - 1] if at else None
        return self.below[byte]

    def put(self, byte: int, child: Node) -> None:
        """Add or replace the child under a byte, in a larger layout if this one is full."""
        if self.room in SORTED_LAYOUTS:
            at = bisect_left(self.bytes, byte)
            if at < len(self.bytes) and self.bytes[at] == byte:
                self.below[at] = child
                return
            if len(self.bytes) < self.room:
                self.bytes.insert(at, byte)
                self.below.insert(at, child)
                return
            self._grow()
            self.put(byte, child)
        elif self.room == INDEXED_LAYOUT:
            if not self.bytes[byte]:
                if len(self.below) == INDEXED_LAYOUT:
                    self._grow()
                    self.below[byte] = child
                    return
                self.below.append(child)
                self.bytes[byte] = len(self.below)
            else:
                self.below[self.bytes[byte] - 1] = child
        else:
            self.below[byte] = child

    def _grow(self) -> None:
        if self.room == SORTED_LAYOUTS[0]:
            self.room = SORTED_LAYOUTS[1]
        elif self.room == SORTED_LAYOUTS[1]:
            index = bytearray(256)
            for place, byte in enumerate(self.bytes, 1):
                index[byte] = place
            self.room, self.bytes = INDEXED_LAYOUT, index
        else:
            self.below = [self.below[place - 1] if place else None for place in self.bytes]
            self.room, self.bytes = 256, bytearray()

    def children(self) -> Iterator[Node]:
        """The children in the order of their bytes."""
        if self.room == INDEXED_LAYOUT:
            return (self.below[place - 1] for place in self.bytes if place)
        return (child for child in self.below if child is not None)


def _shared(prefix: bytes, key: bytes, at: int) -> int:
    """How many bytes of ``prefix`` ``key`` has from ``at`` on."""
    if key.startswith(prefix, at):
        return len(prefix)
    return next((n for n, (a, b) in enumerate(zip(prefix, key[at : at + len(prefix)])) if a != b), len(key) - at)


class RadixTree:
    def __init__(self) -> None:
        self.root: Node | None = None

    def insert(self, key: bytes, value) -> None:
        """Add a key that isn't in the tree yet; ``value`` isn't None."""
        above, edge, node, at = None, 0, self.root, 0
        while node is not None:
            same = _shared(node.prefix, key, at)
            if same < len(node.prefix):
                upper = Node(node.prefix[:same])
                upper.put(node.prefix[same], node)
                node.prefix = node.prefix[same + 1 :]
                self._hang(above, edge, upper)
                node = upper
            at += same
            if at == len(key):
                node.value = value
                return
            above, edge, at = node, key[at], at + 1
            node = node.get(edge)
        self._hang(above, edge, Node(key[at:], value))

    def _hang(self, above: Node | None, edge: int, node: Node) -> None:
        if above is None:
            self.root = node
        else:
            above.put(edge, node)

    def from_leaves(self) -> Iterator[tuple[Node, int, int]]:
        """Every node after its children, with the depths in bytes at which its parent and it end.

        The root's parent ends at -1.
        """
        waiting = [(self.root, -1, False)] if self.root else []
        while waiting:
            node, start, seen = waiting.pop()
            end = start + 1 + len(node.prefix)
            if seen:
                yield node, start, end
            else:
                waiting.append((node, start, True))
                waiting += [(child, end, False) for child in node.children()]
