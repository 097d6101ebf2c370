"""An adaptive radix tree over byte strings.

A node keeps the bytes that all its keys share as one path and lays out its
children by their number: a short sorted list, an index of 256 bytes into a
list, or 256 slots.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

from cabflow.llm.merging import shared_prefix

#: Most children of a node that lists them, and of one that looks them up by an index.
LISTED, INDEXED = 16, 48


class Node:
    """Children hang by one byte each; ``path`` follows that byte and ``items`` end behind the path."""

    __slots__ = ("path", "items", "size", "bytes", "children")

    def __init__(self, path: bytes) -> None:
        self.path = path
        self.items: list = []
        self.size = 0
        self.bytes = bytearray()
        self.children: list[Node | None] = []

    def child(self, byte: int) -> Node | None:
        if self.size <= LISTED:
            at = self.bytes.find(byte)
            return self.children[at] if at >= 0 else None
        if self.size <= INDEXED:
            return self.children[self.bytes[byte] - 1] if self.bytes[byte] else None
        return self.children[byte]

    def add(self, byte: int, child: Node) -> None:
        """Hang a child by a byte that has none yet; the layout grows where it is full."""
        if self.size == LISTED:
            index = bytearray(256)
            for at, known in enumerate(self.bytes, 1):
                index[known] = at
            self.bytes = index
        elif self.size == INDEXED:
            self.children = [self.children[at - 1] if at else None for at in self.bytes]
        self.size += 1
        if self.size <= LISTED:
            at = bisect_left(self.bytes, byte)
            self.bytes.insert(at, byte)
            self.children.insert(at, child)
        elif self.size <= INDEXED:
            self.children.append(child)
            self.bytes[byte] = self.size
        else:
            self.children[byte] = child

    def replace(self, byte: int, child: Node) -> None:
        if self.size <= LISTED:
            self.children[self.bytes.find(byte)] = child
        elif self.size <= INDEXED:
            self.children[self.bytes[byte] - 1] = child
        else:
            self.children[byte] = child


class RadixTree:
    """Items by byte string; equal keys share a node."""

    def __init__(self) -> None:
        self.root = Node(b"")

    def insert(self, key: bytes, item: object) -> None:
        up, node, at = None, self.root, 0
        while True:
            shared = shared_prefix(node.path, key[at : at + len(node.path)])
            if shared < len(node.path):
                fork = Node(node.path[:shared])
                fork.add(node.path[shared], node)
                if up is None:
                    self.root = fork
                else:
                    up.replace(key[at - 1], fork)
                node.path, node = node.path[shared + 1 :], fork
            at += shared
            if at == len(key):
                node.items.append(item)
                return
            below = node.child(key[at])
            if below is None:
                below = Node(key[at + 1 :])
                below.items.append(item)
                node.add(key[at], below)
                return
            up, node, at = node, below, at + 1

    def from_below(self) -> Iterator[tuple[Node, int, Node | None]]:
        """Every node after those below it, with the length of the key before its path and the node above it."""
        nodes: list[tuple[Node, int, Node | None]] = [(self.root, 0, None)]
        for node, start, _ in nodes:
            nodes += [(child, start + len(node.path) + 1, node) for child in node.children if child is not None]
        return reversed(nodes)
