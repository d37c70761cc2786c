"""Sorting byte strings with long common prefixes: multikey quicksort to a
shallow depth, then a blind trie for each group that is still together."""

from __future__ import annotations

SHALLOW = 32
_STEP = 4


def common_prefix(a: bytes, b: bytes) -> int:
    """The length of the longest common prefix."""
    n = min(len(a), len(b))
    x = int.from_bytes(a[:n]) ^ int.from_bytes(b[:n])
    return n - (x.bit_length() + 7) // 8


class _Branch:
    """An inner node of a blind trie: only the byte at `depth` is looked at."""

    __slots__ = ("depth", "children")

    def __init__(self, depth: int, children: dict):
        self.depth, self.children = depth, children


def blind_trie_order(strings: list[bytes], members: list[int]) -> list[tuple[int, int]]:
    """(member, common prefix with the one before it) in sorted order.

    A string walks down the trie by the branching bytes alone to some leaf, is
    compared with that leaf's string once, and is inserted where they part.
    Leaves are lists of equal strings; a string's end sorts before any byte."""
    root: list | _Branch = [members[0]]
    for i in members[1:]:
        s = strings[i]
        node = root
        while isinstance(node, _Branch):
            node = node.children.get(s[node.depth : node.depth + 1]) or next(iter(node.children.values()))
        other = strings[node[0]]
        common = common_prefix(s, other)
        if common == len(s) == len(other):
            node.append(i)
            continue
        parent, node = None, root
        while isinstance(node, _Branch) and node.depth < common:
            parent, node = node, node.children[s[node.depth : node.depth + 1]]
        if isinstance(node, _Branch) and node.depth == common:
            node.children[s[common : common + 1]] = [i]
            continue
        branch = _Branch(common, {other[common : common + 1]: node, s[common : common + 1]: [i]})
        if parent is None:
            root = branch
        else:
            parent.children[s[parent.depth : parent.depth + 1]] = branch
    ordered: list[tuple[int, int]] = []
    stack: list[tuple] = [(root, 0)]
    while stack:
        node, common = stack.pop()
        if isinstance(node, _Branch):
            keys = sorted(node.children, reverse=True)
            stack += [(node.children[k], node.depth) for k in keys[:-1]]
            stack.append((node.children[keys[-1]], common))
        else:
            ordered.append((node[0], common))
            ordered += [(i, len(strings[i])) for i in node[1:]]
    return ordered


def deep_shallow_order(strings: list[bytes], shallow: int = SHALLOW) -> list[tuple[int, int]]:
    """(index, common prefix with the string before it) in sorted order. Strings
    that part before `shallow` bytes only have a bound on their common prefix,
    which is below it."""
    ordered: list[tuple[int, int]] = []
    stack: list[tuple[list[int], int]] = [(list(range(len(strings))), 0)]
    while stack:
        members, depth = stack.pop()
        if len(members) == 1:
            ordered.append((members[0], 0))
        elif members and depth >= shallow:
            group = blind_trie_order(strings, members)
            ordered.append((group[0][0], 0))
            ordered += group[1:]
        elif members:
            keys = [strings[i][depth : depth + _STEP] for i in members]
            pivot = keys[len(keys) // 2]
            same = [i for i, k in zip(members, keys) if k == pivot]
            stack.append(([i for i, k in zip(members, keys) if k > pivot], depth))
            if len(pivot) < _STEP:  # all of them end here, and are equal
                stack.append((same, shallow))
            else:
                stack.append((same, depth + _STEP))
            stack.append(([i for i, k in zip(members, keys) if k < pivot], depth))
    return ordered
