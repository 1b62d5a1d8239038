"""Plain Python versions of what the corpus operators compute, for small inputs."""

from __future__ import annotations

import re
from collections.abc import Iterable

SPACED = re.compile(r"[^\x20\x09-\x0D]+")
ALNUM = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def lowered(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def components(nodes: Iterable[int], links: Iterable[tuple[int, int]]) -> dict[int, int]:
    """Each node's smallest reachable node."""
    parent = {n: n for n in nodes}

    def root(x: int) -> int:
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    return {n: root(n) for n in parent}


def shingles(text: str | None) -> frozenset:
    words = SPACED.findall(lowered(text))
    if len(words) < 5:
        return frozenset([tuple(words)] if words else [])
    return frozenset(tuple(words[k : k + 5]) for k in range(len(words) - 4))


def near_duplicates(docs: dict[int, str | None]) -> dict[int, tuple[int, int]]:
    sets = {i: shingles(t) for i, t in docs.items()}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    named = components(sets, links)
    return {i: (len(s), named[i]) for i, s in sets.items()}


def repeated_runs(docs: dict[int, str | None], length: int) -> dict[int, list[tuple[int, int]]]:
    """Byte runs covered by a string of ``length`` bytes that also starts earlier."""
    seen: set[bytes] = set()
    found = {}
    for doc in sorted(docs):
        raw, runs = (docs[doc] or "").encode(), []
        for k in range(len(raw) - length + 1):
            part = raw[k : k + length]
            if part not in seen:
                seen.add(part)
            elif runs and k <= runs[-1][1]:
                runs[-1] = (runs[-1][0], k + length)
            else:
                runs.append((k, k + length))
        found[doc] = runs
    return found
