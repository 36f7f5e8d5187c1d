"""Plain single-machine versions of what the text and vector jobs compute."""

from __future__ import annotations

import os
import re
from itertools import combinations

import pyarrow.parquet as pq


def table(scale: str, name: str) -> list[dict]:
    return pq.read_table(os.path.join(os.environ["TEST_DATA_DIR"], scale, f"{name}.parquet")).to_pylist()


def base_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def shingles(text: str | None, width: int) -> frozenset:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    if len(words) < width:
        return frozenset([tuple(words)] if words else [])
    return frozenset(tuple(words[i : i + width]) for i in range(len(words) - width + 1))


def components(nodes, links) -> dict:
    """The smallest node that each node reaches."""
    parent = {node: node for node in nodes}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        a, b = sorted((root(a), root(b)))
        parent[b] = a
    return {node: root(node) for node in nodes}


def similar_texts(texts: dict, width: int, percent: int) -> dict:
    sets = {i: shingles(text, width) for i, text in texts.items()}
    links = [
        (a, b) for a, b in combinations(sets, 2)
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    ]
    return components(sets, links)
