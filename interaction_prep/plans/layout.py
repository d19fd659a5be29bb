"""Where each job writes. Source and target are separate path segments, so two different
pairs of names can never share a folder."""

from __future__ import annotations

import posixpath
from urllib.parse import quote


def _segment(name: str) -> str:
    """A folder name for any category; the prefix keeps '', '.' and '..' from naming other folders."""
    return "category-" + quote(name, safe="")


def dense_path(root: str, category: str) -> str:
    return posixpath.join(root, "dense_reviews", _segment(category))


def pair_path(root: str, source: str, target: str) -> str:
    return posixpath.join(root, "pairs", _segment(source), _segment(target))


def aligned_path(pair_root: str, name: str) -> str:
    return posixpath.join(pair_root, "aligned", name)


def extended_path(pair_root: str, domain: str, node_type: str) -> str:
    return posixpath.join(pair_root, "extended", domain, f"{node_type}s")


def graph_path(pair_root: str, name: str) -> str:
    return posixpath.join(pair_root, "graph", name)
