"""The parts of a stored table: data directories and tombstone directories, oldest first.

A tombstone directory lists keys whose rows are logically deleted from all earlier parts.
"""

from collections.abc import Sequence
from itertools import groupby

_TOMBSTONE_MARKER = "/superseded-"


def tombstone_path(version: str, key: Sequence[str]) -> str:
    return f"{version}{_TOMBSTONE_MARKER}{'-'.join(key)}"


def split_generations(paths: Sequence[str]) -> list[tuple[int, list[str]]]:
    """Group consecutive data paths between tombstones, with each group's start index in `paths`."""
    groups = groupby(
        enumerate(paths), key=lambda indexed_path: _TOMBSTONE_MARKER in indexed_path[1]
    )
    data_groups = (list(group) for is_tombstone, group in groups if not is_tombstone)
    return [(group[0][0], [path for _, path in group]) for group in data_groups]


def group_tombstones_by_key(
    paths: Sequence[str],
) -> dict[tuple[str, ...], list[tuple[int, str]]]:
    """Group tombstone paths by their key columns, pairing each with its index in `paths`."""
    tombstones_by_key: dict[tuple[str, ...], list[tuple[int, str]]] = {}
    for index, path in enumerate(paths):
        if key := path.partition(_TOMBSTONE_MARKER)[2]:
            tombstones_by_key.setdefault(tuple(key.split("-")), []).append(
                (index, path)
            )
    return tombstones_by_key
