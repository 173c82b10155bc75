"""Linear-time, non-recursive suffix array construction by greedy grouping (GSACA; Baier, 2016)."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence


def _lyndon_groups(symbols: Sequence) -> tuple[list[int], list[int]]:
    """Group the suffixes by their longest Lyndon prefix.

    Returns each position's group id (the group's first slot in the suffix array) and the nearest
    preceding position in a lower group. The empty suffix occupies slot 0 and is represented by index -1.
    """
    n_suffixes = len(symbols) + 1
    group_ids = [0] * n_suffixes
    previous_smaller = [-1] * n_suffixes
    group_sizes = [0] * n_suffixes
    members: list[Sequence[int]] = [()] * n_suffixes
    positions_by_symbol = defaultdict(list)
    for position, symbol in enumerate(symbols):
        positions_by_symbol[symbol].append(position)
    slot = 1
    for _, positions in sorted(positions_by_symbol.items()):
        members[slot], group_sizes[slot] = positions, len(positions)
        for position in positions:
            group_ids[position] = slot
        slot += len(positions)

    # The highest unprocessed group is final. Appending its prefix to the prefixes of its members' parents moves
    # those parents into new groups above their old ones. Parents with more children in this group rank higher.
    for slot in range(n_suffixes - 1, 0, -1):
        if not group_sizes[slot]:
            continue
        child_counts: dict[int, int] = {}
        for position in members[slot]:
            if group_ids[position] == slot:
                parent = position - 1
                while group_ids[parent] >= slot:
                    parent = previous_smaller[parent]
                previous_smaller[position] = parent
                if parent >= 0:
                    child_counts[parent] = child_counts.get(parent, 0) + 1
        parents_by_count: dict[int, dict[int, list[int]]] = {}
        for parent, n_children in child_counts.items():
            parents_by_count.setdefault(n_children, {}).setdefault(
                group_ids[parent], []
            ).append(parent)
        for n_children in (
            sorted(parents_by_count, reverse=True)
            if len(parents_by_count) > 1
            else parents_by_count
        ):
            for old_group, parents in parents_by_count[n_children].items():
                group_sizes[old_group] -= len(parents)
                new_group = old_group + group_sizes[old_group]
                members[new_group], group_sizes[new_group] = parents, len(parents)
                for parent in parents:
                    group_ids[parent] = new_group
    return group_ids, previous_smaller


def build_suffix_array(symbols: Sequence) -> list[int]:
    """Return the start positions of all non-empty suffixes in lexicographic order."""
    group_ids, previous_smaller = _lyndon_groups(symbols)
    suffix_array = [len(symbols)] * len(group_ids)
    next_slot = list(range(len(group_ids)))
    # Group members share a Lyndon prefix, so they are ordered by the suffix that follows it. Positions whose
    # prefix ends just before the same suffix form one pointer chain. Group 0 marks a position as already inserted.
    for suffix_start in suffix_array:
        position = suffix_start - 1
        while slot := group_ids[position]:
            suffix_array[next_slot[slot]] = position
            next_slot[slot] += 1
            group_ids[position] = 0
            position = previous_smaller[position]
    return suffix_array[1:]
