"""Non-recursive, linear-time suffix array construction by grouping (Baier, 2016)."""

import numpy as np


def suffix_array(data: bytes) -> np.ndarray:
    """Return the start offsets of all suffixes of `data`, in lexicographic order of the suffixes.

    Suffixes are first grouped by their longest Lyndon prefix. Within a group they differ only in
    what follows that prefix, which is their next smaller suffix. Scanning the array as it fills
    therefore sorts each group: every suffix induces those whose prefix ends right before it.
    """
    size = len(data)
    group_ids, slots, previous_smaller, next_smaller = _lyndon_groups(data)
    order = [size] * (size + 1)
    for suffix in order:
        position = suffix - 1
        while position >= 0 and next_smaller[position] == suffix:
            group = group_ids[position]
            order[slots[group]] = position
            slots[group] += 1
            position = previous_smaller[position]
    return np.array(order[1:], np.int64)


def _lyndon_groups(
    data: bytes,
) -> tuple[list[int], dict[int, int], list[int], list[int]]:
    """Return suffix group ids, each group's first slot, and the previous and next smaller suffixes.

    Suffixes are initially grouped by first byte, and groups are processed in descending order.
    Processing a suffix appends its prefix to that of its previous smaller suffix, which then moves
    to a new group directly above its old one. Slot 0 is reserved for the empty suffix.
    """
    size = len(data)
    group_ids = list(data)
    members: list[list[int]] = [[] for _ in range(256)]
    for position, byte in enumerate(data):
        members[byte].append(position)
    # Unprocessed suffixes and groups each form a linked list; `top` is the highest group.
    prev_suffix = list(range(-1, size))
    next_suffix = list(range(1, size + 2))
    below = list(range(-1, 255))
    above = list(range(1, 257))
    top = 255
    slots, free_slots = {}, size + 1
    while top >= 0:
        group, top, split_groups = top, below[top], {}
        for position in members[group]:
            if group_ids[position] != group:
                continue
            free_slots -= 1
            parent = prev_suffix[position]
            end = next_suffix[position]
            prev_suffix[end] = parent
            if parent < 0:
                continue
            next_suffix[parent] = end
            old_group = group_ids[parent]
            new_group = split_groups.get(old_group)
            if new_group is None:
                new_group = split_groups[old_group] = len(members)
                members.append([])
                below.append(old_group)
                above.append(above[old_group])
                if old_group == top:
                    top = new_group
                else:
                    below[above[old_group]] = new_group
                above[old_group] = new_group
            group_ids[parent] = new_group
            members[new_group].append(parent)
        slots[group] = free_slots
    return group_ids, slots, prev_suffix, next_suffix
