"""Single-machine reference implementations used to verify the distributed algorithms."""

from collections import defaultdict

import numpy as np


def edit_distance_within_threshold(query: str, target: str) -> int | None:
    """Return the Levenshtein distance, or None if it exceeds the threshold.

    The threshold is 0 for queries under 5 characters, 1 for queries under 10, and 2 otherwise.
    """
    max_distance = (len(query) >= 5) + (len(query) >= 10)
    if abs(len(query) - len(target)) > max_distance:
        return None
    previous = list(range(len(target) + 1))
    for i, query_char in enumerate(query, 1):
        current = [i]
        for j, target_char in enumerate(target):
            current.append(
                min(
                    previous[j + 1] + 1,
                    current[-1] + 1,
                    previous[j] + (query_char != target_char),
                )
            )
        previous = current
    return previous[-1] if previous[-1] <= max_distance else None


def group_by_key(pairs) -> dict:
    """Group (key, value) pairs into a set of values per key."""
    groups = defaultdict(set)
    for key, value in pairs:
        groups[key].add(value)
    return groups


class Network:
    """A bipartite graph built from (group, member) edges."""

    def __init__(self, memberships):
        self.memberships = sorted(set(memberships))
        self.members_of = group_by_key(self.memberships)
        self.groups_of = group_by_key(
            (member, group) for group, member in self.memberships
        )

    def distances(self, source: int) -> dict[int, int]:
        hops, frontier, depth = {}, {source}, 0
        while frontier:
            hops |= dict.fromkeys(frontier, depth)
            groups = {group for member in frontier for group in self.groups_of[member]}
            frontier, depth = {
                neighbor for group in groups for neighbor in self.members_of[group]
            } - hops.keys(), depth + 1
        return hops

    def components(self) -> set[frozenset[int]]:
        components, unvisited = set(), set(self.groups_of)
        while unvisited:
            component = frozenset(self.distances(unvisited.pop()))
            components.add(component)
            unvisited -= component
        return components

    def page_rank(self) -> dict[int, float]:
        (_, groups), (member_ids, members) = (
            np.unique(ids, return_inverse=True) for ids in np.array(self.memberships).T
        )
        group_sizes = np.bincount(groups)
        degrees = np.bincount(members)
        scores = np.ones(len(member_ids))
        for _ in range(200):
            group_scores = 0.15 + 0.85 * np.bincount(
                groups, (scores / degrees)[members]
            )
            scores = 0.15 + 0.85 * np.bincount(
                members, (group_scores / group_sizes)[groups]
            )
        return dict(zip(member_ids.tolist(), scores.tolist(), strict=True))
