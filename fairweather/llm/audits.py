"""Find the minimum-cost edits that make conversation roles alternate, using dynamic programming with shared prefixes.

An *audit* is an edit script with one letter per edit: Delete, Insert, Keep or Rerole. Each candidate path is a node
that adds one step to its parent, so extending it needs no copying. Cost ties go to the lexicographically smaller audit.
The point where two paths diverge is found by binary lifting, comparing rolling hashes at ancestors 1, 2, 4... steps up.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache, lru_cache
from itertools import product
from typing import NamedTuple, Self

# Conversation states: at the start, or after a system, user or assistant turn.
START, SYSTEM, USER, ASSISTANT = STATES = range(4)
VALID_ROLE_TRANSITIONS = ((SYSTEM, USER), (USER, ASSISTANT), (ASSISTANT, USER))

# A row is encoded as its role (the state reached by keeping it, or ``OTHER_ROLE``) plus an optional defect flag.
OTHER_ROLE = START
TRUNCATED, UNUSABLE = 4, 8

_MODULUS, _BASE = (1 << 61) - 1, 0x1F3D5B79A3C5E7


class EditCosts(NamedTuple):
    """The cost of each edit, plus the penalty for a truncated turn that is not deleted. Keep has no base cost."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3


class EditStep(NamedTuple):
    """A sequence of edits that moves a conversation from one state to another.

    ``rank`` gives the lexicographic order of the audits among steps with the same rows and start state.
    """

    before: int
    after: int
    cost: int
    rank: int
    audit: str


class EditPath:
    """A path of edit steps, stored as its last step and pointers to the ancestors 1, 2, 4... steps up."""

    __slots__ = ("step", "cost", "hash", "ancestors")

    def __init__(
        self, parent: Self | None = None, step: EditStep | None = None
    ) -> None:
        self.step, self.ancestors = step, []
        self.cost = self.hash = 0
        if parent:
            self.cost = parent.cost + step.cost
            self.hash = (parent.hash * _BASE + step.rank + 1) % _MODULUS
            self.ancestors.append(parent)
            while len(self.ancestors[-1].ancestors) >= len(self.ancestors):
                self.ancestors.append(
                    self.ancestors[-1].ancestors[len(self.ancestors) - 1]
                )

    def steps(self) -> list[EditStep]:
        reversed_steps, node = [], self
        while node.step:
            reversed_steps.append(node.step)
            node = node.ancestors[0]
        return reversed_steps[::-1]

    def __lt__(self, other: Self) -> bool:
        """Compare two audits for the same rows lexicographically, by their first differing step.

        Each audit is built only once, so equal prefixes are the same object. If the hash-based search ends at nodes
        with different parents, a hash collision occurred and the search falls back to object identity.
        """
        left, right = self._part_from(other, lambda a, b: a.hash != b.hash)
        if left.ancestors[0] is not right.ancestors[0]:
            left, right = left._part_from(right, lambda a, b: a is not b)
        return left.step.rank < right.step.rank

    def _part_from(
        self, other: Self, differs: Callable[[Self, Self], bool]
    ) -> tuple[Self, Self]:
        """Return the first node of each path after their longest common prefix."""
        node = self
        for level in reversed(range(len(node.ancestors))):
            if level < len(node.ancestors) and differs(
                node.ancestors[level], other.ancestors[level]
            ):
                node = node.ancestors[level]
                other = other.ancestors[level]
        return node, other


def find_min_cost_paths(
    choices: Iterable[Iterable[EditStep]], start: int = START
) -> dict[int, EditPath]:
    """Return the minimum-cost path to each reachable state, taking one step from each group in ``choices``."""
    best_paths = {start: EditPath()}
    for steps in choices:
        next_paths = {}
        for step in steps:
            parent = best_paths.get(step.before)
            current_best = next_paths.get(step.after)
            if parent and (
                not current_best or parent.cost + step.cost <= current_best.cost
            ):
                candidate = EditPath(parent, step)
                if (
                    not current_best
                    or candidate.cost < current_best.cost
                    or candidate < current_best
                ):
                    next_paths[step.after] = candidate
        best_paths = next_paths
    return best_paths


@lru_cache(maxsize=4096)
def passage_steps(codes: bytes, costs: EditCosts, opens: bool) -> list[EditStep]:
    """Collapse consecutive rows into one minimum-cost step per pair of start and end states.

    If the rows begin their conversation (``opens``), the only start state is ``START``.
    """
    steps = []
    for before in [START] if opens else STATES:
        best_paths = find_min_cost_paths(
            (_row_steps(code, costs) for code in codes), before
        )
        for rank, path in enumerate(sorted(best_paths.values())):
            audit = "".join(step.audit for step in path.steps())
            steps.append(EditStep(before, path.step.after, path.cost, rank, audit))
    return steps


def plan_repair(
    passages: Sequence[Iterable[EditStep]], costs: EditCosts
) -> list[EditStep]:
    """Return the optimal step for each passage of a conversation. The last step includes any trailing insertions."""
    missing_turns = {START: 0, SYSTEM: 2, USER: 1, ASSISTANT: 0}
    endings = [
        EditStep(state, ASSISTANT, turns * costs.insert, 0, "I" * turns)
        for state, turns in missing_turns.items()
    ]
    *steps, last, ending = find_min_cost_paths([*passages, endings])[ASSISTANT].steps()
    return [
        *steps,
        last._replace(cost=last.cost + ending.cost, audit=last.audit + ending.audit),
    ]


@cache
def _row_steps(code: int, costs: EditCosts) -> list[EditStep]:
    """Enumerate the candidate steps for a row: any preceding insertions, followed by the row's own edit.

    No such audit is a proper prefix of another, so the first differing step determines the order of two paths.
    """
    candidates = []
    for before, num_inserts in product(STATES, range(3)):
        state = before
        for _ in range(num_inserts):
            state = _next_role(state)
        for edit, after, cost in _candidate_edits(code, state, costs):
            candidates.append(
                (
                    "I" * num_inserts + edit,
                    before,
                    after,
                    num_inserts * costs.insert + cost,
                )
            )
    return [
        EditStep(before, after, cost, rank, audit)
        for rank, (audit, before, after, cost) in enumerate(sorted(candidates))
    ]


def _candidate_edits(
    code: int, state: int, costs: EditCosts
) -> Iterator[tuple[str, int, int]]:
    yield "D", state, costs.delete
    if code < UNUSABLE:
        role = code % TRUNCATED
        penalty = costs.truncated if code >= TRUNCATED else 0
        if role == _next_role(state) or (state, role) == (START, SYSTEM):
            yield "K", role, penalty
        yield "R", _next_role(state), costs.rerole + penalty


def _next_role(state: int) -> int:
    return ASSISTANT if state == USER else USER
