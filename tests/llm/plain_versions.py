"""Pure-Python reference implementations of conversation repair and Merkle proofs."""

import hashlib
import re
from collections import defaultdict
from functools import cache
from itertools import batched, pairwise


def sha256(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def nulls_first(value: object) -> tuple:
    return (False,) if value is None else (True, value)


def reference_repair(rows: list[tuple]) -> tuple[tuple, list[tuple]]:
    """Repair (turn, role, text) rows, returning the defect counts, cost and audit, and the (role, text, edit) turns.

    Searches all edit sequences, memoizing the best result for each string of role initials.
    """
    filled_rows = [
        (turn, *(" " if value is None else value for value in values))
        for turn, *values in rows
    ]
    turns = [
        row[1:]
        for row in sorted(filled_rows, key=lambda row: (nulls_first(row[0]), row[1:]))
    ]
    defects = []
    for index, (role, text) in enumerate(turns):
        last_char = text.rstrip(" \t\n\v\f\r")[-1:]
        checks = {
            "blank": not last_char,
            "duplicate": (role, text) in turns[:index],
            "truncated": last_char not in ".!?",
        }
        defects.append(
            next((defect for defect, detected in checks.items() if detected), None)
        )

    @cache
    def find_best_repair(index: int, initials: str, num_inserts: int) -> tuple:
        candidates = (
            [(0, "", ())]
            if index == len(turns) and re.fullmatch("(s?(ua)+)?", initials)
            else []
        )
        edits = [
            ("I", 3, (role, "")) for role in ("user", "assistant") if num_inserts < 3
        ]
        if index < len(turns):
            (role, text), penalty = turns[index], 3 * (defects[index] == "truncated")
            edits.append(("D", 4, None))
            if defects[index] not in ("blank", "duplicate"):
                edits.append(("K", penalty, (role, text)))
                edits += [
                    ("R", 3 + penalty, (new_role, text))
                    for new_role in ("user", "assistant")
                ]
        for edit, cost, turn in edits:
            next_initials = initials + (turn[0][:1] or "?") if turn else initials
            if re.fullmatch("s?(ua)*u?", next_initials):
                next_state = (index, num_inserts + 1) if edit == "I" else (index + 1, 0)
                suffix_cost, audit, suffix = find_best_repair(
                    next_state[0],
                    re.sub("^s?(ua)+", "ua", next_initials),
                    next_state[1],
                )
                candidates.append(
                    (
                        cost + suffix_cost,
                        edit + audit,
                        ((*turn, edit), *suffix) if turn else suffix,
                    )
                )
        return min(candidates, default=(float("inf"), "", ()))

    turn_numbers = {turn for turn, *_ in rows if turn is not None}
    num_gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    illegal_transitions = sum(
        a[:1] + b[:1] not in ("su", "ua", "au") for (a, _), (b, _) in pairwise(turns)
    )
    for index in reversed(range(len(turns) + 1)):
        cost, audit, repaired = find_best_repair(index, "", 0)
    return (
        num_gaps,
        *map(defects.count, ("blank", "duplicate", "truncated")),
        illegal_transitions,
        cost,
        audit,
    ), list(repaired)


def plain_leaf(row: tuple) -> str:
    return sha256(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def reference_merkle_tree(
    nodes: list[str], fan_out: int
) -> tuple[str, list[list[tuple]]]:
    """Return the root hash and each node's proof path: its left and right siblings at each level."""
    paths, positions = [[] for _ in nodes], range(len(nodes))
    while len(nodes) > 1:
        groups = list(batched(nodes, fan_out))
        for path, position in zip(paths, positions):
            group, offset = groups[position // fan_out], position % fan_out
            path.append((group[:offset], group[offset + 1 :]))
        nodes, positions = [sha256(*group) for group in groups], [
            position // fan_out for position in positions
        ]
    return nodes[0], paths


def reference_merkle_proofs(
    rows: list[tuple], tampered_rows: dict[tuple, tuple], fan_out: int = 3
) -> list[tuple]:
    """Return (id, leaf, subroot, root, proof, recomputed root, verified) for each row.

    Rows must start with id and source. ``tampered_rows`` maps an original row to the version to verify in its place.
    """
    by_source = defaultdict(list)
    for row in sorted(
        rows,
        key=lambda row: (nulls_first(row[1]), nulls_first(row[0]), plain_leaf(row)),
    ):
        by_source[row[1]].append(row)
    trees = [
        reference_merkle_tree(list(map(plain_leaf, source_rows)), fan_out)
        for source_rows in by_source.values()
    ]
    root, upper_paths = reference_merkle_tree(
        [subroot for subroot, _ in trees], fan_out
    )
    results = {}
    for source_rows, (subroot, paths), upper_path in zip(
        by_source.values(), trees, upper_paths
    ):
        for row, path in zip(source_rows, paths):
            computed_hash = plain_leaf(tampered_rows.get(row, row))
            proof = []
            for left, right in path + upper_path:
                computed_hash = sha256(*left, computed_hash, *right)
                proof = [*proof, *left, *right]
            results.setdefault(
                row,
                (
                    row[0],
                    plain_leaf(row),
                    subroot,
                    root,
                    proof,
                    computed_hash,
                    computed_hash == root,
                ),
            )
    return [results[row] for row in rows]
