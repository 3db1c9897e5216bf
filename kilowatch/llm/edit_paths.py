"""Shortest-path search for the minimum-cost edits that give a sequence of turns a valid role order.

A node is a count of processed turns and a state of the grammar ``(s?(ua)+)?``; an edge is one edit.
A path's weight is packed into one integer. The high bits hold the cost. The low bits hold the audit
string as a fixed number of octal digits, first edit most significant, right-padded with zeros. Edit letters
are encoded as 1 to 4 in alphabetical order, so weights compare by cost and then lexicographically by
audit string. The minimum weight encodes the whole repair, so no backtracking is needed.
"""

from collections.abc import Iterable, Sequence
from dataclasses import astuple, dataclass
from itertools import accumulate, pairwise

START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = STATES = range(4)
FINAL_STATES = (START, AFTER_ASSISTANT)
# A shape encodes each turn as its role's initial (uppercase if truncated) or as one of these codes.
OTHER_ROLE, UNUSABLE = "o", "x"
SegmentWeights = Sequence[Sequence[int | None]]

# Transitions allowed by the grammar: state -> role -> next state.
_TRANSITIONS = {
    START: {"s": AFTER_SYSTEM, "u": AFTER_USER},
    AFTER_SYSTEM: {"u": AFTER_USER},
    AFTER_USER: {"a": AFTER_ASSISTANT},
    AFTER_ASSISTANT: {"u": AFTER_USER},
}
_DELETE, _INSERT, _KEEP, _REROLE = 1, 2, 3, 4
_AUDIT_LETTERS = str.maketrans("1234", "DIKR", "0")
_DIGIT_BITS, _DIGIT_MASK = 3, 0o7
# A third consecutive insertion would reach the same state as the first, at a higher cost.
_MAX_INSERTIONS = 2


@dataclass(frozen=True)
class EditCosts:
    """Integer cost of each edit. ``truncated`` is added for each truncated turn that is not deleted."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5

    def __post_init__(self) -> None:
        if (
            any(not isinstance(cost, int) or cost < 0 for cost in astuple(self))
            or not self.insert
        ):
            raise ValueError(
                "Costs must be whole numbers from 0, and an insertion must cost at least 1"
            )


def find_min_cost_edits(
    shape: str, costs: EditCosts, exit_states: Iterable[int] | None = None
) -> dict[int, tuple[int, str]]:
    """Return the cost and audit string of the optimal repair from each entry state that has one.

    Without ``exit_states``, the turns end a conversation. Otherwise the repair stops in one of those
    states immediately after its last turn, leaving further insertions to the next segment.
    """
    audit_digits = (len(shape) + 1) * (_MAX_INSERTIONS + 1)
    audit_bits = _DIGIT_BITS * audit_digits
    audit_mask = (1 << audit_bits) - 1

    def prepend_edit(op: int, cost: int, path_weight: int) -> int:
        """Return a path's weight after prepending one edit, shifting its audit right by one digit."""
        prefix = (path_weight >> audit_bits) + cost << _DIGIT_BITS | op
        return (
            prefix << audit_bits - _DIGIT_BITS
            | (path_weight & audit_mask) >> _DIGIT_BITS
        )

    def relax_insertions(weights: dict[int, int]) -> dict[int, int]:
        for _ in range(_MAX_INSERTIONS):
            insertions = [
                (
                    state,
                    prepend_edit(
                        _INSERT, costs.insert, weights[_next_expected_state(state)]
                    ),
                )
                for state in STATES
                if _next_expected_state(state) in weights
            ]
            weights = _min_weight_by_state([*weights.items(), *insertions])
        return weights

    weights = (
        relax_insertions(dict.fromkeys(FINAL_STATES, 0))
        if exit_states is None
        else dict.fromkeys(exit_states, 0)
    )
    for turn in reversed(shape):
        edits = [(state, state, _DELETE, costs.delete) for state in STATES]
        if turn != UNUSABLE:
            penalty, role = costs.truncated * turn.isupper(), turn.lower()
            edits += [
                (state, transitions[role], _KEEP, penalty)
                for state, transitions in _TRANSITIONS.items()
                if role in transitions
            ]
            edits += [
                (state, _next_expected_state(state), _REROLE, costs.rerole + penalty)
                for state in STATES
            ]
        weights = relax_insertions(
            _min_weight_by_state(
                (state, prepend_edit(op, cost, weights[next_state]))
                for state, next_state, op, cost in edits
                if next_state in weights
            )
        )
    return {
        state: (
            weight >> audit_bits,
            f"{weight & audit_mask:o}".translate(_AUDIT_LETTERS),
        )
        for state, weight in weights.items()
    }


def apply_audit(
    shape: str, audit: str, state: int
) -> list[tuple[int | None, str | None]]:
    """Return each repaired turn as its index in ``shape`` (None if inserted) and its new role (None if unchanged)."""
    turns, indices = [], iter(range(len(shape)))
    for op in audit:
        index = None if op == "I" else next(indices)
        if op == "K":
            state = _TRANSITIONS[state][shape[index].lower()]
            turns.append((index, None))
        elif op != "D":
            state = _next_expected_state(state)
            turns.append((index, "user" if state == AFTER_USER else "assistant"))
    return turns


def compute_transition_weights(shape: str, costs: EditCosts) -> list[int | None]:
    """Summarise a segment of turns as 20 compact weights: each state to each state, then each state to the end.

    Two audits of the same turns both end with the last turn's edit, so neither is a prefix of the
    other and later edits cannot change their sort order. An audit can therefore be replaced by one
    digit: its rank among the audits from the same entry state. None marks an unreachable exit state.
    """
    repairs_by_exit = [find_min_cost_edits(shape, costs, [state]) for state in STATES]
    weights = []
    for entry_state in STATES:
        sorted_audits = sorted(
            repairs[entry_state][1]
            for repairs in repairs_by_exit
            if entry_state in repairs
        )
        weights += [
            (
                repairs[entry_state][0] << _DIGIT_BITS
                | sorted_audits.index(repairs[entry_state][1])
                if entry_state in repairs
                else None
            )
            for repairs in repairs_by_exit
        ]
    final_repairs = find_min_cost_edits(shape, costs)
    return weights + [
        final_repairs[entry_state][0] << _DIGIT_BITS for entry_state in STATES
    ]


def merge_transition_weights(segments: SegmentWeights) -> list[int | None]:
    """Merge the `compute_transition_weights` results of consecutive segments into the weights of one segment."""
    paths_by_exit = [_find_shortest_paths(segments, state) for state in STATES]
    weights = []
    for entry_state in STATES:
        paths = {
            state: paths_by_entry[entry_state]
            for state, paths_by_entry in zip(STATES, paths_by_exit)
            if entry_state in paths_by_entry
        }
        ranks = {
            state: [
                _get_transition_weight(segment, *transition) & _DIGIT_MASK
                for segment, transition in zip(segments, pairwise(path))
            ]
            for state, (_, path) in paths.items()
        }
        sorted_exits = sorted(paths, key=ranks.get)
        weights += [
            paths[state][0] | sorted_exits.index(state) if state in paths else None
            for state in STATES
        ]
    final_paths = _find_shortest_paths(segments, None)
    return weights + [final_paths[entry_state][0] for entry_state in STATES]


def find_entry_states(
    segments: SegmentWeights, entry_state: int = START, exit_state: int | None = None
) -> list[int]:
    """Return each segment's optimal entry state, given the transition weights. Without ``exit_state`` the conversation ends."""
    _, path = _find_shortest_paths(segments, exit_state)[entry_state]
    return path[: len(segments)]


def _find_shortest_paths(
    segments: SegmentWeights, exit_state: int | None
) -> dict[int, tuple[int, list[int]]]:
    """Return the shortest path's weight (rank digit cleared) and state sequence for each feasible entry state."""
    suffix_weights, successors = {exit_state: 0}, []
    if exit_state is None:
        segments, suffix_weights = segments[:-1], dict(
            enumerate(segments[-1][-len(STATES) :])
        )
    for segment in reversed(segments):
        transitions = [
            (state, next_state)
            for state in STATES
            for next_state in suffix_weights
            if _get_transition_weight(segment, state, next_state) is not None
        ]
        min_weights = _min_weight_by_state(
            (
                state,
                (
                    _get_transition_weight(segment, state, next_state)
                    + suffix_weights[next_state]
                )
                * len(STATES)
                + next_state,
            )
            for state, next_state in transitions
        )
        successors.append(
            {state: weight % len(STATES) for state, weight in min_weights.items()}
        )
        suffix_weights = {
            state: weight // len(STATES) & ~_DIGIT_MASK
            for state, weight in min_weights.items()
        }
    return {
        entry_state: (
            weight,
            list(
                accumulate(
                    reversed(successors),
                    lambda state, successor: successor[state],
                    initial=entry_state,
                )
            ),
        )
        for entry_state, weight in suffix_weights.items()
    }


def _get_transition_weight(
    segment: Sequence[int | None], entry_state: int, exit_state: int
) -> int | None:
    return segment[entry_state * len(STATES) + exit_state]


def _next_expected_state(state: int) -> int:
    """Return the state after the next expected user or assistant turn."""
    return AFTER_ASSISTANT if state == AFTER_USER else AFTER_USER


def _min_weight_by_state(weights: Iterable[tuple[int, int]]) -> dict[int, int]:
    min_weights = {}
    for state, weight in weights:
        min_weights[state] = min(weight, min_weights.get(state, weight))
    return min_weights
