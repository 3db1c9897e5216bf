"""Reference conversation repair: search edit sequences in order of cost, then audit string."""

import hashlib
import heapq
import re

from kilowatch.llm.edit_paths import EditCosts

_GRAMMAR = re.compile("(s?(ua)+)?")
_UNFINISHED = re.compile("s?(ua)*u?")


def find_turn_faults(turns: list[tuple]) -> list[str | None]:
    faults = []
    for i, (role, text) in enumerate(turns):
        non_whitespace = re.findall(r"[^\x20\x09-\x0D]", text)
        faults.append(
            "blank"
            if not non_whitespace
            else (
                "duplicate"
                if (role, text) in turns[:i]
                else None if non_whitespace[-1] in ".!?" else "truncated"
            )
        )
    return faults


def find_best_repair(turns: list[tuple], costs: EditCosts) -> tuple[int, str, tuple]:
    """Return the minimum-cost repair as (cost, audit string, repaired turns)."""
    faults = find_turn_faults(turns)
    heap = [(0, "", 0, ())]
    visited = set()
    while True:
        cost, audit, pos, repaired = heapq.heappop(heap)
        initials = "".join(role[:1] or "?" for role, _ in repaired)
        if (
            not _UNFINISHED.fullmatch(initials)
            or (pos, initials, len(audit)) in visited
        ):
            continue
        if pos == len(turns) and _GRAMMAR.fullmatch(initials):
            return cost, audit, repaired
        visited.add((pos, initials, len(audit)))
        steps = [
            (costs.insert, "I", pos, ((role, ""),)) for role in ("user", "assistant")
        ]
        if pos < len(turns):
            steps.append((costs.delete, "D", pos + 1, ()))
            if faults[pos] in (None, "truncated"):
                penalty = costs.truncated if faults[pos] else 0
                steps.append((penalty, "K", pos + 1, (turns[pos],)))
                steps += [
                    (penalty + costs.rerole, "R", pos + 1, ((role, turns[pos][1]),))
                    for role in ("user", "assistant")
                ]
        for step_cost, edit_code, next_pos, new_turns in steps:
            heapq.heappush(
                heap,
                (cost + step_cost, audit + edit_code, next_pos, repaired + new_turns),
            )


def expected_report(
    rows: list[tuple], costs: EditCosts = EditCosts(), extra_ids: tuple = ()
) -> list[tuple]:
    """Build the expected repair report from (conversation id, turn number, role, text) rows."""
    by_id = {conv_id: [] for conv_id in (*extra_ids, *(row[0] for row in rows))}
    for conv_id, turn, role, text in rows:
        by_id[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    report = []
    for conv_id, conv_rows in by_id.items():
        turns, turn_numbers = [row[2:] for row in sorted(conv_rows)], {
            turn for has_number, turn, _, _ in conv_rows if has_number
        }
        cost, audit, repaired = find_best_repair(turns, costs)
        report.append(
            (
                conv_id,
                (
                    max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
                    if turn_numbers
                    else 0
                ),
                *map(
                    find_turn_faults(turns).count, ("blank", "duplicate", "truncated")
                ),
                sum(
                    a[0][:1] + b[0][:1] not in ("su", "ua", "au")
                    for a, b in zip(turns, turns[1:])
                ),
                cost,
                audit,
                hashlib.sha256("\n".join(map(":".join, repaired)).encode()).hexdigest(),
            )
        )
    return report
