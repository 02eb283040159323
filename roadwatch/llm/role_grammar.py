"""The cheapest repair of a conversation's roles by generalised LR parsing.

A conversation is nothing, or pairs of a user and an assistant turn, with one
system turn before them at most::

    Conversation -> (nothing) | Pairs | s Pairs
    Pairs        -> u a | Pairs u a

The rows are read by the grammar's LR automaton.  Edits make the reading
ambiguous, so the parser follows all of them on a graph-structured stack: stacks
share their lower parts, and those whose tops are in the same state are merged,
keeping the cheaper, or of equally cheap ones that with the lesser audit.  Tops
of one state take the same continuations here, so nothing better is lost.
"""

from __future__ import annotations

from functools import lru_cache
from typing import NamedTuple

# After the start, s, u, Pairs, s Pairs, u a, Pairs u and Pairs u a.
START, SYSTEM, USER, PAIRS, SYSTEM_PAIRS, PAIR, NEXT_USER, NEXT_PAIR = range(8)
SHIFT = {START: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": PAIR}, PAIRS: {"u": NEXT_USER},
         SYSTEM_PAIRS: {"u": NEXT_USER}, NEXT_USER: {"a": NEXT_PAIR}}
REDUCE = {PAIR: 2, NEXT_PAIR: 3}  # symbols that become Pairs
GOTO = {START: PAIRS, SYSTEM: SYSTEM_PAIRS}
ACCEPT = (START, PAIRS, SYSTEM_PAIRS)

REROLE_COST, DELETE_COST, INSERT_COST, CUT_COST = 1, 2, 5, 5
UNUSABLE = "-"


class Top(NamedTuple):
    """The top of one stack.

    ``rank`` orders the audits up to the last row; ``edits`` and ``roles`` are
    what came since, and ``before`` holds the earlier ones.
    """

    cost: int
    rank: int
    edits: str
    roles: str
    stack: tuple
    before: tuple | None


def _shift(stack: tuple, role: str) -> tuple | None:
    """The stack after one more role, reduced; none where the role can't follow."""
    state = SHIFT.get(stack[0], {}).get(role)
    if state is None:
        return None
    stack = (state, stack)
    if state in REDUCE:
        for _ in range(REDUCE[state]):
            stack = stack[1]
        stack = (GOTO[stack[0]], stack)
    return stack


def _merge(tops: dict[int, Top], top: Top) -> bool:
    """Keep the better of the stacks whose tops are in one state."""
    other = tops.get(top.stack[0])
    if other is not None and other[:3] <= top[:3]:
        return False
    tops[top.stack[0]] = top
    return True


def _edited(top: Top, edit: str, role: str, cost: int) -> Top | None:
    stack = top.stack if edit == "D" else _shift(top.stack, role)
    return stack and Top(top.cost + cost, top.rank, top.edits + edit, top.roles + role, stack, top.before)


def _with_inserts(tops: dict[int, Top]) -> dict[int, Top]:
    """Add the stacks that inserted turns lead to."""
    tops, waiting = dict(tops), list(tops.values())
    while waiting:
        top = waiting.pop()
        for role in "ua":
            longer = _edited(top, "I", role, INSERT_COST)
            if longer and _merge(tops, longer):
                waiting.append(longer)
    return tops


def _ranked(tops: dict[int, Top]) -> dict[int, Top]:
    """Close a row: order its audits.

    Each row adds inserts and then one other edit, so no row's edits start with
    those of another, and comparing row by row is comparing whole audits.
    """
    ranks = {key: i for i, key in enumerate(sorted({(top.rank, top.edits) for top in tops.values()}))}
    return {state: Top(top.cost, ranks[top.rank, top.edits], "", "", top.stack, (top.before, top.edits, top.roles))
            for state, top in tops.items()}


def cheapest_repair(rows: str) -> tuple[int, str, str]:
    """Cost, audit and resulting roles of the cheapest repair.

    ``rows`` has one character per row: its role's initial, in upper case if the
    text is cut off, or ``-`` if the row has to go.  The audit has a K, R, D or I
    for every kept, reroled, deleted or inserted row, and the roles an initial
    for each of them, or ``-``.  Among equally cheap repairs the least audit wins.
    """
    tops = {START: Top(0, 0, "", "", (START, None), None)}
    for row in rows:
        after: dict[int, Top] = {}
        for top in _with_inserts(tops).values():
            options = [_edited(top, "D", UNUSABLE, DELETE_COST)]
            if row != UNUSABLE:
                cut = CUT_COST if row.isupper() else 0
                options.append(_edited(top, "K", row.lower(), cut))
                options += [_edited(top, "R", role, REROLE_COST + cut) for role in "ua"]
            for option in filter(None, options):
                _merge(after, option)
        tops = _ranked(after)
    best = min((top for state, top in _with_inserts(tops).items() if state in ACCEPT), key=lambda top: top[:3])
    edits, roles, before = [best.edits], [best.roles], best.before
    while before:
        before, edit, role = before
        edits.append(edit)
        roles.append(role)
    return best.cost, "".join(reversed(edits)), "".join(reversed(roles))


@lru_cache(1 << 14)
def remembered_repair(rows: str) -> tuple[int, str, str]:
    """:func:`cheapest_repair`, kept for the many short conversations that look alike."""
    return cheapest_repair(rows)
