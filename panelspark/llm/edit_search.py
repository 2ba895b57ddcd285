"""The cheapest edits that turn a conversation's roles into a legal order.

A legal order is empty, or an optional system turn followed by pairs of a user and an assistant turn.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from functools import lru_cache

#: Costs of the edits, and of leaving a truncated turn in.
DELETE, INSERT, REROLE, TRUNCATED = 2, 5, 1, 5
#: What the last turn was; a conversation may end where it began or after an assistant turn.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_NEVER = 1 << 62
_AFTER = {"s": _SYSTEM, "u": _USER, "a": _ASSISTANT}


@lru_cache(10_000)
def cheapest_edits(roles: str, faults: str) -> tuple[int, str]:
    """The least cost and the edits, one letter each: Delete, Insert, Keep or Rerole.

    ``roles`` holds the first letter of each turn's role, ``faults`` a letter for each turn: ``b`` or ``d`` (blank, duplicate) must be
    deleted, ``t`` (truncated) costs extra unless it is, others are sound. Of several cheapest answers the first in ASCII order counts.

    Iterative deepening: a depth-first search tries edits in ASCII order and gives up where the cost so far and the least that
    is still to come pass a bound; the bound then rises to the least cost that passed it. What a failed state was found to cost at
    least is kept, so that it is entered again only with more to spend. Memory grows with the number of turns, time with
    turns times cost.
    """
    n = len(roles)
    # For each turn and last role, a cost that the rest has at least: a turn with a fault can't be had for less than a deletion.
    least = array("q", bytes(32 * (n + 1)))
    least[4 * n + _SYSTEM], least[4 * n + _USER] = 2 * INSERT, INSERT
    for i in range(n - 1, -1, -1):
        rest = least[4 * i + 4] + (DELETE if faults[i] in "bdt" else 0)
        for last in range(4):
            least[4 * i + last] = rest

    def edits(state: int) -> Iterator[tuple[str, int, int]]:
        """The letter, the cost and the next state of each edit, in ASCII order."""
        i, last = divmod(state, 4)
        wanted = _ASSISTANT if last == _USER else _USER
        if i < n:
            yield "D", DELETE, state + 4
        yield "I", INSERT, 4 * i + wanted
        if i < n and faults[i] not in "bd":
            extra = TRUNCATED if faults[i] == "t" else 0
            own = _AFTER.get(roles[i])
            if own == wanted or (own == _SYSTEM and last == _START):
                yield "K", extra, 4 * i + 4 + own
            yield "R", REROLE + extra, 4 * i + 4 + wanted

    while True:
        path, frames = [], [[0, least[0], edits(0), _NEVER]]  # state, budget, edits not tried, least cost seen beyond the budget
        while frames:
            frame = frames[-1]
            state, budget, untried = frame[:3]
            if state in (4 * n + _START, 4 * n + _ASSISTANT):
                return least[0], "".join(path)
            for letter, cost, after in untried:
                if cost + least[after] <= budget:
                    path.append(letter)
                    frames.append([after, budget - cost, edits(after), _NEVER])
                    break
                frame[3] = min(frame[3], cost + least[after])
            else:
                frames.pop()
                least[state] = frame[3]
                if frames:
                    path.pop()
                    above = frames[-1]
                    above[3] = min(above[3], above[1] - budget + least[state])
