"""Plain-Python model of the ranking job, for checking the Spark operators.

Written for clarity, not speed: it loops over a few dozen lines. Java's
``.`` does not match CR, LF, U+0085, U+2028 or U+2029, so the patterns
spell that class out.
"""

from __future__ import annotations

import re

_ANY = "[^\n\r\u0085\u2028\u2029]"
TITLE = re.compile(f"<title>({_ANY}+?)</title>")
LINK = re.compile(rf"\[\[{_ANY}*?\]\]")


def titles(line: str) -> list[str]:
    return TITLE.findall(line or "")


def raw_links(line: str) -> list[str]:
    return LINK.findall(line or "")


def links(line: str) -> list[str]:
    cleaned = [span.replace("[[", "").replace("]]", "") for span in raw_links(line)]
    return [c for c in cleaned if c != ""]


def line_count(rows: list[tuple[int, str | None]]) -> int:
    """N: distinct line numbers whose line is not the empty string."""
    return len({no for no, line in rows if (line or "") != ""})


def graph(rows: list[tuple[int, str | None]]) -> dict[str, list[str]]:
    """Each title's link list from its greatest line number."""
    best: dict[str, tuple[int, list[str]]] = {}
    for no, line in rows:
        for t in titles(line):
            if t not in best or no > best[t][0]:
                best[t] = (no, links(line))
    return {page: lst for page, (_, lst) in best.items()}


def rank(g: dict[str, list[str]], n: int, rounds: int = 10, damping=0.85, base=0.15, start=None):
    """The damped recurrence: rank sent to non-pages is lost, nothing renormalised."""
    r = dict(start) if start is not None else {p: 1.0 / n for p in g}
    for _ in range(rounds):
        inbound = {p: 0.0 for p in g}
        for q, lst in g.items():
            for target in lst:
                if target in inbound:
                    inbound[target] += r[q] / len(lst)
        r = {p: damping * inbound[p] + base for p in g}
    return r


def sorted_ranking(r: dict[str, float]) -> list[tuple[str, float]]:
    return sorted(r.items(), key=lambda kv: (-kv[1], kv[0]))
