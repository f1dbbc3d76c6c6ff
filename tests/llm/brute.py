"""Plain versions of the corpus operators, to compare results with on small tables."""

from __future__ import annotations

import re
from collections import defaultdict
from itertools import combinations


def removed_bytes(docs: list[tuple[int, str | None]], width: int = 100) -> dict[int, list[bool]]:
    """For each document, which bytes are covered by a string that starts earlier too."""
    seen, gone = set(), {}
    for doc_id, text in sorted(docs):
        data = (text or "").encode()
        marks = [False] * len(data)
        for start in range(len(data) - width + 1):
            window = data[start : start + width]
            if window in seen:
                marks[start : start + width] = [True] * width
            seen.add(window)
        gone[doc_id] = marks
    return gone


def shingle_set(text: str | None, width: int = 5) -> frozenset:
    words = (text or "").lower().split()
    return frozenset(tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1)))


def similar_classes(docs: list[tuple[int, str | None]], similarity: float = 0.8) -> dict[int, int]:
    """The smallest id of each document's class of near-duplicates."""
    root = {d: d for d, _ in docs}

    def find(d):
        while root[d] != d:
            d = root[d]
        return d

    sets = {d: shingle_set(t) for d, t in docs}
    holders = defaultdict(set)
    for d, s in sets.items():
        for shingle in s:
            holders[shingle].add(d)
    for a, b in {tuple(sorted(p)) for held in holders.values() for p in combinations(held, 2)}:
        if len(sets[a] & sets[b]) >= similarity * len(sets[a] | sets[b]):
            one, other = sorted((find(a), find(b)))
            root[other] = one
    return {d: find(d) for d, _ in docs}


def near_texts(docs: list[tuple[int, str | None]], similarity: float = 0.8) -> dict[int, int]:
    """For each document, how many other shingle sets are similar to its own."""
    sets = {d: shingle_set(t) for d, t in docs}
    near = dict.fromkeys(sets.values(), 0)
    for a, b in combinations(near, 2):
        if len(a & b) >= similarity * len(a | b):
            near[a] += 1
            near[b] += 1
    return {d: near[s] for d, s in sets.items()}


def one_edit(a: list[str], b: list[str]) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), len(a))
    return a[i + 1 :] == b[i + 1 :] if len(a) == len(b) else a[i:] == b[i + 1 :]


def kept_lines(docs: list[tuple[int, str | None]], min_words: int = 5) -> dict[int, str]:
    """Each document without lines equal to an earlier line or, from ``min_words`` words
    on, one word away from one."""
    earlier, short, kept = defaultdict(list), set(), {}
    for doc_id, text in sorted(docs):
        lines = []
        for line in (text or "").split("\n"):
            words = [w for w in line.strip(" \t\r").lower().split(" ") if w]
            if len(words) >= min_words:
                near = (o for n in (-1, 0, 1) for half in (("h", *words[:2]), ("t", *words[-2:])) for o in earlier[len(words) + n, half])
                gone = any(one_edit(words, o) for o in near)
                for half in (("h", *words[:2]), ("t", *words[-2:])):
                    earlier[len(words), half].append(words)
                if gone:
                    continue
            elif words:
                if tuple(words) in short:
                    continue
                short.add(tuple(words))
            lines.append(line)
        kept[doc_id] = "\n".join(lines)
    return kept


KINDS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def personal_spans(text: str | None) -> list[str]:
    """kind:start:end of personal data with a known form, by start and kind."""
    found = []
    for number, (kind, pattern) in enumerate(KINDS.items()):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            odd, even = digits[-1::-2], digits[-2::-2]
            luhn = sum(map(int, odd)) + sum(int(d) * 2 - 9 * (int(d) > 4) for d in even)
            good = {
                "email": True,
                "ip": all(int(p) < 256 for p in m[0].split(".")) if kind == "ip" else None,
                "card": 14 <= len(digits) <= 19 and luhn % 10 == 0,
                "phone": 10 <= len(digits) <= 15,
            }
            if good[kind]:
                found.append((m.start(), number, f"{kind}:{m.start()}:{m.end()}"))
    return [f[2] for f in sorted(found)]
