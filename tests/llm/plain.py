"""Plain single-process statements of what the corpus operators return."""

import hashlib
import re
from collections import Counter

import xxhash


def lower(text: str) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def fingerprint(text: str | None) -> int:
    found = words(lower(text or ""))
    if not found:
        return 0
    shingles = [" ".join(found[i:i + 3]) for i in range(max(1, len(found) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(keys: list, linked) -> dict:
    """The smallest key reachable from each key over ``linked`` pairs."""
    root = {k: k for k in keys}

    def find(k):
        while root[k] != k:
            k = root[k]
        return k

    for i, a in enumerate(keys):
        for b in keys[i + 1:]:
            if linked(a, b):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {k: find(k) for k in keys}


def benchmark_hits(docs: dict, items: list, length: int = 13) -> dict:
    """(words, hit words, items) of each document."""
    pattern = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    windows: dict = {}
    for item, text in items:
        found = re.findall(pattern, lower(text or ""))
        for i in range(max(1, len(found) - length + 1) if found else 0):
            windows.setdefault(tuple(found[i:i + length]), set()).add(str(item))
    sizes, out = {len(w) for w in windows}, {}
    for key, text in docs.items():
        found = re.findall(pattern, lower(text or ""))
        hit, names = set(), set()
        for size in sizes:
            for i in range(len(found) - size + 1):
                if (own := tuple(found[i:i + size])) in windows:
                    hit.update(range(i, i + size))
                    names |= windows[own]
        out[key] = (len(found), len(hit), sorted(names))
    return out


def without_repeats(docs: list, length: int = 35) -> list:
    """(words, removed, kept text) of each text in order."""
    split = [words(t) for t in docs]
    count = Counter(tuple(w[i:i + length]) for w in split for i in range(len(w) - length + 1))
    out = []
    for w in split:
        gone = {i + k for i in range(len(w) - length + 1) if count[tuple(w[i:i + length])] > 1 for k in range(length)}
        out.append((len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)))
    return out


def without_earlier_lines(docs: list) -> list:
    """Each text without runs of lines, one of them with a letter, that began earlier."""
    seen, out = set(), []
    for text in docs:
        lines = text.split("\n")
        alike = [x if re.search(r"\S", x) else "" for x in lines]
        gone = set()
        for i in range(len(lines)):
            for j in range(i + 1, len(lines) + 1):
                run = tuple(alike[i:j])
                if any(map(str.isalpha, "".join(run))) and run in seen:
                    gone.update(range(i, j))
                seen.add(run)
        out.append("\n".join(x for i, x in enumerate(lines) if i not in gone))
    return out


def sha256(text: str | bytes) -> str:
    return hashlib.sha256(text.encode() if isinstance(text, str) else text).hexdigest()
