"""Plain versions of the operators, over lists of (doc_id, text), for comparison."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict

import xxhash

SPACE = re.compile(r"[\x20\x09-\x0D]+")


def words_of(text):
    return [w for w in SPACE.split(text or "") if w]


def quality_counts(text):
    words = words_of(text)
    windows = list(zip(words, words[1:], words[2:]))
    seen = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(covered),
    )


def ascii_lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def exact_groups(docs):
    groups = defaultdict(list)
    for doc_id, text in docs:
        groups[ascii_lower(text)].append(doc_id)
    return {
        (i, max(ids), len(ids), i == max(ids), hashlib.sha256(text.encode()).hexdigest())
        for text, ids in groups.items()
        for i in ids
    }


def fingerprint(text):
    words = words_of(ascii_lower(text))
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def near_groups(docs, radius=2):
    prints = {i: fingerprint(t) for i, t in docs}
    distinct = list(set(prints.values()))
    group = {f: f for f in distinct}

    def root(f):
        while group[f] != f:
            f = group[f]
        return f

    for k, a in enumerate(distinct):
        for b in distinct[k + 1 :]:
            if (a ^ b).bit_count() <= radius:
                group[root(a)] = root(b)
    first = {}
    for i, f in prints.items():
        first[root(f)] = min(i, first.get(root(f), i))
    return {(i, f"{f:016x}", first[root(f)]) for i, f in prints.items()}


def repeats(docs, size=50):
    earliest = {}
    encoded = sorted((i, (t or "").encode()) for i, t in docs)
    for i, data in encoded:
        for s in range(len(data) - size + 1):
            earliest.setdefault(data[s : s + size], i)
    out = set()
    for i, data in encoded:
        gone = bytearray(len(data))
        for s in range(len(data) - size + 1):
            if earliest[data[s : s + size]] < i:
                gone[s : s + size] = b"\1" * size
        kept = bytes(b for b, g in zip(data, gone) if not g)
        out.add((i, len(data), sum(gone), len(re.findall(b"\1+", gone)), hashlib.sha256(kept).hexdigest()))
    return out


EMAIL = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"
IP = r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"
CARD = r"[0-9]([\x20-]?[0-9])+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"


def luhn(digits):
    doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def personal_spans(text):
    text, found = text or "", []
    for order, (kind, pattern) in enumerate((("email", EMAIL), ("ip", IP), ("card", CARD), ("phone", PHONE))):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            good = {
                "email": True,
                "ip": kind == "ip" and all(int(p) <= 255 for p in m[0].split(".")),
                "card": 14 <= len(digits) <= 19 and luhn(digits),
                "phone": 10 <= len(digits) <= 15,
            }[kind]
            if good:
                found.append((m.start(), order, f"{kind}:{m.start()}:{m.end()}"))
    return [s for *_, s in sorted(found)]
