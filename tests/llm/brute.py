"""Plain versions of the operators, for small tables."""

import collections
import hashlib
import re

FOLD = {c: c + 32 for c in range(65, 91)}


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(FOLD))
    if len(words) < 5:
        return frozenset([tuple(words)] if words else [])
    return frozenset(tuple(words[k:k + 5]) for k in range(len(words) - 4))


def near_duplicates(rows):
    """doc_id -> (set size, smallest linked doc_id), from all pairs."""
    sets = {i: shingles(t) for i, t in rows}
    group = {i: i for i in sets}

    def head(i):
        while group[i] != i:
            i = group[i]
        return i

    ids = sorted(sets)
    for k, i in enumerate(ids):
        for j in ids[:k]:
            both = len(sets[i] & sets[j])
            if both and 100 * both >= 80 * len(sets[i] | sets[j]):
                a, b = head(i), head(j)
                group[max(a, b)] = min(a, b)
    return {i: (len(sets[i]), head(i)) for i in ids}


def without_repeats(rows, length):
    """Sorted (doc_id, bytes, removed, runs, hash of the rest)."""
    texts = [(i, (t or "").encode()) for i, t in rows]
    times = collections.Counter(b[k:k + length] for _, b in texts for k in range(len(b) - length + 1))
    out = []
    for i, raw in texts:
        gone = [False] * (len(raw) + 1)
        for k in range(len(raw) - length + 1):
            if times[raw[k:k + length]] > 1:
                gone[k:k + length] = [True] * length
        kept = bytes(c for c, g in zip(raw, gone) if not g)
        runs = sum(g and not before for before, g in zip([False, *gone], gone))
        out.append((i, len(raw), len(raw) - len(kept), runs, hashlib.sha256(kept).hexdigest()))
    return sorted(out)


def leaks(docs, items, share=0.8, share_with_answer=0.7):
    """(doc_id, item_id) where a text has enough of an item's words in order, from all pairs."""
    split = lambda t: re.findall(r"[a-z0-9]+", t.lower())
    out = set()
    for i, text in docs:
        words = split(text)
        there = set(words)
        for k, item in items:
            own, answer = split(item), " ".join(split(item.rstrip(".").rpartition(". ")[2]))
            if sum(w in there for w in own) < share_with_answer * len(own):
                continue
            row = [0] * (len(own) + 1)
            for word in words:
                last = row
                row = [0]
                for at, w in enumerate(own):
                    row.append(last[at] + 1 if w == word else max(row[at], last[at + 1]))
            if row[-1] >= share * len(own) or (row[-1] >= share_with_answer * len(own) and f" {answer} " in f" {' '.join(words)} "):
                out.add((i, k))
    return out
