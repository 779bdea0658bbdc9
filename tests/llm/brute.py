"""Plain Python versions of what the corpus operators compute, for small inputs."""

import re
from collections import Counter, defaultdict


def ascii_lower(text):
    return re.sub("[A-Z]+", lambda m: m.group().lower(), text or "")


def shingle_set(text, size=5):
    words = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))
    if not words:
        return set()
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))}


def near_duplicate_groups(texts, size=5, percent=75):
    """{id: (number of shingles, smallest linked id)} by counting every shared shingle."""
    sets = {d: shingle_set(t, size) for d, t in texts.items()}
    holders = defaultdict(list)
    for d, s in sets.items():
        for x in s:
            holders[x].append(d)
    shared = Counter()
    for ds in holders.values():
        for i, a in enumerate(ds):
            for b in ds[i + 1:]:
                shared[min(a, b), max(a, b)] += 1
    root = {d: d for d in texts}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for (a, b), n in shared.items():
        if 100 * n >= percent * (len(sets[a]) + len(sets[b]) - n):
            a, b = sorted((find(a), find(b)))
            root[b] = a
    return {d: (len(sets[d]), find(d)) for d in texts}


def overlap(texts, items, window=10):
    """{doc: (words, hit words, sorted item ids)} by looking for every window at every place."""
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(t))
    holders = defaultdict(set)
    for item, text in items:
        w = split(text)
        for i in range(max(len(w) - window + 1, 1) if w else 0):
            holders[tuple(w[i:i + window])].add(item)
    lengths = {len(w) for w in holders}
    out = {}
    for d, text in texts.items():
        w, hit, found = split(text), set(), set()
        for n in lengths:
            for i in range(len(w) - n + 1):
                if who := holders.get(tuple(w[i:i + n])):
                    hit |= set(range(i, i + n))
                    found |= who
        out[d] = (len(w), len(hit), sorted(str(x) for x in found if x is not None))
    return out


SECRETS = {
    "assign": (re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                          r"""([A-Za-z0-9+/_.=-]+)""", re.ASCII), 1, 6),
    "access": (re.compile("AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile("[0-9a-f]+"), 0, 24),
}


def secret_spans(text):
    """Spans of the known forms of secrets as sorted kind:start:stop strings."""
    kinds = list(SECRETS)
    found = [(m.start(), kinds.index(k), m.end()) for k, (p, group, least) in SECRETS.items()
             for m in p.finditer(text or "") if len(m.group(group)) >= least]
    return [f"{kinds[k]}:{a}:{b}" for a, k, b in sorted(found)]


def word_model(texts, learn):
    """{doc: (tokens, known tokens, training tokens, log10 probability)} of the plain word model."""
    import math
    split = {d: [*re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(t)), None] for d, t in texts.items()}
    seen = Counter(w for d in learn for w in split[d])
    n, v = sum(seen.values()), len(seen)
    return {d: (len(ws), sum(w in seen for w in ws), n,
                sum(math.log10((seen[w] + 0.5) / (n + 0.5 * (v + 1))) for w in ws)) for d, ws in split.items()}


def periodic_runs(words):
    """(start, length, period) of every maximal run, by trying every period at every place."""
    out, n = [], len(words)
    for q in range(1, n // 4 + 1):
        i = 0
        while i + q < n:
            j = i
            while j + q < n and words[j] == words[j + q]:
                j += 1
            length = j - i + q
            if length >= max(6, 4 * q) and not any(
                    all(words[k] == words[k + d] for k in range(i, i + length - d)) for d in range(1, q)):
                out.append((i, length, q))
            i = j + 1
    return sorted(out, key=lambda r: (r[0], r[2]))


def ranked(texts, items, top=50):
    """[(item, rank, doc, score)] by scoring every document for every item."""
    import math
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", ascii_lower(t))
    docs = {d: Counter(split(t)) for d, t in texts.items()}
    n_docs, total = sum(bool(c) for c in docs.values()), sum(sum(c.values()) for c in docs.values())
    out = []
    for item, text in items:
        scores = []
        for d, c in docs.items():
            share = 50 + 50 * sum(c.values()) * n_docs // total
            score = 0
            for t in set(split(text)) & set(c):
                held = sum(t in other for other in docs.values())
                weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held + 1)))
                score += weight * (1_000_000_000 * c[t] // (1000 * c[t] + 20 * share))
            if score:
                scores.append((-score, d))
        out += [(item, k, d, -s) for k, (s, d) in enumerate(sorted(scores)[:top], 1)]
    return out
