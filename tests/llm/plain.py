"""Plain single-process versions of the operators, one text or pair at a time, for comparison."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict

BLANKS = " \t\n\x0b\x0c\r"


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def fold(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def top_k(vectors, queries, k):
    out = []
    for query_id, q in queries:
        scored = sorted((-sum(a * b for a, b in zip(q, v)), i) for i, v in vectors if i != query_id)[:k]
        out += [(query_id, rank, i, -s) for rank, (s, i) in enumerate(scored, 1)]
    return sorted(out)


def judge_url(url, rules, otherwise="allow"):
    host = path = ""
    if url and "://" in url:
        host, path = re.match(r"([^/?#]*)([^?#]*)", url.split("://", 1)[1]).groups()
        host = fold(host)
    fitting = []
    for verdict, rule in rules:
        at = rule.find("/")
        rule_host, rule_path = (rule[:at], rule[at:]) if at >= 0 else (rule, "")
        if (host == rule_host or host.endswith("." + rule_host)) and path.startswith(rule_path):
            fitting.append((-len(rule), rule, verdict != "block", verdict))
    best = min(fitting, default=(0, None, None, otherwise))
    return host, path, best[1], best[3]


def measure(text):
    own, lines = words(text), [x for x in (text or "").split("\n") if x.strip(BLANKS)]
    windows = [tuple(own[i:i + 5]) for i in range(len(own) - 4)]
    counts, covered = Counter(windows), set()
    for i, window in enumerate(windows):
        if counts[window] > 1:
            covered.update(range(i, i + 5))
    return (len(own), sum(map(len, own)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered))


def drop_lines(texts, threshold):
    keys = {i: [fold(x.strip(BLANKS)) for x in (t or "").split("\n")] for i, t in texts.items()}
    counts = Counter(k for own in keys.values() for k in set(own) if k)
    out = {}
    for i, own in keys.items():
        stays = [counts[k] < threshold for k in own]
        out[i] = (len(own), len(own) - sum(stays), "\n".join(x for x, s in zip((texts[i] or "").split("\n"), stays) if s))
    return out


def shingles(text, n):
    own = words(fold(text or ""))
    return {tuple(own[i:i + n]) for i in range(max(len(own) - n + 1, 1))} if own else set()


def near_duplicates(texts, n, percent=80):
    """{id: (number of shingles, smallest id reachable)} by comparing all pairs that share a shingle."""
    sets = {i: shingles(t, n) for i, t in texts.items()}
    parent, holders = {i: i for i in sets}, defaultdict(list)

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in sorted(sets):
        shared = Counter(j for s in sets[i] for j in holders[s])
        for j, both in shared.items():
            if 100 * both >= percent * (len(sets[i]) + len(sets[j]) - both):
                a, b = sorted((root(i), root(j)))
                parent[b] = a
        for s in sets[i]:
            holders[s].append(i)
    return {i: (len(sets[i]), root(i)) for i in sets}


def drop_repeats(texts, length):
    """{id: (words, removed, kept words)}: words in windows that a smaller id holds as well."""
    first, own = {}, {i: words(t) for i, t in texts.items()}
    for i in sorted(own):
        for p in range(len(own[i]) - length + 1):
            first.setdefault(tuple(own[i][p:p + length]), i)
    out = {}
    for i, w in own.items():
        gone = {p + k for p in range(len(w) - length + 1) if first[tuple(w[p:p + length])] < i for k in range(length)}
        out[i] = (len(w), len(gone), " ".join(x for p, x in enumerate(w) if p not in gone))
    return out


def long_repeats(texts, length):
    """Sorted (id, start, words) of the stretches covered by windows that occur at two places or more."""
    own = {i: words(t) for i, t in texts.items()}
    counts = Counter(tuple(w[p:p + length]) for w in own.values() for p in range(len(w) - length + 1))
    out = []
    for i, w in own.items():
        end = -1
        for p in range(len(w) - length + 1):
            if counts[tuple(w[p:p + length])] > 1:
                if p > end:
                    out.append([i, p, 0])
                end = p + length
                out[-1][2] = end - out[-1][1]
    return sorted(map(tuple, out))


def periodic_runs(own):
    """Sorted (start, length, period) of all stretches that repeat four times or more, comparing at every distance."""
    found = {}
    for period in range(1, len(own) // 4 + 1):
        start = 0
        while start < len(own) - period:
            end = start
            while end < len(own) - period and own[end] == own[end + period]:
                end += 1
            if end + period - start >= max(6, 4 * period):
                found.setdefault((start, end + period - start), period)
            start = max(end, start + 1)
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def benchmark_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", fold(text or ""))


def contamination(text, items, length):
    """(words, words in a phrase of an item, items with such a phrase)."""
    own, hit, held = benchmark_words(text), set(), set()
    for item_id, item in items:
        w = benchmark_words(item)
        phrases = {tuple(w[i:i + length]) for i in range(max(len(w) - length + 1, 1))} if w else set()
        for phrase in phrases:
            for i in range(len(own) - len(phrase) + 1):
                if tuple(own[i:i + len(phrase)]) == phrase:
                    hit.update(range(i, i + len(phrase)))
                    held.add(item_id)
    return len(own), len(hit), sorted(str(i) for i in held if i is not None)
