"""Plain-Python versions of the corpus operators' rules, for comparison."""

from __future__ import annotations

import base64
import hashlib
import math
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import xxhash
from tokenizers import Tokenizer

BLANKS = " \t\n\x0b\x0c\r"
_DELETE = str.maketrans("", "", BLANKS)
_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def components(nodes, links):
    """The smallest node that each node can reach."""
    parent = {n: n for n in nodes}

    def root(n):
        while parent[n] != n:
            parent[n] = parent[parent[n]]
            n = parent[n]
        return n

    for a, b in links:
        a, b = sorted((root(a), root(b)))
        parent[b] = a
    return {n: root(n) for n in nodes}


def simhash(text, count=4):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    runs = [b" ".join(words[i : i + count]) for i in range(max(1, len(words) - count + 1))]
    hashes = [xxhash.xxh64_intdigest(run, 42) for run in runs]
    return sum((sum(h >> bit & 1 for h in hashes) * 2 > len(hashes)) << bit for bit in range(64))


def simhash_groups(documents, max_bits=4):
    prints = {i: simhash(text) for i, text in documents}
    first = {}
    for i in sorted(prints):
        first.setdefault(prints[i], i)
    bits, ids = np.array(list(first), np.uint64), list(first.values())
    links = [(i, first[prints[i]]) for i in prints]
    for k in range(len(bits)):
        links += [(ids[k], ids[j]) for j in np.flatnonzero(np.bitwise_count(bits ^ bits[k]) <= max_bits)]
    groups = components(prints, links)
    return {(i, f"{prints[i]:016x}", groups[i]) for i in prints}


def exact_groups(documents):
    groups = defaultdict(list)
    for i, text in documents:
        groups[(text or "").translate(_DELETE)].append((-len(text or ""), i))
    return {
        (i, min(group)[1], len(group), i == min(group)[1], hashlib.sha256(text.encode()).hexdigest())
        for text, group in groups.items() for _, i in group
    }


def line_rest(documents, min_chars=20, min_documents=3):
    key = lambda line: line.strip(BLANKS).translate(_LOWER)
    holders = defaultdict(set)
    for i, text in documents:
        for line in (text or "").split("\n"):
            if len(key(line)) >= min_chars:
                holders[key(line)].add(i)
    result = set()
    for i, text in documents:
        lines = (text or "").split("\n")
        stay = [x for x in lines if len(holders[key(x)]) < min_documents or max(holders[key(x)]) == i]
        result.add((i, len(lines), len(lines) - len(stay), hashlib.sha256("\n".join(stay).encode()).hexdigest()))
    return result


def vector_groups(vectors, min_cosine=0.95):
    good = {}
    for i, vector in vectors:
        if vector is not None and None not in list(vector):
            v = np.array(vector, np.float64)
            if np.isfinite(v).all() and v.any():
                good[i] = v / np.linalg.norm(v)
    links = [(i, j) for i in good for j in good if i < j and good[i] @ good[j] >= min_cosine]
    near = Counter(n for link in links for n in link)
    groups = components([i for i, _ in vectors], links)
    return {(i, near[i], groups[i], groups[i] == i) for i, _ in vectors}


def archived(pages):
    first = {}
    for i, html in sorted(pages):
        first.setdefault(html or "", i)
    result = set()
    for i, html in pages:
        data, response = (html or "").encode(), first[html or ""]
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        result.add((i, len(data), digest, "response" if response == i else "revisit", None if response == i else response))
    return result


def targets(sizes, budget=1.5, most=2.0, weights=(3, 1, 2)):
    """Words that each source should get, by sharing out what is left again and again."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    left, full, free = budget * sum(sizes.values()), {}, set(names)
    while over := {s for s in free if left * weight[s] / sum(weight[x] for x in free) > most * sizes[s] + 1e-9}:
        for s in over:
            full[s] = most * sizes[s]
            left -= full[s]
        free -= over
    return full | {s: left * weight[s] / sum(weight[x] for x in free) for s in free}


def words(text):
    return len((text or "").encode().split())


def token_ids(path, text, end=()):
    return [*Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids, *end]


def checksum(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def close(a, b):
    return math.isclose(a, b, rel_tol=1e-9)


def collocations(documents, min_count, top, max_words=5):
    """Ranked phrases per language, all counts by brute force."""
    times, sizes = defaultdict(Counter), Counter()
    for lang, text in documents:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\n\x0b\x0c\r]", (text or "").translate(_LOWER)):
            words = [w for w in re.split("[ \t]", piece) if w]
            sizes[lang] += len(words)
            times[lang].update(tuple(words[i : i + k]) for k in range(1, max_words + 1) for i in range(len(words) - k + 1))
    result = set()
    for lang, count in times.items():
        found = []
        chosen = {p: a for p, a in count.items() if len(p) > 1 and a >= min_count}
        around = Counter()
        for p, a in chosen.items():
            for part in {p[i:j] for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p)}:
                around[part] = max(around[part], a)
        for p, a in chosen.items():
            if around[p] < a:
                cuts = [(1000 * a * sizes[lang] // (count[p[:k]] * count[p[k:]]), k) for k in range(1, len(p))]
                score, k = min(cuts)
                found.append((-score, -a, " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:top], 1):
            result.add((lang, rank, phrase.decode(), -a, left, right, sizes[lang], -score))
    return result


def whitened(vectors, components=16, steps=64):
    """Exact deviations and principal components of the distinct rounded vectors, by numpy's eigenvectors."""
    x = np.floor(np.array(vectors, np.float64) * steps).astype(np.int64)
    fit = np.unique(x, axis=0)
    n, total = len(fit), fit.sum(axis=0)
    centred = fit - total / n
    variance, axes = np.linalg.eigh(centred.T @ centred / n)
    order = np.argsort(-variance)[:components]
    deviation = [sum((n * int(a) - int(b)) ** 2 for a, b in zip(v, total, strict=True)) for v in x]
    return n, deviation, (x - total / n) @ axes[:, order] / np.sqrt(variance[order]), variance[order] / variance.sum()


def without_repeats(documents, length):
    """Bytes left of each document once all that an earlier string of ``length`` bytes covers are removed."""
    seen, result = set(), []
    for i, text in sorted(documents, key=lambda d: (d[0] is None, d[0] or 0)):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for at in range(len(data) - length + 1):
            if (part := data[at : at + length]) in seen:
                gone[at : at + length] = True
            seen.add(part)
        spans = int(np.count_nonzero(gone & ~np.append(False, gone)[:-1])) if len(gone) else 0
        rest = bytes(b for b, g in zip(data, gone, strict=True) if not g)
        result.append((i, len(data), int(gone.sum()), spans, hashlib.sha256(rest).hexdigest()))
    return result
