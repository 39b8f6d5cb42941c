"""The package's results stated in plain Python, for small tables."""

import re
from collections import Counter, defaultdict


def words(text):
    return (text or "").encode().split()


def shingles(text, size):
    found = [re.sub(rb"[A-Z]", lambda m: m[0].lower(), w) for w in words(text)]
    if len(found) < size:
        return {tuple(found)} - {()}
    return {tuple(found[i : i + size]) for i in range(len(found) - size + 1)}


def components(texts, percent, size):
    """The smallest id that links lead to, by comparing all pairs."""
    sets = {i: shingles(t, size) for i, t in texts.items()}
    least = {i: i for i in texts}
    changed = True
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in links:
            low = min(least[a], least[b])
            changed |= low < max(least[a], least[b])
            least[a] = least[b] = low
    return least


def without_earlier_passages(texts, window):
    first = {}
    for i in sorted(texts):
        found = words(texts[i])
        for at in range(len(found) - window + 1):
            first.setdefault(tuple(found[at : at + window]), i)
    kept = {}
    for i, text in texts.items():
        found = words(text)
        gone = {at + step for at in range(len(found) - window + 1) if first[tuple(found[at : at + window])] < i for step in range(window)}
        kept[i] = (len(found), len(gone), b" ".join(w for at, w in enumerate(found) if at not in gone))
    return kept


def without_repeated_bytes(texts, window):
    times = Counter()
    for text in texts.values():
        data = (text or "").encode()
        times.update(data[at : at + window] for at in range(len(data) - window + 1))
    kept = {}
    for i, text in texts.items():
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - window + 1):
            if times[data[at : at + window]] > 1:
                gone[at : at + window] = b"\1" * window
        kept[i] = (len(data), sum(gone), len(re.findall(b"\1+", bytes(gone))), bytes(b for b, g in zip(data, gone) if not g))
    return kept


def measures(text):
    text = text or ""
    found = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if words(line)]
    triples = list(zip(found, found[1:], found[2:]))
    times = Counter(triples)
    repeated = {at + step for at, triple in enumerate(triples) if times[triple] > 1 for step in range(3)}
    return {
        "n_words": len(found), "word_chars": sum(map(len, found)), "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
        "n_upper": len(re.findall("[A-Z]", text)), "n_lines": len(lines), "n_dup_lines": len(lines) - len(set(lines)), "n_repeat_words": len(repeated),
    }


def by_source(rows):
    found = defaultdict(Counter)
    for row in rows:
        found[row.source][row.shard] += 1
    return found
