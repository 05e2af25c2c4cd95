"""Plain one-document-at-a-time versions of the text operators, and small invented documents to run them on."""

import hashlib
import random
import re

SPACE_WORDS = re.compile(r"[^\x20\x09-\x0D]+")
LETTER_WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def fold(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def sha(data):
    return hashlib.sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()


def shingles(text):
    words = SPACE_WORDS.findall(fold(text))
    return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def groups(texts):
    """(n_shingles, smallest linked id) by id, comparing every pair."""
    sets = {i: shingles(t) for i, t in texts.items()}
    parent = {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in sets:
        for j in sets:
            if i < j and sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                a, b = root(i), root(j)
                parent[max(a, b)] = min(a, b)
    return {i: (len(sets[i]), root(i)) for i in sets}


def measures(text):
    text = text or ""
    words = SPACE_WORDS.findall(text)
    runs = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
    repeated = {k + i for k, run in enumerate(runs) if runs.count(run) > 1 for i in range(3)}
    lines = [line for line in text.split("\n") if SPACE_WORDS.search(line)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text),
            len(lines) - len(set(lines)), len(repeated))


def passages(text, items):
    """(n_words, n_hit, names of items found) with windows of 13 words."""
    words = LETTER_WORDS.findall(fold(text))
    hit, names = set(), set()
    for name, item in items:
        own = LETTER_WORDS.findall(fold(item))
        size = min(13, len(own))
        windows = {tuple(own[k:k + size]) for k in range(len(own) - size + 1)} if own else set()
        for k in range(len(words) - size + 1):
            if size and tuple(words[k:k + size]) in windows:
                hit.update(range(k, k + size))
                names.add(str(name))
    return len(words), len(hit), sorted(names)


def invented_texts(n=60, seed=3):
    """Texts of invented syllables by id: some are copies, near copies or excerpts of others, some are odd."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice(["the", "ra", "Lo", "né", "st", "ü", "on"]) for _ in range(rng.randint(1, 3)))
    texts = {}
    for i in range(n):
        kind = rng.random()
        if i > 5 and kind < 0.45:
            words = (texts[rng.randrange(i)] or "x").split(" ")
            for _ in range(rng.randint(0, 4)):
                words[rng.randrange(len(words))] = word()
            texts[i] = " ".join(words)
        else:
            texts[i] = " ".join(word() + rng.choice(["", "", ",", ".\n"]) for _ in range(rng.randint(1, 90)))
    odd = [None, "", " \n\t ", "one", "a b", "a b", "A  b", "a b c d e", "same " * 40, "\n".join(["Twice"] * 9),
           "x" * 30_000, "日本 語 " * 7, "a\u00a0b \u2003 c", "line\x0b\x0cfeed\x1cmark", "🙂 " * 20, " | ".join("abcdefgh")]
    return texts | dict(enumerate(odd, start=n))
