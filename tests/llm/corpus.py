"""Small made-up documents with the odd cases that every operator must handle."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, run string, digest long"


def rows(seed: int = 1, n: int = 60) -> list[tuple]:
    """Random words, exact and near copies, a shared passage, nulls, blanks, repeats; extra columns clash with inner names."""
    rnd = random.Random(seed)
    vocabulary = [f"{a}{b}" for a in "ka lo mi nu pe".split() for b in ("", "ri", "sé", "to", "VA", "x!")]
    passage = " ".join(rnd.choices(vocabulary, k=70))
    texts: list = [" ".join(rnd.choices(vocabulary, k=rnd.randint(1, 160))) for _ in range(n)]
    texts += [texts[0], texts[0].replace(" ", "\n"), texts[3].upper(), None, "", " \t\n", "q" * 70_000 + " end", "one two"]
    texts += [f"{texts[i]} {passage} {texts[i + 1]}" for i in range(8)]
    for i in range(10, 16):
        words = (passage + " " + texts[i] + " " + passage).split()
        texts += [" ".join(words), " ".join([*words[:-1], "changed"]), " ".join(["new", *words])]
    out = [(i, t, rnd.choice(["aa", "bb", None]), rnd.choice(["s1", "s1", "s2", None]), "x", 7) for i, t in enumerate(texts)]
    return [*out, out[5]]
