"""Small made-up corpora with the odd rows that real ones have."""

import random

WORDS = [a + b + c for a in ("ta", "re", "mi", "so", "lu") for b in ("n", "rk", "st", "v") for c in ("a", "el", "ing", "or", "y")]
SCHEMA = "doc_id long, text string, lang string, source string, n_words string"


def prose(seed: int, n: int) -> str:
    """Sentences of four to nine words, a line break after every third."""
    rng, out = random.Random(seed), []
    while n > 0:
        words = [rng.choice(WORDS) for _ in range(min(n, rng.randint(4, 9)))]
        n -= len(words)
        out.append(" ".join(words).capitalize() + ".")
    return "".join(s + ("\n" if i % 3 == 2 else " ") for i, s in enumerate(out))


def rows() -> list[tuple]:
    """Ordinary, copied, changed, shared-passage, null, blank, huge and repeated rows; the
    last column's name clashes with what some operators compute."""
    texts = [prose(i, 60 + 7 * i) for i in range(40)]
    texts += [texts[3], texts[3], texts[4] + "more.", texts[5].replace("Ta", "ta", 1), texts[6] + texts[7]]
    texts += [None, "", "  \n\t ", "one", "two words", "é ü – “x” y  z\n\n", prose(99, 20_000), "a <|endoftext|> b<|endoftext|>", "a " * 3000, "####### " * 40]
    out = [(i, t, "en" if i % 3 else None, f"src{i % 4}" if i % 7 else None, "x") for i, t in enumerate(texts)]
    return out + [out[8], out[8], (None, prose(77, 80), "en", "src1", None), (None, None, None, None, None)]


def same(a: list, b: list) -> bool:
    """Equal as multisets, nulls included."""
    return sorted(map(repr, a)) == sorted(map(repr, b))
