"""Characters that stand in for others, folded without changing a text's length."""

from __future__ import annotations

import unicodedata

# Look-alikes of Latin letters in the Cyrillic and Greek scripts.
HOMOGLYPHS = dict(
    zip(
        "авеикмнорстухѕіјԁһӏԛԝАВЕІЈКМНОРСТУХЅαενικορτυχΑΒΕΖΗΙΚΜΝΟΡΤΥΧıℓ",
        "abeukmhopctyxsijdhlqwABEIJKMHOPCTYXSaevikoptuxABEZHIKMNOPTYXil",
    )
)
# Digits written for letters, and signs that stand for one before another letter.
DIGIT_LETTERS = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t"}
SIGN_LETTERS = {"@": "a", "$": "s", "!": "i"}


def fold_table() -> dict[int, str]:
    """Homoglyphs, and every single character whose compatibility form is one ASCII character."""
    wide = {c: unicodedata.normalize("NFKC", chr(c)) for c in (*range(0xFF01, 0xFF5F), *range(0x1D400, 0x1D800))}
    return {c: t for c, t in wide.items() if len(t) == 1 and t.isascii()} | {ord(a): b for a, b in HOMOGLYPHS.items()}


FOLD = fold_table()
FOLD_DIGITS = FOLD | {ord(a): b for a, b in DIGIT_LETTERS.items()}
