"""Normalise text obfuscated with homoglyphs, leetspeak or invisible characters."""

import unicodedata
from collections.abc import Sequence

import numpy as np

from liftgauge.llm.arrays import find_true_runs
from liftgauge.llm.words import CharacterTable, Joined

# Cyrillic, Greek and other homoglyphs of Latin letters. As in Unicode's confusable
# skeletons, i and l map to the same letter, since the digit 1 can represent either.
HOMOGLYPHS = {
    "a": "аАαΑɑ",
    "b": "ВΒЬ",
    "c": "сСϲ",
    "d": "ԁ",
    "e": "еЕεΕ",
    "g": "ɡ",
    "h": "һНΗ",
    "i": "lLіІӏιΙı",
    "j": "јЈ",
    "k": "кКκΚ",
    "m": "мМΜ",
    "n": "ηΝո",
    "o": "оОοΟօ",
    "p": "рРρΡ",
    "q": "ԛ",
    "s": "ѕЅ",
    "t": "тТτΤ",
    "u": "υս",
    "v": "νѵ",
    "w": "ԝω",
    "x": "хХχΧ",
    "y": "уУγΥ",
    "z": "Ζ",
}
# Digits and symbols used as substitutes for letters.
LEETSPEAK_SUBSTITUTIONS = {
    "0": "o",
    "1": "i",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "g",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "i",
}

_HOMOGLYPH_TO_LATIN = {
    glyph: letter for letter, glyphs in HOMOGLYPHS.items() for glyph in glyphs
}
_INVISIBLE, _END, _SPACE = 0, ord("\n"), ord(" ")


def normalise_texts(texts: Sequence[str]) -> list[str]:
    """Normalise each text to lower-case words separated by single spaces, preserving accents.

    Digits are decoded as leetspeak only in words that contain letters, so numbers are unchanged.
    Symbols are decoded only between letters (``$`` also before a letter), so the words in ``stop!``
    and ``@name`` are preserved.
    """
    joined = Joined.of_characters(
        [unicodedata.normalize("NFKC", text) for text in texts]
    )
    codes = _NORMALISATION_TABLE[joined.values]
    codes[joined.offsets[1:] - 1] = _END
    codes = codes[codes != _INVISIBLE]

    is_letter = codes >= ord("a")
    is_symbol = (codes > _SPACE) & ~is_letter
    starts, ends = find_true_runs(is_symbol)
    letter_before, letter_after = (
        np.repeat(is_letter[i], ends - starts) for i in (starts - 1, ends)
    )
    symbols = codes[is_symbol]
    is_digit = (symbols >= ord("0")) & (symbols <= ord("9"))
    is_leet = np.where(
        is_digit,
        letter_before | letter_after,
        letter_after & (letter_before | (symbols == ord("$"))),
    )
    codes[is_symbol] = np.where(
        is_leet, _LEETSPEAK_TABLE[symbols], np.where(is_digit, symbols, _SPACE)
    )

    codes = codes[(codes != _SPACE) | (np.roll(codes, 1) != _SPACE)]
    return [
        text.strip() for text in codes.tobytes().decode("utf-32-le").split("\n")[:-1]
    ]


def _normalise_character(character: str) -> int:
    category = unicodedata.category(character)
    if category == "Cf" or "\u0300" <= character <= "\u036f":
        return _INVISIBLE
    if category[0] in "LMN" or character in LEETSPEAK_SUBSTITUTIONS:
        lower = character.lower()[0]
        return ord(
            _HOMOGLYPH_TO_LATIN.get(character)
            or _HOMOGLYPH_TO_LATIN.get(lower)
            or _HOMOGLYPH_TO_LATIN.get(lower.upper(), lower)
        )
    return _SPACE


_NORMALISATION_TABLE = CharacterTable(_normalise_character)
_LEETSPEAK_TABLE = CharacterTable(lambda symbol: ord(LEETSPEAK_SUBSTITUTIONS[symbol]))
