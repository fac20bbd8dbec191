"""Normalize obfuscated spellings used to evade word filters."""

import re
import unicodedata

# Cyrillic and Greek homoglyphs, keyed by the Latin letter they resemble.
_HOMOGLYPHS = {
    "a": "аАαΑ",
    "b": "ВвΒβ",
    "c": "сС",
    "d": "ԁԀ",
    "e": "еЕΕε",
    "h": "һҺНнΗη",
    "i": "іІιΙı",
    "j": "јЈ",
    "k": "кКκΚ",
    "m": "мМΜμ",
    "n": "Νν",
    "o": "оОοΟ",
    "p": "рРρΡ",
    "s": "ѕЅ",
    "t": "тТτΤ",
    "x": "хХχΧ",
    "y": "уУΥυ",
    "z": "Ζζ",
}
# "1" can represent "i" or "l", so both letters are also normalized to "i".
_LEETSPEAK_TABLE = str.maketrans("01345789@$!", "oieastbgasi")

_HOMOGLYPH_TO_LATIN = {
    glyph: letter for letter, glyphs in _HOMOGLYPHS.items() for glyph in glyphs
}
# Soft hyphen, uncomposed combining marks and zero-width characters.
_INVISIBLE_CHARS = r"\u00ad\u0300-\u036f\u200b-\u200f\u2060\ufeff"
_OBFUSCATION_PATTERN = re.compile(f"[{''.join(_HOMOGLYPH_TO_LATIN)}{_INVISIBLE_CHARS}]")
_LEETSPEAK_PATTERN = re.compile(r"[0-9@$!]+")
_SEPARATOR_PATTERN = re.compile(r"[^\w ]+")


def normalize_words(text: str) -> list[str]:
    """Split text into lowercase words, mapping homoglyphs and leetspeak to Latin letters.

    Accents are preserved because they distinguish words. Numbers are preserved too: digits are
    decoded only next to a letter. Symbols are decoded only inside a word, except for a leading
    dollar sign.
    """
    text = unicodedata.normalize("NFKC", text)
    text = _OBFUSCATION_PATTERN.sub(
        lambda found: _HOMOGLYPH_TO_LATIN.get(found[0], ""), text
    ).lower()
    text = (
        _LEETSPEAK_PATTERN.sub(_decode_leetspeak, text)
        .replace("l", "i")
        .replace("_", " ")
    )
    return _SEPARATOR_PATTERN.sub(" ", text).split()


def _decode_leetspeak(found: re.Match) -> str:
    chars, (start, end) = found[0], found.span()
    follows_letter = start > 0 and found.string[start - 1].isalpha()
    precedes_letter = found.string[end : end + 1].isalpha()
    if not (follows_letter or precedes_letter):
        return chars
    if not follows_letter:
        chars = " " + chars.lstrip("@!")
    if not precedes_letter:
        chars = chars.rstrip("@$!") + " "
    return chars.translate(_LEETSPEAK_TABLE)
