"""Porter stemmer. See M. F. Porter, "An algorithm for suffix stripping", Program 14(3), 1980."""

# Suffix replacement rules for steps 1a, 2, 3 and 4 of the paper. When two suffixes in a step can
# match the same word, the longer one is listed first.
_PLURAL_SUFFIXES = {"sses": "ss", "ies": "i", "ss": "ss", "s": ""}
_DOUBLE_SUFFIXES = {
    "ational": "ate",
    "tional": "tion",
    "enci": "ence",
    "anci": "ance",
    "izer": "ize",
    "abli": "able",
    "alli": "al",
    "entli": "ent",
    "eli": "e",
    "ousli": "ous",
    "ization": "ize",
    "ation": "ate",
    "ator": "ate",
    "alism": "al",
    "iveness": "ive",
    "fulness": "ful",
    "ousness": "ous",
    "aliti": "al",
    "iviti": "ive",
    "biliti": "ble",
}
_DERIVED_SUFFIXES = {
    "icate": "ic",
    "ative": "",
    "alize": "al",
    "iciti": "ic",
    "ical": "ic",
    "ful": "",
    "ness": "",
}
_FINAL_SUFFIXES = dict.fromkeys(
    "al ance ence er ic able ible ant ement ment ent ion ou ism ate iti ous ive ize".split(),
    "",
)

# The rules rewrite at most this many letters at the end of a stem ('-bility' becomes '-ble').
_MAX_REWRITTEN_LETTERS = 2


def porter_stem(word: str) -> str:
    """Return the stem of a lowercase word. Words of one or two characters are unchanged."""
    if len(word) <= 2:
        return word
    word = _strip_verb_suffix(_replace_suffix(word, _PLURAL_SUFFIXES, least_measure=0))
    if word.endswith("y") and "v" in _cv_pattern(word[:-1]):
        word = word[:-1] + "i"
    word = _replace_suffix(word, _DOUBLE_SUFFIXES, least_measure=1)
    word = _replace_suffix(word, _DERIVED_SUFFIXES, least_measure=1)
    if not word.endswith("ion") or word.endswith(("sion", "tion")):
        word = _replace_suffix(word, _FINAL_SUFFIXES, least_measure=2)
    return _normalise_ending(word)


def get_stem_prefix(stem: str) -> str:
    """Return a prefix shared by all words with this stem, for filtering words before stemming."""
    return stem[: max(1, len(stem) - _MAX_REWRITTEN_LETTERS)]


def _cv_pattern(word: str) -> str:
    """Map vowels to 'v' and all other characters to 'c'. A 'y' after a consonant is a vowel."""
    pattern = ""
    for letter in word:
        pattern += (
            "v"
            if letter in "aeiou" or (letter == "y" and pattern.endswith("c"))
            else "c"
        )
    return pattern


def _measure(word: str) -> int:
    return _cv_pattern(word).count("vc")


def _ends_with_cvc(word: str) -> bool:
    return _cv_pattern(word).endswith("cvc") and word[-1] not in "wxy"


def _replace_suffix(word: str, rules: dict[str, str], least_measure: int) -> str:
    for suffix, replacement in rules.items():
        if word.endswith(suffix):
            base = word.removesuffix(suffix)
            return base + replacement if _measure(base) >= least_measure else word
    return word


def _strip_verb_suffix(word: str) -> str:
    if word.endswith("eed"):
        return _replace_suffix(word, {"eed": "ee"}, least_measure=1)
    base = word.removesuffix("ed" if word.endswith("ed") else "ing")
    if base == word or "v" not in _cv_pattern(base):
        return word
    if base.endswith(("at", "bl", "iz")):
        return base + "e"
    if base.endswith(base[-1] * 2) and _cv_pattern(base).endswith("c"):
        return base if base[-1] in "lsz" else base[:-1]
    return base + "e" if _measure(base) == 1 and _ends_with_cvc(base) else base


def _normalise_ending(word: str) -> str:
    if word.endswith("e"):
        base = word[:-1]
        if _measure(base) > 1 or (_measure(base) == 1 and not _ends_with_cvc(base)):
            word = base
    return word[:-1] if word.endswith("ll") and _measure(word) > 1 else word
