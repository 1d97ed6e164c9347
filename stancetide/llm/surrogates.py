"""SQL expressions that generate keyed surrogates for PII pseudonymization.

An entity is a `kind` and a canonical value, which omits the formatting that varies between
mentions. A surrogate is another canonical value of the same kind, which `format_surrogate` formats
to match each mention. It depends only on the key, the entity and the attempt number.
"""

import hashlib
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from stancetide.llm.corpus import bind_once
from stancetide.llm.pii_detection import GIVEN_NAMES, luhn_checksum

# From this attempt on, a format's value space is considered exhausted and surrogates may be longer.
STRICT_ATTEMPTS = 16

# Kinds that are canonicalized by removing non-alphanumeric characters.
_SEPARATOR_KINDS = ("card", "iban", "national_id", "phone")

# Kinds that are canonicalized by lowercasing.
_CASE_INSENSITIVE_KINDS = ("email", "ipv6", "mac")

# Consonants and vowels used to generate names and other words, by script.
_LETTERS_BY_SCRIPT = {
    "Latin": ("bdfgklmnprstv", "aeiou"),
    "Cyrillic": ("бвгдзклмнпрст", "аеиоу"),
    "Greek": ("βγδκλμνπρτφχ", "αειο"),
}

# Common name endings, by script and style.
_NAME_ENDINGS = {
    ("Latin", "female"): ("na", "lia", "ssa", "tte"),
    ("Latin", "male"): ("n", "rd", "nso", "mund"),
    ("Latin", "neutral"): ("n", "ry", "x"),
    ("Latin", "family"): ("nson", "ley", "rez", "mann", "mont"),
    ("Cyrillic", "female"): ("на", "лия", "слава"),
    ("Cyrillic", "male"): ("н", "мир", "слав"),
    ("Cyrillic", "neutral"): ("ша", "ня"),
    ("Cyrillic", "family"): ("нов", "рев", "кин"),
    ("Cyrillic", "female family"): ("нова", "рева", "кина"),
    ("Greek", "female"): ("νία", "νή"),
    ("Greek", "male"): ("νός", "τής"),
    ("Greek", "neutral"): ("νί",),
    ("Greek", "family"): ("δάκης", "νίδης"),
    ("Greek", "female family"): ("δάκη", "νίδου"),
}

_HMAC_BLOCK_BYTES = 64


def canonicalize_entity(kind: Column, value: Column) -> Column:
    """Return the canonical value shared by all mentions of an entity."""
    return (
        F.when(kind.isin(*_SEPARATOR_KINDS), F.regexp_replace(value, r"\P{Alnum}", ""))
        .when(kind.isin(*_CASE_INSENSITIVE_KINDS), F.lower(value))
        .otherwise(value)
    )


def format_surrogate(kind: Column, value: Column, surrogate: Column) -> Column:
    """Apply the separators or letter case of the original `value` to a surrogate."""

    def replace_alphanumeric(char: Column, index: Column) -> Column:
        surrogate_position = F.regexp_count(
            F.left(value, index + 1), F.lit(r"\p{Alnum}")
        )
        replacement = F.substr(surrogate, surrogate_position, F.lit(1))
        return F.when(char.rlike(r"\p{Alnum}"), replacement).otherwise(char)

    def match_case(char: Column, index: Column) -> Column:
        is_upper = F.substr(value, index + 1, F.lit(1)).rlike(r"\p{Lu}")
        return F.when(is_upper, F.upper(char)).otherwise(char)

    extra_chars = F.substr(surrogate, F.length(canonicalize_entity(kind, value)) + 1)
    return (
        F.when(
            kind.isin(*_SEPARATOR_KINDS),
            F.concat(_map_characters(value, replace_alphanumeric), extra_chars),
        )
        .when(
            kind.isin(*_CASE_INSENSITIVE_KINDS), _map_characters(surrogate, match_case)
        )
        .otherwise(surrogate)
    )


def generate_candidate(
    key: bytes, kind: Column, original: Column, style: Column, attempt: Column
) -> Column:
    """Generate a candidate surrogate for the canonical value `original`."""

    def generate_from_seed(seed: Column) -> Column:
        pad_length = F.greatest(
            F.floor((attempt - STRICT_ATTEMPTS) / 4) + 1, F.lit(0)
        ).cast("int")
        padding = F.repeat(F.lit("0"), pad_length)
        return (
            F.when(kind == "name", _generate_name(seed, original, style, attempt))
            .when(kind == "street", _generate_street(seed, original, attempt))
            .when(kind == "email", _generate_email(seed, F.concat(padding, original)))
            .when(
                kind == "card", _generate_card_number(seed, F.concat(original, padding))
            )
            .when(kind == "iban", _generate_iban(seed, F.concat(original, padding)))
            .when(
                kind == "ipv4",
                _generate_ipv4(seed, original, keep_widths=pad_length == 0),
            )
            .when(kind == "phone", _generate_phone(seed, F.concat(original, padding)))
            .otherwise(_scramble_text(seed, F.concat(original, padding)))
        )

    message = F.concat_ws(":", kind, attempt.cast("string"), original)
    return bind_once(hmac_sha256(key, message), generate_from_seed)


def hmac_sha256(key: bytes, message: Column) -> Column:
    """Return the hex-encoded HMAC-SHA256 (RFC 2104) of `message`."""
    padded_key = (
        hashlib.sha256(key).digest() if len(key) > _HMAC_BLOCK_BYTES else key
    ).ljust(_HMAC_BLOCK_BYTES, b"\0")
    inner_key, outer_key = (
        F.lit(bytes(byte ^ pad for byte in padded_key)) for pad in (0x36, 0x5C)
    )
    inner_digest = F.unhex(F.sha2(F.concat(inner_key, message.cast("binary")), 256))
    return F.sha2(F.concat(outer_key, inner_digest), 256)


def _random_int(
    seed: Column, counter: Column | int, upper_bound: Column | int
) -> Column:
    """Return a pseudorandom integer in [0, `upper_bound`), determined by `seed` and `counter`."""
    digest = F.sha2(F.concat(seed, F.lit(counter).cast("string")), 256)
    return (
        F.conv(F.left(digest, F.lit(12)), 16, 10).cast("bigint") % upper_bound
    ).cast("int")


def _random_choice(
    seed: Column, counter: Column | int, choices: Sequence[str] | Column
) -> Column:
    choices = choices if isinstance(choices, Column) else _string_array_literal(choices)
    return F.get(choices, _random_int(seed, counter, F.size(choices)))


def _string_array_literal(values: Sequence[str]) -> Column:
    return F.split(F.lit(" ".join(values)), " ")


def _map_characters(text: Column, func) -> Column:
    return F.array_join(
        F.transform(F.regexp_extract_all(text, F.lit("(?s)."), 0), func), ""
    )


def _detect_script(text: Column) -> Column:
    matches = (
        F.when(text.rlike(rf"\p{{Is{script}}}"), script)
        for script in _LETTERS_BY_SCRIPT
    )
    return F.coalesce(*matches, F.lit("Latin"))


def _lookup_strings(
    table: dict[tuple[str, ...], Sequence[str]], *key_parts: Column
) -> Column:
    """Look up a string array by composite key, returning null if the key is missing."""
    pairs = [
        (F.lit("/".join(key)), _string_array_literal(values))
        for key, values in table.items()
    ]
    lookup_map = F.create_map(*(part for pair in pairs for part in pair))
    return F.try_element_at(lookup_map, F.concat_ws("/", *key_parts))


def _scramble_text(seed: Column, text: Column) -> Column:
    """Randomize every digit and letter, preserving case and script. Hex strings remain hex."""
    alphabets = {
        (script,): "".join(letters) for script, letters in _LETTERS_BY_SCRIPT.items()
    }

    def scramble(is_hex: Column) -> Column:
        def randomize_char(char: Column, index: Column) -> Column:
            alphabet = _lookup_strings(alphabets, _detect_script(char))
            letter = _random_choice(
                seed,
                index,
                F.when(is_hex, _string_array_literal("abcdef")).otherwise(alphabet),
            )
            ideograph = F.decode(
                F.unhex(F.hex(0x4E00 + _random_int(seed, index, 0x5000))), "UTF-16BE"
            )
            return (
                F.when(
                    char.rlike(r"\p{N}"), _random_int(seed, index, 10).cast("string")
                )
                .when(char.rlike(r"\p{Lu}"), F.upper(letter))
                .when(char.rlike(r"\p{IsHan}"), ideograph)
                .when(char.rlike(r"\p{L}"), letter)
                .otherwise(char)
            )

        return _map_characters(text, randomize_char)

    return bind_once(text.rlike(r"^(?=.*\d)[\p{XDigit}:-]++$"), scramble)


def _generate_name(
    seed: Column, original: Column, style: Column, attempt: Column
) -> Column:
    """Generate a name of the same script and gender.

    Early attempts use `GIVEN_NAMES` where possible; later ones synthesize increasingly long names.
    """
    script = _detect_script(original)
    is_feminine = (style == "family") & original.rlike("[аяαάηήυύ]$")
    style = F.when(is_feminine, "female family").otherwise(style)
    syllables = {
        (script_name,): [
            consonant + vowel for consonant in consonants for vowel in vowels
        ]
        for script_name, (consonants, vowels) in _LETTERS_BY_SCRIPT.items()
    }
    syllable_indices = F.sequence(F.lit(1), (2 + attempt / 8).cast("int"))
    stem = F.transform(
        syllable_indices,
        lambda index: _random_choice(seed, index, _lookup_strings(syllables, script)),
    )
    ending = _random_choice(seed, 0, _lookup_strings(_NAME_ENDINGS, script, style))
    dictionary_name = F.when(
        attempt < 4,
        _random_choice(seed, 0, _lookup_strings(GIVEN_NAMES, script, style)),
    )
    return F.coalesce(dictionary_name, F.initcap(F.concat_ws("", stem, ending)))


def _generate_street(seed: Column, original: Column, attempt: Column) -> Column:
    """Generate a house number of the same length, with a synthetic surname as the street name."""
    min_number = F.pow(10, F.instr(original, " ") - 2).cast("int")
    house_number = (min_number + _random_int(seed, -1, 9 * min_number)).cast("string")
    return F.concat_ws(
        " ", house_number, _generate_name(seed, original, F.lit("family"), attempt)
    )


def _generate_email(seed: Column, original: Column) -> Column:
    tld_pattern = r"\.[^.]*$"
    without_tld = F.regexp_replace(original, tld_pattern, "")
    return F.concat(
        _scramble_text(seed, without_tld), F.regexp_extract(original, tld_pattern, 0)
    )


def _generate_digits(seed: Column, count: Column) -> Column:
    digits = F.transform(
        F.sequence(F.lit(1), count), lambda index: _random_int(seed, index, 10)
    )
    return F.concat_ws("", digits.cast("array<string>"))


def _generate_phone(seed: Column, original: Column) -> Column:
    """Generate a phone number that keeps a trunk prefix 0, or starts with 2-9 like an area code."""
    first_digit = F.when(original.startswith("0"), 0).otherwise(
        2 + _random_int(seed, 0, 8)
    )
    return F.concat(
        first_digit.cast("string"), _generate_digits(seed, F.length(original) - 1)
    )


def _generate_card_number(seed: Column, original: Column) -> Column:
    """Generate a Luhn-valid card number, keeping the first two digits (the card scheme)."""

    def append_check_digit(payload: Column) -> Column:
        check_digit = F.pmod(-luhn_checksum(F.concat(payload, F.lit("0"))), F.lit(10))
        return F.concat(payload, check_digit.cast("string"))

    payload = F.concat(
        F.left(original, F.lit(2)), _generate_digits(seed, F.length(original) - 3)
    )
    return bind_once(payload, append_check_digit)


def _generate_iban(seed: Column, original: Column) -> Column:
    """Generate an IBAN with the same country code and valid check digits (ISO 7064, mod 97)."""
    country = F.left(original, F.lit(2))

    def build_iban(account: Column) -> Column:
        def update_remainder(remainder: Column, char: Column) -> Column:
            return (
                F.concat(remainder.cast("string"), F.conv(char, 36, 10)).cast("int")
                % 97
            )

        chars = F.split(F.concat(account, country, F.lit("00")), "")
        check_digits = 98 - F.aggregate(chars, F.lit(0), update_remainder)
        return F.concat(country, F.lpad(check_digits.cast("string"), 2, "0"), account)

    return bind_once(_scramble_text(seed, F.substr(original, F.lit(5))), build_iban)


def _generate_ipv4(seed: Column, original: Column, keep_widths: Column) -> Column:
    def randomize_octet(octet: Column, index: Column) -> Column:
        width = F.when(keep_widths, F.length(octet)).otherwise(0)
        min_value = F.lit([0, 0, 10, 100])[width]
        range_size = F.lit([256, 10, 90, 156])[width]
        return (min_value + _random_int(seed, index, range_size)).cast("string")

    return F.array_join(F.transform(F.split(original, r"\."), randomize_octet), ".")
