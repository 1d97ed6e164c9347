"""Finding personal data and secrets in text with SQL expressions."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from stancetide.llm.corpus import bind_once

# Common given names that are not also ordinary words, by script and usual gender.
GIVEN_NAMES = {
    ("Latin", "female"): (
        "Alice Anna Barbara Camille Carmen Claire Elena Elizabeth Emily Emma Fatima Isabel Jane "
        "Jennifer Julia Laura Linda Lucía Maria María Marie Mary Olivia Priya Sarah Sophie Susan"
    ).split(),
    ("Latin", "male"): (
        "Ahmed Andrew Antonio Carlos Daniel David François Hans Jacques James John José Joseph "
        "Juan Jürgen Luis Michael Miguel Mohammed Paul Peter Pierre Richard Robert Thomas William"
    ).split(),
    (
        "Cyrillic",
        "female",
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Татьяна".split(),
    (
        "Cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Сергей".split(),
    ("Greek", "female"): "Αικατερίνη Βασιλική Ελένη Μαρία Σοφία".split(),
    ("Greek", "male"): "Γιάννης Γιώργος Δημήτρης Κώστας Νίκος".split(),
}

# Titles that announce a name, by the gender that they imply.
_TITLES = {
    "female": "Mrs|Ms|Mme|Madame|Frau|Sra|Señora|Госпожа|Κυρία",
    "male": "Mr|Monsieur|Herrn?|Sr|Señor|Господин|Κύριος",
    "neutral": "Dr|Prof|Mx",
}

# Words with which people give their own name.
_INTRODUCTION_PHRASES = (
    "[Mm]y name is|[Ii]ch heiße|[Mm]ein Name ist|[Jj]e m['’]appelle|[Mm]e llamo|[Мм]еня зовут"
    "|[Μμ]ε λένε|[Ff]ull name:|Signed-off-by:"
)

# Letters of cased scripts and digits. Scripts without spaces may touch an entity.
_ALNUM = r"\p{Lu}\p{Ll}\p{Nd}"
_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_HEXTET = r"\p{XDigit}{1,4}"
_SECRET_LABEL = (
    r"(?i:password|passwd|pwd|secret|token|(?:api|access|secret)[_-]?key)[\"']?"
)
_KEY_PREFIX = (
    r"A[KS]IA|AIza|gh[opsu]_|github_pat_|glpat-|sk_(?:live|test)_|xox[abp]-"
    r"|(?:hf|npm)_(?=\p{Alnum}{16})"
)
_URL_USER = r"[a-z][a-z\d+]{1,20}+://[^\s:/@]{0,64}+:"
_KEY_HEADER = r"BEGIN (?:[A-Z]{2,9} )?PRIVATE KEY-----\s*+"
_CARD_NUMBER = (
    r"[2-6]\d{3}(?:\d{12}|(?: \d{4}){3}|(?:-\d{4}){3})|3[47]\d\d[ -]?\d{6}[ -]?\d{5}"
)
_CAPITALISED_WORD = r"(?:\p{Lu}['’])?\p{Lu}\p{Ll}++(?:-?\p{Lu}\p{Ll}++)?"


@dataclass(frozen=True)
class EntityFormat:
    """One way in which a `kind` of entity is written.

    `lead` matches the start of the `pattern` that names no one and is kept. `followed_by` must
    match right after it, and is no part of the mention.
    """

    kind: str
    pattern: str
    lead: str = ""
    followed_by: str = ""


# Earlier formats win.
ENTITY_FORMATS = (
    EntityFormat(
        "secret",
        rf"{_SECRET_LABEL}(?: ?= ?[\"']?|: ?[\"']|: ?(?=[^\s\d]{{0,40}}\d))"
        r"(?=\S{0,5}\p{Alnum})[^\s\"'&;,]{6,}+",
        lead=rf"{_SECRET_LABEL} ?[:=] ?[\"']?",
    ),
    EntityFormat(
        "secret",
        _URL_USER + r"(?=[^\s/@]{0,5}\p{Alnum})[^\s/@]{1,128}+",
        lead=_URL_USER,
        followed_by="@",
    ),
    EntityFormat("access_key", rf"(?:{_KEY_PREFIX})[\w-]{{16,}}+", lead=_KEY_PREFIX),
    EntityFormat(
        "access_key",
        r"eyJ[\w-]{8,512}+\.eyJ[\w-]{8,}+\.[\w-]{8,}+",
        lead=r"[\w-]++\.eyJ",
    ),
    EntityFormat(
        "access_key",
        rf"Bearer (?!{_KEY_PREFIX}|eyJ)(?=[^\s\d]{{0,40}}\d)[\w.~+/-]{{15,}}\w",
        lead="Bearer ",
    ),
    EntityFormat(
        "private_key",
        _KEY_HEADER + r"[\p{Alnum}+/=\\\s]{32,}+",
        lead=_KEY_HEADER,
        followed_by="-----END",
    ),
    EntityFormat(
        "email",
        rf"[{_ALNUM}][{_ALNUM}._%+-]{{0,63}}+@(?:[{_ALNUM}-]{{1,63}}+\.){{1,8}}\p{{Alpha}}{{2,24}}",
    ),
    EntityFormat("iban", r"[A-Z]{2}\d\d ?[A-Z\d]{4}(?: ?\d{4}){2,6}(?: ?\d{1,3})?"),
    EntityFormat("card", _CARD_NUMBER),
    EntityFormat("national_id", r"\d{3}-\d\d-\d{4}"),
    EntityFormat("ipv4", rf"(?<!\d\.)(?:{_OCTET}\.){{3}}{_OCTET}(?!\.\d)"),
    EntityFormat(
        "ipv6",
        rf"\p{{XDigit}}{{4}}(?:(?::{_HEXTET}){{7}}|(?::{_HEXTET}){{0,5}}:(?::{_HEXTET}){{1,6}})",
    ),
    EntityFormat(
        "mac",
        r"(?=[a-fA-F:]{0,16}+\d)(?<!\b\p{XDigit}{2}:)\p{XDigit}{2}(?::\p{XDigit}{2}){5}"
        r"(?!:\p{XDigit})",
    ),
    EntityFormat(
        "phone",
        r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?\d{3}[ .-]|\d{3}[.-]\d{3}[.-])\d{4}"
        r"|\+[1-9](?:[ .()-]{0,2}\d){7,14}",
        lead=r"(?:\+?1(?=\D*+(?:\d\D*+){10}$)|\+\d{1,3}(?=\D)|\+\d\d)[ .-]?",
    ),
    EntityFormat(
        "street",
        rf"[1-9]\d{{0,4}}(?: {_CAPITALISED_WORD}){{1,3}}",
        followed_by=r" (?:Street|Avenue|Road|Boulevard)\b",
    ),
)

_ANY_TITLE = "|".join(_TITLES.values())
_ANY_GIVEN_NAME = "|".join(name for names in GIVEN_NAMES.values() for name in names)
_SURNAME = rf"(?:\p{{Lu}}\. )?{_CAPITALISED_WORD}"
_TITLED_NAME = rf"(?:(?:{_ANY_TITLE})\.? ){{1,3}}+(?:{_CAPITALISED_WORD} )?{_SURNAME}"
_LISTED_NAME = rf"(?:(?:{_ANY_GIVEN_NAME}) ){{1,3}}{_SURNAME}"
_SENDER_NAME = rf"{_CAPITALISED_WORD} {_SURNAME}(?= <[^\s@<>]{{1,64}}+@)"
_INTRODUCED_NAME = (
    rf"(?<=(?:{_INTRODUCTION_PHRASES}) )(?:{_CAPITALISED_WORD} )?{_SURNAME}"
)
_FULL_NAME = (
    rf"(?=\p{{Lu}}\p{{Ll}}++\.? \p{{Lu}})(?:{_TITLED_NAME}|{_LISTED_NAME}|{_SENDER_NAME})"
    rf"|(?=\p{{Lu}})(?<=[\p{{L}}:] ){_INTRODUCED_NAME}"
)
_ANY_ENTITY = "|".join(
    f"(?:{one.pattern})(?={one.followed_by})" for one in ENTITY_FORMATS
)
_OPEN = rf"(?<![{_ALNUM}])(?:"
_CLOSE = rf")(?![{_ALNUM}])"


def has_entity(text: Column) -> Column:
    """Whether `split_at_entities` would find anything."""
    return text.rlike(f"{_OPEN}{_ANY_ENTITY}|{_FULL_NAME}{_CLOSE}")


def split_at_entities(text: Column) -> Column:
    """A struct of a text's `mentions` of entities, and the one more `gaps` around them.

    A mention has a `kind`, a harmless `lead` such as "password=", and the `value` after it. A
    person is recognised by a title, an introduction or a known given name before a capitalised
    word, or by an address in angle brackets after two. Each part of that name is a mention
    wherever the text has it, with a `style`: its gender, "neutral" if nothing tells it, or
    "family". A number that fails a card's checksum is all lead and has no kind.
    """

    def split(names: Column) -> Column:
        alternatives = F.concat_ws("|", F.lit(_ANY_ENTITY), names["part"])
        pattern = F.concat(F.lit(_OPEN), alternatives, F.lit(_CLOSE))
        found = F.regexp_extract_all(text, pattern, 0)
        mentions = F.transform(found, lambda mention: _classify_mention(mention, names))
        return F.struct(
            mentions.alias("mentions"), F.split(text, pattern).alias("gaps")
        )

    full_names = F.regexp_extract_all(text, F.lit(f"{_OPEN}{_FULL_NAME}{_CLOSE}"), 0)
    parts = F.array_distinct(
        F.flatten(F.transform(F.array_distinct(full_names), _split_full_name))
    )
    # In descending order, "Meyer-Roth" is tried before "Meyer".
    return bind_once(F.sort_array(parts, asc=False), split)


def luhn_checksum(digits: Column) -> Column:
    """The checksum of a string of digits. That of a card number is a multiple of ten."""

    def weighted(digit: Column, place: Column) -> Column:
        doubled = F.translate(digit, "0123456789", "0246813579")
        return F.when(place % 2 == 1, doubled).otherwise(digit).cast("int")

    terms = F.transform(
        F.regexp_extract_all(F.reverse(digits), F.lit(r"\d"), 0), weighted
    )
    return F.aggregate(terms, F.lit(0), lambda so_far, term: so_far + term)


def _split_full_name(full_name: Column) -> Column:
    untitled = F.regexp_replace(full_name, rf"^(?:(?:{_ANY_TITLE})\.? )+", "")
    parts = F.regexp_extract_all(untitled, F.lit(_CAPITALISED_WORD), 0)

    def styled(part: Column, place: Column) -> Column:
        by_name = [
            F.when(part.isin(names), gender)
            for (_, gender), names in GIVEN_NAMES.items()
        ]
        by_title = [
            F.when(full_name.rlike(rf"^(?:{titles})\.? "), gender)
            for gender, titles in _TITLES.items()
        ]
        is_family = (place == F.size(parts) - 1) & (part != full_name)
        style = F.coalesce(
            *by_name, F.when(is_family, "family"), *by_title, F.lit("neutral")
        )
        return F.struct(part.alias("part"), style.alias("style"))

    return F.transform(parts, styled)


def _classify_mention(mention: Column, names: Column) -> Column:
    def described(kind: str | None, lead: Column, style: Column) -> Column:
        value = F.substr(mention, F.length(lead) + 1)
        fields = {"kind": F.lit(kind), "lead": lead, "value": value, "style": style}
        return F.struct(*(column.alias(name) for name, column in fields.items()))

    by_pattern = [
        F.when(
            mention.rlike(f"^(?:{one.pattern})$"),
            described(
                one.kind, F.regexp_extract(mention, f"^(?:{one.lead})", 0), F.lit("")
            ),
        )
        for one in ENTITY_FORMATS
    ]
    style = F.get(
        names["style"], F.array_position(names["part"], mention).cast("int") - 1
    )
    is_no_card = mention.rlike(f"^(?:{_CARD_NUMBER})$") & (
        luhn_checksum(mention) % 10 != 0
    )
    harmless = F.when(is_no_card, described(None, mention, F.lit("")))
    return F.coalesce(harmless, *by_pattern, described("name", F.lit(""), style))
