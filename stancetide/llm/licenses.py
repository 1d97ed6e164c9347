"""Rule-based licence detection in a single pass of SQL expressions, without a shuffle.

Each text is split into sentences, which are normalised and mapped to the ids of the known licence
sentences they contain. Ordered rules then map sequences of ids to licences (German, Manabe and
Inoue, "A sentence-matching method for automatic license identification of source code files",
ASE 2010). Matching is therefore insensitive to comment markers, line wrapping, case and
punctuation.
"""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stancetide.llm.corpus import bind_once, sanitize_text
from stancetide.llm.license_rules import (
    CATEGORIES,
    CUE_PATTERN,
    RULES,
    SENTENCE_PATTERNS,
    LicenseRule,
)

# Split on terminal punctuation plus whitespace (except in "v. 2.0"), or on a line without words.
_SENTENCE_BREAK_PATTERN = r"[.!?](?<!\b[vV]\.)\s++|\n[ \t\r*#/;-]*+\n"

# Replacements applied in order to a lower-cased sentence: spelling, version numbers, punctuation.
_NORMALISATION_RULES = (
    ("licenc", "licens"),
    ("©", " copyright "),
    (r"(?:version|\bver\.?|(?:\b|(?<=pl))v\.?)\s*+(?=\d)", " "),
    (r"(?<=\d)\.0\b|(?<!\d)\.|\.(?!\d)|(?<=pl)(?=\d)", " "),
    (r"[^\p{L}\p{N}.]++", " "),
)

# Placeholder id for an unrecognised sentence, which stops a rule from matching across it.
_OTHER_SENTENCE_ID = "other"


def scan_licenses(
    docs: DataFrame,
    sentence_patterns: Mapping[str, str] = SENTENCE_PATTERNS,
    rules: Sequence[LicenseRule] = RULES,
    cue: str = CUE_PATTERN,
) -> DataFrame:
    """Add `licenses`, `license_category` and `license_sentences` to every row.

    `licenses` lists the distinct licences in order of appearance. `license_category` is the most
    restrictive of their categories, or "none". `license_sentences` lists the ids of the matched
    sentences, in order. Licences that are only mentioned, or are negated, are not reported. Null
    and empty texts produce empty lists. Rows are scanned independently, so document ids and
    duplicates have no effect. With custom `sentence_patterns`, pass a `cue` pattern that matches
    each of those sentences, or an empty string to disable the prefilter.
    """
    text = sanitize_text()
    sentence_ids = F.flatten(
        F.transform(
            F.split(text, _SENTENCE_BREAK_PATTERN),
            lambda s: _match_sentence_ids(s, sentence_patterns, cue),
        )
    )
    # The `inline` generator makes Spark evaluate the result once for all three columns.
    scan_result = bind_once(
        F.when(text.rlike(cue), sentence_ids),
        lambda ids: _apply_license_rules(ids, rules),
    )
    rows = docs.select(F.struct("*").alias("row"), F.inline(F.array(scan_result)))
    row = F.col("row")
    for name in ("licenses", "license_category", "license_sentences"):
        row = row.withField(name, F.col(name))
    return rows.select(row.alias("row")).select("row.*")


def normalise_sentence(sentence: Column) -> Column:
    """Normalise a sentence to lower-case words and version numbers separated by single spaces."""
    sentence = F.lower(sentence)
    for pattern, replacement in _NORMALISATION_RULES:
        sentence = F.regexp_replace(sentence, pattern, replacement)
    return F.trim(sentence)


def _match_sentence_ids(
    sentence: Column, sentence_patterns: Mapping[str, str], cue: str
) -> Column:
    """Return the matching sentence ids. There can be several, as notices often lack full stops."""

    def match_patterns(normalised: Column) -> Column:
        match_structs = [
            F.struct(
                F.length(
                    F.regexp_extract(normalised, f"^(?:|.*? )(?:{pattern})(?: |$)", 0)
                ),
                F.lit(sentence_id),
            )
            for sentence_id, pattern in sentence_patterns.items()
        ]
        candidates = F.array(*match_structs).cast(
            "array<struct<end: int, identifier: string>>"
        )
        matches = F.filter(candidates, lambda match: match["end"] > 0)
        return bind_once(
            F.sort_array(matches)["identifier"],
            lambda ids: F.when(F.size(ids) > 0, ids),
        )

    # A list marker such as "2." does not count as a sentence.
    fallback_ids = F.when(
        sentence.rlike(r"\p{L}{2}"), F.array(F.lit(_OTHER_SENTENCE_ID))
    ).otherwise(F.array())
    matched_ids = F.when(
        sentence.rlike(cue), bind_once(normalise_sentence(sentence), match_patterns)
    )
    return F.coalesce(matched_ids, fallback_ids)


def _apply_license_rules(sentence_ids: Column, rules: Sequence[LicenseRule]) -> Column:
    """Apply the rules in order to the string "<id1><id2>", replacing matches with "[licence]"."""
    sequence = F.concat(F.lit("<"), F.array_join(sentence_ids, "><"), F.lit(">"))
    for rule in rules:
        ids_pattern = "".join(
            f"<{re.escape(sentence_id)}>" for sentence_id in rule.sentences
        )
        pattern = (
            rf"^(?!.*\[)(.*?){ids_pattern}" if rule.fallback else f"(){ids_pattern}"
        )
        sequence = F.regexp_replace(sequence, pattern, f"$1[{rule.license}]")
    matched_licenses = F.array_distinct(
        F.regexp_extract_all(sequence, F.lit(r"\[(.*?)\]"))
    )

    def build_result(licenses: Column) -> Column:
        category = F.lit("none")
        for name in CATEGORIES:
            category_licenses = F.lit(
                [rule.license for rule in rules if rule.category == name]
            )
            category = F.when(
                F.arrays_overlap(licenses, category_licenses), name
            ).otherwise(category)
        matched_ids = F.array_remove(sentence_ids, _OTHER_SENTENCE_ID)
        return F.struct(
            F.coalesce(licenses, F.array()).alias("licenses"),
            category.alias("license_category"),
            F.coalesce(matched_ids, F.array()).alias("license_sentences"),
        )

    return bind_once(matched_licenses, build_result)
