"""Licence sentence patterns and the rules that map sentence sequences to licences."""

from dataclasses import dataclass

# Prefilter: every known sentence matches this before normalisation, so other text is skipped.
CUE_PATTERN = (
    r"(?i)licen[cs]|copyright|©|rights|redistribut|permission|warrant|liable|endorse|domain"
    r"|acknowledg|commons|misrepresent|unauthori|proprietary|under|governed|covered|terms"
    r"|unencumbered|granted|advertising"
)

# Matches up to eight words, excluding negations.
_WORD_GAP = r"(?:(?!not |except |unlike )\S+ ){0,8}?"
_GRANT_PHRASE = (
    r"(?<!not )(?<!never )(?<!no longer )(?<!not be )"
    r"(?:(?:licensed|released|distributed|published|provided|available|offered|shared|modify it"
    r"|licenses this \S+) (?:\S+ ){0,2}?under|governed by|covered by|subject to the terms of)"
)
_GRANT_PREFIX = f"(?:{_GRANT_PHRASE}|^license|spdx license identifier) {_WORD_GAP}"
_GPL = r"(?<!lesser )(?<!library )(?<!affero )(?:general public license|gpl)"
_LGPL = r"(?:(?:lesser|library) (?:general public license|gpl)|lgpl)"
_PUBLISHED_BY_FSF = (
    r"(?: gpl| lgpl)?(?: as published by the free software foundation)?(?: either)?"
)
_CC_BY = r"(?:cc by|creative commons attribution)"
_NC = r"(?:nc|non ?commercial)"
_SA = r"(?:sa|share ?alike)"
_ND = r"(?:nd|no ?deriv\w*)"

# Maps each SPDX identifier, or licence family if unversioned, to its category and name pattern.
LICENSES = {
    "CC0-1.0": ("public domain", r"cc0|creative commons zero"),
    "Unlicense": ("public domain", r"unlicense"),
    "WTFPL": ("public domain", r"wtfpl"),
    "0BSD": ("permissive", r"0bsd|zero clause bsd"),
    "Apache-2.0": ("permissive", r"apache(?: software)?(?: license)? 2"),
    "Apache": ("permissive", r"apache(?: software)? license(?! 2\b)"),
    "Artistic-2.0": ("permissive", r"artistic(?: license)? 2"),
    "BSD-2-Clause": ("permissive", r"bsd 2 clause|2 clause bsd|simplified bsd"),
    "BSD-3-Clause": (
        "permissive",
        r"bsd 3 clause|3 clause bsd|(?:new|modified|revised) bsd",
    ),
    "BSD-4-Clause": ("permissive", r"bsd 4 clause|4 clause bsd"),
    "BSD": ("permissive", r"(?<=\ba |the |under )bsd(?! \d clause)"),
    "BSL-1.0": ("permissive", r"boost software license|bsl 1"),
    "ISC": ("permissive", r"isc"),
    "MIT": (
        "permissive",
        r"mit (?:license|style)|(?<=under |identifier |license |or |and )mit",
    ),
    "PSF-2.0": ("permissive", r"python software foundation license|psf (?:license|2)"),
    "Zlib": ("permissive", r"zlib"),
    "CDDL": ("weak copyleft", r"common development and distribution license|cddl"),
    "EPL-1.0": ("weak copyleft", r"(?:eclipse public license|epl) 1"),
    "EPL-2.0": ("weak copyleft", r"(?:eclipse public license|epl) 2"),
    "LGPL-2.1": ("weak copyleft", rf"{_LGPL}{_PUBLISHED_BY_FSF} 2\.1"),
    "LGPL-3.0": ("weak copyleft", rf"{_LGPL}{_PUBLISHED_BY_FSF} 3"),
    "LGPL": ("weak copyleft", rf"{_LGPL}(?!{_PUBLISHED_BY_FSF} (?:2\.1|3)\b)"),
    "MPL-1.1": ("weak copyleft", r"(?:mozilla public license|mpl) 1\.1"),
    "MPL-2.0": ("weak copyleft", r"(?:mozilla public license|mpl) 2"),
    "AGPL-3.0": ("copyleft", r"affero (?:general public license|gpl)|agpl"),
    "EUPL": ("copyleft", r"european union public license|eupl"),
    "GFDL": ("copyleft", r"free documentation license|gfdl"),
    "GPL-2.0": ("copyleft", rf"{_GPL}{_PUBLISHED_BY_FSF} 2"),
    "GPL-3.0": ("copyleft", rf"{_GPL}{_PUBLISHED_BY_FSF} 3"),
    "GPL": ("copyleft", rf"{_GPL}(?!{_PUBLISHED_BY_FSF} [23]\b)"),
    "ODbL-1.0": ("copyleft", r"open database license|odbl"),
    "SSPL-1.0": ("copyleft", r"server side public license|sspl"),
    "BUSL-1.1": ("proprietary", r"business source license|busl"),
} | {
    f"{family}{suffix}": (category, f"{name}{version}")
    for family, category, name in [
        ("CC-BY", "permissive", rf"{_CC_BY}(?! (?:{_NC}|{_SA}|{_ND})\b)"),
        ("CC-BY-SA", "copyleft", rf"{_CC_BY} {_SA}"),
        ("CC-BY-NC", "non-commercial", rf"{_CC_BY} {_NC}(?! (?:{_SA}|{_ND})\b)"),
        ("CC-BY-NC-SA", "non-commercial", rf"{_CC_BY} {_NC} {_SA}"),
        ("CC-BY-ND", "no derivatives", rf"{_CC_BY} {_ND}"),
        ("CC-BY-NC-ND", "no derivatives", rf"{_CC_BY} {_NC} {_ND}"),
    ]
    for suffix, version in [("-4.0", " 4"), ("-3.0", " 3"), ("", r"(?! [34]\b)")]
}

# Dated headings that appear at the start of full licence texts.
_HEADING_PATTERNS = {
    "Apache-2.0": r"apache license 2 january 2004",
    "LGPL-2.1": r"gnu lesser general public license 2\.1 february 1999",
    "LGPL-3.0": r"gnu lesser general public license 3 29 june 2007",
    "AGPL-3.0": r"gnu affero general public license 3 19 november 2007",
    "GPL-2.0": r"gnu general public license 2 june 1991",
    "GPL-3.0": r"gnu general public license 3 29 june 2007",
}

# Licence categories, ordered from least to most restrictive.
CATEGORIES = (
    "public domain",
    "permissive",
    "weak copyleft",
    "copyleft",
    "unknown",
    "non-commercial",
    "no derivatives",
    "proprietary",
)

# Maps each sentence id to a pattern matching the key phrase of the normalised sentence.
SENTENCE_PATTERNS = {
    "copyright": r"copyright (?:copyright |c )?\d{4}",
    "rights_reserved": r"all rights reserved",
    "no_copying": f"unauthori[sz]ed (?:copying|reproduction) {_WORD_GAP}prohibited",
    "confidential": r"(?<!not )(?:proprietary and confidential|confidential and proprietary)$",
    "dedication": r"(?<!not )(?:released|placed|dedicated) (?:in|into|to) the public domain",
    "unencumbered": r"free and unencumbered software",
    "mit_permission": r"permission is hereby granted free of charge to any person obtaining a copy",
    "mit_condition": r"copyright notice and this permission notice shall be included in all copies",
    "isc_permission": r"permission to use copy modify and(?: or)? distribute this software for any",
    "isc_unconditional": r"with or without fee is hereby granted$",
    "zlib_permission": r"permission is granted to anyone to use this software for any purpose",
    "zlib_origin": r"origin of this software must not be misrepresented",
    "bsd_permission": r"redistribution and use in source and binary forms with or without",
    "bsd_source": r"redistributions of source code must retain",
    "bsd_binary": r"redistributions in binary form must reproduce",
    "bsd_advertising": r"advertising materials mentioning features or use of this software",
    "bsd_endorsement": r"be used to endorse or promote products derived from this software",
    "grant": (
        r"(?<!not )(?<!never )(?<!no longer )licensed under|spdx license identifier"
        rf"|{_GRANT_PHRASE} the {_WORD_GAP}\S+ license"
    ),
    **{
        f"grants_{spdx}": f"{_GRANT_PREFIX}(?:{name})"
        for spdx, (_, name) in LICENSES.items()
    },
    **{f"heading_{spdx}": heading for spdx, heading in _HEADING_PATTERNS.items()},
}


@dataclass(frozen=True)
class LicenseRule:
    """A rule that reports `license` when `sentences` occur consecutively, and consumes them.

    A `fallback` rule applies only if no earlier rule has matched a licence in the text.
    """

    license: str
    category: str
    sentences: tuple[str, ...]
    fallback: bool = False


_BSD_CLAUSES = ("bsd_permission", "bsd_source", "bsd_binary")

# Rules are applied in order, so a licence must precede any whose clauses are a subset of its own.
RULES = (
    LicenseRule(
        "BSD-4-Clause",
        "permissive",
        (*_BSD_CLAUSES, "bsd_advertising", "bsd_endorsement"),
    ),
    LicenseRule("BSD-3-Clause", "permissive", (*_BSD_CLAUSES, "bsd_endorsement")),
    LicenseRule("BSD-2-Clause", "permissive", _BSD_CLAUSES),
    LicenseRule("MIT", "permissive", ("mit_permission", "mit_condition")),
    LicenseRule("0BSD", "permissive", ("isc_permission", "isc_unconditional")),
    LicenseRule("ISC", "permissive", ("isc_permission",)),
    LicenseRule("Zlib", "permissive", ("zlib_permission", "zlib_origin")),
    LicenseRule("Unlicense", "public domain", ("unencumbered", "dedication")),
    *(
        LicenseRule(spdx, category, (f"grants_{spdx}",))
        for spdx, (category, _) in LICENSES.items()
    ),
    *(
        LicenseRule(spdx, LICENSES[spdx][0], (f"heading_{spdx}",))
        for spdx in _HEADING_PATTERNS
    ),
    LicenseRule("Proprietary", "proprietary", ("no_copying",)),
    LicenseRule("Proprietary", "proprietary", ("confidential",)),
    LicenseRule("Public-Domain", "public domain", ("dedication",)),
    LicenseRule("Unknown", "unknown", ("grant",), fallback=True),
    LicenseRule("Unknown", "unknown", ("mit_permission",), fallback=True),
    LicenseRule("Unknown", "unknown", ("bsd_permission",), fallback=True),
    LicenseRule(
        "All-Rights-Reserved", "proprietary", ("rights_reserved",), fallback=True
    ),
)
