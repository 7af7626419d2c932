"""Sentence patterns and sequence rules for detecting common licences and notices.

Patterns match normalised sentences: lowercased, with "licence" spelled "license", and each run of punctuation or
whitespace collapsed to one space (except a dot between digits). Licences are named by their SPDX identifiers.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product


@dataclass(frozen=True)
class LicenseRule:
    """Detects ``license`` when the IDs in ``sentences`` occur consecutively. A trailing ``?`` makes an ID optional."""

    license: str
    category: str
    sentences: str

    def sequences(self) -> list[list[str]]:
        """Return every sequence of sentence IDs that the rule matches, longest first."""
        choices = [
            (name[:-1], None) if name.endswith("?") else (name,)
            for name in self.sentences.split()
        ]
        return sorted(
            (
                [name for name in combination if name]
                for combination in product(*choices)
            ),
            key=len,
            reverse=True,
        )


# Ordered from least to most restrictive.
CATEGORIES = (
    "public-domain",
    "permissive",
    "weak-copyleft",
    "copyleft",
    "restricted",
    "proprietary",
)

# Prefilter: only sentences containing one of these keywords are scanned.
KEYWORDS = (
    "licen",
    "right",
    "©",
    "permission",
    "provided",
    "redistribut",
    "domain",
    "software",
    "under",
)

# A sentence that matches this but none of the known patterns is reported as unknown.
LEGAL_SENTENCE_PATTERN = r" (?:licensed under|license agreement|terms of (?:the|this) (?:\S+ ){0,5}license|spdx license) "

_GRANT_PATTERN = (
    r"(?:(?<!not )(?<!never )(?<!no longer )(?:licensed|released|distributed|published|available|provided|modify it)"
    r" under(?: the terms of)?(?: the| an?)?|spdx license identifier|license)"
)
_VERSION_PREFIX_PATTERN = r"(?: license)?(?: as published by the free software foundation)?(?: either)? ?(?:version |v ?)?"
_OR_LATER_PATTERN = r"(?: of the license)? or (?:at your option )?(?:any )?later"

# GNU licence family -> (name pattern, versions, category).
_GNU_LICENSES = {
    "GPL": (
        "(?:gnu )?(?:general public license(?: gpl)?|gpl)",
        ("2.0", "3.0"),
        "copyleft",
    ),
    "LGPL": (
        "(?:gnu )?(?:(?:lesser|library) general public license|lgpl)",
        ("2.0", "2.1", "3.0"),
        "weak-copyleft",
    ),
    "AGPL": ("(?:gnu )?(?:affero general public license|agpl)", ("3.0",), "copyleft"),
}

# Creative Commons licence family -> (terms pattern, category). All families share the same versions.
_NC = " (?:nc|non ?commercial)"
_ND = " (?:nd|no ?deriv(?:ative)?s)"
_SA = " (?:sa|share ?alike)"
_CREATIVE_COMMONS = {
    "CC-BY": ("", "permissive"),
    "CC-BY-SA": (_SA, "copyleft"),
    "CC-BY-ND": (_ND, "restricted"),
    "CC-BY-NC": (_NC, "restricted"),
    "CC-BY-NC-SA": (_NC + _SA, "restricted"),
    "CC-BY-NC-ND": (_NC + _ND, "restricted"),
}
_CC_VERSIONS = ("2.0", "3.0", "4.0")


def _build_version_pattern(number: str) -> str:
    return _VERSION_PREFIX_PATTERN + number.replace(".", r"\.").replace(
        r"\.0", r"(?:\.0)?+"
    )


def _build_named_licenses() -> dict[str, tuple[str, str]]:
    """Map each licence that can be granted by name in a single sentence to its (name pattern, category)."""
    licenses = {
        "MIT": ("(?:mit|expat)", "permissive"),
        "ISC": ("isc", "permissive"),
        "Apache-2.0": (
            f"apache(?: software)?{_build_version_pattern('2.0')}",
            "permissive",
        ),
        "BSD-2-Clause": ("(?:bsd 2 clause|2 clause bsd|simplified bsd)", "permissive"),
        "BSD-3-Clause": (
            "(?:bsd 3 clause|3 clause bsd|(?:new|modified|revised) bsd)",
            "permissive",
        ),
        "MPL-2.0": (
            f"(?:mozilla public license|mpl){_build_version_pattern('2.0')}",
            "weak-copyleft",
        ),
        "EPL-2.0": (
            f"(?:eclipse public license|epl){_build_version_pattern('2.0')}",
            "weak-copyleft",
        ),
        "CC0-1.0": ("(?:creative commons )?(?:cc0|cc zero)", "public-domain"),
        "Unlicense": ("unlicense", "public-domain"),
    }
    for family, (name, versions, category) in _GNU_LICENSES.items():
        licenses[family] = (rf"(?>{name})(?!{_VERSION_PREFIX_PATTERN}\d)", category)
        for version in versions:
            licenses[f"{family}-{version}-only"] = (
                f"{name}{_build_version_pattern(version)}(?!{_OR_LATER_PATTERN})",
                category,
            )
            licenses[f"{family}-{version}-or-later"] = (
                f"{name}{_build_version_pattern(version)}{_OR_LATER_PATTERN}",
                category,
            )
    for family, (terms, category) in _CREATIVE_COMMONS.items():
        name = f"(?:cc|creative commons) (?:by|attribution){terms}(?!{_NC}|{_ND}|{_SA})"
        licenses[family] = (
            f"{name}(?!(?:{'|'.join(map(_build_version_pattern, _CC_VERSIONS))}) )",
            category,
        )
        licenses |= {
            f"{family}-{version}": (name + _build_version_pattern(version), category)
            for version in _CC_VERSIONS
        }
    return licenses


_NAMED_LICENSES = _build_named_licenses()

# Sentence ID -> pattern of its identifying phrase. The phrases are taken from the licence texts.
SENTENCE_PATTERNS = {
    "copyright": r"copyright (?:c |copyright )?\d{4}",
    "all-rights-reserved": "all rights reserved",
    "public-domain": "(?<!not )(?:is|are|placed|released|dedicated) (?:in|into|to) the public domain",
    "as-is": "(?:software|program|work) is provided (?:by .{1,100} )?as is",
    "mit-permission": "permission is hereby granted free of charge to any person obtaining a copy of this software",
    "mit-notice": "copyright notice and this permission notice shall be included in all copies",
    "isc-permission": "permission to use copy modify and(?: or)? distribute this software for any purpose",
    "bsd-permission": "redistribution and use in source and binary forms with or without modification are permitted",
    "bsd-source": "redistributions of source code must retain",
    "bsd-binary": "redistributions in binary form must reproduce",
    "bsd-advertising": "all advertising materials mentioning features or use of this software must display",
    "bsd-endorsement": "used to endorse or promote products derived from this software without",
    "mpl-notice": f"subject to the terms of the mozilla public license{_build_version_pattern('2.0')}",
    "unencumbered": "this is free and unencumbered software",
    **{
        f"grant:{name}": f"{_GRANT_PATTERN} {pattern}"
        for name, (pattern, _) in _NAMED_LICENSES.items()
    },
}

# A copyright header preceding a licence is part of that licence, not a separate proprietary claim.
_COPYRIGHT_HEADER = "copyright? all-rights-reserved?"
_BSD_BASE_CLAUSES = f"{_COPYRIGHT_HEADER} bsd-permission bsd-source bsd-binary"

# Rules are applied in order. Each consumes the sentences it matches, so later rules cannot match them.
RULES = (
    LicenseRule(
        "BSD-4-Clause",
        "permissive",
        f"{_BSD_BASE_CLAUSES} bsd-advertising bsd-endorsement as-is?",
    ),
    LicenseRule(
        "BSD-3-Clause", "permissive", f"{_BSD_BASE_CLAUSES} bsd-endorsement as-is?"
    ),
    LicenseRule("BSD-2-Clause", "permissive", f"{_BSD_BASE_CLAUSES} as-is?"),
    LicenseRule(
        "MIT", "permissive", f"{_COPYRIGHT_HEADER} mit-permission mit-notice as-is?"
    ),
    LicenseRule("MIT-0", "permissive", f"{_COPYRIGHT_HEADER} mit-permission as-is"),
    LicenseRule("ISC", "permissive", f"{_COPYRIGHT_HEADER} isc-permission as-is"),
    LicenseRule("MPL-2.0", "weak-copyleft", f"{_COPYRIGHT_HEADER} mpl-notice"),
    LicenseRule("Unlicense", "public-domain", "unencumbered public-domain"),
    *(
        LicenseRule(name, category, f"{_COPYRIGHT_HEADER} grant:{name}")
        for name, (_, category) in _NAMED_LICENSES.items()
    ),
    LicenseRule("LicenseRef-Public-Domain", "public-domain", "public-domain"),
    LicenseRule(
        "LicenseRef-All-Rights-Reserved",
        "proprietary",
        "copyright? all-rights-reserved",
    ),
)
