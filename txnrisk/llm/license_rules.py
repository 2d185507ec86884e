"""License detection definitions: spelling normalizations, sentence patterns and ordered matching rules."""

from __future__ import annotations

from typing import NamedTuple


class LicenseRule(NamedTuple):
    """A license and its ordered sentence IDs. ``name?`` is optional, and ``a|b`` matches either ID."""

    license: str
    terms: str
    sentences: str


# Ordered from most to least restrictive.
LICENSE_CATEGORIES = (
    "proprietary",
    "non_commercial",
    "no_derivatives",
    "copyleft",
    "unrecognized",
    "permissive",
    "public_domain",
)

# Spelling variants and their canonical forms. Applied in order to lowercase words and version numbers.
SPELLING_NORMALIZATIONS = {
    r"licenc(e|es|ed|ing)": "licens$1",
    r"(?:version|ver|v) ?([0-9]+)": "$1",
    r"([al]?gpl) ?v?([0-9])": "$1 $2",
    r"([0-9])\.0": "$1",
    r"(?:gnu )?(?:lesser|library) (?:general public license|gpl)": "lgpl",
    r"(?:gnu )?affero (?:general public license|gpl)": "agpl",
    r"(?:gnu )?general public license": "gpl",
    r"gnu ([al]?gpl)": "$1",
    r"gnu free documentation license": "gfdl",
    r"mozilla public license": "mpl",
    r"eclipse public license": "epl",
    r"creative commons": "cc",
    r"cc attribution": "cc by",
    r"non ?commercial": "nc",
    r"share ?alike": "sa",
    r"no ?deriv(?:s|atives|ative works)": "nd",
    r"(?:released|distributed|published|provided|available|modify it) under|governed by": "licensed under",
    r"spdx license identifier|^license(?= )": "licensed under",
    r"under (?:the terms (?:and conditions )?of )?(?:the|an|a)": "under",
}

# Every spelling variant of a known sentence contains one of these keywords. Sentences without one are skipped.
PREFILTER_PATTERN = (
    "(?i)licen[cs]|copyright|©|rights|permission|redistribut|warrant|liable|endorse|public|gpl|"
    r"free software|useful|commons|under\W+(?:the\W+)?(?:terms|cc|mit|bsd|isc|apache|[me]pl)"
)

# Maps Creative Commons conditions to license categories.
CC_CONDITIONS = {
    "by nc nd": "non_commercial",
    "by nc sa": "non_commercial",
    "by nc": "non_commercial",
    "by nd": "no_derivatives",
    "by sa": "copyleft",
    "by": "permissive",
}

# Licenses that can be referenced by name: (SPDX prefix, normalized name pattern, category, published versions).
LICENSE_FAMILIES = (
    ("AGPL", "agpl", "copyleft", ("3.0",)),
    ("LGPL", "lgpl", "copyleft", ("2.0", "2.1", "3.0")),
    ("GPL", "gpl", "copyleft", ("1.0", "2.0", "3.0")),
    ("GFDL", "gfdl", "copyleft", ("1.2", "1.3")),
    ("MPL", "mpl", "copyleft", ("1.1", "2.0")),
    ("EPL", "epl", "copyleft", ("1.0", "2.0")),
    ("Apache", "apache(?: software)?+", "permissive", ("1.1", "2.0")),
    ("MIT", "(?:mit|expat)", "permissive", ()),
    ("ISC", "isc", "permissive", ()),
    ("BSD-2-Clause", "(?:bsd 2 clause|2 clause bsd|simplified bsd)", "permissive", ()),
    ("BSD-3-Clause", "(?:bsd 3 clause|3 clause bsd|new bsd)", "permissive", ()),
    ("BSD", "bsd(?! [23] clause)", "permissive", ()),
    ("CC0-1.0", "(?:cc0|cc cc0|cc zero)", "public_domain", ()),
    ("Unlicense", "unlicense", "public_domain", ()),
    *(
        (
            f"CC-{name.upper().replace(' ', '-')}",
            f"cc {name}(?! (?:nc|nd|sa)\\b)",
            category,
            ("2.0", "3.0", "4.0"),
        )
        for name, category in CC_CONDITIONS.items()
    ),
)

# Distinctive phrases that identify the clauses of full license texts and standard headers.
CLAUSE_PATTERNS = {
    "all_rights_reserved": "all rights reserved",
    "public_domain": "(?:dedicated to|released into|placed in|placed into|work is in) the public domain",
    "mit_grant": "permission is hereby granted free of charge to any person obtaining a copy",
    "mit_notice": "above copyright notice and this permission notice .{0,40}shall be included",
    "isc_grant": "permission to use copy modify and (?:or )?distribute this software for any purpose",
    "bsd_grant": "redistribution and use in source and binary forms with or without modification are permitted",
    "bsd_source": "redistributions of source code must retain",
    "bsd_binary": "redistributions in binary form must reproduce",
    "bsd_no_endorsement": "be used to endorse or promote products derived from this software",
    "as_is": "is provided .{0,80}as is .{0,80}warrant",
    "no_liability": "in no event shall .{0,120}be liable",
    "apache_compliance": "you may not use this file except in compliance with the license",
    "apache_copy": "you may obtain a copy of the license at",
    "gnu_no_warranty": "distributed in the hope that it will be useful",
    "gnu_copy": "you should have received a copy of the [al]?gpl",
}

# The negative lookbehind follows the literal prefix so the regex engine can skip between occurrences of that prefix.
_GRANT_PATTERN = (
    r"licensed (?<!(?:\bnot|\bnever|\bno longer|n t) licensed )under (?:either )?"
)
_VERSION_PREFIX_PATTERN = "(?: license| international| unported| as published by the free software foundation| either)*+"
_GNU_FAMILIES = ("AGPL", "LGPL", "GPL", "GFDL")


def _expand_license_families() -> list[tuple[str, str, str]]:
    """Return (SPDX identifier, category, grant pattern) for each family's versioned and unversioned variants."""
    variants = []
    for spdx_prefix, name, category, versions in LICENSE_FAMILIES:
        version_patterns = {
            version: version.removesuffix(".0").replace(".", r"\.") + "(?![.0-9])"
            for version in versions
        }
        for version, version_pattern in version_patterns.items():
            pattern = f"{_GRANT_PATTERN}(?:{name}{_VERSION_PREFIX_PATTERN} {version_pattern}|{version_pattern} of the {name})"
            if spdx_prefix in _GNU_FAMILIES:
                or_later_pattern = ".{0,60} (?:or|any) later"
                variants.append(
                    (
                        f"{spdx_prefix}-{version}-or-later",
                        category,
                        f"{pattern}(?={or_later_pattern})",
                    )
                )
                pattern += f"(?!{or_later_pattern})"
            variants.append((f"{spdx_prefix}-{version}", category, pattern))
        no_known_version = (
            f"(?!{_VERSION_PREFIX_PATTERN} (?:{'|'.join(version_patterns.values())}))"
            if versions
            else ""
        )
        variants.append(
            (spdx_prefix, category, rf"{_GRANT_PATTERN}{name}\b{no_known_version}")
        )
    return variants


SENTENCE_PATTERNS = {
    f"grants_{spdx_id}": pattern for spdx_id, _, pattern in _expand_license_families()
} | CLAUSE_PATTERNS

_BSD_OPENING = "all_rights_reserved? bsd_grant bsd_source"
_DISCLAIMER = "as_is? no_liability?"
_OPTIONAL_HEADER_CLAUSES = "apache_compliance? apache_copy? gnu_no_warranty? gnu_copy?"

# Rules apply in order and consume the sentences they match, so longer licenses must precede those they contain.
RULES = (
    LicenseRule(
        "BSD-3-Clause",
        "permissive",
        f"{_BSD_OPENING} bsd_binary bsd_no_endorsement {_DISCLAIMER}",
    ),
    LicenseRule(
        "BSD-2-Clause", "permissive", f"{_BSD_OPENING} bsd_binary {_DISCLAIMER}"
    ),
    LicenseRule("BSD-1-Clause", "permissive", f"{_BSD_OPENING} {_DISCLAIMER}"),
    LicenseRule(
        "MIT", "permissive", f"all_rights_reserved? mit_grant mit_notice {_DISCLAIMER}"
    ),
    LicenseRule(
        "MIT-0", "permissive", "all_rights_reserved? mit_grant as_is no_liability?"
    ),
    LicenseRule("ISC", "permissive", f"all_rights_reserved? isc_grant {_DISCLAIMER}"),
    *(
        LicenseRule(spdx_id, category, f"grants_{spdx_id} {_OPTIONAL_HEADER_CLAUSES}")
        for spdx_id, category, _ in _expand_license_families()
    ),
    LicenseRule("Public-Domain", "public_domain", "public_domain"),
    LicenseRule("All-Rights-Reserved", "proprietary", "all_rights_reserved"),
)
