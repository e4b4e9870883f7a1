"""Normalisation rules, sentence patterns and matching rules for licence detection."""

# Case-insensitive prefilter: only sentences containing one of these are scanned, so every phrase
# accepted by `NORMALISATION_RULES` and `SENTENCE_PATTERNS` must contain one. A cue must not span
# words, as it is matched before normalisation, when punctuation or line breaks may separate them.
CUES = (
    "licen",
    "under",
    "governed",
    "subject",
    "gpl",
    "cc",
    "creative",
    "foundation",
    "copyright",
    "©",
    "reserved",
    "public",
    "redistribut",
    "permission",
    "hereby",
    "provided",
    "warrant",
    "liable",
    "advertising",
    "endorse",
    "misrepresent",
)

# Generic phrases like "subject to" indicate licensing only if a licence or copyright term follows.
_LICENSE_LOOKAHEAD = r"(?=.*?(?:licens|copyright|\b(?:[al]?gpl|gfdl|apache|[me]pl|bs[dl]|cc0?|mit|isc)\b))"

# Regex replacements, applied in order, that convert a lowercased sentence to canonical form.
NORMALISATION_RULES = (
    (r"©", " copyright "),
    (r"(?<=\d)\+", " or later"),
    (r"(?<!\d)\.|\.(?!\d)", " "),
    (r"[^\p{L}\d.]+", " "),
    (r"licenc", "licens"),
    (r"\b(?:gnu )?affero general public license(?: agpl)?|gnu agpl", "agpl"),
    (
        r"\b(?:gnu )?(?:lesser|library) general public license(?: lgpl)?|gnu lgpl",
        "lgpl",
    ),
    (r"\b(?:gnu )?general public license(?: gpl)?|gnu gpl", "gpl"),
    (r"\b(?:gnu )?free documentation license", "gfdl"),
    (r"\bmozilla public license", "mpl"),
    (r"\beclipse public license", "epl"),
    (r"\bboost software license", "bsl"),
    (
        r"\bcreativecommons org licenses\b|\bcreative commons(?: license)?(?: cc\b)?",
        "cc",
    ),
    (r"\bcc attribution\b", "cc by"),
    (r"\bcc (?:zero|cc0)\b|\bcreativecommons org publicdomain zero", "cc0"),
    (r"\bnon ?commercial\b", "nc"),
    (r"\bshare ?alike\b", "sa"),
    (r"\bno ?deriv(?:ative works|atives|s)\b", "nd"),
    (r"\b(\d) clause bsd\b", "bsd $1 clause"),
    (r" as published by the free software foundation(?: either)?", ""),
    (r"(?: version| v|(?<=gpl)v) ?(?=\d)", " "),
    (r"\b(apache|[al]?gpl|mpl|epl)(?: software)? license\b", "$1"),
    (r"\b(apache|[al]?gpl|gfdl|mpl|epl|by|nc|sa|nd) (\d)\b(?!\.)", "$1 $2.0"),
    (r"(?: of the license)? or (?:at your option )?any later version", " or later"),
    (
        r"\b(?:licensed under|(?:(?:released|distributed|published|available|provided|modify it"
        rf"|modify this document) under|governed by|subject to){_LICENSE_LOOKAHEAD}|spdx license identifier"
        r"|^ ?license)(?: the terms(?: and conditions)? of)?(?: the| an?)?\b",
        "licensed under",
    ),
)

_NEGATION_PATTERN = r"(?:not|never|no longer|isn t|aren t)"
_VERSION_PATTERN = r"( \d\.\d)?"

# (identifier, regex) pairs that classify a normalised sentence; the first match takes precedence.
# The phrases come from the licence texts and their standard notices.
SENTENCE_PATTERNS = (
    (
        "denial",
        rf"{_NEGATION_PATTERN}(?: \w+)? (?:licensed under|in the public domain)",
    ),
    ("agpl_or_later", rf"licensed under agpl{_VERSION_PATTERN} or later"),
    ("lgpl_or_later", rf"licensed under lgpl{_VERSION_PATTERN} or later"),
    ("gpl_or_later", rf"licensed under gpl{_VERSION_PATTERN} or later"),
    ("agpl", rf"licensed under agpl{_VERSION_PATTERN}"),
    ("lgpl", rf"licensed under lgpl{_VERSION_PATTERN}"),
    ("gpl", rf"licensed under gpl{_VERSION_PATTERN}"),
    (
        "gnu_no_warranty",
        r"distributed in the hope that it will be useful but without any warranty",
    ),
    ("gnu_copy", r"should have received a copy of the [al]?gpl"),
    ("gfdl", rf"licensed under gfdl{_VERSION_PATTERN}"),
    (
        "apache",
        rf"(?:licensed|this file to you) under (?:the )?apache{_VERSION_PATTERN}",
    ),
    ("apache_copy", r"you may obtain a copy of the license at"),
    ("apache_as_is", r"distributed on an as is basis without warranties or conditions"),
    ("apache_see", r"see the license for the specific language governing permissions"),
    ("mpl", rf"licensed under mpl{_VERSION_PATTERN}"),
    ("epl", rf"licensed under epl{_VERSION_PATTERN}"),
    ("bsl", r"licensed under bsl"),
    ("cc0", r"cc0 1\.0|licensed under cc0"),
    ("cc", r"cc( by(?: nc)?(?: sa| nd)? \d\.\d)"),
    ("cc", r"licensed under cc( by(?: nc)?(?: sa| nd)?)"),
    ("mit", r"licensed under mit|^(?:the )?mit license(?: mit)?$"),
    (
        "mit_grant",
        r"permission is hereby granted free of charge to any person obtaining a copy",
    ),
    (
        "mit_keep_notice",
        r"copyright notice and this permission notice shall be included in all",
    ),
    ("isc", r"licensed under isc"),
    (
        "isc_grant",
        r"distribute this software for any purpose with or without fee is hereby",
    ),
    ("bsd4", r"licensed under bsd 4 clause"),
    ("bsd3", r"licensed under (?:bsd 3 clause|new bsd|modified bsd)"),
    ("bsd2", r"licensed under (?:bsd 2 clause|simplified bsd)"),
    ("bsd", r"licensed under bsd"),
    ("bsd_grant", r"redistribution and use in source and binary forms with or without"),
    ("bsd_source", r"redistributions of source code must retain the"),
    ("bsd_binary", r"redistributions in binary form must reproduce the"),
    (
        "bsd_advertising",
        r"all advertising materials mentioning features or use of this software",
    ),
    (
        "bsd_no_endorsing",
        r"be used to endorse or promote products derived from this software",
    ),
    (
        "zlib_grant",
        r"permission is granted to anyone to use this software for any purpose",
    ),
    ("zlib_origin", r"the origin of this software must not be misrepresented"),
    (
        "unlicense",
        r"unencumbered software released into the public|licensed under unlicense",
    ),
    (
        "public_domain",
        r"(?:is|are|placed|released|dedicated) (?:in|into|to) the public domain",
    ),
    ("as_is", r"is provided (?:by .{1,120} )?as is"),
    ("no_liability", r"in no event (?:shall|will) .{1,120} be (?:held )?liable"),
    ("other_grant", r"licensed under .{1,80} license"),
    ("reserved", r"all rights reserved"),
    ("copyright", r"copyright (?:c |copyright )?\d{4}"),
)

# Ordered from most to least restrictive.
LICENSE_CLASSES = (
    "proprietary",
    "restricted",
    "copyleft",
    "permissive",
    "public_domain",
)

_BSD = "reserved? bsd_grant bsd_source bsd_binary"
_GNU = "gnu_no_warranty? gnu_copy?"

# (licence, class, consecutive sentences that grant it). `?` marks an optional sentence, and `*` the
# one whose version is substituted into the licence name. Earlier rules take precedence.
RULES = (
    (
        "BSD-4-Clause",
        "permissive",
        f"{_BSD} bsd_advertising bsd_no_endorsing as_is no_liability?",
    ),
    ("BSD-3-Clause", "permissive", f"{_BSD} bsd_no_endorsing as_is no_liability?"),
    ("BSD-2-Clause", "permissive", f"{_BSD} as_is no_liability?"),
    ("MIT", "permissive", "reserved? mit_grant mit_keep_notice as_is no_liability?"),
    ("ISC", "permissive", "reserved? isc_grant as_is no_liability?"),
    ("Zlib", "permissive", "reserved? as_is no_liability zlib_grant zlib_origin"),
    (
        "Apache*",
        "permissive",
        "reserved? apache* apache_copy? apache_as_is? apache_see?",
    ),
    ("AGPL*-or-later", "copyleft", f"reserved? agpl_or_later* {_GNU}"),
    ("LGPL*-or-later", "copyleft", f"reserved? lgpl_or_later* {_GNU}"),
    ("GPL*-or-later", "copyleft", f"reserved? gpl_or_later* {_GNU}"),
    ("AGPL*", "copyleft", f"reserved? agpl* {_GNU}"),
    ("LGPL*", "copyleft", f"reserved? lgpl* {_GNU}"),
    ("GPL*", "copyleft", f"reserved? gpl* {_GNU}"),
    ("GFDL*", "copyleft", "reserved? gfdl*"),
    ("MPL*", "copyleft", "reserved? mpl*"),
    ("EPL*", "copyleft", "reserved? epl*"),
    ("MIT", "permissive", "reserved? mit"),
    ("ISC", "permissive", "reserved? isc"),
    ("BSD-4-Clause", "permissive", "reserved? bsd4"),
    ("BSD-3-Clause", "permissive", "reserved? bsd3"),
    ("BSD-2-Clause", "permissive", "reserved? bsd2"),
    ("BSD", "permissive", "reserved? bsd"),
    ("BSL-1.0", "permissive", "reserved? bsl"),
    ("CC-BY-NC*", "restricted", "cc-BY-NC*"),
    ("CC-BY-ND*", "restricted", "cc-BY-ND*"),
    ("CC-BY-SA*", "copyleft", "cc-BY-SA*"),
    ("CC-BY*", "permissive", "cc-BY*"),
    ("CC0-1.0", "public_domain", "cc0"),
    ("Unlicense", "public_domain", "unlicense"),
    ("Public-Domain", "public_domain", "public_domain"),
    ("All-Rights-Reserved", "proprietary", "reserved"),
)
