"""License detection rules: sentence patterns from common notices, and the sequences that identify each license."""

from __future__ import annotations

# A sentence containing one of these stems is license-related, and gets an identifier even if no pattern matches.
KEYWORDS = (
    "licen",
    "copyright",
    "©",
    "rights",
    "permission",
    "warrant",
    "liable",
    "redistribut",
    "public domain",
    "creative commons",
)
# Any other sentence gets an identifier only if it contains one of these stems and matches a known pattern.
WEAK_KEYWORDS = (
    "under",
    "covered",
    "governed",
    "subject",
    "provided",
    "distribut",
    "software",
    "misrepresent",
    "reproduc",
    "confiden",
    "commercial",
    "acknowledg",
    "terms",
    "cc by",
    "cc-by",
    "cc0",
)

# Regex replacements, applied in order, that normalize a lowercase sentence to plain words and version numbers.
NORMALIZATION_RULES = (
    (r"licenc", "licens"),
    (r"©|\(c\)", " copyright "),
    (r"(?<=\d)\+", " or later "),
    (r"(?<!\d)\.|\.(?!\d)|[^\p{L}\p{N}.]+", " "),
    (r"(?:(?<=gpl)v?|\b(?:v|ver|version) *)(?=\d)", " "),
    (r" +", " "),
)

# Ordered from most to least restrictive.
LICENSE_KINDS = (
    "reserved",
    "non_commercial",
    "restricted",
    "no_derivatives",
    "copyleft",
    "weak_copyleft",
    "permissive",
    "public_domain",
)

# Matches the grant phrase before a license name, which may stand alone or be the second in a dual license.
_GRANT = (
    r"(?:(?<!not |never |longer |n t )\b(?:licensed|released|distributed|available|published|provided|offered|covered"
    r"|modify it|modify this document|licenses this file) (?:to you )?(?:under|by)"
    r"|governed by|subject to|spdx license identifier|^license) "
    r"(?:the terms (?:and conditions )?of )?(?:(?:\S+ ){1,8}?(?:or|and) )??(?:either )?(?:the |an? )?"
)
_VERSION = r"\b(?: license)?(?: as published by the free software foundation)?(?: either)?(?: (\d(?:\.\d)?)\b)?"
# Exclude sentences that only mention the license of other works, since they are not grants.
_MENTION_GUARD = r"(?!.* instead$)"
# Attribution lines name a Creative Commons license without a grant phrase.
_CC_ATTRIBUTION = r"(?<!under |under the |under an? |not )\b(?=cc by(?: nc| sa| nd| \d\.\d|$)|cc0(?: 1\.0|$))"
_TITLE_END = r"(?: license)? (\d(?:\.\d)?)(?: (?:\d+ )?[a-z]+ \d{4}\b|$)"
_CC_BY = "(?:cc by|creative commons attribution)"
_NC = "(?: nc| non ?commercial)"
_SA = "(?: sa| share ?alike)"
_ND = r"(?: nd| no ?deriv\w*(?: works)?)"
_NO_CC_MODIFIER = rf"\b(?!(?:{_NC}|{_SA}|{_ND})\b)"

# Licenses granted by name, as (SPDX name without version, kind, name pattern).
_NAMED_LICENSES = (
    ("AGPL", "copyleft", "(?:gnu )?(?:affero general public license(?: agpl)?|agpl)"),
    ("Apache", "permissive", "apache(?: software)?(?= license| [12])"),
    ("BSD", "permissive", "bsd(?: style)?(?= license)"),
    ("BSD-2-Clause", "permissive", "(?:bsd 2 clause|2 clause bsd|simplified bsd)"),
    (
        "BSD-3-Clause",
        "permissive",
        "(?:bsd 3 clause|3 clause bsd|new bsd|modified bsd)",
    ),
    ("BSL", "permissive", "(?:boost software license|bsl(?= 1.0))"),
    ("CC-BY", "permissive", _CC_BY + _NO_CC_MODIFIER),
    ("CC-BY-NC", "non_commercial", _CC_BY + _NC + _NO_CC_MODIFIER),
    ("CC-BY-NC-ND", "non_commercial", _CC_BY + _NC + _ND),
    ("CC-BY-NC-SA", "non_commercial", _CC_BY + _NC + _SA),
    ("CC-BY-ND", "no_derivatives", _CC_BY + _ND),
    ("CC-BY-SA", "copyleft", _CC_BY + _SA),
    ("CC0", "public_domain", "(?:cc0|creative commons zero)"),
    ("EPL", "weak_copyleft", "(?:eclipse public license|epl)"),
    ("GFDL", "copyleft", "(?:gnu free documentation license|gfdl)"),
    ("GPL", "copyleft", "(?:gnu )?(?:general public license(?: gpl)?|gpl)"),
    ("ISC", "permissive", "isc"),
    (
        "LGPL",
        "weak_copyleft",
        "(?:gnu )?(?:(?:lesser|library) general public license(?: lgpl)?|lgpl)",
    ),
    ("MIT", "permissive", "(?:mit(?= (?:style )?license)|(?<!by |by the )mit)"),
    ("MPL", "weak_copyleft", "(?:mozilla public license|mpl)"),
    ("ODbL", "copyleft", "(?:open database license|odbl)"),
    ("Unlicense", "public_domain", "unlicense"),
    ("Zlib", "permissive", "zlib"),
)
_GNU_FAMILY = ("AGPL", "GFDL", "GPL", "LGPL")
# Licenses whose full text begins with the license name and version.
_TITLED_LICENSES = [
    entry
    for entry in _NAMED_LICENSES
    if entry[0] in (*_GNU_FAMILY, "Apache", "EPL", "MPL")
]

# Maps sentence identifiers to regexes over normalized sentences. Any captured version is appended to the identifier.
SENTENCE_PATTERNS = {
    **{
        f"Grant:{name}": (f"(?:{_GRANT}|{_CC_ATTRIBUTION})" if "CC" in name else _GRANT)
        + _MENTION_GUARD
        + pattern
        + _VERSION
        for name, _, pattern in _NAMED_LICENSES
    },
    **{
        f"Title:{name}": f"^{pattern}{_TITLE_END}"
        for name, _, pattern in _TITLED_LICENSES
    },
    "EndOfTerms": "end of terms and conditions",
    "HowToApply": "how to (?:apply|use) (?:these terms|this license|the apache license) (?:to|for) your",
    "OrLater": "or (?:at your option )?(?:any )?later",
    "MitPermission": "permission is hereby granted free of charge to any person obtaining a copy of this software",
    "MitNotice": "the above copyright notice and this permission notice shall be included in all copies",
    "IscPermission": "permission to use copy modify and (?:or )?distribute this software for any purpose",
    "IscNotice": "provided that the above copyright notice and this permission notice appear in all copies",
    "BsdPermission": "redistribution and use in source and binary forms with or without modification are permitted",
    "BsdSource": "redistributions of source code must retain the above copyright notice",
    "BsdBinary": "redistributions in binary form must reproduce the above copyright notice",
    "BsdAdvertising": "all advertising materials mentioning features or use of this software must display",
    "BsdCredit": "this product includes software (?:developed|written) by",
    "BsdEndorsement": "be used to endorse or promote products derived from this software without specific prior",
    "ZlibPermission": "permission is granted to anyone to use this software for any purpose including commercial",
    "ZlibOrigin": "the origin of this software must not be misrepresented",
    "ZlibCredit": r"an acknowledge?ment (?:\S+ ){0,5}would be appreciated",
    "ZlibAltered": "altered source versions must be plainly marked as such",
    "ZlibNotice": "this notice may not be removed or altered from any source distribution",
    "Unencumbered": "this is free and unencumbered software",
    "PublicDomain": "(?<!not )(?:is|released|placed|dedicated) (?:in|into|to) the public domain",
    "AsIs": "(?:provided (?:by .{1,80} )?as is (?:and|without)|distributed on an as is basis)",
    "NoLiability": r"in no event (?:shall|will) .{1,100} be (?:held )?liable",
    "NoWarranty": "distributed in the hope that it will be useful but without any warranty",
    "WhereToFind": r"(?:may obtain|should have received|if) a copy of the (?:\S+ ){0,5}(?:license|mpl)",
    "SeeTerms": r"see the (?:\S+ ){0,5}license for (?:more details|the specific language)",
    "Copyright": r"copyright (?:(?:19|20)\d\d|copyright)|^copyright (?!notice|holder|owner|law)",
    "AllRightsReserved": "all rights reserved",
    "NoCopying": "no part of this .{1,40} may be (?:reproduced|copied)|proprietary and confidential",
    "NoCommercialUse": (
        r"\bnot (?:(?:be used|use) (?:\S+ ){0,4})?(?:for (?:any )?commercial|commercially)"
        r"|\bcommercial (?:\S+ ){0,3}use (?:\S+ ){0,4}(?:forbidden|prohibited|not allowed|not permitted)"
        r"|\b(?:forbids|prohibits|no) (?:any |all )?commercial use|non ?commercial (?:use|purposes) only"
    ),
    "NoUse": "(?:the|this) software (?:may|must|shall) not be used (?!(?:for (?:any )?)?commercial|to endorse)",
}

_DISCLAIMER = "AsIs? NoLiability?"
_BSD = "BsdPermission BsdSource BsdBinary"

# Licenses identified by their clauses, as (name, kind, sentence sequence). Earlier rules consume sentences first,
# and '?' marks an optional sentence.
CLAUSE_RULES = (
    (
        "BSD-4-Clause",
        "permissive",
        f"{_BSD} BsdAdvertising BsdCredit? BsdEndorsement {_DISCLAIMER}",
    ),
    ("BSD-3-Clause", "permissive", f"{_BSD} BsdEndorsement {_DISCLAIMER}"),
    ("BSD-2-Clause", "permissive", f"{_BSD} AsIs NoLiability?"),
    ("MIT", "permissive", f"MitPermission MitNotice {_DISCLAIMER}"),
    ("MIT-0", "permissive", "MitPermission AsIs NoLiability?"),
    ("ISC", "permissive", f"IscPermission IscNotice {_DISCLAIMER}"),
    ("0BSD", "permissive", "IscPermission AsIs NoLiability?"),
    (
        "Zlib",
        "permissive",
        "ZlibPermission ZlibOrigin ZlibCredit? ZlibAltered ZlibNotice",
    ),
)
# Known sentences that restrict rights. Like unknown sentences, they modify a license when found between its clauses.
RESTRICTIONS = ("NoCommercialUse", "NoUse", "NoCopying")

# Rules for sentences not consumed by CLAUSE_RULES. '*' matches an optional version. '...' matches any sentences, such
# as the terms of a full license text, which mention other licenses and end with a sample notice.
RULES = (
    *(
        (f"{name}*", kind, f"Title:{name}* ... HowToApply ... Grant:{name}* OrLater?")
        for name, kind, _ in _TITLED_LICENSES
    ),
    *(
        (f"{name}*", kind, f"Title:{name}* ... EndOfTerms")
        for name, kind, _ in _TITLED_LICENSES
    ),
    *((f"{name}*", kind, f"Title:{name}*") for name, kind, _ in _TITLED_LICENSES),
    ("Unlicense", "public_domain", "Unencumbered PublicDomain"),
    *(
        (f"{name}*-or-later", kind, f"Grant:{name}* OrLater")
        for name, kind, _ in _NAMED_LICENSES
        if name in _GNU_FAMILY
    ),
    *((f"{name}*", kind, f"Grant:{name}*") for name, kind, _ in _NAMED_LICENSES),
    ("Public-Domain", "public_domain", "PublicDomain"),
    ("Non-Commercial", "non_commercial", "NoCommercialUse"),
    ("Restricted-Use", "restricted", "NoUse"),
    ("Proprietary", "reserved", "NoCopying"),
    ("All-Rights-Reserved", "reserved", "AllRightsReserved"),
)

# This boilerplate may precede any license and does not restrict it.
PREAMBLE = "Copyright AllRightsReserved"
