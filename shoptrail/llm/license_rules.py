"""License detection rules, in priority order.

A signature is a regular expression over lower-case words, in which a space matches any run of
spaces and ASCII punctuation: ``2 0`` matches ``2.0``. A rule is only evaluated on texts that
contain all of its keywords as whole words, so each keyword must appear in every possible match.
"""

from typing import NamedTuple


class LicenseRule(NamedTuple):
    """A signature and its license label. Unlabeled rules only suppress overlapping matches."""

    label: str | None
    keywords: str
    signature: str
    confidence: float


PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

_LICENSE = "licen[cs]e"
_VERSION_PREFIX = "(?:version |ver |v ?)?"
_GPL = f"general public {_LICENSE}"
_FSF = "as published by the free software foundation (?:either )?version"
_CC = "creative commons attribution"
_NC = "non ?commercial"
_ND = "no ?deriv(?:s|atives?|ative works)"
_SA = "share ?alike"
_SPDX = "spdx license identifier"

# False positives: phrases that resemble a license grant but are not one.
_NEGATION_RULES = (
    (None, "mit", f"not (?:licensed|released|available) under the mit {_LICENSE}"),
    (None, "gpl", "not (?:licensed|released|available) under the (?:gnu )?gpl"),
    (None, "gnu", f"not (?:licensed|released|available) under the gnu {_GPL}"),
    (None, "gpl", "(?:in)?compatible with the (?:gnu )?gpl"),
    (
        None,
        "gnu",
        f"(?:copy of|see) the gnu (?:lesser |affero )?{_GPL} (?:along|for more)",
    ),
    (
        None,
        "domain",
        "(?:not|no longer|never) (?:yet )?(?:released |placed )?in the public domain",
    ),
    (
        None,
        "commons",
        f"not (?:covered by|under) (?:a|the|our) creative commons {_LICENSE}",
    ),
)

# Machine-readable SPDX tags.
_TAG_RULES = (
    ("0bsd", "spdx 0bsd", f"{_SPDX} 0bsd"),
    ("afl-3", "spdx afl", f"{_SPDX} afl 3 0"),
    ("agpl-3", "spdx agpl", f"{_SPDX} agpl 3 0"),
    ("apache-1.1", "spdx apache", f"{_SPDX} apache 1 1"),
    ("apache-2", "spdx apache", f"{_SPDX} apache 2 0"),
    ("artistic-2", "spdx artistic", f"{_SPDX} artistic 2 0"),
    ("bsd-2-clause", "spdx bsd", f"{_SPDX} bsd 2 clause"),
    ("bsd-3-clause", "spdx bsd", f"{_SPDX} bsd 3 clause"),
    ("bsd-4-clause", "spdx bsd", f"{_SPDX} bsd 4 clause"),
    ("bsl-1", "spdx bsl", f"{_SPDX} bsl 1 0"),
    ("busl-1.1", "spdx busl", f"{_SPDX} busl 1 1"),
    ("cc0", "spdx cc0", f"{_SPDX} cc0 1 0"),
    ("cddl", "spdx cddl", f"{_SPDX} cddl 1 [01]"),
    ("epl-1", "spdx epl", f"{_SPDX} epl 1 0"),
    ("epl-2", "spdx epl", f"{_SPDX} epl 2 0"),
    ("eupl", "spdx eupl", f"{_SPDX} eupl 1 [012]"),
    ("gpl-2", "spdx gpl", f"{_SPDX} gpl 2 0"),
    ("gpl-3", "spdx gpl", f"{_SPDX} gpl 3 0"),
    ("isc", "spdx isc", f"{_SPDX} isc"),
    ("lgpl-2", "spdx lgpl", f"{_SPDX} lgpl 2 0"),
    ("lgpl-2.1", "spdx lgpl", f"{_SPDX} lgpl 2 1"),
    ("lgpl-3", "spdx lgpl", f"{_SPDX} lgpl 3 0"),
    ("mit-0", "spdx mit", f"{_SPDX} mit 0"),
    ("mit", "spdx mit", f"{_SPDX} mit"),
    ("mpl-2", "spdx mpl", f"{_SPDX} mpl 2 0"),
    ("ms-pl", "spdx", f"{_SPDX} ms pl"),
    ("ncsa", "spdx ncsa", f"{_SPDX} ncsa"),
    ("ofl", "spdx ofl", f"{_SPDX} ofl 1 [01]"),
    ("postgresql", "spdx postgresql", f"{_SPDX} postgresql"),
    ("unlicense", "spdx unlicense", f"{_SPDX} unlicense"),
    ("upl-1", "spdx upl", f"{_SPDX} upl 1 0"),
    ("zlib", "spdx zlib", f"{_SPDX} zlib"),
)

# URLs where licenses are published.
_URL_RULES = (
    ("agpl-3", "gnu agpl", "gnu org licenses agpl"),
    ("apache-2", "apache licenses", "apache org licenses license 2 0"),
    ("bsd-2-clause", "opensource bsd", "opensource org licenses? bsd 2 clause"),
    ("bsd-3-clause", "opensource bsd", "opensource org licenses? bsd 3 clause"),
    ("bsl-1", "boost", "boost org license 1 0"),
    ("cc-by-nc-nd", "creativecommons", "creativecommons org licenses by nc nd"),
    ("cc-by-nc-sa", "creativecommons", "creativecommons org licenses by nc sa"),
    ("cc-by-nc", "creativecommons", "creativecommons org licenses by nc"),
    ("cc-by-nd", "creativecommons", "creativecommons org licenses by nd"),
    ("cc-by-sa", "creativecommons", "creativecommons org licenses by sa"),
    ("cc-by", "creativecommons", "creativecommons org licenses by"),
    ("cc0", "creativecommons", "creativecommons org publicdomain zero"),
    ("public-domain", "creativecommons", "creativecommons org publicdomain mark"),
    ("epl-1", "eclipse epl", "eclipse org legal epl v10"),
    ("epl-2", "eclipse epl", "eclipse org legal epl (?:2 0|v20)"),
    ("gfdl", "gnu fdl", "gnu org (?:licenses|copyleft) fdl"),
    ("gpl-2", "gnu gpl", "gnu org licenses (?:old licenses )?gpl 2 0"),
    ("gpl-3", "gnu gpl", "gnu org licenses gpl 3 0"),
    ("isc", "opensource isc", "opensource org licenses? isc"),
    ("lgpl-2.1", "gnu lgpl", "gnu org licenses (?:old licenses )?lgpl 2 1"),
    ("lgpl-3", "gnu lgpl", "gnu org licenses lgpl 3 0"),
    ("lppl", "lppl", "latex project org lppl"),
    ("mit", "opensource mit", "opensource org licenses? mit"),
    ("mit", "mit license", "mit license org"),
    ("mpl-2", "mozilla mpl", "mozilla org mpl 2 0"),
    ("odbl", "opendatacommons", "opendatacommons org licenses odbl"),
    ("odc-by", "opendatacommons", "opendatacommons org licenses by"),
    ("ofl", "sil ofl", "scripts sil org ofl"),
    (
        "ogl-uk",
        "nationalarchives",
        "nationalarchives gov uk doc open government licence",
    ),
    ("pddl", "opendatacommons", "opendatacommons org licenses pddl"),
    ("unlicense", "unlicense", "unlicense org"),
    ("wtfpl", "wtfpl", "wtfpl net"),
)

# Excerpts from license texts and their standard headers.
_LICENSE_TEXT_RULES = (
    ("agpl-3", "affero foundation", f"gnu affero {_GPL} {_FSF} 3"),
    ("lgpl-3", "lesser foundation", f"gnu lesser {_GPL} {_FSF} 3"),
    ("lgpl-2.1", "lesser foundation", f"gnu lesser {_GPL} {_FSF} 2 1"),
    ("lgpl-2", "gnu foundation", f"gnu (?:library|lesser) {_GPL} {_FSF} 2"),
    ("gpl-3", "gnu foundation", f"gnu {_GPL} {_FSF} 3"),
    ("gpl-2", "gnu foundation", f"gnu {_GPL} {_FSF} 2"),
    ("gpl-1", "gnu foundation", f"gnu {_GPL} {_FSF} 1"),
    (
        "gpl-3",
        "gnu copyleft",
        f"the gnu {_GPL} is a free copyleft license for software",
    ),
    ("gfdl", "invariant", "with no invariant sections (?:with )?no front cover texts"),
    (
        "apache-2",
        "apache asf",
        "licensed to the apache software foundation asf under one or more",
    ),
    (
        "apache-1.1",
        "apache",
        "product includes software developed by the apache software",
    ),
    (
        "beerware",
        "beer",
        "you think this stuff is worth it you can buy me a beer in return",
    ),
    (
        "bsd",
        "redistribution",
        "redistribution and use in source and binary forms with or without",
    ),
    (
        "bsd-3-clause",
        "endorse",
        "may be used to endorse or promote products derived from this",
    ),
    (
        "bsd-4-clause",
        "advertising",
        "all advertising materials mentioning features or use of",
    ),
    (
        "bsl-1",
        "hereby",
        "hereby granted free of charge to any person or organization obtaining",
    ),
    ("cc0", "waived", "has waived all copyright and related or neighbou?ring rights"),
    (
        "x11",
        "dealings",
        "to promote the sale use or other dealings in this software without",
    ),
    (
        "fsf-permissive",
        "royalty",
        "are permitted in any medium without royalty provided the",
    ),
    (
        "hpnd",
        "hereby",
        "its documentation for any purpose and without fee is hereby granted",
    ),
    (
        "isc",
        "hereby",
        "for any purpose with or without fee is hereby granted provided that",
    ),
    (
        "0bsd",
        "hereby",
        "for any purpose with or without fee is hereby granted the software is",
    ),
    ("json", "evil", "the software shall be used for good not evil"),
    (
        "mit",
        "hereby",
        "permission is hereby granted free of charge to any person obtaining a copy",
    ),
    (
        "mpl-2",
        "mozilla",
        f"subject to the terms of the mozilla public {_LICENSE} v 2 0",
    ),
    ("mpl-1.1", "mozilla", f"subject to the mozilla public {_LICENSE} version 1 1"),
    ("openssl", "openssl", "includes software developed by the openssl project"),
    (
        "postgresql",
        "hereby",
        "without fee and without a written agreement is hereby granted",
    ),
    (
        "unlicense",
        "unencumbered",
        "free and unencumbered software released into the public domain",
    ),
    ("blessing", "blessing", "in place of a legal notice here is a blessing"),
    (
        "zlib",
        "misrepresented",
        "the origin of this software must not be misrepresented",
    ),
)

# Names that unambiguously identify a license and, where relevant, its version.
_NAME_RULES = (
    ("agpl-3", "affero", f"(?:gnu )?affero (?:{_GPL}|gpl) {_VERSION_PREFIX}3"),
    ("agpl-3", "agpl", f"(?:gnu )?agpl {_VERSION_PREFIX}3"),
    ("agpl-3", "agplv3", "(?:gnu )?agplv3"),
    ("lgpl-3", "lesser", f"(?:gnu )?lesser (?:{_GPL}|gpl) {_VERSION_PREFIX}3"),
    ("lgpl-3", "lgpl", f"(?:gnu )?lgpl {_VERSION_PREFIX}3"),
    ("lgpl-3", "lgplv3", "(?:gnu )?lgplv3"),
    ("lgpl-2.1", "lesser", f"(?:gnu )?lesser (?:{_GPL}|gpl) {_VERSION_PREFIX}2 1"),
    ("lgpl-2.1", "lgpl", f"(?:gnu )?lgpl {_VERSION_PREFIX}2 1"),
    ("lgpl-2.1", "lgplv2", "(?:gnu )?lgplv2 1"),
    ("lgpl-2", "library general", f"(?:gnu )?library {_GPL} {_VERSION_PREFIX}2"),
    ("lgpl-2", "lgpl", f"(?:gnu )?lgpl {_VERSION_PREFIX}2"),
    ("gpl-3", "general public", f"(?:gnu )?{_GPL} (?:gpl )?{_VERSION_PREFIX}3"),
    ("gpl-3", "gnu general", f"version 3 (?:or later )?of the gnu {_GPL}"),
    ("gpl-3", "gpl", f"(?:gnu )?gpl {_VERSION_PREFIX}3"),
    ("gpl-3", "gplv3", "(?:gnu )?gplv3"),
    ("gpl-2", "general public", f"(?:gnu )?{_GPL} (?:gpl )?{_VERSION_PREFIX}2"),
    ("gpl-2", "gnu general", f"version 2 (?:or later )?of the gnu {_GPL}"),
    ("gpl-2", "gpl", f"(?:gnu )?gpl {_VERSION_PREFIX}2"),
    ("gpl-2", "gplv2", "(?:gnu )?gplv2"),
    ("gfdl", "gnu documentation", f"gnu free documentation {_LICENSE}"),
    ("gfdl", "gfdl", "gfdl"),
    (
        "apache-2",
        "apache",
        f"apache (?:software )?{_LICENSE} {_VERSION_PREFIX}2(?: 0)?",
    ),
    ("apache-2", "apache", f"apache {_VERSION_PREFIX}2(?: 0)? {_LICENSE}"),
    (
        "apache-2",
        "apache",
        f"(?:under(?: the)?|{_LICENSE}) apache {_VERSION_PREFIX}2 0",
    ),
    ("apache-1.1", "apache", f"apache (?:software )?{_LICENSE} {_VERSION_PREFIX}1 1"),
    ("mit-0", "mit attribution", f"mit no attribution(?: {_LICENSE})?"),
    ("mit", "mit license", "under (?:the terms of )?(?:the |an )?mit license"),
    ("mit", "mit licence", "under (?:the terms of )?(?:the |an )?mit licence"),
    ("mit", "mit licensed", "mit licensed|licensed under (?:the )?mit"),
    ("mit", "expat", f"expat {_LICENSE}"),
    ("mit", "mit lizenz", "unter der mit lizenz"),
    ("mit", "mit licence", "sous (?:la )?licence mit"),
    ("mit", "mit licencia", "bajo (?:la )?licencia mit"),
    ("x11", "x11", f"x11 {_LICENSE}"),
    ("0bsd", "bsd", f"(?:bsd zero|zero) clause (?:bsd )?{_LICENSE}"),
    (
        "bsd-2-clause",
        "bsd",
        f"(?:bsd (?:2|two) clause|(?:2|two) clause bsd)(?: {_LICENSE})?",
    ),
    ("bsd-2-clause", "bsd", f"simplified bsd {_LICENSE}"),
    ("bsd-2-clause", "freebsd", f"freebsd {_LICENSE}"),
    (
        "bsd-3-clause",
        "bsd",
        f"(?:bsd (?:3|three) clause|(?:3|three) clause bsd)(?: {_LICENSE})?",
    ),
    ("bsd-3-clause", "bsd", f"(?:new|modified|revised) bsd {_LICENSE}"),
    ("bsd-4-clause", "bsd", f"(?:bsd 4 clause|4 clause bsd|original bsd) {_LICENSE}"),
    ("cc-by-nc-nd", "cc nc", "cc by nc nd"),
    ("cc-by-nc-sa", "cc nc", "cc by nc sa"),
    ("cc-by-nc", "cc nc", "cc by nc"),
    ("cc-by-nd", "cc", "cc by nd"),
    ("cc-by-sa", "cc", "cc by sa"),
    ("cc-by", "cc", f"cc by (?:[1-4] [05]|{_LICENSE})"),
    ("cc-by-nc-nd", "commons attribution", f"{_CC} {_NC} {_ND}"),
    ("cc-by-nc-sa", "commons attribution", f"{_CC} {_NC} {_SA}"),
    ("cc-by-nc", "commons attribution", f"{_CC} {_NC}"),
    ("cc-by-nd", "commons attribution", f"{_CC} {_ND}"),
    ("cc-by-sa", "commons attribution", f"{_CC} {_SA}"),
    ("cc-by-nc", "commons commerciale", f"{_CC} pas d[’']utilisation commerciale"),
    ("cc-by-nd", "commons modification", f"{_CC} pas de modification"),
    ("cc-by-sa", "commons partage", f"{_CC} partage dans les mêmes conditions"),
    ("cc-by", "commons attribution", _CC),
    ("cc-by-nc", "namensnennung", "creative commons namensnennung nicht ?kommerziell"),
    (
        "cc-by-nd",
        "namensnennung",
        "creative commons namensnennung keine ?bearbeitung(?:en)?",
    ),
    (
        "cc-by-sa",
        "namensnennung",
        "creative commons namensnennung weitergabe unter gleichen",
    ),
    ("cc-by", "namensnennung", "creative commons namensnennung"),
    (
        "cc-by-nc",
        "commons",
        "creative commons (?:atribución|reconocimiento) no ?comercial",
    ),
    (
        "cc-by-sa",
        "commons",
        "creative commons (?:atribución|reconocimiento) compartir ?igual",
    ),
    ("cc-by", "commons", "creative commons (?:atribución|reconocimiento)"),
    ("cc0", "cc0", "cc0(?: 1 0)?(?: universal)?(?: public domain dedication)?"),
    ("cc0", "commons zero", "creative commons zero"),
    ("afl-3", "academic", f"academic free {_LICENSE} (?:afl )?{_VERSION_PREFIX}3"),
    ("apsl", "apple", f"apple public source {_LICENSE}"),
    ("artistic-1", "artistic", f"artistic {_LICENSE} {_VERSION_PREFIX}1"),
    ("artistic-2", "artistic", f"artistic {_LICENSE} {_VERSION_PREFIX}2"),
    ("perl", "perl", "under the same terms as (?:the )?perl"),
    ("blue-oak", "oak", f"blue oak model {_LICENSE}"),
    ("bsl-1", "boost", f"boost software {_LICENSE}"),
    ("busl-1.1", "business source", f"business source {_LICENSE}"),
    (
        "cddl",
        "development distribution",
        f"common development and distribution {_LICENSE}",
    ),
    ("cddl", "cddl", f"cddl (?:{_VERSION_PREFIX}1|{_LICENSE}|header)"),
    (
        "cdla-permissive",
        "permissive",
        f"community data {_LICENSE} agreement permissive",
    ),
    (
        "cdla-sharing",
        "community sharing",
        f"community data {_LICENSE} agreement sharing",
    ),
    ("cecill-b", "cecill", "cecill b"),
    ("cecill-c", "cecill", "cecill c"),
    ("cecill", "cecill", "cecill"),
    ("commons-clause", "commons clause", f"commons clause {_LICENSE} condition"),
    ("cpal", "attribution public", f"common public attribution {_LICENSE}"),
    ("cpl", "common public", f"common public {_LICENSE}"),
    ("ecl-2", "educational", f"educational community {_LICENSE} {_VERSION_PREFIX}2"),
    ("elastic-2", "elastic", f"elastic {_LICENSE} {_VERSION_PREFIX}2"),
    ("epl-1", "eclipse", f"eclipse public {_LICENSE} {_VERSION_PREFIX}1"),
    ("epl-2", "eclipse", f"eclipse public {_LICENSE} {_VERSION_PREFIX}2"),
    ("epl-1", "epl", f"epl {_VERSION_PREFIX}1 0"),
    ("epl-2", "epl", f"epl {_VERSION_PREFIX}2 0"),
    ("edl", "eclipse", f"eclipse distribution {_LICENSE}"),
    ("etalab", "ouverte", "licence ouverte (?:open licence|etalab|version)"),
    ("dl-de", "datenlizenz", "datenlizenz deutschland"),
    ("eupl", "european", f"european union public {_LICENSE}"),
    ("eupl", "eupl", f"eupl {_VERSION_PREFIX}1|under the eupl"),
    ("free-art", "art free", f"free art {_LICENSE}"),
    ("free-art", "libre", "licence art libre"),
    ("ftl", "freetype", f"freetype (?:project )?{_LICENSE}"),
    ("hippocratic", "hippocratic", f"hippocratic {_LICENSE}"),
    ("ipl", "ibm", f"ibm public {_LICENSE}"),
    ("isc", "isc", f"isc {_LICENSE}"),
    ("libpng", "libpng", f"libpng {_LICENSE}"),
    ("lppl", "latex", f"latex project public {_LICENSE}"),
    ("mpl-1.1", "mozilla", f"mozilla public {_LICENSE} {_VERSION_PREFIX}1 1"),
    ("mpl-2", "mozilla", f"mozilla public {_LICENSE} {_VERSION_PREFIX}2"),
    ("mpl-1.1", "mpl", f"mpl {_VERSION_PREFIX}1 1"),
    ("mpl-2", "mpl", f"mpl {_VERSION_PREFIX}2 0"),
    ("ms-pl", "microsoft", f"microsoft public {_LICENSE}"),
    ("ms-rl", "microsoft", f"microsoft reciprocal {_LICENSE}"),
    ("mulan", "mulan", f"mulan (?:psl|permissive software {_LICENSE})"),
    ("nasa", "nasa", "nasa open source agreement"),
    ("ncsa", "ncsa", f"ncsa open source {_LICENSE}"),
    ("npl", "netscape", f"netscape public {_LICENSE}"),
    ("odbl", "database", f"open database {_LICENSE}"),
    ("odbl", "odbl", "odbl"),
    ("odc-by", "commons attribution", f"open data commons attribution {_LICENSE}"),
    ("ofl", "font", f"(?:sil )?open font {_LICENSE}"),
    ("ogl-canada", "government canada", f"open government {_LICENSE} canada"),
    ("ogl-uk", "government", f"open government {_LICENSE}"),
    ("openldap", "openldap", f"openldap public {_LICENSE}"),
    ("openrail", "openrail", "openrail(?: m)?"),
    ("openrail", "rail", "open rail m"),
    ("openssl", "openssl", f"openssl {_LICENSE}"),
    ("opl", "publication", f"open publication {_LICENSE}"),
    ("osl-3", "open software", f"open software {_LICENSE} (?:osl )?{_VERSION_PREFIX}3"),
    ("pddl", "dedication", f"public domain dedication and {_LICENSE}"),
    ("php", "php", f"php {_LICENSE} {_VERSION_PREFIX}3|of the php {_LICENSE}"),
    ("polyform-noncommercial", "polyform", f"polyform {_NC}"),
    (
        "polyform",
        "polyform",
        "polyform (?:shield|strict|perimeter|small business|free trial)",
    ),
    ("postgresql", "postgresql", f"postgresql {_LICENSE}"),
    ("psf", "python", f"python software foundation {_LICENSE}"),
    ("psf", "psf", f"psf {_LICENSE}"),
    ("qpl", "q public", f"q public {_LICENSE}"),
    ("ruby", "ruby", f"under (?:the same terms as ruby|(?:the )?ruby {_LICENSE})"),
    ("sleepycat", "sleepycat", f"sleepycat (?:public )?{_LICENSE}"),
    ("sspl", "server public", f"server side public {_LICENSE}"),
    ("unicode", "unicode", f"unicode (?:inc )?{_LICENSE} (?:agreement|v3)"),
    ("unlicense", "unlicense", "the unlicense"),
    ("upl-1", "permissive", f"universal permissive {_LICENSE}"),
    ("vim", "vim", f"vim {_LICENSE}"),
    (
        "w3c",
        "w3c",
        f"w3c (?:software|document) (?:and document )?(?:notice and )?{_LICENSE}",
    ),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("zlib", "zlib", f"zlib (?:libpng )?{_LICENSE}"),
    ("zpl", "zope", f"zope public {_LICENSE}"),
)

# Statements that waive or reserve rights without naming a license.
_STATEMENT_RULES = (
    (
        "public-domain",
        "domain",
        "(?:released|placed|dedicated) (?:in|into|to) the public domain",
    ),
    (
        "public-domain",
        "domain",
        "this (?:work|file|code|text|image) is in the public domain",
    ),
    ("public-domain", "copyright known", "no known copyright restrictions"),
    ("public-domain", "gemeinfrei", "ist gemeinfrei"),
    ("public-domain", "reserved", "no rights reserved"),
    ("all-rights-reserved", "reserved", "all rights (?:are )?reserved"),
    ("all-rights-reserved", "vorbehalten", "alle rechte vorbehalten"),
    ("all-rights-reserved", "droits", "tous droits r[eéÉ]serv[eéÉ]s"),
    ("all-rights-reserved", "derechos", "todos los derechos reservados"),
    ("all-rights-reserved", "direitos", "todos os direitos reservados"),
    ("all-rights-reserved", "diritti", "tutti i diritti (?:sono )?riservati"),
    ("all-rights-reserved", "voorbehouden", "alle rechten voorbehouden"),
    ("all-rights-reserved", "reproduced", "no part of this [a-z]+ may be reproduced"),
    (
        "proprietary",
        "proprietary",
        "proprietary and confidential|confidential and proprietary",
    ),
    (
        "proprietary",
        "copying",
        "unauthori[sz]ed copying of this (?:file|software|material)",
    ),
    ("proprietary", "agreement", f"end user {_LICENSE} agreement"),
    ("no-redistribution", "redistributed", "may not be (?:[a-z]+ ){0,5}redistributed"),
    ("no-redistribution", "redistribute", "do not (?:copy or )?redistribute"),
    (
        "non-commercial",
        "only",
        f"for (?:personal (?:and |or )?)?{_NC} (?:use|purposes) only",
    ),
    ("non-commercial", "commercial", "not for commercial use"),
    ("research-only", "research", "for (?:academic )?research (?:use|purposes) only"),
    (
        "no-training",
        "train",
        "may not be used to train (?:[a-z]+ ){0,3}(?:models?|systems?)",
    ),
    (
        "no-training",
        "mining",
        "text and data mining (?:is|are) (?:prohibited|reserved)",
    ),
)

# License families mentioned without a version or a grant.
_MENTION_RULES = (
    ("agpl", "affero", f"(?:gnu )?affero (?:{_GPL}|gpl)"),
    ("agpl", "agpl", "(?:gnu )?agpl"),
    ("lgpl", "general public", f"(?:gnu )?(?:lesser|library) {_GPL}"),
    ("lgpl", "lgpl", "(?:gnu )?lgpl"),
    ("gpl", "gnu", f"gnu (?:general )?public {_LICENSE}"),
    ("gpl", "gpl", f"gnu gpl|gpl {_LICENSE}d?|under the gpl"),
    ("apache", "apache", f"apache (?:software )?{_LICENSE}"),
    ("artistic", "artistic", f"under the (?:perl )?artistic {_LICENSE}"),
    ("bsd", "bsd", f"bsd (?:style |like )?{_LICENSE}d?"),
    ("creative-commons", "commons", f"creative commons {_LICENSE}"),
    ("epl", "eclipse", f"eclipse public {_LICENSE}"),
    ("mit", "mit license", "mit (?:style )?license|license mit"),
    ("mpl", "mozilla", f"mozilla public {_LICENSE}"),
)

RULES = tuple(
    LicenseRule(label, keywords, signature, confidence)
    for confidence, group in (
        (0.0, _NEGATION_RULES),
        (1.0, _TAG_RULES),
        (0.95, _URL_RULES),
        (0.95, _LICENSE_TEXT_RULES),
        (0.9, _NAME_RULES),
        (0.7, _STATEMENT_RULES),
        (0.5, _MENTION_RULES),
    )
    for label, keywords, signature in group
)
