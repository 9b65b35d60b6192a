"""Regex rules for license detection.

Patterns match whole words in normalized text: ASCII letters are lowercased and each run of ASCII punctuation or
whitespace is collapsed to one space, so ``CC BY-NC 4.0`` becomes ``cc by nc 4 0``. Angle brackets mark a pattern's
prefilter keywords. A pattern is only evaluated on texts containing one of its keywords, so every match must
include one as a whole word. ``license`` also matches the British spelling.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from enum import IntEnum

KEYWORD = re.compile(r"<([^<>()!=|]+)>")


class Priority(IntEnum):
    """Rule precedence. When two matches partially overlap, the higher-priority match is kept."""

    HINT = 1
    NAME = 2
    NOTICE = 3
    LINK = 4
    WORDING = 5
    TAG = 6
    DENIAL = 7


# Confidence that the matched license actually applies to the text, by rule priority.
CONFIDENCE = {
    Priority.HINT: 0.3,
    Priority.NAME: 0.6,
    Priority.NOTICE: 0.85,
    Priority.LINK: 0.9,
    Priority.WORDING: 0.95,
    Priority.TAG: 1.0,
    Priority.DENIAL: 0.0,
}


@dataclass(frozen=True)
class Rule:
    """A license detection rule. An unlabeled rule produces no detections but suppresses the matches it covers.

    Matches of a ``pinned`` rule are also reported separately, even when suppressed.
    """

    label: str | None
    priority: Priority
    pattern: str
    pinned: bool = False

    @property
    def keywords(self) -> list[str]:
        return KEYWORD.findall(self.pattern)

    @property
    def regex(self) -> str:
        return KEYWORD.sub(r"\1", self.pattern)


GRANT_PHRASE = (
    "(?:licensed|released|distributed|published|provided|available|shared|offered) under"
    "(?: the terms of)?(?: the| an?)?"
)
V = "(?:version |ver |v ?)?"

# Excerpts from the license texts.
LICENSE_TEXT_PATTERNS = {
    "mit": [
        "permission is <hereby> granted free of charge to any person obtaining a copy of this software",
        "to deal in the software without <restriction> including without limitation the rights to use",
        "this permission notice shall be included in all copies or <substantial> portions of the software",
    ],
    "x11": ["the name of the x <consortium> shall not be used in advertising"],
    "isc": [
        "distribute this software for any purpose with or without fee is <hereby> granted provided that the above",
    ],
    "0bsd": [
        "distribute this software for any purpose with or without fee is <hereby> granted the software is"
    ],
    "bsd": [
        "<redistribution> and use in source and binary forms with or without modification are permitted",
        "<redistributions> of source code must retain the above copyright notice",
        "<redistributions> in binary form must reproduce the above copyright notice",
    ],
    "bsd-3-clause": [
        r"neither the names? of (?:\S+ ){1,10}nor the names of \S+ contributors may be used to <endorse>"
    ],
    "bsd-4-clause": [
        "all <advertising> materials mentioning features or use of this software must display"
    ],
    "apache-2": [
        "<licensor> shall mean the copyright owner or entity authorized by the copyright owner",
        "how to apply the <apache> license to your work",
        "licensed to the <apache> software foundation asf under one or more contributor license agreements",
    ],
    "apache-1.1": [
        "this product includes software developed by the <apache> software foundation"
    ],
    "gpl-2": [
        "the <gnu> general public license is intended to guarantee your freedom to share and change free"
    ],
    "gpl-3": [
        "the gnu general public license is a free <copyleft> license for software and other kinds of works"
    ],
    "agpl-3": ["the gnu <affero> general public license is a free copyleft license"],
    "lgpl-2.1": [
        "this license the <lesser> general public license applies to some specially designated software"
    ],
    "lgpl-3": [
        "this version of the gnu <lesser> general public license incorporates the terms and conditions"
    ],
    "gfdl": [
        "with no <invariant> sections no front cover texts and no back cover texts"
    ],
    "mpl-2": [
        "this source code form is subject to the terms of the <mozilla> public license v 2 0",
        "if a copy of the <mpl> was not distributed with this file",
    ],
    "epl": [
        "the accompanying program is provided under the terms of this <eclipse> public license"
    ],
    "cddl": ["when distributing covered code include this <cddl> header in each file"],
    "zlib": [
        "the origin of this software must not be <misrepresented>",
        "altered source versions must be <plainly> marked as such",
    ],
    "boost-1": [
        "permission is <hereby> granted free of charge to any person or organization obtaining a copy"
    ],
    "ncsa": [
        "to deal with the software without <restriction> including without limitation"
    ],
    "postgresql": [
        "for any purpose without fee and without a written agreement is <hereby> granted"
    ],
    "openssl": ["this product includes software developed by the <openssl> project"],
    "unicode": ["to any person obtaining a copy of the <unicode> data files"],
    "psf-2": ["this license agreement is between the python software foundation <psf>"],
    "artistic": ["the copyright holder maintains some <semblance> of artistic control"],
    "ms-pl": [
        "this license <governs> use of the accompanying software if you use the software you accept"
    ],
    "ofl-1.1": [
        "neither the <font> software nor any of its individual components in original or modified versions"
    ],
    "unlicense": [
        "this is free and <unencumbered> software released into the public domain"
    ],
    "cc0": [
        "has <waived> all copyright and related or neighbou?ring rights",
        "<affirmer> hereby overtly fully permanently irrevocably and unconditionally waives",
    ],
    "beerware": ["you think this stuff is worth it you can buy me a <beer> in return"],
    "json": ["the software shall be used for good not <evil>"],
    "public-domain": ["the author <disclaims> copyright to this source code"],
    "fsf-all-permissive": [
        "are permitted in any medium without <royalty> provided the copyright notice"
    ],
    "commons-clause": [
        "the license does not <grant> to you the right to sell the software"
    ],
    "elastic-2": [
        "you may not provide the software to third parties as a <hosted> or managed service"
    ],
    "proprietary": [
        "(?:<unauthorized>|<unauthorised>) copying of this file via any medium is strictly prohibited",
        r"no part of this \S+ may be <reproduced>",
        "may not be published broadcast rewritten or <redistributed>",
    ],
}

# URLs where the licenses are published.
URL_PATTERNS = {
    "mit": [
        "<opensource> org licenses? mit",
        "<mit> license org",
        "<choosealicense> com licenses mit",
    ],
    "apache-2": [
        "<apache> org licenses license 2 0",
        "<opensource> org licenses? apache 2 0",
    ],
    "apache-1.1": ["<apache> org licenses license 1 1"],
    "bsd-2-clause": ["<opensource> org licenses? bsd 2 clause"],
    "bsd-3-clause": ["<opensource> org licenses? bsd 3 clause"],
    "isc": ["<opensource> org licenses? isc"],
    "gpl-2": ["<gnu> org licenses (?:old licenses )?gpl 2 0"],
    "gpl-3": ["<gnu> org licenses gpl 3 0"],
    "lgpl-2.1": ["<gnu> org licenses (?:old licenses )?lgpl 2 1"],
    "lgpl-3": ["<gnu> org licenses lgpl 3 0"],
    "agpl-3": ["<gnu> org licenses agpl(?: 3 0)?"],
    "gfdl": ["<gnu> org (?:licenses|copyleft) fdl"],
    "mpl-2": ["<mozilla> org (?:en us )?mpl 2 0"],
    "epl-1": ["<eclipse> org legal epl v10"],
    "epl-2": ["<eclipse> org legal epl (?:2 0|v20)"],
    "boost-1": ["<boost> org license 1 0"],
    "unlicense": ["<unlicense> org"],
    "wtfpl": ["<wtfpl> net"],
    "ofl-1.1": ["scripts sil org <ofl>", "<openfontlicense> org"],
    "odbl-1": ["<opendatacommons> org licenses odbl"],
    "odc-by-1": ["<opendatacommons> org licenses by"],
    "pddl-1": ["<opendatacommons> org licenses pddl"],
    "cc0": ["<creativecommons> org publicdomain zero"],
    "public-domain": ["<creativecommons> org publicdomain mark"],
    "ogl-uk": ["<nationalarchives> gov uk doc open government license"],
    "polyform": ["<polyformproject> org licenses"],
    "blueoak-1": ["<blueoakcouncil> org license"],
    "artistic-2": ["<perlfoundation> org artistic license 2 ?0"],
}

# License names. A name preceded by a grant phrase such as "released under" gets NOTICE priority.
NAME_PATTERNS = {
    "mit": [
        "<mit> (?:style |software )?license",
        "license <mit>",
        "<mit> licensed",
        "<expat> license",
    ],
    "mit-0": ["<mit> no attribution(?: license)?", "<mit> 0 license"],
    "x11": ["(?:mit )?<x11> license"],
    "isc": ["<isc> license", "license <isc>"],
    "apache-2": [
        f"<apache> (?:software |public )?license {V}2(?: 0)?",
        f"<apache> {V}2(?: 0)? license",
        "<asl> 2 0",
    ],
    "apache-1.1": [f"<apache> (?:software )?license {V}1 1"],
    "apache": ["<apache> (?:software )?license"],
    "0bsd": ["(?:zero clause <bsd>|<bsd> zero clause)(?: license)?", "<0bsd>"],
    "bsd-2-clause": [
        "(?:<bsd> (?:2|two) clause|(?:2|two) clause <bsd>)(?: license)?",
        "simplified <bsd> license",
        "<freebsd> license",
    ],
    "bsd-3-clause": [
        "(?:<bsd> (?:3|three) clause|(?:3|three) clause <bsd>)(?: license)?",
        "(?:new|modified|revised) <bsd> license",
    ],
    "bsd-4-clause": [
        "(?:<bsd> (?:4|four) clause|(?:4|four) clause <bsd>)(?: license)?",
        "original <bsd> license",
    ],
    "bsd": ["<bsd> (?:style |like )?license"],
    "mpl-2": [f"<mozilla> public license {V}2(?: 0)?", f"<mpl> {V}2(?: 0)?"],
    "mpl-1.1": [f"<mozilla> public license {V}1 1", f"<mpl> {V}1 1"],
    "mpl": ["<mozilla> public license"],
    "epl-2": [f"<eclipse> public license {V}2(?: 0)?", f"<epl> {V}2 0"],
    "epl-1": [f"<eclipse> public license {V}1(?: 0)?", f"<epl> {V}1 0"],
    "epl": ["<eclipse> public license"],
    "edl-1": ["<eclipse> distribution license"],
    "cddl": ["common development and <distribution> license", f"<cddl> {V}1 [01]"],
    "eupl": ["european <union> public license", f"<eupl>(?: {V}1 [012])?"],
    "cecill": ["<cecill>(?: [bc])?(?: license)?"],
    "artistic-2": [f"<artistic> license {V}2(?: 0)?"],
    "artistic": [
        "(?:perl|clarified) <artistic> license",
        "same terms as <perl> itself",
    ],
    "psf-2": ["<python> software foundation license", "<psf> license"],
    "php": [f"<php> license(?: {V}3 01?)?"],
    "ruby": ["<ruby> (?:s )?license"],
    "postgresql": ["<postgresql> license"],
    "openssl": ["<openssl> license"],
    "zlib": ["<zlib>(?: libpng)? license"],
    "boost-1": [f"<boost> software license(?: {V}1 0)?"],
    "ncsa": ["(?:university of illinois )?<ncsa> open source license"],
    "afl": ["<academic> free license"],
    "ecl": ["<educational> community license"],
    "upl-1": ["universal <permissive> license"],
    "lppl": ["<latex> project public license", "<lppl>"],
    "ms-pl": ["<microsoft> public license"],
    "ms-rl": ["microsoft <reciprocal> license"],
    "apsl": ["<apple> public source license"],
    "zpl": ["<zope> public license"],
    "mulan-psl": ["<mulan> (?:permissive software license|psl)"],
    "blueoak-1": ["blue <oak> model license"],
    "unlicense": ["the <unlicense>"],
    "wtfpl": ["<wtfpl>"],
    "beerware": ["(?:<beerware>|<beer> ware) license"],
    "ofl-1.1": [f"(?:sil )?open <font> license(?: {V}1 1)?", "sil <ofl>"],
    "cern-ohl": ["<cern> (?:open hardware license|ohl)"],
    "odbl-1": ["open <database> license", "<odbl>"],
    "odc-by-1": ["open data <commons> attribution license", "<odc> by"],
    "pddl-1": ["public domain <dedication> and license"],
    "cdla": ["<community> data license agreement", "<cdla> (?:permissive|sharing)"],
    "ogl-uk": ["open <government> license"],
    "etalab": ["license <ouverte>", "<etalab> (?:open license|2 0)"],
    "dl-de": ["<datenlizenz> deutschland"],
    "art-libre": ["license art <libre>"],
    "cc0": ["<cc0>(?: 1 0)?(?: universal)?", "(?:creative <commons>|<cc>) zero"],
    "cc": ["creative <commons>(?: public)? license"],
    "sspl-1": ["<server> side public license", "<sspl>"],
    "busl-1.1": ["<business> source license", "<busl> 1 1"],
    "elastic-2": [f"<elastic> license(?: {V}2(?: 0)?)?"],
    "commons-clause": ["<commons> clause(?: license condition)?"],
    "polyform": [
        "<polyform> (?:noncommercial|shield|strict|perimeter|small business|free trial)"
    ],
    "hippocratic": ["<hippocratic> license"],
    "openrail": [
        "(?:creativeml |bigscience )?<openrail>(?: m)?",
        "<responsible> ai license",
    ],
}

# Usage notices, in several languages, that do not use a standard license name.
NOTICE_PATTERNS = {
    "mit": [
        "unter der <mit> lizenz",
        "sous license <mit>",
        "bajo (?:la )?licencia <mit>",
        f"{GRANT_PHRASE} <mit>",
    ],
    "apache-2": [f"{GRANT_PHRASE} <apache> {V}2(?: 0)?"],
    "all-rights-reserved": [
        "all rights <reserved>",
        "alle rechte <vorbehalten>",
        "tous droits <réservés>",
        "todos los derechos <reservados>",
        "todos os direitos <reservados>",
        "tutti i diritti (?:sono )?<riservati>",
        "alle rechten <voorbehouden>",
        "wszelkie prawa <zastrzeżone>",
    ],
    "public-domain": [
        "(?:released|placed|dedicated|put) (?:in|into|to) the public <domain>",
        r"this \S+ is in the public <domain>",
        "no known <copyright> restrictions",
    ],
    "proprietary": [
        "(?:<proprietary> and confidential|confidential and <proprietary>)",
        "end user license <agreement>",
        "(?:reproduction|redistribution) (?:without permission )?is (?:strictly )?<prohibited>",
    ],
    "non-commercial": [
        "for (?:personal (?:and |or )?)?(?:non <commercial>|<noncommercial>) (?:use|purposes) only",
        "not (?:licensed )?for <commercial> use",
    ],
    "no-text-mining": [
        "may not be used (?:to <train>|for <training>) (?:ai|artificial intelligence|machine learning)",
        "text and data <mining> (?:is prohibited|rights are reserved)",
    ],
}

HINT_PATTERNS = {
    "copyright": [
        r"<copyright> (?:c |© )?(?:19|20)\d\d",
        r"<©> (?:19|20)\d\d",
        "protected by <copyright>",
    ],
    "cc": ["creative <commons>", "some rights <reserved>"],
    "unknown-license": [
        "(?:<licensed>|<licenced>) under",
        "see the (?:<license>|<licence>|<copying>) file",
    ],
}

# Negations and other false positives that resemble a license grant.
NEGATION_PATTERNS = [
    rf"(?:not|never|no longer) {GRANT_PHRASE} (?:gnu )?(?:<mit>|<bsd>|<isc>|<gpl>|<lgpl>|<agpl>)(?: license)?(?: {V}\d)?",
    rf"(?:not|never|no longer) {GRANT_PHRASE} <apache>(?: license)?(?: {V}2(?: 0)?)?(?: license)?",
    rf"(?:not|never|no longer) {GRANT_PHRASE} <gnu> (?:lesser |affero )?general public license(?: {V}\d(?: \d)?)?",
    rf"(?:not|never|no longer) {GRANT_PHRASE} (?:creative <commons>|<cc> by(?: nc| sa| nd){{0,2}}(?: \d \d)?)(?: license)?",
    "(?:<apache>|<mit>|<isc>|<ruby>) license plates?",
]

# SPDX identifiers that differ from their label.
SPDX_IDS = {
    "apache-2": "apache 2 0",
    "mpl-2": "mpl 2 0",
    "epl-1": "epl 1 0",
    "epl-2": "epl 2 0",
    "boost-1": "bsl 1 0",
    "artistic-2": "artistic 2 0",
    "psf-2": "(?:psf|python) 2 0",
    "cddl": "cddl 1 [01]",
    "eupl": "eupl 1 [012]",
    "cc0": "cc0 1 0",
}
SPDX_LABELS = (
    "mit",
    "mit-0",
    "isc",
    "0bsd",
    "bsd-2-clause",
    "bsd-3-clause",
    "bsd-4-clause",
    "zlib",
    "unlicense",
)
SPDX_TAG = "<spdx> license identifier"

# Full-name pattern and versions for each GNU license family.
GNU_FAMILIES = {
    "gpl": ("(?:gnu )?<general> public license", ("1", "2", "3")),
    "lgpl": ("(?:gnu )?(?:lesser|library) <general> public license", ("2.1", "2", "3")),
    "agpl": ("(?:gnu )?<affero> (?:general public license|gpl)", ("1", "3")),
    "gfdl": ("(?:gnu )?free <documentation> license", ("1.1", "1.2", "1.3")),
}
FSF_CLAUSE = "(?: as published by the free software foundation(?: either)?)?"

# Creative Commons licenses and the long-form pattern for each term.
CC_LICENSES = ("by", "by-sa", "by-nd", "by-nc", "by-nc-sa", "by-nc-nd")
CC_TERMS = {
    "by": "attribution",
    "sa": "share ?alike",
    "nc": "non ?commercial",
    "nd": "no ?deriv(?:s|atives|ative works)",
}
CC_EDITION = (
    r"(?: [1-4] [05])?(?: international| unported| generic)?(?: public)?(?: license)?"
)


def _gnu_name_patterns() -> Iterator[tuple[str, list[str]]]:
    for family, (full_name, versions) in GNU_FAMILIES.items():
        for version in versions:
            major, _, minor = version.partition(".")
            minor_suffix = f" {minor}" if minor else "(?: 0)?"
            short_pattern = f"(?:gnu )?(?:<{family}> {V}{major}|<{family}v{major}>|<{family}{major}>){minor_suffix}"
            yield f"{family}-{version}", [
                f"{full_name}{FSF_CLAUSE} {V}{major}{minor_suffix}",
                short_pattern,
            ]
        yield family, [full_name, f"(?:gnu <{family}>|<{family}> license)"]


def _cc_name_patterns() -> Iterator[tuple[str, list[str]]]:
    for terms in CC_LICENSES:
        long_form = " ".join(CC_TERMS[term] for term in terms.split("-"))
        names = (
            f"(?:<cc>|creative <commons>) {terms.replace('-', ' ')}",
            f"creative <commons> {long_form}",
        )
        yield f"cc-{terms}", [name + CC_EDITION for name in names]


def _build_rules(
    priority: Priority, patterns_by_label: Mapping[str | None, Sequence[str]]
) -> Iterator[Rule]:
    for label, patterns in patterns_by_label.items():
        for pattern in patterns:
            yield Rule(
                label, priority, re.sub(r"(?<![<\w])licens", "licen[cs]", pattern)
            )


def _build_standard_rules() -> tuple[Rule, ...]:
    name_patterns = {
        **NAME_PATTERNS,
        **dict(_gnu_name_patterns()),
        **dict(_cc_name_patterns()),
    }
    gnu_labels = [
        f"{family}-{version}"
        for family, (_, versions) in GNU_FAMILIES.items()
        for version in versions
    ]
    labels = [*SPDX_LABELS, *gnu_labels, *(f"cc-{terms}" for terms in CC_LICENSES)]
    spdx_tags = {label: re.sub(r"[-.]", " ", label) for label in labels} | SPDX_IDS
    cc_urls = {
        f"cc-{terms}": [f"<creativecommons> org licenses {terms.replace('-', ' ')}"]
        for terms in CC_LICENSES
    }
    return (
        *_build_rules(Priority.DENIAL, {None: NEGATION_PATTERNS}),
        *_build_rules(
            Priority.TAG,
            {label: [f"{SPDX_TAG} {tag}"] for label, tag in spdx_tags.items()},
        ),
        *_build_rules(Priority.WORDING, LICENSE_TEXT_PATTERNS),
        *_build_rules(Priority.LINK, URL_PATTERNS | cc_urls),
        *_build_rules(
            Priority.NOTICE,
            {
                label: [f"{GRANT_PHRASE} (?:{'|'.join(patterns)})"]
                for label, patterns in name_patterns.items()
            },
        ),
        *_build_rules(Priority.NOTICE, NOTICE_PATTERNS),
        *_build_rules(Priority.NAME, name_patterns),
        *_build_rules(Priority.HINT, HINT_PATTERNS),
    )


STANDARD_RULES = _build_standard_rules()
