"""Signatures of licenses, as regular expressions over plain words.

Texts are compared in small letters, with one space between words and nothing else, so
"Apache License, Version 2.0" reads "apache license version 2 0". Each line of a table is:
label; words that a text must all have for the expression to be tried; expression.
"""

from __future__ import annotations

import re
from functools import cached_property
from typing import NamedTuple

# Phrases that always count, whatever else stands around them.
BASE = """
mit; mit license; under the mit license
apache-2; apache license; apache license version 2
cc-by-nc; cc nc; cc by nc
"""

# Sentences of the licenses themselves, or of the notices that they ask for.
NOTICES = """
mit; hereby obtaining; permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files
mit; substantial notice; the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software
isc; purpose fee; permission to use copy modify and( or)? distribute this software for any purpose with or without fee is hereby granted provided
0bsd; purpose fee; permission to use copy modify and( or)? distribute this software for any purpose with or without fee is hereby granted(?! provided)
bsd; redistribution binary; redistribution and use in source and binary forms with or without modification are permitted
bsd-3; endorse promote; neither the names? of .{1,90}? nor the names of (its|their|any) contributors may be used to endorse or promote products
bsd-4; advertising acknowledgement; all advertising materials mentioning features or use of this software must display the following acknowledge?ment
apache-1.1; apache acknowledgment; this product includes software developed by the apache software foundation
apache-2; apache license; licensed under the apache license version 2( 0)?( the license)?
apache-2; express implied conditions; distributed on an as is basis without warranties or conditions of any kind either express or implied
gpl; redistribute gnu; you can redistribute it and or modify it under the terms of the gnu general public license
gpl-2; redistribute gnu; under the terms of the gnu general public license as published by the free software foundation (either )?version 2
gpl-3; redistribute gnu; under the terms of the gnu general public license as published by the free software foundation (either )?version 3
lgpl; redistribute gnu; under the terms of the gnu (lesser|library) general public license as published by the free software foundation
agpl; redistribute gnu; under the terms of the gnu affero general public license as published by the free software foundation
fdl; invariant cover; with no invariant sections no front cover texts and no back cover texts
mpl-2; source mozilla; this source code form is subject to the terms of the mozilla public license v 2 0
mpl-1.1; contents mozilla; the contents of this file are subject to the mozilla public license version 1 1
cddl; common development; the contents of this file are subject to the terms of the common development and distribution license
epl; accompanying eclipse; this program and the accompanying materials are made available under the terms of the eclipse public license
cpl; accompanying common; made available under the terms of the common public license
zlib; misrepresented origin; the origin of this software must not be misrepresented you must not claim that you wrote the original software
unlicense; unencumbered domain; this is free and unencumbered software released into the public domain
wtfpl; fuck; do what the fuck you want to( public license)?
boost; boost person; permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation
ofl; font reserved; this font software is licensed under the sil open font license
artistic; perl itself; (redistribute it and or modify it )?under the same terms as perl itself
python; python license; this python software foundation license agreement
postgresql; written agreement; permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement
x11; silence; except as contained in this notice the name of .{1,90}? shall not be used in advertising or otherwise to promote
ncsa; deal; to deal with the software without restriction including without limitation
ijg; jpeg independent; this software is based in part on the work of the independent jpeg group
openssl; openssl toolkit; this product includes software developed by the openssl project for use in the openssl toolkit
json; good evil; the software shall be used for good not evil
beerware; beer; you can buy me a beer in return
cc0; waived related; (has|have) waived all copyright and related or neighboring rights
public-domain; dedicated domain; (hereby |has been )?dedicated? to the public domain
public-domain; placed domain; placed (in|into) the public domain
odbl; database contents; any rights in individual contents of the database are licensed under the database contents license
sspl; service source; offering the program as a service .{0,60}?service source code
busl; production change; licensor hereby grants you the right to copy modify create derivative works redistribute and make non production use
proprietary; confidential proprietary; (this (software|document|file) is |is )?(the )?(confidential and proprietary|proprietary and confidential)( information)?
proprietary; unauthorized copying; unauthorized copying of this (file|software|document) via any medium is strictly prohibited
all-rights-reserved; rights reserved; all rights (are )?reserved
no-redistribution; reproduced permission; no part of this (publication|book|document|work) may be reproduced
no-redistribution; redistribute written; may not be (copied|reproduced|redistributed|published)( or (copied|reproduced|redistributed|published))* without (the )?(express |prior )*written (permission|consent)
"""

# One license per line: label; its SPDX identifier; the names that it goes by.
NAMES = """
0bsd; 0BSD; (zero clause bsd|bsd zero clause|0bsd)
afl-3; AFL-3.0; academic free license( version)?( v ?| )3( 0)?
afl; AFL-2.1; academic free license
apache-1.1; Apache-1.1; apache (software )?license( version)?( v ?| )1 1
apache-2; Apache-2.0; apache( software)?( public)? licen[sc]e( version)?( v ?| )2( 0)?
apache-2; Apache-2.0; (apache 2( 0)? licen[sc]e|apache 2 0|licenses license 2 0)
apsl; APSL-2.0; apple public source license
artistic; Artistic-2.0; (perl )?artistic license
beerware; Beerware; beer ?ware license
blueoak; BlueOak-1.0.0; blue oak model license
boost; BSL-1.0; boost software license
bsd-2; BSD-2-Clause; ((simplified|freebsd) bsd license|bsd 2 clause( license)?|(2|two) clause bsd( license)?)
bsd-3; BSD-3-Clause; ((new|revised|modified) bsd license|bsd 3 clause( license)?|(3|three) clause bsd( license)?)
bsd-3-clear; BSD-3-Clause-Clear; clear bsd license
bsd-4; BSD-4-Clause; ((original|old) bsd license|bsd 4 clause( license)?|(4|four) clause bsd( license)?)
bsd; BSD; (under (the |a )?bsd licen[sc]e|bsd (style )?licen[sc]ed?)
busl; BUSL-1.1; business source license
catosl; CATOSL-1.1; computer associates trusted open source license
cc0; CC0-1.0; (cc0( 1 0)?|creative commons zero|publicdomain zero 1 0)
cc-pdm; CC-PDDC; creative commons public domain (mark|dedication)
cddl; CDDL-1.0; common development and distribution license
cecill; CECILL-2.1; cecill( [abc])?( free software)?( license)?
cpal; CPAL-1.0; common public attribution license
cpl; CPL-1.0; common public license
ecl; ECL-2.0; educational community license
efl; EFL-2.0; eiffel forum license
epl-1; EPL-1.0; eclipse public license( version)?( v ?| )1( 0)?
epl-2; EPL-2.0; eclipse public license( version)?( v ?| )2( 0)?
epl; EPL; eclipse public license
eupl; EUPL-1.2; (european union public licen[sc]e|eupl)
ftl; FTL; free ?type (project )?license
hpnd; HPND; historical permission notice and disclaimer
ijg; IJG; independent jpeg group license
ipl; IPL-1.0; ibm public license
isc; ISC; (isc licen[sc]e|under the isc)
json; JSON; json license
lppl; LPPL-1.3c; latex project public license
llama; LLAMA; llama [234]( [123])? community license
mit; MIT; (mit licen[sc]e|mit licen[sc]ed|licen[sc]ed mit|mit expat licen[sc]e|expat licen[sc]e|opensource org licenses mit)
mit-0; MIT-0; mit no attribution( license)?
mpl-1.1; MPL-1.1; (mozilla public license( version)?( v ?| )1 1|mpl 1 1)
mpl-2; MPL-2.0; (mozilla public license( version)?( v ?| )2( 0)?|mpl 2 0|mozilla org mpl 2 0)
mpl; MPL; mozilla public license
ms-pl; MS-PL; microsoft public license
ms-rl; MS-RL; microsoft reciprocal license
mulan; MulanPSL-2.0; mulan (permissive|public) (software )?license
naumen; Naumen; naumen public license
ncsa; NCSA; (university of illinois ncsa open source license|ncsa open source license)
ngpl; NGPL; nethack general public license
nokia; NOKIA; nokia open source license
nposl; NPOSL-3.0; non profit open software license
odbl; ODbL-1.0; (open database license|odbl)
odc-by; ODC-By-1.0; (open data commons attribution license|odc by)
ofl; OFL-1.1; (sil )?open font license
ogl; OGL-UK-3.0; open government licen[sc]e
openrail; OpenRAIL; (openrail( m)?( license)?|open rail( m)? license)
openssl; OpenSSL; openssl license
osl-3; OSL-3.0; open software license( version)?( v ?| )3( 0)?
osl; OSL; open software license
parity; Parity-7.0.0; parity public license
pddl; PDDL-1.0; public domain dedication and license
php; PHP-3.01; php license
polyform-nc; PolyForm-Noncommercial-1.0.0; polyform noncommercial license
postgresql; PostgreSQL; postgresql licen[sc]e
python; PSF-2.0; (python software foundation license|psf license)
qpl; QPL-1.0; q public license
rpl; RPL-1.5; reciprocal public license
ruby; Ruby; ruby license
sleepycat; Sleepycat; sleepycat license
sspl; SSPL-1.0; server side public license
sun-pl; SPL-1.0; sun public license
unicode; Unicode-DFS-2016; unicode license agreement
unlicense; Unlicense; (the unlicense|unlicense org)
upl; UPL-1.0; universal permissive license
vim; Vim; vim license
w3c; W3C; w3c software (notice and )?license
watcom; Watcom-1.0; sybase open watcom public license
wtfpl; WTFPL; wtfpl
x11; X11; x11 license
xfree86; XFree86-1.1; xfree86 license
zlib; Zlib; (zlib( libpng)? license|libpng license)
zpl; ZPL-2.1; zope public license
"""

# Words that point to a license without naming one.
HINTS = """
copyleft; copyleft; copyleft
creative-commons; creative commons; (under (a |the )?)?creative commons( licen[sc]e)?
free-software; free software; (is |as )free software
gpl; gpl; gpl
lgpl; lgpl; lgpl
agpl; agpl; agpl
open-source; open source licen[sc]e; open source licen[sc]ed?
public-domain; public domain; (in|into|of) the public domain
royalty-free; royalty free; royalty free
see-license; license details; see (the )?(file )?licen[sc]e( (txt|md|file))?( in .{1,40}?)? for (more )?details
copyright; copyright; copyright( c)? (19|20)[0-9][0-9]
"""

_GNU = (
    ("gpl", "general public license", ("1", "2", "3")),
    ("lgpl", "(?:lesser|library) general public license", ("2", "2.1", "3")),
    ("agpl", "affero general public license", ("1", "3")),
    ("fdl", "free documentation license", ("1.1", "1.2", "1.3")),
)
_CREATIVE_COMMONS = ("by", "by-sa", "by-nc", "by-nd", "by-nc-sa", "by-nc-nd")
_LONG = {"by": "attribution", "sa": "share ?alike", "nc": "non ?commercial", "nd": "no ?deriv(?:ative)?s?(?: works)?"}


class Rule(NamedTuple):
    """A signature. ``needs``: words that a text must have; higher ``priority`` wins; ``certainty`` is from 0 to 1."""

    label: str
    needs: frozenset[bytes]
    pattern: str
    priority: int
    certainty: float
    base: bool = False


class Rules(list):
    """Signatures with all the words that they need."""

    @cached_property
    def vocabulary(self) -> frozenset[bytes]:
        return frozenset().union(*(r.needs for r in self))


def _table(text: str, priority: int, certainty: float, base: bool = False) -> list[Rule]:
    rows = (line.split("; ") for line in text.strip().split("\n"))
    return [Rule(label, _words(needs), pattern, priority, certainty, base) for label, needs, pattern in rows]


def _words(needs: str) -> frozenset[bytes]:
    """The plain words among those given; a word with alternatives can't be looked up."""
    return frozenset(w.encode() for w in needs.split() if w.isalnum())


def _needed(pattern: str) -> frozenset[bytes]:
    """The words that stand in a pattern outside all brackets."""
    while group := re.search(r"\((?:\?:)?([^()]*)\)\??", pattern):
        apart, rest = group[1].startswith(" "), pattern[group.end() :]
        # What a bracket may add to the letters next to it isn't known.
        mark = "" if apart and (not rest or rest[0] in " (") else " ?" if apart else "?"
        pattern = pattern[: group.start()] + mark + rest
    return _words(pattern)


def _alternatives(pattern: str) -> list[str]:
    """A pattern that is one choice in brackets as several, and both spellings of license, so that each can be looked up by its words."""
    choices, depth = [""], 0
    whole = pattern.startswith("(") and pattern.endswith(")") and pattern.find("|") > 0
    for c in pattern[1:-1] if whole else pattern:
        depth += (c == "(") - (c == ")")
        if c == "|" and not depth:
            choices.append("")
        else:
            choices[-1] += c
    spelt = [[c.replace("licen[sc]e", w) for w in ("license", "licence")] if "licen[sc]e" in c else [c] for c in choices]
    return [c for both in spelt for c in both]


def _tags() -> list[Rule]:
    """One rule for each SPDX identifier, as in file headers."""
    out = []
    for line in NAMES.strip().split("\n"):
        label, spdx, _ = line.split("; ")
        words = " ".join(re.findall("[0-9a-z]+", spdx.lower()))
        out.append(Rule(label, _words("spdx identifier"), f"spdx license identifier {words}", 4, 1.0))
    return out


def _names() -> list[Rule]:
    out = []
    for line in NAMES.strip().split("\n"):
        label, _, pattern = line.split("; ")
        out += [Rule(label, _needed(p), p, 2, 0.9) for p in _alternatives(pattern)]
    return out


def _gnu() -> list[Rule]:
    """Every version of the GNU licenses by its names, and with later versions allowed."""
    out = []
    for short, name, versions in _GNU:
        needs = _words("license public" if short != "fdl" else "license documentation")
        out.append(Rule(short, needs, f"(?:gnu )?{name}", 2, 0.8))
        for version in versions:
            words = version.replace(".", " ")
            number = words if " " in words else f"{words}(?: 0)?(?! [1-9] )"
            later = f"{number} (?:or (?:any )?(?:later|newer|greater)(?: version)?|or at your option any later version)"
            for suffix, what in (("", number), ("-or-later", later)):
                label = f"{short}-{version}{suffix}"
                out.append(Rule(label, needs, f"(?:gnu )?{name}(?: as published by the free software foundation)?(?: either)?(?: version)?(?: v ?| ){what}", 3, 0.9))
                out.append(Rule(label, _words(short), f"(?:gnu )?{short}(?: version)?(?: v ?| ){what}", 3, 0.9))
                out.append(Rule(label, _words(f"{short}v{words.split()[0]}"), f"(?:gnu )?{short}v{what}", 3, 0.9))
            out.append(Rule(f"{short}-{version}", _words("spdx identifier"), f"spdx license identifier {short} {number}(?: only)?", 4, 1.0))
            out.append(Rule(f"{short}-{version}-or-later", _words("spdx identifier"), f"spdx license identifier {short} {number} or later", 4, 1.0))
    return out


def _creative_commons() -> list[Rule]:
    """Each combination of terms by its short name, its long name and its address."""
    out = []
    for terms in _CREATIVE_COMMONS:
        parts = terms.split("-")
        short, long = " ".join(parts), " ".join(_LONG[p] for p in parts)
        version = "(?: [1-4] [05])?"
        out.append(Rule(f"cc-{terms}", _words(f"cc {short}"), f"cc {short}{version}", 3, 0.9))
        out.append(Rule(f"cc-{terms}", _words("creative commons attribution"), f"creative commons {long}{version}(?: (?:international|unported|generic))?(?: public)?(?: licen[sc]e)?", 3, 1.0))
        out.append(Rule(f"cc-{terms}", _words("creativecommons licenses"), f"creativecommons org licenses {short}{version}", 3, 1.0))
        out.append(Rule(f"cc-{terms}", _words("spdx identifier"), f"spdx license identifier cc {short}{version}", 4, 1.0))
    return out


def all_rules() -> Rules:
    """All signatures, those that always count first."""
    return Rules([*_table(BASE, 3, 0.9, base=True), *_tags(), *_table(NOTICES, 4, 1.0), *_gnu(), *_creative_commons(), *_names(), *_table(HINTS, 1, 0.3)])
