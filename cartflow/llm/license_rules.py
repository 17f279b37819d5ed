"""Signatures of software and content licences, most specific first.

Signatures are regular expressions over words: lower case, one space between
words, no punctuation ("Version 2.0" reads ``version 2 0``). Each line of a
table holds a label, a key phrase that every match contains, and the
expression; a ``~`` in front of the key phrase stands for the start of a word.
"""

from __future__ import annotations

from dataclasses import dataclass

VERSION = r"(?:version |v ?)?"


@dataclass(frozen=True)
class Signature:
    """One way in which a licence shows in a text, and how surely it does (0 to 1)."""

    label: str
    keyword: str
    pattern: str
    certainty: float


#: Sentences of licence texts and of the notices that they ask for.
SENTENCES = r"""
apache-2.0     | except in compliance with the license | you may not use this file except in compliance with the license
apache-2.0     | apache org licenses | (?:https? )?(?:www )?apache org licenses license 2 0
apache-1.1     | apache org licenses | (?:https? )?(?:www )?apache org licenses license 1 1
apache-2.0     | grant of patent license | grant of patent license subject to the terms and conditions of this license
mit            | permission is hereby granted free of charge | permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files
mit            | opensource org licenses mit | (?:https? )?(?:www )?opensource org licenses mit(?: license)?(?: php)?
x11            | without prior written authorization from the x consortium | without prior written authorization from the x consortium
bsd-3-clause   | neither the name | neither the names? of (?:[^ ]+ ){1,12}nor the names of (?:its|the) contributors may be used
bsd-4-clause   | all advertising materials mentioning | all advertising materials mentioning features or use of this software must display
bsd-2-clause   | redistributions of source code must retain | redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer
isc            | to use copy modify and or distribute this software | permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided
0bsd           | to use copy modify and or distribute this software | permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted
ntp            | to use copy modify and distribute this software | permission to use copy modify and distribute this software and its documentation for any purpose
gpl-3.0+       | terms of the gnu general public license | under the terms of the gnu general public license as published by the free software foundation either version 3 of the license or at your option any later version
gpl-2.0+       | terms of the gnu general public license | under the terms of the gnu general public license as published by the free software foundation either version 2 of the license or at your option any later version
gpl-2.0        | terms of the gnu general public license | under the terms of the gnu general public license version 2 (?:only )?as published by the free software foundation
lgpl-2.1+      | terms of the gnu lesser general public license | under the terms of the gnu lesser general public license as published by the free software foundation either version 2 1 of the license or at your option any later version
lgpl-3.0+      | terms of the gnu lesser general public license | under the terms of the gnu lesser general public license as published by the free software foundation either version 3 of the license or at your option any later version
agpl-3.0+      | terms of the gnu affero general public license | under the terms of the gnu affero general public license as published by the free software foundation either version 3 of the license or at your option any later version
gfdl-1.3       | free documentation license | permission is granted to copy distribute and or modify this document under the terms of the gnu free documentation license version 1 3
gfdl-1.2       | free documentation license | permission is granted to copy distribute and or modify this document under the terms of the gnu free documentation license version 1 2
gpl            | gnu org licenses gpl | (?:https? )?(?:www )?gnu org licenses gpl(?: [23] 0)?(?: html| txt)?
lgpl           | gnu org licenses lgpl | (?:https? )?(?:www )?gnu org licenses lgpl(?: [23] [01])?(?: html| txt)?
agpl           | gnu org licenses agpl | (?:https? )?(?:www )?gnu org licenses agpl(?: 3 0)?(?: html| txt)?
gpl            | free software foundation inc | you should have received a copy of the gnu general public license along with this [^ ]+(?: if not)?(?: write to the free software foundation inc)
mpl-2.0        | mozilla public license | this source code form is subject to the terms of the mozilla public license v 2 0
mpl-2.0        | mozilla org mpl 2 0 | (?:https? )?(?:www )?mozilla org mpl 2 0
mpl-1.1        | mozilla public license | the contents of this file are subject to the mozilla public license version 1 1
epl-2.0        | eclipse public license | made available under the terms of the eclipse public license 2 0
epl-1.0        | eclipse public license | made available under the terms of the eclipse public license v1 0
cddl-1.0       | common development and distribution license | the contents of this file are subject to the terms of the common development and distribution license
bsl-1.0        | boost software license | distributed under the boost software license version 1 0
bsl-1.0        | boost org license 1 0 | (?:https? )?(?:www )?boost org license 1 0(?: txt)?
unlicense      | free and unencumbered software | this is free and unencumbered software released into the public domain
wtfpl          | do what the fuck you want to | do what the fuck you want to public license
zlib           | in no event will the authors be held liable | in no event will the authors be held liable for any damages arising from the use of this software
beerware       | buy me a beer in return | you can buy me a beer in return
python-2.0     | python software foundation license | python software foundation license version 2
ofl-1.1        | sil open font license | this font software is licensed under the sil open font license version 1 1
ecl-2.0        | educational community license | licensed under the educational community license version 2 0
artistic-2.0   | artistic license 2 0 | terms of the artistic license 2 0
postgresql     | university of california be liable | in no event shall the university of california be liable to any party
cc0-1.0        | waived all copyright and related | (?:has |have )?waived all copyright and related or neighboring rights
cc-by-nc-nd-4.0 | creativecommons org licenses by nc nd | (?:https? )?(?:www )?creativecommons org licenses by nc nd 4 0
cc-by-nc-sa-4.0 | creativecommons org licenses by nc sa | (?:https? )?(?:www )?creativecommons org licenses by nc sa 4 0
cc-by-nc-nd    | creativecommons org licenses by nc nd | (?:https? )?(?:www )?creativecommons org licenses by nc nd [123] [05]
cc-by-nc-sa    | creativecommons org licenses by nc sa | (?:https? )?(?:www )?creativecommons org licenses by nc sa [123] [05]
cc-by-nc-4.0   | creativecommons org licenses by nc | (?:https? )?(?:www )?creativecommons org licenses by nc 4 0
cc-by-nc       | creativecommons org licenses by nc | (?:https? )?(?:www )?creativecommons org licenses by nc [123] [05]
cc-by-nd-4.0   | creativecommons org licenses by nd | (?:https? )?(?:www )?creativecommons org licenses by nd 4 0
cc-by-nd       | creativecommons org licenses by nd | (?:https? )?(?:www )?creativecommons org licenses by nd [123] [05]
cc-by-sa-4.0   | creativecommons org licenses by sa | (?:https? )?(?:www )?creativecommons org licenses by sa 4 0
cc-by-sa       | creativecommons org licenses by sa | (?:https? )?(?:www )?creativecommons org licenses by sa [123] [05]
cc-by-4.0      | creativecommons org licenses by | (?:https? )?(?:www )?creativecommons org licenses by 4 0
cc-by          | creativecommons org licenses by | (?:https? )?(?:www )?creativecommons org licenses by [123] [05]
cc0-1.0        | creativecommons org publicdomain zero | (?:https? )?(?:www )?creativecommons org publicdomain zero 1 0
proprietary    | all rights reserved | copyright (?:c |© )?(?:[^ ]+ ){1,12}all rights reserved
proprietary    | may be reproduced | no part of this (?:publication|book|work|document) may be reproduced
proprietary    | confidential and proprietary | (?:this|the) (?:software|document|file|information) is (?:the )?confidential and proprietary
"""

#: Names of licences, with and without their versions.
NAMES = r"""
agpl-3.0       | gnu affero general public licen | gnu affero general public licen[cs]e ${v}3(?: 0)?
agpl           | gnu affero general public licen | gnu affero general public licen[cs]e
lgpl-3.0       | gnu lesser general public licen | gnu lesser general public licen[cs]e ${v}3(?: 0)?
lgpl-2.1       | gnu lesser general public licen | gnu lesser general public licen[cs]e ${v}2 1
lgpl-2.0       | gnu library general public licen | gnu library general public licen[cs]e ${v}2(?: 0)?
lgpl           | gnu lesser general public licen | gnu lesser general public licen[cs]e
lgpl           | gnu library general public licen | gnu library general public licen[cs]e
gfdl           | gnu free documentation licen | gnu free documentation licen[cs]e
gpl-3.0        | general public licen | (?:gnu )?general public licen[cs]e ${v}3(?: 0)?
gpl-2.0        | general public licen | (?:gnu )?general public licen[cs]e ${v}2(?: 0)?
gpl-1.0        | general public licen | (?:gnu )?general public licen[cs]e ${v}1(?: 0)?
gpl            | gnu general public licen | gnu general public licen[cs]e
agpl-3.0       | ~agpl | agpl ?v?3(?: 0)?(?: only| or later)?
lgpl-3.0       | ~lgpl | lgpl ?v?3(?: 0)?(?: only| or later)?
lgpl-2.1       | ~lgpl | lgpl ?v?2 1(?: only| or later)?
gpl-3.0        | ~gpl | gpl ?v?3(?: 0)?(?: only| or later)?
gpl-2.0        | ~gpl | gpl ?v?2(?: 0)?(?: only| or later)?
gpl            | gnu gpl | gnu gpl
apache-2.0     | ~apache | apache (?:software )?licen[cs]e ${v}2(?: 0)?
apache-1.1     | ~apache | apache (?:software )?licen[cs]e ${v}1 1
apache-1.0     | ~apache | apache (?:software )?licen[cs]e ${v}1 0
apache-2.0     | ~apache | apache ${v}2(?: 0)? licen[cs]ed?
apache         | ~apache | apache (?:software )?licen[cs]e
mit-0          | mit no attribution | mit no attribution(?: licen[cs]e)?
mit            | mit licen | (?:the )?mit licen[cs]ed?
mit            | expat licen | expat licen[cs]e
x11            | x11 licen | x11 licen[cs]e
bsd-4-clause   | ~bsd | (?:original|old|4 clause) bsd licen[cs]e
bsd-3-clause   | ~bsd | (?:modified|new|revised|3 clause) bsd licen[cs]e
bsd-2-clause   | ~bsd | (?:simplified|freebsd|2 clause) bsd licen[cs]e
0bsd           | ~bsd | (?:zero clause|0 clause) bsd licen[cs]e
bsd-4-clause   | bsd 4 clause | bsd 4 clause(?: licen[cs]e)?
bsd-3-clause   | bsd 3 clause | bsd 3 clause(?: licen[cs]e)?
bsd-2-clause   | bsd 2 clause | bsd 2 clause(?: licen[cs]e)?
bsd            | bsd licen | bsd licen[cs]ed?
isc            | isc licen | isc licen[cs]e
mpl-2.0        | mozilla public licen | mozilla public licen[cs]e ${v}2(?: 0)?
mpl-1.1        | mozilla public licen | mozilla public licen[cs]e ${v}1 1
mpl            | mozilla public licen | mozilla public licen[cs]e
epl-2.0        | eclipse public licen | eclipse public licen[cs]e ${v}2(?: 0)?
epl-1.0        | eclipse public licen | eclipse public licen[cs]e ${v}1(?: 0)?
epl            | eclipse public licen | eclipse public licen[cs]e
eupl-1.2       | european union public licen | european union public licen[cs]e ${v}1 2
eupl           | european union public licen | european union public licen[cs]e
cddl           | common development and distribution licen | common development and distribution licen[cs]e
cpl-1.0        | common public licen | common public licen[cs]e
bsl-1.0        | boost software licen | boost software licen[cs]e
busl-1.1       | business source licen | business source licen[cs]e
sspl-1.0       | server side public licen | server side public licen[cs]e
elastic-2.0    | elastic licen | elastic licen[cs]e(?: 2 0)?
artistic-2.0   | artistic licen | artistic licen[cs]e ${v}2(?: 0)?
artistic       | artistic licen | artistic licen[cs]e
zlib           | ~zlib | zlib(?: libpng)? licen[cs]e
ofl-1.1        | open font licen | (?:sil )?open font licen[cs]e
unlicense      | the unlicense | the unlicense
ms-pl          | microsoft public licen | microsoft public licen[cs]e
ms-rl          | microsoft reciprocal licen | microsoft reciprocal licen[cs]e
odbl-1.0       | open database licen | open database licen[cs]e
odc-by-1.0     | open data commons attribution licen | open data commons attribution licen[cs]e
pddl-1.0       | public domain dedication and licen | public domain dedication and licen[cs]e
openrail       | ~openrail | (?:[^ ]+ )?openrail(?: m| s)?(?: licen[cs]e)?
llama          | community license agreement | llama (?:[0-9] )*community license agreement
ogl-3.0        | open government licen | open government licen[cs]e ${v}3(?: 0)?
ogl            | open government licen | open government licen[cs]e
cecill-2.1     | ~cecill | cecill(?: free software)?(?: licen[cs]e)?(?: agreement)? ${v}2 1
cecill         | ~cecill | cecill(?: [bc])?(?: licen[cs]e)?
ecl-2.0        | educational community licen | educational community licen[cs]e
afl-3.0        | academic free licen | academic free licen[cs]e
osl-3.0        | open software licen | open software licen[cs]e
cc0-1.0        | creative commons zero | creative commons zero(?: ${v}1 0)?(?: universal)?
cc0-1.0        | ~cc0 | cc0(?: 1 0)?(?: universal)?
cc-by-nc-nd    | creative commons attribution non | creative commons attribution non ?commercial no ?deriv(?:ative)?s?(?: works)?
cc-by-nc-sa    | creative commons attribution non | creative commons attribution non ?commercial share ?alike
cc-by-nc       | creative commons attribution non | creative commons attribution non ?commercial
cc-by-nd       | creative commons attribution no | creative commons attribution no ?deriv(?:ative)?s?(?: works)?
cc-by-sa       | creative commons attribution share | creative commons attribution share ?alike
cc-by          | creative commons attribution | creative commons attribution
creative-commons | creative commons licen | creative commons licen[cs]e
public-domain  | public domain | (?:in|into|to) the public domain
"""

#: Creative Commons licences as they are mostly abbreviated: conditions and versions.
CC_TERMS = ("by nc nd", "by nc sa", "by nc", "by nd", "by sa", "by")
CC_VERSIONS = ("4 0", "3 0", "2 5", "2 0", "1 0")

#: Standard short identifiers that follow the tag ``SPDX-License-Identifier``.
IDENTIFIERS = """
0BSD AAL AFL-3.0 AGPL-3.0-only AGPL-3.0-or-later AGPL-3.0 Apache-1.0 Apache-1.1 Apache-2.0 APSL-2.0 Artistic-1.0
Artistic-2.0 BlueOak-1.0.0 BSD-1-Clause BSD-2-Clause-Patent BSD-2-Clause BSD-3-Clause-Clear BSD-3-Clause BSD-4-Clause
BSL-1.0 BUSL-1.1 CAL-1.0 CC-BY-4.0 CC-BY-SA-4.0 CC-BY-NC-4.0 CC0-1.0 CDDL-1.0 CDDL-1.1 CECILL-2.1 CPAL-1.0 CPL-1.0
ECL-2.0 EFL-2.0 Elastic-2.0 EPL-1.0 EPL-2.0 EUPL-1.1 EUPL-1.2 FTL GFDL-1.3-only GFDL-1.3-or-later GPL-1.0-only
GPL-1.0-or-later GPL-2.0-only GPL-2.0-or-later GPL-2.0 GPL-3.0-only GPL-3.0-or-later GPL-3.0 HPND ICU IJG IPL-1.0 ISC
JSON LGPL-2.0-only LGPL-2.0-or-later LGPL-2.1-only LGPL-2.1-or-later LGPL-2.1 LGPL-3.0-only LGPL-3.0-or-later LGPL-3.0
Libpng LPPL-1.3c MirOS MIT-0 MIT MPL-1.0 MPL-1.1 MPL-2.0 MS-PL MS-RL MulanPSL-2.0 NCSA NTP ODbL-1.0 OFL-1.1 OpenSSL
OSL-3.0 PDDL-1.0 PHP-3.01 PostgreSQL PSF-2.0 Python-2.0 QPL-1.0 Ruby SISSL Sleepycat SSPL-1.0 Unicode-3.0 Unlicense
UPL-1.0 Vim W3C WTFPL X11 Zlib ZPL-2.1
"""


def _listed(table: str, certainty: float) -> list[Signature]:
    found = []
    for line in table.strip().splitlines():
        label, keyword, pattern = (part.strip() for part in line.split(" | ", 2))
        found.append(Signature(label, keyword.replace("~", " "),
                               pattern.replace("${v}", VERSION), certainty))
    return found


def _tagged() -> list[Signature]:
    tag = "spdx license identifier"
    return [Signature(name.lower(), tag, f"{tag} {name.lower().replace('-', ' ').replace('.', ' ')}", 1.0)
            for name in IDENTIFIERS.split()]


def _creative_commons() -> list[Signature]:
    found = []
    for terms in CC_TERMS:
        label = f"cc {terms}".replace(" ", "-")
        found += [Signature(f"{label}-{v.replace(' ', '.')}", f" cc {terms} ", f"cc {terms} {v}", 0.9)
                  for v in CC_VERSIONS]
        found.append(Signature(label, f" cc {terms} ", f"cc {terms}", 0.8))
    return found


#: All signatures in order of priority.
SIGNATURES = tuple(_tagged() + _listed(SENTENCES, 1.0) + _creative_commons() + _listed(NAMES, 0.8))

#: Short strings of which each key phrase holds at least one; a text without any of them is not searched.
ROOTS = (" licen", " cc", " bsd ", "gpl ", "copyright", "creative", "public domain", "rights reserved", "hereby granted",
         "openrail", "cecill", "be held liable", "neither the name", "all advertising", "redistributions of source",
         "copy modify", " apache", " zlib", "x consortium", "software foundation", "unencumbered", "fuck you want", "a beer in return",
         "california be liable", "may be reproduced", "confidential and", "mozilla org", "mit no attribution",
         "the unlicense")
