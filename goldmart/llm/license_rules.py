"""Signature rules of software and content licences.

Patterns are matched against a text's words in lower case with one blank
between them, so ``GPL-3.0`` reads ``gpl 3 0``. They stand under a keyword that
every match contains. Kinds, surest first: ``text`` is wording of the licence
or of its notice, ``version`` names one version, ``name`` only the licence.
"""

from __future__ import annotations

from collections.abc import Iterator

KINDS = ("text", "version", "name")

#: Phrases whose places are counted, whatever other rules find there.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Keyword, then one rule a line: label, kind, pattern.
RULES = {
    "permission": """
        mit text permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation
        mit text the above copyright notice and this permission notice shall be included in all copies or substantial portions
        isc text permission to use copy modify and (?:or )?distribute this software for any purpose with or without fee is hereby granted
        0bsd text permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted the software
        hpnd text permission to use copy modify and distribute this software and its documentation for any purpose (?:and )?without fee
        bsl-1.0 text permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation
        ofl-1.1 text permission is hereby granted free of charge to any person obtaining a copy of the font software
        curl text permission to use copy modify and distribute this software for any purpose with or without fee is hereby granted provided
        unicode text permission is hereby granted free of charge to any person obtaining a copy of the unicode data files
        ntp text permission to use copy modify and distribute this software and its documentation for any purpose with or without fee
        all-permissive text copying and distribution of this file with or without modification are permitted in any medium without royalty
    """,
    "redistribution": """
        bsd text redistribution and use in source and binary forms with or without modification are permitted provided that
        bsd text redistributions of source code must retain the above copyright notice this list of conditions
        bsd-2-clause text redistributions in binary form must reproduce the above copyright notice this list of conditions
        apache-1.1 text the end user documentation included with the redistribution if any must include the following acknowledgment
    """,
    "contributors": """
        bsd-3-clause text neither the name of (?:\\S+ ){1,12}nor the names of (?:its|any) (?:\\S+ ){0,2}contributors may be used to endorse or promote
        ncsa text neither the names of (?:\\S+ ){1,20}nor the names of its contributors may be used to endorse
        epl text this program and the accompanying materials are made available by its contributors under
    """,
    "advertising": """
        bsd-4-clause text all advertising materials mentioning features or use of this software must display
        x11 text shall not be used in advertising or otherwise to promote the sale
    """,
    "free software foundation": """
        gpl text you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation
        lgpl text under the terms of the gnu (?:lesser|library) general public license as published by the free software foundation
        agpl text under the terms of the gnu affero general public license as published by the free software foundation
        gfdl text under the terms of the gnu free documentation license (?:\\S+ ){0,8}published by the free software foundation
    """,
    "gnu": """
        gpl name gnu general public licen[cs]e
        gpl name gnu public licen[cs]e
        gpl name gnu gpl
        lgpl name gnu (?:lesser|library) general public licen[cs]e
        lgpl name gnu lgpl
        agpl name gnu affero general public licen[cs]e
        agpl name gnu agpl
        gfdl name gnu free documentation licen[cs]e
        gfdl name gnu fdl
    """,
    "apache": """
        apache name apache (?:software )?licen[cs]e
        apache-1.0 version apache (?:software )?licen[cs]e (?:version |v ?)?1 0
        apache-1.1 version apache (?:software )?licen[cs]e (?:version |v ?)?1 1
        apache-2.0 version apache (?:software )?licen[cs]e (?:version |v ?)?2(?: 0)?
        apache-2.0 version apache 2 0 licen[cs]e
        apache-2.0 version licen[cs]e identifier apache 2 0
        apache-2.0 text licensed under the apache license version 2 0 the license you may not use this file except in compliance
        apache-2.0 text http www apache org licenses license 2 0
    """,
    "no attribution": """
        mit-0 version mit no attribution
    """,
    "bsd": """
        bsd name bsd (?:style )?licen[cs]e
        bsd name berkeley software distribution bsd
        0bsd version 0bsd
        0bsd version zero clause bsd
        bsd-2-clause version bsd 2 clause
        bsd-2-clause version (?:2|two) clause bsd
        bsd-2-clause version (?:simplified|freebsd) bsd
        bsd-3-clause version bsd 3 clause
        bsd-3-clause version (?:3|three) clause bsd
        bsd-3-clause version (?:new|modified|revised) bsd
        bsd-4-clause version bsd 4 clause
        bsd-4-clause version (?:4|four) clause bsd
        bsd-4-clause version original bsd
    """,
    "mozilla": """
        mpl name mozilla public licen[cs]e
        mpl-1.0 version mozilla public licen[cs]e (?:version |v ?)?1 0
        mpl-1.1 version mozilla public licen[cs]e (?:version |v ?)?1 1
        mpl-2.0 version mozilla public licen[cs]e (?:version |v ?)?2(?: 0)?
        mpl-2.0 text this source code form is subject to the terms of the mozilla public license v 2 0
        mpl-1.1 text the contents of this file are subject to the mozilla public license version 1 1
    """,
    "eclipse": """
        epl name eclipse public licen[cs]e
        epl-1.0 version eclipse public licen[cs]e (?:version |v ?)?1 0
        epl-2.0 version eclipse public licen[cs]e (?:version |v ?)?2 0
        edl-1.0 version eclipse distribution licen[cs]e
        epl text are made available under the terms of the eclipse public license
    """,
    "creative commons": """
        cc name creative commons licen[cs]e
        cc-by name creative commons attribution
        cc-by-sa name creative commons attribution share ?alike
        cc-by-nc name creative commons attribution non ?commercial
        cc-by-nd name creative commons attribution no ?deriv(?:ative)?s
        cc0-1.0 version creative commons (?:zero|cc0|public domain dedication)
        cc-pddc version creative commons public domain mark
    """,
    "creativecommons": """
        cc-by text creativecommons org licenses by
        cc-by-sa text creativecommons org licenses by sa
        cc-by-nc text creativecommons org licenses by nc
        cc-by-nd text creativecommons org licenses by nd
        cc-by-nc-sa text creativecommons org licenses by nc sa
        cc-by-nc-nd text creativecommons org licenses by nc nd
        cc0-1.0 text creativecommons org publicdomain zero
    """,
    "public domain": """
        unlicense text this is free and unencumbered software released into the public domain
        public-domain text (?:hereby )?(?:placed|released|dedicated|put) (?:in|into|to) the public domain
        public-domain name this (?:file|work|software|code|document|image) is in the public domain
        pddl-1.0 version public domain dedication and licen[cs]e
    """,
    "open data": """
        odbl-1.0 version open data commons open database licen[cs]e
        odc-by-1.0 version open data commons attribution licen[cs]e
    """,
    "licen": """
        afl name academic free licen[cs]e
        apsl name apple public source licen[cs]e
        artistic name artistic licen[cs]e
        artistic-1.0 version artistic licen[cs]e (?:version |v ?)?1 0
        artistic-2.0 version artistic licen[cs]e (?:version |v ?)?2 0
        beerware text the beer ware license
        bsl-1.0 name boost software licen[cs]e
        busl-1.1 name business source licen[cs]e
        cddl name common development and distribution licen[cs]e
        cddl-1.0 version common development and distribution licen[cs]e (?:cddl )?(?:version |v ?)?1 0
        cecill name cecill (?:\\S+ )?licen[cs]e
        cpal-1.0 name common public attribution licen[cs]e
        cpl-1.0 name common public licen[cs]e
        ecl-2.0 name educational community licen[cs]e
        efl-2.0 name eiffel forum licen[cs]e
        elastic-2.0 name elastic licen[cs]e
        eupl name european union public licen[cs]e
        eupl-1.2 version european union public licen[cs]e (?:\\S+ )?(?:version |v ?)?1 2
        ftl name freetype (?:project )?licen[cs]e
        ibm-pl-1.0 name ibm public licen[cs]e
        intel name intel open source licen[cs]e
        isc name isc licen[cs]e
        mit name mit licen[cs]e
        mit name licen[cs]ed under (?:the )?mit
        mit version licen[cs]e identifier mit
        x11 name (?:mit x11|x11 mit|x11) licen[cs]e
        lppl name latex project public licen[cs]e
        lppl text under the conditions of the latex project public license
        ms-pl name microsoft public licen[cs]e
        ms-rl name microsoft reciprocal licen[cs]e
        ncsa name university of illinois ncsa open source licen[cs]e
        npl name netscape public licen[cs]e
        odbl-1.0 name open database licen[cs]e
        ofl-1.1 name sil open font licen[cs]e
        openssl name openssl licen[cs]e
        osl-3.0 name open software licen[cs]e
        php name php licen[cs]e
        php-3.01 version php licen[cs]e (?:version |v ?)?3 01
        postgresql name postgresql licen[cs]e
        psf-2.0 name python software foundation licen[cs]e
        python name python licen[cs]e
        qpl-1.0 name q public licen[cs]e
        ruby name ruby (?:s )?licen[cs]e
        sspl-1.0 name server side public licen[cs]e
        sleepycat name sleepycat licen[cs]e
        upl-1.0 name universal permissive licen[cs]e
        vim name vim licen[cs]e
        w3c name w3c (?:software )?(?:notice and )?licen[cs]e
        wtfpl name do what the fuck you want to public licen[cs]e
        zlib name zlib (?:libpng )?licen[cs]e
        zpl name zope public licen[cs]e
        proprietary text this (?:software|file|document) is (?:confidential and )?proprietary (?:\\S+ ){0,6}licen[cs]e agreement
    """,
    "software": """
        zlib text this software is provided as is without any express or implied warranty in no event will the authors be held liable
        zlib text the origin of this software must not be misrepresented you must not claim that you wrote the original software
        openssl text this product includes software developed by the openssl project
        ijg text this software is based in part on the work of the independent jpeg group
        json text the software shall be used for good not evil
    """,
}

#: Families with numbered versions: label, names, versions.
_GNU = (
    ("gpl", "(?:gnu )?(?:general public licen[cs]e|gpl)", ("1.0", "2.0", "3.0")),
    ("lgpl", "(?:gnu )?(?:(?:lesser|library) general public licen[cs]e|lgpl)", ("2.0", "2.1", "3.0")),
    ("agpl", "(?:gnu )?(?:affero general public licen[cs]e|agpl)", ("1.0", "3.0")),
    ("gfdl", "(?:gnu )?(?:free documentation licen[cs]e|gfdl)", ("1.1", "1.2", "1.3")),
)
_CC_TERMS = {"nc": "non ?commercial", "nd": "no ?deriv(?:ative)?s", "sa": "share ?alike"}
_CC_KINDS = ((), ("sa",), ("nc",), ("nd",), ("nc", "sa"), ("nc", "nd"))
_CC_VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")


def versioned_rules() -> Iterator[tuple[str, str, str, str]]:
    """``(keyword, label, kind, pattern)`` for every version of the families above."""
    for label, names, versions in _GNU:
        for version in versions:
            number = version.replace(".0", "(?: 0)?").replace(".", " ")
            one = rf"{names} (?:as published by the free software foundation )?(?:either )?(?:version |v ?)?{number}"
            keyword = "documentation" if label == "gfdl" else "public"
            for word in (keyword, label):
                yield word, f"{label}-{version}", "version", one
                yield word, f"{label}-{version}-or-later", "version", rf"{one} (?:of the license )?or (?:at your option )?(?:any )?later"
        yield label, label, "version", rf"{label} ?v ?\d"
    for terms in _CC_KINDS:
        label, short = "-".join(("cc-by", *terms)), " ".join(("cc by", *terms))
        if terms:
            yield "cc by", label, "name", short
        for version in _CC_VERSIONS:
            number = version.replace(".", " ")
            yield "cc by", f"{label}-{version}", "version", f"{short} {number}"
            long = " ".join(("attribution", *map(_CC_TERMS.get, terms)))
            yield "attribution", f"{label}-{version}", "version", f"{long} {number}(?: international| generic| unported)?"


def all_rules() -> dict[str, list[tuple[str, str, str]]]:
    """``(label, kind, pattern)`` of every rule by keyword, in order of the kinds."""
    found: dict[str, list[tuple[str, str, str]]] = {}
    for keyword, table in RULES.items():
        found[keyword] = [tuple(line.split(None, 2)) for line in table.strip().splitlines()]
    for keyword, *rule in versioned_rules():
        found.setdefault(keyword, []).append(tuple(rule))
    return {keyword: sorted(rules, key=lambda r: KINDS.index(r[1])) for keyword, rules in found.items()}
