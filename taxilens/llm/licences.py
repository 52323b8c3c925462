"""Licence recognition by sentences and ordered rules.

A text is cut into sentences. Each is normalised and looked up among the known licence sentences,
which gives the text a sequence of identifiers. The rules, tried in order, name the licence whose
identifiers follow each other in that sequence; what a rule has matched is used up.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame

from taxilens.llm.rows import annotate

#: Known sentences in normal form: lower-case words and version numbers, one blank between them.
SENTENCES = {
    "licensed under the apache license version 2.0": "apache2-grant",
    "licensed under the apache license version 2.0 the license": "apache2-grant",
    "you may not use this file except in compliance with the license": "apache2-compliance",
    "you may obtain a copy of the license at http://www.apache.org/licenses/license-2.0": "apache2-copy",
    "released under the mit license": "mit-grant",
    "licensed under the mit license": "mit-grant",
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so subject to the following conditions": "mit-permission",
    "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software": "mit-notice",
    "licensed under the gnu general public license version 3": "gpl3-grant",
    "licensed under the gnu general public license version 2": "gpl2-grant",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met": "bsd-grant",
    "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer": "bsd-source",
    "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and or other materials provided with the distribution": "bsd-binary",
    "nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission": "bsd-endorse",
    "licensed under cc by-nc 4.0": "cc-by-nc-4-grant",
    "licensed under cc by-sa 4.0": "cc-by-sa-4-grant",
    "licensed under cc by 4.0": "cc-by-4-grant",
    "licensed under a creative commons attribution 4.0 international license": "cc-by-4-grant",
    "licensed under a creative commons attribution-sharealike 4.0 international license": "cc-by-sa-4-grant",
    "licensed under a creative commons attribution-noncommercial 4.0 international license": "cc-by-nc-4-grant",
    "this source code form is subject to the terms of the mozilla public license v": "mpl2-grant",
    "if a copy of the mpl was not distributed with this file you can obtain one at http://mozilla.org/mpl/2.0/": "mpl2-copy",
    "if a copy of the mpl was not distributed with this file you can obtain one at https://mozilla.org/mpl/2.0/": "mpl2-copy",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies": "isc-grant",
    "permission to use copy modify and distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies": "isc-grant",
    "to the extent possible under law the author s have dedicated all copyright and related and neighboring rights to this software to the public domain worldwide": "cc0-grant",
    "licensed under cc0 1.0": "cc0-grant",
    "licensed under cc0 1.0 universal": "cc0-grant",
    "all rights reserved": "reserved",
    "without even the implied warranty of merchantability or fitness for a particular purpose": "gnu-implied",
}

#: (licence, its sentence identifiers in order); longer rules stand before those they contain.
RULES = (
    ("Apache-2.0", ("apache2-grant", "apache2-compliance", "apache2-copy")),
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse")),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
    ("Apache-2.0", ("apache2-grant",)),
    ("MIT", ("mit-grant", "mit-permission", "mit-notice")),
    ("MIT", ("mit-permission", "mit-notice")),
    ("MIT", ("mit-grant", "mit-notice")),
    ("MIT", ("mit-grant",)),
    ("MIT", ("mit-notice",)),
    ("GPL-3.0-only", ("gpl3-grant",)),
    ("GPL-2.0-only", ("gpl2-grant",)),
    ("CC-BY-NC-4.0", ("cc-by-nc-4-grant",)),
    ("CC-BY-SA-4.0", ("cc-by-sa-4-grant",)),
    ("CC-BY-4.0", ("cc-by-4-grant",)),
    ("MPL-2.0", ("mpl2-grant", "mpl2-copy")),
    ("MPL-2.0", ("mpl2-grant",)),
    ("ISC", ("isc-grant",)),
    ("CC0-1.0", ("cc0-grant",)),
    ("proprietary", ("reserved",)),
)

#: The GNU licences: short name, full name, versions.
_GNU = (
    ("GPL", "gnu general public license", ("3", "2")),
    ("LGPL", "gnu lesser general public license", ("3", "2.1")),
    ("LGPL", "gnu library general public license", ("2",)),
    ("AGPL", "gnu affero general public license", ("3",)),
)


def _gnu_notices() -> tuple[dict[str, str], list[tuple[str, tuple[str, ...]]]]:
    """Sentences and rules of the GNU notices.

    Notices differ in where they have a comma, a colon or a semicolon. The last two end a sentence,
    so each notice is known in its parts and as a whole.
    """
    sentences, rules = {}, {}
    for short, full, versions in _GNU:
        terms = f"you can redistribute it and or modify it under the terms of the {full} as published by the free software foundation"
        sentences[f"see the {full} for more details"] = "gnu-details"
        for version in versions:
            name = f"{short}-{version if '.' in version else version + '.0'}"
            for kind, ends in (("or-later", [f"either version {version} of the license or at your option any later version"]), ("only", [f"version {version} of the license", f"version {version}"])):
                whole, part = f"{name}-{kind}", f"gnu-{version}-{kind}"
                for end in ends:
                    sentences[end] = part
                    for start in ("", "this program is free software ", "this library is free software "):
                        sentences[start + terms] = f"{short}-terms"
                        sentences[f"{start}{terms} {end}"] = whole
                for own in ((whole,), (f"{short}-terms", part)):
                    rules[own] = whole
    for thing in ("program", "library"):
        sentences[f"this {thing} is distributed in the hope that it will be useful but without any warranty"] = "gnu-warranty"
    tails = (("gnu-warranty", "gnu-implied", "gnu-details"), ("gnu-warranty", "gnu-implied"), ())
    return sentences, [(licence, own + tail) for tail in tails for own, licence in rules.items()]


_gnu_sentences, _gnu_rules = _gnu_notices()
SENTENCES |= _gnu_sentences
RULES = (*_gnu_rules, *RULES)

#: A line that names licences by their SPDX identifiers, and older identifiers for the same licences.
_NAME = r"\(*[A-Za-z0-9](?:[A-Za-z0-9.+-]*[A-Za-z0-9+])?\)*"
_SPDX = re.compile(rf"SPDX-License-Identifier:[ \t]*({_NAME}(?:[ \t]+(?:AND|OR|WITH)[ \t]+{_NAME})*)")
_OLDER = re.compile(r"((?:A|L)?GPL-\d\.\d)(\+?)")

_END = re.compile(r"[.!?;](?=\s|$)|:(?=\s)|\n\s*\n")
_MARKS = re.compile(r"""[,;()"'*#<>|=\s]+|:(?=\s)|//+(?=\s)|(?<=\s)-+(?=\s)|(?<=\band)/(?=or\b)""")

#: "This project is licensed ..." says the same as "Licensed ...".
_OPENING = re.compile(r"^(?:this|the) (?:[^ ]+ ){1,3}(?:is|are) (?=(?:licensed|released) under )")
#: Who must not be named in endorsements differs from one notice to the next, and "Inc." ends a sentence.
_HOLDER = re.compile(r"^(?:neither the name of .+? )?nor the names of (?:its|their|other|the) contributors ")

FOUND = "licences array<string>, sentences array<struct<id: string, start: bigint, end: bigint>>, unmatched array<string>"


def normal(sentence: str) -> str:
    """Lower-case words with single blanks between them, quotes, commas and comment marks dropped."""
    return " ".join(_MARKS.sub(" ", f" {sentence.lower()} ").split())


def known(sentence: str) -> str | None:
    """The identifier of a sentence in normal form, whatever work or holder it names."""
    own = _OPENING.sub("", sentence.rstrip("."))
    return SENTENCES.get(_HOLDER.sub("nor the names of its contributors ", own))


#: Longest sentence in normal form that is looked up; names may take some room.
_LONGEST = max(map(len, SENTENCES)) + 200


def licence_sentences(text: str) -> list[tuple[str, int, int]]:
    """(identifier, start, end) of every known sentence, in text order.

    A sentence may begin at any line start, since prose before it need not end with a full stop; the
    first such start counts. Lines are read from the last one back, until they are too long together.
    """
    found, at = [], 0
    for end in [*(m.start() for m in _END.finditer(text)), len(text)]:
        own, line_end, first = "", end, None
        while line_end >= at and len(own) <= _LONGEST:
            start = max(at, text.rfind("\n", at, line_end) + 1)
            if line := normal(text[start:line_end]):
                own = f"{line} {own}" if own else line
                if len(own) <= _LONGEST and (name := known(own)):
                    first = (name, start, end)
            line_end = start - 1
        if first:
            found.append(first)
        at = end + 1
    for line in _SPDX.finditer(text):
        # what follows WITH is an exception, not a licence
        for name in re.finditer(r"(?<!WITH)[ \t(]+([^\s()]+)", " " + re.sub(r"[ \t]+", " ", line[1])):
            if name[1] not in ("AND", "OR", "WITH"):
                older = _OLDER.fullmatch(name[1])
                own = f"{older[1]}-{'or-later' if older[2] else 'only'}" if older else name[1]
                found.append((f"spdx:{own}", line.start(), line.end()))
    return sorted(found, key=lambda x: x[1])


def match_rules(ids: list[str]) -> tuple[list[str], list[str]]:
    """Licences in text order, and the identifiers that no rule has used."""
    named = [(k, x.removeprefix("spdx:")) for k, x in enumerate(ids) if x.startswith("spdx:")]
    free = [None if x.startswith("spdx:") else x for x in ids]
    for licence, rule in RULES:
        k = 0
        while k + len(rule) <= len(free):
            if tuple(free[k : k + len(rule)]) == rule:
                named.append((k, licence))
                free[k : k + len(rule)] = [None] * len(rule)
            k += 1
    return list(dict.fromkeys(licence for _, licence in sorted(named))), [x for x in free if x]


def licences(docs: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """Per document: the licences its text states, the sentences that say so, and leftovers.

    Positions are code points, ends exclusive. A null or empty text states none; a licence stated
    several times is named once; repeated rows each get their result.
    """

    def scan(document: bytes | None) -> dict:
        sentences = licence_sentences((document or b"").decode("utf-8", "replace"))
        named, rest = match_rules([x for x, _, _ in sentences])
        return {"licences": named, "sentences": [{"id": x, "start": a, "end": b} for x, a, b in sentences], "unmatched": rest}

    return annotate(docs, text, lambda: scan, FOUND, keep)
