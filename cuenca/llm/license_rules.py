"""Recognise licences by the sequence of known sentences that a text holds.

Every sentence is normalised and looked up among known licence sentences, which gives a
sequence of sentence identifiers. Ordered rules then name the licence that a run of
identifiers stands for; each rule consumes the identifiers it matches.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Sentence identifiers and what a normalised sentence must hold: lower case, single blanks,
# no quotes or comment signs. A version found there belongs to the identifier; names may lack one.
_BY_NAME = r"\b(?:licensed|released|distributed|available) under (?:a |the )?(?:terms of the )?"
_VERSION = r"(?:,? ?(?:version |v)?(?P<version>\d(?:\.\d)?))?"
_LATER = r"(?P<later>,? or \(?(?:at your option\)? )?(?:any )?later)?"
_FREE = r"is free software[:;,] you can redistribute it and/or modify it under the terms of the gnu "
_CC = _BY_NAME + r"(?:creative commons|cc)[ -](?:by|attribution)"
_NC, _SA, _ND = r"[ -](?:nc|non-?commercial)", r"[ -](?:sa|share[ -]?alike)", r"[ -](?:nd|no-?deriv(?:ative)?s?)"
# No further condition follows, so "by" is not taken for "by-sa".
_CC_END = rf"(?![a-z]|{_NC}|{_SA}|{_ND})(?: license)?" + _VERSION
_TAG = r"\bspdx-license-identifier: "
SENTENCES = {
    "mit-grant": r"permission is hereby granted,? free of charge,? to any person obtaining a copy",
    "mit-notice": r"the above copyright notice and this permission notice shall be included in all",
    "mit-name": _BY_NAME + r"mit\b(?: license)?",
    "mit-title": r"^(?:the )?mit license(?: \(mit\))?\.?$",
    "isc-grant": r"permission to use, copy, modify, and(?:/or)? distribute this software for any purpose with or without fee is hereby granted",
    "as-is": r"the (?:software|work) is provided as is",
    "bsd-grant": r"redistribution and use in source and binary forms,? with or without modification,? are permitted",
    "bsd-source": r"redistributions of source code must retain the above copyright",
    "bsd-binary": r"redistributions in binary form must reproduce the above copyright",
    "bsd-endorse": r"neither the name of .+ may be used to endorse or promote products",
    "bsd-disclaimer": r"this software is provided by .+ as is and any express or implied warranties",
    "bsd-2-name": _BY_NAME + r"bsd 2-clause|" + _BY_NAME + "simplified bsd",
    "bsd-3-name": _BY_NAME + r"bsd 3-clause|" + _BY_NAME + "(?:new|modified) bsd",
    "apache-name": _BY_NAME + "apache(?: software)? license" + _VERSION,
    "apache-terms": r"you may not use this file except in compliance with the license",
    "gpl-free": _FREE + "general public license",
    "lgpl-free": _FREE + "(?:lesser|library) general public license",
    "agpl-free": _FREE + "affero general public license",
    "gnu-version": r"\bversion (?P<version>\d(?:\.\d)?) of the license" + _LATER,
    "gpl-name": _BY_NAME + "gnu general public license" + _VERSION + _LATER,
    "lgpl-name": _BY_NAME + "gnu (?:lesser|library) general public license" + _VERSION + _LATER,
    "agpl-name": _BY_NAME + "gnu affero general public license" + _VERSION + _LATER,
    "mpl-name": rf"(?:subject to the terms of the |{_BY_NAME})mozilla public license" + _VERSION,
    "cc-by-name": _CC + _CC_END,
    "cc-by-sa-name": _CC + _SA + _CC_END,
    "cc-by-nc-name": _CC + _NC + _CC_END,
    "cc-by-nd-name": _CC + _ND + _CC_END,
    "cc-by-nc-sa-name": _CC + _NC + _SA + _CC_END,
    "cc-by-nc-nd-name": _CC + _NC + _ND + _CC_END,
    "unlicense": r"this is free and unencumbered software released into the public domain",
    "zlib-grant": r"permission is granted to anyone to use this software for any purpose, including commercial applications",
    "eupl-name": _BY_NAME + "european union public licen[cs]e" + _VERSION,
    "epl-name": _BY_NAME + "eclipse public license" + _VERSION,
    "boost-name": _BY_NAME + "boost software license" + _VERSION,
    "mit-tag": _TAG + r"mit\b",
    "isc-tag": _TAG + r"isc\b",
    "bsd-2-tag": _TAG + r"bsd-2-clause\b",
    "bsd-3-tag": _TAG + r"bsd-3-clause\b",
    "apache-tag": _TAG + r"apache-(?P<version>\d\.\d)",
    "mpl-tag": _TAG + r"mpl-(?P<version>\d\.\d)",
    "gpl-tag": _TAG + r"gpl-(?P<version>\d\.\d)(?P<later>\+|-or-later)?",
    "lgpl-tag": _TAG + r"lgpl-(?P<version>\d\.\d)(?P<later>\+|-or-later)?",
    "agpl-tag": _TAG + r"agpl-(?P<version>\d\.\d)(?P<later>\+|-or-later)?",
    "copyright": r"\bcopyright (?:\(c\) |© )?\d{4}",
    "reserved": r"\ball rights reserved",
}

# Licences and the identifiers they consist of, tried from the top at every place of the
# sequence. A trailing ? marks an identifier that may be absent.
RULES = [
    ("MIT", ["mit-title", "mit-grant?", "mit-notice?", "as-is?"]),
    ("MIT", ["mit-grant", "mit-notice?", "as-is?"]),
    ("ISC", ["isc-grant", "as-is?"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse", "bsd-disclaimer?"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-disclaimer?"]),
    ("Apache", ["apache-name", "apache-terms?"]),
    ("GPL", ["gpl-free", "gnu-version?"]),
    ("LGPL", ["lgpl-free", "gnu-version?"]),
    ("AGPL", ["agpl-free", "gnu-version?"]),
    ("GPL", ["gpl-name", "gnu-version?"]),
    ("LGPL", ["lgpl-name", "gnu-version?"]),
    ("AGPL", ["agpl-name", "gnu-version?"]),
    ("MPL", ["mpl-name"]),
    ("CC-BY", ["cc-by-name"]),
    ("CC-BY-SA", ["cc-by-sa-name"]),
    ("CC-BY-NC", ["cc-by-nc-name"]),
    ("CC-BY-ND", ["cc-by-nd-name"]),
    ("CC-BY-NC-SA", ["cc-by-nc-sa-name"]),
    ("CC-BY-NC-ND", ["cc-by-nc-nd-name"]),
    ("MIT", ["mit-name"]),
    ("BSD-2-Clause", ["bsd-2-name"]),
    ("BSD-3-Clause", ["bsd-3-name"]),
    ("Unlicense", ["unlicense"]),
    ("Zlib", ["zlib-grant"]),
    ("EUPL", ["eupl-name"]),
    ("EPL", ["epl-name"]),
    ("BSL", ["boost-name"]),
    ("MIT", ["mit-tag"]),
    ("ISC", ["isc-tag"]),
    ("BSD-2-Clause", ["bsd-2-tag"]),
    ("BSD-3-Clause", ["bsd-3-tag"]),
    ("Apache", ["apache-tag"]),
    ("MPL", ["mpl-tag"]),
    ("GPL", ["gpl-tag"]),
    ("LGPL", ["lgpl-tag"]),
    ("AGPL", ["agpl-tag"]),
]

# Texts without any of these hold no sentence of the table.
_HINTS = ("licen", "copyright", "permission", "redistribut", "unencumbered", "reserved", "provided", "bsd", "commons")
_CC_HINT = re.compile(r"cc\b")
_SENTENCES = {name: re.compile(pattern) for name, pattern in SENTENCES.items()}
_RULED = {part.rstrip("?") for _, rule in RULES for part in rule}
_NOISE = re.compile(r"[\"'`“”‘’*#/]+(?=\s|$)|(?:^|(?<=\s))[\"'`“”‘’*#/]+")
# A sentence ends at a full stop before white space, or at an empty line.
_END = re.compile(r"(?<=[.!?])\s+|\n\s*\n")


def normalise(sentence: str) -> str:
    """Lower case, without comment signs and quotes at words' ends, white space as single blanks."""
    return " ".join(_NOISE.sub(" ", sentence.lower()).split())


def sentence_ids(text: str) -> list[tuple[str, str]]:
    """Identifier and version (or an empty text) of every known licence sentence, in order."""
    found = []
    for sentence in _END.split(text):
        plain = normalise(sentence)
        known = [(m.start(), name, m.groupdict()) for name, p in _SENTENCES.items() if (m := p.search(plain))]
        for _, name, groups in sorted(known, key=lambda k: k[0]):
            found.append((name, (groups.get("version") or "") + (" or later" if groups.get("later") else "")))
    return found


def match_rules(sequence: list[tuple[str, str]]) -> list[str]:
    """Licences that the identifiers stand for, in order, each once; a version follows its name.

    A name without a version adds nothing to the same name with one.
    """
    sequence = [s for s in sequence if s[0] in _RULED]
    names: list[tuple[str, str]] = []
    at = 0
    while at < len(sequence):
        for name, rule in RULES:
            end = at
            for part in rule:
                if end < len(sequence) and sequence[end][0] == part.rstrip("?"):
                    end += 1
                elif not part.endswith("?"):
                    break
            else:
                names.append((name, max((v for _, v in sequence[at:end]), key=len)))
                at = end
                break
        else:
            at += 1
    versioned = {name for name, version in names if version}
    return list(dict.fromkeys(f"{n}-{v}" if v else n for n, v in names if v or n not in versioned))


def find_licenses(text: str | None) -> tuple[list[str], list[str]]:
    """Licences of a text and the identifiers of its known sentences."""
    low = (text or "").lower()
    if not any(hint in low for hint in _HINTS) and not _CC_HINT.search(low):
        return [], []
    sequence = sentence_ids(text)
    return match_rules(sequence), [name for name, _ in sequence]


def licenses_of(text: Column) -> Column:
    """Struct ``licenses, sentences`` of a text column, over whole texts.

    Both arrays are in order of appearance; ``licenses`` names each licence once. Null and
    empty texts, and texts without a known sentence, have two empty arrays. Sentences that
    no rule uses, such as a copyright line, appear in ``sentences`` alone.
    """

    @F.pandas_udf("licenses array<string>, sentences array<string>")
    def scan(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([find_licenses(t) for t in texts], columns=["licenses", "sentences"])

    return scan(text)
