"""Licence detection with ordered signature rules.

A text is reduced to its words. Keywords, searched all at once, tell which rules can match at all;
only their regular expressions run. Every rule has a priority: identifier tags, then links, then
full grants ("licensed under ..."), then titles, then plain mentions. A detection that lies inside
one of higher priority, or inside a longer one of the same, is dropped.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import accumulate, groupby

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketflow.session import table

#: Phrases whose places are always reported, with their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Licences by label: the pattern of the title, that of the short name, and the link, all as words.
LICENCES = {
    "agpl": (r"gnu affero general public licen[sc]e", r"agpl", r"gnu org licenses agpl"),
    "gpl": (r"gnu general public licen[sc]e", r"gpl", r"gnu org licenses gpl"),
    "lgpl": (r"gnu (?:lesser|library) general public licen[sc]e", r"lgpl", r"gnu org licenses lgpl"),
    "gfdl": (r"gnu free documentation licen[sc]e", r"gfdl", r"gnu org licenses fdl"),
    "apache": (r"apache (?:software )?licen[sc]e", r"apache", r"apache org licenses"),
    "mit": (r"(?:mit|expat) licen[sc]e", r"mit", r"opensource org licenses mit"),
    "bsd": (r"(?:(?:[0234] clause|new|modified|simplified) )?bsd (?:[0234] clause )?licen[sc]e", r"bsd", r"opensource org licenses bsd"),
    "isc": (r"isc licen[sc]e", r"isc", r"opensource org licenses isc"),
    "mpl": (r"mozilla public licen[sc]e", r"mpl", r"mozilla org mpl"),
    "epl": (r"eclipse public licen[sc]e", r"epl", r"eclipse org legal epl"),
    "eupl": (r"european union public licen[sc]e", r"eupl", r"joinup ec europa eu eupl"),
    "cddl": (r"common development and distribution licen[sc]e", r"cddl", r"opensource org licenses cddl"),
    "artistic": (r"artistic licen[sc]e", r"artistic", r"opensource org licenses artistic"),
    "zlib": (r"zlib(?: libpng)? licen[sc]e", r"zlib", r"opensource org licenses zlib"),
    "boost": (r"boost software licen[sc]e", r"bsl", r"boost org license"),
    "unlicense": (r"the unlicense", r"unlicense", r"unlicense org"),
    "wtfpl": (r"do what the fuck you want to public licen[sc]e", r"wtfpl", r"wtfpl net"),
    "psf": (r"python software foundation licen[sc]e", r"psf", r"docs python org license"),
    "postgresql": (r"postgresql licen[sc]e", r"postgresql", r"opensource org licenses postgresql"),
    "openssl": (r"openssl licen[sc]e", r"openssl", r"openssl org source license"),
    "ofl": (r"(?:sil )?open font licen[sc]e", r"ofl", r"scripts sil org ofl"),
    "ms-pl": (r"microsoft public licen[sc]e", r"ms pl", r"opensource org licenses ms pl"),
    "ms-rl": (r"microsoft reciprocal licen[sc]e", r"ms rl", r"opensource org licenses ms rl"),
    "odbl": (r"open (?:data commons open )?database licen[sc]e", r"odbl", r"opendatacommons org licenses odbl"),
    "odc-by": (r"open data commons attribution licen[sc]e", r"odc by", r"opendatacommons org licenses by"),
    "pddl": (r"public domain dedication and licen[sc]e", r"pddl", r"opendatacommons org licenses pddl"),
    "cc0": (r"creative commons zero", r"cc0", r"creativecommons org publicdomain zero"),
    "cc-by": (r"creative commons attribution", r"cc by", r"creativecommons org licenses by"),
    "cc-by-sa": (r"creative commons attribution share ?alike", r"cc by sa", r"creativecommons org licenses by sa"),
    "cc-by-nd": (r"creative commons attribution no ?deriv(?:ative)?s?", r"cc by nd", r"creativecommons org licenses by nd"),
    "cc-by-nc": (r"creative commons attribution non ?commercial", r"cc by nc", r"creativecommons org licenses by nc"),
    "cc-by-nc-sa": (
        r"creative commons attribution non ?commercial share ?alike", r"cc by nc sa", r"creativecommons org licenses by nc sa",
    ),
    "cc-by-nc-nd": (
        r"creative commons attribution non ?commercial no ?deriv(?:ative)?s?", r"cc by nc nd", r"creativecommons org licenses by nc nd",
    ),
}

#: By label, beginnings of words that stand in every match of the title, whichever way it is spelled.
TITLE_KEYWORDS = {
    "agpl": "gnu affero",
    "gpl": "gnu general public",
    "lgpl": "gnu general public",
    "gfdl": "gnu free documentation",
    "apache": "apache licen",
    "mit": "licen",
    "bsd": "bsd licen",
    "isc": "isc licen",
    "mpl": "mozilla public",
    "epl": "eclipse public",
    "eupl": "european union public",
    "cddl": "common development distribution",
    "artistic": "artistic licen",
    "zlib": "zlib licen",
    "boost": "boost software",
    "unlicense": "unlicense",
    "wtfpl": "fuck public",
    "psf": "python software foundation",
    "postgresql": "postgresql licen",
    "openssl": "openssl licen",
    "ofl": "open font licen",
    "ms-pl": "microsoft public",
    "ms-rl": "microsoft reciprocal",
    "odbl": "open database licen",
    "odc-by": "open data commons attribution",
    "pddl": "public domain dedication",
    "cc0": "creative commons zero",
    "cc-by": "creative commons attribution",
    "cc-by-sa": "creative commons attribution share",
    "cc-by-nd": "creative commons attribution no",
    "cc-by-nc": "creative commons attribution non",
    "cc-by-nc-sa": "creative commons attribution non share",
    "cc-by-nc-nd": "creative commons attribution non no",
}

#: Identifiers that name a licence without a word beside them, by label, with the keywords of every match.
IDENTIFIERS = (
    ("agpl", r"agpl ?v?3(?: 0)?", "agpl"),
    ("gpl", r"gpl ?v?[123](?: 0)?", "gpl"),
    ("lgpl", r"lgpl ?v?(?:2(?: [01])?|3(?: 0)?)", "lgpl"),
    ("gfdl", r"gfdl ?v?1 [123]", "gfdl"),
    ("apache", r"apache 2 0", "apache 2 0"),
    ("bsd", r"bsd [0234] clause", "bsd clause"),
    ("bsd", r"[0234] clause bsd", "bsd clause"),
    ("mpl", r"mpl ?v?[12] [01]", "mpl"),
    ("epl", r"epl ?v?[12] 0", "epl"),
    ("eupl", r"eupl ?v?1 [012]", "eupl"),
    ("cddl", r"cddl ?v?1 [01]", "cddl"),
    ("artistic", r"artistic 2 0", "artistic 2 0"),
    ("boost", r"bsl 1 0", "bsl 1 0"),
    ("ofl", r"ofl ?v?1 [01]", "ofl"),
    ("cc0", r"cc0(?: 1 0)?", "cc0"),
    ("cc-by-sa", r"cc by sa", "cc by sa"),
    ("cc-by-nd", r"cc by nd", "cc by nd"),
    ("cc-by-nc", r"cc by nc", "cc by nc"),
    ("cc-by-nc-sa", r"cc by nc sa", "cc by nc sa"),
    ("cc-by-nc-nd", r"cc by nc nd", "cc by nc nd"),
)

#: Sentences from the licences and their notices that state a licence without its name, likewise.
NOTICES = (
    ("mit", r"permission is hereby granted free of charge to any person obtaining a copy", "permission hereby granted"),
    ("mit", r"the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software", "permission notice substantial"),
    ("boost", r"permission is hereby granted free of charge to any person or organization obtaining a copy", "permission hereby organization"),
    ("bsd", r"redistribution and use in source and binary forms with or without modification are permitted", "redistribution permitted"),
    ("bsd", r"redistributions of source code must retain the above copyright notice", "redistributions retain"),
    ("bsd", r"redistributions in binary form must reproduce the above copyright notice", "redistributions reproduce"),
    ("isc", r"permission to use copy modify and or distribute this software for any purpose with or without fee", "permission purpose fee"),
    ("apache", r"you may not use this file except in compliance with the license", "file except compliance"),
    ("apache", r"unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis", "unless applicable basis"),
    ("gpl", r"under the terms of the gnu general public licen[sc]e", "gnu general public"),
    ("gpl", r"this program is free software you can redistribute it and or modify it", "program free redistribute"),
    ("lgpl", r"this library is free software you can redistribute it and or modify it", "library free redistribute"),
    ("gfdl", r"permission is granted to copy distribute and or modify this document under the terms of the gnu free documentation licen[sc]e", "document gnu documentation"),
    ("mpl", r"this source code form is subject to the terms of the mozilla public licen[sc]e", "source subject mozilla"),
    ("mpl", r"if a copy of the mpl was not distributed with this file", "copy mpl distributed"),
    ("epl", r"this program and the accompanying materials are made available under the terms of the eclipse public licen[sc]e", "accompanying materials eclipse"),
    ("cddl", r"the contents of this file are subject to the terms of the common development and distribution licen[sc]e", "contents development distribution"),
    ("artistic", r"the intent of this document is to state the conditions under which a package may be copied", "intent conditions package"),
    ("zlib", r"the origin of this software must not be misrepresented", "origin misrepresented"),
    ("zlib", r"altered source versions must be plainly marked as such", "altered plainly marked"),
    ("unlicense", r"this is free and unencumbered software released into the public domain", "unencumbered public domain"),
    ("wtfpl", r"you just do what the fuck you want to", "just fuck want"),
    ("ofl", r"this font software is licensed under the sil open font licen[sc]e", "font sil open"),
    ("cc0", r"waived all copyright and related or neighboring rights", "waived copyright neighboring"),
    ("json", r"the software shall be used for good not evil", "shall good evil"),
    ("beerware", r"you can buy me a beer in return", "buy beer return"),
    ("public-domain", r"(?:dedicated|released|placed) (?:to|into|in) the public domain", "public domain"),
    ("proprietary", r"all rights reserved", "rights reserved"),
)

_VERSION = r"(?: (?:version |v)?[1-4](?: [0-9])?)?"
#: After a short name the version may be part of the word, as in GPLv3.
_SHORT_VERSION = r"(?: ?(?:version |v ?)?[1-4](?: [0-9])?)?"


@dataclass(frozen=True)
class Rule:
    """A signature: `pattern` over the words of a text, tried only if each of `keywords` begins a word of it."""

    label: str
    priority: int
    pattern: re.Pattern[bytes]
    keywords: tuple[str, ...]
    score: float


@cache
def rules() -> tuple[Rule, ...]:
    """All signatures, highest priority first: those made from every licence's names, identifiers and notices."""
    made = []

    def add(label: str, priority: int, pattern: str, keywords: str, score: float) -> None:
        code = re.compile(rf"(?<= )(?:{pattern})(?= )".encode())
        made.append(Rule(label, priority, code, tuple(keywords.split()), score))

    for label, (title, short, link) in LICENCES.items():
        full = TITLE_KEYWORDS[label]
        add(label, 6, rf"spdx license identifier {short}{_VERSION}(?: only| or later)?", f"spdx {short}", 1.0)
        add(label, 5, rf"(?:https? )?(?:www )?{link}{_VERSION}", link, 0.95)
        add(label, 4, rf"(?:licen[sc]ed|released|distributed|available) under (?:the |an? )?(?:terms of the )?{title}{_VERSION}", full, 0.95)
        add(label, 4, rf"licen[sc]ed under (?:the |an? )?{short}{_SHORT_VERSION}(?: licen[sc]e)?", f"licen {short}", 0.9)
        add(label, 3, rf"{title}{_VERSION}", full, 0.8)
        add(label, 2, rf"{short}{_SHORT_VERSION} licen[sc]e", f"licen {short}", 0.6)
        add(label, 2, rf"licen[sc]e(?: type| name| is)? {short}{_SHORT_VERSION}", f"licen {short}", 0.6)
    for label, identifier, keywords in IDENTIFIERS:
        add(label, 2, identifier, keywords, 0.6)
    for label, notice, keywords in NOTICES:
        weak = label == "proprietary"
        add(label, 1 if weak else 3, notice, keywords, 0.3 if weak else 0.9)
    return tuple(sorted(made, key=lambda r: -r.priority))


@cache
def _prefilter():
    """An automaton that finds the keywords of all rules at the beginnings of words."""
    import ahocorasick

    automaton = ahocorasick.Automaton()
    for word in {word for rule in rules() for word in rule.keywords}:
        automaton.add_word(f" {word}", word)
    automaton.make_automaton()
    return automaton


_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))


def _detect(words: bytes) -> list[tuple[int, int, Rule]]:
    """Detections in a text given as its words with one space around each, after suppression."""
    present = {word for _, word in _prefilter().iter(words.decode())}
    found: list[tuple[int, int, Rule]] = []
    for rule in rules():
        if present.issuperset(rule.keywords):
            found += [(m.start(), m.end(), rule) for m in rule.pattern.finditer(words)]
    kept: list[tuple[int, int, Rule]] = []
    for _, group in groupby(found, key=lambda x: x[2].priority):
        above = sorted((a, b) for a, b, _ in kept)
        starts, reach = [a for a, _ in above], list(accumulate((b for _, b in above), max))
        furthest = -1
        for start, end, rule in sorted(group, key=lambda x: (x[0], -x[1])):
            before = bisect_right(starts, start)
            if end > furthest and not (before and reach[before - 1] >= end):
                kept.append((start, end, rule))
                furthest = end
    return kept


def scan_text(text: str | None) -> dict:
    """Word count, places of the fixed phrases, and labels and score of all detections in a text."""
    split = (text or "").encode().translate(_WORD_BYTES).split()
    result = {
        "n_words": len(split), "n_base": 0, "first_word": None, "last_word": None,
        "base_labels": "", "labels": "", "score": 0.0, "detections": [],
    }
    words = b" " + b" ".join(split) + b" "
    places: list[int] = []
    base = set()
    for phrase, label in PHRASES.items():
        wanted, at = f" {phrase} ".encode(), -1
        while (at := words.find(wanted, at + 1)) >= 0:
            places.append(at)
            base.add(label)
    if places:
        first, last = min(places), max(places)
        start = words.count(b" ", 0, first)
        result |= {"first_word": start, "last_word": start + words.count(b" ", first, last)}
    found = _detect(words)
    labels = base | {r.label for _, _, r in found}
    scores = [r.score for _, _, r in found] + [0.6] * bool(places)
    return result | {
        "n_base": len(places), "base_labels": ",".join(sorted(base)), "labels": ",".join(sorted(labels)),
        "score": max(scores, default=0.0),
        "detections": [f"{r.label}:{words.count(b' ', 0, a - 1)}:{words.count(b' ', 0, b)}" for a, b, r in sorted(found, key=lambda x: x[:2])],
    }


def scan_licences(docs: DataFrame, text: str = "text", out: str = "licences") -> DataFrame:
    """Add what `scan_text` finds as a struct; detections are label:first word:end word.

    A null or empty text has no words and no labels. An existing column of the new name is replaced.
    """

    @F.pandas_udf(
        "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, "
        "score double, detections array<string>"
    )
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        columns = list(scan_text(None))
        for texts in batches:
            rows = pd.DataFrame([scan_text(t) for t in texts], columns=columns)
            yield rows.astype({"first_word": "Int64", "last_word": "Int64"})

    return docs.withColumn(out, scan(F.col(text)))


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences that every document names or states."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    return scan_licences(docs).select("doc_id", "licences.*")
