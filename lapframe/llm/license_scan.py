"""Find license notices with an ordered set of signature rules.

A text is read as lower-case words. Each rule is a pattern over words with a
keyword that every match contains; a rule runs only on texts that have its
keyword. Detections that lie inside one of higher priority are
suppressed: "gnu lesser general public license" is one detection, not also one of
the plain GPL name, and a full notice hides the names inside it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapframe.llm.common import text_of

#: Phrases that always count, wherever their words stand consecutively.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: label: (keyword that every match contains, the license's name, its short identifier), as patterns over lower-case words.
LICENSES = {
    "0bsd": ("bsd", r"(?:bsd zero clause|zero clause bsd)(?: license)?", r"0bsd"),
    "afl": ("academic", r"academic free license(?: v(?:ersion)? ?\d \d)?", r"afl \d \d"),
    "agpl": ("affero", r"(?:gnu )?affero general public license(?: v(?:ersion)? ?\d(?: \d)?)?", r"agpl \d(?: \d)?(?: only| or later)?"),
    "apache": ("apache", r"apache (?:software )?license(?: v(?:ersion)? ?\d(?: \d)?| \d \d)?", r"apache \d(?: \d)?"),
    "apsl": ("apple", r"apple public source license(?: \d \d)?", r"apsl \d \d"),
    "artistic": ("artistic", r"(?:perl |clarified )?artistic license(?: \d \d)?", r"artistic \d \d"),
    "beerware": ("beer", r"(?:the )?beer ware license(?: revision \d+)?", r"beerware"),
    "bsd": ("bsd", r"(?:(?:new|modified|revised|simplified|original) )?bsd(?: (?:[234]|two|three|four) clause)?(?: style)? license", r"bsd [234] clause"),
    "bsl": ("boost", r"boost software license(?: version \d \d| \d \d)?", r"bsl 1 0"),
    "busl": ("business", r"business source license(?: \d \d)?", r"busl 1 1"),
    "bzip2": ("bzip2", r"bzip2(?: and libbzip2)? license", r"bzip2 1 0 \d"),
    "cc-by": ("attribution", r"creative commons attribution(?: \d \d)?(?: international| unported| generic)?(?: license)?", r"cc by(?: \d \d)?"),
    "cc-by-nc": ("noncommercial", r"(?:creative commons )?attribution noncommercial(?: \d \d)?(?: international| unported)?(?: license)?", r"cc by nc(?: \d \d)?"),
    "cc-by-nc-nd": ("noncommercial", r"(?:creative commons )?attribution noncommercial no ?deriv(?:ative)?s(?: \d \d)?", r"cc by nc nd(?: \d \d)?"),
    "cc-by-nc-sa": ("noncommercial", r"(?:creative commons )?attribution noncommercial share ?alike(?: \d \d)?", r"cc by nc sa(?: \d \d)?"),
    "cc-by-nd": ("attribution", r"(?:creative commons )?attribution no ?deriv(?:ative)?s(?: \d \d)?", r"cc by nd(?: \d \d)?"),
    "cc-by-sa": ("attribution", r"(?:creative commons )?attribution share ?alike(?: \d \d)?(?: international| unported)?(?: license)?", r"cc by sa(?: \d \d)?"),
    "cc0": ("cc0", r"cc0(?: 1 0)?(?: universal)?(?: public domain dedication)?", r"cc0 1 0"),
    "cddl": ("distribution", r"common development and distribution license(?: \d \d)?", r"cddl \d \d"),
    "cecill": ("cecill", r"cecill(?: [bc])?(?: free software)? license(?: agreement)?", r"cecill \d \d"),
    "cpal": ("attribution", r"common public attribution license(?: version \d \d)?", r"cpal 1 0"),
    "cpl": ("common", r"common public license(?: version \d \d| \d \d)?", r"cpl 1 0"),
    "curl": ("curl", r"curl license", r"curl license"),
    "ecl": ("educational", r"educational community license(?: version \d \d)?", r"ecl \d \d"),
    "elastic": ("elastic", r"elastic license(?: \d(?: \d)?)?", r"elastic 2 0"),
    "epl": ("eclipse", r"eclipse public license(?: v(?:ersion)? ?\d \d| \d \d)?", r"epl \d \d"),
    "eupl": ("union", r"european union public licen[cs]e(?: v? ?\d \d)?", r"eupl \d \d"),
    "freetype": ("freetype", r"freetype (?:project )?license", r"ftl"),
    "gfdl": ("documentation", r"gnu free documentation license(?: version \d \d)?", r"gfdl \d \d"),
    "gpl": ("gnu", r"gnu (?:general public license|gpl)(?: v(?:ersion)? ?\d(?: \d)?)?(?: or (?:at your option )?(?:any )?later(?: version)?)?", r"gpl \d(?: \d)?(?: only| or later)?"),
    "hpnd": ("historical", r"historical permission notice and disclaimer", r"hpnd"),
    "icu": ("icu", r"icu license", r"icu"),
    "ijg": ("jpeg", r"independent jpeg group(?: s)?(?: software)? license", r"ijg"),
    "ipl": ("ibm", r"ibm public license(?: version \d \d)?", r"ipl 1 0"),
    "isc": ("isc", r"isc license", r"isc"),
    "lgpl": ("gnu", r"gnu (?:lesser|library) general public license(?: v(?:ersion)? ?\d(?: \d)?)?(?: or (?:any )?later(?: version)?)?", r"lgpl \d(?: \d)?(?: only| or later)?"),
    "libpng": ("libpng", r"libpng license(?: version \d)?", r"libpng(?: 2 0)?"),
    "lppl": ("latex", r"latex project public license(?: \d \d\w?)?", r"lppl \d \d\w?"),
    "mit": ("mit", r"(?:the )?mit(?: x11| expat)? license", r"mit(?: 0)?"),
    "mpl": ("mozilla", r"mozilla public license(?: v(?:ersion)? ?\d \d| \d \d)?", r"mpl \d \d"),
    "ms-pl": ("microsoft", r"microsoft public license", r"ms pl"),
    "ms-rl": ("microsoft", r"microsoft reciprocal license", r"ms rl"),
    "mulan": ("mulan", r"mulan (?:permissive software|psl) license(?: v\d)?", r"mulanpsl \d \d"),
    "ncsa": ("ncsa", r"(?:university of illinois )?ncsa open source license", r"ncsa"),
    "odbl": ("database", r"open (?:data commons open )?database license(?: v? ?\d \d)?", r"odbl 1 0"),
    "odc-by": ("commons", r"open data commons attribution license(?: v? ?\d \d)?", r"odc by 1 0"),
    "ofl": ("font", r"(?:sil )?open font license(?: version)?(?: \d \d)?", r"ofl 1 \d"),
    "openssl": ("openssl", r"openssl(?: ssleay)? license", r"openssl"),
    "osl": ("open", r"open software license(?: v(?:ersion)? ?\d \d| \d \d)?", r"osl \d \d"),
    "php": ("php", r"php license(?: version \d \d+)?", r"php 3 0\d?"),
    "postgresql": ("postgresql", r"postgresql license", r"postgresql"),
    "public-domain": ("domain", r"(?:released|placed|dedicated) (?:in|into|to) the public domain|public domain dedication", r"pddl 1 0"),
    "python": ("python", r"python software foundation license(?: version \d)?", r"(?:python|psf) 2 0"),
    "qpl": ("public", r"q public license(?: version \d \d)?", r"qpl 1 0"),
    "ruby": ("ruby", r"ruby(?: s)? license", r"ruby"),
    "sleepycat": ("sleepycat", r"sleepycat(?: public)? license", r"sleepycat"),
    "sspl": ("server", r"server side public license(?: v? ?\d)?", r"sspl 1 0"),
    "unicode": ("unicode", r"unicode(?: license agreement| terms of use| inc license)", r"unicode (?:dfs 201\d|3 0)"),
    "unlicense": ("unlicense", r"(?:the )?unlicense", r"unlicense"),
    "upl": ("universal", r"universal permissive license(?: v? ?\d \d)?", r"upl 1 0"),
    "vim": ("vim", r"vim license", r"vim"),
    "w3c": ("w3c", r"w3c software(?: notice and)? license", r"w3c"),
    "wtfpl": ("wtfpl", r"wtfpl(?: version \d)?", r"wtfpl"),
    "x11": ("x11", r"x11(?: style)? license", r"x11"),
    "zlib": ("zlib", r"zlib(?: libpng)? license", r"zlib"),
    "zpl": ("zope", r"zope public license(?: version \d \d| \d \d)?", r"zpl \d \d"),
}

#: Licenses that people name by a short word alone, with or without a version: "GPLv3", "the LGPL 2.1", "BSD".
SHORT_NAMES = ["agpl", "apache", "bsd", "cddl", "epl", "gfdl", "gpl", "isc", "lgpl", "mit", "mpl", "ofl", "sspl", "wtfpl", "zlib"]

#: Sentences that stand in a license's own text: label, keyword, pattern.
EXCERPTS = [
    ("apache", "apache", r"licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license"),
    ("apache", "apache", r"www apache org licenses license 2 0"),
    ("bsd", "redistributions", r"redistribution and use in source and binary forms with or without modification are permitted"),
    ("bsd", "redistributions", r"redistributions of source code must retain the above copyright notice"),
    ("bsl", "organization", r"permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation"),
    ("cc-by", "creativecommons", r"creativecommons org licenses by \d \d"),
    ("cc-by-nc", "creativecommons", r"creativecommons org licenses by nc \d \d"),
    ("cc-by-nc-sa", "creativecommons", r"creativecommons org licenses by nc sa \d \d"),
    ("cc-by-sa", "creativecommons", r"creativecommons org licenses by sa \d \d"),
    ("cc0", "creativecommons", r"creativecommons org publicdomain zero 1 0"),
    ("gpl", "gnu", r"redistribute it and or modify it under the terms of the gnu general public license"),
    ("gpl", "gnu", r"www gnu org licenses(?: gpl)?"),
    ("isc", "fee", r"permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    ("lgpl", "gnu", r"under the terms of the gnu (?:lesser|library) general public license"),
    ("mit", "charge", r"permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("mit", "opensource", r"opensource org licenses mit"),
    ("mpl", "mozilla", r"this source code form is subject to the terms of the mozilla public license"),
    ("unlicense", "unencumbered", r"this is free and unencumbered software released into the public domain"),
    ("zlib", "misrepresented", r"the origin of this software must not be misrepresented"),
]


class Rule(NamedTuple):
    """A signature: lower ``priority`` wins, ``weight`` is how surely a match is a license grant."""

    label: str
    keyword: bytes
    pattern: re.Pattern
    priority: int
    weight: float


def signature_rules() -> list[Rule]:
    """All rules in order of priority: license texts, identifier tags, grants, then bare names."""

    def rule(label: str, keyword: str, words: str, priority: int, weight: float) -> Rule:
        return Rule(label, keyword.encode(), re.compile(rf"(?<= )(?:{words})(?= )".encode()), priority, weight)

    grant = r"(?:licensed|released|distributed|available|provided|published) under (?:the )?(?:terms of )?(?:the )?(?:a )?"
    rules = [rule(label, keyword, words, 0, 1.0) for label, keyword, words in EXCERPTS]
    rules += [rule(x, "spdx", rf"spdx license identifier (?:{short})", 1, 1.0) for x, (_, _, short) in LICENSES.items()]
    rules += [rule(x, "under", rf"{grant}(?:{name}|{short})", 2, 0.9) for x, (_, name, short) in LICENSES.items()]
    rules += [rule(x, keyword, name, 3, 0.6) for x, (keyword, name, _) in LICENSES.items()]
    for x in SHORT_NAMES:
        brief = rf"{x}(?: ?v? ?\d(?: \d)?)?(?: only| or later)?"
        rules += [rule(x, "under", rf"{grant}(?:gnu )?{brief}(?: licen[cs]e)?", 2, 0.9), rule(x, "licensed", rf"{brief} licensed", 2, 0.9)]
        # By itself, only a name with its version is telling enough.
        rules += [rule(x, f"{x}v{n}", rf"{x}v{n}(?: \d)?(?: only| or later)?", 3, 0.6) for n in (1, 2, 3)]
    return rules


#: A-Z to lower case; every other ASCII character but a-z and 0-9 to a space.
_TO_WORDS = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256)
)


def detections(words: bytes, vocabulary: set[bytes], by_keyword: dict[bytes, list[Rule]]) -> list[tuple]:
    """Unsuppressed matches as (start, end, rule), by start, in bytes of ``words``.

    A match that lies inside one of a smaller priority number, or inside a longer one
    of the same, is dropped. Scanning by start with the farthest end seen per priority
    decides that in one pass.
    """
    found = [
        (m.start(), m.end(), rule)
        for keyword in by_keyword.keys() & vocabulary
        for rule in by_keyword[keyword]
        for m in rule.pattern.finditer(words)
    ]
    found.sort(key=lambda x: (x[0], -x[1], x[2].priority))
    first_pass, ends = [], [-1] * 4
    for start, end, rule in found:
        if all(ends[p] < end for p in range(rule.priority + 1)):
            first_pass.append((start, end, rule))
            ends[rule.priority] = max(ends[rule.priority], end)
    return first_pass


SCHEMA = (
    "id {0}, n_words long, n_base long, first_word long, last_word long, "
    "base_labels string, labels string, score double, places array<struct<label:string,first_word:long,n_words:long>>"
)


def scan_licenses(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document with its license labels, places and score.

    ``labels`` are the labels of the phrases and of the rules, distinct, sorted and comma-joined;
    ``places`` are the detections that were not suppressed, in words. ``score`` is the weight
    of the surest detection, 0 without any. A NULL or empty text has no words and no
    labels. Every row is scanned by itself, so repeated rows and NULL ids come back as they are.
    """
    id_type = documents.schema[id_column].dataType.simpleString()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_keyword: dict[bytes, list[Rule]] = {}
        for rule in signature_rules():
            by_keyword.setdefault(rule.keyword, []).append(rule)
        phrases = re.compile(b"(?<= )(?:" + b"|".join(p.encode() for p in PHRASES) + b")(?= )")
        for batch in batches:
            rows: list[tuple] = []
            for text in batch.column(1):
                split = text.as_py().encode().translate(_TO_WORDS).split()
                words = b" " + b" ".join(split) + b" "
                at = word = 0

                def index(position: int) -> int:
                    """Words before a position; positions come in ascending order."""
                    nonlocal at, word
                    word += words.count(b" ", at, position)
                    at = position
                    return word - 1

                base = [(index(m.start()), PHRASES[m[0].decode()]) for m in phrases.finditer(words)]
                at = word = 0
                hits = detections(words, set(split), by_keyword)
                found = [
                    {"label": r.label, "first_word": index(s), "n_words": words.count(b" ", s, e) + 1}
                    for s, e, r in hits
                ]
                labels = {x for _, x in base}
                rows.append((
                    len(split), len(base), base[0][0] if base else None, base[-1][0] if base else None,
                    ",".join(sorted(labels)), ",".join(sorted(labels | {x["label"] for x in found})),
                    max([0.6 * bool(base), *(r.weight for *_, r in hits)]), found,
                ))
            columns = list(zip(*rows, strict=True)) or [()] * 8
            place = pa.list_(pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("n_words", pa.int64())]))
            types = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64(), place]
            names = ["id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score", "places"]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, t) for c, t in zip(columns, types, strict=True))], names=names
            )

    read = documents.select(F.col(id_column).alias("id"), text_of(text_column).alias("text"))
    return read.mapInArrow(scan, SCHEMA.format(id_type)).withColumnRenamed("id", id_column)
