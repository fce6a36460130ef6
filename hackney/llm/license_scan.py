"""Licence recognition from known sentences.

A text is cut into sentences, and each is normalised: lower case, with runs of other
characters than letters and digits as one space. Sentences known from licences and
licence notices get an identifier. The identifiers, in text order, are matched against
an ordered list of licence rules, each a sequence of identifiers; at every place the
first rule that fits wins, so a full licence is found before a shorter one that shares
its sentences. Unknown sentences between two known ones don't break a sequence if they
are few, since copies carry names and notes inside.

Notices often stand on lines of their own without an end mark, so a line, or a run of
adjacent lines, is looked up like a sentence. Some known sentences hold a mark that ends
others, as in "v. 2.0", so a run may also go on over such marks, but not over an empty line.

Defined cases: null and empty texts name no licence and give no row; a licence named
twice gives two rows; repeated rows are scanned alike; an empty table gives an empty
result. Whole texts are read.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hackney.llm.tables import read_table

# Sentences of licences and licence notices by identifier, as they are published.
SENTENCES = {
    "mit-notice": "Released under the MIT License",
    "mit-notice-2": "Licensed under the MIT License",
    "mit-notice-3": "This project is licensed under the MIT License",
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions",
    "mit-condition": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software",
    "mit-warranty": "THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    "apache-notice": "Licensed under the Apache License, Version 2.0",
    "apache-notice-2": "Licensed under the Apache License, Version 2.0 (the \"License\")",
    "apache-comply": "you may not use this file except in compliance with the License",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution",
    "bsd-endorse": "Neither the name of [name] nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission",
    "apache-title": "Apache License Version 2.0, January 2004",
    "unlicense": "This is free and unencumbered software released into the public domain",
    "lgpl-free": "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version",
    "lgpl3-free": "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version",
    "gpl3-notice": "This work is licensed under the GNU General Public License, version 3",
    "gpl-free": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version",
    "gpl-free-2": "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version",
    "mpl-notice": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "cc-by-nc": "Licensed under CC BY-NC 4.0",
    "cc-by": "Licensed under CC BY 4.0",
    "cc-by-sa": "Licensed under CC BY-SA 4.0",
    "cc0": "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work",
    "reserved": "All rights reserved",
}

# Licence rules in order of precedence: SPDX identifier and sentence identifiers.
RULES = (
    ("MIT", ("mit-grant", "mit-condition", "mit-warranty")),
    ("MIT", ("mit-grant", "mit-condition")),
    ("MIT", ("mit-grant",)),
    ("MIT", ("mit-notice",)),
    ("MIT", ("mit-notice-2",)),
    ("MIT", ("mit-notice-3",)),
    ("ISC", ("isc-grant",)),
    ("Apache-2.0", ("apache-notice-2", "apache-comply")),
    ("Apache-2.0", ("apache-notice-2",)),
    ("Apache-2.0", ("apache-notice",)),
    ("Apache-2.0", ("apache-title",)),
    # Usual copies reserve all rights on the line before the grant.
    ("BSD-3-Clause", ("reserved", "bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse")),
    ("BSD-2-Clause", ("reserved", "bsd-grant", "bsd-source", "bsd-binary")),
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse")),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
    ("GPL-3.0-only", ("gpl3-notice",)),
    ("GPL-3.0-or-later", ("gpl-free",)),
    ("GPL-2.0-or-later", ("gpl-free-2",)),
    ("LGPL-2.1-or-later", ("lgpl-free",)),
    ("LGPL-3.0-or-later", ("lgpl3-free",)),
    ("Unlicense", ("unlicense",)),
    ("MPL-2.0", ("mpl-notice",)),
    ("CC-BY-NC-4.0", ("cc-by-nc",)),
    ("CC-BY-SA-4.0", ("cc-by-sa",)),
    ("CC-BY-4.0", ("cc-by",)),
    ("CC0-1.0", ("cc0",)),
    ("LicenseRef-all-rights-reserved", ("reserved",)),
)

# Source files often name their licence by its identifier alone.
IDENTIFIED = {f"id-{name}": name for name, _ in RULES if not name.startswith("LicenseRef")}
SENTENCES |= {key: f"SPDX-License-Identifier: {name}" for key, name in IDENTIFIED.items()}
RULES += tuple((name, (key,)) for key, name in IDENTIFIED.items())

# A known sentence may hold the name of an organisation, up to so many words.
NAME = "[name]"
MAX_NAME_WORDS = 12

# Unknown sentences that may stand between two sentences of a rule.
MAX_GAP = 3

# A sentence ends at a mark followed by white space, or at an empty line. A wrapped
# sentence runs over single line ends, which cut it into pieces.
SENTENCE_END = r"[.!?:;](?=\s|$)|\n\s*\n"
PIECE_END = re.compile(rf"{SENTENCE_END}|\n")
NOT_WORD = re.compile(r"[\W_]+")

RESULT = "array<struct<license: string, start: long, length: long, sentences: int>>"


def normalise(sentence: str) -> str:
    return NOT_WORD.sub(" ", sentence.lower()).strip()


KNOWN = {normalise(text): name for name, text in SENTENCES.items()}
# Whole words that a known sentence begins with, up to all of it.
BEGINNINGS = {" ".join(words[:n]) for words in map(str.split, KNOWN) for n in range(1, len(words) + 1)}
# What stands before a name, and the words right after it.
AROUND_NAMES = [
    (normalise(before), " ".join(normalise(after).split()[:4]))
    for before, named, after in (text.partition(NAME) for text in SENTENCES.values())
    if named
]


def without_name(words: str) -> str:
    """``words`` with a name in its known place replaced, or cut off while its end isn't seen."""
    for before, after in AROUND_NAMES:
        if words.startswith(f"{before} "):
            name, ended, rest = words[len(before) :].partition(f" {after}")
            if len(name.split()) <= MAX_NAME_WORDS:
                return f"{before} {normalise(NAME)}{ended}{rest}" if ended else before
    return words


class Piece(NamedTuple):
    """A line, or a part of one that a sentence end cuts off."""

    sentence: int
    start: int
    end: int
    words: str
    # Whether an empty line or the text's end follows, which no known sentence runs over.
    closed: bool


class Known(NamedTuple):
    """A known sentence, and the numbers of the text's sentences it begins and ends in."""

    name: str
    start: int
    end: int
    first: int
    last: int


def pieces(text: str) -> list[Piece]:
    found, start, sentence = [], 0, 0
    for mark in PIECE_END.finditer(text):
        empty_line = len(mark[0]) > 1
        found.append(Piece(sentence, start, mark.end(), normalise(text[start : mark.start()]), empty_line))
        start = mark.end()
        sentence += mark[0] != "\n"
    return [*found, Piece(sentence, start, len(text), normalise(text[start:]), True)]


def known_sentences(text: str) -> list[Known]:
    """Known sentences in text order, each a run of whole pieces, as long as possible."""
    cut, found, at = pieces(text), [], 0
    while at < len(cut):
        words, longest, after = "", None, at + 1
        for i in range(at, len(cut)):
            words = f"{words} {cut[i].words}".strip()
            shown = without_name(words)
            if shown not in BEGINNINGS:
                break
            if cut[i].words and shown in KNOWN:
                longest = Known(KNOWN[shown], cut[at].start, cut[i].end, cut[at].sentence, cut[i].sentence)
                after = i + 1
            if cut[i].closed:
                break
        if longest:
            found.append(longest)
        at = after
    return found


def find_licenses(text: str | None) -> list[dict]:
    """Licences named in a text, in order, with their span and number of known sentences."""
    text = text or ""
    known = known_sentences(text)
    licenses, at = [], 0
    while at < len(known):
        for license_id, names in RULES:
            run = known[at : at + len(names)]
            close = all(b.first - a.last <= MAX_GAP + 1 for a, b in zip(run, run[1:]))
            if close and tuple(k.name for k in run) == names:
                end = run[-1].end
                span = text[run[0].start : end].lstrip()
                licenses.append(
                    {
                        "license": license_id,
                        "start": end - len(span),
                        "length": len(span.rstrip()),
                        "sentences": len(run),
                    }
                )
                at += len(names)
                break
        else:
            at += 1
    return licenses


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """A row per licence found: document id, SPDX identifier, span and known sentences."""

    def scan(texts: pd.Series) -> pd.Series:
        return texts.map(find_licenses)

    found = F.pandas_udf(scan, RESULT)(F.col(text_col))
    return docs.select(F.col(id_col), F.explode(found).alias("found")).select(id_col, "found.*")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licences named in every row of ``documents``."""
    return scan_licenses(read_table(spark, folder, "documents"))
