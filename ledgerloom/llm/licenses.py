"""Finds licence notices by conditional compression.

A block of text that repeats a template shrinks far more when the template is given to zstandard as a
raw dictionary.  Every licence word makes candidate blocks, across line breaks: each template that
holds the word is laid over the text at that word.  Each block is compressed with and without its
template; the size reductions rank the templates, and from the best down the first is taken whose wording
differs from the text in a few words at most.  Words in ``<...>`` of a template stand for anything.
Version numbers and the names of GNU variants must agree.

Null and empty texts hold no notice; repeated rows are reported each.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from difflib import SequenceMatcher
from functools import lru_cache

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_GNU = ("This {} is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public License "
        "as published by the Free Software Foundation, either version {} of the License")
#: Usual wordings of notices, by licence identifier.
TEMPLATES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0.",
                   "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."],
    "MIT": ["Released under the MIT License.", "Licensed under the MIT License.", "under the MIT License",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), "
            "to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, "
            "and/or sell copies of the Software"],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3.", _GNU.format("program", "General", "3")],
    "GPL-2.0": ["This work is licensed under the GNU General Public License, version 2.", _GNU.format("program", "General", "2"),
                "it under the terms of the GNU General Public License version 2 as published by the Free Software Foundation"],
    "LGPL-3.0": [_GNU.format("library", "Lesser General", "3")],
    "LGPL-2.1": [_GNU.format("library", "Lesser General", "2.1")],
    "LGPL-2.0": [_GNU.format("library", "Library General", "2")],
    "AGPL-3.0": [_GNU.format("program", "Affero General", "3")],
    "ISC": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
            "provided that the above copyright notice and this permission notice appear in all copies."],
    "EPL-2.0": ["This program and the accompanying materials are made available under the terms of the Eclipse Public License v. 2.0"],
    "EPL-1.0": ["This program and the accompanying materials are made available under the terms of the Eclipse Public License v1.0"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "BSL-1.0": ["Distributed under the Boost Software License, Version 1.0."],
    "CC0-1.0": ["To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."],
    "BSD-3-Clause": ["Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
                     "derived from this software without specific prior written permission."],
    "BSD": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0."],
    "all-rights-reserved": ["All rights reserved.", "Copyright <year> <holder>. All rights reserved."],
}
CANDIDATE = r"(?i)licen[sc]|copyright|reserved|hereby|redistribution"
LEVEL = 3
#: Share of its own compressed size that a template must save.
MIN_REDUCTION = 0.1
MAX_DIFFERENCE = 0.1
#: Words that a placeholder may stand for besides its own.
PLACEHOLDER_WORDS = 8
_TOKEN = re.compile(r"<\w+>|\w(?:[\w./-]*\w)?")
_TELLING = re.compile(r"-(?:.*\d.*)|[+-](?:lesser|affero)")


def _word(token: str) -> str:
    """A word as compared: in lower case, British "licence" as "license", "v2.0" as "2.0"."""
    word = token.casefold().replace("licenc", "licens")
    return word[1:] if word[0] == "v" and word[1:2].isdigit() else word


def _template(name: str, text: str) -> tuple[str, tuple[str, ...], int]:
    words = tuple(map(_word, _TOKEN.findall(text)))
    return name, words, len(words) // 5 + 2 + PLACEHOLDER_WORDS * any(w[0] == "<" for w in words)


#: By licence word, the templates that hold it and where: ``(licence, words, slack), position``.
_PLACES: dict[str, list] = {}
for _name, _texts in TEMPLATES.items():
    for _text in _texts:
        _entry = _template(_name, _text)
        for _at, _w in enumerate(_entry[1]):
            if re.search(CANDIDATE, _w):
                _PLACES.setdefault(_w, []).append((_entry, _at))


@lru_cache(maxsize=20_000)
def _size(block: tuple[str, ...], template: tuple[str, ...] = ()) -> int:
    return len(_compressor(template).compress(" ".join(block).encode()))


@lru_cache(maxsize=None)
def _compressor(template: tuple[str, ...]) -> zstandard.ZstdCompressor:
    if not template:
        return zstandard.ZstdCompressor(level=LEVEL, write_content_size=False)
    data = zstandard.ZstdCompressionDict(" ".join(template).encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    data.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(dict_data=data, write_content_size=False)


@lru_cache(maxsize=20_000)
def differences(want: tuple[str, ...], have: tuple[str, ...]) -> tuple[list[str], int, int]:
    """Words of the template that the block lacks (``-word``) or has more of inside the match (``+word``), and where in the block the match starts and ends."""
    steps = SequenceMatcher(None, want, have, autojunk=False).get_opcodes()
    equal = [i for i, s in enumerate(steps) if s[0] == "equal"]
    if not equal:
        return ["-" + w for w in want], 0, 0
    out = []
    for i, (kind, a, b, c, d) in enumerate(steps):
        if kind == "equal" or all(w.startswith("<") for w in want[a:b]) and b > a:
            continue
        out += ["-" + w for w in want[a:b]]
        if equal[0] < i < equal[-1]:
            out += ["+" + w for w in have[c:d]]
    return out, steps[equal[0]][3], steps[equal[-1]][4]


def match(words: list[str], at: int, covered: int = 0) -> tuple[int, int, str, float, str] | None:
    """``(first word, end, licence, size reduction, differences)`` of the best notice around the licence word ``words[at]``, from word ``covered`` on."""
    ranked = []
    for (name, want, slack), place in _PLACES.get(words[at], ()):
        low = max(covered, at - place - slack)
        block = tuple(words[low : at - place + len(want) + slack])
        saved = _size(block) - _size(block, want)
        if saved >= MIN_REDUCTION * _size(want):
            ranked.append((-saved, len(want), name, want, low, block))
    for _, _, name, want, low, block in sorted(ranked):
        changed, start, end = differences(want, block)
        if len(changed) <= MAX_DIFFERENCE * len(want) and not any(map(_TELLING.fullmatch, changed)):
            found = block[start:end]
            return low + start, low + end, name, 1 - _size(found, want) / _size(found), " ".join(changed)
    return None


def notices(text: str) -> Iterator[tuple[int, int, str, float, str]]:
    """``(line, start, licence, size reduction, differences)`` of the notices of a text, in order."""
    tokens = list(_TOKEN.finditer(text))
    words = [_word(t[0]) for t in tokens]
    covered = line = seen = 0
    for at, word in enumerate(words):
        if at >= covered and word in _PLACES and (found := match(words, at, covered)):
            start = tokens[found[0]].start()
            line, seen, covered = line + text.count("\n", seen, start), start, found[1]
            yield line, start, *found[2:]


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [(doc_id, *found) for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()) for found in notices(text)]
        if rows:
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int32(), pa.int64(), pa.string(), pa.float64(), pa.string()))],
                                  names=["doc_id", "line", "start", "license", "reduction", "differences"])


def find_licenses(docs: DataFrame) -> DataFrame:
    """One row per notice: ``doc_id``, ``line`` (from 0), ``start`` (code points before it), ``license``,
    ``reduction`` (share of the compressed size that the template saves) and ``differences`` in wording."""
    return (docs.select(F.col("doc_id").cast("long"), "text").where(F.col("text").rlike(CANDIDATE))
            .mapInArrow(_scan, "doc_id long, line int, start long, license string, reduction double, differences string"))
