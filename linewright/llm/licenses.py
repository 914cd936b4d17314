"""License notices in documents, found by how well a notice's text helps to compress them."""

from __future__ import annotations

import re
from bisect import bisect
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from difflib import SequenceMatcher
from typing import NamedTuple

import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BSD_OPENING = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"
BSD_CONDITIONS = (
    ": Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
    "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer "
    "in the documentation and/or other materials provided with the distribution."
)
BSD_NO_ENDORSEMENT = (
    " Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
    "derived from this software without specific prior written permission."
)
# Wording of common notices by SPDX license identifier.
NOTICES: Mapping[str, Sequence[str]] = {
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.',
    ),
    "MIT": (
        "Released under the MIT License.",
        "This software is licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    ),
    "GPL-3.0": (
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License, version 3",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License "
        "as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    ),
    "LGPL-3.0": (
        "This work is licensed under the GNU Lesser General Public License, version 3.",
        "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License "
        "as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    ),
    "LGPL-2.1": (
        "This work is licensed under the GNU Lesser General Public License, version 2.1.",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License "
        "as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version.",
    ),
    "AGPL-3.0": (
        "This work is licensed under the GNU Affero General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License "
        "as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    ),
    "GPL-2.0": (
        "This work is licensed under the GNU General Public License, version 2.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License "
        "as published by the Free Software Foundation, either version 2 of the License, or (at your option) any later version.",
    ),
    # Both licenses begin like this; what follows tells them apart.
    "BSD-2-Clause OR BSD-3-Clause": (BSD_OPENING,),
    "BSD-2-Clause": ("Released under the BSD 2-Clause License.", BSD_OPENING + BSD_CONDITIONS),
    "BSD-3-Clause": ("Released under the BSD 3-Clause License.", BSD_OPENING + BSD_CONDITIONS + BSD_NO_ENDORSEMENT),
    "MPL-2.0": ("This Source Code Form is subject to the terms of the Mozilla Public License, version 2.0.",),
    "CC-BY-NC-4.0": ("Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    "CC-BY-4.0": ("Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    "CC-BY-SA-4.0": ("Licensed under CC BY-SA 4.0.", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    "CC0-1.0": ("Released under CC0 1.0.", "To the extent possible under law, the author has waived all copyright and related rights to this work."),
}
CUE = r"(?i)licen[sc]e|released under|permission is hereby|redistribut|waived all copyright"
# Words that any notice has; a notice is told from others by the rest.
COMMON = frozenset("a an and by in is of or the this to under with work software program library license licensed released version".split())
# Words that make another license of a notice, wherever they stand in it.
VARIANT = re.compile(r"version-.*|cc-by.*|attribution.*|.*-clause|lesser|affero|noncommercial|sharealike|noderiv.*")
# Notices of at most this many words must have all their telling words, longer ones most of them.
SHORT = 15


def _token(text: str) -> str:
    """A word in lower case; a version number is one word with ``version``, and 2.0 is 2."""
    word = re.sub(r"^(?:version |v(?=\d))", "version-", text.lower()).replace("cc ", "cc-")
    return re.sub(r"(?<=\d)(?:\.0)+$", "", word)


def _words(text: str) -> tuple[list[str], list[tuple[int, int]]]:
    """The words of a text and their places; white space of any length is read as one space."""
    places, words = [], []
    for m in re.finditer(r"(?i)(?:\bversion\s+(?=\d)|\bcc\s+(?=by))?\w(?:[\w.\-]*\w)?", text):
        places.append(m.span())
        words.append(_token(" ".join(m[0].split())))
    return words, places


class Found(NamedTuple):
    """A notice in a text: character positions, bytes saved, bytes without help, and notice words that the text lacks."""

    start: int
    end: int
    license: str
    saved: int
    alone: int
    missing: list[str]


class Notice(NamedTuple):
    license: str
    words: list[str]
    telling: Counter
    compressor: zstandard.ZstdCompressor


class NoticeMatcher:
    """Finds the notice that best helps to compress a block of words, if its wording is really there."""

    def __init__(self, notices: Mapping[str, Sequence[str]] = NOTICES, most_different: float = 0.2) -> None:
        self.most_different = most_different
        self.plain = zstandard.ZstdCompressor(level=3, write_content_size=False)
        self.known: list[Notice] = []
        for license_id, wordings in notices.items():
            for wording in wordings:
                words, _ = _words(wording)
                primer = zstandard.ZstdCompressionDict(" ".join(words).encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
                compressor = zstandard.ZstdCompressor(level=3, dict_data=primer, write_content_size=False, write_dict_id=False)
                self.known.append(Notice(license_id, words, Counter(w for w in words if w not in COMMON), compressor))
        self.reach = max((len(n.words) for n in self.known), default=0) * 5 // 4

    def ranked(self, block: list[str]) -> list[tuple[int, int, Notice]]:
        """(bytes saved, bytes alone, notice), the notice that saves most first, then the longer one."""
        data = " ".join(block).encode()
        alone = len(self.plain.compress(data))
        saved = [(alone - len(n.compressor.compress(data)), alone, n) for n in self.known]
        return sorted((s for s in saved if s[0] > 0), key=lambda s: (-s[0], -len(s[2].words)))

    def _telling_missing(self, notice: Notice, missing: Iterable[str]) -> bool:
        lost = [w for w in missing if w not in COMMON]
        allowed = 0 if len(notice.words) <= SHORT else self.most_different * notice.telling.total()
        return len(lost) > allowed or any(map(VARIANT.fullmatch, lost))

    def confirmed(self, notice: Notice, block: list[str]) -> tuple[int, int, list[str]] | None:
        """(first word, end, missing words) of the notice in the block, if the wordings differ little in both directions."""
        if self._telling_missing(notice, (notice.telling - Counter(block)).elements()):
            return None
        same = SequenceMatcher(None, notice.words, block, autojunk=False).get_matching_blocks()[:-1]
        # Stray words far from the rest belong to the text around the notice.
        core = max(range(len(same)), key=lambda i: same[i].size)
        low = high = core
        while low > 0 and same[low].b - same[low - 1].b - same[low - 1].size <= 2 * same[low - 1].size + 1:
            low -= 1
        while high + 1 < len(same) and same[high + 1].b - same[high].b - same[high].size <= 2 * same[high + 1].size + 1:
            high += 1
        kept = same[low : high + 1]
        start, end = kept[0].b, kept[-1].b + kept[-1].size
        held = {k for m in kept for k in range(m.a, m.a + m.size)}
        used = {k for m in kept for k in range(m.b, m.b + m.size)}
        missing = [w for k, w in enumerate(notice.words) if k not in held]
        extra = [w for k, w in enumerate(block[start:end], start) if k not in used]
        if max(len(missing), len(extra)) > max(self.most_different * len(notice.words), 1):
            return None
        if self._telling_missing(notice, missing) or any(map(VARIANT.fullmatch, extra)):
            return None
        return start, end, missing

    def notices(self, text: str) -> list[Found]:
        """The notices of a whole text in order.

        Every cue word that no notice covers yet opens a block: the words around it,
        as many as the longest notice can have, up to the notices found before.
        """
        words, places = _words(text)
        starts = [start for start, _ in places]
        found: list[Found] = []
        seen: dict[tuple[str, ...], list] = {}
        done = 0
        for cue in re.finditer(CUE, text):
            at = bisect(starts, cue.start()) - 1
            while at >= done:
                low = max(at - self.reach, done)
                block = words[low : at + self.reach]
                key = (*block, str(at - low))
                if key not in seen:
                    fits = ((*fit, saved, alone, n.license) for saved, alone, n in self.ranked(block) if (fit := self.confirmed(n, block)))
                    seen[key] = next((f for f in fits if f[0] <= at - low < f[1]), None)
                if seen[key] is None:
                    break
                first, end, missing, saved, alone, license_id = seen[key]
                found.append(Found(places[low + first][0], places[low + end - 1][1], license_id, saved, alone, missing))
                done = low + end
        return found


def license_notices(docs: DataFrame, notices: Mapping[str, Sequence[str]] = NOTICES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """License notices of whole texts.

    The words around every cue word are compressed with each known notice as a dictionary.  The
    notice that saves most bytes wins if its wording is there: few words of it are missing, few are
    added, and none that would make another license of it.  Otherwise the next one is tried.

    Notices may run over several lines, however they are indented.  Returns id_col, line (where the notice begins, from 0), license, bytes_saved, bytes_alone and missing
    (words of the notice that the text lacks), one row per notice found; the same
    license twice on a line is reported once.  Null and empty texts have none;
    repeated rows are reported each.  Only texts with a cue word reach Python.
    """
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        matcher = NoticeMatcher(notices)
        for batch in batches:
            rows = []
            for doc, text in zip(batch["id"], batch["text"]):
                seen, line, at = set(), 0, 0
                for found in matcher.notices(text):
                    line, at = line + text.count("\n", at, found.start), found.start
                    if (line, found.license) not in seen:
                        seen.add((line, found.license))
                        rows.append((doc, line, found.license, found.saved, found.alone, found.missing))
            if rows:
                yield pd.DataFrame(rows, columns=["id", "line", "license", "bytes_saved", "bytes_alone", "missing"])

    # Ids pass through Python as text, which keeps large numbers beside missing ones exact.
    hinted = docs.select(F.col(id_col).cast("string").alias("id"), F.col(text_col).alias("text")).filter(F.col("text").rlike(CUE))
    schema = "id string, line int, license string, bytes_saved int, bytes_alone int, missing array<string>"
    notices_found = hinted.mapInPandas(find, schema)
    return notices_found.withColumn("id", F.col("id").cast(docs.schema[id_col].dataType)).withColumnRenamed("id", id_col)
