"""License notices in documents, found by conditional compression.

Candidate windows are the words round those that licences are spoken of with.  Each window
is compressed twice for every known notice: with the notice as the compressor's dictionary,
and with ordinary prose of the same length.  The difference ranks the notices, which are then
confirmed in that order by their exact wording: every word of the notice has to be there in
order, apart from a bounded number of differences, and none of its names and numbers may
differ.  A window is done when exact notices hold all words that made it a candidate: what
ranks lower could only match in the same places, and less closely.
"""

from __future__ import annotations

import re
from array import array
from bisect import bisect, bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from difflib import SequenceMatcher

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.llm.common import read_table

# Notices as documents carry them, by SPDX identifier.
COMMON_NOTICES = {
    "MIT": ["Released under the MIT License.", "Licensed under the MIT License.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
            "and associated documentation files"],
    "ISC": ["Licensed under the ISC License.",
            "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
            "is hereby granted"],
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0.", "Licensed under the Apache License 2.0."],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "BSD-3-Clause": ["Licensed under the 3-Clause BSD License.",
                     "Redistribution and use in source and binary forms, with or without modification, "
                     "are permitted provided that the following conditions are met"],
    "BSD-2-Clause": ["Licensed under the 2-Clause BSD License."],
    "CC0-1.0": ["Released under CC0 1.0.", "dedicated to the public domain under CC0 1.0 Universal"],
}
# GNU licences: short name, full name and versions.
GNU = [("GPL", "General Public License", "23"), ("LGPL", "Lesser General Public License", "3"),
       ("AGPL", "Affero General Public License", "3")]
# Creative Commons licences: short and full name; and their versions with the word that follows.
CREATIVE_COMMONS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial",
    "BY-ND": "Attribution-NoDerivatives", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
CREATIVE_COMMONS_VERSIONS = {"2.0": "Generic", "2.5": "Generic", "3.0": "Unported", "4.0": "International"}


def known_notices() -> dict[str, list[str]]:
    """The wordings of every known licence by SPDX identifier, its SPDX tag among them."""
    notices = {name: [*wordings, f"SPDX-License-Identifier: {name}"] for name, wordings in COMMON_NOTICES.items()}
    for short, full, versions in GNU:
        for v in versions:
            name = f"{short}-{v}.0"
            notices[name] = [
                f"This work is licensed under the GNU {full}, version {v}.",
                f"under the terms of the GNU {full} as published by the Free Software Foundation, "
                f"either version {v} of the License",
                f"Licensed under the GNU {short}v{v}.", f"Licensed under the {short}v{v}.",
                *[f"SPDX-License-Identifier: {name}{end}" for end in ("", "-only", "-or-later")]]
    for short, full in CREATIVE_COMMONS.items():
        for v, kind in CREATIVE_COMMONS_VERSIONS.items():
            name = f"CC-{short}-{v}"
            notices[name] = [f"Licensed under CC {short} {v}.", f"SPDX-License-Identifier: {name}",
                             f"This work is licensed under a Creative Commons {full} {v} {kind} License."]
    return notices


NOTICES = known_notices()
# Lines may break within a cue, and comment signs may start the next line.
CUE = re.compile(r"(?i)licen[sc]e|permission\W+(?:is\W+hereby|to\W+use)|redistribution\W+and\W+use|under\W+cc0|public\W+domain")
AROUND = 50                 # words on each side of a cue, or as many as the longest notice has
# What a dictionary of ordinary words saves says nothing about licences.
PROSE = ("when the weather is fine we walk along the river to the old mill, have some bread and tea "
         "there, and go home again in the evening before it gets dark and the children are tired. ")
LEVEL = 3
# Words that may be missing or changed without changing the licence.
SMALL_WORDS = set("a an the this work is are was under and or by to of in as licensed released license licence terms "
                  "with international unported generic form".split())
NEGATIONS = {"not", "never", "no", "nor", "neither"}
# A negation that ends at most one word before a notice, in the same sentence.
NEGATED = re.compile(r"(?i)(?:\b(?:not|never|nor|neither|no\W+longer)|n['’]t)(?:[^\w.!?;:]+\w+)?[^\w.!?;:]+$")
NEGATION_REACH = 40         # characters before a notice that are searched for one
WORD = re.compile(r"\w+(?:[.-]\w+)*")


@dataclass(frozen=True)
class Finding:
    license: str
    start: int              # character offsets of the matching words in the whole text
    end: int
    saved: int              # compressed bytes that the notice saves in its window, compared with prose
    differences: int        # words missing, added or changed


class NoticeScanner:
    """Finds the notices of ``notices`` (identifier -> wordings) in whole texts."""

    def __init__(self, notices: dict[str, list[str]]):
        self.templates = []
        for name, texts in notices.items():
            for text in texts:
                wording = [w.lower() for w in WORD.findall(text)]
                known = " ".join(wording).encode()
                self.templates.append((name, wording, len(known), _compressor(known)))
        self.neutral = {size: _compressor((PROSE.encode() * (size // len(PROSE) + 1))[:size])
                        for _, _, size, _ in self.templates}
        self.around = max([AROUND, *(len(wording) for _, wording, _, _ in self.templates)])

    def scan(self, text: str | None) -> list[Finding]:
        """Every notice in ``text``, in order; NULL and empty texts hold none.

        A notice holds one of the cues, and isn't negated ("not released under ...").
        """
        cues = [cue.start() for cue in CUE.finditer(text or "")]
        if not cues:
            return []
        places = array("q", (at for word in WORD.finditer(text) for at in word.span()))
        starts, ends = places[::2], places[1::2]
        confirmed = []
        for first, last in candidate_windows([bisect_right(starts, cue) - 1 for cue in cues], self.around):
            # Wordings that begin or end outside the window are read to their end.
            low = max(0, first - self.around)
            words = [(text[a:b].lower(), a, b) for a, b in zip(starts[low:last + self.around], ends[low:last + self.around])]
            inside = range(first - low, min(last - low, len(words)))
            low_cue, high_cue = bisect_left(cues, words[inside[0]][1]), bisect_left(cues, words[inside[-1]][2])
            unexplained = set(cues[low_cue:high_cue])
            for saved, _, k in self._ranked(" ".join(words[k][0] for k in inside)):
                if not unexplained:
                    break
                name, wording, _, _ = self.templates[k]
                for a, b, differs in wording_matches(wording, words, inside):
                    held = cues[bisect_left(cues, a):bisect_left(cues, b)]
                    if held and not NEGATED.search(text[max(0, a - NEGATION_REACH):a]):
                        confirmed.append((differs, -saved, -len(wording), a, b, name))
                        if not differs:
                            unexplained.difference_update(held)
        # Of wordings that overlap the closest stays.
        found: list[tuple] = []
        for differs, saved, _, a, b, name in sorted(confirmed):
            at = bisect(found, (a,))
            if (at == 0 or found[at - 1][1] <= a) and (at == len(found) or found[at][0] >= b):
                found.insert(at, (a, b, name, -saved, differs))
        return [Finding(name, a, b, saved, differs) for a, b, name, saved, differs in found]

    def _ranked(self, window: str) -> list[tuple[int, int, int]]:
        """Bytes saved, words and number of every template, the one that saves most first.

        Windows and templates are compared as lower-case words, as their wording is.
        """
        data = window.encode("utf-8", "surrogatepass")
        neutral = {size: len(prose.compress(data)) for size, prose in self.neutral.items()}
        return sorted(((neutral[size] - len(with_notice.compress(data)), len(wording), k)
                       for k, (_, wording, size, with_notice) in enumerate(self.templates)), reverse=True)


def _compressor(known: bytes) -> zstandard.ZstdCompressor:
    raw = zstandard.ZstdCompressionDict(known, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    return zstandard.ZstdCompressor(level=LEVEL, dict_data=raw)


def candidate_windows(cues: list[int], around: int) -> list[tuple[int, int]]:
    """Ranges of words that hold every cue with ``around`` words on each side.

    ``cues`` are word numbers in order; those at most ``around`` words after the first one
    of a window share it.
    """
    shared: list[tuple[int, int]] = []
    for cue in cues:
        if shared and cue - shared[-1][0] <= around:
            shared[-1] = (shared[-1][0], cue)
        else:
            shared.append((cue, cue))
    return [(max(0, first - around), last + around + 1) for first, last in shared]


def wording_matches(wording: list[str], words: list[tuple[str, int, int]], inside: range) -> list[tuple[int, int, int]]:
    """Places where ``words`` say ``wording``: start, end and number of differing words.

    The first telling word of the wording has to be ``inside``.  At most one word in six
    may differ, and only small words: another name or number is another licence.
    """
    found = []
    rare = next((w for w in wording if w not in SMALL_WORDS), wording[0])
    offset = wording.index(rare)
    allowed = len(wording) // 6
    for k in inside:
        if words[k][0] != rare:
            continue
        first = max(0, k - offset)
        own = [w for w, _, _ in words[first:first + len(wording)]]
        changes = [(wording[a:b], own[c:d]) for tag, a, b, c, d in
                   SequenceMatcher(None, wording, own, autojunk=False).get_opcodes() if tag != "equal"]
        differs = sum(max(len(x), len(y)) for x, y in changes)
        if differs <= allowed and all(SMALL_WORDS.issuperset(x) and NEGATIONS.isdisjoint(y) for x, y in changes):
            found.append((words[first][1], words[first + len(own) - 1][2], differs))
    return found


def scan_licenses(docs: DataFrame, notices: dict[str, list[str]] | None = None) -> DataFrame:
    """``doc_id, license, start, end, saved, differences`` for every notice in ``docs``.

    Whole texts are searched; documents without a notice give no row, repeated rows each
    give their own.  Other columns are ignored.
    """
    notices = notices or NOTICES

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = NoticeScanner(notices)
        for batch in batches:
            rows = [(k, f) for k, text in enumerate(batch.column("text")) for f in scanner.scan(text.as_py())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array([k for k, _ in rows], pa.int64())),
                 pa.array([f.license for _, f in rows], pa.string()), pa.array([f.start for _, f in rows], pa.int64()),
                 pa.array([f.end for _, f in rows], pa.int64()), pa.array([f.saved for _, f in rows], pa.int64()),
                 pa.array([f.differences for _, f in rows], pa.int64())],
                ["doc_id", "license", "start", "end", "saved", "differences"])

    number = F.lit(0).cast("long")
    schema = docs.select("doc_id", F.lit("").alias("license"), number.alias("start"), number.alias("end"),
                         number.alias("saved"), number.alias("differences")).schema
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License notices in all documents."""
    return scan_licenses(read_table(spark, tables_dir, "documents"))
