"""License notices in documents, recognised by conditional compression.

A notice compresses well when the compressor already knows the right template. Templates are
short notices, the headers of source files and whole license texts. Blocks of a document that
share the telling words of some template, across line breaks and comment marks, are candidates.
Each is compressed with every template as a raw zstandard dictionary. The templates are then
tried in the order of the bytes they save, and those whose exact wording the block has win.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from difflib import SequenceMatcher
from functools import lru_cache, partial
from importlib.resources import files

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.text import read_corpus

#: Usual short notices by SPDX identifier.
NOTICES = {
    "AGPL-3.0": ("Licensed under the GNU Affero General Public License, version 3.", "Licensed under the GNU AGPL 3.",
                 "Licensed under the AGPLv3.", "AGPL-3.0", "AGPL-3.0-only", "AGPL-3.0-or-later"),
    "Apache-2.0": ("Licensed under the Apache License, Version 2.0.", "Apache-2.0"),
    "BSD-2-Clause": ("Released under the BSD 2-Clause License.", "Released under the 2-Clause BSD License.", "BSD-2-Clause"),
    "BSD-3-Clause": ("Released under the BSD 3-Clause License.", "Released under the 3-Clause BSD License.", "BSD-3-Clause"),
    "CC-BY-4.0": ("Licensed under CC BY 4.0.", "Licensed under Creative Commons Attribution 4.0.", "CC-BY-4.0"),
    "CC-BY-NC-4.0": ("Licensed under CC BY-NC 4.0.", "Licensed under Creative Commons Attribution-NonCommercial 4.0.",
                     "CC-BY-NC-4.0"),
    "CC-BY-NC-SA-4.0": ("Licensed under CC BY-NC-SA 4.0.",
                        "Licensed under Creative Commons Attribution-NonCommercial-ShareAlike 4.0.", "CC-BY-NC-SA-4.0"),
    "CC-BY-SA-4.0": ("Licensed under CC BY-SA 4.0.", "Licensed under Creative Commons Attribution-ShareAlike 4.0.",
                     "CC-BY-SA-4.0"),
    "CC0-1.0": ("Dedicated to the public domain under CC0 1.0.", "Licensed under CC0 1.0.", "CC0-1.0"),
    "GPL-2.0": ("This work is licensed under the GNU General Public License, version 2.", "Licensed under the GNU GPL 2.",
                "Licensed under the GPL 2.", "Licensed under the GPLv2.", "GPL-2.0", "GPL-2.0-only", "GPL-2.0-or-later"),
    "GPL-3.0": ("This work is licensed under the GNU General Public License, version 3.", "Licensed under the GNU GPL 3.",
                "Licensed under the GPL 3.", "Licensed under the GPLv3.", "GPL-3.0", "GPL-3.0-only", "GPL-3.0-or-later"),
    "LGPL-2.0": ("Licensed under the GNU Library General Public License, version 2.", "LGPL-2.0", "LGPL-2.0-only",
                 "LGPL-2.0-or-later"),
    "LGPL-2.1": ("Licensed under the GNU Lesser General Public License, version 2.1.", "Licensed under the GNU LGPL 2.1.",
                 "Licensed under the LGPLv2.1.", "LGPL-2.1", "LGPL-2.1-only", "LGPL-2.1-or-later"),
    "LGPL-3.0": ("Licensed under the GNU Lesser General Public License, version 3.", "Licensed under the GNU LGPL 3.",
                 "Licensed under the LGPLv3.", "LGPL-3.0", "LGPL-3.0-only", "LGPL-3.0-or-later"),
    "MIT": ("Released under the MIT License.",),
    "MPL-2.0": ("Licensed under the Mozilla Public License, Version 2.0.", "Licensed under the MPL 2.0.", "MPL-2.0"),
}
GNU_HEADERS = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {name} as "
    "published by the Free Software Foundation, either version {version} of the License, or (at your option) any later "
    "version.",
    "This program is free software; you can redistribute it and/or modify it under the terms of the GNU {name} as "
    "published by the Free Software Foundation, version {version}.",
)
GNU_LICENSES = {
    "AGPL-3.0": ("Affero General Public License", "3"), "GPL-2.0": ("General Public License", "2"),
    "GPL-3.0": ("General Public License", "3"), "LGPL-2.0": ("Library General Public License", "2"),
    "LGPL-2.1": ("Lesser General Public License", "2.1"),
    "LGPL-3.0": ("Lesser General Public License", "3"),
}
#: Words that notices of one license exchange freely; all other words must be there.
FREE_WORDS = {"this", "work", "is", "licensed", "released", "dedicated", "to", "under", "the", "a", "license", "version",
              "v", "terms", "of"}
#: A license's name counts as a notice next to one of these, with only names and free words between.
LINKS = {"license", "licensed", "released", "dedicated", "distributed", "published", "spdx-license-identifier"}
JOINING = {"or", "and", "both", "either", "dual", "at", "your", "option"}
#: Names of so many words that aren't free need no such link.
CLEAR_NAME = 3
#: Share of a longer template's words that may be missing, and that may be added.
TOLERANCE = 0.08
#: Of templates with so many words an excerpt, at least half of them, is enough.
EXCERPT = 1000
#: Passages of longer templates are found by runs of so many words.
RUN = 4
#: Up to so many words may stand between those of a short notice.
SLACK = 3
#: Compression only has to tell templates apart, so a fast level will do.
LEVEL = 3
#: Distinct words and blocks that a task remembers.
REMEMBERED = 100_000
WORD = re.compile(r"[^\W_]+(?:[.-][^\W_]+)*")

RESULT = ("notices array<struct<license: string, line: string, saved_bytes: int, missing: string, added: string, "
          "start: int, end: int>>")


@lru_cache(maxsize=REMEMBERED)
def usual_form(word: str) -> str:
    word = re.sub(r"^licen[cs]e(d?)s?$", r"license\1", word.lower())
    return re.sub(r"^v?(\d+(?:\.\d+)*?)(?:\.0)*$", r"\1", word)


def words(text: str) -> list[str]:
    """The words of a text in their usual form."""
    return [usual_form(w) for w in WORD.findall(text)]


@lru_cache(maxsize=1)
def templates() -> tuple[list[tuple[str, str, list[str]]], dict, dict]:
    """All templates (license, text, words), the short ones by their first word that isn't free,
    and the places of the longer ones' runs of words."""
    table, short, runs = [], defaultdict(list), defaultdict(list)
    for name, notices in NOTICES.items():
        for notice in notices:
            parts = words(notice)
            core = next(i for i, w in enumerate(parts) if w not in FREE_WORDS)
            short[parts[core]].append((len(table), core))
            table.append((name, notice, parts))
    longer = [(name, header.format(name=title, version=version))
              for name, (title, version) in GNU_LICENSES.items() for header in GNU_HEADERS]
    for file in sorted(files("quarry.llm").joinpath("license_texts").iterdir(), key=lambda f: f.name):
        # What follows the terms is advice on how to apply them.
        longer.append((file.name.removesuffix(".txt"), file.read_text("utf-8").split("END OF TERMS AND CONDITIONS")[0]))
    for name, text in longer:
        parts = words(text)
        for i in range(len(parts) - RUN + 1):
            runs[tuple(parts[i:i + RUN])].append((len(table), i))
        table.append((name, text, parts))
    return table, dict(short), dict(runs)


@lru_cache(maxsize=None)
def compressors() -> list[zstandard.ZstdCompressor]:
    """One for each template, and one without a dictionary."""
    known = [zstandard.ZstdCompressionDict(text.lower().encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
             for _, text, _ in templates()[0]]
    return [*(zstandard.ZstdCompressor(level=LEVEL, dict_data=d) for d in known), zstandard.ZstdCompressor(level=LEVEL)]


@lru_cache(maxsize=REMEMBERED // 10)
def ranking(block: str) -> list[tuple[int, int]]:
    """All templates by the bytes that each saves in a block, as (bytes, template), the best first
    and the longer one first among equals."""
    data, table = block.lower().encode(), templates()[0]
    *sizes, plain = (len(c.compress(data)) for c in compressors())
    return sorted(((plain - size, i) for i, size in enumerate(sizes)), key=lambda r: (-r[0], -len(table[r[1]][2]), r[1]))


@lru_cache(maxsize=REMEMBERED)
def wording_difference(ours: tuple[str, ...], template: int) -> tuple[list[str], list[str], int, int]:
    """Words of a short template that a passage lacks, words that it adds in their midst, and
    the first and last word (excluded) that they share."""
    theirs = templates()[0][template][2]
    steps = SequenceMatcher(None, theirs, ours, autojunk=False).get_opcodes()
    missing = [w for kind, a, b, _, _ in steps if kind in ("delete", "replace") for w in theirs[a:b]]
    same = [(c, d) for kind, _, _, c, d in steps if kind == "equal"]
    first, last = (same[0][0], same[-1][1]) if same else (0, 0)
    added = [w for kind, _, _, c, d in steps if kind in ("insert", "replace") for w in ours[max(c, first):min(d, last)]]
    return missing, added, first, last


@lru_cache(maxsize=1)
def name_words() -> set[str]:
    return {w for notices in NOTICES.values() for n in notices for w in words(n)} | JOINING | FREE_WORDS


def linked(found: list[str], start: int, end: int) -> bool:
    """Whether the words from ``start`` to ``end`` or the names around them speak of a license."""
    if LINKS & set(found[start:end]):
        return True
    for step, i in ((-1, start - 1), (1, end)):
        while 0 <= i < len(found) and found[i] in name_words() | LINKS:
            if found[i] in LINKS:
                return True
            i += step
    return False


def short_candidates(found: list[str]) -> Iterator[tuple[int, int, int, Callable]]:
    """Where all telling words of a short notice stand together: its template, the first and last
    word (excluded) of the place, and a function that compares the wording."""
    table, short, _ = templates()
    for i, word in enumerate(found):
        for template, core in short.get(word, ()):
            parts = table[template][2]
            telling = set(parts) - FREE_WORDS
            start, end = max(0, i - core), min(len(found), i + len(parts) - core + SLACK)
            if telling <= set(found[start:end]) and (len(telling) >= CLEAR_NAME or "-" in word or linked(found, i, i + 1)):
                yield template, start, end, partial(short_wording, found, template, i, core)


def short_wording(found: list[str], template: int, i: int, core: int) -> tuple[int, int, list[str], list[str]] | None:
    """The words from and to which a short notice stands around word ``i``, and how its wording
    differs; nothing if more than free words do."""
    length = len(templates()[0][template][2])
    # What stands before the name may belong to another name.
    for begin in (max(0, i - core), i):
        missing, added, first, last = wording_difference(tuple(found[begin:i + length - core + SLACK]), template)
        if not set(missing + added) - FREE_WORDS and begin + first <= i < begin + last:
            return begin + first, begin + last, missing, added
    return None


def first_kind(parts: list[str]) -> str | None:
    """Which General Public License (GNU, Lesser, Affero ...) a passage names first."""
    return next((a for a, b in zip(parts, parts[1:]) if b == "general"), None)


def long_candidates(found: list[str]) -> Iterator[tuple[int, int, int, Callable]]:
    """Like ``short_candidates``, for places that have half the runs of a header or license text."""
    table, _, runs = templates()
    hits = defaultdict(list)
    for i, run in enumerate(zip(*(found[k:] for k in range(RUN)))):
        if run in runs:
            for template, place in runs[run]:
                hits[template].append((i - place, i, place))
    for template, shifts in hits.items():
        parts = table[template][2]
        shifts.sort()
        starts, tried = [s for s, _, _ in shifts], []
        # Runs that belong together are shifted alike, but for words added or left out.
        width = int(2 * TOLERANCE * len(parts)) + 2
        sizes = [(at - bisect_right(starts, s + width), at) for at, s in enumerate(starts)]
        for size, at in sorted(sizes):
            if -2 * size < len(parts):
                break
            if any(abs(starts[at] - s) <= width for s in tried):
                continue
            tried.append(starts[at])
            places, origins = zip(*((i, place) for _, i, place in shifts[at:at - size]))
            theirs = parts[min(origins):max(origins) + RUN] if len(parts) >= EXCERPT else parts
            first, last = min(places), max(places) + RUN
            yield template, first, last, partial(long_wording, found, first, last, theirs, theirs is parts)


def long_wording(found: list[str], first: int, last: int, theirs: list[str],
                 whole: bool) -> tuple[int, int, list[str], list[str]] | None:
    """Like ``short_wording``, for a header or license text: few words may differ, but neither
    the license's name nor, in a ``whole`` template, a version."""
    ours = found[first:last]
    missing = list((Counter(theirs) - Counter(ours)).elements())
    added = list((Counter(ours) - Counter(theirs)).elements())
    if (max(len(missing), len(added)) > TOLERANCE * len(theirs) or first_kind(ours) != first_kind(theirs)
            or whole and any(w[0].isdigit() for w in missing)):
        return None
    return first, last, missing, added


def recognise(text: str) -> list[dict]:
    """All notices of a text in its order, each with its license, the lines it stands on, the
    bytes its template saves in the block around it, the differences in wording and its place
    (characters from 0)."""
    found = words(text)
    candidates = sorted((*short_candidates(found), *long_candidates(found)), key=lambda c: c[1:3])
    if not candidates:
        return []
    places, table, taken = [m.span() for m in WORD.finditer(text)], templates()[0], []
    blocks = []
    for template, first, last, compare in candidates:
        if not blocks or first >= blocks[-1][1]:
            blocks.append([first, last, defaultdict(list)])
        blocks[-1][1] = max(blocks[-1][1], last)
        blocks[-1][2][template].append(compare)
    for block_start, block_end, possible in blocks:
        notices = []
        for saved, template in ranking(text[places[block_start][0]:places[block_end - 1][1]]):
            for first, last, missing, added in filter(None, (compare() for compare in possible.get(template, ()))):
                start, end = places[first][0], places[last - 1][1]
                if all(end <= n["start"] or n["end"] <= start for n in notices):
                    line_end = text.find("\n", end)
                    line = text[text.rfind("\n", 0, start) + 1:line_end if line_end >= 0 else len(text)].removesuffix("\r")
                    notices.append({"license": table[template][0], "line": line, "saved_bytes": saved,
                                    "missing": " ".join(missing), "added": " ".join(added), "start": start, "end": end})
        taken += notices
    return sorted(taken, key=lambda n: n["start"])


def find_notices(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id`` and ``notices`` of every row: each license notice, in the text's order.

    Every text is searched as a whole. Null and empty texts have no notices, repeated rows have
    the same ones, and other columns of ``docs`` play no part.
    """
    id_type = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct({"license": pa.string(), "line": pa.string(), "saved_bytes": pa.int32(),
                                   "missing": pa.string(), "added": pa.string(), "start": pa.int32(), "end": pa.int32()}))
        for batch in batches:
            found = [recognise(text) if text else [] for text in batch["text"].to_pylist()]
            yield pa.record_batch({"id": batch["id"], "notices": pa.array(found, kind)})

    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(run, f"id {id_type}, {RESULT}")


def document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licenses that each document states, with the lines that state them."""
    found = find_notices(read_corpus(spark, base_dir, "documents").select("doc_id", "text"))
    return found.select(F.col("id").alias("doc_id"), F.array_join(F.array_sort(F.array_distinct(
        F.transform("notices", lambda n: n["license"]))), ",").alias("licenses"), "notices")
