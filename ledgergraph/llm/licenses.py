"""License notices in text, recognised by how well each license's wording compresses them.

Lines that speak of a license, copyright or permission start candidate
blocks.  Each block is compressed by itself and with each license's notices
as a raw dictionary; a notice shrinks most with its own license's wording.
Licenses are tried in order of that reduction, and the first whose wording
differs little from the block is confirmed: the names and versions in the
notice must all be there and no others among them.

Defined results: null text is empty and has no notices; rows with a null id
and repeated rows are scanned each; other columns are ignored.  Positions
are code points, the end exclusive.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from difflib import SequenceMatcher
from functools import cache

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession

from ledgergraph.llm.tables import read_table, texts


def _gnu(name: str, version: str) -> tuple[str, ...]:
    """Notices of a GNU license.  Only its name tells it from others of the same version."""
    published = "as published by the Free Software Foundation"
    return (
        f"This work is licensed under the GNU {name}, version {version}.",
        f"Released under the GNU {name} v{version}.",
        f"GNU {name} {published}, either version {version} of the License, or (at your option) any later version.",
        f"GNU {name} {published}, version {version} of the License.",
        f"GNU {name} version {version} {published}.",
        f"GNU {name} version {version}",
    )


def _bsd(numbers: tuple[str, str, str]) -> tuple[str, str]:
    """The conditions of the 2-clause and of the 3-clause license, numbered as given."""
    first, second, third = numbers
    two = (
        "Redistribution and use in source and binary forms, with or without modification, are permitted "
        f"provided that the following conditions are met: {first} Redistributions of source code must retain the "
        f"above copyright notice, this list of conditions and the following disclaimer. {second} Redistributions "
        "in binary form must reproduce the above copyright notice, this list of conditions and the following "
        "disclaimer in the documentation and/or other materials provided with the distribution."
    )
    return two, f"{two} {third} {_NO_ENDORSEMENT}"


_NO_ENDORSEMENT = (
    "Neither the name of the copyright holder nor the names of its contributors may be used to "
    "endorse or promote products derived from this software without specific prior written permission."
)
_BSD_2, _BSD_3 = zip(_bsd(("1.", "2.", "3.")), _bsd(("*", "*", "*")))

#: Customary notices by SPDX identifier.
_CUSTOMARY = {
    "MIT": (
        "MIT License",
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "This project is licensed under the terms of the MIT license.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
        "and associated documentation files",
    ),
    "Apache-2.0": (
        "Apache License Version 2.0, January 2004",
        "Licensed under the Apache License, Version 2.0.",
        "Released under the Apache License 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
        "except in compliance with the License.",
    ),
    "GPL-3.0": (*_gnu("General Public License", "3"), "Licensed under the GPL-3.0."),
    "GPL-2.0": (*_gnu("General Public License", "2"), "Licensed under the GPL-2.0."),
    "LGPL-3.0": (*_gnu("Lesser General Public License", "3"), "Licensed under the LGPL-3.0."),
    "LGPL-2.1": (*_gnu("Lesser General Public License", "2.1"), "Licensed under the LGPL-2.1."),
    "AGPL-3.0": (*_gnu("Affero General Public License", "3"), "Licensed under the AGPL-3.0."),
    "MPL-2.0": (
        "Licensed under the Mozilla Public License, Version 2.0.",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    "BSD-3-Clause": (
        "Released under the 3-Clause BSD License.",
        _NO_ENDORSEMENT,
        *_BSD_3,
    ),
    "BSD-2-Clause": ("Released under the 2-Clause BSD License.", *_BSD_2),
    "CC-BY-4.0": (
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ),
    "CC-BY-SA-4.0": (
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ),
    "CC-BY-NC-4.0": (
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ),
    "CC0-1.0": (
        "Released under CC0 1.0.",
        "dedicated to the public domain under CC0 1.0 Universal.",
        "To the extent possible under law, the author(s) have dedicated all copyright and related and "
        "neighboring rights to this software to the public domain worldwide.",
    ),
    "CC-BY-ND-4.0": (
        "Licensed under CC BY-ND 4.0.",
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.",
    ),
    "CC-BY-NC-SA-4.0": (
        "Licensed under CC BY-NC-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License.",
    ),
    "CC-BY-NC-ND-4.0": (
        "Licensed under CC BY-NC-ND 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License.",
    ),
    "ISC": (
        "ISC License",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
    ),
    "Unlicense": (
        "Released under the Unlicense.",
        "This is free and unencumbered software released into the public domain.",
    ),
    "EPL-2.0": (
        "Eclipse Public License v2.0",
        "made available under the terms of the Eclipse Public License 2.0",
    ),
}
NOTICES = {name: (f"SPDX-License-Identifier: {name}", *notices) for name, notices in _CUSTOMARY.items()}
#: Words that tell licenses apart, besides all words with a digit.
NAMES = frozenset(
    "mit apache gnu general lesser affero gpl lgpl agpl mozilla bsd clause cc by sa nc nd creative "
    "commons attribution sharealike noncommercial noderivatives isc unlicense eclipse epl mpl".split()
)
#: Share of a notice's words that may differ from the text.
MAX_DIFFERENCE = 0.2

_CUE = re.compile(r"[Ll]icen[sc]|LICEN[SC]|[Cc]opyright|COPYRIGHT|[Pp]ermission|PERMISSION|public domain|CC0|GPL|Redistribution and use")
_WORD = re.compile(r"[^\W_]+(?:\.[0-9]+)*")
_BLOCK_CHARS = 400
#: How far a notice goes on after its cue, lists of conditions aside.
_NOTICE_CHARS = 250
#: Lists of conditions are longer than other notices.
_CONDITIONS_CHARS = 1000

SCHEMA = (
    "doc_id bigint, license string, start bigint, end bigint, bytes_saved bigint, "
    "n_differences bigint, differences string"
)


def _telling(word: str) -> bool:
    return word in NAMES or any(c.isdigit() for c in word)


@cache
def _compressors() -> tuple[zstandard.ZstdCompressor, dict[str, zstandard.ZstdCompressor]]:
    def compressor(notices: tuple[str, ...]) -> zstandard.ZstdCompressor:
        raw = zstandard.ZstdCompressionDict("\n".join(notices).encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        return zstandard.ZstdCompressor(dict_data=raw)

    return zstandard.ZstdCompressor(), {name: compressor(notices) for name, notices in NOTICES.items()}


def ranked_licenses(block: str) -> list[tuple[int, str]]:
    """(bytes saved by the license's wording, license), most first."""
    raw = block.encode()
    plain, by_license = _compressors()
    alone = len(plain.compress(raw))
    saved = [(alone - len(c.compress(raw)), name) for name, c in by_license.items()]
    return sorted((s for s in saved if s[0] > 0), key=lambda s: (-s[0], s[1]))


def _differences(notice: list[str], words: list[str]) -> tuple[int, int, list[str]] | None:
    """Where ``notice`` stands in ``words`` and how the wording differs there;
    None if a telling word differs or too many others do."""
    matcher = SequenceMatcher(None, notice, words, autojunk=False)
    same = [m for m in matcher.get_matching_blocks() if m.size]
    if not same:
        return None
    start, end = same[0].b, same[-1].b + same[-1].size
    changes = []
    for op, a, b, c, d in SequenceMatcher(None, notice, words[start:end], autojunk=False).get_opcodes():
        if op != "equal":
            changes += [f"-{w}" for w in notice[a:b]] + [f"+{w}" for w in words[start + c : start + d]]
    if len(changes) > MAX_DIFFERENCE * len(notice) or any(_telling(c[1:]) for c in changes):
        return None
    return start, end, changes


@cache
def _notice_words() -> dict[str, list[list[str]]]:
    return {name: [[w.lower() for w in _WORD.findall(n)] for n in notices] for name, notices in NOTICES.items()}


def _possible(notice: list[str], present: set[str]) -> bool:
    """Whether enough of the notice's words are there, in whatever order."""
    absent = [w for w in notice if w not in present]
    return len(absent) <= MAX_DIFFERENCE * len(notice) and not any(map(_telling, absent))


def _confirmed(text: str, start: int, end: int, at_start: bool = False) -> tuple[str, int, int, int, list[str]] | None:
    """The notice between two places whose license saves most bytes; ``at_start`` takes only one that begins there."""
    block = text[start:end]
    found = [(m[0].lower(), *m.span()) for m in _WORD.finditer(block)]
    words = [w for w, _, _ in found]
    present = set(words)
    possible = {name: kept for name, n in _notice_words().items() if (kept := [w for w in n if _possible(w, present)])}
    for saved, name in ranked_licenses(block) if possible else ():
        fits = [_differences(n, words) for n in possible.get(name, ())]
        if fits := [d for d in fits if d and not (at_start and d[0])]:
            first, last, changes = min(fits, key=lambda d: (len(d[2]), d[0] - d[1]))
            return name, start + found[first][1], start + found[last - 1][2], saved, changes
    return None


def find_notices(text: str, free: int = 0, stop: int | None = None) -> Iterator[tuple[str, int, int, int, list[str]]]:
    """(license, start, end, bytes saved, differences) for each notice between two places, in order."""
    stop = len(text) if stop is None else stop
    searched = 0
    for cue in _CUE.finditer(text, free, stop):
        conditions = cue[0].startswith("Redistribution")
        # A block that holds no notice isn't searched again for each of its cues.
        if cue.start() < free or (cue.end() + _NOTICE_CHARS <= searched and not conditions):
            continue
        # The notice may begin before the cue, at most from the start of the line before.
        line = max(free, text.rfind("\n", free, cue.start()))
        start = max(free, text.rfind("\n", free, line) + 1, cue.start() - _BLOCK_CHARS)
        end = min(cue.end() + (_CONDITIONS_CHARS if conditions else _BLOCK_CHARS), stop)
        if notice := _confirmed(text, start, end):
            # It may go on after the block, and another one may stand before it.
            begin = notice[1]
            whole = _confirmed(text, begin, min(begin + _CONDITIONS_CHARS, stop), at_start=True)
            if whole and whole[2] > notice[2]:
                notice = whole
            yield from find_notices(text, start, begin)
            yield notice
            free = notice[2]
        else:
            searched = end if end < stop else stop + _NOTICE_CHARS


def license_notices(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each license notice in the documents."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "license", "start", "end", "bytes_saved", "n_differences", "differences"]
        for b in batches:
            rows = [
                (doc_id, name, start, end, saved, len(changes), " ".join(changes))
                for doc_id, text in zip(b.column(0).to_pylist(), b.column(1).to_pylist())
                for name, start, end, saved, changes in find_notices(text)
            ]
            if rows:
                types = [pa.string() if n in ("license", "differences") else pa.int64() for n in names]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    return texts(docs, id_col, text_col).mapInArrow(scan, SCHEMA)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Every license notice in the documents, with its place and wording differences."""
    return license_notices(read_table(spark, folder, "documents"))
