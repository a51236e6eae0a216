"""License notices in documents, found by patience alignment with templates."""

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

# Notices as they stand in published works, by SPDX identifier or, where there is none, by name.
TEMPLATES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "CC-BY-4.0": "Licensed under CC BY 4.0",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "CC-BY-NC-SA-4.0": "Licensed under CC BY-NC-SA 4.0",
    "CC0-1.0": "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work",
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3",
    "MIT": "Released under the MIT License",
    "MIT-text": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
                "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
                "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
                "permit persons to whom the Software is furnished to do so, subject to the following conditions",
    "Apache-2.0-text": "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
                       "compliance with the License. You may obtain a copy of the License at "
                       "http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, "
                       "software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS "
                       "OF ANY KIND, either express or implied. See the License for the specific language governing permissions and "
                       "limitations under the License.",
    "GPL-2.0-text": "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General "
                    "Public License as published by the Free Software Foundation; either version 2 of the License, or (at your "
                    "option) any later version",
    "GPL-3.0-text": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
                    "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
                    "option) any later version",
    "LGPL-2.1": "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
                "General Public License as published by the Free Software Foundation; either version 2.1 of the License, or "
                "(at your option) any later version",
    "LGPL-3.0": "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser "
                "General Public License as published by the Free Software Foundation, either version 3 of the License, or (at "
                "your option) any later version",
    "AGPL-3.0": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero "
                "General Public License as published by the Free Software Foundation, either version 3 of the License, or (at "
                "your option) any later version",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
               "was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
    "BSD-2-Clause": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
                    "the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, "
                    "this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the "
                    "above copyright notice, this list of conditions and the following disclaimer in the documentation and/or "
                    "other materials provided with the distribution.",
    "BSD-3-Clause": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
                    "the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, "
                    "this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the "
                    "above copyright notice, this list of conditions and the following disclaimer in the documentation and/or "
                    "other materials provided with the distribution. 3. Neither the name of the copyright holder nor the names of "
                    "its contributors may be used to endorse or promote products derived from this software without specific "
                    "prior written permission.",
    "ISC": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
           "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "Unlicense": "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, "
                 "publish, use, compile, sell, or distribute this software, either in source code form or as a compiled "
                 "binary, for any purpose, commercial or non-commercial, and by any means.",
    "all-rights-reserved": "All rights reserved",
}
FOUND = "doc_id long, license string, coverage double, start_word int, end_word int, notice string"
WORD = re.compile(r"\w+(?:[.\-]\w+)*")


def words_of(text: str) -> list[str]:
    return WORD.findall(text.lower())


def patience_align(text: list[str], template: list[str]) -> list[tuple[int, int]]:
    """Positions (text, template) of aligned equal words, ascending in both.

    Words that stand once on each side are anchors; the longest run of them that ascends in
    both stays, and the gaps between its members are aligned the same way. A gap without
    anchors is matched from its two ends.
    """
    aligned, todo = [], [(0, len(text), 0, len(template))]
    while todo:
        i, i_end, j, j_end = todo.pop()
        while i < i_end and j < j_end and text[i] == template[j]:
            aligned.append((i, j))
            i, j = i + 1, j + 1
        while i < i_end and j < j_end and text[i_end - 1] == template[j_end - 1]:
            i_end, j_end = i_end - 1, j_end - 1
            aligned.append((i_end, j_end))
        if i == i_end or j == j_end:
            continue
        left, right = Counter(text[i:i_end]), Counter(template[j:j_end])
        at = {w: k for k, w in enumerate(text[i:i_end], i) if left[w] == 1 and right[w] == 1}
        anchors = longest_ascent([(at[w], k) for k, w in enumerate(template[j:j_end], j) if w in at])
        if not anchors:
            continue
        aligned += anchors
        for (a, b), (c, d) in zip([(i - 1, j - 1), *anchors], [*anchors, (i_end, j_end)]):
            todo.append((a + 1, c, b + 1, d))
    return sorted(aligned)


def longest_ascent(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest subsequence whose first members ascend, by patience sorting."""
    tops, piles, back = [], [], {}
    for pair in pairs:
        k = bisect_left(tops, pair[0])
        tops[k:k + 1], piles[k:k + 1] = [pair[0]], [pair]
        back[pair] = piles[k - 1] if k else None
    out, pair = [], piles[-1] if piles else None
    while pair:
        out.append(pair)
        pair = back[pair]
    return out[::-1]


class Template:
    """A notice's words, and those of which every text that covers enough of it holds at least one."""

    def __init__(self, name: str, text: str, coverage: float):
        self.name, self.words, self.coverage = name, words_of(text), coverage
        self.distinct = set(self.words)
        counts, self.telling, held = Counter(self.words), set(), 0
        for word in sorted(self.distinct, key=lambda w: (-len(w), w)):
            self.telling.add(word)
            held += counts[word]
            if held > (1 - coverage) * len(self.words) + 1e-9:
                break

    def found_in(self, text: list[str], places: list[int]) -> Iterator[tuple[float, int, int]]:
        """Coverage, first word and end of each notice around the given places of telling words."""
        size, done = len(self.words), 0
        for place in places:
            if place < done:
                continue
            # The notice may begin a template's length before its first telling word.
            start = max(done, place - size)
            best = self._best(text, start, place)
            if best:
                yield best
                done = best[2]

    def _best(self, text: list[str], start: int, place: int) -> tuple[float, int, int] | None:
        size = len(self.words)
        aligned = patience_align(text[start:place + size + size // 4], self.words)
        while aligned and aligned[-1][0] - aligned[0][0] + 1 > 1.5 * size:
            # Words picked up far from the notice: leave the end with the wider gap.
            head, tail = aligned[1][0] - aligned[0][0], aligned[-1][0] - aligned[-2][0]
            aligned = aligned[1:] if head >= tail else aligned[:-1]
        share = len(aligned) / size
        return (share, start + aligned[0][0], start + aligned[-1][0] + 1) if aligned and share >= self.coverage else None


def notices(text: str | None, templates: list[Template]) -> list[tuple[str, float, int, int, str]]:
    """License, coverage, first word, end and words of each notice; of overlapping ones the best, of equal ones the longest."""
    lowered = (text or "").lower()
    likely = [t for t in templates if any(w in lowered for w in t.telling)]
    if not likely:
        return []
    words = words_of(lowered)
    places: dict[str, list[int]] = {w: [] for t in likely for w in t.telling}
    for k, word in enumerate(words):
        if word in places:
            places[word].append(k)
    found = [(share, end - start, t.name, start, end) for t in likely
             for share, start, end in t.found_in(words, sorted(k for w in t.telling for k in places[w]))]
    kept: list[tuple] = []
    for notice in sorted(found, key=lambda n: (-n[0], -n[1], n[2], n[3])):
        if all(notice[4] <= k[3] or notice[3] >= k[4] for k in kept):
            kept.append(notice)
    return [(name, share, start, end, " ".join(words[start:end])) for share, _, name, start, end in sorted(kept, key=lambda n: n[3])]


def license_notices(docs: DataFrame, templates: dict[str, str] | None = None, coverage: float = 0.9) -> DataFrame:
    """License notices in the whole texts of all documents, one row for each.

    Returns ``doc_id``, ``license``, ``coverage`` (the share of the template's words that the
    notice has in order), ``start_word``, ``end_word`` (words counted from 0, the end not
    included) and ``notice``. ``templates`` maps names to wordings, by default ``TEMPLATES``.
    Null and empty texts have no notices; a notice repeated in a text has a row each time.
    """
    wanted = [t for t in (Template(n, w, coverage) for n, w in (TEMPLATES if templates is None else templates).items()) if t.words]

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(doc_id, *n) for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]) for n in notices(text.as_py(), wanted)]
            kinds = pa.int64(), pa.string(), pa.float64(), pa.int32(), pa.int32(), pa.string()
            names = ["doc_id", "license", "coverage", "start_word", "end_word", "notice"]
            yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds)], names)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(scan, FOUND)
