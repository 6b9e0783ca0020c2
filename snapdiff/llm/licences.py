"""Licence statements in text, by Dice coefficient over word bigrams.

Texts are reduced to lower-case words, so that line breaks, comment marks and
mark-up do not matter, and compared with templates: short notices and the
operative paragraphs of common licences.  A statement may stand anywhere in a
text: every run of words that begins and ends with a word pair of the template
is weighed.  The coefficient can only reach the threshold if the run is about
as long as the template and shares most of its pairs, which leaves few runs to
weigh.  It can also not lack all of a template's telling words, which rules out
most texts before any bigram is formed.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_DICE = 0.8

#: Licence names with the wording that grants them.  Words in brackets tell the licence from others with the same wording,
#: so a statement must have them as they stand.
TEMPLATES = (
    ("MIT", "Released under the [MIT License]."),
    ("MIT", "Licensed under the [MIT License]."),
    ("MIT", "This project is licensed under the terms of the [MIT license]."),
    (
        "MIT",
        'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated '
        'documentation files (the "Software"), to deal in the Software without restriction, including without limitation '
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
        "permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    ),
    ("Apache-2.0", "Licensed under the [Apache License], Version [2.0]."),
    (
        "Apache-2.0",
        'Licensed under the [Apache License], Version [2.0] (the "License"); you may not use this file except in compliance with '
        "the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    ("GPL-3.0", "This work is licensed under the [GNU General] Public License, [version 3]."),
    (
        "GPL-3.0",
        "This program is free software: you can redistribute it and/or modify it under the terms of the [GNU General] Public "
        "License as published by the Free Software Foundation, either [version 3] of the License, or (at your option) any "
        "later version.",
    ),
    (
        "GPL-2.0",
        "This program is free software; you can redistribute it and/or modify it under the terms of the [GNU General] Public "
        "License as published by the Free Software Foundation; either [version 2] of the License, or (at your option) any "
        "later version.",
    ),
    (
        "BSD",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met:",
    ),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the [Mozilla Public] License, v. [2.0]. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
    ),
    ("CC-BY-4.0", "Licensed under CC [BY 4.0]."),
    ("CC-BY-SA-4.0", "Licensed under CC [BY-SA 4.0]."),
    ("CC-BY-NC-4.0", "Licensed under CC [BY-NC 4.0]."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons [Attribution 4.0] International License."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons [Attribution-ShareAlike 4.0] International License."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons [Attribution-NonCommercial 4.0] International License."),
    ("MIT", "Distributed under the [MIT License]."),
    (
        "MIT",
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the "
        "Software.",
    ),
    ("Apache-2.0", "Licensed under the [Apache License 2.0]."),
    (
        "Apache-2.0",
        'Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an '
        '"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific '
        "language governing permissions and limitations under the License.",
    ),
    ("GPL-2.0", "This work is licensed under the [GNU General] Public License, [version 2]."),
    ("LGPL-2.1", "This work is licensed under the GNU [Lesser General] Public License, version [2.1]."),
    ("LGPL-3.0", "This work is licensed under the GNU [Lesser General] Public License, [version 3]."),
    ("AGPL-3.0", "This work is licensed under the GNU [Affero General] Public License, [version 3]."),
    (
        "LGPL-2.1",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU [Lesser General] "
        "Public License as published by the Free Software Foundation; either version [2.1] of the License, or (at your option) "
        "any later version.",
    ),
    (
        "LGPL-2.0",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU [Library General] "
        "Public License as published by the Free Software Foundation; either [version 2] of the License, or (at your option) "
        "any later version.",
    ),
    (
        "LGPL-3.0",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU [Lesser General] "
        "Public License as published by the Free Software Foundation, either [version 3] of the License, or (at your option) "
        "any later version.",
    ),
    (
        "AGPL-3.0",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU [Affero General] "
        "Public License as published by the Free Software Foundation, either [version 3] of the License, or (at your option) "
        "any later version.",
    ),
    ("BSD", "Licensed under the [BSD License]."),
    ("BSD", "Use of this source code is governed by a [BSD style] license that can be found in the LICENSE file."),
    (
        "BSD",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the following "
        "disclaimer.",
    ),
    (
        "BSD",
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following "
        "disclaimer in the documentation and/or other materials provided with the distribution.",
    ),
    (
        "BSD",
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
        "derived from this software without specific prior written permission.",
    ),
    ("MPL-2.0", "Licensed under the [Mozilla Public] License, version [2.0]."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    (
        "Unlicense",
        "Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source code form or "
        "as a compiled binary, for any purpose, commercial or non-commercial, and by any means.",
    ),
    ("CC0-1.0", "Licensed under [CC0 1.0] Universal."),
    (
        "CC0-1.0",
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",
    ),
    (
        "CC0-1.0",
        "To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring rights to this "
        "software to the public domain worldwide. This software is distributed without any warranty.",
    ),
    (
        "Zlib",
        "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable "
        "for any damages arising from the use of this software.",
    ),
    (
        "Zlib",
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it "
        "and redistribute it freely, subject to the following restrictions:",
    ),
    ("BSL-1.0", "Distributed under the [Boost Software] License, Version 1.0."),
    (
        "BSL-1.0",
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and "
        'accompanying documentation covered by this license (the "Software") to use, reproduce, display, distribute, execute, and '
        "transmit the Software, and to prepare derivative works of the Software, and to permit third-parties to whom the Software "
        "is furnished to do so, all subject to the following:",
    ),
    (
        "EPL-1.0",
        "All rights reserved. This program and the accompanying materials are made available under the terms of the [Eclipse "
        "Public] License [v1.0] which accompanies this distribution, and is available at http://www.eclipse.org/legal/epl-v10.html",
    ),
    (
        "EPL-2.0",
        "This program and the accompanying materials are made available under the terms of the [Eclipse Public] License [2.0] "
        "which is available at https://www.eclipse.org/legal/epl-2.0/",
    ),
)

WORD = r"[\p{L}\p{N}]+"
GAP = r"[^\p{L}\p{N}]*"


def wording_pairs(wording: str) -> list[str]:
    """Neighbouring words of a lower-case template, punctuation ignored."""
    words = re.findall(r"[^\W_]+", wording.lower())
    return [f"{a} {b}" for a, b in zip(words, words[1:], strict=False)]


def word_pairs(words: Column) -> Column:
    """Neighbouring words of an array; empty for fewer than two words."""
    others = F.greatest(F.size(words) - 1, F.lit(0))
    return F.zip_with(F.slice(words, F.lit(1), others), F.slice(words, F.lit(2), others), lambda a, b: F.concat_ws(" ", a, b))


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value formed once however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def telling_words(wording: str, min_dice: float) -> set[str]:
    """Words of a template of which every passage that is alike enough has at least one.

    A passage at the threshold shares ``min_dice / (2 - min_dice)`` of the
    template's pairs or more, so words that make up more than the other pairs
    cannot all be missing.  Long words are taken first: they are rare elsewhere.
    """
    words = re.findall(r"[^\W_]+", wording.lower())
    pairs = list(zip(words, words[1:], strict=False))
    spare = len(set(pairs)) - len(pairs) * min_dice / (2 - min_dice) + 1e-9  # the bound itself may be reached
    chosen: set[str] = set()
    for word in sorted(set(words), key=lambda w: (-len(w), w)):
        if sum(not chosen.isdisjoint(pair) for pair in set(pairs)) > spare:
            break
        chosen.add(word)
    return chosen


def template(licence: str, wording: str, min_dice: float) -> Column:
    """A template's pairs, those that name the licence, and the bounds that the threshold sets for a statement."""
    pairs = wording_pairs(wording)
    naming = [pair for part in re.findall(r"\[(.*?)\]", wording) for pair in wording_pairs(part)]
    strings = lambda values: F.array(*map(F.lit, values)).cast("array<string>")
    return F.struct(
        F.lit(licence).alias("licence"),
        strings(pairs).alias("pairs"),
        strings(naming).alias("naming"),
        F.lit(len(pairs)).alias("size"),
        F.lit(math.ceil(len(pairs) * min_dice / (2 - min_dice) - 1e-9)).alias("least"),
        F.lit(math.floor(len(pairs) * (2 / min_dice - 1) + 1e-9)).alias("longest"),
    )


def statements(pairs: Column, t: Column, min_dice: float) -> Column:
    """For every place where a statement like template ``t`` can begin, the run of words from there that fits it best.

    ``rank`` is lowest for the run that shares most pairs with its template,
    less the pairs that only one of both has.
    """
    shared = F.transform(pairs, lambda p, i: F.when(F.array_contains(t["pairs"], p), F.struct(i.alias("at"), p.alias("pair"))))

    def best_from(ahead: Column) -> Column:
        begin = ahead[0]["at"]

        def run(kinds: Column, kind: Column, n: Column) -> Column:
            end = ahead[F.array_position(ahead["pair"], kind).cast("int") - 1]["at"]
            named = F.forall(t["naming"], lambda name: F.array_position(kinds, name).between(1, n + 1))
            both = lambda end: end - begin + 1 + t["size"]
            weighed = lambda end: F.struct(
                (both(end) - 3 * (n + 1)).alias("rank"), begin.alias("begin"), end.alias("end"), t["licence"].alias("licence"), (2 * (n + 1) / both(end)).alias("dice")
            )
            return F.when((n + 1 >= t["least"]) & named, bind(end, weighed))

        runs = bind(F.array_distinct(ahead["pair"]), lambda kinds: F.transform(kinds, lambda kind, n: run(kinds, kind, n)))
        return F.array_min(F.filter(runs, lambda r: r["dice"] >= min_dice))

    def best(hits: Column) -> Column:
        # a statement has enough shared pairs within its greatest length
        enough = lambda h, i: F.coalesce(F.get(hits, i + t["least"] - 1)["at"] - h["at"] < t["longest"], F.lit(False))
        begins = F.filter(F.transform(hits, lambda h, i: F.when(enough(h, i), i)), lambda i: i.isNotNull())
        return F.transform(begins, lambda i: bind(F.slice(hits, i + 1, t["longest"]), best_from))

    return F.filter(bind(F.filter(shared, lambda h: h.isNotNull()), best), lambda r: r.isNotNull())


def apart(runs: Column) -> Column:
    """Of runs that overlap, the first in order."""
    clear = lambda kept, r: ~F.exists(kept, lambda k: (k["begin"] <= r["end"] + 1) & (r["begin"] <= k["end"] + 1))
    return bind(F.array_sort(runs), lambda runs: F.aggregate(runs, F.slice(runs, 1, 0), lambda kept, r: F.when(clear(kept, r), F.concat(kept, F.array(r))).otherwise(kept)))


def scan_licences(docs: DataFrame, min_dice: float = MIN_DICE, id_column: str = "doc_id") -> DataFrame:
    """``(doc_id, start, licence, dice, passage)`` for every passage that states a licence.

    ``start`` is the number of characters before the passage.  Passages of a
    text do not overlap: the one that has most in common with its template is
    kept, ties go to the first.  NULL and empty texts state nothing; repeated
    rows are scanned each.  Nothing is shuffled.
    """
    templates = F.array(*[template(licence, wording, min_dice) for licence, wording in TEMPLATES])
    known = F.array(*map(F.lit, sorted({pair for _, wording in TEMPLATES for pair in wording_pairs(wording)})))
    telling = set().union(*(telling_words(wording, min_dice) for _, wording in TEMPLATES))
    telling = sorted(word for word in telling if not any(other != word and other in word for other in telling))

    def tells(text: Column) -> Column:
        return F.exists(F.array(F.lower(text)), lambda low: reduce(or_, (F.contains(low, F.lit(word)) for word in telling)))

    def stated(pairs: Column) -> Column:
        """All statements in a text, after a look at which templates it has enough pairs of."""
        fitting = lambda own: F.filter(templates, lambda t: F.size(F.array_intersect(own, t["pairs"])) >= t["least"])
        return apart(F.flatten(F.transform(bind(F.array_intersect(pairs, known), fitting), lambda t: statements(pairs, t, min_dice))))

    words = F.regexp_extract_all(F.lower("text"), F.lit(WORD), F.lit(0))
    found = docs.select(F.col(id_column).alias("doc_id"), "text").filter(tells(F.col("text")))
    found = found.select("doc_id", "text", F.explode(bind(word_pairs(words), stated)).alias("run"))
    from_here = F.slice(F.regexp_extract_all("text", F.lit(WORD + GAP), F.lit(0)), F.col("run.begin") + 1, F.length("text"))
    length = F.col("run.end") - F.col("run.begin") + 2
    passage = lambda parts: F.struct(
        (F.length("text") - F.length(F.array_join(parts, ""))).alias("start"),
        F.concat(F.array_join(F.slice(parts, F.lit(1), length - 1), ""), F.regexp_extract(F.element_at(parts, length), WORD, 0)).alias("passage"),
    )
    placed = found.select("doc_id", "run", F.explode(F.array(bind(from_here, passage))).alias("place"))
    return placed.select("doc_id", "place.start", "run.licence", "run.dice", "place.passage")
