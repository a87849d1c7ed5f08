"""Which licence each file of a tree is under.

Every line, sentence and paragraph of a file is compared with licence notices, source
headers and the wording of licence texts by the cosine of their sparse TF-IDF vectors.
Most text is passed over quickly and without loss: a passage can't reach the threshold
unless its terms hold enough of a notice's weight, and nor can any part of it.
SPDX-License-Identifier lines state the licences they name, with score 1.

A file keeps the licence that its own text states.  Other files inherit from the
nearest directory above them, their own first, that holds a licence file (LICENSE,
COPYING, NOTICE and the like).  Directories look up their ancestors once, however
many files they hold.

Files without a path state their own licence only.  Null and empty texts state none.
A passage that cites another version than the notice it resembles states that version;
one that denies a licence ("not released under ...") states none.  Of several licences in a text the best match counts, then the first by name; of several
licence files in a directory likewise, then the first path.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Sequence
from functools import lru_cache
from math import log, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from foodlens.llm.staging import staged

THRESHOLD = 0.6
LICENSE_FILE = r"(?i)^(un)?(licen[cs]e|copying|copyright|notice)([-._].*)?$"
#: Licence and notice; a licence may have several notices.
NOTICES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "Released into the public domain under CC0 1.0."),
    # Source headers
    *((name, f"This {work} is free software{mark} you can redistribute it and/or modify it under the terms of the GNU {kind} "
             f"as published by the Free Software Foundation, {version}")
      for name, work, mark, kind, number in (
          ("GPL-2.0", "program", ";", "General Public License", "2"), ("GPL-3.0", "program", ":", "General Public License", "3"),
          ("LGPL-2.1", "library", ";", "Lesser General Public License", "2.1"), ("LGPL-2.1", "program", ";", "Lesser General Public License", "2.1"),
          ("LGPL-3.0", "library", ":", "Lesser General Public License", "3"), ("LGPL-3.0", "program", ":", "Lesser General Public License", "3"),
          ("AGPL-3.0", "program", ":", "Affero General Public License", "3"))
      for version in (f"either version {number} of the License, or (at your option) any later version.", f"version {number}.")),
    # Licence texts
    ("Apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/"),
    ("GPL-2.0", "GNU GENERAL PUBLIC LICENSE Version 2, June 1991"),
    ("GPL-3.0", "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("LGPL-2.1", "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999"),
    ("LGPL-3.0", "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("AGPL-3.0", "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007"),
    ("GPL-1.0", "GNU GENERAL PUBLIC LICENSE Version 1, February 1989"),
    ("LGPL-2.0", "GNU LIBRARY GENERAL PUBLIC LICENSE Version 2, June 1991"),
    ("GFDL-1.2", "GNU Free Documentation License Version 1.2, November 2002"),
    ("GFDL-1.3", "GNU Free Documentation License Version 1.3, 3 November 2008"),
    ("Artistic-1.0", "The intent of this document is to state the conditions under which a Package may be copied, such that the Copyright "
                     "Holder maintains some semblance of artistic control over the development of the package, while giving the users of "
                     "the package the right to use and distribute the Package in a more-or-less customary fashion, plus the right to make "
                     "reasonable modifications."),
    ("MPL-1.1", "Mozilla Public License Version 1.1"),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation "
            "files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, "
            "modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the "
            "Software is furnished to do so, subject to the following conditions:"),
    ("BSD-3-Clause", "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
                     "products derived from this software without specific prior written permission."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
            "provided that the above copyright notice and this permission notice appear in all copies."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    *((f"CC-{code}-4.0", text) for code, words in (
        ("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"), ("BY-ND", "Attribution-NoDerivatives"),
        ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"), ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"))
      for text in (f"This work is licensed under a Creative Commons {words} 4.0 International License.",
                   f"Creative Commons {words} 4.0 International Public License", f"Licensed under CC {code} 4.0.")),
    ("CC0-1.0", "Creative Commons CC0 1.0 Universal"),
    ("Apache-1.1", "Apache License, Version 1.1"),
    ("BSL-1.0", "Boost Software License - Version 1.0 - August 17th, 2003"),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    ("EPL-2.0", "Eclipse Public License - v 2.0"),
    ("EUPL-1.2", "Licensed under the EUPL, Version 1.2."),
    ("EUPL-1.2", "European Union Public Licence v. 1.2"),
)
#: Words of any text; they weigh nothing.
EVERYDAY = frozenset("a an and any are as at be for from has have in is it its not of on or so that the their they this to was were which with you".split())
#: A version as licences are cited with it, and as it ends their names.
_VERSION = re.compile(r"(?i)(?:\bversion|\bv|licen[cs]e|attribution[\w-]*|\bcc[ -][\w-]+|\bcc0|\beupl)[\s,.-]{0,3}(?:v\.?\s?)?(\d(?:\.\d)?)(?![\d\w]|\.\d)")
_NAMED_VERSION = re.compile(r"\d+(?:\.\d+)*$")
_DENIED = re.compile(r"(?i)\b(?:not|never|no longer)\s+(?:\w+\s+)?(?:licen[cs]ed|released|distributed|covered|available|published)\b")
_TERM = re.compile(r"[a-z0-9]+(?:[-.][a-z0-9]+)*")
_PARAGRAPH = re.compile(r"\n[^\w\n]*\n")  # lines of comment marks part paragraphs too
_SENTENCE = re.compile(r"(?<!\W)[^\w.!?]*+[.!?](?!\w)\W*+(?=[A-Z])")
_SPDX = re.compile(r"(?im)\bSPDX-License-Identifier:[ \t]*([(]*[a-z0-9][\w.+-]*[)]*(?:[ \t]+(?:and|or|with)[ \t]+[(]*[a-z0-9][\w.+-]*[)]*)*)[^\w\n]*$")


class Notices:
    """TF-IDF vectors of the notices."""

    def __init__(self, notices: Sequence[tuple[str, str]], threshold: float):
        terms = [Counter(_TERM.findall(text.lower())) for _, text in notices]
        found = Counter(t for own in terms for t in own)
        self.names = [name for name, _ in notices]
        self.spelled = {name.lower(): name for name in self.names}
        self.unseen = log(1 + len(notices)) + 1
        self.idf = {t: log((1 + len(notices)) / (1 + n)) + 1 for t, n in found.items()} | dict.fromkeys(EVERYDAY, 0.0)
        self.threshold = threshold
        self.row = {t: i for i, t in enumerate(found)}
        self.weights = np.zeros((len(found), len(notices)))
        for i, own in enumerate(terms):
            for t, n in own.items():
                self.weights[self.row[t], i] = n * self.idf[t]
        self.weights /= np.maximum(np.sqrt((self.weights ** 2).sum(axis=0)), 1e-9)
        self.squares = self.weights ** 2

    def may_match(self, terms: list[str]) -> bool:
        """Whether a passage of some of these terms can reach the threshold."""
        rows = [self.row[t] for t in self.row.keys() & terms]
        return bool(rows) and self.squares[rows].sum(axis=0).max() >= self.threshold ** 2 - 1e-9

    def match(self, terms: list[str]) -> tuple[float, str]:
        """The negative cosine and the name of the notice nearest to a passage.  One term
        in common is not enough, as "mit" is also a German word."""
        counts = Counter(terms)
        norm = sqrt(sum((n * self.idf.get(t, self.unseen)) ** 2 for t, n in counts.items()))
        known = [t for t in counts if t in self.row]
        weights = self.weights[[self.row[t] for t in known]]
        scores = np.array([counts[t] * self.idf[t] for t in known]) @ weights / norm * (np.count_nonzero(weights, axis=0) > 1)
        return min(zip((-scores.round(9)).tolist(), self.names))

    @staticmethod
    def refined(name: str, passage: str, text: str) -> str:
        """The licence that a passage means by wording it shares with ``name``: the version
        it cites, and BSD without the clause on endorsement."""
        cited = [v if "." in v else f"{v}.0" for v in _VERSION.findall(passage)]
        own = _NAMED_VERSION.search(name)
        if own and cited and own[0] not in cited:
            return name[:own.start()] + cited[0]
        if name == "BSD-3-Clause" and "redistributions in binary form" in text and "neither the name" not in text:
            return "BSD-2-Clause"
        return name

    def named(self, text: str) -> list[str]:
        """The licences in SPDX lines; exceptions and later versions don't count."""
        ids = [x for found in _SPDX.findall(text) for x in re.findall(r"[\w.+-]+", re.sub(r"(?i)\swith\s+\S+", "", found))]
        ids = [re.sub(r"(?i)(-only|-or-later|\+)$", "", x) for x in ids if x.lower() not in ("and", "or", "none", "noassertion")]
        return [self.spelled.get(x.lower(), x) for x in ids]

    def best(self, text: str) -> tuple[str, float] | None:
        """The licence that a text states, with its cosine."""
        found = [(-1.0, name) for name in self.named(text)] if "spdx-license-identifier" in (lower := text.lower()) else []
        if self.may_match(_TERM.findall(lower)):
            paragraphs = dict.fromkeys(_PARAGRAPH.split(text))
            for paragraph in paragraphs:
                if len(paragraphs) == 1 or self.may_match(_TERM.findall(paragraph.lower())):
                    for passage in dict.fromkeys([paragraph, *paragraph.split("\n"), *_SENTENCE.split(paragraph)]):
                        terms = _TERM.findall(passage.lower())
                        if self.may_match(terms) and not _DENIED.search(passage):
                            score, name = self.match(terms)
                            found.append((score, self.refined(name, passage, lower) if -score >= self.threshold else name))
        score, name = min(found, default=(0.0, ""))
        return (name, min(1.0, -score)) if -score >= self.threshold else None


@lru_cache(maxsize=2)
def _notices(notices: tuple[tuple[str, str], ...], threshold: float) -> Notices:
    return Notices(notices, threshold)


def stated_license(text: Column, notices: Sequence[tuple[str, str]] = NOTICES, threshold: float = THRESHOLD) -> Column:
    """Struct of the licence a text states and its score; null if it states none."""
    notices = tuple(notices)

    def scanned(texts: pa.Array) -> pa.Array:
        known = _notices(notices, threshold)
        found = [known.best(t) if t else None for t in texts.to_pylist()]
        return pa.array([f and {"license": f[0], "score": f[1]} for f in found],
                        pa.struct([("license", pa.string()), ("score", pa.float64())]))

    return F.arrow_udf(scanned, "struct<license: string, score: double>").asNondeterministic()(text)


def _parent(path: Column) -> Column:
    """Directory of a path, without a closing slash; empty at the top."""
    return F.regexp_extract(path, r"(?s)^(.*)/[^/]*$", 1)


def license_of_files(files: DataFrame, key: str = "doc_id", path: str = "path", text: str = "text",
                     notices: Sequence[tuple[str, str]] = NOTICES, threshold: float = THRESHOLD) -> DataFrame:
    """One row per file: doc_id, path, license, score, and the path of the file that
    states it (stated_in); null where no licence is known."""
    rows = staged(files.select(
        F.col(key).alias("doc_id"), F.col(path).cast("string").alias("path"),
        stated_license(F.col(text).cast("string"), notices, threshold).alias("own"))
        .withColumn("directory", _parent(F.col("path"))))
    name = F.regexp_extract("path", r"(?s)([^/]*)$", 1)
    holders = rows.where(F.col("own").isNotNull() & name.rlike(LICENSE_FILE)).groupBy(F.col("directory").alias("above")).agg(
        F.min(F.struct((-F.col("own.score")).alias("rank"), F.col("own.license").alias("license"), "path")).alias("held"))
    parts = F.split("directory", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.struct(
        n.alias("depth"), F.array_join(F.slice(parts, 1, n), "/").alias("above")))
    directories = rows.where("path is not null").select("directory").distinct()
    nearest = (directories.select("directory", F.explode(above).alias("a")).select("directory", "a.*").join(holders, "above")
               .groupBy("directory").agg(F.max_by("held", "depth").alias("held")))
    stated = F.col("own").isNotNull()
    return rows.join(nearest, "directory", "left").select(
        "doc_id", "path", F.coalesce("own.license", "held.license").alias("license"),
        F.coalesce("own.score", -F.col("held.rank")).alias("score"),
        F.when(stated, F.col("path")).otherwise(F.col("held.path")).alias("stated_in"))
