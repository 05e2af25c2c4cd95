"""Finds the licence of each file from notices in its text, or from the licence file of the nearest folder above.

Notices are compared with templates by the cosine of sparse TF-IDF vectors:
every line of a file by itself, and every paragraph, as notices may be wrapped.
In both, runs of words as long as a template are compared too, so that text
beside a notice does not hide it.
Only DataFrame functions are used.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabsift.session import materialize

#: Usual notices by SPDX identifier. "only" forms stand for any use of that version.
TEMPLATES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
        "compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
    ],
    "MIT": [
        "Released under the MIT License.",
        "The MIT License (MIT)",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without "
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
        "Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    ],
    "BSD-3-Clause": [
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met:",
    ],
    "GPL-3.0-only": [
        "This work is licensed under the GNU General Public License, version 3.",
        "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version.",
    ],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "Creative Commons Attribution 4.0 International"],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0.", "Creative Commons Attribution-NonCommercial 4.0 International"],
}
#: Least cosine of a notice to a template.
MIN_COSINE = 0.75
LICENCE_FILE = r"(?i)^(licen[cs]e|copying|notice)([.-][^/]*)?$"
_GAP = "[^a-z0-9]+"


def _terms(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), _GAP), lambda term: term != "")


def _template_terms(notice: str) -> list[str]:
    return [term for term in re.split(_GAP, notice.lower()) if term]


def term_weights(files: DataFrame, text: str) -> DataFrame:
    """Inverse document frequencies over all files, as a written table: known_term and idf."""
    n_files = files.where(F.col(text).isNotNull()).count()
    counts = files.select(F.explode(F.array_distinct(_terms(F.col(text)))).alias("known_term")).groupBy("known_term").count()
    return materialize(counts.select("known_term", (F.log(F.lit(1.0 + n_files) / (1 + F.col("count"))) + 1).alias("idf")),
                       "term-weights")


def _needed_terms(vectors: Sequence[Mapping[str, float]], min_cosine: float) -> set[str]:
    """Terms of which a notice must have one: without a template's heaviest terms, no cosine to it is large enough."""
    needed: set[str] = set()
    for vector in vectors:
        rest = 1.0
        for term, weight in sorted(vector.items(), key=lambda item: (-item[1], item[0])):
            if rest < min_cosine ** 2 * 0.999:
                break
            needed.add(term)
            rest -= weight ** 2
    return needed


def _may_match(terms: Column, vectors: Sequence[Mapping[str, float]], idf: Mapping[str, float], least_idf: float,
               min_cosine: float) -> Column:
    """Whether the cosine to some template can be large enough, judged without the weights of words that no template has.

    Those weigh ``least_idf`` at least, and a word that occurs n times adds at least n times its square to the length.
    """
    vocabulary = sorted({t for vector in vectors for t in vector if t in idf})
    if not vocabulary:
        return F.lit(False)
    parts = F.create_map(*[x for term in vocabulary for x in (F.lit(term), F.array(
        F.lit(idf[term] ** 2), *[F.lit(idf[term] * vector.get(term, 0.0)) for vector in vectors]))])
    held = F.filter(F.transform(terms, lambda term: F.try_element_at(parts, term)), lambda part: part.isNotNull())
    none = F.array(*[F.lit(0.0)] * (len(vectors) + 1))
    sums = F.aggregate(held, none, lambda total, part: F.zip_with(total, part, lambda x, y: x + y))

    def reaches(sums: Column) -> Column:
        square = sums[0] + (F.size(terms) - F.size(held)) * least_idf ** 2
        return F.array_max(F.slice(sums, 2, len(vectors))) >= F.sqrt(square) * min_cosine * 0.999

    return F.exists(F.array(sums), reaches)


def _word_runs(parts: DataFrame, notices: Sequence[Sequence[str]], vectors: Sequence[Mapping[str, float]],
               min_cosine: float) -> DataFrame:
    """Runs of a part's words that are laid against a template so that one of its needed terms meets its like."""
    places: dict[str, set[tuple[int, int]]] = {}
    for words, vector in zip(notices, vectors):
        needed = _needed_terms([vector], min_cosine)
        for before, term in enumerate(words):
            if term in needed:
                places.setdefault(term, set()).add((before, len(words)))
    laid = F.create_map(*[x for term, found in sorted(places.items()) for x in (F.lit(term), F.array(*[
        F.struct(F.lit(before).alias("before"), F.lit(length).alias("length")) for before, length in sorted(found)]))])
    met = parts.select("*", F.posexplode("terms").alias("at", "term")).where(F.col("term").isin(sorted(places)))
    runs = met.select("noticed_path", "terms", "at", F.explode(F.element_at(laid, F.col("term"))).alias("run"))
    start = F.col("at") - F.col("run.before")
    first = F.greatest(start, F.lit(0))
    return runs.select("noticed_path", F.slice("terms", first + 1, start + F.col("run.length") - first).alias("terms"))


def notice_licenses(files: DataFrame, path: str, text: str, templates: Mapping[str, Sequence[str]],
                    min_cosine: float) -> DataFrame:
    """The best template of each file that has a notice: noticed_path and best, a struct of score and license.

    Files repeat the same notices, so each different run of words is compared once.
    """
    notices = [(name, _template_terms(notice)) for name, own in templates.items() for notice in own]
    vocabulary = sorted({term for _, terms in notices for term in terms})
    known = term_weights(files, text)
    idf = dict(map(tuple, known.where(F.col("known_term").isin(vocabulary)).collect()))
    rare = max(idf.values(), default=1.0)
    least_idf = known.where(~F.col("known_term").isin(vocabulary)).agg(F.min("idf")).first()[0] or 1.0
    vectors = []
    for _, terms in notices:
        weights = {t: n * idf.get(t, rare) for t, n in Counter(terms).items()}
        length = math.sqrt(sum(weight ** 2 for weight in weights.values()))
        vectors.append({t: weight / length for t, weight in weights.items()})

    paragraphs = F.filter(F.split(text, r"\n\s*\n"), lambda part: F.trim(part).contains("\n"))
    parts = files.where(F.col(text).isNotNull()).select(
        F.col(path).alias("noticed_path"), F.explode(F.concat(F.split(text, "\n"), paragraphs)).alias("words"))
    likely = parts.select("noticed_path", _terms(F.col("words")).alias("terms")).where(
        F.arrays_overlap("terms", F.array(*map(F.lit, sorted(_needed_terms(vectors, min_cosine))))))
    runs = materialize(likely.unionByName(_word_runs(likely, [terms for _, terms in notices], vectors, min_cosine)).where(
        _may_match(F.col("terms"), vectors, idf, least_idf, min_cosine)).withColumn("run", F.md5(F.array_join("terms", " "))), "runs")
    counted = runs.select("run", "terms").distinct().select("run", F.explode("terms").alias("term")).groupBy("run", "term").agg(
        F.count(F.lit(1)).alias("n"))
    weighted = counted.join(known, F.col("term") == F.col("known_term")).withColumn("weight", F.col("n") * F.col("idf"))
    similar = [F.sum(F.col("weight") * F.coalesce(F.element_at(F.create_map(*[
        F.lit(x) for item in vector.items() for x in item]), F.col("term")), F.lit(0.0))) for vector in vectors]
    scores = F.array(*[F.struct((dot / F.sqrt(F.sum(F.col("weight") ** 2))).alias("score"), F.lit(name).alias("license"))
                       for dot, (name, _) in zip(similar, notices)])
    best = weighted.groupBy("run").agg(F.array_max(scores).alias("best")).where(F.col("best.score") >= min_cosine)
    return runs.select("noticed_path", "run").join(best, "run").groupBy("noticed_path").agg(F.max("best").alias("best"))


def find_licenses(files: DataFrame, path: str = "path", text: str = "text",
                  templates: Mapping[str, Sequence[str]] = TEMPLATES, min_cosine: float = MIN_COSINE) -> DataFrame:
    """One row for each row of ``files``: path, license, score, and license_folder where it is inherited.

    A notice in the file itself counts before any folder. Of a folder's licence
    files the best match holds for all files below it, up to the next folder
    with one. Files without either have NULLs, as have those without a path
    unless their text has a notice. Rows that share a path count as one file.
    """
    parts = F.split(path, "/")
    places = files.select(F.col(path).alias("file_path"), F.array_join(F.slice(parts, 1, F.greatest(
        F.size(parts) - 1, F.lit(0))), "/").alias("folder"), F.element_at(parts, -1).alias("name"))
    own = notice_licenses(files, path, text, templates, min_cosine)
    same = F.col("file_path").eqNullSafe(F.col("noticed_path"))
    declared = places.where(F.col("name").rlike(LICENCE_FILE)).join(own, same).groupBy(
        F.col("folder").alias("license_folder")).agg(F.max("best").alias("inherited"))
    steps = F.split("folder", "/")
    above = places.select("folder").where(F.col("folder").isNotNull()).distinct().select(
        "folder", F.posexplode(F.concat(F.array(F.lit("")), F.transform(
            F.sequence(F.lit(1), F.size(steps)), lambda n: F.array_join(F.slice(steps, F.lit(1), n), "/")))).alias("depth", "above"))
    nearest = above.join(declared, F.col("above") == F.col("license_folder")).groupBy(
        F.col("folder").alias("in_folder")).agg(F.max_by(F.struct("license_folder", "inherited"), "depth").alias("nearest"))
    found = places.join(own, same, "left").join(nearest, F.col("folder") == F.col("in_folder"), "left")
    license = F.coalesce("best", "nearest.inherited")
    return found.select(F.col("file_path").alias(path), license["license"].alias("license"), license["score"].alias("score"),
                        F.when(F.col("best").isNull(), F.col("nearest.license_folder")).alias("license_folder"))
