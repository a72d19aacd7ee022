"""Licence notices in texts, by word pairs shared with known notices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.llm.expressions import bound

#: Dice coefficient of the word pairs of a line or passage and a notice from which they count as the same.
SIMILARITY = 0.8

#: Short notices and first paragraphs of common licences, by SPDX identifier where there is one.
NOTICES = {
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
        "compliance with the License.",
    ),
    "MIT": (
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files (the \"Software\"), to deal in the Software without restriction.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files (the \"Software\"), to deal in the Software without restriction, including "
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
        "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
        "following conditions:",
    ),
    "GPL-3.0": (
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
        "General Public License as published by the Free Software Foundation, either version 3 of the License, "
        "or (at your option) any later version.",
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met:",
    ),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    "CC-BY-4.0": ("This work is licensed under a Creative Commons Attribution 4.0 International License.",),
    "CC-BY-NC-4.0": ("Licensed under CC BY-NC 4.0.",),
    "proprietary": ("All rights reserved.",),
}


def scan(
    docs: DataFrame,
    notices: dict[str, tuple[str, ...]] | None = None,
    similarity: float = SIMILARITY,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """One row for each document and licence: ``(doc_id, license, similarity, n_lines, first_line)``.

    Each line of a text is compared with each notice: twice the distinct word pairs that both have,
    over the sum of both numbers. Letter case, punctuation and spacing don't count. A line is only
    compared with notices whose number of pairs allows ``similarity``, which leaves out almost all
    lines at once. Passages of a notice's number of words are compared with it in the same way, wherever
    they begin and however many lines they go over. ``similarity`` is the best of the document,
    ``n_lines`` counts the lines that match or that a matching passage begins on, and ``first_line`` is
    the number of the first, from 1.

    Lines of one word, and texts that are NULL or empty, match nothing. Rows that share an id count
    together. A line may match several licences if their notices are alike.
    """
    templates = [
        (license_id, sorted(set(zip(words, words[1:]))), len(set(zip(words, words[1:]))))
        for license_id, texts in (NOTICES if notices is None else notices).items()
        for words in (_plain_words(text) for text in texts)
        if len(words) > 1
    ]
    sizes = [size for _, _, size in templates] or [0]
    fewest = min(sizes) * similarity / (2 - similarity)
    known = F.array(
        *(
            F.struct(
                F.lit(license_id).alias("license"),
                F.array(*(F.lit(" ".join(pair)) for pair in pairs)).alias("pairs"),
                F.lit(size).alias("size"),
            )
            for license_id, pairs, size in templates
        )
    )
    lines = docs.select(F.col(id_column).alias("doc_id"), F.posexplode(F.split(text_column, "\n")).alias("at", "line"))
    # A pair adds at least two characters, so short lines are left out before they are split.
    lines = lines.where(F.length("line") >= 2 * fewest)
    pairs = bound(
        _words(F.col("line")),
        lambda ws: F.array_distinct(
            F.transform(
                F.slice(ws, F.lit(1), F.greatest(F.size(ws) - 1, F.lit(0))),
                lambda w, i: F.concat_ws(" ", w, F.get(ws, i + 1)),
            )
        ),
    )
    scored = bound(
        pairs,
        lambda own: F.transform(
            F.filter(known, lambda t: _dice_bound(F.size(own), t["size"]) >= similarity),
            lambda t: F.struct(
                t["license"].alias("license"),
                (F.lit(2.0) * F.size(F.array_intersect(own, t["pairs"])) / (F.size(own) + t["size"])).alias("dice"),
            ),
        ),
    )
    return (
        lines.select("doc_id", "at", F.inline(scored))
        .where(F.col("dice") >= similarity)
        .unionByName(_passages(docs, NOTICES if notices is None else notices, similarity, id_column, text_column))
        .groupBy("doc_id", "license")
        .agg(
            F.max("dice").alias("similarity"),
            F.countDistinct("at").alias("n_lines"),
            (F.min("at") + 1).cast("long").alias("first_line"),
        )
    )


def _passages(
    docs: DataFrame, notices: dict[str, tuple[str, ...]], similarity: float, id_column: str, text_column: str
) -> DataFrame:
    """Passages like a notice, by the line they begin on: ``(doc_id, at, license, dice)``.

    Only texts with enough of a notice's words are searched for it: each word that a text lacks costs
    it a pair, except for the last one.
    """
    known, vocabulary = [], set()
    for license_id, texts in notices.items():
        for words in map(_plain_words, texts):
            pairs = sorted(set(zip(words, words[1:])))
            if pairs:
                vocabulary |= set(words)
                spare = int(len(pairs) * (2 - 2 * similarity) / (2 - similarity) + 1e-9) + 1
                known.append(
                    F.struct(
                        F.lit(license_id).alias("license"),
                        F.array(*(F.lit(" ".join(pair)) for pair in pairs)).alias("pairs"),
                        F.array(*(F.lit(w) for w in sorted(set(words)))).alias("words"),
                        F.lit(len(set(words)) - spare).alias("needed"),
                        F.lit(len(words) - 1).alias("length"),
                    )
                )
    if not known:
        return docs.sparkSession.createDataFrame([], "doc_id long, at int, license string, dice double")
    met = F.array_intersect(_words(F.col(text_column)), F.array(*(F.lit(w) for w in sorted(vocabulary))))
    likely = bound(
        met, lambda own: F.filter(F.array(*known), lambda t: F.size(F.array_intersect(own, t["words"])) >= t["needed"])
    )
    found = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"), F.explode(likely).alias("notice"))
    placed = F.flatten(
        F.transform(
            F.split("text", "\n"),
            lambda line, at: F.transform(_words(line), lambda w: F.struct(w.alias("word"), at.alias("at"))),
        )
    )
    notice = F.col("notice")

    def alike(words: Column) -> Column:
        pairs = F.transform(
            F.slice(words, F.lit(1), F.greatest(F.size(words) - 1, F.lit(0))),
            lambda w, i: F.struct(F.concat_ws(" ", w["word"], F.get(words, i + 1)["word"]).alias("pair"), w["at"].alias("at"), i.alias("i")),
        )
        return bound(pairs, lambda every: bound(every["pair"], lambda plain: F.transform(
            F.filter(every, lambda p: F.array_contains(notice["pairs"], p["pair"])),
            lambda p: F.struct(p["i"].alias("i"), p["at"].alias("at"), dice(F.slice(plain, p["i"] + 1, notice["length"])).alias("dice")),
        )))

    def dice(passage: Column) -> Column:
        return bound(
            F.array_distinct(passage),
            lambda own: F.lit(2.0) * F.size(F.array_intersect(own, notice["pairs"])) / (F.size(own) + F.size(notice["pairs"])),
        )

    def best(matches: Column) -> Column:
        """Of matches that overlap, the most similar one, or the first of several."""
        return F.filter(matches, lambda m: ~F.exists(matches, lambda o: (F.abs(o["i"] - m["i"]) < notice["length"]) & (
            (o["dice"] > m["dice"]) | ((o["dice"] == m["dice"]) & (o["i"] < m["i"]))
        )))

    matches = F.filter(bound(placed, alike), lambda m: m["dice"] >= similarity)
    return found.select("doc_id", notice["license"].alias("license"), F.explode(bound(matches, best)).alias("match")).select(
        "doc_id", "match.at", "license", "match.dice"
    )


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def _dice_bound(a: Column, b: Column) -> Column:
    """The largest Dice coefficient that sets of these sizes can have."""
    return F.lit(2.0) * F.least(a, b) / (a + b)


def _plain_words(text: str) -> list[str]:
    return "".join(c.lower() if c.isalnum() else " " for c in text).split()
