"""Licences in texts, found by a positional index of rare words.

The index lists for the words of each template where they stand in it. Of the licence words
in a text only the rarest of each template are looked up, by their inverse document
frequency over the whole corpus. Each says where the template would begin in the text, and
the postings are intersected by that place: the template's two rarest key words have to
agree. There the text's words are compared with the template's. A template counts if its
mandatory key phrase is there in full and enough other words are in place.

The name of a licence is itself a template, all of it key phrase, so each of its places is
found. Null and empty texts have no words and no licences.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nutriprofile.functions.staging import computed_once
from nutriprofile.llm.expressions import let, plain_words

#: Phrases that name a licence, and the licence's label.
KEY_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Names of further licences.
NAMES = {
    "gnu lesser general public license": "lgpl",
    "gnu library general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "gnu free documentation license": "gfdl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "boost software license": "boost",
    "artistic license": "artistic",
    "isc license": "isc",
    "bsd license": "bsd",
    "cc by sa": "cc-by-sa",
    "creative commons zero": "cc0",
    "creative commons attribution": "cc-by",
}

#: Sentences of licences and their notices as (label, key phrase, text); the key phrase is part of the text.
NOTICES = [
    ("gpl", "redistribute it and or modify it", "this program is free software you can redistribute it and or modify it under the terms of the"),
    ("gpl", "without even the implied warranty of", "this program is distributed in the hope that it will be useful but without any warranty without even the implied warranty of merchantability or fitness for a particular purpose"),
    ("apache", "except in compliance with the license", "you may not use this file except in compliance with the license you may obtain a copy of the license at"),
    ("apache", "distributed on an as is basis", "unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis without warranties or conditions of any kind either express or implied"),
    ("mit", "permission is hereby granted free of charge", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction"),
    ("mit", "shall be included in all copies", "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software"),
    ("isc", "permission to use copy modify and or distribute", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    ("bsd", "redistribution and use in source and binary forms", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    ("bsd", "redistributions of source code must retain", "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer"),
    ("cc0", "dedicated to the public domain", "the person who associated a work with this deed has dedicated the work to the public domain this work is dedicated to the public domain"),
    ("mpl", "mozilla public license", "this source code form is subject to the terms of the mozilla public license"),
    ("unlicense", "released into the public domain", "this is free and unencumbered software released into the public domain"),
]


@dataclass(frozen=True)
class Template:
    label: str
    words: tuple[str, ...]
    key_start: int
    key_length: int
    is_base: bool = False

    def rare_places(self, frequencies: dict[str, int]) -> list[int]:
        """Where the two rarest words of the key phrase stand."""
        return sorted(range(self.key_start, self.key_start + self.key_length), key=lambda i: (frequencies.get(self.words[i], 0), i))[:2]


def templates() -> list[Template]:
    """The phrases of ``KEY_PHRASES``, which are ``is_base``, and all other names and notices."""
    found = [Template(label, tuple(phrase.split()), 0, len(phrase.split()), names is KEY_PHRASES)
             for names in (KEY_PHRASES, NAMES) for phrase, label in names.items()]
    for label, key, notice in NOTICES:
        before = re.split(rf"\b{key}\b", notice, maxsplit=1)[0].split()
        found.append(Template(label, tuple(notice.split()), len(before), len(key.split())))
    return found


def document_frequencies(words: DataFrame, vocabulary: list[str]) -> dict[str, int]:
    """In how many rows of ``words`` each word of the vocabulary occurs."""
    # A set of literals is a hash lookup, which an array intersection over all words isn't.
    seen = F.array_distinct(F.filter("words", lambda w: w.isin(vocabulary)))
    return {r["word"]: r["count"] for r in words.select(F.explode(seen).alias("word")).groupBy("word").count().collect()}


def scan_licenses(docs: DataFrame, in_place: float = 0.7, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, n_words, and matches (start, label, is_base, score) in order of start.

    ``score`` is the share of the template's words that are in place, at least ``in_place``;
    ``start`` counts words from 0.
    """
    known = templates()
    words = docs.select(docs[id_col].alias(id_col), plain_words(docs[text_col]).alias("words"))
    frequencies = document_frequencies(words, sorted({w for t in known for w in t.words}))
    return computed_once(words, ["words"]).select(
        id_col, F.size("words").cast("long").alias("n_words"), _matches(F.col("words"), known, frequencies, in_place).alias("matches"))


def _starts(found: Column, template: Template, place: int) -> Column:
    """Where a template would begin for its word at ``place`` to stand where the text has it."""
    return F.transform(F.filter(found, lambda f: f["word"] == template.words[place]), lambda f: f["at"] - place)


def _matches(words: Column, known: list[Template], frequencies: dict[str, int], in_place: float) -> Column:
    rare = [t.rare_places(frequencies) for t in known]
    looked_up = sorted({t.words[place] for t, places in zip(known, rare, strict=True) for place in places})
    found = F.filter(F.transform(words, lambda w, i: F.when(w.isin(looked_up), F.struct(w.alias("word"), i.alias("at")))), lambda f: f.isNotNull())

    def begins(f: Column) -> Column:
        return F.flatten(F.array(*[
            F.transform(F.filter(F.array_intersect(*[_starts(f, t, place) for place in places]), lambda s: s >= 0), _of_template(number))
            for number, (t, places) in enumerate(zip(known, rare, strict=True))]))

    table = F.array(*[F.struct(
        F.lit(t.label).alias("label"), F.lit(t.is_base).alias("is_base"), F.array(*map(F.lit, t.words)).alias("words"),
        F.lit(t.key_start).alias("key_start"), F.array(*map(F.lit, t.words[t.key_start : t.key_start + t.key_length])).alias("key"),
    ) for t in known])
    compared = F.transform(let(found, lambda f: F.when(F.size(f) > 1, begins(f)).otherwise(F.array().cast("array<struct<start: int, template: int>>"))), lambda b: let(table[b["template"]], lambda t: F.struct(
        b["start"].alias("start"), t["label"].alias("label"), t["is_base"].alias("is_base"),
        (F.slice(words, b["start"] + t["key_start"] + 1, F.size(t["key"])) == t["key"]).alias("has_key"),
        (F.size(F.filter(
            F.zip_with(F.slice(words, b["start"] + 1, F.size(t["words"])), t["words"], lambda a, c: a == c), lambda same: same,
        )) / F.size(t["words"])).alias("score"))))
    return F.array_sort(F.filter(compared, lambda m: m["has_key"] & (m["score"] >= in_place)))


def _of_template(number: int) -> Callable[[Column], Column]:
    return lambda start: F.struct(start.alias("start"), F.lit(number).alias("template"))
