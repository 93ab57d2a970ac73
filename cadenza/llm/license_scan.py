"""Find licence statements in texts by an exact set-similarity join with templates.

A text is cut into half-overlapping blocks of words.  Blocks are at least twice as long as the
template they are compared with, so every place that states it lies whole in one of them, be it a
sentence or a full licence text.  Templates of similar length share their blocks.  A block matches a template when it
holds at least ``threshold`` of the template's distinct words.  Template words are ranked by
how many documents of the whole corpus hold them, rarest first, and three exact filters spare
most comparisons:

- prefix: a matching block holds one of the template's rarest words, so only those are indexed;
- length: the block must hold enough template words at all;
- position: what can still follow a shared word in both rankings must be enough for a match.

Beside the join, short phrases that state a licence by themselves are located word by word.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.llm.text import word_bytes

#: Length of the shortest blocks; longer templates get blocks of twice, four times ... as many words.
BLOCK_WORDS = 64
#: Phrases whose words in a row name a licence, and its label.
PHRASES = [("cc by", "cc-by"), ("general public license", "gpl"), ("all rights reserved", "reserved")]
#: Wordings that licences ask to be used, and their labels.
TEMPLATES = [
    ("apache", "Licensed under the Apache License, Version 2.0"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0"),
    ("cc0", "To the extent possible under law, the author has waived all copyright and related rights to this work"),
    ("gpl", "This work is licensed under the GNU General Public License, version 3"),
    ("mit", "Released under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License"),
]


@dataclass(frozen=True)
class Template:
    """A template's distinct words, rarest first, and how many of them a match needs."""

    label: str
    words: tuple[bytes, ...]
    needed: int


@dataclass(frozen=True)
class TemplateIndex:
    """``prefixes`` maps a block length to its templates' rarest words: (template, position) of each."""

    rank: dict[bytes, int]
    templates: list[Template]
    prefixes: dict[int, dict[bytes, list[tuple[int, int]]]]

    def matches(self, words: list[bytes]) -> Iterator[tuple[str, int, float]]:
        """(label, first word of the block, share of the template's words) of every matching block."""
        for size, prefixes in self.prefixes.items():
            if not prefixes.keys().isdisjoint(words):
                for start in range(0, max(len(words) - size // 2, 1), size // 2):
                    for label, share in self._in_block(words[start : start + size], prefixes):
                        yield label, start, share

    def _in_block(self, words: list[bytes], prefixes: dict[bytes, list[tuple[int, int]]]) -> Iterator[tuple[str, float]]:
        block = {w for w in words if w in self.rank}
        ranked = sorted(block, key=self.rank.__getitem__)
        candidates = set()
        for at, word in enumerate(ranked):
            for number, position in prefixes.get(word, ()):
                template = self.templates[number]
                after = min(len(template.words) - position, len(ranked) - at)
                if len(ranked) >= template.needed and after >= template.needed - position:
                    candidates.add(number)
        for number in sorted(candidates):
            template = self.templates[number]
            shared = len(block.intersection(template.words))
            if shared >= template.needed:
                yield template.label, shared / len(template.words)


def build_index(templates: list[tuple[str, str]], frequency: dict[bytes, int], threshold: float) -> TemplateIndex:
    """Index templates by their prefixes under the ranking that ``frequency`` (documents per word) gives.

    Templates without words match nothing.
    """
    rarity = lambda w: (frequency.get(w, 0), w)
    built, prefixes = [], {}
    for label, text in templates:
        words = word_bytes(text.encode())
        block = BLOCK_WORDS
        while block < 2 * len(words):
            block *= 2
        rarest = tuple(sorted(set(words), key=rarity))
        template = Template(label, rarest, math.ceil(threshold * len(rarest) - 1e-9))
        for position, word in enumerate(rarest[: len(rarest) - template.needed + 1]):
            prefixes.setdefault(block, {}).setdefault(word, []).append((len(built), position))
        built.append(template)
    ranked = sorted({w for t in built for w in t.words}, key=rarity)
    return TemplateIndex({w: i for i, w in enumerate(ranked)}, built, prefixes)


def document_frequency(docs: DataFrame, vocabulary: set[bytes], text_col: str = "text") -> dict[bytes, int]:
    """In how many rows of ``docs`` each word of a small vocabulary stands."""

    @F.pandas_udf("array<binary>")
    def held(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: list(vocabulary.intersection(word_bytes(t))))

    counts = docs.select(F.explode(held(F.col(text_col).cast("binary"))).alias("word")).groupBy("word").count()
    return {bytes(row["word"]): row["count"] for row in counts.collect()}


def phrase_starts(words: list[bytes], phrase: list[bytes]) -> list[int]:
    """Every position at which the phrase's words stand in a row."""
    starts, at = [], -1
    try:
        while True:
            at = words.index(phrase[0], at + 1)
            if words[at : at + len(phrase)] == phrase:
                starts.append(at)
    except ValueError:
        return starts


def scan(
    docs: DataFrame,
    templates: list[tuple[str, str]] = TEMPLATES,
    phrases: list[tuple[str, str]] = PHRASES,
    threshold: float = 0.9,
    text_col: str = "text",
) -> DataFrame:
    """``docs`` with ``_licenses``, a struct of:

    - n_words: words of the whole text;
    - phrases: array of (label, start), every place of every phrase, by start;
    - blocks: array of (label, start, containment), every block that meets the threshold.

    Null and empty texts have no words and no matches.  Repeated rows stay repeated.  A column of
    ``docs`` that is itself called ``_licenses`` is replaced; all others are kept.
    """
    vocabulary = {w for _, text in templates for w in word_bytes(text.encode())}
    index = build_index(templates, document_frequency(docs, vocabulary, text_col), threshold)
    wanted = [(label, word_bytes(phrase.encode())) for phrase, label in phrases]

    @F.pandas_udf(
        "n_words bigint, phrases array<struct<label:string,start:bigint>>,"
        "blocks array<struct<label:string,start:bigint,containment:double>>"
    )
    def find(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            words = word_bytes(text)
            places = [(start, label) for label, phrase in wanted for start in phrase_starts(words, phrase)]
            blocks = [{"label": a, "start": b, "containment": c} for a, b, c in index.matches(words)]
            rows.append((len(words), [{"label": b, "start": a} for a, b in sorted(places)], blocks))
        return pd.DataFrame(rows, columns=["n_words", "phrases", "blocks"])

    return docs.withColumn("_licenses", find(F.col(text_col).cast("binary")))
