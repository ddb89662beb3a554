"""Finding licence notices with a positional index of rare licence words.

Each template is a notice's wording with a key phrase that must stand in it.
The words of the templates are weighed by how rare they are in the corpus
(inverse document frequency).  The index holds, for every key phrase, its
rarest words with their places in the template.  A text's occurrences of those
words propose where a template would start; proposals on which the words agree
by their relative positions are kept, and the key phrase is then compared word
for word.  Texts without any indexed word, nearly all, stop at the first step.

Everything runs as DataFrame functions on each row, without a shuffle.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paygrid.functions.literals import literal_array

# label, wording of the notice, key phrase in it
TEMPLATES = (
    ("mit", "released under the mit license", "under the mit license"),
    ("apache-2", "licensed under the apache license version 2 0", "apache license version 2"),
    ("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software", "free of charge to any person obtaining a copy"),
    ("gpl-2", "this work is licensed under the gnu general public license version 2", "gnu general public license version 2"),
    ("gpl-3", "this work is licensed under the gnu general public license version 3", "gnu general public license version 3"),
    ("gpl-2", "under the terms of the gnu general public license as published by the free software foundation either version 2 of the license or at your option any later version",
     "gnu general public license as published by the free software foundation either version 2 of the license"),
    ("gpl-3", "under the terms of the gnu general public license as published by the free software foundation either version 3 of the license or at your option any later version",
     "gnu general public license as published by the free software foundation either version 3 of the license"),
    ("lgpl", "under the terms of the gnu lesser general public license", "gnu lesser general public license"),
    ("agpl", "under the terms of the gnu affero general public license", "gnu affero general public license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted", "redistribution and use in source and binary forms"),
    ("mpl-2", "subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
    ("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa"),
    ("cc0", "dedicated to the public domain under cc0 1 0 universal", "cc0 1 0"),
)
# The first templates are those whose key phrases are counted.
COUNTED = 3
# Words of each key phrase that the index holds.
INDEXED_WORDS = 2

BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _words(text: str) -> Column:
    """The words of a text column, A-Z lower-cased."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    # lower() would also fold the one other character that has an ASCII lower case, the Kelvin sign
    folded = F.when(F.contains(text, F.lit("K")), F.translate(text, upper, upper.lower())).otherwise(F.lower(text))
    # one more word at either end, so that no split leaves an empty string there
    split = F.split(F.concat(F.lit("x "), F.coalesce(folded, F.lit("")), F.lit(" x")), BETWEEN_WORDS)
    return F.slice(split, 2, F.size(split) - 2)


def word_weights(docs: DataFrame) -> dict[str, float]:
    """Inverse document frequencies of the templates' words over all texts."""
    vocabulary = sorted({w for _, notice, _ in TEMPLATES for w in notice.split()})
    held = docs.select(F.array_intersect(_words("text"), literal_array(vocabulary, T.StringType())).alias("held"))
    found = held.select(F.explode_outer("held").alias("word")).groupBy("word").count().collect()  # a row per template word
    counts = {r.word: r["count"] for r in found}
    total = docs.count()
    return {w: math.log((1 + total) / (1 + counts.get(w, 0))) + 1e-6 for w in vocabulary}


def _sql(value: object) -> str:
    """Numbers, strings and nested tuples as SQL; tuples become arrays."""
    if isinstance(value, str):
        return f"'{value}'"
    if isinstance(value, tuple):
        return f"array({', '.join(map(_sql, value))})"
    return f"{value!r}D" if isinstance(value, float) else str(value)


def scan_licences(docs: DataFrame, weights: dict[str, float]) -> DataFrame:
    """Every place where a text holds a licence's key phrase.

    Reads ``doc_id`` and ``text``; a null or empty text has no words.  Returns
    one row per input row: ``doc_id``, ``n_words`` and ``places``, an array of
    (template, word, share): an index in TEMPLATES, the word from 0 where its
    key phrase starts, and the share of the notice around it that is there too,
    by weight.  Places are ordered by template and word.
    """
    notices = tuple(tuple(notice.split()) for _, notice, _ in TEMPLATES)
    keys = tuple(tuple(key.split()) for _, _, key in TEMPLATES)
    at = tuple(next(i for i in range(len(n)) if n[i:i + len(k)] == k) for n, k in zip(notices, keys))
    index: dict[str, list[tuple[int, int]]] = {}
    needed = []
    for t, key in enumerate(keys):
        rare = sorted(set(key), key=lambda w: (-weights[w], w))[:INDEXED_WORDS]
        needed.append(len(rare))
        for w in rare:
            # a word that a phrase repeats is looked up at its first place
            index.setdefault(w, []).append((t, key.index(w)))
    postings = f"map({', '.join(f'{_sql(w)}, array({", ".join(f"struct({t} as template, {p} as place)" for t, p in found)})' for w, found in sorted(index.items()))})"
    shares = tuple(tuple(weights[w] / sum(weights[x] for x in n) for w in n) for n in notices)

    read = docs.select("doc_id", _words("text").alias("words"))
    hits = "filter(transform(words, (w, i) -> struct(w as word, i as i)), h -> array_contains(looked_up, h.word))"
    # where each indexed word would have its phrases start
    starts = f"flatten(transform({hits}, h -> transform(element_at({postings}, h.word), p -> struct(p.template as template, h.i - p.place as word))))"
    looked_up = F.array_intersect("words", literal_array(sorted(index), T.StringType()))
    proposed = read.withColumn("looked_up", looked_up).withColumn("starts", F.expr(f"case when size(looked_up) > 0 then {starts} end"))
    agreed = f"filter(array_distinct(starts), s -> s.word >= 0 and size(filter(starts, o -> o = s)) >= element_at({_sql(tuple(needed))}, s.template + 1))"
    verified = f"filter({agreed}, s -> slice(words, s.word + 1, size(element_at({_sql(keys)}, s.template + 1))) = element_at({_sql(keys)}, s.template + 1))"
    there = f"""aggregate(transform(element_at({_sql(notices)}, s.template + 1), (w, k) ->
        if(s.word - element_at({_sql(at)}, s.template + 1) + k >= 0 and get(words, s.word - element_at({_sql(at)}, s.template + 1) + k) = w, element_at(element_at({_sql(shares)}, s.template + 1), k + 1), 0D)), 0D, (a, x) -> a + x)"""
    places = f"array_sort(transform({verified}, s -> struct(s.template as template, s.word as word, least({there}, 1D) as share)))"
    none = "cast(array() as array<struct<template:int,word:int,share:double>>)"
    return proposed.select("doc_id", F.size("words").cast("long").alias("n_words"), F.expr(f"case when size(starts) > 0 then {places} else {none} end").alias("places"))


def scan_licences_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence labels of all documents, with the places of the counted phrases."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    found = scan_licences(docs, word_weights(docs))
    labels = _sql(tuple(label for label, _, _ in TEMPLATES))

    def named(places: str) -> Column:
        return F.expr(f"array_join(array_sort(array_distinct(transform({places}, p -> element_at({labels}, p.template + 1)))), ',')")

    counted = found.withColumn("base", F.expr(f"filter(places, p -> p.template < {COUNTED})"))
    return counted.select("doc_id", "n_words", F.size("base").cast("long").alias("n_base"), F.expr("cast(array_min(base.word) as long)").alias("first_word"), F.expr("cast(array_max(base.word) as long)").alias("last_word"),
                          named("base").alias("base_labels"), named("places").alias("labels"), F.coalesce(F.array_max("places.share"), F.lit(0.0)).alias("score"))
