"""Find licence phrases and licence texts in documents by voting on diagonals.

Every run of three words of a document is hashed and joined to the places of the same run in the templates.
A hit votes for the diagonal "place in the document minus place in the template", so the words of one copied
template all vote for one diagonal, and small edits move later votes to a neighbouring one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from entree.llm.shared import let, lower_ascii

GRAM = 3
#: Short phrases, which count only word for word: label, phrase.
PHRASES = {
    "mit": "under the mit license",
    "apache-2": "apache license version 2",
    "cc-by-nc": "cc by nc",
}
#: Notices and licence texts, which may be edited: label, text.
NOTICES = {
    "gpl-3-notice": "licensed under the gnu general public license version 3",
    "gpl-notice": "this program is free software you can redistribute it and or modify it under the terms of the gnu "
    "general public license as published by the free software foundation",
    "mit-text": "permission is hereby granted free of charge to any person obtaining a copy of this software and "
    "associated documentation files the software to deal in the software without restriction including without "
    "limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software",
    "apache-2-notice": "you may not use this file except in compliance with the license you may obtain a copy of the "
    "license at http www apache org licenses license 2 0",
    "bsd-text": "redistribution and use in source and binary forms with or without modification are permitted provided "
    "that the following conditions are met",
    "cc-by-notice": "this work is licensed under a creative commons attribution 4 0 international license",
}


def license_words(text: Column) -> Column:
    """Runs of letters, digits and non-ASCII characters, with A-Z in lower case; empty for null."""
    found = F.split(lower_ascii(F.coalesce(text, F.lit(""))), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    return F.filter(found, lambda w: w != "")


def grams(words: Column) -> Column:
    """All runs of three words, each as one string; their index is the place of the first word."""
    runs = F.transform(
        F.sequence(F.lit(0), F.size(words) - GRAM),
        lambda i: F.concat_ws(" ", *[F.get(words, i + k) for k in range(GRAM)]),
    )
    return F.when(F.size(words) >= GRAM, runs).otherwise(F.array().cast("array<string>"))


def template_places(spark: SparkSession, phrases: dict[str, str], notices: dict[str, str]) -> DataFrame:
    """(label, exact, n_grams, place, gram, gram_hash) of every template; as many rows as the templates have words."""
    rows = [(k, True, v) for k, v in phrases.items()] + [(k, False, v) for k, v in notices.items()]
    df = spark.createDataFrame(rows, "label string, exact boolean, template string")
    df = df.withColumn("_grams", grams(license_words(F.col("template"))))
    df = df.select("label", "exact", F.size("_grams").alias("n_grams"), F.posexplode("_grams").alias("place", "gram"))
    return df.withColumn("gram_hash", F.xxhash64("gram"))


def find_licenses(
    docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES, min_cover: float = 0.7, max_gap: int = 8
) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_words`` and ``spans``, the licences found in the text.

    A span is ``(label, exact, first_word, n_places, last_word, cover)``. A phrase counts where all its words
    stand in a row; ``n_places`` such places run from ``first_word`` to ``last_word`` (both are starts). A
    notice counts where diagonals at most ``max_gap`` words apart together hold ``min_cover`` of its runs.
    Every hit is compared by its words, not just by their hash. Templates need three words or more.

    Null and empty texts have no words and no spans; repeated rows are searched one by one.
    """
    places = template_places(docs.sparkSession, phrases, notices)
    texts = docs.select("doc_id", F.monotonically_increasing_id().alias("row"), license_words(F.col("text")).alias("words"))
    # A null gram in front gives each text a row that outlives the join.
    runs = texts.select(
        "doc_id", "row", F.size("words").alias("n_words"),
        F.posexplode(let(F.col("words"), lambda w: F.concat(F.array(F.lit(None).cast("string")), grams(w)))).alias("at", "text_gram"),
    )
    hit = (F.xxhash64("text_gram") == F.col("gram_hash")) & (F.col("text_gram") == F.col("gram"))
    votes = runs.join(F.broadcast(places), hit, "left").where(F.col("label").isNotNull() | (F.col("at") == 0))
    key = ["row", "doc_id", "n_words"]
    diagonals = (
        votes.withColumn("diagonal", F.col("at") - 1 - F.col("place"))
        .groupBy(*key, "label", "exact", "n_grams", "diagonal")
        .agg(F.collect_set("place").alias("places"))
        .where(~F.col("exact") | (F.size("places") == F.col("n_grams")) | F.col("label").isNull())
    )
    of_label = W.partitionBy("row", "label").orderBy("diagonal")
    apart = F.col("diagonal") - F.lag("diagonal").over(of_label) > max_gap
    island = F.sum(F.when(~F.col("exact") & F.coalesce(apart, F.lit(False)), 1).otherwise(0)).over(of_label)
    spans = (
        diagonals.withColumn("island", island)
        .groupBy(*key, "label", "exact", "n_grams", "island")
        .agg(
            F.min("diagonal").alias("first_word"), F.max("diagonal").alias("last_word"), F.count("*").alias("n_places"),
            F.size(F.array_distinct(F.flatten(F.collect_list("places")))).alias("n_held"),
        )
        .withColumn("cover", F.col("n_held") / F.col("n_grams"))
    )
    span = F.struct("label", "exact", "first_word", "n_places", "last_word", "cover")
    counts = F.col("exact") | (F.col("cover") >= min_cover)
    return spans.groupBy(*key).agg(F.collect_list(F.when(counts, span)).alias("spans")).drop("row")
