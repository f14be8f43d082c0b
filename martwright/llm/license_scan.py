"""Licence texts in documents, found by diagonal voting over word pairs with built-in functions only."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martwright.llm.work import text_or_empty
from martwright.sources.tables import read_table

#: Short names of licences; a place counts when all its words stand in a row.
PHRASES = [("gpl", "gnu general public license"), ("apache", "apache license"), ("cc-by", "cc by"), ("mit", "mit license")]

#: Passages from all parts of common licences, of 65 words at most; most of the words in order are enough.
PASSAGES = [
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("mit", "to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software"),
    ("mit", "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software"),
    ("mit", "the software is provided as is without warranty of any kind express or implied including but not limited to the warranties of merchantability fitness for a particular purpose and noninfringement"),
    ("mit", "in no event shall the authors or copyright holders be liable for any claim damages or other liability whether in an action of contract tort or otherwise arising from out of or in connection with the software"),
    ("apache", "unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis"),
    ("apache", "you may not use this file except in compliance with the license you may obtain a copy of the license at"),
    ("apache", "each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free irrevocable copyright license to reproduce prepare derivative works of publicly display publicly perform sublicense and distribute the work"),
    ("apache", "each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free irrevocable except as stated in this section patent license to make have made use offer to sell sell import and otherwise transfer the work"),
    ("apache", "you must cause any modified files to carry prominent notices stating that you changed the files"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license"),
    ("gpl", "without even the implied warranty of merchantability or fitness for a particular purpose see the gnu general public license for more details"),
    ("gpl", "you may not copy modify sublicense or distribute the program except as expressly provided under this license"),
    ("gpl", "verbatim copies of the program s source code as you receive it in any medium provided that you conspicuously and appropriately publish on each copy an appropriate copyright notice"),
    ("gpl", "you may not propagate or modify a covered work except as expressly provided under this license"),
    ("lgpl", "this library is free software you can redistribute it and or modify it under the terms of the gnu lesser general public license"),
    ("lgpl", "without even the implied warranty of merchantability or fitness for a particular purpose see the gnu lesser general public license for more details"),
    ("lgpl", "you may not copy modify sublicense link with or distribute the library except as expressly provided under this license"),
    ("lgpl", "verbatim copies of the library s complete source code as you receive it in any medium provided that you conspicuously and appropriately publish on each copy an appropriate copyright notice"),
    ("agpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu affero general public license"),
    ("agpl", "without even the implied warranty of merchantability or fitness for a particular purpose see the gnu affero general public license for more details"),
    ("agpl", "if you modify the program your modified version must prominently offer all users interacting with it remotely through a computer network"),
    ("mpl", "this source code form is subject to the terms of the mozilla public license"),
    ("mpl", "if a copy of the mpl was not distributed with this file you can obtain one at"),
    ("mpl", "all distribution of covered software in source code form including any modifications that you create or to which you contribute must be under the terms of this license"),
    ("epl", "this program and the accompanying materials are made available under the terms of the eclipse public license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    ("bsd", "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer"),
    ("bsd", "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and or other materials provided with the distribution"),
    ("bsd", "may be used to endorse or promote products derived from this software without specific prior written permission"),
    ("bsd", "this software is provided by the copyright holders and contributors as is and any express or implied warranties including but not limited to the implied warranties of merchantability and fitness for a particular purpose are disclaimed"),
    ("bsd", "be liable for any direct indirect incidental special exemplary or consequential damages including but not limited to procurement of substitute goods or services loss of use data or profits or business interruption"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    ("isc", "the software is provided as is and the author disclaims all warranties with regard to this software including all implied warranties of merchantability and fitness"),
    ("isc", "be liable for any special direct indirect or consequential damages or any damages whatsoever resulting from loss of use data or profits"),
    ("unlicense", "this is free and unencumbered software released into the public domain"),
    ("unlicense", "anyone is free to copy modify publish use compile sell or distribute this software either in source code form or as a compiled binary for any purpose"),
    ("cc-by", "this work is licensed under a creative commons attribution"),
    ("cc-by-nc", "this work is licensed under a creative commons attribution noncommercial"),
    ("cc-by-sa", "this work is licensed under a creative commons attribution sharealike"),
    ("cc-by-nc", "licensed under cc by nc"),
    ("cc-by-sa", "licensed under cc by sa"),
    ("proprietary", "all rights reserved"),
]

#: Everything up to 0x7F that is neither a digit nor a lower-case letter separates words.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    lowered = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(lowered, SEPARATORS), "")


def pair_hashes(words: Column) -> Column:
    """A hash for each two neighbouring words."""
    n = F.greatest(F.size(words) - 1, F.lit(0))
    return F.zip_with(F.slice(words, 1, n), F.slice(words, F.lit(2), n), lambda a, b: F.xxhash64(a, b))


def template_pairs(spark: SparkSession) -> DataFrame:
    """The word pairs of all templates with their positions; its size is fixed by the lists above."""
    rows = [F.struct(F.lit(i).alias("template"), F.lit(label).alias("label"), F.lit(i < len(PHRASES)).alias("exact"),
                     F.lit(text).alias("text")) for i, (label, text) in enumerate(PHRASES + PASSAGES)]
    pairs = pair_hashes(words_of(F.col("text")))
    listed = spark.range(1).select(F.inline(F.array(*rows))).select("*", F.size(pairs).alias("pairs"), F.posexplode(pairs).alias("place", "pair"))
    return listed.drop("text")


def scan_licenses(docs: DataFrame, coverage: float = 0.8, drift: int = 3) -> DataFrame:
    """Licence labels of every document.

    Every word pair of a text is joined to the templates' pairs; a match votes
    for the diagonal ``position in text - position in template``.  A phrase is
    found where one diagonal holds all its pairs.  For passages, diagonals at most
    ``drift`` words apart (fewer than the passage has, so that its repeats stay
    apart) are merged, so inserted or missing words do no harm,
    and a span is accepted when it holds ``coverage`` of the pairs and is not much
    longer than the passage.  Where spans of several passages overlap, as those of
    licences with like wording do, the one with the most pairs counts.

    Returns one row per input row: ``doc_id``, ``n_words``, ``n_base`` (places of
    phrases), ``first_word`` and ``last_word`` (their smallest and largest start,
    NULL without one), ``base_labels`` and ``labels`` (distinct, sorted, joined by
    commas; empty without one) and ``score``, the best coverage found.  NULL and
    empty texts have no words; repeated rows are answered one by one.
    """
    words = docs.select("doc_id", F.monotonically_increasing_id().alias("row"), words_of(text_or_empty("text")).alias("words"))
    # One extra entry per document, NULL, keeps documents without any match.
    pairs = F.concat(F.array(F.lit(None).cast("long")), pair_hashes(F.col("words")))
    entries = (words.select("doc_id", "row", F.size("words").cast("long").alias("n_words"), pairs.alias("listed"))
               .select("doc_id", "row", "n_words", F.posexplode_outer("listed").alias("at", "pair")))
    none = docs.sparkSession.range(1).select(*[F.lit(None).cast(t).alias(c) for c, t in template_pairs(docs.sparkSession).dtypes])
    templates = template_pairs(docs.sparkSession).unionByName(none)
    votes = entries.join(F.broadcast(templates.withColumnRenamed("pair", "wanted")), F.col("pair").eqNullSafe(F.col("wanted")))

    seen = F.expr("bit_or(shiftleft(1L, place))")
    diagonals = (votes.withColumn("diagonal", F.col("at") - 1 - F.col("place"))
                 .groupBy("row", "doc_id", "n_words", "template", "label", "exact", "pairs", "diagonal")
                 .agg(seen.alias("places"), F.min("at").alias("first"), F.max("at").alias("last")))
    along = Window.partitionBy("row", "template").orderBy("diagonal")
    apart = F.col("exact") | (F.col("diagonal") - F.lag("diagonal").over(along) > F.least(F.lit(drift), "pairs"))
    spans = (diagonals.withColumn("new", F.coalesce(apart, F.lit(True)).cast("int"))
             .withColumn("span", F.sum("new").over(along))
             .groupBy("row", "doc_id", "n_words", "template", "label", "exact", "pairs", "span")
             .agg(F.bit_count(F.bit_or("places")).alias("held"), F.min("diagonal").alias("start"),
                  F.min("first").alias("first"), F.max("last").alias("last")))
    share = F.col("held") / F.col("pairs")
    length = F.col("last") - F.col("first") + 1
    whole = F.when(F.col("exact"), share == 1).otherwise((share >= coverage) & (length <= 1.5 * F.col("pairs") + drift))
    # Neighbouring passages may share a pair or two at their ends; more is the same place of the text.
    kind = Window.partitionBy("row", "exact", "whole").orderBy("first", "last", "template")
    ahead = F.max("last").over(kind.rowsBetween(Window.unboundedPreceding, -1))
    fit = F.struct("held", share)
    best = F.max(fit).over(Window.partitionBy("row", "exact", "whole", "text_place"))
    spans = (spans.withColumn("whole", F.coalesce(whole, F.lit(False)))
             .withColumn("apart", F.coalesce(F.col("first") > ahead - F.least(F.lit(2), F.col("pairs") - 1), F.lit(True)).cast("int"))
             .withColumn("text_place", F.sum("apart").over(kind)).withColumn("best", fit == best))
    found = F.col("whole") & (F.col("exact") | F.col("best"))
    base = found & F.col("exact")

    def joined(which: Column) -> Column:
        return F.array_join(F.array_sort(F.collect_set(F.when(which, F.col("label")))), ",")

    return (spans.groupBy("row", "doc_id", "n_words")
            .agg(F.count_if(base).alias("n_base"), F.min(F.when(base, F.col("start"))).cast("long").alias("first_word"),
                 F.max(F.when(base, F.col("start"))).cast("long").alias("last_word"), joined(base).alias("base_labels"),
                 joined(found).alias("labels"), F.coalesce(F.max(F.when(found, share)), F.lit(0.0)).alias("score"))
            .drop("row"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence labels over the whole documents table."""
    return scan_licenses(read_table(spark, tables_dir, "documents"))
