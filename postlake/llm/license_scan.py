"""License notices in documents, found by letting matching word runs vote for diagonals.

Every run of ``k`` consecutive words of a document is hashed and joined to the places of equal runs
in the templates. A match votes for its diagonal: the document's word position less the template's.
A notice copied word for word puts all its votes on one diagonal, and each inserted or deleted word
moves the rest to a neighbouring one. Neighbouring diagonals are merged into a span, and a span
counts when it holds enough of the template's words without being much longer. All steps are
Spark expressions, joins and aggregations.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlake.llm.expressions import let
from postlake.llm.intermediate import written

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
SHORT_RUN, LONG_RUN = 2, 4
#: Templates from this many words on are matched by long runs, whose chance matches are rare.
LONG_TEMPLATE_WORDS = 16
#: Words that may be inserted or deleted at one place of a notice.
DRIFT = 6
#: Share of a template's words that a span must hold, and its length against the template's.
LEAST_SHARE, MOST_LENGTH = 0.75, 1.5


class Template(NamedTuple):
    """Words that mark a license. A ``phrase`` counts only where all its words stand consecutively."""

    label: str
    text: str
    phrase: bool = False


PHRASES = (
    Template("mit", "mit license", phrase=True),
    Template("apache", "apache license", phrase=True),
    Template("gpl", "general public license", phrase=True),
)

#: Notices as the licenses word them.
NOTICES = (
    Template("mit", "Released under the MIT License."),
    Template("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
             "associated documentation files (the \"Software\"), to deal in the Software without restriction, including "
             "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
             "copies of the Software, and to permit persons to whom the Software is furnished to do so"),
    Template("apache", "Licensed under the Apache License, Version 2.0"),
    Template("apache", "you may not use this file except in compliance with the License. You may obtain a copy of the "
             "License at http://www.apache.org/licenses/LICENSE-2.0"),
    Template("gpl", "licensed under the GNU General Public License, version 3"),
    Template("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
             "General Public License as published by the Free Software Foundation"),
    Template("lgpl", "under the terms of the GNU Lesser General Public License"),
    Template("agpl", "under the terms of the GNU Affero General Public License"),
    Template("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted "
             "provided that the following conditions are met"),
    Template("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
             "is hereby granted, provided that the above copyright notice and this permission notice appear in all copies"),
    Template("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    Template("unlicense", "This is free and unencumbered software released into the public domain"),
    Template("cc", "Licensed under CC BY"),
    Template("cc", "licensed under a Creative Commons Attribution"),
    Template("cc-nc", "Licensed under CC BY-NC"),
    Template("cc-nc", "licensed under a Creative Commons Attribution-NonCommercial"),
)


def license_words(text: Column) -> Column:
    """Runs of ASCII letters and digits and of any non-ASCII characters, A-Z lower-cased; none for null."""
    text = F.coalesce(text, F.lit(""))
    plain = F.octet_length(text) == F.length(text)
    lowered = F.when(plain, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))
    return F.array_remove(F.split(lowered, SEPARATORS), "")


def run_hashes(text: Column) -> Column:
    """Hashes of the two words from each position, then of the four words from each position.

    Near the end of the text a hash covers the words that are left.
    """
    def pairs(words: Column) -> Column:
        return F.transform(words, lambda w, i: F.xxhash64(w, F.get(words, i + 1)))

    def with_fours(two: Column) -> Column:
        return F.concat(two, F.transform(two, lambda run, i: F.xxhash64(run, F.get(two, i + 2))))

    return let(let(license_words(text), pairs), with_fours)


def _described(spark: SparkSession, templates: Sequence[Template]) -> DataFrame:
    """One row per template: ``template``, ``label``, ``phrase``, ``hashes``, its words and its run length."""
    rows = F.array(*[F.struct(F.lit(i).alias("template"), F.lit(t.label).alias("label"), F.lit(t.phrase).alias("phrase"),
                              run_hashes(F.lit(t.text)).alias("hashes")) for i, t in enumerate(templates)])
    known = spark.range(1).select(F.inline(rows)).withColumn("length", (F.size("hashes") / 2).cast("int"))
    return known.withColumn("run_length", F.when(F.col("length") < LONG_TEMPLATE_WORDS, SHORT_RUN).otherwise(LONG_RUN))


def _template_runs(spark: SparkSession, templates: Sequence[Template]) -> DataFrame:
    """``run``, ``template``, ``at``: where each run of words stands in the templates.

    Run 0 belongs to no template: every document has it once, so a document without a match stays.
    """
    first = F.when(F.col("run_length") == SHORT_RUN, 1).otherwise(F.col("length") + 1)
    whole = F.slice("hashes", first, F.col("length") - F.col("run_length") + 1)
    runs = _described(spark, templates).select("template", F.posexplode(whole).alias("at", "run")).select("run", "template", "at")
    return runs.union(spark.range(1).select(F.lit(0).cast("long"), F.lit(-1), F.lit(0)))


def matching_runs(documents: DataFrame, templates: Sequence[Template], id_column: str, text_column: str) -> DataFrame:
    """``row``, ``id``, ``n_words``, ``template``, ``start``, ``at`` for each run that stands in a template.

    ``start`` is the diagonal: where the template would begin. A row of template -1 stands for each
    document. The table is written once, so the number in ``row`` names a document row for good.
    """
    runs = documents.select(F.col(id_column).alias("id"), F.monotonically_increasing_id().alias("row"),
                            F.concat(F.array(F.lit(0).cast("long")), run_hashes(F.col(text_column))).alias("runs"))
    placed = runs.select("id", "row", F.expr("size(runs) div 2").alias("n_words"), F.posexplode("runs").alias("place", "run"))
    # The templates are arguments, so they are small; documents are not shuffled.
    found = placed.join(F.broadcast(_template_runs(documents.sparkSession, templates)), "run")
    position = (F.col("place") - 1) % F.greatest("n_words", F.lit(1))
    return written(found.select("row", "id", "n_words", "template", (position - F.col("at")).alias("start"), "at"), "license_runs")


def license_spans(matches: DataFrame, templates: Sequence[Template]) -> DataFrame:
    """``row``, ``label``, ``phrase``, ``start``, ``share``: phrases, and the best spans of notices.

    ``share`` is the share of the template's words that the span holds, 1 for a phrase.
    """
    known = F.broadcast(_described(matches.sparkSession, templates).drop("hashes"))
    diagonals = matches.where("template >= 0").groupBy("row", "template", "start").agg(
        F.collect_set("at").alias("places")).join(known, "template")
    phrases = diagonals.where(F.col("phrase") & (F.size("places") == F.col("length") - F.col("run_length") + 1)).select(
        "row", "label", "phrase", "start", F.lit(1.0).alias("share"))

    # A single run is no vote for a longer template: common words meet by chance.
    voted = diagonals.where(~F.col("phrase") & ((F.size("places") > 1) | (F.col("length") <= F.col("run_length") + 1)))
    in_order = Window.partitionBy("row", "template").orderBy("start")
    opens = F.coalesce(F.col("start") - F.lag("start").over(in_order) > DRIFT, F.lit(True)).cast("int")
    merged = voted.withColumn("opens", opens).withColumn("span", F.sum("opens").over(in_order)).groupBy(
        "row", "template", "span", "label", "phrase", "length", "run_length").agg(
        F.array_distinct(F.flatten(F.collect_list("places"))).alias("places"),
        F.min(F.col("start") + F.array_min("places")).alias("first"),
        F.max(F.col("start") + F.array_max("places") + F.col("run_length")).alias("end"))
    covered = F.size(F.array_distinct(F.flatten(F.transform(
        "places", lambda at: F.sequence(at, at + F.col("run_length") - 1)))))
    fits = F.col("end") - F.col("first") <= F.ceil(F.col("length") * MOST_LENGTH)
    spans = merged.where(fits).select("row", "label", "phrase", F.col("first").alias("start"), (covered / F.col("length")).alias("share"))
    return phrases.union(spans)


def scan_licenses(documents: DataFrame, phrases: Sequence[Template] = PHRASES, notices: Sequence[Template] = NOTICES,
                  id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """License labels of every document.

    Columns: the id, ``n_words``, ``n_base`` (places of ``phrases``), ``first_word`` and ``last_word``
    (the first and last word position at which one starts, or null), ``base_labels`` (from phrases),
    ``labels`` (from phrases and notices) and ``score`` (the largest share of a phrase or notice found).

    A null or empty text has no words and no labels. Rows with a null or repeated id are each judged
    alone, and other columns are not read. An empty table gives no rows.
    """
    templates = [*phrases, *notices]
    matches = matching_runs(documents, templates, id_column, text_column)
    spans = license_spans(matches, templates)
    counts = spans.groupBy("row").agg(
        F.count_if("phrase").alias("n_base"),
        F.min(F.when(F.col("phrase"), F.col("start"))).alias("first_word"),
        F.max(F.when(F.col("phrase"), F.col("start"))).alias("last_word"),
        F.collect_set(F.when(F.col("phrase"), F.col("label"))).alias("base_labels"),
        F.collect_set(F.when(F.col("share") >= LEAST_SHARE, F.col("label"))).alias("labels"),
        F.max("share").alias("score"))
    joined = lambda labels: F.coalesce(F.array_join(F.array_sort(labels), ","), F.lit(""))
    return matches.where("template = -1").select("row", "id", "n_words").join(counts, "row", "left").select(
        F.col("id").alias(id_column), "n_words", F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"),
        F.col("first_word").cast("long"), F.col("last_word").cast("long"),
        joined("base_labels").alias("base_labels"), joined("labels").alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"))
