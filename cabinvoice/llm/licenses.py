"""License notice detection by diagonal voting, using only built-in DataFrame functions.

Every word trigram in a document is hashed and joined to its positions in the templates. Each match
votes for a diagonal: the document position minus the template position. A verbatim notice puts all
its votes on one diagonal, while an inserted or deleted word shifts the rest to a neighbouring one.
Neighbouring diagonals are therefore merged, and the span is verified against the template length.
"""

import re
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_min,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    explode,
    explode_outer,
    flatten,
    get,
    greatest,
    lag,
    least,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_NGRAM_WORDS = 3

# Limits the size of the broadcast table of template n-grams.
_MAX_TEMPLATE_WORDS = 250_000

# Duplicate rows are grouped by these keys and counted.
_ROW_KEYS = ["doc_id", "text_hash", "n_words"]


@dataclass(frozen=True)
class LicenseTemplate:
    """The text of a license notice. Base templates require an exact word-for-word match."""

    label: str
    text: str
    base: bool = False


# Short license names and the standard notices recommended by each license's publisher.
LICENSE_TEMPLATES = (
    LicenseTemplate("mit", "under the MIT License", base=True),
    LicenseTemplate("apache-2", "Apache License, Version 2", base=True),
    LicenseTemplate("cc-by-nc", "CC BY-NC", base=True),
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files",
    ),
    LicenseTemplate(
        "apache-2",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
        "except in compliance with the License",
    ),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
    ),
    LicenseTemplate("gpl", "GNU General Public License"),
    LicenseTemplate("lgpl", "GNU Lesser General Public License"),
    LicenseTemplate("agpl", "GNU Affero General Public License"),
    LicenseTemplate(
        "mpl-2", "subject to the terms of the Mozilla Public License, v. 2.0"
    ),
    LicenseTemplate("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    LicenseTemplate("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    LicenseTemplate("cc-by-sa", "CC BY-SA"),
    LicenseTemplate("cc-by", "Creative Commons Attribution 4.0 International"),
    LicenseTemplate("cc0", "CC0 1.0 Universal"),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
    LicenseTemplate("all-rights-reserved", "All rights reserved"),
)


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] = LICENSE_TEMPLATES,
    min_coverage: float = 0.85,
    max_shift: int = 3,
) -> DataFrame:
    """Return (doc_id, n_words, notices) for every (doc_id, text) row.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
    Notices are (start, end, label, base, coverage) structs sorted by those fields, with zero-based
    word offsets. Every occurrence of a base template is reported, including overlapping ones. Other
    templates must match `min_coverage` of their words, with at most `max_shift` between
    consecutive diagonals.

    Null or empty texts have no words and no notices, and long texts are not truncated. Each input
    row produces one output row, even with a null or duplicate doc_id. Other columns are ignored,
    and empty input gives empty output.
    """
    diagonals = _aggregate_diagonal_matches(
        documents, _build_template_ngrams(documents.sparkSession, templates)
    )
    diagonal_window = Window.partitionBy(*_ROW_KEYS).orderBy("template", "diagonal")
    continues_band = (
        ~col("template.base")
        & (lag("template").over(diagonal_window) == col("template"))
        & (col("diagonal") - lag("diagonal").over(diagonal_window) <= max_shift)
    )
    starts_band = when(continues_band, 0).otherwise(1)
    bands = diagonals.withColumn("opens", starts_band).withColumn(
        "band", F.sum("opens").over(diagonal_window)
    )
    spans = bands.groupBy(*_ROW_KEYS, "template", "band").agg(
        F.min(col("diagonal") + array_min("places")).cast("long").alias("start"),
        (F.max(col("diagonal") + array_max("places")) + _NGRAM_WORDS)
        .cast("long")
        .alias("end"),
        flatten(collect_set("places")).alias("places"),
        F.sum("votes").alias("votes"),
    )

    covered_positions = flatten(
        transform("places", lambda pos: sequence(pos, pos + _NGRAM_WORDS - 1))
    )
    span_words = col("end") - col("start")
    coverage = least(size(array_distinct(covered_positions)), span_words) / col(
        "template.words"
    )
    is_match = coverage >= when(col("template.base"), 1.0).otherwise(min_coverage)
    notice = struct(
        "start", "end", "template.label", "template.base", coverage.alias("coverage")
    )
    scanned = spans.groupBy(*_ROW_KEYS).agg(
        sort_array(collect_list(when(is_match, notice))).alias("notices"),
        F.sum(when(col("template").isNull(), col("votes"))).alias("copies"),
    )
    with_duplicates = scanned.withColumn("copy", explode(sequence(lit(1), "copies")))
    return with_duplicates.select("doc_id", "n_words", "notices")


def _build_template_ngrams(
    spark: SparkSession, templates: Sequence[LicenseTemplate]
) -> DataFrame:
    """Return (template, place, gram, hash) for every word n-gram in the templates."""
    rows = []
    for index, template in enumerate(templates):
        words = re.findall(_WORD_PATTERN, template.text)
        if len(words) < _NGRAM_WORDS:
            raise ValueError(
                f"A template needs {_NGRAM_WORDS} words or more: {template.text!r}"
            )
        row = {"number": index, "label": template.label, "base": template.base}
        row |= {"words": len(words), "text": " ".join(words)}
        rows.append(row)
    if not 0 < sum(row["words"] for row in rows) <= _MAX_TEMPLATE_WORDS:
        raise ValueError(
            f"Need templates with at most {_MAX_TEMPLATE_WORDS} words in all"
        )

    literals = [
        struct(*(lit(v).alias(name) for name, v in row.items())) for row in rows
    ]
    table = spark.range(1, numPartitions=1).select(
        explode(array(*literals)).alias("template")
    )
    position = explode(sequence(lit(0), col("template.words") - _NGRAM_WORDS))
    table = table.withColumn("words", split("template.text", " ")).withColumn(
        "place", position
    )
    return table.select(
        col("template").dropFields("text").alias("template"),
        "place",
        _ngram_text("place").alias("gram"),
        _ngram_hash("place").alias("hash"),
    )


def _words_at(position_col: str) -> list[Column]:
    return [get("words", col(position_col) + offset) for offset in range(_NGRAM_WORDS)]


def _ngram_hash(position_col: str) -> Column:
    """Hash the lowercased n-gram for use as a join key.

    `lower` is fast but also folds non-ASCII letters, so matches are confirmed with `_ngram_text`.
    """
    return xxhash64(*map(lower, _words_at(position_col)))


def _ngram_text(position_col: str) -> Column:
    joined = concat_ws(" ", *_words_at(position_col))
    return translate(joined, string.ascii_uppercase, string.ascii_lowercase)


def _aggregate_diagonal_matches(
    documents: DataFrame, template_ngrams: DataFrame
) -> DataFrame:
    """Return the vote count and matched template positions for each diagonal.

    Each row also emits a sentinel vote with a null template at position -1. This keeps unmatched
    rows in the result without a second pass over the texts.
    """
    text = coalesce("text", lit(""))
    tokenized = documents.select(
        "doc_id",
        xxhash64(text).alias("text_hash"),
        regexp_extract_all(text, lit(_WORD_PATTERN), 0).alias("words"),
    ).withColumn("n_words", size("words").cast("long"))
    last_position = greatest(size("words") - _NGRAM_WORDS, lit(-1))
    positions = tokenized.withColumn(
        "position", explode_outer(sequence(lit(-1), last_position))
    )
    joined = positions.withColumn("hash", _ngram_hash("position")).join(
        broadcast(template_ngrams), "hash", "left"
    )
    is_exact_match = col("gram").isNotNull() & (col("gram") == _ngram_text("position"))
    votes = joined.filter((col("position") < 0) | is_exact_match)
    diagonal = (col("position") - col("place")).alias("diagonal")
    return votes.groupBy(*_ROW_KEYS, "template", diagonal).agg(
        count("*").alias("votes"), collect_set("place").alias("places")
    )
