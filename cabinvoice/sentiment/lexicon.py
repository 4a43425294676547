"""Build a lexicon with one polarity score per word form from a dictionary of word senses.

Instead of lemmatizing every token in the tweets, each dictionary entry is expanded to all forms
that would lemmatize to it. The lexicon size depends only on the dictionary, not on the number of
tweets, and scoring a word takes a single lookup.
"""

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    concat,
    endswith,
    expr,
    from_json,
    left,
    length,
    lit,
    min_by,
    posexplode,
    struct,
)

from cabinvoice.functions.numbers import MILLION, to_millionths
from cabinvoice.sources.dataset import Dataset

# English inflection rules as (inflected suffix, lemma suffix) for nouns, verbs, adjectives
# and adverbs. Parts of speech and suffixes are listed in order of precedence.
INFLECTIONS = {
    "n": (
        ("s", ""),
        ("ses", "s"),
        ("ves", "f"),
        ("xes", "x"),
        ("zes", "z"),
        ("ches", "ch"),
        ("shes", "sh"),
        ("men", "man"),
        ("ies", "y"),
    ),
    "v": (
        ("s", ""),
        ("ies", "y"),
        ("es", "e"),
        ("es", ""),
        ("ed", "e"),
        ("ed", ""),
        ("ing", "e"),
        ("ing", ""),
    ),
    "a": (("er", ""), ("est", ""), ("er", "e"), ("est", "e")),
    "r": (),
}


def select_first_senses(senses: DataFrame) -> DataFrame:
    """Return (lemma, pos, sense_no, score) for the most common sense of each lemma and POS.

    The score is the positive score minus the negative score.
    """
    net_score = to_millionths(col("pos_score")) - to_millionths(col("neg_score"))
    return senses.groupBy("lemma", "pos").agg(
        F.min("sense_no").alias("sense_no"),
        (min_by(net_score, "sense_no") / MILLION).alias("score"),
    )


def build_lexicon(senses: DataFrame, irregular_forms: DataFrame) -> DataFrame:
    """Return (word, lemma, pos, score) for every word form that maps to a dictionary entry.

    The first part of speech with an entry takes precedence. Within a part of speech, an exact
    match ranks above an inflected match, and an irregular form maps only to its listed lemmas.
    """
    entries = select_first_senses(senses.filter(col("pos").isin(*INFLECTIONS)))
    exceptions = irregular_forms.select(
        col("word").alias("form"), col("pos").alias("form_pos")
    )
    is_overridden = expr("word = form AND pos = form_pos AND precedence > 0")
    regular_entries = _expand_regular_inflections(entries).join(
        exceptions, is_overridden, "anti"
    )
    irregular_entries = irregular_forms.join(entries, ["lemma", "pos"]).withColumn(
        "precedence", lit(1)
    )
    pos_rank = array_position(lit(list(INFLECTIONS)), col("pos"))
    return (
        regular_entries.unionByName(irregular_entries)
        .groupBy("word")
        .agg(
            F.min(struct(pos_rank, "precedence", "lemma", "pos", "score")).alias(
                "entry"
            )
        )
        .select("word", "entry.lemma", "entry.pos", "entry.score")
    )


def build_dataset_lexicon(dataset: Dataset) -> DataFrame:
    """Build the lexicon from a dataset's senses and irregular forms."""
    return build_lexicon(dataset.senses(), dataset.irregular())


def _expand_regular_inflections(entries: DataFrame) -> DataFrame:
    """Expand each entry to one `word` for its lemma (`precedence` 0) and one per matching rule."""
    rules = {pos: [("", ""), *suffixes] for pos, suffixes in INFLECTIONS.items()}
    rules_by_pos = from_json(
        lit(json.dumps(rules)), "map<string, array<array<string>>>"
    )
    suffix = col("rule")[0]
    lemma_suffix = col("rule")[1]
    stem = left("lemma", length("lemma") - length(lemma_suffix))
    return (
        entries.select(
            "*", posexplode(rules_by_pos[col("pos")]).alias("precedence", "rule")
        )
        .filter(endswith("lemma", lemma_suffix))
        .withColumn("word", concat(stem, suffix))
        .drop("rule")
    )
