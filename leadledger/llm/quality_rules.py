"""Quality filtering with weighted rule votes, using only built-in Spark functions.

Requiring every rule to pass would drop good documents with a single outlier metric. Instead, each
rule votes or abstains, a label model estimates each rule's accuracy from the corpus, and documents
are filtered on the posterior probability.
"""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    flatten,
    get,
    greatest,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    when,
)

from leadledger.llm.frames import unpack_documents, pack_documents
from leadledger.llm.label_model import ABSTAIN, BAD, GOOD, fit_label_model
from leadledger.llm.words import FUNCTION_WORDS, SPACE_CLASS
from leadledger.sources.scratch import materialize


class QualityRule(NamedTuple):
    """Two SQL predicates over ``compute_text_metrics`` columns. The rule abstains if neither holds."""

    bad: str
    good: str

    def vote(self) -> Column:
        """Return the rule's vote as a column, abstaining on texts with no words."""
        return (
            when(col("n_words") == 0, ABSTAIN)
            .when(expr(self.bad), BAD)
            .when(expr(self.good), GOOD)
            .otherwise(ABSTAIN)
        )


RULES = {
    "symbols": QualityRule("n_symbols > 0.1 * n_words", "n_symbols < 0.02 * n_words"),
    "letters": QualityRule(
        "n_non_letters > 0.25 * word_chars", "n_non_letters < 0.1 * word_chars"
    ),
    "real_words": QualityRule(
        "n_letterless > 0.2 * n_words", "n_letterless < 0.05 * n_words"
    ),
    "capitals": QualityRule(
        "n_capitals > 0.4 * word_chars", "n_capitals < 0.15 * word_chars"
    ),
    "emphasis": QualityRule(
        "n_mark_runs > 0.1 * n_words", "n_mark_runs < 0.01 * n_words"
    ),
    "word_length": QualityRule(
        "word_chars NOT BETWEEN 3 * n_words AND 10 * n_words",
        "word_chars BETWEEN 3.5 * n_words AND 7 * n_words",
    ),
    "function_words": QualityRule(
        "n_words >= 50 AND n_function_words < 0.03 * n_words",
        "n_function_words > 0.1 * n_words",
    ),
    "vocabulary": QualityRule(
        "n_distinct < power(n_words, 0.7)", "n_distinct > power(n_words, 0.8)"
    ),
    "repeated_phrases": QualityRule(
        "n_repeat_words > 0.5 * n_words", "n_repeat_words < 0.3 * n_words"
    ),
    "repeated_lines": QualityRule(
        "n_dup_lines > 0.5 * n_lines", "n_lines >= 3 AND n_dup_lines < 0.2 * n_lines"
    ),
}

# Hard filter: matching documents are rejected regardless of the votes.
BASE_FAILURE = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"


def evaluate_quality(
    documents: DataFrame,
    rules: Mapping[str, QualityRule] = RULES,
    min_probability: float = 0.5,
) -> DataFrame:
    """Evaluate the quality rules on each document.

    Returns ``doc_id``, the ``compute_text_metrics`` columns, ``votes``, ``base_failed``,
    ``quality_probability`` and ``kept`` for each input row.

    Texts are read once, without truncation or shuffling. A null or empty text has zero counts and
    fails the base check. Null ids and duplicate rows are evaluated like any other row. The
    ``min_probability`` threshold is inclusive. Other columns are ignored, and empty input returns
    an empty DataFrame.
    """
    return _apply_quality_rules(
        pack_documents(documents), ["doc_id"], rules, min_probability
    )


def drop_low_quality(
    documents: DataFrame,
    rules: Mapping[str, QualityRule] = RULES,
    min_probability: float = 0.5,
) -> DataFrame:
    """Return the rows that ``evaluate_quality`` marks as ``kept``, with all columns unchanged."""
    scored_df = _apply_quality_rules(
        pack_documents(documents), ["text", "others"], rules, min_probability
    )
    return unpack_documents(scored_df.filter("kept"), documents)


def _apply_quality_rules(
    texts_df: DataFrame,
    keep_cols: list[str],
    rules: Mapping[str, QualityRule],
    min_probability: float,
) -> DataFrame:
    votes = struct(*(rule.vote().alias(name) for name, rule in rules.items()))
    votes_df = materialize(
        compute_text_metrics(texts_df, keep_cols).withColumn("votes", votes),
        "quality-votes",
    )
    model = fit_label_model(votes_df.select("votes.*"))
    base_failed = expr(BASE_FAILURE)
    probability = model.probability(col("votes"))
    return votes_df.withColumns(
        {
            "base_failed": base_failed,
            "quality_probability": probability,
            "kept": ~base_failed & (probability >= min_probability),
        }
    )


def compute_text_metrics(texts_df: DataFrame, keep_cols: list[str]) -> DataFrame:
    """Return ``keep_cols`` plus the metrics of ``text`` that the quality rules use."""
    text = coalesce("text", lit(""))

    def count_matches(column: Column | str, pattern: str) -> Column:
        return regexp_count(column, lit(pattern))

    words = col("words")
    parsed_df = (
        texts_df.withColumns(
            {
                "words": regexp_extract_all(text, lit(f"[^{SPACE_CLASS}]+"), 0),
                "lines": F.filter(
                    split(text, "\n"), lambda x: x.rlike(f"[^{SPACE_CLASS}]")
                ),
                # Text is mostly lowercase letters and spaces; collapse them so four regexes scan less.
                "unusual": regexp_replace(text, "[a-z ]+", " "),
            }
        )
        .withColumn("keys", _sorted_trigram_keys(words))
        .withColumn("triples", _candidate_duplicate_trigrams(words, col("keys")))
    )
    metrics = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": count_matches("unusual", "[#*$%&|<>]"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _count_words_in_repeats(col("triples")),
        "n_lines": size("lines"),
        "n_distinct": size(array_distinct(words)),
        "n_function_words": size(
            F.filter(words, lambda word: word.isin(FUNCTION_WORDS))
        ),
        "n_non_letters": count_matches("unusual", rf"[^\p{{L}}\p{{M}}{SPACE_CLASS}]"),
        "n_letterless": count_matches(
            text, rf"[{SPACE_CLASS}][^\p{{L}}{SPACE_CLASS}]++(?!\p{{L}})"
        ),
        "n_capitals": count_matches("unusual", r"\p{Lu}"),
        "n_mark_runs": count_matches("unusual", "[!?#*$%&][!?#*$%&]+"),
    }
    return parsed_df.select(
        *keep_cols,
        *(metric.cast("long").alias(name) for name, metric in metrics.items()),
    )


def _sorted_trigram_keys(words: Column) -> Column:
    """Return sorted 64-bit trigram keys: the hash in the high 32 bits, the position in the low 32."""

    def build_key(word: Column, pos: Column) -> Column:
        return (
            shiftleft(F.hash(word, words[pos + 1], words[pos + 2]).cast("long"), 32)
            + pos
        )

    start_words = F.slice(words, 1, greatest(size(words) - 2, lit(0)))
    return sort_array(transform(start_words, build_key))


def _candidate_duplicate_trigrams(words: Column, keys: Column) -> Column:
    """Return only the trigrams that share a hash, as sorted "word1 word2 word3 position" strings."""

    def has_duplicate_hash(key: Column, idx: Column) -> Column:
        prev_hash, next_hash = (
            shiftright(get(keys, idx + step), 32) for step in (-1, 1)
        )
        return (shiftright(key, 32) == prev_hash) | (shiftright(key, 32) == next_hash)

    def format_trigram(key: Column) -> Column:
        pos = key.bitwiseAND(2**31 - 1).cast("int")
        return concat_ws(
            " ", words[pos], words[pos + 1], words[pos + 2], pos.cast("string")
        )

    return sort_array(transform(F.filter(keys, has_duplicate_hash), format_trigram))


def _count_words_in_repeats(trigrams: Column) -> Column:
    def pair_with_next_if_equal(trigram: Column, idx: Column) -> Column:
        prefix = concat(substring_index(trigram, " ", 3), lit(" "))
        return when(
            get(trigrams, idx + 1).startswith(prefix), array(trigram, trigrams[idx + 1])
        )

    duplicates = flatten(array_compact(transform(trigrams, pair_with_next_if_equal)))
    starts = transform(
        duplicates, lambda trigram: substring_index(trigram, " ", -1).cast("int")
    )
    positions = flatten(
        transform(array_distinct(starts), lambda pos: sequence(pos, pos + 2))
    )
    return size(array_distinct(positions))
