"""Offline lexicon-based scoring, implemented as one join and one aggregation.

A lexicon (``word, polarity, emotion``) maps words to a polarity in thousandths, and a gazetteer
(``word, name, type``) maps words to entities. This produces the same columns as the trained
models, with no inference cost but much lower accuracy.
"""

from collections.abc import Callable, Sequence
from functools import cache, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_remove,
    array_sort,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    element_at,
    flatten,
    get,
    isnotnull,
    isnull,
    lit,
    lower,
    octet_length,
    posexplode,
    posexplode_outer,
    regexp_count,
    regexp_extract_all,
    regexp_substr,
    sequence,
    size,
    sort_array,
    split,
    transform,
    try_divide,
    when,
)

from crowdtone.functions import text
from crowdtone.functions.emotions import emotion_names
from crowdtone.operators.answers import label_sentiment, expand_emotion_vector
from crowdtone.operators.joins import SkewAwareLookup
from crowdtone.schemas import EMOTIONS, LONG, STRING, struct

# Matches the maximum input length of the pretrained emotion model that the lexicon approximates.
EMOTION_TOKENS = 512

_WORD_LOOKUP_SCHEMA = struct(
    _word=STRING,
    _polarity=LONG,
    _emotion=STRING,
    _entity=struct(name=STRING, type=STRING),
)


class LexiconBackend:
    """Scores texts by joining their tokens to a lexicon and a gazetteer.

    * A *hit* is a token found in the lexicon. Its polarity is inverted if it directly follows a
      negation in the same sentence.
    * The score is the mean polarity of the hits; the magnitude is the sum of absolute polarities.
    * An entity's salience is its share of all mentions. Its sentiment is computed from the
      sentences that mention it.
    * Each emotion's score is its share of the non-negated hits; a text with none is neutral. Only
      the first ``emotion_tokens`` tokens count toward emotions, or all tokens if it is None.
    """

    texts_per_task = 2_500

    def __init__(
        self,
        lexicon: DataFrame | None = None,
        gazetteer: DataFrame | None = None,
        emotion_tokens: int | None = EMOTION_TOKENS,
    ):
        if lexicon is None and gazetteer is None:
            raise ValueError("give a lexicon, a gazetteer or both")
        if emotion_tokens is not None and emotion_tokens < 1:
            raise ValueError("emotion_tokens must be positive or None")
        self._words = _build_word_lookup(lexicon, gazetteer)
        self._lookup = SkewAwareLookup(self._words)
        self._emotion_tokens = emotion_tokens

    def score(self, df: DataFrame, keys: Sequence[str] = ("id",)) -> DataFrame:
        """Add sentiment, ``entities`` and emotion columns for ``text``. ``keys`` must be unique.

        Each text is tokenized once, and Spark prunes columns that the caller doesn't select. Input
        that is already partitioned by ``keys`` is not shuffled.
        """
        passthrough_cols = [name for name in df.columns if name not in (*keys, "text")]
        packed_df = df.select(
            *keys,
            "text",
            F.struct(*passthrough_cols).alias("_others"),
            text.is_scorable("text").alias("_scorable"),
        )
        tokens_df = _explode_tokens(packed_df, keys, self._emotion_tokens)
        matched_df = self._lookup.join(
            tokens_df, self._words, ["_word"], keys, "left"
        ).filter(isnotnull("_scorable") | isnotnull("_polarity") | isnotnull("_entity"))

        polarity = when(col("_negated"), -col("_polarity")).otherwise(col("_polarity"))
        token_match = F.struct(
            col("_sentence").alias("sentence"),
            col("_entity").alias("entity"),
            polarity.alias("polarity"),
        )
        emotion = when(col("_early") & ~col("_negated"), col("_emotion"))
        aggregated_df = matched_df.groupBy(*keys).agg(
            # Collect single-element lists; ``first`` would recopy these values for every token.
            collect_list("text").alias("text"),
            collect_list("_others").alias("_others"),
            bool_or("_scorable").alias("_scorable"),
            _mean_polarity(F.sum(polarity), count(polarity)).alias("_score"),
            (coalesce(F.sum(F.abs(polarity)), lit(0)) / 1000).alias("_magnitude"),
            collect_list(token_match).alias("_finds"),
            count("_entity").alias("_mentions"),
            collect_list(emotion).alias("_felt"),
        )

        scorable = col("_scorable")
        scores = {
            "sentiment_score": when(scorable, col("_score")),
            "sentiment_magnitude": when(scorable, col("_magnitude")),
            "entities": _aggregate_entities("_finds", "_mentions"),
            "emotion_vector": when(scorable, _emotion_shares("_felt")),
        }
        unpacked = {name: get("_others", 0)[name] for name in passthrough_cols} | {
            "text": get("text", 0)
        }
        output_cols = dict.fromkeys([*df.columns, *scores])
        scored_df = aggregated_df.withColumns(unpacked | scores).select(*output_cols)
        return expand_emotion_vector(label_sentiment(scored_df))


def _build_word_lookup(
    lexicon: DataFrame | None, gazetteer: DataFrame | None
) -> DataFrame:
    word = col("word").alias("_word")
    lookup_dfs = []
    if lexicon is not None:
        emotion = when(col("emotion").isin(*EMOTIONS), col("emotion"))
        polarity = col("polarity").alias("_polarity")
        lookup_dfs.append(lexicon.select(word, polarity, emotion.alias("_emotion")))
    if gazetteer is not None:
        lookup_dfs.append(
            gazetteer.select(word, F.struct("name", "type").alias("_entity"))
        )
    return reduce(DataFrame.union, (df.to(_WORD_LOOKUP_SCHEMA) for df in lookup_dfs))


def _explode_tokens(
    df: DataFrame, keys: Sequence[str], emotion_token_limit: int | None
) -> DataFrame:
    """Explode each text into one row per token, keeping at least one row per text.

    Non-key columns are populated only on each text's first row. This avoids joining the scores
    back to the input without duplicating the text for every token.
    """
    lowered = col("_lowered")
    sentence_index = col("_sentence")
    token_index = col("_place")
    texts_df = df.withColumn("_lowered", lower(coalesce("text", lit(""))))
    if emotion_token_limit is None:
        is_within_limit = lit(True)
    else:
        texts_df = texts_df.withColumn(
            "_head", _truncate_to_tokens(lowered, emotion_token_limit)
        ).withColumns(
            {
                "_end_sentence": _last_sentence_index(col("_head")),
                "_end": _last_sentence_token_count(col("_head")),
            }
        )
        is_within_limit = (
            isnull("_end")
            | (sentence_index < col("_end_sentence"))
            | ((sentence_index == col("_end_sentence")) & (token_index < col("_end")))
        )
    sentences = posexplode(split(lowered, text.SENTENCE_END)).alias(
        "_sentence", "_piece"
    )
    tokens_df = (
        texts_df.select("*", sentences)
        .withColumn("_tokens", regexp_extract_all("_piece", lit(text.TOKEN), 0))
        .select("*", posexplode_outer("_tokens").alias("_place", "_word"))
    )
    is_first_row = (sentence_index == 0) & (coalesce(token_index, lit(0)) == 0)
    is_negated = (token_index > 0) & get("_tokens", token_index - 1).isin(
        *text.NEGATIONS
    )
    return tokens_df.filter(is_first_row | token_index.isNotNull()).select(
        *keys,
        *(
            when(is_first_row, col(name)).alias(name)
            for name in df.columns
            if name not in keys
        ),
        "_sentence",
        "_word",
        is_negated.alias("_negated"),
        is_within_limit.alias("_early"),
    )


def _truncate_to_tokens(lowered: Column, max_tokens: int) -> Column:
    """Truncate the text to ``max_tokens`` tokens, or return null if it is too short to truncate."""
    word_pattern = f"[{text.WORD_CHARACTERS}]++"
    separator_pattern = f"[^{text.WORD_CHARACTERS}]*+"
    prefix = regexp_substr(
        lowered, lit(rf"\A(?:{separator_pattern}{word_pattern}){{{max_tokens}}}+")
    )
    return when(octet_length(lowered) > 2 * max_tokens, prefix)


def _last_sentence_index(prefix: Column) -> Column:
    return regexp_count(prefix, lit(text.SENTENCE_END))


def _last_sentence_token_count(prefix: Column) -> Column:
    return regexp_count(
        element_at(split(prefix, text.SENTENCE_END), -1), lit(text.TOKEN)
    )


def _mean_polarity(total: Column, hits: Column) -> Column:
    """Compute the mean in one division of exact integers to avoid drift at label thresholds."""
    return coalesce(try_divide(total, hits * 1000.0), lit(0.0))


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once even if nested lambdas reuse it."""
    return get(transform(array(value), func), 0)


def _group_by_field(items: Column, field: str) -> Column:
    """Group an array of structs into sorted subarrays by ``field``, which must be the first field."""

    def split_into_groups(sorted_items: Column) -> Column:
        def is_group_boundary(index: Column) -> Column:
            return ~get(sorted_items, index)[field].eqNullSafe(
                get(sorted_items, index - 1)[field]
            )

        def build_groups(boundaries: Column) -> Column:
            def slice_group(group_number: Column) -> Column:
                indices = sequence(
                    boundaries[group_number - 1], boundaries[group_number] - 1
                )
                return transform(indices, lambda index: sorted_items[index])

            return transform(sequence(lit(1), size(boundaries) - 1), slice_group)

        return _bind_once(
            F.filter(sequence(lit(0), size(sorted_items)), is_group_boundary),
            build_groups,
        )

    return _bind_once(sort_array(items), split_into_groups)


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0).cast("long"), lambda total, value: total + value)


@cache
def _aggregate_entities(find_list: str, mention_count: str) -> Column:
    """Return a text's entities by descending salience, summing each sentence's hits only once."""

    def extract_mentions(sentence: Column) -> Column:
        def compute_polarity_stats(hits: Column) -> Column:
            magnitudes = transform(hits, lambda polarity: F.abs(polarity))
            return array(
                _array_sum(hits), _array_sum(magnitudes), size(hits).cast("long")
            )

        def build_mentions(polarity_stats: Column) -> Column:
            entity_matches = F.filter(
                sentence, lambda token_match: token_match["entity"].isNotNull()
            )
            return transform(
                entity_matches,
                lambda token_match: F.struct(
                    token_match["entity"].alias("entity"),
                    token_match["sentence"].alias("sentence"),
                    polarity_stats.alias("sums"),
                ),
            )

        return _bind_once(
            _bind_once(array_compact(sentence["polarity"]), compute_polarity_stats),
            build_mentions,
        )

    def summarize_entity(entity_mentions: Column) -> Column:
        def build_entity(sentences: Column) -> Column:
            def sum_stat(index: int) -> Column:
                return _array_sum(
                    transform(sentences, lambda sentence: sentence["sums"][index])
                )

            return F.struct(
                entity_mentions[0]["entity"]["name"].alias("name"),
                entity_mentions[0]["entity"]["type"].alias("type"),
                (size(entity_mentions) / col(mention_count)).alias("salience"),
                _mean_polarity(total=sum_stat(0), hits=sum_stat(2)).alias(
                    "sentiment_score"
                ),
                (sum_stat(1) / 1000).alias("sentiment_magnitude"),
                size(entity_mentions).cast("long").alias("mentions"),
            )

        distinct_mentions = F.filter(
            entity_mentions,
            lambda mention, i: ~mention.eqNullSafe(get(entity_mentions, i - 1)),
        )
        return _bind_once(distinct_mentions, build_entity)

    mentions = flatten(
        transform(_group_by_field(col(find_list), "sentence"), extract_mentions)
    )
    by_salience = array_sort(
        _group_by_field(mentions, "entity"), lambda a, b: size(b) - size(a)
    )
    return when(
        col(mention_count) > 0, transform(by_salience, summarize_entity)
    ).otherwise(array())


@cache
def _emotion_shares(felt: str) -> Column:
    hit_count = size(felt)

    def compute_share(name: Column) -> Column:
        occurrences = hit_count - size(array_remove(felt, name))
        return when(array_contains(felt, name), occurrences / hit_count).otherwise(0.0)

    neutral_vector = lit([float(name == "neutral") for name in EMOTIONS])
    return when(hit_count > 0, transform(emotion_names(), compute_share)).otherwise(
        neutral_vector
    )
