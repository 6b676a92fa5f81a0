"""Static and learned word blocklists that the quality rules use to detect toxic text."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_distinct,
    bool_or,
    broadcast,
    col,
    count_if,
    desc,
    explode,
    lit,
    lower,
    regexp_extract_all,
    row_number,
    xxhash64,
)

from fleetlake.llm.documents import alias_passthrough_columns, text_or_empty
from fleetlake.llm.scratch import ScratchTables

SAMPLE_LABELS = 10_000
MAX_WORDS = 5000
MIN_TOXIC_TEXTS = 3
MIN_PRECISION = 0.75
MAX_CLEAN_SHARE = 0.001
WORDS_PER_TEXT = 4

# Common English insults.
_INSULTS = (
    "asshole bastard bitch clown cretin dimwit disgusting dumb dumbass fool idiot imbecile jerk "
    "loser moron nitwit pathetic scum scumbag stupid trash twit worthless"
).split()
INSULTS = tuple(word + suffix for word in _INSULTS for suffix in ("", "s"))


def terms(text: Column) -> Column:
    """Tokenize ``text`` into lowercase runs of letters, the format of blocklist entries."""
    return regexp_extract_all(lower(text), lit(r"[\p{L}\p{M}]+"), 0)


def learn_blocklist(
    docs: DataFrame,
    labels: DataFrame,
    sample_labels: int = SAMPLE_LABELS,
    max_words: int = MAX_WORDS,
) -> list[str]:
    """Return a sorted list of up to ``max_words`` words that indicate toxicity, in any language.

    The list is fitted on at most ``sample_labels`` ids from ``labels`` (``doc_id``, ``toxic``),
    sampled by hash. Among its words that are rare in clean texts, each toxic text contributes the
    top ``WORDS_PER_TEXT`` by toxic document frequency, which filters out incidental words.

    Null ids and null labels are ignored, and an id with both labels is toxic. Duplicate texts
    count once, long texts are not truncated and null texts have no words. The list is empty if
    either table is empty or the sample has no clean text to compare with. Other columns are ignored.
    """
    label_sample_df = (
        alias_passthrough_columns(labels, ("doc_id", "toxic"))
        .dropna(subset=["doc_id", "toxic"])
        .groupBy("doc_id")
        .agg(bool_or(col("toxic").cast("boolean")).alias("toxic"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(sample_labels)
    )
    vocabulary = array_distinct(terms(text_or_empty())).alias("vocabulary")
    labelled_df = (
        alias_passthrough_columns(docs)
        .join(broadcast(label_sample_df), "doc_id")
        .select("toxic", vocabulary)
    )
    rank_window = Window.partitionBy("text_hash").orderBy(desc("n_toxic"), "word")
    with ScratchTables() as scratch:
        sample_df = scratch.save(
            labelled_df.distinct().withColumn("text_hash", xxhash64("vocabulary"))
        )
        if not (n_clean_texts := sample_df.filter(~col("toxic")).count()):
            return []
        words_df = sample_df.select(
            "text_hash", "toxic", explode("vocabulary").alias("word")
        )
        top_words_df = (
            words_df.filter("toxic")
            .join(
                broadcast(
                    _find_candidate_words(words_df, n_clean_texts).limit(max_words)
                ),
                "word",
            )
            .withColumn("place", row_number().over(rank_window))
            .filter(col("place") <= WORDS_PER_TEXT)
        )
        return sorted(
            row.word for row in top_words_df.select("word").distinct().collect()
        )


def _find_candidate_words(words_df: DataFrame, n_clean_texts: int) -> DataFrame:
    """Return words found in several toxic texts and almost no clean ones, most frequent first.

    Capping the share of clean texts that contain a word prevents many near-duplicates of one toxic
    text from making its common words look predictive.
    """
    n_toxic = col("n_toxic")
    n_clean = col("n_clean")
    return (
        words_df.groupBy("word")
        .agg(
            count_if("toxic").alias("n_toxic"), count_if(~col("toxic")).alias("n_clean")
        )
        .filter(
            (n_toxic >= MIN_TOXIC_TEXTS)
            & (n_toxic >= MIN_PRECISION * (n_toxic + n_clean))
        )
        .filter(n_clean <= MAX_CLEAN_SHARE * n_clean_texts)
        .orderBy(n_toxic.desc(), "word")
    )
