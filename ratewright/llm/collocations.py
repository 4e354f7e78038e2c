"""Collocation mining: find phrases whose parts rarely occur separately.

A phrase that occurs ``a`` times is split in two at every word boundary. If the parts occur ``l``
and ``r`` times, the split scores ``a * a / (l * r)``, the product of each part's conditional
probability given the other (Silva and Lopes, 1999). The phrase's score is the minimum over its
splits, expressed as an integer number of millionths.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    call_function,
    coalesce,
    col,
    desc,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    split,
    struct,
    when,
    xxhash64,
)

from ratewright.llm.kernels import utf8_bytes
from ratewright.llm.prefix_free import (
    ParseSettings,
    build_chunk_dictionary,
    count_phrases,
)
from ratewright.operators.joins import lookup
from ratewright.operators.ranking import top_k_per_group
from ratewright.session import get_shuffle_partitions
from ratewright.sources.workspace import IterationCheckpointer, materialize

UNKNOWN_LANG = "und"
SCORE_SCALE = 1_000_000

# Number of partial top-k lists merged by a single task.
_MERGE_FAN_IN = 64


@dataclass(frozen=True)
class CollocationSettings:
    """Candidates have 2 to ``max_words`` words and occur at least ``min_count`` times.

    A candidate is dropped as a fragment if it is contained in a longer candidate whose count is at
    least ``fragment_percent`` percent of its own. ``top_k`` phrases are returned per language.
    """

    max_words: int = 3
    min_count: int = 10
    fragment_percent: int = 50
    top_k: int = 2_000

    def __post_init__(self) -> None:
        if self.max_words < 2 or min(self.min_count, self.top_k) < 1:
            raise ValueError(
                f"a phrase needs two words, and the counts must be positive: {self}"
            )


def mine_collocations(
    docs: DataFrame,
    settings: CollocationSettings = CollocationSettings(),
    parse_settings: ParseSettings = ParseSettings(),
    text_col: str = "text",
    lang_col: str = "lang",
) -> DataFrame:
    """Return the top collocations per language as ``(lang, rank, phrase, a, l, r, n, score)``.

    ``n`` is the language's total word count. ASCII letters are lowercased, words are split on
    spaces and tabs, and no phrase spans a character in ``prefix_free.BREAK_CHARS``. If splits tie
    for the minimum score, the leftmost is used. Phrases are ranked by score descending, then ``a``
    descending, then byte order. All values are exact.

    Null text is treated as empty, and a null language as ``UNKNOWN_LANG``. Rows are not
    deduplicated and texts are not truncated. Other columns are ignored, and empty input returns
    no rows.
    """
    lang = coalesce(col(lang_col).cast("string"), lit(UNKNOWN_LANG)).alias("lang")
    texts = docs.select(lang, utf8_bytes(text_col).alias("text"))
    window = settings.max_words - 1
    checkpointer = IterationCheckpointer(docs.sparkSession)
    dictionary = checkpointer.save(
        build_chunk_dictionary(texts, window, parse_settings.modulus),
        free_shuffles=True,
    )
    n_words = F.sum(col("n_words") * col("frequency")).alias("n")
    totals = materialize(dictionary.groupBy("lang").agg(n_words))
    counts = count_phrases(dictionary, window, settings.min_count, parse_settings)
    counts = checkpointer.save(counts, free_shuffles=True)

    candidates = counts.filter("length > 1").withColumnRenamed("count", "a")
    scored = _find_min_score_splits(_drop_fragments(candidates, settings), counts)
    ranked = lookup(_top_k_per_language(scored, settings.top_k), totals, "lang")
    rank = col("place").cast("long").alias("rank")
    return ranked.select("lang", rank, "phrase", "a", "l", "r", "n", "score")


def _subphrase(start: Column | int, n_words: Column | int) -> Column:
    """Return ``n_words`` words of the ``phrase`` column, from the 1-based position ``start``."""
    return array_join(F.slice(split("phrase", " "), start, n_words), " ")


def _drop_fragments(candidates: DataFrame, settings: CollocationSettings) -> DataFrame:
    subphrases = [
        when(
            (col("length") > size) & (col("length") >= start + size - 1),
            _subphrase(start, size),
        )
        for size in range(2, settings.max_words + 1)
        for start in range(1, settings.max_words - size + 2)
    ]
    subphrase = explode(array_compact(array(*subphrases))).alias("phrase")
    by_subphrase = candidates.select("lang", subphrase, "a").groupBy("lang", "phrase")
    joined = lookup(
        candidates, by_subphrase.agg(F.max("a").alias("longer")), "lang", "phrase"
    )
    is_fragment = 100 * col("longer") >= settings.fragment_percent * col("a")
    return joined.filter(~is_fragment.eqNullSafe(True)).drop("longer")


def _find_min_score_splits(candidates: DataFrame, counts: DataFrame) -> DataFrame:
    """Return each candidate with the ``l``, ``r`` and ``score`` of its lowest-scoring split."""
    k = col("k")
    splits = candidates.withColumn("k", explode(sequence(lit(1), col("length") - 1)))
    for name, part in {
        "l": _subphrase(1, k),
        "r": _subphrase(k + 1, col("length") - k),
    }.items():
        part_counts = counts.select(
            "lang", col("phrase").alias("part"), col("count").alias(name)
        )
        splits = lookup(splits.withColumn("part", part), part_counts, "lang", "part")
    min_split = F.min(
        struct(split_score("a", "l", "r").alias("score"), "k", "l", "r")
    ).alias("cut")
    return (
        splits.groupBy("lang", "phrase", "a")
        .agg(min_split)
        .select("lang", "phrase", "a", "cut.*")
    )


def split_score(phrase: str, left: str, right: str) -> Column:
    """Score a split from three count columns. Decimals keep it exact for counts below 10**16."""
    phrase, left, right = (
        col(name).cast("decimal(18, 0)") for name in (phrase, left, right)
    )
    return call_function("div", phrase * phrase * SCORE_SCALE, left * right)


def _top_k_per_language(scored: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` phrases per language, tree-merged so no task sorts a whole language."""
    order = [desc("score"), desc("a"), "phrase"]
    n_buckets = get_shuffle_partitions(scored.sparkSession)
    scored = scored.withColumn("list", pmod(xxhash64("phrase"), lit(n_buckets)))
    while n_buckets > 1:
        scored = top_k_per_group(scored, ["lang", "list"], order, k)
        scored = scored.withColumn("list", floor(col("list") / _MERGE_FAN_IN))
        n_buckets = -(-n_buckets // _MERGE_FAN_IN)
    return top_k_per_group(scored, ["lang"], order, k)
