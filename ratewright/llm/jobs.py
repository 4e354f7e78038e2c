"""Runnable corpus jobs. Each is called as ``job(spark, data_dir)`` and reads full tables.

The jobs at the end of the module also take a documents DataFrame so that they can be chained.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, crc32, length, lit, struct

from ratewright.llm.chat_layouts import parse_chat_records
from ratewright.llm.collision_search import find_nearest_neighbours
from ratewright.llm.collocations import mine_collocations
from ratewright.llm.conversations import compute_conversation_digests, group_turns
from ratewright.llm.hard_negatives import mine_hard_negatives
from ratewright.llm.host_rules import apply_host_rules, extract_host, strip_markup
from ratewright.llm.kernels import utf8_bytes
from ratewright.llm.packing import pack_pieces
from ratewright.llm.piece_sampling import PieceVocabulary, decode_pieces, sample_pieces
from ratewright.llm.quality import QualityModel, fit_quality_model, text_statistics
from ratewright.llm.sharding import SHARD_POSITION_COLUMNS, assign_shards
from ratewright.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from ratewright.llm.suffix_tree import score_texts
from ratewright.llm.token_counts import count_tokens
from ratewright.llm.tokenizing import TOKEN_ID_DTYPE, tokenize_into_pieces
from ratewright.llm.toxicity import ClassifierChain, fit_classifier_chain
from ratewright.llm.training_shards import write_training_shards
from ratewright.sources.store import MAIN_TABLE, Store
from ratewright.sources.tables import table_path
from ratewright.sources.workspace import materialize

SEQUENCE_TOKENS = 2048
CONTEXT_TOKENS = 4096
END_OF_DOCUMENT_ID = 0
N_SHARDS = 16
N_NEIGHBOURS = 5
QUERY_ID_MODULUS = 50
MIN_QUALITY = 0.7
MAX_TOXICITY = 0.5
SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 2

# File names in the tokenizer directory, which defaults to the TOKENIZER_DIR environment variable.
WORD_TOKENIZER_FILE = "word_bpe_49k.json"
SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"


def read_corpus_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a corpus table from Parquet without filtering or transforming it."""
    return spark.read.parquet(table_path(data_dir, table_name))


def chat_digests(
    spark: SparkSession, data_dir: str, records: DataFrame | None = None
) -> DataFrame:
    """Render each conversation, parse it back, and hash its turns and its training text.

    Pass JSON ``records`` in any supported layout to format them instead of the stored table. They
    must have the output columns of ``group_turns``, with ``record`` in place of ``turns``.
    """
    if records is not None:
        return compute_conversation_digests(parse_chat_records(records))
    return compute_conversation_digests(
        group_turns(read_corpus_table(spark, data_dir, "conversations"))
    )


def host_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the document and host quality rules to each document, using its source as the host."""
    return apply_host_rules(read_corpus_table(spark, data_dir), host="source")


def page_host_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the document and host quality rules to each crawled page, using its URL's domain.

    Pages without a parseable URL get only the document rules. Pages without HTML fail as too short.
    """
    pages_df = read_corpus_table(spark, data_dir, "pages")
    texts_df = pages_df.select("page_id", "url", strip_markup("html").alias("text"))
    return apply_host_rules(texts_df, extract_host("url"), id_col="page_id")


def suffix_tree_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a suffix tree model trained on 90% of the corpus."""
    docs = read_corpus_table(spark, data_dir)
    held_out = _in_fold(0, of=10)
    result = score_texts(docs, learn_from=~held_out)
    return result.scores.select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(result.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def sampled_segmentations(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Sample a subword segmentation of each document and check that it decodes losslessly."""
    vocabulary = PieceVocabulary.load(
        _tokenizer_path(tokenizer_dir, SENTENCEPIECE_MODEL_FILE)
    )
    ids = sample_pieces("text", "doc_id", vocabulary).alias("ids")
    encoded_df = read_corpus_table(spark, data_dir).select("doc_id", "text", ids)
    return encoded_df.select(
        "doc_id",
        array_size("ids").cast("long").alias("n_pieces"),
        "ids",
        decode_pieces("ids", vocabulary).eqNullSafe(col("text")).alias("lossless"),
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in the packed sequences, along with its checksum."""
    pieces_df = _pieces(read_corpus_table(spark, data_dir), tokenizer_dir)
    return pack_pieces(pieces_df.drop("ids"), SEQUENCE_TOKENS)


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the five nearest neighbours of each id divisible by 50."""
    vectors_df = read_corpus_table(spark, data_dir, "embeddings")
    queries_df = vectors_df.filter(col("vec_id") % QUERY_ID_MODULUS == 0)
    return find_nearest_neighbours(vectors_df, queries_df, N_NEIGHBOURS)


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's shard, slot, size (including a separator) and checksum.

    Shards are balanced by row count (``rows``). Adding a shard reassigns all rows, so
    ``grown_shard`` is always null.
    """
    metadata_df = read_corpus_table(spark, data_dir).select(
        "doc_id",
        "source",
        (length(utf8_bytes("text")).cast("long") + 1).alias("size"),
        crc32(utf8_bytes("text")).alias("text_crc32"),
    )
    return assign_shards(metadata_df, N_SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "source",
    )


def training_shards(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer_dir: str | None = None,
    docs: DataFrame | None = None,
) -> DataFrame:
    """Write the documents as shards of packed sequences and return a manifest of the sequences.

    Shards go in the ``shards`` directory of the ``training_shards`` result, next to the manifest.
    Pass ``docs``, such as the pipeline's filtered output, to write them instead of the stored table.
    """
    docs = read_corpus_table(spark, data_dir) if docs is None else docs
    keyed_df = docs.select(struct("doc_id", "source").alias("doc_id"), "text")
    pieces_df = _pieces(keyed_df, tokenizer_dir).select(
        "doc_id.*", "piece", "length", "ids"
    )
    n_tokens = (length("ids") / TOKEN_ID_DTYPE.itemsize).cast("long").alias("n_tokens")
    manifest_cols = (
        *SHARD_POSITION_COLUMNS,
        "source",
        "doc_ids",
        n_tokens,
        crc32("ids").alias("ids_crc32"),
    )
    with Store(spark, out_dir).draft("training_shards") as version:
        path = version.table_path("shards")
        sequences_df = write_training_shards(pieces_df, path, SEQUENCE_TOKENS, N_SHARDS)
        return version.write(MAIN_TABLE, sequences_df.select(*manifest_cols))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, holding out 25% of the labels."""
    stats_df = materialize(_compute_text_statistics(read_corpus_table(spark, data_dir)))
    score = _fit_quality(spark, stats_df, data_dir).score("statistics")
    scored_df = stats_df.select(
        "doc_id", _in_fold(2, of=4).alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn("predicted", (col("score") >= MIN_QUALITY).cast("int"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's spam and toxicity probabilities, and flag toxic documents."""
    docs = read_corpus_table(spark, data_dir)
    probabilities = _fit_toxicity(spark, docs, data_dir).probabilities("text")
    return docs.select("doc_id", probabilities.alias("chances")).select(
        "doc_id",
        (col("chances.toxic") >= MAX_TOXICITY).alias("toxic"),
        col("chances.toxic").alias("toxic_score"),
        col("chances.spam").alias("spam_score"),
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's SimHash fingerprint and near-duplicate group."""
    docs = read_corpus_table(spark, data_dir)
    return find_near_duplicate_groups(docs, SHINGLE_WORDS, MAX_HAMMING_DISTANCE)


def collocations_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top 2,000 bigram and trigram collocations in each language."""
    return mine_collocations(read_corpus_table(spark, data_dir))


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the context window."""
    docs = read_corpus_table(spark, data_dir)
    counts_df = count_tokens(
        docs, _tokenizer_path(tokenizer_dir, SENTENCEPIECE_MODEL_FILE)
    )
    over_limit = (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    return counts_df.select("doc_id", "n_bytes", "n_tokens", over_limit, "n_chunks")


def training_triples(
    spark: SparkSession, data_dir: str, embeddings: DataFrame | None = None
) -> DataFrame:
    """Mine positives and their hard negatives for each embedding whose id is divisible by 50.

    Pass ``embeddings`` to use them instead of the stored table.
    """
    vectors_df = (
        read_corpus_table(spark, data_dir, "embeddings")
        if embeddings is None
        else embeddings
    )
    return mine_hard_negatives(vectors_df, col("vec_id") % QUERY_ID_MODULUS == 0)


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Filter out toxic documents using a classifier chain fitted on their labels.

    Rows are scored on their full text, with null treated as empty, and retain all columns.
    Duplicate rows get the same result. Without labels all rows are kept, and empty input gives
    empty output.
    """
    return _fit_toxicity(spark, docs, data_dir).keep_harmless(
        docs, {"toxic": MAX_TOXICITY}
    )


def remove_low_quality(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Filter out low-quality documents using a classifier fitted on their labels.

    Rows are scored on their full text, with null treated as empty, and retain all columns.
    Duplicate rows get the same result. Without labels all rows are kept, and empty input gives
    empty output.
    """
    return _fit_quality(spark, _compute_text_statistics(docs), data_dir).keep_good(
        docs, MIN_QUALITY
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each near-duplicate group.

    Exactly one row per group is kept, with all columns, even if rows are identical. Null ids sort
    last. Null texts and texts with no words form one group, and empty input gives empty output.
    """
    return drop_near_duplicates(docs, SHINGLE_WORDS, MAX_HAMMING_DISTANCE)


def pack_documents(
    spark: SparkSession,
    docs: DataFrame,
    data_dir: str,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Tokenize and pack the documents, returning one row per piece with token ids and position.

    Every row is packed, including duplicates and null ids. Null or empty text becomes a single
    end-of-document token, and only texts longer than a sequence are split. Other columns are
    ignored, and empty input gives empty output.
    """
    return pack_pieces(_pieces(docs, tokenizer_dir), SEQUENCE_TOKENS)


def _in_fold(fold: int, of: int) -> Column:
    """Return whether ``doc_id`` hashes to ``fold`` out of ``of`` folds; false for a null id."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(fold)


def _tokenizer_path(tokenizer_dir: str | None, filename: str) -> str:
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(
            f"pass tokenizer_dir, or set TOKENIZER_DIR to the folder of {filename}"
        )
    return os.path.join(tokenizer_dir, filename)


def _pieces(docs: DataFrame, tokenizer_dir: str | None) -> DataFrame:
    tokenizer_file = _tokenizer_path(tokenizer_dir, WORD_TOKENIZER_FILE)
    pieces_df = tokenize_into_pieces(
        docs, tokenizer_file, SEQUENCE_TOKENS, END_OF_DOCUMENT_ID
    )
    return pieces_df.withColumn("ids_crc32", crc32("ids"))


def _compute_text_statistics(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", text_statistics("text").alias("statistics"))


def _fit_quality(
    spark: SparkSession, stats_df: DataFrame, data_dir: str
) -> QualityModel:
    labels_df = read_corpus_table(spark, data_dir, "labels").filter(~_in_fold(2, of=4))
    return fit_quality_model(
        stats_df.join(labels_df.select("doc_id", "quality"), "doc_id")
    )


def _fit_toxicity(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> ClassifierChain:
    """Fit a classifier chain for spam, then toxicity. Low-quality labels are treated as spam."""
    labels_df = read_corpus_table(spark, data_dir, "labels")
    targets_df = labels_df.select("doc_id", (1 - col("quality")).alias("spam"), "toxic")
    return fit_classifier_chain(docs, targets_df, ["spam", "toxic"])
