"""Pipeline that turns raw documents into packed training sequences.

The stages filter out toxic and low-quality documents, deduplicate near-duplicates, and then
tokenize and pack the rest. Each stage is checkpointed to Parquet and read back by the next, so
losing an executor only requires recomputing its partitions of one stage.
"""

from pyspark.sql import DataFrame, SparkSession

from ratewright.llm import jobs
from ratewright.llm.packing import assemble_sequences
from ratewright.sources.store import Store

STAGES = [
    ("toxicity", jobs.remove_toxic),
    ("quality", jobs.remove_low_quality),
    ("near_duplicates", jobs.remove_near_duplicates),
    ("packing", jobs.pack_documents),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed chunks.

    Each stage's output is written under ``out_dir``, which defaults to a new subdirectory of
    ``spark.checkpoint.dir``. The assembled ``sequences`` are written there too, one per row.

    Null text is treated as empty. The filters preserve extra columns and treat duplicate rows
    identically; near-duplicate removal then keeps one of them. Empty input gives empty output.
    """
    store = Store(spark, out_dir)
    docs = jobs.read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = store.publish(name, stage(spark, docs, sf_dir))
    store.publish("sequences", assemble_sequences(docs))
    return docs
