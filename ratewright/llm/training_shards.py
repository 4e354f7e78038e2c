"""Write training data as packed sequences, shuffled into shards that preserve the source mixture.

Packing and shard assignment use only lengths and sources. The token ids stay on disk until their
placements are attached, and are shuffled only once, to the task that assembles and writes them.
"""

from functools import partial

from pyspark.sql import DataFrame

from ratewright.llm.packing import assemble_sequences, pack_pieces
from ratewright.llm.parked import MaterializedRows
from ratewright.llm.sharding import SHARD_POSITION_COLUMNS, assign_shards, write_shards
from ratewright.sources.workspace import materialize


def write_training_shards(
    pieces: DataFrame,
    path: str,
    capacity: int,
    n_shards: int,
    sequences_per_file: int = 4_096,
) -> DataFrame:
    """Pack, shard and write ``tokenize_into_pieces`` rows that have a ``source`` column.

    Returns a scan of the output, with one row per sequence: ``shard``, ``part``, ``slot``,
    ``source``, and the columns of ``assemble_sequences``. A sequence takes the source of its first
    piece, which is its longest.

    A null source is treated as a separate source. Every piece is written, including duplicates and
    those with a null id. Other columns are ignored, and empty input produces no sequences. ``path``
    must not already exist.
    """
    metadata_cols = "doc_id", "piece", "source", "length"
    stored_pieces = MaterializedRows(pieces.select(*metadata_cols, "ids"))
    packed = materialize(pack_pieces(stored_pieces.describe(*metadata_cols), capacity))

    sequences = packed.filter("offset = 0").select("sequence_id", "source")
    shard_assignments = assign_shards(sequences, n_shards, id_col="sequence_id")
    placements = packed.select("key", "sequence_id", "offset").join(
        shard_assignments, "sequence_id"
    )
    assemble = partial(assemble_sequences, shared=[*SHARD_POSITION_COLUMNS, "source"])
    return write_shards(
        stored_pieces.attach(placements), path, sequences_per_file, combine=assemble
    )
