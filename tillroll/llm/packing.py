"""Pack documents into training sequences by exact-fit bin packing, without splitting short ones.

Packing is global across the corpus. Spark computes a histogram of piece lengths with at most
``capacity`` entries, from which a plan is built (see ``packing_plan``). Spark then ranks the pieces
within each length and assigns each one a slot in the plan.
"""

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    lit,
    sort_array,
    struct,
    when,
)

from tillroll.llm.arrays import sizes_to_offsets, parent_indices
from tillroll.llm.frames import add_shuffled_row_number
from tillroll.llm.packing_plan import Pattern, plan_sequences
from tillroll.llm.tasks import map_texts, text_or_empty
from tillroll.llm.vocabularies import VocabularyFile, encoder_for
from tillroll.sources.scratch import materialize

SEQUENCE_TOKENS = 4096

_TOKEN_ID_DTYPE = np.dtype("<u4")
_PLACEMENT_COLUMNS = [
    "length",
    "first_rank",
    "count",
    "first_sequence",
    "per_sequence",
    "first_offset",
]


def tokenize_into_pieces(
    docs: DataFrame, vocabulary: str, eos_token_id: int, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Tokenize each text, append ``eos_token_id``, and split it only if it exceeds ``capacity``.

    Returns ``doc_id``, ``piece`` (0-based), ``start`` (token offset in the document), ``length``
    and ``ids`` (little-endian uint32). A null or empty text yields one single-token piece.
    Duplicate rows and rows with null ids get their own pieces. Empty input yields no pieces, and
    other columns are ignored.
    """
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(
        VocabularyFile.read(vocabulary)
    )

    def tokenize_and_split(texts: pa.Array, doc_ids: pa.Array) -> list:
        tokens = encoder_for(broadcast_vocab.value).encode_texts(texts)
        token_ids = np.insert(tokens.ids, tokens.bounds[1:], eos_token_id).astype(
            _TOKEN_ID_DTYPE, copy=False
        )
        doc_lengths = np.diff(tokens.bounds) + 1
        piece_offsets = sizes_to_offsets(-(-doc_lengths // capacity))
        doc_indices = parent_indices(piece_offsets)
        piece_indices = np.arange(len(doc_indices)) - piece_offsets[doc_indices]
        piece_lengths = np.minimum(
            doc_lengths[doc_indices] - piece_indices * capacity, capacity
        )
        buffers = [
            None,
            pa.py_buffer(sizes_to_offsets(piece_lengths) * _TOKEN_ID_DTYPE.itemsize),
            pa.py_buffer(token_ids),
        ]
        piece_bytes = pa.Array.from_buffers(
            pa.large_binary(), len(doc_indices), buffers
        )
        return [
            doc_ids.take(doc_indices),
            piece_indices,
            piece_indices * capacity,
            piece_lengths,
            piece_bytes,
        ]

    texts = docs.select(text_or_empty().alias("text"), "doc_id")
    id_type = texts.schema["doc_id"].dataType.simpleString()
    return map_texts(
        texts,
        tokenize_and_split,
        f"doc_id {id_type}, piece int, start long, length long, ids binary",
    )


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Assign each piece (doc_id, piece, length) a 0-based ``sequence_id`` and an ``offset`` in it.

    Pieces of equal length are assigned to slots in hash order, so the result is deterministic.
    Every row gets its own slot, including duplicates. A length that is null or outside 1 to
    ``capacity`` raises an error. Existing ``sequence_id`` and ``offset`` columns are overwritten
    and all others are preserved; drop ``ids`` first if only the layout is needed.
    """
    pieces = materialize(pieces, "pieces")
    length = when(col("length").between(1, capacity), col("length")).otherwise(0)
    plan = plan_sequences(dict(pieces.groupBy(length).count().collect()), capacity)
    # At most a few patterns per length, and under sqrt(2 * capacity) lengths per pattern.
    placements = np.array(list(_iter_placements(plan)), np.int64).reshape(
        -1, len(_PLACEMENT_COLUMNS)
    )
    placements = pieces.sparkSession.createDataFrame(
        pa.table(list(placements.T), names=_PLACEMENT_COLUMNS)
    )

    ranked = add_shuffled_row_number(
        pieces, "length", struct("doc_id", "piece"), "offset"
    )
    row = col("row")
    rank = row.offset - col("first_rank")
    assigned = ranked.select(struct("*").alias("row")).join(
        broadcast(placements),
        (row.length == col("length")) & (rank >= 0) & (rank < col("count")),
    )
    sequence_id = col("first_sequence") + call_function(
        "div", rank, col("per_sequence")
    )
    offset = col("first_offset") + rank % col("per_sequence") * col("length")
    row = (
        row.dropFields("offset")
        .withField("sequence_id", sequence_id)
        .withField("offset", offset)
    )
    return assigned.select(row.alias("row")).select("row.*")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate ``ids``, ``length``, ``doc_ids`` and ``offsets`` for each ``sequence_id``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    sequences = packed.groupBy("sequence_id").agg(
        sorted_pieces, F.sum("length").alias("length")
    )
    return sequences.select(
        "sequence_id",
        aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        "length",
        col("parts.doc_id").alias("doc_ids"),
        col("parts.offset").alias("offsets"),
    )


def _iter_placements(plan: list[Pattern]) -> Iterator[tuple[int, ...]]:
    """Yield one row per pattern and length, mapping a range of piece ranks to sequence slots."""
    next_rank: Counter[int] = Counter()
    sequence_id = 0
    for pattern in plan:
        offset = 0
        for length, per_sequence in pattern.pieces.items():
            yield length, next_rank[
                length
            ], per_sequence * pattern.sequences, sequence_id, per_sequence, offset
            next_rank[length] += per_sequence * pattern.sequences
            offset += per_sequence * length
        sequence_id += pattern.sequences
