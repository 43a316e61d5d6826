"""Reproducible, reversible SentencePiece tokenization with sampled segmentations.

Subword regularisation (Kudo, 2018) trains on a segmentation sampled from all possible ones. Seeding
the sampler from the row's key ensures that a retried task produces the same output.
"""

import os

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, xxhash64

from leadledger.llm.frames import map_slices, pick
from leadledger.llm.pieces import Vocabulary

DEFAULT_MODEL = "piece_bpe_32k.model"


def load_vocabulary(model_file: str | None = None) -> Vocabulary:
    """Load a SentencePiece model file, defaulting to ``DEFAULT_MODEL`` in ``TOKENIZER_DIR``."""
    if model_file is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"name a model file, or point TOKENIZER_DIR to {DEFAULT_MODEL}"
        )
    return Vocabulary(
        model_file or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )


def encode(
    documents: DataFrame, vocabulary: Vocabulary, alpha: float = 0.5, seed: int = 0
) -> DataFrame:
    """Tokenize each row, returning ``doc_id``, sampled piece ``ids``, ``n_pieces`` and ``lossless``.

    An ``alpha`` of 0 samples segmentations uniformly; a large value selects the most probable one.
    Sampling depends only on the text, ``doc_id`` and ``seed``, so use a new seed for each epoch.
    ``lossless`` is true if decoding the ids reproduces the text. Texts are never truncated, and no
    shuffle is needed.

    A null text gives null ids and an empty text gives an empty array; both have 0 pieces. Rows with
    a null id share one seed, and duplicate rows get the same ids. Other columns are ignored, and
    empty input returns an empty DataFrame.
    """

    def encode_batch(batch: pa.RecordBatch) -> dict:
        texts = batch["text"]
        ids = vocabulary.sample(texts, batch["seed"].to_numpy(), alpha)
        expected = texts.fill_null("").cast(pa.large_binary())
        return {
            "doc_id": batch["doc_id"],
            "ids": pa.ListArray.from_arrays(
                ids.offsets, ids.values, mask=texts.is_null()
            ),
            "n_pieces": ids.value_lengths(),
            "lossless": pc.equal(vocabulary.decode(ids), expected),
        }

    texts_df = pick(documents, doc_id="long", text="string")
    return map_slices(
        texts_df.withColumn("seed", xxhash64(lit(seed), "doc_id")),
        encode_batch,
        "doc_id long, ids array<int>, n_pieces long, lossless boolean",
    )


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode piece ``ids`` from any segmentation, returning ``doc_id`` and ``text``.

    A null array decodes to null. Control, null and unknown ids within an array are skipped, and
    invalid UTF-8 is replaced with U+FFFD. Other columns are ignored, and each input row produces
    one output row.
    """

    def decode_batch(batch: pa.RecordBatch) -> dict:
        decoded_bytes = vocabulary.decode(batch["ids"]).to_pylist()
        texts = [raw.decode(errors="replace") for raw in decoded_bytes]
        return {
            "doc_id": batch["doc_id"],
            "text": pc.if_else(batch["ids"].is_valid(), texts, None),
        }

    ids_df = pick(encoded_df, doc_id="long", ids="array<int>")
    return map_slices(ids_df, decode_batch, "doc_id long, text string")
