"""Train a byte-level quality classifier on a sample and use it to score all documents."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.arrays import flatten_to_bytes
from skyledger.llm.byte_network import split_into_chunks, fit, predict
from skyledger.llm.frames import Passthrough, text_of, limit_arrow_batch_size
from skyledger.llm.learning import Weights, draw_sample
from skyledger.schemas import LONG, record
from skyledger.workspace import create_small_df

MAX_EXAMPLES = 6_000
MAX_SAMPLE_BYTES = 32 << 20
EPOCHS = 4


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_sample_bytes: int = MAX_SAMPLE_BYTES,
    epochs: int = EPOCHS,
) -> Weights:
    """Train the network on full texts labelled 0 or 1 in ``labels`` (``doc_id``, ``label``).

    The sample is capped at ``max_examples`` rows and ``max_sample_bytes`` of text. Sampling uses
    content hashes, so it shuffles no text, the model is independent of ids and partitioning, and
    duplicate examples count once. Null text is treated as empty. With no examples, the model
    predicts 0.5. Returns a mapping of arrays that can be saved with ``numpy.savez``.
    """
    text_hash = F.xxhash64(text_of()).alias("lot")
    content = text_of().cast("binary").alias("content")
    valid_labels = (
        labels.where(F.col("label").isin(0, 1)).select("doc_id", "label").distinct()
    )
    document_sizes = documents.select(
        "doc_id", text_hash, F.length(content).alias("size")
    )
    examples = document_sizes.join(valid_labels, "doc_id").drop("doc_id")
    sample, remaining_bytes = [], max_sample_bytes
    for example in draw_sample(examples, max_examples):
        if example["size"] <= remaining_bytes:
            sample.append(example)
            remaining_bytes -= example["size"]
    sample_hashes = create_small_df(
        documents.sparkSession, zip({row.lot for row in sample}), record(lot=LONG)
    )
    texts = dict(
        documents.select(text_hash, content)
        .join(F.broadcast(sample_hashes), "lot")
        .distinct()
        .collect()
    )
    return fit(
        [texts[row.lot] for row in sample], [row.label for row in sample], epochs
    )


def score_quality(documents: DataFrame, model: Weights) -> DataFrame:
    """Add ``score``, the predicted probability of label 1, using only the full ``text``.

    Null text is treated as empty and identical texts get the same score. An existing ``score``
    column is replaced. Empty input returns an empty result. Does not shuffle.
    """
    limit_arrow_batch_size(documents.sparkSession)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(predict(model, split_into_chunks(*flatten_to_bytes(texts))))

    passthrough = Passthrough(documents, score=score(text_of()))
    return passthrough.restore(passthrough.rows, "score")
