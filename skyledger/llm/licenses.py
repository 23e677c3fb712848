"""License detection: classify each paragraph, then confirm findings by template matching."""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from skyledger.llm.arrays import flatten_to_bytes, hash_words
from skyledger.llm.frames import Passthrough, text_of, limit_arrow_batch_size
from skyledger.llm.learning import draw_sample
from skyledger.llm.license_model import (
    NO_LICENSE,
    UNKNOWN,
    WORD_TRANSLATION_TABLE,
    LicenseModel,
    fit_license_model,
)
from skyledger.llm.license_texts import FAMILIES, LicenseFamily

MAX_PROSE_LINES = 2_000
MAX_PROSE_LINE_CHARS = 1_000
MIN_SIMILARITY = 0.8

_LEGAL_WORDS = (
    r"(?i)licen[cs]|copyright|rights|permi(ssion|tted)|public domain|proprietary|\bcc\b"
)
_SENTENCE_ENDS = np.frombuffer(b".!?\n", np.uint8)
_FINDING_TYPE = pa.struct(
    {
        "start": pa.int64(),
        "stop": pa.int64(),
        "family": pa.string(),
        "probability": pa.float64(),
        "similarity": pa.float64(),
    }
)


def train_license_model(
    documents: DataFrame,
    families: Mapping[str, LicenseFamily] = FAMILIES,
    max_prose_lines: int = MAX_PROSE_LINES,
) -> LicenseModel:
    """Fit the classifier on the families' templates, using corpus prose as negative examples.

    Samples at most ``max_prose_lines`` lines of up to 1,000 characters that contain no legal
    keywords. Sampling is based on content hashes, so it is independent of partitioning.
    """

    def sample_line(lines: Column) -> Column:
        return F.get(lines, F.pmod(F.hash(lines), F.size(lines)))

    sampled_line = F.explode(
        F.transform(F.array(F.split(text_of(), "\n")), sample_line)
    )
    lines = documents.select(sampled_line.alias("line"))
    line = F.col("line")
    prose = lines.where(
        F.length(line).between(1, MAX_PROSE_LINE_CHARS) & ~line.rlike(_LEGAL_WORDS)
    )
    return fit_license_model(
        families, [text for (text,) in draw_sample(prose, max_prose_lines)]
    )


def scan_licenses(
    documents: DataFrame, model: LicenseModel, min_similarity: float = MIN_SIMILARITY
) -> DataFrame:
    """Add ``license_findings``, the confirmed ``license_families`` and the top-ranked ``license``.

    Paragraphs end at a blank line or a line that ends a sentence, so wrapped notices are not split.
    Each finding contains the paragraph's UTF-8 byte range, the predicted family, its probability
    and the similarity to that family's templates. A finding is confirmed if its similarity is at
    least ``min_similarity``. ``license`` is the most probable confirmed family (the earliest on a
    tie), ``unknown`` if all findings are unconfirmed, or ``none`` if there are no findings. No
    shuffle is required.

    Null and empty texts have no findings, each row is scanned independently, and existing output
    columns are overwritten. Empty input produces an empty result.
    """
    limit_arrow_batch_size(documents.sparkSession)

    @F.arrow_udf(from_arrow_type(pa.list_(_FINDING_TYPE)))
    def scan(texts: pa.Array) -> pa.Array:
        return _find_notices(model, texts)

    passthrough = Passthrough(documents, license_findings=scan(text_of()))
    confirmed = F.filter(
        "license_findings", lambda finding: finding["similarity"] >= min_similarity
    )
    ranking_keys = F.transform(
        confirmed,
        lambda finding: F.struct(
            finding["probability"], -finding["start"], finding["family"].alias("family")
        ),
    )
    fallback_license = F.when(F.size("license_findings") > 0, UNKNOWN).otherwise(
        NO_LICENSE
    )
    license_columns = {
        "license": F.coalesce(F.array_max(ranking_keys)["family"], fallback_license),
        "license_families": F.array_sort(F.array_distinct(confirmed["family"])),
    }
    with_licenses = passthrough.rows.withColumns(license_columns)
    return passthrough.restore(with_licenses, *license_columns, "license_findings")


def _find_notices(model: LicenseModel, texts: pa.Array) -> pa.Array:
    data, doc_bounds = flatten_to_bytes(texts)
    newlines = np.flatnonzero(data == ord("\n"))
    line_ends = newlines - 1 - (data[newlines - 1] == ord("\r"))
    paragraph_bounds = np.union1d(
        doc_bounds, newlines[np.isin(data[line_ends], _SENTENCE_ENDS)] + 1
    )
    words = hash_words(data, paragraph_bounds, WORD_TRANSLATION_TABLE)
    probabilities = model.probabilities(words)
    predictions = probabilities.argmax(axis=1)

    notice_indices = np.flatnonzero(predictions != model.classes.index(NO_LICENSE))
    doc_indices = (
        np.searchsorted(doc_bounds, paragraph_bounds[notice_indices], "right") - 1
    )
    findings = []
    for paragraph_idx, doc_idx in zip(notice_indices, doc_indices):
        family = model.classes[predictions[paragraph_idx]]
        start, stop = (
            paragraph_bounds[paragraph_idx : paragraph_idx + 2] - doc_bounds[doc_idx]
        )
        word_hashes = words.hashes[
            words.bounds[paragraph_idx] : words.bounds[paragraph_idx + 1]
        ]
        probability = float(probabilities[paragraph_idx].max())
        findings.append(
            (start, stop, family, probability, model.similarity(family, word_hashes))
        )
    offsets = np.searchsorted(doc_indices, np.arange(len(doc_bounds)))
    return pa.ListArray.from_arrays(offsets, pa.array(findings, _FINDING_TYPE))
