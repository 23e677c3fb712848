"""Test the quality network and the license classifier on texts not seen during training."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from skyledger.llm import byte_network
from skyledger.llm.arrays import flatten_to_bytes
from skyledger.llm.licenses import scan_licenses, train_license_model
from skyledger.llm.quality_model import score_quality, train_quality_model
from skyledger.llm.queries import document_licenses, quality_scores, read_corpus_table
from tests.helpers import row_multiset, create_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    collect_in_id_order,
    generate_text,
)

LONG_TEXT_TEMPLATE = (
    f"{generate_text(1, 900)}.\n{generate_text(2, 20_000)} {{}} {generate_text(3, 50)}"
)
# Synthetic notices, worded differently from the classifier's templates.
LICENSE_NOTICES = {
    "Our library comes under the MIT License, see the file for details.": "MIT",
    "PERMISSION IS HEREBY GRANTED, free of charge, to any\nperson obtaining a copy": "MIT",
    "The code is provided under the Apache License, Version 2.0": "Apache",
    "You may share it under the GNU General Public License, version 2 or later.": "GPL",
    "It is covered by the GNU Lesser General Public License.": "LGPL",
    "Served under the terms of the GNU Affero General Public License.": "AGPL",
    "Photos are licensed under CC BY-NC-SA 4.0.": "CC-BY-NC",
    "Text is available under the Creative Commons Attribution-ShareAlike License.": "CC-BY-SA",
    "Figures licensed under CC BY 4.0.": "CC-BY",
    "Copyright 2031 Example Press. All rights reserved.": "proprietary",
    "Licensed under the Walrus License, Version 2.0.": "unknown",
    "This work is licensed under the Teapot Public License.": "unknown",
    "The general public may visit version 2 of the garden.": "none",
    "A table was reserved for all of the guests.": "none",
}


def train_on_examples(spark, examples: list[tuple], **limits) -> dict:
    rows = [(doc_id, *example) for doc_id, example in enumerate(examples)]
    labeled_df = create_df(spark, rows, "doc_id long, text string, label int")
    return train_quality_model(labeled_df, labeled_df, **limits)


def chunk_texts(*texts: str) -> byte_network.Chunks:
    return byte_network.split_into_chunks(*flatten_to_bytes(pa.array(texts)))


@pytest.mark.parametrize("length", [5, 255, 256, 257, 504, 505, 3000])
def test_chunks_cover_every_filter_position(length):
    text = "".join(f"{number:04}" for number in range(1000))[:length]
    rows = [
        bytes(row)
        for row in chunk_texts("", text, "after").of_texts(np.array([1])).rows
    ]
    for start in range(length - byte_network.FILTER_BYTES + 1):
        assert any(
            text[start : start + byte_network.FILTER_BYTES].encode() in row
            for row in rows
        )
    assert not any(b"a" in row for row in rows)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        k: v.astype(float) for k, v in byte_network.initialize_weights(rng).items()
    }
    chunks = chunk_texts(generate_text(1, 200), "", generate_text(2, 9))
    targets = np.array([1.0, 0.0, 1.0])

    def compute_loss(overrides: dict) -> float:
        scores = byte_network.predict(weights | overrides, chunks)
        return -np.log(np.where(targets, scores, 1 - scores)).mean()

    for name, gradient in byte_network.compute_gradients(
        weights, chunks, targets
    ).items():
        step = 1e-7 * rng.normal(size=gradient.shape)
        loss_delta = (
            compute_loss({name: weights[name] + step})
            - compute_loss({name: weights[name] - step})
        ) / 2
        assert loss_delta == pytest.approx((gradient * step).sum(), rel=1e-3)


def test_detects_pattern_at_end_of_long_text(spark):
    examples = [
        (generate_text(n, 20 + 9 * n) + " $$$ win $$$" * (n % 2), 1 - n % 2)
        for n in range(120)
    ]
    model = train_on_examples(spark, [*examples, (None, 0), ("a", None), ("b", 7)])
    texts = [
        generate_text(999, 40_000),
        generate_text(999, 40_000) + " $$$ win $$$",
        *EDGE_CASE_TEXTS,
    ]
    scores = sum(
        collect_in_id_order(score_quality(documents(spark, texts), model), "score"), ()
    )
    assert scores[0] > 0.8 > 0.2 > scores[1]
    assert scores[2] == scores[3]
    assert all(0 <= score <= 1 for score in scores)


@pytest.mark.parametrize(
    ("limit", "score"), [({"max_examples": 4}, 0.9), ({"max_sample_bytes": 0}, 0.5)]
)
def test_respects_sample_limits_and_predicts_prior_for_single_class(
    spark, limit, score
):
    model = train_on_examples(spark, [(str(n), 1) for n in range(50)], **limit)
    assert score_quality(
        documents(spark, ["any"]), model
    ).first().score == pytest.approx(score)


def test_predicts_held_out_labels_without_leakage(spark, large_dir, tmp_path):
    labels_df = read_corpus_table(spark, large_dir, "labels")
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    flipped_label = F.when(is_held_out, 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    labels_df.withColumn("quality", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    (tmp_path / "documents.parquet").symlink_to(f"{large_dir}/documents.parquet")

    scores_df = quality_scores(spark, large_dir)
    assert row_multiset(quality_scores(spark, str(tmp_path))) == row_multiset(scores_df)
    confusion_matrix = row_multiset(
        scores_df.where("held_out")
        .join(labels_df, "doc_id")
        .select("quality", "predicted")
    )
    assert confusion_matrix[1, 1] > 50 * confusion_matrix[1, 0]
    assert confusion_matrix[0, 0] > 15 * confusion_matrix[0, 1]


@pytest.fixture(scope="module")
def license_model(spark):
    return train_license_model(
        documents(spark, [generate_text(seed, 40) for seed in range(200)])
    )


@pytest.mark.parametrize("setting", ["{}", LONG_TEXT_TEMPLATE], ids=["alone", "buried"])
def test_classifies_paraphrased_license_notices(spark, license_model, setting):
    scanned_df = scan_licenses(
        documents(spark, map(setting.format, LICENSE_NOTICES)), license_model
    )
    assert (
        dict(zip(LICENSE_NOTICES, sum(collect_in_id_order(scanned_df, "license"), ())))
        == LICENSE_NOTICES
    )


def test_license_findings_report_paragraph_byte_offsets(spark, license_model):
    paragraphs = [
        "Début.\r\n",
        "Released under the MIT License.\n",
        "丘.\n",
        "All rights reserved.",
    ]
    scanned_df = scan_licenses(
        documents(spark, ["".join(paragraphs), *EDGE_CASE_TEXTS]), license_model
    )
    (families, findings), *edge_case_results = collect_in_id_order(
        scanned_df, "license_families", "license_findings"
    )
    assert families == ["MIT", "proprietary"]
    assert [
        "".join(paragraphs).encode()[f.start : f.stop].decode() for f in findings
    ] == paragraphs[1::2]
    assert edge_case_results == [([], [])] * len(EDGE_CASE_TEXTS)


def test_detects_licenses_in_sample_corpus(spark, sample_dir):
    license_by_keyword = {
        "GNU": "GPL",
        "Apache": "Apache",
        "BY-NC": "CC-BY-NC",
        "MIT License": "MIT",
    }
    license_by_keyword["All rights"] = "proprietary"
    texts = collect_in_id_order(
        read_corpus_table(spark, sample_dir, "documents"), "text"
    )
    expected = [
        (
            next(
                (license_by_keyword[k] for k in license_by_keyword if k in text), "none"
            ),
        )
        for (text,) in texts
    ]
    assert (
        collect_in_id_order(document_licenses(spark, sample_dir), "license") == expected
    )
