"""Tests common to all operators and stages: edge cases, column collisions, empty input, plans."""

import re
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F

import corpus_pipeline
from skyledger.llm.bpe import decode_tokens, encode_texts
from skyledger.llm.decontamination import find_contamination
from skyledger.llm.extraction import extract_main_text
from skyledger.llm.jaccard import group_near_duplicates
from skyledger.llm.licenses import scan_licenses, train_license_model
from skyledger.llm.quality_model import score_quality, train_quality_model
from skyledger.llm.quality_rules import judge_quality
from skyledger.llm.queries import BPE_FILE
from skyledger.llm.repeats import remove_repeats
from skyledger.llm.token_counts import count_tokens
from skyledger.llm.vocabulary import get_tokenizer_path
from skyledger.workspace import get_shared_folder
from tests.helpers import row_multiset, create_df
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    collect_in_id_order,
    generate_text,
)

BENCHMARK_ITEM = generate_text(100, 30)
BENCHMARK = [(1, BENCHMARK_ITEM)], "item_id long, text string"
# Column names that the operators use internally, plus one that needs quoting.
INTERNAL_COLUMN_NAMES = """
    id variant _passed_0 digest root cut lone firsts limits counts found host paths leaves seeds
    count a.b
""".split()
OPERATORS = {
    "content_path": lambda df: extract_main_text(
        df.withColumns({"url": df.source, "html": df.text})
    ),
    "n_unknown_words": lambda df: count_tokens(df, ["a"]),
    "kept": judge_quality,
    "kept_bytes": remove_repeats,
    "score": lambda df: score_quality(
        df, train_quality_model(df, df.withColumn("label", F.lit(1)))
    ),
    "component_id": group_near_duplicates,
    "decoded": lambda df: decode_tokens(
        encode_texts(df, get_tokenizer_path(BPE_FILE)), get_tokenizer_path(BPE_FILE)
    ),
    "contaminated": lambda df: find_contamination(
        df, create_df(df.sparkSession, *BENCHMARK)
    ),
    "license": lambda df: scan_licenses(df, train_license_model(df)),
}


@pytest.fixture
def odd_rows(spark) -> DataFrame:
    rows = [
        (n, text, None, "web", None)
        for n, text in enumerate([*EDGE_CASE_TEXTS, generate_text(0, 30_000)])
    ]
    rows += [
        (None, generate_text(1, 80), "en", None, 1),
        (None,) * 5,
        *[(20, generate_text(2, 80), "", "", 2)] * 2,
    ]
    return create_df(spark, rows, DOCUMENT_SCHEMA).withColumns(
        dict.fromkeys(INTERNAL_COLUMN_NAMES, F.lit("own"))
    )


@pytest.fixture
def data_dir(spark, tmp_path) -> str:
    create_df(spark, *BENCHMARK).write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


@pytest.mark.parametrize("output", OPERATORS)
def test_operator_preserves_rows_and_passthrough_columns(odd_rows, output):
    result_df = OPERATORS[output](odd_rows.withColumn(output.upper(), F.lit("stale")))
    passthrough_columns = [
        "doc_id",
        "lang",
        "source",
        "n_chars",
        *INTERNAL_COLUMN_NAMES,
    ]
    rows = result_df.collect()
    actual = Counter(tuple(row[name] for name in passthrough_columns) for row in rows)
    assert actual == row_multiset(odd_rows.drop("text"))
    assert [name for name in result_df.columns if name.lower() == output] == [output]
    first, second = (row for row in rows if row.doc_id == 20)
    assert first == second


@pytest.mark.parametrize("output", OPERATORS)
def test_operator_handles_empty_input(spark, output):
    assert OPERATORS[output](documents(spark, [])).select(output).collect() == []


@pytest.mark.parametrize("output", ["kept", "contaminated"])
def test_quality_rules_and_winnowing_avoid_python_udfs_and_cross_joins(
    odd_rows, output, capsys, monkeypatch
):
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        writer._df.explain()
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    OPERATORS[output](odd_rows).explain()
    assert not re.search(
        "Python|Pandas|Arrow|RDD|Cartesian|NestedLoop", capsys.readouterr().out
    )


@pytest.mark.parametrize(("number", "kept_rows"), [*enumerate([4, 11, 12, 12, 12])])
def test_stage_handles_edge_case_rows_and_empty_input(
    spark, odd_rows, data_dir, number, kept_rows
):
    _, stage = corpus_pipeline.STAGES[number]
    colliding_columns = dict.fromkeys(
        ["kept", "kept_text", "contaminated", "n_tokens"], F.lit("own")
    )
    result_df = stage(spark, odd_rows.withColumns(colliding_columns), data_dir)
    assert len(result_df.collect()) == kept_rows
    assert (
        result_df.dtypes[: 5 if stage is corpus_pipeline.tokenize else None]
        == odd_rows.dtypes[:5]
    )
    assert stage(spark, odd_rows.limit(0), data_dir).collect() == []


def test_pipeline_applies_every_stage(spark, data_dir):
    clean_texts = [generate_text(seed, 200) for seed in range(20)]
    passage = " ".join(clean_texts[2].split()[50:110])
    dirty_texts = [
        generate_text(50, 200).replace(" ", "### "),
        clean_texts[0],
        replace_random_words(clean_texts[1], 2, 0),
        f"{generate_text(51, 200)} {BENCHMARK_ITEM}",
        passage,
        f"{generate_text(52, 100)}:{passage};{generate_text(53, 100)}",
    ]
    documents(spark, clean_texts + dirty_texts).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    result_df = corpus_pipeline.run(spark, data_dir)
    expected = [*clean_texts, f"{generate_text(52, 100)}:;{generate_text(53, 100)}"]
    assert collect_in_id_order(result_df, "text", "n_chars") == [
        (text, len(text)) for text in expected
    ]
    assert result_df.where(
        "n_tokens < 200 OR length(token_ids) != 4 * n_tokens"
    ).isEmpty()
    assert not list(Path(get_shared_folder(spark)).glob("skyledger/steps-*"))
