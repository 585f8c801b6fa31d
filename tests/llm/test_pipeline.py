"""End-to-end tests for the corpus pipeline. The documents are synthetic."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from holdfast.llm.queries import read_table
from tests.llm.corpus import generate_texts
from tests.support import collect_tuples

CLEAN_IDS = range(200)
TOXIC_IDS = range(200, 230)


def write_tables(output_dir, documents, labels, benchmark):
    schemas = {
        "documents": {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "score": pa.string(),
        },
        "labels": {"doc_id": pa.int64(), "toxic": pa.int32()},
        "benchmark": {"item_id": pa.int64(), "text": pa.string()},
    }
    for (name, schema), rows in zip(schemas.items(), (documents, labels, benchmark)):
        table = pa.Table.from_pylist(
            [dict(zip(schema, row)) for row in rows], pa.schema(schema)
        )
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


@pytest.fixture
def planted(tmp_path):
    """Write the input tables and return their directory and the ids that each filtering stage must remove."""
    texts, (item,) = dict(enumerate(generate_texts(232, 120))), generate_texts(
        1, 30, seed=9
    )
    texts[5], texts[6] = generate_texts(2, 30_000, seed=8)
    texts |= {
        doc_id: f"zzorquix {texts[doc_id]} yyxtrav zzorquix yyxtrav"
        for doc_id in TOXIC_IDS
    }
    texts |= {
        230: f"{texts[230]} {item}",
        231: f"{item.replace(' ', ' so ', 2)} {texts[231]}",
    }
    texts |= {
        240: texts[0],
        241: f"{texts[0]} again",
        242: texts[1].upper(),
        250: None,
        251: "",
        252: "1 2 3",
    }
    documents = [
        (doc_id, text, None if doc_id % 7 == 3 else "aa", "theirs")
        for doc_id, text in texts.items()
    ]
    labels = [(doc_id, int(doc_id in TOXIC_IDS)) for doc_id in range(100, 225)]
    input_dir = write_tables(
        tmp_path,
        [*documents, documents[2]],
        [*labels, (None, None)],
        [(1, item), (2, None)],
    )
    return input_dir, [{250, 251, 252}, set(TOXIC_IDS), {240, 241, 242}, {230, 231}]


def test_each_stage_removes_only_expected_rows_and_remaining_rows_are_packed(
    spark, planted, monkeypatch
):
    (input_dir, expected_removed), stage_inputs = planted, []

    def spy_on(stage):
        def run(spark, docs, sf_dir):
            assert docs.dtypes == read_table(spark, input_dir, "documents").dtypes
            stage_inputs.append(dict(collect_tuples(docs, "doc_id", "score")))
            return stage(spark, docs, sf_dir)

        return run

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, spy_on(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    pieces = corpus_pipeline.run(spark, input_dir)
    assert [
        before.keys() - after.keys()
        for before, after in zip(stage_inputs, stage_inputs[1:])
    ] == expected_removed
    assert stage_inputs[-1] == dict.fromkeys(CLEAN_IDS, "theirs")
    assert sorted(collect_tuples(pieces.filter("start = 0"), "doc_id")) == [
        (doc_id,) for doc_id in CLEAN_IDS
    ]


def test_empty_tables_produce_no_pieces(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(tmp_path, [], [], [])).count() == 0
