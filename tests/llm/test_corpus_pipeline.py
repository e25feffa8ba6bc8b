from pathlib import Path
from urllib.parse import urlparse

import pytest

import corpus_pipeline
from crewmart.sources.scratch import materialize
from tests.llm.corpora import replace_random_words, make_corpus_df, make_random_text

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, n_chars bigint, lang_score string"
)
ITEMS_SCHEMA = "item_id bigint, text string"


def test_each_stage_drops_expected_documents_and_preserves_other_data(spark, tmp_path):
    passage = make_random_text(1, 60)
    benchmark_text = make_random_text(2, 20)
    clean_texts = {
        doc_id: make_random_text(100 + doc_id, 80) for doc_id in range(10)
    } | {10: make_random_text(3, 30_000), None: make_random_text(4, 40)}
    texts = clean_texts | {
        20: None,
        21: "",
        22: "12 34",
        30: clean_texts[1],
        31: replace_random_words(clean_texts[2], 1, 1),
    }
    texts |= {
        40: f"{make_random_text(5, 70)}[{passage}]",
        41: f"({passage}){make_random_text(6, 70)}",
        42: passage,
    }
    texts |= {50: f"{make_random_text(7, 90)} {benchmark_text}"}
    rows = [
        (doc_id, text, None if doc_id == 3 else "xx", len(text or ""), "own")
        for doc_id, text in texts.items()
    ]
    make_corpus_df(spark, [(1, benchmark_text)], ITEMS_SCHEMA).write.parquet(
        str(tmp_path / "benchmark.parquet")
    )

    docs_df = input_df = make_corpus_df(spark, [*rows, rows[0]], DOCUMENTS_SCHEMA)
    remaining_ids = set(texts)
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [{20, 21, 22}, {30, 31}, {42}, {50}, set()], strict=True
    ):
        assert docs_df.dtypes == input_df.dtypes
        docs_df, remaining_ids = (
            materialize(stage(spark, docs_df, str(tmp_path))),
            remaining_ids - dropped_ids,
        )
        assert {
            row.doc_id for row in docs_df.select("doc_id").collect()
        } == remaining_ids

    actual_rows = docs_df.collect()
    assert len(actual_rows) == len(remaining_ids)
    assert {row.doc_id: row.text for row in actual_rows} == clean_texts | {
        40: f"{make_random_text(5, 70)}[]",
        41: f"(){make_random_text(6, 70)}",
    }
    assert all(
        row.n_chars == len(row.text) and row.lossless and row.lang_score == "own"
        for row in actual_rows
    )


def test_empty_corpus(spark, tmp_path):
    for name, schema in (("documents", DOCUMENTS_SCHEMA), ("benchmark", ITEMS_SCHEMA)):
        make_corpus_df(spark, [], schema).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert result_df.collect() == [] and "piece_ids" in result_df.columns


class FakeStages:
    """Three fake stages that each drop one document ID, record their input files and support failure injection."""

    def __init__(self):
        self.inputs, self.failing = [], None
        self.stages = [
            (name, self._stage(name, doc_id))
            for doc_id, name in enumerate(("first", "second", "third"))
        ]

    def started(self) -> list[str]:
        """Return the names of the stages run since the last call and clear the recorded inputs."""
        names, self.inputs = [name for name, _ in self.inputs], []
        return names

    def _stage(self, name: str, dropped_id: int):
        def run_stage(spark, docs_df, folder):
            if name == self.failing:
                raise RuntimeError("stopped")
            self.inputs.append(
                (name, [Path(urlparse(uri).path) for uri in docs_df.inputFiles()])
            )
            return docs_df.filter(f"doc_id <> {dropped_id}")

        return run_stage


@pytest.fixture
def stand_ins(spark, tmp_path, monkeypatch) -> FakeStages:
    make_corpus_df(spark, [(doc_id, "né") for doc_id in range(5)]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    make_corpus_df(spark, [], ITEMS_SCHEMA).write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    fake_stages = FakeStages()
    monkeypatch.setattr(corpus_pipeline, "STAGES", fake_stages.stages)
    return fake_stages


def test_run_deletes_intermediate_files_and_preserves_input(spark, tmp_path, stand_ins):
    assert sorted(
        row.doc_id for row in corpus_pipeline.run(spark, str(tmp_path)).collect()
    ) == [3, 4]
    assert [{file.exists() for file in files} for _, files in stand_ins.inputs] == [
        {True},
        {False},
        {False},
    ]


def test_publish_resumes_only_when_input_is_unchanged(spark, tmp_path, stand_ins):
    def publish_and_collect_ids() -> list[int]:
        tables = corpus_pipeline.publish(spark, str(tmp_path), str(tmp_path / "out"))
        return sorted(row.doc_id for row in tables["third"].collect())

    stand_ins.failing = "third"
    with pytest.raises(RuntimeError, match="stopped"):
        publish_and_collect_ids()
    assert stand_ins.started() == ["first", "second"]

    stand_ins.failing = None
    assert (publish_and_collect_ids(), stand_ins.started()) == ([3, 4], ["third"])
    assert (publish_and_collect_ids(), stand_ins.started()) == ([3, 4], [])

    make_corpus_df(spark, [(9, "more")]).write.parquet(
        str(tmp_path / "documents.parquet"), mode="append"
    )
    assert (publish_and_collect_ids(), stand_ins.started()) == (
        [3, 4, 9],
        ["first", "second", "third"],
    )


def test_cli_prints_document_and_byte_counts_per_stage(tmp_path, stand_ins, capsys):
    corpus_pipeline.main([str(tmp_path), str(tmp_path / "out")])
    summary_rows = [
        line.replace("|", " ").split()
        for line in capsys.readouterr().out.splitlines()
        if "|" in line
    ]
    assert summary_rows == [
        ["step", "stage", "documents", "text_bytes"],
        ["0", "input", "5", "15"],
        ["1", "first", "4", "12"],
        ["2", "second", "3", "9"],
        ["3", "third", "2", "6"],
    ]
