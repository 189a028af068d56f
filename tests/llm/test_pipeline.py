"""Tests for the pipeline on a corpus with injected bad records. The insult is synthetic."""

import random
from collections import Counter
from pathlib import Path

import pytest

import corpus_pipeline
from keelgap.llm.pieces import PieceModel
from keelgap.storage.workspace import materialise, create_local_table
from tests.comparing import assert_rows_equal, to_sorted_rows
from tests.llm.corpus import make_documents, random_text

CLEAN, TOXIC = range(120), range(200, 240)


def write_data_dir(spark, data_dir, rows: list[tuple], labels: list[tuple]) -> str:
    make_documents(spark, rows, "source string").write.parquet(
        f"{data_dir}/documents.parquet"
    )
    create_local_table(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory) -> dict:
    rng = random.Random(1)
    texts = {doc_id: random_text(rng, 100) for doc_id in CLEAN}
    texts |= {
        doc_id: f"{random_text(rng, 50)} zwuzz {random_text(rng, 50)}"
        for doc_id in TOXIC
    }
    texts |= {300: texts[1], 301: f"{texts[2]} more", 302: None, 303: "", None: "no id"}
    rows = [
        (doc_id, text, rng.choice(["a", "b", None])) for doc_id, text in texts.items()
    ]
    labels = [(doc_id, int(doc_id in TOXIC)) for doc_id in (*CLEAN[::2], *TOXIC[::2])]
    data_dir = write_data_dir(
        spark, tmp_path_factory.mktemp("corpus"), [*rows, rows[3]], labels
    )

    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    results = {"input": docs}
    for name, stage in corpus_pipeline.STAGES:
        results[name] = docs = materialise(stage(spark, docs, data_dir), name)
    return results


def ids(df) -> Counter:
    return Counter(doc_id for (doc_id,) in df.select("doc_id").collect())


def test_each_filter_removes_exactly_the_expected_documents(stages):
    assert ids(stages["input"]) - ids(stages["toxicity"]) == Counter(TOXIC)
    assert ids(stages["toxicity"]) - ids(stages["exact_dedup"]) == Counter([1, 3, 302])
    assert ids(stages["exact_dedup"]) - ids(stages["jaccard_join"]) == Counter([301])


def test_intermediate_stages_preserve_schema_and_row_values(stages):
    for name, _ in corpus_pipeline.STAGES[:-1]:
        assert stages[name].dtypes == stages["input"].dtypes
        assert set(to_sorted_rows(stages[name])) <= set(to_sorted_rows(stages["input"]))


def test_mix_increases_word_count_by_50_percent_and_is_fully_encoded(stages):
    deduplicated = to_sorted_rows(stages["jaccard_join"].select("doc_id", "text"))
    mixed = to_sorted_rows(stages["source_mix"].select("doc_id", "text"))
    words_before, words_after = (
        sum(len((text or "").split()) for _, text in rows)
        for rows in (deduplicated, mixed)
    )
    assert words_after == pytest.approx(1.5 * words_before, abs=150)
    assert max(ids(stages["source_mix"]).values()) == 2
    encode = PieceModel.load().processor().encode
    expected = [(doc_id, encode(text or "")) for doc_id, text in mixed]
    assert_rows_equal(stages["sentencepiece"].select("doc_id", "ids"), expected)


def test_run_leaves_exactly_one_checkpoint_per_stage(spark, tmp_path):
    rows = [
        (1, "the ship sails", "a"),
        (2, "the ship sails", "a"),
        (3, "a calm sea", "b"),
    ]
    data_dir = write_data_dir(spark, tmp_path, rows, [])
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.iterdir())
    assert ids(corpus_pipeline.run(spark, data_dir)) == Counter([2, 2, 3])
    checkpoint_names = [
        path.name.rpartition("-")[0]
        for path in set(checkpoint_dir.iterdir()) - paths_before
    ]
    assert sorted(checkpoint_names) == sorted(
        name for name, _ in corpus_pipeline.STAGES
    )


def test_empty_corpus(spark, tmp_path):
    encoded = corpus_pipeline.run(spark, write_data_dir(spark, tmp_path, [], []))
    assert (encoded.columns, encoded.count()) == (["doc_id", "n_tokens", "ids"], 0)
