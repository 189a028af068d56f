"""Tests for the corpus operators' command-line interface."""

from pathlib import Path

import pytest

from keelgap.llm.__main__ import main


@pytest.mark.parametrize("name", ["formatted_conversations", "nearest_vectors"])
def test_writes_output_and_cleans_up_checkpoints(spark, data_root, tmp_path, name):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.iterdir())
    main([name, f"{data_root}/sf0.001", f"{tmp_path}/out"], spark)
    assert not spark.read.parquet(f"{tmp_path}/out").isEmpty()
    assert set(checkpoint_dir.iterdir()) == paths_before


def test_help_includes_query_descriptions(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert "150%" in capsys.readouterr().out
