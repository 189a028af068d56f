"""Tests that CLI commands dispatch to their jobs."""

import pyarrow.parquet as pq
import pytest

from keelgap import cli
from keelgap.queries.catalogue import QUERIES
from keelgap.storage.versioned import VersionedTable
from tests.building import make_fix, assign_fix_ids

FIXES = assign_fix_ids(make_fix(1, 0), make_fix(2, 0, north=200))


def test_list_describes_every_query(capsys):
    assert cli.main(["list"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert [line.split(":")[0] for line in lines] == list(QUERIES)
    assert not any(line.endswith("None") for line in lines)


def test_unknown_query_exits_with_usage_error():
    with pytest.raises(SystemExit) as exc_info:
        cli.main(["query", "no_such_query", "anywhere"])
    assert exc_info.value.code == 2


def test_query_writes_result_to_output_path(spark, data, tmp_path):
    cli.main(
        ["query", "filter_valid", data(fixes=FIXES), "--output", f"{tmp_path}/out"],
        spark,
    )
    assert spark.read.parquet(f"{tmp_path}/out").count() == 2


def test_merge_recomputes_pairs_when_distance_threshold_changes(spark, data, tmp_path):
    data_dir = data(
        fixes=FIXES[:1], late_fixes=[FIXES[1] | {"delivery_id": 1, "withdrawn": False}]
    )
    input_paths = (f"{data_dir}/fixes.parquet", f"{data_dir}/late_fixes.parquet")
    for metres, n_pairs in (("250", 1), ("150", 0)):
        cli.main(["merge", *input_paths, str(tmp_path), "--metres", metres], spark)
        assert VersionedTable(spark, tmp_path / "pairs").read().count() == n_pairs
