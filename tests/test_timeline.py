"""Tests for commit instants, scratch folders and default session settings."""

import random
from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from curbside import workspace
from curbside.session import default_settings
from curbside.table import parse_instant
from curbside.table.instants import next_instant
from tests.support import sql_settings


def test_parse_instant_accepts_both_formats():
    assert (
        parse_instant("2022-04-05 11:13:56.850")
        == parse_instant("20220405111356850")
        == "20220405111356850"
    )


@pytest.mark.parametrize(
    "text",
    ["", "20220405111356", "2022-04-05", "20220230111356850", "20220405111356850\n"],
)
def test_parse_instant_rejects_invalid_input(text):
    with pytest.raises(ValueError, match="not an instant"):
        parse_instant(text)


def test_next_instant_is_monotonic_when_clock_is_behind():
    assert next_instant("99981231235959999") == "99990101000000000"


def test_scratch_folder_is_created_under_checkpoint_dir(spark):
    assert workspace.create_scratch_folder(spark, "any").path.startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    mock_context = SimpleNamespace(
        master="local-cluster[2,1,1024]", getCheckpointDir=lambda: None
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.create_scratch_folder(
            SimpleNamespace(conf={}, sparkContext=mock_context), "any"
        )


def test_default_settings_preserve_existing_values_and_are_unset_on_exit(spark):
    with sql_settings(spark, {"curbside.test.owned": "theirs"}):
        with default_settings(
            spark, {"curbside.test.owned": "ours", "curbside.test.free": "ours"}
        ):
            assert (
                spark.conf.get("curbside.test.owned"),
                spark.conf.get("curbside.test.free"),
            ) == ("theirs", "ours")
        assert (
            spark.conf.get("curbside.test.owned"),
            spark.conf.get("curbside.test.free", None),
        ) == ("theirs", None)


def test_default_settings_remain_set_until_last_context_exits(spark):
    config_key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    first_context = default_settings(spark, {config_key: "1m"})
    second_context = default_settings(spark, {config_key: "1m"})
    first_context.__enter__()
    with second_context:
        first_context.__exit__(None, None, None)
        assert spark.conf.get(config_key, None) == "1m"
    assert spark.conf.get(config_key, None) is None


def test_drop_materialized_deletes_only_scratch_tables(spark, tmp_path):
    scratch_df = workspace.materialize(spark.range(1))
    permanent_df = workspace.write_and_read(spark.range(1), str(tmp_path / "a"))
    paths = [
        Path(urlparse(df.inputFiles()[0]).path) for df in (scratch_df, permanent_df)
    ]
    workspace.drop_materialized(scratch_df)
    workspace.drop_materialized(permanent_df)
    assert [path.exists() for path in paths] == [False, True]
