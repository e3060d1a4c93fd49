"""Tests for model persistence and the CLI."""

import numpy as np
import pytest

from curbside.llm import cli
from curbside.llm.pii import SpanTagger
from curbside.llm.saving import load_model, save_model
from curbside.llm.toxicity import ToxicityModel
from tests.llm.support import documents
from tests.support import collect_sorted_rows


def test_saved_models_round_trip_and_cannot_be_overwritten(spark, tmp_path):
    toxicity_model = ToxicityModel(
        np.array([-(2**63), 7]), np.array([0.1, -3.0]), -4.5, 0.01
    )
    for model in (
        toxicity_model,
        SpanTagger({"transitions": np.eye(3, 2, dtype=np.float32).T}),
    ):
        save_model(spark, model, str(tmp_path))
        np.testing.assert_equal(
            vars(load_model(spark, type(model), str(tmp_path))), vars(model)
        )
    with pytest.raises(FileExistsError):
        save_model(spark, toxicity_model, str(tmp_path))


def test_cli_runs_job(spark, tmp_path):
    documents(spark, [None]).write.parquet(str(tmp_path / "documents.parquet"))
    cli.main(
        [
            "document-digests",
            "--data-dir",
            str(tmp_path),
            "--output",
            str(tmp_path / "digests"),
        ]
    )
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "digests"))) == [
        (0, "0" * 136)
    ]
