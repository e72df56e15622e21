import pandas as pd
import pytest

from cytoscore import cli
from cytoscore.models.bundles import load_bundle
from cytoscore.streaming.monitors import get_profile_table


@pytest.mark.parametrize("command", [*cli.JOBS, "query"])
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([command, "--help"])
    assert f"usage: cytoscore {command}" in capsys.readouterr().out


def test_train_then_predict(spark, small_dir, tmp_path, capsys):
    input_path = f"{small_dir}/biopsies.parquet"
    model_path = f"{tmp_path}/model"
    output_dir = f"{tmp_path}/out"
    with pytest.raises(SystemExit, match="1"):
        cli.main(["predict", input_path, model_path, output_dir])
    assert "train one first" in capsys.readouterr().err

    cli.main(["train-compact", input_path, model_path, "--forest-trees", "4"])
    assert load_bundle(spark, model_path).model.pipeline.stages[-1].getNumTrees == 4
    cli.main(["predict", input_path, model_path, output_dir, "--set", "mean_radius=30"])
    assert "custom" in capsys.readouterr().out
    assert len(pd.read_parquet(f"{output_dir}/predictions")) == 6


def test_stream_stops_after_processing_available_data(spark, small_dir, tmp_path):
    cli.main(["track-profile", f"{small_dir}/biopsies.parquet", str(tmp_path)])
    assert get_profile_table(spark, tmp_path).read().count() == 60
