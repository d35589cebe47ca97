import pytest

from tests.sample_logs import write_raw_csv
from worthline import cli
from worthline.sources.schemas import Logs
from worthline.sources.tables import read_features, get_table_paths


@pytest.fixture(autouse=True)
def use_the_test_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)


def test_features_command_applies_window_options(spark, odd_data, tmp_path, caplog):
    output_path = str(tmp_path / "features")
    log_args = [
        f"--{name}={path}" for name, path in get_table_paths(odd_data).named().items()
    ]
    cli.main(["features", *log_args, "--output", output_path, "--churn-days=999"])
    features_df = read_features(spark, output_path)
    assert features_df.filter("is_churned").count() == 0
    assert f"Wrote {features_df.count()} rows and 33 columns" in caplog.text


def test_merge_orders_command_merges_batch_and_prints_totals(tmp_path, capsys):
    paths = write_raw_csv(tmp_path, Logs([], [(7, "2017-01-01", "12.25")], []))
    cli.main(
        ["merge-orders", "--orders", paths.orders, "--folder", str(tmp_path / "ledger")]
    )
    assert "12.25" in capsys.readouterr().out


def test_report_command_writes_csv(odd_data, tmp_path):
    output_path = tmp_path / "sources.csv"
    cli.main(
        [
            "report",
            "--name=source_summary",
            "--data",
            odd_data,
            "--save-to",
            str(output_path),
        ]
    )
    assert (
        next(output_path.glob("*.csv"))
        .read_text()
        .startswith("source_id,n_users,n_buyers")
    )


def test_forest_depth_and_param_grid_are_passed_to_jobs(spark, monkeypatch):
    captured_settings = []

    def stub_job(*args):
        captured_settings.append(args[-1])
        return spark.range(0)

    monkeypatch.setattr(cli.training, "train_models", stub_job)
    monkeypatch.setattr(cli.training, "tune_model", stub_job)
    common_args = ["--features=f", "--target=ltv_180", "--models=m"]
    cli.main(["train", *common_args, "--forest-depth=30"])
    cli.main(
        [
            "tune",
            *common_args,
            "--output=o",
            "--max-depths",
            "1",
            "5",
            "--learning-rates",
            "0.5",
        ]
    )
    assert captured_settings[0]["rf"].params["maxDepth"] == 30
    assert captured_settings[1] == ([0.5], [1, 5], (200, 300, 400))


@pytest.mark.parametrize("command", cli.COMMANDS)
def test_command_reports_missing_required_arguments(command, capsys):
    with pytest.raises(SystemExit):
        cli.main([command])
    assert "the following arguments are required" in capsys.readouterr().err
