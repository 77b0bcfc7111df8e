from datetime import date

import pyarrow.parquet as pq
import pytest

from roomtide import cli
from roomtide.catalog import get_jobs
from tests.support import utc


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_every_job_is_a_documented_command():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text and job.__doc__ for name, job in get_jobs().items())


def test_option_types_are_inferred_from_job_signature():
    def parse_command(command):
        return cli.build_parser().parse_args([*command.split(), "--data-dir", "tables"])

    assert parse_command(
        "forecast_backtest --cutoffs 2023-01-31 2023-06-30"
    ).cutoffs == [date(2023, 1, 31), date(2023, 6, 30)]
    assert parse_command("daily_kpis_refresh --since 2024-11-01").since == utc(
        2024, 11, 1
    )
    assert parse_command("train_models --store-dir store --force").force is True


def test_result_is_printed_or_written_to_parquet(small_data, store_dir, capsys):
    cli.main(["channel_mix", "--data-dir", small_data])
    assert "net_revenue" in capsys.readouterr().out
    cli.main(
        [
            "guest_mix_countries",
            "--data-dir",
            small_data,
            "--top-n",
            "2",
            "--output",
            store_dir,
        ]
    )
    assert set(pq.read_table(store_dir)["rank_no"].to_pylist()) == {1, 2}


@pytest.mark.parametrize(
    "line",
    [
        "channel_mix --lookback-days 29",
        "channel_mix_summary --lookback-days 731",
        "no_show_heatmap --lookback-days 59",
        "guest_mix_countries --lookback-days 2001",
        "guest_mix_segments --lookback-days 29",
        "revenue_trend --rolling-days 31",
        "period_trends --period-days 0",
        "morning_briefing --period-days 31",
        "forecast_outlook --horizon-days 366",
        "forecast_outlook --metrics profit",
        "price_recommendation --horizon-days 6",
        "load_feed --mode merge",
    ],
)
def test_rejects_out_of_range_parameters(small_data, capsys, line):
    with pytest.raises(SystemExit) as exc_info:
        cli.main([*line.split(), "--data-dir", small_data])
    assert exc_info.value.code == 2 and "must" in capsys.readouterr().err
