import pytest

from aforo.catalog import discover_jobs
from aforo.cli import main


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr("aforo.cli.open_session", lambda: spark)


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["run", "--help"])
    assert set(discover_jobs()) <= set(capsys.readouterr().out.split())
